"""DuckDB reference SQL for the queries that plan archive reads."""

from crawlsieve.plans.inputs_sql import LATEST_RECORDS_CTE

_NEEDED_RANGES_CTE = f"""{LATEST_RECORDS_CTE},
needed AS (
    SELECT filename, record_offset, record_length, record_offset + record_length AS record_end
    FROM winners WHERE filename IS NOT NULL AND record_offset >= 0 AND record_length >= 1)"""

MERGED_RANGES = f"""WITH {_NEEDED_RANGES_CTE},
openings AS (
    SELECT DISTINCT filename, record_offset AS range_start FROM needed n
    WHERE NOT EXISTS (SELECT 1 FROM needed o WHERE o.filename = n.filename
                      AND o.record_offset < n.record_offset AND o.record_end >= n.record_offset))
SELECT n.filename, range_start, max(record_end) AS range_end, count(*) AS records
FROM needed n ASOF JOIN openings o ON n.filename = o.filename AND record_offset >= range_start
GROUP BY ALL"""

TRANSFER_SAVINGS = f"""WITH {_NEEDED_RANGES_CTE},
files AS (
    SELECT filename, count(*) AS records, sum(record_length)::BIGINT AS needed_bytes,
           (SELECT max(r.record_offset + r.record_length) FROM records r
            WHERE r.filename = n.filename) AS file_bytes
    FROM needed n GROUP BY filename)
SELECT *, file_bytes / nullif(needed_bytes, 0) AS ratio
FROM (SELECT false AS is_total, * FROM files
      UNION ALL
      SELECT true, '(all)', coalesce(sum(records), 0)::BIGINT,
             coalesce(sum(needed_bytes), 0)::BIGINT, coalesce(sum(file_bytes), 0)::BIGINT
      FROM files)"""
