"""DuckDB SQL equivalents of the stored export queries."""

from crawlsieve.plans.inputs import CURRENT_CRAWL
from crawlsieve.plans.inputs_sql import (
    EXPORT_FOLDER_EXPR,
    LISTED_DOMAINS_CTE,
    PARSED_LINES_CTE,
    RECORDS_CTE,
)

_LAST_EXPORT_CTE = f"""last_export AS (
    SELECT coalesce(
        (SELECT output_location FROM export_runs
         ORDER BY finished_at DESC, execution_id DESC LIMIT 1),
        'results/{CURRENT_CRAWL}-cdx-json/') AS output_location),
files AS (
    SELECT * FROM store_objects
    WHERE starts_with(object_key, (SELECT output_location FROM last_export)))"""


def _format_size(size_col: str) -> str:
    exponent = f"len([p FOR p IN [1, 2, 3, 4, 5] IF {size_col} >= 1024 ** p])"
    unit = f"['B', 'KB', 'MB', 'GB', 'TB', 'PB'][{exponent} + 1]"
    return f"printf('%.2f %s', {size_col} / 1024 ** {exponent}, {unit})"


READINESS_PER_CRAWL = f"""WITH {LISTED_DOMAINS_CTE},
facts AS (
    SELECT crawl, (SELECT count(*) FROM domain_list) AS list_rows,
           (SELECT count(*) FROM entries) AS usable_rows,
           crawl IN (SELECT crawl FROM captures WHERE subset = 'warc') AS partition_present,
           (SELECT count(*) FROM store_objects
            WHERE starts_with(object_key, 'results/' || crawl || '-cdx-json/')) AS output_objects
    FROM crawls)
SELECT *, CASE WHEN usable_rows = 0 THEN 'empty_list' WHEN NOT partition_present THEN 'no_partition'
               WHEN output_objects > 0 THEN 'output_exists' ELSE 'ready' END AS verdict
FROM facts"""

LAST_EXPORT_TOTALS = f"""WITH {_LAST_EXPORT_CTE},
totals AS (
    SELECT (SELECT output_location FROM last_export) AS output_location, count(*) AS total_files,
           coalesce(sum(size), 0)::BIGINT AS total_bytes, coalesce(avg(size), 0) AS avg_bytes,
           coalesce(min(object_key) LIKE '%.gz', false) AS compressed
    FROM files)
SELECT output_location, total_files, total_bytes, avg_bytes,
       {_format_size("total_bytes")} AS total_size, {_format_size("avg_bytes")} AS avg_size, compressed,
       (SELECT count(*) FROM export_lines WHERE starts_with(object_key, output_location)) AS records
FROM totals"""

LAST_EXPORT_FILES = f"""WITH {_LAST_EXPORT_CTE}
SELECT object_key, row_number() OVER (ORDER BY name, object_key) AS position, name,
       size AS size_bytes, format('{{:,}}', size) AS size_commas, {_format_size("size")} AS size_text,
       strftime(timezone('UTC', modified), '%Y-%m-%d %H:%M:%S') AS modified_text
FROM (SELECT *, string_split(object_key, '/')[-1] AS name FROM files)"""

STATE_PER_FOLDER = f"""WITH recorded AS (
    SELECT output_location AS folder, count(*) AS run_count,
           first(execution_id ORDER BY finished_at DESC, execution_id DESC) AS last_execution_id
    FROM export_runs GROUP BY ALL),
kept AS (
    SELECT {EXPORT_FOLDER_EXPR} AS folder, count(*) AS file_count, sum(size) AS size
    FROM store_objects WHERE folder IS NOT NULL GROUP BY ALL)
SELECT folder, coalesce(run_count, 0) AS runs, last_execution_id, coalesce(file_count, 0) AS files,
       coalesce(size, 0)::BIGINT AS total_bytes,
       CASE WHEN runs = 0 THEN 'orphaned' WHEN files = 0 THEN 'empty'
            WHEN runs > 1 THEN 'rerun' ELSE 'ok' END AS state
FROM recorded FULL JOIN kept USING (folder)"""

RECORDS_PER_FOLDER = f"""WITH {PARSED_LINES_CTE}
SELECT folder, count(DISTINCT object_key) AS files, count(*) AS lines, count(digest) AS records,
       count(DISTINCT digest) AS digests,
       count(DISTINCT digest) FILTER (copies > 1) AS repeated_digests
FROM (SELECT *, {EXPORT_FOLDER_EXPR} AS folder, count(*) OVER (PARTITION BY {EXPORT_FOLDER_EXPR}, digest) AS copies
      FROM parsed_lines)
WHERE folder IS NOT NULL GROUP BY folder"""

FIRST_LINES = f"""
SELECT folder,
       (row_number() OVER (PARTITION BY folder ORDER BY object_key, line_no))::INT AS position,
       object_key, line
FROM (SELECT *, {EXPORT_FOLDER_EXPR} AS folder FROM export_lines)
WHERE folder IS NOT NULL QUALIFY position <= 5"""

TYPED_LINES = rf"""WITH {PARSED_LINES_CTE}
SELECT * EXCLUDE (object_key, line_no, line, well_formed),
       CASE WHEN NOT well_formed THEN line END AS bad_line
FROM parsed_lines WHERE regexp_matches(line, '\S')"""

LINE_VERDICTS = f"""WITH {RECORDS_CTE}, {PARSED_LINES_CTE}
SELECT object_key, line_no,
       CASE WHEN bool_or(l.url IS NULL OR l.digest IS NULL OR l.filename IS NULL
                         OR l.record_offset IS NULL OR l.record_length IS NULL) THEN 'unreadable'
            WHEN bool_or(r.url = l.url AND r.digest = l.digest
                         AND r.record_length = l.record_length) THEN 'confirmed'
            WHEN count(r.crawl) > 0 THEN 'differs' ELSE 'unknown_location' END AS verdict
FROM parsed_lines l
LEFT JOIN records r ON r.filename = l.filename AND r.record_offset = l.record_offset
GROUP BY object_key, line_no"""

LATEST_LINE_PER_DIGEST = f"""WITH {PARSED_LINES_CTE}
SELECT digest, first(line ORDER BY fetch_time DESC, line) AS cdx_record, count(*) AS copies
FROM parsed_lines WHERE digest IS NOT NULL AND fetch_time IS NOT NULL GROUP BY digest"""

RECORDS_BY_LISTED_DOMAIN = f"""WITH {LISTED_DOMAINS_CTE}, {PARSED_LINES_CTE},
hosted AS (
    SELECT DISTINCT line, lower(regexp_extract(url, '://(?:[^/?#]*@)?([^/?#:]*)', 1)) AS host
    FROM parsed_lines WHERE url IS NOT NULL),
owners AS (
    SELECT host, max_by(domain, length(domain)) AS owner
    FROM (SELECT DISTINCT host FROM hosted) JOIN listed ON ends_with('.' || host, '.' || domain)
    GROUP BY host)
SELECT coalesce(owner, '') AS domain,
       row_number() OVER (PARTITION BY domain ORDER BY line) AS position, line AS cdx_record
FROM hosted LEFT JOIN owners USING (host)"""
