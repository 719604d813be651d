"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from crawlsieve.plans.inputs import CURRENT_CRAWL
from crawlsieve.plans.inputs_sql import (
    FETCHED_FILTER,
    LISTED_DOMAINS_CTE,
    METADATA_CTE,
    PARSED_LINES_CTE,
    RECORDS_CTE,
    LATEST_RECORD_COLUMNS,
    LATEST_PER_CRAWL_CTE,
)

LATEST_RECORDS_PER_CRAWL = (
    f"WITH {LATEST_PER_CRAWL_CTE} SELECT crawl, {LATEST_RECORD_COLUMNS} FROM winners"
)

COVERAGE_PER_DOMAIN = f"""WITH {RECORDS_CTE}, {LISTED_DOMAINS_CTE}
SELECT domain, count(DISTINCT crawl) AS crawls_seen, min(fetch_time) AS first_fetch,
       max(fetch_time) AS last_fetch,
       first(status ORDER BY fetch_time DESC, status NULLS LAST) AS last_status,
       max(fetch_time) FILTER (status = 200) AS last_ok_fetch
FROM records JOIN listed USING (domain) WHERE fetch_time IS NOT NULL GROUP BY domain"""

FETCHES_PER_HOUR = f"""WITH {RECORDS_CTE}
SELECT crawl, timezone('UTC', date_trunc('hour', timezone('UTC', fetch_time))) AS window_start,
       count(*) AS captures, count(*) FILTER (status = 200) AS ok,
       count(*) FILTER (status IN (301, 302)) AS redirects,
       count(*) FILTER (status >= 400) AS failures,
       sum(greatest(record_length, 0))::BIGINT AS record_bytes
FROM records WHERE fetch_time IS NOT NULL GROUP BY ALL"""

QUEUED_LOCATIONS = f"""WITH {PARSED_LINES_CTE}
SELECT DISTINCT filename, record_offset, record_length FROM parsed_lines
WHERE filename <> '' AND record_offset IS NOT NULL AND record_length >= 1"""

CAPTURES_WITH_METADATA = f"""WITH {RECORDS_CTE}, {METADATA_CTE}
SELECT DISTINCT record_id, digest, m.url, m.fetch_time, title
FROM metadata m
JOIN (SELECT * FROM records WHERE {FETCHED_FILTER} AND crawl = '{CURRENT_CRAWL}') r
  ON m.url = r.url AND m.fetch_time = date_trunc('second', r.fetch_time)
WHERE record_id IS NOT NULL AND digest IS NOT NULL"""
