"""DuckDB reference SQL for the export queries."""

from crawlsieve.plans.inputs import CURRENT_CRAWL
from crawlsieve.plans.inputs_sql import (
    WHITESPACE_CHARS,
    CDX_TIME_FORMAT,
    HTML_FILTER,
    DEDUP_ORDER,
    PARSED_LINES_CTE,
    LATEST_RECORD_COLUMNS,
    LATEST_RECORDS_CTE,
    LATEST_PER_CRAWL_CTE,
    WRITABLE_FILTER,
    normalize_entry,
    format_utc_timestamp,
    build_latest_records_cte,
)
from crawlsieve.plans.lists_sql import FILE_ENTRIES_CTE

EXPORTED_LINES = f"""WITH {LATEST_RECORDS_CTE}
SELECT digest,
       json_object('urlkey', urlkey, 'timestamp', {format_utc_timestamp("fetch_time", CDX_TIME_FORMAT)}, 'url', url,
                   'mime', coalesce(mime, ''), 'mime-detected', mime_detected,
                   'status', status::VARCHAR, 'digest', digest, 'length', record_length::VARCHAR,
                   'offset', record_offset::VARCHAR, 'filename', filename,
                   'languages', coalesce(languages, ''), 'encoding', coalesce(encoding, '')
       )::VARCHAR AS cdx_record
FROM winners WHERE {WRITABLE_FILTER}"""

_DOCUMENT_FILTER = """crawl = 'CRAWL-2024-51' AND subset = 'warc' AND status IN (200, 206)
    AND mime_detected IN ('application/pdf', 'text/plain', 'application/xhtml+xml')
    AND record_length BETWEEN 500 AND 1000000"""

EXPORTED_DOCUMENTS = f"""WITH {build_latest_records_cte(_DOCUMENT_FILTER)}
SELECT digest, url, mime_detected, status, filename, record_offset, record_length
FROM winners WHERE {WRITABLE_FILTER}"""

UNDELIVERED_RECORDS = f"""WITH {LATEST_RECORDS_CTE}, {PARSED_LINES_CTE}
SELECT {LATEST_RECORD_COLUMNS} FROM winners ANTI JOIN (SELECT digest FROM parsed_lines) USING (digest)
WHERE {WRITABLE_FILTER}"""

WORKFLOW_COUNTS = f"""WITH {LATEST_RECORDS_CTE}
SELECT '{CURRENT_CRAWL}' AS crawl_id, 'cdx_unique_200_latest_html' AS export_type,
       (SELECT count(*) FROM listed) AS listed_domains,
       count(*) FILTER (NOT ({WRITABLE_FILTER})) AS left_out, count(*) FILTER ({WRITABLE_FILTER}) AS records,
       1 AS recorded_runs
FROM winners"""

CURRENT_CRAWL_LATEST_RECORDS = (
    f"WITH {LATEST_RECORDS_CTE} SELECT {LATEST_RECORD_COLUMNS} FROM winners"
)

PENDING_CRAWL_LATEST_RECORDS = f"""WITH {LATEST_PER_CRAWL_CTE}
SELECT crawl, digest, url, filename, record_offset, crawl || '-cdx-json/' AS output_folder
FROM winners
WHERE {WRITABLE_FILTER} AND crawl IN (SELECT crawl FROM crawls WHERE published_at IS NOT NULL)
  AND crawl NOT IN (SELECT crawl_id FROM export_runs)"""

LATEST_RECORDS_ACROSS_CRAWLS = f"""WITH {build_latest_records_cte(HTML_FILTER)}
SELECT digest, crawl, domain, url, fetch_time, filename, record_offset, record_length, first_crawl
FROM winners
JOIN (SELECT digest, min(crawl) AS first_crawl FROM qualifying GROUP BY digest) USING (digest)"""

UPSERTS_FROM_ADDITIONAL_LISTS = f"""WITH {LATEST_RECORDS_CTE}, {FILE_ENTRIES_CTE},
longer AS (
    SELECT domain FROM listed
    UNION SELECT {normalize_entry("domain")} FROM file_entries WHERE trim(domain, {WHITESPACE_CHARS}) <> ''),
extended AS (
    SELECT * FROM records JOIN longer USING (domain)
    WHERE {HTML_FILTER} AND crawl = '{CURRENT_CRAWL}' AND url IS NOT NULL AND digest IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY digest ORDER BY {DEDUP_ORDER}) = 1)
SELECT digest, CASE WHEN w.url IS NULL THEN 'insert' ELSE 'update' END AS change,
       e.domain, e.url, e.fetch_time, w.url AS previous_url
FROM (SELECT {LATEST_RECORD_COLUMNS} FROM extended EXCEPT SELECT {LATEST_RECORD_COLUMNS} FROM winners) e
LEFT JOIN winners w USING (digest)"""

RECORDS_PER_CRAWL = f"""WITH {LATEST_PER_CRAWL_CTE}
SELECT crawl AS crawl_id, count(digest) FILTER ({WRITABLE_FILTER}) AS records,
       count(digest) FILTER (NOT ({WRITABLE_FILTER})) AS left_out
FROM (SELECT DISTINCT crawl FROM captures WHERE subset = 'warc') LEFT JOIN winners USING (crawl)
GROUP BY crawl"""
