"""DuckDB reference SQL for the export content queries."""

from crawlsieve.plans.inputs import CURRENT_CRAWL, PREVIOUS_CRAWL
from crawlsieve.plans.inputs_sql import (
    FETCHED_FILTER,
    HTML_FILTER,
    PARSED_LINES_CTE,
    LATEST_RECORDS_CTE,
    LATEST_PER_CRAWL_CTE,
    WRITABLE_FILTER,
)

FILTER_FUNNEL = f"""WITH {LATEST_PER_CRAWL_CTE}
SELECT crawl, count(*) AS captures,
       count(*) FILTER (subset = 'warc') AS in_subset,
       count(*) FILTER ({FETCHED_FILTER}) AS status_ok,
       count(*) FILTER ({HTML_FILTER}) AS html,
       count(digest) FILTER ({HTML_FILTER}) AS with_digest,
       count(digest) FILTER ({HTML_FILTER} AND url IS NOT NULL) AS with_url,
       (SELECT count(*) FROM qualifying q WHERE q.crawl = r.crawl) AS listed,
       (SELECT count(*) FROM winners w WHERE w.crawl = r.crawl) AS winners,
       (SELECT count(*) FROM winners w WHERE w.crawl = r.crawl AND {WRITABLE_FILTER}) AS written
FROM records r GROUP BY crawl"""

OUTCOME_PER_DOMAIN = f"""WITH {LATEST_RECORDS_CTE},
won AS (SELECT domain, count(*) FILTER ({WRITABLE_FILTER}) AS written FROM winners GROUP BY domain)
SELECT domain, count(crawl) AS captures, coalesce(written, 0) AS records,
       CASE WHEN count(crawl) = 0 THEN 'captured'
            WHEN count(*) FILTER (subset = 'warc') = 0 THEN 'in_subset'
            WHEN count(*) FILTER ({FETCHED_FILTER}) = 0 THEN 'status_ok'
            WHEN count(*) FILTER ({HTML_FILTER}) = 0 THEN 'type_ok'
            WHEN count(digest) FILTER ({HTML_FILTER}) = 0 THEN 'with_digest'
            WHEN count(digest) FILTER ({HTML_FILTER} AND url IS NOT NULL) = 0 THEN 'with_url'
            WHEN written IS NULL THEN 'winners' WHEN written = 0 THEN 'written' END AS lost_at
FROM listed LEFT JOIN won USING (domain)
LEFT JOIN (SELECT * FROM records WHERE crawl = '{CURRENT_CRAWL}') USING (domain)
GROUP BY domain, written"""

UNDELIVERED_PER_CRAWL = f"""WITH {LATEST_PER_CRAWL_CTE}, {PARSED_LINES_CTE},
marked AS (
    SELECT crawl, count(*) OVER (PARTITION BY digest) AS crawls,
           NOT EXISTS (SELECT * FROM parsed_lines p WHERE p.digest = w.digest) AS is_new
    FROM winners w)
SELECT crawl, count(*) AS digests, count(*) FILTER (is_new) AS undelivered,
       count(*) FILTER (is_new AND crawls = 1) AS only_here
FROM marked GROUP BY crawl"""

RANKS_PER_DIGEST = f"""WITH {LATEST_RECORDS_CTE}
SELECT digest, rn, url, fetch_time, filename, record_offset,
       first_value(url) OVER (PARTITION BY digest ORDER BY rn) AS kept_url
FROM qualifying"""

PAGES_PER_DOMAIN = f"""WITH {LATEST_RECORDS_CTE}
SELECT domain, count(*) AS pages, count(DISTINCT url) AS urls,
       sum(greatest(record_length, 0))::BIGINT AS record_bytes
FROM winners GROUP BY domain"""

PAGE_PERCENTILES = f"""WITH {LATEST_RECORDS_CTE},
counts AS (
    SELECT count(*) AS size, row_number() OVER (ORDER BY count(*)) AS place, count(*) OVER () AS n
    FROM winners GROUP BY domain)
SELECT count(*) AS domains, coalesce(sum(size), 0)::BIGINT AS pages,
       min(size) FILTER (place = (50 * n + 99) // 100) AS p50,
       min(size) FILTER (place = (90 * n + 99) // 100) AS p90,
       min(size) FILTER (place = (99 * n + 99) // 100) AS p99,
       max(size) AS max_pages
FROM counts"""

LANGUAGES_PER_DOMAIN = f"""WITH {LATEST_RECORDS_CTE},
coded AS (
    SELECT domain, count(*) OVER (PARTITION BY domain) AS total,
           coalesce(nullif([lower(trim(c, ' ')) FOR c IN string_split(languages, ',')
                            IF trim(c, ' ') <> ''], []), ['unknown']) AS codes
    FROM winners)
SELECT domain, language, count(*) AS pages, count(*) FILTER (language = codes[1]) AS primary_pages,
       count(*) / min(total) AS share
FROM (SELECT *, unnest(list_distinct(codes)) AS language FROM coded) GROUP BY domain, language"""

DEDUP_LOSS_PER_DOMAIN = f"""WITH {LATEST_RECORDS_CTE}
SELECT domain, count(*) AS captures, count(DISTINCT digest) AS digests,
       count(*) FILTER (rn = 1) AS won, digests - won AS lost, won = 0 AS vanished
FROM qualifying GROUP BY domain"""

CHANGES_BETWEEN_CRAWLS = f"""WITH {LATEST_PER_CRAWL_CTE}
SELECT digest,
       CASE WHEN o.url IS NULL THEN 'added' WHEN n.url IS NULL THEN 'dropped'
            WHEN o.url <> n.url THEN 'moved' ELSE 'kept' END AS change,
       o.url AS old_url, n.url AS new_url
FROM (SELECT * FROM winners WHERE crawl = '{PREVIOUS_CRAWL}') o
FULL JOIN (SELECT * FROM winners WHERE crawl = '{CURRENT_CRAWL}') n USING (digest)"""
