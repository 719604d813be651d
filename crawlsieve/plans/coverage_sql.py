"""DuckDB reference SQL for the coverage queries."""

from crawlsieve.plans.index_sql import TYPED_CLASSIC_LINES
from crawlsieve.plans.inputs_sql import (
    FETCHED_FILTER,
    HTML_FILTER,
    LISTED_DOMAINS_CTE,
    DEDUP_ORDER,
    RECORDS_CTE,
    LATEST_RECORD_COLUMNS,
    WRITABLE_FILTER,
)

_VISITS_CTE = f"""{RECORDS_CTE},
visits AS (
    SELECT *, (digest <> lag(digest) OVER (PARTITION BY url ORDER BY fetch_time, digest)) AS changed
    FROM (SELECT DISTINCT url, fetch_time, digest FROM records
          WHERE status = 200 AND url IS NOT NULL AND fetch_time IS NOT NULL
            AND digest IS NOT NULL))"""

CRAWLS_PER_URL = f"""WITH {RECORDS_CTE}, {LISTED_DOMAINS_CTE}
SELECT url, count(DISTINCT crawl) AS crawls_seen, min(crawl) AS first_crawl,
       max(crawl) AS last_crawl,
       count(DISTINCT crawl) = (SELECT count(DISTINCT crawl) FROM captures) AS in_all
FROM records JOIN listed USING (domain) WHERE subset = 'warc' AND url IS NOT NULL GROUP BY url"""

MISSED_CRAWLS = f"""WITH {RECORDS_CTE}, {LISTED_DOMAINS_CTE},
expected AS (
    SELECT domain, unnest((SELECT list(crawl) FROM crawls WHERE published_at IS NOT NULL)) AS crawl
    FROM listed)
SELECT domain, e.crawl, max(r.crawl) FILTER (r.crawl < e.crawl) AS last_seen_crawl,
       count(r.crawl) > 0 AS ever_captured
FROM expected e LEFT JOIN (SELECT DISTINCT domain, crawl FROM records) r USING (domain)
GROUP BY domain, e.crawl HAVING count(*) FILTER (r.crawl = e.crawl) = 0"""

URL_TURNOVER = f"""WITH {RECORDS_CTE}, {LISTED_DOMAINS_CTE},
calendar AS (
    SELECT crawl, lead(crawl) OVER (ORDER BY crawl) AS next_crawl
    FROM (SELECT DISTINCT crawl FROM captures)),
present AS (
    SELECT domain, crawl, url, crawl = min(crawl) OVER (PARTITION BY domain, url) AS is_first
    FROM (SELECT DISTINCT domain, crawl, url FROM records JOIN listed USING (domain)
          WHERE {FETCHED_FILTER} AND url IS NOT NULL)),
carried AS (
    SELECT domain, next_crawl AS crawl, url FROM present JOIN calendar USING (crawl)
    WHERE next_crawl IS NOT NULL)
SELECT domain, crawl, count(p.url) AS urls, count(*) FILTER (p.url = c.url) AS kept,
       count(*) FILTER (c.url IS NULL) AS gained, count(*) FILTER (p.url IS NULL) AS lost,
       count(*) FILTER (is_first) AS first_seen
FROM present p FULL JOIN carried c USING (domain, crawl, url) GROUP BY ALL"""

OVERLAP_PER_CRAWL_PAIR = f"""WITH {RECORDS_CTE},
sets AS (
    SELECT crawl, coalesce(list_distinct(list(url) FILTER ({FETCHED_FILTER})), []) AS urls,
           coalesce(list_distinct(list(digest) FILTER ({FETCHED_FILTER})), []) AS digests
    FROM records GROUP BY crawl)
SELECT a.crawl AS crawl_a, b.crawl AS crawl_b,
       len(list_intersect(a.urls, b.urls)) AS shared_urls,
       len(list_intersect(a.digests, b.digests)) AS shared_digests,
       shared_urls / nullif(len(list_distinct(a.urls || b.urls)), 0) AS url_jaccard,
       shared_digests / nullif(len(list_distinct(a.digests || b.digests)), 0) AS digest_jaccard
FROM sets a JOIN sets b ON a.crawl < b.crawl"""

PAGES_PER_DIRECTORY = f"""WITH {RECORDS_CTE},
paths AS (
    SELECT DISTINCT host, string_split(url_path, '/') AS parts FROM records
    WHERE {FETCHED_FILTER} AND host IS NOT NULL AND starts_with(url_path, '/'))
SELECT host,
       list_aggregate([part || '/' FOR part IN parts[:slashes]], 'string_agg', '') AS directory,
       (slashes - 1)::INT AS depth, count(*) AS pages,
       count(*) FILTER (slashes = len(parts) - 1) AS direct_pages
FROM (SELECT *, unnest(range(1, len(parts))) AS slashes FROM paths) GROUP BY ALL"""

VISITS_PER_URL = f"""WITH {_VISITS_CTE}
SELECT url, count(*) AS captures, count(DISTINCT digest) AS versions,
       count(*) FILTER (changed) AS changes,
       (epoch_us(max(fetch_time)) - epoch_us(min(fetch_time))) / 1e6 / nullif(count(*) - 1, 0)
           AS mean_gap_s
FROM visits GROUP BY url"""

VERSIONS_PER_URL = f"""WITH {_VISITS_CTE}
SELECT url, version, digest, count(*) AS visits, min(fetch_time) AS valid_from,
       max(fetch_time) AS last_seen,
       lead(min(fetch_time)) OVER (PARTITION BY url ORDER BY version) AS valid_to
FROM (SELECT *, 1 + count(*) FILTER (changed)
                    OVER (PARTITION BY url ORDER BY fetch_time, digest) AS version
      FROM visits)
GROUP BY url, version, digest"""

SESSIONS_PER_HOST = f"""WITH {RECORDS_CTE},
fetches AS (
    SELECT *, epoch_us(fetch_time)
              - lag(epoch_us(fetch_time)) OVER (PARTITION BY host ORDER BY fetch_time) AS pause
    FROM (SELECT DISTINCT host, url, fetch_time FROM records
          WHERE host IS NOT NULL AND url IS NOT NULL AND fetch_time IS NOT NULL))
SELECT host, min(fetch_time) AS session_start, max(fetch_time) AS session_end, count(*) AS fetches,
       count(DISTINCT url) AS urls
FROM (SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY host ORDER BY fetch_time) AS n
      FROM fetches)
GROUP BY host, n"""

ROBOTS_STATUS_PER_CRAWL = f"""WITH {RECORDS_CTE}, {LISTED_DOMAINS_CTE},
visits AS (
    SELECT domain, host, crawl, count(*) AS captures, count(*) FILTER ({FETCHED_FILTER}) AS pages,
           first(status ORDER BY fetch_time DESC NULLS LAST, status DESC)
               FILTER (url_path = '/robots.txt' AND status IS NOT NULL) AS robots_status
    FROM records JOIN listed USING (domain) WHERE host IS NOT NULL GROUP BY domain, host, crawl),
calendar AS (
    SELECT crawl FROM records UNION SELECT crawl FROM crawls WHERE published_at IS NOT NULL)
SELECT domain, host, c.crawl,
       coalesce(max(v.captures) FILTER (v.crawl = c.crawl), 0) AS captures,
       coalesce(max(v.pages) FILTER (v.crawl = c.crawl), 0) AS pages,
       max(v.robots_status) FILTER (v.crawl = c.crawl) AS robots_status,
       arg_max(v.robots_status, v.crawl) AS last_robots_status
FROM visits v JOIN calendar c ON v.crawl <= c.crawl GROUP BY domain, host, c.crawl"""

LAST_GOOD_CAPTURES = f"""WITH {RECORDS_CTE}, {LISTED_DOMAINS_CTE},
own AS (SELECT * FROM records JOIN listed USING (domain)),
gone AS (
    SELECT url, max(fetch_time) FILTER (status IN (404, 410)) AS gone_at FROM own
    GROUP BY url HAVING gone_at > max(fetch_time) FILTER (status < 400))
SELECT {LATEST_RECORD_COLUMNS}, crawl, gone_at FROM own JOIN gone USING (url)
WHERE {HTML_FILTER} AND digest IS NOT NULL AND {WRITABLE_FILTER}
QUALIFY row_number() OVER (PARTITION BY url ORDER BY {DEDUP_ORDER}, digest) = 1"""

_LATEST_PER_URLKEY = """urlkey IS NOT NULL AND digest IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY urlkey ORDER BY fetch_time DESC, digest) = 1"""

RECAPTURE_OUTCOMES = f"""WITH {RECORDS_CTE},
o AS (SELECT * FROM ({TYPED_CLASSIC_LINES}) WHERE status = 200 AND {_LATEST_PER_URLKEY}),
n AS (SELECT * FROM records WHERE {FETCHED_FILTER} AND {_LATEST_PER_URLKEY})
SELECT urlkey,
       CASE WHEN n.digest IS NULL THEN 'not_recaptured' WHEN n.digest = o.digest THEN 'unchanged'
            ELSE 'changed' END AS fate,
       o.fetch_time AS old_fetch_time, n.fetch_time AS new_fetch_time
FROM o LEFT JOIN n USING (urlkey)"""
