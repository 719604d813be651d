"""DuckDB reference SQL for the page metadata queries."""

from crawlsieve.plans.inputs import CURRENT_CRAWL
from crawlsieve.plans.inputs_sql import (
    WHITESPACE_CHARS,
    LISTED_DOMAINS_CTE,
    METADATA_CTE,
)

_LATEST_METADATA_CTE = f"""{METADATA_CTE},
newest AS (
    SELECT * FROM metadata WHERE host IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY url ORDER BY fetch_time DESC NULLS LAST, record_id NULLS LAST) = 1)"""

FLAT_METADATA = f"""WITH {METADATA_CTE}
SELECT url, record_id, fetch_time, status, title, headers, meta, links FROM metadata"""

HEADER_USAGE = f"""WITH {_LATEST_METADATA_CTE},
sent AS (
    SELECT url, host, lower(h.name) AS header, min(h.value) AS value
    FROM (SELECT url, host, unnest(headers) AS h FROM newest)
    WHERE h.value IS NOT NULL GROUP BY ALL)
SELECT header, count(*) AS pages, count(DISTINCT host) AS hosts,
       count(*) / (SELECT count(*) FROM newest) AS share,
       first(value ORDER BY uses DESC, value) AS top_value, max(uses) AS top_value_pages
FROM (SELECT *, count(*) OVER (PARTITION BY header, value) AS uses FROM sent) GROUP BY header"""

METADATA_ISSUES_PER_HOST = f"""WITH {_LATEST_METADATA_CTE},
cleaned AS (
    SELECT host, nullif(lower(trim(title, {WHITESPACE_CHARS})), '') AS title,
           [t FOR t IN meta IF lower(trim(t.name, {WHITESPACE_CHARS})) = 'description'
                            AND trim(t.content, {WHITESPACE_CHARS}) <> ''] AS descriptions,
           [t FOR t IN meta IF lower(trim(t.name, {WHITESPACE_CHARS})) = 'robots'
                            AND contains(lower(t.content), 'noindex')] AS refusals
    FROM newest WHERE status = 200 AND is_html)
SELECT host, count(*) AS pages, count(*) - count(title) AS missing_title,
       count(title) FILTER (uses > 1) AS duplicate_title,
       count(*) FILTER (coalesce(len(descriptions), 0) = 0) AS missing_description,
       count(*) FILTER (len(refusals) > 0) AS noindex
FROM (SELECT *, count(*) OVER (PARTITION BY host, title) AS uses FROM cleaned) GROUP BY host"""

SITES_WITH_HOME_PAGES = f"""WITH {LISTED_DOMAINS_CTE}, {METADATA_CTE},
sites AS (
    SELECT domain, count(DISTINCT url) AS urls, count(DISTINCT url_host_name) AS hosts,
           min(url) FILTER (url_path = '/' AND coalesce(url_query, '') = ''
                            AND url_host_name IN (domain, 'www.' || domain)) AS home_url
    FROM captures JOIN listed ON url_host_registered_domain = domain
    WHERE crawl = '{CURRENT_CRAWL}' AND subset = 'warc' AND fetch_status = 200
      AND content_mime_detected = 'text/html' AND url IS NOT NULL
    GROUP BY domain),
homes AS (
    SELECT url AS home_url, title,
           [t.content FOR t IN meta
            IF lower(t.name) = 'description' AND t.content IS NOT NULL][1] AS description,
           list_min([h.value FOR h IN headers IF lower(h.name) = 'server']) AS server
    FROM metadata WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY url
        ORDER BY fetch_time DESC NULLS LAST, record_id NULLS LAST, record_json) = 1)
SELECT domain, urls, hosts, home_url, title, description, server
FROM sites LEFT JOIN homes USING (home_url)"""
