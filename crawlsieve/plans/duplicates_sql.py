"""DuckDB reference SQL for the duplicate content queries."""

from crawlsieve.plans.inputs_sql import HTML_FILTER, RECORDS_CTE

_DOMAIN_DIGESTS_CTE = f"""{RECORDS_CTE},
served AS (SELECT * FROM records WHERE {HTML_FILTER} AND domain IS NOT NULL AND digest <> ''),
holdings AS (SELECT DISTINCT domain, digest FROM served)"""

SHARED_DIGESTS = f"""WITH {_DOMAIN_DIGESTS_CTE}
SELECT digest, count(DISTINCT domain) AS domains, count(DISTINCT url) AS urls,
       first(domain ORDER BY fetch_time NULLS LAST, domain) AS first_domain,
       min(fetch_time) AS first_seen
FROM served GROUP BY digest HAVING domains > 1"""

MIRROR_PAIRS = f"""WITH {_DOMAIN_DIGESTS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY domain) AS size FROM holdings)
SELECT a.domain AS domain_a, b.domain AS domain_b, a.size AS digests_a, b.size AS digests_b,
       count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.digest = b.digest AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.size, b.size
HAVING shared >= 3 AND 4 * shared >= a.size + b.size - shared"""

CONTENT_CLUSTERS = f"""WITH RECURSIVE {_DOMAIN_DIGESTS_CTE},
stars AS (SELECT DISTINCT domain, min(domain) OVER (PARTITION BY digest) AS hub FROM holdings),
ties AS (SELECT domain AS a, hub AS b FROM stars UNION SELECT hub, domain FROM stars),
reach(domain, origin) AS (
    SELECT DISTINCT domain, domain FROM holdings
    UNION SELECT b, origin FROM reach JOIN ties ON a = domain WHERE origin < b)
SELECT domain, min(origin) AS cluster, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY domain"""

EFFECT_PER_PARAMETER = """WITH pages AS (
    SELECT crawl, url_host_name AS host, url_path AS path,
           list_sort(list_distinct(regexp_extract_all(coalesce(url_query, ''), '[^&]+'))) AS pairs,
           first(content_digest ORDER BY fetch_time DESC NULLS LAST, content_digest) AS digest
    FROM captures WHERE subset = 'warc' AND fetch_status = 200 AND content_digest <> ''
    GROUP BY ALL),
shortened AS (
    SELECT crawl, host, path, digest, split_part(pair, '=', 1) AS parameter,
           [other FOR other IN p.pairs IF other <> pair] AS pairs
    FROM (SELECT *, unnest(pairs) AS pair FROM pages) p)
SELECT host, parameter, count(*) AS compared, count(*) FILTER (s.digest = b.digest) AS unchanged,
       unchanged / compared AS share
FROM shortened s JOIN pages b USING (crawl, host, path, pairs) GROUP BY host, parameter"""
