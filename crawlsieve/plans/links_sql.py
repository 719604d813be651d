"""DuckDB reference SQL for the host link graph queries."""

from crawlsieve.plans.inputs_sql import METADATA_CTE, extract_host

_HOST_LINKS_CTE = f"""{METADATA_CTE},
host_links AS (
    SELECT url, host AS src_host, link.text AS text,
           CASE WHEN regexp_matches(link.url, '(?i)^(https?:)?//') THEN {extract_host("link.url")}
                WHEN NOT regexp_matches(link.url, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN host
           END AS dst_host
    FROM (SELECT url, host, unnest(links) AS link FROM metadata)
    WHERE host IS NOT NULL AND dst_host IS NOT NULL)"""

HOST_EDGES = f"""WITH {_HOST_LINKS_CTE}
SELECT src_host, dst_host, count(*) AS links, count(DISTINCT url) AS pages
FROM host_links GROUP BY ALL"""

TOP_ANCHORS = rf"""WITH {_HOST_LINKS_CTE},
used AS (
    SELECT dst_host, trim(regexp_replace(lower(text), '[ \t\r\n]+', ' ', 'g'), ' ') AS anchor,
           count(DISTINCT src_host) AS source_hosts, count(*) AS links
    FROM host_links WHERE src_host <> dst_host AND anchor <> '' GROUP BY ALL)
SELECT dst_host,
       (row_number() OVER (PARTITION BY dst_host
                           ORDER BY source_hosts DESC, links DESC, anchor))::INT AS position,
       anchor, source_hosts, links
FROM used QUALIFY position <= 3"""

HOST_PAGERANK = f"""WITH RECURSIVE {_HOST_LINKS_CTE},
edges AS MATERIALIZED (
    SELECT DISTINCT src_host, dst_host FROM host_links WHERE src_host <> dst_host),
nodes AS MATERIALIZED (
    SELECT host, count(*) FILTER (NOT sends) AS in_degree, count(*) FILTER (sends) AS out_degree,
           count(*) OVER () AS n
    FROM (SELECT src_host AS host, true AS sends FROM edges
          UNION ALL SELECT dst_host, false FROM edges)
    GROUP BY host),
ranks(step, host, out_degree, score) AS (
    SELECT 0, host, out_degree, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, host, out_degree,
           0.15 / count(*) OVER () + 0.85 * (coalesce(inflow, 0)
               + coalesce(sum(score) FILTER (out_degree = 0) OVER (), 0) / count(*) OVER ())
    FROM ranks
    LEFT JOIN (SELECT dst_host AS host, sum(score / out_degree) AS inflow
               FROM ranks JOIN edges ON src_host = ranks.host GROUP BY dst_host) USING (host)
    WHERE step < 20)
SELECT host, in_degree, nodes.out_degree, score
FROM nodes JOIN ranks USING (host) WHERE step = 20"""
