"""DuckDB reference SQL for the domain list queries."""

from crawlsieve.plans.inputs import CURRENT_CRAWL
from crawlsieve.plans.inputs_sql import HTML_FILTER, LISTED_DOMAINS_CTE, RECORDS_CTE
from crawlsieve.plans.links_sql import HOST_EDGES

FILE_ENTRIES_CTE = r"""file_entries AS (
    SELECT file_name,
           CASE WHEN line LIKE '"%'
                THEN regexp_replace(regexp_extract(line, '^"((?:[^"\\]|\\.)*)"', 1),
                                    '\\(["\\])', '\1', 'g')
                ELSE split_part(line, ',', 1) END AS domain
    FROM (SELECT file_name, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line
          FROM domain_files))"""

UPLOADED_ENTRIES = r"""
SELECT domain, count(*) AS entries FROM domain_list
WHERE regexp_matches(domain, '[^ \t]') AND NOT regexp_matches(domain, '[\r\n]')
GROUP BY domain"""

ENTRIES_PER_FILE = rf"""WITH {FILE_ENTRIES_CTE}
SELECT file_name, domain, count(*) AS entries FROM file_entries
WHERE regexp_matches(domain, '[^ \t]') GROUP BY ALL"""

NORMALIZED_ENTRIES = f"""WITH {LISTED_DOMAINS_CTE}
SELECT typed AS domain, entries.domain AS domain_norm FROM entries"""

ENTRY_VERDICTS = f"""WITH {RECORDS_CTE}, {LISTED_DOMAINS_CTE},
judged AS (
    SELECT domain, count(*) AS entries,
           CASE WHEN domain IN (SELECT domain FROM records) THEN 'matched'
                WHEN domain IN (SELECT host FROM records) THEN 'subdomain'
                WHEN NOT regexp_full_match(domain, '[a-z0-9-]+([.][a-z0-9-]+)+') THEN 'malformed'
                ELSE 'uncrawled' END AS verdict
    FROM entries GROUP BY domain)
SELECT *, CASE WHEN verdict = 'subdomain'
               THEN (SELECT min(r.domain) FROM records r WHERE r.host = judged.domain)
          END AS suggested_domain
FROM judged"""

LINKED_UNLISTED_DOMAINS = f"""WITH {RECORDS_CTE}, {LISTED_DOMAINS_CTE},
owners AS (SELECT lower(host) AS host, min(lower(domain)) AS domain FROM records GROUP BY 1)
SELECT t.domain, count(DISTINCT s.domain) AS linking_domains,
       (SELECT count(*) FROM records r WHERE r.domain = t.domain AND {HTML_FILTER}) AS html_captures
FROM ({HOST_EDGES}) JOIN owners s ON s.host = src_host JOIN owners t ON t.host = dst_host
WHERE s.domain IN (SELECT domain FROM listed) AND t.domain NOT IN (SELECT domain FROM listed)
GROUP BY t.domain"""

PARKED_DOMAINS = f"""WITH {RECORDS_CTE}, {LISTED_DOMAINS_CTE},
served AS (
    SELECT domain, count(DISTINCT domain) OVER (PARTITION BY digest) AS holders FROM records
    WHERE {HTML_FILTER} AND crawl = '{CURRENT_CRAWL}' AND digest <> '')
SELECT domain, count(*) AS captures, count(*) FILTER (holders >= 10) AS stock_captures,
       stock_captures / count(*) AS share
FROM served JOIN listed USING (domain) GROUP BY domain HAVING share >= 0.5"""
