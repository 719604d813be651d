"""DuckDB reference SQL for the index queries."""

from crawlsieve.plans.inputs_sql import (
    CDX_TIME_FORMAT,
    FETCHED_FILTER,
    LISTED_DOMAINS_CTE,
    DEDUP_ORDER,
    RECORDS_CTE,
    parse_utc_timestamp,
    format_utc_timestamp,
    parse_integer,
)

PARTITION_SUMMARIES = f"""WITH {RECORDS_CTE}
SELECT crawl, subset, count(*) AS captures, count(DISTINCT domain) AS domains,
       min(fetch_time) AS first_fetch, max(fetch_time) AS last_fetch
FROM records GROUP BY ALL"""

LISTED_CAPTURES = f"""WITH {RECORDS_CTE}, {LISTED_DOMAINS_CTE}
SELECT crawl, subset, domain, host, url, fetch_time, status, digest
FROM records JOIN listed USING (domain)"""

LISTED_CAPTURES_PER_PARTITION = f"""WITH {RECORDS_CTE}, {LISTED_DOMAINS_CTE}
SELECT crawl, subset, count(*) AS captures, count(DISTINCT domain) AS domains,
       count(*) FILTER (status = 200) AS fetched
FROM records JOIN listed USING (domain) GROUP BY ALL ORDER BY crawl DESC, subset LIMIT 100"""

CAPTURES_PER_VERDICT = f"""WITH {RECORDS_CTE}
SELECT crawl,
       CASE WHEN url IS NULL OR urlkey IS NULL OR fetch_time IS NULL OR coalesce(digest, '') = ''
                THEN 'missing_field'
            WHEN filename IS NULL OR coalesce(record_offset, -1) < 0
                OR coalesce(record_length, 0) < 1 THEN 'bad_location'
            WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN mime_detected IS DISTINCT FROM 'text/html' THEN 'not_html'
            WHEN record_length < 500 THEN 'too_short'
            WHEN record_length > 50000 THEN 'too_long' ELSE 'valid' END AS verdict,
       count(*) AS captures, sum(greatest(record_length, 0))::BIGINT AS record_bytes
FROM records GROUP BY ALL"""

CRAWL_PROFILE_ROLLUP = f"""WITH {RECORDS_CTE},
classed AS (
    SELECT *, CASE WHEN status BETWEEN 200 AND 599 THEN (status // 100) || 'xx'
                   ELSE 'other' END AS status_class
    FROM records)
SELECT (3 - grouping(c.crawl) - grouping(c.subset) - grouping(c.status_class))::INT AS level,
       coalesce(c.crawl, '(all)') AS crawl, coalesce(c.subset, '(all)') AS subset,
       coalesce(c.status_class, '(all)') AS status_class, count(*) AS captures,
       count(DISTINCT url) AS urls, count(DISTINCT domain) AS domains,
       count(DISTINCT digest) AS digests, count(*) - count(digest) AS missing_digests,
       coalesce(sum(greatest(record_length, 0)), 0)::BIGINT AS record_bytes
FROM classed c GROUP BY ROLLUP (c.crawl, c.subset, c.status_class)"""

MIME_MISMATCHES = f"""WITH {RECORDS_CTE},
cleaned AS (
    SELECT coalesce(nullif(lower(trim(split_part(mime, ';', 1), ' ')), ''), '(none)') AS declared,
           coalesce(nullif(lower(trim(split_part(mime_detected, ';', 1), ' ')), ''), '(none)')
               AS detected,
           domain
    FROM records WHERE status = 200)
SELECT declared, detected, count(*) AS captures, count(DISTINCT domain) AS domains,
       declared = detected AS agree, count(*) / sum(count(*)) OVER (PARTITION BY detected) AS share
FROM cleaned GROUP BY declared, detected"""

CLASSIC_LINES = f"""WITH {RECORDS_CTE}
SELECT crawl, array_to_string(
    [replace(replace(replace(replace(coalesce(nullif(field, ''), '-'),
                                     ' ', '%20'), chr(9), '%09'), chr(13), '%0D'), chr(10), '%0A')
     FOR field IN [urlkey, {format_utc_timestamp("fetch_time", CDX_TIME_FORMAT)}, url, mime, status::VARCHAR, digest,
                   record_length::VARCHAR, record_offset::VARCHAR, filename]], ' ') AS line
FROM records"""

TYPED_CLASSIC_LINES = f"""
SELECT cdx_filename, line_no, f[1] AS urlkey, {parse_utc_timestamp("f[2]", CDX_TIME_FORMAT)} AS fetch_time,
       f[3] AS url, f[4] AS mime, {parse_integer("f[5]")} AS status,
       regexp_replace(f[6], '^sha1:', '') AS digest, {parse_integer("f[7]")} AS record_length,
       {parse_integer("f[8]")} AS record_offset, f[9] AS filename
FROM (SELECT *, [nullif(nullif(field, '-'), '') FOR field IN string_split(line, ' ')] AS f
      FROM classic_lines WHERE NOT starts_with(line, ' CDX'))
WHERE len(f) = 9"""

CLOSEST_CAPTURES = f"""WITH {RECORDS_CTE}
SELECT lookup_id, crawl, url, fetch_time, filename, record_offset, record_length
FROM url_lookups
LEFT JOIN (SELECT * FROM records WHERE {FETCHED_FILTER} AND fetch_time IS NOT NULL) USING (urlkey)
WHERE match_type = 'exact'
QUALIFY row_number() OVER (
    PARTITION BY lookup_id
    ORDER BY abs(epoch_us(fetch_time) - epoch_us(wanted_at)), {DEDUP_ORDER}, crawl,
             record_length) = 1"""

TOTALS_PER_PREFIX = f"""WITH {RECORDS_CTE}
SELECT lookup_id, count(r.urlkey) AS captures, count(DISTINCT r.urlkey) AS urlkeys,
       max(fetch_time) AS last_fetch
FROM url_lookups l
LEFT JOIN (SELECT * FROM records WHERE {FETCHED_FILTER}) r ON starts_with(r.urlkey, nullif(l.urlkey, ''))
WHERE match_type = 'prefix' GROUP BY lookup_id"""
