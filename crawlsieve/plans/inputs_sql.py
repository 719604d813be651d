"""Common table expressions (CTEs) and helpers shared by the DuckDB reference SQL."""

from crawlsieve.plans.inputs import CURRENT_CRAWL

WHITESPACE_CHARS = "(' ' || chr(9) || chr(13) || chr(10))"
DEDUP_ORDER = (
    "fetch_time DESC NULLS LAST, url, filename NULLS LAST, record_offset NULLS LAST"
)
LATEST_RECORD_COLUMNS = (
    "digest, domain, url, fetch_time, filename, record_offset, record_length"
)
FETCHED_FILTER = "subset = 'warc' AND status = 200"
HTML_FILTER = f"{FETCHED_FILTER} AND mime_detected = 'text/html'"
WRITABLE_FILTER = """urlkey IS NOT NULL AND fetch_time IS NOT NULL AND filename IS NOT NULL
    AND record_offset IS NOT NULL AND record_length IS NOT NULL"""

RECORDS_CTE = """records AS (
    SELECT crawl, subset, url_host_registered_domain AS domain, url_host_name AS host,
           url_surtkey AS urlkey, url, url_path, fetch_time, fetch_status::INT AS status,
           content_digest AS digest, content_mime_type AS mime,
           content_mime_detected AS mime_detected, content_charset AS encoding,
           content_languages AS languages, warc_filename AS filename,
           warc_record_offset::BIGINT AS record_offset, warc_record_length::BIGINT AS record_length
    FROM captures)"""


def normalize_entry(expr: str) -> str:
    """Return SQL that normalizes a domain list entry for matching."""
    return f"regexp_replace(lower(trim({expr}, {WHITESPACE_CHARS})), '^www[.]', '')"


LISTED_DOMAINS_CTE = f"""entries AS (
    SELECT domain AS typed, {normalize_entry("domain")} AS domain
    FROM domain_list WHERE trim(domain_list.domain, {WHITESPACE_CHARS}) <> ''),
listed AS (SELECT DISTINCT domain FROM entries)"""


def build_latest_records_cte(condition: str, per: str = "digest") -> str:
    """Build the ``records``, ``listed``, ``qualifying`` (ranked) and ``winners`` (latest) CTEs."""
    return f"""{RECORDS_CTE}, {LISTED_DOMAINS_CTE},
qualifying AS (
    SELECT *, row_number() OVER (PARTITION BY {per} ORDER BY {DEDUP_ORDER}) AS rn
    FROM records JOIN listed USING (domain)
    WHERE url IS NOT NULL AND digest IS NOT NULL AND {condition}),
winners AS (SELECT * FROM qualifying WHERE rn = 1)"""


LATEST_RECORDS_CTE = build_latest_records_cte(
    f"{HTML_FILTER} AND crawl = '{CURRENT_CRAWL}'"
)
LATEST_PER_CRAWL_CTE = build_latest_records_cte(HTML_FILTER, per="crawl, digest")


def parse_integer(expr: str) -> str:
    """Return SQL that casts a string of 1 to 18 digits to BIGINT, yielding null otherwise."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN ({expr})::BIGINT END"


def parse_utc_timestamp(expr: str, fmt: str) -> str:
    """Return SQL that parses a UTC timestamp, yielding null unless it matches ``fmt`` exactly."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = ({expr}) THEN timezone('UTC', {parsed}) END"


def format_utc_timestamp(expr: str, fmt: str) -> str:
    """Return SQL that formats a timestamp as a UTC string."""
    return f"strftime(timezone('UTC', {expr}), '{fmt}')"


def extract_host(expr: str) -> str:
    """Return SQL that extracts the lowercase host from a URL, yielding null if there is none."""
    pattern = "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
    return f"nullif(lower(regexp_extract({expr}, '{pattern}', 1)), '')"


CDX_TIME_FORMAT = "%Y%m%d%H%M%S"
EXPORT_FOLDER_EXPR = "nullif(regexp_extract(object_key, '(?s)^.*?-cdx-json/'), '')"

PARSED_LINES_CTE = f"""json_lines AS (
    SELECT *, CASE WHEN json_valid(line) AND ltrim(line, {WHITESPACE_CHARS}) LIKE '{{%' THEN line END AS j
    FROM export_lines),
parsed_lines AS (
    SELECT object_key, line_no, line, j IS NOT NULL AS well_formed, j ->> 'urlkey' AS urlkey,
           {parse_utc_timestamp("j ->> 'timestamp'", CDX_TIME_FORMAT)} AS fetch_time,
           j ->> 'url' AS url, j ->> 'mime' AS mime, j ->> 'mime-detected' AS mime_detected,
           {parse_integer("j ->> 'status'")} AS status, j ->> 'digest' AS digest,
           {parse_integer("j ->> 'length'")} AS record_length,
           {parse_integer("j ->> 'offset'")} AS record_offset,
           j ->> 'filename' AS filename, j ->> 'languages' AS languages,
           j ->> 'encoding' AS encoding
    FROM json_lines)"""

METADATA_CTE = f"""envelopes AS (
    SELECT j AS record_json, j -> 'Envelope' -> 'WARC-Header-Metadata' AS warc,
           j -> 'Envelope' -> 'Payload-Metadata' -> 'HTTP-Response-Metadata' AS http,
           j -> 'Envelope' -> 'Payload-Metadata' -> 'HTML-Metadata' AS html
    FROM (SELECT DISTINCT CASE WHEN json_valid(record_json) THEN record_json END AS j
          FROM wat_records)),
metadata AS (
    SELECT warc ->> 'WARC-Target-URI' AS url, warc ->> 'WARC-Record-ID' AS record_id,
           {parse_utc_timestamp("warc ->> 'WARC-Date'", "%Y-%m-%dT%H:%M:%SZ")} AS fetch_time,
           (http ->> 'Status-Code')::INT AS status, html ->> 'Title' AS title, record_json,
           list_sort([{{'name': e.key, 'value': e.value}}
                      FOR e IN map_entries((http -> 'Headers')::MAP(VARCHAR, VARCHAR))]) AS headers,
           from_json(html -> 'Meta', '[{{"name": "VARCHAR", "content": "VARCHAR"}}]') AS meta,
           from_json(html -> 'Links', '[{{"url": "VARCHAR", "text": "VARCHAR"}}]') AS links,
           json_type(html) = 'OBJECT' AS is_html, {extract_host("warc ->> 'WARC-Target-URI'")} AS host
    FROM envelopes WHERE (warc ->> 'WARC-Target-URI') IS NOT NULL)"""
