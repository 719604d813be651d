"""Brute-force, single-machine reference implementations of queries not expressible in SQL."""

import html
import json
import math
import re
import zlib
from collections import Counter, defaultdict, deque
from contextlib import suppress
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import urlsplit

from crawlsieve.plans.exports_sql import CURRENT_CRAWL_LATEST_RECORDS
from crawlsieve.plans.inputs_sql import FETCHED_FILTER, DEDUP_ORDER, RECORDS_CTE
from crawlsieve.sources.ranges import LOCATION_COLUMNS
from tests.support.build import compute_digest, read_rows
from tests.support.compare import run_sql

URL_PARTS = re.compile(r"(?s)([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?")
NON_TEXT_HTML = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1>|\Z)")
TAG = re.compile(r"""<(/?[A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*)>""")
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


def resolve_url(base_url: str, link: str) -> str:
    """Resolve a link against a base URL per RFC 3986 section 5.2.2, dropping the fragment."""
    base_scheme, base_host, base_path, base_query = URL_PARTS.match(base_url).groups("")
    scheme, host, path, query = URL_PARTS.match(link).groups("")
    if scheme or host:
        return (scheme or base_scheme) + host + remove_dot_segments(path) + query
    if not path:
        return base_scheme + base_host + base_path + (query or base_query)
    if not path.startswith("/"):
        base_dir = (
            "/"
            if base_host and not base_path
            else base_path[: base_path.rfind("/") + 1]
        )
        path = base_dir + path
    return base_scheme + base_host + remove_dot_segments(path) + query


def remove_dot_segments(path: str) -> str:
    """Remove ``.`` and ``..`` segments from a path per RFC 3986 section 5.2.4."""
    segments = []
    while path:
        if path.startswith(("../", "./")):
            path = path.partition("/")[2]
        elif path == "/." or path.startswith("/./"):
            path = "/" + path[3:]
        elif path == "/.." or path.startswith("/../"):
            path, segments = "/" + path[4:], segments[:-1]
        elif path in (".", ".."):
            path = ""
        else:
            segments.append(re.match("/?[^/]*", path)[0])
            path = path[len(segments[-1]) :]
    return "".join(segments)


def parse_timestamp(text: str | None) -> datetime | None:
    with suppress(TypeError, ValueError):
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
    return None


def get_host(url: str) -> str | None:
    return urlsplit(url).hostname


def tokenize(text: str) -> list[str]:
    return [
        "".join(chars).lower()
        for is_letter, chars in groupby(text, str.isalpha)
        if is_letter
    ]


def get_latest_per_url(records: list[dict]) -> dict[str, dict]:
    def sort_key(record: dict) -> tuple:
        fetch_time = record["fetch_time"]
        return -fetch_time.timestamp() if fetch_time else math.inf, record["record_id"]

    return {
        record["url"]: record for record in sorted(records, key=sort_key, reverse=True)
    }


def get_latest_captures(data_dir: str) -> list[dict]:
    return run_sql(CURRENT_CRAWL_LATEST_RECORDS, data_dir).to_pylist()


def parse_record_at(data: bytes, offset: int) -> dict | None:
    header, separator, rest = data[offset:].partition(b"\r\n\r\n")
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines if ": " in line)
    length = fields.get("Content-Length", "")
    if (
        not separator
        or version != "WARC/1.0"
        or not length.isdigit()
        or len(rest) < int(length)
    ):
        return None
    return {
        "kind": fields.get("WARC-Type"),
        "url": fields.get("WARC-Target-URI"),
        "fetch_time": parse_timestamp(fields.get("WARC-Date")),
        "record_id": fields.get("WARC-Record-ID"),
        "block": rest[: int(length)],
        "size": len(header) + int(length) + 8,
    }


def parse_http_response(block: bytes) -> tuple:
    if not block.startswith(b"HTTP/"):
        return None, None, None
    header, body = block.split(b"\r\n\r\n", 1)
    status_line, *lines = header.decode().split("\r\n")
    pairs = [line.split(":", 1) for line in lines]
    return (
        int(status_line.split()[1]),
        [(n.lower(), v.strip(" ")) for n, v in pairs],
        body,
    )


def decompress_first_member(data: bytes) -> tuple[bytes, int] | None:
    decompressor = zlib.decompressobj(31)
    with suppress(zlib.error):
        content = decompressor.decompress(data)
        return (
            (content, len(data) - len(decompressor.unused_data))
            if decompressor.eof
            else None
        )
    return None


def archives(data_dir: str) -> dict[str, bytes]:
    return {
        row["warc_filename"]: row["content"]
        for row in read_rows(data_dir, "warc_files")
    }


def iter_responses(data_dir: str):
    for filename, content in archives(data_dir).items():
        offset = 0
        while (member := decompress_first_member(content[offset:])) and (
            record := parse_record_at(member[0], 0)
        ):
            if record["kind"] == "response":
                yield filename, offset, member[1], record, *parse_http_response(
                    record["block"]
                )
            offset += member[1]


def fetch(content: bytes, offset: int, length: int) -> tuple[bytes | None, str | None]:
    if offset < 0 or length < 1 or offset + length > len(content):
        return None, "bad_range"
    member = decompress_first_member(content[offset : offset + length])
    return (member[0], None) if member and member[1] == length else (None, "bad_gzip")


def read_text_records(data_dir: str) -> list[dict]:
    records = []
    for file in read_rows(data_dir, "wet_files"):
        offset = 0
        while record := parse_record_at(file["content"], offset):
            if record["kind"] == "conversion":
                location = {"filename": file["wet_filename"], "offset": offset}
                records.append(
                    record
                    | location
                    | {"text": record["block"].decode(errors="replace")}
                )
            offset += record["size"]
    return records


def metadata(data_dir: str) -> list[dict]:
    records = []
    for row in read_rows(data_dir, "wat_records"):
        with suppress(TypeError, ValueError, KeyError):
            envelope = json.loads(row["record_json"])["Envelope"]
            header = envelope["WARC-Header-Metadata"]
            payload = envelope.get("Payload-Metadata") or {}
            http = payload.get("HTTP-Response-Metadata") or {}
            page = payload.get("HTML-Metadata") or {}
            record = {
                "url": header["WARC-Target-URI"],
                "fetch_time": parse_timestamp(header.get("WARC-Date")),
                "record_id": header["WARC-Record-ID"],
                "status": http.get("Status-Code"),
                "headers": http.get("Headers") or {},
                "title": page.get("Title"),
                "links": [
                    link["url"]
                    for link in page.get("Links") or []
                    if link.get("url") is not None
                ],
            }
            records += [record] if record["url"] is not None else []
    return records


def warc_responses(data_dir: str):
    for filename, offset, _, record, status, headers, body in iter_responses(data_dir):
        names = sorted({name for name, _ in headers or []})
        merged_headers = [
            (name, ", ".join(v for n, v in headers if n == name)) for name in names
        ]
        record_key = record["url"], record["fetch_time"], record["record_id"]
        yield filename, offset, *record_key, status, (
            None if headers is None else merged_headers
        ), body


def warc_page_titles(data_dir: str):
    for filename, offset, _, record, status, headers, body in iter_responses(data_dir):
        content_type = next(
            (value.lower() for name, value in headers or [] if name == "content-type"),
            "",
        )
        if status != 200 or not content_type.startswith("text/html"):
            continue
        charset = "iso-8859-1" if "charset=iso-8859-1" in content_type else "utf-8"
        is_decoded, title = False, None
        with suppress(UnicodeDecodeError):
            match = re.search(
                r"(?is)<title(\s[^>]*)?>(.*?)</title>", body.decode(charset)
            )
            is_decoded = True
            title = match and re.sub("[ \t\r\n]+", " ", html.unescape(match[2])).strip(
                " "
            )
        yield filename, offset, record["url"], charset, is_decoded, title


def extract_meta_and_links(html_text: str) -> tuple[list, list]:
    meta_tags, links, in_link = [], [], False
    parts = TAG.split(NON_TEXT_HTML.sub("", html_text))
    for tag, attr_text, text in zip(
        map(str.lower, parts[1::3]), parts[2::3], parts[3::3]
    ):
        matches = ATTRIBUTE.findall(attr_text)[::-1]
        attrs = {key.lower(): html.unescape("".join(value)) for key, *value in matches}
        if tag == "meta" and "name" in attrs:
            meta_tags.append((attrs["name"], attrs.get("content")))
        if tag in ("a", "/a"):
            in_link = "href" in attrs
            links += [[attrs["href"], ""]] if in_link else []
        if in_link:
            links[-1][1] += html.unescape(text)
    return meta_tags, links


def warc_to_wat(data_dir: str):
    for filename, offset, _, record, status, headers, body in iter_responses(data_dir):
        if status is not None:
            content_type = next(
                (value.lower() for name, value in headers if name == "content-type"), ""
            )
            html_text = body.decode(
                "latin-1" if "charset=iso-8859-1" in content_type else "utf-8",
                "replace",
            )
            meta_and_links = (
                extract_meta_and_links(html_text)
                if content_type.startswith("text/html")
                else (None, None)
            )
            yield filename, offset, record["url"], status, *meta_and_links


def warc_index_check(data_dir: str):
    archive_entries = {
        (filename, offset): (length, None if body is None else compute_digest(body))
        for filename, offset, length, _, _, _, body in iter_responses(data_dir)
    }
    files = archives(data_dir)
    index_entries = defaultdict(set)
    for row in read_rows(data_dir, "captures"):
        if row["warc_filename"] in files and row["warc_record_offset"] is not None:
            index_entry = row["warc_record_length"], row["content_digest"]
            index_entries[row["warc_filename"], row["warc_record_offset"]].add(
                index_entry
            )
    for location in archive_entries.keys() | index_entries.keys():
        length, digest = archive_entries.get(location, (None, None))
        conditions = {
            "not_in_archive": location not in archive_entries,
            "not_indexed": not index_entries[location],
            "ok": digest is not None and (length, digest) in index_entries[location],
            "wrong_digest": any(
                length == indexed_length
                for indexed_length, _ in index_entries[location]
            ),
            "wrong_length": True,
        }
        yield *location, length, digest, next(
            name for name, is_met in conditions.items() if is_met
        )


def warc_range_fetch(data_dir: str):
    files = archives(data_dir)
    columns = ("warc_filename", "warc_record_offset", "warc_record_length")
    for location in {
        tuple(row[name] for name in columns) for row in read_rows(data_dir, "captures")
    }:
        if location[0] in files and None not in location:
            record, error = fetch(files[location[0]], *location[1:])
            yield *location, record, None if error else len(record), error


def download(
    files: dict[str, bytes], row: dict, exempt_digests=()
) -> tuple[str, bytes | None]:
    filename, *byte_range = location = [row[name] for name in LOCATION_COLUMNS]
    if None in location or filename not in files:
        return "no_location" if None in location else "no_file", None
    content, error = fetch(files[filename], *byte_range)
    if error == "bad_range":
        return error, None
    record = parse_record_at(content or b"", 0)
    body = (
        parse_http_response(record["block"])[2]
        if record and record["kind"] == "response"
        else None
    )
    if body is None or row["digest"] not in (compute_digest(body), *exempt_digests):
        return "bad_record" if body is None else "digest_mismatch", None
    return "ok", body


def targeted_page_download(data_dir: str):
    files = archives(data_dir)
    for row in get_latest_captures(data_dir):
        outcome, body = download(files, row)
        yield row["digest"], row["url"], outcome, body, (
            None if body is None else len(body)
        )


def page_download_fallbacks(data_dir: str):
    files = archives(data_dir)
    captures_by_digest = defaultdict(list)
    fetched_sql = (
        f"WITH {RECORDS_CTE} FROM records WHERE {FETCHED_FILTER} ORDER BY {DEDUP_ORDER}"
    )
    for row in run_sql(fetched_sql, data_dir).to_pylist():
        captures_by_digest[row["digest"]].append(row)
    for latest in get_latest_captures(data_dir):
        candidates = [latest, *captures_by_digest[latest["digest"]]]
        row = next(
            (row for row in candidates if download(files, row)[0] == "ok"), latest
        )
        outcome, body = download(files, row)
        location = [row[name] for name in LOCATION_COLUMNS]
        size = None if body is None else len(body)
        source = (row["url"], row is not latest)
        yield latest["digest"], latest["url"], *location, outcome, size, *source


def wet_texts(data_dir: str):
    for record in read_text_records(data_dir):
        columns = ("filename", "offset", "url", "fetch_time", "record_id")
        yield *(record[name] for name in columns), len(record["block"]), record["text"]


def exported_page_details(data_dir: str):
    def index_by_url_and_time(records: list[dict]) -> dict:
        sorted_records = sorted(
            records, key=lambda record: record["record_id"], reverse=True
        )
        return {
            (r["url"], r["fetch_time"]): r for r in sorted_records if r["fetch_time"]
        }

    wat_lookup = index_by_url_and_time(metadata(data_dir))
    wet_lookup = index_by_url_and_time(read_text_records(data_dir))
    for row in get_latest_captures(data_dir):
        join_key = row["url"], row["fetch_time"] and row["fetch_time"].replace(
            microsecond=0
        )
        title = wat_lookup.get(join_key, {}).get("title")
        text = wet_lookup.get(join_key, {}).get("text")
        yield row["digest"], row["url"], join_key in wat_lookup, title, text


def host_keywords(data_dir: str):
    host_term_counts = defaultdict(Counter)
    for url, page in get_latest_per_url(read_text_records(data_dir)).items():
        if get_host(url):
            host_term_counts[get_host(url)].update(tokenize(page["text"]))
    doc_freq = Counter(term for counts in host_term_counts.values() for term in counts)
    for host, counts in host_term_counts.items():
        scored_terms = [
            (term, n, n * math.log(len(host_term_counts) / doc_freq[term]))
            for term, n in counts.items()
        ]
        top_terms = sorted(
            scored_terms, key=lambda entry: (-round(entry[2], 6), entry[0])
        )[:5]
        yield from ((host, rank, *entry) for rank, entry in enumerate(top_terms, 1))


def page_text_search(data_dir: str):
    pages = {
        url: tokenize(page["text"])
        for url, page in get_latest_per_url(read_text_records(data_dir)).items()
    }
    scores = Counter()
    for term in ("nathnun", "tonollir", "wevtol"):
        matching_pages = {url: terms for url, terms in pages.items() if term in terms}
        idf = math.log(
            1 + (len(pages) - len(matching_pages) + 0.5) / (len(matching_pages) + 0.5)
        )
        total_terms = sum(map(len, pages.values()))
        for url, terms in matching_pages.items():
            tf = terms.count(term)
            relative_length = len(terms) * len(pages) / total_terms
            scores[url] += idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))
    top_urls = sorted(scores, key=lambda url: (-round(scores[url], 6), url))[:100]
    return [(url, rank, scores[url]) for rank, url in enumerate(top_urls, 1)]


def link_target_coverage(data_dir: str):
    responses_by_url = defaultdict(list)
    for row in read_rows(data_dir, "captures"):
        if row["fetch_status"] is not None:
            sort_key = -row["fetch_time"].timestamp() if row["fetch_time"] else math.inf
            responses_by_url[row["url"]].append((sort_key, row["fetch_status"]))
    inlink_counts = Counter(
        target
        for url, page in get_latest_per_url(metadata(data_dir)).items()
        for target in {resolve_url(url, link) for link in page["links"]} - {url}
        if target.startswith(("http://", "https://"))
    )
    for target, page_count in inlink_counts.items():
        if target not in responses_by_url:
            yield target, "uncaptured", None, page_count
        elif (status := min(responses_by_url[target])[1]) >= 400:
            yield target, "broken", status, page_count


def redirect_chains(data_dir: str):
    pages = get_latest_per_url(metadata(data_dir))
    redirects = {}
    for url, page in pages.items():
        locations = [
            v for name, v in page["headers"].items() if name.lower() == "location" and v
        ]
        if page["status"] in (301, 302) and locations:
            redirects[url] = resolve_url(url, min(locations))
    for url in redirects:
        visited, current_url = set(), url
        while current_url in redirects and current_url not in visited:
            visited.add(current_url)
            current_url = redirects[current_url]
        if current_url in visited:
            yield url, "loop", None, None, None
        elif current_url in pages:
            yield url, "resolved", current_url, pages[current_url]["status"], len(
                visited
            )
        else:
            yield url, "uncaptured", current_url, None, len(visited)


def page_click_depth(data_dir: str):
    latest_pages = get_latest_per_url(metadata(data_dir)).items()
    pages = {
        url: page
        for url, page in latest_pages
        if page["status"] == 200 and get_host(url)
    }
    depths = {
        url: 0 for url in pages if URL_PARTS.match(url).groups()[2:] == ("/", None)
    }
    queue = deque(depths)
    while queue:
        url = queue.popleft()
        for target in (resolve_url(url, link) for link in pages[url]["links"]):
            if (
                target in pages
                and target not in depths
                and get_host(target) == get_host(url)
            ):
                depths[target] = depths[url] + 1
                queue.append(target)
    return [(url, get_host(url), depths.get(url)) for url in pages]
