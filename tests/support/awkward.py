"""Small edge-case input tables with low-cardinality values to force ties and duplicates.

All data, including the corrupted lines and files, is synthetic.
"""

import gzip
import random
from datetime import UTC, datetime
from pathlib import Path

from tests.support.build import (
    time_at,
    make_capture,
    make_cdx_line,
    compute_digest,
    make_response_member,
    format_warc_date,
    make_warc_record,
    make_wat_record,
    write_tables,
)

CRAWLS = ["CRAWL-2024-51", "CRAWL-2025-22", "CRAWL-2025-26", "CRAWL-2025-30"]
DOMAINS = (
    ["hub.test"] * 5
    + [f"{letter}.test" for letter in "abcdefgh"]
    + ["B.TEST", "", None]
)
PATHS = [
    "/",
    "/",
    "/a",
    "/a/",
    "/a/b",
    "/a//b/",
    '/q"uote',
    "/back\\slash",
    "/sp ace",
    "/lf\nx",
    "/é🌿",
    "/%_",
]
# The second-to-last value falls in a DST gap of the test session's time zone.
TIMES = [
    time_at(0),
    time_at(0),
    time_at(0.75),
    time_at(1800),
    time_at(3600.5),
    time_at(9000),
    datetime(2025, 3, 9, 2, 15, tzinfo=UTC),
    None,
]
LINKS = [
    "/",
    "/a",
    "a",
    "b",
    "../a/",
    "./b#f",
    "?q=1",
    "#top",
    "",
    None,
    "/gone",
    "//a.test/",
    "https://hub.test/",
    "https://hub.test/a",
    "HTTP://B.TEST:80/",
    "https://user@c.test/a/../",
    "https:///",
    "mailto:x@a.test",
    "javascript:void(0)",
    "https://nowhere.test/",
]
ANCHORS = [
    "Home",
    " home\t",
    "Read\r\n more",
    "read more",
    "ÉTÉ",
    "next",
    "",
    " ",
    None,
]
WORDS = [
    "nathnun",
    "Tonollir",
    "wevtol",
    "WEVTOL2x",
    "brir",
    "sno",
    "Гома",
    "かな",
    "it's",
    "42",
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all edge-case input tables and return the folder path."""
    rng = random.Random(seed)
    warc_files, archived_captures = _make_warc_files(rng)
    captures = (
        _captures(rng) + archived_captures + _make_site_histories(random.Random(seed))
    )
    return write_tables(
        folder,
        captures=captures,
        crawls=[
            (name, time_at(0), time_at(1), time_at(2))
            for name in [*CRAWLS, "CRAWL-2025-17"]
        ]
        + [("CRAWL-2025-34", time_at(0), None, None)],
        domain_list=[(entry,) for entry in _make_domain_list_entries()],
        domain_files=_make_domain_files(),
        warc_files=warc_files,
        wet_files=_make_wet_files(rng),
        wat_records=_make_wat_records(rng),
        export_runs=[
            (
                "run-1",
                "CRAWL-2025-26",
                "results/CRAWL-2025-26-cdx-json/",
                "custom",
                time_at(5),
            ),
            (
                "run-3",
                "CRAWL-2025-26",
                "results/CRAWL-2025-26-cdx-json/",
                "custom",
                time_at(9),
            ),
            (
                "run-2",
                "CRAWL-2024-51",
                "results/CRAWL-2024-51-cdx-json/",
                "custom",
                time_at(9),
            ),
        ],
        store_objects=_make_store_objects(rng),
        export_lines=_make_export_lines(rng, captures),
        classic_lines=_make_classic_lines(),
        url_lookups=_make_lookups(rng, captures),
    )


def _captures(rng: random.Random) -> list[dict]:
    captures_by_key, rows = {}, []
    for _ in range(900):
        domain = rng.choice(DOMAINS)
        row = make_capture(
            rng.choice(["PARKED"] * 12 + ["", None] + [f"D{i}" for i in range(30)]),
            domain,
            rng.choice(PATHS),
            url_host_name=rng.choice([domain, domain, f"shop.{domain}", None]),
            fetch_time=rng.choice(TIMES),
            fetch_status=rng.choice([200] * 12 + [206, 301, 302, 404, 503, 99, None]),
            content_mime_type=rng.choice(
                ["text/html", " Text/HTML ; q=1", "", ";x", None]
            ),
            content_mime_detected=rng.choice(
                ["text/html"] * 9 + ["application/pdf", "TEXT/HTML", None]
            ),
            content_charset=rng.choice(["UTF-8", "tab\tand\x1fcontrol", None]),
            content_languages=rng.choice(
                ["en", "de, EN,de", ",fr", " ", "unknown,en", None]
            ),
            warc_filename=rng.choice(
                ["one.warc.gz"] * 6 + ["two.warc.gz", "dir/whole.warc.gz", None]
            ),
            warc_record_offset=rng.choice(
                [0, 0, 500, 600, 1101, 5000, 90000, 2**31 - 9, -1, None]
            ),
            warc_record_length=rng.choice(
                [100, 499, 500, 500, 600, 600, 50000, 50001, 0, -1, None]
            ),
            crawl=rng.choice([*CRAWLS, CRAWLS[-1]]),
            subset=rng.choice(["warc"] * 8 + ["robots"]),
        )
        for name in ("url", "url_surtkey", "url_path"):
            if rng.random() < 0.04:
                row[name] = None
        key_cols = (
            "url",
            "fetch_time",
            "content_digest",
            "warc_filename",
            "warc_record_offset",
        )
        row = captures_by_key.setdefault(tuple(row[name] for name in key_cols), row)
        rows += [row] * rng.choice([1] * 12 + [2, 9])
    return [
        *rows,
        make_capture(
            "ALONE", "only-robots.test", crawl="CRAWL-2025-13", subset="robots"
        ),
    ]


def _make_site_histories(rng: random.Random) -> list[dict]:
    """Build captures that vary in query string, robots.txt status and page availability."""
    queries = [
        None,
        "",
        "sid=1",
        "sid=2",
        "page=2",
        "page=2&sid=1",
        "sid=1&sid=2",
        "&",
        "flag",
    ]
    rows = [make_capture("PARKED", "parked.test", path) for path in ("/", "/a")]
    for i in range(160):
        path, query = rng.choice(["/robots.txt", "/list", "/list"]), rng.choice(queries)
        capture = make_capture(
            rng.choice(["D1", "D1", "D5", "", None]),
            rng.choice(["a.test", "f.test"]),
            path if query is None else f"{path}?{query}",
            url_path=path,
            url_query=query,
            fetch_time=rng.choice(TIMES),
            fetch_status=rng.choice([200] * 5 + [404, 410, 503, None]),
            warc_record_offset=100_000 + i,
            crawl=rng.choice(CRAWLS[-2:]),
        )
        rows.append(capture)
    return rows


def _make_domain_list_entries() -> list[str | None]:
    return [
        *["hub.test"] * 8,
        "\tWWW.A.Test ",
        "b.test\r\n",
        "www.www.c.test",
        "wwwd.test",
        "www.",
        "e.test\xa0",
        "shop.f.test",
        "https://g.test/",
        "g.test.",
        "h.test",
        "never.test",
        "domain",
        'q"uote, comma',
        "back\\slash\\",
        "CAFÉ.test",
        "only-robots.test",
        "shop.none",
        "parked.test",
        "",
        " \t",
        None,
    ]


def _make_domain_files() -> list[tuple[str, str]]:
    return [
        (
            "crlf.csv",
            '\ufeffdomain,note\r\n"WWW.c.test",x\r\n d.test ,"a, b"\r\n\r\nhub.test\r\nhub.test',
        ),
        (
            "quoted.csv",
            'domain\n"a \\"b\\", \\\\c"\n""\n,note\n \t\nback\\slash\nmid"quote\n',
        ),
        ("no-header.csv", "e.test\nf.test\n"),
        ("blank-first.csv", "\ng.test\n"),
        ("header-only.csv", "domain"),
        ("empty.csv", ""),
    ]


def _make_warc_files(rng: random.Random) -> tuple[list[tuple], list[dict]]:
    bodies = [
        b"",
        b"\x00\xff\r\n\r\nWARC/1.0\r\n",
        b"<title>plain</title><title>second</title>",
        b"<title>open",
        b"<titles>no</titles><TITLE id=t>\r\n a &amp;\t&#233;&#32; </TiTle>",
        b"<title></title>",
        "<title>café</title>".encode("latin-1"),
        "<title>café</title>".encode(),
        rng.randbytes(40_000),
    ]
    headers = [
        [
            "Content-Type: text/html",
            "Set-Cookie: a=1",
            "set-cookie:  b=2 ",
            "X-Time: 1:2",
        ],
        ["content-type: TEXT/HTML; Charset=ISO-8859-1", "Content-Type: text/plain"],
        ["Content-Type: application/pdf"],
        [],
    ]
    files = [("empty.warc.gz", b""), ("not-gzip.warc.gz", b"WARC/1.0\r\n")]
    captures = []
    for name in (
        "dir/whole.warc.gz",
        "cut off+%20.warc.gz",
        "../checksum.warc.gz",
        "no-record.warc.gz",
    ):
        content = gzip.compress(make_warc_record("warcinfo", b"made: up"))
        captures.append(_make_archived_capture(f"INFO {name}", name, 0, len(content)))
        for i in range(14):
            body = rng.choice(bodies) + (f"<p>{name} {i}".encode() if i else b"")
            member = make_response_member(
                body,
                rng.choice(headers),
                rng.choice([200, 200, 200, 404]),
                date=rng.choice(["", "2025-02-30T00:00:00Z"]),
            )
            if i == 3:
                member = gzip.compress(
                    make_warc_record("response", b"no status line\r\n\r\nbody")
                )
            if i == 9 and "checksum" in name:
                member = member[:-8] + bytes(4) + member[-4:]
            if i == 9 and "no-record" in name:
                member = gzip.compress(b"just text")
            offset_error, length_error = rng.choice(
                [(0, 0)] * 7 + [(1, 0), (0, 1), (0, -1)]
            )
            digest = compute_digest(body if rng.random() < 0.85 else body + b"?")
            if rng.random() < 0.9:
                captures.append(
                    _make_archived_capture(
                        digest,
                        name,
                        len(content) + offset_error,
                        len(member) + length_error,
                    )
                )
            content += member
        files.append((name, content[:-5] if "cut off" in name else content))
    return files, captures


def _make_archived_capture(
    digest: str, filename: str, offset: int, length: int
) -> dict:
    location = {
        "warc_filename": filename,
        "warc_record_offset": offset,
        "warc_record_length": length,
    }
    return make_capture(digest, "hub.test", f"/archived/{offset}", **location)


def _random_page_url(rng: random.Random) -> str:
    return f"https://{rng.choice(DOMAINS[:-2])}{rng.choice(PATHS[:9])}"


def _random_warc_date(rng: random.Random) -> str:
    return rng.choice(
        [format_warc_date(time) for time in TIMES[:-1]] + ["2025-13-01T00:00:00Z"]
    )


def _make_wet_files(rng: random.Random) -> list[tuple[str, bytes]]:
    files = [("empty.wet", b"")]
    for name, truncated_bytes in [
        ("whole.wet", 0),
        ("no-ending.wet", 3),
        ("cut.wet", 9),
        ("junk.wet", 0),
    ]:
        records = [make_warc_record("warcinfo", b"made: up")]
        for i in range(60):
            text = " ".join(rng.choices(WORDS, k=rng.choice([0, 3, 9, 30]))).encode()
            text += rng.choice(
                [
                    b"",
                    b"",
                    b"\xff\xe2\x82 end",
                    make_warc_record("conversion", b"inner"),
                ]
            )
            record = make_warc_record(
                "conversion",
                text,
                _random_page_url(rng),
                _random_warc_date(rng),
                f"<{name}{i}>",
            )
            records += [record] * rng.choice([1, 1, 1, 2])
        if name == "junk.wet":
            records.insert(40, b"WARC/1.0\r\nContent-Length: many\r\n\r\n")
        content = b"".join(records)
        files.append((name, content[: len(content) - truncated_bytes]))
    empty_record = make_warc_record(
        "conversion", b"", "https://silent.test/", record_id="<silent>"
    )
    return [
        *files,
        (
            "more.wet",
            empty_record + make_warc_record("conversion", b"wevtol", "urn:no-host"),
        ),
    ]


def _make_wat_records(rng: random.Random) -> list[tuple[str, str | None]]:
    meta_tags = [
        {"name": " Description ", "content": "text"},
        {"name": "description", "content": " \t"},
        {"name": "ROBOTS", "content": "NoIndex, follow"},
        {"name": "robots"},
        {"content": "noindex"},
    ]
    headers = [
        ("Server", "a"),
        ("server", "B"),
        ("SERVER", None),
        ("ETag", ""),
        ("Age", "1"),
        ("age", "2"),
    ]
    rows = []
    for i in range(260):
        html = {
            "Title": rng.choice(["Home", " home\n", "Other", " ", None]),
            "Meta": rng.sample(meta_tags, rng.randrange(3)),
            "Links": [
                {"url": rng.choice(LINKS), "text": rng.choice(ANCHORS)}
                for _ in range(rng.randrange(7))
            ],
            "Unknown": [1],
        }
        response_headers = dict(rng.sample(headers, rng.randrange(4)))
        response_headers |= {
            name: rng.choice(LINKS)
            for name in rng.sample(["Location", "location"], rng.randrange(3))
        }
        record = make_wat_record(
            rng.choice(
                [_random_page_url(rng)] * 20
                + ["urn:no-host", "https://a.test:8080/?", None]
            ),
            status=rng.choice([200] * 6 + [301, 301, 302, 307, 404, None]),
            headers=rng.choice([response_headers] * 9 + [None]),
            date=rng.choice([_random_warc_date(rng)] * 9 + [None]),
            record_id=f"<{i}>",
            html=rng.choice([html] * 8 + [{}, None]),
        )
        rows += [record] * rng.choice([1] * 9 + [8])
    valid_json = make_wat_record("https://broken.test/", ["/"])[1]
    malformed_records = [
        None,
        "",
        "null",
        "{}",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "}",
        valid_json.replace('"', "'"),
    ]
    return rows + [("broken.wat", text) for text in malformed_records]


def _make_store_objects(rng: random.Random) -> list[tuple]:
    prefix = "results/CRAWL-2025-26-cdx-json/"
    keys = [
        f"{prefix}{folder}{name}.gz" for folder in ("", "tmp/") for name in "aBcdé"
    ] + [
        prefix,
        f"{prefix}x-cdx-json/y",
        "results/CRAWL-2025-26-cdx-json-copy/a.gz",
        "results/CRAWL-2025-22-cdx-json/a.gz",
        "results/",
        "other",
    ]
    sizes = [0, 1023, 1024, 1152, 1408, 1024**2 - 1, 5 * 1024**3, 1024**5, 1024**6]
    return [
        (key, sizes[i % len(sizes)], rng.choice(TIMES[:-1]))
        for i, key in enumerate(keys)
    ]


def _make_export_lines(rng: random.Random, captures: list[dict]) -> list[tuple]:
    overrides = [{}] * 8 + [
        {"digest": None},
        {"timestamp": "20250130134567"},
        {"timestamp": "2025013013450"},
        {"offset": "+5"},
        {"offset": "000"},
        {"length": "9" * 19},
        {"length": "9" * 18},
        {"filename": ""},
        {"url": "other"},
        {"status": "２００"},
        {"offset": "7\n"},
    ]
    valid_line = make_cdx_line(make_capture("D1"))
    malformed_lines = [
        None,
        "",
        " \t",
        "\\N",
        "null",
        "[]",
        f"[{valid_line}]",
        valid_line[:-9],
        valid_line + " x",
        valid_line * 2,
        "{}",
    ]
    keys = [
        "results/CRAWL-2025-26-cdx-json/a.gz",
        "results/CRAWL-2025-26-cdx-json/B.gz",
        "t/x-cdx-json/a.gz",
        "loose.gz",
    ]
    exported = [
        row for row in captures if row["content_digest"] not in ("D2", "D3", "D4")
    ]
    rows = []
    for key in keys:
        lines = [
            make_cdx_line(row, **rng.choice(overrides))
            for row in rng.sample(exported, 40)
        ]
        lines += lines[:1] * 9 + malformed_lines
        rng.shuffle(lines)
        rows += [(key, line_number, line) for line_number, line in enumerate(lines, 1)]
    return rng.sample(rows, len(rows))


def _make_classic_lines() -> list[tuple]:
    valid_line = "test,a)/ 20250309021500 https://a.test/%20 text/html 200 sha1:sha1:D 600 4294967296 f.gz"
    lines = [
        " CDX N b a m s k S",
        valid_line,
        valid_line,
        None,
        "",
        " " * 8,
        "- " * 8 + "-",
        valid_line + " ",
        valid_line[:30],
        valid_line.replace("0309", "0230")
        .replace(" 600", " -600")
        .replace("sha1:sha1:D", "sha1:"),
        valid_line.replace("test,a)", "test,parked)").replace("sha1:D", "PARKED"),
        valid_line.replace("test,a)", "test,vanished)"),
    ]
    return [("old.cdx", line_number, line) for line_number, line in enumerate(lines, 1)]


def _make_lookups(rng: random.Random, captures: list[dict]) -> list[tuple]:
    rows = []
    for lookup_id in range(240):
        key = rng.choice(captures)["url_surtkey"]
        match_type = rng.choice(["exact", "exact", "prefix", "prefix", None])
        if key and match_type == "prefix":
            key = rng.choice(
                [
                    key[: rng.randrange(len(key) + 1)],
                    key,
                    key + "x",
                    key.upper(),
                    "test,_",
                    "test,",
                ]
            )
        rows.append(
            (
                lookup_id,
                key,
                match_type,
                rng.choice([*TIMES, time_at(900.375), time_at(-5), time_at(10**8)]),
            )
        )
    return rows
