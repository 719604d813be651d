"""Builders for small test input rows and files. All data is synthetic."""

import base64
import gzip
import hashlib
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlsieve.operators.domains import get_listed_domains
from crawlsieve.plans.inputs import CURRENT_CRAWL
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.schemas import CAPTURES, DOMAIN_LIST
from crawlsieve.sources.tables import INPUT_SCHEMAS

BASE_TIME = datetime(2025, 7, 14, 8, 30, tzinfo=UTC)


def time_at(seconds: float) -> datetime:
    """Return ``BASE_TIME`` offset by the given number of seconds."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_capture(
    digest: str | None = "D",
    domain: str | None = "a.test",
    path: str = "/",
    **overrides,
) -> dict:
    """Build an index row that qualifies for the default export, then apply ``overrides``."""
    row = dict.fromkeys(CAPTURES.names) | {
        "url_surtkey": f"{','.join(reversed(str(domain).split('.')))}){path}".lower(),
        "url": f"https://{domain}{path}",
        "url_host_name": domain,
        "url_host_registered_domain": domain,
        "url_protocol": "https",
        "url_path": path,
        "fetch_time": BASE_TIME,
        "fetch_status": 200,
        "content_digest": digest,
        "content_mime_type": "text/html",
        "content_mime_detected": "text/html",
        "content_charset": "UTF-8",
        "content_languages": "en",
        "warc_filename": "one.warc.gz",
        "warc_record_offset": 0,
        "warc_record_length": 600,
        "crawl": CURRENT_CRAWL,
        "subset": "warc",
    }
    assert set(overrides) <= set(row)
    return row | overrides


def make_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema from dicts or tuples."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Build a DataFrame with the given schema from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_domain_set(spark: SparkSession, *entries: str | None) -> KeySet:
    """Build a ``KeySet`` of domains from raw domain list entries."""
    return get_listed_domains(
        make_df(spark, [(entry,) for entry in entries], DOMAIN_LIST)
    )


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write every input table to the folder as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.pop(name, []), schema), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts without Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def compute_digest(body: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a body, as stored in the index."""
    return base64.b32encode(hashlib.sha1(body).digest()).decode()


def format_warc_date(timestamp: datetime) -> str:
    """Format a timestamp for the ``WARC-Date`` header."""
    return f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"


def make_warc_record(
    kind: str,
    block: bytes,
    url: str = "https://a.test/",
    date: str = "",
    record_id: str = "<id>",
) -> bytes:
    """Build an uncompressed WARC record."""
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Date: {date or format_warc_date(BASE_TIME)}\r\nWARC-Record-ID: {record_id}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def make_response_member(
    body: bytes,
    headers: Sequence[str] = ("Content-Type: text/html",),
    status: int = 200,
    **fields,
) -> bytes:
    """Build a gzip member containing the WARC record for one HTTP response."""
    http_header = "\r\n".join([f"HTTP/1.1 {status} Reason", *headers]).encode()
    return gzip.compress(
        make_warc_record("response", http_header + b"\r\n\r\n" + body, **fields),
        mtime=0,
    )


def make_wat_record(
    url: str | None,
    links: Sequence[str | None] = (),
    status: int | None = 200,
    headers: dict | None = None,
    date: str | None = format_warc_date(BASE_TIME),
    record_id: str | None = None,
    html: dict | None = None,
) -> tuple[str, str]:
    """Build a WAT page metadata row as a (filename, JSON) tuple."""
    header = {
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Record-ID": record_id or f"<{url}>",
    }
    payload = {
        "HTTP-Response-Metadata": {"Status-Code": status, "Headers": headers},
        "HTML-Metadata": (
            {"Links": [{"url": link} for link in links]} if links else html
        ),
    }
    envelope = {"WARC-Header-Metadata": header, "Payload-Metadata": payload}
    return "one.wat", json.dumps({"Envelope": envelope})


def make_cdx_line(row: dict, **overrides) -> str:
    """Serialize an index row as a CDX JSON line, omitting fields that are null after overrides."""
    fetch_time = row["fetch_time"]
    fields = {
        "urlkey": row["url_surtkey"],
        "timestamp": fetch_time and f"{fetch_time:%Y%m%d%H%M%S}",
        "url": row["url"],
        "mime": row["content_mime_type"],
        "mime-detected": row["content_mime_detected"],
        "status": row["fetch_status"],
        "digest": row["content_digest"],
        "length": row["warc_record_length"],
        "offset": row["warc_record_offset"],
        "filename": row["warc_filename"],
        "languages": row["content_languages"],
        "encoding": row["content_charset"],
    } | overrides
    non_null_fields = {
        key: str(value) for key, value in fields.items() if value is not None
    }
    return json.dumps(non_null_fields, separators=(",", ":"), ensure_ascii=False)
