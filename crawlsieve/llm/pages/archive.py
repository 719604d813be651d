"""Write and read pages as WARC files, deduplicating large payloads with revisit records."""

import base64
import itertools
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, length, lit, sha1

from crawlsieve.llm.common.arrays import iter_slices
from crawlsieve.llm.pages.warc_records import pack_record
from crawlsieve.llm.pages.warc_source import resolve_filesystem, read_warc
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
)
from crawlsieve.sources import storage

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_STAGING_DIR = "_drafts"


def archive_pages(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1_000,
    date: datetime | None = None,
    file_bytes: int = 256 * 1024**2,
    level: int = 4,
) -> None:
    """Write one record per row to a new folder of ``.warc.gz`` files of about ``file_bytes`` each.

    The payload is the UTF-8 encoded ``html``. Identical payloads of at least ``revisit_bytes`` are
    deduplicated: the page with the largest ``page_id`` becomes a response record and the rest
    become revisit records that refer to it. All other pages are responses. ``date`` defaults to now.

    Null ``html`` gives an empty payload, and long pages are not truncated. A null id or ``url``
    omits that header, and null ids sort lowest. Rows tied for the largest id are all responses with
    the same record id. Extra columns are ignored, and empty input produces no WARC files.

    Tasks write staging files that readers ignore. Only files from task attempts that Spark accepted
    are committed, so executor loss cannot duplicate records. ``_SUCCESS`` is written last.
    """
    spark = pages.sparkSession
    storage.require_not_exists(spark, folder)
    root = storage.qualify_path(spark, folder)
    timestamp = (date or datetime.now()).astimezone(UTC)
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    with scratch_scope(spark):
        duplicate_digests = materialize(
            rows.filter(length("payload") >= revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original"), count("*").alias("pages"))
            .filter("pages > 1")
        )
        if KeySet(duplicate_digests).fits_broadcast:
            joined = rows.join(broadcast(duplicate_digests), "digest", "left")
        else:
            joined = salted_join(rows, duplicate_digests, ["digest"], "left")
        write_fn = partial(
            _write_staged_files,
            root,
            f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
            file_bytes,
            level,
        )
        staged = materialize(joined.mapInArrow(write_fn, "name string"))
        num_files = staged.mapInArrow(
            partial(_commit_staged_files, root), "name string"
        ).count()
    storage.write_note(spark, storage.join(folder, "_SUCCESS"), {"files": num_files})


def load_pages(
    spark: SparkSession,
    folder: str,
    content_fn: Callable[[Column], Column] = lambda payload: payload,
) -> DataFrame:
    """Load ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``content`` for each record.

    A revisit resolves to its response's content, with that response's page id in ``refers_to``;
    both are null if the response is missing. The content defaults to the raw payload.
    ``content_fn`` can transform it before anything is materialized or shuffled.
    """

    def read_records(record_type: str, extra_fields: str) -> DataFrame:
        schema = f"page_id long, target_uri string, record_type string, {extra_fields}"
        return read_warc(spark, folder, schema, col("record_type") == record_type)

    responses = materialize(
        read_records("response", "record_id string, payload binary")
        .withColumn("content", content_fn(col("payload")))
        .drop("payload")
    )
    revisits, num_revisits = materialize_with_count(
        read_records("revisit", "refers_to string").withColumnRenamed(
            "refers_to", "record_id"
        )
    )
    referenced = KeySet(revisits.select("record_id")).prune(responses)
    originals = referenced.selectExpr("record_id", "page_id AS refers_to", "content")
    resolved = salted_join(
        revisits,
        originals.dropDuplicates(["record_id"]),
        ["record_id"],
        "left",
        at_most=num_revisits,
    )
    return resolved.unionByName(responses, allowMissingColumns=True).selectExpr(
        "page_id", "target_uri AS url", "record_type", "refers_to", "content"
    )


def _write_staged_files(
    root: str, date: str, file_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_filesystem(root)
    pages = (
        row
        for batch in batches
        for chunk in iter_slices(batch)
        for row in chunk.to_pylist()
    )
    gzip_members = (pack_record(*_build_record(page, date), level) for page in pages)
    for first_member in gzip_members:
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(f"{folder}/{_STAGING_DIR}")
        with fs.open_output_stream(
            f"{folder}/{_STAGING_DIR}/{name}", None, 1024**2
        ) as output:
            for member in itertools.chain([first_member], gzip_members):
                output.write(member)
                if output.tell() >= file_bytes:
                    break
        yield pa.record_batch({"name": [name]})


def _commit_staged_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_filesystem(root)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if not fs.get_file_info(f"{folder}/{name}").is_file:
                fs.move(f"{folder}/{_STAGING_DIR}/{name}", f"{folder}/{name}")
        yield batch


def _build_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    """Build the WARC headers and content block for a page.

    A revisited response's record id is derived from its digest, so any task can compute it.
    """
    digest = bytes.fromhex(page["digest"])
    is_shared = page["pages"] is not None
    is_revisit = is_shared and page["page_id"] != page["original"]
    shared_id = uuid.UUID(bytes=digest[:16], version=5) if is_shared else None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{(shared_id if is_shared and not is_revisit else uuid.uuid4()).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Profile": _IDENTICAL_PAYLOAD if is_revisit else None,
        "WARC-Refers-To": f"<{shared_id.urn}>" if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(page["payload"]) + (b"" if is_revisit else page["payload"])
    return {name: value for name, value in headers.items() if value is not None}, block
