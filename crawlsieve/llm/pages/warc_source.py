"""The ``warc`` format for ``spark.read``: a Python data source with predicate pushdown.

Files are bin-packed into partitions by size. Predicates on header columns are evaluated before a
record's block is read, and blocks are read only if the schema has a column that needs them.
"""

import io
import logging
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructType

from crawlsieve.llm.pages.warc_records import CorruptArchiveError, Record, scan_records
from crawlsieve.sources import storage

# The WARC header for each standard column. Any other column maps to the header of the same name,
# with underscores replaced by hyphens.
COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = ", ".join(
    [
        "filename string, record_offset long",
        *(f"{column} string" for column in COLUMN_TO_HEADER),
        "content_length long, headers map<string, string>, http_head string, payload binary",
    ]
)
_BLOCK_COLUMNS = {"http_head", "payload"}
_NON_HEADER_COLUMNS = {"filename", "record_offset", "headers", *_BLOCK_COLUMNS}

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_PUSHDOWN_FILTERS = (
    *_COMPARISONS,
    api.In,
    api.IsNull,
    api.IsNotNull,
    api.EqualNullSafe,
)
_PARTITION_BYTES = 128 * 1024**2
_BATCH_ROWS, _BATCH_BYTES = 4_096, 8 * 1024**2
_READ_AHEAD_BYTES = 1024**2


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    where: Column | str = "true",
    ignore_damage: bool = False,
) -> DataFrame:
    """Read the WARC records matching ``where`` from a file or directory.

    ``schema`` may include columns from ``RECORD_SCHEMA`` and any other header as a string or
    integer column, such as ``warc_ip_address string``. Missing headers are null. ``payload`` is
    the body for HTTP messages and the whole block otherwise. A corrupt file fails the read unless
    ``ignore_damage`` is set, which logs the error and keeps the records read before it. Empty
    files and directories produce no rows.
    """
    storage.require_exists(spark, path, "archive")
    register_warc(spark)
    reader = spark.read.format(WarcSource.name()).schema(schema)
    reader.options(
        minPartitions=spark.sparkContext.defaultParallelism, ignoreDamage=ignore_damage
    )
    # Block pushdown of later filters so that the DataFrame is safe to reuse.
    pushdown_barrier = spark_partition_id() >= 0
    return (
        reader.load(storage.qualify_path(spark, path))
        .where(where)
        .where(pushdown_barrier)
    )


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable the filter pushdown it requires."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(api.DataSource):
    """Data source for WARC files.

    Options: ``path`` (a URI), ``partitionBytes``, ``minPartitions`` and ``ignoreDamage``.

    Spark 4.1 keeps only one set of pushed filters per ``load`` of a Python source and applies the
    latest to all its scans. Call ``load`` again for each set of filters, or use ``read_warc``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)


@dataclass
class FilePartition(api.InputPartition):
    """The files read by a single task."""

    paths: list[str]


class WarcReader(api.DataSourceReader):
    """Reader for a single scan, with its requested columns and pushed-down predicates."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema, self._options = schema, options
        self._filters: list[api.Filter] = []
        self._headers = {}
        for column in (
            column for column in schema if column.name not in _NON_HEADER_COLUMNS
        ):
            if not isinstance(column.dataType, StringType | IntegralType):
                raise ValueError(
                    f"the header column {column.name} must be text or a whole number"
                )
            header = COLUMN_TO_HEADER.get(column.name, column.name.replace("_", "-"))
            self._headers[column.name] = header.lower(), isinstance(
                column.dataType, IntegralType
            )

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        unsupported = []
        for predicate in filters:
            leaf = predicate.child if isinstance(predicate, api.Not) else predicate
            can_push = (
                isinstance(leaf, _PUSHDOWN_FILTERS)
                and leaf.attribute[0] in self._headers
            )
            (self._filters if can_push else unsupported).append(predicate)
        return unsupported

    def partitions(self) -> list[FilePartition]:
        """Bin-pack whole files into partitions, largest first.

        Files are not split because gzip members can only be located sequentially.
        """
        files = sorted(self._list_files(), key=lambda file: (-file.size, file.path))
        bytes_per_core = sum(file.size for file in files) / int(
            self._options.get("minPartitions", 1)
        )
        max_bytes = min(
            int(self._options.get("partitionBytes", _PARTITION_BYTES)), bytes_per_core
        )
        partitions, current_bytes = [FilePartition([])], 0
        for file in files:
            if current_bytes and current_bytes + file.size > max_bytes:
                partitions.append(FilePartition([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for path in partition.paths:
            for record in self._records(path):
                rows.append(self._row(path, record))
                batch_bytes += len(record.block or b"")
                if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _list_files(self) -> list[FileInfo]:
        fs, root = resolve_filesystem(self._options["path"])
        if (root_info := fs.get_file_info(root)).is_file:
            return [root_info]
        entries = fs.get_file_info(FileSelector(root, recursive=True))
        files = (
            (file, file.path[len(root) :].split("/"))
            for file in entries
            if file.is_file
        )
        return [
            file
            for file, parts in files
            if not any(p.startswith(("_", ".")) for p in parts)
        ]

    def _records(self, path: str) -> Iterator[Record]:
        fs, _ = resolve_filesystem(self._options["path"])
        with_blocks = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        with io.BufferedReader(fs.open_input_file(path), _READ_AHEAD_BYTES) as file:
            try:
                yield from scan_records(file, self._is_wanted, with_blocks)
            except CorruptArchiveError as error:
                if self._options.get("ignoreDamage", "false").lower() != "true":
                    raise CorruptArchiveError(f"{path}: {error}") from error
                logging.getLogger(__name__).warning(
                    "skipping the rest of %s: %s", path, error
                )

    def _is_wanted(self, headers: dict[str, str]) -> bool:
        return all(self._holds(predicate, headers) for predicate in self._filters)

    def _holds(self, predicate: api.Filter, headers: dict[str, str]) -> bool | None:
        """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
        if isinstance(predicate, api.Not):
            child_result = self._holds(predicate.child, headers)
            return None if child_result is None else not child_result
        value = self._value(predicate.attribute[0], headers)
        if isinstance(predicate, api.IsNull | api.IsNotNull):
            return (value is None) == isinstance(predicate, api.IsNull)
        if isinstance(predicate, api.EqualNullSafe):
            return value == predicate.value
        if value is None or predicate.value is None:
            return None
        if isinstance(predicate, api.In):
            return value in predicate.value or (
                None if None in predicate.value else False
            )
        return _COMPARISONS[type(predicate)](value, predicate.value)

    def _value(self, column: str, headers: dict[str, str]) -> str | int | None:
        header, is_integer = self._headers[column]
        raw_value = headers.get(header)
        if raw_value is None or not is_integer:
            return raw_value
        digits = raw_value.removeprefix("-")
        return int(raw_value) if digits.isascii() and digits.isdigit() else None

    def _row(self, path: str, record: Record) -> dict:
        row = {column: self._value(column, record.headers) for column in self._headers}
        row |= {
            "filename": path,
            "record_offset": record.offset,
            "headers": record.headers,
        }
        is_http = record.headers.get("content-type", "").startswith("application/http")
        if record.block is None or not is_http:
            return row | {"payload": record.block}
        head, _, body = record.block.partition(b"\r\n\r\n")
        return row | {"http_head": head.decode(errors="replace"), "payload": body}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
