"""Cluster exports by listed domain so that one site's records can be read without a full scan."""

import gzip
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    format_string,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    right,
    rtrim,
    split,
    when,
)

from crawlsieve.functions.strict_json import with_json_object
from crawlsieve.functions.urls import first_host, host_suffixes
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import (
    materialize_with_count,
    create_scratch_path,
    scratch_scope,
)
from crawlsieve.scaling.windows import OrderedGroups
from crawlsieve.schemas import LONG, STRING, struct
from crawlsieve.sources import storage
from crawlsieve.sources.archive_files import map_partitions, write_gzip_members
from crawlsieve.sources.ranges import fetch_records
from crawlsieve.sources.tables import LoadResult, write_screened

# Sentinel domain for records that match no listed domain.
UNLISTED_DOMAIN = ""
RANGE_BYTES = 1024**2
FILE_BYTES = 256 * 1024**2

_PACKED_RANGE_SCHEMA = struct(
    domain=STRING, records=LONG, new_filename=STRING, new_offset=LONG, range_length=LONG
)
_RANGE_COLUMNS = ("filename", "range_offset", "range_length")


class DomainSplit:
    """Export lines sorted by domain and text, stored in gzip files shared by multiple domains.

    ``<folder>/records`` holds the files. Each gzip member is a *range*: consecutive records of one
    domain that can be decompressed independently. ``<folder>/directory`` holds the range index. It
    is written last, so its presence marks the split as complete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._records, self._directory, self._quarantine = (
            storage.join(folder, name)
            for name in ("records", "directory", "quarantine")
        )

    def write(
        self,
        lines: DataFrame,
        domains: KeySet,
        range_bytes: int = RANGE_BYTES,
        max_file_bytes: int = FILE_BYTES,
    ) -> None:
        """Write each distinct line under the longest listed domain among its host's suffixes.

        A range ends once its uncompressed size reaches ``range_bytes``. Rows are range-partitioned
        by domain and text, so a large domain spans many tasks and a retried task rewrites the same
        files.
        """
        storage.require_not_exists(self._spark, self._folder)
        records_path = storage.qualify_path(self._spark, self._records)
        with scratch_scope(self._spark):
            valid, invalid = _parse_and_validate(
                lines, create_scratch_path(self._spark, "lines")
            )
            invalid.write.parquet(self._quarantine)
            partitioned = _with_domain(valid, domains).repartitionByRange(
                "domain", "line"
            )
            packed_ranges = map_partitions(
                partitioned.sortWithinPartitions("domain", "line"),
                lambda rows: write_gzip_members(
                    _build_ranges(rows, range_bytes),
                    records_path,
                    "cdx",
                    max_file_bytes,
                ),
                _PACKED_RANGE_SCHEMA,
            )
            _build_range_index(packed_ranges).orderBy(
                "domain", "first_position"
            ).write.parquet(self._directory)

    def directory(self) -> DataFrame:
        """Read the range index: domain, location, ``records`` count and ``first_position``."""
        storage.require_exists(self._spark, self._directory, "directory of domains")
        return self._spark.read.parquet(self._directory)

    def quarantine(self) -> DataFrame:
        """Read the source rows rejected for not being a single-line JSON object with a URL."""
        return self._spark.read.parquet(self._quarantine)

    def read(self, domains: KeySet | None = None) -> DataFrame:
        """Read the records of the given domains, or of all domains by default.

        Each record includes its 1-based ``position`` and its range. Only matching ranges are
        fetched. A missing or corrupt range fails the read.
        """
        ranges = self.directory() if domains is None else domains.keep(self.directory())
        location_columns = {
            "record_offset": col("range_offset"),
            "record_length": col("range_length"),
        }
        error_message = format_string(
            "%s at byte %d of %s", "error", "range_offset", "filename"
        )
        text = when(isnull("error"), col("record").cast("string"))
        lines = split(
            rtrim(text.otherwise(raise_error(error_message)), lit("\n")), "\n"
        )
        position = (col("first_position") + col("within")).alias("position")
        return (
            fetch_records(ranges.withColumns(location_columns), self._records)
            .select("*", posexplode(lines).alias("within", "cdx_record"))
            .select("domain", position, "cdx_record", *_RANGE_COLUMNS)
        )


def _parse_and_validate(lines: DataFrame, folder: str) -> LoadResult:
    """Parse the lines once and split them into valid rows, with their ``host``, and invalid rows."""
    url = col("_object.url")
    host = when(~col("line").contains("\n"), first_host(url))
    parsed = with_json_object(lines, "_object", col("line"), struct(url=STRING))
    with_host = parsed.select(*lines.columns, host.alias("host"))
    valid, invalid = write_screened(with_host, isnull("host"), folder)
    return LoadResult(valid.select("line", "host"), invalid.drop("host"))


def _with_domain(records: DataFrame, domains: KeySet) -> DataFrame:
    """Deduplicate lines and assign each its longest listed host suffix in a single shuffle."""
    fallback = records.sparkSession.range(1).select(lit(UNLISTED_DOMAIN))
    suffixes = array_append(host_suffixes(col("host")), UNLISTED_DOMAIN)
    return (
        KeySet(domains.keys.union(fallback))
        .keep(records.withColumn("suffix", explode(suffixes)), "suffix")
        .groupBy("line", "host")
        .agg(F.max(length("suffix")).alias("longest"))
        .select(right("host", "longest").alias("domain"), "line")
    )


def _build_ranges(rows: Iterable[dict], range_bytes: int) -> Iterator[dict]:
    for domain, domain_rows in groupby(rows, itemgetter("domain")):
        for lines in _chunk_lines(
            (f"{row['line']}\n".encode() for row in domain_rows), range_bytes
        ):
            member = gzip.compress(b"".join(lines), compresslevel=6, mtime=0)
            sizes = {"records": len(lines), "range_length": len(member)}
            yield {"domain": domain, "member": member} | sizes


def _chunk_lines(lines: Iterable[bytes], chunk_bytes: int) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for line in lines:
        chunk.append(line)
        size += len(line)
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _build_range_index(packed_ranges: DataFrame) -> DataFrame:
    """Trigger the writes and compute each range's first position in its domain, in write order."""
    ranges, range_count = materialize_with_count(
        packed_ranges.withColumn("nth", monotonically_increasing_id())
    )
    domain_window = OrderedGroups(["domain"], ["nth"])

    def add_first_position(df: DataFrame) -> DataFrame:
        return domain_window.before(df, earlier=(F.sum, col("records"))).select(
            "domain",
            (coalesce("earlier", lit(0)) + 1).alias("first_position"),
            "records",
            col("new_filename").alias("filename"),
            col("new_offset").alias("range_offset"),
            "range_length",
        )

    return domain_window.apply(ranges, add_first_position, count=range_count)
