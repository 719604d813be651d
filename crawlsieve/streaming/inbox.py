"""Streaming file sources that monitor input folders."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, struct
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from crawlsieve.functions.text import percent_decode
from crawlsieve.sources import text_files

# Limits the micro-batch size, even when a stream starts with a large backlog.
FILES_PER_BATCH = 1_000
# Spark reads a multi-file batch more than once if a file name contains one of these characters.
GLOB_CHARACTERS = frozenset("*?[]{}\\")
# By default, Spark ignores files modified over a week before the newest file it has seen.
# Copies of old crawls often keep their modification times but must still be processed.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
    glob_pattern: str = "*",
) -> DataFrame:
    """Stream incoming Parquet files. Partition folders, such as the index's, become columns."""
    return _build_stream_reader(spark, schema, files_per_batch).parquet(
        folder, pathGlobFilter=glob_pattern
    )


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream incoming plain or compressed text files as ``object_key`` and ``line`` columns."""
    lines = _build_stream_reader(spark, text_files.LINE, files_per_batch).text(
        folder, **text_files.READ_OPTIONS
    )
    return lines.select(text_files.source_path().alias("object_key"), "line")


def with_origin(stream_df: DataFrame) -> DataFrame:
    """Add an ``origin`` column with each row's file path and row index to a file stream."""
    return stream_df.withColumn(
        "origin", struct("_metadata.file_path", "_metadata.row_index")
    )


def deduplicate_by_origin(batch_df: DataFrame) -> DataFrame:
    """Deduplicate on ``origin``, shuffling the batch only if a path contains a glob character."""
    has_glob = percent_decode(col("file_path")).rlike(
        "|".join(map(re.escape, GLOB_CHARACTERS))
    )
    needs_dedup = (
        batch_df.select("origin.file_path").distinct().agg(bool_or(has_glob)).first()[0]
    )
    return batch_df.dropDuplicates(["origin"]) if needs_dedup else batch_df


def _build_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
