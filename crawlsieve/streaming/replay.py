"""Replay stored tables through a streaming job, simulating incremental file arrival."""

import math
import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crawlsieve.scaling.scratch import create_scratch_folder, create_scratch_path
from crawlsieve.streaming.base import StreamJob
from crawlsieve.streaming.inbox import GLOB_CHARACTERS, read_parquet_stream

# Small row groups let a micro-batch of only one or two files be read in parallel on all cores.
_ROW_GROUP_BYTES = 4 * 1024**2


class StoredFiles:
    """A Parquet table to be streamed in roughly ``num_batches`` micro-batches.

    The table is read in place unless it has fewer files than batches, in which case its rows are
    first copied unchanged into more files.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, num_batches: int = 3
    ):
        self.spark = spark
        self._schema = schema
        self._folder = path
        if len(self._file_names()) < num_batches:
            df = spark.read.schema(schema).parquet(path)
            self._folder = create_scratch_path(spark, "files")
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            )
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(self._folder)
        file_names = self._file_names()
        self._first_name = min(file_names)
        has_glob = any(GLOB_CHARACTERS & set(name) for name in file_names)
        self._files_per_batch = (
            1 if has_glob else math.ceil(len(file_names) / num_batches)
        )

    def stream(self, first_file_only: bool = False) -> DataFrame:
        """Return a streaming DataFrame over all files, or only the first file."""
        pattern = re.escape(self._first_name) if first_file_only else "*"
        return read_parquet_stream(
            self.spark, self._folder, self._schema, self._files_per_batch, pattern
        )

    def _file_names(self) -> list[str]:
        files = self.spark.read.schema(self._schema).parquet(self._folder).inputFiles()
        return [unquote(file.rpartition("/")[2]) for file in files]


def replay(job_factory: Callable[..., StreamJob], *tables: StoredFiles) -> DataFrame:
    """Run a job on each table's first file, restart it for the rest, and return its output.

    ``job_factory`` takes one stream per table and a ``folder`` keyword argument.
    """
    spark = tables[0].spark
    folder = create_scratch_folder(spark)
    for first_file_only in (True, False):
        job = job_factory(
            *(table.stream(first_file_only) for table in tables), folder=folder
        )
        job.catch_up(state_partitions=spark.sparkContext.defaultParallelism)
    return job.read()
