"""A download queue of archive locations, populated from incoming export files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from crawlsieve.sources.cdx_json import parse_cdx_json
from crawlsieve.sources.ranges import LOCATION_COLUMNS
from crawlsieve.sources.tables import SECTION, LoadResult, split_sections, with_section
from crawlsieve.streaming.base import StreamJob
from crawlsieve.streaming.repeats import deduplicate_stream


class DownloadQueue(StreamJob):
    """Enqueue each archive location in the export lines exactly once.

    Queued locations are tracked in the state store, so the cost of a micro-batch is independent of
    the queue size. The queue and quarantine share one file sink, so they commit atomically.
    """

    def __init__(self, lines: DataFrame, folder: str):
        super().__init__(lines.sparkSession, folder)
        is_valid = (
            (col("filename") != "")
            & isnotnull("record_offset")
            & (col("record_length") >= 1)
        ).eqNullSafe(True)
        entries = parse_cdx_json(lines).select(
            *(when(is_valid, col(name)).alias(name) for name in LOCATION_COLUMNS),
            *(when(~is_valid, col(name)).alias(name) for name in lines.columns),
        )
        self._entries = with_section(deduplicate_stream(entries), isnull("filename"))

    def read(self) -> DataFrame:
        return self._stored().accepted.select(*LOCATION_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the lines that have no valid location, along with their source."""
        return self._stored().quarantine.drop(*LOCATION_COLUMNS)

    def _stored(self) -> LoadResult:
        return split_sections(
            self.spark.read.schema(self._entries.schema).parquet(self.table_folder)
        )

    def _writer(self) -> DataStreamWriter:
        writer = self._entries.writeStream.format("parquet").partitionBy(SECTION)
        return writer.option("path", self.table_folder)
