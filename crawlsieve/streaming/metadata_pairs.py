"""Stream-stream join of index rows and page metadata, which may arrive in either order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from crawlsieve.functions.times import truncate_to_seconds
from crawlsieve.operators.selection import filter_fetched_pages, to_records
from crawlsieve.sources.wat import read_metadata
from crawlsieve.streaming.base import StreamJob
from crawlsieve.streaming.repeats import deduplicate_stream


class MetadataPairs(StreamJob):
    """Join each metadata record of a crawl to the digest of the same fetch, exactly once.

    Join state never expires on either side, so run one job per crawl. Only keys, digests and
    titles are stored, and both sides are deduplicated first to prevent join fan-out.
    """

    def __init__(
        self, captures: DataFrame, raw_metadata: DataFrame, crawl: str, folder: str
    ):
        super().__init__(captures.sparkSession, folder)
        fetches = deduplicate_stream(
            to_records(filter_fetched_pages(captures.filter(col("crawl") == crawl)))
            .select(
                "url",
                truncate_to_seconds(col("fetch_time")).alias("fetch_time"),
                "digest",
            )
            .dropna()
        )
        metadata = deduplicate_stream(
            read_metadata(raw_metadata, lists=())
            .select("record_id", "url", "fetch_time", "title")
            .dropna(subset=["record_id", "fetch_time"])
        )
        self._pairs = metadata.join(fetches, ["url", "fetch_time"]).select(
            "record_id", "digest", "url", "fetch_time", "title"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._pairs.schema).parquet(self.table_folder)

    def _writer(self) -> DataStreamWriter:
        return self._pairs.writeStream.format("parquet").option(
            "path", self.table_folder
        )
