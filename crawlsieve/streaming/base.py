"""Base classes for streaming jobs that store a checkpoint and an output table under one folder."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crawlsieve.scaling.scratch import scratch_scope
from crawlsieve.session import temporary_settings
from crawlsieve.sources import storage
from crawlsieve.sources.upsert_table import UpsertTable

# State grows with the data, so store it on disk in RocksDB instead of on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that can be stopped at any point and resumed without data loss or duplicates.

    No job sets a watermark: crawls are published months late, and late data must never be dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table_folder = storage.join(folder, "table")

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer with its sink configured, but no checkpoint or trigger."""

    def start(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Process new files every ``trigger_interval``, or by default only those available now.

        ``state_partitions`` is fixed on the first run and defaults to the shuffle partition count.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        settings = dict(_ROCKSDB_STATE_CONF)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        checkpoint_path = storage.join(self.folder, "checkpoint")
        writer = self._writer().option("checkpointLocation", checkpoint_path)
        # The query copies the session config on start, so the caller's settings can be restored.
        with temporary_settings(self.spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available files, then stop."""
        self.start(state_partitions=state_partitions).awaitTermination()


class UpsertingJob(StreamJob):
    """A streaming job whose only state is an upsert table, making batch replays idempotent.

    Scratch data is cleaned up after each batch. Parts written and then superseded by compaction
    in this run expire after one day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = UpsertTable(spark, self.table_folder, self._merge)

    @staticmethod
    @abstractmethod
    def _merge(df: DataFrame) -> DataFrame:
        """Reduce ``df`` to one row per key."""

    @abstractmethod
    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for a micro-batch."""

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self._table.upsert(self._changes(batch_df, batch_id))
        self._table.expire()
