"""Register the index as an external catalog table for SQL users and other engines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.errors import MissingInputError
from crawlsieve.schemas import CAPTURES
from crawlsieve.sources import index, storage


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _partition_spec(crawl: str, subset: str) -> str:
    return f"PARTITION (crawl = {_sql_literal(crawl)}, subset = {_sql_literal(subset)})"


@dataclass(frozen=True)
class IndexTable:
    """External table ``name`` over the index at ``root``. Queries see only registered partitions."""

    spark: SparkSession
    name: str
    root: str

    def declare(self) -> None:
        """Create the table if it does not exist, without touching any data files."""
        self._run(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({CAPTURES.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(index.PARTITION_COLUMNS)}) "
            f"LOCATION {_sql_literal(storage.qualify_path(self.spark, self.root))}"
        )

    def attach(self, crawl: str, subset: str) -> None:
        """Register one partition in the catalog. This operation is idempotent.

        The catalog would accept a mistyped crawl, so the files and their schema are validated first.
        """
        index.read_partition(self.spark, self.root, crawl, subset)
        self._run(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {_partition_spec(crawl, subset)}"
        )

    def attach_all(self) -> None:
        """Discover and register all partitions under the root."""
        index.require_columns(self.spark, self.root, index.DATA_COLUMNS)
        self.spark.catalog.recoverPartitions(self.name)

    def verify(self, crawl: str, subset: str) -> None:
        """Raise if the partition is not registered. Checks catalog metadata only."""
        if self._run(
            f"SHOW PARTITIONS IDENTIFIER(:name) {_partition_spec(crawl, subset)}"
        ).isEmpty():
            raise MissingInputError(
                f"{self.name} has no partition crawl={crawl}, subset={subset}"
            )

    def read(self) -> DataFrame:
        """Read the captures in all registered partitions."""
        return self.spark.table(self.name)

    def drop(self) -> None:
        """Drop the table from the catalog. It is external, so its data files are preserved."""
        self._run("DROP TABLE IF EXISTS IDENTIFIER(:name)")

    def _run(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name})
