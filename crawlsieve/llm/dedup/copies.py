"""Remove exact duplicates before a similarity search, then map the results back to all rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
)

from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import materialize_with_count, materialize_with_metrics


class ExactDuplicates:
    """Groups rows by content ``fingerprint``. Rows with a null fingerprint never match.

    ``originals`` has one numbered ``node`` per fingerprint, with its ``content`` columns, row count
    (``copies``) and minimum ``id`` (``least_id``). Input ids may be duplicated or null.
    """

    def __init__(self, rows: DataFrame, *content: str):
        self._rows, null_counts = materialize_with_metrics(
            rows.withColumn("node", monotonically_increasing_id()),
            rows=count_if(isnull("fingerprint")),
        )
        self.originals, metrics = materialize_with_metrics(
            self._rows.filter(isnotnull("fingerprint"))
            .groupBy("fingerprint")
            .agg(
                F.min("node").alias("node"),
                F.min("id").alias("least_id"),
                F.count("*").alias("copies"),
                *(any_value(name).alias(name) for name in content),
            ),
            count=F.count("*"),
            most_copies=F.max("copies"),
        )
        self.count = metrics["count"]
        self._most_alike = max(metrics["most_copies"], null_counts["rows"])

    def labelled(self, components: DataFrame) -> DataFrame:
        """Return every row with ``component_id`` (its component's minimum id) and ``copies``.

        ``components`` maps each connected ``node`` to its ``component``. Its other columns are
        included in the result.
        """
        nodes = self.originals.select("node", "fingerprint", "least_id", "copies")
        members, count = materialize_with_count(
            nodes.join(components, "node", "left")
            .filter("component IS NOT NULL OR copies > 1")
            .withColumn("component", coalesce("component", "node"))
        )
        min_ids = members.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        labels = salted_join(members, min_ids, ["component"], at_most=count).drop(
            "node", "least_id"
        )
        rows = salted_join(
            self._rows, labels, ["fingerprint"], "left", at_most=self._most_alike
        )
        return rows.withColumns(
            {
                "component": coalesce("component", "node"),
                "component_id": coalesce("component_id", "id"),
                "copies": coalesce("copies", lit(1)),
            }
        )
