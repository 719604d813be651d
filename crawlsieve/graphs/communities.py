"""Community detection using the Louvain method (Blondel et al., 2008).

With plain label propagation, one high-degree hub can pull the whole graph into a single community.
Modularity optimization avoids this, because links to a large community count only to the extent
that they exceed the weight expected by chance.

Edges (``ties``) are weighted and stored in both directions. Every node also has a self-loop, which
holds its internal weight and makes its current community one of its candidates.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from crawlsieve.graphs.components import connected_components
from crawlsieve.scaling.joins import repeated_join, salted_join, with_key_total
from crawlsieve.scaling.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_scope,
)
from crawlsieve.session import temporary_settings

# Without this, shuffle files from every iteration stay on disk until the driver runs GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_communities(edges: DataFrame, min_gain: float = 1e-4) -> DataFrame:
    """Return each ``node`` in the edge list with its ``community`` and ``community_size``.

    Each community is connected and labelled with its smallest node ID. Edge direction is ignored,
    but reciprocal links get double weight. At each level, nodes move between communities until the
    measured modularity gain is at most ``min_gain``. The communities then become the nodes of the
    next level, until a level yields no gain. The result is independent of input partitioning.
    """
    links = edges.selectExpr(
        "stack(4, src, dst, 1, dst, src, 1, src, src, 0, dst, dst, 0) AS (src, dst, weight)"
    )
    spark = edges.sparkSession
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_scope(
        spark
    ) as retain:
        base_level = level = _Level(links)
        membership, improved = level.move_nodes(min_gain)
        assignments = membership
        while improved:
            level = _Level(
                level.rename(
                    level.rename(level.ties, "src", membership), "dst", membership
                )
            )
            membership, improved = level.move_nodes(min_gain)
            assignments = materialize(
                base_level.rename(assignments, "community", membership)
            )
        communities = base_level.connected_parts(assignments)
        with_sizes = with_key_total(
            communities, "community", lit(1), "community_size", may_broadcast=False
        )
        return retain(materialize(with_sizes))


class _Level:
    """The materialized edges of one Louvain level. Their row count bounds every join input."""

    def __init__(self, links: DataFrame):
        self.ties, metrics = materialize_with_metrics(
            links.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
            rows=count("*"),
            weight=F.sum("weight"),
        )
        self._count = metrics["rows"]
        self._weight = max(metrics["weight"], 1)

    def join(self, df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        """Join to a lookup with one row per key, handling skew from hubs and large communities."""
        return salted_join(df, lookup, [key], at_most=self._count, may_broadcast=False)

    def rename(self, df: DataFrame, column: str, membership: DataFrame) -> DataFrame:
        """Replace the node IDs in a column with their community IDs."""
        joined = self.join(df, membership.toDF(column, "renamed"), column)
        return joined.drop(column).withColumnRenamed("renamed", column)

    def connected_parts(self, membership: DataFrame) -> DataFrame:
        """Split communities into connected components, since moving a node can disconnect them."""
        edges = self.ties.filter("src < dst")
        for endpoint in ("src", "dst"):
            edges = self.join(
                edges,
                membership.select("node", "community").toDF(endpoint, f"of_{endpoint}"),
                endpoint,
            )
        components = connected_components(edges.filter("of_src = of_dst"))
        return membership.join(components.hint("merge"), "node", "left").select(
            "node", coalesce("component", "node").alias("community")
        )

    def move_nodes(self, min_gain: float) -> tuple[DataFrame, bool]:
        """Run the local moving phase, starting from singleton communities.

        Returns the ``node`` to ``community`` assignments and whether modularity improved.

        Each iteration proposes new assignments and scores the ones it started from: up to a
        constant, modularity is the total ``fit`` of the nodes in their current communities.
        """
        degrees = self.ties.groupBy("src").agg(F.sum("weight").alias("degree"))
        edges = materialize(self.join(self.ties, degrees, "src"))
        singletons = edges.filter("src = dst").selectExpr(
            "src AS node", "src AS community", "degree AS volume", "true AS is_lone"
        )
        best, best_fit = None, -math.inf
        with repeated_join(edges, ["dst"], self._count) as join_edges:
            for iteration in itertools.count():
                with scratch_scope(edges.sparkSession) as retain:
                    membership = self._with_volumes(best) if iteration else singletons
                    neighbours = join_edges(membership.withColumnRenamed("node", "dst"))
                    moves = self._best_moves(neighbours, iteration)
                    candidate, metrics = materialize_with_metrics(
                        moves, fit=F.sum("fit")
                    )
                    retain(candidate)
                gain = round((metrics["fit"] - best_fit) / self._weight, 12)
                if gain > 0:
                    best, best_fit, candidate = candidate, metrics["fit"], best
                if candidate is not None:
                    release(candidate)
                if gain <= min_gain:
                    return (
                        best.selectExpr("node", "measured AS community"),
                        iteration > 1,
                    )

    def _with_volumes(self, membership: DataFrame) -> DataFrame:
        communities = membership.groupBy("community").agg(
            F.sum("degree").alias("volume"), (count("*") == 1).alias("is_lone")
        )
        return self.join(
            membership.select("node", "community"), communities, "community"
        )

    def _best_moves(self, edges: DataFrame, iteration: int) -> DataFrame:
        """Select the best neighbouring community for every node in one synchronous update."""
        is_self_loop = col("src") == col("dst")
        candidates = edges.groupBy(
            "src", "degree", "community", "volume", "is_lone"
        ).agg(
            F.sum(when(is_self_loop, 0).otherwise(col("weight"))).alias("weight"),
            bool_or(is_self_loop).alias("is_own"),
        )
        volume_without_node = col("volume") - when(
            col("is_own"), col("degree")
        ).otherwise(0)
        fit = (
            col("weight")
            - col("degree").cast("double") * volume_without_node / self._weight
        )
        rank = struct("volume", "community").alias("rank")
        candidate = struct(fit.alias("fit"), "is_own", "community", "is_lone", rank)
        choices = candidates.groupBy(col("src").alias("node"), "degree").agg(
            F.max(candidate).alias("best"),
            F.max(when(col("is_own"), candidate)).alias("own"),
        )
        # Two singletons that select each other would just swap, so only the lower-ranked one moves
        # (Lu et al., "Parallel Heuristics for Scalable Community Detection", 2015).
        is_blocked = col("best.is_lone") & (col("best.rank") < col("own.rank"))
        # Each later iteration freezes a different half of the nodes to break other oscillations.
        is_frozen = lit(iteration > 0) & (xxhash64(lit(iteration), "node") < 0)
        chosen = when(is_blocked | is_frozen, col("own")).otherwise(col("best"))
        return choices.select(
            *("node", "degree", "own.fit"),
            col("own.community").alias("measured"),
            chosen["community"].alias("community"),
        )
