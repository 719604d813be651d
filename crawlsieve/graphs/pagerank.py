"""PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode

from crawlsieve.scaling.joins import repeated_join
from crawlsieve.scaling.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    release,
)


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` in the edge list with its degrees and ``score``. Scores sum to 1.

    A score is the damped sum of incoming contributions plus a uniform base score. The base spreads
    the remaining rank mass evenly, which accounts for both teleportation and dangling nodes. Its
    total is computed while the contributions are written, so each iteration needs one join and one
    aggregation, and the edges are not reshuffled.
    """
    edges, edge_count = materialize_with_count(edges.select("src", "dst").distinct())
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    nodes, node_count = materialize_with_count(
        endpoints.groupBy("node").agg(
            count_if(col("end") == 1).alias("in_degree"),
            count_if(col("end") == 0).alias("out_degree"),
            lit(0.0).alias("inflow"),
        )
    )

    def compute_score(total_inflow: float) -> Column:
        return (1 - damping * total_inflow) / max(node_count, 1) + damping * col(
            "inflow"
        )

    agg_exprs = [
        F.sum(name).alias(name) for name in ("in_degree", "out_degree", "inflow")
    ]
    state, total_inflow = nodes, 0.0
    with repeated_join(edges.toDF("src", "node"), ["src"], edge_count) as join_edges:
        for _ in range(iterations):
            contribution = (compute_score(total_inflow) / col("out_degree")).alias(
                "inflow"
            )
            contributions = state.filter("out_degree > 0").select(
                col("node").alias("src"), contribution
            )
            inflows = nodes.unionByName(
                join_edges(contributions), allowMissingColumns=True
            )
            next_state, metrics = materialize_with_metrics(
                inflows.groupBy("node").agg(*agg_exprs), inflow=F.sum("inflow")
            )
            if state is not nodes:
                release(state)
            state, total_inflow = next_state, metrics["inflow"]
    return state.select(
        "node", "in_degree", "out_degree", compute_score(total_inflow).alias("score")
    )
