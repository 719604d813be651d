"""Connected components."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import run_iteration, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, labelled by the smallest node ID.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and long
    chains converge in a logarithmic number of iterations. Every step maintains ``src > dst``.
    """
    oriented_edges = edges.filter(col("src") != col("dst")).select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    oriented_edges, metrics = materialize_with_metrics(
        oriented_edges.distinct(), edges=count("*")
    )
    steps = [_large_star, _small_star]
    unchanged_steps = 0
    while unchanged_steps < len(steps):
        step = partial(_merged, steps[0], metrics["edges"])
        oriented_edges, metrics = run_iteration(
            oriented_edges, step, edges=count("*"), moved=count_if("moved")
        )
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
        steps.reverse()
    roots = oriented_edges.select("dst").distinct().select("dst", "dst")
    return oriented_edges.select("src", "dst").union(roots).toDF("node", "component")


def _merged(move: Callable, edge_count: int, ties: DataFrame) -> DataFrame:
    return (
        move(ties, edge_count)
        .groupBy("src", "dst")
        .agg(bool_or("moved").alias("moved"))
    )


def _large_star(ties: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = ties.groupBy("src").agg(F.min("dst")).toDF("dst", "least")
    joined = salted_join(
        ties.select("src", "dst"),
        min_neighbours,
        ["dst"],
        "left",
        at_most=edge_count,
        may_broadcast=False,
    )
    return joined.select(
        "src", coalesce("least", "dst").alias("dst"), isnotnull("least").alias("moved")
    )


def _small_star(ties: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = ties.groupBy("src").agg(F.min("dst").alias("least"))
    is_moved = col("dst") != col("least")
    joined = salted_join(
        ties.select("src", "dst"),
        min_neighbours,
        ["src"],
        at_most=edge_count,
        may_broadcast=False,
    )
    return joined.select(
        when(is_moved, col("dst")).otherwise(col("src")).alias("src"),
        col("least").alias("dst"),
        is_moved.alias("moved"),
    )
