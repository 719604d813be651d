"""Breadth-first search (BFS) distances in a graph made up of many disjoint groups."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64

from crawlsieve.scaling import limits
from crawlsieve.scaling.hot_keys import find_hot_keys
from crawlsieve.scaling.joins import repeated_join, salted_join
from crawlsieve.scaling.scratch import materialize, materialize_with_count

# Number of join-based BFS levels to run before rechecking an oversized group's remaining size.
_LEVELS_PER_ROUND = 8


def compute_hop_distances(arcs: DataFrame) -> DataFrame:
    """Return ``group``, ``node`` and the minimum ``hops`` from a start node (null if unreachable).

    ``arcs`` has columns ``group``, ``src``, ``is_start`` and ``dst``. Every node must appear as
    ``src`` at least once, and edges must not cross groups. A null or unknown ``dst`` is ignored.

    Normal-sized groups are hashed into buckets of bounded size and searched within a task, costing
    one shuffle regardless of depth. An oversized group needs one join per level, but only until
    its unvisited part, such as a long chain of pagination links, fits in a task too.
    """
    results, depth = [], 0
    while arcs is not None:
        arcs, row_count = materialize_with_count(arcs)
        hot_keys = find_hot_keys(arcs, ["group"], row_count)
        normal, oversized = hot_keys.split(arcs, ["group"])
        distances = _bfs_in_tasks(normal, row_count)
        if hot_keys:
            oversized_distances, arcs = _bfs_by_joins(oversized)
            distances = distances.unionByName(oversized_distances)
        else:
            arcs = None
        results.append(distances.withColumn("hops", col("hops") + depth))
        depth += _LEVELS_PER_ROUND
    return reduce(DataFrame.unionByName, results)


def _bfs_in_tasks(arcs: DataFrame, row_count: int) -> DataFrame:
    num_buckets = limits.tasks_for(
        arcs.sparkSession, row_count, limits.get_max_group_rows(arcs.sparkSession)
    )
    return (
        arcs.withColumn("bucket", pmod(xxhash64("group"), lit(num_buckets)))
        .groupBy("bucket")
        .applyInPandas(_bfs_bucket, "group string, node string, hops int")
    )


def _bfs_bucket(arcs: pd.DataFrame) -> pd.DataFrame:
    sources, nodes = pd.factorize(arcs["src"])
    source_order = np.argsort(sources, kind="stable")
    targets = nodes.get_indexer(arcs["dst"])[source_order]
    offsets = np.searchsorted(sources[source_order], np.arange(len(nodes) + 1))

    hops = np.full(len(nodes), -1, dtype=np.int32)
    frontier, level = np.unique(sources[arcs["is_start"].to_numpy(bool)]), 0
    while frontier.size:
        hops[frontier] = level
        neighbours = np.unique(
            np.concatenate([targets[offsets[n] : offsets[n + 1]] for n in frontier])
        )
        frontier, level = (
            neighbours[(neighbours >= 0) & (hops[neighbours] < 0)],
            level + 1,
        )

    groups = arcs["group"].to_numpy()[source_order[offsets[:-1]]]
    hops = pd.arrays.IntegerArray(hops, mask=hops < 0)
    return pd.DataFrame({"group": groups, "node": nodes, "hops": hops})


def _bfs_by_joins(arcs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Run one BFS round. Return the finalized distances and the remaining edges (None if done)."""
    nodes = materialize(
        arcs.select("group", col("src").alias("node"), "is_start").distinct()
    )
    edges, edge_count = materialize_with_count(
        arcs.select("src", col("dst").alias("node")).dropna()
    )
    frontier = nodes.where("is_start").select("node")
    visited = frontier.withColumn("hops", lit(0))
    with repeated_join(edges, ["src"], edge_count) as join_edges:
        for level in range(1, _LEVELS_PER_ROUND + 1):
            neighbours = (
                join_edges(frontier.toDF("src"), "left_semi").select("node").distinct()
            )
            frontier, frontier_size = materialize_with_count(
                neighbours.join(visited, "node", "left_anti")
            )
            if not frontier_size:
                return nodes.join(visited, "node", "left").drop("is_start"), None
            visited = visited.union(frontier.withColumn("hops", lit(level)))

    is_frontier = col("hops").eqNullSafe(_LEVELS_PER_ROUND)
    remaining_edges = (
        salted_join(arcs, visited.toDF("src", "hops"), ["src"], "left")
        .where(isnull("hops") | is_frontier)
        .select("group", "src", is_frontier.alias("is_start"), "dst")
    )
    return (
        nodes.join(visited.where(~is_frontier), "node").drop("is_start"),
        remaining_edges,
    )
