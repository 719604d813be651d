"""Resolve dense vector clusters with the triangle inequality instead of pairwise comparisons.

Vectors within half the threshold angle of a centroid form its *core* and all match each other.
Only *fringe* vectors, within one more threshold angle, can also match the core; the rest are *far*.
Large groups of near-duplicates are therefore processed in linear time, with exact match counts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, sort_array, struct, when

from crawlsieve.llm.common.arrays import map_column
from crawlsieve.llm.dedup.forest import fit_cells, normalize_vectors
from crawlsieve.scaling.joins import expanding_join, salted_join
from crawlsieve.scaling.scratch import materialize, materialize_with_count


def with_zones(vectors: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Assign each ``node`` in an oversized ``cell`` a ``zone`` by its angle to the centroid."""
    centroids = fit_cells(
        members, vectors, _compute_centroid, "cell long, centre array<double>"
    )
    member_vectors = members.join(vectors.select("node", "vector"), "node")
    joined_df = salted_join(member_vectors, centroids, ["cell"])
    cosine = map_column(
        struct("cell", "centre", "vector"), _cosines_to_centroid, "double"
    )
    # The margin prevents floating-point rounding errors from affecting the matches.
    angle, margin = math.acos(threshold), 1e-9
    zone = when(cosine > math.cos(angle / 2) + margin, "core")
    zone = zone.when(cosine > math.cos(3 * angle / 2) - margin, "fringe").otherwise(
        "far"
    )
    return materialize(joined_df.select("node", "cell", zone.alias("zone")))


def build_core_edges(vectors: DataFrame, zones: DataFrame) -> DataFrame:
    """Build edges spanning the cores, with ``links`` counting each ``src``'s matches in its cores.

    Each tree finds a slightly different core for the same cluster. Nodes are therefore grouped by
    the set of cores they belong to (``kind``), and only those few groups are paired.
    """
    core_set = sort_array(collect_list("cell")).alias("kind")
    nodes, node_count = materialize_with_count(
        zones.filter("zone = 'core'")
        .groupBy("node")
        .agg(core_set)
        .join(vectors.select("node", "copies"), "node")
    )
    groups = materialize(
        nodes.groupBy("kind").agg(
            F.min("node").alias("dst"), F.sum("copies").alias("rows")
        )
    )
    exploded_df = groups.withColumn("cell", explode("kind"))
    src_df = exploded_df.selectExpr("cell", "kind", "dst AS src")
    overlaps = (
        expanding_join(src_df, exploded_df.drop("kind"), ["cell"])
        .drop("cell")
        .distinct()
    )
    totals = overlaps.groupBy("kind").agg(
        F.min("src").alias("dst"), F.sum("rows").alias("rows")
    )
    star_edges = salted_join(nodes, totals, ["kind"], at_most=node_count)
    return star_edges.selectExpr(
        "node AS src", "dst", "rows - copies AS links"
    ).unionByName(overlaps.selectExpr("src", "dst", "0L AS links"))


def _compute_centroid(sample: pa.Table) -> pa.Table:
    centroid = np.median(normalize_vectors(sample["vector"]), axis=0)
    if not centroid.any():
        centroid[0] = 1
    return pa.table(
        {"cell": sample["cell"][:1], "centre": [centroid / np.linalg.norm(centroid)]}
    )


def _cosines_to_centroid(rows: pa.StructArray) -> pa.Array:
    cells, centroids, vectors = rows.flatten()
    cells = cells.to_numpy()
    cosines = np.zeros(len(rows))
    for cell in np.unique(cells):
        indices = np.flatnonzero(cells == cell)
        centroid = centroids[indices[0]].values.to_numpy()
        cosines[indices] = normalize_vectors(vectors.take(indices)) @ centroid
    return pa.array(cosines)
