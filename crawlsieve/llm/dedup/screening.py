"""Candidate prefiltering on quantized vectors, ahead of the exact comparison.

Every vector is shuffled to a leaf in each tree, where most pairs do not match, so vectors are
quantized to one byte per component. The angular quantization error is bounded, so a leaf can be
pruned to its *candidate sets* without losing a link. A set's id is a hash of its members: however
many trees find the same near-duplicates, their full-precision vectors are shuffled only once.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from crawlsieve.llm.common import arrays
from crawlsieve.scaling.hot_keys import find_hot_keys
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import materialize, materialize_with_metrics

_INT8_MAX = 127
# Angular tolerance, in radians, that absorbs floating-point error.
_MARGIN = 1e-6


def quantize_vectors(vectors: DataFrame) -> DataFrame:
    """Scale and round each ``vector`` to int8. Vectors must be finite and non-zero."""
    quantized = arrays.map_column("vector", _quantize_to_int8, "array<tinyint>")
    return materialize(vectors.withColumn("vector", quantized))


def prune_leaves(
    quantized: DataFrame, leaves: DataFrame, threshold: float, most_rows: int
) -> DataFrame:
    """Return a row for each ``node`` and each ``cell`` in which it may have a link.

    Leaves of up to ``most_rows`` rows are replaced by their candidate sets; larger ones are kept.
    """

    def prune_leaf(leaf: pa.Table) -> pa.Table:
        return _find_candidate_sets(leaf, threshold)

    def build_candidate_sets(members: DataFrame) -> DataFrame:
        assignments = members.groupBy("node").agg(collect_list("cell").alias("cells"))
        cell_vectors = quantized.join(assignments, "node").selectExpr(
            "explode(cells) AS cell", "node", "vector"
        )
        return (
            cell_vectors.groupBy("cell")
            .applyInArrow(prune_leaf, "node long, cell long")
            .distinct()
        )

    oversized, metrics = materialize_with_metrics(
        leaves.groupBy("cell").count().filter(col("count") > most_rows),
        largest=F.max("count"),
    )
    if not metrics["largest"]:
        return materialize(build_candidate_sets(leaves))
    hot_keys = find_hot_keys(leaves, ["cell"], metrics["largest"])
    small_leaves, large_leaves = (
        salted_join(leaves, oversized.select("cell"), ["cell"], how, hot=hot_keys)
        for how in ("left_anti", "left_semi")
    )
    return materialize(build_candidate_sets(small_leaves).unionByName(large_leaves))


def _quantize_to_int8(vectors: pa.ListArray) -> pa.ListArray:
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = vectors.value_lengths().to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)
    max_abs = np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    return arrays.to_list_array(
        np.rint(values / max_abs * _INT8_MAX).astype(np.int8), offsets
    )


def _find_candidate_sets(leaf: pa.Table, threshold: float) -> pa.Table:
    """Return a leaf's candidate nodes, each with a hash of its connected component's members."""
    nodes = leaf["node"].to_numpy()
    vectors = arrays.to_matrix(leaf["vector"]).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    # The rounding error is at most 0.5 per component.
    angle_error = math.asin(min(1, math.sqrt(vectors.shape[1]) / 2 / norms.min()))
    max_angle = min(math.pi, math.acos(threshold) + 2 * angle_error + _MARGIN)
    unit_vectors = vectors / norms
    roots = arrays.find_component_roots(
        len(leaf), *np.nonzero(unit_vectors @ unit_vectors.T >= math.cos(max_angle))
    )

    set_ids = np.zeros(len(leaf), np.uint64)
    np.add.at(set_ids, roots, arrays.mix64(~nodes.view(np.uint64)))
    assignments = pa.table({"node": nodes, "cell": set_ids[roots].view(np.int64)})
    return assignments.filter(np.bincount(roots)[roots] > 1)
