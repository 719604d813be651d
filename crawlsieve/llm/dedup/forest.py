"""A forest of random-projection spill trees, built on the executors.

Each tree node splits its vectors along its own random direction, and vectors close to the split go
to both children (Dasgupta and Sinha, "Randomized Partition Trees", 2013). A *cell* is a node that
has not been split yet. Each pass fits a shallow subtree to a sample of every oversized cell, then
routes all of the cell's vectors through it. A full tree is never held on one machine.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from crawlsieve.llm.common import arrays
from crawlsieve.scaling.hot_keys import find_hot_keys
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import (
    run_iteration,
    materialize,
    materialize_with_metrics,
)
from crawlsieve.scaling.windows import get_top_n_per_key

_LEVELS_PER_PASS = 6
_NODES = 2**_LEVELS_PER_PASS
# Maximum number of vectors sampled per cell for fitting.
SAMPLE_ROWS = 1_000
# Minimum fraction of comparisons a split must eliminate. No split achieves this in a dense cluster.
_MIN_SAVING = 0.15


def build_forest(
    vectors: DataFrame, splitter: "Splitter", trees: int, seed: int = 0
) -> DataFrame:
    """Build separate trees per ``group`` and return each ``node``'s leaf ``cell`` assignments.

    ``vectors`` must also have ``vector`` and ``fingerprint`` columns.
    """
    roots = array(*(xxhash64(lit(seed), lit(tree), "group") for tree in range(trees)))
    cells = materialize(
        vectors.select(
            "node", explode(roots).alias("cell"), lit(True).alias("may_split")
        )
    )
    while True:
        sizes = cells.filter("may_split").groupBy("cell").count()
        oversized, metrics = materialize_with_metrics(
            sizes.filter(col("count") > splitter.leaf_rows), largest=F.max("count")
        )
        if not metrics["largest"]:
            return cells.select("node", "cell")
        cells, _ = run_iteration(
            cells,
            partial(
                _split_oversized_cells, vectors, splitter, oversized, metrics["largest"]
            ),
        )


def fit_cells(
    members: DataFrame,
    vectors: DataFrame,
    fit: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``fit`` to each cell's sampled members and their vectors; materialize the result."""

    def fit_cell(sample: pa.Table) -> pa.Table:
        return fit(sample)

    fingerprinted = members.join(vectors.select("node", "fingerprint"), "node")
    sample = get_top_n_per_key(
        fingerprinted, ["cell"], [xxhash64("cell", "fingerprint")], SAMPLE_ROWS
    )
    cells = sample.join(vectors.select("node", "vector"), "node").groupBy("cell")
    return materialize(cells.applyInArrow(fit_cell, schema))


def _split_oversized_cells(
    vectors: DataFrame,
    splitter: "Splitter",
    oversized: DataFrame,
    largest: int,
    cells: DataFrame,
) -> DataFrame:
    hot_keys = find_hot_keys(cells, ["cell"], largest)
    with_counts = materialize(
        salted_join(
            cells.filter("may_split"), oversized, ["cell"], "left", hot=hot_keys
        )
    )
    to_split = with_counts.filter(isnotnull("count"))
    subtrees = fit_cells(
        to_split, vectors, splitter.fit, "cell long, splits array<double>"
    )
    with_vectors = to_split.join(vectors.select("node", "vector"), "node")
    with_splits = salted_join(with_vectors, subtrees, ["cell"], hot=hot_keys)
    children = arrays.map_column(
        struct("cell", "splits", "vector"),
        splitter.descend,
        "array<struct<cell: long, may_split: boolean>>",
    )
    child_cells = with_splits.sortWithinPartitions("cell").select(
        "node", inline(children)
    )
    small_cells = with_counts.filter(isnull("count")).drop("count")
    return (
        cells.filter("NOT may_split").unionByName(small_cells).unionByName(child_cells)
    )


@dataclass(frozen=True)
class Splitter:
    """Splits cells until they have at most about ``leaf_rows`` vectors, or are too dense to split.

    Unit vectors are projected onto Gaussian directions, so two projections differ by roughly the
    distance between the vectors. ``spill`` is the half-width of the overlap on that scale.
    """

    leaf_rows: int
    spill: float

    def fit(self, sample: pa.Table) -> pa.Table:
        """Fit a split point for each node of a cell's subtree. Node n has children 2n and 2n + 1.

        The split point is infinite if a node is small enough or has no useful split. All its
        vectors then go to the left child, which tries another direction.
        """
        cell = sample["cell"][0].as_py()
        sample_weight = sample["count"][0].as_py() / len(sample)
        projections = _project(cell, sample["vector"])
        splits = np.full(_NODES, np.inf)
        node_rows = {1: np.arange(len(sample))}
        for node in range(1, _NODES):
            projected = projections[node_rows[node], node]
            if len(projected) * sample_weight > self.leaf_rows:
                splits[node] = self._best_split(np.sort(projected), sample_weight)
            node_rows[2 * node] = node_rows[node][
                projected <= splits[node] + self.spill
            ]
            node_rows[2 * node + 1] = node_rows[node][
                projected > splits[node] - self.spill
            ]
        return pa.table({"cell": pa.array([cell], pa.int64()), "splits": [splits]})

    def _best_split(self, projected: np.ndarray, sample_weight: float) -> float:
        """Return the split that minimizes the pair count: near the median, but avoiding clusters.

        A split with a low saving still qualifies if it separates more than ``leaf_rows`` outliers
        from a cluster.
        """
        candidates = np.concatenate([projected - self.spill, projected + self.spill])
        n_left = np.searchsorted(projected, candidates + self.spill, "right")
        n_right = len(projected) - np.searchsorted(
            projected, candidates - self.spill, "right"
        )
        n_pairs = n_left**2 + n_right**2
        n_replicated = n_left + n_right - len(projected)
        n_separated = len(projected) - np.maximum(n_left, n_right)
        separates_outliers = (2 * n_replicated < n_separated) & (
            n_separated * sample_weight > self.leaf_rows
        )
        is_eligible = separates_outliers | (
            n_pairs <= (1 - _MIN_SAVING) * len(projected) ** 2
        )
        return (
            candidates[is_eligible][n_pairs[is_eligible].argmin()]
            if is_eligible.any()
            else np.inf
        )

    def descend(self, rows: pa.StructArray) -> pa.ListArray:
        """Route each vector through its cell's subtree and return its new cells.

        A new cell may be split again only if its parent had a finite split point.
        """
        cells, all_splits, vectors = rows.flatten()
        cells = cells.to_numpy()
        row_indices = []
        children = []
        may_split = []
        for cell in np.unique(cells):
            members = np.flatnonzero(cells == cell)
            splits = all_splits[members[0]].values.to_numpy()
            projections = _project(int(cell), vectors.take(members))
            row = np.arange(len(members))
            node = np.ones(len(members), np.int64)
            for _ in range(_LEVELS_PER_PASS):
                left_mask = projections[row, node] <= splits[node] + self.spill
                right_mask = projections[row, node] > splits[node] - self.spill
                row = np.concatenate([row[left_mask], row[right_mask]])
                node = np.concatenate([2 * node[left_mask], 2 * node[right_mask] + 1])
            row_indices.append(members[row])
            children.append(arrays.mix64((cell ^ node).view(np.uint64)).view(np.int64))
            may_split.append(np.isfinite(splits[node // 2]))
        row_indices = np.concatenate(row_indices)
        assignments = arrays.to_struct_array(
            cell=np.concatenate(children), may_split=np.concatenate(may_split)
        )
        offsets = arrays.lengths_to_offsets(
            np.bincount(row_indices, minlength=len(rows))
        )
        return arrays.to_list_array(assignments.take(np.argsort(row_indices)), offsets)


def rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two to keep its squared norm in range."""
    values = arrays.to_matrix(vectors).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    values = rescale_vectors(vectors)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _project(cell: int, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Project normalized vectors onto a random direction per subtree node, seeded by cell id."""
    unit_vectors = normalize_vectors(vectors)
    return unit_vectors @ np.random.default_rng(cell % 2**64).standard_normal(
        (unit_vectors.shape[1], _NODES)
    )
