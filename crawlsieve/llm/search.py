"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks", 2004. The dimensions are
split into slices, each with a list of partial scores. An item's score is the sum across the lists.

1. Each task emits the scores of the top items in its local lists. The k-th highest is the cutoff,
   a lower bound on the final top-k scores.
2. The cutoffs are broadcast, and all lists emit their entries above a uniform threshold. An item
   remains a candidate if it could reach the cutoff with each missing entry just below the threshold.
3. The candidates' missing partial scores are computed, and the top k exact scores are kept.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from crawlsieve.llm.common.arrays import map_column, to_matrix
from crawlsieve.llm.common.rows import is_finite
from crawlsieve.scaling import limits
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
)
from crawlsieve.scaling.windows import get_first_per_key, get_top_n_per_key

_SCORES_SCHEMA = "query_id long, vec_id long, score long"
_MAX_MAGNITUDE = 2**62
# Tile size: the number of queries and items that a task scores at a time.
_TILE_QUERIES, _TILE_ITEMS = 256, 4_096


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null unless all are finite."""
    bound = lit(float(_MAX_MAGNITUDE))
    quantized = transform(
        vector,
        lambda x: floor(greatest(-bound, least(bound, x.cast("double") * scale))),
    )
    return when(is_finite(vector), quantized)


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int = 10, slices: int = 2
) -> DataFrame:
    """Return the top ``k`` items by inner product for each query, excluding self-matches.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Both inputs
    need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by the
    smaller id, and a query with fewer than ``k`` candidates returns them all. Only vectors of equal
    length are compared. Rows are dropped if the id or vector is null, or the vector is empty or
    contains a null. Rows are deduplicated by id, keeping the smallest vector. Partial scores are
    clipped to a magnitude of ``2**62 / slices``. An empty input produces no rows.

    Queries are processed in blocks that fit the broadcast limit, and each block scans the items
    twice. Only pairs that pass the cutoff are shuffled.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be positive")
    spark = items.sparkSession
    lists = _Lists(k, slices)
    with scratch_scope(spark) as keep:
        queries, items = materialize(_deduplicate_by_id(queries)), materialize(
            _deduplicate_by_id(items)
        )
        score_dfs = [spark.createDataFrame([], _SCORES_SCHEMA).limit(0)]
        for dim, num_queries in queries.groupBy("length").count().collect():
            same_dim = col("length") == dim
            # Use half the broadcast limit to allow for skew in the hash-partitioned blocks.
            block_size = max(
                _TILE_QUERIES,
                limits.get_max_broadcast_bytes(spark) // (2 * 8 * (dim + 2)),
            )
            blocks = math.ceil(num_queries / block_size)
            score_dfs.append(
                _score_top_k_candidates(
                    queries.filter(same_dim), items.filter(same_dim), blocks, lists
                )
            )
        order_by = [desc("score"), "vec_id"]
        top_k = get_top_n_per_key(
            reduce(DataFrame.unionByName, score_dfs), ["query_id"], order_by, k
        )
        return keep(
            materialize(
                top_k.selectExpr("query_id", "position AS rank", "vec_id", "score")
            )
        )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    valid_rows = rows.filter(isnotnull("vec_id") & is_finite("vector")).selectExpr(
        "bigint(vec_id) AS vec_id",
        "cast(vector AS array<long>) AS vector",
        "size(vector) length",
    )
    return get_first_per_key(valid_rows, ["vec_id"], ["vector"])


def _score_top_k_candidates(
    queries: DataFrame, items: DataFrame, blocks: int, lists: "_Lists"
) -> DataFrame:
    """Compute exact scores for a superset of each query's top k. Vector lengths must match."""
    items = items.select("vec_id", "vector")
    block_id = pmod(xxhash64("vec_id"), lit(blocks))
    block_results = [
        _survivors(queries.filter(block_id == i), items, lists) for i in range(blocks)
    ]
    candidates = reduce(DataFrame.union, (df for df, _ in block_results))
    num_candidates = sum(count for _, count in block_results)

    incomplete = salted_join(
        candidates.filter("missing != 0"), items, ["vec_id"], at_most=num_candidates
    )
    query_vectors = queries.selectExpr("vec_id AS query_id", "vector AS query")
    missing_score = map_column(
        struct("query", "vector", "missing"), lists.missing_part, "long"
    )
    rescored = salted_join(
        incomplete, query_vectors, ["query_id"], at_most=num_candidates
    ).select("query_id", "vec_id", (col("score") + missing_score).alias("score"))
    return candidates.filter("missing = 0").drop("missing").unionByName(rescored)


def _survivors(
    block: DataFrame, items: DataFrame, lists: "_Lists"
) -> tuple[DataFrame, int]:
    """Run phases 1 and 2 for a block of queries and return the candidate pairs and their count."""
    sc = items.sparkSession.sparkContext
    query_table = block.toArrow()
    queries_bc = sc.broadcast(
        (query_table["vec_id"].to_numpy(), to_matrix(query_table["vector"]))
    )
    local_top_k = items.mapInArrow(
        partial(lists.local_heads, queries_bc), "query long, score long"
    )
    ranked = get_top_n_per_key(local_top_k, ["query"], [desc("score")], lists.k)
    kth_scores = ranked.filter(col("position") == lists.k).toArrow()
    cutoffs = np.full(len(query_table), -_MAX_MAGNITUDE)
    cutoffs[kth_scores["query"].to_numpy()] = kth_scores["score"].to_numpy()

    cutoffs_bc = sc.broadcast(cutoffs)
    find_candidates = partial(lists.sufficient_entries, queries_bc, cutoffs_bc)
    result = materialize_with_count(
        items.mapInArrow(find_candidates, f"{_SCORES_SCHEMA}, missing long")
    )
    queries_bc.destroy()
    cutoffs_bc.destroy()
    return result


@dataclass(frozen=True)
class _Lists:
    """Executor-side operations on the partial score lists for each TPUT phase."""

    k: int
    slices: int

    def local_heads(
        self, queries_bc: Broadcast, batches: Iterator
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's k highest scores among the top items of this task's lists."""
        top_k = np.full((len(queries_bc.value[0]), self.k), -_MAX_MAGNITUDE)
        for query_range, _, partial_scores, is_not_self in self._tiles(
            queries_bc, batches
        ):
            # Take k + 1 because the top items may include the query itself.
            depth = min(self.k + 1, partial_scores.shape[2])
            is_top = np.zeros_like(is_not_self)
            for top_indices in np.argpartition(partial_scores, -depth)[:, :, -depth:]:
                np.put_along_axis(is_top, top_indices, True, axis=1)
            scores = np.where(
                is_top & is_not_self, partial_scores.sum(axis=0), -_MAX_MAGNITUDE
            )
            top_k[query_range] = np.partition(
                np.hstack([top_k[query_range], scores]), -self.k
            )[:, -self.k :]
        query_idx, score_idx = np.nonzero(top_k > -_MAX_MAGNITUDE)
        yield pa.record_batch(
            {"query": query_idx, "score": top_k[query_idx, score_idx]}
        )

    def sufficient_entries(
        self, queries_bc: Broadcast, cutoffs_bc: Broadcast, batches: Iterator
    ) -> Iterator[pa.RecordBatch]:
        """Yield pairs that may reach the cutoff, with a partial sum and a missing-slice bitmask."""
        for query_range, item_ids, partial_scores, is_not_self in self._tiles(
            queries_bc, batches
        ):
            cutoff = cutoffs_bc.value[query_range, None]
            # Use half the per-slice share of the cutoff to keep the upper bounds tight.
            threshold = cutoff // self.slices - np.abs(cutoff) // (2 * self.slices)
            upper_bounds = np.maximum(partial_scores, threshold - 1).sum(axis=0)
            query_idx, item_idx = np.nonzero((upper_bounds >= cutoff) & is_not_self)
            order = np.lexsort(
                (item_ids[item_idx], -upper_bounds[query_idx, item_idx], query_idx)
            )
            query_idx = query_idx[order]
            item_idx = item_idx[order]
            candidate_partials = partial_scores[:, query_idx, item_idx]
            is_known = candidate_partials >= threshold[query_idx, 0]

            # Prune candidates ranked below k fully scored items, so a large tie emits only k rows.
            is_exact = is_known.all(axis=0)
            exact_before = np.cumsum(is_exact) - is_exact
            keep_mask = (
                exact_before - exact_before[np.searchsorted(query_idx, query_idx)]
                < self.k
            )
            columns = {
                "query_id": queries_bc.value[0][query_range][query_idx],
                "vec_id": item_ids[item_idx],
                "score": (candidate_partials * is_known).sum(axis=0),
                "missing": (1 << np.arange(self.slices)) @ ~is_known,
            }
            yield pa.record_batch(
                {name: values[keep_mask] for name, values in columns.items()}
            )

    def missing_part(self, pairs: pa.StructArray) -> pa.Array:
        queries, items, missing_bitmask = pairs.flatten()
        partial_scores = self._partials(
            to_matrix(queries), to_matrix(items), lambda a, b: (a * b).sum(axis=1)
        )
        is_missing = missing_bitmask.to_numpy() >> np.arange(self.slices)[:, None] & 1
        return pa.array((partial_scores * is_missing).sum(axis=0))

    def _tiles(
        self, queries_bc: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        """Yield each tile's query range, item ids, partial scores and mask excluding self-matches."""
        query_ids, query_vectors = queries_bc.value
        for batch in batches:
            for item_start in range(0, len(batch), _TILE_ITEMS):
                tile = batch.slice(item_start, _TILE_ITEMS)
                item_ids = tile["vec_id"].to_numpy()
                items = to_matrix(tile["vector"])
                for query_start in range(0, len(query_ids), _TILE_QUERIES):
                    query_range = slice(query_start, query_start + _TILE_QUERIES)
                    partial_scores = self._partials(
                        query_vectors[query_range], items, lambda a, b: a @ b.T
                    )
                    yield query_range, item_ids, partial_scores, query_ids[
                        query_range, None
                    ] != item_ids

    def _partials(
        self, queries: np.ndarray, items: np.ndarray, product_fn: Callable
    ) -> np.ndarray:
        """Compute each slice's partial scores using the fastest dtype that keeps them exact."""
        limit = _MAX_MAGNITUDE // self.slices
        score_bound = (
            float(np.abs(queries).max()) * float(np.abs(items).max()) * items.shape[1]
        )
        dtype = (
            np.float64
            if score_bound < 2**53
            else np.int64 if score_bound < limit else object
        )
        operands = (
            np.array_split(matrix.astype(dtype), self.slices, 1)
            for matrix in (queries, items)
        )
        scores = np.stack(list(map(product_fn, *operands)))
        return (scores.clip(-limit, limit) if dtype is object else scores).astype(
            np.int64
        )
