"""Test that the three-phase search returns the exact top-k and prunes most candidates."""

import numpy as np
import pytest

from crawlsieve.llm import search
from crawlsieve.scaling import limits
from crawlsieve.session import temporary_settings
from tests.support.build import make_df
from tests.support.compare import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list[tuple], items: list[tuple], k: int):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in items if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    ("low", "high", "slices"),
    [(-1, 2, 2), (-500, 500, 7), (2**29, 2**29 + 3, 1)],
    ids=["ties", "more slices than dimensions", "beyond double precision"],
)
def test_top_k_is_exact_across_multiple_query_blocks(spark, low, high, slices):
    items = list(
        enumerate(np.random.default_rng(0).integers(low, high, (600, 5)).tolist())
    )
    queries = [*items[:300], (1_000, [-x for x in items[0][1]]), (1_001, [0] * 5)]
    with temporary_settings(spark, {limits.BROADCAST_BYTES_CONF: "0"}):
        input_dfs = (make_df(spark, rows, VECTOR_SCHEMA) for rows in (queries, items))
        result_df = search.top_inner_products(*input_dfs, k=4, slices=slices)
    assert_same_rows(result_df, brute_force_top_k(queries, items, 4))


def test_cutoff_prunes_most_pairs_despite_duplicate_vectors(spark, monkeypatch):
    vectors = np.random.default_rng(0).integers(-200, 200, (6_000, 32))
    vectors[::3] = vectors[0]
    items = list(enumerate(vectors.tolist()))
    candidates = []
    find_candidates = search._survivors

    def record_candidates(*args):
        candidates.append(find_candidates(*args))
        return candidates[-1]

    monkeypatch.setattr(search, "_survivors", record_candidates)
    items_df = make_df(spark, items, VECTOR_SCHEMA)
    result_df = search.top_inner_products(items_df.filter("vec_id < 30"), items_df)
    assert_same_rows(result_df, brute_force_top_k(items[:30], items, 10))
    assert sum(count for _, count in candidates) < 0.05 * 30 * len(items)


def test_large_components_saturate_instead_of_overflowing(spark):
    rows = [(0, [3e38, 0.0]), (1, [3e38, 0.0]), (2, [-3e38, 0.0]), (3, [0.0, 1.0])]
    embeddings_df = make_df(spark, rows, "vec_id long, embedding array<float>")
    items_df = embeddings_df.select(
        "vec_id", search.quantize("embedding").alias("vector")
    )
    result_df = search.top_inner_products(items_df.filter("vec_id = 0"), items_df)
    assert_same_rows(result_df, [(0, 1, 1, 2**61), (0, 2, 3, 0), (0, 3, 2, -(2**61))])
