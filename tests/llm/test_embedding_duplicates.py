"""Tests for embedding deduplication: forest partitioning, neighbour recall and edge counts."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from crawlsieve.llm.dedup import embeddings
from crawlsieve.llm.dedup.forest import Splitter, build_forest
from crawlsieve.llm.dedup.screening import quantize_vectors, prune_leaves
from crawlsieve.scaling.scratch import materialize
from tests.llm import brute_force
from tests.support.build import make_df
from tests.support.compare import assert_same_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_neighbours(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Generate a neighbour for each vector with exactly the given cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return (
        cosine * unit_vectors
        + np.sqrt(1 - cosine**2)
        * orthogonal
        / np.linalg.norm(orthogonal, axis=1)[:, None]
    )


def test_matches_brute_force_near_threshold_and_in_tiled_cluster(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(900, 24))
    cluster = rng.normal(size=24) + rng.normal(size=(700, 24)) * rng.uniform(
        0, 0.15, (700, 1)
    )
    matches = make_neighbours(rng, base[:500], 0.9801)
    near_misses = make_neighbours(rng, base[500:], 0.9799)
    vectors = np.vstack([base, matches, near_misses, cluster, cluster[:50]]).tolist()
    rows = [
        (int(i), vector, 0) for i, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    actual = embeddings.find_near_duplicate_vectors(
        make_df(spark, rows, EMBEDDING_SCHEMA), leaf_rows=60, tile_rows=150
    )
    assert_same_rows(actual, brute_force.cluster_vectors(rows))


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    cluster_size = 20_000
    near_duplicates = rng.normal(size=16) + rng.normal(
        scale=0.01, size=(cluster_size, 16)
    )
    vectors = np.vstack([near_duplicates, rng.normal(size=(50, 16))]).tolist()
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    tile_row_counts = []
    make_tiles = embeddings._tiles

    def spy_on_tiles(*args):
        tile_row_counts.append(make_tiles(*args).count())
        return make_tiles(*args)

    monkeypatch.setattr(embeddings, "_tiles", spy_on_tiles)
    actual = embeddings.find_near_duplicate_vectors(
        make_df(spark, rows, EMBEDDING_SCHEMA)
    )
    expected = [
        (n, cluster_size - 1, 0, n == 0) if n < cluster_size else (n, 0, n, True)
        for n, _, _ in rows
    ]
    assert_same_rows(actual, expected)
    assert sum(tile_row_counts) < cluster_size / 10


def test_deep_trees_assign_all_vectors_to_small_leaves_despite_nonzero_mean(spark):
    rng = np.random.default_rng(0)
    biased_vectors = rng.normal(size=(3_000, 32)) + 1
    vectors = np.vstack(
        [biased_vectors, make_neighbours(rng, biased_vectors, 0.98)]
    ).tolist()
    df = make_df(spark, enumerate(vectors), "node long, vector array<double>")
    materialized_df = materialize(
        df.selectExpr("*", "0 AS group", "node AS fingerprint")
    )
    leaves = build_forest(materialized_df, Splitter(leaf_rows=32, spill=0.1), trees=4)
    assert leaves.groupBy("cell").count().agg(F.max("count")).first()[0] < 150
    cells_by_node = dict(leaves.groupBy("node").agg(collect_list("cell")).collect())
    assert (
        len(cells_by_node) == len(vectors)
        and min(map(len, cells_by_node.values())) >= 4
    )
    assert (
        np.mean(
            [
                bool(set(cells_by_node[n]) & set(cells_by_node[n + 3_000]))
                for n in range(3_000)
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize("scale", [1e-300, 1e300])
def test_pruning_keeps_threshold_pairs_once_and_preserves_oversized_leaf(spark, scale):
    rng, num_pairs = np.random.default_rng(0), 100
    # One dominant component leaves few quantization levels for the rest, maximizing rounding error.
    spiked = rng.normal(size=(200, 200)) + 150 * np.eye(200)
    vectors = (
        np.vstack([spiked, make_neighbours(rng, spiked[:num_pairs], 0.98)]) * scale
    )
    df = make_df(spark, enumerate(vectors.tolist()), "node long, vector array<double>")
    duplicate_leaves = [
        (node, leaf) for node in range(len(vectors)) for leaf in range(8)
    ]
    oversized_leaf = [(node, 8) for node in range(1_000, 1_400)]
    leaves = make_df(spark, duplicate_leaves + oversized_leaf, "node long, cell long")
    cells = prune_leaves(
        quantize_vectors(df), leaves, threshold=0.98, most_rows=len(vectors)
    )
    actual = cells.groupBy("cell").agg(sort_array(collect_list("node"))).collect()
    expected = [[node, node + 200] for node in range(num_pairs)] + [
        [node for node, _ in oversized_leaf]
    ]
    assert sorted(nodes for _, nodes in actual) == expected
