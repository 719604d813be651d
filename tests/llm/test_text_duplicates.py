"""Test sketch accuracy and that skewed LSH buckets cluster exactly without comparing all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlsieve.llm.dedup import hyperminhash, texts
from crawlsieve.llm.dedup.hyperminhash import BUCKETS, Banding
from crawlsieve.scaling import scratch
from crawlsieve.session import temporary_settings
from tests.llm import brute_force
from tests.llm.corpus import replace_random_words, words
from tests.support.build import make_df
from tests.support.compare import assert_same_rows
from tests.support.spark import get_physical_plan, list_scratch_folders

DOC_SCHEMA = "doc_id long, text string"


def test_jaccard_estimates_are_accurate_for_short_and_long_texts(spark):
    rng = random.Random(0)
    originals = [words(rng, length) for length in (12, 100, 5_000) for _ in range(10)]
    pairs = [
        (text, replace_random_words(rng, text, rng.randint(0, len(text) // 6)))
        for text in originals
    ]
    pairs = [(" ".join(left), " ".join(right)) for left, right in pairs]
    df = make_df(spark, pairs, "a string, b string")
    for side in "ab":
        sketch = hyperminhash.sketch(side, 5)
        df = df.withColumns(
            {f"{side}_r": sketch["registers"], f"{side}_n": sketch["size"]}
        )
    similarity_col = hyperminhash.estimate_similarity("a_r", "a_n", "b_r", "b_n")[
        "similarity"
    ]
    for text_a, text_b, estimate in df.select("a", "b", similarity_col).collect():
        shingles_a = brute_force.shingle_set(text_a)
        shingles_b = brute_force.shingle_set(text_b)
        assert estimate == pytest.approx(
            len(shingles_a & shingles_b) / len(shingles_a | shingles_b), abs=0.1
        )


@pytest.mark.parametrize("size", [100, 3_000])
def test_expected_collisions_match_observed_rate_for_disjoint_sets(size):
    hashes = np.random.default_rng(0).integers(0, 2**64, (400, size), np.uint64)
    registers = hyperminhash.compute_registers(list(np.sort(hashes)))
    collisions = (registers[:200, None] == registers[None, 200:]) & (
        registers[:200, None] != 0
    )
    (expected,) = hyperminhash.expected_collisions(np.array([size]), np.array([size]))
    assert collisions.sum(axis=2).mean() == pytest.approx(expected, rel=0.2)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_banding_fits_sketch_and_bounds_false_negative_rate(threshold):
    bands, width = Banding.for_threshold(threshold, 1e-5)
    assert bands * width <= BUCKETS and (1 - threshold**width) ** bands <= 1e-5


def test_large_clusters_and_templates_are_grouped_exactly_with_few_comparisons(
    spark, monkeypatch
):
    rng = random.Random(0)
    template = words(rng, 100)
    base_words = words(rng, 150)
    chained_variants = [words(rng, 80)]
    for _ in range(150):
        chained_variants.append(
            replace_random_words(
                rng, rng.choice(chained_variants), rng.choice([1, 1, 2])
            )
        )
    contents = [
        *(template + words(rng, rng.randint(3, 25)) for _ in range(500)),
        *(replace_random_words(rng, base_words, rng.randint(0, 4)) for _ in range(500)),
        *chained_variants,
    ]
    docs = list(zip(rng.sample(range(10_000), len(contents)), map(" ".join, contents)))
    pair_counts = []
    find_links = texts._SimilaritySearch._links

    def record_pair_count(search, pairs_df):
        pair_counts.append(pairs_df.distinct().count())
        return find_links(search, pairs_df)

    monkeypatch.setattr(texts._SimilaritySearch, "_links", record_pair_count)
    folders_before = list_scratch_folders(spark)
    groups_df = texts.find_near_duplicate_groups(
        make_df(spark, docs, DOC_SCHEMA), threshold=0.85
    )
    assert_same_rows(groups_df, brute_force.cluster_texts(docs, "0.85"))
    assert (
        groups_df.groupBy("component_id").count().agg(F.max("count")).first()[0] > 200
    )
    assert sum(pair_counts) < 15 * len(docs)
    assert len(list_scratch_folders(spark) - folders_before) == 1


def test_bands_are_computed_once_and_not_joined_with_their_counts(spark, monkeypatch):
    rng = random.Random(0)
    docs = [(doc_id, " ".join(words(rng, 30))) for doc_id in range(50)]
    plans, write_measured = [], scratch.write_measured

    def record_plan(df, write, /, **metrics):
        plans.append(get_physical_plan(df))
        return write_measured(df, write, **metrics)

    monkeypatch.setattr(scratch, "write_measured", record_plan)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        texts.find_near_duplicate_groups(make_df(spark, docs, DOC_SCHEMA))
    banding_plans = [plan for plan in plans if "apply(registers" in plan]
    assert len(banding_plans) == 1 and "Join" not in banding_plans[0]


def test_groups_nulls_blanks_and_duplicates_alongside_skewed_bucket(spark, either_plan):
    rng = random.Random(0)
    base_words = words(rng, 150)
    docs = [
        (doc_id, " ".join(replace_random_words(rng, base_words, 1)))
        for doc_id in range(1, 30)
    ]
    docs += [docs[0], (None, docs[1][1]), (3, " ".join(words(rng, 40)))]
    docs += [(40, None), (41, ""), (42, " \n"), (None, None), (43, "one"), (44, "One")]
    groups_df = texts.find_near_duplicate_groups(
        make_df(spark, docs, DOC_SCHEMA), threshold=0.85
    )
    assert_same_rows(groups_df, brute_force.cluster_texts(docs, "0.85"))
