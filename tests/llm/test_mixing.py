"""Tests that the mixture schedule interleaves sources evenly and is independent of partitioning."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawlsieve.llm.mixing import plan_mixture
from tests.llm.corpus import words
from tests.support.build import make_df
from tests.support.compare import assert_same_rows

WEIGHTS = {"a": 5.0, "b": 2.0, None: 1.0}
BLOCK_WORDS = 16


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices([*WEIGHTS, "unweighted"], k=600)
    rows = [
        (n, s, " ".join(words(rng, rng.randint(1, 40)))) for n, s in enumerate(sources)
    ]
    return make_df(spark, rows, "doc_id long, source string, text string")


def build_mixture_plan(docs, **overrides):
    weights = make_df(
        docs.sparkSession, WEIGHTS.items(), "source string, weight double"
    )
    return plan_mixture(
        docs, weights, **{"max_epochs": 3, "block_words": BLOCK_WORDS} | overrides
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return build_mixture_plan(docs)


def test_slots_follow_van_der_corput_sequence_over_cumulative_shares(mixture):
    blocks = mixture.pieces.groupBy("slot", "source", "rank").agg(
        F.sum("words").alias("words")
    )
    slots = blocks.orderBy("slot").collect()
    counts = Counter(row.source for row in slots)
    num_bits = (mixture.slots - 1).bit_length()
    source_by_point = [
        source for source in (None, "a", "b") for _ in range(counts[source])
    ]
    points = (int(f"{step:0{num_bits}b}"[::-1], 2) for step in range(2**num_bits))
    assert [row.source for row in slots] == [
        source_by_point[p] for p in points if p < mixture.slots
    ]
    assert sum(row.words != BLOCK_WORDS for row in slots) <= len(WEIGHTS)

    running_counts = Counter()
    for index, row in enumerate(slots):
        assert (row.slot, row.rank) == (index, running_counts[row.source])
        assert all(
            abs(running_counts[s] - index * weight / 8) < 4
            for s, weight in WEIGHTS.items()
        )
        running_counts[row.source] += 1


def test_arranges_whole_documents_in_mixture_order(docs, mixture):
    arranged = mixture.arrange(docs).collect()
    doc_counts = Counter(row.doc_id for row in arranged)
    assert all(
        abs(doc_counts[r.doc_id] - r.taken / r.size) <= 0.5
        for r in mixture.usage().collect()
    )
    prefix_word_counts = Counter()
    for row in arranged[: len(arranged) // 10]:
        prefix_word_counts[row.source] += len(row.text.split())
    shares = {
        source: 8 * count / prefix_word_counts.total()
        for source, count in prefix_word_counts.items()
    }
    assert shares == pytest.approx(WEIGHTS, abs=0.4)


def test_plan_depends_on_seed_but_not_partitioning(docs, mixture):
    assert_same_rows(build_mixture_plan(docs.repartition(5)).usage(), mixture.usage())
    assert (
        not build_mixture_plan(docs, seed=1)
        .usage()
        .exceptAll(mixture.usage())
        .isEmpty()
    )


def test_oversized_mixture_is_capped_at_max_epochs(docs):
    usage = build_mixture_plan(docs, scale=10.0).usage()
    assert usage.filter("taken != if(source = 'unweighted', 0, 3 * size)").isEmpty()
