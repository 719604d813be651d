"""Test hostname word segmentation and the URL classifier built on it. All sites are fictional."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from crawlsieve.llm.filters.naive_bayes import NaiveBayes
from crawlsieve.llm.filters.segmentation import find_best_segmentation, word_cost
from crawlsieve.llm.filters.urls import Rule, classify_urls
from tests.support.build import make_df
from tests.support.compare import assert_same_rows

SPAM_WORDS = ["lucky", "bonus", "spin", "win"]
BENIGN_WORDS = [
    "essex",
    "roads",
    "garden",
    "school",
    "library",
    "news",
    "river",
    "town",
]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 50)),
)
def test_best_segmentation_has_minimum_cost(name, counts):
    def compute_cost(segmentation):
        return sum(word_cost(word, counts, 1_000) for word in segmentation)

    split_points = (
        points
        for n in range(len(name))
        for points in combinations(range(1, len(name)), n)
    )
    segmentations = (
        [name[a:b] for a, b in pairwise([0, *points, len(name)])]
        for points in split_points
    )
    actual = find_best_segmentation(name, counts, 1_000)
    assert "".join(actual) == name and compute_cost(actual) == pytest.approx(
        min(map(compute_cost, segmentations))
    )


def test_blocks_unlabelled_hosts_whose_words_cooccur_with_flagged_words(spark):
    sites = [(a + b, f"{a} {b}") for a, b in combinations(BENIGN_WORDS, 2)]
    for flagged_word in ("poker", "bets"):
        sites += [
            (a + flagged_word + b, f"{a} {b}") for a, b in combinations(SPAM_WORDS, 2)
        ]
    sites += [("luckyspinbonus", ""), ("townriver", ""), ("quackcures", "")]
    rows = [(0, f"https://{name}.test/", f"<title>{title}") for name, title in sites]
    pages_df = make_df(spark, rows, "page_id long, url string, html string")
    rules = [Rule("allow", "spinbetswin.test"), Rule("block", "essexnews.test")]
    labels = when(col("url").contains("quack"), True)
    results = {
        row.host[:-5]: row
        for row in classify_urls(pages_df, rules, unwanted=labels).collect()
    }

    assert results["luckypokerwin"].host_words == ["lucky", "poker", "win", "test"]
    assert results["essexroads"].host_words == ["essex", "roads", "test"]
    blocked = ["luckypokerwin", "luckyspinbonus", "quackcures", "essexnews"]
    allowed = ["essexroads", "townriver", "spinbetswin"]
    assert [results[name].verdict for name in blocked + allowed] == ["block"] * 4 + [
        "allow"
    ] * 3


def test_naive_bayes_multiplies_smoothed_odds_per_token_occurrence(spark):
    rows = [(["a", "a"], True), (["a"], False), (["b"], False), (["c"], None)]
    examples_df = make_df(spark, rows, "tokens array<string>, label boolean")
    probability = (
        NaiveBayes.fit(examples_df)
        .probability("tokens")
        .cast("decimal(5,4)")
        .cast("double")
    )
    odds = [2 / 3 * ratio for ratio in ((3.5 / 2.5) ** 2, 3.5 / 2.5, 0.5 / 1.5, 1)]
    assert_same_rows(
        examples_df.select(probability), [(round(o / (1 + o), 4),) for o in odds]
    )
