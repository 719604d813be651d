"""Tests that the similarity join finds all mirror pairs and prunes ineligible candidates."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from crawlsieve.operators import mirrors
from crawlsieve.schemas import CAPTURES
from tests.support.build import make_capture, make_df
from tests.support.compare import assert_same_rows


def make_captures_df(spark, sites: dict[str, set[str]]):
    rows = [
        make_capture(digest, domain)
        for domain, digests in sites.items()
        for digest in digests
    ]
    return make_df(spark, rows, CAPTURES)


def brute_force_mirror_pairs(
    sites: dict[str, set[str]], min_shared=3, min_jaccard=Fraction(1, 4)
):
    for (a, digests_a), (b, digests_b) in combinations(sorted(sites.items()), 2):
        shared = len(digests_a & digests_b)
        union = len(digests_a | digests_b)
        if shared >= min_shared and Fraction(shared, union) >= min_jaccard:
            yield a, b, len(digests_a), len(digests_b), shared, shared / union


@pytest.fixture
def meetings(monkeypatch) -> list[int]:
    """Record the output row count of each candidate join."""
    row_counts = []
    original_join = mirrors.expanding_join

    def join_and_count(*args):
        joined_df = original_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(mirrors, "expanding_join", join_and_count)
    return row_counts


@pytest.mark.parametrize("thresholds", [(3, Fraction(1, 4)), (1, Fraction(3, 5))])
def test_mirror_pairs_match_brute_force_across_set_sizes(spark, thresholds):
    rng = random.Random(0)
    sections = [
        {f"{n}/{page}" for page in range(rng.choice([1, 1, 2, 9]))} for n in range(10)
    ]
    sites = {
        f"site{number}": {
            f"own {number}/{page}" for page in range(rng.randrange(4))
        }.union(*rng.sample(sections, rng.randrange(1, 6)))
        for number in range(80)
    }
    expected = list(brute_force_mirror_pairs(sites, *thresholds))
    assert expected
    assert_same_rows(
        mirrors.find_mirror_pairs(make_captures_df(spark, sites), *thresholds), expected
    )


def test_shared_boilerplate_pages_generate_no_candidate_pairs(spark, meetings):
    boilerplate = {"parked", "login", "search", "empty"}
    sites = {
        f"site{n}": boilerplate | {f"own {n}/{page}" for page in range(9)}
        for n in range(300)
    }
    sites["copy"] = sites["site7"]
    result_df = mirrors.find_mirror_pairs(make_captures_df(spark, sites))
    assert_same_rows(result_df, [("copy", "site7", 13, 13, 13, 1.0)])
    assert meetings == [2 * 2]


def test_candidate_count_for_full_mirrors_is_independent_of_page_count(spark, meetings):
    pages = {f"page {number}" for number in range(200)}
    sites = {f"mirror{number}": pages | {f"imprint {number}"} for number in range(20)}
    assert_same_rows(
        mirrors.find_mirror_pairs(make_captures_df(spark, sites)),
        brute_force_mirror_pairs(sites),
    )
    assert meetings == [20 * 20]
