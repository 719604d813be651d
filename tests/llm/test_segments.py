"""Test the linear-time segment scans against a brute-force search."""

from hypothesis import given, settings
from hypothesis import strategies as st

from crawlsieve.llm.common.segments import find_best_segment, find_maximal_segments


def brute_force_segments(scores: list[int], low: int, high: int) -> list[tuple]:
    """Find the shortest maximum-sum segment in [low, high), then recurse on both sides of it."""
    spans = [
        (a, b, sum(scores[a:b]))
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    start, end, score = max(spans, key=lambda s: (s[2], s[0] - s[1]), default=(0, 0, 0))
    if score <= 0:
        return []
    left = brute_force_segments(scores, low, start)
    right = brute_force_segments(scores, end, high)
    return [*left, (start, end, score), *right]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_best_and_maximal_segments_match_brute_force(scores):
    expected = brute_force_segments(scores, 0, len(scores))
    assert find_maximal_segments(scores) == expected
    start, end, score = find_best_segment(scores)
    assert (
        score == sum(scores[start:end]) == max((s for _, _, s in expected), default=0)
    )


def test_many_disjoint_segments_take_linear_time():
    assert len(find_maximal_segments([1, -2] * 100_000)) == 100_000
