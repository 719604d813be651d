"""Linear-time algorithms for finding maximum-sum segments in a sequence of scores."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """A half-open range ``[start, end)`` and its total score."""

    start: int
    end: int
    score: float


def find_best_segment(scores: Iterable[float]) -> Segment:
    """Return the first maximum-sum segment, or an empty segment if no score is positive."""
    best, start, total = (0, 0, 0.0), 0, 0.0
    for end, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            start, total = end, 0.0
        elif total > best[2]:
            best = (start, end, total)
    return Segment(*best)


class _Candidate(NamedTuple):
    """A candidate segment with the prefix sums ``before`` and ``after`` it.

    ``lower`` is the index of the nearest preceding candidate with a smaller ``before``, or -1.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return the best segment and, recursively, those to its left and right, ordered by position.

    Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences", 1999.
    """
    stack: list[_Candidate] = []
    total = 0.0
    for position, score in enumerate(scores):
        start = position
        prefix_sum = total
        total = total + score
        if score <= 0:
            continue
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].before >= prefix_sum:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].after >= total:
                break
            previous = stack[lower_idx]
            del stack[lower_idx:]
            start = previous.start
            prefix_sum = previous.before
            lower_idx = previous.lower
        stack.append(_Candidate(start, position + 1, prefix_sum, total, lower_idx))
    return [Segment(seg.start, seg.end, seg.after - seg.before) for seg in stack]
