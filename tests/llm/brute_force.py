"""Brute-force reference implementations of the corpus operators, using all-pairs comparison."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, cycle

import numpy as np
import tiktoken

from crawlsieve.llm.tables import rank_file_path
from crawlsieve.llm.tokens.bpe import read_ranks
from crawlsieve.llm.tokens.pretokens import STANDARD_PATTERN


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingle_set(text: str | None) -> set[tuple]:
    """Return the five-word shingles, or one shingle of all words if the text is shorter."""
    words = split_words(text)
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def find_connected_components(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum ID in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def cluster_texts(docs: list[tuple], threshold: str) -> list[tuple]:
    """Return (ID, shingle count, component, keep flag) for each (ID, text) pair."""
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [shingle_set(text) for _, text in docs]
    min_jaccard, edges = Fraction(threshold), []
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= min_jaccard * (len(left) + len(right) - overlap):
            edges.append((i, j))
    components = find_connected_components(ids, edges)
    return [
        (i, len(shingles), c, i == c)
        for i, shingles, c in zip(ids, shingle_sets, components)
    ]


def cluster_vectors(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    """Return (ID, degree, component, keep flag) for each (ID, vector, label) row."""
    candidate_groups = {}
    for row, (_, vector, label) in enumerate(rows):
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        if label is not None and is_finite and any(vector):
            candidate_groups.setdefault((label, len(vector)), []).append(row)
    edges = []
    for members in candidate_groups.values():
        vectors = np.array([rows[row][1] for row in members])
        norms = np.linalg.norm(vectors, axis=1)
        is_similar = np.triu(
            vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1
        )
        edges += [(members[i], members[j]) for i, j in np.argwhere(is_similar)]
    ids = [row[0] for row in rows]
    degrees = Counter(row for edge in edges for row in edge)
    return [
        (ids[r], degrees[r], c, ids[r] == c)
        for r, c in enumerate(find_connected_components(ids, edges))
    ]


def compute_source_targets(sizes: dict) -> dict:
    """Allocate 150% of the total by weights 5, 2, 1, redistributing any excess over 2x a source."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sources, cycle([5, 2, 1]))), {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            s: 2 * sizes[s]
            for s, weight in weights.items()
            if scale * weight > 2 * sizes[s]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def match_url_rule(url: str | None, rules) -> tuple:
    """Return the host, path, and the longest matching rule's name and verdict (or two nulls)."""
    _, separator, rest = (url or "").partition("://")
    host, slash, path = (
        re.split("[?#]", rest)[0].partition("/") if separator else ("", "", "")
    )
    host, path = host.encode().lower().decode(), slash + path
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in rules
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def build_tiktoken_encoding(
    name: str = "byte_bpe_50k.tiktoken", pattern: str = STANDARD_PATTERN
):
    """Build a reference tiktoken encoding from the same vocabulary file."""
    ranks = read_ranks(rank_file_path(name=name))
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
