"""Extract a web page's main text as its maximum-scoring subsequence of words and tags.

Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation",
2009. A word's score is the probability that words of its kind are content, and a tag is penalized
in proportion to the probability that it is not. Pages that mark their content with ``article`` or
``main`` serve as labelled training data. Each is counted twice, with and without its content
markers, so that the model also applies to unmarked pages.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from crawlsieve.llm.common.arrays import (
    map_column,
    to_python_list,
    iter_slices,
    sanitize_utf8,
)
from crawlsieve.llm.common.segments import find_best_segment
from crawlsieve.llm.pages.markup import LAYOUT_TAGS, PROSE_TAGS, Token, tokenize

# Penalty for a tag with content probability 0, in units of words with content probability 1.
_TAG_COST = 3.25
# A page whose best region scores below this is treated as having no main content.
_MIN_SCORE = 0.25
# A marked element with less than this fraction of a page's words is a teaser, not main content.
_MIN_MARKED_SHARE = 0.1
# Prior content probabilities by role and place, and their weight as a token pseudocount.
_ROLE_PRIORS = {"word": 0.9, "link": 0.2, "layout": 0.1, "tag": 0.95}
_PLACE_PRIORS = {"inside": 0.98, "outside": 0.01}
_PRIOR_TOKENS = 2.0
_COUNTS_SCHEMA = "role string, element string, place string, container string, content long, tokens long"
_HASH_RANGE = 2**32


class Kind(NamedTuple):
    """A token's scoring features. ``place`` is relative to the content markers; empty means any."""

    role: str
    element: str
    place: str
    container: str

    @property
    def general(self) -> "Kind":
        """The backoff kind: the same features with a wildcard container."""
        return Kind(self.role, self.element, self.place, "*")

    @property
    def prior(self) -> float:
        """The prior probability that a token of this kind is content."""
        return _PLACE_PRIORS.get(self.place) or _ROLE_PRIORS[self.role]


@dataclass(frozen=True)
class ContentModel:
    """Learned content probabilities per token kind. An empty model falls back to the priors."""

    shares: dict[Kind, float] = field(default_factory=dict)

    def main_text(self, html: Column | str) -> Column:
        """Extract the page's highest-scoring region as one line of text, without boilerplate.

        Character references are decoded, and whitespace and block boundaries collapse to single
        spaces. Ties prefer the first region. Null, empty and boilerplate-only pages return an empty
        string, and long pages are not truncated. Rows are processed independently, so duplicate
        rows, extra columns and empty input need no special handling.
        """
        return map_column(sanitize_utf8(html), self._extract_all, "string")

    def _extract_all(self, pages: pa.Array) -> pa.Array:
        return pa.array(map(self.extract, to_python_list(pages)), pa.string())

    def extract(self, html: str) -> str:
        """Extract the main text of a single page."""
        page = _Page(html)
        start, end, score = find_best_segment(
            _TAG_COST * (prob - 1) if token.tag else prob * num_words
            for token, num_words, prob in zip(
                page.tokens, page.words, map(self._share, page.kinds())
            )
        )
        if score < _MIN_SCORE:
            return ""
        return " ".join("".join(map(_visible_text, page.tokens[start:end])).split())

    def _share(self, kind: Kind) -> float:
        return self.shares.get(kind) or self.shares.get(kind.general) or kind.prior


def fit_content_model(
    pages: DataFrame, sample_bytes: int = 16 * 1024**2
) -> ContentModel:
    """Fit a model on about ``sample_bytes`` of pages whose ``html`` has content markers.

    Pages are sampled by hash and deduplicated. The model stores one probability per token kind in
    the sample, so the sample size also bounds the model size.
    """
    marked = pages.select(sanitize_utf8("html").alias("html")).filter(
        col("html").rlike(r"""(?i)<(?:article|main)[\s>]|role=["']?main""")
    )
    total_bytes = marked.agg(F.sum(octet_length("html"))).first()[0] or 1
    hash_fraction = pmod(xxhash64("html"), lit(_HASH_RANGE)) / _HASH_RANGE
    sample = marked.filter(hash_fraction < sample_bytes / total_bytes).distinct()
    counts = (
        sample.mapInArrow(_count_tokens, _COUNTS_SCHEMA)
        .groupBy(*Kind._fields)
        .sum()
        .collect()
    )

    content_counts = Counter()
    token_counts = Counter()
    for role, element, place, container, num_content, num_tokens in counts:
        for exact in (
            Kind(role, element, place, container),
            Kind(role, element, "", container),
        ):
            for kind in (exact.general, exact):
                content_counts[kind] += num_content
                token_counts[kind] += num_tokens
    # Backoff kinds were inserted first, so each is ready as its container-specific kinds' prior.
    probs = {}
    for kind, num_tokens in token_counts.items():
        prior = probs.get(kind.general, kind.prior)
        probs[kind] = (content_counts[kind] + _PRIOR_TOKENS * prior) / (
            num_tokens + _PRIOR_TOKENS
        )
    return ContentModel(probs)


class _Page:
    """A page's ``tokens``, their word counts (``words``), and its marked main content element."""

    def __init__(self, html: str):
        self.tokens = list(tokenize(html))
        self.words = [len(token.text.split()) for token in self.tokens]
        word_counts = Counter()
        for token, num_words in zip(self.tokens, self.words):
            if num_words and token.context.marked:
                word_counts[token.context.marked] += num_words
        largest = max(word_counts, key=word_counts.get, default=0)
        self._content = (
            largest
            if word_counts[largest] >= _MIN_MARKED_SHARE * sum(self.words)
            else 0
        )

    def kinds(self) -> Iterator[Kind]:
        """Yield the kind of each token."""
        for tag, _, context in self.tokens:
            if tag:
                role = "layout" if tag in LAYOUT_TAGS else "tag"
            else:
                role = "link" if context.in_link else "word"
            place = ("inside" if context.marked else "outside") if self._content else ""
            yield Kind(role, tag or context.block, place, context.container)

    def examples(self) -> Iterator[tuple[Kind, int, bool]]:
        """Yield ``(kind, weight, is_content)`` per token, or nothing if the page is unmarked."""
        if not self._content:
            return
        content_indices = [
            i
            for i, token in enumerate(self.tokens)
            if token.context.marked == self._content
        ]
        for i, (token, num_words, kind) in enumerate(
            zip(self.tokens, self.words, self.kinds())
        ):
            yield kind, 1 if token.tag else num_words, content_indices[
                0
            ] <= i <= content_indices[-1]


def _visible_text(token: Token) -> str:
    return " " if token.tag in PROSE_TAGS or token.tag in LAYOUT_TAGS else token.text


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    token_counts = Counter()
    for batch in batches:
        for html in (
            html
            for chunk in iter_slices(batch["html"])
            for html in to_python_list(chunk)
        ):
            for kind, weight, is_content in _Page(html).examples():
                token_counts[kind] += weight
                content_counts[kind] += weight * is_content
    if rows := [
        (*kind, content_counts[kind], total) for kind, total in token_counts.items()
    ]:
        yield pa.record_batch(
            list(map(list, zip(*rows))), [*Kind._fields, "content", "tokens"]
        )
