"""Toxic passage detection and document-level toxicity scoring.

Each word is scored by its log-odds, which are slightly negative for ordinary words. A linear scan
finds all maximal-scoring segments, so a short toxic passage is not diluted by a long document. In
clean text these segments occur by chance with exponentially distributed scores, so their maximum
follows an extreme value distribution (Karlin and Altschul, 1990). This null distribution gives each
segment a p-value adjusted for text length. Significant segments are reported as passages, and their
total surprisal is calibrated to a probability.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    pmod,
    xxhash64,
)

from crawlsieve.llm.common import arrays
from crawlsieve.llm.common.characters import CodePoints
from crawlsieve.llm.common.segments import find_maximal_segments
from crawlsieve.llm.dedup.hyperminhash import Banding, band_keys, sketch
from crawlsieve.llm.filters.lexicon import Lexicon, PrefixTree
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import materialize, scratch_scope
from crawlsieve.scaling.windows import get_first_per_key

_FOLDS = 5
_SIGNIFICANCE = 0.05
_ASSESSMENT_SCHEMA = "score double, passages array<struct<start: long, end: long, score: double, p_value: double>>"
# Narrow LSH bands, so that texts sharing roughly half of their shingles collide.
_LOOSE_BANDS = Banding(bands=8, width=2)


@dataclass(frozen=True)
class _Segments:
    """A batch's maximal segments: ``text`` index and ``score`` per segment, ``words`` per text."""

    words: np.ndarray
    text: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class ChanceLaw:
    """Null distribution of segment scores in clean text.

    The expected number of segments per word with score >= s is ``rate * exp((floor - s) / scale)``.
    """

    rate: float
    floor: float
    scale: float

    @classmethod
    def fit(cls, scores: np.ndarray, num_words: int) -> "ChanceLaw":
        """Fit by the method of moments to segment scores from ``num_words`` words of clean text.

        The scale is at least 1: true log-odds give 1, and word burstiness can only increase it.
        """
        mean, scale = (
            (scores.mean(), max(scores.std(), 1.0)) if scores.size else (1.0, 1.0)
        )
        return cls(
            (scores.size + 1) / (num_words + 1), float(mean - scale), float(scale)
        )

    def p_values(self, segments: _Segments) -> np.ndarray:
        """Return the probability that clean text of equal length reaches each segment's score."""
        return np.exp(-self._surprise(segments))

    def evidence(self, segments: _Segments) -> np.ndarray:
        """Sum the surprisal of significant segments per text, falling back to its best segment."""
        surprisal = self._surprise(segments)
        best = np.zeros(len(segments.words))
        np.maximum.at(best, segments.text, surprisal)
        significant = surprisal * (surprisal >= -math.log(_SIGNIFICANCE))
        return np.maximum(best, np.bincount(segments.text, significant, len(best)))

    def _surprise(self, segments: _Segments) -> np.ndarray:
        """Return the surprisal, -log(p-value), even where the p-value would underflow a double."""
        expected = self.rate * segments.words[segments.text]
        gumbel = (segments.score - self.floor) / self.scale - np.log(expected)
        return np.maximum(gumbel, -np.log(-np.expm1(-np.exp(-gumbel.clip(-30, 30)))))


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, a null distribution, and a linear map from evidence to toxicity log-odds."""

    lexicon: Lexicon
    chance: ChanceLaw
    intercept: float
    slope: float

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score``, from 0 to 1, and its significant ``passages``.

        Each passage has zero-based ``start`` and ``end`` character offsets, a ``score`` and a
        ``p_value``. Null and empty texts have no passages and get the zero-evidence baseline score.
        """
        return arrays.map_column(
            arrays.sanitize_utf8(text), self._assess, _ASSESSMENT_SCHEMA
        )

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        segments, starts, ends = _EncodedWords(texts).segments(self.lexicon)
        p_values = self.chance.p_values(segments)
        spans = arrays.to_struct_array(
            start=starts, end=ends, score=segments.score, p_value=p_values
        )
        is_passage = p_values <= _SIGNIFICANCE
        passage_counts = np.bincount(segments.text[is_passage], minlength=len(texts))
        return arrays.to_struct_array(
            score=arrays.logistic(
                self.intercept + self.slope * self.chance.evidence(segments)
            ),
            passages=arrays.to_list_array(
                spans.filter(is_passage), arrays.lengths_to_offsets(passage_counts)
            ),
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold, preserving all columns.

    Rows are scored independently with no shuffle, so duplicate rows are all kept or all dropped.
    Empty input returns an empty DataFrame.
    """
    return docs.filter(model.assess("text")["score"] < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 8_000
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Up to ``examples_per_class`` documents per class are sampled by hash. The null distribution and
    calibration are fitted on out-of-fold segments, using the overall toxic rate as the class prior.

    Null ids, null labels and extra columns are ignored. A document is toxic if any of its labels
    is, and duplicate rows and near-duplicates count once. If either class has no examples, the
    model predicts a constant: approximately the toxic rate, or 0 if there are no labels.
    """
    with scratch_scope(docs.sparkSession):
        doc_labels = materialize(
            labels.select("doc_id", "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        )
        toxic_rate = doc_labels.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
        examples = _sample_examples(docs, doc_labels, examples_per_class)
        tree, toxic, clean = _count_words(examples)
        fold_lexicons = [
            tree.fit(
                toxic.sum(axis=1) - toxic[:, fold], clean.sum(axis=1) - clean[:, fold]
            )
            for fold in range(_FOLDS)
        ]
        segments, is_toxic = _out_of_fold_segments(examples, fold_lexicons)

    null_dist = ChanceLaw.fit(
        segments.score[~is_toxic[segments.text]], segments.words @ ~is_toxic
    )
    calibration = _fit_platt_scaling(null_dist.evidence(segments), is_toxic, toxic_rate)
    return ToxicityModel(
        tree.fit(toxic.sum(axis=1), clean.sum(axis=1)), null_dist, *calibration
    )


class _EncodedWords:
    """Texts tokenized into letter runs, encoded as ``codes`` into a lowercase ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        characters = CodePoints(texts)
        is_letter = characters.classes(r"[\p{L}\p{M}]")
        run_offsets = np.flatnonzero(characters.run_starts(is_letter))
        is_word = is_letter[run_offsets[:-1]] > 0
        encoded = characters.pieces(run_offsets).filter(is_word).dictionary_encode()
        self.vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        self.codes = encoded.indices.to_numpy()
        self._starts = run_offsets[:-1][is_word]
        self._ends = run_offsets[1:][is_word]
        self._text_starts = characters.bounds
        self.bounds = np.searchsorted(self._starts, characters.bounds)

    def segments(self, lexicon: Lexicon) -> tuple[_Segments, np.ndarray, np.ndarray]:
        """Return all maximal segments and their start and end character offsets in each text."""
        scores = lexicon.log_odds(self.vocabulary)[self.codes]
        rows = []
        for text_id in np.unique(
            np.searchsorted(self.bounds[1:], np.nonzero(scores > 0), "right")
        ):
            text_scores = scores[self.bounds[text_id] : self.bounds[text_id + 1]]
            # A segment never splits a run of same-sign scores, so collapse each run to its sum.
            runs = np.flatnonzero(np.diff(text_scores > 0, prepend=text_scores[0] <= 0))
            run_offsets = self.bounds[text_id] + np.append(runs, len(text_scores))
            for start, end, score in find_maximal_segments(
                np.add.reduceat(text_scores, runs).tolist()
            ):
                rows.append((text_id, run_offsets[start], run_offsets[end] - 1, score))
        *indices, score = np.reshape(rows, (-1, 4)).T
        text_id, first, last = np.array(indices, np.int64)
        text_start = self._text_starts[text_id]
        segments = _Segments(np.diff(self.bounds), text_id, score)
        return segments, self._starts[first] - text_start, self._ends[last] - text_start


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return ``text``, ``toxic`` and ``fold`` for a bounded sample with near-duplicates removed.

    Without deduplication, every rare word in a heavily duplicated toxic text would score as toxic.
    """
    toxic, clean = (
        doc_labels.filter(condition).orderBy(xxhash64("doc_id")).limit(max_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_labels = materialize(toxic.union(clean))
    sampled_docs = KeySet(sampled_labels.select("doc_id")).keep(
        docs.select("doc_id", "text")
    )
    texts = materialize(
        get_first_per_key(sampled_docs, ["doc_id"], ["text"])
        .join(sampled_labels, "doc_id")
        .withColumn("registers", sketch("text", width=5)["registers"])
    )

    bands = explode(band_keys("registers", _LOOSE_BANDS)).alias("band")
    is_duplicate = col("doc_id") > F.min("doc_id").over(
        Window.partitionBy("band", "toxic")
    )
    duplicates = (
        texts.select("doc_id", "toxic", bands)
        .withColumn("later", is_duplicate)
        .filter("later")
    )
    fold = pmod(xxhash64("text"), lit(_FOLDS)).alias("fold")
    deduped = texts.join(duplicates, "doc_id", "left_anti")
    return materialize(
        deduped.select(arrays.sanitize_utf8("text").alias("text"), "toxic", fold)
    )


def _count_words(examples: DataFrame) -> tuple[PrefixTree, np.ndarray, np.ndarray]:
    """Return the vocabulary and each word's toxic and clean document frequencies per fold."""
    distinct_words = array_distinct(
        arrays.map_column("text", _word_lists, "array<string>")
    )
    classes = {"toxic": col("toxic"), "clean": ~col("toxic")}
    fold_counts = (
        array(*(count_if(in_class & (col("fold") == n)) for n in range(_FOLDS))).alias(
            name
        )
        for name, in_class in classes.items()
    )
    words = examples.select("toxic", "fold", explode(distinct_words).alias("word"))
    counts = words.groupBy("word").agg(*fold_counts).toArrow()
    toxic, clean = (
        pc.list_flatten(counts[name]).to_numpy().reshape(-1, _FOLDS) for name in classes
    )
    return PrefixTree(counts["word"].combine_chunks()), toxic, clean


def _word_lists(texts: pa.Array) -> pa.ListArray:
    words = _EncodedWords(texts)
    return arrays.to_list_array(words.vocabulary.take(words.codes), words.bounds)


def _out_of_fold_segments(
    examples: DataFrame, lexicons: list[Lexicon]
) -> tuple[_Segments, np.ndarray]:
    """Return each example's segments and label, using the lexicon fitted without its fold."""
    scan_fn = partial(_scan_by_fold, lexicons)
    scored = examples.mapInArrow(
        scan_fn, "toxic boolean, words long, scores array<double>"
    ).toArrow()
    scores = scored["scores"].combine_chunks()
    text_ids = scores.value_parent_indices().to_numpy()
    flat_scores = scores.flatten().to_numpy()
    return (
        _Segments(scored["words"].to_numpy(), text_ids, flat_scores),
        scored["toxic"].to_numpy(),
    )


def _scan_by_fold(lexicons: list[Lexicon], batches):
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            for chunk in arrays.iter_slices(
                batch.filter(pc.equal(batch["fold"], fold))
            ):
                segments, _, _ = _EncodedWords(chunk["text"]).segments(lexicon)
                offsets = arrays.lengths_to_offsets(
                    np.bincount(segments.text, minlength=len(chunk))
                )
                scores = arrays.to_list_array(segments.score, offsets)
                columns = {
                    "toxic": chunk["toxic"],
                    "words": segments.words,
                    "scores": scores,
                }
                yield pa.record_batch(columns)


def _fit_platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray, prior: float
) -> tuple[float, float]:
    """Return the Platt scaling intercept and slope, weighting classes to match the toxic ``prior``.

    The slope is 0 if a class has no examples or evidence is not positively correlated with toxicity.
    """
    num_toxic = is_toxic.sum()
    num_clean = (~is_toxic).sum()
    prior = min(max(prior, 1e-12), 1 - 1e-12)
    baseline = (math.log(prior / (1 - prior)), 0.0)
    if not num_toxic or not num_clean:
        return baseline
    weights = len(evidence) * np.where(
        is_toxic, prior / num_toxic, (1 - prior) / num_clean
    )
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    features = np.stack([np.ones_like(evidence), evidence])
    coefs = np.array(baseline)

    def loss(candidate: np.ndarray) -> float:
        log_odds = candidate @ features
        return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    while True:
        predicted = arrays.logistic(coefs @ features)
        hessian = (
            features * weights * predicted * (1 - predicted)
        ) @ features.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (weights * (targets - predicted)))
        while loss(coefs + step) > loss(coefs):
            step /= 2
        if not loss(coefs) - loss(coefs + step) > 1e-9:
            return tuple(coefs.tolist()) if coefs[1] > 0 else baseline
        coefs += step
