"""Word log-odds learned from document frequencies in toxic and clean texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlsieve.llm.common.arrays import to_python_list

# Appended to each truncated word to form its key, so whole words can be matched as prefixes too.
_END_MARKER = "$"
_SHORTEST, _LONGEST = 3, 12
# Pseudo-count, in texts, of the Dirichlet prior that a prefix inherits from its stem.
_PRIOR_TEXTS = 2.0
# Critical value of the likelihood-ratio statistic; one prefix in 10,000 reaches it by chance.
_G_TEST_THRESHOLD = 15.0
# Lower log-odds reflect a text's language or topic rather than toxicity.
_MIN_LOG_ODDS = math.log(6)
# A prefix is not a stem if a single child accounts for more than this share of its toxic count.
_MAX_BRANCH_SHARE = 0.6
_MIN_DRIFT = 0.005


@dataclass(frozen=True)
class Lexicon:
    """Maps words to log-odds by longest match in ``prefixes``, defaulting to ``ordinary``."""

    prefixes: dict[str, float]
    ordinary: float

    def log_odds(self, words: pa.Array) -> np.ndarray:
        """Return the log-odds of each lowercase word."""
        keys = _prefix_keys(words)
        root_prefixes = pa.array(
            {prefix[:_SHORTEST] for prefix in self.prefixes}, pa.string()
        )
        is_candidate = pc.is_in(
            pc.utf8_slice_codeunits(keys, 0, _SHORTEST), root_prefixes
        )
        scores = np.full(len(words), self.ordinary)
        scores[np.asarray(is_candidate)] = list(
            map(self._look_up, to_python_list(keys.filter(is_candidate)))
        )
        return scores

    def _look_up(self, key: str) -> float:
        while key and key not in self.prefixes:
            key = key[:-1]
        return self.prefixes.get(key, self.ordinary)


class PrefixTree:
    """A prefix tree over a vocabulary, reusable for fitting lexicons to different counts."""

    def __init__(self, words: pa.Array):
        keys = _prefix_keys(words)
        self._levels = [
            pc.utf8_slice_codeunits(keys, 0, length).dictionary_encode()
            for length in range(_SHORTEST, _LONGEST + 2)
        ]

    def fit(self, toxic: np.ndarray, clean: np.ndarray) -> Lexicon:
        """Fit a lexicon to each word's toxic and clean document frequencies.

        Prefixes are visited shortest first. A prefix is selected if its toxic rate differs
        significantly from its inherited rate, which is also its prior. A stem thus generalizes to
        unseen word forms, while a benign word with the same stem gets its own entry.
        """
        if not toxic.any() or not clean.any():
            return Lexicon({}, -_MIN_DRIFT)
        base_rate = toxic.sum() / (toxic.sum() + clean.sum())
        word_rate = np.full(len(toxic), base_rate)
        prefixes = {}
        for level, next_level in zip(self._levels, self._levels[1:]):
            prefix_idx = level.indices.to_numpy()
            branch_idx = next_level.indices.to_numpy()
            n_toxic = np.bincount(prefix_idx, toxic)
            n_clean = np.bincount(prefix_idx, clean)
            prior_rate = np.zeros_like(n_toxic)
            max_branch_count = np.zeros_like(n_toxic)
            prior_rate[prefix_idx] = word_rate
            np.maximum.at(
                max_branch_count, prefix_idx, np.bincount(branch_idx, toxic)[branch_idx]
            )

            smoothed_rate = (n_toxic + _PRIOR_TEXTS * prior_rate) / (
                n_toxic + n_clean + _PRIOR_TEXTS
            )
            log_odds = _logit(smoothed_rate) - _logit(base_rate)
            is_whole_word = np.asarray(pc.ends_with(level.dictionary, _END_MARKER))
            is_selected = (
                (_likelihood_ratio(n_toxic, n_clean, prior_rate) >= _G_TEST_THRESHOLD)
                & ((log_odds >= _MIN_LOG_ODDS) | (prior_rate != base_rate))
                & (is_whole_word | (max_branch_count <= _MAX_BRANCH_SHARE * n_toxic))
            )
            selected_prefixes = to_python_list(level.dictionary.filter(is_selected))
            prefixes.update(zip(selected_prefixes, log_odds[is_selected].tolist()))
            word_rate = np.where(is_selected, smoothed_rate, prior_rate)[prefix_idx]

        is_benign = word_rate <= base_rate
        pooled_rate = (toxic[is_benign].sum() + base_rate) / (
            toxic[is_benign].sum() + clean[is_benign].sum() + 1
        )
        return Lexicon(
            prefixes, min(float(_logit(pooled_rate) - _logit(base_rate)), -_MIN_DRIFT)
        )


def _prefix_keys(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _LONGEST - 1), _END_MARKER, ""
    )


def _logit(p):
    return np.log(p) - np.log1p(-p)


def _likelihood_ratio(
    positives: np.ndarray, negatives: np.ndarray, expected_rate: np.ndarray
) -> np.ndarray:
    """Return the G statistic of the observed counts against an expected positive rate."""
    total = np.maximum(positives + negatives, 1)
    outcomes = ((positives, expected_rate), (negatives, 1 - expected_rate))
    return 2 * sum(
        count * np.log(np.maximum(count, 1) / (total * p)) for count, p in outcomes
    )
