"""Binary multinomial naive Bayes with feature hashing, which keeps the model size fixed."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, pmod, transform, xxhash64

from crawlsieve.llm.common.arrays import logistic, map_column

_NUM_FEATURES = 2**20


@dataclass(frozen=True)
class NaiveBayes:
    """Holds the positive-class ``prior`` log-odds and the ``weights`` added per token occurrence."""

    prior: float
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> "NaiveBayes":
        """Fit the model on the ``tokens`` of all rows whose boolean ``label`` is not null.

        Each class is smoothed towards the overall token frequencies, because add-one smoothing
        would bias rare tokens towards the minority class. Unseen tokens have zero weight.
        """
        count_exprs = [
            count_if("label").alias("yes"),
            count_if(~col("label")).alias("no"),
        ]
        class_counts = examples.agg(*count_exprs).first()
        occurrences = examples.dropna(subset=["label"]).withColumn(
            "feature", explode(_hash_tokens("tokens"))
        )
        counts = occurrences.groupBy("feature").agg(*count_exprs).toArrow()

        n_pos = counts["yes"].to_numpy()
        n_neg = counts["no"].to_numpy()
        smoothing = len(counts) * (n_pos + n_neg) / max((n_pos + n_neg).sum(), 1)
        pos_probs, neg_probs = (
            (n + smoothing) / (n.sum() + len(counts)) for n in (n_pos, n_neg)
        )
        weights = np.zeros(_NUM_FEATURES, np.float32)
        weights[counts["feature"].to_numpy()] = np.log(pos_probs / neg_probs)
        return cls(math.log((class_counts.yes + 1) / (class_counts.no + 1)), weights)

    def probability(self, tokens: Column | str) -> Column:
        """Return the positive-class probability for a list of tokens."""
        return map_column(_hash_tokens(tokens), self._probability, "double")

    def _probability(self, features: pa.ListArray) -> pa.Array:
        row_indices = np.repeat(
            np.arange(len(features)), features.value_lengths().fill_null(0)
        )
        log_likelihood_ratio = np.bincount(
            row_indices, self.weights[features.flatten().to_numpy()], len(features)
        )
        return pa.array(logistic(self.prior + log_likelihood_ratio))


def _hash_tokens(tokens: Column | str) -> Column:
    return transform(tokens, lambda token: pmod(xxhash64(token), lit(_NUM_FEATURES)))
