"""Word segmentation of concatenated names such as ``cheapflights`` using a unigram model."""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, length, struct, when

from crawlsieve.llm.common.arrays import map_column
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import materialize, materialize_with_metrics


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct non-empty ``name`` into its most probable ``words``.

    ``word_counts`` holds a ``count`` per ``word``. It is joined on each name's substrings rather
    than collected, so the vocabulary can be arbitrarily large.
    """
    vocabulary, metrics = materialize_with_metrics(
        word_counts, uses=F.sum("count"), longest=F.max(length("word"))
    )
    max_word_length = max(metrics["longest"], 1)
    substrings = (
        materialize(names.select("name").filter("name != ''").distinct())
        .withColumn("first", expr("explode(sequence(1, length(name)))"))
        .withColumn("rest", expr(f"substr(name, first, {max_word_length})"))
        .withColumn("letters", expr("explode(sequence(1, length(rest)))"))
        .selectExpr("name", "left(rest, letters) AS word")
    )
    matches = collect_set(when(col("count") > 0, struct("word", "count"))).alias(
        "known"
    )
    lattices = (
        salted_join(substrings, vocabulary, ["word"], "left")
        .groupBy("name")
        .agg(matches)
    )
    segment_fn = partial(_segment_lattices, metrics["uses"] + 1)
    words = map_column(struct("name", "known"), segment_fn, "array<string>")
    return lattices.select("name", words.alias("words"))


def _segment_lattices(total: int, lattices: pa.StructArray) -> pa.ListArray:
    segmentations = [
        find_best_segmentation(
            row["name"],
            {entry["word"]: entry["count"] for entry in row["known"]},
            total,
        )
        for row in lattices.to_pylist()
    ]
    return pa.array(segmentations, pa.list_(pa.string()))


def word_cost(word: str, counts: dict[str, int], total: int) -> float:
    """Return the negative log-probability, with a tenfold penalty per letter for unknown words."""
    if word in counts:
        return math.log(total / counts[word])
    return math.log(total) + len(word) * math.log(10)


def find_best_segmentation(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Return the Viterbi segmentation under a unigram model. Ties prefer the longer last word."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        costs = (
            best[start][0] + word_cost(name[start:end], counts, total)
            for start in range(end)
        )
        best.append(min((round(cost, 9), start) for start, cost in enumerate(costs)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
