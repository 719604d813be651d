"""Predict each URL's outcome in the next crawl from its own history.

A *case* is one example: a URL as of a crawl that contains it. It holds the inputs known at that
time (the numbers of ``trials`` and ``hits``, the ``last`` trial's result, and whether the URL is a
home page) and the label, which is the ``outcome`` in the next crawl.
"""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    get,
    lit,
    log1p,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from crawlsieve.functions.urls import is_home_page
from crawlsieve.operators.calendar import get_crawl_names, to_array_literal
from crawlsieve.operators.selection import filter_fetched_pages, to_records
from crawlsieve.scaling.scratch import materialize, write_measured
from crawlsieve.scaling.windows import get_first_per_key
from crawlsieve.sources import storage

_log = logging.getLogger(__name__)

_FEATURE_INPUT_COLUMNS = ("trials", "hits", "last", "is_home")


@dataclass(frozen=True)
class ForecastMetrics:
    """Mean squared errors on the labeled cases, or None if there are none.

    The baseline predicts the previous crawl's positive rate for every URL.
    """

    cases: int
    model_error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class Forecast:
    """Per-URL scores (``url``, ``outcome``, ``probability``) and their evaluation metrics."""

    scores: DataFrame
    accuracy: ForecastMetrics


def recapture_cases(
    captures: DataFrame, crawl: str, next_crawl: str | None = None
) -> DataFrame:
    """Build cases for predicting a refetch. Each crawl since the URL was first seen is a trial."""
    ages = materialize(
        _get_pages_with_crawl_age(captures, crawl, next_crawl)
        .groupBy("url")
        .agg(collect_set("age").alias("ages"))
    )
    age = col("age")
    trials = array_max("ages") - age
    has_outcome = (age > 0) | lit(next_crawl is not None)
    return _build_examples(
        ages.withColumn("age", explode("ages")),
        trials=trials,
        hits=size(F.filter("ages", lambda other_age: other_age > age)),
        last=when(trials > 0, array_contains("ages", age + 1)),
        outcome=when(has_outcome, array_contains("ages", age - 1)),
    )


def change_cases(
    captures: DataFrame, crawl: str, next_crawl: str | None = None
) -> DataFrame:
    """Build cases for predicting a content change. Each trial compares consecutive observations."""
    pages = _get_pages_with_crawl_age(captures, crawl, next_crawl).dropna(
        subset=["fetch_time", "digest"]
    )
    latest_per_crawl = get_first_per_key(
        pages, ["url", "age"], [desc("fetch_time"), "digest"]
    )
    oldest_first = sort_array(collect_list(struct("age", "digest")), asc=False)
    change_flags = transform(
        "seen", lambda x, i: x["digest"] != get("seen", i - 1)["digest"]
    )
    histories = materialize(
        latest_per_crawl.groupBy("url")
        .agg(oldest_first.alias("seen"))
        .select("url", col("seen.age").alias("ages"), change_flags.alias("changed"))
    )
    pos = col("at")
    return _build_examples(
        histories.select("*", posexplode("ages").alias("at", "age")),
        trials=pos,
        hits=size(F.filter(F.slice("changed", 1, pos + 1), lambda changed: changed)),
        last=get("changed", pos),
        outcome=when(get("ages", pos + 1) == col("age") - 1, get("changed", pos + 1)),
    )


def _get_pages_with_crawl_age(
    captures: DataFrame, crawl: str, next_crawl: str | None
) -> DataFrame:
    """Return fetched pages with their crawl's ``age``: 0 for ``crawl``, 1 for the previous one.

    ``next_crawl``, if given, has age -1 and only supplies outcomes for evaluation.
    """
    earlier_crawls = get_crawl_names(captures.filter(col("crawl") < crawl))
    crawls_desc = [next_crawl, crawl, *reversed(earlier_crawls)]
    position = array_position(to_array_literal(crawls_desc), col("crawl"))
    return (
        to_records(filter_fetched_pages(captures))
        .filter(col("crawl").isin(*crawls_desc) & col("url").isNotNull())
        .withColumn("age", position.cast("int") - 2)
    )


def _build_examples(observations: DataFrame, **columns: Column) -> DataFrame:
    return (
        observations.filter(col("age") >= 0)
        .withColumns(columns | {"is_home": is_home_page(col("url"))})
        .select("url", "age", *_FEATURE_INPUT_COLUMNS, "outcome")
    )


def _build_feature_columns() -> dict[str, Column]:
    hits = col("hits")
    misses = col("trials") - col("hits")
    return {
        "log_hits": log1p(hits),
        "log_misses": log1p(misses),
        "last_sign": coalesce(col("last").cast("double") * 2 - 1, lit(0.0)),
        "home": col("is_home").cast("double"),
    }


def train_model(case_counts: DataFrame) -> PipelineModel:
    """Fit a logistic regression to aggregated cases, weighted by their counts.

    One pseudo-count per outcome is added as a prior, so training still works when the history is
    empty or has only one class.
    """
    prior = case_counts.sparkSession.range(2, numPartitions=1).selectExpr(
        "0 AS trials",
        "0 AS hits",
        "false AS is_home",
        "id = 1 AS outcome",
        "1L AS cases",
    )
    # Sorting fixes the summation order, which makes the model deterministic across runs.
    examples = (
        case_counts.unionByName(prior, allowMissingColumns=True)
        .groupBy(*_FEATURE_INPUT_COLUMNS, "outcome")
        .agg(F.sum("cases").alias("cases"))
        .withColumns(
            _build_feature_columns() | {"label": col("outcome").cast("double")}
        )
        .orderBy(*_FEATURE_INPUT_COLUMNS, "outcome")
    )
    assembler = VectorAssembler(
        inputCols=list(_build_feature_columns()), outputCol="features"
    )
    regression = LogisticRegression(weightCol="cases", regParam=0.001, maxIter=25)
    return Pipeline(stages=[assembler, regression]).fit(materialize(examples))


def score(cases: DataFrame, model: PipelineModel) -> DataFrame:
    """Return ``url``, ``outcome`` and the predicted ``probability`` for each case."""
    scored = model.transform(cases.withColumns(_build_feature_columns()))
    return scored.select(
        "url", "outcome", vector_to_array("probability")[1].alias("probability")
    )


def train_and_score(cases: DataFrame, folder: str) -> Forecast:
    """Train on earlier cases, then score the latest ones with the saved model.

    Writes ``model``, ``scores`` and ``accuracy.json`` to the folder. Identical cases are aggregated
    first, so the training table grows with the number of crawls, not the number of URLs.
    """
    spark = cases.sparkSession
    model_folder = storage.join(folder, "model")
    storage.require_not_exists(spark, model_folder)
    training_cases = cases.filter((col("age") > 0) & col("outcome").isNotNull())
    case_counts = materialize(
        training_cases.groupBy("age", *_FEATURE_INPUT_COLUMNS, "outcome").agg(
            count("*").alias("cases")
        )
    )
    train_model(case_counts).write().save(model_folder)
    scores = score(cases.filter(col("age") == 0), PipelineModel.load(model_folder))

    outcome = col("outcome").cast("double")
    positive_rate = F.sum(outcome * col("cases")) / F.sum("cases")
    baseline = (
        case_counts.filter(col("age") == 1)
        .agg(coalesce(positive_rate, lit(0.5)))
        .first()[0]
    )
    scores_folder = storage.join(folder, "scores")
    totals = write_measured(
        scores,
        lambda df: df.write.parquet(scores_folder),
        cases=count("outcome"),
        model=F.sum((col("probability") - outcome) ** 2),
        baseline=F.sum((baseline - outcome) ** 2),
    )
    num_labeled = totals["cases"]
    errors = [
        totals[name] / num_labeled if num_labeled else None
        for name in ("model", "baseline")
    ]
    metrics = ForecastMetrics(num_labeled, *errors)
    storage.write_note(spark, storage.join(folder, "accuracy.json"), asdict(metrics))
    _log.info("scored with the model in %s: %s", model_folder, metrics)
    return Forecast(spark.read.schema(scores.schema).parquet(scores_folder), metrics)
