"""Build a tokenized training mixture from raw documents.

    spark-submit corpus_pipeline.py <input table directory> <new output directory>

Each stage consumes the output of the previous stage. Nulls, empty and long texts, duplicate rows
and empty tables are handled as documented by each operator. Additional columns are passed through
to the output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, size

from crawlsieve.llm.dedup.texts import drop_near_duplicates
from crawlsieve.llm.filters.toxicity import drop_toxic
from crawlsieve.llm.queries import (
    TOXICITY_THRESHOLD,
    plan_standard_mixture,
    fit_standard_toxicity_model,
)
from crawlsieve.llm.tables import rank_file_path, read_corpus_table
from crawlsieve.llm.tokens.bpe import BytePairCodec, read_ranks
from crawlsieve.scaling.scratch import materialize, release, scratch_scope
from crawlsieve.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Texts are scanned without truncation. Null and empty texts are treated as containing no toxic
    words. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs, fit_standard_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Texts match at a similarity threshold of 80% over five-word shingles. Null IDs sort last.
    Texts without words never match, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and interleave whole documents to match the target source weights.

    Null is treated as a separate source. Texts without words are dropped, and duplicate rows are
    counted individually.
    """
    return plan_standard_mixture(docs).arrange(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``decode_exactly`` round-trip flag.

    Null and empty texts produce no tokens. Existing columns with these names are overwritten.
    """
    encoded = BytePairCodec(spark, read_ranks(rank_file_path())).round_trip("text")
    token_columns = {
        "token_ids": encoded["ids"],
        "n_tokens": size(encoded["ids"]).cast("long"),
        "decode_exactly": encoded["decoded"]
        == coalesce("text", lit("")).cast("binary"),
    }
    return docs.withColumns(token_columns).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = source_docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as retain:
            previous_docs, docs = docs, retain(materialize(stage(spark, docs, sf_dir)))
        if previous_docs is not source_docs:
            release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
