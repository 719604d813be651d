"""Named queries that run each corpus operator on a full table with its standard settings."""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha1, struct

from crawlsieve.llm.common import arrays
from crawlsieve.llm.dedup.embeddings import find_near_duplicate_vectors
from crawlsieve.llm.dedup.texts import find_near_duplicate_groups
from crawlsieve.llm.filters.toxicity import ToxicityModel, fit_toxicity
from crawlsieve.llm.filters.urls import Rule, classify_urls
from crawlsieve.llm.mixing import Mixture, assign_round_robin_weights, plan_mixture
from crawlsieve.llm.pages.archive import archive_pages, load_pages
from crawlsieve.llm.pages.extraction import fit_content_model
from crawlsieve.llm.search import quantize, top_inner_products
from crawlsieve.llm.sharding import assign_shards, regular_layout, shard_for_key
from crawlsieve.llm.tables import rank_file_path, read_corpus_table
from crawlsieve.llm.tokens.bpe import BytePairCodec, read_ranks
from crawlsieve.scaling.scratch import create_scratch_path

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.3


def plan_standard_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture with 1.5x the words, round-robin source weights 5/2/1 and at most 2 epochs."""
    return plan_mixture(
        docs, assign_round_robin_weights(docs, (5, 2, 1)), scale=1.5, max_epochs=2
    )


def fit_standard_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, holding out 25% for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words used from each document."""
    return plan_standard_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).usage()


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings (cosine similarity >= 0.98) within each label."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to its words."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate its toxic passages."""
    assessment = fit_standard_toxicity_model(spark, data_dir).assess("text")
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        _is_held_out().alias("held_out"),
        assessment["score"].alias("score"),
        (assessment["score"] >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        assessment["passages"].alias("passages"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text = fit_content_model(pages).main_text("html").alias("text")
    return pages.select("page_id", "url", text).withColumn(
        "n_chars", length("text").cast("long")
    )


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with revisit records, read them back and hash each payload."""

    def summarize_payload(payload: Column) -> Column:
        size = length(payload).cast("long").alias("payload_bytes")
        return struct(size, sha1(payload).alias("payload_digest"))

    archive_dir = create_scratch_path(spark, "archive")
    archive_pages(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, revisit_bytes=1_000
    )
    loaded_pages = load_pages(spark, archive_dir, summarize_payload)
    return loaded_pages.select("page_id", "content.*", "record_type", "refers_to")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors by inner product for every 100th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    items = embeddings.select(
        "vec_id", quantize("embedding", scale=1024).alias("vector")
    )
    return top_inner_products(items.filter(col("vec_id") % 100 == 0), items, k=10)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, read_ranks(rank_file_path(tokenizers)))
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    checksums = arrays.map_column(codec.round_trip("text"), _checksums, schema).alias(
        "checksums"
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", checksums).select("doc_id", "checksums.*")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot by id, plus its shard after adding one more shard."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = assign_shards(
        docs, regular_layout(shards), "doc_id", ties=["text_crc32", "size"]
    )
    return assignments.withColumn(
        "grown_shard", shard_for_key("doc_id", regular_layout(shards + 1))
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _checksums(encoded: pa.StructArray) -> pa.StructArray:
    """Compute checksums in the encoding worker to avoid sending the token ids to the JVM."""

    def sha256(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(value).hexdigest()
                for value in arrays.to_python_list(values)
            ]
        )

    token_ids, decoded = encoded.flatten()
    serialized_ids = pc.binary_join(token_ids.cast(pa.list_(pa.string())), " ").cast(
        pa.binary()
    )
    return arrays.to_struct_array(
        n_tokens=token_ids.value_lengths().cast(pa.int64()),
        ids_sha256=sha256(serialized_ids),
        decoded_sha256=sha256(decoded),
    )
