"""Near-duplicate detection for texts by the Jaccard similarity of their word shingles.

Texts with identical shingle sets are deduplicated into one node, and LSH banding of HyperMinHash
registers assigns nodes to buckets. Only components are needed, so connected pairs are skipped:

1. Each node is compared only with the most central node of each of its buckets. This connects a
   near-duplicate cluster of any size with a few comparisons per member.
2. A bucket that still spans several components is resolved exactly. In a small bucket, nodes
   outside the largest component are compared with the other components' nodes. Nodes in large
   buckets, such as templated pages, go through a prefix-filtered join on their rarest shingles.

Each comparison first estimates the similarity from the sketches, then verifies it on the full
shingle sets. Texts are shuffled for verification only for nodes that share a bucket.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sqrt,
    struct,
)

from crawlsieve.graphs.components import connected_components
from crawlsieve.llm.common.joins import (
    skew_aware_join,
    find_skewed_keys,
    find_skewed_array_keys,
    with_key_aggregates,
)
from crawlsieve.llm.common.rows import row_hash, deduplicate_by_hash
from crawlsieve.llm.dedup.copies import ExactDuplicates
from crawlsieve.llm.dedup.hyperminhash import (
    Banding,
    band_keys,
    estimate_similarity,
    sketch,
)
from crawlsieve.llm.dedup.shingles import count_shared_shingles, shingles
from crawlsieve.scaling.hot_keys import HotKeys
from crawlsieve.scaling.joins import expanding_join, salted_join
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from crawlsieve.scaling.windows import get_first_per_key

_DOCUMENT_COLUMNS = ("doc_id", "text")
# Prune a pair only if its estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    small_bucket: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each connected component is identified by its minimum id, and that document is kept. Every link
    has a similarity of at least ``threshold``. LSH misses a pair exactly at the threshold with
    probability ``miss_rate``, and more similar pairs far less often. ``small_bucket`` only selects
    the strategy used to resolve a bucket.

    Only ``doc_id`` and ``text`` are read. Null, empty and blank texts have no shingles and no
    links, and long texts are not truncated. Duplicate rows and rows that share an id are each
    grouped by their own text. The component id is null only if all member ids are null. Empty
    input returns no rows.
    """
    with scratch_scope(docs.sparkSession) as keep:
        rows = _SimilaritySearch(
            docs, threshold, shingle_words, miss_rate, small_bucket
        ).labelled_rows()
        columns = (
            "id AS doc_id",
            "size AS n_shingles",
            "component_id",
            "id <=> component_id kept",
        )
        return keep(materialize(rows.selectExpr(*columns)))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    small_bucket: int = 16,
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the minimum id is kept, with ties broken by a hash of the text. Rows with the same
    id and text are deduplicated even if they contain no words.
    """
    with scratch_scope(docs.sparkSession) as keep:
        rows = _SimilaritySearch(
            docs, threshold, shingle_words, miss_rate, small_bucket
        ).labelled_rows()
        representatives = get_first_per_key(
            rows, ["component"], [asc_nulls_last("id"), "identity"]
        )
        retained_keys = keep(materialize(representatives.select("identity")))
    return (
        deduplicate_by_hash(docs, *_DOCUMENT_COLUMNS)
        .join(retained_keys, "identity", "left_semi")
        .select("row.*")
    )


class _SimilaritySearch:
    """A single similarity search and the intermediate DataFrames shared by its steps."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        width: int,
        miss_rate: float,
        small_bucket: int,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle needs a word"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._width = width
        self._small_bucket = small_bucket

        texts = docs.select(
            row_hash(*_DOCUMENT_COLUMNS).alias("identity"), "doc_id", "text"
        )
        sketches = texts.withColumn("sketch", sketch("text", width))
        self._copies = ExactDuplicates(
            sketches.selectExpr("doc_id AS id", "identity", "sketch.*"),
            *("identity", "size", "registers"),
        )
        banding = Banding.for_threshold(threshold, miss_rate)
        self._members, self._count, self._largest = self._buckets(banding)
        self._suspects = self._with_texts(texts)

    def labelled_rows(self) -> DataFrame:
        """Return every row labelled with its connected component."""
        central_node = max_by("node", struct("centrality", "node"))
        hot_keys = find_skewed_keys(self._members, "bucket", self._count, self._largest)
        star_edges = with_key_aggregates(
            self._members, "bucket", hot_keys, dst=central_node
        )
        components = connected_components(
            self._links(star_edges.selectExpr("node AS src", "dst"))
        )

        remaining = self._remaining_pairs(components)
        if remaining is not None:
            links, count = materialize_with_count(self._links(remaining))
            if count:
                components = connected_components(links.union(components))
        return self._copies.labelled(components)

    def _buckets(self, banding: Banding) -> tuple[DataFrame, int, int]:
        """Return the members of multi-node buckets, their row count and the maximum bucket size.

        A node's ``centrality`` is the total size of its multi-node buckets.
        """
        nodes = self._copies.originals
        keys = band_keys("registers", banding)
        hot_keys = find_skewed_array_keys(
            nodes, keys, self._copies.count, banding.bands
        )
        bands = nodes.select(explode(keys).alias("bucket"), "node")
        collisions = with_key_aggregates(
            bands, "bucket", hot_keys, count=F.count("*")
        ).filter("count > 1")
        members, metrics = materialize_with_metrics(
            collisions.withColumn(
                "centrality", F.sum("count").over(Window.partitionBy("node"))
            ),
            rows=F.count("*"),
            largest=F.max("count"),
        )
        return members.drop("count"), metrics["rows"], metrics["largest"]

    def _with_texts(self, texts: DataFrame) -> DataFrame:
        """Return the sketch and text of each node that shares a bucket."""
        originals = self._copies.originals.select(
            "node", "identity", "size", "registers"
        )
        candidates = materialize(
            KeySet(self._members.select("node").distinct()).keep(originals)
        )
        pruned_texts = KeySet(candidates.select("identity")).prune(
            texts.select("identity", "text")
        )
        unique_texts = get_first_per_key(pruned_texts, ["identity"], ["identity"])
        return materialize(candidates.join(unique_texts, "identity").drop("identity"))

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs whose similarity meets the threshold."""
        ordered = pairs.filter("src != dst").select(
            least("src", "dst"), greatest("src", "dst")
        )
        unique_pairs, count = materialize_with_count(
            ordered.toDF("src", "dst").distinct()
        )
        hot_keys = find_skewed_keys(_ends(unique_pairs), "node", count)
        with_sketches = self._with_ends(unique_pairs, "registers", hot_keys)
        estimate = estimate_similarity(
            "src_registers", "src_size", "dst_registers", "dst_size"
        )
        threshold = float(self._threshold)
        std_error = sqrt(threshold * (1 - threshold) / estimate["buckets"])
        is_candidate = (
            estimate["similarity"] >= threshold - _STANDARD_ERRORS * std_error
        )
        candidates = materialize(
            with_sketches.filter(is_candidate).select("src", "dst")
        )

        overlap = count_shared_shingles("src_text", "dst_text", self._width)
        is_link = self._reach(overlap, col("src_size")) >= col("dst_size")
        return (
            self._with_ends(candidates, "text", hot_keys)
            .filter(is_link)
            .select("src", "dst")
        )

    def _with_ends(self, pairs: DataFrame, column: str, hot_keys: HotKeys) -> DataFrame:
        """Join the ``size`` and ``column`` of both endpoints onto materialized pairs."""
        node_attrs = KeySet(_ends(pairs)).prune(
            self._suspects.select("node", "size", column)
        )
        for endpoint in ("src", "dst"):
            endpoint_attrs = node_attrs.toDF(
                endpoint, f"{endpoint}_size", f"{endpoint}_{column}"
            )
            pairs = salted_join(pairs, endpoint_attrs, [endpoint], hot=hot_keys)
        return pairs

    def _reach(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that matches a set of ``size`` with this ``overlap``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            call_function(
                "div", overlap.cast("long") * (numerator + denominator), lit(numerator)
            )
            - size
        )

    def _remaining_pairs(self, components: DataFrame) -> DataFrame | None:
        """Return pairs that could still merge components, or None if every bucket is resolved."""
        labelled_members = self._members.join(components, "node", "left").selectExpr(
            "bucket", "node", "coalesce(component, node) AS component"
        )
        unresolved, metrics = materialize_with_metrics(
            _filter_mixed_buckets(labelled_members, self._count, self._largest),
            rows=F.count("*"),
            largest=F.max("members"),
        )
        if not metrics["rows"]:
            return None
        is_small = col("members") <= self._small_bucket
        pairs = _pairs_across_groups(unresolved.filter(is_small))
        if metrics["largest"] > self._small_bucket:
            large_bucket_nodes = (
                unresolved.filter(~is_small).select("node", "component").distinct()
            )
            pairs = pairs.union(self._pairs_by_rare_shingles(large_bucket_nodes))
        return pairs

    def _pairs_by_rare_shingles(self, nodes: DataFrame) -> DataFrame:
        """Generate candidate pairs using prefix and positional filtering.

        See Xiao et al., "Efficient Similarity Joins", 2008. With shingles ordered rarest first, two
        sets overlap in at most their first shared shingle and those after it. Each shingle thus
        bounds the size of a matching set (``reach``), which rules out all but the rarest shingles.
        """
        postings, count = materialize_with_count(
            nodes.join(
                KeySet(nodes.select("node")).prune(self._suspects), "node"
            ).select(
                explode(shingles("text", self._width)).alias("bucket"),
                *nodes.columns,
                "size",
            )
        )
        hot_keys = find_skewed_keys(postings, "bucket", count)
        suffix_length = row_number().over(
            Window.partitionBy("node").orderBy(desc("count"), "bucket")
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        prefixes, count = materialize_with_count(
            with_key_aggregates(postings, "bucket", hot_keys, count=F.count("*"))
            .filter("count > 1")
            .withColumn("reach", self._reach(suffix_length, col("size")))
            .filter(col("reach") * denominator >= col("size") * numerator)
            .drop("count")
        )
        bucket_bounds = prefixes.groupBy("bucket").agg(
            F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
        )
        candidates, count = materialize_with_count(
            skew_aware_join(prefixes, bucket_bounds, "bucket", count)
            .filter("reach >= least_size AND size <= most_reach")
            .select(*prefixes.columns)
        )
        size_condition = "reach >= other.size AND other.reach >= size"
        return _pairs_across_groups(
            materialize(_filter_mixed_buckets(candidates, count)), size_condition
        )


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("src", "dst")).alias("node"))


def _filter_mixed_buckets(
    df: DataFrame, row_count: int, max_bucket_size: int | None = None
) -> DataFrame:
    """Keep multi-component buckets; add their size (``members``) and top component (``main``)."""
    mixed_buckets = (
        df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("groups"),
            F.sum("count").alias("members"),
            max_by("component", struct("count", "component")).alias("main"),
        )
        .filter("groups > 1")
    )
    return skew_aware_join(
        df, mixed_buckets.drop("groups"), "bucket", row_count, max_bucket_size
    )


def _pairs_across_groups(members: DataFrame, condition: str = "true") -> DataFrame:
    """Within each bucket, pair nodes outside the ``main`` component with other components' nodes."""
    others = members.select("bucket", struct("*").alias("other"))
    return (
        expanding_join(others, members.filter("component != main"), ["bucket"])
        .filter("other.component = main OR other.component > component")
        .filter(condition)
        .selectExpr("node AS src", "other.node AS dst")
    )
