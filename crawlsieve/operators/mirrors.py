"""Mirror detection: find pairs of domains that serve largely the same content.

This is an exact similarity join using prefix and positional filtering (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Each domain's digests are sorted by ascending
frequency. The overlap of two domains is bounded by their suffix lengths from the first shared
digest, so a digest generates a candidate pair only if both suffixes are long enough. Parked and
error pages always sort last, so they count towards overlaps without pairing up all their domains.

Digests that occur in exactly the same set of domains are grouped into one weighted *bundle*. A
fully mirrored site therefore needs one row per mirror, regardless of its page count.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from crawlsieve.operators.duplicates import materialize_domain_digests
from crawlsieve.scaling.joins import expanding_join, salted_join
from crawlsieve.scaling.scratch import materialize, materialize_with_count
from crawlsieve.scaling.windows import OrderedGroups

# Tests whether two domains are mirrors, given their shared digest count and both set sizes.
_OverlapPredicate = Callable[[Column, Column, Column], Column]

_BUNDLES_BY_DOMAIN = OrderedGroups(["domain"], ["bundle"])


def find_mirror_pairs(
    captures: DataFrame, min_shared: int = 3, min_jaccard: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Find all domain pairs whose digest sets meet both ``min_shared`` and ``min_jaccard``."""

    def meets_thresholds(overlap: Column, size_a: Column, size_b: Column) -> Column:
        union_size = size_a + size_b - overlap
        is_similar = (
            overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator
        )
        return is_similar & (overlap >= min_shared)

    postings = _build_shared_postings(materialize_domain_digests(captures))
    candidates = materialize(_find_candidate_pairs(postings, meets_thresholds))

    small_postings = postings.select(col("site").alias("small"), "bundle", "weight")
    large_postings = postings.select(col("site").alias("large"), "bundle")
    candidate_postings = salted_join(small_postings, candidates, ["small"])
    overlaps = (
        salted_join(
            candidate_postings, large_postings, ["large", "bundle"], "left_semi"
        )
        .groupBy("small", "large")
        .agg(F.sum("weight").alias("shared"))
    )
    sizes = col("small.size"), col("large.size")
    return _order_pair_by_domain(
        overlaps.filter(meets_thresholds(col("shared"), *sizes))
    )


def _build_shared_postings(domain_digests: DataFrame) -> DataFrame:
    """Build an inverted index with one row per ``site`` and shared ``bundle``.

    ``site`` is a struct of the ``domain`` and its total digest count, ``size``. ``weight`` is the
    bundle's digest count, and ``left`` is the suffix length: the digests from this bundle onwards.
    A bundle is keyed by its domain count and a 128-bit fingerprint of those domains.
    """
    fingerprint = (
        bit_xor(xxhash64(lit(seed), "domain")).alias(f"hash_{seed}")
        for seed in range(2)
    )
    bundles = (
        domain_digests.groupBy("digest")
        .agg(struct(count("*").alias("holders"), *fingerprint).alias("bundle"))
        .filter("bundle.holders > 1")
    )
    # Digests unique to a domain fall into its null bundle, which sorts first.
    weights, row_count = materialize_with_count(
        salted_join(domain_digests, bundles, ["digest"], "left")
        .groupBy("domain", "bundle")
        .agg(count("*").alias("weight"))
    )
    return materialize(
        _BUNDLES_BY_DOMAIN.apply(weights, _with_positions, count=row_count)
    )


def _with_positions(weights: DataFrame) -> DataFrame:
    weight_sum = (F.sum, col("weight"))
    running_totals = _BUNDLES_BY_DOMAIN.after(
        _BUNDLES_BY_DOMAIN.before(weights, rarer=weight_sum), commoner=weight_sum
    )
    suffix_length = col("weight") + coalesce("commoner", lit(0))
    size = suffix_length + coalesce("rarer", lit(0))
    site = struct(size.alias("size"), "domain")
    return running_totals.filter(isnotnull("bundle")).select(
        site.alias("site"), "bundle", "weight", suffix_length.alias("left")
    )


def _find_candidate_pairs(
    postings: DataFrame, meets_thresholds: _OverlapPredicate
) -> DataFrame:
    """Return the (``small``, ``large``) site pairs that pass the prefix and positional filters."""
    size = col("site.size")
    suffix_length = col("left")
    # At best, the smaller site matches one of equal size, and the larger matches just its suffix.
    small_postings = postings.filter(meets_thresholds(suffix_length, size, size))
    large_postings = postings.filter(
        meets_thresholds(suffix_length, size, suffix_length)
    )
    bundle_matches = expanding_join(
        large_postings.selectExpr("bundle", "site AS large", "left AS in_large"),
        small_postings.selectExpr("bundle", "site AS small", "left AS in_small"),
        ["bundle"],
    )
    max_overlap = least("in_small", "in_large")
    return (
        bundle_matches.filter(col("small") < col("large"))
        .filter(meets_thresholds(max_overlap, col("small.size"), col("large.size")))
        .select("small", "large")
        .distinct()
    )


def _order_pair_by_domain(overlaps: DataFrame) -> DataFrame:
    small_sorts_first = col("small.domain") < col("large.domain")
    site_a = when(small_sorts_first, col("small")).otherwise(col("large"))
    site_b = when(small_sorts_first, col("large")).otherwise(col("small"))
    union_size = col("small.size") + col("large.size") - col("shared")
    return overlaps.select(
        site_a["domain"].alias("domain_a"),
        site_b["domain"].alias("domain_b"),
        site_a["size"].alias("digests_a"),
        site_b["size"].alias("digests_b"),
        "shared",
        (col("shared") / union_size).alias("jaccard"),
    )
