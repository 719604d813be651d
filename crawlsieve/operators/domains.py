"""Normalize and audit the user-supplied domain list used to filter the index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, when

from crawlsieve.functions.text import trim_whitespace
from crawlsieve.functions.urls import is_domain_name, normalize_domain
from crawlsieve.scaling.key_sets import KeySet


def is_valid_entry() -> Column:
    """Return whether an entry's ``domain`` is non-blank."""
    return trim_whitespace(col("domain")) != ""


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Return each valid entry's raw ``domain`` and its ``domain_norm``, keeping duplicates."""
    return entries.filter(is_valid_entry()).select(
        "domain", normalize_domain(col("domain")).alias("domain_norm")
    )


def get_listed_domains(entries: DataFrame) -> KeySet:
    """Return the normalized entries as a ``domain`` key set for filtering captures."""
    return KeySet(normalize_entries(entries).select(col("domain_norm").alias("domain")))


def audit_entries(entries: DataFrame, captures: DataFrame) -> DataFrame:
    """Report each listed domain's entry count and whether it can match the index.

    Matching is by registered domain, so a listed subdomain matches nothing. Its verdict is
    ``subdomain``, and ``suggested_domain`` holds the registered domain to list instead.
    """
    listed = get_listed_domains(entries)
    registered_domain = col("url_host_registered_domain").alias("owner")
    indexed = captures.select(
        explode(array("url_host_name", registered_domain)).alias("domain"),
        registered_domain,
    )
    domain_lookup = (
        listed.prune(indexed)
        .groupBy("domain")
        .agg(
            bool_or(col("domain").eqNullSafe(col("owner"))).alias("is_registered"),
            F.min("owner").alias("owner"),
        )
    )
    is_subdomain = ~col("is_registered")
    verdict = (
        when(col("is_registered"), "matched")
        .when(is_subdomain, "subdomain")
        .when(~is_domain_name(col("domain")), "malformed")
        .otherwise("uncrawled")
    )
    entry_counts = listed.keys.groupBy("domain").agg(count("*").alias("entries"))
    return entry_counts.join(domain_lookup, "domain", "left").select(
        "domain",
        "entries",
        verdict.alias("verdict"),
        when(is_subdomain, col("owner")).alias("suggested_domain"),
    )
