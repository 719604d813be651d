"""Site profiles for the listed domains: URL and host counts, and home page metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_distinct,
    desc_nulls_last,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from crawlsieve.operators.selection import (
    INDEX_COLUMN_MAP,
    filter_fetched_html,
    filter_by_domains,
)
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import materialize
from crawlsieve.scaling.windows import get_first_per_key
from crawlsieve.sources.wat import parse_metadata, record_schema


def build_site_profiles(
    captures: DataFrame, domains: KeySet, raw_metadata: DataFrame
) -> DataFrame:
    """Return URL and host counts and home page metadata for each listed domain with HTML pages.

    ``home_url`` is the lexicographically smallest URL with path ``/`` and no query string on the
    registered domain, with or without ``www.``. ``title``, ``description`` and ``server`` come from
    the latest successful fetch of that URL in the metadata. Missing values are null, and duplicate
    input rows do not affect the result.
    """
    pages = filter_by_domains(
        filter_fetched_html(captures).filter(isnotnull("url")), domains
    )
    sites = materialize(
        pages.groupBy(col(INDEX_COLUMN_MAP["domain"]).alias("domain")).agg(
            count_distinct("url").alias("urls"),
            count_distinct("url_host_name").alias("hosts"),
            F.min(when(_is_home_page(), col("url"))).alias("home_url"),
        )
    )
    # Sites without a home page bypass the join to avoid skew from their null join keys.
    with_home = sites.filter(isnotnull("home_url"))
    no_home = sites.filter(isnull("home_url"))
    metadata = _get_home_page_metadata(
        raw_metadata, KeySet(with_home.selectExpr("home_url AS url"))
    )
    enriched = with_home.join(metadata, col("home_url") == col("url"), "left").drop(
        "url"
    )
    return enriched.unionByName(no_home, allowMissingColumns=True)


def _is_home_page() -> Column:
    domain = col(INDEX_COLUMN_MAP["domain"])
    is_apex_or_www = col("url_host_name").isin(domain, concat(lit("www."), domain))
    return (
        is_apex_or_www
        & (col("url_path") == "/")
        & (coalesce("url_query", lit("")) == "")
    )


def _get_home_page_metadata(raw_metadata: DataFrame, urls: KeySet) -> DataFrame:
    """Return the latest metadata per URL, pruning records to ``urls`` before the shuffle."""

    def extract_values(array_col: str, name: str, field: str) -> Column:
        return F.filter(array_col, lambda entry: lower(entry["name"]) == name)[field]

    parsed = parse_metadata(raw_metadata, record_schema(("headers", "meta")))
    fetches = urls.prune(parsed.filter(col("status") == 200))
    dedup_order = [
        desc_nulls_last("fetch_time"),
        asc_nulls_last("record_id"),
        "record_json",
    ]
    return get_first_per_key(fetches, ["url"], dedup_order).select(
        "url",
        "title",
        get(array_compact(extract_values("meta", "description", "content")), 0).alias(
            "description"
        ),
        array_min(extract_values("headers", "server", "value")).alias("server"),
    )
