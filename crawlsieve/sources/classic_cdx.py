"""Read and write classic CDX: nine space-separated fields per line, sorted to support lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    replace,
    size,
    spark_partition_id,
    split,
    when,
)

from crawlsieve.functions.evaluation import with_column_evaluated_once
from crawlsieve.functions.text import whole_number, remove_prefix
from crawlsieve.functions.times import cdx_timestamp, parse_cdx_timestamp
from crawlsieve.sources import storage
from crawlsieve.sources.tables import LoadResult, write_screened

# The fields of a line, in order.
COLUMNS = (
    "urlkey",
    "fetch_time",
    "url",
    "mime",
    "status",
    "digest",
    "record_length",
    "record_offset",
    "filename",
)
_NUMERIC_COLUMNS = ("status", "record_length", "record_offset")
_MISSING = "-"
_HEADER_PREFIX = " CDX"
# Percent-encodings for characters that would act as field or line delimiters.
_ESCAPES = {" ": "%20", "\t": "%09", "\r": "%0D", "\n": "%0A"}
_PRINTABLE_FIELD_PATTERN = r"\A[!-~]++\z"


def format_classic_line() -> Column:
    """Serialize a record as a classic CDX line with exactly nine space-separated fields."""

    def format_field(name: str) -> Column:
        if name == "fetch_time":
            return cdx_timestamp(col(name))
        if name in _NUMERIC_COLUMNS:
            return col(name).cast("string")
        text = escaped = col(name)
        for character, escape in _ESCAPES.items():
            escaped = replace(escaped, lit(character), lit(escape))
        return when(text.rlike(_PRINTABLE_FIELD_PATTERN), text).when(
            text != "", escaped
        )

    return concat_ws(
        " ", *(coalesce(format_field(name), lit(_MISSING)) for name in COLUMNS)
    )


def write_classic_cdx(df: DataFrame, folder: str) -> None:
    """Write CDX lines partitioned by crawl and sorted across each crawl's files in filename order."""
    # Include the input partition ID in the range key so heavily duplicated lines can span files.
    lines = df.select(
        "crawl",
        format_classic_line().alias("line"),
        spark_partition_id().alias("origin"),
    )
    partitioned_df = lines.repartitionByRange("crawl", "line", "origin").drop("origin")
    partitioned_df.sortWithinPartitions("crawl", "line").write.partitionBy(
        "crawl"
    ).text(folder)


def read_classic_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``crawl`` and ``line`` from a folder written by ``write_classic_cdx``."""
    storage.require_exists(spark, folder, "CDX folder")
    schema = "crawl string, line string"
    if not storage.list_child_names(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).text(folder).select("crawl", "line")


def parse_classic_cdx(lines: DataFrame) -> DataFrame:
    """Parse ``line``, adding ``well_formed`` and the typed fields. Drops empty lines and headers."""
    is_well_formed = size("_fields") == len(COLUMNS)

    def parse_field(position: int, name: str) -> Column:
        field = get("_fields", position)
        text = when(is_well_formed & ~field.isin(_MISSING, ""), field)
        if name == "fetch_time":
            return parse_cdx_timestamp(text)
        if name == "digest":
            return remove_prefix(text, "sha1:")
        return whole_number(text) if name in _NUMERIC_COLUMNS else text

    data_lines = lines.filter(
        (col("line") != "") & ~col("line").startswith(_HEADER_PREFIX)
    )
    return with_column_evaluated_once(data_lines, "_fields", split("line", " ")).select(
        *lines.columns,
        is_well_formed.alias("well_formed"),
        *(
            parse_field(position, name).alias(name)
            for position, name in enumerate(COLUMNS)
        ),
    )


def load_classic_cdx(lines: DataFrame, folder: str) -> LoadResult:
    """Load lines into a typed table and quarantine those without exactly nine fields."""
    is_malformed = ~col("well_formed")
    parsed_df = parse_classic_cdx(lines).withColumn(
        "line", when(is_malformed, col("line"))
    )
    accepted_df, quarantine_df = write_screened(parsed_df, is_malformed, folder)
    return LoadResult(
        accepted_df.drop("line", "well_formed"), quarantine_df.select(*lines.columns)
    )
