"""Read and write CDX JSON lines: one compact, string-valued JSON object per archived page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, to_json, when

from crawlsieve.functions.strict_json import with_json_object
from crawlsieve.functions.text import whole_number
from crawlsieve.functions.times import cdx_timestamp, parse_cdx_timestamp
from crawlsieve.scaling.scratch import write_measured
from crawlsieve.schemas import STRING, struct
from crawlsieve.sources.tables import LoadResult, write_screened
from crawlsieve.sources.text_files import RECORDS_PER_FILE, read_lines, write_gzip_lines

# Maps each JSON key, in output order, to its record column.
KEY_TO_COLUMN = {
    "urlkey": "urlkey",
    "timestamp": "fetch_time",
    "url": "url",
    "mime": "mime",
    "mime-detected": "mime_detected",
    "status": "status",
    "digest": "digest",
    "length": "record_length",
    "offset": "record_offset",
    "filename": "filename",
    "languages": "languages",
    "encoding": "encoding",
}
COLUMNS = tuple(KEY_TO_COLUMN.values())
# Appended to the crawl name to form the export folder name.
FOLDER_SUFFIX = "-cdx-json/"

_OPTIONAL_COLUMNS = ("mime", "mime_detected", "languages", "encoding")
_NUMERIC_COLUMNS = ("status", "record_length", "record_offset")
_LINE_SCHEMA = struct(**dict.fromkeys(KEY_TO_COLUMN, STRING))


def has_required_fields() -> Column:
    """Return a predicate that is true when all required fields are non-null."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in COLUMNS if name not in _OPTIONAL_COLUMNS
        )
    )


def format_cdx_line() -> Column:
    """Serialize a record as a CDX JSON line. Nulls become empty strings."""

    def format_field(name: str) -> Column:
        text = (
            cdx_timestamp(col(name))
            if name == "fetch_time"
            else col(name).cast("string")
        )
        return coalesce(text, lit(""))

    return to_json(
        F.struct(
            *(format_field(name).alias(key) for key, name in KEY_TO_COLUMN.items())
        )
    )


def write_cdx_json(
    df: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> dict[str, int]:
    """Write gzipped CDX JSON and return the written (``records``) and skipped (``left_out``) counts."""

    def write(output_df: DataFrame) -> None:
        write_gzip_lines(
            output_df.filter(has_required_fields()).select(format_cdx_line()),
            folder,
            records_per_file,
        )

    return write_measured(
        df,
        write,
        records=count_if(has_required_fields()),
        left_out=count_if(~has_required_fields()),
    )


def parse_cdx_json(lines: DataFrame, signed: bool = False) -> DataFrame:
    """Parse the ``line`` column, adding a ``well_formed`` flag and the typed record columns.

    A malformed line yields null in every record column; an invalid value nulls only its own column.
    Negative numbers are invalid unless ``signed`` is set.
    """

    def parse_field(key: str, name: str) -> Column:
        text = col("_object")[key]
        if name == "fetch_time":
            return parse_cdx_timestamp(text)
        return whole_number(text, signed) if name in _NUMERIC_COLUMNS else text

    return with_json_object(lines, "_object", col("line"), _LINE_SCHEMA).select(
        *lines.columns,
        col("_object").isNotNull().alias("well_formed"),
        *(parse_field(key, name).alias(name) for key, name in KEY_TO_COLUMN.items()),
    )


def read_cdx_json(spark: SparkSession, *folders: str) -> DataFrame:
    """Read exported records with their values as written, skipping malformed lines."""
    parsed_df = parse_cdx_json(read_lines(spark, *folders), signed=True)
    return parsed_df.filter("well_formed").select(*COLUMNS)


def load_cdx_json(lines: DataFrame, folder: str) -> LoadResult:
    """Load non-blank lines into a typed table and quarantine the malformed ones."""
    is_malformed = ~col("well_formed")
    parsed_df = parse_cdx_json(lines.filter(col("line").rlike(r"\S")))
    output_df = parsed_df.withColumns(
        {name: when(is_malformed, col(name)) for name in lines.columns}
    )
    accepted_df, quarantine_df = write_screened(output_df, is_malformed, folder)
    return LoadResult(
        accepted_df.select(*COLUMNS), quarantine_df.select(*lines.columns)
    )
