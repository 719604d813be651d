"""Run ad hoc SQL queries against the index and the domain list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crawlsieve.operators.domains import normalize_entries
from crawlsieve.sources import storage
from crawlsieve.sources.tables import write_table

PREVIEW_ROWS = 100


def register_views(captures: DataFrame, entries: DataFrame) -> None:
    """Register the index and the domain list as temporary views.

    The index is ``ccindex``. The list is ``domains_csv`` (raw) and ``domains_norm`` (normalized).
    """
    captures.createOrReplaceTempView("ccindex")
    entries.select("domain").createOrReplaceTempView("domains_csv")
    normalize_entries(entries).select("domain_norm").createOrReplaceTempView(
        "domains_norm"
    )


def run_sql(
    captures: DataFrame,
    entries: DataFrame,
    statement: str,
    folder: str,
    parameters: dict | None = None,
    preview_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Write the full query result as Parquet and return its first rows in query order.

    ``parameters`` are bound to the statement's ``:name`` markers, so values never need quoting.
    """
    register_views(captures, entries)
    result = write_table(captures.sparkSession.sql(statement, args=parameters), folder)
    # Only the first file can be empty, so the preview needs at most preview_rows + 1 files.
    preview_files = storage.list_child_names(captures.sparkSession, folder)[
        : preview_rows + 1
    ]
    preview = result.filter(col("_metadata.file_name").isin(preview_files))
    return preview.orderBy("_metadata.file_name", "_metadata.row_index").limit(
        preview_rows
    )
