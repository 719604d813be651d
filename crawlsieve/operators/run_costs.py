"""Runtime and cost metrics for export runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, floor, lit

# Typical price that hosted query engines charge per TiB (1024^4 bytes) scanned.
PRICE_PER_TB = 5.0


def with_costs(runs: DataFrame, price_per_tb: float = PRICE_PER_TB) -> DataFrame:
    """Add ``runtime_text`` (e.g. ``7m 50s``), ``scanned_gb`` and ``cost`` columns to run records.

    Each column is null if the duration or byte count it derives from was not recorded.
    """
    seconds = floor("seconds")
    scanned_bytes = col("input_bytes")
    runtime_text = concat(floor(seconds / 60), lit("m "), seconds % 60, lit("s"))
    return runs.withColumns(
        {
            "runtime_text": runtime_text,
            "scanned_gb": scanned_bytes / 1024**3,
            "cost": price_per_tb * scanned_bytes / 1024**4,
        }
    )
