"""Validate captures before fetching and quarantine the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crawlsieve.operators.index_quality import (
    MAX_LENGTH,
    MIN_LENGTH,
    VALID,
    count_verdicts,
    with_verdict,
)
from crawlsieve.sources.tables import write_screened


def validate_captures(
    captures: DataFrame,
    folder: str,
    min_length: int = MIN_LENGTH,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Write valid captures, quarantine the rest, and return counts by crawl and verdict."""
    classified_df = with_verdict(captures, min_length, max_length)
    valid_df, rejected_df = write_screened(
        classified_df, col("verdict") != VALID, folder
    )
    return count_verdicts(valid_df.union(rejected_df))
