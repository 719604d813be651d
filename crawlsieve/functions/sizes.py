"""Format and aggregate byte counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, format_string, lit, when

# Units for human-readable sizes, in increasing powers of 1024.
UNITS = ("B", "KB", "MB", "GB", "TB", "PB")


def readable_size(size: Column) -> Column:
    """Format a byte count as, for example, ``1.12 KB``, rounding half-even to two decimals."""

    def format_in_unit(power: int) -> Column:
        return format_string(
            f"%.2f {UNITS[power]}", bround(size / float(1024**power), 2)
        )

    max_power = len(UNITS) - 1
    formatted = when(size < 1024, format_in_unit(0))
    for power in range(1, max_power):
        formatted = formatted.when(size < 1024 ** (power + 1), format_in_unit(power))
    return formatted.when(size.isNotNull(), format_in_unit(max_power))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def total_bytes(length: Column) -> Column:
    """Sum record lengths, ignoring zero and negative values from invalid rows."""
    return sum_or_zero(when(length > 0, length))
