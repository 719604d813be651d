"""Helpers for passing input rows through an operator regardless of their column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    isnull,
    lit,
    lpad,
    size,
    struct,
    unhex,
    xxhash64,
)

from crawlsieve.scaling.windows import get_first_per_key


def pack_columns(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns except ``exclude`` into a struct to avoid clashes with temporary columns."""
    excluded = {name.lower() for name in exclude}
    names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return struct(*(col(f"`{name}`") for name in names))


def row_hash(*columns: str) -> Column:
    """Return a null-aware 128-bit hash of the given columns.

    The hash is binary rather than a struct. Storing a struct makes its fields nullable, which
    changes its type, so joining on it would reshuffle rows that are already partitioned correctly.
    """
    parts = [part for name in columns for part in (isnull(name), col(name))]
    halves = (
        lpad(F.hex(xxhash64(lit(half), *parts)), 16, "0") for half in ("high", "low")
    )
    return unhex(concat(*halves))


def deduplicate_by_hash(df: DataFrame, *columns: str) -> DataFrame:
    """Return one packed ``row`` per distinct ``identity``, the ``row_hash`` of the columns."""
    hashed_df = df.select(
        row_hash(*columns).alias("identity"),
        pack_columns(df).alias("row"),
        xxhash64(pack_columns(df, *columns).cast("string")).alias("others"),
    )
    return get_first_per_key(hashed_df, ["identity"], ["others"]).drop("others")


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-empty and all its components are finite. Never null."""
    all_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return (all_finite & (size(vector) > 0)).eqNullSafe(True)
