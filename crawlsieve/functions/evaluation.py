"""Helpers to avoid repeated evaluation of column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value without recomputing it.

    Catalyst inlines an expression into each filter that it pushes down through a projection, but
    it does not push filters into a generator.
    """
    return df.withColumn(col_name, explode(array(expr)))
