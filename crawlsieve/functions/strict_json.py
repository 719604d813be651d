"""Strict parsing of JSON that may be truncated, incorrectly escaped or have trailing data."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, when
from pyspark.sql.types import ArrayType, BooleanType, StructType

from crawlsieve.functions.evaluation import with_column_evaluated_once
from crawlsieve.schemas import STRING, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_json_object(
    df: DataFrame, col_name: str, text: Column, schema: StructType
) -> DataFrame:
    """Add a parsed struct column that is null unless ``text`` is exactly one valid JSON object.

    ``from_json`` stops at the end of the first object, so the text is wrapped in an outer object
    to force it to consume the entire input. The wrapper uses a random key that the input cannot
    spoof, and the object must be immediately followed by a sentinel with that key.
    """
    sentinel_key = f"k{secrets.token_hex(8)}"
    wrapped_json = concat(
        lit(f'{{"{sentinel_key}":['), text, lit(f',{{"{sentinel_key}":true}}]}}')
    )
    element_schema = StructType([*schema, *struct(**{sentinel_key: BooleanType()})])
    wrapper_schema = struct(**{sentinel_key: ArrayType(element_schema)}, corrupt=STRING)
    elements = col(col_name)[sentinel_key]
    is_valid = col(col_name)["corrupt"].isNull() & get(elements, 1)[sentinel_key]
    return with_column_evaluated_once(
        df, col_name, from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
    ).withColumn(col_name, when(is_valid, get(elements, 0).dropFields(sentinel_key)))
