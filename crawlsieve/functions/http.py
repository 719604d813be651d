"""Parse an HTTP response head: the CRLF-delimited status line and headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    trim,
)


def status_code(head: Column) -> Column:
    """Extract the status code from the status line."""
    return regexp_extract(head, r"^HTTP/\S+ +([0-9]{3})", 1).try_cast("int")


def first_header(head: Column, name: str) -> Column:
    """Return the trimmed value of the first ``name`` header (case-insensitive); empty if absent."""
    return trim(regexp_extract(head, rf"(?i)\r\n{name}:([^\r\n]*)", 1))


def merged_headers(head: Column) -> Column:
    """Return headers as (``name``, ``value``) structs, sorted by lowercased name.

    Values of duplicate headers are joined with commas.
    """

    def parse_header(line: Column) -> Column:
        parts = split(line, ":", 2)
        return struct(lower(parts[0]).alias("name"), trim(parts[1]).alias("value"))

    def merge_duplicates(headers: Column) -> Column:
        def join_values(name: Column) -> Column:
            values = F.filter(headers, lambda header: header["name"] == name)["value"]
            return struct(name.alias("name"), array_join(values, ", ").alias("value"))

        return transform(sort_array(array_distinct(headers["name"])), join_values)

    lines = regexp_extract_all(head, lit(r"\r\n([^:\r\n]*:[^\r\n]*)"), 1)
    # Bind the parsed headers to a lambda variable via a one-element array, so they are parsed once.
    return transform(array(transform(lines, parse_header)), merge_duplicates)[0]
