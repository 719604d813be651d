"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    trim,
    url_decode,
    when,
)

WHITESPACE_CHARS = " \t\r\n"
_WORD_PATTERN = r"\p{L}+"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs, CRs and LFs. Other whitespace is preserved."""
    return btrim(text, lit(WHITESPACE_CHARS))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of spaces, tabs, CRs and LFs into a single space and trim the result."""
    return trim(regexp_replace(text, f"[{WHITESPACE_CHARS}]+", " "))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove ``prefix`` once, if the text starts with it."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def whole_number(text: Column, signed: bool = False) -> Column:
    """Parse 1 to 18 ASCII digits as a long, or return null. ``signed`` allows a leading minus."""
    sign_pattern = "-?" if signed else ""
    return when(text.rlike(rf"^{sign_pattern}[0-9]{{1,18}}\z"), text.try_cast("long"))


def words(text: Column) -> Column:
    """Extract every maximal run of Unicode letters, preserving case."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def terms(text: Column) -> Column:
    """Extract lowercased words. Tokenize first, because lowercasing can introduce non-letters."""
    return transform(words(text), lower)


def bare_media_type(content_type: Column) -> Column:
    """Return the trimmed, lowercased media type without parameters, or null if it is empty."""
    return null_if_empty(lower(trim(substring_index(content_type, ";", 1))))


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in a path, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
