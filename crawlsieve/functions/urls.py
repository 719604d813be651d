"""Column functions for parsing domains, hosts and links.

These use regular expressions instead of ``parse_url``, which rejects the spaces, quotes and
backslashes found in crawled URLs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

from crawlsieve.functions.text import null_if_empty, trim_whitespace, remove_prefix

# Patterns for URL components, based on RFC 3986.
_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"
_ORIGIN = rf"^(?:{_SCHEME})?(?://[^/?#]*)?"
_HOST = r"//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]*)"
_DOT_SEGMENT = r"(?:^|/)\.\.?(?:/|\z)"


def normalize_domain(entry: Column) -> Column:
    """Normalize a domain list entry to match the index: trim, lowercase and strip one ``www.``."""
    return remove_prefix(lower(trim_whitespace(entry)), "www.")


def is_domain_name(text: Column) -> Column:
    """Check whether the text is two or more dot-separated labels of a-z, 0-9 and hyphens."""
    return text.rlike(r"^[a-z0-9-]++(?:\.[a-z0-9-]++)++\z")


def is_web_url(url: Column) -> Column:
    """Check whether the URL starts with ``http://`` or ``https://``."""
    return url.startswith("http://") | url.startswith("https://")


def url_host(url: Column) -> Column:
    """Extract the lowercase host without user info or port, or null if the URL has no host."""
    return lower(null_if_empty(regexp_extract(url, rf"^(?:{_SCHEME})?{_HOST}", 1)))


def first_host(text: Column) -> Column:
    """Extract the host after the first ``://`` anywhere in the text, or an empty string if none."""
    return lower(regexp_extract(text, f":{_HOST}", 1))


def host_suffixes(host: Column) -> Column:
    """Return an array of the host and all its parent domains, longest first."""
    label_offsets = sequence(-size(split(host, r"\.")), lit(-1))
    return transform(
        label_offsets, lambda n: call_function("substring_index", host, lit("."), n)
    )


def is_home_page(url: Column) -> Column:
    """Check whether the URL has the path ``/`` and no query string."""
    return url.rlike(rf"^(?:{_SCHEME})?//[^/?#]*/(?:#|\z)")


def link_host(link: Column, page_host: Column) -> Column:
    """Return the link's target host, using the page's host for relative links.

    Returns null for links that are null, have an empty host or use a non-HTTP(S) scheme.
    """
    return when(link.rlike("^(?i:https?:)?//"), url_host(link)).when(
        ~link.rlike(f"^{_SCHEME}"), page_host
    )


def resolve_link(page_url: Column, link: Column) -> Column:
    """Resolve a link against the page URL (RFC 3986 section 5.2) and drop the fragment."""
    link = substring_index(link, "#", 1)
    base_url = substring_index(page_url, "#", 1)
    absolute_url = (
        when(
            link.startswith("//"),
            concat(regexp_extract(base_url, f"^{_SCHEME}", 0), link),
        )
        .when(link.startswith("/"), concat(regexp_extract(base_url, _ORIGIN, 0), link))
        .when(link.rlike(f"^{_SCHEME}"), link)
        .otherwise(concat(_directory(base_url), link))
    )
    return (
        when(link == "", base_url)
        .when(link.startswith("?"), concat(substring_index(base_url, "?", 1), link))
        .otherwise(transform(array(absolute_url), _remove_dot_segments)[0])
    )


def _path(url: Column) -> Column:
    return regexp_extract(url, f"{_ORIGIN}([^?]*)", 1)


def _directory(url: Column) -> Column:
    """Truncate the URL after the last slash of its path. An empty path is treated as ``/``."""
    url_with_path = regexp_replace(
        url, rf"(?s)^((?:{_SCHEME})?//[^/?]*)(?:\?.*)?\z", "$1/"
    )
    return regexp_extract(url_with_path, f"{_ORIGIN}(?:[^?]*/)?", 0)


def _remove_dot_segments(url: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in a URL's path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", regexp_replace(acc, r"(?:^|/)[^/]*\z", ""))
            .otherwise(concat(acc, segment))
        )

    terminated_path = regexp_replace(_path(url), r"(?:^|/)\.\.?\z", "$0/")
    segments = regexp_extract_all(
        regexp_replace(terminated_path, r"^(?:\.\.?/)++", ""), lit("/[^/]*|[^/]+"), 0
    )
    normalized_url = concat(
        regexp_extract(url, _ORIGIN, 0),
        aggregate(segments, lit(""), apply_segment),
        regexp_extract(url, r"(?s)\?.*", 0),
    )
    return when(_path(url).rlike(_DOT_SEGMENT), normalized_url).otherwise(url)
