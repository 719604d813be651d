"""Extract an archived page's title, meta tags and links in the task that decompresses it."""

import re
from html.parser import HTMLParser

_CONTENT_TYPE = re.compile(r"\r\ncontent-type:[ \t]*([^\r\n]*)")
_NON_TEXT_TAGS = ("script", "style")
# Python rejects integer strings with thousands of digits, so long character references are
# truncated. Eight significant digits already exceed the largest Unicode code point.
_LONG_CHAR_REF = re.compile(r"&#0*([0-9]{8})[0-9]*")


def extract_html_metadata(http_head: str, body: bytes) -> dict:
    """Return ``title``, ``meta`` and ``links``, or an empty dict if the Content-Type is not HTML.

    Unless declared as ISO-8859-1, the body is decoded as UTF-8 with U+FFFD replacing invalid bytes.
    """
    content_type = _CONTENT_TYPE.search(http_head.lower())
    if not content_type or not content_type[1].startswith("text/html"):
        return {}
    charset = "iso-8859-1" if "charset=iso-8859-1" in content_type[1] else "utf-8"
    parser = _MetadataParser()
    parser.feed(_LONG_CHAR_REF.sub(r"&#\1", body.decode(charset, errors="replace")))
    parser.close()
    return {
        "title": None if parser.title is None else "".join(parser.title),
        "meta": parser.meta,
        "links": [
            {"url": url, "text": "".join(chunks)} for url, chunks in parser.links
        ],
    }


class _MetadataParser(HTMLParser):
    """Collects tags in document order. Anchor text ends at the next opening or closing ``a`` tag."""

    def __init__(self):
        super().__init__()
        self.title: list[str] | None = None
        self.meta: list[dict] = []
        self.links: list[tuple[str, list[str]]] = []
        # Text buffers for the currently open link and title elements, keyed by tag.
        self._open: dict[str, list[str]] = {}
        self._is_hidden = False

    def handle_starttag(self, tag, attrs):
        # Keep the first occurrence of a duplicate attribute. Missing values become empty strings.
        attributes = {name: value or "" for name, value in reversed(attrs)}
        self._is_hidden = tag in _NON_TEXT_TAGS
        self._open.pop(tag, None)
        if tag == "a" and "href" in attributes:
            self.links.append((attributes["href"], self._open.setdefault(tag, [])))
        elif tag == "meta" and "name" in attributes:
            self.meta.append(
                {"name": attributes["name"], "content": attributes.get("content")}
            )
        elif tag == "title" and self.title is None:
            self.title = self._open.setdefault(tag, [])

    def handle_startendtag(self, tag, attrs):
        if tag in ("a", "meta"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._is_hidden = False
        self._open.pop(tag, None)

    def handle_data(self, data):
        if not self._is_hidden:
            for chunks in self._open.values():
                chunks.append(data)

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as a comment, as browsers do. The base class raises on unknown sections."""
        return self.parse_bogus_comment(i, report)
