"""Tokenize HTML into tags and text nodes in linear time, even when the markup is malformed."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Elements whose content is not rendered as text.
_HIDDEN_TAGS_PATTERN = (
    "iframe|noembed|noframes|noscript|script|style|template|textarea|title"
)
# Elements that have no content.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that delimit text blocks, split into prose and layout elements.
PROSE_TAGS = set(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre "
    "table tbody td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = set(
    "address article aside body center details dialog div fieldset footer form head header html "
    "legend main menu nav section summary".split()
)
# Maps an element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": (PROSE_TAGS | LAYOUT_TAGS) - {"br"},
    "li": {"li"},
    "head": LAYOUT_TAGS | PROSE_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("dd", "dt"), {"dd", "dt"})
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"}) | {
    "tr": {"tr"}
}
# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Classes with these words describe an element's contents or topic, not its role, e.g. "has-sidebar".
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}

_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<unseen>{_HIDDEN_TAGS_PATTERN})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=unseen)[^>]*+>?|\Z))
      | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_CLASS_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Context(NamedTuple):
    """A token's location in the element tree.

    ``container`` identifies the nearest layout element by tag and first class. ``marked`` is the
    offset of the nearest enclosing ``article`` or ``main`` element, or 0 if there is none.
    ``furniture`` holds the boilerplate markers of the enclosing elements.
    """

    element: str = ""
    block: str = ""
    container: str = ""
    marked: int = 0
    in_link: bool = False
    furniture: frozenset[str] = frozenset()


class Token(NamedTuple):
    """A start or end ``tag``, or the unescaped ``text`` between two tags."""

    tag: str
    text: str
    context: Context


def tokenize(page: str) -> Iterator[Token]:
    """Tokenize a page, skipping comments, scripts, styles and other non-rendered content.

    For a boilerplate element, only its own start and end tags are kept.
    """
    return (token for token in _all_tokens(page) if not token.context.furniture)


def _all_tokens(page: str) -> Iterator[Token]:
    elements, position = _OpenElements(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            yield Token(
                "", html.unescape(page[position : match.start()]), elements.stack[-1]
            )
        position = match.end()
        if match["name"]:
            tag = match["name"].lower()
            if match["end"]:
                yield Token(tag, "", elements.close(tag))
            else:
                yield Token(tag, "", elements.open(tag, match["attributes"], position))
    yield Token("", html.unescape(page[position:]), elements.stack[-1])


class _OpenElements:
    """A stack holding the context of each open element."""

    def __init__(self):
        self.stack, self._open = [Context()], Counter()

    def open(self, tag: str, attributes: str, position: int) -> Context:
        """Open an element and return its parent context."""
        while tag in _IMPLICITLY_CLOSED_BY.get(self.stack[-1].block, ()):
            self.close(self.stack[-1].block)
        parent = self.stack[-1]
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self.stack.append(_build_child_context(parent, tag, attributes, position))
            self._open[tag] += 1
        return parent

    def close(self, tag: str) -> Context:
        """Close the innermost element with this tag, if any, and return the resulting context."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._open[self.stack.pop().element] -= 1
        return self.stack[-1]


def _build_child_context(
    parent: Context, tag: str, attributes: str, position: int
) -> Context:
    attr_values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    words = _extract_attribute_words(attr_values)
    is_main = tag == "main" or attr_values.get("role") == "main"
    markers = _BOILERPLATE_WORDS.intersection(words) | _BOILERPLATE_TAGS.intersection(
        [tag]
    )
    if parent.marked:
        # A header inside an article contains its title, so it is not boilerplate.
        markers.discard("header")
    if "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", ""):
        markers.add("hidden")
    boilerplate = (
        frozenset()
        if is_main or tag in ("html", "body")
        else parent.furniture | markers
    )
    if tag == "article":
        # Some sites wrap the whole page in a form.
        boilerplate -= {"form"}
    is_container = tag in LAYOUT_TAGS and not boilerplate
    return Context(
        element=tag,
        block=tag if tag in PROSE_TAGS or tag in LAYOUT_TAGS else parent.block,
        container=".".join([tag, *words[:2]]) if is_container else parent.container,
        marked=position if is_main or tag == "article" else parent.marked,
        in_link=parent.in_link or tag == "a",
        furniture=boilerplate,
    )


def _extract_attribute_words(attributes: dict[str, str]) -> list[str]:
    """Return the lowercase words in an element's class, id and role attributes."""
    attribute_words = []
    for key in ("class", "id", "role"):
        for name in attributes.get(key, "").split():
            words = [word.lower() for word in _CLASS_WORD.findall(name)]
            if _QUALIFIERS.isdisjoint(words):
                attribute_words += words
    return attribute_words
