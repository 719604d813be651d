"""Tests for article extraction across page layouts. All pages are synthetic."""

import random
import re

import pytest

from crawlsieve.llm.pages.extraction import ContentModel, fit_content_model
from tests.llm.corpus import read_rows, words
from tests.support.build import make_df

PROSE = "The river rose by two metres in the night and the old bridge was closed."
BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>A title</title><script>x = "</p><p>no";</script>
<body class="has-sidebar"><header><h1>The Site</h1></header><div id="cookieNotice">We use cookies
<ul><li><a href="/">Home</a><li><a href="/?a>b">News</a></ul></div>{}
<section class="comments"><article><p>{}</p></article></section>
<aside><p>More to read here</p></aside><footer>&copy; Someone</footer>"""


@pytest.mark.parametrize(
    ("content", "text"),
    [
        (f"<div><h1>Flood</h1><p>{PROSE}<p>End.</div>", f"Flood {PROSE} End."),
        (
            f"<p>{PROSE}</p><div class='ad'>Buy now</div><p>{PROSE}</p>",
            f"{PROSE} {PROSE}",
        ),
        (
            f"<p>{PROSE}<form><label>Mail <input></label></form><p>{PROSE}",
            f"{PROSE} {PROSE}",
        ),
        (f"<p class=promo>Buy now<p>{PROSE}", PROSE),
        (f"<form><main><p>{PROSE}</p></main></form>", PROSE),
        ("<p>un<b>broken</b> a<br>b", "unbroken a b"),
        ("<p>&lt;i&gt;&#233;&amp;amp; \n 1 < 2", "<i>é&amp; 1 < 2"),
        (
            "<P title='>'>one<!-- <p>no --> two<span hidden>no</span> three</P>",
            "one two three",
        ),
        (
            f"<form><article>{PROSE}</article></form><div><p>{PROSE} {PROSE}</div>",
            PROSE,
        ),
        (f"<div><article>Teaser</article></div><div><p>{PROSE}</div>", PROSE),
        ("<article></article>", ""),
    ],
)
def test_untrained_model_extracts_article(content, text):
    assert (
        ContentModel().extract(BOILERPLATE_HTML.format(content, "Quite so! " * 200))
        == text
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<script ", "<div>", "<b></i>", "&"]
)
def test_parses_malformed_html_in_linear_time(piece):
    assert ContentModel().extract(f"<p>{PROSE} {piece * 100_000}").startswith(PROSE)


def test_model_trained_on_article_tags_generalizes_to_untagged_pages(spark):
    rng = random.Random(0)

    def make_page(tag: str) -> tuple[str, str]:
        title, body, teaser, comments = (
            " ".join(words(rng, n)) for n in (3, 40, 30, 120)
        )
        content = f"<{tag}><h2>{title}</h2><p>{body}</p></{tag}>"
        html = (
            f"<div class=kx><p>{teaser}</div>{content}<div class=qz><p>{comments}</div>"
        )
        return html, f"{title} {body}"

    train_df = make_df(
        spark, [make_page("article") for _ in range(200)], "html string, text string"
    )
    model = fit_content_model(train_df, sample_bytes=100_000)
    for html, text in (make_page("div") for _ in range(20)):
        assert model.extract(html) == text != ContentModel().extract(html)


def test_extracts_held_out_articles_without_semantic_tags(spark, sample_dir):
    def mask_semantic_markup(page: str, tag_pattern: str) -> str:
        return re.sub(
            f"<(/?)({tag_pattern})>",
            r"<\1div>",
            page.replace('class="ad"', 'class="kx"'),
        )

    pages = [row["html"] for row in read_rows(sample_dir, "pages")]
    train_rows = [(mask_semantic_markup(page, "nav|footer"),) for page in pages[::2]]
    model = fit_content_model(make_df(spark, train_rows, "html string"))
    for page in pages[1::2]:
        assert model.extract(
            mask_semantic_markup(page, "nav|footer|article")
        ) == ContentModel().extract(page)
