"""Tests for main-text extraction from synthetic pages, with and without semantic markup."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sunwake.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from sunwake.llm.queries import page_texts
from sunwake.operators.reshape import create_small_df
from sunwake.sources.storage import read_input
from tests.llm.corpus import random_text
from tests.llm.pages import MARKUP_STYLES, PageGenerator

ARTICLE_LINES = [
    "A headline",
    random_text(1, 90),
    "Short.",
    random_text(2, 70),
    "The end.",
]
HEADLINE = f"<h1>{ARTICLE_LINES[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in ARTICLE_LINES[1:]]
BODY = HEADLINE + "".join(PARAGRAPHS)
MENU = "".join(f"<li><a href='/{i}'>Topic {i}</a>" for i in range(8))
COMMENT_TEXT = random_text(3, 300)
HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <nav> <a href> <![x <!-- <script> &# &#9999999; <".split()
LAYOUTS = {
    "elements": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}<aside>{COMMENT_TEXT}"
        f"</aside><form>Name</form></article></main><footer><p>{COMMENT_TEXT}</footer>"
    ),
    "classes": (
        f"<div class='cookie-bar'>{COMMENT_TEXT}</div><div class='page has-sidebar'><div id=story>{BODY}"
        f"<div class='adSlot'>Buy</div></div></div><div id=comments><article>{COMMENT_TEXT}</div>"
    ),
    "bare divisions": (
        f"<div><ul>{MENU}</ul></div><div>Buy now, pay later</div><div>{BODY}</div>"
        "<div><b>Imprint</b> <i>2020</i></div>"
    ),
    "table": f"<table><tr><td>{MENU}</td><td>{BODY}</td><td>Weather: fine</td></tr></table>",
    "no container": f"<ul>{MENU}</ul>{BODY}<div>Imprint</div>",
    "wrapped blocks": f"<div>Offer</div><div>{''.join(f'<div><p>{b}</div>' for b in ARTICLE_LINES)}</div>",
    "teasers": f"<article>{BODY}</article><ul>{MENU}</ul><article><p>Also read this</article>",
    "page in a form": f"<form><ul>{MENU}</ul><div class='content-sidebar'>{BODY}</div></form>",
    "line breaks": f"<table><tr><td>{MENU}<td>{'<br><br>'.join(ARTICLE_LINES)}<tr><td>Imprint</table>",
    "headline apart": f"<ul>{MENU}</ul><div>{HEADLINE}</div><div>{''.join(PARAGRAPHS)}</div>",
    "two parts": (
        f"<div class=part>{HEADLINE}{''.join(PARAGRAPHS[:2])}</div><div><a href=x>Buy</a></div>"
        f"<div class=part>{''.join(PARAGRAPHS[2:])}</div><div><p>{random_text(4, 30)}</div>"
    ),
    "wrapped ending": f"<div>{HEADLINE}{''.join(PARAGRAPHS[:3])}<div>{PARAGRAPHS[3]}</div></div>",
    "sections": f"<div>{HEADLINE}{''.join(f'<section>{p}</section>' for p in PARAGRAPHS)}</div>",
    "site name": (
        f"<div><header><h1>Site</h1></header><ul>{MENU}</ul><div><p>{random_text(4, 30)}</div>"
        f"<div>{BODY.replace('h1', 'h2')}</div></div>"
    ),
    "unsigned remarks": f"<div>{BODY}</div><div><div><p>{COMMENT_TEXT}</div><div><p>{COMMENT_TEXT}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Site</title><style>p{}</style><script>x='<p>no</p>'</script></head>"
    assert (
        extract_page_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}").split(
            "\n"
        )
        == ARTICLE_LINES
    )


@pytest.mark.parametrize("markup", MARKUP_STYLES)
def test_removes_boilerplate_with_or_without_semantic_markup(markup):
    for generator in (PageGenerator(markup, seed) for seed in range(100)):
        assert extract_page_text(generator.page()).split("\n") == generator.story


def test_keeps_repeated_stanzas_and_trailing_table():
    stanzas = "<div>Roses are red<br>violets are blue</div>" * 2
    table = "<table><tr><th>Flower<tr><td>Rose</table>"
    expected = ["Poem", *["Roses are red", "violets are blue"] * 2, "Flower", "Rose"]
    assert (
        extract_page_text(f"<ul>{MENU}</ul><div><h1>Poem</h1>{stanzas}{table}").split(
            "\n"
        )
        == expected
    )


def test_handles_entities_whitespace_and_inline_markup():
    raw_html = (
        "<article><p> Fish\n &amp;\tchips &lt;b&gt; &#x1F600; un<b>like</b>ly <!-- no -->"
        "<span hidden>no</span><a href=x>here</a><p><b>open<br>next</i></article>"
    )
    assert (
        extract_page_text(raw_html)
        == "Fish & chips <b> \U0001f600 unlikely here\nopen\nnext"
    )


def test_smoothing_matches_gaussian_weighted_mean():
    values = np.random.default_rng(1).random(5)
    weights = np.exp(-0.5 * (np.subtract.outer(range(5), range(5)) / 1.5) ** 2)
    np.testing.assert_allclose(
        gaussian_smooth(values, 1.5), weights @ values / weights.sum(axis=1)
    )


def test_threshold_minimizes_within_cluster_variance():
    values = np.sort(np.random.default_rng(2).exponential(size=40))
    errors = [
        split * values[:split].var() + (40 - split) * values[split:].var()
        for split in range(1, 40)
    ]
    assert cluster_threshold(values[::-1]) == values[1 + np.argmin(errors)]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "a", " ", "\n", "&#" + "9" * 5000 + ";"])
    ).map("".join)
)
def test_malformed_html_produces_trimmed_lines(raw_html):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_page_text(raw_html).splitlines()
    )


@pytest.mark.parametrize("opening", ["<a ", "<!--", "</", "<?"])
def test_drops_unterminated_markup(opening):
    assert (
        extract_page_text(f"<p>Kept &amp; whole{opening * 100_000}") == "Kept & whole"
    )


def test_extracts_sample_articles_exactly(spark, sample_dir):
    pages_df = page_texts(spark, sample_dir).join(
        read_input(spark, sample_dir, "pages"), "page_id"
    )
    rows = pages_df.collect()
    assert len(rows) == 250
    for row in rows:
        article = re.search("(?s)<article>(.*)</article>", row.html)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page = "<div>" * 20_000 + "<p>word" * 50_000
    raw_pages = [None, "", "<nav>Menu</nav>", "plain", "plain", long_page]
    pages_df = create_small_df(
        spark, ((None, raw_html) for raw_html in raw_pages), "page_id long, html string"
    )
    rows = extract_main_text(pages_df.withColumn("Text", F.lit(1))).collect()
    long_text = "\n".join(["word"] * 50_000)
    assert [row.text for row in rows] == ["", "", "", "plain", "plain", long_text]
    assert extract_main_text(pages_df.limit(0)).count() == 0
