"""Test main-text extraction on synthetic pages with various layouts, including malformed HTML."""

import math
import random

import pytest

from carstrata.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import random_text

TITLE = random_text(1, 5)
FIRST = random_text(2, 60)
SECOND = random_text(3, 40)
BODY = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
TEXT = f"{TITLE} {FIRST} Yes. {SECOND}"
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div><a href="/u">someone</a><p>{random_text(n, 90)}</p></div>'
    for n in range(10, 16)
)
NOTICE = random_text(20, 18)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section>{COMMENTS}</section></main><aside>{NOTICE}</aside><footer>{NOTICE}</footer>",
    "named boxes": f'<div id="cookieBar">{NOTICE}</div><div class="page has-sidebar"><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="user-comments">{COMMENTS}</div><div id="sidebar"><p>{NOTICE}</p></div></div>',
    "nameless boxes": f"<div>{LINKS}</div><div>{NOTICE}</div><div><div>{ARTICLE_HTML}</div><div>{NOTICE}{LINKS}</div></div>",
    "nameless comments": f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><h3>Replies</h3>{COMMENTS}</div>",
    "table": f"<table><tr><td>{LINKS}<td><b>{TITLE}</b><br>{FIRST}<br>Yes.<br>{SECOND}<tr><td>{NOTICE}</table>",
    "wrapped in a form": f"<form><div>{LINKS}</div><div>{ARTICLE_HTML}</div><select><option>{NOTICE}</select></form>",
    "interrupted": f'<article><header><h1>{TITLE}</h1></header><div><p>{FIRST}</p><div class="ad-slot">{NOTICE}</div>'
    f"<p>Yes.</p>{LINKS}<p hidden>no</p></div><p>{SECOND}</p><form><label>Mail</label></form></article>",
    "in parts": f'<div>{LINKS}</div><div><h1>{TITLE}</h1><div class="x"><p>{FIRST}</p><p>Yes.</p></div>'
    f'<div class="y">{LINKS}</div><div class="x"><p>{SECOND}</p></div></div>',
    "in distant parts": f'<div><div class="x"><h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p></div>{LINKS}</div>'
    f'<div class="y">{NOTICE}</div><div>{LINKS}<div class="x"><p>{SECOND}</p></div></div>',
    "longer notice": f"<div><h1>Site</h1>{LINKS}</div><div>{ARTICLE_HTML}</div><div><p>{random_text(21, 200)}</p></div>",
    "boxes as paragraphs": f"<div>{LINKS}</div><div><h1>{TITLE}</h1><div>{FIRST} <a href=y>Yes.</a></div>"
    f"<div><i></i>{SECOND}<b></b><i></i></div></div>",
    "boxed headline": f"<div>{LINKS}</div><div><div><h1>{TITLE}</h1></div>{BODY}</div><div>{NOTICE}</div>",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>a = '</p><p>x';</script></head>"
    assert (
        main_text(f'{head}<body class="menu-open">{LAYOUTS[layout]}</body></html>')
        == TEXT
    )


@pytest.mark.parametrize(
    ("tag", "around"), [("article", "div"), ("article", "main"), ("main", "div")]
)
def test_extracts_headline_and_lead_with_body_in_sibling_element(tag, around):
    lead = random_text(30, 20)
    paragraphs = [random_text(n, 80) for n in range(31, 37)]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    article = f"<{tag}><h1>{TITLE}</h1><p>{lead}</p></{tag}><div>{body}</div>"
    page = f"<nav>{LINKS}</nav><{around}>{article}</{around}><div>{COMMENTS}</div><footer>{NOTICE}</footer>"
    assert main_text(page) == " ".join([TITLE, lead, *paragraphs])


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;lt; &nosuch; 1 < 2",
            "a&b <i> é😀 &lt; &nosuch; 1 < 2",
        ),
        (
            "<div><p> one\n\ttw<b>o</b> <a href='>'>three</a>.<br>four<P>five</div>",
            "one two three. four five",
        ),
        ("<p><b>open<p>next</i></p></p></div>last<!-- cut <p>off", "open next last"),
        ("<![odd]>just text<?php no ?>&#" + "9" * 5000 + ";<a href=", "just text�"),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        ("", ""),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(markup, text):
    assert main_text(markup) == text


def test_composite_density_matches_formula_and_penalizes_links():
    base = math.log(200 / 150 * 50 + 0.1 * 200 + math.e)
    assert composite_density(200, 50, 4, 2, 0.1) == pytest.approx(
        200 / 4 * math.log(200 / 50 * 4 / 2) / math.log(base)
    )
    assert (
        composite_density(200, 200, 4, 4, 0.1)
        == 0
        < composite_density(200, 0, 4, 0, 0.1)
    )


def test_parses_large_and_malformed_markup_without_hanging_or_raising():
    assert main_text("<div><b>" * 50_000 + "deep" + "</i>" * 50_000) == "deep"
    assert main_text("<p>many words" * 50_000) == " ".join(["many words"] * 50_000)
    for unclosed_tag in ("<a ", "<!--", "<script ", '<a b="', "</"):
        assert main_text(unclosed_tag * 100_000) == ""
    rng = random.Random(0)
    page = LAYOUTS["interrupted"] + LAYOUTS["table"]
    for _ in range(300):
        main_text(
            "".join(
                page[(start := rng.randrange(len(page))) : start + 60]
                for _ in range(12)
            )
        )


def test_returns_one_row_per_page(spark):
    schema = {"page_id": "bigint", "text": "string", "html": "string", "url": "string"}
    pages_df = make_df(
        spark,
        schema,
        [
            (1, "old", ARTICLE_HTML, "u"),
            (1, "old", ARTICLE_HTML, "u"),
            (None, "old", None, None),
        ],
    )
    assert collect_sorted(extract_main_text(pages_df)) == [
        (None, None, ""),
        (1, "u", TEXT),
        (1, "u", TEXT),
    ]
