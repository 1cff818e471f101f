"""Test main text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peakpay.llm.extraction import extract_main_text, extract_page_text
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, sort_rows, collect_sorted

LONG_PARAGRAPH = " ".join(
    ["The river rose through the night and reached the old bridge by dawn."] * 4
)
ARTICLE = [
    "Flood warning",
    LONG_PARAGRAPH,
    "Yes.",
    f"Later: {LONG_PARAGRAPH}",
    "The end.",
]
BODY = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><p>{}</p>".format(*ARTICLE)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
READER_COMMENT = "I read this twice and still do not agree with a word of it."
MARKUP_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <h1> <article> <nav> <br/> <![ <!-- <script> < > & x".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<aside><p>{LONG_PARAGRAPH}</p></aside></main><footer>{LONG_PARAGRAPH}</footer>",
    "named": f'<div id="topMenu">{MENU}</div><div class="cookie-notice">{LONG_PARAGRAPH}</div>'
    f'<div class="post has-sidebar">{BODY}'
    f'<div class="ad">Buy now</div></div><div id="comments"><p>{LONG_PARAGRAPH * 9}</p></div>',
    "no hints": f"<div>{MENU}</div><div>We use small files.</div><div>{MENU}</div><div>{BODY}</div><div>{MENU}</div>"
    + "<div>"
    + f'<div><a href="/u">Kim</a><p>{READER_COMMENT}</p></div>' * 12
    + "</div><div>All rights kept.</div>",
    "meaningless classes": f'<div class="x1">{MENU}</div><div class="x2"><p>{READER_COMMENT}</p></div>'
    + f'<div class="x3">{BODY}</div>'
    + '<div class="x4">'
    + f'<div class="x5"><b>Kim</b><p>{LONG_PARAGRAPH}</p></div>' * 6
    + "</div>",
    "bare neighbours": f"<div>{READER_COMMENT}</div><div>{BODY}</div><div>{READER_COMMENT}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>Weather: dry<tr><td>All rights kept.</table>",
    "wrapped in a form": f'<form><div class="sidebar-layout"><div>{BODY}</div></div></form><form>{READER_COMMENT}</form>',
    "comments as articles": f'<article>{BODY}<div class="comments"><article>{LONG_PARAGRAPH * 9}</article></div></article>',
    "comments beside the article": f"<main><article>{BODY}</article><div><h3>Said</h3>{f'<p>{LONG_PARAGRAPH}' * 4}</div></main>",
    "sections": f"<div>{MENU}</div>"
    + "<div><h1>{}</h1><div class='s'><p>{}<p>{}</div>".format(*ARTICLE[:3])
    + "<div class='s'><p>{}<p>{}</div></div>".format(*ARTICLE[3:]),
    "a container per block": f"<div>{MENU}</div><div><h1>{ARTICLE[0]}</h1>"
    + "".join(f"<div>{block}</div>" for block in ARTICLE[1:])
    + "</div>",
    "own header": "<article><header><h1>{}</h1>By Kim</header><p>{}<p>{}<p>{}<p>{}<footer>Tags".format(
        *ARTICLE
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f'<!DOCTYPE html><head><title>Site</title><script>let p = "</p>";</script></head><body>{LAYOUTS[layout]}'
    assert extract_page_text(page) == "\n\n".join(ARTICLE)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        (f"<nav>{MENU}</nav><footer>All rights kept.</footer>", ""),
        ("  plain\n text ", "plain text"),
        (
            "<p>a &amp; b&nbsp;&lt;c&gt; &#233;&#x1F600; &amp;amp;</p>",
            "a & b <c> é😀 &amp;",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a><!-- no --><style>p{}</style><![ no> on",
            "unbroken link on",
        ),
        ("<p>one<br>two<br> <br>next", "one two\n\nnext"),
        (
            '<p>seen<span hidden>no</span><span style="display: none">no</span></i></div> too',
            "seen too",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_and_normalizes_block_text(html, text):
    assert extract_page_text(html) == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_returns_text_and_length_for_every_row(spark):
    long_page = f"<p>{LONG_PARAGRAPH}</p>" * 3000
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>é😀</p>"),
        *[(3, "u", BODY)] * 2,
        (4, "u", long_page),
    ]
    extracted = extract_main_text(
        with_conflicting_columns(
            create_df(spark, rows, "page_id long, url string, html string")
        )
    )
    expected_texts = [
        "",
        "",
        "é😀",
        *["\n\n".join(ARTICLE)] * 2,
        "\n\n".join([LONG_PARAGRAPH] * 3000),
    ]
    assert collect_sorted(extracted) == sort_rows(
        (*row[:2], text, len(text))
        for row, text in zip(rows, expected_texts, strict=True)
    )
