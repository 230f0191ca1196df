"""Tests for main-text extraction from synthetic HTML pages with a variety of layouts."""

import time

import pytest

from factorloom.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpora import sort_by_id, prose, add_conflicting_columns
from tests.support.dense import table

FIRST, SECOND, OTHER = (" ".join(prose(seed, 40).split()) for seed in range(3))
BODY = f"<h1>Headline</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
TEXT = f"Headline\n{FIRST}\nShort.\n{SECOND}\nEnd."
LINKS = "<ul>" + '<li><a href="/x">Some link</a></li>' * 5 + "</ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav>{LINKS}</nav>
        <main><article>{BODY}<footer>Filed under things</footer></article>
        <section id="comments"><article><p>{OTHER * 9}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>""",
    "named divisions": f"""<div class="cookieNotice">{OTHER}</div><div id="top-menu">{LINKS}</div>
        <div class="post has-sidebar tag-ads">{BODY}</div><div class="sidebar">{OTHER}</div>
        <div class="comment-list"><div><p>{OTHER * 9}</p></div></div>""",
    "nameless divisions": f"""<div class="a"><div class="b">Site name</div>{LINKS}
        <div class="c">{OTHER}</div><div class="d">{BODY}</div>
        <div class="e"><div><b>Ann</b><p>{OTHER}</p></div><div><b>Bo</b><p>{OTHER}</p></div></div>
        <div class="f">All rights reserved.</div></div>""",
    "table": f"""<table><tr><td colspan=2>Site name<tr><td>{LINKS}<td>{BODY}<td>{OTHER}
        <tr><td>All rights reserved.</table>""",
    "flat": f"<p>Site name</p>{LINKS}{BODY}{LINKS}<p>All rights reserved.</p>",
    "form around all": f"<form><div>{LINKS}</div><div>{BODY}</div></form><form>{OTHER}</form>",
    "headline in a header": BODY.replace("<h1>Headline</h1>", "").join(
        [
            "<article><header><h1><a href=/>Headline</a></h1><p>By Ann</p></header>",
            "</article>",
        ]
    ),
    "headline apart": BODY.replace("</h1>", "</h1><div class='text'>").join(
        [f"<div>{LINKS}</div><div class='x'>", f"</div></div><div>{OTHER}</div>"]
    ),
    "interrupted": BODY.replace(
        "<p>End", f"<div class=ad>{OTHER}</div>{LINKS}<p>End"
    ).join(["<div>", f"</div><div><h2>12 Comments</h2><p>{OTHER * 9}</p></div>"]),
    "sections": BODY.replace("<p>Short.", "</section><section><p>Short.").join(
        ["<main><section>", f"</section></main><div>{OTHER}</div>"]
    ),
    "divisions as paragraphs": BODY.replace("p>", "div>").join(
        ["<div id=z>", "</div>" + LINKS]
    ),
    "unclosed": "<nav><a>Home</nav><article>"
    + BODY.replace("</p>", "").replace("<p>", "<P><b>"),
    "wrapped paragraphs": BODY.replace("<p>", "<div><p>")
    .replace("</p>", "</p></div>")
    .join(["<div>", f"</div><div><div><p>{OTHER * 2}</p></div></div>"]),
    "chunks around an advert": f"""<div class=c1><h1>Headline</h1>
        <div class=c2><p>{FIRST}<p>Short.</div><div class=c3>Sponsored: {OTHER}</div>
        <div class=c2><p>{SECOND}<p>End.</div><div class=c4><p>{OTHER * 3}</div></div>""",
    "equal boxes": "".join(
        f"<div class=box>{x}</div>" for x in (f"<p>{OTHER}", BODY, "<p>Bye")
    ),
    "teasers": f"<div><article><p>{OTHER}</p></article></div><div>{BODY}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>Title</title><script>a = "</p>" < b</script></head>'
    assert extract_page_text(head + LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a \n\t b&nbsp;<i>c</i>d </p>", "a b cd"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233; &#x1F600; &zz; 1 < 2</p>",
            "<b> &amp; é 😀 &zz; 1 < 2",
        ),
        ("<p title='a>b'>x<br>y<!-- <p>z</p> --><STYLE>p {}</STYLE>", "x\ny"),
        (
            "<p>See <a href=/>this page</a> for more.<p hidden>secret",
            "See this page for more.",
        ),
        (
            "<div>a<table><tr><td>b<td>c</table><ul><li>d<li>e</ul></div>",
            "a\nb\nc\nd\ne",
        ),
        (f"<div>{OTHER}</div><article><h1>Hi</h1><p>Tiny.</article>", "Hi\nTiny."),
        ("<p>cut off <a href='", "cut off"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{OTHER}</nav>{LINKS}<script>", ""),
        ("<div><p>tie one</p></div><div><p>tie two</p></div>", "tie one"),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


def test_surge_and_window_control_flat_page_extraction():
    page = f"<p>{FIRST}</p>{LINKS}<p>A short line.</p>"
    assert extract_page_text(page) == FIRST
    assert (
        extract_page_text(page, surge=10)
        == extract_page_text(page, window=6)
        == f"{FIRST}\nA short line."
    )


@pytest.mark.parametrize(
    "part", ["<div> ", "<b>x", "<", "<a b='", "</i>", "<!--", "<h1>x"]
)
def test_parses_adversarial_markup_in_linear_time(part):
    start_time = time.process_time()
    extract_page_text(part * 20_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("depth", [10, 300, 5000])
@pytest.mark.parametrize("opening", ["<article>", "<div class=post>", ""])
def test_removes_boilerplate_after_unclosed_tags(opening, depth):
    boilerplate = (
        "".join(f"<{tag}>{OTHER}</{tag}>" for tag in ("nav", "aside", "footer")) + LINKS
    )
    page = opening + f"<div><p>{FIRST}</p>" * depth + boilerplate
    assert extract_page_text(page).split("\n") == [FIRST] * depth


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extraction_is_independent_of_nesting_depth(layout):
    assert extract_page_text("<span>" * 1000 + LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize(
    "parts",
    [
        ("<main>x",),
        ("<div>", "<h1>x</h1>"),
        ("<div> ", "x"),
        ("<i><div>", "<b>", "</i>"),
    ],
)
def test_parses_deeply_nested_markup_in_linear_time(parts):
    start_time = time.process_time()
    extract_page_text("".join(part * 50_000 for part in parts))
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    paragraphs = [" ".join(prose(seed, 50).split()) for seed in range(3000)]
    rows = [
        (1, BODY),
        (1, BODY),
        (None, BODY),
        (2, None),
        (3, ""),
        (4, "<p>".join(paragraphs)),
    ]
    expected_texts = [TEXT, TEXT, TEXT, "", "", "\n".join(paragraphs)]
    pages = add_conflicting_columns(
        table(spark, rows, "page_id long, html string"), "text", "n_chars"
    )
    actual = extract_main_text(pages).select("page_id", "text", "n_chars", "id")
    assert sort_by_id(actual.collect()) == sort_by_id(
        (r[0], t, len(t), "mine") for r, t in zip(rows, expected_texts)
    )
    assert extract_main_text(pages.limit(0)).isEmpty()
