"""Main text of pages in layouts that the examples don't have. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from stockpulse.llm import main_text

LEAD = "The town opened its new bridge on Monday after three years of work and many delays."
BODY = " ".join(f"Sentence number {i} of the report tells what happened next." for i in range(12))
MENU = '<ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li><li><a href="/c">About us</a></li></ul>'

PAGES = {
    # Tags tell; scripts hold markup; the article has its own header and a quoted sign > in an attribute.
    f'<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><script>var a="<p>no</p>";</script><nav>{MENU}</nav>'
    f'<article><header><h1>New &amp; old</h1></header><p data-x="a>b">{LEAD}</p><!-- <p>no</p> --><p>A <b>bo</b>ld&nbsp;word.</p>'
    f'<p>{BODY}</p></article><footer>&copy; The paper</footer></body></html>': f"New & old {LEAD} A bold word. {BODY}",
    # Names tell; nothing is closed at the end.
    f'<body class="has-sidebar"><div id="top-menu">{MENU}</div><div class="post-content"><h2>Title</h2><p>{LEAD}<p>Yes.<div class="ad-slot">'
    f'Buy now, this week only, at a very low price</div><p>{BODY}</div><div id="comments"><p>{BODY}</div><div class="cookieNotice">We use'
    f' cookies on this site': f"Title {LEAD} Yes. {BODY}",
    # Only words and links tell.
    f'<div>{MENU}</div><div><p>{BODY}</p><p>{LEAD}</p></div><div><a href="/x">Imprint</a></div>': f"{BODY} {LEAD}",
    # Sidebar, form and hidden text inside the main element.
    f'<main><h1>Title</h1><p>{BODY}</p><aside>{LEAD}</aside><form>Your name <input></form><p hidden>{LEAD}</p><p>{LEAD}</p></main>':
        f"Title {BODY} {LEAD}",
    f"<nav>{MENU}</nav>": "",
    "  \n ": "",
    "": "",
    None: "",
    "<p": "",
    "<div " * 20_000 + "</p>" * 20_000: "",
    "<div>" * 20_000 + "</p>" * 20_000 + f"<article>{LEAD}": LEAD,
}


@pytest.fixture(scope="module")
def found(spark):
    # The last two columns have names that the operator uses itself.
    rows = [(i, html, f"u{i}", "-", -1) for i, html in enumerate(PAGES)] + [(None, next(iter(PAGES)), None, "-", -1)] * 2
    return main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, url string, text string, id long"),
                                       keep=("url",)).collect()


def test_each_layout(found):
    texts = {r.id: r.text for r in found}
    for i, (html, want) in enumerate(PAGES.items()):
        assert texts[i] == want, (html or "")[:200]
    assert len(found) == len(PAGES) + 2 and {r.url for r in found} == {None, *(f"u{i}" for i in range(len(PAGES)))}


def test_the_tree_learns_every_example(spark):
    tree = main_text.train(spark)
    assert all(main_text.choose(tree, row) == bool(row[-1]) for row in main_text.labelled_blocks())


def test_empty_table(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
