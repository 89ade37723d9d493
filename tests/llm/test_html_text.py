"""Main text of pages in several layouts. All pages are made up for the tests."""

import random
from html import escape

import pytest

from tablekit.llm.html_text import extract_main_text, main_text

LAYOUTS = {
    "article": "<nav><a href='/'>Home</a></nav><div class=ad>Buy our very fine product, it is worth every cent you pay for it!</div><article>{}</article>",
    "header and sidebar": "<header><h1>The Site</h1><p>News since 1999</p></header><main>{}</main><aside><h2>More</h2><p>Some other story that nobody wanted to read today.</p></aside>",
    "comments": "<main>{}<section id='comments'><article class='comment'><p>I liked this text a lot, thank you for writing it down for us.</p></article></section></main>",
    "forms and notices": "<div class='cookie-notice'>We use cookies to make this site better for all of its readers. <button>Fine</button></div><article>{}<form><label>Your mail</label><input name=m></form></article>",
    "no article element": "<div id=menu><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></div><div class='content no-sidebar'>{}</div><div><a href=c>Next</a></div><div><a href=d>Last</a></div><div><a href=e>First</a></div>",
    "script and style": "<style>p > b {{margin:0}}</style><script>if (a < b) document.write('</p><p>text</p>')</script><!-- <p>old</p> --><article>{}</article><footer>&copy; The Site",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_text_of_the_article_and_nothing_else(layout):
    rng = random.Random(layout)
    words = ["a", "of", "word", "ünïcode", "x<y", "R&D", "“quoted”", "3.14", "sentence."]
    for _ in range(60):
        long = [" ".join(rng.choices(words, k=rng.randint(20, 60))) for _ in range(rng.randint(1, 4))]
        texts = [long[0], *rng.sample([*long[1:], *(["Short."] * rng.randint(0, 2))], k=len(long) - 1)]
        mark = lambda t: "<p>" + escape(t).replace(" of ", " <b>of</b>\n\t ") + rng.choice(["</p>", "", "<br>"])
        page = "<!DOCTYPE html><html><head><title>Title</title></head><body class='has-sidebar'>" + LAYOUTS[layout].format("".join(map(mark, texts)))
        assert main_text(page) == "\n".join(texts)


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<html></html>") == main_text("<script>let a = 1") == ""
    assert main_text("just text &amp; more") == "just text & more"
    assert main_text("a < b <p>c") == "a < b\nc"
    assert main_text("<article><header><h1>Title</h1><p>by someone</p></header>One.</article>") == "Title\nOne."
    assert main_text("<article>" + "<p>Hi.</p>" * 3 + "</article>") == "Hi.\nHi.\nHi."
    for part in ("<", "<a ", '<a b="', "<div class=ad>", "<!-- ", "<p>"):
        main_text(part * 20_000)  # takes time in proportion to its length


def test_pages_keep_their_other_columns(spark):
    rows = [(1, "<p>One", "x", 5), (1, "<p>One", "x", 5), (2, None, None, None), (None, "<article>" + "word " * 300_000 + "</article>", "y", 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, lines int")
    found = sorted((r["page_id"] or 0, len(r["text"]), r["lines"]) for r in extract_main_text(pages).collect())
    assert found == [(0, 1_499_999, 1), (1, 3, 5), (1, 3, 5), (2, 0, None)]
    assert extract_main_text(pages.limit(0)).isEmpty()
