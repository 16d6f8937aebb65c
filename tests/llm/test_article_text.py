"""The article of made-up pages with different layouts."""

import pytest

from warcscope.llm.article_text import article_text, extract_articles

BODY = ["A first paragraph of some length, with enough words to tell it from a menu.", "Short one.",
        "The last paragraph & its <sign>, which goes on for a while, as paragraphs of articles do."]
MARKUP = ["A first paragraph of <b>some</b> length,\n with   enough words to tell it from a menu.", "Short one.",
          "The last paragraph &amp; its &lt;sign&gt;, which goes on<br>for a while, as paragraphs of articles do."]
PARAGRAPHS = "".join(f"<p>{x}</p>" for x in MARKUP)
NOISE = "Accept all of our cookies now, since this long sentence looks much like the text of an article."
MENU = "<ul>" + "".join(f"<li><a href='/{k}'>Entry {k}</a></li>" for k in range(8)) + "</ul>"
PAGES = {
    "article element": f"<nav>{MENU}</nav><article><h1>Title</h1>{PARAGRAPHS}</article><footer>{NOISE}</footer>",
    "plain boxes": f"<div>{MENU}</div><div><h1>Title</h1>{PARAGRAPHS}</div><div>{MENU}</div>",
    "title above the text": f"{MENU}<h1>Title</h1><div>{PARAGRAPHS}</div>{MENU}",
    "unclosed elements": "<body><div class=menu>" + MENU + "</div><article><h1>Title<p>" + "<p><i>".join(MARKUP) + "</article>",
    "named parts": f"<div class='cookie-notice'><p>{NOISE}</div><main><h1>Title</h1>{PARAGRAPHS}<section id=comments><h2>Replies</h2>"
                   f"<p>{NOISE}<p>{NOISE}</section></main><div id='rightSidebar'>{NOISE}</div>",
    "name around everything": f"<div class='page has-sidebar'><article><h1>Title</h1>{PARAGRAPHS}</article></div>",
    "comments as articles": f"<article><h1>Title</h1>{PARAGRAPHS}</article><section id='comments'><h2>Replies</h2>"
                            f"<article class='comment'><p>{NOISE}</p></article></section>",
    "button and script in a line": f"<article><h1>Ti<script>var a = 1;</script>tle <button>Share</button></h1>{PARAGRAPHS}</article>",
    "form, script and advert inside": f"<article><header><h1>Title</h1><span>{NOISE}</span></header><script>var x = '<p>{NOISE}</p>'</script>"
                                      f"{PARAGRAPHS}<form><p>{NOISE}</p></form><div class=ad>{NOISE}</div></article>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_only_the_article(layout):
    page = f"<!DOCTYPE html><html><head><title>Other</title><style>p {{}}</style></head><body>{PAGES[layout]}</body></html>"
    assert article_text(page) == "\n".join(["Title", *BODY])


def test_odd_markup():
    assert article_text("just text") == "just text"
    assert article_text("<![if x]><p>one<![endif]><!-- <p>two --><p>three") == "one\nthree"
    assert article_text("<p>cut in a tag <a href='") == "cut in a tag"
    assert article_text("<div>" * 20_000 + "deep") == "deep"
    assert article_text("<b>" * 20_000 + "x" * 1_000_000) == "x" * 1_000_000


def test_table_of_pages(spark):
    rows = [(1, "a", None, "old"), (2, None, "", "old"), (None, "b", "<p>x</p>", None), (4, "c", "<nav>only a menu</nav>", "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {x.page_id: (x.url, x.text) for x in extract_articles(pages).collect()}
    assert found == {1: ("a", ""), 2: (None, ""), None: ("b", "x"), 4: ("c", "")}
    assert extract_articles(pages.limit(0)).collect() == []
