"""Main texts of invented pages: exact text, layouts not learned from, and odd markup."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from procura.llm.main_text import fitted_weights, main_texts

SCHEMA = "page_id long, url string, html string, text int, looks string"
WORDS = "The river rose again last night and the lower road was closed until noon, the council said"


def page(number, sentences=6):
    paragraphs = "".join(f"<p>{WORDS} for the {number + i}th time.</p>" for i in range(sentences))
    return (
        f'<!DOCTYPE html><html><head><title>{WORDS}</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">Home</a></li>'
        f'</ul></nav><div class="ad">Buy {number} now.</div><article><h1>River &amp; road</h1>{paragraphs}</article><footer>&copy; us</footer>'
    )


def article(number, sentences=6):
    return " ".join(["River & road", *(f"{WORDS} for the {number + i}th time." for i in range(sentences))])


CASES = {
    '<header><p>The Daily</p></header><main><h1>News</h1><p>It  rained\n all&nbsp;day.</p><aside><p>Read this other long text too.</p></aside><p>Yes.</p></main>'
    '<section class="comments"><p>I liked reading this text a lot, thank you.</p></section>': "News It rained all day. Yes.",
    '<div id="top-menu"><a href="/">Home</a></div><div class="main-content"><h1>T</h1><p>Hello <b>the</b>re.<br>You.<p>Open</div>'
    '<div class="cookie-banner">We use cookies.</div>': "T Hello there. You. Open",
    '<article><p>Alpha.</p><form><p>Sign up for our letter now.</p></form><div class="ad">Buy this.</div><!-- <p>no</p> --><p>&lt;b&gt; &#233;</p></article>': "Alpha. <b> é",
    "<nav><a href='/'>Home</a></nav><footer>&copy; us</footer>": "",
    "": "",
    "<script>never closed <p>text": "",
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, f"u{i}", page(i), 1, "x") for i in range(40)] + [(100 + i, None, html, None, None) for i, html in enumerate(CASES)]
    rows += [(200, "null", None, 1, ""), rows[3], (None, "long", page(7, 30_000), 1, ""), (201, "open", "<a title='" * 50_000, 1, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return main_texts(table, fitted_weights(table.where("page_id < 40"))).collect()


def test_exact_texts(found):
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == 40 + len(CASES) + 4
    assert all(texts[i] == article(i) for i in range(40))
    assert [texts[100 + i] for i in range(len(CASES))] == list(CASES.values())
    assert texts[200] == "" and texts[None] == article(7, 30_000)
    assert all(r["n_chars"] == len(r["text"]) and "looks" in r for r in found)


def test_no_pages(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert main_texts(none, fitted_weights(none)).collect() == []
    one = spark.createDataFrame([Row(page_id=1, html=None)], "page_id long, html string")
    assert [tuple(r) for r in main_texts(one, fitted_weights(one)).collect()] == [(1, None, "", 0)]
