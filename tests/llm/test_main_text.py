"""Main text of pages that are made up for the test."""

from __future__ import annotations

from nogood.llm.main_text import extract_main_text, main_text

PROSE = "A paragraph of plain prose that runs on for a good while, as articles do."


def test_article_without_what_surrounds_it():
    page = f"""<!DOCTYPE html><html class="no-js"><head><title>T</title><script>var a = "</p><p>x";</script></head>
    <body class="has-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav>
    <div id="cookie-banner">{PROSE} We use cookies.</div><article><header><h1>Fish &amp; chips</h1><p>By someone</p></header>
    <p>{PROSE}<p>Sh<b>ort</b>.<div class="ad">Buy {PROSE}</div><form>Your mail</form>Line one<br>line&nbsp;two
    <ul><li>One<li>Two</ul><section class="comments"><p>{PROSE} says a reader</p></section></article>
    <aside>{PROSE}</aside><footer>&copy; 2020</footer></body></html>"""
    assert main_text(page) == f"Fish & chips {PROSE} Short. Line one line two One Two"


def test_article_that_no_tag_names():
    menu = "<ul>" + "<li><a href=/>Go</a>" * 9 + "</ul>"
    page = f"<body><div>{menu}</div><div><div>{menu}</div><h2>Head</h2><p>{PROSE}</p><p>No.</p><p>{PROSE}</p></div><div><a>Imprint</a></div></body>"
    assert main_text(page) == f"Head {PROSE} No. {PROSE}"


def test_broken_markup():
    assert main_text(f"<nav><a>Menu</a><article><p>{PROSE}</article><footer>x") == PROSE
    assert main_text("<p>a &lt; b</i></div><p>c <!-- never <p>closed") == "a < b c"
    assert main_text("<p>text <a href='x") == "text"
    assert main_text("1 < 2 &amp") == "1 < 2 &"
    assert main_text("<b>" * 20_000 + "<p>deep" * 2_000).split() == ["deep"] * 2_000


def test_table_with_odd_rows(spark):
    long = "<article>" + f"<p>{PROSE}</p>" * 20_000 + "</article>"
    rows = [(1, "u", None, "t"), (2, None, "", "t"), (3, "u", long, "t"), (3, "u", long, "t"), (None, "u", "<p>x</p>", "t")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = extract_main_text(pages).collect()
    assert sorted((r.page_id or 0, r.url or "", r.n_chars) for r in found) == [
        (0, "u", 1), (1, "u", 0), (2, "", 0), *[(3, "u", 20_000 * (len(PROSE) + 1) - 1)] * 2
    ]
    assert all(r.n_chars == len(r.text) for r in found)
    assert extract_main_text(pages.where("false")).count() == 0
