"""Main text of pages: made-up pages with menus, adverts and broken markup, and the sample table."""

import os
import re
from html import unescape

from clickweave.llm.html_text import extracted, main_text

LONG = "A sentence, with commas, that goes on for a while so that it counts as running text, more or less. " * 3


def test_only_the_article_is_kept():
    page = f"""<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body>
      <header><h1>Site</h1></header><nav><a href=x>Home</a></nav><div class="cookie-notice"><p>{LONG}</p></div>
      <article><header><h1>Title &amp; more</h1></header><p>{LONG}<p>Short.<ul><li>one<li>two &lt;b&gt;</ul>
      <div class="ad"><p>{LONG}</p></div><p>A <a href="y">link</a>&nbsp;inside<br>a line</p>
      <form><p>Name, please, now</p></form><section id="comments"><p>{LONG}</p></section></article>
      <aside><p>{LONG}</p></aside><script>var a = "<p>no</p>";</script><footer>&copy; us</footer></body></html>"""
    assert main_text(page).split("\n") == ["Title & more", LONG.strip(), "Short.", "one", "two <b>", "A link inside a line"]


def test_without_an_article_element_the_best_container_and_its_siblings_are_kept():
    links = "".join(f"<li><a href='{i}'>entry, number {i}</a></li>" for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div><div><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p></div></div></body>"
    assert main_text(page) == "\n".join([LONG.strip()] * 3)


def test_skipped_elements_end_where_html_ends_them():
    assert main_text(f"<html><head><title>t</title><meta charset=x><body><p>{LONG}") == LONG.strip()
    assert main_text(f"<head><title>t</title><p>{LONG}") == main_text(f"<head><title>t</title>{LONG}") == LONG.strip()
    for skipped in ('<p class="notice">x', '<ul><li class="share">x</ul>', '<svg viewBox="0"/>', '<svg><path d="M0"/>',
                    '<div><span class="ad">x</div>', '<div><nav>x</div>', '<p><a class="share" href="x">y</a>'):
        assert main_text(f"<article>{skipped}<p>{LONG}</p></article>") == LONG.strip(), skipped
    assert main_text('<article><ul><li>a<li class="share">x<li>b</ul></article>') == "a\nb"
    assert main_text('<article><p>a <span class="ad">x <span>y</span> z</span> b</p></article>') == "a\nb"


def test_wrappers_named_after_menus_keep_their_article():
    menu = f'<div class="sidebar"><p>{LONG}</p></div>'
    for wrapper in ('class="layout has-sidebar"', 'class="content no-sidebar"', 'id="page" class="with-ads"'):
        for tag in ("article", "main", "div"):
            text = f"<{tag}><p>{LONG}</p><p>{LONG}</p></{tag}>"
            assert main_text(f"<body><div {wrapper}>{text}{menu}</div><p>About</p></body>").startswith(f"{LONG.strip()}\n{LONG.strip()}")
            assert main_text(f"<body><div {wrapper}>{text}{menu}</div></body>") == f"{LONG.strip()}\n{LONG.strip()}", (wrapper, tag)
    comments = f'<div id="comments">{f"<article class=comment><p>{LONG}</p></article>" * 9}</div>'
    assert main_text(f"<div><p>{LONG}</p></div>{comments}") == LONG.strip()


def test_short_headings_and_sections_beside_the_best_container_are_kept():
    links = "<div><a href=x>one</a> <a href=y>two</a></div>"
    page = f"""<div class="post"><div class="post-title"><h1>Title</h1></div><div class="post-body"><p>{LONG}</p><p>{LONG}</p></div>
      {links}<div><p>The end.</p></div></div>"""
    assert main_text(page).split("\n") == ["Title", LONG.strip(), LONG.strip(), "The end."]


def test_articles_about_menus_and_the_like_stay_whole():
    for inside, expected in (
            ('<h2 id="cookies">Baking cookies</h2>', "Baking cookies"),
            ('<section id="related-work"><p>Others did this.</p></section>', "Others did this."),
            ('<div class="share-price">12 euros</div>', "12 euros"),
            ('<p>The <span class="menu">File</span> entry</p>', "The File entry"),
            ("<p>Energy is <math><mi>E</mi><mo>=</mo><mi>m</mi></math> as known.</p>", "Energy is E=m as known."),
            ("<p>Run <script>1</script>now</p>", "Run now"), ("<p>Run <svg><g><text>x</text></g></svg>now</p>", "Run now"),
            ("<p>Run <button><b>x</b></button>now", "Run now"), ("<p>Run <button><div>x</div></button>now</p>", "Run now"),
            ('<div class="related-posts"><a href=x>Other</a></div><p>End</p>', "End")):
        page = f"<title>Using the <script> tag</title><body><article><p>{LONG}</p>{inside}</article>"
        assert main_text(page) == f"{LONG.strip()}\n{expected}", inside


def test_odd_pages():
    assert main_text("") == main_text("<p></p>") == main_text("<!-- no text") == main_text("<nav>menu") == ""
    assert main_text("plain text &eacute;") == "plain text é"
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 9000) == "deep"
    assert main_text("<article><p><b>one<br><p>two</article>") == "one\ntwo"
    assert main_text("</p></div><![if x]><p>a < b<//p>") == "a < b"
    assert len(main_text("<article><p>" + "word, " * 200_000)) == 6 * 200_000 - 1


def test_sample_pages_give_exactly_their_article(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    for r in pages.select("html", extracted(pages.html).alias("text")).collect():
        article = re.search(r"<article>(.*?)</article>", r.html, re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:h1|p)>", article)]
        assert r.text == "\n".join(b for b in blocks if b)


def test_every_page_gets_its_text(spark):
    from clickweave.llm import jobs
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = jobs.page_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    assert all((r.url, r.text, r.n_chars) == (pages[r.page_id].url, main_text(pages[r.page_id].html or ""), len(r.text)) for r in rows)


def test_null_pages_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>x")], "page_id int, html string")
    assert [r[0] for r in pages.select(extracted(pages.html)).collect()] == ["", "x"]
    assert pages.limit(0).select(extracted(pages.html)).count() == 0
