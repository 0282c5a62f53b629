"""HTML extraction and URL rules on small made-up pages."""

import time

import pytest

from kontora.llm import extraction, url_rules

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href=/a>A menu entry</a></ul></nav>
<div class="cookie-notice">We use cookies on this site.</div>
<div class=content><h1>The&nbsp;title</h1><p>First paragraph of the article, with <b>bold</b> &amp; plain
   words that go on for a while.<p>Short.<script>var x = "</p>";</script>
<form>Your mail <input name=m></form><p>Another paragraph with a fair number of words in it.</div>
<div id="comments"><p>A reader's comment that is long enough to look like part of the text.</p></div>
<aside>Related</aside><footer>&copy; 2020</footer>"""


def test_main_text_leaves_out_page_furniture():
    assert extraction.main_text(PAGE) == (
        "The title\n\nFirst paragraph of the article, with bold & plain words that go on for a while.\n\nShort.\n\n"
        "Another paragraph with a fair number of words in it.")


BODY = """<h1>Title</h1><p>A first paragraph with quite a few plain words in it.<p class="alert">Mind this warning.
<p>A second one follows, and has some more of them."""
TEXT = ("Title\n\nA first paragraph with quite a few plain words in it.\n\nMind this warning.\n\n"
        "A second one follows, and has some more of them.")
LINKS = "<ul><li><a href=1>One page</a><li><a href=2>Two pages</a><li><a href=3>Three pages</a></ul>"


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap">{}</div>', '<div class="page no-sidebar">{}</div>', "<form>{}</form>",
    "<form id=search><main>{}</main></form>", '<section class="widget"><article>{}</article></section>',
    LINKS + "<div>{}</div>", LINKS + "{}", "{}" + LINKS, "<div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div>{}",
    '<div class="page no-sidebar"><div>{}</div><div id=comments><article><p>' + "A reader thinks so too. " * 50 + "</article></div></div>"])
def test_article_survives_its_surroundings(page):
    assert extraction.main_text("<body><header>Site</header>" + page.format(BODY) + "<footer>Imprint</footer>") == TEXT


def test_title_in_the_header_of_an_article_stays():
    html = f'<nav>{LINKS}</nav><article><header class="entry-header"><h1>First</h1></header>{BODY}{LINKS}</article>'
    assert extraction.main_text(html) == f"First\n\n{TEXT}\n\nOne page\n\nTwo pages\n\nThree pages"


def test_deep_pages_take_linear_time():
    def seconds(depth):
        start = time.process_time()
        assert extraction.main_text("<div>some words" * depth).count("some words") == depth
        return time.process_time() - start
    assert seconds(50_000) < 60 * max(seconds(5_000), 0.05)


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>"), (4, "plain words only"), (5, "<article><p>" + "word " * 50_000 + "</article>"), (5, "<<<&#xZ;")]
    pages = spark.createDataFrame([(i, html, "old") for i, html in rows], "page_id int, html string, text string")
    got = extraction.extract_text(pages).collect()
    assert [r.text for r in got[:4]] == ["", "", "", "plain words only"]
    assert len(got[4].text) == 50_000 * 5 - 1 and got[5].text is not None
    assert extraction.extract_text(pages.limit(0)).count() == 0


def test_url_rules_and_aliases(spark):
    urls = ["http://a.example.com/en/1", "HTTP://WWW.Example.com/en/1?x#y", "https://b.net/es/2", "https://c.org/3", "https://d.org/4#top",
            "https://e.org/5", "nonsense", None, "http://notexample.com/en/", "http://f.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").selectExpr("*", "'x' AS host", "'y' AS verdict")
    links = spark.createDataFrame([
        ("https://c.org/3", "http://gone.org/"), ("http://gone.org/", "https://b.net/es/2"),  # blocked through a chain
        ("https://d.org/4", "https://b.net/fr/9"), ("https://d.org/4", "http://www.example.com/en/7"),  # blocked and allowed
        (None, "https://e.org/5")], "url string, target string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, links, url_rules.RULES).collect()}
    assert got == {
        0: ("a.example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("b.net", "/es/2", "net/es/", "block"), 3: ("c.org", "/3", None, "block"), 4: ("d.org", "/4", None, "allow"),
        5: ("e.org", "/5", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("notexample.com", "/en/", "com/", "allow"), 9: ("f.org", "", None, "allow")}


def test_links_that_pages_state(spark):
    pages = spark.createDataFrame([
        ("http://a.org/1", "<link rel='canonical' href='http://a.org/2'>"),
        ("http://a.org/3", '<LINK href="http://a.org/4?b=1&amp;c=2" rel=canonical />'),
        ("http://a.org/5", '<meta http-equiv="refresh" content="0; url=http://a.org/6">'),
        ("http://a.org/7", "<link rel=stylesheet href='http://a.org/8'>"), ("http://a.org/9", None)], "url string, html string")
    assert {(r.url[-1], r.target) for r in url_rules.page_links(pages).collect()} == {
        ("1", "http://a.org/2"), ("3", "http://a.org/4?b=1&c=2"), ("5", "http://a.org/6")}


def test_relative_links_that_pages_state(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [("http://a.org/x/1?q", canonical.format("/en/1"), "http://a.org/en/1"), ("http://a.org/x/2", refresh.format("new"), "http://a.org/x/new"),
            ("https://a.org/x/3", canonical.format("//b.org/3"), "https://b.org/3"), ("http://a.org/x/4", refresh.format("../4"), "http://a.org/4"),
            ("http://a.org/5", '<base href="/en/">' + canonical.format("5"), "http://a.org/en/5"), ("http://a.org", canonical.format("6"), "http://a.org/6"),
            ("http://a.org/7", canonical.format("mailto:a"), None), (None, canonical.format("/8"), None), ("http://a.org/9", canonical.format("http://[x"), None)]
    pages = spark.createDataFrame([row[:2] for row in rows], "url string, html string")
    assert {tuple(row) for row in url_rules.page_links(pages).collect()} == {(url, target) for url, _, target in rows if target}
    blocked = spark.createDataFrame([("http://e.org/1", canonical.format("//b.net/es/1"))], "url string, html string")
    assert url_rules.judge_urls(blocked, url_rules.page_links(blocked), url_rules.RULES).first().verdict == "block"
