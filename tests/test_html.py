"""Lenient HTML parsing and field selection."""

import time

from quarry.operators.html import Field, extract_fields, extract_record, path

# made-up malformed page for the test
PAGE = ('<html><head><title>T &amp; x</title></head><body><h1><i>A</i> (film)</h1>'
        '<p>one <b>bold<div class="ad">AD</div><script>var a="</p>";</script>'
        '<nav><a href="/x#f">x</a><a href=" javascript:void(0)">j</a><area href="mailto:a@b"></nav>'
        '<div class="ad extra">not an exact class</div>'
        '<article>Hi &amp; <!-- c --> <b>there</b>\n</article>'
        '<li id="footer-info-lastmod"> This page was last edited on 5 March 2021, at 07:04</li>'
        '<span class="address">1 Main</span><span class="address"><b>x</b></span></body></html>')

FIELDS = (
    Field("title", path(("//", "title"))),
    Field("h1", path(("//", "h1"))),
    Field("h1_i", path(("//", "h1"), ("/", "i"))),
    Field("ad", path(("//", "div", ("class", "ad")))),
    Field("nav", path(("//", "nav"), ("//", "a")), "attr:href", many=True),
    Field("links", path(("//", ("a", "area"))), "attr:href", many=True, resolve_links=True),
    Field("article", path(("//", "article")), "raw"),
    Field("script", path(("//", "script"))),
    Field("addresses", path(("//", "span", ("class", "address"))), "own_text", many=True),
    Field("missing", path(("//", "table"))),
    Field("none", path(("//", "table")), many=True),
)


def test_record():
    got = dict(zip([f.name for f in FIELDS], extract_record(PAGE, FIELDS, "https://w.example.org/wiki/A")))
    assert got["title"] == "T & x"
    assert got["h1"] == " (film)" and got["h1_i"] == "A"
    assert got["ad"] == "AD"
    assert got["nav"] == ["/x#f", " javascript:void(0)"]
    assert got["links"] == ["https://w.example.org/x#f"]
    assert got["article"] == "Hi &amp;  there\n"
    assert got["script"] == 'var a="</p>";'
    assert got["addresses"] == ["1 Main", None]
    assert got["missing"] is None and got["none"] == []


def test_unclosed_paragraph_closes_at_block():
    f = (Field("p", path(("//", "p")), "string", many=True),)
    assert extract_record("<p>a<b>b<div>c</div><p>d", f) == [["ab", "d"]]


def test_extract_in_spark(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None), (3, "<h1>")], "page_id long, html string")
    rows = {r.page_id: r for r in extract_fields(df, "html", FIELDS[:2], keep=["page_id"]).collect()}
    assert rows[1].title == "T & x" and rows[2].title is None and rows[3].h1 is None


def test_raw_text_runs_to_matching_end_tag_or_end():
    f = (Field("t", path(("//", "article")), "raw"),)
    assert extract_record("<div><article>a<article>b</article>c</div>d</article>e", f) == ["abcd"]
    assert extract_record("<div><article>a &lt;<!-- x --></div>tail", f) == ["a &lt;tail"]
    assert extract_record("<article>x<script>if (a</article>) {}</script>y</article>z", f) == ["xif (a</article>) {}y"]


def test_unclosed_bold_closes_at_block():
    f = (Field("p", path(("//", "div", ("class", "Article")), ("/", "p")), "text", many=True),)
    assert extract_record('<div class="Article"><b>lead<p>one</p><p>two</div>', f) == [["one", "two"]]


def test_end_tags_without_a_start_are_cheap():
    page = "<html><body>" + "<div>" * 2000 + "</b>" * 20_000 + "<h1>x</h1>"
    start = time.process_time()
    assert extract_record(page, (Field("h1", path(("//", "h1"))),), None) == ["x"]
    assert time.process_time() - start < 1
