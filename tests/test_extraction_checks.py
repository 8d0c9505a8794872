"""Extraction jobs checked against independent, brute-force readings of the same pages."""

import re
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import functions as F

from quarry.plans import pages
from quarry.plans.crawl import latest_per_url, successful
from quarry.sources.tables import scan_table


def _current_bodies(crawl, prefix):
    cur = latest_per_url(successful(crawl, F.col("url").startswith(prefix)).select("url", "fetched_at", "fetch_id",
                                                                                   "body"))
    return {r.url: r.body for r in cur.collect()}


def test_store_locations_count_and_text(spark, sf001):
    crawl = scan_table(spark, sf001, "crawl_pages")
    got = {}
    for r in pages.store_locations(crawl).collect():
        got.setdefault(r.url, []).append((r.position, r.address))
    for url, body in _current_bodies(crawl, pages.STORE_PREFIX).items():
        expect = re.findall(r'<span class="address">([^<]*)</span>', body)
        assert [a for _, a in sorted(got.get(url, []))] == expect


def test_form_replies_parameters(spark, sf001):
    crawl = scan_table(spark, sf001, "crawl_pages")
    rows = pages.form_replies(crawl).collect()
    assert rows
    for r in rows:
        q = parse_qs(urlsplit(r.url).query)
        assert r.name == q.get("name", [None])[0] and r.quest == q.get("quest", [None])[0]
        assert r.reply and r.name in r.reply


def test_rfc_numbers_and_headings(spark, sf001):
    crawl = scan_table(spark, sf001, "crawl_pages")
    bodies = _current_bodies(crawl, pages.RFC_PREFIX)
    for r in pages.rfc_documents(crawl).collect():
        body = bodies[r.url]
        assert r.number == re.search(r'<span class="rfc-no">([^<]*)</span>', body).group(1)
        assert r.headings == re.findall(r'<span class="subheading">([^<]*)</span>', body)
        assert "<" not in (r.text or "")


def test_frontier_estimate_within_five_percent(spark, sf001):
    crawl = scan_table(spark, sf001, "crawl_pages")
    est = {r.host: r.targets for r in pages.frontier_size_estimate(crawl).collect()}
    links = pages.page_link_lists(crawl).select(F.explode("links").alias("d")) \
        .select(F.regexp_replace("d", "#.*$", "").alias("d"))
    exact = {r.host: r.n for r in links.select("d", F.lower(F.regexp_extract("d", r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)).alias("host"))
             .where("host <> ''").groupBy("host").agg(F.countDistinct("d").alias("n")).collect()}
    assert set(est) == set(exact)
    for h, n in exact.items():
        assert abs(est[h] - n) <= 0.05 * n


def test_wiki_crawl_budget(spark, sf001):
    crawl = scan_table(spark, sf001, "crawl_pages")
    rows = pages.wiki_crawl(spark, crawl).collect()
    reach = pages.reachable_pages(spark, crawl, max_depth=None).where("stored").orderBy("depth", "url").limit(10)
    kept = {r.url: r.depth for r in reach.collect()}
    assert len(rows) <= 9 and all(kept[r.url] == r.depth for r in rows) and pages.WIKI_SEED not in {r.url for r in rows}
