"""Graph walks checked against a plain in-memory breadth-first search."""

from collections import deque

import pytest

from pyspark.sql import functions as F

from quarry.functions.web import drop_fragment
from quarry.plans.crawl import latest_per_url, successful
from quarry.plans.pages import LINKS, WIKI_SEED, reachable_pages, wiki_article_page
from quarry.operators.html import extract_fields
from quarry.plans.workforce import reporting_chain
from quarry.sources.tables import scan_table


def bfs(edges, start, limit=None):
    depth = {start: 0}
    todo = deque([start])
    while todo:
        n = todo.popleft()
        if limit is not None and depth[n] >= limit:
            continue
        for m in edges.get(n, ()):
            if m not in depth:
                depth[m] = depth[n] + 1
                todo.append(m)
    return depth


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reporting_chain_matches_bfs(spark, request, tables):
    root = request.getfixturevalue(tables)
    emp, links = scan_table(spark, root, "employee"), scan_table(spark, root, "supervisor_link")
    got = {(r.employer, r.emp_no, r.ancestor_employer, r.ancestor_emp_no): r.depth
           for r in reporting_chain(emp, links).collect()}
    edges = {}
    for r in links.collect():
        edges.setdefault((r.employer.rstrip(" "), r.emp_no.rstrip(" ")), set()).add(
            (r.sup_employer.rstrip(" "), r.sup_emp_no.rstrip(" ")))
    expect = {}
    for r in emp.select("employer", "emp_no").distinct().collect():
        s = (r.employer.rstrip(" "), r.emp_no.rstrip(" "))
        for anc, d in bfs(edges, s).items():
            if anc != s:
                expect[s + anc] = d
    assert got == expect


def test_reachable_pages_matches_bfs(spark, sf001):
    crawl = scan_table(spark, sf001, "crawl_pages")
    got = {r.url: (r.depth, r.stored) for r in reachable_pages(spark, crawl).collect()}
    pages = latest_per_url(extract_fields(successful(crawl, wiki_article_page()), "body", (LINKS,),
                                          keep=["url", "fetched_at", "fetch_id"], base_col="url"))
    allowed = spark.createDataFrame([(u,) for u in got] or [("",)], "u string")
    edges = {}
    for r in pages.select("url", F.explode("links").alias("d")).select("url", drop_fragment("d").alias("d")) \
            .where(wiki_article_page("d")).collect():
        edges.setdefault(r.url, set()).add(r.d)
    depth = bfs(edges, WIKI_SEED, 3)
    stored = {r.url for r in crawl.where("status = 200").select("url").collect()}
    assert got == {u: (d, u in stored) for u, d in depth.items()}
    assert allowed.count() == len(got)
