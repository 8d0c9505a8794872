"""Running sums, page ranks and sitemap articles against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.ranking import link_rank
from quarry.operators.running import running_sum
from quarry.plans.crawl import fetches
from quarry.plans.links import page_rank_job
from quarry.plans.pages import page_links_job, sitemap_urls_job


def solved(nodes, links, damping=0.85):
    """Exact ranks from the equations."""
    at = {n: i for i, n in enumerate(nodes)}
    passed = np.full((len(nodes), len(nodes)), 0.0)
    for src in nodes:
        to = [at[d] for s, d in links if s == src]
        passed[to or slice(None), at[src]] = 1 / (len(to) or len(nodes))
    ranks = np.linalg.solve(np.eye(len(nodes)) - damping * passed, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, ranks))


def check_ranks(rows, nodes, links):
    expected = solved(nodes, links)
    assert sorted(r[0] for r in rows) == sorted(nodes)
    for node, into, out, rank in rows:
        assert (into, out) == (sum(d == node for _, d in links), sum(s == node for s, _ in links))
        assert rank == pytest.approx(expected[node], rel=0.01)


def test_ranks_solve_their_equations(spark):
    # A cycle, a long chain that ends nowhere, a node that many link to and one without links.
    nodes = [f"n{i}" for i in range(40)]
    links = {("n0", "n1"), ("n1", "n2"), ("n2", "n0")} | {(f"n{i}", f"n{i + 1}") for i in range(3, 20)} \
        | {(f"n{i}", "n0") for i in range(5, 39)}
    frame = spark.createDataFrame([(n,) for n in nodes], "node string")
    check_ranks(link_rank(frame, spark.createDataFrame(sorted(links), "src string, dst string")).collect(), nodes, links)
    none = link_rank(frame, spark.createDataFrame([], "src string, dst string")).collect()
    assert {r.rank for r in none} == {1 / 40}
    assert link_rank(frame.limit(0), spark.createDataFrame([], "src string, dst string")).count() == 0


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_ranks_of_stored_pages(spark, request, name):
    tables = request.getfixturevalue(name)
    nodes = sorted({r.url for r in fetches(spark, tables).where("status = 200 and body is not null").select("url").collect()})
    known = set(nodes)
    links = {(r.src_url, r.dst_url.split("#")[0]) for r in page_links_job(spark, tables).collect()}
    links = {(s, d) for s, d in links if s != d and d in known}
    assert links
    check_ranks(page_rank_job(spark, tables).collect(), nodes, links)


def test_running_sum_over_a_large_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 3).alias("g"), F.col("id").alias("at"),
                                    F.when(F.col("id") % 7 > 0, F.col("id") % 11 - 5).alias("v"))
    sums, groups = {}, running_sum(rows.repartition(7), ["g"], ["at"], "v", "sum").orderBy("at").collect()
    assert len(groups) == 5000
    for r in groups:
        if r.v is not None:
            sums[r.g] = sums.get(r.g, 0) + r.v
        assert r["sum"] == sums.get(r.g)
