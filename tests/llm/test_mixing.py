"""Source mixes against targets and word counts found by plain Python."""

import re
from collections import defaultdict

import pytest

from quarry.llm.mixing import document_mix, mix_sources
from tests.llm import tables


def shared_targets(sizes, weights=(3, 1, 2), total=1.5, most=2.0):
    """Share by weight; cut what exceeds a limit and share that again until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, full = total * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in full]
        left = budget - sum(full.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


def check(rows, texts):
    sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    source = {}
    for doc_id, text, name in texts:
        sizes[name] += len(re.findall("[^\x20\x09-\x0D]+", text or ""))
        source[doc_id] = name
    for r in rows:
        name = source[r.doc_id]
        assert r.source_size == sizes[name] and r.taken in (0, r.size, 2 * r.size)
        taken[name] += r.taken
        target[name] = r.target
        largest[name] = max(largest[name], r.size)
    assert target == pytest.approx(shared_targets(sizes))
    for name in sizes:
        assert abs(taken[name] - target[name]) <= largest[name]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sources_come_near_their_targets(spark, folder):
    docs = spark.read.parquet(tables(folder) + "/documents.parquet")
    texts = [(r.doc_id, r.text, r.source) for r in docs.select("doc_id", "text", "source").collect()]
    if len({(i, s) for i, _, s in texts}) > len({i for i, _, _ in texts}):
        pytest.skip("an id has rows in several sources")
    rows = document_mix(spark, tables(folder)).collect()
    assert len(rows) == len(texts)
    check(rows, texts)
    assert sorted(map(str, rows)) == sorted(map(str, document_mix(spark, tables(folder)).repartition(3).collect()))


def test_odd_rows_and_names(spark):
    texts = [(i, f"w{i} x " * (i % 7), s) for i, s in enumerate(["b", None, "", "a"] * 30)]
    texts += [(200, None, "b"), (201, " \n", None), (202, "long " * 300_000, "a"), (None, "no id", "")]
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts],
                                 "doc_id long, text string, source string, size int, name string")
    rows = mix_sources(docs).collect()
    check(rows, texts)
    assert {r.doc_id: r.size for r in rows}[202] == 300_000
    assert mix_sources(docs.limit(0)).count() == 0
    blank = mix_sources(docs.where("doc_id in (200, 201)")).collect()
    assert [(r.size, r.taken) for r in blank] == [(0, 0), (0, 0)]
