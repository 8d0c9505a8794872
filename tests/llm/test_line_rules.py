"""Text rules against their definition, and the line labeller against all label sequences."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm.line_rules import FEATURES, Labeller, apply_rules, document_rules, fit
from tests.llm import tables

WORD = "[^\x20\x09-\x0D]+"


def counts(text):
    words = re.findall(WORD, text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines, seen = 0, set()
    for line in (text or "").split("\n"):
        if re.search(WORD, line):
            lines += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(repeated), failed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_and_verdicts_of_documents(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(tables(folder) + "/documents.parquet").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(tables(folder) + "/labels.parquet").collect()}
    found = document_rules(spark, tables(folder)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in found} == {i: counts(t) for i, t in texts.items()}
    assert not any(r.kept for r in found if r.base_failed)
    judged = [(r.kept, labels[r.doc_id]) for r in found if not r.base_failed and labels.get(r.doc_id) is not None]
    assert all(kept for kept, good in judged if good)
    assert sum(not kept for kept, good in judged if not good) > 0.9 * sum(not good for _, good in judged)


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(2)
    for n in range(1, 9):
        labeller = Labeller()
        labeller.emit, labeller.step, labeller.start = rng.normal(size=FEATURES), rng.normal(size=(2, 2)), rng.normal(size=2)
        x = rng.normal(size=(n, FEATURES))

        def score(y, x=x, m=labeller):
            return m.start[y[0]] + sum(x[i] @ m.emit for i in range(len(y)) if y[i]) + sum(m.step[a, b] for a, b in zip(y, y[1:]))

        best = max(itertools.product((0, 1), repeat=n), key=score)
        assert tuple(labeller.viterbi(x)) == best


def test_odd_rows(spark):
    """Texts made up for the test, with clashing column names."""
    texts = [None, "", "\n\n", "a\n\na\n a\na", "# é | ü <", "w " * 600_000, "one two three four five six " * 2, "x" * 2_000_000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(1, "", 0)], "doc_id long, text string, kept int")
    labels = spark.createDataFrame([(4, 1), (3, 0), (77, 1), (0, None)], "doc_id long, label int")
    found = sorted(apply_rules(docs, fit(docs, labels)).collect())
    assert [tuple(r)[:7] for r in found] == sorted([(i, *counts(t)) for i, t in enumerate(texts)] + [(1, *counts(""))])
    assert apply_rules(docs.limit(0), fit(docs, labels.limit(0))).count() == 0


def test_long_texts_are_learned_from(spark):
    """Texts made up for the test; the only bad one is very long."""
    docs = spark.createDataFrame([(0, "Buy now | 50% off | CALL NOW !!!\n" * 3000), *[(i, f"it was a quiet day {i}.\n" * 3) for i in range(1, 9)]],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i > 0)) for i in range(9)], "doc_id long, label int")
    with_it, without = fit(docs, labels), fit(docs.where("doc_id > 0"), labels)
    assert abs(with_it.emit - without.emit).max() > 0.1
    new = spark.createDataFrame([(0, "Buy now | 20% off | WRITE NOW !!!\nGo now | 90% off | COME NOW !!!"), (1, "it was a long and quiet day by the sea.\nNo one came by.")],
                                "doc_id long, text string")
    assert {r.doc_id: r.content_share > 0.5 for r in apply_rules(new, with_it).collect()} == {0: False, 1: True}
