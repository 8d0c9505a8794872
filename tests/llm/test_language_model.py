"""Text scores: exact word statistics, a proper distribution, and held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import corpus_sums
from quarry.llm.language_model import Model, document_scores, least_count, score_texts
from tests.llm import tables


def word_model(rows, held_out):
    """Token counts and smoothed word frequency scores by their definition."""
    def tokens(text):
        return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    counts = Counter(t for doc_id, text in rows if not held_out(doc_id) for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    return {doc_id: (held_out(doc_id), len(found := tokens(text)), sum(counts[t] > 0 for t in found), total,
                     pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in found)))
            for doc_id, text in rows}


@pytest.mark.parametrize("folder,frequent", [("sf0.01", 200_000), ("odd", 50)])
def test_word_statistics_and_held_out_texts(spark, monkeypatch, folder, frequent):
    monkeypatch.setattr(corpus_sums.frequent, "__defaults__", (frequent,))
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(tables(folder) + "/documents.parquet").collect()]
    found = document_scores(spark, tables(folder)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == word_model(rows, lambda i: zlib.crc32(str(i).encode()) % 7 == 2)
    if frequent > 50:
        new = [r for r in found if r.held_out]
        assert sum(r.score for r in new) > sum(r.base_score for r in new)


@pytest.mark.parametrize("words", [2, 400])
def test_classes_sum_to_one(words):
    """Also where most words share a frequency group with others."""
    rng = np.random.default_rng(0)
    shares = rng.random(words + 2) + 0.1
    model = Model(np.arange(words).astype(np.uint64), shares / shares.sum())
    k = words + 2
    grams = rng.integers(0, k, (3000, 3))
    model.learn(grams, np.ones(len(grams)), rng)
    model.group()
    for earlier in range(0, k + 1, 1 + k // 5):
        for before in range(0, k + 1, 1 + k // 5):
            every = np.array([(earlier, before, now) for now in range(k)])
            assert np.exp(model.log_chances(every)).sum() == pytest.approx(1, abs=1e-4)


def test_rarer_words_are_known_in_their_places(spark):
    """Sentences made up for the test: 900 pairs of words, each word as rare as any other."""
    rows = [(i, " ".join(f"a{(i * 7 + k) % 900} b{(i * 7 + k) % 900}" for k in range(0, 900, 9))) for i in range(900)]
    rows += [(1000, "a5 b5 a700 b700 a31 b31"), (1001, "a5 b700 a700 b31 a31 b5")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = {r.doc_id: r for r in score_texts(df, F.col("doc_id") >= 1000).where("held_out").collect()}
    assert found[1000].base_score == pytest.approx(found[1001].base_score)
    assert found[1000].score > found[1001].score + 1


def test_vocabulary_grows_with_the_corpus():
    """Words whose share falls with their rank."""
    known = [sum(total / 12 / rank >= least_count(total) for rank in range(1, 200_000)) for total in (10**5, 10**6, 10**7, 10**8)]
    assert all(b > 2 * a for a, b in zip(known, known[1:]))


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 1), (2, "", 2), (3, "a B a", 3), (3, "a B a", 3), (4, "new " * 5000, 4), (None, "b", 5)],
                               "doc_id long, text string, score int")
    found = score_texts(df, F.col("doc_id") == 4).collect()
    assert sorted(r.n_tokens for r in found) == [1, 1, 2, 4, 4, 5001]
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert {r.n_known for r in found if r.doc_id == 4} == {1}
    assert all(r.n_known == 0 for r in score_texts(df, F.lit(True)).collect())
    assert score_texts(df.limit(0), F.lit(False)).count() == 0
