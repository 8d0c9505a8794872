"""Near-copy groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from quarry.llm import ngram_join
from quarry.llm.ngram_join import document_components, similar_documents
from tests.llm import tables


def brute_force(rows, words=5, percent=80):
    """Set size and smallest reachable id by comparing every pair that shares an n-gram."""
    sets = {}
    for doc_id, text in rows:
        found = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    having, component = {}, {d: d for d in sets}

    def root(d):
        while component[d] != d:
            d = component[d]
        return d

    for d, grams in sets.items():
        for gram in grams:
            having.setdefault(gram, []).append(d)
    pairs = {(a, b) for docs in having.values() for i, a in enumerate(docs) for b in docs[i + 1:]}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            component[high] = low
    return {d: (len(grams), root(d)) for d, grams in sets.items()}


def as_dict(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_of_the_tables_equal_all_pairs(spark, folder):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(tables(folder) + "/documents.parquet").collect()]
    assert as_dict(document_components(spark, tables(folder))) == brute_force(rows)


@pytest.mark.parametrize("block", [2048, 7])
def test_made_up_near_copies_of_every_size(spark, monkeypatch, block):
    """Texts made up for the test: copies with edits around the threshold, in groups of many sizes."""
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(3)
    rows = [(-1, None), (-2, ""), (-3, " \n\t "), (-4, "One"), (-5, "oNE"), (-6, "one ")]
    for size in [*range(1, 40), 55, 80, 120, 400]:
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(size)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + size // 20)):
                at = rng.randrange(len(copy) + 1)
                copy[at:at + rng.randrange(2)] = [f"n{rng.randrange(10 ** 6)}"] * rng.randrange(2)
            rows.append((len(rows), rng.choice([str, str.upper])(" ".join(copy))))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert as_dict(similar_documents(df)) == brute_force(rows)


def test_nulls_repeats_extra_columns_and_no_rows(spark):
    text = "a b c d e f g h"
    df = spark.createDataFrame([(3, text, 1), (3, text, 2), (None, text, 3), (5, text, 4), (7, None, 5)],
                               "doc_id long, text string, component_id int")
    found = sorted(map(tuple, similar_documents(df).collect()), key=str)
    assert found == sorted([(3, 4, 3), (3, 4, 3), (None, 4, None), (5, 4, 3), (7, 0, 7)], key=str)
    assert similar_documents(df.limit(0)).count() == 0


def test_every_similar_pair_shares_a_searched_part():
    rng = np.random.default_rng(5)
    for size in range(1, 400):
        base = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        other_size = ngram_join.reach(size)
        gone = rng.integers(0, ngram_join.differences(size, size) // 2 + 1)
        others = [np.concatenate((base, rng.integers(0, 1 << 63, other_size - size).astype(np.uint64))),
                  np.concatenate((base[gone:], rng.integers(0, 1 << 63, gone).astype(np.uint64)))]
        for other in map(np.unique, others):
            keys, kinds = ngram_join._index(base, 1, 80)
            more, more_kinds = ngram_join._index(other, 2, 80)
            _, i, j = np.intersect1d(keys, more, return_indices=True)
            assert ((kinds[i] | more_kinds[j]) & 1).any(), size
