"""Runs of repeated words against a search over all periods."""

import random

import numpy as np

from quarry.llm.repeated_runs import find_runs, periodic_runs, run_digests, without_repeats


def by_hand(words):
    """All runs, by trying every period at every place."""
    out = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period) and not any(
                    all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                out.append((start, length, period))
            start = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def texts(count):
    rng = random.Random(5)
    for number in range(count):
        words = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(0, 60))]
        for _ in range(number % 4):
            unit = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
            words += unit * rng.randint(2, 12) + unit[:rng.randint(0, len(unit))]
            words += [rng.choice("abcx") for _ in range(rng.randint(0, 5))]
        yield words


def test_runs_equal_a_search_over_all_periods():
    rows = list(texts(400))
    codes = np.array([ord(w) for words in rows for w in words], np.uint64)
    found = [[] for _ in rows]
    for text, *run in periodic_runs(codes, np.array([len(words) for words in rows])):
        found[text].append(tuple(run))
    assert found == [by_hand(words) for words in rows]
    assert sum(map(len, found)) > 200


def test_long_texts_of_one_word_and_of_nested_repeats():
    assert periodic_runs(np.ones(200_000, np.uint64), np.array([200_000])) == [(0, 0, 200_000, 1)]
    block = np.array([1] * 30 + [2, 3], np.uint64)
    found = periodic_runs(np.tile(block, 500), np.array([16_000]))
    assert (0, 0, 16_000, 32) in found and len(found) == 501


def test_odd_rows(spark):
    again = "so it goes on " * 10
    rows = [(1, None, 1), (2, "", 2), (2, "", 2), (3, "a\tb\n a", 3), (None, again, 4), (4, "Say " + again + "then stop", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in find_runs(docs).collect()}
    assert found == {(1, ""): [], (2, ""): [], (3, "a b a"): [], (None, "so it goes on"): [(0, 40, 4)],
                     (4, "Say so it goes on then stop"): [(1, 40, 4)]}
    digests = {r.doc_id: r for r in run_digests(find_runs(docs)).collect()}
    assert (digests[4].n_runs, digests[4].start, digests[4].exponent_milli) == (1, 1, 10_000)
    assert digests[1].n_runs == 0 and digests[1].length is None and digests[1].runs_sha256 is not None
    assert find_runs(docs.limit(0)).count() == 0


def test_words_in_two_runs_are_dropped_once():
    assert without_repeats(b"a b a b a b c", [(0, 6, 2), (1, 4, 2)]) == b"a b c"
