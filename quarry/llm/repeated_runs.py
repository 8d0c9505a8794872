"""Stretches of a text that repeat themselves word for word, and texts with the repeats cut out.

A run is a stretch of words with a smallest period: words that far apart are equal, and no neighbour extends it.
Runs are read off an enhanced suffix array of a text's words. Two suffixes that lie in different children of an
LCP interval of depth d, with starts d words apart, begin a square that cannot move to the right; moved to the left
as far as it goes, the square becomes a run. Only the smaller child of each split is looked through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import mix, text_bytes, word_codes

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: So many words of any run occur again one period later: the least of all runs' lengths less their periods.
REPEATED = min(max(LEAST_WORDS, LEAST_PERIODS * q) - q for q in range(1, LEAST_WORDS + 1))


def _with_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which texts hold some sequence of ``REPEATED`` words twice; the others have no run."""
    grams = words
    width, factor = 1, 0x9E3779B97F4A7C15
    while 2 * width <= REPEATED:
        grams = grams[:-width] * np.uint64(factor) + grams[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    inside = text[:len(grams)] == text[width - 1:]
    grams, text = grams[inside], text[:len(inside)][inside]
    order = np.argsort(grams)
    return np.unique(text[order[1:]][grams[order[1:]] == grams[order[:-1]]])


def _suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes in order, and the place of each suffix, by doubling the length of sorted prefixes."""
    n, width = len(words), 1
    place = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while place.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:-width] = place[width:] + 1
        place = np.unique(place * (n + 1) + after, return_inverse=True)[1]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[place] = np.arange(n)
    return suffixes, place


def _common_prefixes(words: np.ndarray, suffixes: np.ndarray, place: np.ndarray) -> list[int]:
    """Words that each suffix shares with the one before it in order; -1 for the first."""
    text, before = [*np.unique(words, return_inverse=True)[1].tolist(), -1], [-1, *suffixes.tolist()]
    out, same = [-1] * len(words), 0
    for start, at in enumerate(place.tolist()):
        other = before[at]
        if other < 0:
            same = 0
            continue
        while text[start + same] == text[other + same]:
            same += 1
        out[at] = same
        same = max(same - 1, 0)
    return out


def _splits(common: list[int]) -> np.ndarray:
    """Every split of an LCP interval into neighbours: start, middle, end (excluded) and depth."""
    out, open_ = [], [0]
    for at, depth in enumerate([*common[1:], 0], 1):
        while common[open_[-1]] >= depth:
            middle = open_.pop()
            if common[middle]:
                out.append((open_[-1], middle, at, common[middle]))
        open_.append(at)
    return np.array(out, np.int64).reshape(-1, 4)


def _squares(suffixes: np.ndarray, place: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Start and half length of the squares that cannot move to the right."""
    start, middle, end, depth = splits.T
    left = middle - start <= end - middle
    first, size = np.where(left, start, middle), np.where(left, middle - start, end - middle)
    low, high = np.where(left, middle, start), np.where(left, end, middle)
    split = np.repeat(np.arange(len(splits)), size)
    suffix = suffixes[first[split] + np.arange(len(split)) - (np.cumsum(size) - size)[split]]
    low, high, depth = low[split], high[split], depth[split]
    out = []
    for step in (depth, -depth):
        other = suffix + step
        known = (other >= 0) & (other < len(place))
        at = place[np.where(known, other, 0)]
        hit = known & (at >= low) & (at < high)
        out.append(np.stack((np.minimum(suffix, other)[hit], depth[hit]), 1))
    return np.concatenate(out)


def _moved_left(words: np.ndarray, start: int, period: int) -> int:
    """Where the run that holds this square starts."""
    step = 64
    while start:
        low = max(0, start - step)
        other = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(other):
            return low + int(other[-1]) + 1
        start, step = low, 2 * step
    return start


def periodic_runs(codes: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Text, start, length and period of all runs in consecutive texts, in this order.

    ``codes`` are 64-bit codes of all words, ``counts`` the words of each text.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    codes = mix(codes + mix(text.astype(np.uint64)))  # a word of one text differs from those of all others
    chosen = np.isin(text, _with_repeats(codes, text)) if len(codes) >= REPEATED else np.zeros(len(codes), bool)
    words, text = codes[chosen], text[chosen]
    if not len(words):
        return []
    suffixes, place = _suffix_array(words)
    squares = _squares(suffixes, place, _splits(_common_prefixes(words, suffixes, place)))
    start, period = squares.T
    back = start + 2 * period - np.maximum(LEAST_WORDS, LEAST_PERIODS * period)  # where a run must have started
    long = back >= 0
    start, period, back = start[long], period[long], back[long]
    long = (words[back] == words[back + period]) & (words[start - 1] == words[start - 1 + period])
    found: dict[int, list[tuple[int, int]]] = {}
    for at, step in sorted(set(zip(start[long].tolist(), period[long].tolist())), key=lambda x: x[1]):
        same_end = found.setdefault(at + 2 * step, [])
        if not any(step % p == 0 and first <= at for first, p in same_end):  # otherwise a shorter period holds too
            first = _moved_left(words, at, step)
            if at + 2 * step - first >= max(LEAST_WORDS, LEAST_PERIODS * step):
                same_end.append((first, step))
    firsts = np.searchsorted(text, text)  # where each word's text starts
    return sorted((int(text[first]), first - int(firsts[first]), end - first, step)
                  for end, runs in found.items() for first, step in runs)


def without_repeats(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text, joined by one space, without those that a run holds after its first period."""
    words = text.split()
    if runs:
        drop = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            drop[start + period] += 1
            drop[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
    return b" ".join(words)


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) by start and period, and the ``collapsed`` text.

    Words are separated by spaces and the characters 0x09 to 0x0D; case counts. ``docs`` has ``doc_id`` and
    ``text``; more columns are ignored. Null and empty texts have no runs and collapse to an empty text. Rows may
    repeat. Each text is searched where it is read, so no row moves; a text must fit into a task.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for first, codes, counts in word_codes(texts, fold=False):
                for text, *found in periodic_runs(codes, counts):
                    runs[first + text].append(tuple(found))
            collapsed = pa.array(list(map(without_repeats, texts, runs)), pa.binary()).cast(pa.string())
            named = [[dict(zip(("start", "length", "period"), x)) for x in found] for found in runs]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(named, pa.list_(run)), collapsed],
                                             names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, the first of equals; null without runs."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", most_repeated(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
