"""Log probability of whole texts under a log-bilinear neural language model.

The model predicts the next word from the embeddings of the two words before it. Words that occur often enough have
embeddings of their own, so their number grows with the corpus up to a bound; the others share a bounded number of
embeddings by their hash. Inside a shared class each word keeps its own smoothed frequency. Training uses
noise-contrastive estimation. Texts are dealt into shards of equal size by a hash, so the result does not depend on
how they are stored; each shard is learned from in turn, and the embeddings are averaged over the shards that met them.
The classes hang on a tree by frequency. A class's probability is the product of those of its branches, so the
probabilities of all words sum to one, though no sum runs over all words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus_sums import add_rare, frequent
from quarry.llm.words import mix, text_bytes, word_codes
from quarry.sources.tables import materialize, scan_table

#: Size of the embeddings.
WIDTH = 24
NOISE, BATCH, RATE, START = 64, 4096, 0.05, 0.3
#: Gradient steps that a shard takes at least: a small one in smaller batches and several passes.
STEPS = 512
#: Noise words that the trigrams of a batch share; together they count as ``NOISE`` words.
DRAWN = 64
#: The most words with embeddings of their own, and the embeddings that the rarer words share (a power of two).
OWN, SHARED = 1 << 17, 1 << 12
#: Most frequent words that are a branch each.
ALONE = 31
#: Rows that are set against all branches at once.
ROWS = 2048
#: Distinct words that a task counts before it passes them on.
HELD = 2_000_000
#: Tokens of a shard of the training texts, about.
SHARD = 4_000_000


def _word_counts(docs: DataFrame) -> DataFrame:
    """``token`` (code of a word) and ``n`` (its occurrences)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["token", "n"])

        for batch in batches:
            for _, codes, _ in word_codes(text_bytes(batch.column(0))):
                held.append(codes)
                size += len(codes)
                if size > HELD:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    return docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def least_count(total: int) -> int:
    """Occurrences that give a word its own embedding, among ``total``. It grows with the root of the corpus."""
    return max(3, math.ceil(math.sqrt(total) / 200))


def _climb(values: np.ndarray, squares: np.ndarray, rows: np.ndarray, steps: np.ndarray) -> None:
    """Add gradient steps to rows that may repeat, each row at its own rate."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    rows, steps = rows[first], np.add.reduceat(steps[order], first)
    squares[rows] += np.einsum("ij,ij->i", steps, steps) / steps.shape[1]
    values[rows] += steps * (RATE / np.sqrt(squares[rows]))[:, None]


class Model:
    """Classes are the words of their own by code, then the shared ones, the end, and (as context only) the start.

    A class's score is the logarithm of its share plus the product of its target row and the expected embedding,
    whose last element is always 1.
    """

    def __init__(self, known: np.ndarray, shares: np.ndarray, seed: int = 0):
        k = len(shares)
        self.shared = k - len(known) - 1
        self.known, self.log_share = known, np.log(shares).astype(np.float32)
        self.context = np.random.default_rng(seed).standard_normal((k + 1, WIDTH), np.float32) * np.float32(START)
        self.places = np.ones((2, WIDTH), np.float32)
        self.target = np.zeros((k, WIDTH + 1), np.float32)

    def copy(self) -> Model:
        out = copy(self)
        out.context, out.places, out.target = self.context.copy(), self.places.copy(), self.target.copy()
        return out

    def classes(self, codes: np.ndarray) -> np.ndarray:
        rare = len(self.known) + (codes & np.uint64(self.shared - 1)).astype(np.int64)
        if not len(self.known):
            return rare
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        return np.where(self.known[at] == codes, at, rare)

    def windows(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Classes two and one before each token and its own, in three columns; each text is closed by an end token."""
        ends = np.cumsum(counts + 1) - 1
        now = np.full(len(codes) + len(counts), len(self.log_share) - 1, np.int32)
        is_word = np.ones(len(now), bool)
        is_word[ends] = False
        now[is_word] = self.classes(codes)
        return self.trigrams(now)

    def trigrams(self, now: np.ndarray) -> np.ndarray:
        """The classes of consecutive texts, each with the two before it in its own text."""
        end = len(self.log_share) - 1
        starts = np.flatnonzero(np.concatenate(([True], now[:-1] == end)))[:len(now)]
        before = np.concatenate((now[:1], now[:-1]))
        before[starts] = end + 1
        earlier = np.concatenate((before[:1], before[:-1]))
        earlier[starts] = end + 1
        return np.stack((earlier, before, now), 1)

    def expected(self, earlier: np.ndarray, before: np.ndarray) -> np.ndarray:
        out = np.ones((len(earlier), WIDTH + 1), np.float32)
        out[:, :-1] = self.context[earlier] * self.places[0] + self.context[before] * self.places[1]
        return out

    def learn(self, grams: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> None:
        """Noise-contrastive estimation on distinct trigrams, weighted by their counts.

        Each trigram is set against ``NOISE`` words. They are drawn from the trigrams' own words, so that a word's
        share cancels out, also where a shard has more of it than others. A batch shares its draws.
        """
        squares = [np.full(len(p), 1e-6, np.float32) for p in (self.context, self.target)]
        place_squares = np.full(self.places.shape, 1e-6, np.float32)
        margin, until, mean = np.float32(np.log(NOISE)), np.cumsum(counts), counts.mean()
        size = min(BATCH, max(64, len(grams) // STEPS))
        for _ in range(-(-STEPS * size // len(grams))):
            order = rng.permutation(len(grams))
            for at in range(0, len(order), size):
                take = order[at:at + size]
                weight = (counts[take] / mean / len(take)).astype(np.float32)
                earlier, before, now = grams[take].T
                noise = grams[np.searchsorted(until, rng.integers(0, until[-1], DRAWN), "right"), 2]
                first, second = self.context[earlier], self.context[before]
                guess = np.ones((len(take), WIDTH + 1), np.float32)
                guess[:, :-1] = first * self.places[0] + second * self.places[1]
                right, wrong = self.target[now], self.target[noise]
                hit = weight / (1 + np.exp(np.minimum(np.einsum("ij,ij->i", guess, right) - margin, 30)))
                miss = guess @ -wrong.T
                miss += margin
                np.exp(np.minimum(miss, 30, out=miss), out=miss)
                miss += 1
                np.divide((-NOISE / DRAWN * weight)[:, None], miss, out=miss)
                back = (hit[:, None] * right + miss @ wrong)[:, :-1]
                step = np.stack(((back * first).sum(0), (back * second).sum(0)))
                _climb(self.context, squares[0], np.concatenate((earlier, before)),
                       np.concatenate((back * self.places[0], back * self.places[1])))
                _climb(self.target, squares[1], np.concatenate((now, noise)), np.concatenate((hit[:, None] * guess, miss.T @ guess)))
                place_squares += step * step
                self.places += RATE * step / np.sqrt(place_squares)

    def group(self) -> None:
        """Sort the classes into a tree of three levels by frequency, with the most frequent and the end alone.

        A branch's weight in a context is estimated from the mean and the spread of its words' target rows; for a
        single word it is exact. Any estimate gives probabilities that sum to one.
        """
        k = len(self.target)
        order = np.concatenate(([k - 1], np.argsort(-self.log_share[:-1], kind="stable")))
        alone, self.place = min(k, ALONE + 1), np.empty(k, np.int64)
        self.place[order] = np.arange(k)
        width = max(2, math.ceil((k - alone) ** (1 / 3)))
        share, rows = np.exp(self.log_share[order].astype(float))[:, None], self.target[order].astype(float)
        self.levels, above = [], np.array([0, k])
        for size in (width * width, width, 1):
            starts = np.concatenate((np.arange(alone), np.arange(alone, k, size)))
            total = np.add.reduceat(share, starts)
            mean = np.add.reduceat(share * rows, starts) / total
            half_spread = np.maximum(np.add.reduceat(share * rows * rows, starts) / total - mean * mean, 0) / 2
            mean[:, -1:] += np.log(total)
            like = mean if size == 1 else np.concatenate((mean, half_spread), 1)
            # where the branches start, which of them each branch above has, and what they are like
            self.levels.append((starts, np.searchsorted(starts, above), like.T.astype(np.float32)))
            above = np.append(starts, k)

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each trigram's last class after the others; needs :meth:`group`."""
        place = self.place[grams[:, 2]]
        order = np.argsort(place, kind="stable")
        place, guess = place[order], self.expected(*grams[order, :2].T)
        guess = np.concatenate((guess, guess * guess), 1)
        out, above = np.zeros(len(grams)), np.zeros(len(grams), np.int64)
        for starts, bounds, like in self.levels:
            own = np.searchsorted(starts, place, "right") - 1
            edges = np.flatnonzero(np.diff(above, prepend=-1))
            for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(grams)]):
                low, high = bounds[above[a]], bounds[above[a] + 1]
                for at in range(a, b if high > low + 1 else a, ROWS):
                    take = slice(at, min(at + ROWS, b))
                    scores = guess[take, :len(like)] @ like[:, low:high]
                    scores -= scores.max(1, keepdims=True)
                    chosen = scores[np.arange(len(scores)), own[take] - low]
                    out[take] += chosen - np.log(np.exp(scores, out=scores).sum(1))
            above = own
        back = np.empty_like(out)
        back[order] = out
        return back


def distinct(grams: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of three out of ``classes`` classes in order, and how often each occurs."""
    a, b, c = grams.T.astype(np.int64)
    codes, counts = np.unique((a * classes + b) * classes + c, return_counts=True)
    return np.stack((codes // classes // classes, codes // classes % classes, codes % classes), 1).astype(np.int32), counts


#: Classes whose rows are averaged in one task.
PART = 4096
PARTS = pa.schema([("which", pa.int64()), ("part", pa.int64()), ("at", pa.binary()), ("weight", pa.binary()), ("rows", pa.binary())])


def _parts(which: int, rows: np.ndarray, seen: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes, bytes]]:
    """The rows of one matrix that a task has met, in parts, with their weights."""
    met = np.flatnonzero(seen)
    for at in np.split(met, np.searchsorted(met, np.arange(PART, len(rows), PART))):
        if len(at):
            yield which, int(at[0]) // PART, at.astype(np.int32).tobytes(), seen[at].astype(np.float32).tobytes(), rows[at].tobytes()


def _mean(table: pa.Table) -> pa.Table:
    """The weighted mean of each row of one part of a matrix."""
    at, weight, rows = (np.frombuffer(b"".join(table.column(c).to_pylist()), t)
                        for c, t in (("at", np.int32), ("weight", np.float32), ("rows", np.float32)))
    order = np.argsort(at, kind="stable")
    at, weight, rows = at[order], weight[order, None], rows.reshape(len(at), -1)[order]
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    mean = np.add.reduceat(rows * weight, first) / np.add.reduceat(weight, first)
    return pa.table({"which": table.column("which")[:1], "at": [at[first].tobytes()], "rows": [mean.astype(np.float32).tobytes()]})


def train(docs: DataFrame, model: Model, tokens: int) -> Model:
    """Fit the model to all texts of ``docs`` (``doc_id`` and ``text``), which have about so many tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    end = len(model.log_share) - 1

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, codes, counts in word_codes(text_bytes(batch.column(1))):
                now, bounds = shared.value.windows(codes, counts)[:, 2], np.concatenate(([0], np.cumsum(counts + 1)))
                found += [now[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["shard", "classes"])

    def learn(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value.copy()
        grams = [own.trigrams(np.frombuffer(b"".join(batch.column("classes").to_pylist()), np.int32)) for batch in batches]
        grams, counts = distinct(np.concatenate(grams), end + 2)
        own.learn(grams, counts, np.random.default_rng(0))
        seen = [sum(np.bincount(grams[:, place], counts, len(own.context)) for place in (0, 1)), np.full(2, counts.sum()),
                np.bincount(grams[:, 2], counts, len(own.target))]
        for which, rows in enumerate((own.context, own.places, own.target)):
            for part in _parts(which, rows, seen[which]):
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in part], schema=PARTS)

    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, round(tokens / SHARD)))).alias("shard")
    rows = docs.select(shard, "text").mapInArrow(classes, "shard long, classes binary") \
        .groupBy("shard").applyInArrow(learn, "which long, part long, at binary, weight binary, rows binary") \
        .groupBy("which", "part").applyInArrow(_mean, "which long, at binary, rows binary")
    for row in rows.toLocalIterator():
        matrix = (model.context, model.places, model.target)[row.which]
        matrix[np.frombuffer(row.at, np.int32)] = np.frombuffer(row.rows, np.float32).reshape(-1, matrix.shape[1])
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows that are not held out.

    ``docs`` has ``doc_id`` and ``text``; more columns are ignored. Tokens are the words, A-Z as a-z, and an end.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training saw), ``train_tokens``,
    ``base_score`` (of a smoothed word frequency model) and ``score`` (of the neural model). Null and empty texts
    are an end token alone. Rows may repeat. With nothing to learn from, every token is unknown.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = docs.where("not held_out")
    tokens = materialize(_word_counts(learned), "words")
    distinct, total = tokens.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    texts = learned.count()
    distinct, total = distinct + (texts > 0), total + texts
    common = frequent(tokens, "n")
    often = frequent(tokens.where(F.col("n") >= least_count(total)), "n", OWN)
    known = np.sort(np.array(list(often), np.int64).view(np.uint64))
    counts = np.array([often[code] for code in known.view(np.int64).tolist()], float)
    place = F.col("token").bitwiseAND(F.lit(SHARED - 1))
    rare = np.zeros((SHARED, 2))  # occurrences and distinct words of the shared classes
    for row in tokens.groupBy(place.alias("place")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        rare[row.place] = row.n, row.words
    np.subtract.at(rare, (known & np.uint64(SHARED - 1)).astype(np.int64), np.stack((counts, np.ones(len(counts))), 1))
    shares = np.concatenate((counts + 1, rare.sum(1) + 1, [texts + 1]))
    model = train(learned, Model(known, shares / shares.sum()), total)
    model.group()
    inside = np.concatenate((np.zeros(len(known)), np.log10(rare.sum(1) + 1), [0.0]))  # what a word's share is out of
    codes = np.sort(np.array(list(common), np.int64).view(np.uint64))
    logs = np.log10(np.array([common[int(code)] for code in codes.view(np.int64)], float) + 1)
    shared = spark.sparkContext.broadcast((model, inside, codes, logs, float(np.log10(texts + 1)), texts > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, inside, codes, logs, end_log, end_known = shared.value
        for batch in batches:
            parts = []
            for _, found, counts in word_codes(text_bytes(batch.column(1))):
                grams = model.windows(found, counts)
                value = model.log_chances(grams) / np.log(10) - inside[grams[:, 2]]
                ends = np.concatenate(([0], np.cumsum(counts + 1)))
                neural = np.diff(np.concatenate(([0.0], np.cumsum(value)))[ends])
                at = np.minimum(np.searchsorted(codes, found), max(len(codes) - 1, 0))
                hit = codes[at] == found if len(codes) else np.zeros(len(found), bool)
                log = np.zeros(len(found))
                log[hit] = logs[at[hit]]
                other = model.classes(found) >= len(model.known)
                bounds = np.concatenate(([0], np.cumsum(counts)))

                def add(x: np.ndarray, bounds: np.ndarray = bounds) -> np.ndarray:
                    return np.diff(np.concatenate(([0], np.cumsum(x)))[bounds])

                parts.append((counts + 1, add(hit) + end_known, add(log) + end_log, neural,
                              add(np.where(other, log, 0.0)), add(~hit), found[~hit]))
            if not parts:
                continue
            n, seen, base, neural, other_log, rare, missing = map(np.concatenate, zip(*parts))
            missing = pa.StructArray.from_arrays([pa.array(missing.view(np.int64)), pa.array(np.ones(len(missing), np.int32))],
                                                 names=["token", "times"])
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(rare))), pa.int32()), missing)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(seen, pa.int64()), pa.array(base),
                 pa.array(neural), pa.array(other_log), rare],
                names=["doc_id", "held_out", "n_tokens", "n_known", "base", "neural", "other_log", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text", "held_out").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, neural double, "
             "other_log double, rare array<struct<token: long, times: int>>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    log = "times * log10(n + 1)"
    whole = float(np.log10(total + distinct + 1))
    return add_rare(scored, tokens, {"n_known": "times", "base": log, "other_log": log}).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("neural") + F.col("other_log")).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by the hash of the id, is held out."""
    return score_texts(scan_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
