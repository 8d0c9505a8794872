"""Rules on whole texts, and a line labeller that tells content from boilerplate.

A linear-chain conditional random field scores each line by its characters, its repeated words and whether it
repeats an earlier line, and each step between lines by their two labels. Viterbi decoding gives the best
labels of all lines of a text; the text is kept if enough of its characters lie in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import SPACES, text_bytes, word_codes
from quarry.sources.tables import scan_table

SYMBOLS = b"#*$%&|<>"
#: Labelled texts that the labeller is fitted on, those with the smallest hash of the id.
SAMPLE = 1500
#: Lines that are learned from in one chain; longer texts give several.
CHAIN = 64
#: Shares of repeated words (in percent) and of content characters, and the number of words, that decide.
MOST_REPEATED, LEAST_CONTENT, LEAST_WORDS, WINDOW = 20, 0.5, 10, 5

_COUNTED = np.zeros((7, 256), np.int8)
_COUNTED[0, 65:91] = 1
_COUNTED[1, list(SYMBOLS)] = 1
_COUNTED[2, list(b"!?")] = 1
_COUNTED[3, 48:58] = 1
_COUNTED[4] = ~SPACES
_COUNTED[4, 0x80:0xC0] = 0  # bytes that continue a character
_COUNTED[5, list(b".,;:")] = 1
_COUNTED[6, 124] = 1  # bars between cells
FEATURES = 11


def repeated_words(codes: np.ndarray, window: int = WINDOW) -> int:
    """Words inside windows of consecutive words that occur twice or more in the text."""
    n = len(codes) - window + 1
    if n < 2:
        return 0
    grams = np.zeros(n, np.uint64)
    for k in range(window):
        grams = grams * np.uint64(0xD1342543DE82EF95) + codes[k:k + n]
    _, place, count = np.unique(grams, return_inverse=True, return_counts=True)
    marks = np.zeros(len(codes) + 1, np.int64)
    twice = np.flatnonzero(count[place] > 1)
    np.add.at(marks, twice, 1)
    np.add.at(marks, twice + window, -1)
    return int((np.cumsum(marks) > 0).sum())


def describe(text: bytes, codes: np.ndarray) -> tuple[tuple[int, int, int, int], np.ndarray, np.ndarray]:
    """Counts of a text (word characters, symbols, repeated lines, repeated words); sizes and features of its
    lines that have words."""
    lines = text.split(b"\n")
    data = np.frombuffer(text + b"\n", np.uint8)
    starts = np.cumsum([0] + [len(line) + 1 for line in lines[:-1]])
    sums = np.stack([np.add.reduceat(row[data], starts, dtype=np.int64) for row in _COUNTED]) if len(text) else np.zeros((7, 1), np.int64)
    used = np.flatnonzero(sums[4])
    seen, again = set(), np.zeros(len(used))
    for k, line in enumerate(used.tolist()):
        again[k] = lines[line] in seen
        seen.add(lines[line])
    counts = int(sums[4].sum()), int(sums[1].sum()), int(again.sum()), repeated_words(codes)
    sums, size = sums[:, used], sums[4, used]
    words = np.array([len(lines[k].split()) for k in used.tolist()], np.int64)
    same = np.concatenate(([0], np.cumsum(np.concatenate(([False], codes[1:] == codes[:-1])))))[:len(codes) + 1] if len(codes) else np.zeros(1)
    ends = np.cumsum(words)
    repeats = (same[ends] - same[ends - words]) / np.maximum(words, 1)
    share = sums / np.maximum(size, 1)
    features = np.stack([np.ones(len(used)), share[0], np.minimum(5 * share[1], 2), np.minimum(5 * share[2], 2), share[3], share[5],
                         np.minimum(10 * share[6], 2), repeats, again,
                         np.log1p(size) / 8, np.minimum(size / np.maximum(words, 1) / 10, 2)], 1)
    return counts, size, features


class Labeller:
    """Weights for boilerplate against content: of features, of each step between labels, of the first label."""

    def __init__(self):
        self.emit, self.step, self.start = np.zeros(FEATURES), np.zeros((2, 2)), np.zeros(2)

    def viterbi(self, features: np.ndarray) -> np.ndarray:
        """The best labels of a text's lines; 1 is boilerplate, and content wins ties."""
        scores = (features @ self.emit).tolist()
        if not scores:
            return np.zeros(0, np.int64)
        (a, b), (c, d) = self.step.tolist()
        zero, one, back = self.start[0], self.start[1] + scores[0], []
        for score in scores[1:]:
            from_one, stay = one + c > zero + a, one + d > zero + b
            back.append((from_one, stay))
            zero, one = max(zero + a, one + c), max(zero + b, one + d) + score
        label = int(one > zero)
        out = [label]
        for step in reversed(back):
            label = int(step[label])
            out.append(label)
        return np.array(out[::-1])

    def fit(self, texts: list[np.ndarray], labels: list[np.ndarray], rounds: int = 150, rate: float = 0.3) -> None:
        """Maximise the labels' likelihood by gradient steps; all chains are run forward and backward together."""
        texts, labels = ([x[at:at + CHAIN] for x in rows for at in range(0, len(x), CHAIN)] for rows in (texts, labels))
        n, longest = len(texts), max(map(len, texts))
        x, y, real = np.zeros((n, longest, FEATURES)), np.zeros((n, longest), int), np.zeros((n, longest), bool)
        for k, (features, label) in enumerate(zip(texts, labels)):
            x[k, :len(features)], y[k, :len(label)], real[k, :len(label)] = features, label, True
        pairs = real[:, 1:]
        squares = [np.full(p.shape, 1e-8) for p in (self.emit, self.step, self.start)]
        add = np.logaddexp
        for _ in range(rounds):
            score = np.stack((np.zeros((n, longest)), x @ self.emit), 2)
            ahead, after = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
            ahead[:, 0] = self.start + score[:, 0]
            for t in range(1, longest):
                ahead[:, t] = score[:, t] + add(ahead[:, t - 1, :1] + self.step[0], ahead[:, t - 1, 1:] + self.step[1])
            for t in range(longest - 2, -1, -1):
                onward = score[:, t + 1] + after[:, t + 1]
                after[:, t] = np.where(real[:, t + 1, None], add(onward[:, :1] + self.step[:, 0], onward[:, 1:] + self.step[:, 1]), 0)
            both = ahead + after
            total = add(both[:, 0, 0], both[:, 0, 1])
            chance = np.exp(both[:, :, 1] - total[:, None]) * real
            joint = np.exp(ahead[:, :-1, :, None] + self.step + (score + after)[:, 1:, None, :] - total[:, None, None, None]) * pairs[..., None, None]
            seen = np.zeros((2, 2))
            np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
            first = np.array([np.mean(y[:, 0] == k) - np.exp(both[:, 0, k] - total).mean() for k in (0, 1)])
            steps = [np.einsum("nt,ntf->f", (y * real) - chance, x) / real.sum() - 1e-4 * self.emit,
                     (seen - joint.sum((0, 1))) / real.sum(), first]
            for p, square, g in zip((self.emit, self.step, self.start), squares, steps):
                square += g * g
                p += rate * g / np.sqrt(square)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Labeller:
    """A labeller from at most ``sample`` labelled texts (``doc_id``, and 0 for a bad text in ``label``).

    All lines of good texts are content. Of bad ones, all are boilerplate at first; then the fitted labeller
    frees those lines that it takes for content, and is fitted again.
    """
    chosen = labels.where("doc_id is not null and label is not null")
    order = [F.xxhash64("doc_id"), "doc_id", "label"]
    chosen = chosen.where("label = 0").orderBy(*order).limit(sample // 3).union(
        chosen.where("label = 1").orderBy(*order).limit(sample - sample // 3))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(0))
            packed = [features.tobytes() for _, _, features in _described(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1), batch.column(2)],
                                             names=["lines", "label", "place"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("text", F.col("label").cast("int"), F.xxhash64("doc_id").alias("place")) \
        .mapInArrow(run, "lines binary, label int, place long").toPandas().sort_values(["place", "label"])
    texts = [np.frombuffer(x).reshape(-1, FEATURES) for x in rows["lines"]]
    pairs = [(x, np.full(len(x), int(label == 0))) for x, label in zip(texts, rows["label"]) if len(x)]
    labeller = Labeller()
    if pairs:
        labeller.fit(*zip(*pairs))
        labeller.fit(*zip(*[(x, y & labeller.viterbi(x)) for x, y in pairs]))
    return labeller


def _described(texts: list[bytes]) -> Iterator[tuple]:
    at = 0
    for _, codes, counts in word_codes(texts, fold=False):
        ends = np.cumsum(counts)
        for a, b in zip((ends - counts).tolist(), ends.tolist()):
            yield describe(texts[at], codes[a:b])
            at += 1


RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "content_share double, kept boolean")


def judge(texts: list[bytes], labeller: Labeller) -> list[tuple]:
    """The columns of :data:`RESULT` for each text."""
    out = []
    for _, codes, counts in word_codes(texts, fold=False):
        ends = np.cumsum(counts)
        for a, b in zip((ends - counts).tolist(), ends.tolist()):
            (characters, symbols, lines, repeated), size, features = describe(texts[len(out)], codes[a:b])
            content = float(size[labeller.viterbi(features) == 0].sum() / max(1, characters))
            failed = b - a < LEAST_WORDS or 100 * repeated > MOST_REPEATED * (b - a)
            out.append((b - a, characters, symbols, lines, repeated, failed, content, not failed and content >= LEAST_CONTENT))
    return out


def apply_rules(docs: DataFrame, labeller: Labeller) -> DataFrame:
    """``doc_id``, the counts of every text, ``base_failed``, ``content_share`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``; more columns are ignored. A null text has no words. A text fails the
    base rules with fewer than 10 words, or if over 20% of its words lie in repeated windows of 5 words. It is
    kept if it passes them and at least half of its word characters lie in content lines. Rows may repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = zip(*judge(text_bytes(batch.column(1)), shared.value))
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                                 names=["doc_id", *[c.split()[0] for c in RESULT.split(", ")]])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {RESULT}")


def keep_content(docs: DataFrame, labeller: Labeller) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text the rules keep."""
    shared = docs.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(batch.schema.get_field_index("text")))
            yield batch.filter(pa.array([verdict[-1] for verdict in judge(texts, shared.value)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts of all documents, with a labeller fitted on the labelled ones."""
    docs = scan_table(spark, root, "documents")
    labels = scan_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return apply_rules(docs, fit(docs, labels))
