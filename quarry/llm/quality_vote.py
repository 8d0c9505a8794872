"""Quality of documents by the vote of their nearest labelled neighbours.

Half of a text's terms are its words, dealt by hash over a fixed number of columns; the others are runs of three
character kinds (letters in either case, digits, kinds of punctuation and white space) and repeated words. A truncated singular value decomposition of the labelled
texts' distributions gives latent vectors; every document is compared with all labelled vectors, and the nearest
ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import text_bytes, word_codes
from quarry.sources.tables import scan_table

#: Labelled rows that are learned from, those with the smallest hash of the id; this bounds what every task gets.
SAMPLE = 4096
LATENT, NEIGHBOURS, SHARPNESS = 48, 25, 8

KINDS = np.full(256, 10, np.int64)  # other ASCII characters
KINDS[128:] = 0  # letters beyond ASCII count as small
KINDS[97:123], KINDS[65:91], KINDS[48:58] = 0, 1, 2
for _kind, _characters in enumerate((b" ", b"\n", b".,;:?'\"()-", b"!", b"#*$%&", b"|<>", b"\t\r\x0b\x0c"), 3):
    KINDS[list(_characters)] = _kind
FORMS, WORDS = 11 ** 3 + 1, 1024
TERMS = FORMS + WORDS


def term_vectors(texts: list[bytes]) -> np.ndarray:
    """Square roots of the terms' shares of each text; words and forms share it equally. Rows of empty texts are 0."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, text in enumerate(texts):
        for at in range(0, len(text), 1 << 20):  # a long text in pieces that overlap by a run
            kinds = KINDS[np.frombuffer(text, np.uint8, min(len(text) - at, (1 << 20) + 2), at)]
            out[row, :FORMS - 1] += np.bincount(kinds[:-2] * 121 + kinds[1:-1] * 11 + kinds[2:], minlength=FORMS - 1)
    for first, codes, counts in word_codes(texts):
        same = np.concatenate(([0], np.cumsum(codes[1:] == codes[:-1]), [0]))[:len(codes) + 1] if len(codes) else np.zeros(1)
        ends = np.cumsum(counts)
        starts = ends - counts
        columns = (codes % np.uint64(WORDS)).astype(np.int64)
        for row, (a, b) in enumerate(zip(starts.tolist(), ends.tolist()), first):
            out[row, FORMS:] = np.bincount(columns[a:b], minlength=WORDS)
            if b > a + 1:
                out[row, FORMS - 1] = 5 * (same[b - 1] - same[a])  # about as many runs as the word has letters
    for part in (out[:, :FORMS], out[:, FORMS:]):
        part /= np.maximum(2 * part.sum(1, keepdims=True), 1)
    return np.sqrt(out)


class Voters:
    """Latent vectors of labelled texts, with their labels."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.usual = float((labels.sum() + 1) / (len(labels) + 2))
        self.mean = terms.mean(0) if len(terms) else np.zeros(TERMS, np.float32)
        centred = terms - self.mean
        sketch = centred @ np.random.default_rng(0).normal(size=(TERMS, LATENT + 16)).astype(np.float32)
        for _ in range(3):
            sketch = centred @ (centred.T @ np.linalg.qr(sketch)[0]) if len(terms) else sketch
        basis = np.linalg.qr(sketch)[0]
        self.axes = np.linalg.svd(basis.T @ centred, full_matrices=False)[2][:LATENT].T.astype(np.float32)
        self.vectors = self.latent(terms)

    def latent(self, terms: np.ndarray) -> np.ndarray:
        out = (terms - self.mean) @ self.axes
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Weighted share of good neighbours; the usual share of good texts if there is nothing to compare."""
        if not len(self.labels):
            return np.full(len(terms), self.usual)
        near = self.latent(terms) @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** SHARPNESS
        score = (0.1 * self.usual + (weight * self.labels[best]).sum(1)) / (0.1 + weight.sum(1))
        return np.where(terms.any(1), score, self.usual)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Voters:
    """Voters from at most ``sample`` rows of ``labels`` (``doc_id`` and a 0 or 1 in ``label``); null ones don't count."""
    chosen = labels.where("doc_id is not null and label is not null") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.tobytes() for row in term_vectors(text_bytes(batch.column(0))).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1), batch.column(2)],
                                             names=["terms", "label", "place"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("text", F.col("label").cast("int"), F.xxhash64("doc_id").alias("place")) \
        .mapInArrow(run, "terms binary, label int, place long").toPandas().sort_values(["place", "label"])
    terms = np.frombuffer(b"".join(rows["terms"]), np.float16).reshape(-1, TERMS).astype(np.float32)
    return Voters(terms, rows["label"].to_numpy())


def score_quality(docs: DataFrame, voters: Voters, name: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` and a score (0 to 1) in column ``name``, from ``text`` alone.

    Null texts count as empty. Equal texts get equal scores, and rows may repeat. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(batch.schema.get_field_index("text")))
            scores = [shared.value.score(term_vectors(texts[at:at + 512])) for at in range(0, len(texts), 512)]
            scores = np.clip(np.concatenate([*scores, []]), 0, 1).astype(float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, name])

    docs = docs.drop(name)
    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))


def held_out_ids(doc_id: Column) -> Column:
    """The third of the ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5) of all documents."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text")
    labels = scan_table(spark, root, "labels").where(~held_out_ids(F.col("doc_id"))) \
        .select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, fit(docs, labels)).select(
        "doc_id", held_out_ids(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
