"""Language of a text by cross-parsing: how few phrases of a language's own texts it can be put together from.

A suffix automaton of sample texts of each language gives, from any place of another text, the longest stretch that
the samples contain. A text is parsed into such stretches, each beginning where the last one ended. The language that
needs the fewest phrases wins, as its samples have the lowest cross entropy with the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import scan_table

#: Bytes of sample text of each language, from so many documents at most. This bounds what every task gets.
SAMPLE, SAMPLE_DOCS = 30_000, 200
#: Bytes that are parsed in a row. Texts are cut there, which costs every language a phrase at most.
STRETCH = 256
#: Bytes that are parsed side by side.
BLOCK = 4 << 20
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
#: ASCII letters in lower case, all other ASCII characters as a space; bytes of further letters as they are.
_PLAIN = bytes(b if b > 127 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def plain_bytes(text: str) -> bytes:
    """Words of a text in lower case between single spaces, as UTF-8."""
    return b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_PLAIN).split()) + b" "


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``, from state 0."""
    moves: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for byte in text:
        state = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at, last = last, state
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = state
            at = links[at]
        if at < 0:
            continue
        after = moves[at][byte]
        if lengths[after] == lengths[at] + 1:
            links[state] = after
            continue
        copy = len(moves)  # the same transitions for the shorter strings alone
        moves.append(dict(moves[after]))
        links.append(links[after])
        lengths.append(lengths[at] + 1)
        links[after] = links[state] = copy
        while at >= 0 and moves[at].get(byte) == after:
            moves[at][byte] = copy
            at = links[at]
    return moves


class Parsers:
    """Automata of all languages in one table, for texts that are parsed side by side.

    A cell holds the next state and, in its lowest bit, whether a new phrase begins with this byte. States are
    numbered by the place of their first cell.
    """

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        used = sorted({byte for text in samples.values() for byte in text})
        self.symbols = np.zeros(256, np.int32)
        self.symbols[used] = np.arange(1, len(used) + 1)
        width = len(used) + 1
        self.roots, tables, first = [], [], 0
        for language in self.languages:
            moves = suffix_automaton(samples[language])
            fresh = np.full(width, first * width, np.int64)  # a byte that no sample has is a phrase
            for byte, state in moves[0].items():
                fresh[self.symbols[byte]] = (first + state) * width
            table = np.tile(fresh * 2 + 1, (len(moves), 1))
            for row, known in zip(table[1:], moves[1:]):
                if known:
                    row[self.symbols[list(known)]] = (np.fromiter(known.values(), np.int64) + first) * (2 * width)
            self.roots.append(first * width)
            tables.append(table)
            first += len(moves)
        self.table = np.concatenate([t.ravel() for t in tables]) if tables else np.zeros(0, np.int64)
        if len(self.table) < 1 << 30:
            self.table = self.table.astype(np.int32)
        self.cost = np.log([max(2, len(samples[x])) for x in self.languages])

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        symbols = self.symbols[np.frombuffer(b"".join(texts), np.uint8)]
        sizes = np.array([len(t) for t in texts])
        parts = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(texts)), parts)
        within = (np.arange(len(text)) - (np.cumsum(parts) - parts)[text]) * STRETCH
        starts, lengths = (np.cumsum(sizes) - sizes)[text] + within, np.minimum(sizes[text] - within, STRETCH)
        order = np.argsort(-lengths, kind="stable")
        starts, text = starts[order], text[order]
        open_ = np.searchsorted(-lengths[order], -np.arange(STRETCH), "left")  # stretches longer than each place
        out = np.zeros((len(texts), len(self.languages)))
        for column, root in enumerate(self.roots):
            state = np.full(len(starts), root, self.table.dtype)
            found = np.zeros(len(starts), np.int32)
            for place, many in enumerate(open_.tolist()):
                if not many:
                    break
                cell = self.table[state[:many] + symbols[starts[:many] + place]]
                found[:many] += cell & 1
                state[:many] = cell >> 1
            out[:, column] = np.bincount(text, found, len(texts))
        return out

    def best(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and its probability if every phrase is a place in the samples."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, text in enumerate(texts) if text and _LETTER.search(text)] if self.languages else []
        plain, size, held = [], 0, []
        for i in known:
            plain.append(plain_bytes(texts[i]))
            held.append(i)
            size += len(plain[-1])
            if size > BLOCK or i == known[-1]:
                nats = self.phrases(plain) * self.cost
                gap = nats - nats.min(1, keepdims=True)
                scores[held] = 1 / np.exp(-gap).sum(1)
                for row, column in zip(held, nats.argmin(1)):
                    names[row] = self.languages[column]
                plain, size, held = [], 0, []
        return names, scores


def fit(docs: DataFrame, sample: int = SAMPLE, documents: int = SAMPLE_DOCS) -> Parsers:
    """Parsers from ``text`` and ``lang`` of a sample of ``docs``; null and letterless texts and null languages don't count.

    Each language gives about ``documents`` rows at most, chosen by a hash of their text, and ``sample`` bytes of them, to
    which every text adds the same share.
    """
    usable = docs.where("lang is not null and text is not null")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("rows"))  # a row for each language
    place = (F.xxhash64("text") / F.lit(2.0 ** 64)) + 0.5
    chosen = usable.join(F.broadcast(sizes), "lang").where(place * F.col("rows") < documents) \
        .select("lang", F.xxhash64("text").alias("place"), F.substring("text", 1, sample).alias("text")) \
        .distinct()  # one text may have very many copies
    parts: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "place", "text").toLocalIterator():
        parts.setdefault(row.lang, []).append(row.text)
    samples = {}
    for language, texts in parts.items():
        share = max(200, sample // len(texts))  # a long text must not crowd out the others
        text = b"".join(plain_bytes(x)[:share] for x in texts if _LETTER.search(x))[:sample]
        if text:
            samples[language] = text
    return Parsers(samples)


def label_languages(docs: DataFrame, parsers: Parsers) -> DataFrame:
    """All columns of ``docs``, ``lang_pred`` and ``lang_score`` (0 to 1), from ``text`` alone.

    Texts that are null or hold no letter get ``und`` and 0, and so do all if no language was learned. Languages that
    tie share the score, and the first by name is taken. Columns of these names are replaced. Rows may repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parsers)
    docs = docs.drop("lang_pred", "lang_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.best(batch.column(batch.schema.get_field_index("text")).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             names=[*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()),
                                              T.StructField("lang_score", T.DoubleType())]))


def held_out_ids(doc_id: Column) -> Column:
    """The quarter of the ids whose languages are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of all documents."""
    docs = scan_table(spark, root, "documents")
    parsers = fit(docs.where(~held_out_ids(F.col("doc_id"))).select("text", "lang"))
    return label_languages(docs.select("doc_id", "text"), parsers).select(
        "doc_id", held_out_ids(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
