"""SentencePiece encoding and decoding by shortest paths through a transducer.

The normaliser writes spaces as a mark and puts one in front; pieces and, for characters without a piece, their
bytes are arcs from text to ids. In a unigram model each arc weighs what its piece's score says, and the lightest
path is the encoding; of equally light ones it is the first found, where the library's choice depends on its
rounding. A byte-pair model merges in a fixed order, so not every sequence of pieces can arise: an arc may follow
another only if merging their joined text gives back the same two pieces. With that, each text has one path of
finite weight, which is the library's own encoding. Other kinds of models are refused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.words import text_bytes
from quarry.sources.tables import scan_table

MARK = "▁"
#: A chunk is a word with the marks before it; no piece crosses the bounds of chunks.
CHUNK = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Distinct chunks whose paths a task remembers.
REMEMBERED = 500_000
#: A character without a piece weighs this much more than the heaviest piece of a unigram model.
UNKNOWN_WEIGHT = 10
#: Pieces whose encoding is compared with the library's when a model is compiled.
PROBES = 2000


class Transducer(dict):
    """Maps each chunk to its ids, as bytes of 32-bit integers; paths are found when first asked for."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        if library.normalize("  ﬁ a ") != f"{MARK * 3}ﬁ{MARK}a{MARK}":
            raise ValueError("only models that keep characters and spaces and add a space in front can be compiled")
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.pieces = {library.id_to_piece(i): i for i in plain}
        self.rank = {library.id_to_piece(i): -library.get_score(i) for i in plain}
        self.byte = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(MARK in p.lstrip(MARK) for p in self.pieces) or len(set(self.byte)) < 256:
            raise ValueError("only models with byte fallback and without pieces that span words can be compiled")
        self.starts = {piece[:k] for piece in self.pieces for k in range(1, len(piece))}
        self.text = [b""] * len(ids)
        for piece, i in self.pieces.items():
            self.text[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.byte):
            self.text[i] = bytes([b])
        self.allowed: dict[tuple[str, str], bool] = {}
        # Byte-pair models number their merges; scores of unigram models are logarithms.
        self.unknown: float | None = None
        if any(rank % 1 for rank in self.rank.values()):
            self.path = self.lightest_path
            self.unknown = max(self.rank.values()) + UNKNOWN_WEIGHT
        probe = " ".join(piece.replace(MARK, "") for piece in list(self.pieces)[:PROBES])
        found, expected = self.encode(probe).tolist(), library.encode(probe)
        if found != expected and (self.unknown is None or abs(self.weight(found) - self.weight(expected)) > 0.01):
            raise ValueError("only byte-pair and unigram models can be compiled")

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair, the first of equal ones, again and again."""
        parts = list(text)
        while True:
            pairs = [(self.rank[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not pairs:
                return parts
            _, k = min(pairs)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def follows(self, one: str, other: str) -> bool:
        """May the second arc come after the first?"""
        if len(self.allowed) > 4 * REMEMBERED:
            self.allowed.clear()
        known = self.allowed[one, other] = self.merged(one + other) == [one, other]
        return known

    def path(self, chunk: str) -> list[str]:
        """The shortest path. ``arcs[i]`` and ``cost[i]`` are the last arc and the number of arcs up to character i."""
        size, pieces, starts, allowed = len(chunk), self.pieces, self.starts, self.allowed
        arcs, cost = [""] * (size + 1), [size + 1] * (size + 1)
        cost[0] = 0
        for start in range(size):
            before, next_cost = arcs[start], cost[start] + 1
            if next_cost > size:
                continue  # no path leads here
            for end in range(start + 1, size + 1):
                arc = chunk[start:end]
                if (arc in pieces or end == start + 1) and next_cost < cost[end]:
                    fits = allowed.get((before, arc)) if start else True
                    if self.follows(before, arc) if fits is None else fits:
                        arcs[end], cost[end] = arc, next_cost
                if arc not in starts:
                    break
        out, at = [], size
        while at:
            out.append(arcs[at])
            at -= len(arcs[at])
        return out[::-1]

    def lightest_path(self, chunk: str) -> list[str]:
        """The path of least weight, where arcs differ in weight and any may follow any."""
        size, rank, starts = len(chunk), self.rank, self.starts
        arcs, weight = [""] * (size + 1), [0.0] + [float("inf")] * size
        for start in range(size):
            for end in range(start + 1, size + 1):
                arc = chunk[start:end]
                own = rank.get(arc, self.unknown if end == start + 1 else None)
                if own is not None and weight[start] + own < weight[end]:
                    arcs[end], weight[end] = arc, weight[start] + own
                if arc not in starts:
                    break
        out, at = [], size
        while at:
            out.append(arcs[at])
            at -= len(arcs[at])
        return out[::-1]

    def weight(self, ids: list[int]) -> float:
        """Weight of a unigram model's path, but for bytes."""
        return sum(self.rank.get(self.text[i].decode(errors="replace").replace(" ", MARK), 0.0) for i in ids)

    def __missing__(self, chunk: str) -> bytes:
        ids = []
        for arc in self.path(chunk):
            piece = self.pieces.get(arc)
            ids += [piece] if piece is not None else [self.byte[b] for b in arc.encode()]
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[chunk] = np.array(ids, np.int32).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        chunks = CHUNK.findall(MARK + text.replace(" ", MARK)) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of ids, without the space that encoding put in front."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    return Transducer(model)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_pieces``, the ids ``pieces`` and ``restored`` (decoding gives back the text) of every row.

    ``model`` is the path of a byte-pair or unigram SentencePiece model, read by the driver. ``docs`` has ``doc_id`` and
    ``text``; more columns are ignored. Null and empty texts have no pieces. A text that holds the mark for spaces
    itself decodes with spaces there. Rows may repeat.
    """
    with open(model, "rb") as file:
        proto = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(proto)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [transducer.encode(text or "") for text in part.column(1).to_pylist()]
                restored = [transducer.decode(x) == text for x, text in zip(ids, text_bytes(part.column(1)))]
                sizes = np.array([len(x) for x in ids])
                pieces = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pieces, pa.array(restored)],
                                                 names=["doc_id", "n_pieces", "pieces", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_pieces long, pieces array<int>, restored boolean")


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """All documents, encoded and decoded."""
    return encode_texts(scan_table(spark, root, "documents"), model or default_model())
