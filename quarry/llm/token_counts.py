"""Number of tokens of every document, without encoding the documents.

A byte-level BPE tokenizer never merges across the bounds of pre-tokens, so a document has as many tokens as
its pre-tokens together. Each distinct pre-token of the corpus is encoded once.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus_sums import add_rare, frequent
from quarry.llm.words import text_bytes
from quarry.sources.tables import materialize, scan_table

#: The pattern by which byte-level BPE tokenizers cut texts into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct pre-tokens that a task counts before it passes them on.
HELD = 300_000
#: Longer pre-tokens are always joined, so that the table that every task gets stays small.
LONGEST = 64


@lru_cache(maxsize=2)
def _library(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class PreTokens:
    """Cuts texts into pre-tokens as a tokenizer definition does; special strings stay whole."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        cut = parts["pre_tokenizer"] or {}
        if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex") or parts["normalizer"]:
            raise ValueError("only byte-level tokenizers without normaliser and prefix space can be counted by pre-token")
        special = [t["content"] for t in parts["added_tokens"]]
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.find = regex.compile(PRE_TOKEN).findall

    def __call__(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self.find(text)
        out = []
        for i, part in enumerate(self.special.split(text)):
            out += [part] if i % 2 else self.find(part)
        return out


def distinct_pre_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``token``, ``n`` (occurrences in all texts) and ``pieces`` (tokens that it is encoded as)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, seen = PreTokens(definition), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                              names=["token", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(cut(text or ""))
                if len(seen) > HELD:
                    yield rows()
                    seen.clear()
        yield rows()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _library(definition).encode_batch(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(x.ids) for x in found], pa.int64())],
                                             names=["token", "n", "pieces"])

    return docs.select("text").mapInArrow(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n")) \
        .mapInArrow(encode, "token string, n long, pieces long")


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    ``tokenizer`` is the path of a byte-level BPE definition (.json), read by the driver. ``docs`` has ``doc_id``
    and ``text``; more columns are ignored. A null text counts as empty, with no tokens. Rows may repeat.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    tokens = materialize(distinct_pre_tokens(docs, definition), "pretokens")
    shared = docs.sparkSession.sparkContext.broadcast(frequent(tokens.where(F.length("token") <= LONGEST), "pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, pieces = PreTokens(definition), shared.value
        for batch in batches:
            sums, rare = [], []
            for text in batch.column(1).to_pylist():
                total, rest = 0, []
                for token, times in Counter(cut(text or "")).items():
                    known = pieces.get(token)
                    if known is None:
                        rest.append({"token": token, "times": times})
                    else:
                        total += known * times
                sums.append(total)
                rare.append(rest)
            sizes = [len(x) for x in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(rare, pa.list_(pa.struct([("token", pa.string()), ("times", pa.int64())])))],
                names=["doc_id", "n_bytes", "n_tokens", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long, rare array<struct<token: string, times: long>>")
    counted = materialize(counted.withColumn("row", F.monotonically_increasing_id()), "counted")
    return add_rare(counted, tokens, {"n_tokens": "times * pieces"}).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents; the tokenizer defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    return count_tokens(scan_table(spark, root, "documents"),
                        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
