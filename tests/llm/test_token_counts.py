"""Token counts against the tokenizer library on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from quarry.llm import corpus_sums
from quarry.llm.token_counts import count_tokens, document_token_counts
from tests.llm import tables

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no byte_bpe_50k.json")


def library_counts(rows):
    tokenizer = Tokenizer.from_file(PATH)
    return sorted((i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 1024)
                  for i, t in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_count_as_the_library_does(spark, folder):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(tables(folder) + "/documents.parquet").collect()]
    assert sorted(map(tuple, document_token_counts(spark, tables(folder), PATH).collect())) == library_counts(rows)


@pytest.mark.parametrize("frequent", [0, 5, 100_000])
def test_made_up_texts(spark, monkeypatch, frequent):
    """Texts made up for the test, with special strings, odd spaces and rare letters."""
    monkeypatch.setattr(corpus_sums.frequent, "__defaults__", (frequent,))
    rng = random.Random(1)
    parts = ["<|endoftext|>", " ", "  ", "\n", "\t", "'s", "'S", "word", "12", "½", "٣", "é", "ﷺ", "𐐀", "漢字", " ", "　", "\x85", "​",
             "\x1c", "!?", "_", "<|endof", "🙂", "é"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(30)))) for i in range(400)]
    rows += [(7, None), (7, ""), (7, "twice"), (7, "twice"), (8, "x" * 50_000), (9, "a " * 20_000)]
    df = spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, n string")
    assert sorted(map(tuple, count_tokens(df, PATH).collect())) == library_counts(rows)
    assert count_tokens(df.limit(0), PATH).count() == 0
