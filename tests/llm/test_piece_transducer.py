"""Piece ids against the SentencePiece library, and round trips."""

import os
import random
import struct

import pytest
import sentencepiece

from quarry.llm.piece_transducer import Transducer, document_pieces, encode_texts
from tests.llm import tables

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no piece_bpe_32k.model")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_encode_as_the_library_does(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    texts = {r.doc_id: r.text for r in spark.read.parquet(tables(folder) + "/documents.parquet").collect()}
    found = document_pieces(spark, tables(folder), PATH).collect()
    assert all(r.restored and r.n_pieces == len(r.pieces) for r in found)
    assert {r.doc_id: r.pieces for r in found} == {i: library.encode(t or "") for i, t in texts.items()}


def test_made_up_texts(spark):
    """Texts made up for the test, from runs of spaces, rare letters, control characters and parts of words."""
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    rng = random.Random(4)
    parts = [" ", "  ", " " * 5, " " * 17, "\n", "\t", "th", "e", "ing", "ation", "S", "é", "ß", "ﷺ", "漢", "𐐀", "0", "12", "...", "<s>", "</s>",
             "<0x41>", "<unk>", "aa", "ee", "==", "--", "\r", "\x00", "user", "()"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(3000)] + [" ", "", "a" * 3000, " " * 3000, "x " * 50_000]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(-1, None, 0), (0, texts[0], 0)],
                               "doc_id long, text string, pieces int")
    found = encode_texts(df, PATH).collect()
    wrong = [t for r in found if r.pieces != library.encode(t := texts[r.doc_id] if r.doc_id >= 0 else "")]
    assert not wrong and all(r.restored for r in found) and len(found) == len(texts) + 2
    assert encode_texts(df.limit(0), PATH).count() == 0


def field(number, value):
    """One field of a model file: text or a message, a float, or a small integer."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    key = number << 3 | (0 if isinstance(value, int) else 2)
    head = bytes([key]) if key < 128 else bytes([key & 127 | 128, key >> 7])
    if isinstance(value, int):
        return head + bytes([value])
    size = len(value)
    return head + (bytes([size]) if size < 128 else bytes([size & 127 | 128, size >> 7])) + value


def made_up_model(kind, seed):
    """A model file with invented pieces and scores, of kind 1 (unigram) or 4 (characters)."""
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("abcé", k=rng.randrange(1, 5))) for _ in range(60)}
    pieces |= {"▁" + "".join(rng.choices("abcé", k=rng.randrange(0, 4))) for _ in range(30)} | {"a", "b", "▁"}
    rows = [("<unk>", 0.0, 2)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)] + [(p, -rng.uniform(1, 9), 1) for p in sorted(pieces)]
    return b"".join(field(1, field(1, p.encode()) + field(2, score) + field(3, t)) for p, score, t in rows) \
        + field(2, field(3, kind) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0))


@pytest.mark.parametrize("seed", range(3))
def test_unigram_models(seed):
    model, rng = made_up_model(1, seed), random.Random(seed)
    library, transducer = sentencepiece.SentencePieceProcessor(model_proto=model), Transducer(model)
    texts = ["".join(rng.choices("aaabbccé  xß漢", k=rng.randrange(0, 40))) for _ in range(2000)]
    differ = [(a, b) for t in texts if (a := transducer.encode(t).tolist()) != (b := library.encode(t))]
    # Only equally light paths may differ: the same pieces in another order.
    assert len(differ) < 5 and all(sorted(a) == sorted(b) for a, b in differ)
    assert all(transducer.decode(transducer.encode(t)).decode() == t for t in texts)


def test_other_models_are_refused():
    with pytest.raises(ValueError, match="can be compiled"):
        Transducer(made_up_model(4, 0))
