"""Languages of texts: held-out accuracy, and phrase counts against a plain search in the samples."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.cross_parsing import (STRETCH, Parsers, document_languages, fit, label_languages, plain_bytes,
                                      suffix_automaton)
from tests.llm import tables


def phrases_by_hand(text, sample):
    count = 0
    for start in range(0, len(text), STRETCH):
        at, part = 0, text[start:start + STRETCH]
        while at < len(part):
            end = at + 1
            while end < len(part) and part[at:end + 1] in sample:
                end += 1
            at, count = end, count + 1
    return count


def test_automaton_reads_exactly_the_substrings():
    rng = random.Random(1)
    for _ in range(30):
        text = bytes(rng.choices(b"abc", k=rng.randint(0, 40)))
        moves = suffix_automaton(text)

        def reads(word, moves=moves):
            state = 0
            for byte in word:
                state = moves[state].get(byte)
                if state is None:
                    return False
            return True

        for _ in range(100):
            word = bytes(rng.choices(b"abc", k=rng.randint(1, 6)))
            assert reads(word) == (word in text)


def test_phrases_equal_a_search_in_the_samples():
    rng = random.Random(2)
    samples = {"xx": bytes(rng.choices(b"abcd ", k=500)), "yy": bytes(rng.choices(b"bcde ", k=700))}
    texts = [bytes(rng.choices(b"abcdef ", k=size)) for size in (1, 2, 30, 255, 256, 257, 2000)]
    found = Parsers(samples).phrases(texts)
    assert found.tolist() == [[phrases_by_hand(t, samples[x]) for x in ("xx", "yy")] for t in texts]


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_held_out_documents(spark, name):
    docs = spark.read.parquet(tables(name) + "/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = document_languages(spark, tables(name)).where("held_out").join(docs, "doc_id")
    right, rows = found.agg(F.avg(F.expr("double(lang = lang_pred)")), F.count("*")).first()
    assert rows > 200 and right > 0.99


def test_odd_tables_and_rows(spark):
    assert document_languages(spark, tables("odd")).where("score between 0 and 1").count() == 1000
    rows = [("the cat sat on the mat", "en"), ("die Katze saß auf der Matte", "de"), ("die Katze saß auf der Matte", "de"),
            ("1 2 3", "en"), (None, "fr"), ("la mer", None)]
    parsers = fit(spark.createDataFrame(rows, "text string, lang string"))
    assert parsers.languages == ["de", "en"]
    docs = spark.createDataFrame([(1, "THE cat", "a"), (2, "auf der Matte", "b"), (2, "auf der Matte", "b"), (3, "12 !?", "c"),
                                  (4, None, "d"), (5, "", "e"), (None, "the mat " * 300_000, "f"), (6, "Ж", "g")],
                                 "doc_id long, text string, lang_pred string")
    found = {r.doc_id: r for r in label_languages(docs, parsers).drop("text").collect()}
    assert {k: r.lang_pred for k, r in found.items()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", None: "en", 6: "en"}
    assert 0.5 < found[6].lang_score < 0.8 and found[4].lang_score == 0  # a phrase costs less in a smaller sample
    nothing = fit(spark.createDataFrame(rows[3:], "text string, lang string"))
    assert {r.lang_pred for r in label_languages(docs, nothing).collect()} == {"und"}
    assert label_languages(docs.limit(0), parsers).count() == 0


def test_plain_bytes():
    assert plain_bytes("It's  ÉTÉ,\n2 go!") == " it s été go ".encode()
