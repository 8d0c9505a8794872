"""Highest inner products against all products."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import bit_sliced_search
from quarry.llm.bit_sliced_search import nearest_embeddings, quantised, top_products
from tests.llm import tables


def brute_force(vectors, queries, count=5):
    out = []
    for q, x in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in vectors.items() if v != q)
        out += [(q, rank, v, -s) for rank, (s, v) in enumerate(scores[:count], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder,block", [("sf0.01", 65_536), ("odd", 100)])
def test_embeddings(spark, monkeypatch, folder, block):
    monkeypatch.setattr(bit_sliced_search, "BLOCK", block)
    monkeypatch.setattr(bit_sliced_search, "LEAST_QUERIES", 4)
    rows = spark.read.parquet(tables(folder) + "/embeddings.parquet").collect()
    vectors = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in rows
               if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    found = sorted(map(tuple, nearest_embeddings(spark, tables(folder)).collect()))
    assert found == brute_force(vectors, {v: x for v, x in vectors.items() if v % 50 == 0})


def test_ties_signs_lengths_and_few_rows(spark):
    rng = random.Random(5)
    vectors = {i: [rng.randrange(-3, 4) for _ in range(rng.choice([0, 1, 3]))] for i in range(300)}
    vectors |= {i: [2, -1, 1] for i in range(300, 500)}
    schema = "vec_id long, vector array<int>, score int"
    df = spark.createDataFrame([(i, x, 0) for i, x in vectors.items()] + [(7, vectors[7], 1), (None, [1], 0), (900, None, 0)], schema)
    assert sorted(map(tuple, top_products(df, df.where("vec_id < 400")).collect())) == \
        brute_force(vectors, {i: x for i, x in vectors.items() if i < 400})
    few = df.where("vec_id < 3")
    assert sorted(map(tuple, top_products(few, few).collect())) == brute_force(*[{i: vectors[i] for i in range(3)}] * 2)
    assert top_products(df.limit(0), df).count() == 0 and top_products(df, df.limit(0)).count() == 0


def test_large_components(spark):
    """Scores stay exact, and products beyond 64 bits are refused."""
    rng = random.Random(6)
    raw = {i: [rng.uniform(4500, 6000) * rng.choice((1, -1)) for _ in range(4)] for i in range(200)}
    df = spark.createDataFrame(list(raw.items()), "vec_id long, raw array<double>").select("vec_id", quantised(F.col("raw")).alias("vector"))
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in raw.items()}
    assert sorted(map(tuple, top_products(df, df.where("vec_id < 20")).collect())) == \
        brute_force(vectors, {i: x for i, x in vectors.items() if i < 20})
    huge = spark.createDataFrame([(1, [2 ** 40]), (2, [2 ** 40])], "vec_id long, vector array<long>")
    with pytest.raises(Exception, match="do not fit into 64 bits"):
        top_products(huge, huge).collect()
