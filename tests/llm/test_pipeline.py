"""The corpus pipeline: what each stage keeps."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_content
from quarry.llm.line_rules import document_rules
from tests.llm import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, folder):
    docs = spark.read.parquet(tables(folder) + "/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(tables(folder) + "/labels.parquet").collect()}
    counts, columns = [docs.count()], docs.columns
    for name, stage in STAGES:
        before = docs.select("doc_id").distinct().count()
        docs = stage(spark, docs, tables(folder)).cache()
        counts.append(docs.count())
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert 0.6 * before < len(kept) <= before, name
        if name != STAGES[-1][0]:
            assert docs.columns == columns
        if name == "quality classifier":
            good = [i in kept for i, quality in labels.items() if quality == 1]
            bad = [i in kept for i, quality in labels.items() if quality == 0]
            assert sum(good) > 0.98 * len(good) and sum(bad) < 0.1 * len(bad)
    assert counts[-1] == counts[-2] and docs.where("restored").count() == counts[-1]


def test_content_rules_reject_boilerplate_that_the_classifier_missed(spark):
    """The planted documents are bad ones under new ids, beside good ones only."""
    docs = spark.read.parquet(tables("sf0.01") + "/documents.parquet")
    labels = spark.read.parquet(tables("sf0.01") + "/labels.parquet")
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi")
    passing = document_rules(spark, tables("sf0.01")).where("not base_failed")
    planted = docs.join(labels.where("quality = 0"), "doc_id", "left_semi").join(passing, "doc_id", "left_semi") \
        .withColumn("doc_id", F.col("doc_id") + 10**9)
    kept = keep_content(spark, good.unionByName(planted), tables("sf0.01"))
    assert planted.count() > 10
    assert kept.where(F.col("doc_id") >= 10**9).count() < 0.1 * planted.count()
    assert kept.where(F.col("doc_id") < 10**9).count() > 0.9 * good.count()


def test_no_documents(spark):
    docs = spark.read.parquet(tables("sf0.01") + "/documents.parquet").limit(0)
    for _, stage in STAGES:
        docs = stage(spark, docs, tables("sf0.01"))
    assert docs.count() == 0


def test_other_columns_stay_as_they_are(spark):
    """Also those with names that the stages use themselves; one text is very long."""
    docs = spark.read.parquet(tables("sf0.001") + "/documents.parquet") \
        .withColumns({name: F.col("doc_id") * 3 for name in ("copies", "quality_score", "id", "taken")})
    long = docs.limit(1).select(F.lit(-1).cast("long").alias("doc_id"), F.repeat(F.concat("text", F.lit("\n")), 500).alias("text"), *docs.columns[2:])
    docs = docs.unionByName(long).withColumn("id", F.col("doc_id") * 3)
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, tables("sf0.001"))
        assert kept.columns == docs.columns, name
        assert kept.count() > 50 and kept.where("id <> doc_id * 3").count() == 0, name
        assert kept.select(docs.columns).distinct().exceptAll(docs.distinct()).count() == 0, name
