"""Quality scores on held-out labels and odd rows."""

from pyspark.sql import functions as F

from quarry.llm.quality_vote import document_quality, fit, score_quality
from tests.llm import tables


def test_held_out_documents(spark):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(tables("sf0.1") + "/labels.parquet").collect()}
    rows = [r for r in document_quality(spark, tables("sf0.1")).where("held_out").collect() if r.doc_id in labels]
    assert len(rows) > 1000
    right = [r.predicted == labels[r.doc_id] for r in rows]
    clean = [r.predicted for r in rows if labels[r.doc_id] == 1]
    assert sum(right) / len(right) > 0.98 and sum(clean) / len(clean) > 0.99


def test_odd_tables_and_rows(spark):
    assert document_quality(spark, tables("odd")).where("score between 0 and 1").count() == 1000
    docs = spark.createDataFrame([(1, None, 0.1), (2, "", 0.2), (2, "", 0.2), (None, "It is", 0.3), (3, "é " * 700_000, 0.4)],
                                 "doc_id long, text string, quality_score double")
    labels = spark.createDataFrame([(3, 1), (2, None), (None, 0), (9, 0)], "doc_id long, label int")
    found = score_quality(docs, fit(docs, labels))
    assert found.where("quality_score between 0 and 1").count() == 5
    unlabelled = score_quality(docs, fit(docs, labels.limit(0)))
    assert {r.quality_score for r in unlabelled.collect()} == {0.5}
    assert score_quality(docs.limit(0), fit(docs.limit(0), labels)).where(F.lit(True)).count() == 0


def test_words_count_as_well_as_characters(spark):
    """Texts made up for the test: good and bad ones differ in their words alone, which have the same letters and lengths."""
    good, bad = ["river", "stone", "cloud", "bread"], ["reviw", "notes", "could", "beard"]
    rows = [(i, " ".join((good if i % 2 else bad)[(i * k) % 4] for k in range(1, 30)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = score_quality(docs, fit(docs.drop("label"), docs.where("doc_id < 200").select("doc_id", "label"))).where("doc_id >= 200")
    assert found.where((F.col("quality_score") >= 0.5).cast("int") == F.col("label")).count() == 200
