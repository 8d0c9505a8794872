"""Cases where a wrong shortcut would lose rows or text without an error."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.functions.money import surrogate_id
from quarry.functions.web import query_param
from quarry.operators.html import Field, extract_fields, path
from quarry.operators.relational import exclude_listed
from quarry.plans.workforce import worker_username_job
from quarry.sources.feeds import read_json_feed, write_json_lines
from quarry.streaming.sources import stream_table


def test_two_usernames_fail_whichever_columns_are_read(spark, odd):
    for read in (lambda df: df.count(), lambda df: df.select("company").collect()):
        with pytest.raises(Exception, match="(?i)user|more than one|several"):
            read(worker_username_job(spark, odd))


def test_rows_without_a_name_are_not_on_a_deny_list(spark):
    df = spark.createDataFrame([(1, None), (2, "Form Templates"), (3, "Plans")], "id int, title string")
    assert [r.id for r in exclude_listed(df, "title", ["form templates"]).orderBy("id").collect()] == [1, 3]


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_paths_with_and_without_scheme_read_the_same(spark, scratch, scheme):
    spark.range(30).repartition(3).write.parquet(os.path.join(scratch, "t.parquet"))
    query = stream_table(spark, scheme + scratch, "t").writeStream.format("memory").queryName("read_back") \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("read_back").count() == 30
    feed, schema = os.path.join(scratch, "feed"), StructType([StructField("id", LongType())])
    write_json_lines(spark.range(3), feed)
    assert read_json_feed(spark, scheme + feed, schema).count() == 3
    assert read_json_feed(spark, scheme + feed + "-missing", schema).count() == 0


def test_text_with_stray_signs_comments_and_deep_nesting(spark):
    pages = [("<h1>a < b & c</h1>",), ("<h1>a<!-- x -->b</h1>",), ("<span>" * 3000 + "deep",)]
    df = spark.createDataFrame(pages, "body string").withColumn("id", F.monotonically_increasing_id())
    fields = [Field("title", path(("//", "h1")), "text"), Field("all", path(("//", "span")), "texts", many=True)]
    found = extract_fields(df, "body", fields).orderBy("id").collect()
    assert [r.title for r in found[:2]] == ["a < b & c", "a"]
    assert found[2]["all"][0] == "deep"


def test_parameters_and_ids(spark):
    df = spark.createDataFrame([("http://h/p?q=a+b%20c", None, "a"), ("http://h/p|?q={", "a", None)], "url string, x string, y string")
    found = df.select(query_param("url", "q").alias("q"), surrogate_id("x", "y").alias("id")).collect()
    assert found[0].q == "a+b c" and found[0].id != found[1].id
