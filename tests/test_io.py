"""Round trips of the sinks and readers, each in a fresh folder."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType
from quarry.sources.feeds import (read_appended_csv, read_appended_json, read_appended_xml, read_json_feed,
                                  write_json_lines, write_xml_feed)
from quarry.sources.text import list_files, read_text

ARTICLE = StructType([StructField("title", StringType()), StructField("url", StringType()),
                      StructField("last_updated", TimestampNTZType())])
# made-up article rows with blanks, quotes, commas, line breaks and non-ASCII text
ROWS = [(" a, \"quoted\" ", "u1", dt.datetime(2021, 3, 5, 7, 4)), ("Añvös\nline", "u2", dt.datetime(2020, 1, 1)),
        ("<b>&amp;</b>", "u3", dt.datetime(2019, 12, 31, 23, 59))]


def test_json_and_xml_feeds_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, ARTICLE)
    write_json_lines(df, os.path.join(scratch, "j"))
    write_json_lines(df, os.path.join(scratch, "j"))
    assert sorted(tuple(r) for r in read_json_feed(spark, os.path.join(scratch, "j"), ARTICLE).collect()) == \
        sorted(ROWS * 2)
    assert read_json_feed(spark, os.path.join(scratch, "missing"), ARTICLE).count() == 0
    write_xml_feed(df, os.path.join(scratch, "x"))
    assert sorted(tuple(r) for r in read_appended_xml(spark, os.path.join(scratch, "x"), ARTICLE).collect()) == \
        sorted(ROWS)


def test_appended_feeds(spark, scratch):
    # made-up feed files with appended runs, empty slots and malformed lines, for the test
    with open(os.path.join(scratch, "a.json"), "w") as fh:
        fh.write('[\n{"title": "a", "url": "u1", "last_updated": "2021-03-05 07:04:00"},\n,\n]\n'
                 '[\n{"title": "b,}", "url": "u2", "last_updated": "2021-03-05 07:04:00"},\n]\n')
    assert sorted(r.title for r in read_appended_json(spark, os.path.join(scratch, "a.json"), ARTICLE).collect()) \
        == ["a", "b,}"]
    with open(os.path.join(scratch, "a.csv"), "w") as fh:
        fh.write('last_updated,title,url\n2021-03-05 07:04:00," a, ""b""\nc ",u1\nx,y\n'
                 'last_updated,title,url\n2021-03-05 07:06:00,t3 ,u3\n')
    got = read_appended_csv(spark, os.path.join(scratch, "a.csv"), ARTICLE, ["last_updated", "title", "url"])
    assert sorted(r.title for r in got.collect()) == [' a, "b"\nc ', "t3 "]
    with open(os.path.join(scratch, "a.xml"), "w") as fh:
        fh.write('<?xml version="1.0"?><items><item><title> a &amp; b </title><url>u</url>'
                 '<last_updated>2021-03-05 07:04:00</last_updated></item></items>\n'
                 '<?xml version="1.0"?><items><item><title>c</title><url>v</url>'
                 '<last_updated>2021-03-05 07:04:00</last_updated></item></items>\n')
    assert sorted(r.title for r in read_appended_xml(spark, os.path.join(scratch, "a.xml"), ARTICLE).collect()) == \
        [" a & b ", "c"]


def test_one_large_xml_feed_is_read_by_several_tasks(spark, scratch):
    path, stamp = os.path.join(scratch, "large.xml"), "<last_updated>2021-03-05 07:04:00</last_updated>"
    with open(path, "w") as fh:  # made-up runs; each but the last broke off inside an item
        for run in range(4):
            fh.write('<?xml version="1.0"?>\n<items>')
            fh.writelines(f'<item id="{i}"><title>{run}-{i}\n</title><url>é{i}</url>{stamp}</item>\n' for i in range(2000))
            fh.write("<item><title>broken</title>\n" if run < 3 else "</items>\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        feed = read_appended_xml(spark, path, ARTICLE)
        assert feed.withColumn("task", F.spark_partition_id()).select("task").distinct().count() > 5
        assert sorted(r.title.strip() for r in feed.collect()) == sorted(f"{run}-{i}" for run in range(4) for i in range(2000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_text_and_listing(spark, scratch):
    os.makedirs(os.path.join(scratch, "t", "sub"))
    with open(os.path.join(scratch, "t", "sub", "tally.txt"), "w") as fh:
        fh.write("click  0\n\nview\t4\n")
    got = read_text(spark, os.path.join(scratch, "t"), fields=["key", "wins"], recursive=True).collect()
    assert [(r.key, r.wins) for r in got] == [("click", "0"), ("view", "4")]
    assert [os.path.basename(r.path) for r in list_files(spark, os.path.join(scratch, "t")).collect()] == ["tally.txt"]


def test_read_whole_text_files(spark, scratch):
    os.makedirs(os.path.join(scratch, "w"))
    for name, body in (("a.txt", "one\ntwo\n"), ("b.txt", "three")):
        with open(os.path.join(scratch, "w", name), "w") as fh:
            fh.write(body)
    assert sorted(r.value for r in read_text(spark, os.path.join(scratch, "w"), whole=True).collect()) == \
        ["one\ntwo\n", "three"]
