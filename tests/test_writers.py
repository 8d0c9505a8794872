"""Jobs' writing paths: snapshots, merges, reports and workbooks, each in a fresh folder."""

import glob
import os
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from quarry.plans import crawl, shares
from quarry.sources.tables import scan_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _data_times(folder):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_merge_into_store_equals_one_pass(spark, sf001, scratch):
    fetches, store = scan_table(spark, sf001, "crawl_pages"), os.path.join(scratch, "store")
    first = crawl.merge_into_store(spark, store, fetches.where("fetch_id % 2 = 0"), buckets=16)
    assert first.count() > 0
    merged = crawl.merge_into_store(spark, store, fetches.where("fetch_id % 2 = 1"))
    assert _rows(merged) == _rows(crawl.crawl_store_latest(fetches))


def test_a_small_merge_rewrites_few_buckets(spark, sf001, scratch):
    fetches, store = scan_table(spark, sf001, "crawl_pages"), os.path.join(scratch, "store")
    one = fetches.orderBy("fetch_id").limit(1)
    crawl.merge_into_store(spark, store, fetches.join(one, "fetch_id", "left_anti"), buckets=16)
    before = _data_times(store)
    merged = crawl.merge_into_store(spark, store, one)
    after = _data_times(store)
    assert len(before) == 16 and len(after) == 17 and before.items() <= after.items()
    assert _rows(merged) == _rows(crawl.crawl_store_latest(fetches))
    assert sum(path in after for path in (unquote(f.removeprefix("file://")) for f in merged.inputFiles())) == 16
    assert _rows(crawl.merge_into_store(spark, store, fetches.limit(0))) == _rows(merged) and _data_times(store) == after
    # A write that did not finish leaves a version without its mark, which is not read.
    os.remove(f"{store}/buckets=16/version=2/_SUCCESS")
    again = crawl.merge_into_store(spark, store, one)
    assert _rows(again) == _rows(merged)
    assert crawl.merge_into_store(spark, os.path.join(scratch, "none"), fetches.limit(0)).count() == 0


def test_purge_snapshot_keeps_the_rest(spark, sf001, scratch):
    counts = crawl.dead_page_purge_job(spark, sf001, snapshot=os.path.join(scratch, "kept")).first()
    kept = spark.read.parquet(os.path.join(scratch, "kept"))
    assert kept.count() == counts.kept
    assert counts.removed + counts.kept == scan_table(spark, sf001, "crawl_pages").count()


def test_folder_acl_csv(spark, sf001, scratch):
    report = shares.folder_acl_report_job(spark, sf001, output=os.path.join(scratch, "acl"))
    files = sorted(f for f in os.listdir(os.path.join(scratch, "acl")) if f.endswith(".csv"))
    head = open(os.path.join(scratch, "acl", files[0])).readline().strip()
    assert head == ",".join(shares.ACL_HEADER)
    data = spark.read.option("header", True).option("multiLine", True).option("escape", '"') \
        .csv(os.path.join(scratch, "acl"))
    assert data.count() == report.count()


def test_feed_dispatch(spark, scratch):
    from pyspark.sql.types import StringType, StructField, StructType

    from quarry.sources.feeds import read_appended_feed
    path = os.path.join(scratch, "f.json")
    with open(path, "w") as fh:
        fh.write('[\n{"a": "x"},\n,\n]\n')
    schema = StructType([StructField("a", StringType())])
    assert [r.a for r in read_appended_feed(spark, path, "json", schema).collect()] == ["x"]


def test_lookup_with_last_name(spark, sf001):
    from quarry.plans.workforce import employee_lookup
    emp = scan_table(spark, sf001, "employee")
    named = emp.where(F.upper(F.rtrim("first_name")).isin("TORLUM", "ZEISK")).select("last_name").first()
    if named is None:
        return
    pos, links = scan_table(spark, sf001, "job_position"), scan_table(spark, sf001, "supervisor_link")
    every = employee_lookup(emp, pos, links)
    some = employee_lookup(emp, pos, links, last_name=named.last_name.lower() + "  ")
    assert 0 < some.count() <= every.count()


def _files(path, ending):
    return sorted(os.path.join(path, f) for f in os.listdir(path) if f.endswith(ending))
