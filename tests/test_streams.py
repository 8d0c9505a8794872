"""Streams equal their batch counterparts and survive a restart from the checkpoint."""

import datetime as dt
import os

import pytest

T0 = dt.datetime(2024, 1, 1)
SCHEMA = ("change_id long, account long, op string, entry_id long, text string, amount string, client string, "
          "changed_at timestamp_ntz")


def _rows(n, offset=0):
    # made-up ledger events for the test; every delete matches one earlier add
    out = []
    for i in range(offset, offset + n):
        out.append((2 * i, i % 4, "add", i, f"t{i}", f"{(i % 9) - 4}.25", "c", T0 + dt.timedelta(minutes=i)))
        if i % 3 == 0:
            out.append((2 * i + 1, i % 4, "delete", i, f"t{i}", f"{(i % 9) - 4}.25", "c",
                        T0 + dt.timedelta(minutes=i, seconds=30)))
    return out


def test_article_stream_restart_equals_batch_rules(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from quarry.plans.crawl import successful
    from quarry.plans.pages import validate_articles, wiki_article_page, wiki_raw_items
    from quarry.streaming.once import read_rows, start_once_per_key

    crawl = spark.read.parquet(os.path.join(sf001, "crawl_pages.parquet"))
    src = os.path.join(scratch, "src")
    crawl.where("fetch_id % 2 = 0").write.parquet(os.path.join(src, "a"))
    schema = crawl.schema
    sink, ckpt = os.path.join(scratch, "feed"), os.path.join(scratch, "ckpt")
    cols = ["title", "url", "last_updated"]

    def run():
        stream = successful(spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(src),
                            wiki_article_page())
        start_once_per_key(stream, wiki_raw_items, lambda first: validate_articles(first).select(*cols),
                           sink, ckpt).awaitTermination()

    run()
    crawl.where("fetch_id % 2 = 1").write.parquet(os.path.join(src, "b"))
    run()
    run()
    got = sorted(tuple(r) for r in read_rows(spark, sink, cols).collect())
    assert len(got) == len({r[1] for r in got})
    # Batch statement of the rules for the first file: each URL's smallest fetch id, once.
    first = successful(crawl.where("fetch_id % 2 = 0"), wiki_article_page()).groupBy("url") \
        .agg(F.min("fetch_id").alias("fetch_id"))
    expect_a = validate_articles(wiki_raw_items(crawl.join(first, ["url", "fetch_id"]))).select(*cols)
    urls_a = {r.url for r in first.collect()}
    later = successful(crawl.where("fetch_id % 2 = 1"), wiki_article_page()).where(~F.col("url").isin(list(urls_a)))
    first_b = later.groupBy("url").agg(F.min("fetch_id").alias("fetch_id"))
    expect_b = validate_articles(wiki_raw_items(crawl.join(first_b, ["url", "fetch_id"]))).select(*cols)
    assert got == sorted(tuple(r) for r in expect_a.unionByName(expect_b).collect())
