"""The crawl store: a log of fetches ``crawl_pages(fetch_id, url, fetched_at,
status, content_type, body)``, with refetches and late rows.

"The current page" of a URL is its latest successful fetch (status 200 with a
body), latest ``fetched_at`` first and the larger ``fetch_id`` breaking ties.
Extraction jobs parse every candidate fetch where it is scanned and then keep
the latest record per URL, so page bodies are never shuffled; only the small
extracted records are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources.buckets import BucketedTable, bucket_of
from quarry.sources.tables import scan_table

OK = 200
GONE = 404


def fetches(spark: SparkSession, tables: str) -> DataFrame:
    """The crawl store's fetch log."""
    return scan_table(spark, tables, "crawl_pages")


def all_fetches(spark: SparkSession, tables: str) -> DataFrame:
    """The fetches of the crawl store (``log`` 0) and of the news crawler (1)."""
    return fetches(spark, tables).withColumn("log", F.lit(0)) \
        .unionByName(scan_table(spark, tables, "news_fetches").withColumn("log", F.lit(1)))


def successful(crawl: DataFrame, where: Column | None = None) -> DataFrame:
    """Fetches with status 200 and a body, optionally narrowed by a URL test (pushed to the scan)."""
    ok = (F.col("status") == OK) & F.col("body").isNotNull()
    return crawl.where(ok if where is None else ok & where)


def recency() -> Column:
    """Ordering of fetches: later ``fetched_at`` first, then the larger ``fetch_id``."""
    return F.struct("fetched_at", "fetch_id")


def latest_per_url(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep, per URL, the row of its latest fetch (needs ``url``, ``fetched_at``, ``fetch_id``).

    A grouped ``max_by`` runs partially before the shuffle, so each task sends
    at most one row per URL.
    """
    columns = [c for c in (columns or df.columns) if c != "url"]
    best = F.max_by(F.struct(*columns), recency()).alias("r")
    return df.groupBy("url").agg(best).select("url", *[F.col(f"r.{c}").alias(c) for c in columns])


def crawl_store_latest(crawl: DataFrame) -> DataFrame:
    """One current row per URL: its latest successful fetch, plus the number of fetches of any status."""
    ok = (F.col("status") == OK) & F.col("body").isNotNull()
    payload = F.when(ok, F.struct("fetch_id", "fetched_at", "content_type", "body"))
    agg = crawl.groupBy("url").agg(F.max_by(payload, F.when(ok, recency())).alias("r"),
                                   F.count(F.lit(1)).alias("fetches"))
    return agg.where(F.col("r").isNotNull()).select(
        "url", "r.fetch_id", F.col("r.fetched_at").cast("timestamp_ntz").alias("fetched_at"), "r.content_type",
        "r.body", "fetches")


def crawl_store_latest_job(spark: SparkSession, tables: str, store: str | None = None,
                           output: str | None = None) -> DataFrame:
    """Merge the fetch log into the current-page table at ``store`` (by default a new one).

    With ``output``, the merged table is a new one there, and ``store`` stays as it is.
    """
    if store and output:
        kept = BucketedTable(spark, store)
        rows = kept.read()
        if rows is not None:
            BucketedTable(spark, output, kept.buckets).replace(rows, "url")
    pages = merge_into_store(spark, output or store or work_dir(spark, "current-pages"), fetches(spark, tables))
    return pages.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))


def _store_rows(fetch_log: DataFrame) -> DataFrame:
    """Per URL: its latest successful fetch (NULL fields when it has none) and its fetch count."""
    ok = (F.col("status") == OK) & F.col("body").isNotNull()
    payload = F.when(ok, F.struct("fetch_id", "fetched_at", "content_type", "body"))
    agg = fetch_log.groupBy("url").agg(F.max_by(payload, F.when(ok, recency())).alias("r"),
                                       F.count(F.lit(1)).alias("fetches"))
    return agg.select("url", "r.fetch_id", "r.fetched_at", "r.content_type", "r.body", "fetches")


def merge_into_store(spark: SparkSession, store: str, new_fetches: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge new fetches into the current-page table at ``store`` by URL, replacing older versions.

    The table keeps every URL seen, with its fetch count and its latest successful fetch (absent for URLs that
    never had one), so counts stay exact across merges. It is kept in ``buckets`` (a table that exists keeps its own
    number), and only those that a new fetch falls into are read and written. Returns the current pages: URLs that have a
    successful fetch.
    """
    table = BucketedTable(spark, store, buckets)
    touched = [r.b for r in new_fetches.select(bucket_of("url", table.buckets).alias("b")).distinct().collect()]
    merged, stored = _store_rows(new_fetches), table.read(touched)
    if stored is not None:
        page = F.when(F.col("fetch_id").isNotNull(), F.struct("fetch_id", "fetched_at", "content_type", "body"))
        merged = stored.unionByName(merged).groupBy("url").agg(
            F.max_by(page, F.when(F.col("fetch_id").isNotNull(), recency())).alias("r"),
            F.sum("fetches").cast("bigint").alias("fetches")) \
            .select("url", "r.fetch_id", "r.fetched_at", "r.content_type", "r.body", "fetches")
    pages = (table.replace(merged, "url") if touched else table).read()
    return (merged if pages is None else pages).where(F.col("fetch_id").isNotNull())


def dead_page_purge(crawl: DataFrame) -> tuple[DataFrame, DataFrame]:
    """URLs whose latest fetch (any status) is a 404 lose every fetch.

    Returns the counts row (found, removed, kept) and the remaining fetches.
    """
    per_url = crawl.groupBy("url").agg(F.max_by(F.col("status"), recency()).alias("last_status"),
                                       F.count(F.lit(1)).alias("n"))
    dead = F.col("last_status") == GONE
    counts = per_url.agg(
        F.count_if(dead).cast("bigint").alias("found"),
        F.coalesce(F.sum(F.when(dead, F.col("n"))), F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce(F.sum(F.when(~dead, F.col("n"))), F.lit(0)).cast("bigint").alias("kept"))
    remaining = crawl.join(per_url.where(dead).select("url"), "url", "left_anti")
    return counts, remaining


def dead_page_purge_job(spark: SparkSession, tables: str, snapshot: str | None = None) -> DataFrame:
    """Counts of the purge; the remaining fetches are written to ``snapshot`` (by default a new folder)."""
    counts, remaining = dead_page_purge(fetches(spark, tables))
    remaining.write.mode("errorifexists").parquet(snapshot or work_dir(spark, "remaining-pages"))
    return counts


def crawl_stats(crawl: DataFrame) -> DataFrame:
    """Per host, the crawler's run statistics over the store: fetches, distinct URLs, fetches by
    status class and bytes of stored bodies (a partial aggregate per task, then a small shuffle)."""
    from quarry.functions.web import url_host

    s = F.col("status")
    return crawl.select(url_host("url").alias("host"), "url", s, F.length("body").alias("n")) \
        .groupBy("host").agg(
            F.count(F.lit(1)).alias("fetches"),
            F.approx_count_distinct("url", 0.01).alias("urls_estimate"),
            F.count_if(s == OK).alias("ok"),
            F.count_if((s >= 300) & (s < 400)).alias("redirects"),
            F.count_if((s >= 400) & (s < 500)).alias("client_errors"),
            F.count_if(s >= 500).alias("server_errors"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("body_chars"))


def crawl_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run statistics of the crawl store per host."""
    return crawl_stats(fetches(spark, tables)).drop("urls_estimate")
