"""When each link stood on its page, from repeated fetches of the page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.html import extract_fields
from quarry.plans.crawl import all_fetches, successful
from quarry.plans.pages import LINKS


def link_periods(fetched: DataFrame) -> DataFrame:
    """``src_url``, ``dst_url``, ``valid_from`` and ``valid_to`` of every period in which fetches of a page show a link.

    ``fetched`` has ``url``, ``fetched_at``, ``fetch_id`` and ``links`` of fetches that had a page. Of several at the
    same time the one with the largest id counts, then the one with the largest ``log``, if there is such a column. A period ends at the first later fetch without the link; it is open
    (null) while the latest fetch has it. The order is that of ``fetched_at``, so late rows fall into place.
    """
    last = F.struct(*[c for c in ("fetch_id", "log") if c in fetched.columns])
    counted = fetched.groupBy("url", "fetched_at").agg(F.max_by("links", last).alias("links"))
    fetches, link = Window.partitionBy("url").orderBy("fetched_at"), Window.partitionBy("url", "dst_url").orderBy("place")
    # Numbering needs no links, so a page with very many fetches is only sorted by its times.
    numbered = counted.select("url", "fetched_at").withColumn("place", F.row_number().over(fetches)) \
        .withColumn("until", F.lead("fetched_at").over(fetches))
    shown = counted.join(numbered, ["url", "fetched_at"]) \
        .select("url", "fetched_at", "place", "until", F.explode(F.array_distinct("links")).alias("dst_url"))
    # Places in a row less their rank are equal, so they tell the periods of a link apart.
    return shown.withColumn("period", F.col("place") - F.row_number().over(link)).groupBy("url", "dst_url", "period") \
        .agg(F.min("fetched_at").alias("valid_from"), F.max_by("until", "place").alias("valid_to")) \
        .select(F.col("url").alias("src_url"), "dst_url", "valid_from", "valid_to")


def link_history(crawl: DataFrame) -> DataFrame:
    """The periods of all links of stored pages; each page is parsed where it is read."""
    fetched = extract_fields(successful(crawl), "body", (LINKS,), keep=["url", "fetched_at", "fetch_id", "log"], base_col="url")
    times = [F.col(c).cast("timestamp_ntz").alias(c) for c in ("valid_from", "valid_to")]
    return link_periods(fetched).select("src_url", "dst_url", *times)


def link_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """When each link stood on its page, over both fetch logs."""
    return link_history(all_fetches(spark, tables))
