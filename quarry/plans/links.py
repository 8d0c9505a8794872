"""Upkeep of the crawl's links: what to fetch next, and what no longer answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.web import drop_fragment, link_allowed
from quarry.operators.ranking import link_rank
from quarry.plans.crawl import fetches, recency, successful
from quarry.plans.news import NEWS_SITES
from quarry.plans.pages import WIKI_ARTICLE, WIKI_DOMAIN, page_links

# Host and URL pattern of every page the crawls take.
CRAWL_RULES = ((WIKI_DOMAIN, WIKI_ARTICLE), *[(domain, pattern) for _, domain, pattern in NEWS_SITES])


def crawl_frontier(crawl: DataFrame, rules=CRAWL_RULES) -> DataFrame:
    """Allowed link targets that were never fetched, with the number of pages that link to each."""
    links = page_links(crawl).select("src_url", drop_fragment("dst_url").alias("url"))
    wanted = links.where(reduce(lambda a, b: a | b, [link_allowed("url", d, p) for d, p in rules]))
    return wanted.join(crawl.select("url"), "url", "left_anti").groupBy("url") \
        .agg(F.count_distinct("src_url").alias("links"))


def crawl_frontier_job(spark: SparkSession, tables: str) -> DataFrame:
    """The URLs to fetch next."""
    return crawl_frontier(fetches(spark, tables))


def dead_links(crawl: DataFrame) -> DataFrame:
    """Links whose target, without its fragment, answered its latest fetch with status 400 or above."""
    dead = crawl.groupBy("url").agg(F.max_by("status", recency()).alias("status")).where("status >= 400")
    return page_links(crawl).withColumn("url", drop_fragment("dst_url")).join(dead, "url") \
        .select("src_url", "dst_url", "status")


def dead_links_job(spark: SparkSession, tables: str) -> DataFrame:
    """Links of stored pages that lead nowhere."""
    return dead_links(fetches(spark, tables))


def page_rank(crawl: DataFrame) -> DataFrame:
    """Stored pages by how much the links between them lead to each, to decide which to fetch again first."""
    stored = successful(crawl).select(F.col("url").alias("node")).distinct()
    links = page_links(crawl).select(F.col("src_url").alias("src"), drop_fragment("dst_url").alias("dst")) \
        .where("src <> dst").join(stored.withColumnRenamed("node", "dst").hint("merge"), "dst", "left_semi").distinct()
    return link_rank(stored, links).withColumnRenamed("node", "url")


def page_rank_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ranks of the pages of the crawl store."""
    return page_rank(fetches(spark, tables))
