"""Streaming wiki article and news extraction, once per URL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.crawl import successful
from quarry.plans.news import NEWS_COLUMNS, news_candidates, news_extract, news_records
from quarry.plans.pages import validate_articles, wiki_article_page, wiki_raw_items
from quarry.session import work_dir
from quarry.streaming.once import read_rows, start_once_per_key
from quarry.streaming.sources import stream_table

ARTICLE_COLUMNS = ["title", "url", "last_updated"]


def article_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream ``crawl_pages``; append each wiki URL's first fetch as a validated article."""
    base = work_dir(spark, "article-stream")
    sink, checkpoint = os.path.join(base, "feed"), os.path.join(base, "checkpoint")
    stream = successful(stream_table(spark, tables, "crawl_pages"), wiki_article_page())
    query = start_once_per_key(stream, wiki_raw_items, lambda first: validate_articles(first).select(*ARTICLE_COLUMNS),
                               sink, checkpoint)
    query.awaitTermination()
    return read_rows(spark, sink, ARTICLE_COLUMNS)


def news_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream ``crawl_pages``; append each news URL's first fetch as a cleaned article."""
    base = work_dir(spark, "news-stream")
    sink, checkpoint = os.path.join(base, "feed"), os.path.join(base, "checkpoint")
    stream = news_candidates(stream_table(spark, tables, "crawl_pages"))
    query = start_once_per_key(stream, news_extract, news_records, sink, checkpoint)
    query.awaitTermination()
    return read_rows(spark, sink, NEWS_COLUMNS)
