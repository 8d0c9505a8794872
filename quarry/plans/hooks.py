"""User extension points: ordered cleaning stages and per-page callbacks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.money import strip_ws
from quarry.functions.web import FOOTER_PREFIX, parse_last_edited
from quarry.operators.html import parse
from quarry.plans.crawl import fetches, latest_per_url, successful
from quarry.plans.pages import wiki_article_page, wiki_raw_items

Stage = Callable[[DataFrame], DataFrame]


def apply_stages(df: DataFrame, stages: Mapping[int, Stage]) -> DataFrame:
    """Run the stages in ascending priority; each may change columns or drop rows."""
    for _, stage in sorted(stages.items(), key=lambda kv: kv[0]):
        df = df.transform(stage)
    return df


def apply_callback(pages: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: StructType) -> DataFrame:
    """Run ``fn`` on every row (as a dict) on the executors; it yields zero or more records of ``schema``."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    names = [f.name for f in schema.fields]

    def run(batches):
        for batch in batches:
            out = {n: [] for n in names}
            for row in batch.to_pylist():
                for rec in fn(row):
                    for n in names:
                        out[n].append(rec.get(n))
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return pages.mapInArrow(run, schema)


# ---------------------------------------------------------------- shipped examples

def drop_incomplete(items: DataFrame) -> DataFrame:
    """Stage: drop items missing title, url or date."""
    cond = F.lit(True)
    for c in ("title", "url", "last_updated"):
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return items.where(cond)


def strip_footer(items: DataFrame) -> DataFrame:
    """Stage: remove the footer prefix from the date text and strip it."""
    return items.withColumn("last_updated", strip_ws(F.replace("last_updated", F.lit(FOOTER_PREFIX), F.lit(""))))


def parse_footer_date(items: DataFrame) -> DataFrame:
    """Stage: read the footer date as a timestamp."""
    return items.withColumn("last_updated", parse_last_edited("last_updated"))


def drop_undated(items: DataFrame) -> DataFrame:
    """Stage: drop items whose date did not parse."""
    return items.where(F.col("last_updated").isNotNull())


# Article cleaning stages by priority: validate, strip, parse, then reject unparsable dates.
ARTICLE_STAGES = {300: parse_footer_date, 100: drop_incomplete, 200: strip_footer, 400: drop_undated}


def apply_stages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Wiki article items cleaned by the article stages."""
    items = latest_per_url(wiki_raw_items(successful(fetches(spark, tables), wiki_article_page())))
    return apply_stages(items, ARTICLE_STAGES).select("title", "url", "last_updated")


META_SCHEMA = StructType([StructField("url", StringType()), StructField("name", StringType()),
                          StructField("content", StringType())])


def meta_tags(row: dict):
    """Example callback: one record per named meta tag of a page."""
    root = parse(row["body"])
    todo = [root]
    while todo:
        el = todo.pop()
        for c in el.children:
            if isinstance(c, str):
                continue
            todo.append(c)
            if c.tag == "meta":
                name = c.attrs.get("name") or c.attrs.get("itemprop") or c.attrs.get("property")
                if name is not None:
                    yield {"url": row["url"], "name": name, "content": c.attrs.get("content")}


def apply_callback_job(spark: SparkSession, tables: str) -> DataFrame:
    """The meta-tag callback over every successful fetch."""
    pages = successful(fetches(spark, tables)).select("url", "body")
    return apply_callback(pages, meta_tags, META_SCHEMA)
