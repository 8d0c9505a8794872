"""Sequence checks over list item numbers: the usual step and the first missing number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sequences import consecutive_steps, first_gap, modal_step
from quarry.sources.tables import scan_table


def list_item_steps(securables: DataFrame) -> DataFrame:
    """Consecutive item-number pairs of each list."""
    items = securables.where((F.col("kind") == "ListItem") & F.col("item_id").isNotNull()) \
        .select("parent_id", "item_id", "id")
    return consecutive_steps(items, "parent_id", ["item_id", "id"], "item_id")


def list_item_modal_step(securables: DataFrame) -> DataFrame:
    """Most frequent step between consecutive item numbers per list."""
    return modal_step(list_item_steps(securables)).select(F.col("g").alias("list_id"), F.col("mode").alias("step"))


def list_item_first_gap(securables: DataFrame) -> DataFrame:
    """First missing item number per list."""
    steps = list_item_steps(securables)
    return first_gap(steps, modal_step(steps)).select(F.col("g").alias("list_id"), F.col("mode").alias("step"),
                                                      "missing")


def list_item_modal_step_job(spark: SparkSession, tables: str) -> DataFrame:
    """Modal item-number step per list of the securables snapshot."""
    return list_item_modal_step(scan_table(spark, tables, "securables"))


def list_item_first_gap_job(spark: SparkSession, tables: str) -> DataFrame:
    """First missing item number per list of the securables snapshot."""
    return list_item_first_gap(scan_table(spark, tables, "securables"))
