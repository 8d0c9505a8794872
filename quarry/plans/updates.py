"""Upkeep of an update server's catalogue: what to decline, what to delete and what to install instead.

An update is live when it is neither expired nor declined. It is superseded when a live update replaces it, directly
or through a chain of replacements, whatever the state of the updates between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators.pointers import reached_from, steps_from
from quarry.session import work_dir
from quarry.sources.tables import scan_table

ACTIONS = ("decline_expired", "decline_superseded", "purge_obsolete")


def flag(name: str) -> Column:
    """A mark of the catalogue; one that is not set is false."""
    return F.coalesce(F.col(name), F.lit(False))


def is_live() -> Column:
    return ~flag("expired") & ~flag("declined")


def links(catalogue: DataFrame, name: str) -> DataFrame:
    """``node`` and ``next`` of the links in column ``name``; those to itself or to no known update are left out."""
    known = catalogue.select(F.col("update_id").alias("next"))
    return catalogue.where(F.col(name) != F.col("update_id")).select(F.col("update_id").alias("node"), F.col(name).alias("next")) \
        .join(known, "next", "left_semi")


def cleanup_actions(catalogue: DataFrame) -> DataFrame:
    """The catalogue with ``action`` (why an update is to be declined, or null), ``purge`` and ``needed``.

    Obsolete updates are to be purged, but the server refuses to delete one that an update it keeps requires,
    directly or through others; those are ``needed``.
    """
    ids = F.col("update_id").alias("node")
    replaced = reached_from(catalogue.where(is_live()).select(ids), links(catalogue, "supersedes")) \
        .select(F.col("node").alias("update_id"), "first", "last")
    required = reached_from(catalogue.where(~flag("obsolete")).select(ids), links(catalogue, "requires")) \
        .select(F.col("node").alias("update_id"), F.lit(True).alias("needed"))
    other = (F.col("first") != F.col("update_id")) | (F.col("last") != F.col("update_id"))
    action = F.when(flag("declined"), None).when(flag("expired"), "decline_expired").when(other, "decline_superseded")
    return catalogue.join(replaced, "update_id", "left").join(required, "update_id", "left").select(
        *[catalogue[c] for c in catalogue.columns], action.alias("action"), flag("obsolete").alias("purge"), flag("needed").alias("needed"))


def update_cleanup(catalogue: DataFrame, snapshot: str) -> DataFrame:
    """Write the cleaned catalogue to ``snapshot``; per action, the updates found, processed and failed.

    Declined updates are marked so and stay; purged ones go. The counts are taken while the snapshot is written.
    """
    spark = catalogue.sparkSession
    seen = Observation("cleanup")
    purged = F.col("purge") & ~F.col("needed")
    counts = [F.count_if(F.col("action") == name).alias(name) for name in ACTIONS[:2]]
    cleanup_actions(catalogue).observe(seen, *counts, F.count_if("purge").alias(ACTIONS[2]), F.count_if(F.col("purge") & F.col("needed")).alias("kept")) \
        .where(~purged).withColumn("declined", flag("declined") | F.col("action").isNotNull()).select(catalogue.columns) \
        .write.mode("errorifexists").parquet(snapshot)
    found = seen.get
    rows = [(name, found[name], found[name] - failed, failed) for name, failed in zip(ACTIONS, (0, 0, found["kept"]))]
    return spark.createDataFrame(rows, "action string, found long, processed long, failed long")


def update_cleanup_job(spark: SparkSession, tables: str, snapshot: str | None = None) -> DataFrame:
    """The cleanup report; the cleaned catalogue goes to ``snapshot``, by default a new folder."""
    return update_cleanup(scan_table(spark, tables, "update_catalogue"), snapshot or work_dir(spark, "catalogue"))


def update_replacements(catalogue: DataFrame) -> DataFrame:
    """The live updates that each update is replaced by in the end, with the fewest replacements between them.

    An update that another live one replaces is no final replacement. Updates without one have no row.
    """
    replaces = links(catalogue, "supersedes")
    live = catalogue.where(is_live()).select(F.col("update_id").alias("node"), "title")
    last = live.join(reached_from(live, replaces), "node", "left") \
        .where("first is null or (first = node and last = node)").select("node", "title")
    return steps_from(last, replaces).where("start <> node").join(last.withColumnRenamed("node", "start"), "start").select(
        F.col("node").alias("update_id"), F.col("start").alias("replacement_id"), "title", "steps")


def update_replacements_job(spark: SparkSession, tables: str) -> DataFrame:
    """What to install instead of each superseded update of the catalogue."""
    return update_replacements(scan_table(spark, tables, "update_catalogue"))
