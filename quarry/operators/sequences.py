"""Statistics over ordered series and scored groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_steps(df: DataFrame, by: str, order: Sequence[str], value: str,
                      bucket_width: int = 1 << 16) -> DataFrame:
    """Each consecutive pair of a series: group ``g``, position ``pos`` of the earlier row,
    earlier value ``v`` and ``step`` (later value minus earlier).

    ``order`` starts with the integer ``value``. Rows are windowed per group and
    value bucket (``value // bucket_width``), so one huge series is spread over
    many tasks; the pair that crosses a bucket boundary is completed from a
    small per-group table of bucket first rows.
    """
    b = F.floor(F.col(value) / F.lit(bucket_width)).alias("__b")
    rows = df.select(F.col(by).alias("g"), b, F.struct(*order).alias("pos"), F.col(value).alias("v"))
    inner = Window.partitionBy("g", "__b").orderBy("pos")
    rows = rows.withColumn("__next", F.lead("v").over(inner))
    firsts = rows.groupBy("g", "__b").agg(F.min_by("v", "pos").alias("__first"))
    across = firsts.withColumn("__next_first", F.lead("__first").over(Window.partitionBy("g").orderBy("__b"))) \
        .select("g", "__b", "__next_first")
    joined = rows.join(across, ["g", "__b"], "left")
    nxt = F.coalesce(F.col("__next"), F.col("__next_first"))
    return joined.select("g", "pos", "v", (nxt - F.col("v")).alias("step")).where(F.col("step").isNotNull())


def modal_step(steps: DataFrame) -> DataFrame:
    """Most frequent step per group; among equal counts the earliest first occurrence wins."""
    counted = steps.groupBy("g", "step").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first"))
    best = counted.groupBy("g").agg(F.min_by(F.col("step"), F.struct((-F.col("n")).alias("n"), "first"))
                                    .alias("mode"))
    return best


def first_gap(steps: DataFrame, modes: DataFrame) -> DataFrame:
    """At the first pair whose step differs from the mode: the earlier value plus the mode."""
    off = steps.join(modes, "g").where(F.col("step") != F.col("mode"))
    return off.groupBy("g", "mode").agg(F.min_by(F.col("v"), F.col("pos")).alias("v")) \
        .select("g", "mode", (F.col("v") + F.col("mode")).alias("missing"))


def winners_with_ties(df: DataFrame, by: str, score: str, threshold: float) -> DataFrame:
    """Every row at its group's maximum score when that maximum beats the threshold."""
    top = df.where(F.col(score).isNotNull()).groupBy(by).agg(F.max(score).alias("__top")) \
        .where(F.col("__top") > F.lit(threshold))
    return df.join(top, by).where(F.col(score) == F.col("__top")).drop("__top")


def update_tally(tally: DataFrame, winners: DataFrame, key: str = "key", racer: str = "racer") -> DataFrame:
    """Add one win per winner row to existing tally keys; unknown winners are ignored."""
    wins = winners.groupBy(F.col(racer).alias(key)).agg(F.count(F.lit(1)).alias("__new"))
    return tally.join(wins, key, "left").select(
        key, (F.col("wins") + F.coalesce(F.col("__new"), F.lit(0))).cast("bigint").alias("wins"))
