"""Mix document sources to target weights under a token budget.

Weighted sampling without replacement by exponential keys: each document draws an exponential time,
divided by its quality weight, and the earliest documents of a source are taken until the source's budget
is full. A source whose target exceeds its size is taken whole as often as it fits first; only the rest is
sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import materialize, scan_table

#: Intervals of draws; the rows of one interval of one source are summed in order by one task.
INTERVALS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and 0x09 to 0x0D; 0 for null."""
    parts = F.split(text, "[\\x20\\x09-\\x0D]+")
    blank = F.when(F.element_at(parts, 1) == "", 1).otherwise(0) \
        + F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return F.coalesce((F.size(parts) - blank).cast("long"), F.lit(0).cast("long"))


def quality_weight(text: Column) -> Column:
    """Between 0.25 and 1: the share of lower-case letters and single spaces that running prose has."""
    plain = F.length(F.regexp_replace(text, "[A-Z0-9\\p{Punct}]+", ""))
    return F.coalesce(0.25 + 0.75 * plain / F.greatest(F.length(text), F.lit(1)), F.lit(0.25))


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for the sizes of all sources.

    Sources in the order of their names, null last, take the weights in turn. Together they get ``total``
    times all sizes; no target exceeds ``most`` times its source's size, and what is cut off is shared by
    weight among the others. Sources fill up in order of size per weight, so the first that stays below its
    limit, with all after it, shares what the ones before it left.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    filled = Window.orderBy("ratio", "place")
    place = F.row_number().over(named) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    everything, after = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), \
        filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = F.col("source_size") * float(most)
    shared = sizes.withColumn("place", place).withColumn("weight", weight).withColumn("ratio", limit / F.col("weight")) \
        .withColumn("left", F.sum("source_size").over(everything) * float(total)
                    - (F.sum(limit).over(filled.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - limit)) \
        .withColumn("level", F.col("left") / F.sum("weight").over(after)) \
        .withColumn("open", F.min(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(
            filled.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    first = F.first("open", ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return shared.select("source", "source_size", F.coalesce(first * F.col("weight"), limit).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0,
                seed: str = "mix") -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; more columns are ignored. Returns ``doc_id``, ``size``
    (words), ``source_size`` and ``target`` (words of its source, there and in the mix) and ``taken``: the
    document's size times its copies in the mix. Documents are taken whole; the last one of a source is in if
    that brings the source nearer to its target. The draw depends on ``seed``, the id and the text alone, so
    reruns agree. Null and blank texts have size 0 and are never taken; null ids and sources count as values.
    """
    key = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("text"))
    uniform = (F.shiftrightunsigned(key, 11) + 0.5) / float(1 << 53)
    wait = -F.log(uniform) / quality_weight(F.col("text"))
    rows = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), wait.alias("wait"))
                       .withColumn("interval", (INTERVALS * (1 - F.exp(-F.col("wait")))).cast("int")), "draws")
    # Nulls as values of a join key: the flag tells a null source from an empty name.
    rows = rows.withColumn("name", F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")))
    parts = rows.groupBy("name", "source", "interval").agg(F.sum("size").alias("part"))
    parts = materialize(parts, "intervals")
    targets = source_targets(parts.groupBy("source").agg(F.sum("part").alias("source_size")), weights, total, most)
    earlier = Window.partitionBy("name").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    targets = targets.withColumn("name", F.struct(F.col("source").isNull().alias("none"),
                                                  F.coalesce("source", F.lit("")).alias("name"))).drop("source")
    starts = parts.select("name", "interval", F.coalesce(F.sum("part").over(earlier), F.lit(0)).alias("start")) \
        .join(targets, "name")
    within = Window.partitionBy("name", "interval").orderBy("wait", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    end = F.col("start") + F.col("upto")
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    return rows.withColumn("upto", F.sum("size").over(within)).join(starts, ["name", "interval"]) \
        .withColumn("epochs", epochs) \
        .withColumn("more", F.when(end - F.col("size") / 2 <= rest, 1).otherwise(0)) \
        .select("doc_id", "size", "source_size", "target",
                (F.col("size") * F.least(F.col("epochs") + F.col("more"), F.lit(int(most)))).cast("long").alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents, mixed by source."""
    return mix_sources(scan_table(spark, root, "documents"))
