"""Deal records to weighted shards so that a change of the shards moves few of them.

Rendezvous hashing: a record's key and each shard give a pseudo-random number, and the record goes to the
shard with the best one. A new shard takes only what it wins; no other record moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import materialize, scan_table

#: Parts of a shard whose rows are numbered by one task each.
PARTS = 512


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key; shards take keys in proportion to their positive weights. Null is a key too."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    key = F.coalesce(key.cast("string"), F.lit(""))

    def wait(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return -F.log(draw) / weight

    draws = F.array(*[F.struct(wait(k, w).alias("wait"), F.lit(k).alias("shard")) for k, w in enumerate(weights)])
    return F.array_min(draws)["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], grown: Sequence[float]) -> DataFrame:
    """Shard, place within it and future shard of every document.

    ``docs`` has ``doc_id`` and ``text``; more columns are ignored. Returns ``doc_id``, ``size`` (UTF-8
    bytes plus one; a null text has none), ``text_crc32``, ``law`` (``key``: the id and the shards alone
    decide), ``shard``, ``slot`` (from 0 without gaps within the shard) and ``grown_shard``, the shard under
    the weights ``grown``. Rows that repeat an id, or have none, share a shard and get slots of their own.

    Slots come from counts of small parts of each shard, so that no task numbers a whole shard.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = materialize(docs.select(
        F.col("doc_id"), (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), weights).alias("shard"), shard_of(F.col("doc_id"), grown).alias("grown_shard"),
        F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int").alias("part")), "shards")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")) \
        .select("shard", "part", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("place", place).join(F.broadcast(starts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("start") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """All documents over equal shards, with the shard of each if there were one more."""
    return assign_shards(scan_table(spark, root, "documents"), [1.0] * shards, [1.0] * (shards + 1))
