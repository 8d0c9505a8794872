"""Running per-account ledger totals over a stream of add and delete events.

A valid add adds its amount to the balance and to income (positive) or
expense (negative); a valid delete retracts the amount it carries from the
same buckets. Redelivered events (same ``change_id``) count once: the
de-duplication state lives in the checkpoint, so a restart neither loses nor
double counts events. Each micro-batch's updated accounts are written to
``<sink>/batch_id=<n>`` for those who follow the changes; :func:`read_totals`
reads the current totals from the stream's own state, however many batches there were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import MONEY, is_blank, parse_amount
from quarry.session import work_dir
from quarry.sources.paths import committed
from quarry.streaming.sources import stream_table


def totals_updates(changes: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Streaming aggregate of per-account totals (use with update output mode).

    ``dedupe_within`` (for example ``"2 days"``) bounds the de-duplication
    state by a watermark on ``changed_at`` when redeliveries are known to
    arrive within that delay; by default every change id is remembered.
    """
    if dedupe_within:
        # Watermarks need a zoned timestamp; the copy keeps the wall-clock value (session zone UTC).
        timed = changes.withColumn("__event_time", F.col("changed_at").cast("timestamp"))
        deduped = timed.withWatermark("__event_time", dedupe_within) \
            .dropDuplicatesWithinWatermark(["change_id"]).drop("__event_time")
    else:
        deduped = changes.dropDuplicates(["change_id"])
    amount = parse_amount("amount")
    valid = deduped.where(~is_blank("text") & ~is_blank("amount") & amount.isNotNull()) \
        .select("account", (F.when(F.col("op") == "delete", F.lit(-1)).otherwise(F.lit(1)) * amount).alias("delta"),
                amount.alias("value"))
    zero = F.lit(0).cast(MONEY)
    return valid.groupBy("account").agg(
        F.coalesce(F.sum("delta"), zero).cast(MONEY).alias("balance"),
        F.coalesce(F.sum(F.when(F.col("value") > 0, F.col("delta"))), zero).cast(MONEY).alias("income"),
        F.coalesce(-F.sum(F.when(F.col("value") < 0, F.col("delta"))), zero).cast(MONEY).alias("expense"))


def start_totals_stream(spark: SparkSession, changes: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True, dedupe_within: str | None = None):
    """Start the stream; returns the StreamingQuery."""
    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(sink, f"batch_id={batch_id}")
        # A replayed batch that was already committed has the same content: keep it.
        if not committed(batch.sparkSession, target):
            batch.write.mode("overwrite").parquet(target)

    writer = totals_updates(changes, dedupe_within).writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Current totals, as of the last batch that finished."""
    sums = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'").first()
    state = spark.read.format("statestore").option("operatorId", sums.operatorId).load(checkpoint)
    # The state of each sum is its value and whether it had none. Names repeat, so fields are named by place.
    names = [f"{total}{part}" for total in ("balance", "income", "expense") for part in ("", "_empty")]
    fields = ", ".join(f"{n}: {f.dataType.simpleString()}" for n, f in zip(names, state.schema["value"].dataType.fields, strict=True))
    held = state.select("key.account", F.col("value").cast(f"struct<{fields}>").alias("v"))
    zero = F.lit(0).cast(MONEY)
    return held.select("account", *[F.coalesce(sign * F.when(~F.col(f"v.{n}_empty"), F.col(f"v.{n}")), zero).cast(MONEY).alias(n)
                                    for n, sign in (("balance", 1), ("income", 1), ("expense", -1))])


def ledger_totals_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the totals stream over ``ledger_changes`` to completion and return the totals."""
    base = work_dir(spark, "ledger-totals-stream")
    sink, checkpoint = os.path.join(base, "totals"), os.path.join(base, "checkpoint")
    query = start_totals_stream(spark, stream_table(spark, tables, "ledger_changes"), sink, checkpoint)
    query.awaitTermination()
    return read_totals(spark, checkpoint)
