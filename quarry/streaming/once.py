"""Extract records from arriving fetches, handling each key once.

Each key (a URL) is handled by its first candidate, the one with the
smallest order value (``fetch_id``) of the first micro-batch that has any; later
candidates of a handled key are ignored even when the first one produced no
record. Which keys were handled is state of the stream, kept by key in its
checkpoint, so a batch looks up its own keys and reads nothing of earlier batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState

from quarry.sources.paths import committed


def first_per_key(records: DataFrame, key: str, order: str) -> DataFrame:
    """Of a stream of records, the first of each key that was never seen before."""
    def first(group: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        best = None
        for part in parts:
            row = part.loc[[part[order].idxmin()]]
            if best is None or row[order].iloc[0] < best[order].iloc[0]:
                best = row
        if best is not None and not state.exists:
            state.update((True,))
            yield best

    return records.groupBy(key).applyInPandasWithState(first, records.schema, "handled boolean", "append", "NoTimeout")


def start_once_per_key(stream: DataFrame, extract: Callable[[DataFrame], DataFrame],
                       finish: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
                       key: str = "url", order: str = "fetch_id", available_now: bool = True):
    """``extract`` maps candidate fetches to raw records carrying ``key`` and ``order``;
    ``finish`` turns first-per-key raw records into the rows appended to the sink."""
    rows_dir = os.path.join(sink, "rows")

    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(rows_dir, f"batch_id={batch_id}")
        if not committed(batch.sparkSession, target):  # otherwise a replay of a batch that finished before the restart
            finish(batch).write.mode("overwrite").parquet(target)

    writer = first_per_key(extract(stream), key, order).writeStream.outputMode("append") \
        .option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_rows(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    """All rows appended by a once-per-key stream."""
    return spark.read.parquet(os.path.join(sink, "rows")).select(*columns)
