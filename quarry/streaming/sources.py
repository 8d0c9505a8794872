"""Streaming reads of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.paths import is_folder


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name``: ``<root>/<name>.parquet`` as a file or a folder of parts."""
    path = os.path.join(root, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder, restricted to that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
