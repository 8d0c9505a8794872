"""Table scans.

All jobs read their inputs through :func:`scan_table`, which keeps the scan a
plain parquet read so that Catalyst can push filters down and prune columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 1,
              properties: dict | None = None) -> DataFrame:
    """Read a database table, split into ``partitions`` range reads when a numeric
    partition column is given so that a large table is not pulled by one task."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=props)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a new table under the shared checkpoint folder and read it back.

    This cuts the lineage (nothing upstream is recomputed after a lost
    executor) and, unlike an eager ``checkpoint()``, computes the frame only
    once, which matters when computing it has side effects such as writing files.
    """
    from quarry.session import work_dir

    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
