"""Plain text input and output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, path: str, whole: bool = False, fields: list[str] | None = None,
              recursive: bool = False) -> DataFrame:
    """Lines (or whole files) of UTF-8 text; with ``fields`` each line is split on whitespace
    and blank lines are skipped. ``recursive`` also reads files in sub-folders."""
    df = spark.read.option("recursiveFileLookup", recursive).text(path, wholetext=whole)
    if fields is None:
        return df
    parts = F.split(F.regexp_replace("value", r"(?U)^\s+|\s+$", ""), r"(?U)\s+")
    return df.where(F.regexp_replace("value", r"(?U)\s", "") != "") \
        .select(*[parts.getItem(i).alias(n) for i, n in enumerate(fields)])


def write_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one line per row of a single string column; ``mode`` overwrites or appends."""
    df.write.mode(mode).text(path)


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Files under ``root`` with size and modification time; directories are skipped
    (empty folders are invisible). The content is not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", recursive).load(root) \
        .select("path", "length", "modificationTime")
