"""Tables kept in buckets by the hash of a key, so that a small change rewrites few files.

Every change writes the whole new content of the buckets that it touches, ``<table>/buckets=<n>/version=<v>/bucket=<b>``,
and no other file. A bucket's content is that of its latest version whose write finished. Older versions stay
for readers that are at work on them; who owns the table deletes them when nobody needs them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.paths import committed, folders


def _numbered(spark: SparkSession, path: str, label: str) -> dict[int, str]:
    """Sub-folders named ``<label>=<number>``, by number."""
    return {int(name.split("=")[1]): f"{path}/{name}" for name in folders(spark, path) if name.startswith(f"{label}=")}


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class BucketedTable:
    """A table at ``path``; ``buckets`` is how many a new one gets, while an existing one keeps its number.

    One task writes a bucket, so there should be enough of them for each to stay below a few gigabytes.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        (self.buckets, self.path), = _numbered(spark, path, "buckets").items() or [(buckets, f"{path}/buckets={buckets}")]
        versions = _numbered(spark, self.path, "version")
        self.next_version = max(versions, default=0) + 1
        self.current: dict[int, str] = {}
        for version in sorted(versions):
            if committed(spark, versions[version]):
                self.current |= _numbered(spark, versions[version], "bucket")

    def read(self, only: Iterable[int] | None = None) -> DataFrame | None:
        """The rows, or those of some buckets; None if there are no files for them."""
        paths = [self.current[b] for b in sorted(self.current if only is None else set(only) & set(self.current))]
        return self.spark.read.parquet(*paths) if paths else None

    def replace(self, rows: DataFrame, key: str) -> BucketedTable:
        """Write ``rows`` as the whole content of the buckets they fall into; returns the new state of the table."""
        rows.withColumn("bucket", bucket_of(key, self.buckets)).repartition("bucket") \
            .write.partitionBy("bucket").parquet(f"{self.path}/version={self.next_version}")
        return BucketedTable(self.spark, self.path.rsplit("/", 1)[0])
