"""Running totals of groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import materialize


def running_sum(df: DataFrame, by: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with column ``name``: the sum of ``value`` over the rows of the same ``by`` up to this one, by ``order``.

    ``order`` must tell all rows of a group apart. A window over each group would bring a large group into one task.
    Here rows are first dealt over tasks by range, so that a large group fills several of them; each range is
    summed by itself and starts from the total of the ranges before it. Null keys form a group.
    """
    ranges = materialize(df.repartitionByRange(*by, *order).withColumn("__range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*by, "__range").agg(F.sum(value).alias("__sum")).select(
        *[F.col(c).alias(f"__by{i}") for i, c in enumerate(by)], F.col("__range").alias("__from"),
        F.sum("__sum").over(before).alias("__start"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__by{i}")) for i, c in enumerate(by)],
                  F.col("__range") == F.col("__from"))
    within = Window.partitionBy(*by, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.withColumn(name, F.sum(value).over(within)).join(starts, same) \
        .withColumn(name, F.when(F.col("__start").isNull(), F.col(name)).otherwise(
            F.coalesce(F.col(name), F.lit(0)) + F.col("__start"))) \
        .select(*df.columns, name)
