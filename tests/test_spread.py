"""Work that few or well packed rows make is dealt over tasks, and results stay out of the driver."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from quarry.operators.ranking import link_rank
from quarry.operators.relational import merge_left
from quarry.plans.permissions import level_holders


def tasks(df):
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_merge_deals_small_tables_over_tasks(spark):
    left = spark.range(40).selectExpr("concat('k', id % 20) k", "id x")
    right = spark.range(40).selectExpr("concat('k', id % 20) k", "id y")
    merged = merge_left(left, right, ["k"])
    assert merged.count() == 80 and tasks(merged) > 3


def test_assignments_are_expanded_by_several_tasks(spark):
    # made-up groups for the test
    groups = spark.range(40).coalesce(1).selectExpr(
        "id object_id", "'SharePointGroup' principal_type", "'t' title", "array('read') levels", "array('Ann', 'Bo') members")
    held = level_holders(groups)
    assert held.count() == 80 and tasks(held) > 3


def test_ranks_are_joined_without_broadcasts(spark):
    ranks = link_rank(spark.createDataFrame([("a",), ("b",)], "node string"), spark.createDataFrame([("a", "b")], "src string, dst string"))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        ranks.explain()
    assert "SortMergeJoin" in plan.getvalue() and "Broadcast" not in plan.getvalue()
