"""Small hand-built inputs, including odd rows, for the column functions and operators."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions.codes import code_eq, composite_code, format_numeric_date, right_chars
from quarry.functions.money import parse_amount, signed_amount
from quarry.functions.web import count_literal, iso_date_prefix, parse_last_edited, strip_each
from quarry.operators.relational import fold_distinct, merge_left, pair_sum_exists
from quarry.operators.sequences import consecutive_steps, first_gap, modal_step, update_tally, winners_with_ties

T0 = dt.datetime(2024, 1, 1)


def test_codes(spark):
    df = spark.createDataFrame([("drv ", "  123456 ", None, "a ", "b")], "a string, b string, c string, d string, e string")
    r = df.select(code_eq("a", F.lit("DRV")).alias("eq"), right_chars("b", 6).alias("r6"),
                  composite_code("d", "c", "e").alias("org"), format_numeric_date(F.lit(20240229)).alias("d1"),
                  format_numeric_date(F.lit(0)).alias("d0"), format_numeric_date(F.lit(19991231), False).alias("bd")
                  ).first()
    assert r.eq is True and r.r6 == "23456 " and r.org == "a--b"
    assert r.d1 == "02/29/2024" and r.d0 is None and r.bd == "12/31"


def test_fold_distinct_keeps_smallest_spelling(spark):
    df = spark.createDataFrame([("Ann ", "x"), ("ann", "X"), ("ANN", "x "), (None, "y"), (None, "Y")], "n string, t string")
    got = sorted(fold_distinct(df).collect(), key=str)
    assert [tuple(r) for r in got] == [("ANN", "x "), (None, "Y")]


def test_parse_amount(spark):
    vals = ["-30.50", "12.5", " 7.00 ", "+4.00", "0", "", "abc", "1,200.00", "1.5e+02", None, "0.125", "-0.125", "\t3 "]
    df = spark.createDataFrame([(v,) for v in vals], "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    assert got == [Decimal("-30.50"), Decimal("12.50"), Decimal("7.00"), Decimal("4.00"), Decimal("0.00"), None, None,
                   None, Decimal("150.00"), None, Decimal("0.13"), Decimal("-0.13"), Decimal("3.00")]


def test_signed_amount_text(spark):
    df = spark.createDataFrame([(Decimal("-30.50"),), (Decimal("100.00"),), (Decimal("0.00"),), (Decimal("0.05"),)],
                               "a decimal(18,2)")
    parts = signed_amount("a")
    got = [tuple(r) for r in df.select(parts["sign"], parts["css_class"], parts["amount_text"]).collect()]
    assert got == [("-", "minus", "-30.5"), ("+", "plus", "+100"), ("+", "plus", "+0"), ("+", "plus", "+0.05")]


def _changes(spark, rows):
    return spark.createDataFrame(rows, "change_id long, account long, op string, entry_id long, text string, "
                                       "amount string, client string, changed_at timestamp_ntz")


def test_pair_sum_target_six(spark):
    df = spark.createDataFrame([(1, 3), (1, 3), (2, 2), (2, 4)], "g long, v long")
    got = {r.g: r.has_pair for r in pair_sum_exists(df, "g", "v", 6).collect()}
    assert got == {1: False, 2: True}


def test_merge_left_matches_pandas(spark):
    import pandas as pd
    left = pd.DataFrame({"k": ["a", None, "b", None, "c"], "x": [1, 2, 3, 4, 5]})
    right = pd.DataFrame({"k": ["a", "a", None, None, "b"], "y": [10, 11, 12, 13, 14]})
    expect = sorted(left.merge(right, on="k", how="left").astype(object).where(lambda d: d.notna(), None)
                    .itertuples(index=False, name=None), key=str)
    got = merge_left(spark.createDataFrame(left.astype(object).where(left.notna(), None), "k string, x long"),
                     spark.createDataFrame(right.astype(object).where(right.notna(), None), "k string, y long"),
                     ["k"], rows_per_task=2)
    rows = sorted([(r.k, r.x, r.y) for r in got.collect()], key=str)
    assert [(k, int(x), None if y is None else int(y)) for k, x, y in expect] == rows


def test_modal_step_and_first_gap(spark):
    df = spark.createDataFrame([(1, v, v) for v in (2, 4, 6, 10)] + [(2, v, v) for v in (1, 2, 4, 5)]
                               + [(3, 7, 1)], "g long, v long, id long")
    steps = consecutive_steps(df, "g", ["v", "id"], "v")
    modes = {r.g: r.mode for r in modal_step(steps).collect()}
    assert modes == {1: 2, 2: 1}
    gaps = {r.g: r.missing for r in first_gap(steps, modal_step(steps)).collect()}
    assert gaps == {1: 8, 2: 3}


def test_winners_with_ties_and_tally(spark):
    races = spark.createDataFrame([(1, "a", 1, 231.0), (1, "b", 2, 240.0), (1, "c", 3, 240.0), (2, "a", 4, 100.0),
                                   (3, "b", 5, None)], "race long, racer string, event_id long, score double")
    w = winners_with_ties(races, "race", "score", 230.0)
    assert sorted(r.event_id for r in w.collect()) == [2, 3]
    tally = spark.createDataFrame([("a", 1), ("b", 2)], "key string, wins long")
    got = {r.key: r.wins for r in update_tally(tally, w).collect()}
    assert got == {"a": 1, "b": 3}


def test_web_functions(spark):
    df = spark.createDataFrame([(" This page was last edited on 5 March 2021, at 07:04", "2020-06-25T04:48:00Z",
                                 "<url><url>x</url>", [" a ", "", "\tb "])],
                               "f string, d string, s string, t array<string>")
    r = df.select(parse_last_edited("f").alias("ts"), iso_date_prefix("d").alias("d"),
                  count_literal("s", "<url>").alias("n"), strip_each("t").alias("t")).first()
    assert r.ts == dt.datetime(2021, 3, 5, 7, 4) and r.d == dt.date(2020, 6, 25) and r.n == 2
    assert r.t == ["a", "", "b"]


def test_steps_do_not_depend_on_buckets(spark):
    vals = [(1, v, v) for v in (2, 4, 6, 10, 11, 13, 20, 21, 22)] + [(2, v, 100 + v) for v in (5, 5, 9, 30)]
    df = spark.createDataFrame(vals, "g long, v long, id long")
    wide = sorted(tuple(r) for r in consecutive_steps(df, "g", ["v", "id"], "v").collect())
    narrow = sorted(tuple(r) for r in consecutive_steps(df, "g", ["v", "id"], "v", bucket_width=3).collect())
    assert wide == narrow and len(wide) == 11


def test_small_operators(spark):
    from quarry.operators.relational import (classify, exclude_listed, filter_codes, filter_with_override,
                                             join_names, page_budget, parameter_grid, require_fields)
    df = spark.createDataFrame([("1", "drv ", "A"), (" 2", "OFF", None), ("3", None, "b")], "id string, c string, t string")
    assert [r.id for r in filter_codes(df, exclude={"c": "DRV"}).collect()] == [" 2"]
    assert sorted(r.id for r in filter_with_override(df, F.col("c") == "OFF", "id", ["3 "]).collect()) == [" 2", "3"]
    assert [r[0] for r in df.select(classify([(F.col("t") == "A", "x"), (F.col("t").isNull(), "y")], "")).collect()] \
        == ["x", "y", ""]
    kept, rejected = require_fields(df, ["c", "t"])
    assert [r.id for r in kept.collect()] == ["1"] and sorted(r.reject_reason for r in rejected.collect()) == ["c", "t"]
    assert [r.id for r in exclude_listed(df, "t", ["a"]).collect()] == [" 2", "3"]
    members = spark.createDataFrame([("g", 2, "Bo"), ("g", 1, "Al"), ("h", 1, "Cy")], "grp string, ord int, name string")
    assert {r.grp: r.names for r in join_names(members, ["grp"], "name", "ord").collect()} == {"g": "Al,Bo", "h": "Cy"}
    grid = parameter_grid(spark.range(2).toDF("a"), spark.range(3).toDF("b"))
    assert grid.count() == 6
    assert [r.id for r in page_budget(spark.range(10), 3, ["id"]).collect()] == [0, 1, 2]


def test_build_request_and_surrogate_id(spark):
    from quarry.functions.money import surrogate_id
    from quarry.functions.web import build_request
    df = spark.createDataFrame([("Ann Lee", "the grail", "src", 3)], "name string, quest string, s string, p long")
    r = df.select(build_request("https://forms.example.org/reply?name={name}&quest={quest}",
                                {"name": F.col("name"), "quest": F.col("quest")}).alias("u"),
                  surrogate_id("s", "p").alias("a"), surrogate_id("s", "p").alias("b")).first()
    assert r.u == "https://forms.example.org/reply?name=Ann%20Lee&quest=the%20grail"
    assert r.a == r.b and len(r.a) == 32


def test_projection_and_set_operators(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    from quarry.operators.relational import append_rows, conform_columns, membership, project, purge_keys
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k long, v string")
    p = project(df, {"#Key": "k", "Value Upper": F.upper("v")}, {"Country": "US"})
    assert p.columns == ["#Key", "Value Upper", "Country"] and p.first()["Country"] == "US"
    conformed = conform_columns(df, StructType([StructField("v", StringType()), StructField("x", StringType())]))
    assert conformed.columns == ["v", "x"] and conformed.where("x is null").count() == 3
    assert append_rows(df, df).count() == 6
    keys = spark.createDataFrame([(2,), (2,), (9,)], "k long")
    assert [r.k for r in purge_keys(df, keys, ["k"]).collect()] == [1]
    assert sorted((r.k, r.found) for r in membership(df.select("k").distinct(), keys, ["k"]).collect()) == \
        [(1, False), (2, True)]
