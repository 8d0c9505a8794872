"""Relational building blocks shared by the reports.

Each operator is a plain function of DataFrames that returns a lazy DataFrame,
so that a whole report is a single plan for Catalyst to optimise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.codes import code_key
from quarry.session import task_count


def project(df: DataFrame, mapping: Mapping[str, object], constants: Mapping[str, object] | None = None) -> DataFrame:
    """Select and rename (``{output: column or expression}``) and add literal columns."""
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def conform_columns(df: DataFrame, schema) -> DataFrame:
    """Keep the schema's columns in order; a column the frame lacks becomes NULL."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def fold_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Whole-row DISTINCT where text compares ignoring case and trailing blanks.

    Rows whose columns are all equal under that rule collapse to one row, the one
    whose values are smallest in code-point order. The grouping uses the
    normalised keys; partial aggregation runs before the shuffle.
    """
    columns = list(columns or df.columns)
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    keys = [(code_key(c) if c in text else F.col(c)).alias(f"__k{i}") for i, c in enumerate(columns)]
    packed = F.struct(*[F.col(c) for c in columns]).alias("__row")
    grouped = df.select(*keys, packed).groupBy(*[f"__k{i}" for i in range(len(columns))]) \
        .agg(F.min("__row").alias("__row"))
    return grouped.select(*[F.col(f"__row.{c}").alias(c) for c in columns])


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on case-folded keys, NULLs first; the raw values break ties."""
    order = []
    for k in keys:
        order.append(code_key(k).asc_nulls_first())
    order += [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order)


def merge_left(left: DataFrame, right: DataFrame, on: Sequence[str], match_nulls: bool = True,
               rows_per_task: int = 250_000) -> DataFrame:
    """A left merge on same-named keys with one key column kept in the output.

    With ``match_nulls`` NULL keys match NULL keys and duplicate keys fan out,
    as a data-frame merge does. A ``__matched`` column tells whether the right
    side found a row.

    A key whose rows multiply to more than ``rows_per_task`` is dealt over as many
    parts as that takes: each of its left rows goes to one part (by a hash of the
    row), its right rows to all of them. Both sides are read twice, for the counts
    and for the join, so save costly inputs first.
    """
    on = list(on)
    r = right.withColumn("__matched", F.lit(True))
    extra = [c for c in r.columns if c not in left.columns]
    out_cols = [*left.columns, *extra]
    keys = [f"__k{i}" for i in range(len(on))]

    def same(one: DataFrame, names: Sequence[str], other: DataFrame) -> Column:
        pairs = [(one[n], other[k]) for n, k in zip(names, keys)]
        return reduce(lambda a, b: a & b, [x.eqNullSafe(y) if match_nulls else x == y for x, y in pairs])

    n_left = left.groupBy(*on).agg(F.count(F.lit(1)).alias("__l"))
    n_right = right.groupBy(*[F.col(n).alias(k) for n, k in zip(on, keys)]).agg(F.count(F.lit(1)).alias("__r"))
    parts = F.ceil(F.col("__l") * F.coalesce("__r", F.lit(1)) / F.lit(rows_per_task))
    # There are at most as many such keys as the result has rows, divided by rows_per_task.
    hot = n_left.join(n_right, same(n_left, on, n_right), "left").where(parts > 1) \
        .select(*[F.col(n).alias(k) for n, k in zip(on, keys)], F.least(parts, F.col("__l")).cast("int").alias("__parts"))

    def dealt(df: DataFrame, part: Column) -> DataFrame:
        return df.join(F.broadcast(hot), same(df, on, hot), "left").withColumn("__part", part).drop("__parts", *keys)

    many = F.coalesce("__parts", F.lit(1))
    # Structs with equal fields are equal, also where both fields are NULL.
    key, tasks = F.struct(*on, "__part"), task_count(left.sparkSession)
    lefts = dealt(left, F.pmod(F.xxhash64(*left.columns), many)).withColumn("__to", key).repartition(tasks, "__to")
    rights = dealt(r if match_nulls else r.dropna(subset=on), F.explode(F.sequence(F.lit(0), many - 1))) \
        .select(key.alias("__from"), *extra).repartition(tasks, "__from")
    return lefts.join(rights, lefts["__to"] == rights["__from"], "left") \
        .select(*out_cols).withColumn("__matched", F.coalesce(F.col("__matched"), F.lit(False)))


def purge_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Remove every row whose key appears in ``keys`` (an anti-join)."""
    return df.join(keys.select(*on).distinct(), list(on), "left_anti")


def membership(probes: DataFrame, values: DataFrame, on: Sequence[str], flag: str = "found") -> DataFrame:
    """Mark each probe row as found or not found among ``values``."""
    hits = values.select(*on).distinct().withColumn(flag, F.lit(True))
    return probes.join(hits, list(on), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def pair_sum_exists(df: DataFrame, by: str, value: str, target, groups: DataFrame | None = None,
                    flag: str = "has_pair") -> DataFrame:
    """Per group: do two unequal values add up to ``target``?

    Two such values are equally far from half the target, on either side of it, so
    rows are grouped by that distance instead of being joined with one another.
    A group with no values is true only when the target is zero.
    """
    apart = F.abs(2 * F.col(value) - F.lit(target))
    found = df.where(F.col(value).isNotNull()).groupBy(F.col(by).alias("g"), apart.alias("apart")) \
        .agg((F.min(value) != F.max(value)).alias("hit")).groupBy("g").agg(F.max("hit").alias("hit"))
    base = (groups if groups is not None else df).select(F.col(by).alias("g")).distinct()
    return base.join(found, "g", "left").select(F.col("g").alias(by), F.coalesce("hit", F.lit(bool(target == 0))).alias(flag))


def append_rows(*dfs: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def scalar_lookup(df: DataFrame, dim: DataFrame, left_keys: Sequence[Column], dim_keys: Sequence[Column],
                  value: Column, name: str, error: str) -> DataFrame:
    """Fetch one value per row from a lookup table, as a scalar subquery does.

    No match gives NULL. Several matching rows (even identical ones) fail the job
    with ``error``; the check is a filter, so it holds whichever columns are read.
    """
    grouped = dim.select(*[k.alias(f"__d{i}") for i, k in enumerate(dim_keys)], value.alias("__v")) \
        .groupBy(*[f"__d{i}" for i in range(len(dim_keys))]) \
        .agg(F.count(F.lit(1)).alias("__n"), F.first("__v").alias("__v"))
    cond = None
    for i, k in enumerate(left_keys):
        term = k == grouped[f"__d{i}"]
        cond = term if cond is None else cond & term
    joined = df.join(grouped, cond, "left")
    single = F.when(F.col("__n") > 1, F.raise_error(F.lit(error)).cast("boolean")).otherwise(F.lit(True))
    return joined.where(single).withColumn(name, F.col("__v").cast("string")).drop(
        "__v", "__n", *[f"__d{i}" for i in range(len(dim_keys))])


def filter_codes(df: DataFrame, include: Mapping[str, object] | None = None,
                 exclude: Mapping[str, object] | None = None) -> DataFrame:
    """Keep rows whose codes equal (or are in) ``include`` and differ from (or are not
    in) ``exclude``, comparing ignoring case and trailing blanks. NULL codes fail
    both kinds of test, as ``=``, ``<>``, ``IN`` and ``NOT IN`` do in SQL."""
    from quarry.functions.codes import code_in

    cond = F.lit(True)
    for c, v in (include or {}).items():
        cond = cond & code_in(c, [v] if isinstance(v, str) else v)
    for c, v in (exclude or {}).items():
        cond = cond & ~code_in(c, [v] if isinstance(v, str) else v)
    return df.where(cond)


def filter_with_override(df: DataFrame, rule: Column, key: str, allow) -> DataFrame:
    """Keep rows that pass ``rule`` or whose trimmed ``key`` is on the ``allow`` list
    (a list of ids, or a DataFrame with a ``key`` column joined as a semi-join)."""
    from quarry.functions.codes import trimmed_in

    if isinstance(allow, DataFrame):
        keys = allow.select(F.trim(F.col(key)).alias("__allow")).distinct().withColumn("__on", F.lit(True))
        joined = df.join(keys, F.trim(df[key]) == keys["__allow"], "left")
        return joined.where(F.coalesce(F.col("__on"), F.lit(False)) | rule).drop("__allow", "__on")
    return df.where(trimmed_in(key, allow) | rule)


def classify(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """The value of the first rule whose condition holds, else ``default``."""
    out = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)


def require_fields(df: DataFrame, cols: Sequence[str], trim: bool = False,
                   reason: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, rejected). A field fails when NULL or empty (with ``trim``,
    also when only whitespace); the rejected rows name their first failing field."""
    from quarry.functions.money import strip_ws

    why = None
    for c in cols:
        v = strip_ws(c) if trim else F.col(c)
        bad = F.col(c).isNull() | (v == "")
        why = F.when(bad, F.lit(c)) if why is None else why.when(bad, F.lit(c))
    marked = df.withColumn(reason, why)
    return marked.where(F.col(reason).isNull()).drop(reason), marked.where(F.col(reason).isNotNull())


def exclude_listed(df: DataFrame, col: str, names: Sequence[str], hidden: str | None = None) -> DataFrame:
    """Drop rows whose ``col`` is on a deny list (case ignored) and, with ``hidden``,
    rows whose flag column is true. A NULL name is not on the list."""
    cond = ~F.coalesce(F.lower(F.col(col)).isin([n.lower() for n in names]), F.lit(False))
    if hidden is not None:
        cond = cond & ~F.col(hidden)
    return df.where(cond)


def left_lookup(df: DataFrame, dim: DataFrame, keys: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Left join on a composite key of (left, right) column pairs; duplicates fan out."""
    cond = reduce(lambda a, b: a & b, [lc == rc for lc, rc in keys])
    return df.join(dim, cond, "left")


def join_current(df: DataFrame, dim: DataFrame, keys: Sequence[tuple[Column, Column]], expiry: str = "expiry",
                 current=99999999, where: Column | None = None) -> DataFrame:
    """Left join to the current rows of ``dim`` (``expiry`` equal to the current marker,
    plus an optional filter); unmatched left rows survive. The filter is applied
    to ``dim`` before the join, so it reaches the scan."""
    d = dim.where(F.col(expiry) == current)
    if where is not None:
        d = d.where(where)
    return left_lookup(df, d, keys)


def join_computed_key(df: DataFrame, dim: DataFrame, keys: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Left join where some left keys are computed expressions (for example a company
    code with a leading zero bridging two systems); each pair compares as SQL does."""
    return left_lookup(df, dim, keys)


def parameter_grid(*dims: DataFrame) -> DataFrame:
    """Every combination of small parameter lists (years by months, names by quests).

    Each list is a literal-sized parameter, so the product is bounded by the
    parameters and never by the data."""
    return reduce(lambda a, b: a.crossJoin(F.broadcast(b)), dims)


def join_names(df: DataFrame, by: Sequence[str], col: str, order: str | None = None, sep: str = ",",
               name: str = "names") -> DataFrame:
    """Comma-join each group's values in ``order`` (or by value when there is none)."""
    key = F.col(order) if order is not None else F.col(col)
    packed = F.sort_array(F.collect_list(F.struct(key.alias("k"), F.col(col).alias("v"))))
    return df.groupBy(*by).agg(F.array_join(F.transform(packed, lambda x: x["v"]), sep).alias(name))


def page_budget(df: DataFrame, n: int, order: Sequence[str] = ("depth", "url")) -> DataFrame:
    """The first ``n`` rows in ``order``: a crawl's page budget (a top-k, so the limit is the feature)."""
    return df.orderBy(*order).limit(n)
