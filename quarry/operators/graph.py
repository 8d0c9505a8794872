"""Graph walks expressed as rounds of joins.

Each round is a distributed join of the current frontier with the edge table
and an anti-join against the levels reached so far. Each new level is written as
a table in the shared checkpoint folder and read back, which cuts its lineage;
only its row count reaches the driver. Levels are kept as
separate checkpointed frames, so the union of everything reached is a union of
small scans rather than a plan that grows with every round.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import materialize


def _cut(df: DataFrame, checkpoint: bool) -> DataFrame:
    """Materialise ``df`` once and cut its lineage (see :func:`_cut_count`)."""
    return _cut_count(df, checkpoint)[0]


def _cut_count(df: DataFrame, checkpoint: bool = True) -> tuple[DataFrame, int]:
    """Write ``df`` as a table in the shared checkpoint folder and read it back, with its row count.

    The write runs once under adaptive execution (so small levels use few
    tasks), the read-back has no lineage to recompute after a lost executor,
    and the count comes from parquet footers. With ``checkpoint`` false the
    frame is only cached (for small inputs and tests).
    """
    spark = df.sparkSession
    if not checkpoint:
        df = df.persist()
        return df, df.count()
    out = materialize(df, "level")
    return out, out.count()


def _union(levels: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), levels)


def transitive_ancestors(starts: DataFrame, edges: DataFrame, node: Sequence[str], parent: Sequence[str],
                         checkpoint: bool = True, max_depth: int | None = None) -> DataFrame:
    """All ancestors of each start node with the smallest number of edges.

    ``edges`` holds ``node + parent`` columns (child to parent). A start node is
    never its own ancestor; a walk stops where an ancestor repeats (cycles end).
    Output: ``node + parent + depth``.
    """
    node, parent = list(node), list(parent)
    cur = [f"__c{i}" for i in range(len(node))]
    e = _cut(edges.select(*[F.col(n).alias(c) for n, c in zip(node, cur)], *parent).distinct(), checkpoint)
    not_self = reduce(lambda a, b: a | b, [F.col(n) != F.col(p) for n, p in zip(node, parent)])

    s = starts.select(*node).distinct()
    first = s.join(e, [s[n] == e[c] for n, c in zip(node, cur)], "inner").select(*node, *parent) \
        .where(not_self).distinct().withColumn("depth", F.lit(1))
    frontier, n = _cut_count(first, checkpoint)
    levels = [frontier]
    depth = 1
    while n and (max_depth is None or depth < max_depth):
        step = frontier.select(*node, *[F.col(p).alias(c) for p, c in zip(parent, cur)]) \
            .join(e, cur, "inner").select(*node, *parent).where(not_self).distinct()
        new = step.join(_union(levels).select(*node, *parent), node + parent, "left_anti") \
            .withColumn("depth", F.lit(depth + 1))
        frontier, n = _cut_count(new, checkpoint)
        if n:
            levels.append(frontier)
        depth += 1
    return _union(levels).withColumn("depth", F.col("depth").cast("int"))


def breadth_first(seeds: DataFrame, edges: DataFrame, max_depth: int | None = None, checkpoint: bool = True,
                  stop_when=None, edges_ready: bool = False) -> DataFrame:
    """Minimum depth of every node reachable from ``seeds`` over ``edges(src, dst)``.

    ``seeds`` has a ``node`` column (depth 0). ``stop_when`` is an optional
    predicate on the reached frame that ends the walk early once deeper levels
    cannot change the answer. The edges are materialised once (they may come
    from parsing pages) unless ``edges_ready`` says they already are. ``edges`` can
    also be a function that returns the edges of a level's nodes, and perhaps some more.
    """
    if not edges_ready and not callable(edges):
        edges = _cut(edges.select("src", "dst"), checkpoint)
    frontier, n = _cut_count(seeds.select("node").distinct().withColumn("depth", F.lit(0)), checkpoint)
    levels = [frontier]
    depth = 0
    while n and (max_depth is None or depth < max_depth):
        if stop_when is not None and stop_when(_union(levels)):
            break
        onward = edges(frontier) if callable(edges) else edges
        new = frontier.select(F.col("node").alias("src")).join(onward, "src", "inner") \
            .select(F.col("dst").alias("node")).distinct() \
            .join(_union(levels).select("node"), "node", "left_anti").withColumn("depth", F.lit(depth + 1))
        frontier, n = _cut_count(new, checkpoint)
        if n:
            levels.append(frontier)
        depth += 1
    return _union(levels).withColumn("depth", F.col("depth").cast("int"))


def descendants(nodes: DataFrame, starts: DataFrame, descend_if=None, checkpoint: bool = True,
                max_depth: int | None = None) -> DataFrame:
    """Every node below the start nodes, following ``parent_id`` links downward.

    ``nodes`` has ``id`` and ``parent_id``; ``starts`` has ``id`` and any extra
    columns to carry down (for example the start's own id under another name).
    A node failing ``descend_if`` (a Column predicate over ``nodes``) is dropped
    together with its whole subtree. Output: the node columns, the carried
    columns and ``depth`` (1 for children of a start).
    """
    carried = [c for c in starts.columns if c != "id"]
    eligible = nodes if descend_if is None else nodes.where(descend_if)
    frontier = starts
    levels = []
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        step = eligible.join(frontier.select(F.col("id").alias("parent_id"), *carried), "parent_id", "inner") \
            .withColumn("depth", F.lit(depth))
        step, n = _cut_count(step, checkpoint)
        if not n:
            break
        levels.append(step)
        frontier = step.select("id", *carried)
    if not levels:
        return eligible.where(F.lit(False)).select(
            *eligible.columns, *[F.lit(None).cast(starts.schema[c].dataType).alias(c) for c in carried],
            F.lit(0).alias("depth"))
    return _union(levels)
