"""Rank the nodes of a graph by the links that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import materialize


def link_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.004,
              rounds: int = 5) -> DataFrame:
    """``node``, ``in_links``, ``out_links`` and ``rank`` of each node; ranks add up to 1.

    A node passes the share ``damping`` of its rank on over its links, in equal parts, or to all nodes if it has none;
    the rest is dealt to all nodes. ``nodes`` has distinct ``node``s and ``links`` distinct pairs ``src`` and ``dst`` of them.

    What all nodes get alike only scales the ranks. So each starts with weight 1, weights are summed along links until
    they stand, and are then divided by their total. Weights only grow. If no weight grew by more than q times its
    growth over the rounds before, it can grow by q / (1 - q) times the last growth at most, which bounds every error.
    Each pass is one job of ``rounds`` rounds and leaves a table, so that a lost executor costs one pass at most.
    Joins merge sorted rows: broadcasts would send the graph through the driver in every round.
    """
    nodes = materialize(nodes.select("node"), "rank-nodes")
    links = materialize(links.select("src", "dst"), "rank-links")
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("out_links"))
    shares = materialize(links.join(out.hint("merge"), "src").select("src", "dst", (F.lit(damping) / F.col("out_links")).alias("share")), "rank-shares")
    one = nodes.select("node", F.lit(1.0).alias("weight"))
    state, first = one.withColumn("growth", F.lit(None).cast("double")), True
    while True:
        new = state.select("node", "weight")
        for _ in range(rounds):
            passed = new.join(shares.hint("merge"), new.node == shares.src).select(F.col("dst").alias("node"), (F.col("weight") * F.col("share")).alias("weight"))
            new = passed.unionByName(one).groupBy("node").agg(F.sum("weight").alias("weight"))
        old = state.select("node", F.col("weight").alias("old"), F.col("growth").alias("earlier"))
        state = materialize(new.join(old.hint("merge"), "node").select("node", "weight", F.greatest(F.col("weight") - F.col("old"), F.lit(0.0)).alias("growth"), "earlier"), "ranks")
        # Growth below the precision of the sums is none.
        grown = F.when(F.col("growth") > 1e-12 * F.col("weight"), F.col("growth"))
        seen = state.agg(F.max(grown / F.col("weight")).alias("growth"), F.max(grown / F.nullif("earlier", F.lit(0.0))).alias("ratio"),
                         F.sum("weight").alias("total")).first()
        if not seen.growth or (not first and seen.ratio < 1 and seen.ratio / (1 - seen.ratio) * seen.growth <= tolerance):
            break
        first = False
    into = links.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_links"))
    return state.join(into.hint("merge"), "node", "left").join(out.withColumnRenamed("src", "node").hint("merge"), "node", "left").select(
        "node", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("in_links", "out_links")],
        (F.col("weight") / F.lit(seen.total)).alias("rank"))
