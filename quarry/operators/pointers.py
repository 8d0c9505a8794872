"""Walks over links of which every node has at most one, such as "replaces" or "requires".

Following the links one by one takes as many rounds of joins as the longest chain has links. Here every round also
joins the links with themselves, so that each then spans twice as many steps and the number of rounds is the
logarithm of that length. Cycles end, as nothing new is found in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import materialize


def _twice(links: DataFrame) -> DataFrame:
    """Links that span two of the given ones."""
    return links.join(links.select(F.col("node").alias("next"), F.col("next").alias("after")), "next") \
        .select("node", F.col("after").alias("next"))


def reached_from(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Every ``node`` that some start leads to over one or more links, with the smallest and largest such start.

    ``starts`` has ``node``; ``links`` has ``node`` and ``next``, with each node once. Returns ``node``, ``first``
    and ``last``; if both are the node itself, only a cycle leads to it.
    """
    links = materialize(links.select("node", "next"), "links")
    found = starts.select("node").join(links, "node").select(
        F.col("next").alias("node"), F.col("node").alias("first"), F.col("node").alias("last"))
    sign = None
    while True:
        found = materialize(found.groupBy("node").agg(F.min("first").alias("first"), F.max("last").alias("last")), "reached")
        now = found.agg(F.count("*"), F.sum(F.xxhash64("node", "first", "last").cast("decimal(38,0)"))).first()
        if now == sign:
            return found
        sign = now
        found = found.union(found.join(links, "node").select("next", "first", "last"))
        links = materialize(_twice(links), "links")


def steps_from(starts: DataFrame, links: DataFrame) -> DataFrame:
    """``start``, ``node`` and the fewest ``steps`` for every node that each start leads to over one or more links.

    The arguments are those of :func:`reached_from`; the result has a row for each pair.
    """
    links = materialize(links.select("node", "next"), "links")
    found = starts.select(F.col("node").alias("start"), "node").join(links, "node") \
        .select("start", F.col("next").alias("node"), F.lit(1).alias("steps"))
    pairs, span = None, 1
    while True:
        found = materialize(found.groupBy("start", "node").agg(F.min("steps").alias("steps")), "steps")
        now = found.count()
        if now == pairs:
            return found
        pairs = now
        found = found.union(found.join(links, "node").select("start", "next", F.col("steps") + span))
        links, span = materialize(_twice(links), "links"), 2 * span
