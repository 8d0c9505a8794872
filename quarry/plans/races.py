"""Race results: winners per race with ties kept, and a running win tally kept in a text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import materialize
from quarry.operators.sequences import update_tally, winners_with_ties
from quarry.sources.text import read_text, write_text

WIN_THRESHOLD = 5.0


def race_winners(races: DataFrame, threshold: float = WIN_THRESHOLD) -> DataFrame:
    """Every racer at its race's top score when that score beats ``threshold``; NULL scores never win."""
    return winners_with_ties(races, "race", "score", threshold).select("race", "racer", "event_id", "score")


def read_tally(spark: SparkSession, path: str) -> DataFrame:
    """A tally text file of lines 'key wins'."""
    t = read_text(spark, path, fields=["key", "wins"])
    return t.select("key", F.col("wins").cast("bigint").alias("wins"))


def update_tally_file(spark: SparkSession, path: str, winners: DataFrame) -> DataFrame:
    """Add the winners' wins to the tally file at ``path`` and overwrite it with lines 'key wins'.

    The new tally is materialised first, so the overwrite does not read the
    file it replaces.
    """
    new = materialize(update_tally(read_tally(spark, path), winners), "tally")
    write_text(new.select(F.concat_ws(" ", "key", F.col("wins").cast("string")).alias("value")), path, "overwrite")
    return new
