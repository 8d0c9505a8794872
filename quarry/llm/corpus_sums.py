"""Sums over the tokens of each document of values that belong to the corpus's distinct tokens.

The most frequent tokens and their values are a small table that every task gets; it covers most
occurrences. Only a document's rarer tokens are joined to the table of all tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens in the table that every task gets.
FREQUENT = 200_000


def frequent(tokens: DataFrame, value: str, limit: int = FREQUENT) -> dict:
    """Values of at most ``limit`` tokens, the most frequent first.

    ``tokens`` has ``token``, ``n`` (occurrences) and the value. The least ``n`` comes from a histogram of
    rounded logarithms, so that only the chosen rows reach the driver.
    """
    step = F.floor(F.log(F.col("n")) * 64)
    least, total = None, 0
    for row in tokens.groupBy(step.alias("step")).agg(F.count("*").alias("many")).orderBy(F.desc("step")).collect():
        total += row.many
        if total > limit:
            break
        least = row.step
    if least is None:
        return {}
    rows = tokens.where(step >= least).select("token", "n", F.col(value).alias("value")).toPandas() \
        .sort_values(["n", "token"], ascending=[False, True])
    return dict(zip(rows["token"].tolist(), rows["value"].tolist()))


def add_rare(documents: DataFrame, tokens: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Complete the sums of documents by their rare tokens.

    ``documents`` has a unique ``row``, ``rare`` (array of structs of ``token`` and ``times``) and partial sums
    under the keys of ``sums``; the values there are expressions over ``times`` and the columns of ``tokens``.
    Tokens that the table lacks add nothing. All other columns stay.
    """
    kept = [c for c in documents.columns if c not in ("rare", *sums)]
    own = documents.select("row", *[c for c in kept if c != "row"], *sums)
    rare = documents.select("row", F.explode("rare").alias("r")).select("row", "r.token", "r.times")
    found = rare.join(tokens, "token").select(
        "row", *[F.lit(None).cast(own.schema[c].dataType).alias(c) for c in kept if c != "row"],
        *[F.expr(e).cast(own.schema[c].dataType).alias(c) for c, e in sums.items()])
    return own.union(found).groupBy("row").agg(*[F.max(c).alias(c) for c in kept if c != "row"],
                                   *[F.sum(c).alias(c) for c in sums]).drop("row")
