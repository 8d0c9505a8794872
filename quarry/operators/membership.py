"""A quick test whether a value may be among many others, for use before costly work on a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of a Bloom filter for each value, and the most it may have. The filter travels with the plan, as a byte a slot.
SLOTS, MOST_SLOTS = 16, 1 << 22
HASHES = 3


def _slot(value: Column, number: int, slots: int) -> Column:
    return F.pmod(F.xxhash64(value, F.lit(number)), F.lit(slots)).cast("int")


def may_be_among(value: str, keys: DataFrame, key: str) -> Column:
    """False only where column ``value`` is not in column ``key`` of ``keys``.

    About 1 in 200 other values pass, more once ``keys`` has over 260,000 rows; an exact join has to follow.
    A null value gives false.
    """
    slots = int(min(MOST_SLOTS, max(64, SLOTS * keys.count())))
    taken = bytearray(slots)
    for row in keys.select(F.explode(F.array(*[_slot(F.col(key), i, slots) for i in range(HASHES)])).alias("slot")).distinct().toLocalIterator():
        taken[row.slot] = 1
    table, yes = F.lit(bytes(taken)), F.lit(b"\x01")
    out = F.col(value).isNotNull()
    for number in range(HASHES):
        out = out & (F.substring(table, _slot(F.col(value), number, slots) + 1, F.lit(1)) == yes)
    return out
