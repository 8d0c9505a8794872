"""Exact search for the highest inner products on a bit-sliced index.

Every attribute of a block of vectors is kept as one bitmap per binary digit, with a bit for each vector. A query
adds the digits of its products for all vectors at once, by bitmap arithmetic. The best rows are then read off the
digits of the sums, from the most significant one down; rows that tie at the end are ordered by their id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import materialize, scan_table

#: Vectors of one index block. Large ones cost least, as each step of the bitmap arithmetic covers a whole block.
BLOCK = 65_536
#: Queries that one task runs on a block: a share of all, so that several tasks search it, within these bounds. The
#: vectors are copied once for each share.
SHARES, LEAST_QUERIES, MOST_QUERIES = 16, 256, 65_536


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that are null or hold a null or non-finite one."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.coalesce(whole, F.lit(False)), numbers)


class SlicedBlock:
    """Bitmaps of the digits of every attribute, lifted by its smallest value so that no digit is a sign."""

    def __init__(self, matrix: np.ndarray):
        self.rows = len(matrix)
        low = matrix.min(0)
        lifted = (matrix - low).astype(np.uint64)
        width = -(-self.rows // 64) * 8
        self.slices = []
        for column in lifted.T:
            digits = np.arange(int(column.max()).bit_length(), dtype=np.uint64)[:, None]
            packed = np.zeros((len(digits), width), np.uint8)
            bits = np.packbits((column >> digits & np.uint64(1)).astype(np.uint8), axis=1, bitorder="little")
            packed[:, :bits.shape[1]] = bits
            self.slices.append(packed.view(np.uint64))
        self.all = np.zeros(width, np.uint8)
        self.all[:-(-self.rows // 8)] = np.packbits(np.ones(self.rows, np.uint8), bitorder="little")
        self.all = self.all.view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Digits, least significant first, of all inner products plus a constant that depends on the query."""
        columns: list[list[np.ndarray]] = [[] for _ in range(130)]
        for weight, digits in zip(query.tolist(), self.slices):
            for place in range(abs(weight).bit_length()):
                if abs(weight) >> place & 1:  # a negative weight adds the complement: a constant less the product
                    for k, digit in enumerate(digits):
                        columns[place + k].append(digit if weight > 0 else digit ^ self.all)
        out = []
        for place, column in enumerate(columns):
            while len(column) > 2:  # three bitmaps become a sum here and a carry one digit up
                a, b, c = column.pop(), column.pop(), column.pop()
                half = a ^ b
                column.insert(0, half ^ c)
                columns[place + 1].append((a & b) | (half & c))
            if len(column) == 2:
                a, b = column
                columns[place + 1].append(a & b)
                column[:] = [a ^ b]
            out.append(column[0] if column else np.zeros_like(self.all))
        while out and not out[-1].any():
            out.pop()
        return out

    def best(self, query: np.ndarray, count: int, usable: np.ndarray) -> np.ndarray:
        """Rows of the ``count`` highest products among the usable ones, and all that tie with the last."""
        chosen, open_rows = np.zeros_like(self.all), usable.copy()
        for digit in reversed(self.sums(query)):
            high = open_rows & digit
            found = int(np.bitwise_count(high).sum())
            if found >= count:
                open_rows = high
            else:
                chosen |= high
                count -= found
                open_rows &= ~digit
        return np.flatnonzero(np.unpackbits((chosen | open_rows).view(np.uint8), bitorder="little"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of this width; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    sizes, values = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _search(count: int):
    def run(key: tuple, rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if rows.num_rows and queries.num_rows:
            rows = rows.sort_by("vec_id")
            ids = rows["vec_id"].to_numpy()
            width = max(pc.max(pc.list_value_length(table["vector"])).as_py() for table in (rows, queries))
            matrix, wanted = _matrix(rows["vector"], width), _matrix(queries["vector"], width)
            if width and width * float(np.abs(matrix.astype(float)).max()) * float(np.abs(wanted.astype(float)).max()) >= 2.0 ** 61:
                raise OverflowError("inner products of these vectors do not fit into 64 bits")
            block = SlicedBlock(matrix) if width else None
            for query_id, query in zip(queries["vec_id"].to_pylist(), wanted):
                usable = block.all.copy() if block else None
                a, b = np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right")
                for row in range(a, b) if block else ():  # not itself
                    usable[row >> 6] &= ~np.uint64(1 << (row & 63))
                found = block.best(query, count, usable) if block else np.concatenate((np.arange(a), np.arange(b, len(ids))))[:count]
                scores = matrix[found] @ query
                order = np.lexsort((ids[found], -scores))[:count]
                out += zip([query_id] * len(order), ids[found[order]].tolist(), scores[order].tolist())
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*out) if out else ((), (), ()))], names=["query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the highest inner products for each row of ``queries``.

    Both have ``vec_id`` and ``vector``, an array of integers; more columns are ignored. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a query never finds rows
    with its own id. Null ids and vectors take no part; shorter vectors count as ending in zeros. A query or vector
    that is repeated counts once for each distinct value. The search fails if products could exceed 64 bits.
    Queries are copied to all index blocks, and the blocks to a few groups of queries, whose number is bounded up to
    a million queries.
    """
    valid = "vec_id is not null and vector is not null"
    vectors = materialize(vectors.where(valid).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).distinct(), "vectors")
    queries = materialize(queries.where(valid).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).distinct(), "queries")
    asked = queries.count()
    share = min(MOST_QUERIES, max(LEAST_QUERIES, -(-asked // SHARES)))
    blocks, groups = -(-vectors.count() // BLOCK) or 1, -(-asked // share) or 1

    def spread(rows: DataFrame, own: str, n: int, other: str, times: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(n)).cast("int")
        return rows.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(times - 1))))

    left = spread(vectors, "block", blocks, "group", groups).groupBy("block", "group")
    right = spread(queries, "group", groups, "block", blocks).groupBy("block", "group")
    found = left.cogroup(right).applyInArrow(_search(count), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """The five nearest of all embeddings to each one whose id is divisible by ``every``."""
    vectors = scan_table(spark, root, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % every == 0))
