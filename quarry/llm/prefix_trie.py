"""The trie of all conversations: which beginnings they share, and what caching those would save.

A node is a distinct sequence of first turns. Most conversations soon differ from all others, and from there on their
nodes are known without looking further. A count-min sketch of the digests of all prefixes finds these tails: a prefix
whose estimate is one belongs to one conversation. Only prefixes that may be shared are shuffled and grouped exactly,
so a wrong estimate costs time but changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import mix
from quarry.sources.tables import materialize

#: Hash rows of the sketch, and the most cells of a row: 16 MB as bits. With more prefixes than that the sketch
#: proves fewer tails, and more prefixes are shuffled.
ROWS, MOST_CELLS = 3, 1 << 27
#: Cells whose counts are merged in one group.
BLOCK = 1 << 16
#: Prefixes that a task counts before it passes them on.
HELD = 1 << 20
#: Ids of conversations that end at one node are joined in ranges of so many.
IDS = 4096
DIGEST = 16


def _length(text: bytes) -> bytes:
    return len(text).to_bytes(8, "little")


def prefix_digests(turns: list[dict] | None) -> tuple[bytes, list[int]]:
    """Digests of all prefixes, the empty one first, and the bytes of the text that each adds."""
    state = hashlib.blake2b(digest_size=DIGEST)
    digests, sizes = [state.digest()], [0]
    for turn in turns or ():
        role, text = (((turn or {}).get(name) or "").encode("utf-8", "surrogatepass") for name in ("role", "text"))
        state.update(_length(role) + role + _length(text) + text)
        digests.append(state.digest())
        sizes.append(len(text))
    return b"".join(digests), sizes


def sketch_cells(digests: np.ndarray, cells: int) -> np.ndarray:
    """Cells of each digest, one in each row of the sketch; the rows follow one another."""
    low, high = digests.view(np.uint64).reshape(-1, 2).T
    return np.stack([(mix(low + np.uint64(row) * high) % np.uint64(cells)).astype(np.int64) + row * cells for row in range(ROWS)], 1)


def _paths(conversations: DataFrame) -> DataFrame:
    """``row``, ``conv_id``, ``digests`` (joined) and ``sizes`` of all prefixes of each conversation."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes = zip(*map(prefix_digests, batch.column(1).to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.list_(pa.int64()))],
                                             names=["conv_id", "digests", "sizes"])

    paths = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turns") \
        .mapInArrow(run, "conv_id long, digests binary, sizes array<long>")
    return materialize(paths.withColumn("row", F.monotonically_increasing_id()), "paths")


def single_cells(paths: DataFrame, cells: int) -> np.ndarray:
    """Bits of the sketch's cells that exactly one prefix fell into."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            found, times = np.unique(sketch_cells(np.frombuffer(b"".join(held), np.uint8), cells), return_counts=True)
            blocks, first = np.unique(found // BLOCK, return_index=True)
            parts = [np.split(x, first[1:]) for x in ((found % BLOCK).astype(np.uint16), times == 1)]
            return pa.RecordBatch.from_arrays([pa.array(blocks), *[pa.array([x.tobytes() for x in part], pa.binary()) for part in parts]],
                                              names=["block", "cells", "once"])

        for batch in batches:
            for digests in batch.column(0).to_pylist():
                held.append(digests)
                size += len(digests) // DIGEST
                if size > HELD:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(BLOCK, np.uint8)
        for part in parts:
            for found, once in zip(part.column("cells").to_pylist(), part.column("once").to_pylist()):
                at = np.frombuffer(found, np.uint16)
                times[at] = np.minimum(times[at] + 2 - np.frombuffer(once, bool), 2)
        yield pa.RecordBatch.from_arrays([key[0].cast(pa.int64()) if isinstance(key[0], pa.Array) else pa.array([key[0].as_py()], pa.int64()),
                                          pa.array([np.packbits(times == 1).tobytes()], pa.binary())], names=["block", "single"])

    out = np.zeros(-(-ROWS * cells // BLOCK) * BLOCK // 8, np.uint8)
    merged = paths.select("digests").mapInArrow(count, "block long, cells binary, once binary") \
        .groupBy("block").applyInArrow(merge, "block long, single binary")
    for row in merged.toLocalIterator():
        out[row.block * BLOCK // 8:(row.block + 1) * BLOCK // 8] = np.frombuffer(row.single, np.uint8)
    return out


def _screened(paths: DataFrame) -> DataFrame:
    """Add ``shared``: the depth of the last prefix that other conversations may have too."""
    prefixes = paths.agg(F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()[0]
    cells = min(MOST_CELLS, 1 << max(10, (4 * prefixes).bit_length()))
    single = paths.sparkSession.sparkContext.broadcast(single_cells(paths, cells))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column(1).to_pylist()
            at = sketch_cells(np.frombuffer(b"".join(digests), np.uint8), cells)
            alone = (single.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).any(1)
            ends = np.cumsum([len(x) // DIGEST for x in digests])
            # the root is always grouped; after the first prefix that is alone, all are
            shared = [int(np.argmax(own)) if own.any() else len(own) for own in (x[1:] for x in np.split(alone, ends[:-1]))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared, pa.int32())], names=[*batch.schema.names, "shared"])

    columns = ["conv_id", "digests", "sizes", "row"]
    return paths.select(columns).mapInArrow(run, "conv_id long, digests binary, sizes array<long>, row long, shared int")


def _end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of the ids of conversations that end there.

    Ids are sorted and joined range by range; the hash then reads one node's ranges in order, without holding them.
    """
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("range")) \
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own == node:
                    state.update(b"," + ids.encode())
                else:
                    if node is not None:
                        out.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256(ids.encode())
            yield _hashes(out)
        yield _hashes([(node, state.hexdigest())] if node is not None else [])

    return ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids") \
        .mapInArrow(run, "node binary, ends_sha256 string")


def _hashes(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["node", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of ``conversations``, which has ``conv_id`` and ``turns`` (structs of role and text).

    Returns per node ``conv_id`` (the smallest member, so that it names the node with ``depth``), ``parent_conv_id``
    (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes below it, itself
    included), ``saved_tokens`` (over the nodes from here on, the bytes of the last text for every member but one) and
    ``ends_sha256`` (digest of the sorted ids of members without further turns, joined by commas).

    Null turns, roles and texts count as empty, and null ``turns`` as none. Rows without an id take no part; each other
    row is a conversation of its own, so ids should be unique. More columns are ignored. Without rows there is no node.
    """
    paths = materialize(_screened(_paths(conversations)), "screened")
    digest = "substring(digests, 16 * int({}) + 1, 16)"
    length = F.size("sizes") - 1
    prefixes = paths.select("row", "conv_id", "digests", "sizes", "shared", length.alias("length"),
                            F.explode(F.expr("sequence(0, shared)")).alias("depth")) \
        .select("row", "conv_id", "depth", F.expr(digest.format("depth")).alias("node"),
                F.when(F.col("depth") > 0, F.expr(digest.format("depth - 1"))).alias("parent"),
                F.expr("sizes[depth]").alias("bytes"), "length", "shared")
    nodes = materialize(prefixes.groupBy("node").agg(
        F.min(F.struct("conv_id", "row")).alias("first"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.count_if(F.expr("length > shared")).alias("tails"),
        F.count_if(F.expr("length > shared and depth = shared")).alias("tail_children"),
        F.count_if(F.expr("length > depth")).alias("going_on")), "nodes")

    # What a node adds to its ancestors goes up the path of its first member, summed from the end.
    own = nodes.select("first.row", "depth", F.lit(None).cast("binary").alias("node"),
                       F.expr("(n_convs - 1) * bytes").alias("saved"), F.expr("bigint(going_on = 0)").alias("leaves"))
    none = F.lit(0).cast("long")
    after = Window.partitionBy("row").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = own.union(prefixes.select("row", "depth", "node", none, none)) \
        .select("node", F.sum("saved").over(after).alias("saved"), F.sum("leaves").over(after).alias("leaves")) \
        .where("node is not null and (saved > 0 or leaves > 0)")
    facts = sums.select("node", "saved", "leaves", none.alias("children"), F.lit(None).cast("string").alias("ends_sha256")) \
        .union(nodes.where("parent is not null").select("parent", none, none, F.lit(1).cast("long"), F.lit(None).cast("string"))) \
        .union(_end_digests(prefixes.where("depth = length").select("node", "conv_id")).select("node", none, none, none, "ends_sha256")) \
        .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("saved", "leaves", "children")], F.max("ends_sha256").alias("ends_sha256"))
    names = nodes.select(F.col("node").alias("parent"), F.col("first.conv_id").alias("parent_conv_id"))
    nothing = F.sha2(F.lit(""), 256)
    grouped = nodes.join(facts, "node", "left").fillna(0, ["saved", "leaves", "children"]).join(names, "parent", "left").select(
        "first.conv_id", "depth", "parent_conv_id", "n_convs", (F.col("children") + F.col("tail_children")).alias("n_children"),
        (F.col("leaves") + F.col("tails")).alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))

    # Tails: nodes of one conversation each. Only the first one's parent may have another name.
    one = F.lit(1).cast("long")
    tails = paths.where(length > F.col("shared")).select("conv_id", length.alias("length"), "shared",
                                                          F.expr(digest.format("shared")).alias("parent"))

    def tail(parent: str) -> list:
        last = F.col("depth") == F.col("length")
        return ["conv_id", "depth", parent, one.alias("n_convs"), F.when(last, 0).otherwise(1).alias("n_children"),
                one.alias("n_leaves"), none.alias("saved_tokens"), F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing)]

    first = tails.withColumn("depth", F.col("shared") + 1).join(names, "parent").select(*tail("parent_conv_id"))
    rest = tails.where("length > shared + 1").withColumn("depth", F.explode(F.expr("sequence(shared + 2, length)"))) \
        .withColumn("own", F.col("conv_id")).select(*tail("own"))
    whole = grouped.union(first).union(rest)
    return whole.select(*[F.col(c) if c == "ends_sha256" else F.col(c).cast("long") for c in whole.columns])
