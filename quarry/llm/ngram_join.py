"""Documents whose sets of word n-grams are nearly equal, found without comparing all pairs.

The sets are joined by partitioning the universe. Every n-gram belongs to one of a few segments, by its
hash, so a set falls into as many parts. Two sets of Jaccard similarity ``t`` or more differ in few
n-grams: with more segments than differences, some part is equal in both; and a part that is also
indexed with each one of its n-grams left out finds parts that differ by one, which counts as two
segments. Sets are indexed by size band. For each band, :func:`allocation` takes the cheapest number of
segments with and without left-out n-grams; for each set, the parts with the fewest n-grams, which many
sets have in common, are not searched for when the others suffice. Sets that share a part are then
compared exactly, on all their n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.words import mix, text_bytes, word_codes
from quarry.sources.tables import materialize, scan_table

WORDS, PERCENT = 5, 80
#: Sets of one cluster that are compared in one task; larger clusters are compared block by block.
BLOCK = 2048
#: Index entries that one bucket holds on average.
BUCKET_ENTRIES = 1_000_000
#: Copies of the entries of empty parts, of which a searching set reads all and an indexed set writes one.
EMPTY_SALTS = 256


def shingle_sets(texts: list[bytes], words: int = WORDS) -> Iterator[np.ndarray]:
    """The distinct n-gram codes of each text, sorted; all words as one n-gram if there are fewer."""
    odd = [np.uint64(pow(0xD1342543DE82EF95, k + 1, 1 << 64)) for k in range(words)]
    for _, codes, counts in word_codes(texts):
        n = max(0, len(codes) - words + 1)
        grams = np.zeros(n, np.uint64)
        for k in range(words):
            grams += codes[k:k + n] * odd[k]
        grams = mix(grams)
        at = 0
        for count in counts.tolist():
            if count >= words:
                found = np.sort(grams[at:at + count - words + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif count:
                short = (codes[at:at + count] * np.array(odd[:count])).sum(dtype=np.uint64)
                yield mix(np.array([short ^ np.uint64(count)]))
            else:
                yield codes[:0]
            at += count


def differences(size: int, other: int, percent: int = PERCENT) -> int:
    """The most elements that sets of these sizes may differ in at this similarity."""
    return (size + other) * (100 - percent) // (100 + percent)


def reach(size: int, percent: int = PERCENT) -> int:
    """The largest set that a set of this size can be similar to."""
    return size * 100 // percent


@lru_cache(maxsize=4096)
def band(size: int, percent: int = PERCENT) -> tuple[int, int, int]:
    """Number, smallest and largest size of a set's band; similar sets lie in one band or in neighbours."""
    k, low = 0, 1
    while (high := max(low, reach(low, percent))) < size:
        k, low = k + 1, high + 1
    return k, low, high


@lru_cache(maxsize=4096)
def allocation(low: int, high: int, percent: int = PERCENT) -> tuple[int, bool]:
    """Segments of a band, and whether their parts are also indexed with one element left out.

    The cost of a choice is the number of index entries of a set of mean size, plus the chance that its
    filled parts don't suffice and parts that are empty must be searched for.
    """
    need = differences(high, reach(high, percent), percent) + 1
    size = (low + high) / 2
    best = None
    for spare in range(0, 12 + need // 6):
        for left_out in (False, True):
            segments = (need + spare + 1) // 2 if left_out else need + spare
            mean = low / segments
            weak = segments * math.exp(-mean) * (1 + mean / 2 if left_out else 1)
            allowed = (2 * segments - need) // 2 if left_out else spare
            enough = sum(math.exp(k * math.log(weak) - weak - math.lgamma(k + 1)) for k in range(allowed + 1))
            cost = (segments + size * left_out) * (1 + 1e6 * max(0.0, 1 - enough - 1e-9) * (segments > 1))
            if best is None or cost < best[0]:
                best = cost, segments, left_out
    return best[1], best[2]


def _parts(found: np.ndarray, number: int, segments: int, left_out: bool, need: int,
           owner: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of a set in a band, and what each is: 1 the set searches here, 2 an element is left out.

    ``need`` is the number of differences that the searched parts must account for, 0 for a set that is
    only found by others. A part without elements, or with its only element left out, is shared by very
    many sets: it is searched only when the other parts don't suffice, and its entries are salted.
    """
    of = ((found >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    values = mix(found + np.uint64(number))
    starts = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))
    sums, sizes = np.add.reduceat(values, starts), np.diff(np.append(starts, len(found)))
    filled, salt = of[starts], np.uint64(number << 32)
    worth = np.where(sizes > 1, 2, 1) if left_out else np.ones(len(filled), int)
    search = np.full(len(filled), need > 0)
    spare = int(worth.sum()) - need if need else 0
    if spare > 0:
        for k in np.argsort(sizes, kind="stable"):  # parts of few elements are shared by the most sets
            if sizes[k] > 3 or spare < worth[k]:
                break
            search[k] = False
            spare -= int(worth[k])
    keys, kinds = [mix(sums ^ mix(filled + salt))], [search.astype(np.uint8)]
    blank = np.setdiff1d(np.arange(segments, dtype=np.uint64), filled, assume_unique=True)
    gains = np.full(len(blank), 2 if left_out else 1)
    if left_out:
        place = np.repeat(np.arange(len(filled)), sizes)
        many = sizes[place] > 1
        place = place[many]
        keys.append(mix((sums[place] - values[many]) ^ mix(filled[place] + salt)))
        kinds.append(search[place].astype(np.uint8) | np.uint8(2))
        blank = np.concatenate((blank, filled[sizes == 1]))
        gains = np.concatenate((gains, np.ones(len(blank) - len(gains), int)))
    if len(blank):
        blank = blank * np.uint64(EMPTY_SALTS) + salt
        keys.append(mix(mix(blank + np.uint64(owner % EMPTY_SALTS)) + np.uint64(1)))
        kinds.append(np.zeros(len(blank), np.uint8))
        for k in range(len(blank) if spare < 0 else 0):
            keys.append(mix(mix(blank[k] + np.arange(EMPTY_SALTS, dtype=np.uint64)) + np.uint64(1)))
            kinds.append(np.ones(EMPTY_SALTS, np.uint8))
            spare += int(gains[k])
            if spare >= 0:
                break
    return np.concatenate(keys), np.concatenate(kinds)


def _index(found: np.ndarray, owner: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of a set in its own band, where it searches, and in the band below."""
    number, low, high = band(len(found), percent)
    need = differences(len(found), reach(len(found), percent), percent) + 1
    own = _parts(found, number, *allocation(low, high, percent), need, owner)
    if not number:
        return own
    number, low, high = band(low - 1, percent)
    if reach(high, percent) < len(found):
        return own
    below = _parts(found, number, *allocation(low, high, percent), 0, owner)
    return np.concatenate((own[0], below[0])), np.concatenate((own[1], below[1]))


def fingerprint(found: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit codes of a set."""
    a = mix(found.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(found)))
    b = mix(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64, keepdims=True))
    return int(a.view(np.int64)[0]), int(b.view(np.int64)[0])


def set_profiles(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and the set's two codes ``f1`` and ``f2``, for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, codes = [], []
            for found in shingle_sets(text_bytes(batch.column(1)), words):
                sizes.append(len(found))
                codes.append(fingerprint(found))
            codes = np.array(codes, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(codes[:, 0]), pa.array(codes[:, 1])],
                names=["doc_id", "n_shingles", "f1", "f2"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, f1 long, f2 long")


def _entries(docs: DataFrame, buckets: int, words: int, percent: int) -> DataFrame:
    """Index entries, packed by bucket: key, set and kind of entry."""
    def pack(keys: list, owners: list, kinds: list) -> pa.RecordBatch:
        key, kind = np.concatenate(keys), np.concatenate(kinds)
        owner = np.repeat(np.array(owners, np.int64), [len(k) for k in keys])
        to = (key >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(to.astype(np.uint32), kind="stable")
        to, key, owner, kind = to[order], key[order].astype(np.uint32), owner[order], kind[order]
        starts = np.flatnonzero(np.concatenate(([True], to[1:] != to[:-1])))
        ends = np.append(starts[1:], len(to))
        return pa.RecordBatch.from_arrays(
            [pa.array(to[starts].astype(np.int32))]
            + [pa.array([x[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for x in (key, owner, kind)],
            names=["bucket", "keys", "owners", "kinds"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners, kinds, held, seen = [], [], [], 0, set()
        for batch in batches:
            for found in shingle_sets(text_bytes(batch.column(0)), words):
                if not len(found) or (owner := fingerprint(found)[0]) in seen:
                    continue
                seen.add(owner)
                key, kind = _index(found, owner, percent)
                keys.append(key)
                owners.append(owner)
                kinds.append(kind)
                held += len(key)
                if held > 2_000_000:
                    yield pack(keys, owners, kinds)
                    keys, owners, kinds, held, seen = [], [], [], 0, set()
        if keys:
            yield pack(keys, owners, kinds)

    return docs.select("text").mapInArrow(run, "bucket int, keys binary, owners binary, kinds binary")


def _shared(table: pa.Table) -> pa.Table:
    """Sets of one bucket that share a part with another, below the smallest set that has the part."""
    key, owner, kind = (np.frombuffer(b"".join(table.column(c).to_pylist()), t)
                        for c, t in (("keys", np.uint32), ("owners", np.int64), ("kinds", np.uint8)))
    order = np.lexsort((owner, key))
    key, owner, kind = key[order], owner[order], kind[order]
    start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    size = np.diff(np.append(start, len(key)))
    useful = (np.maximum.reduceat(owner, start) != owner[start])
    useful &= (np.bitwise_or.reduceat(kind, start) & 1) > 0  # some set searches for this part
    useful &= np.minimum.reduceat(kind & 2, start) == 0  # parts that both lack an element differ by two
    rows = np.repeat(useful, size)
    hub = np.repeat(owner[start], size)[rows]
    pairs = np.unique(np.stack((hub, owner[rows]), axis=1), axis=0)
    return pa.table({"hub": pairs[:, 0], "member": pairs[:, 1]})


def _linked(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets that keep every connected group connected. Of two blocks, pairs across count."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    both = len(np.unique(sides)) > 1
    if n == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
    else:
        values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(n), sizes)
        every = int((count == n).sum())  # elements that all sets have
        place = np.cumsum((count > 1) & (count < n)) - 1
        keep = ((count > 1) & (count < n))[column]
        row, column = row[keep], place[column[keep]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.full((n, n), every, np.float32)
        width = 4096
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, (at, at + width))
            part = np.zeros((n, min(width, int(column[-1]) + 1 - at)), np.float32)
            part[row[a:b], column[a:b] - at] = 1
            common += part @ part.T
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    if both:
        near &= sides[:, None] != sides[None, :]
    np.fill_diagonal(near, False)
    out, left = [], np.ones(n, bool)
    for root in range(n):  # breadth first
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            a = queue.pop()
            new = np.flatnonzero(near[a] & left)
            left[new] = False
            out += [(a, int(b)) for b in new]
            queue += new.tolist()
    return out


def _verified(clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links inside each cluster; its rows come together, ordered by cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, sides, sets, links = None, [], [], [], []

        def close() -> None:
            if len(ids) > 1:
                links.extend((ids[a], ids[b]) for a, b in _linked(sets, np.array(sides), percent))

        for batch in batches:
            rows = zip(zip(*(batch.column(k).to_pylist() for k in range(3))), batch.column(3).to_pylist(),
                       batch.column(4).to_pylist(), shingle_sets(text_bytes(batch.column(5)), words))
            for cluster, side, doc, found in rows:
                if cluster != now:
                    close()
                    now, ids, sides, sets = cluster, [], [], []
                ids.append(doc)
                sides.append(side)
                sets.append(found)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])
                links.clear()
        close()
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    return clusters.mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; more columns are ignored. Two documents are linked when at
    least ``percent`` percent of the n-grams of either occur in both, A-Z read as a-z. ``component_id``
    is the smallest ``doc_id`` that links reach. Null, empty and blank texts have an empty set and no
    links. Rows with a null ``doc_id`` are returned with a null component and link nothing; rows that
    repeat a ``doc_id`` stay, and all rows of an id are in one component only if their texts are linked.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    profiles = materialize(set_profiles(docs, words), "profiles")
    entries = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    known = profiles.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("f1", "f2").agg(F.min("doc_id").alias("first"))
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), entries // BUCKET_ENTRIES)
    shared = _entries(docs, buckets, words, percent).groupBy("bucket").applyInArrow(_shared, "hub long, member long")
    members = shared.distinct().join(classes.select(F.col("f1").alias("member"), F.col("first").alias("doc_id")),
                                     "member").select("hub", "doc_id")
    members = materialize(members, "members")
    large = members.groupBy("hub").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK) \
        .select("hub", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    tasks = members.join(large, "hub", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("side", mine).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("doc_id", "hub", F.least("side", "with").alias("i"), F.greatest("side", "with").alias("j"), "side")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    clusters = tasks.join(texts, "doc_id").select("hub", "i", "j", "side", "doc_id", "text") \
        .repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")
    found = connected_components(_verified(clusters, words, percent))
    classes = classes.join(found, classes["first"] == found["node"], "left") \
        .select("f1", "f2", F.coalesce("component", "first").alias("component_id"))
    return profiles.join(classes, ["f1", "f2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_documents(scan_table(spark, root, "documents"))
