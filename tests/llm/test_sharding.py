"""Shards: gapless slots, few moves when a shard is added, shares by weight."""

import zlib
from collections import Counter, defaultdict

import pytest

from quarry.llm.sharding import assign_shards, document_shards
from tests.llm import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    docs = spark.read.parquet(tables(folder) + "/documents.parquet").select("doc_id", "text").collect()
    rows = document_shards(spark, tables(folder)).collect()
    expected = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == expected
    slots, shard = defaultdict(list), {}
    for r in rows:
        slots[r.shard].append(r.slot)
        assert shard.setdefault(r.doc_id, (r.shard, r.grown_shard)) == (r.shard, r.grown_shard)
        assert r.grown_shard in (r.shard, 16)
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0.5 / 17 < sum(r.grown_shard == 16 for r in rows) / len(rows) < 2 / 17


def test_weights_and_odd_rows(spark):
    keys = spark.range(20_000).selectExpr("id doc_id", "'t' text", "1 shard", "2 part")
    share = Counter(r.shard for r in assign_shards(keys, [1.0, 3.0], [1.0, 3.0]).collect())
    assert share[1] / 20_000 == pytest.approx(0.75, abs=0.02)
    odd = spark.createDataFrame([(None, None), (None, "a"), (1, ""), (1, ""), (2, "é" * 1_000_000)], "doc_id long, text string")
    rows = assign_shards(odd, [1.0], [1.0]).collect()
    assert sorted(r.slot for r in rows) == [0, 1, 2, 3, 4] and sorted(r.size for r in rows) == [1, 1, 1, 2, 2_000_001]
    assert assign_shards(odd.limit(0), [1.0], [1.0]).count() == 0
    with pytest.raises(ValueError):
        assign_shards(odd, [1.0, 0.0], [1.0])
