"""Shards: near equal sizes, gapless slots, hot texts split."""

import zlib
from collections import defaultdict

from rentbook.llm.sharding import sharded


def check(docs, shards):
    rows = sharded(docs, shards).collect()
    texts = [r.text or "" for r in docs.collect()]
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted((len(t.encode()) + 1, zlib.crc32(t.encode())) for t in texts)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        assert 0 <= r.shard < shards
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows, [sizes[s] for s in range(shards)]


def test_sizes_are_near_equal_with_a_hot_text(spark):
    texts = ["the same text in a third of all rows"] * 1000 + [f"text {i} " * (i % 5) for i in range(1000)] * 2 + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows, sizes = check(docs, 8)
    assert max(sizes) < 1.03 * min(sizes)
    where, together = defaultdict(set), defaultdict(int)
    for r in rows:
        where[r.text_crc32].add(r.shard)
        together[r.text_crc32] += r.size
    assert all(len(where[t]) == 1 for t in where if together[t] < 0.009 * sum(sizes) / 8)


def test_repeated_rows_few_rows_and_none(spark):
    check(spark.createDataFrame([(1, "a")] * 50 + [(None, None)] * 3, "doc_id long, text string"), 4)
    assert sharded(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0
