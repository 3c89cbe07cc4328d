"""Shards of nearly equal size by sampled splitters.

Rows are ordered by a hash of their text, so equal texts stand together. A sample
drawn with weights by size gives quantile boundaries that cut this order into ranges
of similar size; a range that still holds too much, as with a text that many documents
share, is cut again by a sample of its own. Each range is then numbered on its own,
and the shards end where the running size says.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentbook.llm.texts import documents, saved

SHARDS = 16
#: Ranges per shard, and sampled rows per range.
RANGES = 8
SAMPLED = 50
#: A range this many times the mean size is cut again.
OVERFULL = 2.0
#: Equal texts stay in one shard if together they are at most this share of one.
TOGETHER = 0.01
#: The last bits of a row's key come from its id, the others from its text.
ID_BITS = 20


def _weighted_sample(rows: DataFrame, n: int, total: int) -> list[int]:
    """Keys of about ``n`` rows, in order; the chance grows with a row's share of ``total``."""
    chance = F.shiftrightunsigned(F.xxhash64("key", "doc_id", F.lit(11)), 11) / F.lit(2.0 ** 53)
    drawn = rows.where(chance < 1 - F.exp(-F.col("size") * F.lit(n / max(total, 1)))).select("key").collect()
    return sorted(r.key for r in drawn)


def _boundaries(sample: list[int], ranges: int) -> list[int]:
    return [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []


def _in_ranges(rows: DataFrame, bounds: list[int]) -> DataFrame:
    edges = np.array(bounds, np.int64)

    @F.arrow_udf("int")
    def part(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    return rows.withColumn("range", part("key"))


def splitters(rows: DataFrame, ranges: int) -> list[int]:
    """Boundaries that cut ``rows`` (``key``, ``size``, ``doc_id``) into at least ``ranges`` ranges."""
    whole = ~((1 << ID_BITS) - 1)  # these boundaries leave equal texts together
    total = rows.agg(F.sum("size")).first()[0] or 0
    bounds = sorted({b & whole for b in _boundaries(_weighted_sample(rows, SAMPLED * ranges, total), ranges)})
    for _ in range(8):
        placed = _in_ranges(rows, bounds)
        parts = placed.groupBy("range").agg(
            F.sum("size").alias("size"), F.countDistinct("key").alias("keys"), F.min("key").alias("first")).collect()
        mean = total / ranges
        more = set()
        for p in parts:
            if p["size"] > OVERFULL * mean and p["keys"] > 1:
                pieces = min(int(np.ceil(p["size"] / mean)), p["keys"])
                inside = placed.where(F.col("range") == p["range"])
                cuts = _boundaries(_weighted_sample(inside, SAMPLED * pieces, p["size"]), pieces)
                more |= {c & whole if c & whole > p["first"] else c for c in cuts}  # inside a text only if need be
        if not more - set(bounds):
            break
        bounds = sorted(more | set(bounds))
    return bounds


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    The size is the text's length in UTF-8 plus one. Shards differ by about a row, or by
    a small group of equal texts, which stay together; slots count from 0 without gaps.
    A null text counts as empty. Rows equal in all columns get a slot each."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    own = (1 << ID_BITS) - 1
    key = F.xxhash64("text").bitwiseAND(F.lit(~own)).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(own)))
    rows = saved(docs.select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                             key.alias("key")))
    ranges = max(RANGES * shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    same = Window.partitionBy("range", "group")
    placed = (_in_ranges(rows, splitters(rows, ranges)).withColumn("group", F.shiftright("key", ID_BITS))
              .withColumns({"before": F.coalesce(F.sum("size").over(order), F.lit(0)), "n": F.count("size").over(order)})
              .withColumns({"group_before": F.min("before").over(same), "group_size": F.sum("size").over(same)}))
    placed = saved(placed)
    sizes = {r.range: (r.bytes, r.rows) for r in placed.groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    last = max(sizes, default=0)
    offsets = np.cumsum([(0, 0)] + [sizes.get(i, (0, 0)) for i in range(last + 1)], axis=0)
    target = max(1.0, offsets[-1][0] / shards)
    bytes_before, rows_before = (F.array(*[F.lit(int(x)) for x in column])[F.col("range")] for column in offsets.T)
    at = F.when(F.col("group_size") <= TOGETHER * target, F.col("group_before")).otherwise(F.col("before"))
    out = placed.withColumns({"shard": F.least(F.floor((bytes_before + at) / target), F.lit(shards - 1)).cast("int"),
                              "slot": rows_before + F.col("n")})
    counts = {r.shard: r["count"] for r in out.groupBy("shard").count().collect()}
    starts = np.cumsum([0] + [counts.get(i, 0) for i in range(shards)])
    first = F.array(*[F.lit(int(x)) for x in starts])[F.col("shard")]
    return out.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - first).cast("long").alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document; the law they keep is equal bytes."""
    return sharded(documents(spark, base_dir, "doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
