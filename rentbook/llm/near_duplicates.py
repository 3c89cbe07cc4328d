"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles; two fingerprints are linked if they differ in few bits. Candidate pairs
share two of four 16-bit blocks (two differing bits leave at least two blocks
whole). For every fingerprint the distances to a set of reference fingerprints are
computed once; by the triangle inequality a pair whose distances to any reference
differ by more than the limit is discarded, and the survivors are verified bit by
bit. Buckets with too many members are linked without pairs: two fingerprints are
at most two bits apart exactly if some 64-bit value lies within one bit of both, so
each member is filed under the 65 values around it, at most 65 members to a value.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.llm.components import connected_components
from rentbook.llm.texts import documents, saved, text_slices

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Largest number of differing bits at which fingerprints are linked.
MAX_BITS = 2
#: Reference fingerprints of the distance table.
REFERENCES = 8
#: Members above which a bucket is linked through surrounding values, not pairs.
PAIRED_BUCKET = 100


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space separates words. A text
    with fewer words than a shingle is one shingle; repeated shingles count."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return int.from_bytes(xxhash.xxh64_digest(b" ".join(words), HASH_SEED), "big", signed=True)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    ends = (ends[shingle_words - 1:] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a long column ``simhash`` of the whole ``text`` (null: no words)."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for run in text_slices(texts) for t in run], pa.int64())

    return docs.withColumn("simhash", simhash("text"))


def _distance(a, b):
    return F.bit_count(a.bitwiseXOR(b))


def _references(n: int = REFERENCES) -> list[int]:
    """``n`` fixed random fingerprints."""
    return [int(x) for x in np.random.default_rng(7).integers(-2**63, 2**63 - 1, n)]


def _buckets(prints: DataFrame) -> DataFrame:
    """Each fingerprint under the six keys made of two of its four blocks, with its
    distances to the references."""
    block = [F.shiftrightunsigned("simhash", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    keys = [F.lit(n << 32) + F.shiftleft(block[i], 16) + block[j] for n, (i, j) in enumerate(combinations(range(4), 2))]
    table = F.array(*[_distance(F.col("simhash"), F.lit(r)).cast("byte") for r in _references()])
    return prints.select("simhash", table.alias("distances"), F.explode(F.array(*keys)).alias("key"))


def _pair_links(buckets: DataFrame, max_bits: int) -> DataFrame:
    a = buckets.select("key", F.col("simhash").alias("a"), F.col("distances").alias("da"))
    b = buckets.select("key", F.col("simhash").alias("b"), F.col("distances").alias("db"))
    near = reduce(lambda x, y: x & y, [F.abs(F.col("da")[i] - F.col("db")[i]) <= max_bits for i in range(REFERENCES)])
    return (a.join(b, "key").where("a < b").where(near)
            .where(_distance(F.col("a"), F.col("b")) <= max_bits).select("a", "b"))


def _single_bits():
    return [F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)]


def _surrounding_links(prints: DataFrame) -> DataFrame:
    """Links fingerprints at most two bits apart through the values within one bit of each."""
    around = F.array(F.lit(0).cast("long"), *_single_bits())
    filed = prints.select("simhash", F.explode(around).alias("flip")).select(
        F.col("simhash").bitwiseXOR(F.col("flip")).alias("value"), "simhash")
    members = filed.groupBy("value").agg(F.collect_set("simhash").alias("members")).where("size(members) > 1")
    return members.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a < b")


def _one_bit_links(prints: DataFrame) -> DataFrame:
    """Links fingerprints exactly one bit apart: each looks up its 64 neighbours."""
    neighbours = prints.select(F.col("simhash").alias("a"), F.explode(F.array(*_single_bits())).alias("flip")).select(
        "a", F.col("a").bitwiseXOR(F.col("flip")).alias("b"))
    return neighbours.join(prints.select(F.col("simhash").alias("b")), "b", "left_semi").select("a", "b")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``simhash`` values at most
    ``max_bits`` (up to 2) apart: every near pair is linked directly or through others."""
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2")
    buckets = _buckets(prints)
    large = buckets.groupBy("key").count().where(F.col("count") > PAIRED_BUCKET).select("key")
    large = saved(large)
    crowded = buckets.join(large, "key", "left_semi").select("simhash").distinct()
    links = _pair_links(buckets.join(large, "key", "left_anti"), max_bits)
    return links.union(_surrounding_links(crowded) if max_bits == 2 else _one_bit_links(crowded))


def _grouped(docs: DataFrame, max_bits: int, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``simhash`` of every row, with the ``root`` of its group
    (a fingerprint) and the group's smallest id as ``component_id``."""
    prints = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    prints = saved(prints.select("doc_id", F.xxhash64("text").alias("text_hash"), "simhash"))
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("simhash"), max_bits))
    placed = distinct.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "root", F.coalesce("root", "simhash"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(smallest, "root").select("simhash", "root", "component_id"), "simhash")


def near_duplicate_groups(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``simhash`` and ``component_id``, the
    smallest ``doc_id`` that links reach from the document (itself included).

    Equal fingerprints are linked, also those of texts without words. A row without
    ``doc_id`` links others but cannot name a group. An empty table gives no rows."""
    return _grouped(docs, max_bits, shingle_words).select("doc_id", "simhash", "component_id")


def one_of_each_group(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest id
    stays, once. Documents with one id but unlike texts are in different groups, so both
    stay. Rows without ``doc_id`` cannot be told apart and all stay."""
    groups = _grouped(docs.where("doc_id is not null"), max_bits, shingle_words)
    first = groups.where("doc_id = component_id").groupBy("root", "doc_id").agg(F.min("text_hash").alias("__text"))
    keys = first.select("doc_id", "__text").distinct()
    named = docs.where("doc_id is not null").withColumn("__text", F.xxhash64("text")).join(keys, ["doc_id", "__text"], "left_semi")
    return named.dropDuplicates(["doc_id", "__text"]).select(docs.columns).union(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints in hexadecimal."""
    groups = near_duplicate_groups(documents(spark, base_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
