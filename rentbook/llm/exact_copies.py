"""Groups of texts that are equal but for white space.

Every task sends the sorted hashes of its texts, Golomb-coded, to the tasks that own
their parts of the hash range. An owner answers with a bitmap of the hashes that came
more than once. Only texts with a set bit can have a copy: they alone are shuffled and
compared byte by byte. Equal hashes of different texts cost shuffled rows, never wrong
results.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.llm.texts import documents, saved, text_slices

#: Characters that make no difference between texts.
SPACES = b" \t\n\x0b\x0c\r"
#: Hash values per document, at least: one in so many unique texts is compared in vain.
SPREAD = 16
#: Most bits of a hash. It bounds the bitmap in every task to 256 MB; with more than 130
#: million documents it gets fuller, so that more unique texts are compared.
MOST_BITS = 31
#: Hash values that one owner answers for.
OWNED_BITS = 25
#: A group with a larger share of all rows than one in so many is joined by broadcast.
#: There can't be more such groups than this.
LARGE_SHARE = 10_000


def golomb_coded(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted integers as gaps: low bits per gap, the low bits, and the rest in unary."""
    gaps = np.diff(values, prepend=0)
    low = max(0, int(gaps.mean()).bit_length() - 1)
    ends = np.cumsum((gaps >> low) + 1) - 1
    unary = np.zeros(ends[-1] + 1, np.uint8)
    unary[ends] = 1
    bits = (gaps[:, None] >> np.arange(low)) & 1
    return low, np.packbits(bits.astype(np.uint8)).tobytes(), np.packbits(unary).tobytes()


def golomb_decoded(low: int, bits: bytes, unary: bytes) -> np.ndarray:
    high = np.diff(np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8))), prepend=-1) - 1
    rest = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(high) * low).reshape(len(high), low)
    return np.cumsum((high << low) + rest.astype(np.int64) @ (1 << np.arange(low, dtype=np.int64)))


def _hashes(texts: pa.Array, bits: int) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(text.translate(None, SPACES)) >> (64 - bits)
                     for run in text_slices(texts) for text in run], np.int64)


def repeated_hashes(docs: DataFrame, bits: int) -> np.ndarray:
    """The bitmap of all ``bits``-bit hashes that more than one text of ``docs`` has."""
    owned = min(bits, OWNED_BITS)
    sent = pa.schema([("owner", pa.int32()), ("low", pa.int32()), ("bits", pa.binary()), ("unary", pa.binary())])
    answered = pa.schema([("owner", pa.int32()), ("bitmap", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_hashes(batch.column(0), bits) for batch in batches]
        values, counts = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))
        owners = values >> owned
        for owner in np.unique(owners).tolist():
            code = golomb_coded(values[owners == owner] - (owner << owned))
            yield pa.RecordBatch.from_pylist([dict(zip(sent.names, (owner, *code)))], sent)

    def answer(key: tuple, lists: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, 1 << owned), bool)
        for batch in lists:
            for row in batch.to_pylist():
                values = golomb_decoded(row["low"], row["bits"], row["unary"])
                twice[values[1:][values[1:] == values[:-1]]] = True
                twice[values[once[values]]] = True
                once[values] = True
        yield pa.RecordBatch.from_pylist(
            [{"owner": key[0].as_py(), "bitmap": zlib.compress(np.packbits(twice), 1)}], answered)

    lists = docs.select("text").mapInArrow(send, "owner int, low int, bits binary, unary binary")
    answers = lists.groupBy("owner").applyInArrow(answer, "owner int, bitmap binary")
    size = max(1, (1 << owned) // 8)
    found = np.zeros(max(1, (1 << bits) // 8), np.uint8)
    for row in answers.toLocalIterator():
        found[row.owner * size:(row.owner + 1) * size] = np.frombuffer(zlib.decompress(row.bitmap), np.uint8)
    return found


def _marked(docs: DataFrame, bits: int) -> DataFrame:
    """``doc_id``, ``n_chars``, the ``digest`` of the text without white space, and that
    text itself as ``bare`` where its hash is repeated."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated_hashes(docs, bits))

    @F.arrow_udf("boolean")
    def repeated(texts: pa.Array) -> pa.Array:
        at = _hashes(texts, bits)
        return pa.array((shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool))

    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, SPACES.decode(), "")
    return docs.select(F.col("doc_id").cast("long"), F.length(text).alias("n_chars"), F.sha2(bare.cast("binary"), 256).alias("digest"),
                       F.when(repeated("text"), bare).alias("bare"))


def copies(docs: DataFrame, spread: int = SPREAD) -> DataFrame:
    """One row for every row of ``docs``: ``doc_id``, ``keep_id`` (the document of its group
    that stays), ``group_size``, ``kept`` and ``text_sha256``, the digest of the text without
    white space.

    The longest original text of a group stays, then the smallest ``doc_id``; a row without
    an id comes last. Of rows that are equal in id, length and group one alone is kept. A
    null text counts as empty."""
    rows = docs.count()
    bits = min(MOST_BITS, max(3, (rows * spread).bit_length()))
    marked = saved(_marked(docs, bits))
    # Length, then smallest id, as one number: Spark aggregates values of fixed width by hashing.
    order = F.expr("cast(n_chars as decimal(10,0)) * 100000000000000000000"
                   " + coalesce(9223372036854775808 - cast(doc_id as decimal(20,0)), 0)")
    suspects = marked.where("bare is not null").withColumn("order", order)
    groups = (suspects.groupBy("bare").agg(F.count("*").alias("group_size"), F.max("order").alias("best"))
              .where("group_size > 1")
              .select(F.sha2(F.col("bare").cast("binary"), 256).alias("digest"), F.struct("group_size", "best").alias("group")))
    groups = saved(groups)
    large = F.col("group.group_size") * LARGE_SHARE > rows
    same = (suspects.groupBy("doc_id", "digest", "order").agg(F.count("*").alias("rows"))
            .join(F.broadcast(groups.where(large).withColumnRenamed("group", "large")), "digest", "left"))
    # Rows that have found their large group get a key of their own, so that they spread evenly.
    key = F.when(F.col("large").isNull(), F.col("digest")).otherwise(F.concat_ws(" ", "digest", "doc_id"))
    found = same.withColumn("key", key).join(
        groups.where(~large).select(F.col("digest").alias("key"), F.col("group").alias("small")), "key", "left")
    found = found.withColumn("group", F.coalesce("large", "small")).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    best = F.col("group.best") % F.expr("100000000000000000000")
    kept_id = F.when(best > 0, F.expr("9223372036854775808") - best).cast("long")
    alone = F.col("group").isNull()
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(kept_id).alias("keep_id"),
        F.coalesce("group.group_size", F.lit(1).cast("long")).alias("group_size"),
        ((alone | (F.col("order") == F.col("group.best"))) & (F.col("copy") == 1)).alias("kept"),
        F.col("digest").alias("text_sha256")
    ).union(marked.where("bare is null").selectExpr("doc_id", "doc_id", "1L", "true", "digest"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal documents."""
    return copies(documents(spark, base_dir, "doc_id", "text"))
