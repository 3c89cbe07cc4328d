"""Removal of lines that many documents share, found with two Bloom filters.

One pass hashes every line once per document into a filter of hashes seen once and
a filter of hashes seen twice. Only lines whose hash is in the second filter can
repeat; their keys alone are shuffled, counted exactly, and cut from the documents.
False positives of the filters cost shuffled rows, never wrong results.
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

#: Documents that must hold a line before it is removed.
MIN_DOCUMENTS = 10
#: Shortest line key, in characters, that can be removed.
MIN_CHARS = 1
#: Size of each of the two filters in bits, a power of two. It bounds the memory of
#: every task and what is broadcast (16 MB); with far more lines than an eighth of
#: it, more lines that do not repeat are shuffled for the exact count.
FILTER_BITS = 1 << 27
#: Bits of one block; the bits of a hash lie in one block, and blocks merge apart.
BLOCK_BITS = 1 << 17
#: White space that is stripped from both ends of a line.
SPACES = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes, min_chars: int = MIN_CHARS) -> dict[bytes, list[int]]:
    """Keys of a text's lines with their line numbers. A key is the line without
    ASCII white space around it and with A-Z lower-cased."""
    found: dict[bytes, list[int]] = {}
    for n, line in enumerate(text.split(b"\n")):
        key = line.strip(SPACES).lower()
        if len(key) >= min_chars and (min_chars < 2 or len(key.decode()) >= min_chars):
            found.setdefault(key, []).append(n)
    return found


def _positions(keys, filter_bits: int) -> np.ndarray:
    """Two bit positions, in one block, for every key."""
    h = np.frombuffer(b"".join([xxhash.xxh3_64_digest(k) for k in keys]), ">u8").astype(np.uint64)
    block = (h >> np.uint64(40)) % np.uint64(filter_bits // BLOCK_BITS) * np.uint64(BLOCK_BITS)
    inside = np.stack([h, h >> np.uint64(20)]) & np.uint64(BLOCK_BITS - 1)
    return (block + inside).astype(np.int64)


def _add(once: np.ndarray, twice: np.ndarray, at: np.ndarray) -> None:
    """Adds distinct-per-document positions (2 x n) of one document."""
    byte, bit = at >> 3, (1 << (at & 7)).astype(np.uint8)
    again = ((once[byte] & bit) != 0).all(axis=0)
    np.bitwise_or.at(twice, byte[:, again], bit[:, again])
    np.bitwise_or.at(once, byte, bit)


def seen_twice(docs: DataFrame, min_chars: int = MIN_CHARS, filter_bits: int = FILTER_BITS) -> np.ndarray:
    """The merged filter of line hashes that more than one document may hold.
    ``filter_bits`` is a multiple of ``BLOCK_BITS``."""
    width = BLOCK_BITS // 8

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, filter_bits // 8), np.uint8)
        for batch in batches:
            for run in text_slices(batch.column(0)):
                for text in run:
                    if keys := line_keys(text, min_chars):
                        _add(once, twice, _positions(keys, filter_bits))
        for block in np.flatnonzero(once.reshape(-1, width).any(axis=1)).tolist():
            part = slice(block * width, (block + 1) * width)
            yield pa.RecordBatch.from_pylist(
                [{"block": block, "once": zlib.compress(once[part], 1), "twice": zlib.compress(twice[part], 1)}],
                schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block, so one block is held at a time."""
        block, once, twice = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                more = [np.frombuffer(zlib.decompress(row[k]), np.uint8) for k in ("once", "twice")]
                if row["block"] == block:
                    twice = twice | more[1] | (once & more[0])
                    once = once | more[0]
                else:
                    if block is not None:
                        yield pa.RecordBatch.from_pylist([{"block": block, "bits": zlib.compress(twice, 1)}], merged)
                    block, (once, twice) = row["block"], more
        if block is not None:
            yield pa.RecordBatch.from_pylist([{"block": block, "bits": zlib.compress(twice, 1)}], merged)

    schema = pa.schema([("block", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])
    merged = pa.schema([("block", pa.int32()), ("bits", pa.binary())])
    parts = docs.select("text").mapInArrow(fill, "block int, once binary, twice binary")
    blocks = parts.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, bits binary")
    found = np.zeros(filter_bits // 8, np.uint8)
    for row in blocks.toLocalIterator():
        found[row.block * width:(row.block + 1) * width] = np.frombuffer(zlib.decompress(row.bits), np.uint8)
    return found


def _row_key():
    """Names a row by its content, so that rows without or with equal ids also work."""
    return F.xxhash64("doc_id", "text")


def suspected_lines(docs: DataFrame, twice: np.ndarray, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row for each document and line key in the filter: ``row_key``, ``doc_id``,
    ``line`` (128-bit digest of the key) and ``at``, the line's numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(twice)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shared.value
        for batch in batches:
            rows, done = {n: [] for n in ("row_key", "doc_id", "line", "at")}, 0
            row_key, doc_id = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for run in text_slices(batch.column(2)):
                for text in run:
                    keys = line_keys(text, min_chars)
                    if keys:
                        at = _positions(keys, len(twice) * 8)
                        hit = ((twice[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)
                        for (key, lines), suspected in zip(keys.items(), hit.tolist()):
                            if suspected:
                                rows["row_key"].append(row_key[done])
                                rows["doc_id"].append(doc_id[done])
                                rows["line"].append(xxhash.xxh3_128_digest(key))
                                rows["at"].append(lines)
                    done += 1
            yield pa.RecordBatch.from_pydict(rows, schema)

    schema = pa.schema([("row_key", pa.int64()), ("doc_id", pa.int64()), ("line", pa.binary()),
                        ("at", pa.list_(pa.int32()))])
    return docs.select(_row_key().alias("row_key"), F.col("doc_id").cast("long"), "text").mapInArrow(
        suspects, "row_key long, doc_id long, line binary, at array<int>")


def without_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                         keep_first: bool = False, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with the lines cut from ``text`` whose key at least ``min_documents``
    documents hold, and with ``n_lines`` (before) and ``n_dropped``, which replace
    columns of these names.

    With ``keep_first`` the document with the smallest ``doc_id`` keeps the first such
    line; if none of them has an id, a document picked by its content does. A null text counts as one empty line and comes out empty; a text whose
    lines all go comes out empty. Each row counts as a document, repeated or not."""
    suspects = saved(suspected_lines(docs, seen_twice(docs, min_chars, filter_bits), min_chars))
    common = suspects.groupBy("line").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first_id"), F.min("row_key").alias("first_key")).where(
        F.col("n") >= min_documents).drop("n")
    cut = suspects.join(common, "line")
    if keep_first:
        first = F.coalesce(F.col("doc_id") == F.col("first_id"),
                           F.col("first_id").isNull() & (F.col("row_key") == F.col("first_key")))
        cut = cut.withColumn("at", F.when(first, F.expr("slice(at, 2, size(at))")).otherwise(F.col("at")))
    cut = cut.groupBy("row_key").agg(F.flatten(F.collect_list("at")).alias("cut"))
    cut = cut.select(F.col("row_key").alias("__row_key"), F.col("cut").alias("__cut"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    joined = (docs.withColumns({"__row_key": _row_key(), "n_lines": F.size(lines).cast("long")})
              .join(cut, "__row_key", "left"))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__cut"))
    kept = F.array_join(F.transform(left, lambda n: F.get(F.col("__lines"), n)), "\n")
    joined = joined.withColumn("__lines", F.when(F.col("__cut").isNotNull(), lines))
    return (joined.withColumns({
        "n_dropped": F.when(F.col("__cut").isNull(), 0).otherwise(F.col("n_lines") - F.size(left)).cast("long"),
        "text": F.when(F.col("__cut").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept)})
        .drop("__row_key", "__cut", "__lines"))


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of every document."""
    left = without_shared_lines(documents(spark, base_dir, "doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
