"""Labelled rows for training, kept apart from rows held out for testing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id="doc_id"):
    """True for the third of all ids (by CRC-32 of the id as text) never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_documents(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and 0/1 ``label`` of at most ``limit`` labelled documents that
    are not held out, picked by a hash of the id. The picked labels are few by
    construction, so they are broadcast and the documents are not shuffled."""
    picked = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
