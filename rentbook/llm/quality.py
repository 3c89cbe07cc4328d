"""Quality scores of whole documents from an additive model over surface features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.llm.additive_model import AdditiveModel, fit_additive_model
from rentbook.llm.labelled import held_out, training_documents
from rentbook.llm.texts import documents, text_slices
from rentbook.sources.tables import read_table

#: Most labelled documents that a model is fitted to.
TRAINING_DOCUMENTS = 20_000
#: Documents with a lower score are rejected.
THRESHOLD = 0.5
#: Kinds of bytes whose shares are features.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:",
    "mark": b"!?",
    "symbol": b"#*$%&<>=+~^@_\\/{}[]",
    "bar": b"|",
    "line": b"\n",
    "space": b" \t\r",
}
_KINDS = np.zeros((256, len(BYTE_KINDS)))
for _k, _chars in enumerate(BYTE_KINDS.values()):
    _KINDS[list(_chars), _k] = 1
FEATURES = [*BYTE_KINDS, "words", "word_length", "distinct", "most_frequent", "repeated_lines"]


def features(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares are zero for an empty text."""
    rows = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(rows, texts):
        if not text:
            continue
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        row[:len(BYTE_KINDS)] = counts @ _KINDS / len(text)
        words = Counter(text.lower().split())
        n = words.total()
        lines = [x for x in text.split(b"\n") if x]
        if n:
            row[len(BYTE_KINDS):] = (np.log(n), len(text) / n, len(words) / n ** 0.8, max(words.values()) / n,
                                     1 - len(set(lines)) / len(lines))
    return rows


def _feature_rows(texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(FEATURES))), *(features(run) for run in text_slices(texts))])


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """Fits ``labels.quality`` of up to ``limit`` documents that are not held out."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(_feature_rows(texts)), pa.list_(pa.float64()))

    rows = training_documents(docs, labels, "quality", limit).select("label", measured("text").alias("x")).collect()
    x = np.array([r.x for r in rows]).reshape(-1, len(FEATURES))
    return fit_additive_model(x, np.array([r.label for r in rows], float))


def with_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that the whole ``text`` is good.
    A null text is scored as an empty one."""

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(model.score(_feature_rows(batch)))

    return docs.withColumn("quality_score", scored("text"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text the fitted model does not reject."""
    kept = with_quality(docs.withColumnRenamed("quality_score", "__quality_score"), fit_quality(docs, labels)).where(
        F.col("quality_score") >= threshold).drop("quality_score")
    return kept.withColumnRenamed("__quality_score", "quality_score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = documents(spark, base_dir, "doc_id", "text")
    scored = with_quality(docs, fit_quality(docs, read_table(spark, base_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
