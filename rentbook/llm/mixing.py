"""Mixing of sources to target weights by iterative proportional fitting.

Token counts per combination of source, language and topic are scaled in turn to the
target share of each source, each language and each topic until all three agree. The
resulting factors, divided by the largest, are the probabilities with which documents
are drawn, so the sample has the target shares in expectation.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.llm.texts import documents, saved

MARGINS = ("source", "lang", "topic")
#: Combinations up to which factors are found in memory and broadcast. More of them stay
#: distributed, with the same result.
MEMORY_CELLS = 200_000
#: Without given targets, shares are raised to this power: below 1 it flattens the mix.
TEMPER = 0.8
#: Without given targets, no value's share grows by more than about this factor: documents
#: are never repeated, so a rare value could only grow by leaving out most of the others.
MAX_GROWTH = 1.15
#: Raking ends when no factor moves by more than the tolerance, or after so many rounds.
TOLERANCE, ROUNDS = 1e-6, 200
#: Topics by the marks that tell them, tried in this order; others are general.
TOPICS = {
    "legal": ("License", "license", "Copyright", "copyright"),
    "contact": ("@", "http://", "https://"),
    "tables": (" | ", "\t"),
}


def topic_of(text="text"):
    """Topic of a text column; a null text is general."""
    topic = F.lit("general")
    for name, marks in reversed(TOPICS.items()):
        found = F.lit(False)
        for mark in marks:
            found = found | F.coalesce(F.contains(F.col(text), F.lit(mark)), F.lit(False))
        topic = F.when(found, F.lit(name)).otherwise(topic)
    return topic


def rake(cells: list[np.ndarray], tokens: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """Factors of cells such that the weighted tokens have the target shares. ``cells``
    holds the value number of every cell in each margin, ``targets`` a share per value."""
    factors = np.ones(len(tokens))
    total = tokens.sum()
    for _ in range(ROUNDS):
        before = factors
        for value, target in zip(cells, targets):
            now = np.bincount(value, factors * tokens, len(target))
            step = np.divide(target * total, now, out=np.ones(len(target)), where=now > 0)
            factors = factors * step[value]
        if np.abs(factors - before).max(initial=0) < TOLERANCE:
            break
    return factors


def _factors_in_memory(cells: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    table = cells.toArrow().combine_chunks()
    tokens = table["tokens"].to_numpy().astype(float)
    numbers, wanted = [], []
    for m in MARGINS:
        column = pa.concat_arrays(table[m].chunks).dictionary_encode(null_encoding="encode")
        number = column.indices.to_numpy()
        given = targets.get(m)
        if given:
            share = np.array([given.get(v, 0.0) for v in column.dictionary.to_pylist()])
        else:
            own = np.bincount(number, tokens) / tokens.sum()
            share = np.minimum(own ** TEMPER / (own ** TEMPER).sum(), own * MAX_GROWTH)
        numbers.append(number)
        wanted.append(share / share.sum())
    factors = rake(numbers, tokens, wanted)
    return cells.sparkSession.createDataFrame(table.drop_columns("tokens").append_column("factor", pa.array(factors)))


def _factors_distributed(cells: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    """As ``rake``, with the cells and the values of every margin in Spark tables."""
    spark = cells.sparkSession
    total = cells.agg(F.sum("tokens")).first()[0]
    wanted = {}
    for m in MARGINS:
        own = saved(cells.groupBy(F.col(m).alias("value")).agg((F.sum("tokens") / total).alias("own")))
        tempered = own.agg(F.sum(F.col("own") ** TEMPER)).first()[0]
        share = own.select("value", F.least(F.col("own") ** TEMPER / tempered, F.col("own") * MAX_GROWTH).alias("share"))
        if given := targets.get(m):
            rows = spark.createDataFrame([(v, float(x)) for v, x in given.items()], "name string, given double")
            share = share.join(rows, F.expr("value <=> name"), "left").select(
                "value", F.coalesce("given", F.lit(0.0)).alias("share"))
        share = saved(share)
        n, whole = share.agg(F.count("*"), F.sum("share")).first()
        wanted[m] = share.withColumn("share", F.col("share") * total / whole), n <= MEMORY_CELLS
    cells = cells.withColumn("factor", F.lit(1.0))
    for _ in range(ROUNDS):
        cells = cells.withColumn("before", F.col("factor"))
        for m, (share, small) in wanted.items():
            now = cells.groupBy(F.col(m).alias("name")).agg(F.sum(F.col("factor") * F.col("tokens")).alias("now"))
            step = share.join(now, F.expr("value <=> name")).select(
                "value", F.when(F.col("now") > 0, F.col("share") / F.col("now")).otherwise(1.0).alias("step"))
            cells = saved(cells.join(F.broadcast(step) if small else step, F.expr(f"{m} <=> value"))
                          .withColumn("factor", F.col("factor") * F.col("step"))
                          .drop("value", "step"))
        if cells.agg(F.max(F.abs(F.col("factor") - F.col("before")))).first()[0] < TOLERANCE:
            break
    return cells.select(*MARGINS, "factor")


def with_probability(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """``docs`` (with ``source``, ``lang`` and ``text``) with ``topic``, ``tokens`` (a
    fourth of the characters, at least one) and ``probability``, which replace columns
    of these names. ``targets`` gives shares by column and value; a column without
    targets gets its own shares, tempered within ``MAX_GROWTH``. Every value has a target of its own, also a
    null one (None in ``targets``); those that given targets leave out are not drawn."""
    named = docs.withColumns({"topic": topic_of(), "tokens": (F.coalesce(F.length("text"), F.lit(0)) / 4 + 1).cast("long")})
    cells = saved(named.groupBy(*[F.col(m).cast("string").alias(m) for m in MARGINS]).agg(F.sum("tokens").alias("tokens")))
    n = cells.count()
    if not n:
        return named.withColumn("probability", F.lit(1.0))
    small = n <= MEMORY_CELLS
    factors = (_factors_in_memory if small else _factors_distributed)(cells, targets or {})
    largest = factors.agg(F.max("factor")).first()[0]
    table = factors.select(*[F.col(m).alias(f"__{m}") for m in MARGINS], (F.col("factor") / largest).alias("probability"))
    same = reduce(lambda a, b: a & b, [F.col(m).eqNullSafe(F.col(f"__{m}")) for m in MARGINS])
    return named.drop("probability").join(F.broadcast(table) if small else table, same).drop(*[f"__{m}" for m in MARGINS])


def drawn(seed: int = 1):
    """True for a row whose hash falls under its probability; the same on every run."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(2.0 ** 53) < F.col("probability")


def mixed(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """The drawn rows of ``docs``, with its columns as they were."""
    extra = {c: f"__own_{c}" for c in ("topic", "tokens", "probability") if c in docs.columns}
    kept = with_probability(docs.withColumnsRenamed(extra), targets).where(drawn())
    return kept.drop("topic", "tokens", "probability").withColumnsRenamed({v: k for k, v in extra.items()}).select(docs.columns)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability and draw of every document."""
    docs = with_probability(documents(spark, base_dir, "doc_id", "text", "source", "lang"))
    return docs.select("doc_id", *MARGINS, "tokens", "probability", drawn().alias("chosen"))
