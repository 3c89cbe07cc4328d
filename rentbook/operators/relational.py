"""General relational operators used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_columns(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Append typed NULL placeholder columns that are missing (schema evolution
    by appending; existing columns and their order are kept)."""
    missing = {k: F.lit(None).cast(t) for k, t in fields.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


def ratio_to_previous(df: DataFrame, value: str, base: str, keys: list[str], order: str, out: str) -> DataFrame:
    """``value`` over the previous row's ``base`` within each key (on a dense
    series the previous row is the previous month); NULL on a zero or missing base."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(F.col(base)).over(w)
    return df.withColumn(out, F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double"))
                         .otherwise(F.col(value).cast("double") / prev))


def fill_down(df: DataFrame, keys: list[str], order: str, column: str, out: str, block_rows: int = 100_000) -> DataFrame:
    """``column`` with NULLs replaced by the last value above them within ``keys``, as ``out``.

    Rows are dealt into blocks of ``block_rows`` steps of ``order`` (a row number), so that a
    long group is filled by many tasks. A block starts with the last value of the blocks
    before it, which a table of one row per block tells."""
    rows = df.withColumn("_block", F.floor(F.col(order) / block_rows))
    above = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*keys, "_block").agg(F.max_by(column, F.when(F.col(column).isNotNull(), F.col(order))).alias("_end"))
    starts = ends.select(*keys, "_block", F.last("_end", ignorenulls=True).over(earlier).alias("_start"))
    filled = rows.withColumn(out, F.last(column, ignorenulls=True).over(above)).join(starts, [*keys, "_block"])
    return filled.withColumn(out, F.coalesce(out, "_start")).drop("_block", "_start")


def last_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each key by ``order`` (Spark plans a partial
    per-task limit before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def merge_aliased(df: DataFrame, aliases: DataFrame, key: str, keys: list[str], additive: list[str],
                  rates: list[str]) -> DataFrame:
    """Rows whose ``key`` maps to one canonical entity through ``aliases``
    (alias, canonical) merged: additive columns summed, rates averaged without
    weights. Unmapped keys stand for themselves."""
    a = F.broadcast(aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canon")))
    j = df.join(a, F.col(key) == F.col("_alias"), "left").withColumn(key, F.coalesce("_canon", F.col(key)))
    return j.groupBy(key, *keys).agg(*[F.sum(c).alias(c) for c in additive], *[F.avg(c).alias(c) for c in rates])


def survivorship(frames: list[DataFrame], key: str, attributes: list[str]) -> DataFrame:
    """One row per ``key`` over the union of ``frames`` (in priority order): each
    attribute takes the first source's non-NULL value, else any other source's."""
    parts = [f.select(key, *attributes, F.lit(i).alias("_prio")) for i, f in enumerate(frames)]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    aggs = [F.min_by(F.col(a), F.when(F.col(a).isNotNull(), F.col("_prio")).otherwise(F.lit(1 << 30))).alias(a)
            for a in attributes]
    return u.groupBy(key).agg(*aggs, F.min("_prio").alias("source"))


def exists_flag(left: DataFrame, right: DataFrame, keys: list[str], out: str) -> DataFrame:
    """``left`` with a boolean ``out``: whether ``right`` holds its keys."""
    r = right.select(*keys).distinct().withColumn(out, F.lit(True))
    return left.join(r, keys, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def empty_like(spark, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
