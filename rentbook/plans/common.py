"""Helpers shared by the metric jobs: the month grid, market total rows and
zero-filled dense grids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentbook.config import Config
from rentbook.operators.temporal import month_spine
from rentbook.operators.totals import with_total
from rentbook.plans.base import inputs
from rentbook.plans.conform import markets


def cfg_of(spark: SparkSession, base_dir: str, cfg: Config | None) -> Config:
    return inputs(spark, base_dir, cfg).cfg


def months(spark: SparkSession, cfg: Config) -> DataFrame:
    """Month ends of the reporting range (both ends included)."""
    return month_spine(spark, cfg.spine_start, cfg.spine_end)


def by_market(df: DataFrame, aggs: list[Column], cfg: Config, month: str = "month_end",
              grain: str = "country") -> DataFrame:
    """Aggregate per (month, market) and per month with the total label, in one pass."""
    return with_total(df, [month], grain, aggs, cfg.total_label)


def market_grid(spark: SparkSession, base_dir: str, cfg: Config, total: bool = True) -> DataFrame:
    """Every (month end, market) of the range, plus the total label when asked.

    Months x markets is a product of two fixed-size lists (about 84 x the
    number of markets), built with explode rather than a join."""
    names = markets(spark, base_dir, cfg).select("country")
    if total:
        names = names.unionByName(spark.range(1).select(F.lit(cfg.total_label).alias("country")))
    s0, s1 = cfg.spine_start.replace(day=1), cfg.spine_end.replace(day=1)
    return (names.select(F.explode(F.sequence(F.lit(s0), F.lit(s1), F.expr("INTERVAL 1 MONTH")))
                         .alias("ms"), "country")
            .select(F.last_day("ms").alias("month_end"), "country"))


def on_grid(agg: DataFrame, grid: DataFrame, fill: list[str], keys=("month_end", "country")) -> DataFrame:
    """Facts placed on a dense grid: grid rows left-joined to the facts, measures 0-filled."""
    return grid.join(agg, list(keys), "left").fillna(0, subset=fill)


def prev_month_end(col: str = "month_end") -> Column:
    return F.last_day(F.add_months(F.trunc(F.col(col), "MM"), -1))


def in_range(col: str, cfg: Config) -> Column:
    return F.col(col).between(F.lit(cfg.spine_start), F.lit(cfg.spine_end))


def full_join(a: DataFrame, b: DataFrame, keys=("month_end", "country")) -> DataFrame:
    """Full outer join on keys that may be NULL (a NULL market matches itself)."""
    ra = a.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *[c for c in a.columns if c not in keys])
    rb = b.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in b.columns if c not in keys])
    cond = None
    for k in keys:
        e = F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}"))
        cond = e if cond is None else cond & e
    j = ra.join(rb, cond, "full")
    rest = [c for c in j.columns if not c.startswith("_l_") and not c.startswith("_r_")]
    return j.select(*[F.coalesce(f"_l_{k}", f"_r_{k}").alias(k) for k in keys], *rest)


def folded(tables: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Small tables with one row per key side by side: their number and yes/no columns, renamed
    ``table__column``, as double. NULL keys match each other.

    The tables are stacked and folded by one aggregation, which keeps the plan small where a
    chain of joins would not. A table's columns travel as one list, and get columns of their
    own only where the rows of a key meet."""
    parts, columns = [], []
    for name, df in tables.items():
        own = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, (T.NumericType, T.BooleanType))]
        parts.append(df.select(*keys, F.lit(name).alias("_table"), F.array(*[F.col(x).cast("double") for x in own]).alias("_values")))
        columns += [F.max(F.when(F.col("_table") == name, F.get("_values", F.lit(i)))).alias(f"{name}__{x}") for i, x in enumerate(own)]
    return reduce(DataFrame.unionByName, parts).repartition(*keys).groupBy(*keys).agg(*columns)
