"""Monthly stocks added up from changes.

A stock that sums over its rows needs no row per month: a row adds its value in the
month it starts to count and takes it away in the month it stops. The changes are summed
per market and month first, which leaves a small table, and a running sum over its
months gives the stock. The work is linear in the rows, however long they count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.operators.totals import with_total


def span(start: Column, end: Column | None, values: dict[str, Column]) -> list[tuple[Column, dict[str, Column]]]:
    """The two changes of a row that counts ``values`` at every month end m with
    ``start <= m`` and ``end > m`` (null ``end``: open; null ``start``: never)."""
    first = F.last_day(start)
    if end is None:
        return [(first, values)]
    last = F.last_day(end)
    counts = last.isNull() | (last > first)
    return [(F.when(counts, first), values), (F.when(first.isNotNull() & counts, last), {k: -v for k, v in values.items()})]


def changes(df: DataFrame, grain: str, measures: list[str], specs: list[tuple[Column, dict[str, Column]]]) -> DataFrame:
    """One row per change of ``df``: its ``month_end``, ``grain`` and all ``measures``, 0 unless given."""
    rows = [F.struct(month.alias("month_end"), *[values.get(m, F.lit(0)).cast("long").alias(m) for m in measures])
            for month, values in specs]
    return df.select(grain, F.explode(F.array(*rows)).alias("_c")).select(grain, "_c.*").where("month_end is not null")


def running_stock(changed: DataFrame, grain: str, measures: list[str], cfg: Config) -> DataFrame:
    """The stocks at every month end of the reporting range per ``grain`` value and in total,
    where the first measure isn't 0. Changes before the range count from its start."""
    start, end = F.lit(cfg.spine_start), F.lit(cfg.spine_end)
    sums = [F.sum(m).alias(m) for m in measures]
    monthly = with_total(changed.where(F.col("month_end") <= end).withColumn("month_end", F.greatest("month_end", start)),
                         ["month_end"], grain, sums, cfg.total_label)
    # Months without a change show the stock too: at most one row per grain value and month.
    months = F.sequence(F.trunc(start, "MM"), F.trunc(end, "MM"), F.expr("INTERVAL 1 MONTH"))
    still = monthly.select(grain).distinct().select(F.explode(months).alias("month_end"), grain).select(
        F.last_day("month_end").alias("month_end"), grain, *[F.lit(0).cast("long").alias(m) for m in measures])
    so_far = Window.partitionBy(grain).orderBy("month_end")
    dense = monthly.unionByName(still).groupBy("month_end", grain).agg(*sums)
    return dense.select("month_end", grain, *[F.sum(m).over(so_far).alias(m) for m in measures]).where(F.col(measures[0]) != 0)
