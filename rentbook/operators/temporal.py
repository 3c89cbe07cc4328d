"""Month spine and interval-to-month expansion.

A monthly stock ("active at the month end") is an interval join between facts
and months. Written as a range join, Spark would plan a nested loop. Instead,
each interval is turned into the list of its month starts with
``sequence(first, last, 1 month)`` and exploded: the work is linear in the
number of (row, active month) pairs, needs no join and no shuffle, and runs in
the same codegen stage as the scan.

Interval rules (m is a month end, ms its first day):
  active at m      start <= m and (end is NULL or end > m)
                   -> months trunc(start) .. trunc(end) - 1 month
  overlaps month   start <= m and (end is NULL or end >= ms)
                   -> months trunc(start) .. trunc(end)
  from             start <= m -> months trunc(start) .. spine end
Months are clamped to the spine, and rows with a NULL start or an empty range
are dropped before ``sequence`` (which fails on reversed bounds).
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rentbook.config import Config
from rentbook.functions.columns import c


def _first_of(d: date) -> date:
    return d.replace(day=1)


def month_spine(spark: SparkSession, start: date, end: date, name: str = "month_end") -> DataFrame:
    """One row per month end from start to end, both included."""
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(_first_of(start)), F.lit(_first_of(end)),
                                         F.expr("INTERVAL 1 MONTH"))).alias("ms"))
            .select(F.last_day("ms").alias(name)))


def _explode_months(df: DataFrame, first: Column, last: Column, out: str) -> DataFrame:
    return (df.withColumn("_f", first).withColumn("_l", last)
            .filter(F.col("_f").isNotNull() & (F.col("_f") <= F.col("_l")))
            .withColumn(out, F.explode(F.sequence("_f", "_l", F.expr("INTERVAL 1 MONTH"))))
            .withColumn(out, F.last_day(out))
            .drop("_f", "_l"))


def expand_active(df: DataFrame, start, end, cfg: Config, out: str = "month_end",
                  spine_start: date | None = None, spine_end: date | None = None) -> DataFrame:
    """Rows repeated for each spine month end m with start <= m and (end NULL or end > m)."""
    s0 = F.lit(_first_of(spine_start or cfg.spine_start))
    s1 = F.lit(_first_of(spine_end or cfg.spine_end))
    first = F.greatest(F.trunc(c(start), "MM"), s0)
    first = F.when(c(start).isNull(), F.lit(None).cast("date")).otherwise(first)
    last = F.least(F.coalesce(F.add_months(F.trunc(c(end), "MM"), -1), s1), s1)
    return _explode_months(df, first, last, out)


def expand_overlap(df: DataFrame, start, end, cfg: Config, out: str = "month_end",
                   spine_start: date | None = None, spine_end: date | None = None) -> DataFrame:
    """Rows repeated for each month they touch on any day: start <= m and (end NULL or end >= ms)."""
    s0 = F.lit(_first_of(spine_start or cfg.spine_start))
    s1 = F.lit(_first_of(spine_end or cfg.spine_end))
    first = F.greatest(F.trunc(c(start), "MM"), s0)
    first = F.when(c(start).isNull(), F.lit(None).cast("date")).otherwise(first)
    last = F.least(F.coalesce(F.trunc(c(end), "MM"), s1), s1)
    return _explode_months(df, first, last, out)


def expand_from(df: DataFrame, start, cfg: Config, out: str = "month_end",
                spine_start: date | None = None, spine_end: date | None = None) -> DataFrame:
    """Rows repeated for each spine month end on or after start (NULL start: none)."""
    return expand_active(df, start, F.lit(None).cast("date"), cfg, out, spine_start, spine_end)


#: Months in one column of bits.
WORD = 32


def _month_number(day, cfg: Config) -> Column:
    return F.year(day) * 12 + F.month(day) - (cfg.spine_start.year * 12 + cfg.spine_start.month)


def _words(cfg: Config) -> range:
    return range(0, (cfg.spine_end.year - cfg.spine_start.year) * 12 + cfg.spine_end.month - cfg.spine_start.month + 1, WORD)


def active_bits(start: str, end: str, cfg: Config) -> list[Column]:
    """The spine months m with start <= m and (end NULL or end > m) as bits of a few numbers,
    ``_bits0`` and on. ``bit_or`` unites the months of several rows."""
    first, last = _month_number(start, cfg), F.coalesce(_month_number(end, cfg), F.lit(_words(cfg).stop))

    def below(month: Column, word: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(F.least(month - word, F.lit(WORD)), F.lit(0)))
    return [F.when(first < last, below(last, w) - below(first, w)).alias(f"_bits{w}") for w in _words(cfg)]


def has_bit(month: str, cfg: Config) -> Column:
    """Whether ``month``, within the spine, is among those of ``active_bits``."""
    at = _month_number(month, cfg)
    bits = F.lit(None).cast("long")
    for w in _words(cfg):
        bits = F.when((at >= w) & (at < w + WORD), F.call_function("shiftright", F.col(f"_bits{w}"), at - w)).otherwise(bits)
    return F.coalesce(bits.bitwiseAND(F.lit(1)) == 1, F.lit(False))


def latest_covering(events: DataFrame, ranges: DataFrame, key: str, name: str, day: str) -> DataFrame:
    """Every event (``key``, ``name``, ``day``) once, with the ``value`` of the range of its key
    that covers the day (both ends included, NULL end: open) and starts last; of ranges that
    start on one day the larger value wins. NULL when no range covers the day.

    Events and ranges (``key``, ``start_date``, ``end_date``, ``value``) are merged in the order
    of their days as they stream by, so a long history is not repeated for each event. Only
    ranges that can still win are held: each ends before the one that started earlier."""
    value_type = ranges.schema["value"].dataType
    schema = T.StructType([events.schema[key], events.schema[name], events.schema[day], T.StructField("value", value_type)])
    merged = ranges.select(key, F.col("start_date").alias("_day"), F.lit(None).cast("string").alias(name), "end_date", "value").union(
        events.select(key, day, F.coalesce(name, F.lit("")), F.lit(None).cast("date"), F.lit(None).cast(value_type)))
    # a range has no name, so it comes before the events of its first day
    order = [key, "_day", name, "value"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_schema, now, held, last = to_arrow_schema(schema), None, [], None
        for batch in batches:
            out = []
            for k, date_, event, end, value in zip(*[c.to_pylist() for c in batch.columns]):
                if k != now:
                    now, held = k, []
                if event is None:
                    while held and (end is None or (held[-1][0] is not None and held[-1][0] <= end)):
                        held.pop()
                    held.append((end, value))
                elif (k, event, date_) != last:
                    last = (k, event, date_)
                    while held and held[-1][0] is not None and held[-1][0] < date_:
                        held.pop()
                    out.append((k, event, date_, held[-1][1] if held else None))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out_schema)], schema=out_schema)

    return merged.repartition(key).sortWithinPartitions(*order).mapInArrow(merge, schema)
