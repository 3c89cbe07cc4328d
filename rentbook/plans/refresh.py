"""Rebuild of only those months of a bridge table that changed deals touch.

Beside the table lies one narrow row per deal from the last build: a digest of all that
is known about the deal, and the months in which it can change a figure. A refresh
compares these rows with today's. Months that a changed, new or vanished deal touches,
before or after the change, are rebuilt and published as new versions of these months;
all others stay as they are. When another input or the configuration has changed, every
month is rebuilt.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.config import DEFAULT, Config
from rentbook.functions.columns import is_won, norm
from rentbook.plans.base import input_files, inputs, one_run
from rentbook.plans.bridges import country_bridge
from rentbook.session import checkpoint_dir
from rentbook.sources.tables import TABLE_NAMES, read_current, read_if_written, read_months, write_months, write_version

#: Tables that are compared deal by deal; each has a ``deal_id``.
DEAL_TABLES = ("deals", "revenue_schedule", "revenue_history", "field_history")


def deal_months(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """``deal_id``, a ``digest`` of its rows in all deal tables, and ``first_month`` and
    ``last_month``, between which the deal can change a monthly figure (null: in none).

    A deal counts from its first date to the month after its last one, which still looks
    back at the book before. It counts on to the end of the reporting range while it is open:
    won and not churned, approved and not closed, or churned without a win. A vacant unit
    counts as taken until the move-in date, so there the months before it are touched too."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    d = inp.table("deals")
    dates = [F.col(x) for x in ("approved_date", "won_date", "lost_date", "last_stage_change_date", "access_date",
                                "churn_date", "churn_notice_date")]
    vacant = inp.table("kitchens").where(norm("status") == "vacant").select("kitchen_id", F.lit(True).alias("vacant")).distinct()
    won = F.coalesce(is_won("stage"), F.lit(False)) & F.col("won_date").isNotNull()
    is_open = F.when(won, F.col("churn_date").isNull()).otherwise(
        F.col("churn_date").isNotNull() | F.coalesce(norm("stage") == "approved", F.lit(False)))
    awaited = F.col("vacant") & F.col("access_date").isNotNull()
    start, end = F.lit(c.spine_start), F.lit(c.spine_end)
    rows = d.join(vacant, "kitchen_id", "left").select(
        "deal_id", F.xxhash64(*d.columns).alias("h"),
        F.when(awaited, start).otherwise(F.last_day(F.least(*dates))).alias("first"),
        F.when(is_open, end).otherwise(F.last_day(F.add_months(F.greatest(*dates), 1))).alias("last"))
    for name in DEAL_TABLES[1:]:
        t = inp.table(name)
        rows = rows.unionByName(t.select("deal_id", F.xxhash64(F.lit(name), *t.columns).alias("h")), allowMissingColumns=True)
    # Sums of hashes do not depend on the order of rows; the decimal can't overflow.
    found = rows.groupBy("deal_id").agg(F.sum(F.col("h").cast("decimal(38,0)")).alias("digest"),
                                        F.greatest(F.min("first"), start).alias("first_month"),
                                        F.least(F.max("last"), end).alias("last_month"))
    return found.withColumn("last_month", F.when(F.col("first_month") <= F.col("last_month"), F.col("last_month")))


def touched_months(before: DataFrame, now: DataFrame) -> list[date]:
    """Month ends that a deal touches whose digest differs between two ``deal_months``, at
    most one per month of the reporting range."""
    b = before.select("deal_id", *[F.col(x).alias(f"old_{x}") for x in ("digest", "first_month", "last_month")])
    changed = now.join(b, "deal_id", "full").where(~F.col("digest").eqNullSafe(F.col("old_digest")))
    spans = changed.select("first_month", "last_month").union(changed.select("old_first_month", "old_last_month")).where(
        "last_month is not null").distinct()
    months = F.explode(F.sequence(F.trunc("first_month", "MM"), F.trunc("last_month", "MM"), F.expr("INTERVAL 1 MONTH")))
    return sorted(r.m for r in spans.select(months.alias("m")).select(F.last_day("m").alias("m")).distinct().collect())


def month_runs(months: list[date]) -> list[tuple[date, date]]:
    """First and last of every run of consecutive month ends."""
    runs: list[tuple[date, date]] = []
    for m in months:
        if runs and (m.replace(day=1) - timedelta(days=1)) == runs[-1][1]:
            runs[-1] = (runs[-1][0], m)
        else:
            runs.append((m, m))
    return runs


def month_ends(first: date, last: date) -> list[date]:
    starts = [date(n // 12, n % 12 + 1, 1) for n in range(first.year * 12 + first.month, last.year * 12 + last.month + 1)]
    return [s - timedelta(days=1) for s in starts]


def _other_inputs(spark: SparkSession, base_dir: str, cfg: Config) -> str:
    """Digest of the configuration and of the files of all tables not compared by deal."""
    parts = [f"/{t}.parquet" for t in TABLE_NAMES if t not in DEAL_TABLES]
    files = sorted((path[path.rindex(part):], size, changed) for path, size, changed in input_files(spark, base_dir)
                   for part in parts if part in path)
    return sha256(repr((cfg, files)).encode()).hexdigest()


@one_run
def refresh_bridge(spark: SparkSession, base_dir: str, path: str, cfg: Config | None = None,
                   job: Callable[..., DataFrame] = country_bridge) -> list[date]:
    """Bring the monthly table of ``job`` at ``path`` up to date and return the rebuilt month
    ends. ``sources.tables.read_months`` reads the table.

    What the deals looked like is recorded after their months are published, so a refresh
    that was stopped is repeated by the next one. One writer per table."""
    c = cfg or DEFAULT
    checkpoint_dir(spark)
    record = os.path.join(path, "_deals")
    other = _other_inputs(spark, base_dir, c)
    now = deal_months(spark, base_dir, c).withColumn("inputs", F.lit(other)).checkpoint()
    before = read_if_written(lambda: read_current(spark, record))
    if before is None or before.where(F.col("inputs") != other).limit(1).count():
        runs = [(c.spine_start, c.spine_end)]
    else:
        runs = month_runs(touched_months(before, now))
    for first, last in runs:
        # Rates divide by the book of the month before, so that month is computed too, but not published.
        part = replace(c, spine_start=max(c.spine_start, first.replace(day=1) - timedelta(days=1)), spine_end=last)
        write_months(job(spark, base_dir, part).where(F.col("month_end") >= F.lit(first)), path)
    write_version(now, record)
    return [m for first, last in runs for m in month_ends(first, last)]


@one_run
def refreshed_country_bridge(spark: SparkSession, base_dir: str, cfg: Config | None = None,
                             path: str | None = None) -> DataFrame:
    """The country table at ``path`` after a refresh. Without ``path`` it is built in a new
    folder under the session's checkpoint folder."""
    path = path or os.path.join(checkpoint_dir(spark), f"country-table-{time.time_ns()}")
    refresh_bridge(spark, base_dir, path, cfg)
    return read_months(spark, path)
