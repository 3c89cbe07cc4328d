"""Typed, column-pruned reads of the input tables.

Every reader selects only the columns the jobs use, so Parquet scans read a
narrow schema, and applies the few type fixes the raw tables need (text months
in the exchange-rate table, UTC change timestamps). Filters applied later by the
jobs reach the scan through Catalyst.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.session import session_time_zone

TABLE_NAMES = (
    "countries", "fx_rates", "roster", "user_history", "facilities", "accounts",
    "kitchens", "deals", "revenue_schedule", "revenue_history", "field_history",
    "metrics_mart",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Raw read of one input table."""
    return spark.read.parquet(table_path(base_dir, name))


def utc_date(col, spark: SparkSession):
    """Calendar date in UTC of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col, session_time_zone(spark)))


def month_from_text(col):
    """A month key stored as text ('YYYY-MM-01 00:00:00+00:00' or 'YYYY-MM-01')."""
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> str:
    """Replace the table at ``path`` by writing ``df`` as its newest version.

    Each version is a new folder and its id is appended to the table's small
    ``_versions`` log; earlier versions are never removed or overwritten, so
    readers of the previous version are not disturbed (one writer per table).
    Returns the folder written."""
    version = f"{time.time_ns():020d}"
    target = os.path.join(path, f"v{version}")
    w = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.save(target)
    df.sparkSession.createDataFrame([(version,)], "version string").write.mode("append").parquet(
        os.path.join(path, "_versions"))
    return target


def read_current(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest version of a table written with ``write_version``."""
    v = spark.read.parquet(os.path.join(path, "_versions")).agg(F.max("version")).first()[0]
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.option("header", "true")
    return r.load(os.path.join(path, f"v{v}"))


def write_months(df: DataFrame, path: str, month: str = "month_end") -> None:
    """Replace those months of the table at ``path`` that ``df`` holds, and leave the others.

    The months go to a new version folder, and then the table's ``_months`` log names the
    version of each; nothing is overwritten."""
    version = f"{time.time_ns():020d}"
    target = os.path.join(path, f"v{version}")
    # One task per month keeps a month's rows in few files; adaptive execution splits large months.
    df.withColumn("_month", F.col(month)).repartition("_month").write.partitionBy("_month").parquet(target)
    df.sparkSession.read.parquet(target).select(F.col("_month").cast("string").alias("month"), F.lit(version).alias("version")) \
        .distinct().coalesce(1).write.mode("append").parquet(os.path.join(path, "_months"))


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of every month of a table written with ``write_months``."""
    newest = spark.read.parquet(os.path.join(path, "_months")).groupBy("month").agg(F.max("version").alias("v")).collect()
    return spark.read.parquet(*sorted(os.path.join(path, f"v{r.v}", f"_month={r.month}") for r in newest))


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None when its path does not exist yet. Other errors are
    raised, so a storage fault is never taken for an empty table."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_source(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None,
                markets: list[str] | None = None, country_col: str = "country",
                drop_deleted: bool = False) -> DataFrame:
    """Typed, column-pruned read of one input table, restricted to ``markets``
    when given; ``drop_deleted`` drops soft-deleted rows (used for capacity and
    fee schedules, never for deals). The filters reach the Parquet scan."""
    df = read_table(spark, base_dir, name)
    if columns:
        df = df.select(*columns)
    if markets is not None:
        df = df.filter(F.col(country_col).isin(*markets))
    if drop_deleted:
        df = df.filter(~F.coalesce(F.col("is_deleted"), F.lit(False)))
    return df


def append_table(df: DataFrame, path: str) -> None:
    """Insert ``df`` into the table at ``path``, creating it on first use."""
    df.write.mode("append").parquet(path)
