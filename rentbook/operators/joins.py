"""Joins that broadcast a side only when it is proven small, and joins that never do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_checked(df: DataFrame, max_rows: int, bound_by: DataFrame | None = None) -> DataFrame:
    """Broadcast hint only when the frame is proven small; otherwise the frame is
    returned as is and the planner picks a shuffle join.

    The proof is a row count of ``bound_by`` when given: a source table the frame
    cannot have more rows than (a projection or aggregation of it), whose plain
    count Parquet answers from file footers. Without it the frame itself is
    counted."""
    n = (bound_by if bound_by is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df


def by_sorting(df: DataFrame) -> DataFrame:
    """``df``, which grows with the deals, for a join that merges sorted sides. Spark judges a
    table by the size of its files, which hold few bytes a row: left to itself, it would
    broadcast a million deals through the driver."""
    return df.hint("merge")


def dealt_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` shuffled by ``key`` into all shuffle partitions, for rows that are repeated by month
    afterwards. Adaptive execution would merge partitions that are still small at this point,
    and then one task would repeat and sort the rows of many."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
