"""Bridge QA: closed-month drift against a locked baseline, frozen-feed
(flat-line) detection, append-only baseline locking, and the sentinel run
that records findings, locks unseen keys, then fails when anything was found.

The baseline is a Parquet folder keyed by (month_end, country, metric). It is
only ever appended to (new keys), never updated, so a locked value stays the
reference for later runs. A sentinel run keeps its findings in a table and locks
new keys before it fails, so a failing run loses neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentbook.config import Config
from rentbook.plans.base import inputs, one_run
from rentbook.sources.tables import read_if_written

# Metrics checked for drift, by kind (tolerance rule per kind).
RATE_METRICS = ("rra", "rrl", "nrra", "occupancy", "live_sold_rate")
MONEY_METRICS = ("gross_rr_usd", "rr_after_mko_mfo_usd", "nrra_usd")
COUNT_METRICS = ("cws", "approved_deals", "churns_excl_transfers", "net_adds", "total_kitchens", "occupied_kitchens")
# Series watched for a frozen upstream feed.
FLATLINE_METRICS = ("occupancy", "live_sold_rate", "gross_rr_usd", "rr_after_mko_mfo_usd")

BASELINE_SCHEMA = T.StructType([
    T.StructField("month_end", T.DateType()), T.StructField("country", T.StringType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("locked_at", T.TimestampType())])


class QAFailed(RuntimeError):
    """Raised by a sentinel run that found drift or flat lines (after locking)."""


def closed_long(bridge: DataFrame, cfg: Config, metrics=RATE_METRICS + MONEY_METRICS + COUNT_METRICS) -> DataFrame:
    """(month_end, country, metric, value) of closed months, NULL values dropped."""
    closed = bridge.filter(F.col("month_end") < F.lit(cfg.current_month_start))
    lg = closed.select("month_end", "country", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["month_end", "country"], list(metrics), "metric", "value")
    return lg.filter(F.col("value").isNotNull())


def metric_kind(metric=None):
    metric = F.col("metric") if metric is None else metric
    return (F.when(metric.isin(*RATE_METRICS), "rate").when(metric.isin(*MONEY_METRICS), "money")
            .when(metric.isin(*COUNT_METRICS), "count"))


def market_checksums(values: DataFrame) -> DataFrame:
    """Number and checksum of all values of a month and market, in whatever order."""
    return values.groupBy("month_end", "country").agg(
        F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("metric", "value")).alias("hash")).alias("checksum"))


def changed_markets(current: DataFrame, locked: DataFrame) -> DataFrame:
    """(month_end, country) whose values are not all equal to the locked ones. Months are
    compared by one checksum each, and only those that differ market by market."""
    def of_months(markets):
        return markets.groupBy("month_end").agg(
            F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("country", "checksum")).alias("hash")).alias("checksum"))

    now, then = market_checksums(current), market_checksums(locked)
    in_changed_months = now.join(of_months(now).join(of_months(then), ["month_end", "checksum"], "left_anti"),
                                 "month_end", "left_semi")
    return in_changed_months.join(then, ["month_end", "country", "checksum"], "left_anti").select("month_end", "country")


def drift_check(current: DataFrame, baseline: DataFrame, cfg: Config) -> DataFrame:
    """Closed-month values that moved since they were locked, beyond the
    tolerance of their kind: rates 0.003, money max(1000, 1% of the locked
    value), counts 0.5. A value that became NULL is not in ``current`` and so
    is not reported. Values are compared one by one only in months and markets
    whose checksums differ, so unchanged history costs one aggregation."""
    k = ["month_end", "country", "metric"]
    changed = changed_markets(current.select(*k, "value"), baseline.select(*k, "value"))
    b = baseline.select(*k, F.col("value").alias("locked_value"))
    j = (current.join(changed, ["month_end", "country"], "left_semi")
         .join(b, k, "inner").withColumn("kind", metric_kind()))
    tol = (F.when(F.col("kind") == "rate", F.lit(cfg.drift_rate_tol))
           .when(F.col("kind") == "money", F.greatest(F.lit(cfg.drift_money_abs),
                                                       F.abs(F.col("locked_value")) * cfg.drift_money_rel))
           .otherwise(F.lit(cfg.drift_count_tol)))
    j = j.withColumn("tolerance", tol).withColumn("diff", F.col("value") - F.col("locked_value"))
    return (j.filter(F.abs("diff") > F.col("tolerance"))
            .select(F.lit("drift").alias("check"), "month_end", "country", "metric", "kind", "locked_value",
                    F.col("value").alias("current_value"), "diff", "tolerance"))


def flatline_long(current: DataFrame, cfg: Config) -> DataFrame:
    """Series among the watched metrics whose newest non-zero closed values are
    all equal at 6 decimals (they need not be consecutive months)."""
    n = cfg.flatline_points
    s = current.filter(F.col("metric").isin(*FLATLINE_METRICS) & (F.col("value") != 0))
    w = Window.partitionBy("country", "metric").orderBy(F.col("month_end").desc())
    s = s.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).withColumn("v", F.round("value", 6))
    g = s.groupBy("country", "metric").agg(F.count("*").alias("n"), F.count_distinct("v").alias("d"),
                                           F.max("month_end").alias("month_end"), F.max("v").alias("value"))
    return (g.filter((F.col("n") == n) & (F.col("d") == 1))
            .select(F.lit("flatline").alias("check"), "month_end", "country", "metric",
                    metric_kind().alias("kind"), F.lit(None).cast("double").alias("locked_value"),
                    F.col("value").alias("current_value"), F.lit(None).cast("double").alias("diff"),
                    F.lit(None).cast("double").alias("tolerance")))


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """The locked baseline, or an empty typed frame when none exists yet (read
    through Spark, so the baseline may live on any shared storage)."""
    found = read_if_written(lambda: spark.read.schema(BASELINE_SCHEMA).parquet(path))
    return spark.createDataFrame([], BASELINE_SCHEMA) if found is None else found


def lock_baseline(spark: SparkSession, current: DataFrame, path: str) -> DataFrame:
    """Append the (month, market, metric) values not yet in the baseline at
    ``path``; existing keys are never updated. Returns the appended rows.

    The new rows are computed and checkpointed before the append, so the
    folder is not read and written by the same plan."""
    base = read_baseline(spark, path).select("month_end", "country", "metric")
    new = (current.join(base, ["month_end", "country", "metric"], "left_anti")
           .select("month_end", "country", "metric", "value", F.current_timestamp().alias("locked_at")))
    new = new.checkpoint(eager=True)
    new.write.mode("append").parquet(path)
    return new


@one_run
def qa_sentinel(spark: SparkSession, base_dir: str, baseline_path: str, findings_path: str, cfg: Config | None = None,
                bridge: DataFrame | None = None) -> DataFrame:
    """One QA run over the country bridge (the published table when given as ``bridge``,
    else built anew): append drift and flat-line findings to the table at
    ``findings_path``, lock unseen keys, and only then raise ``QAFailed`` if anything
    was found. Returns the (empty) findings of a clean run."""
    from rentbook.plans.bridges import country_bridge
    from rentbook.session import checkpoint_dir
    c = inputs(spark, base_dir, cfg).cfg
    checkpoint_dir(spark)
    br = bridge if bridge is not None else country_bridge(spark, base_dir, cfg)
    cur = closed_long(br, c).checkpoint(eager=True)
    findings = drift_check(cur, read_baseline(spark, baseline_path), c).unionByName(flatline_long(cur, c))
    findings = findings.withColumn("checked_at", F.current_timestamp()).checkpoint(eager=True)
    findings.write.mode("append").parquet(findings_path)
    lock_baseline(spark, cur, baseline_path)
    found = findings.count()
    if found:
        raise QAFailed(f"bridge QA found {found} findings, kept in {findings_path}")
    return findings
