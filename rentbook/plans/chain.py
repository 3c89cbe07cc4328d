"""Publishing: the per-market site extracts, column patches of the country
table from refreshed metric tables, and the rebuild chain that writes every
published table in order and resumes after a stop.
"""

from __future__ import annotations

import os
import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentbook.config import Config
from rentbook.plans import bridges, flows, mart, panels, team
from rentbook.plans.base import Build, one_run
from rentbook.session import checkpoint_dir
from rentbook.sources.extracts import export_extracts, patch_columns, replace_table
from rentbook.sources.tables import read_if_written


@one_run
def facility_bridge_export(spark: SparkSession, base_dir: str, cfg: Config | None = None,
                           out_dir: str | None = None, start: date = date(2024, 1, 1)) -> DataFrame:
    """Write the site table from ``start`` on as one extract per market, sorted
    by site and month, and return what was written. Without ``out_dir`` the
    extracts go to a new folder under the session's checkpoint folder."""
    if out_dir is None:
        out_dir = os.path.join(checkpoint_dir(spark), f"site-extracts-{time.time_ns()}")
    fb = bridges.facility_bridge(spark, base_dir, cfg)
    return spark.read.parquet(export_extracts(fb, out_dir, "month_end", start, ["facility_name", "month_end"],
                                              by="country"))


# Country-table columns refreshed by later jobs, and the job feeding each.
PATCHED_COLUMNS = ("churns_excl_transfers", "approved_deals", "xrra_usd", "ae_deals", "ae_cw_prod_trial")
# Columns owned by other jobs that a patch must never touch.
PROTECTED_COLUMNS = ("cws", "rra_usd", "rrl_usd", "gross_rr_usd")


@one_run
def patch_source(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """One row per (month, market) of the refreshed metrics: strict churns,
    strict approvals, move-in revenue priced from fee history, producing-rep
    units and units per ramped rep."""
    k = ["month_end", "country"]
    with Build(spark, base_dir, [cfg]) as build:
        build.store_all({"segments": team.rep_segment}, spark, base_dir, cfg)
        part = build.store_all({"churns": flows.churns_strict, "approvals": flows.approved_deals_strict,
                                "move_ins": flows.access_rr_from_history, "reps": team.producing_reps,
                                "ramped": team.ramped_headcount}, spark, base_dir, cfg)
        src = (part["churns"].join(part["approvals"], k, "full")
               .join(part["move_ins"].select(*k, F.col("rrx_usd").alias("xrra_usd")), k, "full")
               .join(part["reps"].select(*k, F.col("ae_kitchens").alias("ae_deals")), k, "left")
               .join(part["ramped"].select(*k, "ramped_aes"), k, "left"))
        return build.publish(src.select(
            *k, "churns_excl_transfers", "approved_deals", "xrra_usd", "ae_deals",
            F.round(F.col("ae_deals") / F.when(F.col("ramped_aes") > 0, F.col("ramped_aes")), 4).alias("ae_cw_prod_trial")))


@one_run
def bridge_patch_merge(spark: SparkSession, base_dir: str, cfg: Config | None = None,
                       target: DataFrame | None = None) -> DataFrame:
    """The country table with the refreshed columns patched in by key: no row is
    inserted, protected columns are untouched, and a missing refreshed
    approval count keeps the table's value."""
    t = target if target is not None else bridges.country_bridge(spark, base_dir, cfg)
    cols = [c for c in PATCHED_COLUMNS if c not in PROTECTED_COLUMNS]
    return patch_columns(t, patch_source(spark, base_dir, cfg), ["month_end", "country"], cols,
                         keep_if_null=("approved_deals",))


STATE_SCHEMA = T.StructType([T.StructField("run", T.StringType()), T.StructField("step", T.StringType()), T.StructField("rows", T.LongType()),
                             T.StructField("seconds", T.DoubleType()), T.StructField("finished_at", T.TimestampType())])


def _chain_steps(spark, base_dir, cfg):
    return [
        ("site_dimension", lambda: mart.facility_dimension_copy(spark, base_dir, cfg)),
        ("country_bridge", lambda: bridges.country_bridge(spark, base_dir, cfg)),
        ("site_bridge", lambda: bridges.facility_bridge(spark, base_dir, cfg)),
        ("rep_table", lambda: team.rep_productivity_table(spark, base_dir, cfg)),
        ("approvals_by_site", lambda: flows.approved_tcv_by_facility(spark, base_dir, cfg)),
        ("country_panel", lambda: panels.country_panel(spark, base_dir, cfg)),
    ]


def finished_steps(spark: SparkSession, out_root: str) -> DataFrame:
    """The steps that chain runs under ``out_root`` have finished (empty when none)."""
    state = os.path.join(out_root, "_chain_state")
    found = read_if_written(lambda: spark.read.schema(STATE_SCHEMA).parquet(state))
    return spark.createDataFrame([], STATE_SCHEMA) if found is None else found


@one_run
def refresh_chain(spark: SparkSession, base_dir: str, out_root: str, cfg: Config | None = None,
                  stop_after: str | None = None) -> DataFrame:
    """Rebuild the published tables in order (site copy, country table, site
    table, rep table, approvals by site, panel), each written as the newest
    version of its table under ``out_root``. A step is recorded as finished only
    after its table is written.

    When the newest run under ``out_root`` was stopped, this call resumes it from
    its first unfinished step. Otherwise it starts a new run, which rebuilds every
    table from the current data. ``stop_after`` ends the run after that step.
    Returns one row per step with its status."""
    state = os.path.join(out_root, "_chain_state")
    steps = _chain_steps(spark, base_dir, cfg)
    newest = finished_steps(spark, out_root).groupBy("run").agg(F.collect_set("step").alias("steps")).orderBy(
        F.desc("run")).first()
    stopped = newest is not None and any(step not in newest.steps for step, _ in steps)
    run, done = (newest.run, newest.steps) if stopped else (f"{time.time_ns():020d}", [])
    report = []
    for i, (step, build) in enumerate(steps):
        if step in done:
            report.append((i, step, "skipped", None))
            continue
        t0 = time.perf_counter()
        path = os.path.join(out_root, step)
        rows = spark.read.parquet(replace_table(build(), path)).count()
        spark.createDataFrame([(run, step, rows, time.perf_counter() - t0)],
                              "run string, step string, rows bigint, seconds double") \
            .withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(state)
        report.append((i, step, "done", rows))
        if stop_after == step:
            break
    return spark.createDataFrame(report, "step_order int, step string, status string, rows bigint")


@one_run
def run_refresh_chain(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """The chain into a new folder under the session's checkpoint folder, run
    in two parts (stopped after the site table, then resumed)."""
    out_root = os.path.join(checkpoint_dir(spark), f"chain-{time.time_ns()}")
    refresh_chain(spark, base_dir, out_root, cfg, stop_after="site_bridge")
    return refresh_chain(spark, base_dir, out_root, cfg)
