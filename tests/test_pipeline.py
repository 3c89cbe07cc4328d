"""Properties of the assembled tables, QA locking and the rebuild chain."""

import os
import shutil
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from rentbook.plans import bridges, chain, flows, quality
from rentbook.plans.base import inputs
from rentbook.sources.tables import read_current
from tests.test_streaming import flows_counted


def test_bridge_shape_and_sums(spark, sf0001):
    br = bridges.country_bridge(spark, sf0001)
    assert tuple(br.columns) == bridges.COUNTRY_COLUMNS and len(br.columns) == 157
    rows = br.collect()
    assert len({(r["month_end"], r["country"]) for r in rows}) == len(rows)
    by = {}
    for r in rows:
        by.setdefault(r["month_end"], {})[r["country"]] = r
    for m, g in by.items():
        tot, parts = g["TOTAL"], [r for c, r in g.items() if c != "TOTAL"]
        for col in ("kitchens_all_facilities", "all_facilities"):
            assert abs((tot[col] or 0) - sum(r[col] or 0 for r in parts)) < 1e-6 * max(1.0, abs(tot[col] or 0))
        for r in g.values():
            if r["kitchens_all_facilities"] is not None:
                assert r["kitchens_live_facilities"] + r["kitchens_non_live_facilities"] == r["kitchens_all_facilities"]
            assert abs((r["nrra_usd"] or 0) - ((r["rra_usd"] or 0) - (r["rrl_usd"] or 0))) < 1e-6


def test_flow_totals_equal_the_sum_of_all_groups(spark, sf0001):
    from rentbook.plans import book, flows
    for df, col in ((flows.access_rr_flows(spark, sf0001), "xrra_usd"), (book.gross_rr(spark, sf0001), "gross_rr_usd")):
        by = {}
        for r in df.collect():
            by.setdefault(r["month_end"], {})[r["country"]] = r[col]
        for g in by.values():
            parts = sum(v for c, v in g.items() if c != "TOTAL")
            assert abs(g["TOTAL"] - parts) <= 1e-6 * max(1.0, abs(parts))


def test_site_bridge_shape(spark, sf0001):
    fb = bridges.facility_bridge(spark, sf0001)
    assert tuple(fb.columns) == bridges.FACILITY_COLUMNS and len(fb.columns) == 136
    assert fb.groupBy("month_end", "facility_id").count().filter("count > 1").count() == 0


def test_locking_twice_adds_nothing_and_drift_finds_a_moved_value(spark, sf0001):
    cfg = inputs(spark, sf0001).cfg
    cur = quality.closed_long(bridges.country_bridge(spark, sf0001), cfg)
    path = os.path.join(tempfile.mkdtemp(prefix="rentbook-baseline-"), "baseline")
    first = quality.lock_baseline(spark, cur, path).count()
    assert first == cur.count() > 0
    assert quality.lock_baseline(spark, cur, path).count() == 0
    assert quality.drift_check(cur, quality.read_baseline(spark, path), cfg).count() == 0
    moved = quality.read_baseline(spark, path).withColumn(
        "value", F.when(F.col("metric") == "gross_rr_usd", F.col("value") + 5000).otherwise(F.col("value")))
    found = quality.drift_check(cur, moved, cfg)
    tol = F.greatest(F.lit(1000.0), F.abs(F.col("value") + 5000) * 0.01)
    expected = cur.filter((F.col("metric") == "gross_rr_usd") & (tol < 5000)).count()
    assert expected > 0 and found.count() == expected


def test_chain_resumes_after_a_stop(spark, sf0001):
    root = tempfile.mkdtemp(prefix="rentbook-chain-")
    first = {r["step"]: r["status"] for r in chain.refresh_chain(spark, sf0001, root, stop_after="country_bridge").collect()}
    assert first == {"site_dimension": "done", "country_bridge": "done"}
    second = {r["step"]: r["status"] for r in chain.refresh_chain(spark, sf0001, root).collect()}
    assert second["site_dimension"] == "skipped" and second["country_bridge"] == "skipped"
    assert second["country_panel"] == "done"
    assert read_current(spark, os.path.join(root, "site_bridge")).count() > 0


def test_a_finished_chain_runs_again_on_changed_deals(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="rentbook-chain-")
    tables, out = os.path.join(root, "tables"), os.path.join(root, "out")
    shutil.copytree(sf0001, tables, ignore=shutil.ignore_patterns("deals.parquet"))
    deals = spark.read.parquet(os.path.join(sf0001, "deals.parquet"))
    os.chmod(tables, 0o755)
    deals.write.parquet(os.path.join(tables, "deals.parquet"))
    monkeypatch.setattr(chain, "_chain_steps", lambda *args: [
        ("wins", lambda: flows.closed_wins(*args)), ("approvals", lambda: flows.approved_tcv_by_facility(*args))])
    steps = {}

    def run(**kwargs):
        steps.update((r["step"], r["status"]) for r in chain.refresh_chain(spark, tables, out, **kwargs).collect())
        return read_current(spark, os.path.join(out, "wins")).agg(F.sum("cws")).first()[0]
    first = run()
    won = deals.join(flows_counted(spark, sf0001), "deal_id", "left_semi").limit(5)
    won.withColumn("deal_id", -F.col("deal_id")).write.mode("append").parquet(os.path.join(tables, "deals.parquet"))
    # a new run publishes the changed deals; stopped after its first table, it resumes with the second
    assert run(stop_after="wins") == first + 2 * 5 and steps["wins"] == "done"
    run()
    assert steps == {"wins": "skipped", "approvals": "done"}
    assert spark.read.parquet(os.path.join(out, "wins", "_versions")).count() == 2


def test_a_session_without_a_checkpoint_folder_builds_the_country_table(sf0001):
    job = ("import sys; from rentbook.session import build_session; from rentbook.plans.bridges import country_bridge\n"
           "print('rows', country_bridge(build_session('local[4]', 4), sys.argv[1]).count())")
    env = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="rentbook-conf-")}
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", job, sf0001], env=env, cwd=root, capture_output=True, text=True, timeout=900)
    assert int(out.stdout.split("rows")[-1]) > 0, out.stderr[-3000:]


def test_go_live_conflicts_are_reported_only_when_the_set_changes(spark, sf0001):
    from rentbook.plans import mart
    state = os.path.join(tempfile.mkdtemp(prefix="rentbook-golive-"), "state")
    first = mart.report_go_live_conflicts(spark, sf0001, state)
    assert first is not None
    assert mart.report_go_live_conflicts(spark, sf0001, state) is None


def test_a_failing_check_keeps_its_findings_and_locks_first(spark, sf0001):
    import pytest
    root = tempfile.mkdtemp(prefix="rentbook-qa-")
    baseline, findings = os.path.join(root, "baseline"), os.path.join(root, "findings")
    months = "explode(sequence(date'2026-01-01', date'2026-06-01', interval 1 month))"
    metrics = quality.RATE_METRICS + quality.MONEY_METRICS + quality.COUNT_METRICS
    # Made up for the test: six closed months whose occupancy never moves.
    bridge = spark.range(1).selectExpr(f"{months} as m").selectExpr(
        "last_day(m) as month_end", "'Aldoria' as country",
        *[f"{'0.5D' if x == 'occupancy' else 'month(m) * 1000D'} as {x}" for x in metrics])
    with pytest.raises(quality.QAFailed):
        quality.qa_sentinel(spark, sf0001, baseline, findings, bridge=bridge)
    kept = spark.read.parquet(findings).collect()
    assert [(r["check"], r["metric"], r["current_value"]) for r in kept] == [("flatline", "occupancy", 0.5)]
    assert quality.read_baseline(spark, baseline).count() == 6 * len(metrics)


def test_panel_lines_are_ordered_and_feeders_follow_their_headline(spark, sf0001):
    from rentbook.plans import panels
    rows = panels.country_panel(spark, sf0001).select("block_order", "line", "metric", "country").collect()
    assert [(r[0], r[1]) for r in rows] == sorted((r[0], r[1]) for r in rows)
    blocks = {}
    for r in rows:
        blocks.setdefault(r["block_order"], {})[r["line"]] = r["metric"]
    assert [tuple(blocks[i][n] for n in sorted(blocks[i])) for i in range(len(panels.BLOCKS))] == [
        (b.field, *b.feeders) for b in panels.BLOCKS]


def test_months_without_a_feed_row_show_fresh_revenue(spark, sf0001):
    from rentbook.plans import flows, mart
    k = ["month_end", "country"]
    lacking = flows.fresh_rr_flows(spark, sf0001).join(mart.mart_slice(spark, sf0001), k, "left_anti").where("rrl_usd > 0")
    shown = bridges.country_bridge(spark, sf0001).select(*k, F.col("rrl_usd").alias("shown"))
    rows = lacking.join(shown, k).collect()
    assert rows and all(abs(r["shown"] - r["rrl_usd"]) < 1e-6 * r["rrl_usd"] for r in rows)
