"""Small inputs, made up for the tests, with results worked out by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.operators.relational import fill_down
from rentbook.operators.totals import distinct_with_total
from rentbook.plans import book, bridges, capacity, conform, derived, flows, mart, panels, quality, sites, team

JAN, FEB, MAR = date(2026, 1, 31), date(2026, 2, 28), date(2026, 3, 31)
CFG = Config(as_of=date(2026, 3, 15))


@pytest.fixture
def given(spark, monkeypatch):
    """Replaces a job by a fixed table."""
    def replace(module, name, rows, schema):
        df = spark.createDataFrame(rows, schema)
        monkeypatch.setattr(module, name, lambda *args, **kwargs: df)
    return replace


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("block_rows", [1, 3, 100])
def test_labels_are_filled_down_across_blocks(spark, block_rows):
    df = spark.createDataFrame([("f", 1, None), ("f", 2, "a"), ("f", 5, None), ("f", 9, None), ("f", 10, "b"), ("f", 11, None),
                                ("g", 3, None), ("g", 4, "c")], "file string, n int, label string")
    got = fill_down(df, ["file"], "n", "label", "label", block_rows)
    assert rows(got.select("file", "n", "label")) == sorted(
        [("f", 1, None), ("f", 2, "a"), ("f", 5, "a"), ("f", 9, "a"), ("f", 10, "b"), ("f", 11, "b"), ("g", 3, None),
         ("g", 4, "c")], key=str)


def test_mentions_and_authors(spark):
    df = spark.createDataFrame([
        (1, "m", "A", JAN, "Ann@x.test", "Ann", 2, "see @Bo@x.test, @cy@x.test", '["BO@x.test", " di@x.test "]'),
        (2, "m", "A", JAN, " ann@x.test", "Ann B", 1, "none", "broken")],
        "comment_id int, metric string, country string, month_end date, author string, author_name string, created_at int, "
        "text string, mentions_json string")
    assert {r.comment_id: sorted(r.mentions) for r in derived.comment_mentions(df).collect()} == {
        1: ["bo@x.test", "cy@x.test", "di@x.test"], 2: []}
    assert rows(derived.author_directory(df)) == [("ann@x.test", "Ann B", 2)]


def test_whole_distributions_are_filled(spark, tmp_path, given):
    given(mart, "mart_slice", [(JAN, "A", 0.0, 0.0, 0.0), (FEB, "A", 0.5, 0.5, 0.0), (date(2026, 4, 30), "A", 0.0, 0.0, 0.0)],
          "month_end date, country string, rev_segment_a double, rev_segment_b double, rev_segment_c double")
    given(book, "segment_mix", [(m, "A", 0.1, 0.2, 0.3, 0.4) for m in (JAN, FEB)],
          "month_end date, country string, rr_pct_startups double, rr_pct_independents double, rr_pct_growth double, rr_pct_enterprise double")
    got = {r.month_end.month: tuple(r)[2:] for r in derived.distribution_fill(spark, str(tmp_path), CFG).collect()}
    assert got == {1: (True, 0.1, 0.2, pytest.approx(0.7)), 2: (False, 0.5, 0.5, 0.0), 4: (False, 0.0, 0.0, 0.0)}


def test_distribution_panel(spark, tmp_path, given):
    heads = {"cws": 4.0, "rra_usd": None}
    buckets = dict.fromkeys(b for _, _, bs in panels.DISTRIBUTIONS for b in bs) | {"cw_pct_growth": 0.75}
    values = heads | buckets
    given(panels, "country_bridge", [(JAN, "A", *values.values())], "month_end date, country string, " + ", ".join(
        f"{c} double" for c in values))
    got = panels.distribution_panel(spark, str(tmp_path), CFG).collect()
    assert len(got) == len(buckets) and sum(r.share for r in got) == 0.75
    assert {(r.distribution, r.headline) for r in got} == {("term_mix_count", 4.0), ("term_mix_fee", None), ("segment_mix_wins", 4.0)}


def test_metric_descriptions(spark, tmp_path, given):
    given(mart, "mart_long", [("cws", 1.0), ("churns", 2.0), ("unheard_of", 3.0), ("net_adds", None)], "metric string, value double")
    got = {r.metric: (r.name, r.source) for r in panels.describe_metrics(spark, str(tmp_path), CFG).collect()}
    assert got == {"cws": ("Closed wins", "guide"), "churns": ("Churns", "catalog"), "unheard_of": ("unheard_of", "none")}


REP_TABLE = "month_end date, country string, ae string, cw_kitchens long, tcv_usd double, approved_deals long"


def test_rep_panel(spark, tmp_path, given):
    spark.createDataFrame([("A", " Ann ", "Delivery", date(2026, 2, 10)), ("A", "Max", "Manager", None)],
                          "country string, name string, role_class string, start_date date").write.parquet(str(tmp_path / "roster.parquet"))
    given(panels, "rep_productivity_table", [(MAR, "A", "ANN", 2, 10.0, 1), (JAN, "A", "Guest", 1, 5.0, 0)], REP_TABLE)
    got = panels.rep_panel(spark, str(tmp_path), CFG, start=date(2026, 1, 1)).where(F.col("month_end") <= MAR)
    assert {(r.ae, r.month_end.month): (r.cw_kitchens, r.approved_deals, r.present) for r in got.collect()} == {
        ("Ann", 1): (None, None, None), ("Ann", 2): (0, 0, 0), ("Ann", 3): (2, 1, 1),
        ("Guest", 1): (1, 0, 1), ("Guest", 2): (None, None, 0), ("Guest", 3): (None, None, 0)}


def test_scorecard_ranks_reps(spark, tmp_path, given):
    given(panels, "reporting_window", [(JAN, False, True), (FEB, True, False)], "month_end date, is_kpi boolean, is_prior_kpi boolean")
    stored = [x for x in panels.SCORECARD_KPIS if "approved" not in x] + ["approved_deals"]
    given(panels, "country_bridge", [(m, "A", *[v if x in ("aes", "sales_team_size") else 6.0 for x in stored])
                                     for m, v in ((JAN, 3.0), (FEB, 2.0))],
          "month_end date, country string, " + ", ".join(f"{x} double" for x in stored))
    given(panels, "_roster_names", [(n, "Delivery", None, "A") for n in ("ann", "bo", "cy")],
          "_key string, role string, start_date date, roster_country string")
    given(panels, "rep_productivity_table", [(FEB, "A", "Cy", 4, 9.0, 0), (FEB, "A", "Bo", 4, 20.0, 0), (FEB, "A", "Ann", 4, 9.0, 0),
                                             (FEB, "A", "Guest", 9, 1.0, 0), (JAN, "A", "Bo", 50, 1.0, 0)], REP_TABLE)
    got = panels.scorecard(spark, str(tmp_path), CFG).collect()
    assert sorted((r.role, r["rank"], r.name) for r in got if r.section == "rep") == [
        ("Delivery", 1, "Bo"), ("Delivery", 2, "Ann"), ("Delivery", 3, "Cy"), ("Other", 1, "Guest")]
    kpis = {r.name: (r.wins_or_value, r.prior_value) for r in got if r.section == "kpi"}
    assert len(kpis) == 9 and kpis["aes"] == (2.0, 3.0) and kpis["ae_approved_productivity"] == (3.0, 2.0)


def test_rep_figures_in_variants(spark, tmp_path, given):
    k = "month_end date, country string, "
    given(team, "producing_reps", [(JAN, "A", 7, 3)], k + "ae_kitchens long, producing_aes long")
    given(team, "ramped_headcount", [(JAN, "A", 2, 4)], k + "ramped_aes long, employed_aes long")
    given(flows, "closed_wins", [(JAN, "A", 8)], k + "cws long")
    given(flows, "contract_value", [(JAN, "A", 100.0)], k + "tcv_usd double")
    given(team, "fte_headcount", [(JAN, "A", 3.0)], k + "ae_fte double")
    given(team, "roster_headcount", [(JAN, "A", 6)], k + "aes long")
    given(mart, "mart_rows", [(JAN, "A", 10.0, 5.0)], k + "cws double, mart_sales_team_size double")
    got = derived.productivity_variants(spark, str(tmp_path), CFG).collect()
    assert [tuple(r)[2:] for r in got] == [(2.3333, 3.5, 2.0, 25.0, 2.0, 1.0)]


def test_sites_without_capacity_show_recognized_counts(spark, tmp_path, given):
    k = "month_end date, country string, facility_id long"
    given(capacity, "counted_accounts", [("A", 1, 10, date(2026, 1, 5), date(2026, 3, 1)), ("A", 2, None, date(2026, 1, 5), None)],
          "country string, facility_id long, declared_kitchens long, _start date, inactive_date date")
    given(capacity, "units_before_go_live", [(JAN, "A", 3), (JAN, "A", 3)], k)
    given(conform, "site_types", [(n, "A") for n in (1, 2, 3, 4)], "facility_id long, site_country string")
    given(bridges, "site_recognized_metrics", [(JAN, n, 6.0) for n in (1, 2, 3, 4)], "month_end date, facility_id long, all_kitchens double")
    given(mart, "mart_slice", [(JAN, "A", 99.0), (JAN, "B", 5.0)], "month_end date, country string, all_kitchens double")
    got = bridges.capacity_waterfall(spark, str(tmp_path), CFG).where(F.col("month_end") == JAN)
    # declared, recognized, counted before go-live, recognized; then the markets
    assert rows(got.select("country", "site", "kitchens_all", "kitchens_live", "kitchens_non_live")) == sorted([
        ("A", "1", 10, 10, 0), ("A", "2", 6, 6, 0), ("A", "3", 2, 0, 2), ("A", "4", 6, 6, 0),
        ("A", None, 24, 22, 2), ("B", None, 5, 5, 0)], key=str)


def test_fee_of_overlapping_ranges(spark):
    d = date
    fees = [(1, d(2024, 1, 1), None, 10), (1, d(2024, 2, 1), d(2024, 6, 30), 20), (1, d(2024, 3, 1), d(2024, 3, 31), 30),
            (1, d(2024, 3, 1), d(2024, 3, 31), 29), (2, d(2024, 5, 1), d(2024, 5, 1), None), (2, d(2024, 1, 1), d(2024, 2, 1), 5), (3, None, None, 7)]
    history = spark.createDataFrame(fees, "deal_id long, start_date date, end_date date, recurring_revenue int")
    asked = {(1, d(2023, 12, 31)): None, (1, d(2024, 1, 1)): 10, (1, d(2024, 3, 1)): 30, (1, d(2024, 3, 31)): 30, (1, d(2024, 4, 1)): 20,
             (1, d(2024, 6, 30)): 20, (1, d(2024, 7, 1)): 10, (2, d(2024, 5, 1)): None, (2, d(2024, 2, 1)): 5, (2, d(2024, 2, 2)): None,
             (3, d(2024, 1, 1)): None}
    events = spark.createDataFrame([(k, "churn", day) for k, day in asked] * 2, "deal_id long, event string, event_date date")
    got = conform.value_at_event(events, history).collect()
    assert len(got) == len(asked) and {(r.deal_id, r.event_date): r.recurring_revenue for r in got} == asked


def test_distinct_ids_are_counted_once_in_total(spark):
    ids = [("A", 1), ("A", 1), ("B", 1), ("B", 32_768), ("A", 32_769), ("A", -5), ("B", None), (None, 7)]
    df = spark.createDataFrame([(JAN, m, i) for m, i in ids], "month_end date, country string, unit long")
    got = distinct_with_total(df, ["month_end"], "country", {"units": F.col("unit"), "high": F.when(F.col("unit") > 9, F.col("unit"))})
    assert {r.country: (r.units, r.high) for r in got.collect()} == {"A": (3, 1), "B": (2, 1), None: (1, 0), "TOTAL": (5, 2)}


def test_unchanged_markets_are_not_compared(spark):
    schema = "month_end date, country string, metric string, value double"
    locked = [(m, a, x, v) for m in (JAN, FEB) for a in ("A", "B") for x, v in (("rra", 0.5), ("cws", 7.0))]
    now = [(m, a, x, v + ((m, a, x) == (FEB, "B", "cws"))) for m, a, x, v in locked] + [(MAR, "A", "cws", 1.0)]
    now, locked = spark.createDataFrame(now, schema), spark.createDataFrame(locked, schema)
    assert rows(quality.changed_markets(now, locked)) == [(FEB, "B"), (MAR, "A")]
    assert rows(quality.drift_check(now, locked, CFG).select("month_end", "country", "metric", "diff")) == [(FEB, "B", "cws", 1.0)]
    less = locked.where("metric != 'rra' or country != 'A'")
    assert rows(quality.changed_markets(less, locked)) == [(JAN, "A"), (FEB, "A")]
    assert quality.drift_check(less, locked, CFG).isEmpty()


def feed_of_sites(spark, folder, feed):
    """Writes a feed of site rows: name, then the measures that a test sets."""
    columns = [f"cast({x} as double) as {x}" if x in feed[0] else f"cast(null as double) as {x}"
               for x in (*sites.SITE_SUMS, *sites.SITE_MEANS)]
    schema = ", ".join(f"{k} {'string' if k == 'location' else 'double'}" for k in feed[0])
    spark.createDataFrame([tuple(r.values()) for r in feed], schema).selectExpr(
        "location", "'monthly' as time_granularity", "'facility' as location_level", "date'2026-01-31' as period_end_date",
        *columns).write.parquet(f"{folder}/metrics_mart.parquet")


def test_renamed_sites_are_matched(spark, tmp_path):
    feed_of_sites(spark, tmp_path, [{"location": n, "cws_no_transfer": w} for n, w in
                                    (("Dock (1a)", 1.0), ("Dock (1b)", 2.0), ("dock ", 4.0), ("DOCK (1a)", 8.0))])
    spark.createDataFrame([(5, "Dock")], "facility_id long, facility_name string").write.parquet(f"{tmp_path}/facilities.parquet")
    cfg = Config(as_of=CFG.as_of, site_names=(("Dock (1a)", "Dock"), ("Dock (1b)", "Dock")))
    got = sites.site_recognized_metrics(spark, str(tmp_path), cfg).select("site", "facility_id", "cws_no_transfer")
    assert rows(got) == [("dock (1a)", None, 8.0), ("dock", 5, 7.0)]  # names are renamed only when they match exactly


def test_invalid_site_figures_are_replaced(spark, tmp_path, given):
    # The base that a rate implies is its revenue over the rate: 500 for Dock (invalid), 2,000 for Mill.
    feed_of_sites(spark, tmp_path, [
        {"location": "Dock", "avg_days_cw_to_access": -3.0, "rra_usd": 50.0, "rra_pct": 0.1, "rrl_pct": 0.0, "nrra_pct": 0.1},
        {"location": "mill ", "avg_days_cw_to_access": 9.0, "rra_usd": 200.0, "rra_pct": 0.1, "rrl_pct": 0.02, "nrra_pct": 0.08}])
    given(conform, "site_types", [(1, "Dock", "A"), (2, "Mill", "A")], "facility_id long, site_name string, site_country string")
    given(sites, "site_flow_measures", [(FEB, 1, 9.0, 9.0, 9.0), (JAN, 1, 60.0, 20.0, 12.0)],
          "month_end date, facility_id long, rra_usd double, rrl_usd double, avg_days_cw_to_access double")
    given(conform, "kitchen_universe", [(10, 1), (11, 1)], "kitchen_id long, facility_id long")
    given(book, "occupied_book", [(date(2025, 12, 31), 10, 300.0), (date(2025, 12, 31), 11, 100.0), (JAN, 10, 1.0)],
          "month_end date, kitchen_id long, lf_usd double")
    got = derived.override_invalid(spark, str(tmp_path), CFG).select("facility_id", "metric", "feed_value", "value", "replaced")
    assert rows(got) == sorted([
        (1, "avg_days_cw_to_access", -3.0, 12.0, True), (1, "rra", 0.1, 0.15, True), (1, "nrra", 0.1, 0.1, True),
        (2, "avg_days_cw_to_access", 9.0, 9.0, False), (2, "rra", 0.1, 0.1, False), (2, "nrra", 0.08, 0.08, False)], key=str)


def test_rebuilt_feed_blanks_late_months(spark, sf0001):
    feed = derived.derive_mart(spark, sf0001).withColumnsRenamed({"period_end_date": "month_end"})
    late = feed.where("month_end between '2026-10-01' and '2026-11-30'").agg(
        F.sum("renewal_cws"), F.sum("churns_all"), F.count("rrr"), F.count("churn_rate_incl_transfers"), F.count("rr_age_months")).first()
    assert late[:4] == (0, 0, 0, 0) and late[4] > 0
    early = feed.where("month_end < '2026-10-01' and location_level = 'country'").withColumnRenamed("location", "country")
    churns = book.churn_breakdown(spark, sf0001).where("month_end < '2026-10-01' and country != 'TOTAL'")
    value = book.outstanding_contract_value(spark, sf0001).where("month_end < '2026-10-01' and country != 'TOTAL'")
    assert early.agg(F.sum("churns_all")).first()[0] == churns.agg(F.sum("churns_all")).first()[0] > 0
    assert early.agg(F.sum("outstanding_tcv_usd")).first()[0] == pytest.approx(value.agg(F.sum("outstanding_tcv_usd")).first()[0])
