"""The recognized metrics feed and what is blended with it: the monthly market
slice, rates over declared capacity, late-data fills (fresh figures where the
feed is still missing, implied bases for missing rates, carried shares), team
size and productivity, panel region totals and masks, and feed checks.

The feed is small (a few rows per market and month at market grain), so its
joins with the fresh aggregates are joins of two per-(month, market) tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.functions.columns import is_delivery, is_true, is_won, norm, not_true, ratio
from rentbook.operators.joins import by_sorting
from rentbook.operators.temporal import active_bits, has_bit
from rentbook.plans.base import inputs, memoized, one_run
from rentbook.plans.capacity import declared_capacity, live_sold_rates, live_units, with_net_sold
from rentbook.plans.common import by_market, cfg_of
from rentbook.plans.flows import approved_deals, cloud_retail_flows, contract_value, fresh_rr_flows
from rentbook.plans.book import gross_rr, net_rr
from rentbook.plans.team import roster_headcount

# Feed columns renamed for the bridge, and those kept as they are.
MART_RENAMES = (("cws_no_transfer", "cws"), ("rra_pct", "rra"), ("rrl_pct", "rrl"), ("nrra_pct", "nrra"))
MART_KEEP = ("churns", "net_adds", "occupied_kitchens", "all_kitchens", "rra_usd", "rrl_usd", "cw_duration",
             "avg_days_cw_to_access")
REV_SEGMENTS = ("rev_segment_a", "rev_segment_b", "rev_segment_c")
MART_SLICE_COLUMNS = ("cws", "churns", "net_adds", "occupied_kitchens", "all_kitchens", "rra_usd", "rrl_usd",
                      "rra", "rrl", "nrra", "cw_duration", "avg_days_cw_to_access", *REV_SEGMENTS)

# Additive feed metrics (a region total is the sum of its markets) and rates stored only as totals.
SUM_METRICS = ("cws", "churns", "net_adds", "occupied_kitchens", "all_kitchens", "rra_usd", "rrl_usd")
STORED_METRICS = ("rra", "rrl", "nrra", "cw_duration", "avg_days_cw_to_access")
MASKED_METRICS = ("cws", "churns", "net_adds", "rra_usd", "rrl_usd")
SERIES_METRICS = ("cws", "churns", "net_adds", "occupied_kitchens", "all_kitchens", "rra_usd", "rrl_usd",
                  "rra", "rrl", "nrra")


@memoized
def mart_rows(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Monthly all-team market and region rows of the feed, relabelled, every measure kept."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    m = inp.table("metrics_mart").filter(
        (F.col("time_granularity") == "monthly") & (F.col("team_level") == "all")
        & F.col("location_level").isin("country", "region"))
    country = F.when(F.col("location_level") == "region", F.lit(c.total_label)).otherwise(F.col("location"))
    cols = [F.col("period_end_date").alias("month_end"), country.alias("country")]
    cols += [F.col(a).cast("double").alias(b) for a, b in MART_RENAMES]
    cols += [F.col(x).cast("double") for x in MART_KEEP]
    cols += [F.coalesce(F.col(x).cast("double"), F.lit(0.0)).alias(x) for x in REV_SEGMENTS]
    cols += [F.col(x).cast("double").alias(f"mart_{x}") for x in ("sales_team_size", "cws", "cw_ret_12m")]
    return m.select(*cols)


@memoized
def mart_slice(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Monthly all-team market and region rows of the recognized feed, renamed
    for the bridge, with revenue segments defaulted to zero."""
    return mart_rows(spark, base_dir, cfg).select("month_end", "country", *MART_SLICE_COLUMNS)


@memoized
def occupancy(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Recognized occupied units over declared capacity, uncapped."""
    k = ["month_end", "country"]
    j = mart_slice(spark, base_dir, cfg).select(*k, "occupied_kitchens").join(
        declared_capacity(spark, base_dir, cfg), k, "left")
    return j.select(*k, ratio("occupied_kitchens", "total_kitchens_tkn").alias("occupancy"))


@memoized
def true_sold_rate(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Committed units at live sites (net sold over deals of every product, or
    approved and not yet won) over the feed's count of all units."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    u = live_units(spark, base_dir, cfg).filter(~F.col("is_bp")).select("kitchen_id", "country", "created_date",
                                                                          "site_go_live")
    both = F.col("created_date").isNotNull() & F.col("site_go_live").isNotNull()
    # A unit's months with a pending approval are a few numbers, which meet the unit before it is repeated by month.
    pend = inp.table("deals").filter(F.col("approved_date").isNotNull() & F.col("kitchen_id").isNotNull())
    pend = pend.select(F.col("kitchen_id").alias("_pk"), *active_bits("approved_date", "won_date", c))
    pend = pend.groupBy("_pk").agg(*[F.bit_or(x).alias(x) for x in pend.columns[1:]])
    u = u.join(by_sorting(pend), F.col("kitchen_id") == F.col("_pk"), "left")
    um = with_net_sold(u, F.when(both, F.greatest("created_date", "site_go_live")), inp.table("deals"), is_won("stage"), c)
    g = by_market(um.select("month_end", "country", (F.col("net_sold") | has_bit("month_end", c)).alias("cm")),
                  [F.count_if("cm").alias("committed")], c)
    k = ["month_end", "country"]
    j = mart_slice(spark, base_dir, cfg).select(*k, "all_kitchens").join(g, k, "left")
    n = F.coalesce(F.col("committed"), F.lit(0))
    return j.select(*k, n.alias("true_sold_committed_kitchens"), ratio(n, "all_kitchens").alias("true_sold_rate"))


@memoized
def churns_net_of_delayed(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Recognized churns minus churns of delayed transfers, never below zero."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    d = inp.table("deals").filter(F.col("churn_date").isNotNull() & is_delivery("product") & is_won("stage")
                                  & not_true("churn_transfer") & is_true("delayed_transfer_churn"))
    g = by_market(d.select(F.last_day("churn_date").alias("month_end"), "country"), [F.count("*").alias("delayed")], c)
    k = ["month_end", "country"]
    j = mart_slice(spark, base_dir, cfg).select(*k, "churns").join(g, k, "left")
    return j.select(*k, F.greatest(F.coalesce(F.col("churns"), F.lit(0.0)) - F.coalesce(F.col("delayed"), F.lit(0)),
                                   F.lit(0.0)).cast("double").alias("churns_excl_transfers"))


@memoized
def lag_fill(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Recognized revenue flows filled with fresh figures where the late feed is
    missing (NULL or 0): added revenue up to the current month, lost revenue in any month."""
    c = cfg_of(spark, base_dir, cfg)
    k = ["month_end", "country"]
    f = fresh_rr_flows(spark, base_dir, cfg).select(*k, F.col("rra_usd").alias("f_rra"), F.col("rrl_usd").alias("f_rrl"))
    j = mart_slice(spark, base_dir, cfg).select(*k, "rra_usd", "rrl_usd").join(f, k, "left")
    future = F.col("month_end") > F.lit(c.current_month_end)

    def present(x):
        return F.col(x).isNotNull() & (F.col(x) != 0)
    rra = F.when(present("rra_usd"), F.col("rra_usd")).when(~future, F.coalesce("f_rra", F.lit(0.0))).otherwise(0.0)
    rrl = F.when(present("rrl_usd"), F.col("rrl_usd")).otherwise(F.coalesce("f_rrl", F.lit(0.0)))
    return j.select(*k, rra.alias("rra_usd"), rrl.alias("rrl_usd"), (rra - rrl).alias("nrra_usd"))


@memoized
def implied_base_rates(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per market, the revenue base implied by the feed's newest month with added
    revenue and its rate both positive; missing rates become filled flows over it."""
    k = ["month_end", "country"]
    ms = mart_slice(spark, base_dir, cfg)
    base = (ms.filter((F.col("rra_usd") > 0) & (F.col("rra") > 0))
            .groupBy("country").agg(F.max_by(F.struct("month_end", "rra_usd", "rra"), "month_end").alias("b"))
            .select("country", F.col("b.month_end").alias("base_month"),
                    (F.col("b.rra_usd") / F.col("b.rra")).alias("implied_base_usd")))
    lf = lag_fill(spark, base_dir, cfg).select(*k, F.col("rra_usd").alias("l_rra"), F.col("rrl_usd").alias("l_rrl"))
    j = ms.select(*k, "rra", "rrl", "nrra").join(base, "country", "inner").join(lf, k, "left")
    rra = F.coalesce(F.col("rra"), F.col("l_rra") / F.col("implied_base_usd"))
    rrl = F.coalesce(F.col("rrl"), F.col("l_rrl") / F.col("implied_base_usd"))
    return j.select(*k, "base_month", "implied_base_usd", rra.alias("rra_filled"), rrl.alias("rrl_filled"),
                    F.coalesce(F.col("nrra"), rra - rrl).alias("nrra_filled"))


@memoized
def carry_latest(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Revenue segment shares carried from each market's newest complete month
    into non-future months where the feed has none yet."""
    c = cfg_of(spark, base_dir, cfg)
    ms = mart_slice(spark, base_dir, cfg).select("month_end", "country", *REV_SEGMENTS)
    complete = (F.col("rev_segment_a") + F.col("rev_segment_b") + F.col("rev_segment_c")) > 0
    newest = (ms.filter(complete).groupBy("country")
              .agg(F.max_by(F.struct(*REV_SEGMENTS), "month_end").alias("n")))
    j = ms.join(newest, "country", "left")
    carried = ~complete & (F.col("month_end") <= F.lit(c.current_month_end)) & F.col("n").isNotNull()
    return j.select("month_end", "country",
                    *[F.when(carried, F.col(f"n.{x}")).otherwise(F.col(x)).alias(x) for x in REV_SEGMENTS],
                    carried.alias("carried"))


@memoized
def source_cutover(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Team size from the feed before the roster cut-over date, from the roster after."""
    c = cfg_of(spark, base_dir, cfg)
    k = ["month_end", "country"]
    r = roster_headcount(spark, base_dir, cfg).select(*k, F.col("sales_team_size").alias("r_team"))
    j = mart_rows(spark, base_dir, cfg).select(*k, "mart_sales_team_size").join(r, k, "left")
    old = F.col("month_end") < F.lit(c.roster_cutover)
    return j.select(*k, F.when(old, F.col("mart_sales_team_size"))
                    .otherwise(F.coalesce(F.col("r_team"), F.lit(0)).cast("double")).alias("sales_team_size"),
                    F.when(old, "mart").otherwise("roster").alias("team_source"))


@memoized
def team_productivity(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Wins, contract value and approvals per team member and per rep, and the
    Cloud Retail equivalents, per market and month of the feed."""
    k = ["month_end", "country"]
    j = (mart_rows(spark, base_dir, cfg).select(*k, "cws")
         .join(source_cutover(spark, base_dir, cfg).select(*k, F.col("sales_team_size").alias("T")), k, "left")
         .join(roster_headcount(spark, base_dir, cfg).select(*k, F.col("aes").alias("A"), F.col("cr_aes").alias("CA"),
                                                             F.col("cr_team_size").alias("CT")), k, "left")
         .join(contract_value(spark, base_dir, cfg), k, "left")
         .join(approved_deals(spark, base_dir, cfg).select(*k, F.col("approved_deals").alias("appr")), k, "left")
         .join(cloud_retail_flows(spark, base_dir, cfg).select(*k, "cr_cws", "cr_tcv_usd"), k, "left"))
    W = F.coalesce(F.col("cws"), F.lit(0.0))
    tcv = F.coalesce(F.col("tcv_usd"), F.lit(0.0))
    ap = F.coalesce(F.col("appr"), F.lit(0))
    crw = F.coalesce(F.col("cr_cws"), F.lit(0))
    crt = F.coalesce(F.col("cr_tcv_usd"), F.lit(0.0))
    return j.select(*k, ratio(W, "T").alias("sales_team_cw_productivity"), ratio(tcv, "T").alias("sales_team_tcv_productivity"),
                    ratio(W, "A").alias("ae_cw_productivity"), ratio(tcv, "A").alias("ae_tcv_productivity"),
                    ratio(ap, "A").alias("approvals_per_ae"), ratio(crw, "CA").alias("cr_ae_cw_productivity"),
                    ratio(crw, "CT").alias("cr_team_cw_productivity"), ratio(crt, "CA").alias("cr_ae_tcv_productivity"),
                    ratio(crt, "CT").alias("cr_team_tcv_productivity"))


@one_run
def mart_long(spark: SparkSession, base_dir: str, cfg: Config | None, metrics) -> DataFrame:
    """(month_end, country, metric, value) of the feed slice; NULL values kept."""
    return mart_slice(spark, base_dir, cfg).unpivot(["month_end", "country"], list(metrics), "metric", "value")


@memoized
def region_value(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """The region total of each metric and month as the panel shows it: the stored
    total, else the sum of markets for additive metrics, else nothing."""
    c = cfg_of(spark, base_dir, cfg)
    lg = mart_long(spark, base_dir, cfg, SUM_METRICS + STORED_METRICS)
    tot = F.col("country") == c.total_label
    g = lg.groupBy("month_end", "metric").agg(F.max(F.when(tot, F.col("value"))).alias("stored"),
                                              F.sum(F.when(~tot, F.col("value"))).alias("parts"))
    summed = F.when(F.col("metric").isin(*SUM_METRICS), F.col("parts"))
    return g.select("month_end", "metric", F.coalesce("stored", summed).alias("region_value"),
                    F.when(F.col("stored").isNotNull(), "stored").when(summed.isNotNull(), "summed")
                    .otherwise("none").alias("source"))


@memoized
def mask_prelaunch(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Market values where missing becomes zero, but zeros before the market's
    first month with units become blank."""
    c = cfg_of(spark, base_dir, cfg)
    ms = mart_slice(spark, base_dir, cfg).filter(F.col("country") != c.total_label)
    launch = F.min(F.when(F.col("all_kitchens") > 0, F.col("month_end"))).over(Window.partitionBy("country"))
    ms = ms.withColumn("_launch", launch)
    lg = ms.unpivot(["month_end", "country", "_launch"], list(MASKED_METRICS), "metric", "value")
    v = F.coalesce(F.col("value"), F.lit(0.0))
    pre = F.col("_launch").isNull() | (F.col("month_end") < F.col("_launch"))
    return lg.select("month_end", "country", "metric",
                     F.when(pre & (v == 0), F.lit(None).cast("double")).otherwise(v).alias("shown"))


@memoized
def series_payload(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per metric, the month-ordered region series and a market-to-series map.

    Each group holds one metric's (market x month) values, bounded by the
    number of markets and months, not by the data volume."""
    c = cfg_of(spark, base_dir, cfg)
    lg = mart_long(spark, base_dir, cfg, SERIES_METRICS)
    per = (lg.groupBy("metric", "country")
           .agg(F.map_from_entries(F.collect_list(F.struct("month_end", "value"))).alias("m"),
                F.collect_set("month_end").alias("ms")))
    g = per.groupBy("metric").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ms")))).alias("months"),
                                  F.collect_list(F.struct("country", "m")).alias("e"))
    total_map = F.try_element_at(F.filter("e", lambda e: e["country"] == c.total_label), F.lit(1))["m"]

    def aligned(mp):
        return F.transform("months", lambda x: F.try_element_at(mp, x))
    others = F.filter("e", lambda e: e["country"] != c.total_label)
    return g.select("metric", "months",
                    F.when(F.size(F.filter("e", lambda e: e["country"] == c.total_label)) > 0, aligned(total_map))
                    .otherwise(F.transform("months", lambda x: F.lit(None).cast("double"))).alias("total"),
                    F.map_from_entries(F.transform(others, lambda e: F.struct(e["country"], aligned(e["m"]))))
                    .alias("by_country"))


@memoized
def total_vs_parts(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Months where the feed's region total disagrees with the sum of its markets
    by more than 0.5 for an additive metric."""
    c = cfg_of(spark, base_dir, cfg)
    lg = mart_long(spark, base_dir, cfg, SUM_METRICS)
    tot = F.col("country") == c.total_label
    g = lg.groupBy("month_end", "metric").agg(F.max(F.when(tot, F.col("value"))).alias("total"),
                                              F.coalesce(F.sum(F.when(~tot, F.col("value"))), F.lit(0.0)).alias("parts_sum"))
    g = g.filter(F.col("total").isNotNull())
    return (g.withColumn("diff", F.col("total") - F.col("parts_sum")).filter(F.abs("diff") > 0.5)
            .select("month_end", "metric", "total", "parts_sum", "diff"))


@memoized
def flatline_check(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Market series whose newest non-zero closed-month values are all equal
    (rounded to 6 decimals), a sign of a frozen upstream feed."""
    c = cfg_of(spark, base_dir, cfg)
    n = c.flatline_points
    k = ["month_end", "country"]
    series = (occupancy(spark, base_dir, cfg).select(*k, F.lit("occupancy").alias("metric"), F.col("occupancy").alias("v"))
              .unionByName(live_sold_rates(spark, base_dir, cfg).select(*k, F.lit("live_sold_rate").alias("metric"),
                                                                        F.col("live_sold_rate").alias("v")))
              .unionByName(gross_rr(spark, base_dir, cfg).select(*k, F.lit("gross_rr_usd").alias("metric"),
                                                                 F.col("gross_rr_usd").alias("v")))
              .unionByName(net_rr(spark, base_dir, cfg).select(*k, F.lit("rr_after_mko_mfo_usd").alias("metric"),
                                                               F.col("rr_after_mko_mfo_usd").alias("v"))))
    s = series.filter((F.col("month_end") < F.lit(c.current_month_start)) & F.col("v").isNotNull() & (F.col("v") != 0))
    w = Window.partitionBy("country", "metric").orderBy(F.col("month_end").desc())
    s = s.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).withColumn("v", F.round("v", 6))
    g = s.groupBy("country", "metric").agg(F.count("*").alias("n"), F.count_distinct("v").alias("d"),
                                           F.max("month_end").alias("last_month"), F.max("v").alias("value"))
    return g.filter((F.col("n") == n) & (F.col("d") == 1)).select("country", "metric", "last_month", "value")


@memoized
def go_live_conflicts(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Sites whose account go-live is still in the future but which already hold
    sold, occupied or churning units."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    a = inp.table("accounts").filter((F.col("go_live_date") > F.lit(c.as_of)) & (F.col("is_deleted") == F.lit(False)))
    k = (inp.table("kitchens").filter(norm("status").isin("sold", "occupied", "churning"))
         .groupBy("facility_id").agg(F.count("*").alias("committed_kitchens")))
    return a.join(k, "facility_id", "inner").select("facility_id", "facility_name", "go_live_date", "committed_kitchens")


@one_run
def report_go_live_conflicts(spark: SparkSession, base_dir: str, state_path: str,
                             cfg: Config | None = None) -> DataFrame | None:
    """Compare today's conflicts with the set kept from the previous run (the
    newest version of the table at ``state_path``); keep today's set as a new
    version and return it when the (site, count) set changed, else None."""
    from rentbook.sources.tables import read_current, read_if_written, write_version
    cur = go_live_conflicts(spark, base_dir, cfg)
    pairs = cur.select("facility_id", "committed_kitchens")
    prev = read_if_written(lambda: read_current(spark, state_path).select("facility_id", "committed_kitchens"))
    if prev is not None and pairs.exceptAll(prev).isEmpty() and prev.exceptAll(pairs).isEmpty():
        return None
    return spark.read.parquet(write_version(cur, state_path))


@memoized
def facility_dimension_copy(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """The site dimension used by the panels: every row of the site table, unchanged."""
    return inputs(spark, base_dir, cfg).table("facilities").select(
        "facility_id", "facility_name", "country", "facility_type", "go_live_date")


@one_run
def write_facility_dimension(spark: SparkSession, base_dir: str, path: str, cfg: Config | None = None) -> None:
    """Replace the panel site dimension at ``path`` with a full copy."""
    from rentbook.sources.tables import write_version
    write_version(facility_dimension_copy(spark, base_dir, cfg), path)


# Reference SQL (DuckDB, views named after the input tables).

MART_SLICE_SQL = """
SELECT period_end_date AS month_end, CASE WHEN location_level = 'region' THEN 'TOTAL' ELSE location END AS country,
  cws_no_transfer AS cws, churns, net_adds, occupied_kitchens, all_kitchens, rra_usd, rrl_usd,
  rra_pct AS rra, rrl_pct AS rrl, nrra_pct AS nrra, cw_duration, avg_days_cw_to_access,
  coalesce(rev_segment_a, 0) AS rev_segment_a, coalesce(rev_segment_b, 0) AS rev_segment_b,
  coalesce(rev_segment_c, 0) AS rev_segment_c
FROM metrics_mart
WHERE time_granularity = 'monthly' AND team_level = 'all' AND location_level IN ('country', 'region')"""

MART_ROWS_SQL = MART_SLICE_SQL.replace("coalesce(rev_segment_c, 0) AS rev_segment_c",
                                       "coalesce(rev_segment_c, 0) AS rev_segment_c, sales_team_size AS mart_sales_team_size")


def _sql():
    from rentbook.plans.capacity import DECLARED_CAPACITY_SQL
    from rentbook.plans.flows import (APPROVED_DEALS_SQL, CLOUD_RETAIL_FLOWS_SQL, CONTRACT_VALUE_SQL,
                                      FRESH_RR_FLOWS_SQL)
    from rentbook.plans.sql_common import (DB_ONLY, FX_CTE, MONTHS_CTE, UNIVERSE_CTE, as_cte, with_sql)
    from rentbook.plans.team import ROSTER_HEADCOUNT_SQL
    out = {}
    ms = as_cte("ms", MART_SLICE_SQL)
    out["OCCUPANCY_SQL"] = with_sql(ms, as_cte("dc", DECLARED_CAPACITY_SQL)) + """
SELECT ms.month_end, ms.country, ms.occupied_kitchens / nullif(dc.total_kitchens_tkn, 0) AS occupancy
FROM ms LEFT JOIN dc ON dc.month_end = ms.month_end AND dc.country = ms.country"""
    out["TRUE_SOLD_RATE_SQL"] = with_sql(ms, MONTHS_CTE, UNIVERSE_CTE, """u AS (
  SELECT m.month_end, ku.kitchen_id, ku.country,
    (SELECT count(*) FILTER (WHERE lower(trim(d.stage)) = 'closed won' AND d.won_date <= m.month_end)
            > count(*) FILTER (WHERE d.churn_date <= m.month_end)
     FROM deals d WHERE d.kitchen_id = ku.kitchen_id)
    OR EXISTS (SELECT 1 FROM deals p WHERE p.kitchen_id = ku.kitchen_id AND p.approved_date <= m.month_end
               AND (p.won_date IS NULL OR p.won_date > m.month_end)) AS cm
  FROM ku JOIN site_bp s ON s.facility_id = ku.facility_id JOIN months m ON s.site_go_live <= m.month_end
  WHERE NOT ku.is_bp AND ku.created_date <= m.month_end)""", """g AS (
  SELECT month_end, CASE WHEN grouping(country) = 1 THEN 'TOTAL' ELSE country END AS country,
    count(*) FILTER (WHERE cm) AS n FROM u GROUP BY GROUPING SETS ((month_end, country), (month_end)))""") + """
SELECT ms.month_end, ms.country, coalesce(g.n, 0) AS true_sold_committed_kitchens,
  coalesce(g.n, 0) / nullif(ms.all_kitchens, 0) AS true_sold_rate
FROM ms LEFT JOIN g ON g.month_end = ms.month_end AND g.country = ms.country"""
    out["CHURNS_NET_OF_DELAYED_SQL"] = with_sql(ms, """dl AS (
  SELECT last_day(churn_date) AS month_end, CASE WHEN grouping(country) = 1 THEN 'TOTAL' ELSE country END AS country,
    count(*) AS n FROM deals
  WHERE churn_date IS NOT NULL AND (product IS NULL OR product = 'Delivery')
    AND coalesce(lower(trim(stage)) = 'closed won', false) AND NOT coalesce(churn_transfer, false)
    AND coalesce(delayed_transfer_churn, false)
  GROUP BY GROUPING SETS ((last_day(churn_date), country), (last_day(churn_date))))""") + """
SELECT ms.month_end, ms.country, greatest(coalesce(ms.churns, 0) - coalesce(dl.n, 0), 0) AS churns_excl_transfers
FROM ms LEFT JOIN dl ON dl.month_end = ms.month_end AND dl.country = ms.country"""
    lag = with_sql(ms, as_cte("fr", FRESH_RR_FLOWS_SQL), """lf AS (
  SELECT ms.month_end, ms.country,
    CASE WHEN coalesce(ms.rra_usd, 0) <> 0 THEN ms.rra_usd WHEN ms.month_end <= DATE '2026-11-30'
         THEN coalesce(fr.rra_usd, 0) ELSE 0 END AS rra_usd,
    CASE WHEN coalesce(ms.rrl_usd, 0) <> 0 THEN ms.rrl_usd ELSE coalesce(fr.rrl_usd, 0) END AS rrl_usd
  FROM ms LEFT JOIN fr ON fr.month_end = ms.month_end AND fr.country = ms.country)""")
    out["LAG_FILL_SQL"] = lag + "SELECT month_end, country, rra_usd, rrl_usd, rra_usd - rrl_usd AS nrra_usd FROM lf"
    out["IMPLIED_BASE_RATES_SQL"] = with_sql(lag.strip()[5:], """b AS (
  SELECT country, arg_max(month_end, month_end) AS base_month, arg_max(rra_usd / rra, month_end) AS implied_base_usd
  FROM ms WHERE rra_usd > 0 AND rra > 0 GROUP BY 1)""") + """
SELECT ms.month_end, ms.country, b.base_month, b.implied_base_usd,
  coalesce(ms.rra, lf.rra_usd / b.implied_base_usd) AS rra_filled,
  coalesce(ms.rrl, lf.rrl_usd / b.implied_base_usd) AS rrl_filled,
  coalesce(ms.nrra, coalesce(ms.rra, lf.rra_usd / b.implied_base_usd) - coalesce(ms.rrl, lf.rrl_usd / b.implied_base_usd))
    AS nrra_filled
FROM ms JOIN b ON b.country = ms.country LEFT JOIN lf ON lf.month_end = ms.month_end AND lf.country = ms.country"""
    out["CARRY_LATEST_SQL"] = with_sql(ms, """nc AS (
  SELECT country, arg_max(rev_segment_a, month_end) AS a, arg_max(rev_segment_b, month_end) AS b,
    arg_max(rev_segment_c, month_end) AS c
  FROM ms WHERE rev_segment_a + rev_segment_b + rev_segment_c > 0 GROUP BY 1)""", """x AS (
  SELECT ms.*, nc.a, nc.b, nc.c, NOT (rev_segment_a + rev_segment_b + rev_segment_c > 0)
    AND ms.month_end <= DATE '2026-11-30' AND nc.country IS NOT NULL AS carried
  FROM ms LEFT JOIN nc ON nc.country = ms.country)""") + """
SELECT month_end, country, CASE WHEN carried THEN a ELSE rev_segment_a END AS rev_segment_a,
  CASE WHEN carried THEN b ELSE rev_segment_b END AS rev_segment_b,
  CASE WHEN carried THEN c ELSE rev_segment_c END AS rev_segment_c, carried
FROM x"""
    cut = with_sql(as_cte("mr", MART_ROWS_SQL), as_cte("rh", ROSTER_HEADCOUNT_SQL), """sc AS (
  SELECT mr.month_end, mr.country,
    CASE WHEN mr.month_end < DATE '2025-01-01' THEN mr.mart_sales_team_size
         ELSE CAST(coalesce(rh.sales_team_size, 0) AS DOUBLE) END AS sales_team_size,
    CASE WHEN mr.month_end < DATE '2025-01-01' THEN 'mart' ELSE 'roster' END AS team_source
  FROM mr LEFT JOIN rh ON rh.month_end = mr.month_end AND rh.country = mr.country)""")
    out["SOURCE_CUTOVER_SQL"] = cut + "SELECT * FROM sc"
    out["TEAM_PRODUCTIVITY_SQL"] = with_sql(cut.strip()[5:], as_cte("cv", CONTRACT_VALUE_SQL),
                                            as_cte("ad", APPROVED_DEALS_SQL), as_cte("cr", CLOUD_RETAIL_FLOWS_SQL), """t AS (
  SELECT mr.month_end, mr.country, coalesce(mr.cws, 0) AS w, sc.sales_team_size AS tt, rh.aes AS a,
    rh.cr_aes AS ca, rh.cr_team_size AS ct, coalesce(cv.tcv_usd, 0) AS tcv, coalesce(ad.approved_deals, 0) AS ap,
    coalesce(cr.cr_cws, 0) AS crw, coalesce(cr.cr_tcv_usd, 0) AS crt
  FROM mr LEFT JOIN sc ON sc.month_end = mr.month_end AND sc.country = mr.country
  LEFT JOIN rh ON rh.month_end = mr.month_end AND rh.country = mr.country
  LEFT JOIN cv ON cv.month_end = mr.month_end AND cv.country = mr.country
  LEFT JOIN ad ON ad.month_end = mr.month_end AND ad.country = mr.country
  LEFT JOIN cr ON cr.month_end = mr.month_end AND cr.country = mr.country)""") + """
SELECT month_end, country, w / nullif(tt, 0) AS sales_team_cw_productivity, tcv / nullif(tt, 0) AS sales_team_tcv_productivity,
  w / nullif(a, 0) AS ae_cw_productivity, tcv / nullif(a, 0) AS ae_tcv_productivity, ap / nullif(a, 0) AS approvals_per_ae,
  crw / nullif(ca, 0) AS cr_ae_cw_productivity, crw / nullif(ct, 0) AS cr_team_cw_productivity,
  crt / nullif(ca, 0) AS cr_ae_tcv_productivity, crt / nullif(ct, 0) AS cr_team_tcv_productivity
FROM t"""
    sums = ", ".join(f"'{m}'" for m in SUM_METRICS)
    cols = ", ".join(SUM_METRICS + STORED_METRICS)
    long_all = f"""lg AS (
  SELECT month_end, country, metric, value FROM ms UNPIVOT INCLUDE NULLS (value FOR metric IN ({cols})))"""
    out["REGION_VALUE_SQL"] = with_sql(ms, long_all, """g AS (
  SELECT month_end, metric, max(value) FILTER (WHERE country = 'TOTAL') AS stored,
    sum(value) FILTER (WHERE country <> 'TOTAL') AS parts FROM lg GROUP BY 1, 2)""") + f"""
SELECT month_end, metric, coalesce(stored, CASE WHEN metric IN ({sums}) THEN parts END) AS region_value,
  CASE WHEN stored IS NOT NULL THEN 'stored' WHEN metric IN ({sums}) AND parts IS NOT NULL THEN 'summed'
       ELSE 'none' END AS source
FROM g"""
    mcols = ", ".join(MASKED_METRICS)
    out["MASK_PRELAUNCH_SQL"] = with_sql(ms, """la AS (
  SELECT country, min(month_end) FILTER (WHERE all_kitchens > 0) AS launch FROM ms WHERE country <> 'TOTAL' GROUP BY 1)""",
                                         f"""lg AS (
  SELECT month_end, country, metric, value FROM (SELECT * FROM ms WHERE country <> 'TOTAL')
  UNPIVOT INCLUDE NULLS (value FOR metric IN ({mcols})))""") + """
SELECT lg.month_end, lg.country, lg.metric,
  CASE WHEN (la.launch IS NULL OR lg.month_end < la.launch) AND coalesce(lg.value, 0) = 0 THEN NULL
       ELSE coalesce(lg.value, 0) END AS shown
FROM lg JOIN la ON la.country = lg.country"""
    scols = ", ".join(SUM_METRICS)
    out["TOTAL_VS_PARTS_SQL"] = with_sql(ms, f"""lg AS (
  SELECT month_end, country, metric, value FROM ms UNPIVOT INCLUDE NULLS (value FOR metric IN ({scols})))""", """g AS (
  SELECT month_end, metric, max(value) FILTER (WHERE country = 'TOTAL') AS total,
    coalesce(sum(value) FILTER (WHERE country <> 'TOTAL'), 0) AS parts_sum FROM lg GROUP BY 1, 2)""") + """
SELECT month_end, metric, total, parts_sum, total - parts_sum AS diff FROM g
WHERE total IS NOT NULL AND abs(total - parts_sum) > 0.5"""
    out["GO_LIVE_CONFLICTS_SQL"] = """
SELECT a.facility_id, a.facility_name, a.go_live_date, count(*) AS committed_kitchens
FROM accounts a JOIN kitchens k ON k.facility_id = a.facility_id
WHERE a.go_live_date > DATE '2026-11-15' AND a.is_deleted = false
  AND lower(trim(k.status)) IN ('sold', 'occupied', 'churning')
GROUP BY 1, 2, 3"""
    out["FACILITY_DIMENSION_COPY_SQL"] = """
SELECT facility_id, facility_name, country, facility_type, go_live_date FROM facilities"""
    return out


globals().update(_sql())


def _flatline_sql():
    from rentbook.plans.book import GROSS_RR_SQL, NET_RR_SQL
    from rentbook.plans.capacity import LIVE_SOLD_RATES_SQL
    from rentbook.plans.sql_common import as_cte, with_sql
    return with_sql(as_cte("oc", OCCUPANCY_SQL), as_cte("ls", LIVE_SOLD_RATES_SQL), as_cte("gr", GROSS_RR_SQL),
                    as_cte("nr", NET_RR_SQL), """fl_s AS (
  SELECT month_end, country, 'occupancy' AS metric, occupancy AS v FROM oc
  UNION ALL SELECT month_end, country, 'live_sold_rate', live_sold_rate FROM ls
  UNION ALL SELECT month_end, country, 'gross_rr_usd', gross_rr_usd FROM gr
  UNION ALL SELECT month_end, country, 'rr_after_mko_mfo_usd', rr_after_mko_mfo_usd FROM nr)""", """t AS (
  SELECT country, metric, month_end, round(v, 6) AS v,
    row_number() OVER (PARTITION BY country, metric ORDER BY month_end DESC) AS rn
  FROM fl_s WHERE month_end < DATE '2026-11-01' AND v IS NOT NULL AND v <> 0)""") + """
SELECT country, metric, max(month_end) AS last_month, max(v) AS value
FROM t WHERE rn <= 6 GROUP BY 1, 2 HAVING count(*) = 6 AND count(DISTINCT v) = 1"""


FLATLINE_CHECK_SQL = _flatline_sql()
