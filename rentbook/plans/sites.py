"""Site-grain jobs: the roster of sites, recognized figures per site, monthly flows
per site, occupants that the declared capacity leaves out, and the panel of the
units that the delivery panels do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.functions.columns import is_true, norm, not_true, ratio
from rentbook.operators.temporal import expand_from
from rentbook.plans import flows
from rentbook.plans.base import inputs, memoized
from rentbook.plans.book import occupied_book
from rentbook.plans.common import cfg_of
from rentbook.plans.conform import deal_base_wide, in_markets, kitchen_universe, leasable_units, markets
from rentbook.plans.sql_common import BOOK_CTE, FX_CTE, UNIVERSE_CTE, rate_co, rates_join, with_sql

# Feed measures that add up over the rows of one site, and those averaged over them.
SITE_SUMS = ("cws_no_transfer", "churns", "net_adds", "occupied_kitchens", "all_kitchens", "rra_usd", "rrl_usd")
SITE_MEANS = ("rra_pct", "rrl_pct", "nrra_pct", "cw_duration", "avg_days_cw_to_access", "cw_ret_12m")


@memoized
def site_roster(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """One row per site that has counted units or a live account today. Name and
    market come from the units' site, else from the account, so a site renamed on
    one side appears once; account columns are NULL without a live account."""
    inp = inputs(spark, base_dir, cfg)
    names = inp.table("facilities").select("facility_id", "facility_name")
    units = (kitchen_universe(spark, base_dir, cfg).groupBy("facility_id").agg(F.max("country").alias("u_country"))
             .join(names.groupBy("facility_id").agg(F.max("facility_name").alias("u_name")), "facility_id", "left"))
    today = F.lit(inp.cfg.as_of)
    live = inp.table("accounts").where(
        is_true("is_facility") & (F.col("is_deleted") == F.lit(False)) & (F.col("go_live_date") <= today)
        & (F.col("inactive_date").isNull() | (F.col("inactive_date") > today)))
    live = in_markets(live, "country", markets(spark, base_dir, cfg)).groupBy("facility_id").agg(
        F.max("facility_name").alias("a_name"), F.max("country").alias("a_country"),
        F.max("declared_kitchens").alias("declared_kitchens"), F.max("facility_type").alias("facility_type"),
        F.lit(True).alias("is_live"))
    has_units = F.col("u_country").isNotNull()
    return units.join(live, "facility_id", "full").select(
        "facility_id", F.when(has_units, F.col("u_name")).otherwise(F.col("a_name")).alias("facility_name"),
        F.coalesce("u_country", "a_country").alias("country"), is_true("is_live").alias("is_live_account"),
        "declared_kitchens", "facility_type")


def own_site_name(cfg: Config) -> Column:
    """``location`` of the recognized feed, renamed where the configuration lists that exact name."""
    if not cfg.site_names:
        return F.col("location")
    renamed = F.create_map(*[F.lit(name) for pair in cfg.site_names for name in pair])
    return F.coalesce(renamed[F.col("location")], F.col("location"))


@memoized
def site_recognized_metrics(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """The recognized feed per site and month: sites that the configuration renames take
    their own name, rows whose site names then differ only in case or outer spaces are merged (amounts added, rates averaged) and matched to
    the site's id; names without a site keep a NULL id."""
    inp = inputs(spark, base_dir, cfg)
    feed = inp.table("metrics_mart").where("time_granularity = 'monthly' and location_level = 'facility'")
    feed = feed.groupBy(F.col("period_end_date").alias("month_end"), norm(own_site_name(inp.cfg)).alias("site")).agg(
        *[F.sum(F.col(x).cast("double")).alias(x) for x in SITE_SUMS],
        *[F.avg(F.col(x).cast("double")).alias(x) for x in SITE_MEANS])
    ids = inp.table("facilities").groupBy(norm("facility_name").alias("site")).agg(F.min("facility_id").alias("facility_id"))
    return feed.join(ids, "site", "left").select(
        "month_end", "site", "facility_id", *SITE_SUMS, (F.col("rra_usd") - F.col("rrl_usd")).alias("nrra_usd"), *SITE_MEANS)


def site_flow_measures(spark, base_dir, cfg) -> DataFrame:
    """Per (month, site): wins, fresh and move-in revenue flows (transfers out),
    new occupants, churns, contract value, weighted duration and the mean days
    from win to move-in (gaps of zero or more), from the deal base with bespoke
    sites kept and fees at the market currency's rate."""
    c = inputs(spark, base_dir, cfg).cfg
    b = deal_base_wide(spark, base_dir, cfg, include_bp=True)
    ku = kitchen_universe(spark, base_dir, cfg).select(F.col("kitchen_id").alias("_k"), F.col("facility_id").alias("site"))
    b = b.join(ku, F.col("kitchen_id") == F.col("_k"), "inner")
    lf = F.coalesce(F.col("monthly_fee").cast("double"), F.lit(0.0)) * F.col("rate_country_only")
    mt, ct, tw = not_true("member_transfer"), not_true("churn_transfer"), not_true("transfer_cw")
    win = F.col("won") & F.col("won_date").isNotNull() & mt
    add = F.col("won_date").isNotNull() & mt & tw
    lose = F.col("churn_date").isNotNull() & mt & ct
    xlose = F.col("churn_date").isNotNull() & not_true("is_pre_access_churn") & mt & ct
    dur_ok = add & F.col("term_months").isNotNull() & (F.col("term_months") <= c.max_term_facility) & (lf > 0)
    churn_q = F.col("won") & F.col("churn_date").isNotNull() & mt & ct
    gap = F.datediff("access_date", "won_date")
    gap_ok = win & tw & (gap >= 0)
    ev = flows.events(b.withColumn("lf", lf), ["site"], [
        (F.when(win | add, F.col("win_month")),
         {"cws": win.cast("long"), "rra": F.when(add, F.col("lf")).otherwise(0.0),
          "tcv": F.when(add, F.col("lf") * F.coalesce(F.col("term_months"), F.lit(0))).otherwise(0.0),
          "dw": F.when(dur_ok, F.col("lf") * F.col("term_months")).otherwise(0.0),
          "dl": F.when(dur_ok, F.col("lf")).otherwise(0.0),
          "gd": F.when(gap_ok, gap).otherwise(0).cast("long"), "gn": F.coalesce(gap_ok, F.lit(False)).cast("long")}),
        (F.when(lose | xlose | churn_q, F.col("churn_month")),
         {"rrl": F.when(lose, F.col("lf")).otherwise(0.0), "xrrl": F.when(xlose, F.col("lf")).otherwise(0.0),
          "ch": churn_q.cast("long")}),
        (F.when(mt, F.col("access_month")), {"xrra": F.col("lf"), "occ": F.lit(1).cast("long")}),
    ], {"cws": F.lit(0).cast("long"), "rra": F.lit(0.0), "rrl": F.lit(0.0), "tcv": F.lit(0.0), "dw": F.lit(0.0),
        "dl": F.lit(0.0), "xrra": F.lit(0.0), "xrrl": F.lit(0.0), "occ": F.lit(0).cast("long"),
        "ch": F.lit(0).cast("long"), "gd": F.lit(0).cast("long"), "gn": F.lit(0).cast("long")})
    g = ev.groupBy("month_end", "site").agg(*[F.sum(x).alias(x) for x in
                                              ("cws", "rra", "rrl", "tcv", "dw", "dl", "xrra", "xrrl", "occ",
                                               "ch", "gd", "gn")])
    return g.select("month_end", F.col("site").alias("facility_id"), "cws", F.col("rra").alias("rra_usd"),
                    F.col("rrl").alias("rrl_usd"), (F.col("rra") - F.col("rrl")).alias("nrra_usd"),
                    F.col("tcv").alias("tcv_usd"), F.round(ratio("dw", "dl"), 1).alias("cw_duration"),
                    F.col("xrra").alias("xrra_usd"), F.col("xrrl").alias("xrrl_usd"),
                    (F.col("xrra") - F.col("xrrl")).alias("nrrx_usd"), F.col("occ").alias("new_occupied_k"),
                    F.col("ch").alias("churns_excl_transfers"),
                    F.round(ratio("gd", "gn"), 1).alias("avg_days_cw_to_access"))


@memoized
def site_flows(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per month and site: wins, revenue added and lost, and move-in revenue gained
    and lost, in USD at the rate of the market's currency."""
    return site_flow_measures(spark, base_dir, cfg).select(
        "month_end", "facility_id", "cws", "rra_usd", "rrl_usd", "nrra_usd", "xrra_usd", "xrrl_usd", "nrrx_usd")


@memoized
def occupancy_gaps(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Occupants whose space is not part of the declared capacity, so that they push
    the occupancy rate too high, per month, market, site and reason: ``no_site``
    (unit or site unknown), ``site_not_counted`` (no account of the site counts
    then, or it declares no capacity), ``other_unit`` (not a counted kind of unit)."""
    inp = inputs(spark, base_dir, cfg)
    units = inp.table("kitchens").select(F.col("kitchen_id").alias("_unit"), "facility_id", "kitchen_name")
    capacity = inp.table("accounts").where(
        is_true("is_facility") & (F.col("is_deleted") == F.lit(False)) & F.col("declared_kitchens").isNotNull())
    capacity = in_markets(capacity, "country", markets(spark, base_dir, cfg)).select(
        F.col("facility_id").alias("_site"), F.least("go_live_date", "partial_go_live_date").alias("_from"),
        F.col("inactive_date").alias("_until"))
    occupants = (occupied_book(spark, base_dir, cfg).select("month_end", "country", "kitchen_id", "lf_usd")
                 .join(units, F.col("kitchen_id") == F.col("_unit"), "left")
                 .join(capacity, F.col("facility_id") == F.col("_site"), "left"))
    m = F.col("month_end")
    counted = F.coalesce((F.col("_from") <= m) & (F.col("_until").isNull() | (F.col("_until") > m)), F.lit(False))
    reason = (F.when(F.col("facility_id").isNull(), "no_site").when(~counted, "site_not_counted")
              .when(~F.coalesce(F.trim("kitchen_name").startswith("K"), F.lit(False)), "other_unit"))
    return (occupants.withColumn("reason", reason).where("reason is not null")
            .groupBy("month_end", "country", "facility_id", "reason")
            .agg(F.count("*").alias("occupants"), F.sum("lf_usd").alias("lf_usd")))


@memoized
def other_leasable_panel(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Occupancy and recurring revenue of the quick-commerce and retail units (named
    S...), per month and site, under one headline row per market (site NULL, name
    'TOTAL') whose rate comes from the summed counts."""
    inp = inputs(spark, base_dir, cfg)
    units = expand_from(leasable_units(spark, base_dir, cfg, ("S", "s")).select("kitchen_id", "facility_id", "created_date"),
                        "created_date", inp.cfg)
    kept = occupied_book(spark, base_dir, cfg).select("month_end", "kitchen_id", "lf_usd")
    sites = inp.table("facilities").select("facility_id", "facility_name", "country")
    per_site = (units.join(kept, ["month_end", "kitchen_id"], "left").groupBy("month_end", "facility_id")
                .agg(F.count("*").alias("units"), F.count("lf_usd").alias("occupied_units"),
                     F.coalesce(F.sum("lf_usd"), F.lit(0.0)).alias("rr_usd")).join(sites, "facility_id"))
    site, market = ["month_end", "country", "facility_id", "facility_name"], ["month_end", "country"]
    rows = per_site.groupingSets([site, market], *site).agg(
        F.grouping("facility_id").alias("headline"),
        *[F.sum(x).alias(x) for x in ("units", "occupied_units", "rr_usd")])
    return rows.select("month_end", "country", "facility_id",
                       F.when(F.col("headline") == 1, cfg_of(spark, base_dir, cfg).total_label)
                       .otherwise(F.col("facility_name")).alias("facility_name"),
                       "units", "occupied_units", ratio("occupied_units", "units").alias("occupancy"), "rr_usd")


# Reference SQL (DuckDB, views named after the input tables).

SITE_ROSTER_SQL = with_sql(UNIVERSE_CTE, """u AS (
  SELECT ku.facility_id, max(f.facility_name) AS n, max(ku.country) AS c
  FROM ku JOIN facilities f ON f.facility_id = ku.facility_id GROUP BY 1)""", """a AS (
  SELECT * FROM accounts WHERE is_facility AND NOT is_deleted AND country IN (SELECT country FROM countries)
    AND go_live_date <= DATE '2026-11-15' AND (inactive_date IS NULL OR inactive_date > DATE '2026-11-15'))""") + """
SELECT coalesce(u.facility_id, a.facility_id) AS facility_id,
  CASE WHEN u.facility_id IS NULL THEN a.facility_name ELSE u.n END AS facility_name,
  CASE WHEN u.facility_id IS NULL THEN a.country ELSE u.c END AS country,
  a.facility_id IS NOT NULL AS is_live_account, a.declared_kitchens, a.facility_type
FROM u FULL JOIN a ON a.facility_id = u.facility_id"""

SITE_RECOGNIZED_METRICS_SQL = f"""
SELECT period_end_date AS month_end, lower(trim(location)) AS site,
  (SELECT min(f.facility_id) FROM facilities f WHERE lower(trim(f.facility_name)) = lower(trim(m.location))) AS facility_id,
  {', '.join(f'sum({x}) AS {x}' for x in SITE_SUMS)}, sum(rra_usd) - sum(rrl_usd) AS nrra_usd,
  {', '.join(f'avg({x}) AS {x}' for x in SITE_MEANS)}
FROM metrics_mart m WHERE time_granularity = 'monthly' AND location_level = 'facility'
GROUP BY 1, 2, 3"""

SITE_FLOWS_SQL = with_sql(FX_CTE, UNIVERSE_CTE, f"""d AS (
  SELECT d.*, ku.facility_id AS site, coalesce(CAST(d.monthly_fee AS DOUBLE), 0) * {rate_co('x')} AS fee,
    coalesce(member_transfer, false) AS mt, coalesce(churn_transfer, false) AS ct
  FROM deals d JOIN ku ON ku.kitchen_id = d.kitchen_id
  {rates_join('x', 'd.currency_code', 'd.country', 'd.won_date')}
  WHERE d.product IS NULL OR d.product = 'Delivery')""", """e AS (
  SELECT last_day(won_date) AS m, site, 1 AS cws, 0 AS rra, 0 AS rrl, 0 AS xrra, 0 AS xrrl
  FROM d WHERE won_date IS NOT NULL AND NOT mt AND lower(trim(stage)) = 'closed won'
  UNION ALL SELECT last_day(won_date), site, 0, fee, 0, 0, 0
  FROM d WHERE won_date IS NOT NULL AND NOT mt AND NOT coalesce(transfer_cw, false)
  UNION ALL SELECT last_day(churn_date), site, 0, 0, fee, 0, 0 FROM d WHERE churn_date IS NOT NULL AND NOT mt AND NOT ct
  UNION ALL SELECT last_day(churn_date), site, 0, 0, 0, 0, fee
  FROM d WHERE churn_date IS NOT NULL AND NOT mt AND NOT ct AND NOT coalesce(is_pre_access_churn, false)
  UNION ALL SELECT last_day(access_date), site, 0, 0, 0, fee, 0 FROM d WHERE access_date IS NOT NULL AND NOT mt)""") + """
SELECT m AS month_end, site AS facility_id, sum(cws) AS cws, sum(rra) AS rra_usd, sum(rrl) AS rrl_usd,
  sum(rra) - sum(rrl) AS nrra_usd, sum(xrra) AS xrra_usd, sum(xrrl) AS xrrl_usd, sum(xrra) - sum(xrrl) AS nrrx_usd
FROM e GROUP BY 1, 2"""

OCCUPANCY_GAPS_SQL = with_sql(BOOK_CTE, """g AS (
  SELECT b.month_end, b.country, k.facility_id, b.lf_usd,
    CASE WHEN k.facility_id IS NULL THEN 'no_site'
         WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.facility_id = k.facility_id AND a.is_facility
           AND NOT a.is_deleted AND a.country IN (SELECT country FROM countries) AND a.declared_kitchens IS NOT NULL
           AND (a.go_live_date <= b.month_end OR a.partial_go_live_date <= b.month_end)
           AND (a.inactive_date IS NULL OR a.inactive_date > b.month_end)) THEN 'site_not_counted'
         WHEN k.kitchen_name IS NULL OR NOT starts_with(trim(k.kitchen_name), 'K') THEN 'other_unit' END AS reason
  FROM book b LEFT JOIN kitchens k ON k.kitchen_id = b.kitchen_id)""") + """
SELECT month_end, country, facility_id, reason, count(*) AS occupants, sum(lf_usd) AS lf_usd
FROM g WHERE reason IS NOT NULL GROUP BY 1, 2, 3, 4"""

OTHER_LEASABLE_PANEL_SQL = with_sql(BOOK_CTE, """s AS (
  SELECT m.month_end, f.country, f.facility_id, f.facility_name, count(*) AS units, count(b.deal_id) AS occupied_units,
    coalesce(sum(b.lf_usd), 0) AS rr_usd
  FROM kitchens k JOIN facilities f ON f.facility_id = k.facility_id
  JOIN months m ON k.created_date <= m.month_end
  LEFT JOIN book b ON b.kitchen_id = k.kitchen_id AND b.month_end = m.month_end
  WHERE upper(left(trim(k.kitchen_name), 1)) = 'S' AND trim(k.status) <> '' AND NOT coalesce(k.is_retired, false)
    AND k.country IN (SELECT country FROM countries)
  GROUP BY 1, 2, 3, 4)""") + """
SELECT *, occupied_units / units AS occupancy FROM s
UNION ALL
SELECT month_end, country, NULL, 'TOTAL', sum(units), sum(occupied_units), sum(rr_usd), sum(occupied_units) / sum(units)
FROM s GROUP BY 1, 2"""
