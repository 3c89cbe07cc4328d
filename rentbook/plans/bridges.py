"""The two monthly metric tables the panels read.

``country_bridge``: one row per (month end, market) plus the total row, 157
columns, blending fresh deal metrics, the recognized feed (with late-data
fills), capacity and team figures.

``facility_bridge``: one row per (month end, site), 136 columns; the first
124 carry the country names, followed by site identity and live-status
columns. Only the team columns stay NULL, since teams belong to markets.

Build strategy: every family of columns is one of the metric jobs, a small
(month x market) or (month x site) table. What several
of them build on (deals with rates, the deal base, the occupied book, the book's
totals) is written first, so that each job reads it instead of planning and
computing it again. The families are then placed on the dense grid and shaped
by one wide ``select`` in the published column order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.functions.columns import is_won, not_true, ratio
from rentbook.operators.temporal import expand_active
from rentbook.plans import book, capacity, conform, flows, mart, team
from rentbook.plans.base import Build, inputs, memoized, one_run
from rentbook.plans.common import by_market, folded, market_grid
from rentbook.plans.sites import site_flow_measures, site_recognized_metrics, site_roster

# Country bridge columns in published order.
COUNTRY_COLUMNS = (
    "month_end", "country", "cws", "approved_deals", "cw_duration", "cw_lf_usd", "sales_team_cw_productivity",
    "sales_team_tcv_productivity", "churns_excl_transfers", "rrl",
    "net_adds", "rra_usd", "rrl_usd", "nrra_usd", "occupancy", "occupied_kitchens", "total_kitchen_space",
    "occupied_kitchen_space", "sold_status_kitchen_space", "sold_kitchen_space",
    "churn_kitchen_space", "approved_kitchen_space", "all_sold_kitchen_space", "occupancy_space_rate",
    "sold_space_rate", "all_sold_space_rate", "churn_space_rate", "approved_space_rate", "total_kitchens",
    "net_sold_approved_inc",
    "net_sold_approved_rate", "xrra_usd", "xrrl_usd", "nrrx_usd", "rra", "nrra", "tcv_usd",
    "cws_excl_delayed_transfer", "cws_pct_inbound", "rra_pct_inbound",
    "cw_term_lte_6m", "cw_term_7_12m", "cw_term_13_18m", "cw_term_19_24m", "cw_term_25_36m", "cw_term_gt_36m",
    "rra_term_lte_6m", "rra_term_7_12m", "rra_term_13_18m", "rra_term_19_24m",
    "rra_term_25_36m", "rra_term_gt_36m", "cw_pct_cpu_hybrid", "rra_pct_cpu_hybrid", "occ_pct_cpu_hybrid",
    "rr_occ_pct_cpu_hybrid", "cw_pct_startups", "cw_pct_independents", "cw_pct_growth", "cw_pct_enterprise",
    "rra_pct_startups", "rra_pct_independents", "rra_pct_growth", "rra_pct_enterprise", "avg_days_cw_to_access",
    "renewal_cws", "rrr_usd", "rrr", "outstanding_tcv_usd", "outstanding_tcv_duration",
    "pct_occupants_missing_rev", "rr_age_months", "rrl_age_months", "churn_rate_excl_transfers",
    "pct_premature_churns", "transfers", "churn_rate_incl_transfers", "pre_access_churns", "non_live_churns",
    "pct_pre_access_of_churns",
    "pct_non_live_of_churns", "cw_ret_to_date", "cw_ret_3m", "cw_ret_6m", "cw_ret_12m", "cw_ret_18m", "cw_ret_24m",
    "cw_acc_ret_to_date", "cw_acc_ret_3m", "cw_acc_ret_6m",
    "cw_acc_ret_12m", "cw_acc_ret_18m", "cw_acc_ret_24m", "kitchens_all_facilities", "kitchens_live_facilities",
    "kitchens_non_live_facilities", "all_facilities", "live_facilities", "non_live_facilities", "sold_rate_live",
    "sold_kitchens_live", "sold_rate_non_live", "sold_kitchens_non_live", "sold_rate_all", "sold_kitchens_all",
    "occ_pct_startups", "occ_pct_independents", "occ_pct_growth", "occ_pct_enterprise", "rr_pct_startups",
    "rr_pct_independents", "rr_pct_growth", "rr_pct_enterprise", "cr_cws", "cr_rra_usd", "cr_churns", "cr_rrl_usd",
    "cr_nrra_usd", "sales_team_size", "sdrs",
    "aes", "ae_cw_productivity", "ae_cw_prod_excl_transfers", "ae_tcv_productivity", "ae_cw_prod_trial", "ae_deals",
    "avg_days_approved_to_access", "sold_rate_w_approved_non_live", "true_sold_rate", "true_sold_committed_kitchens",
    "live_sold_k", "live_occupied_k", "live_churning_k", "live_vacant_appr_k", "live_sold_rate",
    "live_sold_rate_approved", "live_true_sold_rate", "nonlive_true_sold_rate", "cr_tcv_usd", "cr_aes",
    "cr_team_size", "cr_ae_tcv_productivity", "cr_team_tcv_productivity", "cr_ae_cw_productivity",
    "cr_team_cw_productivity", "approved_pct_inbound", "approved_tcv_usd", "cws_inbound", "approved_inbound",
    "new_occupied_k",
    "gross_rr_usd", "rr_after_mko_mfo_usd", "nl_kitchens_total", "discounted_rr_usd", "rr_discount_pct",
    "approved_deals_live", "xrrl_pct",
)

# Site bridge: the first 124 country names, then site identity and live status.
FACILITY_COLUMNS = COUNTRY_COLUMNS[:124] + (
    "facility_id", "facility_name", "live_sold_k", "live_occupied_k", "live_churning_k", "live_vacant_appr_k",
    "live_sold_rate", "live_sold_rate_approved", "live_true_sold_rate", "is_live_account", "facility_type",
    "xrrl_pct",
)

# Published types: counts are long, identity columns keep theirs, everything else is double.
LONG_COLUMNS = frozenset({
    "cws", "approved_deals", "churns_excl_transfers", "net_adds", "occupied_kitchens", "total_kitchen_space",
    "occupied_kitchen_space", "sold_status_kitchen_space", "sold_kitchen_space", "churn_kitchen_space",
    "approved_kitchen_space", "all_sold_kitchen_space", "total_kitchens", "net_sold_approved_inc",
    "cws_excl_delayed_transfer", "renewal_cws", "transfers", "pre_access_churns", "non_live_churns",
    "kitchens_all_facilities", "kitchens_live_facilities", "kitchens_non_live_facilities", "all_facilities",
    "live_facilities", "non_live_facilities", "sold_kitchens_live", "sold_kitchens_non_live", "sold_kitchens_all",
    "cr_cws", "cr_churns", "aes", "ae_deals", "true_sold_committed_kitchens", "live_sold_k", "live_occupied_k",
    "live_churning_k", "live_vacant_appr_k", "cr_aes", "cr_team_size", "cws_inbound", "approved_inbound",
    "new_occupied_k", "nl_kitchens_total", "approved_deals_live", "facility_id",
})
TEXT_COLUMNS = frozenset({"country", "facility_name", "facility_type"})
OTHER_TYPES = {"month_end": "date", "is_live_account": "boolean"}


def _typed(name: str, col: Column) -> Column:
    t = OTHER_TYPES.get(name) or ("bigint" if name in LONG_COLUMNS else "string" if name in TEXT_COLUMNS
                                  else "double")
    return col.cast(t).alias(name)


def _assemble(grid: DataFrame, families: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Family columns (renamed ``family__column``, as double) placed on the grid's keys."""
    return grid.join(folded(families, keys), keys, "left")


def _cr_churns(spark, base_dir, cfg=None) -> DataFrame:
    """Churn count of the virtual product line (member and churn transfers out)."""
    inp = inputs(spark, base_dir, cfg)
    d = conform.deals_with_rates(spark, base_dir, cfg).filter((F.col("product") == "Virtual") & is_won("stage") & F.col("churn_date").isNotNull()
                                  & not_true("member_transfer") & not_true("churn_transfer"))
    return by_market(d.select(F.last_day("churn_date").alias("month_end"), "country"),
                     [F.count("*").alias("cr_churns")], inp.cfg)


def _site_capacity(spark, base_dir, cfg) -> DataFrame:
    """Per month, market and site: declared capacity while live, and counted units before
    go-live. A site that has neither in a month shows its recognized unit count as live."""
    k = ["month_end", "country", "facility_id"]
    accounts = capacity.counted_accounts(spark, base_dir, cfg)
    live = expand_active(accounts, "_start", "inactive_date", inputs(spark, base_dir, cfg).cfg).select(
        *k, F.coalesce("declared_kitchens", F.lit(0)).alias("live_k"), F.lit(0).alias("non_live_k"))
    coming = capacity.units_before_go_live(spark, base_dir, cfg).select(*k, F.lit(0).alias("live_k"), F.lit(1).alias("non_live_k"))
    sites = conform.site_types(spark, base_dir, cfg).select("facility_id", F.col("site_country").alias("country"))
    feed = site_recognized_metrics(spark, base_dir, cfg).where("all_kitchens > 0").join(sites, "facility_id").select(
        *k, F.round("all_kitchens").cast("long").alias("feed_k"))
    return live.unionByName(coming).unionByName(feed, allowMissingColumns=True).groupBy(*k).agg(
        F.sum("live_k").alias("live_k"), F.sum("non_live_k").alias("non_live_k"), F.max("feed_k").alias("feed_k")).select(
        *k, F.when(F.coalesce(F.col("live_k") + F.col("non_live_k"), F.lit(0)) == 0, F.coalesce("feed_k", F.lit(0)))
        .otherwise(F.col("live_k")).cast("long").alias("live_k"), F.coalesce("non_live_k", F.lit(0)).alias("non_live_k"))


def _market_capacity(spark, base_dir, cfg, sites: DataFrame) -> DataFrame:
    """Sites summed per month and market; a market without any shows the feed's unit count as live."""
    c = inputs(spark, base_dir, cfg).cfg
    k = ["month_end", "country"]
    feed = mart.mart_slice(spark, base_dir, cfg).filter(F.col("country") != c.total_label).select(
        *k, F.round("all_kitchens").cast("long").alias("feed_k"))
    own = sites.groupBy(*k).agg(F.sum("live_k").alias("live_k"), F.sum("non_live_k").alias("non_live_k"))
    return own.join(feed, k, "full").select(*k, F.coalesce("live_k", "feed_k").alias("live_k"),
                                            F.when(F.coalesce("live_k", "feed_k").isNotNull(),
                                                   F.coalesce("non_live_k", F.lit(0))).alias("non_live_k"))


def _waterfall(spark, base_dir, cfg=None) -> DataFrame:
    """Capacity per market and in total, so that live plus not-yet-live equals all."""
    c = inputs(spark, base_dir, cfg).cfg
    m = _market_capacity(spark, base_dir, cfg, _site_capacity(spark, base_dir, cfg))
    return by_market(m, [F.sum(F.col("live_k") + F.col("non_live_k")).alias("kitchens_all_facilities"),
                         F.sum("live_k").alias("kitchens_live_facilities"),
                         F.sum("non_live_k").alias("kitchens_non_live_facilities")], c)


@one_run
def capacity_waterfall(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Unit capacity per month, market and site: the declared capacity of live sites,
    the counted units of sites that are not live yet, and both together. Market rows
    (site NULL) sum their sites. A site, or a market without sites, that has no such
    figure in a month shows its recognized unit count as live."""
    sites = _site_capacity(spark, base_dir, cfg)
    rows = sites.withColumn("site", F.col("facility_id").cast("string")).drop("facility_id").unionByName(
        _market_capacity(spark, base_dir, cfg, sites).withColumn("site", F.lit(None).cast("string")))
    return rows.select("month_end", "country", "site", (F.col("live_k") + F.col("non_live_k")).alias("kitchens_all"),
                       F.col("live_k").alias("kitchens_live"), F.col("non_live_k").alias("kitchens_non_live"))


@memoized
def country_bridge(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """The monthly country metric table: 157 columns per (month, market) plus
    the total row."""
    c = inputs(spark, base_dir, cfg).cfg
    args = spark, base_dir, cfg
    with Build(spark, base_dir, [cfg]) as build:
        # What later jobs build on comes first.
        build.store_all({"ku": conform.kitchen_universe, "dr": conform.deals_with_rates, "oa": conform.open_approvals}, *args)
        build.store_all({"db": conform.deal_base_wide, "cm": capacity.contract_unit_months, "bk": book.occupants}, *args)
        fam = build.store_all({
            "ms": mart.mart_rows, "ad": flows.approved_deals, "fr": flows.fresh_rr_flows, "ax": flows.access_rr_flows,
            "cv": flows.contract_value, "cw": flows.closed_wins, "crf": flows.cloud_retail_flows,
            "tk": capacity.declared_capacity, "rh": team.roster_headcount, "gr": book.gross_rr}, *args)
        fam |= build.store_all({"sc": mart.source_cutover, "lf": mart.lag_fill, "pb": book.prior_book}, *args)
        fam |= build.store_all({
            "wd": flows.weighted_duration, "tp": mart.team_productivity, "cd": mart.churns_net_of_delayed,
            "ib": mart.implied_base_rates, "oc": mart.occupancy, "sp": capacity.space_metrics, "fp": capacity.footprint,
            "ins": flows.inbound_share, "wm": flows.win_mix, "sm": book.segment_mix, "dt": flows.days_to_access,
            "rn": book.renewals, "ot": book.outstanding_contract_value, "ra": book.revenue_age, "cb": book.churn_breakdown,
            "cr": book.cohort_retention, "wf": _waterfall, "nl": capacity.non_live_sold_rate, "crc": _cr_churns,
            "fte": team.fte_headcount, "ts": mart.true_sold_rate, "ls": capacity.live_sold_rates, "no": flows.new_occupied,
            "nr": book.net_rr, "rc": book.revenue_churn_rate}, *args)
        table = _country_columns(_assemble(market_grid(spark, base_dir, c), fam, ["month_end", "country"]), c)
        return build.publish(table)


def _country_columns(g: DataFrame, c: Config) -> DataFrame:
    """The published columns from those of the families."""
    def f(name, col):
        return F.col(f"{name}__{col}")

    def z(x):
        return F.coalesce(x, F.lit(0))
    not_future = F.col("month_end") <= F.lit(c.current_month_end)
    tsp = f("sp", "total_kitchen_space")
    # Months without a feed row show the fresh flows, over the previous month's book as rates.
    added = F.coalesce(f("lf", "rra_usd"), F.when(not_future, f("fr", "rra_usd")), F.lit(0.0))
    lost = F.coalesce(f("lf", "rrl_usd"), f("fr", "rrl_usd"), F.lit(0.0))
    prior = f("pb", "prior_book_usd")
    team_size = F.coalesce(f("sc", "sales_team_size"),
                           F.when(F.col("month_end") >= F.lit(c.roster_cutover), f("rh", "sales_team_size")))
    wins, value = z(f("ms", "cws")), z(f("cv", "tcv_usd"))
    expr = {
        "month_end": F.col("month_end"), "country": F.col("country"),
        "cws": z(f("ms", "cws")), "approved_deals": z(f("ad", "approved_deals")),
        "cw_duration": F.round(F.coalesce(f("ms", "cw_duration"), f("wd", "cw_duration")), 1),
        "cw_lf_usd": z(f("fr", "rra_usd")),
        "sales_team_cw_productivity": ratio(wins, team_size),
        "sales_team_tcv_productivity": ratio(value, team_size),
        "churns_excl_transfers": z(f("cd", "churns_excl_transfers")), "rrl": F.coalesce(f("ib", "rrl_filled"), ratio(lost, prior)),
        "net_adds": f("ms", "net_adds"), "rra_usd": added, "rrl_usd": lost,
        "nrra_usd": added - lost, "occupancy": f("oc", "occupancy"),
        "occupied_kitchens": f("ms", "occupied_kitchens"),
        "occupancy_space_rate": ratio(f("sp", "occupied_kitchen_space"), tsp),
        "sold_space_rate": ratio(f("sp", "sold_status_kitchen_space"), tsp),
        "all_sold_space_rate": ratio(f("sp", "all_sold_kitchen_space"), tsp),
        "churn_space_rate": ratio(f("sp", "churn_kitchen_space"), tsp),
        "approved_space_rate": ratio(f("sp", "approved_kitchen_space"), tsp),
        "total_kitchens": f("tk", "total_kitchens_tkn"),
        "net_sold_approved_inc": f("fp", "net_sold_approved_inc"),
        "net_sold_approved_rate": f("fp", "net_sold_approved_rate"),
        "xrra_usd": z(f("ax", "xrra_usd")),
        # Market loss by move-in uses the recognized (lag-filled) loss; its rate uses the fresh loss.
        "xrrl_usd": lost, "nrrx_usd": z(f("ax", "xrra_usd")) - lost,
        "rra": F.coalesce(f("ib", "rra_filled"), F.when(not_future, ratio(added, prior))),
        "nrra": F.coalesce(f("ib", "nrra_filled"), ratio(added - lost, prior)),
        "tcv_usd": F.when(not_future, z(f("cv", "tcv_usd"))),
        "cws_excl_delayed_transfer": f("ms", "cws"),
        "cws_pct_inbound": f("ins", "cws_pct_inbound"), "rra_pct_inbound": f("ins", "rra_pct_inbound"),
        "avg_days_cw_to_access": F.round(F.coalesce(f("ms", "avg_days_cw_to_access"),
                                                    f("dt", "avg_days_cw_to_access")), 1),
        "renewal_cws": f("rn", "renewal_cws"), "rrr_usd": f("rn", "rrr_usd"), "rrr": f("rn", "rrr"),
        "cw_ret_12m": F.coalesce(f("ms", "mart_cw_ret_12m"), f("cr", "cw_ret_12m")),
        "cr_cws": z(f("crf", "cr_cws")), "cr_rra_usd": z(f("crf", "cr_rra_usd")), "cr_churns": z(f("crc", "cr_churns")),
        "cr_rrl_usd": z(f("crf", "cr_rrl_usd")), "cr_nrra_usd": z(f("crf", "cr_nrra_usd")),
        "sales_team_size": team_size, "sdrs": f("fte", "sdr_fte"), "aes": f("rh", "aes"),
        "ae_cw_productivity": ratio(wins, f("rh", "aes")),
        "ae_cw_prod_excl_transfers": ratio(f("cw", "cws"), f("rh", "aes")),
        "ae_tcv_productivity": ratio(value, f("rh", "aes")),
        "ae_cw_prod_trial": F.lit(None), "ae_deals": F.lit(None),
        "avg_days_approved_to_access": f("dt", "avg_days_approved_to_access"),
        "nonlive_true_sold_rate": f("nl", "sold_rate_w_approved_non_live"),
        "cr_tcv_usd": z(f("crf", "cr_tcv_usd")), "cr_aes": f("rh", "cr_aes"), "cr_team_size": f("rh", "cr_team_size"),
        "approved_pct_inbound": f("ad", "approved_pct_inbound"), "approved_tcv_usd": z(f("ad", "approved_tcv_usd")),
        "cws_inbound": z(f("ins", "cws_inbound")), "approved_inbound": z(f("ad", "approved_inbound")),
        "new_occupied_k": z(f("no", "new_occupied_k")), "gross_rr_usd": z(f("nr", "gross_rr_usd")),
        "rr_after_mko_mfo_usd": z(f("nr", "rr_after_mko_mfo_usd")),
        "discounted_rr_usd": z(f("nr", "discounted_rr_usd")), "rr_discount_pct": f("nr", "rr_discount_pct"),
        "approved_deals_live": z(f("ad", "approved_deals_live")), "xrrl_pct": f("rc", "xrrl_pct"),
        "nl_kitchens_total": f("nl", "nl_kitchens_total"),
    }
    same = {"sp": ("total_kitchen_space", "occupied_kitchen_space", "sold_status_kitchen_space", "sold_kitchen_space",
                   "churn_kitchen_space", "approved_kitchen_space", "all_sold_kitchen_space"),
            "fp": ("all_facilities", "live_facilities", "non_live_facilities", "sold_rate_live", "sold_kitchens_live",
                   "sold_rate_all", "sold_kitchens_all"),
            "sm": ("cw_pct_cpu_hybrid", "occ_pct_cpu_hybrid", "rr_occ_pct_cpu_hybrid", "cw_pct_startups",
                   "cw_pct_independents", "cw_pct_growth", "cw_pct_enterprise", "occ_pct_startups",
                   "occ_pct_independents", "occ_pct_growth", "occ_pct_enterprise", "rr_pct_startups",
                   "rr_pct_independents", "rr_pct_growth", "rr_pct_enterprise"),
            "ot": ("outstanding_tcv_usd", "outstanding_tcv_duration", "pct_occupants_missing_rev"),
            "ra": ("rr_age_months", "rrl_age_months"),
            "cb": ("churn_rate_excl_transfers", "pct_premature_churns", "transfers", "churn_rate_incl_transfers",
                   "pre_access_churns", "non_live_churns", "pct_pre_access_of_churns", "pct_non_live_of_churns"),
            "cr": ("cw_ret_to_date", "cw_ret_3m", "cw_ret_6m", "cw_ret_18m", "cw_ret_24m", "cw_acc_ret_to_date",
                   "cw_acc_ret_3m", "cw_acc_ret_6m", "cw_acc_ret_12m", "cw_acc_ret_18m", "cw_acc_ret_24m"),
            "wf": ("kitchens_all_facilities", "kitchens_live_facilities", "kitchens_non_live_facilities"),
            "nl": ("sold_rate_non_live", "sold_kitchens_non_live", "sold_rate_w_approved_non_live"),
            "tp": ("cr_ae_tcv_productivity", "cr_team_tcv_productivity", "cr_ae_cw_productivity",
                   "cr_team_cw_productivity"),
            "ts": ("true_sold_rate", "true_sold_committed_kitchens"),
            "ls": ("live_sold_k", "live_occupied_k", "live_churning_k", "live_vacant_appr_k", "live_sold_rate",
                   "live_sold_rate_approved", "live_true_sold_rate")}
    for fam_name, cols in same.items():
        for col in cols:
            expr[col] = f(fam_name, col)
    # Fresh distributions stand in for the recognized ones, which the feed does not carry, up to the current month.
    for col in ("cw_term_lte_6m", "cw_term_7_12m", "cw_term_13_18m", "cw_term_19_24m", "cw_term_25_36m",
                "cw_term_gt_36m", "rra_term_lte_6m", "rra_term_7_12m", "rra_term_13_18m", "rra_term_19_24m",
                "rra_term_25_36m", "rra_term_gt_36m", "rra_pct_cpu_hybrid", "rra_pct_startups",
                "rra_pct_independents", "rra_pct_growth", "rra_pct_enterprise"):
        expr[col] = F.when(not_future, f("wm", col))
    missing = [x for x in COUNTRY_COLUMNS if x not in expr]
    if missing:
        raise AssertionError(f"country bridge columns without a definition: {missing}")
    return g.select(*[_typed(x, expr[x]) for x in COUNTRY_COLUMNS])


def _site_stocks(spark, base_dir, cfg) -> DataFrame:
    """Per (month, site): units, occupied by today's status, areas, net sold."""
    c = inputs(spark, base_dir, cfg).cfg
    base = conform.deal_base_wide(spark, base_dir, cfg, include_bp=True)
    um = capacity.with_net_sold(capacity.units(spark, base_dir, cfg, include_bp=True), F.col("created_date"), base, F.col("won"), c)
    occ = F.coalesce(capacity.occupied_now(), F.lit(False))
    sq = F.col("size_sqm")
    return um.groupBy("month_end", "facility_id").agg(
        F.count("*").alias("units"), F.count_if(occ).alias("occupied_kitchens"),
        F.sum(sq).alias("total_kitchen_space"), F.sum(F.when(occ, sq)).alias("occupied_kitchen_space"),
        F.sum(F.when(F.col("st") == "sold", sq)).alias("sold_status_kitchen_space"),
        F.sum(F.when(F.col("net_sold"), sq)).alias("all_sold_kitchen_space"))


def _site_live_status(spark, base_dir, cfg) -> DataFrame:
    """Per (month, site): live-status counts, history in closed months and
    today's status otherwise, as in the market table."""
    c = inputs(spark, base_dir, cfg).cfg
    lu = capacity.live_units(spark, base_dir, cfg)
    site = lu.select(F.col("kitchen_id").alias("_k"), F.col("facility_id").alias("site"))
    hist = (capacity.contract_unit_months(spark, base_dir, cfg).join(site, F.col("kitchen_id") == F.col("_k"))
            .groupBy("month_end", "site").agg(F.count("*").alias("h_c"), F.count_if("accessed").alias("h_a"),
                                              F.count_if("churning").alias("h_ch")))
    st = F.col("st")
    snap = capacity.live_unit_months(spark, base_dir, cfg).groupBy("month_end", F.col("facility_id").alias("site")).agg(
        F.count_if(st == "sold").alias("s_s"), F.count_if(st == "occupied").alias("s_o"),
        F.count_if(st == "churning").alias("s_c"), F.count_if(st == "vacant, approved").alias("s_v"))
    vacant = (capacity.vacant_approved_units(spark, base_dir, cfg)
              .groupBy("month_end", F.col("facility_id").alias("site")).agg(F.count("*").alias("h_v")))
    j = snap.join(hist, ["month_end", "site"], "full").join(vacant, ["month_end", "site"], "left")
    closed = (F.col("month_end") < F.lit(c.current_month_start)) & F.col("h_c").isNotNull()

    def z(x):
        return F.coalesce(F.col(x), F.lit(0))
    return j.select("month_end", F.col("site").alias("facility_id"),
                    F.when(closed, F.col("h_c") - F.col("h_a")).otherwise(z("s_s")).alias("live_sold_k"),
                    F.when(closed, F.col("h_a") - F.col("h_ch")).otherwise(z("s_o")).alias("live_occupied_k"),
                    F.when(closed, F.col("h_ch")).otherwise(z("s_c")).alias("live_churning_k"),
                    F.when(closed, z("h_v")).otherwise(z("s_v")).alias("live_vacant_appr_k"))


def _site_approvals(spark, base_dir, cfg) -> DataFrame:
    return (flows.approval_candidates(inputs(spark, base_dir, cfg).table("deals")).filter(F.col("facility_id").isNotNull())
            .groupBy(F.last_day("approved_date").alias("month_end"), "facility_id").agg(F.count("*").alias("approved_deals")))


def _site_feed(spark, base_dir, cfg) -> DataFrame:
    return site_recognized_metrics(spark, base_dir, cfg).where("facility_id is not null")


def _by_site(spark, base_dir, cfg) -> dict[str, Callable[[], DataFrame]]:
    """The market jobs over priced deals, run per site: their market column holds the site's id."""
    jobs = {"wm": flows.win_mix, "in": flows.inbound_share, "cf": flows.cloud_retail_flows, "cc": _cr_churns,
            "sm": book.segment_mix, "rn": book.renewals, "ot": book.outstanding_contract_value, "ra": book.revenue_age,
            "cb": book.churn_breakdown, "cr": book.cohort_retention, "pb": book.prior_book, "sf": capacity.space_flows}

    def per_site(job):
        return job(spark, base_dir, cfg).withColumn("facility_id", F.expr("try_cast(country as bigint)")).drop(
            "country").where("facility_id is not null")
    return {name: partial(per_site, job) for name, job in jobs.items()}


# Site columns taken as they are from the jobs of ``_by_site``; the second group shows 0 where a site has none.
SITE_SHARES = {
    "wm": ("cw_term_lte_6m", "cw_term_7_12m", "cw_term_13_18m", "cw_term_19_24m", "cw_term_25_36m", "cw_term_gt_36m",
           "rra_term_lte_6m", "rra_term_7_12m", "rra_term_13_18m", "rra_term_19_24m", "rra_term_25_36m",
           "rra_term_gt_36m", "rra_pct_cpu_hybrid", "rra_pct_startups", "rra_pct_independents", "rra_pct_growth",
           "rra_pct_enterprise"),
    "in": ("cws_pct_inbound", "rra_pct_inbound"),
    "sm": ("cw_pct_cpu_hybrid", "occ_pct_cpu_hybrid", "rr_occ_pct_cpu_hybrid", "cw_pct_startups", "cw_pct_independents",
           "cw_pct_growth", "cw_pct_enterprise", "occ_pct_startups", "occ_pct_independents", "occ_pct_growth",
           "occ_pct_enterprise", "rr_pct_startups", "rr_pct_independents", "rr_pct_growth", "rr_pct_enterprise"),
    "rn": ("rrr",), "ot": ("outstanding_tcv_duration", "pct_occupants_missing_rev"),
    "ra": ("rr_age_months", "rrl_age_months"),
    "cb": ("churn_rate_excl_transfers", "pct_premature_churns", "churn_rate_incl_transfers", "pct_pre_access_of_churns",
           "pct_non_live_of_churns"),
    "cr": ("cw_ret_to_date", "cw_ret_3m", "cw_ret_6m", "cw_ret_18m", "cw_ret_24m", "cw_acc_ret_to_date", "cw_acc_ret_3m",
           "cw_acc_ret_6m", "cw_acc_ret_12m", "cw_acc_ret_18m", "cw_acc_ret_24m"),
    "sf": ("sold_kitchen_space", "churn_kitchen_space", "approved_kitchen_space"),
}
SITE_AMOUNTS = {
    "rn": ("renewal_cws", "rrr_usd"), "ot": ("outstanding_tcv_usd",), "cc": ("cr_churns",),
    "cb": ("transfers", "pre_access_churns", "non_live_churns"),
    "cf": ("cr_cws", "cr_rra_usd", "cr_rrl_usd", "cr_nrra_usd"),
}


@memoized
def facility_bridge(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """The monthly site metric table: 136 columns for every month and site of the
    roster. Recognized figures come first, fresh ones fill what the feed lacks; team
    columns stay empty, since teams belong to markets. The loss rate by move-in divides
    by the market's book of the previous month, the other rates by the site's own."""
    c = inputs(spark, base_dir, cfg).cfg
    per_site = replace(c, by_site=True)
    with Build(spark, base_dir, [cfg, per_site]) as build:
        own, site = (spark, base_dir, cfg), (spark, base_dir, per_site)
        for args in (own, site):
            build.store_all({"ku": conform.kitchen_universe, "dr": conform.deals_with_rates}, *args)
        build.store(partial(conform.open_approvals, *own), partial(capacity.contract_unit_months, *own),
                    partial(conform.deal_base_wide, *own, include_bp=True), partial(conform.deal_base_wide, *site),
                    partial(book.occupants, *site))
        build.store(partial(book.gross_rr, *site))
        jobs = {"fl": partial(site_flow_measures, *own), "st": partial(_site_stocks, *own), "ap": partial(_site_approvals, *own),
                "ns": partial(capacity.net_sold_rate, *own), "lv": partial(_site_live_status, *own),
                "ms": partial(_site_feed, *own), "market_book": partial(book.prior_book, *own), **_by_site(*site)}
        fam = build.store_all(jobs)
        market_book = fam.pop("market_book").select("month_end", "country", F.col("prior_book_usd").alias("market_book_usd"))
        go_live = conform.site_types(spark, base_dir, cfg).select("facility_id", "site_go_live")
        first, last = c.spine_start.replace(day=1), c.spine_end.replace(day=1)
        g = (site_roster(spark, base_dir, cfg).join(go_live, "facility_id", "left")
             .select("*", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("ms"))
             .withColumn("month_end", F.last_day("ms")).drop("ms"))
        g = _assemble(g, fam, ["month_end", "facility_id"]).join(market_book, ["month_end", "country"], "left")
        return build.publish(_facility_columns(g, c))


def _facility_columns(g: DataFrame, c: Config) -> DataFrame:
    """The published columns from those of the families."""
    m = F.col("month_end")

    def f(name, col):
        return F.col(f"{name}__{col}")

    def z(x):
        return F.coalesce(x, F.lit(0))

    def present(x):
        return F.when(x != 0, x)
    not_future = m <= F.lit(c.current_month_end)
    units = z(f("st", "units"))
    cap = F.when(F.col("declared_kitchens") > 0, F.col("declared_kitchens")).otherwise(units)
    live = F.coalesce(F.col("site_go_live") <= m, F.lit(False))
    S, O, C, V = (z(f("lv", x)) for x in ("live_sold_k", "live_occupied_k", "live_churning_k", "live_vacant_appr_k"))
    tsp, sold, own_book = f("st", "total_kitchen_space"), z(f("ns", "net_sold_k")), f("pb", "prior_book_usd")
    added = F.coalesce(present(f("ms", "rra_usd")), F.when(not_future, f("fl", "rra_usd")), F.lit(0.0))
    lost = F.coalesce(present(f("ms", "rrl_usd")), f("fl", "rrl_usd"), F.lit(0.0))
    # A feed rate whose implied base is tiny is an error of the feed.
    sound = ~F.coalesce(ratio(f("ms", "rra_usd"), f("ms", "rra_pct")) < c.min_implied_base, F.lit(False))
    churns = F.coalesce(f("ms", "churns"), f("fl", "churns_excl_transfers"), F.lit(0))
    expr = {
        "month_end": m, "country": F.col("country"), "cws": z(f("fl", "cws")), "approved_deals": z(f("ap", "approved_deals")),
        "cw_duration": F.round(F.coalesce(f("ms", "cw_duration"), f("fl", "cw_duration")), 1),
        "cw_lf_usd": z(f("fl", "rra_usd")), "churns_excl_transfers": churns,
        "net_adds": F.coalesce(f("ms", "net_adds"), z(f("fl", "cws")) - churns),
        "rra_usd": added, "rrl_usd": lost, "nrra_usd": added - lost, "tcv_usd": z(f("fl", "tcv_usd")),
        "rra": F.coalesce(F.when(sound, f("ms", "rra_pct")), F.when(not_future, ratio(z(f("fl", "rra_usd")), own_book))),
        "rrl": F.coalesce(f("ms", "rrl_pct"), ratio(z(f("fl", "rrl_usd")), own_book)),
        "nrra": F.coalesce(F.when(sound, f("ms", "nrra_pct")), ratio(z(f("fl", "nrra_usd")), own_book)),
        "cws_excl_delayed_transfer": z(F.coalesce(f("ms", "cws_no_transfer"), f("fl", "cws"))),
        "avg_days_cw_to_access": F.coalesce(F.when(f("ms", "avg_days_cw_to_access") >= 0, f("ms", "avg_days_cw_to_access")),
                                            f("fl", "avg_days_cw_to_access")),
        "cw_ret_12m": F.coalesce(f("ms", "cw_ret_12m"), f("cr", "cw_ret_12m")),
        "occupied_kitchens": z(f("st", "occupied_kitchens")), "occupancy": ratio(f("st", "occupied_kitchens"), cap),
        "total_kitchens": cap, "total_kitchen_space": tsp,
        "occupied_kitchen_space": f("st", "occupied_kitchen_space"),
        "sold_status_kitchen_space": f("st", "sold_status_kitchen_space"),
        "all_sold_kitchen_space": f("st", "all_sold_kitchen_space"),
        "occupancy_space_rate": ratio(f("st", "occupied_kitchen_space"), tsp),
        "sold_space_rate": ratio(f("sf", "sold_kitchen_space"), tsp),
        "all_sold_space_rate": ratio(f("st", "all_sold_kitchen_space"), tsp),
        "churn_space_rate": ratio(f("sf", "churn_kitchen_space"), tsp),
        "approved_space_rate": ratio(f("sf", "approved_kitchen_space"), tsp),
        "net_sold_approved_inc": z(f("ns", "net_sold_approved_inc")),
        "net_sold_approved_rate": f("ns", "net_sold_approved_rate"),
        "xrra_usd": z(f("fl", "xrra_usd")), "xrrl_usd": z(f("fl", "xrrl_usd")), "nrrx_usd": z(f("fl", "nrrx_usd")),
        "kitchens_all_facilities": cap, "kitchens_live_facilities": F.when(live, cap).otherwise(0),
        "kitchens_non_live_facilities": F.when(live, 0).otherwise(cap),
        "all_facilities": F.lit(1), "live_facilities": live.cast("int"), "non_live_facilities": (~live).cast("int"),
        "sold_kitchens_all": sold, "sold_rate_all": ratio(sold, cap),
        "sold_kitchens_live": F.when(live, sold).otherwise(0), "sold_rate_live": F.when(live, ratio(sold, cap)),
        "sold_kitchens_non_live": F.when(live, 0).otherwise(sold), "sold_rate_non_live": F.when(~live, ratio(sold, cap)),
        "facility_id": F.col("facility_id"), "facility_name": F.col("facility_name"),
        "live_sold_k": S, "live_occupied_k": O, "live_churning_k": C, "live_vacant_appr_k": V,
        "live_sold_rate": ratio(S + O + C, cap), "live_sold_rate_approved": ratio(S + O + C + V, cap),
        "live_true_sold_rate": ratio(S + O + V, cap), "is_live_account": F.col("is_live_account"),
        "facility_type": F.col("facility_type"),
        "xrrl_pct": ratio(z(f("fl", "xrrl_usd")), "market_book_usd"),
    }
    expr |= {x: f(name, x) for name, cols in SITE_SHARES.items() for x in cols}
    expr |= {x: z(f(name, x)) for name, cols in SITE_AMOUNTS.items() for x in cols}
    return g.select(*[_typed(x, expr.get(x, F.lit(None))) for x in FACILITY_COLUMNS])


def write_bridge(df: DataFrame, path: str) -> str:
    """Replace a bridge table at ``path`` (full rebuild, written as its newest version)."""
    from rentbook.sources.tables import write_version
    return write_version(df, path)
