"""Monthly flows: wins, approvals, recurring revenue added and lost, contract
value, contract-length and segment mix, strict churn counts and the virtual
product line.

Every job is a filter over deals (or the deal base) and one hash aggregation
per (month, market) plus the total row (grouping sets: one pass, map-side
partial aggregation, so a market holding a third of the deals is combined on
the map side before the shuffle). Where a deal feeds two flows in different
months (won in one, churned in another) it is turned into two event rows with
``explode`` instead of unioning two scans.

``deal_id`` is unique in deals and no job fans deal rows out before counting,
so counting rows counts distinct deals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.functions.columns import (SEGMENTS, TERM_BUCKETS, contains_any, is_false, is_true,
                                        is_won, not_true, ratio, term_bucket)
from rentbook.operators.temporal import expand_active
from rentbook.operators.totals import distinct_with_total
from rentbook.plans.base import inputs, memoized, one_run
from rentbook.plans.common import by_market, cfg_of, market_grid, on_grid
from rentbook.plans.conform import (accounts_dim, deal_base_wide, deals_with_rates, in_markets, markets,
                                    rates_at, sites_dim)
from rentbook.plans.sql_common import (DEAL_BASE_CTE, FX_CTE, MONTHS_CTE, rate_cf, rate_co, rate_cs,
                                       rates_join, with_sql)

# Kitchen types that mark the virtual product line in approval counts.
VIRTUAL_KITCHEN_TYPES = ("Virtual", "CloudRetail", "Virtual; CloudRetail")
APPROVAL_STAGES = ("Approved", "Closed Won")

TOTAL_SQL = "CASE WHEN grouping(country) = 1 THEN 'TOTAL' ELSE country END AS country"


def events(df: DataFrame, carry: list[str], specs: list[tuple[Column, dict[str, Column]]],
           defaults: dict[str, Column]) -> DataFrame:
    """One row per (input row, spec) whose month is not NULL: ``carry`` columns,
    ``month_end`` and the measures of that spec (others take their default)."""
    structs = []
    for month, measures in specs:
        fields = [month.alias("month_end")]
        fields += [measures.get(k, v).alias(k) for k, v in defaults.items()]
        structs.append(F.struct(*fields))
    return (df.select(*carry, F.explode(F.array(*structs)).alias("_e"))
            .select(*carry, "_e.*").filter(F.col("month_end").isNotNull()))


def _new_wins(b: DataFrame) -> DataFrame:
    """Deals that count as new recurring revenue: won date set, not a member
    transfer, transfer-win flag exactly false."""
    return b.filter(F.col("won_date").isNotNull() & not_true("member_transfer") & is_false("transfer_cw"))


@memoized
def closed_wins(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Signed deals per market and win month, member transfers excluded."""
    c = cfg_of(spark, base_dir, cfg)
    b = deal_base_wide(spark, base_dir, cfg).filter(
        F.col("won") & F.col("won_date").isNotNull() & not_true("member_transfer"))
    return by_market(b.withColumnRenamed("win_month", "month_end"), [F.count("*").alias("cws")], c)


def approval_candidates(deals: DataFrame) -> DataFrame:
    """Approved or signed deals with an approval date, outside the virtual line
    and not member transfers."""
    return deals.filter(F.col("stage").isin(*APPROVAL_STAGES) & F.col("approved_date").isNotNull()
                        & ~F.coalesce(F.col("kitchen_type"), F.lit("")).isin(*VIRTUAL_KITCHEN_TYPES)
                        & (F.coalesce(F.col("transfer_status"), F.lit("")) != "Member Transfer"))


@memoized
def approved_deals(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Approved deals per market and approval month: count, inbound count and
    share, count at live sites, and contract value in USD at the approval month."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    d = approval_candidates(inp.table("deals")).withColumn("month_end", F.last_day("approved_date"))
    d = rates_at(spark, base_dir, cfg, d, "approved_date", {"rate": "currency_first"})
    acc = accounts_dim(spark, base_dir, cfg).select(
        F.col("facility_id").alias("_a_fid"), "go_live_date", "partial_go_live_date", "inactive_date")
    d = d.join(acc, F.col("facility_id") == F.col("_a_fid"), "left")
    m = F.col("month_end")
    live = F.coalesce(((F.col("go_live_date") <= m) | (F.col("partial_go_live_date") <= m))
                      & (F.col("inactive_date").isNull() | (F.col("inactive_date") > m)), F.lit(False))
    inbound = contains_any("lead_source", c.inbound_keywords)
    tcv = (F.coalesce(F.col("monthly_fee").cast("double"), F.lit(0.0))
           * F.coalesce(F.col("term_months"), F.lit(0)) * F.col("rate"))
    g = by_market(d.select("month_end", "country", inbound.alias("inb"), live.alias("live"), tcv.alias("tcv")),
                  [F.count("*").alias("approved_deals"), F.count_if("inb").alias("approved_inbound"),
                   F.count_if("live").alias("approved_deals_live"), F.sum("tcv").alias("approved_tcv_usd")], c)
    return g.select("month_end", "country", "approved_deals", "approved_inbound",
                    ratio("approved_inbound", "approved_deals").alias("approved_pct_inbound"),
                    "approved_deals_live", "approved_tcv_usd")


@memoized
def fresh_rr_flows(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Recurring revenue added by win month and lost by churn month (USD),
    transfers excluded."""
    c = cfg_of(spark, base_dir, cfg)
    b = deal_base_wide(spark, base_dir, cfg)
    add = F.col("won_date").isNotNull() & not_true("member_transfer") & is_false("transfer_cw")
    lose = F.col("churn_date").isNotNull() & not_true("member_transfer") & not_true("churn_transfer")
    ev = events(b, ["country"], [
        (F.when(add, F.col("win_month")), {"rra": F.col("lf_usd")}),
        (F.when(lose, F.col("churn_month")), {"rrl": F.col("lf_usd")}),
    ], {"rra": F.lit(0.0), "rrl": F.lit(0.0)})
    g = by_market(ev, [F.sum("rra").alias("rra_usd"), F.sum("rrl").alias("rrl_usd")], c)
    return g.withColumn("nrra_usd", F.col("rra_usd") - F.col("rrl_usd"))


@memoized
def access_rr_flows(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Recurring revenue gained by move-in month and lost by churn month, net of
    pre-access churns; transfers included."""
    c = cfg_of(spark, base_dir, cfg)
    b = deal_base_wide(spark, base_dir, cfg)
    lose = F.col("churn_date").isNotNull() & not_true("is_pre_access_churn")
    ev = events(b, ["country"], [
        (F.col("access_month"), {"xrra": F.col("lf_usd")}),
        (F.when(lose, F.col("churn_month")), {"xrrl": F.col("lf_usd")}),
    ], {"xrra": F.lit(0.0), "xrrl": F.lit(0.0)})
    g = by_market(ev, [F.sum("xrra").alias("xrra_usd"), F.sum("xrrl").alias("xrrl_usd")], c)
    return g.withColumn("nrrx_usd", F.col("xrra_usd") - F.col("xrrl_usd"))


@memoized
def new_occupied(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Deals moving into a unit per market and month, member transfers excluded."""
    c = cfg_of(spark, base_dir, cfg)
    b = deal_base_wide(spark, base_dir, cfg).filter(
        F.col("access_date").isNotNull() & not_true("member_transfer"))
    return by_market(b.withColumnRenamed("access_month", "month_end"),
                     [F.count("*").alias("new_occupied_k")], c)


@memoized
def contract_value(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Total contract value (fee x contract months, uncapped) of new wins."""
    c = cfg_of(spark, base_dir, cfg)
    b = _new_wins(deal_base_wide(spark, base_dir, cfg))
    tcv = F.col("lf_usd") * F.coalesce(F.col("term_months"), F.lit(0))
    return by_market(b.select(F.col("win_month").alias("month_end"), "country", tcv.alias("tcv")),
                     [F.sum("tcv").alias("tcv_usd")], c)


@memoized
def weighted_duration(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Fee-weighted contract length of new wins; terms over the plausible maximum
    are dropped, not clipped. No total row."""
    c = cfg_of(spark, base_dir, cfg)
    b = _new_wins(deal_base_wide(spark, base_dir, cfg)).filter(
        F.col("term_months").isNotNull() & (F.col("term_months") <= c.max_term_country)
        & (F.col("lf_usd") > 0))
    return (b.groupBy(F.col("win_month").alias("month_end"), "country")
            .agg(F.round(F.sum(F.col("term_months") * F.col("lf_usd")) / F.sum("lf_usd"), 1)
                 .alias("cw_duration")))


@memoized
def win_mix(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Mix of new wins by contract-length bucket (count and fee share), customer
    segment and central/hybrid units."""
    c = cfg_of(spark, base_dir, cfg)
    b = _new_wins(deal_base_wide(spark, base_dir, cfg)).select(
        F.col("win_month").alias("month_end"), "country", "lf_usd", term_bucket().alias("bucket"),
        "account_type", is_true("is_cpu_hybrid").alias("hybrid"))
    aggs = [F.count("bucket").alias("n_term"), F.sum("lf_usd").alias("lf_all")]
    aggs += [F.count_if(F.col("bucket") == k).alias(f"n_{k}") for k in TERM_BUCKETS]
    aggs += [F.sum(F.when(F.col("bucket") == k, F.col("lf_usd"))).alias(f"lf_{k}") for k in TERM_BUCKETS]
    aggs += [F.sum(F.when(F.col("account_type") == label, F.col("lf_usd"))).alias(f"lf_{s}")
             for label, s in SEGMENTS]
    aggs.append(F.sum(F.when(F.col("hybrid"), F.col("lf_usd"))).alias("lf_hybrid"))
    g = by_market(b, aggs, c)
    out = [F.col("month_end"), F.col("country")]
    out += [ratio(f"n_{k}", "n_term").alias(f"cw_term_{k}") for k in TERM_BUCKETS]
    out += [ratio(F.coalesce(F.col(f"lf_{k}"), F.lit(0.0)), "lf_all").alias(f"rra_term_{k}")
            for k in TERM_BUCKETS]
    out += [ratio(F.coalesce(F.col(f"lf_{s}"), F.lit(0.0)), "lf_all").alias(f"rra_pct_{s}") for _, s in SEGMENTS]
    out.append(ratio(F.coalesce(F.col("lf_hybrid"), F.lit(0.0)), "lf_all").alias("rra_pct_cpu_hybrid"))
    return g.select(*out)


@memoized
def churns_strict(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Churns of signed deals with no transfer status, no renewal and no virtual
    retail unit, on a dense (month x market) grid with a total over the markets."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    d = inp.table("deals").filter(
        F.col("churn_date").isNotNull() & (F.col("stage") == "Closed Won") & F.col("transfer_status").isNull()
        & (F.coalesce(F.col("churn_type"), F.lit("")) != "Renewed")
        & (F.col("kitchen_type").isNull() | (F.col("kitchen_type") != "CloudRetail")))
    d = in_markets(d, "country", markets(spark, base_dir, cfg), c.broadcast_max_rows)
    g = by_market(d.select(F.last_day("churn_date").alias("month_end"), "country"),
                  [F.count("*").alias("churns_excl_transfers")], c)
    return on_grid(g, market_grid(spark, base_dir, c), ["churns_excl_transfers"])


@memoized
def approved_deals_strict(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Approval count where unknown kitchen types are dropped (plain inequality),
    zero-filled on the (month x market) grid."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    d = inp.table("deals").filter(
        F.col("stage").isin(*APPROVAL_STAGES) & F.col("approved_date").isNotNull()
        & F.col("kitchen_type").isNotNull() & ~F.col("kitchen_type").isin("Virtual", "CloudRetail")
        & (F.col("transfer_status").isNull() | (F.col("transfer_status") != "Member Transfer")))
    g = by_market(d.select(F.last_day("approved_date").alias("month_end"), "country"),
                  [F.count("*").alias("approved_deals")], c)
    return on_grid(g, market_grid(spark, base_dir, c), ["approved_deals"])


@memoized
def approved_tcv_by_facility(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Contract value of approved deals per site and approval month, at the
    market currency's rate of the approval month."""
    inp = inputs(spark, base_dir, cfg)
    d = approval_candidates(inp.table("deals"))
    sites = sites_dim(spark, base_dir, cfg).select(
        F.col("facility_id").alias("_s_fid"), F.col("site_name").alias("facility"))
    d = d.join(sites, F.col("facility_id") == F.col("_s_fid"), "inner")
    d = rates_at(spark, base_dir, cfg, d, "approved_date", {"rate": "country_only"})
    tcv = (F.coalesce(F.col("monthly_fee").cast("double"), F.lit(0.0))
           * F.coalesce(F.col("term_months"), F.lit(0)) * F.col("rate"))
    return (d.groupBy(F.last_day("approved_date").alias("month_end"), "country", "facility")
            .agg(F.sum(tcv).alias("approved_tcv_usd")))


def write_approved_tcv_by_facility(spark: SparkSession, base_dir: str, path: str, cfg: Config | None = None) -> str:
    """Replace the approvals-by-site table at ``path`` (written as its newest version)."""
    from rentbook.sources.tables import write_version
    return write_version(approved_tcv_by_facility(spark, base_dir, cfg), path)


@memoized
def cloud_retail_flows(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Wins, revenue added and lost, net and contract value of the virtual product line."""
    c = cfg_of(spark, base_dir, cfg)
    d = deals_with_rates(spark, base_dir, cfg).filter(F.col("product") == "Virtual")
    lf = F.coalesce(F.col("monthly_fee").cast("double"), F.lit(0.0)) * F.col("rate_currency_first")
    d = d.withColumn("lf", lf)
    won_q = is_won("stage") & F.col("won_date").isNotNull() & not_true("member_transfer")
    add_q = F.col("won_date").isNotNull() & not_true("member_transfer") & is_false("transfer_cw")
    lose_q = F.col("churn_date").isNotNull() & not_true("member_transfer") & not_true("churn_transfer")
    ev = events(d, ["country"], [
        (F.when(won_q | add_q, F.last_day("won_date")),
         {"cws": won_q.cast("long"), "rra": F.when(add_q, F.col("lf")).otherwise(0.0),
          "tcv": F.when(add_q, F.col("lf") * F.coalesce(F.col("term_months"), F.lit(0))).otherwise(0.0)}),
        (F.when(lose_q, F.last_day("churn_date")), {"rrl": F.col("lf")}),
    ], {"cws": F.lit(0).cast("long"), "rra": F.lit(0.0), "rrl": F.lit(0.0), "tcv": F.lit(0.0)})
    g = by_market(ev, [F.sum("cws").alias("cr_cws"), F.sum("rra").alias("cr_rra_usd"),
                       F.sum("rrl").alias("cr_rrl_usd"), F.sum("tcv").alias("cr_tcv_usd")], c)
    return g.select("month_end", "country", "cr_cws", "cr_rra_usd", "cr_rrl_usd",
                    (F.col("cr_rra_usd") - F.col("cr_rrl_usd")).alias("cr_nrra_usd"), "cr_tcv_usd")


@memoized
def inbound_share(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Inbound share of new wins by count and fee, per billing country of the
    site's account and win month."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    d = deals_with_rates(spark, base_dir, cfg).filter(
        is_won("stage") & F.col("won_date").isNotNull()
        & (F.col("product").isNull() | (F.col("product") == "Delivery"))
        & not_true("member_transfer") & is_false("transfer_cw"))
    acc = accounts_dim(spark, base_dir, cfg).select(
        F.col("facility_id").alias("_a_fid"), F.col("country").alias("acct_country"))
    d = d.join(acc, F.col("facility_id") == F.col("_a_fid"), "inner")
    lf = F.coalesce(F.col("monthly_fee").cast("double"), F.lit(0.0)) * F.col("rate_currency_first")
    b = d.select(F.last_day("won_date").alias("month_end"), F.col("country" if c.by_site else "acct_country").alias("country"),
                 lf.alias("lf"), contains_any("lead_source", c.inbound_keywords).alias("inb"))
    g = by_market(b, [F.count("*").alias("n"), F.count_if("inb").alias("cws_inbound"),
                      F.sum("lf").alias("lf_all"), F.sum(F.when(F.col("inb"), F.col("lf")).otherwise(0.0)).alias("lf_inb")], c)
    return g.select("month_end", "country", "cws_inbound", ratio("cws_inbound", "n").alias("cws_pct_inbound"),
                    ratio("lf_inb", "lf_all").alias("rra_pct_inbound"))


@memoized
def days_to_access(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Mean days from win and from approval to move-in of new wins at sites that
    were live when the deal was won, by win month."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    sites = sites_dim(spark, base_dir, cfg).select(F.col("facility_id").alias("_s_fid"), "site_go_live")
    d = inp.table("deals").filter(
        is_won("stage") & F.col("won_date").isNotNull() & F.col("access_date").isNotNull()
        & (F.col("product").isNull() | (F.col("product") == "Delivery"))
        & not_true("transfer_cw") & not_true("member_transfer"))
    d = d.join(sites, F.col("facility_id") == F.col("_s_fid"), "inner").filter(
        F.col("site_go_live") <= F.col("won_date"))
    gap_w = F.datediff("access_date", "won_date")
    gap_a = F.datediff("access_date", "approved_date")
    b = d.select(F.last_day("won_date").alias("month_end"), "country",
                 F.when(gap_w >= 0, gap_w).alias("gw"), F.when(gap_a >= 0, gap_a).alias("ga"))
    return by_market(b, [F.avg("gw").alias("avg_days_cw_to_access"),
                         F.avg("ga").alias("avg_days_approved_to_access")], c)


@memoized
def access_rr_from_history(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Revenue gained at move-in and lost after move-in, priced at the fee valid
    on the event date (fee history) and the market currency's rate, with deal
    counts, on a dense (month x market) grid whose total sums the markets."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    d = inp.table("deals").filter(is_won("stage") & (F.col("product") == "Delivery")
                                  & F.col("access_date").isNotNull())
    d = in_markets(d, "country", markets(spark, base_dir, cfg), c.broadcast_max_rows)
    lose = (F.col("churn_date") >= F.col("access_date")) & not_true("transfer_churn")
    ev = (d.select("deal_id", "country", F.explode(F.array(
        F.struct(F.lit("access").alias("event"), F.col("access_date").alias("event_date"),
                 F.col("won_date").alias("rate_date")),
        F.struct(F.lit("churn").alias("event"), F.when(lose, F.col("churn_date")).alias("event_date"),
                 F.col("churn_date").alias("rate_date")))).alias("e"))
          .select("deal_id", "country", "e.*").filter(F.col("event_date").isNotNull()))
    h = inp.table("revenue_history").select(F.col("deal_id").alias("_h_deal"), "start_date", "end_date",
                                            "recurring_revenue")
    j = ev.join(h, (F.col("deal_id") == F.col("_h_deal")) & (F.col("start_date") <= F.col("event_date"))
                & (F.col("end_date").isNull() | (F.col("event_date") <= F.col("end_date"))), "left")
    fee = (j.groupBy("deal_id", "event", "country", "event_date", "rate_date")
           .agg(F.max_by("recurring_revenue", "start_date").alias("fee")))
    fee = rates_at(spark, base_dir, cfg, fee, "rate_date", {"rate": "country_strict"})
    v = F.col("fee").cast("double") * F.col("rate")
    acc = F.col("event") == "access"
    b = fee.select(F.last_day("event_date").alias("month_end"), "country",
                   F.when(acc, v).alias("gain"), F.when(~acc, v).alias("loss"), acc.alias("acc"))
    g = by_market(b, [F.coalesce(F.sum("gain"), F.lit(0.0)).alias("rrx_usd"), F.count_if("acc").alias("rrx_kitchens"),
                      F.coalesce(F.sum("loss"), F.lit(0.0)).alias("rrl_pa_usd"),
                      F.count_if(~F.col("acc")).alias("rrl_pa_kitchens")], c)
    g = on_grid(g, market_grid(spark, base_dir, c), ["rrx_usd", "rrx_kitchens", "rrl_pa_usd", "rrl_pa_kitchens"])
    return g.withColumn("nrrx_usd", F.col("rrx_usd") - F.col("rrl_pa_usd"))


@one_run
def prefix_segment_monthly(spark: SparkSession, base_dir: str, cfg: Config | None = None,
                           prefix: str = "S") -> DataFrame:
    """Monthly wins, occupants and churns (distinct units) of the unit line whose
    names start with ``prefix``, on a dense (month x market) grid."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    units = inp.table("kitchens").filter(F.trim("kitchen_name").startswith(prefix)).select(
        F.col("kitchen_id").alias("_u_kid"))
    d = inp.table("deals").filter(is_won("stage")).select(
        "deal_id", "kitchen_id", "country", "won_date", "access_date", "churn_date", "transfer_churn")
    d = d.join(units, F.col("kitchen_id") == F.col("_u_kid"), "left_semi")
    d = in_markets(d, "country", markets(spark, base_dir, cfg), c.broadcast_max_rows)
    occ = expand_active(d, "access_date", "churn_date", c).select("month_end", "country", "kitchen_id",
                                                                     F.lit("o").alias("kind"))
    flows = events(d, ["country", "kitchen_id"], [
        (F.last_day("won_date"), {"kind": F.lit("w")}),
        (F.when(is_false("transfer_churn"), F.last_day("churn_date")), {"kind": F.lit("c")}),
    ], {"kind": F.lit("")})
    allv = occ.unionByName(flows.select("month_end", "country", "kitchen_id", "kind"))
    g = distinct_with_total(allv, ["month_end"], "country", {
        n: F.when(F.col("kind") == k, F.col("kitchen_id")) for k, n in (("w", "wins"), ("o", "occupants"), ("c", "churns"))},
        c.total_label)
    return on_grid(g, market_grid(spark, base_dir, c), ["wins", "occupants", "churns"])


# Reference SQL (DuckDB, views named after the input tables).

NEW_WINS_SQL = ("won_date IS NOT NULL AND NOT coalesce(member_transfer, false) "
                "AND transfer_cw = false")

CLOSED_WINS_SQL = with_sql(DEAL_BASE_CTE) + f"""
SELECT win_month AS month_end, {TOTAL_SQL}, count(DISTINCT deal_id) AS cws
FROM db WHERE won AND won_date IS NOT NULL AND NOT coalesce(member_transfer, false)
GROUP BY GROUPING SETS ((win_month, country), (win_month))"""

APPROVAL_FILTER_SQL = """stage IN ('Approved', 'Closed Won') AND approved_date IS NOT NULL
  AND coalesce(kitchen_type, '') NOT IN ('Virtual', 'CloudRetail', 'Virtual; CloudRetail')
  AND coalesce(transfer_status, '') <> 'Member Transfer'"""

APPROVED_DEALS_SQL = with_sql(FX_CTE, f"""ap AS (
  SELECT d.deal_id, d.country, last_day(d.approved_date) AS m,
    coalesce(contains(lower(d.lead_source), 'inbound') OR contains(lower(d.lead_source), 'event')
             OR contains(lower(d.lead_source), 'inquiry'), false) AS inb,
    coalesce((a.go_live_date <= last_day(d.approved_date) OR a.partial_go_live_date <= last_day(d.approved_date))
      AND (a.inactive_date IS NULL OR a.inactive_date > last_day(d.approved_date)), false) AS live,
    coalesce(CAST(d.monthly_fee AS DOUBLE), 0) * coalesce(d.term_months, 0) * {rate_cf('x')} AS tcv
  FROM deals d LEFT JOIN accounts a ON a.facility_id = d.facility_id
  {rates_join('x', 'd.currency_code', 'd.country', 'd.approved_date')}
  WHERE {APPROVAL_FILTER_SQL.replace('stage', 'd.stage').replace('approved_date IS', 'd.approved_date IS')})""") + f"""
SELECT m AS month_end, {TOTAL_SQL}, count(DISTINCT deal_id) AS approved_deals,
  count(DISTINCT deal_id) FILTER (WHERE inb) AS approved_inbound,
  CAST(count(DISTINCT deal_id) FILTER (WHERE inb) AS DOUBLE) / count(DISTINCT deal_id) AS approved_pct_inbound,
  count(DISTINCT deal_id) FILTER (WHERE live) AS approved_deals_live,
  sum(tcv) AS approved_tcv_usd
FROM ap GROUP BY GROUPING SETS ((m, country), (m))"""

FRESH_RR_FLOWS_SQL = with_sql(DEAL_BASE_CTE, f"""ev AS (
  SELECT win_month AS m, country, lf_usd AS rra, 0.0 AS rrl FROM db WHERE {NEW_WINS_SQL}
  UNION ALL
  SELECT churn_month, country, 0.0, lf_usd FROM db WHERE churn_date IS NOT NULL
    AND NOT coalesce(member_transfer, false) AND NOT coalesce(churn_transfer, false))""") + f"""
SELECT m AS month_end, {TOTAL_SQL}, sum(rra) AS rra_usd, sum(rrl) AS rrl_usd, sum(rra) - sum(rrl) AS nrra_usd
FROM ev GROUP BY GROUPING SETS ((m, country), (m))"""

ACCESS_RR_FLOWS_SQL = with_sql(DEAL_BASE_CTE, """ev AS (
  SELECT access_month AS m, country, lf_usd AS a, 0.0 AS l FROM db WHERE access_date IS NOT NULL
  UNION ALL
  SELECT churn_month, country, 0.0, lf_usd FROM db WHERE churn_date IS NOT NULL
    AND NOT coalesce(is_pre_access_churn, false))""") + f"""
SELECT m AS month_end, {TOTAL_SQL}, sum(a) AS xrra_usd, sum(l) AS xrrl_usd, sum(a) - sum(l) AS nrrx_usd
FROM ev GROUP BY GROUPING SETS ((m, country), (m))"""

NEW_OCCUPIED_SQL = with_sql(DEAL_BASE_CTE) + f"""
SELECT access_month AS month_end, {TOTAL_SQL}, count(DISTINCT deal_id) AS new_occupied_k
FROM db WHERE access_date IS NOT NULL AND NOT coalesce(member_transfer, false)
GROUP BY GROUPING SETS ((access_month, country), (access_month))"""

CONTRACT_VALUE_SQL = with_sql(DEAL_BASE_CTE) + f"""
SELECT win_month AS month_end, {TOTAL_SQL}, sum(lf_usd * coalesce(term_months, 0)) AS tcv_usd
FROM db WHERE {NEW_WINS_SQL}
GROUP BY GROUPING SETS ((win_month, country), (win_month))"""

WEIGHTED_DURATION_SQL = with_sql(DEAL_BASE_CTE) + f"""
SELECT win_month AS month_end, country,
  round(sum(term_months * lf_usd) / sum(lf_usd), 1) AS cw_duration
FROM db WHERE {NEW_WINS_SQL} AND term_months IS NOT NULL AND term_months <= 120 AND lf_usd > 0
GROUP BY 1, 2"""


def _win_mix_sql() -> str:
    b = ("CASE WHEN term_months IS NULL THEN NULL WHEN term_months <= 6 THEN 'lte_6m' "
         "WHEN term_months <= 12 THEN '7_12m' WHEN term_months <= 18 THEN '13_18m' "
         "WHEN term_months <= 24 THEN '19_24m' WHEN term_months <= 36 THEN '25_36m' ELSE 'gt_36m' END")
    cols = []
    for k in TERM_BUCKETS:
        cols.append(f"CAST(count(*) FILTER (WHERE bucket = '{k}') AS DOUBLE) / nullif(count(bucket), 0) AS cw_term_{k}")
    for k in TERM_BUCKETS:
        cols.append(f"coalesce(sum(lf_usd) FILTER (WHERE bucket = '{k}'), 0) / nullif(sum(lf_usd), 0) AS rra_term_{k}")
    for label, s in SEGMENTS:
        cols.append(f"coalesce(sum(lf_usd) FILTER (WHERE account_type = '{label}'), 0) / nullif(sum(lf_usd), 0) "
                    f"AS rra_pct_{s}")
    cols.append("coalesce(sum(lf_usd) FILTER (WHERE is_cpu_hybrid), 0) / nullif(sum(lf_usd), 0) AS rra_pct_cpu_hybrid")
    return with_sql(DEAL_BASE_CTE, f"w AS (SELECT *, {b} AS bucket FROM db WHERE {NEW_WINS_SQL})") + f"""
SELECT win_month AS month_end, {TOTAL_SQL}, {', '.join(cols)}
FROM w GROUP BY GROUPING SETS ((win_month, country), (win_month))"""


WIN_MIX_SQL = _win_mix_sql()

GRID_SQL = MONTHS_CTE + """,
grid AS (SELECT m.month_end, c.country FROM months m CROSS JOIN
  (SELECT country FROM countries UNION ALL SELECT 'TOTAL') c)"""

CHURNS_STRICT_SQL = with_sql(GRID_SQL, """ch AS (
  SELECT last_day(churn_date) AS m, country, deal_id FROM deals
  WHERE churn_date IS NOT NULL AND stage = 'Closed Won' AND transfer_status IS NULL
    AND coalesce(churn_type, '') <> 'Renewed' AND (kitchen_type IS NULL OR kitchen_type <> 'CloudRetail')
    AND country IN (SELECT country FROM countries))""", f"""agg AS (
  SELECT m, {TOTAL_SQL}, count(DISTINCT deal_id) AS n FROM ch GROUP BY GROUPING SETS ((m, country), (m)))""") + """
SELECT g.month_end, g.country, coalesce(a.n, 0) AS churns_excl_transfers
FROM grid g LEFT JOIN agg a ON a.m = g.month_end AND a.country = g.country"""

APPROVED_DEALS_STRICT_SQL = with_sql(GRID_SQL, """ap AS (
  SELECT last_day(approved_date) AS m, country, deal_id FROM deals
  WHERE stage IN ('Approved', 'Closed Won') AND approved_date IS NOT NULL
    AND kitchen_type <> 'Virtual' AND kitchen_type <> 'CloudRetail'
    AND (transfer_status IS NULL OR transfer_status <> 'Member Transfer'))""", f"""agg AS (
  SELECT m, {TOTAL_SQL}, count(DISTINCT deal_id) AS n FROM ap GROUP BY GROUPING SETS ((m, country), (m)))""") + """
SELECT g.month_end, g.country, coalesce(a.n, 0) AS approved_deals
FROM grid g LEFT JOIN agg a ON a.m = g.month_end AND a.country = g.country"""

APPROVED_TCV_BY_FACILITY_SQL = with_sql(FX_CTE, """sites AS (
  SELECT facility_id, min(facility_name) AS facility FROM facilities GROUP BY 1)""") + f"""
SELECT last_day(d.approved_date) AS month_end, d.country, s.facility,
  sum(coalesce(CAST(d.monthly_fee AS DOUBLE), 0) * coalesce(d.term_months, 0) * {rate_co('x')}) AS approved_tcv_usd
FROM deals d JOIN sites s ON s.facility_id = d.facility_id
{rates_join('x', 'd.currency_code', 'd.country', 'd.approved_date')}
WHERE {APPROVAL_FILTER_SQL.replace('stage', 'd.stage').replace('approved_date IS', 'd.approved_date IS')}
GROUP BY 1, 2, 3"""

CLOUD_RETAIL_FLOWS_SQL = with_sql(FX_CTE, f"""v AS (
  SELECT d.*, coalesce(CAST(d.monthly_fee AS DOUBLE), 0) * {rate_cf('x')} AS lf
  FROM deals d {rates_join('x', 'd.currency_code', 'd.country', 'd.won_date')}
  WHERE d.product = 'Virtual')""", """ev AS (
  SELECT last_day(won_date) AS m, country,
    CASE WHEN coalesce(lower(trim(stage)) = 'closed won', false) THEN deal_id END AS cw,
    CASE WHEN transfer_cw = false THEN lf ELSE 0 END AS rra, 0.0 AS rrl,
    CASE WHEN transfer_cw = false THEN lf * coalesce(term_months, 0) ELSE 0 END AS tcv
  FROM v WHERE won_date IS NOT NULL AND NOT coalesce(member_transfer, false)
    AND (coalesce(lower(trim(stage)) = 'closed won', false) OR transfer_cw = false)
  UNION ALL
  SELECT last_day(churn_date), country, NULL, 0.0, lf, 0.0 FROM v
  WHERE churn_date IS NOT NULL AND NOT coalesce(member_transfer, false) AND NOT coalesce(churn_transfer, false))""") + f"""
SELECT m AS month_end, {TOTAL_SQL}, count(DISTINCT cw) AS cr_cws, sum(rra) AS cr_rra_usd, sum(rrl) AS cr_rrl_usd,
  sum(rra) - sum(rrl) AS cr_nrra_usd, sum(tcv) AS cr_tcv_usd
FROM ev GROUP BY GROUPING SETS ((m, country), (m))"""

INBOUND_SHARE_SQL = with_sql(FX_CTE, f"""w AS (
  SELECT d.deal_id, last_day(d.won_date) AS m, a.country,
    coalesce(CAST(d.monthly_fee AS DOUBLE), 0) * {rate_cf('x')} AS lf,
    coalesce(contains(lower(d.lead_source), 'inbound') OR contains(lower(d.lead_source), 'event')
             OR contains(lower(d.lead_source), 'inquiry'), false) AS inb
  FROM deals d JOIN accounts a ON a.facility_id = d.facility_id
  {rates_join('x', 'd.currency_code', 'd.country', 'd.won_date')}
  WHERE coalesce(lower(trim(d.stage)) = 'closed won', false) AND d.won_date IS NOT NULL
    AND (d.product IS NULL OR d.product = 'Delivery') AND NOT coalesce(d.member_transfer, false)
    AND d.transfer_cw = false)""") + f"""
SELECT m AS month_end, {TOTAL_SQL}, count(DISTINCT deal_id) FILTER (WHERE inb) AS cws_inbound,
  CAST(count(DISTINCT deal_id) FILTER (WHERE inb) AS DOUBLE) / count(DISTINCT deal_id) AS cws_pct_inbound,
  coalesce(sum(lf) FILTER (WHERE inb), 0) / nullif(sum(lf), 0) AS rra_pct_inbound
FROM w GROUP BY GROUPING SETS ((m, country), (m))"""

DAYS_TO_ACCESS_SQL = f"""
WITH w AS (
  SELECT last_day(d.won_date) AS m, d.country,
    CASE WHEN d.access_date - d.won_date >= 0 THEN d.access_date - d.won_date END AS gw,
    CASE WHEN d.access_date - d.approved_date >= 0 THEN d.access_date - d.approved_date END AS ga
  FROM deals d JOIN facilities f ON f.facility_id = d.facility_id
  WHERE coalesce(lower(trim(d.stage)) = 'closed won', false) AND d.won_date IS NOT NULL
    AND d.access_date IS NOT NULL AND (d.product IS NULL OR d.product = 'Delivery')
    AND NOT coalesce(d.transfer_cw, false) AND NOT coalesce(d.member_transfer, false)
    AND f.go_live_date IS NOT NULL AND f.go_live_date <= d.won_date)
SELECT m AS month_end, {TOTAL_SQL}, avg(gw) AS avg_days_cw_to_access, avg(ga) AS avg_days_approved_to_access
FROM w GROUP BY GROUPING SETS ((m, country), (m))"""

ACCESS_RR_FROM_HISTORY_SQL = with_sql(FX_CTE, GRID_SQL, """d AS (
  SELECT * FROM deals WHERE coalesce(lower(trim(stage)) = 'closed won', false) AND product = 'Delivery'
    AND access_date IS NOT NULL AND country IN (SELECT country FROM countries))""", """ev AS (
  SELECT deal_id, country, 'access' AS event, access_date AS ed, won_date AS rd FROM d
  UNION ALL
  SELECT deal_id, country, 'churn', churn_date, churn_date FROM d
  WHERE churn_date >= access_date AND NOT coalesce(transfer_churn, false))""", """f AS (
  SELECT e.*, h.recurring_revenue AS fee,
    row_number() OVER (PARTITION BY e.deal_id, e.event ORDER BY h.start_date DESC NULLS LAST) AS rn
  FROM ev e LEFT JOIN revenue_history h ON h.deal_id = e.deal_id AND h.start_date <= e.ed
    AND (h.end_date IS NULL OR e.ed <= h.end_date))""", f"""p AS (
  SELECT f.*, last_day(f.ed) AS m, CAST(f.fee AS DOUBLE) * {rate_cs('x')} AS v
  FROM f {rates_join('x', 'NULL', 'f.country', 'f.rd')} WHERE f.rn = 1)""", f"""agg AS (
  SELECT m, {TOTAL_SQL},
    coalesce(sum(v) FILTER (WHERE event = 'access'), 0) AS rrx_usd,
    count(DISTINCT deal_id) FILTER (WHERE event = 'access') AS rrx_kitchens,
    coalesce(sum(v) FILTER (WHERE event = 'churn'), 0) AS rrl_pa_usd,
    count(DISTINCT deal_id) FILTER (WHERE event = 'churn') AS rrl_pa_kitchens
  FROM p GROUP BY GROUPING SETS ((m, country), (m)))""") + """
SELECT g.month_end, g.country, coalesce(a.rrx_usd, 0) AS rrx_usd, coalesce(a.rrx_kitchens, 0) AS rrx_kitchens,
  coalesce(a.rrl_pa_usd, 0) AS rrl_pa_usd, coalesce(a.rrl_pa_kitchens, 0) AS rrl_pa_kitchens,
  coalesce(a.rrx_usd, 0) - coalesce(a.rrl_pa_usd, 0) AS nrrx_usd
FROM grid g LEFT JOIN agg a ON a.m = g.month_end AND a.country = g.country"""

PREFIX_SEGMENT_MONTHLY_SQL = with_sql(GRID_SQL, """d AS (
  SELECT d.* FROM deals d JOIN kitchens k ON k.kitchen_id = d.kitchen_id
  WHERE starts_with(trim(k.kitchen_name), 'S') AND coalesce(lower(trim(d.stage)) = 'closed won', false)
    AND d.country IN (SELECT country FROM countries))""", """ev AS (
  SELECT last_day(won_date) AS m, country, kitchen_id, 'w' AS kind FROM d WHERE won_date IS NOT NULL
  UNION ALL
  SELECT last_day(churn_date), country, kitchen_id, 'c' FROM d WHERE churn_date IS NOT NULL AND transfer_churn = false
  UNION ALL
  SELECT m.month_end, d.country, d.kitchen_id, 'o' FROM months m JOIN d ON d.access_date <= m.month_end
    AND (d.churn_date IS NULL OR d.churn_date > m.month_end))""", f"""agg AS (
  SELECT m, {TOTAL_SQL},
    count(DISTINCT kitchen_id) FILTER (WHERE kind = 'w') AS wins,
    count(DISTINCT kitchen_id) FILTER (WHERE kind = 'o') AS occupants,
    count(DISTINCT kitchen_id) FILTER (WHERE kind = 'c') AS churns
  FROM ev GROUP BY GROUPING SETS ((m, country), (m)))""") + """
SELECT g.month_end, g.country, coalesce(a.wins, 0) AS wins, coalesce(a.occupants, 0) AS occupants,
  coalesce(a.churns, 0) AS churns
FROM grid g LEFT JOIN agg a ON a.m = g.month_end AND a.country = g.country"""
