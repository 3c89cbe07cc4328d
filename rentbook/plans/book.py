"""The occupied book and the metrics priced off it.

The book holds, for every month end m and unit, the one signed Delivery deal
occupying it (access <= m < churn): the latest move-in, then the latest win,
then the largest deal id. Each deal carries its months as bits. A unit's deals
are read from the winner down, and each keeps the months that none before it
has taken, so the shuffle moves every deal once, not once per month.

All deals without a unit form a single unit. They are expanded to their months
and reduced before the shuffle instead of landing whole in one task, and the
fields of the kept deals are joined back afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.functions.columns import (SEGMENTS, is_delivery, is_true, is_won, not_true, ratio,
                                        whole_months)
from rentbook.operators.joins import by_sorting
from rentbook.operators.temporal import expand_active
from rentbook.operators.totals import with_total
from rentbook.plans.base import inputs, memoized
from rentbook.plans.common import by_market, cfg_of, full_join
from rentbook.plans.conform import deal_base_wide, deals_with_rates, kitchen_universe, sites_dim
from rentbook.plans.flows import access_rr_flows
from rentbook.plans.sql_common import BOOK_CTE, DEAL_BASE_CTE, PRIOR_BOOK_CTE, TOTAL_SQL, with_sql
from rentbook.sources.tables import scan_source

BOOK_FIELDS = ("deal_id", "country", "closer", "closer_id", "lf_usd", "rate", "monthly_fee",
               "discounted_fee", "term_months", "account_type", "is_cpu_hybrid")


def move_ins(spark, base_dir, cfg=None) -> DataFrame:
    """Signed Delivery deals with a move-in date, priced: the candidates for the book."""
    d = deals_with_rates(spark, base_dir, cfg).filter(
        is_delivery("product") & is_won("stage") & F.col("access_date").isNotNull())
    return d.select("kitchen_id", "access_date", "won_date", "churn_date", *[
        (F.coalesce(F.col("monthly_fee").cast("double"), F.lit(0.0)) * F.col("rate_currency_first")).alias(f)
        if f == "lf_usd" else F.col("rate_currency_first").alias(f) if f == "rate" else F.col(f)
        for f in BOOK_FIELDS])


def _order() -> Column:
    """Latest move-in, then latest win, then largest deal id, as one number. Its width is
    fixed, so the pick is a hash aggregation; a struct would need every row sorted."""
    days = F.unix_date("access_date").cast("long") * 10_000_000 + F.coalesce(F.unix_date("won_date") + 1_000_000, F.lit(0))
    return days.cast("decimal(17,0)") * F.expr("cast(100000000000000000000 as decimal(21,0))") + (
        F.col("deal_id").cast("decimal(20,0)") + F.expr("9223372036854775808"))


def _kept(candidates: DataFrame, deals: DataFrame) -> DataFrame:
    """The one occupant kept per month end and unit, with the columns of ``deals``. Only
    the unit, the month and the order of each candidate are shuffled for the pick."""
    kept = candidates.groupBy("month_end", "kitchen_id").agg(F.max("_order").alias("_order"))
    return kept.join(by_sorting(deals.withColumn("_order", _order()).drop("kitchen_id")), "_order").drop("_order", "churn_date")


#: Months in one column of bits.
WORD = 32


def _kept_months_by_unit(deals: DataFrame, c: Config) -> DataFrame:
    """The kept occupants among ``deals`` with a unit, each once, with the list of its
    ``month_ends`` in the reporting range."""
    def month(day):
        return F.year(day) * 12 + F.month(day) - (c.spine_start.year * 12 + c.spine_start.month)

    months = (c.spine_end.year - c.spine_start.year) * 12 + c.spine_end.month - c.spine_start.month + 1
    words = range(0, months, WORD)
    d = deals.withColumns({"_order": _order(), "_from": month("access_date"), "_to": F.coalesce(month("churn_date"), F.lit(months))})
    d = d.where(f"_order is not null and _from < _to and _from < {months} and _to > 0")
    d = d.withColumns({f"_m{w}": F.expr(f"shiftleft(1L, greatest(least(_to - {w}, {min(WORD, months - w)}), 0))"
                                        f" - shiftleft(1L, greatest(least(_from - {w}, {min(WORD, months - w)}), 0))") for w in words})
    before = Window.partitionBy("kitchen_id").orderBy(F.desc("_order")).rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumns({f"_t{w}": F.coalesce(F.bit_or(f"_m{w}").over(before), F.lit(0)) for w in words})
    won = " or ".join(f"(i >= {w} and i < {w + WORD} and shiftright(_m{w} & ~_t{w}, i - {w}) & 1 = 1)" for w in words)
    d = d.withColumn("_i", F.expr(f"filter(sequence(greatest(_from, 0), least(_to, {months}) - 1), i -> {won})")).where("size(_i) > 0")
    month_ends = F.transform("_i", lambda i: F.last_day(F.add_months(F.lit(c.spine_start.replace(day=1)), i)))
    return d.select(month_ends.alias("month_ends"), *[f for f in deals.columns if f != "churn_date"])


def by_month(occupants: DataFrame) -> DataFrame:
    """One row per occupant and month end, in place of the list."""
    return occupants.select(F.explode("month_ends").alias("month_end"), *[x for x in occupants.columns if x != "month_ends"])


def _kept_by_unit(deals: DataFrame, c: Config) -> DataFrame:
    """The same with one row per month end."""
    return by_month(_kept_months_by_unit(deals, c))


@memoized
def occupants(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """(month_ends, kitchen_id, access_date, won_date, deal fields...): the deals in the book, each
    with the list of month ends at which it is the kept occupant of its unit."""
    inp = inputs(spark, base_dir, cfg)
    d = move_ins(spark, base_dir, cfg)
    loose = d.where("kitchen_id is null")
    narrow = loose.select("kitchen_id", "access_date", "churn_date", _order().alias("_order"))
    kept = _kept(expand_active(narrow, "access_date", "churn_date", inp.cfg), loose)
    return _kept_months_by_unit(d.where("kitchen_id is not null"), inp.cfg).unionByName(
        kept.withColumn("month_ends", F.array("month_end")).drop("month_end"))


@memoized
def occupied_book(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """(month_end, kitchen_id, access_date, won_date, deal fields...) of the kept occupant."""
    return by_month(occupants(spark, base_dir, cfg))


def occupied_book_at(spark, base_dir, cfg, months: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """The kept occupants at the month ends in the only column of ``months``, which may
    lie outside the reporting range; ``fields`` (deal_id first) are kept. The list of
    months is one small value, bounded by the calendar, that every task reads."""
    listed = months.agg(F.collect_set(months.columns[0])).scalar()
    d = move_ins(spark, base_dir, cfg).select("kitchen_id", "access_date", "won_date", "churn_date", *fields)
    narrow = d.select("kitchen_id", "access_date", "churn_date", _order().alias("_order"), listed.alias("_all"))
    narrow = narrow.select("kitchen_id", "_order", F.explode(F.filter("_all", lambda m: (F.col("access_date") <= m) & (
        F.col("churn_date").isNull() | (F.col("churn_date") > m)))).alias("month_end"))
    return _kept(narrow, d)


@memoized
def gross_rr(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Monthly licence-fee book in USD of occupied units at each month end, one
    occupant per unit, per market and in total."""
    c = cfg_of(spark, base_dir, cfg)
    return by_market(occupied_book(spark, base_dir, cfg),
                     [F.sum("lf_usd").alias("gross_rr_usd"), F.count("*").alias("occupants")], c)


@memoized
def schedule_fees(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """(deal_id, month_end, sched_fee): undeleted net schedule fees summed per
    deal and calendar month, before any join (every line counts)."""
    # dealt by deal alone, which serves later steps per deal too
    rs = scan_source(spark, base_dir, "revenue_schedule", drop_deleted=True).where("net_fee is not null").repartition("deal_id")
    return (rs.groupBy("deal_id", F.last_day("start_date").alias("month_end"))
            .agg(F.sum(F.col("net_fee").cast("double")).alias("sched_fee")))


@memoized
def net_rr(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """The occupied book re-priced at net schedule fees and at policy-discounted
    fees, with the discount share. Occupants meet their schedules deal by deal, before
    they are repeated by month."""
    c = cfg_of(spark, base_dir, cfg)
    fees = schedule_fees(spark, base_dir, cfg).where("month_end is not null").groupBy("deal_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month_end", "sched_fee"))).alias("sched_fees"))
    b = by_month(occupants(spark, base_dir, cfg).join(by_sorting(fees), "deal_id", "left"))
    b = b.withColumn("sched_fee", F.col("sched_fees")[F.col("month_end")])
    fee, disc = F.col("monthly_fee").cast("double"), F.col("discounted_fee").cast("double")
    after = F.coalesce(F.col("sched_fee"), disc, fee, F.lit(0.0)) * F.col("rate")
    dsc = F.coalesce(disc, fee, F.lit(0.0)) * F.col("rate")
    g = by_market(b.select("month_end", "country", "lf_usd", after.alias("after"), dsc.alias("dsc")),
                  [F.sum("lf_usd").alias("gross_rr_usd"), F.sum("after").alias("rr_after_mko_mfo_usd"),
                   F.sum("dsc").alias("discounted_rr_usd")], c)
    return g.withColumn("rr_discount_pct",
                        ratio(F.col("gross_rr_usd") - F.col("discounted_rr_usd"), "gross_rr_usd"))


@memoized
def prior_book(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """(month_end, country, prior_book_usd, prior_occupants): the book of the
    previous month end, keyed by the following month."""
    g = gross_rr(spark, base_dir, cfg)
    return g.select(F.last_day(F.add_months("month_end", 1)).alias("month_end"), "country",
                    F.col("gross_rr_usd").alias("prior_book_usd"), F.col("occupants").alias("prior_occupants"))


@memoized
def revenue_churn_rate(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Lost move-in revenue of a month over the market's book at the previous month end."""
    f = access_rr_flows(spark, base_dir, cfg).select("month_end", "country", "xrrl_usd")
    j = f.join(prior_book(spark, base_dir, cfg), ["month_end", "country"], "left")
    return j.select("month_end", "country", "xrrl_usd", "prior_book_usd",
                    ratio("xrrl_usd", "prior_book_usd").alias("xrrl_pct"))


@memoized
def renewals(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Renewal wins: count, renewed fee in USD, and renewed fee over the previous month's book."""
    c = cfg_of(spark, base_dir, cfg)
    b = deal_base_wide(spark, base_dir, cfg).filter(
        F.col("won") & F.col("won_date").isNotNull() & (F.col("deal_type") == "Renewal"))
    g = by_market(b.select(F.col("win_month").alias("month_end"), "country", "lf_usd"),
                  [F.count("*").alias("renewal_cws"), F.sum("lf_usd").alias("rrr_usd")], c)
    j = g.join(prior_book(spark, base_dir, cfg), ["month_end", "country"], "left")
    return j.select("month_end", "country", "renewal_cws", "rrr_usd", ratio("rrr_usd", "prior_book_usd").alias("rrr"))


@memoized
def outstanding_contract_value(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """At each month start: remaining contract value of the occupants of the
    previous month end, its fee-weighted remaining term, and the share of
    occupants without any undeleted fee schedule line."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    has_sched = (inp.table("revenue_schedule").filter(F.col("is_deleted") == F.lit(False))
                 .select(F.col("deal_id").alias("_s_deal")).distinct())
    b = by_month(occupants(spark, base_dir, cfg).join(by_sorting(has_sched), F.col("deal_id") == F.col("_s_deal"), "left"))
    b = b.withColumn("month_end", F.last_day(F.add_months("month_end", 1))).filter(
        F.col("month_end") <= F.lit(c.spine_end))
    elapsed = whole_months(F.col("access_date"), F.trunc("month_end", "MM"))
    remaining = F.when(F.col("term_months").isNotNull(), F.greatest(F.col("term_months") - elapsed, F.lit(0)))
    x = b.select("month_end", "country", "lf_usd", remaining.alias("rem"),
                 F.col("_s_deal").isNull().alias("missing"))
    g = by_market(x, [F.sum(F.col("lf_usd") * F.col("rem")).alias("outstanding_tcv_usd"),
                      F.sum(F.when(F.col("rem").isNotNull(), F.col("lf_usd"))).alias("lf_term"),
                      F.count_if("missing").alias("n_missing"), F.count("*").alias("n")], c)
    return g.select("month_end", "country", "outstanding_tcv_usd",
                    ratio("outstanding_tcv_usd", "lf_term").alias("outstanding_tcv_duration"),
                    ratio("n_missing", "n").alias("pct_occupants_missing_rev"))


@memoized
def revenue_age(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Fee-weighted tenure in whole months of the occupied book at each month end
    and of the move-in revenue lost in each month."""
    c = cfg_of(spark, base_dir, cfg)
    bk = occupied_book(spark, base_dir, cfg).select(
        "month_end", "country", "lf_usd", whole_months(F.col("access_date"), F.col("month_end")).alias("age"))
    a = by_market(bk, [F.sum(F.col("lf_usd") * F.col("age")).alias("wa"), F.sum("lf_usd").alias("wl")], c)
    lost = deal_base_wide(spark, base_dir, cfg).filter(
        F.col("churn_date").isNotNull() & not_true("is_pre_access_churn")
        & (F.col("access_date") <= F.col("churn_date")))
    lo = lost.select(F.col("churn_month").alias("month_end"), "country", "lf_usd",
                     whole_months(F.col("access_date"), F.col("churn_date")).alias("age"))
    b = by_market(lo, [F.sum(F.col("lf_usd") * F.col("age")).alias("wb"), F.sum("lf_usd").alias("wlb")], c)
    j = full_join(a, b)
    return j.select("month_end", "country", ratio("wa", "wl").alias("rr_age_months"),
                    ratio("wb", "wlb").alias("rrl_age_months"))


@memoized
def segment_mix(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Customer segment and central/hybrid shares of new wins, of occupants and of the book."""
    c = cfg_of(spark, base_dir, cfg)
    w = deal_base_wide(spark, base_dir, cfg).filter(
        F.col("won") & F.col("won_date").isNotNull() & not_true("member_transfer"))
    w = w.select(F.col("win_month").alias("month_end"), "country", "account_type",
                 is_true("is_cpu_hybrid").alias("hy"))
    wa = [F.count("*").alias("w_n"), F.count_if("hy").alias("w_hy")]
    wa += [F.count_if(F.col("account_type") == label).alias(f"w_{s}") for label, s in SEGMENTS]
    gw = by_market(w, wa, c)
    o = occupied_book(spark, base_dir, cfg).select("month_end", "country", "account_type", "lf_usd",
                                                   is_true("is_cpu_hybrid").alias("hy"))
    oa = [F.count("*").alias("o_n"), F.count_if("hy").alias("o_hy"), F.sum("lf_usd").alias("o_lf"),
          F.sum(F.when(F.col("hy"), F.col("lf_usd")).otherwise(0.0)).alias("o_lf_hy")]
    oa += [F.count_if(F.col("account_type") == label).alias(f"o_{s}") for label, s in SEGMENTS]
    oa += [F.sum(F.when(F.col("account_type") == label, F.col("lf_usd")).otherwise(0.0)).alias(f"o_lf_{s}")
           for label, s in SEGMENTS]
    go = by_market(o, oa, c)
    j = full_join(gw, go)
    out = [F.col("month_end"), F.col("country")]
    out += [ratio(f"w_{s}", "w_n").alias(f"cw_pct_{s}") for _, s in SEGMENTS]
    out.append(ratio("w_hy", "w_n").alias("cw_pct_cpu_hybrid"))
    out += [ratio(f"o_{s}", "o_n").alias(f"occ_pct_{s}") for _, s in SEGMENTS]
    out.append(ratio("o_hy", "o_n").alias("occ_pct_cpu_hybrid"))
    out += [ratio(f"o_lf_{s}", "o_lf").alias(f"rr_pct_{s}") for _, s in SEGMENTS]
    out.append(ratio("o_lf_hy", "o_lf").alias("rr_occ_pct_cpu_hybrid"))
    return j.select(*out)


@memoized
def churn_breakdown(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Churn rates over the prior month's occupants with and without transfers,
    pre-access and not-yet-live churns, premature share by fee, and transfers."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    b = deal_base_wide(spark, base_dir, cfg).filter(F.col("won") & F.col("churn_date").isNotNull())
    sites = (kitchen_universe(spark, base_dir, cfg)
             .select(F.col("kitchen_id").alias("_u_kid"), F.col("facility_id").alias("_u_fid"))
             .join(sites_dim(spark, base_dir, cfg).select(F.col("facility_id").alias("_u_fid"), "site_go_live"),
                   "_u_fid", "left"))
    b = b.join(sites, F.col("kitchen_id") == F.col("_u_kid"), "left")
    premature = (F.col("access_date").isNotNull() & F.col("term_months").isNotNull()
                 & (F.col("churn_date") < F.add_months("access_date", F.col("term_months"))))
    x = b.select(F.col("churn_month").alias("month_end"), "country", "lf_usd",
                 (not_true("churn_transfer") & not_true("member_transfer")).alias("excl"),
                 is_true("churn_transfer").alias("tr"), is_true("is_pre_access_churn").alias("pa"),
                 (F.col("site_go_live").isNull() | (F.col("site_go_live") > F.col("churn_date"))).alias("nl"),
                 premature.alias("pm"))
    g = by_market(x, [F.count("*").alias("churns_all"), F.count_if("excl").alias("churns_excl"),
                      F.count_if("tr").alias("transfers"), F.count_if("pa").alias("pre_access_churns"),
                      F.count_if("nl").alias("non_live_churns"), F.sum("lf_usd").alias("lf_all"),
                      F.sum(F.when(F.col("pm"), F.col("lf_usd")).otherwise(0.0)).alias("lf_pm")], c)
    j = g.join(prior_book(spark, base_dir, cfg), ["month_end", "country"], "left")
    return j.select("month_end", "country", "churns_all", "churns_excl", "transfers",
                    ratio("churns_excl", "prior_occupants").alias("churn_rate_excl_transfers"),
                    ratio("churns_all", "prior_occupants").alias("churn_rate_incl_transfers"),
                    "pre_access_churns", "non_live_churns",
                    ratio("pre_access_churns", "churns_all").alias("pct_pre_access_of_churns"),
                    ratio("non_live_churns", "churns_all").alias("pct_non_live_of_churns"),
                    ratio("lf_pm", "lf_all").alias("pct_premature_churns"))


RETENTION_HORIZONS = (3, 6, 12, 18, 24)


@memoized
def cohort_retention(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Share of each win-month and move-in-month cohort's licence fee still active
    3, 6, 12, 18 and 24 months later and to date; NULL until a horizon is reached."""
    c = cfg_of(spark, base_dir, cfg)
    b = deal_base_wide(spark, base_dir, cfg).filter(
        F.col("won") & F.col("won_date").isNotNull() & not_true("member_transfer"))
    x = (b.select("country", "lf_usd", "churn_date", F.explode(F.array(
        F.struct(F.lit("w").alias("anchor"), F.col("win_month").alias("month_end")),
        F.struct(F.lit("a").alias("anchor"), F.col("access_month").alias("month_end")))).alias("e"))
         .select("country", "lf_usd", "churn_date", "e.*").filter(F.col("month_end").isNotNull()))

    def kept(limit):
        return F.sum(F.when(F.col("churn_date").isNull() | (F.col("churn_date") > limit), F.col("lf_usd"))
                     .otherwise(0.0))
    aggs = [F.sum("lf_usd").alias("lf_all"), kept(F.lit(c.as_of)).alias("r_to_date")]
    aggs += [kept(F.last_day(F.add_months("month_end", h))).alias(f"r_{h}") for h in RETENTION_HORIZONS]
    g = with_total(x, ["anchor", "month_end"], "country", aggs, c.total_label)
    cur = F.lit(c.current_month_start)

    def side(anchor, prefix):
        s = g.filter(F.col("anchor") == anchor)
        cols = [F.col("month_end"), F.col("country"), ratio("r_to_date", "lf_all").alias(f"{prefix}_to_date")]
        cols += [F.when(F.last_day(F.add_months("month_end", h)) >= cur, F.lit(None).cast("double"))
                 .otherwise(ratio(f"r_{h}", "lf_all")).alias(f"{prefix}_{h}m") for h in RETENTION_HORIZONS]
        return s.select(*cols)
    return full_join(side("w", "cw_ret"), side("a", "cw_acc_ret"))


# Reference SQL (DuckDB, views named after the input tables).

GROSS_RR_SQL = with_sql(BOOK_CTE) + f"""
SELECT month_end, {TOTAL_SQL}, sum(lf_usd) AS gross_rr_usd, count(*) AS occupants
FROM book GROUP BY GROUPING SETS ((month_end, country), (month_end))"""

NET_RR_SQL = with_sql(BOOK_CTE, """sch AS (
  SELECT deal_id, last_day(start_date) AS m, sum(CAST(net_fee AS DOUBLE)) AS f
  FROM revenue_schedule WHERE is_deleted = false AND net_fee IS NOT NULL GROUP BY 1, 2)""", """nrr AS (
  SELECT b.month_end, b.country, b.lf_usd,
    coalesce(sch.f, CAST(b.discounted_fee AS DOUBLE), CAST(b.monthly_fee AS DOUBLE), 0) * b.rate AS after,
    coalesce(CAST(b.discounted_fee AS DOUBLE), CAST(b.monthly_fee AS DOUBLE), 0) * b.rate AS dsc
  FROM book b LEFT JOIN sch ON sch.deal_id = b.deal_id AND sch.m = b.month_end)""") + f"""
SELECT month_end, {TOTAL_SQL}, sum(lf_usd) AS gross_rr_usd, sum(after) AS rr_after_mko_mfo_usd,
  sum(dsc) AS discounted_rr_usd, (sum(lf_usd) - sum(dsc)) / nullif(sum(lf_usd), 0) AS rr_discount_pct
FROM nrr GROUP BY GROUPING SETS ((month_end, country), (month_end))"""

REVENUE_CHURN_RATE_SQL = with_sql(DEAL_BASE_CTE, BOOK_CTE, PRIOR_BOOK_CTE, f"""fl AS (
  SELECT churn_month AS month_end, {TOTAL_SQL}, sum(lf_usd) AS xrrl_usd FROM (
    SELECT access_month AS churn_month, country, 0.0 AS lf_usd FROM db WHERE access_date IS NOT NULL
    UNION ALL
    SELECT churn_month, country, lf_usd FROM db
    WHERE churn_date IS NOT NULL AND NOT coalesce(is_pre_access_churn, false)) e
  GROUP BY GROUPING SETS ((churn_month, country), (churn_month)))""") + """
SELECT fl.month_end, fl.country, fl.xrrl_usd, pb.pbook AS prior_book_usd, fl.xrrl_usd / nullif(pb.pbook, 0) AS xrrl_pct
FROM fl LEFT JOIN pb ON pb.month_end = fl.month_end AND pb.country = fl.country"""

RENEWALS_SQL = with_sql(DEAL_BASE_CTE, BOOK_CTE, PRIOR_BOOK_CTE, f"""r AS (
  SELECT win_month AS month_end, {TOTAL_SQL}, count(DISTINCT deal_id) AS renewal_cws, sum(lf_usd) AS rrr_usd
  FROM db WHERE won AND won_date IS NOT NULL AND deal_type = 'Renewal'
  GROUP BY GROUPING SETS ((win_month, country), (win_month)))""") + """
SELECT r.*, r.rrr_usd / nullif(pb.pbook, 0) AS rrr
FROM r LEFT JOIN pb ON pb.month_end = r.month_end AND pb.country = r.country"""

WHOLE_MONTHS_SQL = ("((year({b}) - year({a})) * 12 + month({b}) - month({a}) "
                    "- CASE WHEN day({b}) < day({a}) THEN 1 ELSE 0 END)")

OUTSTANDING_CONTRACT_VALUE_SQL = with_sql(BOOK_CTE, """o AS (
  SELECT last_day(b.month_end + INTERVAL 1 MONTH) AS m, b.country, b.lf_usd,
    CASE WHEN b.term_months IS NOT NULL THEN greatest(b.term_months - """ + WHOLE_MONTHS_SQL.format(
    a="b.access_date", b="CAST(date_trunc('month', b.month_end + INTERVAL 1 MONTH) AS DATE)") + """, 0) END AS rem,
    NOT EXISTS (SELECT 1 FROM revenue_schedule s WHERE s.deal_id = b.deal_id AND s.is_deleted = false) AS missing
  FROM book b WHERE b.month_end < DATE '2026-12-01')""") + f"""
SELECT m AS month_end, {TOTAL_SQL}, sum(lf_usd * rem) AS outstanding_tcv_usd,
  sum(lf_usd * rem) / nullif(sum(lf_usd) FILTER (WHERE rem IS NOT NULL), 0) AS outstanding_tcv_duration,
  CAST(count(*) FILTER (WHERE missing) AS DOUBLE) / count(*) AS pct_occupants_missing_rev
FROM o GROUP BY GROUPING SETS ((m, country), (m))"""

REVENUE_AGE_SQL = with_sql(DEAL_BASE_CTE, BOOK_CTE, f"""a AS (
  SELECT month_end, {TOTAL_SQL},
    sum(lf_usd * """ + WHOLE_MONTHS_SQL.format(a="access_date", b="month_end") + """) / nullif(sum(lf_usd), 0) AS rr_age_months
  FROM book GROUP BY GROUPING SETS ((month_end, country), (month_end)))""", f"""l AS (
  SELECT churn_month AS month_end, {TOTAL_SQL},
    sum(lf_usd * """ + WHOLE_MONTHS_SQL.format(a="access_date", b="churn_date") + """) / nullif(sum(lf_usd), 0) AS rrl_age_months
  FROM db WHERE churn_date IS NOT NULL AND NOT coalesce(is_pre_access_churn, false) AND access_date <= churn_date
  GROUP BY GROUPING SETS ((churn_month, country), (churn_month)))""") + """
SELECT coalesce(a.month_end, l.month_end) AS month_end, coalesce(a.country, l.country) AS country,
  a.rr_age_months, l.rrl_age_months
FROM a FULL JOIN l ON a.month_end = l.month_end AND a.country IS NOT DISTINCT FROM l.country"""


def _segment_mix_sql() -> str:
    w = [f"CAST(count(*) FILTER (WHERE account_type = '{lab}') AS DOUBLE) / count(*) AS cw_pct_{s}"
         for lab, s in SEGMENTS] + ["CAST(count(*) FILTER (WHERE is_cpu_hybrid) AS DOUBLE) / count(*) AS cw_pct_cpu_hybrid"]
    o = [f"CAST(count(*) FILTER (WHERE account_type = '{lab}') AS DOUBLE) / count(*) AS occ_pct_{s}"
         for lab, s in SEGMENTS] + ["CAST(count(*) FILTER (WHERE is_cpu_hybrid) AS DOUBLE) / count(*) AS occ_pct_cpu_hybrid"]
    o += [f"coalesce(sum(lf_usd) FILTER (WHERE account_type = '{lab}'), 0) / nullif(sum(lf_usd), 0) AS rr_pct_{s}"
          for lab, s in SEGMENTS]
    o += ["coalesce(sum(lf_usd) FILTER (WHERE is_cpu_hybrid), 0) / nullif(sum(lf_usd), 0) AS rr_occ_pct_cpu_hybrid"]
    wn = [f"cw_pct_{s}" for _, s in SEGMENTS] + ["cw_pct_cpu_hybrid"]
    on = [f"occ_pct_{s}" for _, s in SEGMENTS] + ["occ_pct_cpu_hybrid"] + [f"rr_pct_{s}" for _, s in SEGMENTS] + [
        "rr_occ_pct_cpu_hybrid"]
    return with_sql(DEAL_BASE_CTE, BOOK_CTE, f"""w AS (
  SELECT win_month AS month_end, {TOTAL_SQL}, {', '.join(w)}
  FROM db WHERE won AND won_date IS NOT NULL AND NOT coalesce(member_transfer, false)
  GROUP BY GROUPING SETS ((win_month, country), (win_month)))""", f"""o AS (
  SELECT month_end, {TOTAL_SQL}, {', '.join(o)}
  FROM book GROUP BY GROUPING SETS ((month_end, country), (month_end)))""") + f"""
SELECT coalesce(w.month_end, o.month_end) AS month_end, coalesce(w.country, o.country) AS country,
  {', '.join('w.' + x for x in wn)}, {', '.join('o.' + x for x in on)}
FROM w FULL JOIN o ON w.month_end = o.month_end AND w.country IS NOT DISTINCT FROM o.country"""


SEGMENT_MIX_SQL = _segment_mix_sql()

CHURN_BREAKDOWN_SQL = with_sql(DEAL_BASE_CTE, BOOK_CTE, PRIOR_BOOK_CTE, f"""c AS (
  SELECT churn_month AS month_end, {TOTAL_SQL}, count(*) AS churns_all,
    count(*) FILTER (WHERE NOT coalesce(churn_transfer, false) AND NOT coalesce(member_transfer, false)) AS churns_excl,
    count(*) FILTER (WHERE coalesce(churn_transfer, false)) AS transfers,
    count(*) FILTER (WHERE coalesce(is_pre_access_churn, false)) AS pre_access_churns,
    count(*) FILTER (WHERE go_live IS NULL OR go_live > churn_date) AS non_live_churns,
    sum(lf_usd) AS lf_all,
    coalesce(sum(lf_usd) FILTER (WHERE access_date IS NOT NULL AND term_months IS NOT NULL
      AND churn_date < access_date + to_months(term_months)), 0) AS lf_pm
  FROM (SELECT db.*, sb.site_go_live AS go_live FROM db JOIN ku ON ku.kitchen_id = db.kitchen_id
        LEFT JOIN site_bp sb ON sb.facility_id = ku.facility_id) x
  WHERE won AND churn_date IS NOT NULL
  GROUP BY GROUPING SETS ((churn_month, country), (churn_month)))""") + """
SELECT c.month_end, c.country, churns_all, churns_excl, transfers,
  CAST(churns_excl AS DOUBLE) / nullif(pb.pocc, 0) AS churn_rate_excl_transfers,
  CAST(churns_all AS DOUBLE) / nullif(pb.pocc, 0) AS churn_rate_incl_transfers,
  pre_access_churns, non_live_churns,
  CAST(pre_access_churns AS DOUBLE) / churns_all AS pct_pre_access_of_churns,
  CAST(non_live_churns AS DOUBLE) / churns_all AS pct_non_live_of_churns,
  lf_pm / nullif(lf_all, 0) AS pct_premature_churns
FROM c LEFT JOIN pb ON pb.month_end = c.month_end AND pb.country = c.country"""


def _cohort_retention_sql() -> str:
    def side(anchor_col, prefix, cond):
        cols = [f"coalesce(sum(lf_usd) FILTER (WHERE churn_date IS NULL OR churn_date > DATE '2026-11-15'), 0)"
                f" / nullif(sum(lf_usd), 0) AS {prefix}_to_date"]
        for h in RETENTION_HORIZONS:
            hh = f"last_day({anchor_col} + INTERVAL {h} MONTH)"
            cols.append(f"CASE WHEN {hh} >= DATE '2026-11-01' THEN NULL ELSE coalesce(sum(lf_usd) FILTER "
                        f"(WHERE churn_date IS NULL OR churn_date > {hh}), 0) / nullif(sum(lf_usd), 0) END AS {prefix}_{h}m")
        return (f"SELECT {anchor_col} AS month_end, {TOTAL_SQL}, {', '.join(cols)} FROM db "
                f"WHERE won AND won_date IS NOT NULL AND NOT coalesce(member_transfer, false) AND {cond} "
                f"GROUP BY GROUPING SETS (({anchor_col}, country), ({anchor_col}))")
    wc = ["cw_ret_to_date"] + [f"cw_ret_{h}m" for h in RETENTION_HORIZONS]
    ac = ["cw_acc_ret_to_date"] + [f"cw_acc_ret_{h}m" for h in RETENTION_HORIZONS]
    return with_sql(DEAL_BASE_CTE, "w AS (" + side("win_month", "cw_ret", "true") + ")",
                    "a AS (" + side("access_month", "cw_acc_ret", "access_date IS NOT NULL") + ")") + f"""
SELECT coalesce(w.month_end, a.month_end) AS month_end, coalesce(w.country, a.country) AS country,
  {', '.join('w.' + x for x in wc)}, {', '.join('a.' + x for x in ac)}
FROM w FULL JOIN a ON w.month_end = a.month_end AND w.country IS NOT DISTINCT FROM a.country"""


COHORT_RETENTION_SQL = _cohort_retention_sql()
