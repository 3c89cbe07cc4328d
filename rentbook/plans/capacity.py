"""Capacity, occupancy and sold-status stocks per month end.

Units are expanded to the months they exist in with ``explode(sequence)``;
per-unit deal history is reduced to what each stock needs before it meets
the unit-month grid:
  * "awaiting move-in" needs only the latest qualifying access date per unit;
  * "net sold" (wins so far outnumber churns so far) is a running count per
    unit, computed with a window over the unit's own months and events, so
    each window partition holds one unit's ~84 months plus its deals;
  * live-status history joins deal-months to the replayed churn date on
    (deal, month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.functions.columns import blank, is_won, norm, not_true, ratio
from rentbook.operators.joins import by_sorting, dealt_by
from rentbook.operators.stocks import changes, running_stock, span
from rentbook.operators.temporal import expand_active, expand_from
from rentbook.plans.base import inputs, memoized
from rentbook.plans.common import by_market, cfg_of, full_join
from rentbook.plans.conform import (accounts_dim, deal_base_wide, field_changes, in_markets, kitchen_universe,
                                    markets, open_approvals, site_types, sites_dim)
from rentbook.plans.sql_common import DB_ONLY, FX_CTE, MONTHS_CTE, TOTAL_SQL, UNIVERSE_CTE, as_cte, with_sql


def counted_accounts(spark, base_dir, cfg=None) -> DataFrame:
    """Undeleted site accounts of known markets with ``_start``, the day they go live; a
    partial go-live counts as live."""
    inp = inputs(spark, base_dir, cfg)
    a = inp.table("accounts").filter((F.col("is_facility") == F.lit(True)) & (F.col("is_deleted") == F.lit(False)))
    a = in_markets(a, "country", markets(spark, base_dir, cfg), inp.cfg.broadcast_max_rows)
    return a.withColumn("_start", F.least("go_live_date", "partial_go_live_date"))


@memoized
def declared_capacity(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Declared unit capacity (TKN) of live site accounts per market and month end."""
    kept = ["accounts", "total_kitchens_tkn"]
    live = span(F.col("_start"), F.col("inactive_date"), {
        "accounts": F.lit(1), "total_kitchens_tkn": F.coalesce("declared_kitchens", F.lit(0))})
    changed = changes(counted_accounts(spark, base_dir, cfg), "country", kept, live)
    return running_stock(changed, "country", kept, cfg_of(spark, base_dir, cfg)).drop("accounts")


def awaiting_access(spark, base_dir, cfg=None) -> DataFrame:
    """(kitchen_id, awaiting_until): latest move-in date of a named approved or
    signed deal on the unit; a vacant unit awaits move-in at m while m is before it."""
    inp = inputs(spark, base_dir, cfg)
    d = inp.table("deals").filter(norm("stage").isin("approved", "closed won") & ~blank("deal_name")
                                  & F.col("access_date").isNotNull() & F.col("kitchen_id").isNotNull())
    return d.groupBy("kitchen_id").agg(F.max("access_date").alias("awaiting_until"))


def units(spark, base_dir, cfg=None, include_bp: bool = False) -> DataFrame:
    """Counted units with the normalized status and the awaiting-move-in date."""
    u = kitchen_universe(spark, base_dir, cfg)
    if not include_bp:
        u = u.filter(~F.col("is_bp"))
    return u.join(awaiting_access(spark, base_dir, cfg), "kitchen_id", "left").withColumn("st", norm("status"))


def occupied_now(m="month_end"):
    st = F.col("st")
    return st.isin("occupied", "churning") | ((st == "vacant") & (F.col("awaiting_until") > F.col(m)))


def awaiting_now(m="month_end"):
    return (F.col("st") == "vacant") & F.coalesce(F.col("awaiting_until") > F.col(m), F.lit(False))


def awaiting_span():
    """First and last day on which a vacant unit awaits the move-in of a deal; the last is
    not counted."""
    awaits = (F.col("st") == "vacant") & F.col("awaiting_until").isNotNull()
    return F.when(awaits, F.col("created_date")), F.col("awaiting_until")


def sold_events(deals: DataFrame, win_cond, cfg: Config) -> DataFrame:
    """(kitchen_id, month_end, _w, _c): a unit's deals won and churned per month."""
    d = deals.filter(F.col("kitchen_id").isNotNull())
    ev = d.select("kitchen_id", F.explode(F.array(
        F.struct(F.when(win_cond & F.col("won_date").isNotNull(), F.last_day("won_date")).alias("month_end"),
                 F.lit(1).alias("w"), F.lit(0).alias("c")),
        F.struct(F.last_day("churn_date").alias("month_end"), F.lit(0).alias("w"), F.lit(1).alias("c")))).alias("e"))
    ev = ev.select("kitchen_id", "e.*").filter(F.col("month_end") <= F.lit(cfg.spine_end))
    return ev.groupBy("kitchen_id", F.greatest("month_end", F.lit(cfg.spine_start)).alias("month_end")).agg(
        F.sum("w").alias("_w"), F.sum("c").alias("_c"))


def sold_changes(found: DataFrame, deals: DataFrame, win_cond, cfg: Config) -> DataFrame:
    """``found`` units repeated for each month in which they become net sold (``change`` 1)
    or stop being so (-1). A unit is net sold while its deals won so far outnumber those
    churned so far; a window over its few events finds the months."""
    so_far = Window.partitionBy("kitchen_id").orderBy("month_end")
    ev = sold_events(deals, win_cond, cfg).withColumn(
        "sold", (F.sum("_w").over(so_far) > F.sum("_c").over(so_far)).cast("int"))
    ev = ev.withColumn("change", F.col("sold") - F.lag("sold", 1, 0).over(so_far)).where("change != 0")
    return found.join(ev.select("kitchen_id", "month_end", "change"), "kitchen_id")


def with_net_sold(found: DataFrame, start: Column, deals: DataFrame, win_cond, cfg: Config,
                  end: Column | None = None) -> DataFrame:
    """``found`` units repeated for each month end from ``start`` until ``end``, with ``net_sold``:
    the unit's deals counted as won by m outnumber its deals churned by m.

    Units meet their deals' events before they are repeated, so a unit is shuffled once, not
    once per month. A running sum over each unit's months and events gives the counts (a range
    frame, so events and months of one date are summed together)."""
    counts = ["_w", "_c"]
    won = F.when(win_cond & F.col("won_date").isNotNull(), F.last_day("won_date"))
    ev = changes(deals.filter(F.col("kitchen_id").isNotNull()), "kitchen_id", counts, [
        (won, {"_w": F.lit(1)}), (F.last_day("churn_date"), {"_c": F.lit(1)})])
    ev = ev.filter(F.col("month_end") <= F.lit(cfg.spine_end)).withColumn("_from", F.greatest("month_end", F.lit(cfg.spine_start)))
    ev = ev.withColumns({"_to": F.date_add("_from", 1), "_g": F.lit(False)}).drop("month_end")
    g = found.withColumns({"_from": start, "_to": F.lit(None).cast("date") if end is None else end, "_g": F.lit(True),
                           **{x: F.lit(0).cast("long") for x in counts}})
    u = expand_active(dealt_by(g.unionByName(ev, allowMissingColumns=True), "kitchen_id"), "_from", "_to", cfg)
    w = Window.partitionBy("kitchen_id").orderBy("month_end").rangeBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    u = u.withColumn("net_sold", F.sum("_w").over(w) > F.sum("_c").over(w))
    return u.filter(F.col("_g")).drop("_g", "_from", "_to", *counts)


@memoized
def net_sold_unit_months(spark, base_dir, cfg=None) -> DataFrame:
    """Counted non-bespoke unit-months with their net-sold flag (deal base wins
    against churns), shared by the area and footprint stocks."""
    inp = inputs(spark, base_dir, cfg)
    return inp.memo("net_sold_unit_months", lambda: with_net_sold(
        units(spark, base_dir, cfg), F.col("created_date"), deal_base_wide(spark, base_dir, cfg), F.col("won"), inp.cfg))


@memoized
def status_occupancy(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Units existing at each month end and how many count as occupied by current
    status or by a signed deal awaiting move-in."""
    created, st, one = F.col("created_date"), F.col("st"), F.lit(1)
    kept = ["total_kitchens", "occupied_kitchens"]
    changed = changes(units(spark, base_dir, cfg), "country", kept, [
        *span(created, None, {"total_kitchens": one}),
        *span(F.when(st.isin("occupied", "churning"), created), None, {"occupied_kitchens": one}),
        *span(*awaiting_span(), {"occupied_kitchens": one})])
    g = running_stock(changed, "country", kept, cfg_of(spark, base_dir, cfg))
    return g.withColumn("occupancy", ratio("occupied_kitchens", "total_kitchens"))


def space_flows(spark, base_dir, cfg=None) -> DataFrame:
    """Floor area won, churned and approved per market and month."""
    c = cfg_of(spark, base_dir, cfg)
    sizes = kitchen_universe(spark, base_dir, cfg).select(F.col("kitchen_id").alias("_k"), F.col("size_sqm").alias("sz"))
    b = deal_base_wide(spark, base_dir, cfg).join(sizes, F.col("kitchen_id") == F.col("_k"), "inner")
    from rentbook.plans.flows import events
    won_q = F.col("won") & F.col("won_date").isNotNull() & not_true("member_transfer")
    churn_q = F.col("churn_date").isNotNull() & not_true("member_transfer") & not_true("churn_transfer")
    appr_q = ((norm("stage") == "approved") & F.col("approved_date").isNotNull()
              & (F.coalesce(F.col("transfer_status"), F.lit("")) != "Member Transfer"))
    ev = events(b, ["country", "sz"], [
        (F.when(won_q, F.col("win_month")), {"k": F.lit("s")}),
        (F.when(churn_q, F.col("churn_month")), {"k": F.lit("c")}),
        (F.when(appr_q, F.last_day("approved_date")), {"k": F.lit("a")}),
    ], {"k": F.lit("")})
    return by_market(ev, [F.sum(F.when(F.col("k") == "s", F.col("sz"))).alias("sold_kitchen_space"),
                          F.sum(F.when(F.col("k") == "c", F.col("sz"))).alias("churn_kitchen_space"),
                          F.sum(F.when(F.col("k") == "a", F.col("sz"))).alias("approved_kitchen_space")], c)


@memoized
def space_metrics(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Floor-area stocks (total, occupied, sold status, net sold) and flows (won,
    churned, approved) per market and month."""
    c = cfg_of(spark, base_dir, cfg)
    um = net_sold_unit_months(spark, base_dir, cfg)
    sq = F.col("size_sqm")
    stocks = by_market(um.select("month_end", "country", "size_sqm", F.coalesce(occupied_now(), F.lit(False)).alias("occ"),
                                 (F.col("st") == "sold").alias("sold"), "net_sold"),
                       [F.sum(sq).alias("total_kitchen_space"),
                        F.sum(F.when(F.col("occ"), sq)).alias("occupied_kitchen_space"),
                        F.sum(F.when(F.col("sold"), sq)).alias("sold_status_kitchen_space"),
                        F.sum(F.when(F.col("net_sold"), sq)).alias("all_sold_kitchen_space")], c)
    j = full_join(stocks, space_flows(spark, base_dir, cfg))
    cols = ["total_kitchen_space", "occupied_kitchen_space", "sold_status_kitchen_space", "all_sold_kitchen_space",
            "sold_kitchen_space", "churn_kitchen_space", "approved_kitchen_space"]
    return j.select("month_end", "country", *[F.col(x).cast("long").alias(x) for x in cols])


@memoized
def net_sold_rate(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per site and month end: units net sold, alone and with vacant units awaiting
    move-in, over the site's capacity (declared, else its unit count)."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    base = deal_base_wide(spark, base_dir, cfg, include_bp=True)
    um = with_net_sold(units(spark, base_dir, cfg, include_bp=True), F.col("created_date"), base, F.col("won"), c)
    g = (um.groupBy("month_end", "facility_id")
         .agg(F.count("*").alias("units"), F.count_if("net_sold").alias("net_sold_k"),
              F.count_if(F.col("net_sold") | awaiting_now()).alias("net_sold_approved_inc")))
    acc = accounts_dim(spark, base_dir, cfg).select(F.col("facility_id").alias("_a_fid"), "declared_kitchens")
    g = g.join(acc, F.col("facility_id") == F.col("_a_fid"), "left")
    cap = F.when(F.col("declared_kitchens") > 0, F.col("declared_kitchens")).otherwise(F.col("units"))
    return g.select("month_end", "facility_id", "net_sold_k", "net_sold_approved_inc",
                    ratio("net_sold_k", cap).alias("net_sold_rate"),
                    ratio("net_sold_approved_inc", cap).alias("net_sold_approved_rate"))


def units_with_go_live(spark, base_dir, cfg=None) -> DataFrame:
    """Counted non-bespoke units of sites with a known go-live date."""
    u = kitchen_universe(spark, base_dir, cfg).filter(~F.col("is_bp"))
    sites = site_types(spark, base_dir, cfg).select(F.col("facility_id").alias("_s"), "site_go_live")
    return u.join(sites, F.col("facility_id") == F.col("_s"), "inner").filter(F.col("site_go_live").isNotNull())


def units_before_go_live(spark, base_dir, cfg=None) -> DataFrame:
    """The same, repeated for each month end from their creation until their site goes live."""
    return expand_active(units_with_go_live(spark, base_dir, cfg), "created_date", "site_go_live", cfg_of(spark, base_dir, cfg))


@memoized
def non_live_sold_rate(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Sold share of units at sites not yet live at each month end, with and
    without currently approved deals; every deal on the unit counts."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    deals = inp.table("deals").select("kitchen_id", "won_date", "churn_date", "stage")
    appr = (deals.filter(norm("stage") == "approved").select(F.col("kitchen_id").alias("_ak")).distinct())
    found = units_with_go_live(spark, base_dir, cfg).join(by_sorting(appr), F.col("kitchen_id") == F.col("_ak"), "left")
    um = with_net_sold(found, F.col("created_date"), deals, F.lit(True), c, end=F.col("site_go_live"))
    x = um.select("month_end", "country", "net_sold",
                  (~F.col("net_sold") & F.col("_ak").isNotNull()).alias("appr"))
    g = by_market(x, [F.count("*").alias("nl_kitchens_total"), F.count_if("net_sold").alias("sold_kitchens_non_live"),
                      F.count_if("appr").alias("_appr")], c)
    return g.select("month_end", "country", "nl_kitchens_total", "sold_kitchens_non_live",
                    ratio("sold_kitchens_non_live", "nl_kitchens_total").alias("sold_rate_non_live"),
                    ratio(F.col("sold_kitchens_non_live") + F.col("_appr"), "nl_kitchens_total")
                    .alias("sold_rate_w_approved_non_live"))


def live_units(spark, base_dir, cfg=None) -> DataFrame:
    """Counted units (bespoke sites included) with their site's go-live date."""
    inp = inputs(spark, base_dir, cfg)
    sites = site_types(spark, base_dir, cfg).select(F.col("facility_id").alias("_s"), "site_go_live")
    return inp.memo("live_units", lambda: kitchen_universe(spark, base_dir, cfg)
                    .join(sites, F.col("facility_id") == F.col("_s"), "inner").drop("_s")
                    .filter(F.col("site_go_live").isNotNull()))


def live_unit_months(spark, base_dir, cfg=None) -> DataFrame:
    """(month_end, country, facility_id, st): units at sites live by each month end, with today's
    status. Vacant units inside an open approval at the month end are listed once more, as
    ``vacant, approved``; so only these meet the approvals, not every unit and month."""
    found = live_units(spark, base_dir, cfg).withColumn("st", norm("status"))
    oa = open_approvals(spark, base_dir, cfg).select(F.col("kitchen_id").alias("_ok"), "month_end")
    approved = found.filter("st = 'vacant'").join(by_sorting(oa), F.col("kitchen_id") == F.col("_ok")).filter("site_go_live <= month_end")
    own = ["month_end", "country", "facility_id"]
    return expand_from(found, "site_go_live", cfg_of(spark, base_dir, cfg)).select(*own, "st").unionByName(
        approved.select(*own, F.lit("vacant, approved").alias("st")))


@memoized
def live_status_snapshot(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Units at sites live by each month end, counted by today's status, and
    vacant units inside an open approval at that month end."""
    c = cfg_of(spark, base_dir, cfg)
    st = F.col("st")
    return by_market(live_unit_months(spark, base_dir, cfg).select("month_end", "country", "st"),
                     [F.count_if(st == "sold").alias("snap_sold"), F.count_if(st == "occupied").alias("snap_occupied"),
                      F.count_if(st == "churning").alias("snap_churning"),
                      F.count_if(st == "vacant, approved").alias("snap_vacant_appr")], c)


def contract_unit_months(spark, base_dir, cfg=None) -> DataFrame:
    """(kitchen_id, month_end, country, accessed, churning) for live units under a
    signed contract at m (won by m, churn after m); churning uses the churn
    date as known at m, replayed from the change log.

    Every condition is an interval in time, so each deal is turned into up to
    three kinds of month ranges and expanded once: contracted [won, churn),
    accessed [max(won, access), churn), and churning. A deal whose churn date
    was never changed is churning from its notice date on; otherwise each
    recorded change with value v holds from its date until the next change, and
    the deal is churning over [max(change, won, access), min(next change,
    churn, v)). The change log is joined to deals per deal, never per month."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg

    def build():
        d = inp.table("deals").filter(is_won("stage") & F.col("kitchen_id").isNotNull()).select(
            "deal_id", "kitchen_id", "won_date", "churn_date", "access_date", "churn_notice_date")
        # greatest() skips NULLs, so both dates must be present for a move-in range.
        acc_start = F.when(F.col("access_date").isNotNull() & F.col("won_date").isNotNull(),
                           F.greatest("won_date", "access_date"))
        ch = field_changes(spark, base_dir, cfg, "churn_date")
        w = Window.partitionBy("deal_id").orderBy("change_date", "changed_at", "change_id")
        iv = (ch.select("deal_id", "change_date", "changed_at", "change_id",
                        F.try_to_date("new_value", "yyyy-MM-dd").alias("known"))
              .withColumn("next_date", F.lead("change_date").over(w)))
        changed = iv.select(F.col("deal_id").alias("_cd")).distinct()
        plain = (d.join(by_sorting(changed), F.col("deal_id") == F.col("_cd"), "left_anti")
                 .select("kitchen_id", F.when(F.col("churn_notice_date").isNotNull() & acc_start.isNotNull(),
                                              F.greatest(acc_start, F.col("churn_notice_date"))).alias("_s"),
                         F.col("churn_date").alias("_e"), F.lit("h").alias("kind"))
                 .filter(F.col("_e").isNotNull()))
        rep = (iv.filter(F.col("known").isNotNull()).join(by_sorting(d), "deal_id", "inner")
               .select("kitchen_id", F.when(acc_start.isNotNull(), F.greatest(acc_start, F.col("change_date"))).alias("_s"),
                       F.least(F.coalesce("next_date", "known"), F.coalesce("churn_date", "known"), F.col("known"))
                       .alias("_e"), F.lit("h").alias("kind")))
        spans = (d.select("kitchen_id", F.col("won_date").alias("_s"), F.col("churn_date").alias("_e"), F.lit("c").alias("kind"))
                 .unionByName(d.select("kitchen_id", acc_start.alias("_s"), F.col("churn_date").alias("_e"),
                                       F.lit("a").alias("kind")))
                 .unionByName(plain).unionByName(rep))
        units = live_units(spark, base_dir, cfg).select(F.col("kitchen_id").alias("_uk"), "country",
                                                        "created_date", "site_go_live")
        # A unit's ranges meet before they are repeated by month, so a range moves once, however long it is.
        met = dealt_by(spans.join(units, F.col("kitchen_id") == F.col("_uk"), "inner"), "kitchen_id")
        ex = expand_active(met, "_s", "_e", c).filter(
            (F.col("created_date") <= F.col("month_end")) & (F.col("site_go_live") <= F.col("month_end")))
        k = F.col("kind")
        return (ex.groupBy("kitchen_id", "month_end", "country")
                .agg(F.bool_or(k == "c").alias("_c"), F.bool_or(k == "a").alias("accessed"),
                     F.bool_or(k == "h").alias("churning"))
                .filter("_c").drop("_c"))
    return inp.memo("contract_unit_months", build)


@memoized
def live_status_history(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Units under contract at live sites at each month end, how many had moved
    in, and how many had a churn date known then that lies after it."""
    c = cfg_of(spark, base_dir, cfg)
    return by_market(contract_unit_months(spark, base_dir, cfg),
                     [F.count("*").alias("contracted_k"), F.count_if("accessed").alias("accessed_k"),
                      F.count_if("churning").alias("churning_k")], c)


def vacant_approved_units(spark, base_dir, cfg=None) -> DataFrame:
    """(kitchen_id, month_end) with market and site: units at live sites inside an open
    approval at the month end and not under contract then."""
    units = live_units(spark, base_dir, cfg).select(F.col("kitchen_id").alias("_uk"), "country", "facility_id",
                                                    "created_date", "site_go_live")
    oa = open_approvals(spark, base_dir, cfg).join(units, F.col("kitchen_id") == F.col("_uk"), "inner").filter(
        (F.col("created_date") <= F.col("month_end")) & (F.col("site_go_live") <= F.col("month_end")))
    return oa.join(by_sorting(contract_unit_months(spark, base_dir, cfg).select("kitchen_id", "month_end")),
                   ["kitchen_id", "month_end"], "left_anti")


@memoized
def vacant_approved_history(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Units at live sites inside an open approval at each month end that are
    not under contract then, per market."""
    c = cfg_of(spark, base_dir, cfg)
    oa = vacant_approved_units(spark, base_dir, cfg)
    return by_market(oa.select("month_end", "country"), [F.count("*").alias("vacant_appr_k")], c)


@memoized
def live_sold_rates(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Sold, occupied, churning and vacant-approved units at live sites (history
    in closed months, today's status otherwise) as rates of declared capacity."""
    c = cfg_of(spark, base_dir, cfg)
    k = ["month_end", "country"]
    t = declared_capacity(spark, base_dir, cfg)
    t = (t.join(live_status_history(spark, base_dir, cfg), k, "left")
         .join(vacant_approved_history(spark, base_dir, cfg), k, "left")
         .join(live_status_snapshot(spark, base_dir, cfg), k, "left"))
    hist = (F.col("month_end") < F.lit(c.current_month_start)) & F.col("contracted_k").isNotNull()

    def z(x):
        return F.coalesce(F.col(x), F.lit(0))
    s = F.when(hist, F.col("contracted_k") - F.col("accessed_k")).otherwise(z("snap_sold"))
    o = F.when(hist, F.col("accessed_k") - F.col("churning_k")).otherwise(z("snap_occupied"))
    ch = F.when(hist, F.col("churning_k")).otherwise(z("snap_churning"))
    v = F.when(hist, z("vacant_appr_k")).otherwise(z("snap_vacant_appr"))
    t = t.select(*k, "total_kitchens_tkn", s.alias("live_sold_k"), o.alias("live_occupied_k"),
                 ch.alias("live_churning_k"), v.alias("live_vacant_appr_k"))
    S, O, C, V = (F.col(x) for x in ("live_sold_k", "live_occupied_k", "live_churning_k", "live_vacant_appr_k"))
    return t.select(*k, "live_sold_k", "live_occupied_k", "live_churning_k", "live_vacant_appr_k",
                    ratio(S + O + C, "total_kitchens_tkn").alias("live_sold_rate"),
                    ratio(S + O + C + V, "total_kitchens_tkn").alias("live_sold_rate_approved"),
                    ratio(S + O + V, "total_kitchens_tkn").alias("live_true_sold_rate"))


@memoized
def footprint(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Site counts (live or not), and net-sold units and rates at live sites and
    at all sites, with vacant units awaiting move-in, per market and month."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    f = inp.table("facilities").filter(F.coalesce(F.upper(F.trim("facility_type")), F.lit("")) != "BP")
    f = in_markets(f, "country", markets(spark, base_dir, cfg), c.broadcast_max_rows)
    one, change = F.lit(1), F.col("change")
    sites = running_stock(changes(f, "country", ["all_facilities", "live_facilities"], [
        *span(F.lit(c.spine_start), None, {"all_facilities": one}),
        *span(F.col("go_live_date"), None, {"live_facilities": one})]), "country", ["all_facilities", "live_facilities"], c)
    sites = sites.withColumn("non_live_facilities", F.col("all_facilities") - F.col("live_facilities"))
    go = sites_dim(spark, base_dir, cfg).select("facility_id", "site_go_live")
    found = units(spark, base_dir, cfg).join(go, "facility_id", "left").where("created_date is not null")
    created, live_from = F.col("created_date"), F.when(F.col("site_go_live").isNotNull(), F.greatest("site_go_live", "created_date"))
    kept = ["units", "live_units", "sold_kitchens_live", "sold_kitchens_all", "net_sold_approved_inc"]
    standing = changes(found, "country", kept, [
        *span(created, None, {"units": one}), *span(live_from, None, {"live_units": one}),
        *span(*awaiting_span(), {"net_sold_approved_inc": one})])
    # A unit that is net sold while it awaits a move-in counts once: its change takes effect when the wait ends.
    sold = sold_changes(found, deal_base_wide(spark, base_dir, cfg), F.col("won"), c)
    at = F.greatest(F.col("month_end"), created)
    waiting, until = awaiting_span()
    after_wait = F.when(waiting.isNotNull(), F.greatest(at, until)).otherwise(at)
    moving = changes(sold, "country", kept, [
        *span(at, None, {"sold_kitchens_all": change}), *span(after_wait, None, {"net_sold_approved_inc": change}),
        *span(F.when(live_from.isNotNull(), F.greatest(at, live_from)), None, {"sold_kitchens_live": change})])
    stock = running_stock(standing.unionByName(moving), "country", kept, c)
    j = full_join(sites, stock)
    return j.select("month_end", "country", "all_facilities", "live_facilities", "non_live_facilities",
                    "sold_kitchens_live", ratio("sold_kitchens_live", "live_units").alias("sold_rate_live"),
                    "sold_kitchens_all", ratio("sold_kitchens_all", "units").alias("sold_rate_all"),
                    "net_sold_approved_inc", ratio("net_sold_approved_inc", "units").alias("net_sold_approved_rate"))


# Reference SQL (DuckDB, views named after the input tables).

DECLARED_CAPACITY_SQL = with_sql(MONTHS_CTE) + f"""
SELECT m.month_end, {TOTAL_SQL}, CAST(coalesce(sum(a.declared_kitchens), 0) AS BIGINT) AS total_kitchens_tkn
FROM accounts a JOIN months m ON (a.go_live_date <= m.month_end OR a.partial_go_live_date <= m.month_end)
  AND (a.inactive_date IS NULL OR a.inactive_date > m.month_end)
WHERE a.is_facility = true AND a.is_deleted = false AND a.country IN (SELECT country FROM countries)
GROUP BY GROUPING SETS ((m.month_end, a.country), (m.month_end))"""

AWAIT_CTE = """aw AS (
  SELECT kitchen_id, max(access_date) AS until FROM deals
  WHERE lower(trim(stage)) IN ('approved', 'closed won') AND trim(deal_name) <> '' AND access_date IS NOT NULL
  GROUP BY 1)"""

UNIT_MONTHS_CTE = """um AS (
  SELECT m.month_end, ku.*, lower(trim(ku.status)) AS st, aw.until
  FROM ku JOIN months m ON ku.created_date <= m.month_end LEFT JOIN aw ON aw.kitchen_id = ku.kitchen_id)"""

OCC_SQL = "(st IN ('occupied', 'churning') OR (st = 'vacant' AND until > month_end))"
AWAIT_SQL = "(st = 'vacant' AND coalesce(until > month_end, false))"

STATUS_OCCUPANCY_SQL = with_sql(MONTHS_CTE, UNIVERSE_CTE, AWAIT_CTE, UNIT_MONTHS_CTE) + f"""
SELECT month_end, {TOTAL_SQL}, count(*) AS total_kitchens,
  count(*) FILTER (WHERE {OCC_SQL}) AS occupied_kitchens,
  CAST(count(*) FILTER (WHERE {OCC_SQL}) AS DOUBLE) / count(*) AS occupancy
FROM um WHERE NOT is_bp GROUP BY GROUPING SETS ((month_end, country), (month_end))"""

# Net sold of a unit at m from a deal set `src` (kitchen_id, won-counted flag, won_date, churn_date).
NET_SOLD_SQL = """(SELECT count(*) FILTER (WHERE s.wc AND s.won_date <= {m}) > count(*) FILTER (WHERE s.churn_date <= {m})
  FROM {src} s WHERE s.kitchen_id = {k})"""

SPACE_METRICS_SQL = with_sql(FX_CTE, MONTHS_CTE, UNIVERSE_CTE, DB_ONLY, AWAIT_CTE, UNIT_MONTHS_CTE, """src AS (
  SELECT kitchen_id, won AS wc, won_date, churn_date FROM db)""", f"""st AS (
  SELECT month_end, {TOTAL_SQL}, sum(size_sqm) AS total_kitchen_space,
    sum(size_sqm) FILTER (WHERE {OCC_SQL}) AS occupied_kitchen_space,
    sum(size_sqm) FILTER (WHERE st = 'sold') AS sold_status_kitchen_space,
    sum(size_sqm) FILTER (WHERE ns) AS all_sold_kitchen_space
  FROM (SELECT *, {NET_SOLD_SQL.format(m='um.month_end', src='src', k='um.kitchen_id')} AS ns FROM um WHERE NOT is_bp) x
  GROUP BY GROUPING SETS ((month_end, country), (month_end)))""", """ev AS (
  SELECT db.win_month AS m, db.country, k.size_sqm AS sz, 's' AS kind FROM db JOIN ku k ON k.kitchen_id = db.kitchen_id
  WHERE db.won AND db.won_date IS NOT NULL AND NOT coalesce(db.member_transfer, false)
  UNION ALL
  SELECT db.churn_month, db.country, k.size_sqm, 'c' FROM db JOIN ku k ON k.kitchen_id = db.kitchen_id
  WHERE db.churn_date IS NOT NULL AND NOT coalesce(db.member_transfer, false) AND NOT coalesce(db.churn_transfer, false)
  UNION ALL
  SELECT last_day(db.approved_date), db.country, k.size_sqm, 'a' FROM db JOIN ku k ON k.kitchen_id = db.kitchen_id
  WHERE lower(trim(db.stage)) = 'approved' AND db.approved_date IS NOT NULL
    AND coalesce(db.transfer_status, '') <> 'Member Transfer')""", f"""fl AS (
  SELECT m AS month_end, {TOTAL_SQL}, sum(sz) FILTER (WHERE kind = 's') AS sold_kitchen_space,
    sum(sz) FILTER (WHERE kind = 'c') AS churn_kitchen_space, sum(sz) FILTER (WHERE kind = 'a') AS approved_kitchen_space
  FROM ev GROUP BY GROUPING SETS ((m, country), (m)))""") + """
SELECT coalesce(st.month_end, fl.month_end) AS month_end, coalesce(st.country, fl.country) AS country,
  total_kitchen_space, occupied_kitchen_space, sold_status_kitchen_space, all_sold_kitchen_space,
  sold_kitchen_space, churn_kitchen_space, approved_kitchen_space
FROM st FULL JOIN fl ON st.month_end = fl.month_end AND st.country IS NOT DISTINCT FROM fl.country"""

DB_ALL_CTE = DB_ONLY.replace("db AS (", "dba AS (").replace("FROM ku WHERE NOT is_bp", "FROM ku")

NET_SOLD_RATE_SQL = with_sql(FX_CTE, MONTHS_CTE, UNIVERSE_CTE, DB_ALL_CTE, AWAIT_CTE, UNIT_MONTHS_CTE, """src AS (
  SELECT kitchen_id, won AS wc, won_date, churn_date FROM dba)""", f"""g AS (
  SELECT month_end, facility_id, count(*) AS units, count(*) FILTER (WHERE ns) AS net_sold_k,
    count(*) FILTER (WHERE ns OR {AWAIT_SQL}) AS net_sold_approved_inc
  FROM (SELECT *, {NET_SOLD_SQL.format(m='um.month_end', src='src', k='um.kitchen_id')} AS ns FROM um) x
  GROUP BY 1, 2)""") + """
SELECT g.month_end, g.facility_id, g.net_sold_k, g.net_sold_approved_inc,
  CAST(g.net_sold_k AS DOUBLE) / CASE WHEN a.declared_kitchens > 0 THEN a.declared_kitchens ELSE g.units END AS net_sold_rate,
  CAST(g.net_sold_approved_inc AS DOUBLE) / CASE WHEN a.declared_kitchens > 0 THEN a.declared_kitchens ELSE g.units END
    AS net_sold_approved_rate
FROM g LEFT JOIN accounts a ON a.facility_id = g.facility_id"""

NON_LIVE_SOLD_RATE_SQL = with_sql(MONTHS_CTE, UNIVERSE_CTE, """src AS (
  SELECT kitchen_id, true AS wc, won_date, churn_date FROM deals)""", f"""u AS (
  SELECT m.month_end, ku.kitchen_id, ku.country,
    {NET_SOLD_SQL.format(m='m.month_end', src='src', k='ku.kitchen_id')} AS ns,
    EXISTS (SELECT 1 FROM deals d WHERE d.kitchen_id = ku.kitchen_id AND lower(trim(d.stage)) = 'approved') AS ap
  FROM ku JOIN site_bp s ON s.facility_id = ku.facility_id
  JOIN months m ON ku.created_date <= m.month_end AND s.site_go_live > m.month_end
  WHERE NOT ku.is_bp)""") + f"""
SELECT month_end, {TOTAL_SQL}, count(*) AS nl_kitchens_total, count(*) FILTER (WHERE ns) AS sold_kitchens_non_live,
  CAST(count(*) FILTER (WHERE ns) AS DOUBLE) / count(*) AS sold_rate_non_live,
  CAST(count(*) FILTER (WHERE ns OR ap) AS DOUBLE) / count(*) AS sold_rate_w_approved_non_live
FROM u GROUP BY GROUPING SETS ((month_end, country), (month_end))"""

OPEN_APPR_CTE = """oa AS (
  SELECT DISTINCT p.kitchen_id, m.month_end FROM (
    SELECT kitchen_id, approved_date,
      CASE WHEN stage = 'Approved' THEN NULL
           ELSE coalesce(won_date, lost_date, last_stage_change_date, approved_date) END AS exit_date
    FROM deals WHERE approved_date IS NOT NULL AND kitchen_id IS NOT NULL
      AND (product IS NULL OR product <> 'Virtual') AND NOT coalesce(member_transfer, false)) p
  JOIN months m ON p.approved_date <= m.month_end AND (p.exit_date IS NULL OR p.exit_date > m.month_end))"""

LIVE_STATUS_SNAPSHOT_SQL = with_sql(MONTHS_CTE, UNIVERSE_CTE, OPEN_APPR_CTE, """u AS (
  SELECT m.month_end, ku.kitchen_id, ku.country, lower(trim(ku.status)) AS st,
    EXISTS (SELECT 1 FROM oa WHERE oa.kitchen_id = ku.kitchen_id AND oa.month_end = m.month_end) AS ap
  FROM ku JOIN site_bp s ON s.facility_id = ku.facility_id JOIN months m ON s.site_go_live <= m.month_end)""") + f"""
SELECT month_end, {TOTAL_SQL}, count(*) FILTER (WHERE st = 'sold') AS snap_sold,
  count(*) FILTER (WHERE st = 'occupied') AS snap_occupied, count(*) FILTER (WHERE st = 'churning') AS snap_churning,
  count(*) FILTER (WHERE st = 'vacant' AND ap) AS snap_vacant_appr
FROM u GROUP BY GROUPING SETS ((month_end, country), (month_end))"""

CONTRACT_CTES = (MONTHS_CTE, UNIVERSE_CTE, """ch AS (
  SELECT DISTINCT change_id, deal_id, changed_at, new_value, CAST(timezone('UTC', changed_at) AS DATE) AS cd
  FROM field_history WHERE field = 'churn_date')""", """lu AS (
  SELECT ku.*, s.site_go_live FROM ku JOIN site_bp s ON s.facility_id = ku.facility_id)""", """cm AS (
  SELECT m.month_end, lu.kitchen_id, lu.country, d.deal_id, d.access_date, d.churn_date, d.churn_notice_date
  FROM deals d JOIN lu ON lu.kitchen_id = d.kitchen_id
  JOIN months m ON d.won_date <= m.month_end AND (d.churn_date IS NULL OR d.churn_date > m.month_end)
   AND lu.created_date <= m.month_end AND lu.site_go_live <= m.month_end
  WHERE coalesce(lower(trim(d.stage)) = 'closed won', false))""", """ck AS (
  SELECT cm.*,
    CASE WHEN EXISTS (SELECT 1 FROM ch WHERE ch.deal_id = cm.deal_id)
      THEN (SELECT CAST(try_strptime(arg_max_null(ch.new_value, (ch.changed_at, ch.change_id)), '%Y-%m-%d') AS DATE)
            FROM ch WHERE ch.deal_id = cm.deal_id AND ch.cd <= cm.month_end)
      ELSE CASE WHEN cm.churn_notice_date <= cm.month_end THEN cm.churn_date END END AS known
  FROM cm)""", """cu AS (
  SELECT month_end, kitchen_id, country, bool_or(coalesce(access_date <= month_end, false)) AS acc,
    bool_or(coalesce(access_date <= month_end, false) AND coalesce(known > month_end, false)) AS chn
  FROM ck GROUP BY 1, 2, 3)""")

LIVE_STATUS_HISTORY_SQL = with_sql(*CONTRACT_CTES) + f"""
SELECT month_end, {TOTAL_SQL}, count(*) AS contracted_k, count(*) FILTER (WHERE acc) AS accessed_k,
  count(*) FILTER (WHERE chn) AS churning_k
FROM cu GROUP BY GROUPING SETS ((month_end, country), (month_end))"""

VACANT_APPROVED_HISTORY_SQL = with_sql(*CONTRACT_CTES, OPEN_APPR_CTE) + f"""
SELECT oa.month_end, CASE WHEN grouping(lu.country) = 1 THEN 'TOTAL' ELSE lu.country END AS country,
  count(DISTINCT oa.kitchen_id) AS vacant_appr_k
FROM oa JOIN lu ON lu.kitchen_id = oa.kitchen_id AND lu.created_date <= oa.month_end AND lu.site_go_live <= oa.month_end
WHERE NOT EXISTS (SELECT 1 FROM cu WHERE cu.kitchen_id = oa.kitchen_id AND cu.month_end = oa.month_end)
GROUP BY GROUPING SETS ((oa.month_end, lu.country), (oa.month_end))"""

FOOTPRINT_SQL = with_sql(FX_CTE, MONTHS_CTE, UNIVERSE_CTE, DB_ALL_CTE, AWAIT_CTE, UNIT_MONTHS_CTE, """src AS (
  SELECT kitchen_id, won AS wc, won_date, churn_date FROM dba)""", f"""si AS (
  SELECT m.month_end, {TOTAL_SQL}, count(*) AS all_facilities,
    count(*) FILTER (WHERE f.go_live_date <= m.month_end) AS live_facilities
  FROM facilities f CROSS JOIN months m
  WHERE coalesce(upper(trim(f.facility_type)), '') <> 'BP' AND f.country IN (SELECT country FROM countries)
  GROUP BY GROUPING SETS ((m.month_end, f.country), (m.month_end)))""", f"""un AS (
  SELECT month_end, {TOTAL_SQL}, count(*) AS units, count(*) FILTER (WHERE live) AS live_units,
    count(*) FILTER (WHERE ns AND live) AS sold_kitchens_live, count(*) FILTER (WHERE ns) AS sold_kitchens_all,
    count(*) FILTER (WHERE ns OR {AWAIT_SQL}) AS net_sold_approved_inc
  FROM (SELECT um.*, coalesce(s.site_go_live <= um.month_end, false) AS live,
          {NET_SOLD_SQL.format(m='um.month_end', src='src', k='um.kitchen_id')} AS ns
        FROM um LEFT JOIN site_bp s ON s.facility_id = um.facility_id WHERE NOT um.is_bp) x
  GROUP BY GROUPING SETS ((month_end, country), (month_end)))""") + """
SELECT coalesce(si.month_end, un.month_end) AS month_end, coalesce(si.country, un.country) AS country,
  si.all_facilities, si.live_facilities, si.all_facilities - si.live_facilities AS non_live_facilities,
  un.sold_kitchens_live, CAST(un.sold_kitchens_live AS DOUBLE) / nullif(un.live_units, 0) AS sold_rate_live,
  un.sold_kitchens_all, CAST(un.sold_kitchens_all AS DOUBLE) / nullif(un.units, 0) AS sold_rate_all,
  un.net_sold_approved_inc, CAST(un.net_sold_approved_inc AS DOUBLE) / nullif(un.units, 0) AS net_sold_approved_rate
FROM si FULL JOIN un ON si.month_end = un.month_end AND si.country IS NOT DISTINCT FROM un.country"""


LIVE_SOLD_RATES_SQL = with_sql(as_cte("dc", DECLARED_CAPACITY_SQL), as_cte("h", LIVE_STATUS_HISTORY_SQL),
                               as_cte("v", VACANT_APPROVED_HISTORY_SQL), as_cte("sn", LIVE_STATUS_SNAPSHOT_SQL), """lsr AS (
  SELECT dc.month_end, dc.country, dc.total_kitchens_tkn,
    CASE WHEN dc.month_end < DATE '2026-11-01' AND h.contracted_k IS NOT NULL THEN h.contracted_k - h.accessed_k
         ELSE coalesce(sn.snap_sold, 0) END AS s,
    CASE WHEN dc.month_end < DATE '2026-11-01' AND h.contracted_k IS NOT NULL THEN h.accessed_k - h.churning_k
         ELSE coalesce(sn.snap_occupied, 0) END AS o,
    CASE WHEN dc.month_end < DATE '2026-11-01' AND h.contracted_k IS NOT NULL THEN h.churning_k
         ELSE coalesce(sn.snap_churning, 0) END AS c,
    CASE WHEN dc.month_end < DATE '2026-11-01' AND h.contracted_k IS NOT NULL THEN coalesce(v.vacant_appr_k, 0)
         ELSE coalesce(sn.snap_vacant_appr, 0) END AS v
  FROM dc LEFT JOIN h ON h.month_end = dc.month_end AND h.country = dc.country
  LEFT JOIN v ON v.month_end = dc.month_end AND v.country = dc.country
  LEFT JOIN sn ON sn.month_end = dc.month_end AND sn.country = dc.country)""") + """
SELECT month_end, country, s AS live_sold_k, o AS live_occupied_k, c AS live_churning_k, v AS live_vacant_appr_k,
  CAST(s + o + c AS DOUBLE) / nullif(total_kitchens_tkn, 0) AS live_sold_rate,
  CAST(s + o + c + v AS DOUBLE) / nullif(total_kitchens_tkn, 0) AS live_sold_rate_approved,
  CAST(s + o + v AS DOUBLE) / nullif(total_kitchens_tkn, 0) AS live_true_sold_rate
FROM lsr"""
