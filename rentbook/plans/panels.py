"""Report panels built from the bridges, as DataFrames.

A panel is a metric x entity grid with months across. Everything here works
on the long form (month, entity, metric, value) of a bridge: region totals by
metric kind, pre-launch masking, feeder and distribution rows, the reporting
window, and the final pivot with an explicit month list (so the pivot needs
no extra pass to discover its columns). Groups are bounded by the number of
markets, sites and months, never by the deal volume.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.functions.columns import ratio
from rentbook.plans.base import inputs, one_run
from rentbook.plans.bridges import country_bridge, facility_bridge
from rentbook.plans.flows import approved_tcv_by_facility
from rentbook.plans.team import rep_productivity_table


@dataclass(frozen=True)
class Block:
    field: str
    label: str
    section: str
    # How the region row is filled when the stored total is missing:
    #   sum     the sum of the markets
    #   stored  nothing (the total must come from the table)
    #   rate_lf markets weighted by the licence fee of wins, else by wins
    #   rate_cw markets weighted by wins
    #   ratio   sum of feeder one over sum of feeder two
    #   area    the same with floor areas
    kind: str
    feeders: tuple[str, ...] = ()
    summary: bool = False


# Panel blocks in display order.
BLOCKS = (
    Block("cws", "Closed wins", "Sales", "sum", summary=True),
    Block("approved_deals", "Approved deals", "Sales", "sum", summary=True),
    Block("approved_deals_live", "Approved deals at live sites", "Sales", "sum"),
    Block("cws_pct_inbound", "Inbound share of wins", "Sales", "ratio", ("cws_inbound", "cws")),
    Block("approved_pct_inbound", "Inbound share of approvals", "Sales", "ratio", ("approved_inbound", "approved_deals")),
    Block("tcv_usd", "Contract value (USD)", "Sales", "sum", summary=True),
    Block("cw_duration", "Weighted contract length (months)", "Sales", "rate_lf"),
    Block("avg_days_cw_to_access", "Days from win to move-in", "Sales", "rate_cw"),
    Block("rra_usd", "Recurring revenue added (USD)", "Revenue", "sum", summary=True),
    Block("rrl_usd", "Recurring revenue lost (USD)", "Revenue", "sum", summary=True),
    Block("nrra_usd", "Net recurring revenue added (USD)", "Revenue", "sum", summary=True),
    Block("rra", "Revenue added rate", "Revenue", "stored", ("rra_usd", "prior_book_usd")),
    Block("rrl", "Revenue lost rate", "Revenue", "stored", ("rrl_usd", "prior_book_usd")),
    Block("nrra", "Net revenue added rate", "Revenue", "stored", ("nrra_usd", "prior_book_usd")),
    Block("gross_rr_usd", "Recurring revenue book (USD)", "Revenue", "sum", summary=True),
    Block("rr_after_mko_mfo_usd", "Book at net fees (USD)", "Revenue", "sum"),
    Block("rr_discount_pct", "Discount share of the book", "Revenue", "rate_lf"),
    Block("xrrl_pct", "Move-in revenue churn rate", "Revenue", "ratio", ("xrrl_usd", "prior_book_usd")),
    Block("churns_excl_transfers", "Churns", "Occupancy", "sum", summary=True),
    Block("net_adds", "Net adds", "Occupancy", "sum"),
    Block("occupied_kitchens", "Occupied units", "Occupancy", "sum"),
    Block("total_kitchens", "Declared capacity", "Occupancy", "sum"),
    Block("occupancy", "Occupancy", "Occupancy", "ratio", ("occupied_kitchens", "total_kitchens"), summary=True),
    Block("live_sold_rate", "Live sold rate", "Occupancy", "rate_lf"),
    Block("occupancy_space_rate", "Occupied share of area", "Capacity", "area",
          ("occupied_kitchen_space", "total_kitchen_space")),
    Block("kitchens_all_facilities", "Units at all sites", "Capacity", "sum"),
    Block("kitchens_live_facilities", "Units at live sites", "Capacity", "sum"),
    Block("kitchens_non_live_facilities", "Units at sites not yet live", "Capacity", "sum"),
    Block("sold_rate_live", "Net sold rate at live sites", "Capacity", "ratio",
          ("sold_kitchens_live", "kitchens_live_facilities")),
    Block("sales_team_size", "Sales team size", "Team", "sum"),
    Block("aes", "Delivery reps", "Team", "sum"),
    Block("ae_cw_productivity", "Wins per rep", "Team", "ratio", ("cws", "aes")),
    Block("cr_cws", "Virtual line wins", "Cloud Retail", "sum"),
    Block("cr_rra_usd", "Virtual line revenue added (USD)", "Cloud Retail", "sum"),
    Block("cr_tcv_usd", "Virtual line contract value (USD)", "Cloud Retail", "sum"),
)

# Distribution blocks: headline field and its bucket fields.
DISTRIBUTIONS = (
    ("term_mix_count", "cws", ("cw_term_lte_6m", "cw_term_7_12m", "cw_term_13_18m", "cw_term_19_24m",
                               "cw_term_25_36m", "cw_term_gt_36m")),
    ("term_mix_fee", "rra_usd", ("rra_term_lte_6m", "rra_term_7_12m", "rra_term_13_18m", "rra_term_19_24m",
                                 "rra_term_25_36m", "rra_term_gt_36m")),
    ("segment_mix_wins", "cws", ("cw_pct_startups", "cw_pct_independents", "cw_pct_growth", "cw_pct_enterprise")),
)

# Metric descriptions: a guide for the headline metrics, a catalog for the rest.
GUIDE = {
    "cws": ("Closed wins", "Signed deals in the month, member transfers excluded.", "count(won deals by win month)"),
    "rra_usd": ("Recurring revenue added", "Monthly licence fee of new wins, in USD at the win month.",
                "sum(fee x rate) by win month"),
    "rrl_usd": ("Recurring revenue lost", "Monthly licence fee of contracts ending in the month.",
                "sum(fee x rate) by churn month"),
    "occupancy": ("Occupancy", "Occupied units over declared capacity of live sites; not capped at one.",
                  "occupied_kitchens / total_kitchens"),
    "gross_rr_usd": ("Recurring revenue book", "Licence fees of the occupant of every unit at the month end.",
                     "sum(fee x rate) over occupants"),
}
CATALOG = {
    "churns": ("Churns", "Contracts ending in the month.", "count(churned deals)"),
    "net_adds": ("Net adds", "Wins less churns.", "cws - churns"),
    "rra": ("Revenue added rate", "Revenue added over the previous month's book.", "rra_usd / book"),
    "rrl": ("Revenue lost rate", "Revenue lost over the previous month's book.", "rrl_usd / book"),
    "nrra": ("Net revenue added rate", "Net revenue added over the previous month's book.", "nrra_usd / book"),
    "occupied_kitchens": ("Occupied units", "Units with an occupant at the month end.", "count(occupied units)"),
    "all_kitchens": ("All units", "Units counted by the feed.", "count(units)"),
}


def bridge_long(bridge: DataFrame, metrics, keys=("month_end", "country")) -> DataFrame:
    """(keys..., metric, value) of the listed bridge columns, as doubles; NULLs kept."""
    ms = list(dict.fromkeys(metrics))
    return bridge.select(*keys, *[F.col(m).cast("double").alias(m) for m in ms]).unpivot(
        list(keys), ms, "metric", "value")


def _fields():
    out = []
    for b in BLOCKS:
        out += [b.field, *b.feeders]
    return out + ["cw_lf_usd", "cws"]


def panel_source(spark: SparkSession, base_dir: str, cfg: Config | None) -> DataFrame:
    """The country table with the book of the previous month, the base of the revenue
    rates (a window over one market's months)."""
    w = Window.partitionBy("country").orderBy("month_end")
    return country_bridge(spark, base_dir, cfg).withColumn("prior_book_usd", F.lag("gross_rr_usd").over(w))


LAYOUT = ("block_order int, line int, section string, metric string, label string, row_type string, kind string, "
          "feeder_1 string, feeder_2 string, summary boolean")


def layout(spark: SparkSession) -> DataFrame:
    """The panel's lines in order: each block's headline, then its feeder rows. Feeders
    are amounts, so their region row is the sum of the markets."""
    rows = []
    for i, b in enumerate(BLOCKS):
        f1, f2 = (*b.feeders, None, None)[:2]
        rows.append((i, 0, b.section, b.field, b.label, "headline", b.kind, f1, f2, b.summary))
        rows += [(i, n, b.section, f, f"{b.label}: {f}", "feeder", "sum", None, None, b.summary)
                 for n, f in enumerate(b.feeders, 1)]
    return spark.createDataFrame(rows, LAYOUT)


def region_values(long: DataFrame, spark: SparkSession, cfg: Config) -> DataFrame:
    """Per (month, metric): the stored total, the fallback for the block's kind,
    and the shown region value (stored, else fallback)."""
    tot = F.col("country") == cfg.total_label
    mk = long.filter(~tot)
    wide = mk.groupBy("month_end", "country").pivot("metric", list(dict.fromkeys(_fields()))).agg(F.first("value"))
    # A metric that is both a headline and a feeder follows its headline's rule.
    rules = layout(spark).groupBy("metric").agg(F.min_by(F.struct("kind", "feeder_1", "feeder_2"), "line").alias("r")).select("metric", "r.*")
    per = (mk.join(F.broadcast(rules), "metric")
           .join(wide.select("month_end", "country", F.col("cw_lf_usd").alias("_w_lf"), F.col("cws").alias("_w_cw")),
                 ["month_end", "country"], "left"))
    # Feeder values per market row, looked up from the long frame.
    f1 = mk.select("month_end", "country", F.col("metric").alias("feeder_1"), F.col("value").alias("_f1"))
    f2 = mk.select("month_end", "country", F.col("metric").alias("feeder_2"), F.col("value").alias("_f2"))
    per = per.join(f1, ["month_end", "country", "feeder_1"], "left").join(f2, ["month_end", "country", "feeder_2"], "left")
    v = F.col("value")
    agg = per.groupBy("month_end", "metric", "kind").agg(
        F.sum(v).alias("_sum"), F.sum(v * F.col("_w_lf")).alias("_vlf"), F.sum(F.when(v.isNotNull(), F.col("_w_lf"))).alias("_lf"),
        F.sum(v * F.col("_w_cw")).alias("_vcw"), F.sum(F.when(v.isNotNull(), F.col("_w_cw"))).alias("_cw"),
        F.sum("_f1").alias("_s1"), F.sum("_f2").alias("_s2"))
    k = F.col("kind")
    fallback = (F.when(k == "sum", F.col("_sum")).when(k == "rate_lf", F.coalesce(ratio("_vlf", "_lf"), ratio("_vcw", "_cw")))
                .when(k == "rate_cw", ratio("_vcw", "_cw")).when(k.isin("ratio", "area"), ratio("_s1", "_s2")))
    stored = long.filter(tot).select("month_end", "metric", F.col("value").alias("stored"))
    out = agg.join(stored, ["month_end", "metric"], "left")
    return out.select("month_end", "metric", "kind", "stored", fallback.alias("fallback"),
                      F.coalesce(F.col("stored"), fallback).alias("region_value"))


@one_run
def weighted_region_value(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Fallback region totals for the blocks whose kind asks for one: rates
    weighted by the licence fee of wins or by wins, ratios and area rates from summed feeders."""
    c = inputs(spark, base_dir, cfg).cfg
    long = bridge_long(panel_source(spark, base_dir, cfg), _fields())
    rv = region_values(long, spark, c)
    return rv.filter(F.col("kind").isin("rate_lf", "rate_cw", "ratio", "area")).select(
        "month_end", "metric", "kind", "stored", F.col("fallback").alias("weighted_value"))


def launch_months(bridge: DataFrame, cfg: Config) -> DataFrame:
    """(country, launch_month): a market's first month with units."""
    return (bridge.filter((F.col("country") != cfg.total_label) & (F.col("kitchens_all_facilities") > 0))
            .groupBy("country").agg(F.min("month_end").alias("launch_month")))


def masked(long: DataFrame, launches: DataFrame, cfg: Config) -> DataFrame:
    """Market values with NULL shown as 0, except zeros before the market's
    launch month, which stay blank; real values before launch survive."""
    j = long.join(launches, "country", "left")
    v = F.coalesce(F.col("value"), F.lit(0.0))
    pre = F.col("launch_month").isNull() | (F.col("month_end") < F.col("launch_month"))
    return j.select("month_end", "country", "metric",
                    F.when(pre & (v == 0), F.lit(None).cast("double")).otherwise(v).alias("value"))


def window_months(cfg: Config, start: date | None = None) -> list[date]:
    """Month ends shown by a panel: from ``start`` (default: two years before the
    current month) to three months after the current month."""
    cur = cfg.current_month_start
    s = start or date(cur.year - 2, cur.month, 1)
    out, y, m = [], s.year, s.month
    end = (cur.year * 12 + cur.month - 1) + 3
    while y * 12 + m - 1 <= end:
        nxt = date(y + (m == 12), m % 12 + 1, 1)
        out.append(date.fromordinal(nxt.toordinal() - 1))
        y, m = nxt.year, nxt.month
    return out


@one_run
def reporting_window(spark: SparkSession, base_dir: str, cfg: Config | None = None,
                     start: date | None = None) -> DataFrame:
    """Months a panel shows and the scorecard months: every bridge month with
    ``in_window`` (from the start month to the current month plus three, or the
    last four months when the bridge has none of these), ``is_kpi`` for the newest
    month up to the current one with wins, and ``is_prior_kpi`` for the month
    before it. The global windows run over one row per month (bounded)."""
    c = inputs(spark, base_dir, cfg).cfg
    months = window_months(c, start)
    t = country_bridge(spark, base_dir, cfg).filter(F.col("country") == c.total_label).select("month_end", "cws")
    allw = Window.partitionBy()
    cur = F.lit(c.current_month_end)
    newest = F.max("month_end").over(allw)
    kpi = F.max(F.when((F.col("cws") > 0) & (F.col("month_end") <= cur), F.col("month_end"))).over(allw)
    t = t.withColumn("_newest", newest).withColumn("_kpi", kpi)
    in_range = F.col("month_end").between(F.lit(months[0]), F.lit(months[-1]))
    last_four = F.col("month_end") > F.last_day(F.add_months(F.col("_newest"), -4))
    short = ~F.max(in_range).over(allw)
    return t.select("month_end", F.when(short, last_four).otherwise(in_range).alias("in_window"),
                    (F.col("month_end") == F.col("_kpi")).alias("is_kpi"),
                    (F.col("month_end") == F.last_day(F.add_months(F.col("_kpi"), -1))).alias("is_prior_kpi"))


@one_run
def country_panel(spark: SparkSession, base_dir: str, cfg: Config | None = None, view: str = "full",
                  start: date | None = None) -> DataFrame:
    """The report panel: ordered metric-by-market rows with months across (one
    column per month, ``m_YYYY_MM``), each headline followed by its feeder rows,
    market rows masked before launch, the region row of each line first, and the
    summary or virtual-line views when asked."""
    c = inputs(spark, base_dir, cfg).cfg
    br = panel_source(spark, base_dir, cfg)
    months = window_months(c, start)
    long = bridge_long(br.filter(F.col("month_end").between(F.lit(months[0]), F.lit(months[-1]))), _fields())
    reg = layout(spark)
    if view == "summary":
        reg = reg.filter("summary")
    elif view == "cr":
        reg = reg.filter(F.col("section") == "Cloud Retail")
    mk = masked(long.filter(F.col("country") != c.total_label), launch_months(br, c), c)
    rv = region_values(long, spark, c).select("month_end", "metric", F.lit(c.total_label).alias("country"),
                                              F.col("region_value").alias("value"))
    rows = mk.unionByName(rv).join(F.broadcast(reg), "metric", "inner")
    rows = rows.withColumn("month_key", F.date_format("month_end", "'m_'yyyy_MM"))
    keys = [d.strftime("m_%Y_%m") for d in months]
    g = (rows.groupBy("block_order", "line", "section", "metric", "label", "row_type", "country").pivot("month_key", keys)
         .agg(F.first("value")))
    return g.withColumn("is_region", F.col("country") == c.total_label).select(
        "block_order", "line", "section", "metric", "label", "row_type", "country", "is_region", *keys).orderBy(
        "block_order", "line", F.desc("is_region"), "country")


@one_run
def ratio_breakdown(spark: SparkSession, base_dir: str, cfg: Config | None = None,
                    recompute: bool = True) -> DataFrame:
    """Each ratio block's headline with its two feeder rows per market and month,
    and, when asked, the headline recomputed as feeder one over feeder two (0 on
    a zero denominator)."""
    br = panel_source(spark, base_dir, cfg)
    blocks = [b for b in BLOCKS if len(b.feeders) == 2]
    parts = []
    for b in blocks:
        x = br.select("month_end", "country", F.lit(b.field).alias("metric"),
                      F.col(b.field).cast("double").alias("headline"),
                      F.col(b.feeders[0]).cast("double").alias("feeder_1"),
                      F.col(b.feeders[1]).cast("double").alias("feeder_2"))
        parts.append(x)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rec = F.when(F.coalesce(F.col("feeder_2"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("feeder_1") / F.col("feeder_2"))
    return out.withColumn("recomputed", rec if recompute else F.lit(None).cast("double"))


@one_run
def distribution_panel(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Market-by-bucket rows of the distribution blocks: the headline row is blank
    when missing, the bucket rows are 0 when missing."""
    br = country_bridge(spark, base_dir, cfg)
    parts = []
    for name, head, buckets in DISTRIBUTIONS:
        x = br.select("month_end", "country", F.lit(name).alias("distribution"),
                      F.col(head).cast("double").alias("headline"),
                      F.array(*[F.struct(F.lit(b).alias("bucket"), F.coalesce(F.col(b).cast("double"), F.lit(0.0))
                                         .alias("share")) for b in buckets]).alias("_b"))
        parts.append(x.select("month_end", "country", "distribution", "headline", F.inline("_b")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@one_run
def describe_metrics(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Name, definition and formula of every metric the recognized feed
    publishes with a value: guide text, else catalog text, else the panel
    block's own label; one entry per metric."""
    from rentbook.plans.mart import MART_SLICE_COLUMNS, mart_long
    names = (mart_long(spark, base_dir, cfg, [m for m in MART_SLICE_COLUMNS])
             .filter(F.col("value").isNotNull()).select("metric").distinct())
    text = [(m, "guide", *v) for m, v in GUIDE.items()] + [(m, "catalog", *v) for m, v in CATALOG.items()]
    text += [(b.field, "block", b.label, b.label, "") for b in BLOCKS]
    t = spark.createDataFrame(text, "metric string, source string, name string, definition string, formula string")
    rank = F.when(F.col("source") == "guide", 0).when(F.col("source") == "catalog", 1).otherwise(2)
    best = t.withColumn("_r", rank).groupBy("metric").agg(
        F.min_by(F.struct("source", "name", "definition", "formula"), "_r").alias("d"))
    return (names.join(F.broadcast(best), "metric", "left")
            .select("metric", F.coalesce(F.col("d.name"), F.col("metric")).alias("name"), "d.definition",
                    "d.formula", F.coalesce(F.col("d.source"), F.lit("none")).alias("source")))


# Team size, then approvals, wins and contract value per head, for the team and for its reps; then the SDRs.
SCORECARD_KPIS = ("sales_team_size", "sales_team_approved_productivity", "sales_team_cw_productivity",
                  "sales_team_tcv_productivity", "aes", "ae_approved_productivity", "ae_cw_productivity",
                  "ae_tcv_productivity", "sdrs")


def _roster_names(spark, base_dir, cfg):
    r = inputs(spark, base_dir, cfg).table("roster")
    return r.select(F.lower(F.trim("name")).alias("_key"), F.col("role_class").alias("role"),
                    F.col("start_date"), F.col("country").alias("roster_country"))


@one_run
def scorecard(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per market, the nine team KPIs of the scorecard month (newest month with
    wins) with the month before, then reps by role ranked by wins, contract
    value and name."""
    c = inputs(spark, base_dir, cfg).cfg
    win = reporting_window(spark, base_dir, cfg)
    kpi_m = win.filter("is_kpi").select(F.col("month_end").alias("_km"))
    prior_m = win.filter("is_prior_kpi").select(F.col("month_end").alias("_pm"))
    br = country_bridge(spark, base_dir, cfg).withColumns({
        "sales_team_approved_productivity": ratio("approved_deals", "sales_team_size"),
        "ae_approved_productivity": ratio("approved_deals", "aes")})
    lg = bridge_long(br, SCORECARD_KPIS)
    cur = lg.join(F.broadcast(kpi_m), F.col("month_end") == F.col("_km"), "inner")
    prev = lg.join(F.broadcast(prior_m), F.col("month_end") == F.col("_pm"), "inner").select(
        "country", "metric", F.col("value").alias("prior_value"))
    kpis = cur.join(prev, ["country", "metric"], "left").select(
        "country", F.lit("kpi").alias("section"), F.lit(None).cast("int").alias("rank"), F.col("metric").alias("name"),
        F.lit(None).cast("string").alias("role"), F.col("value").alias("wins_or_value"), "prior_value",
        F.lit(None).cast("double").alias("tcv_usd"), F.lit(None).cast("long").alias("approved_deals"))
    reps = rep_productivity_table(spark, base_dir, cfg).join(F.broadcast(kpi_m), F.col("month_end") == F.col("_km"))
    reps = reps.join(_roster_names(spark, base_dir, cfg), F.lower(F.trim("ae")) == F.col("_key"), "left")
    reps = reps.withColumn("role", F.coalesce(F.col("role"), F.lit("Other")))
    w = Window.partitionBy("country", "role").orderBy(F.col("cw_kitchens").desc(), F.col("tcv_usd").desc(), F.col("ae"))
    ranked = reps.withColumn("rank", F.row_number().over(w)).select(
        "country", F.lit("rep").alias("section"), "rank", F.col("ae").alias("name"), "role",
        F.col("cw_kitchens").cast("double").alias("wins_or_value"), F.lit(None).cast("double").alias("prior_value"),
        "tcv_usd", "approved_deals")
    return kpis.unionByName(ranked).filter(F.col("country").isNotNull() & (F.col("country") != c.total_label)
                                           | (F.col("section") == "kpi"))


@one_run
def rep_panel(spark: SparkSession, base_dir: str, cfg: Config | None = None, start: date | None = None) -> DataFrame:
    """Rep-by-month grid per market: roster Delivery reps plus other closers
    active in the window; roster reps are blank before their start month and
    0-filled after, others blank where they have no data; ``present`` is the
    presence grid."""
    c = inputs(spark, base_dir, cfg).cfg
    months = window_months(c, start)
    m0, m1 = months[0], months[-1]
    rt = rep_productivity_table(spark, base_dir, cfg).filter(F.col("month_end").between(F.lit(m0), F.lit(m1)))
    rt = rt.withColumn("_key", F.lower(F.trim("ae")))
    roster = (inputs(spark, base_dir, cfg).table("roster").filter(F.col("role_class") == "Delivery")
              .select(F.col("country"), F.lower(F.trim("name")).alias("_key"), F.trim("name").alias("ae"), "start_date",
                      F.lit(True).alias("on_roster")))
    others = (rt.join(roster.select("country", "_key"), ["country", "_key"], "left_anti")
              .groupBy("country", "_key").agg(F.min("ae").alias("ae"))
              .select("country", "_key", "ae", F.lit(None).cast("date").alias("start_date"), F.lit(False).alias("on_roster")))
    reps = roster.unionByName(others)
    grid = (reps.select("*", F.explode(F.sequence(F.lit(m0.replace(day=1)), F.lit(m1.replace(day=1)),
                                                    F.expr("INTERVAL 1 MONTH"))).alias("_ms"))
            .withColumn("month_end", F.last_day("_ms")).drop("_ms"))
    vals = rt.select("country", "_key", "month_end", "cw_kitchens", "tcv_usd", "approved_deals")
    vals = vals.groupBy("country", "_key", "month_end").agg(F.sum("cw_kitchens").alias("cw_kitchens"),
                                                           F.sum("tcv_usd").alias("tcv_usd"),
                                                           F.sum("approved_deals").alias("approved_deals"))
    j = grid.join(vals, ["country", "_key", "month_end"], "left")
    before = F.col("on_roster") & F.col("start_date").isNotNull() & (F.col("month_end") < F.last_day("start_date"))

    def shown(x):
        return F.when(before, F.lit(None)).when(F.col("on_roster"), F.coalesce(F.col(x), F.lit(0))).otherwise(F.col(x))
    active = F.coalesce(F.col("cw_kitchens"), F.lit(0)) + F.coalesce(F.col("approved_deals"), F.lit(0)) > 0
    return j.select("country", "ae", "on_roster", "month_end", shown("cw_kitchens").alias("cw_kitchens"),
                    shown("tcv_usd").alias("tcv_usd"), shown("approved_deals").alias("approved_deals"),
                    F.when(before, F.lit(None)).otherwise(active.cast("int")).alias("present"))


SITE_METRICS = ("cws", "rra_usd", "rrl_usd", "occupancy", "total_kitchens", "live_sold_rate", "xrrl_pct", "approved_tcv_usd")


@one_run
def facility_panel(spark: SparkSession, base_dir: str, cfg: Config | None = None,
                   start: date | None = None) -> DataFrame:
    """One panel per market: the market headline row over its site rows, per
    metric and month. Sites are kept when they show activity in the window or
    hold a live account; quick-commerce sites are dropped; months before a
    market's first active month are dropped. Sites show the contract value of their
    approved deals; the number of approvals is shown on the headline row alone."""
    c = inputs(spark, base_dir, cfg).cfg
    months = window_months(c, start)
    m0, m1 = months[0], months[-1]
    fb = facility_bridge(spark, base_dir, cfg).filter(F.col("month_end").between(F.lit(m0), F.lit(m1)))
    fb = fb.filter(F.coalesce(F.upper(F.trim("facility_type")), F.lit("")) != "QC")
    approved = approved_tcv_by_facility(spark, base_dir, cfg).withColumnRenamed("facility", "facility_name")
    fb = fb.join(approved, ["month_end", "country", "facility_name"], "left").fillna(0.0, subset=["approved_tcv_usd"])
    fl = bridge_long(fb.withColumn("is_live_account", F.col("is_live_account").cast("int")),
                     SITE_METRICS + ("is_live_account",), keys=("month_end", "country", "facility_name"))
    site_w = Window.partitionBy("country", "facility_name")
    activity = F.max(F.when((F.col("metric") != "is_live_account") & (F.coalesce(F.col("value"), F.lit(0.0)) != 0), 1)
                     .when((F.col("metric") == "is_live_account") & (F.col("value") == 1), 1)).over(site_w)
    fl = fl.withColumn("_keep", activity).filter(F.col("_keep") == 1).filter(F.col("metric") != "is_live_account")
    cb = country_bridge(spark, base_dir, cfg).filter(F.col("month_end").between(F.lit(m0), F.lit(m1))
                                                     & (F.col("country") != c.total_label))
    head = bridge_long(cb, SITE_METRICS + ("approved_deals",)).withColumn("facility_name", F.lit(None).cast("string"))
    rows = (head.withColumn("row_type", F.lit("headline"))
            .unionByName(fl.drop("_keep").withColumn("row_type", F.lit("site"))))
    # First active month per market: an aggregation (partial on the map side),
    # not a window holding every site row of a market in one task.
    first = (rows.filter(F.coalesce(F.col("value"), F.lit(0.0)) != 0).groupBy("country")
             .agg(F.min("month_end").alias("_first")))
    rows = rows.join(F.broadcast(first), "country", "inner").filter(F.col("month_end") >= F.col("_first")).drop("_first")
    return rows.select("country", "row_type", "facility_name", "metric", "month_end", "value")
