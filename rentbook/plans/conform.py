"""Conformed inputs: the counted units, currency rates per deal, the deal base,
named deal flags, site liveness, the replayed churn date, fees at events and
the open-approval pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.functions.columns import (blank, contains_any, is_delivery, is_true, is_won,
                                        month_end, not_true)
from rentbook.operators.fx import FxTables, with_rates
from rentbook.operators.temporal import expand_active, latest_covering
from rentbook.plans.base import inputs, memoized
from rentbook.plans.sql_common import (DEAL_BASE_CTE, FX_CTE, MONTHS_CTE, UNIVERSE_CTE,
                                       rate_cf, rate_co, rate_cs, rates_join, with_sql)
from rentbook.sources.tables import utc_date


@memoized
def markets(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Distinct market names (countries.country), a dimension bounded by the
    market table's row count."""
    inp = inputs(spark, base_dir, cfg)
    return inp.small("markets", lambda: inp.table("countries").select("country")
                     .filter(F.col("country").isNotNull()).distinct(), bound_by="countries")


def in_markets(df: DataFrame, col: str, mk: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Rows whose ``col`` equals a market name exactly (semi join on the market
    dimension, broadcast when ``markets`` proved it small)."""
    return df.join(mk.withColumnRenamed("country", "_mk"), F.col(col) == F.col("_mk"), "left_semi")


def fx_tables(spark, base_dir, cfg=None) -> FxTables:
    """The broadcast currency and market rate lookups of this run."""
    inp = inputs(spark, base_dir, cfg)
    key = "fx_tables"
    if key not in inp._memo:
        inp._memo[key] = FxTables(inp.table("fx_rates"), inp.table("countries"), inp.cfg.broadcast_max_rows)
    return inp._memo[key]


ALL_POLICIES = {"rate_currency_first": "currency_first", "rate_country_only": "country_only",
                "rate_country_strict": "country_strict"}


def rates_at(spark, base_dir, cfg, df: DataFrame, date_col, policies: dict[str, str],
             currency_col: str = "currency_code", country_col: str = "country") -> DataFrame:
    """``df`` with rate columns looked up at the month of ``date_col``."""
    return with_rates(df, fx_tables(spark, base_dir, cfg), currency_col, country_col, date_col, policies)


def site_types(spark, base_dir, cfg=None) -> DataFrame:
    """One row per facility_id of the site table: is_bp, go_live_date and the smallest name."""
    inp = inputs(spark, base_dir, cfg)

    def build():
        f = inp.table("facilities")
        return (f.groupBy("facility_id")
                .agg(F.max(F.coalesce(F.upper(F.trim("facility_type")) == "BP", F.lit(False))).alias("is_bp"),
                     F.max(F.upper(F.trim("facility_type"))).alias("site_type"),
                     F.min("go_live_date").alias("site_go_live"),
                     F.min("facility_name").alias("site_name"),
                     F.min("country").alias("site_country")))
    return inp.memo("site_types", build)


ACCOUNT_COLUMNS = ("facility_id", "facility_name", "country", "go_live_date", "partial_go_live_date",
                   "inactive_date", "declared_kitchens", "is_deleted", "is_facility")


def accounts_dim(spark, base_dir, cfg=None) -> DataFrame:
    """The site accounts the jobs look up, size-checked once per run (broadcast
    when under the bound, else left to shuffle joins)."""
    inp = inputs(spark, base_dir, cfg)
    return inp.small("accounts", lambda: inp.table("accounts").select(*ACCOUNT_COLUMNS), bound_by="accounts")


def sites_dim(spark, base_dir, cfg=None) -> DataFrame:
    """One row per site (type, go-live, name, market), size-checked once per run."""
    inp = inputs(spark, base_dir, cfg)
    return inp.small("sites", lambda: site_types(spark, base_dir, cfg), bound_by="facilities")


def leasable_units(spark, base_dir, cfg, initials: tuple[str, ...]) -> DataFrame:
    """Units in use whose trimmed name starts with one of ``initials``: a non-blank
    status, a known site, not retired (NULL counts as not retired), a known market."""
    inp = inputs(spark, base_dir, cfg)
    k = inp.table("kitchens").select("kitchen_id", "facility_id", "country", "kitchen_name",
                                     "status", "is_retired", "size_sqm", "created_date")
    k = k.filter(F.substring(F.trim("kitchen_name"), 1, 1).isin(*initials) & ~blank("status") & not_true("is_retired"))
    k = in_markets(k, "country", markets(spark, base_dir, cfg), inp.cfg.broadcast_max_rows)
    sites = site_types(spark, base_dir, cfg).select("facility_id", "is_bp")
    return (k.join(sites, "facility_id", "inner")
            .select("kitchen_id", "facility_id", "country", "status", "size_sqm", "created_date", "is_bp"))


@memoized
def kitchen_universe(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Units counted by the metrics: name starts with 'K' after trimming, a non-blank
    status, a known site, not retired (NULL counts as not retired), and a known
    market. ``is_bp`` marks bespoke sites, which only site-grain metrics keep."""
    inp = inputs(spark, base_dir, cfg)
    return inp.memo("kitchen_universe", lambda: leasable_units(spark, base_dir, cfg, ("K",)))


# Deal columns that no job reads together with the rates; left out so that cached copies stay narrow.
UNPRICED_COLUMNS = ("deal_name", "last_stage_change_date", "lost_date", "churn_notice_date", "churn_type", "owner",
                    "modified_at", "is_deleted", "transfer_churn")


def deals_with_rates(spark, base_dir, cfg=None) -> DataFrame:
    """All deals with the three win-month rate policies attached. With ``by_site`` the
    market column then holds the site's id: that of the deal's unit, else the deal's own."""
    inp = inputs(spark, base_dir, cfg)

    def build():
        d = rates_at(spark, base_dir, cfg, inp.table("deals").drop(*UNPRICED_COLUMNS), "won_date", ALL_POLICIES)
        if not inp.cfg.by_site:
            return d
        units = inp.table("kitchens").select("kitchen_id", F.col("facility_id").alias("_site"))
        return (d.join(units, "kitchen_id", "left")
                .withColumn("country", F.coalesce("_site", "facility_id").cast("string")).drop("_site"))
    return inp.memo("deals_rates", build)


@memoized
def fx_convert(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """USD rate of each deal at its win month under the three fallback policies."""
    return deals_with_rates(spark, base_dir, cfg).select(
        "deal_id", "rate_currency_first", "rate_country_only", "rate_country_strict")


def deal_base_wide(spark, base_dir, cfg=None, include_bp: bool = False) -> DataFrame:
    """Delivery deals (product NULL or 'Delivery') on counted units, every deal column
    kept, plus won, lf_usd (fee in USD at the win month, currency-first) and month keys."""
    inp = inputs(spark, base_dir, cfg)

    def build():
        u = kitchen_universe(spark, base_dir, cfg)
        if not include_bp and not inp.cfg.by_site:
            u = u.filter(~F.col("is_bp"))
        d = deals_with_rates(spark, base_dir, cfg).filter(is_delivery("product"))
        d = d.join(u.select("kitchen_id").distinct(), "kitchen_id", "left_semi")
        return (d.withColumn("won", is_won("stage"))
                .withColumn("lf_usd", F.coalesce(F.col("monthly_fee").cast("double"), F.lit(0.0))
                            * F.col("rate_currency_first"))
                .withColumn("win_month", month_end("won_date"))
                .withColumn("access_month", month_end("access_date"))
                .withColumn("churn_month", month_end("churn_date")))
    return inp.memo(f"deal_base_wide:{include_bp}", build)


@memoized
def deal_base(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """The common input of the market metrics: conformed Delivery deals on counted
    non-bespoke units with their licence fee in USD at the win month."""
    return deal_base_wide(spark, base_dir, cfg).select(
        "deal_id", "kitchen_id", "country", "won", "win_month", "access_month", "churn_month",
        "lf_usd", "term_months", "account_type", "is_cpu_hybrid")


def flag_columns(cfg: Config) -> dict:
    strict = (is_won("stage") & F.col("won_date").isNotNull()
              & F.coalesce(F.col("deal_type") == "New", F.lit(False))
              & F.coalesce(F.col("product") == "Delivery", F.lit(False))
              & F.col("kitchen_id").isNotNull()
              & not_true("member_transfer") & not_true("churn_transfer")
              & not_true("transfer_cw") & not_true("member_transfer_exclusion"))
    return {
        "won": is_won("stage"),
        "member_transfer": is_true("member_transfer"),
        "churn_transfer": is_true("churn_transfer"),
        "transfer_win": is_true("transfer_cw"),
        "pre_access_churn": is_true("is_pre_access_churn"),
        "strict_new_business": strict,
        "inbound": contains_any("lead_source", cfg.inbound_keywords),
    }


@memoized
def deal_flags(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Named yes/no properties of each deal; never NULL."""
    inp = inputs(spark, base_dir, cfg)
    return inp.table("deals").select("deal_id", *[v.alias(k) for k, v in flag_columns(inp.cfg).items()])


def live_condition(start, inactive, m):
    return F.coalesce((start <= m) & (inactive.isNull() | (inactive > m)), F.lit(False))


@memoized
def facility_live(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Liveness of each site account at each month end, by full go-live and counting
    a partial go-live (the earlier of the two dates)."""
    inp = inputs(spark, base_dir, cfg)
    a = inp.table("accounts").select("facility_id", "go_live_date", "partial_go_live_date", "inactive_date")
    s0, s1 = inp.cfg.spine_start.replace(day=1), inp.cfg.spine_end.replace(day=1)
    g = (a.select("*", F.explode(F.sequence(F.lit(s0), F.lit(s1), F.expr("INTERVAL 1 MONTH")))
                  .alias("month_end"))
         .withColumn("month_end", F.last_day("month_end")))
    m = F.col("month_end")
    return g.select(
        "facility_id", "month_end",
        live_condition(F.col("go_live_date"), F.col("inactive_date"), m).alias("live_full"),
        live_condition(F.least("go_live_date", "partial_go_live_date"), F.col("inactive_date"), m)
        .alias("live_partial"))


def field_changes(spark, base_dir, cfg, field: str) -> DataFrame:
    """Changes of one field, replayed copies removed, with the UTC change date."""
    inp = inputs(spark, base_dir, cfg)
    return (inp.table("field_history").filter(F.col("field") == field)
            .dropDuplicates(["change_id"])
            .withColumn("change_date", utc_date(F.col("changed_at"), spark)))


def replay_field(spark, base_dir, cfg, field: str, parse) -> DataFrame:
    """Value of a field as known at each month end: the latest change dated on or
    before m (ties: later timestamp, then larger change id). A cleared value stays
    NULL. Changes are first reduced to the last one per deal and month, so no
    window ever holds more than one row per deal and month."""
    inp = inputs(spark, base_dir, cfg)
    ch = field_changes(spark, base_dir, cfg, field)
    per_month = (ch.groupBy("deal_id", F.last_day("change_date").alias("change_month"))
                 .agg(F.max_by("new_value", F.struct("changed_at", "change_id")).alias("new_value")))
    w = Window.partitionBy("deal_id").orderBy("change_month")
    iv = per_month.withColumn("next_month", F.lead("change_month").over(w))
    ex = expand_active(iv, "change_month", "next_month", inp.cfg)
    return ex.select("deal_id", "month_end", parse(F.col("new_value")).alias("value"))


@memoized
def replay_churn_date(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """The churn date of each deal as known at each month end, from the change log."""
    inp = inputs(spark, base_dir, cfg)
    return inp.memo("replay_churn_date", lambda: replay_field(
        spark, base_dir, cfg, "churn_date", lambda v: F.try_to_date(v, "yyyy-MM-dd"))
        .withColumnRenamed("value", "known_churn_date"))


@memoized
def fee_at_event(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Fee valid on each deal's access and churn dates: the covering fee range
    (both ends inclusive) with the latest start."""
    inp = inputs(spark, base_dir, cfg)
    d = inp.table("deals")
    ev = (d.select("deal_id", F.lit("access").alias("event"), F.col("access_date").alias("event_date"))
          .unionByName(d.select("deal_id", F.lit("churn").alias("event"),
                                F.col("churn_date").alias("event_date")))
          .filter(F.col("event_date").isNotNull()))
    return value_at_event(ev, inp.table("revenue_history"))


def value_at_event(events: DataFrame, history: DataFrame) -> DataFrame:
    """``events`` (``deal_id``, ``event``, ``event_date``) with the fee of the range in
    ``history`` that covers the date and starts last; NULL when none does. Repeated
    events give one row."""
    ranges = history.where("start_date is not null and deal_id is not null").select(
        "deal_id", "start_date", "end_date", F.col("recurring_revenue").alias("value"))
    found = latest_covering(events, ranges, "deal_id", "event", "event_date")
    return found.withColumnRenamed("value", "recurring_revenue")


def open_approval_deals(spark, base_dir, cfg=None) -> DataFrame:
    """Deals in the approval pipeline with their exit date (NULL while still approved)."""
    inp = inputs(spark, base_dir, cfg)
    d = inp.table("deals").filter(
        F.col("approved_date").isNotNull() & F.col("kitchen_id").isNotNull()
        & (F.col("product").isNull() | (F.col("product") != "Virtual")) & not_true("member_transfer"))
    exit_date = F.when(F.col("stage") == "Approved", F.lit(None).cast("date")).otherwise(
        F.coalesce("won_date", "lost_date", "last_stage_change_date", "approved_date"))
    return d.select("deal_id", "kitchen_id", "approved_date", exit_date.alias("exit_date"))


@memoized
def open_approvals(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Units inside an open approval at each month end, with the number of such deals."""
    inp = inputs(spark, base_dir, cfg)

    def build():
        ex = expand_active(open_approval_deals(spark, base_dir, cfg), "approved_date", "exit_date", inp.cfg)
        return ex.groupBy("kitchen_id", "month_end").agg(F.count_distinct("deal_id").alias("approvals"))
    return inp.memo("open_approvals", build)


__all__ = ["kitchen_universe", "fx_convert", "deal_base", "deal_flags", "facility_live",
           "replay_churn_date", "fee_at_event", "open_approvals", "expand_from"]


# Reference SQL (DuckDB, views named after the input tables) stating what each job returns.

KITCHEN_UNIVERSE_SQL = with_sql(UNIVERSE_CTE) + "SELECT * FROM ku"

FX_CONVERT_SQL = with_sql(FX_CTE) + f"""
SELECT d.deal_id, {rate_cf('x')} AS rate_currency_first, {rate_co('x')} AS rate_country_only,
       {rate_cs('x')} AS rate_country_strict
FROM deals d{rates_join('x', 'd.currency_code', 'd.country', 'd.won_date')}"""

DEAL_BASE_SQL = with_sql(DEAL_BASE_CTE) + """
SELECT deal_id, kitchen_id, country, won, win_month, access_month, churn_month, lf_usd,
       term_months, account_type, is_cpu_hybrid FROM db"""

DEAL_FLAGS_SQL = """
SELECT deal_id,
  coalesce(lower(trim(stage)) = 'closed won', false) AS won,
  coalesce(member_transfer, false) AS member_transfer,
  coalesce(churn_transfer, false) AS churn_transfer,
  coalesce(transfer_cw, false) AS transfer_win,
  coalesce(is_pre_access_churn, false) AS pre_access_churn,
  coalesce(lower(trim(stage)) = 'closed won', false) AND won_date IS NOT NULL
    AND coalesce(deal_type = 'New', false) AND coalesce(product = 'Delivery', false)
    AND kitchen_id IS NOT NULL AND NOT coalesce(member_transfer, false)
    AND NOT coalesce(churn_transfer, false) AND NOT coalesce(transfer_cw, false)
    AND NOT coalesce(member_transfer_exclusion, false) AS strict_new_business,
  coalesce(contains(lower(lead_source), 'inbound') OR contains(lower(lead_source), 'event')
           OR contains(lower(lead_source), 'inquiry'), false) AS inbound
FROM deals"""

FACILITY_LIVE_SQL = with_sql(MONTHS_CTE) + """
SELECT a.facility_id, m.month_end,
  coalesce(a.go_live_date <= m.month_end AND (a.inactive_date IS NULL OR a.inactive_date > m.month_end), false)
    AS live_full,
  coalesce(least(a.go_live_date, a.partial_go_live_date) <= m.month_end
    AND (a.inactive_date IS NULL OR a.inactive_date > m.month_end), false) AS live_partial
FROM accounts a CROSS JOIN months m"""

REPLAY_CHURN_DATE_SQL = with_sql(MONTHS_CTE, """ch AS (
  SELECT DISTINCT change_id, deal_id, changed_at, new_value,
         CAST(timezone('UTC', changed_at) AS DATE) AS change_date
  FROM field_history WHERE field = 'churn_date')""", """firsts AS (
  SELECT deal_id, min(change_date) AS first_date FROM ch GROUP BY 1)""", """pairs AS (
  SELECT f.deal_id, m.month_end FROM firsts f JOIN months m ON last_day(f.first_date) <= m.month_end)""") + """
SELECT p.deal_id, p.month_end,
  CAST(try_strptime(arg_max_null(c.new_value, (c.changed_at, c.change_id)), '%Y-%m-%d') AS DATE) AS known_churn_date
FROM pairs p JOIN ch c ON c.deal_id = p.deal_id AND c.change_date <= p.month_end
GROUP BY p.deal_id, p.month_end"""

FEE_AT_EVENT_SQL = """
WITH ev AS (
  SELECT deal_id, 'access' AS event, access_date AS event_date FROM deals WHERE access_date IS NOT NULL
  UNION ALL
  SELECT deal_id, 'churn', churn_date FROM deals WHERE churn_date IS NOT NULL),
j AS (
  SELECT e.*, h.start_date, h.recurring_revenue,
         row_number() OVER (PARTITION BY e.deal_id, e.event ORDER BY h.start_date DESC NULLS LAST) AS rn
  FROM ev e LEFT JOIN revenue_history h ON h.deal_id = e.deal_id AND h.start_date <= e.event_date
   AND (h.end_date IS NULL OR e.event_date <= h.end_date))
SELECT deal_id, event, event_date, recurring_revenue FROM j WHERE rn = 1"""

OPEN_APPROVALS_SQL = with_sql(MONTHS_CTE, """p AS (
  SELECT deal_id, kitchen_id, approved_date,
         CASE WHEN stage = 'Approved' THEN NULL
              ELSE coalesce(won_date, lost_date, last_stage_change_date, approved_date) END AS exit_date
  FROM deals
  WHERE approved_date IS NOT NULL AND kitchen_id IS NOT NULL
    AND (product IS NULL OR product <> 'Virtual') AND NOT coalesce(member_transfer, false))""") + """
SELECT p.kitchen_id, m.month_end, count(DISTINCT p.deal_id) AS approvals
FROM p JOIN months m ON p.approved_date <= m.month_end AND (p.exit_date IS NULL OR p.exit_date > m.month_end)
GROUP BY 1, 2"""
