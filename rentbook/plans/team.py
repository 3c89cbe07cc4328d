"""Sales-team metrics: roster headcount, producing and ramped reps, weighted
headcount, rep segments and the per-salesperson monthly table.

The roster and role history are small, fixed-size dimensions; the deal side
is reduced per (month, rep) with one aggregation before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.functions.columns import blank, is_delivery, is_won, not_true, ratio
from rentbook.operators.temporal import expand_from, expand_overlap
from rentbook.operators.totals import with_total
from rentbook.plans.base import inputs, memoized, one_run
from rentbook.plans.book import occupied_book_at
from rentbook.plans.common import by_market, full_join
from rentbook.plans.conform import deal_base_wide, deals_with_rates, flag_columns, kitchen_universe, markets
from rentbook.plans.flows import closed_wins
from rentbook.plans.sql_common import (BOOK_CTE, DEAL_BASE_CTE, FX_CTE, MONTHS_CTE, TOTAL_SQL, UNIVERSE_CTE, as_cte,
                                       rate_co, rates_join, with_sql)

ROLE_CLASSES = ("Delivery", "Manager", "CR")


@memoized
def roster_headcount(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Confirmed sales headcount per market and month end; the total row also
    counts each Cloud Retail manager once."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    r = inp.table("roster").filter(F.col("role_class").isin(*ROLE_CLASSES))
    r = r.withColumn("_s", F.coalesce(F.col("start_date"), F.lit(c.spine_start)))
    ex = expand_from(r, "_s", c)
    rc = F.col("role_class")
    g = by_market(ex, [F.count_if(rc == "Delivery").alias("aes"),
                       F.count_if(rc.isin("Delivery", "Manager")).alias("sales_team_size"),
                       F.count_if(rc == "CR").alias("cr_aes"),
                       F.count_distinct(F.when((rc == "CR") & (F.col("manager") != ""), F.col("manager")))
                       .alias("_cr_mgr"),
                       F.grouping("country").alias("_tot")], c)
    return g.select("month_end", "country", "aes", "sales_team_size", "cr_aes",
                    (F.col("cr_aes") + F.when(F.col("_tot") == 1, F.col("_cr_mgr")).otherwise(0)).alias("cr_team_size"))


@memoized
def producing_reps(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Reps with a strict new-business win per market and month and the units
    they won; the total counts a rep once across markets."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    d = inp.table("deals").filter(flag_columns(c)["strict_new_business"] & ~blank("owner"))
    per_owner = with_total(d.select(F.last_day("won_date").alias("month_end"), "country", "owner", "kitchen_id"),
                           ["month_end", "owner"], "country",
                           [F.count_distinct("kitchen_id").alias("k")], c.total_label)
    return (per_owner.groupBy("month_end", "country")
            .agg(F.count("*").alias("producing_aes"), F.sum("k").alias("ae_kitchens")))


@memoized
def rep_segment(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Tag each AE Delivery or Cloud Retail by their own wins since the segment
    date, else by their manager's team tally (reports plus the manager's own),
    else Unknown."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    own = (inp.table("deals")
           .filter(is_won("stage") & (F.col("won_date") >= F.lit(c.segment_since)) & not_true("transfer_cw"))
           .groupBy(F.col("closer_id").alias("ae_id"))
           .agg(F.min("closer").alias("closer_name"),
                F.count_if(F.col("kitchen_type") == "CloudRetail").alias("cr_cws"),
                F.count_if(F.col("product") == "Delivery").alias("delivery_cws")))
    aes = (inp.table("user_history").filter(F.col("role") == "AE").groupBy(F.col("rep_id").alias("ae_id"))
           .agg(F.min("name").alias("name"), F.min("country").alias("country"), F.min("manager_id").alias("manager_id")))
    team = (aes.join(own, "ae_id", "left").groupBy("manager_id")
            .agg(F.sum(F.coalesce("delivery_cws", F.lit(0))).alias("t_dl"), F.sum(F.coalesce("cr_cws", F.lit(0))).alias("t_cr")))
    mo = own.select(F.col("ae_id").alias("manager_id"), F.col("delivery_cws").alias("m_dl"), F.col("cr_cws").alias("m_cr"))
    team = team.join(mo, "manager_id", "left").select(
        "manager_id", (F.col("t_dl") + F.coalesce("m_dl", F.lit(0))).alias("dl"),
        (F.col("t_cr") + F.coalesce("m_cr", F.lit(0))).alias("cr"))
    team = team.filter(F.col("dl") + F.col("cr") > 0).select(
        "manager_id", F.when(F.col("dl") >= F.col("cr"), "Delivery").otherwise("Cloud Retail").alias("mgr_segment"))
    j = aes.join(own, "ae_id", "left").join(team, "manager_id", "left")
    has_own = F.col("delivery_cws").isNotNull()
    own_seg = F.when(has_own, F.when(F.col("delivery_cws") >= F.col("cr_cws"), "Delivery").otherwise("Cloud Retail"))
    return j.select(
        "ae_id", F.coalesce("closer_name", "name").alias("ae_name"), "country",
        F.coalesce(own_seg, F.col("mgr_segment"), F.lit("Unknown")).alias("segment"),
        F.when(has_own, "deal_tag").when(F.col("mgr_segment").isNotNull(), "manager_team_tag")
        .otherwise("unclassified").alias("segment_source"),
        F.coalesce("delivery_cws", F.lit(0)).alias("delivery_cws"), F.coalesce("cr_cws", F.lit(0)).alias("cr_cws"),
        ((F.coalesce("delivery_cws", F.lit(0)) > 0) & (F.coalesce("cr_cws", F.lit(0)) > 0)).alias("is_mixed"))


@one_run
def write_rep_segment(spark: SparkSession, base_dir: str, path: str, cfg: Config | None = None) -> None:
    """Replace the AE segment table at ``path``."""
    from rentbook.sources.tables import write_version
    write_version(rep_segment(spark, base_dir, cfg), path)


@memoized
def ramped_headcount(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Non-virtual Delivery AEs employed on any day of each month, and how many
    are past their ramp date, per market."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    seg = rep_segment(spark, base_dir, cfg).filter(F.col("segment") == "Delivery").select(F.col("ae_id").alias("rep_id"))
    mk = markets(spark, base_dir, cfg).select(F.lower("country").alias("_lc"), F.col("country").alias("market"))
    u = (inp.table("user_history").filter(F.col("role") == "AE").join(seg, "rep_id", "left_semi")
         .join(F.broadcast(mk), F.lower(F.trim("country")) == F.col("_lc"), "inner"))
    ex = expand_overlap(u, "role_start_date", "role_end_date", c, spine_start=c.ramp_start, spine_end=c.ramp_end)
    real = not_true("is_virtual_dedicated")
    g = with_total(ex.select("month_end", F.col("market").alias("country"), "rep_id", real.alias("real"),
                             (real & (F.col("ramp_date") <= F.col("month_end"))).alias("ramped")),
                   ["month_end"], "country",
                   [F.count_distinct(F.when(F.col("real"), F.col("rep_id"))).alias("employed_aes"),
                    F.count_distinct(F.when(F.col("ramped"), F.col("rep_id"))).alias("ramped_aes")], c.total_label)
    return g


@memoized
def fte_headcount(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Headcount weighted by days in role per month (team, AEs, SDRs) and wins per weighted AE."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    ex = expand_overlap(inp.table("user_history"), "role_start_date", "role_end_date", c)
    first = F.trunc("month_end", "MM")
    last = F.least(F.coalesce(F.col("role_end_date"), F.col("month_end")), F.col("month_end"))
    days = F.datediff(last, F.greatest(F.col("role_start_date"), first)) + 1
    wgt = days / F.dayofmonth("month_end")
    x = ex.select("month_end", "country", "role", wgt.alias("w"))
    g = by_market(x, [F.sum("w").alias("team_fte"), F.sum(F.when(F.col("role") == "AE", F.col("w")).otherwise(0.0)).alias("ae_fte"),
                      F.sum(F.when(F.col("role") == "SDR", F.col("w")).otherwise(0.0)).alias("sdr_fte")], c)
    cw = closed_wins(spark, base_dir, cfg)
    j = g.join(cw, ["month_end", "country"], "left")
    return j.select("month_end", "country", "team_fte", "ae_fte", "sdr_fte",
                    ratio("cws", "ae_fte").alias("ae_cw_per_fte"))


def _rep_losses(spark, base_dir, cfg) -> DataFrame:
    """Move-in revenue lost per month, market and closer, whatever the deal's stage."""
    return (deal_base_wide(spark, base_dir, cfg)
            .filter(F.col("churn_date").isNotNull() & not_true("is_pre_access_churn") & ~blank("closer"))
            .groupBy(F.col("churn_month").alias("month_end"), "country", F.col("closer").alias("ae"))
            .agg(F.sum("lf_usd").alias("xrrl_usd")))


def _rep_books(spark, base_dir, cfg, losses: DataFrame) -> DataFrame:
    """Each closer's occupied book at the month end before every month with a loss,
    keyed by the month of the loss."""
    need = losses.select(F.last_day(F.add_months("month_end", -1)).alias("m"))
    return (occupied_book_at(spark, base_dir, cfg, need, ("deal_id", "country", "closer", "lf_usd"))
            .filter(~blank("closer"))
            .groupBy(F.last_day(F.add_months("month_end", 1)).alias("_nm"), F.col("country").alias("_bc"),
                     F.col("closer").alias("_ba")).agg(F.sum("lf_usd").alias("ae_book_usd")))


def _with_rep_books(rows: DataFrame, books: DataFrame) -> DataFrame:
    return rows.join(books, (F.col("month_end") == F.col("_nm")) & F.col("country").eqNullSafe(F.col("_bc"))
                     & (F.col("ae") == F.col("_ba")), "left")


@memoized
def rep_cohort_churn(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Revenue lost after move-in per closing rep and month, as a share of that rep's
    own occupied book at the previous month end."""
    lost = _rep_losses(spark, base_dir, cfg)
    return _with_rep_books(lost, _rep_books(spark, base_dir, cfg, lost)).select(
        "month_end", "country", "ae", "xrrl_usd", "ae_book_usd", ratio("xrrl_usd", "ae_book_usd").alias("xrrl_pct"))


# Kinds of units that the virtual line approves, left out of a rep's approvals.
VIRTUAL_KITCHEN_TYPES = ("Virtual", "CloudRetail", "Virtual; CloudRetail")


@memoized
def rep_productivity_table(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """The per-salesperson monthly table: won units and contract value by closer,
    approvals by current owner, lost move-in revenue by closer, and that loss
    over the closer's own book at the previous month end."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    fee = F.coalesce(F.col("monthly_fee").cast("double"), F.lit(0.0))
    won = deals_with_rates(spark, base_dir, cfg).filter(is_delivery("product") & is_won("stage") & ~blank("closer"))
    cw = (won.filter(F.col("won_date").isNotNull() & not_true("member_transfer"))
          .groupBy(F.last_day("won_date").alias("month_end"), "country", F.col("closer").alias("ae"))
          .agg(F.count("*").alias("cw_kitchens"),
               F.sum(fee * F.col("rate_country_only")
                     * F.least(F.coalesce(F.col("term_months"), F.lit(0)), F.lit(c.rep_term_clip))).alias("tcv_usd")))
    ap = (inp.table("deals")
          .filter(F.col("stage").isin("Approved", "Closed Won") & F.col("approved_date").isNotNull()
                  & ~F.coalesce(F.col("kitchen_type"), F.lit("")).isin(*VIRTUAL_KITCHEN_TYPES)
                  & (F.coalesce(F.col("transfer_status"), F.lit("")) != "Member Transfer") & ~blank("owner"))
          .groupBy(F.last_day("approved_date").alias("month_end"), "country", F.col("owner").alias("ae"))
          .agg(F.count("*").alias("approved_deals")))
    lost = _rep_losses(spark, base_dir, cfg)
    keys = ("month_end", "country", "ae")
    j = _with_rep_books(full_join(full_join(cw, ap, keys), lost, keys), _rep_books(spark, base_dir, cfg, lost))
    z = F.lit(0)
    return j.select("month_end", "country", "ae", F.coalesce("cw_kitchens", z).alias("cw_kitchens"),
                    F.coalesce("tcv_usd", F.lit(0.0)).alias("tcv_usd"),
                    F.coalesce("approved_deals", z).alias("approved_deals"),
                    F.coalesce("xrrl_usd", F.lit(0.0)).alias("xrrl_usd"),
                    ratio(F.coalesce("xrrl_usd", F.lit(0.0)), "ae_book_usd").alias("xrrl_pct"), "ae_book_usd")


@one_run
def write_rep_productivity_table(spark: SparkSession, base_dir: str, path: str, cfg: Config | None = None) -> None:
    """Replace the rep table at ``path`` as a whole."""
    from rentbook.sources.tables import write_version
    write_version(rep_productivity_table(spark, base_dir, cfg), path)


# Reference SQL (DuckDB, views named after the input tables).

ROSTER_HEADCOUNT_SQL = with_sql(MONTHS_CTE) + f"""
SELECT m.month_end, {TOTAL_SQL.replace('grouping(country)', 'grouping(r.country)').replace('ELSE country', 'ELSE r.country')},
  count(*) FILTER (WHERE role_class = 'Delivery') AS aes,
  count(*) FILTER (WHERE role_class IN ('Delivery', 'Manager')) AS sales_team_size,
  count(*) FILTER (WHERE role_class = 'CR') AS cr_aes,
  count(*) FILTER (WHERE role_class = 'CR')
    + CASE WHEN grouping(r.country) = 1 THEN count(DISTINCT CASE WHEN role_class = 'CR' THEN nullif(manager, '') END)
           ELSE 0 END AS cr_team_size
FROM roster r JOIN months m ON r.start_date IS NULL OR r.start_date <= m.month_end
WHERE role_class IN ('Delivery', 'Manager', 'CR')
GROUP BY GROUPING SETS ((m.month_end, r.country), (m.month_end))"""

STRICT_SQL = """coalesce(lower(trim(stage)) = 'closed won', false) AND won_date IS NOT NULL
  AND coalesce(deal_type = 'New', false) AND coalesce(product = 'Delivery', false) AND kitchen_id IS NOT NULL
  AND NOT coalesce(member_transfer, false) AND NOT coalesce(churn_transfer, false)
  AND NOT coalesce(transfer_cw, false) AND NOT coalesce(member_transfer_exclusion, false)"""

PRODUCING_REPS_SQL = f"""
WITH d AS (SELECT last_day(won_date) AS m, country, owner, kitchen_id FROM deals
           WHERE {STRICT_SQL} AND owner IS NOT NULL AND trim(owner) <> ''),
po AS (SELECT m, country, owner, count(DISTINCT kitchen_id) AS k FROM d GROUP BY 1, 2, 3
       UNION ALL
       SELECT m, 'TOTAL', owner, count(DISTINCT kitchen_id) FROM d GROUP BY 1, 3)
SELECT m AS month_end, country, count(*) AS producing_aes, sum(k) AS ae_kitchens FROM po GROUP BY 1, 2"""

REP_SEGMENT_SQL = """
WITH own AS (
  SELECT closer_id AS ae_id, min(closer) AS nm, count(*) FILTER (WHERE kitchen_type = 'CloudRetail') AS cr,
    count(*) FILTER (WHERE product = 'Delivery') AS dl
  FROM deals WHERE coalesce(lower(trim(stage)) = 'closed won', false) AND won_date >= DATE '2024-01-01'
    AND NOT coalesce(transfer_cw, false) GROUP BY 1),
aes AS (SELECT rep_id AS ae_id, min(name) AS name, min(country) AS country, min(manager_id) AS manager_id
        FROM user_history WHERE role = 'AE' GROUP BY 1),
team AS (SELECT a.manager_id, sum(coalesce(o.dl, 0)) AS tdl, sum(coalesce(o.cr, 0)) AS tcr
         FROM aes a LEFT JOIN own o ON o.ae_id = a.ae_id GROUP BY 1),
ml AS (SELECT t.manager_id, CASE WHEN t.tdl + coalesce(m.dl, 0) >= t.tcr + coalesce(m.cr, 0)
                                 THEN 'Delivery' ELSE 'Cloud Retail' END AS seg
       FROM team t LEFT JOIN own m ON m.ae_id = t.manager_id
       WHERE t.tdl + coalesce(m.dl, 0) + t.tcr + coalesce(m.cr, 0) > 0)
SELECT a.ae_id, coalesce(o.nm, a.name) AS ae_name, a.country,
  coalesce(CASE WHEN o.ae_id IS NOT NULL THEN CASE WHEN o.dl >= o.cr THEN 'Delivery' ELSE 'Cloud Retail' END END,
           ml.seg, 'Unknown') AS segment,
  CASE WHEN o.ae_id IS NOT NULL THEN 'deal_tag' WHEN ml.seg IS NOT NULL THEN 'manager_team_tag'
       ELSE 'unclassified' END AS segment_source,
  coalesce(o.dl, 0) AS delivery_cws, coalesce(o.cr, 0) AS cr_cws,
  coalesce(o.dl, 0) > 0 AND coalesce(o.cr, 0) > 0 AS is_mixed
FROM aes a LEFT JOIN own o ON o.ae_id = a.ae_id LEFT JOIN ml ON ml.manager_id = a.manager_id"""

RAMPED_HEADCOUNT_SQL = with_sql(as_cte("seg", REP_SEGMENT_SQL), """rm AS (
  SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
  FROM generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) t(d))""", """u AS (
  SELECT rm.month_end, c.country, h.rep_id, NOT coalesce(h.is_virtual_dedicated, false) AS rl,
    NOT coalesce(h.is_virtual_dedicated, false) AND h.ramp_date <= rm.month_end AS rp
  FROM user_history h JOIN countries c ON lower(trim(h.country)) = lower(c.country)
  JOIN rm ON h.role_start_date <= rm.month_end
    AND (h.role_end_date IS NULL OR h.role_end_date >= CAST(date_trunc('month', rm.month_end) AS DATE))
  WHERE h.role = 'AE' AND h.rep_id IN (SELECT ae_id FROM seg WHERE segment = 'Delivery'))""") + f"""
SELECT month_end, {TOTAL_SQL}, count(DISTINCT rep_id) FILTER (WHERE rl) AS employed_aes,
  count(DISTINCT rep_id) FILTER (WHERE rp) AS ramped_aes
FROM u GROUP BY GROUPING SETS ((month_end, country), (month_end))"""


def _fte_sql() -> str:
    from rentbook.plans.flows import CLOSED_WINS_SQL
    return with_sql(MONTHS_CTE, as_cte("cw", CLOSED_WINS_SQL), f"""f AS (
  SELECT m.month_end, {TOTAL_SQL.replace('grouping(country)', 'grouping(h.country)').replace('ELSE country', 'ELSE h.country')},
    sum(w) AS team_fte, coalesce(sum(w) FILTER (WHERE role = 'AE'), 0) AS ae_fte,
    coalesce(sum(w) FILTER (WHERE role = 'SDR'), 0) AS sdr_fte
  FROM (SELECT h.*, m.month_end,
          CAST(date_diff('day', greatest(h.role_start_date, CAST(date_trunc('month', m.month_end) AS DATE)),
                         least(coalesce(h.role_end_date, m.month_end), m.month_end)) + 1 AS DOUBLE)
            / day(m.month_end) AS w
        FROM user_history h JOIN months m ON h.role_start_date <= m.month_end
          AND (h.role_end_date IS NULL OR h.role_end_date >= CAST(date_trunc('month', m.month_end) AS DATE))) h
  JOIN months m ON m.month_end = h.month_end
  GROUP BY GROUPING SETS ((m.month_end, h.country), (m.month_end)))""") + """
SELECT f.*, cw.cws / nullif(f.ae_fte, 0) AS ae_cw_per_fte
FROM f LEFT JOIN cw ON cw.month_end = f.month_end AND cw.country = f.country"""


FTE_HEADCOUNT_SQL = _fte_sql()

REP_BOOK_CTE = """xl AS (
  SELECT churn_month AS month_end, country, closer AS ae, sum(lf_usd) AS xrrl_usd
  FROM db WHERE trim(closer) <> '' AND churn_date IS NOT NULL AND NOT coalesce(is_pre_access_churn, false)
  GROUP BY 1, 2, 3)""", """rbk_c AS (
  SELECT n.month_end, d.country, d.closer, d.lf_usd, row_number() OVER (PARTITION BY n.month_end, d.kitchen_id
      ORDER BY d.access_date DESC, d.won_date DESC NULLS LAST, d.deal_id DESC) AS rn
  FROM (SELECT DISTINCT month_end, last_day(month_end - INTERVAL 1 MONTH) AS m FROM xl) n
  JOIN bk_d d ON d.access_date <= n.m AND (d.churn_date IS NULL OR d.churn_date > n.m))""", """bk AS (
  SELECT month_end, country, closer AS ae, sum(lf_usd) AS book FROM rbk_c
  WHERE rn = 1 AND trim(closer) <> '' GROUP BY 1, 2, 3)"""

REP_COHORT_CHURN_SQL = with_sql(DEAL_BASE_CTE, BOOK_CTE, *REP_BOOK_CTE) + """
SELECT xl.*, bk.book AS ae_book_usd, xl.xrrl_usd / nullif(bk.book, 0) AS xrrl_pct
FROM xl LEFT JOIN bk ON bk.month_end = xl.month_end AND bk.country IS NOT DISTINCT FROM xl.country AND bk.ae = xl.ae"""

REP_PRODUCTIVITY_TABLE_SQL = with_sql(DEAL_BASE_CTE, BOOK_CTE, *REP_BOOK_CTE, f"""cw AS (
  SELECT last_day(won_date) AS month_end, d.country, closer AS ae, count(DISTINCT deal_id) AS cw_kitchens,
    sum(coalesce(CAST(monthly_fee AS DOUBLE), 0) * {rate_co('x')} * least(coalesce(term_months, 0), 120)) AS tcv_usd
  FROM deals d {rates_join('x', 'd.currency_code', 'd.country', 'd.won_date')}
  WHERE (product IS NULL OR product = 'Delivery') AND lower(trim(stage)) = 'closed won'
    AND trim(closer) <> '' AND won_date IS NOT NULL AND NOT coalesce(member_transfer, false) GROUP BY 1, 2, 3)""", """ap AS (
  SELECT last_day(approved_date) AS month_end, country, owner AS ae, count(DISTINCT deal_id) AS approved_deals
  FROM deals WHERE stage IN ('Approved', 'Closed Won') AND approved_date IS NOT NULL
    AND coalesce(kitchen_type, '') NOT IN ('Virtual', 'CloudRetail', 'Virtual; CloudRetail')
    AND coalesce(transfer_status, '') <> 'Member Transfer' AND trim(owner) <> '' GROUP BY 1, 2, 3)""", """k AS (
  SELECT month_end, country, ae FROM cw UNION SELECT month_end, country, ae FROM ap
  UNION SELECT month_end, country, ae FROM xl)""") + """
SELECT k.month_end, k.country, k.ae, coalesce(cw.cw_kitchens, 0) AS cw_kitchens, coalesce(cw.tcv_usd, 0) AS tcv_usd,
  coalesce(ap.approved_deals, 0) AS approved_deals, coalesce(xl.xrrl_usd, 0) AS xrrl_usd,
  coalesce(xl.xrrl_usd, 0) / nullif(bk.book, 0) AS xrrl_pct, bk.book AS ae_book_usd
FROM k
LEFT JOIN cw ON cw.month_end = k.month_end AND cw.country IS NOT DISTINCT FROM k.country AND cw.ae = k.ae
LEFT JOIN ap ON ap.month_end = k.month_end AND ap.country IS NOT DISTINCT FROM k.country AND ap.ae = k.ae
LEFT JOIN xl ON xl.month_end = k.month_end AND xl.country IS NOT DISTINCT FROM k.country AND xl.ae = k.ae
LEFT JOIN bk ON bk.month_end = k.month_end AND bk.country IS NOT DISTINCT FROM k.country
  AND bk.ae = k.ae"""
