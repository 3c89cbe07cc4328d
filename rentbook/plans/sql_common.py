"""Shared building blocks of the DuckDB reference SQL used to test the jobs.

Each job module keeps, next to its code, a top-level ``*_SQL`` constant that
states in plain SQL (over views named after the input tables) what the job
returns. The SQL uses naive range joins instead of the month expansions of the
Spark plans, so it checks them independently.
"""

MONTHS_CTE = """months AS (
  SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
  FROM generate_series(DATE '2020-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(d))"""

FX_CTE = """fx_r AS (
  SELECT currency_code, CAST(substr(month, 1, 10) AS DATE) AS ms,
         max(CAST(exchange_rate_usd AS DOUBLE)) AS rate
  FROM fx_rates WHERE TRY_CAST(substr(month, 1, 10) AS DATE) IS NOT NULL
  GROUP BY 1, 2),
fx_n AS (SELECT currency_code, arg_max(rate, ms) AS newest FROM fx_r GROUP BY 1)"""


def rates_join(alias: str, currency: str, country: str, date: str) -> str:
    """LEFT JOINs giving {alias}_cf, {alias}_co, {alias}_cs rate expressions' inputs."""
    return f"""
LEFT JOIN countries {alias}_c ON {alias}_c.country = {country}
LEFT JOIN fx_r {alias}_ro ON {alias}_ro.currency_code = {currency}
     AND {alias}_ro.ms = CAST(date_trunc('month', {date}) AS DATE)
LEFT JOIN fx_n {alias}_no ON {alias}_no.currency_code = {currency}
LEFT JOIN fx_r {alias}_rc ON {alias}_rc.currency_code = {alias}_c.currency_code
     AND {alias}_rc.ms = CAST(date_trunc('month', {date}) AS DATE)
LEFT JOIN fx_n {alias}_nc ON {alias}_nc.currency_code = {alias}_c.currency_code"""


def rate_cf(a: str) -> str:
    return f"coalesce({a}_ro.rate, {a}_no.newest, {a}_rc.rate, {a}_nc.newest, 1.0)"


def rate_co(a: str) -> str:
    return f"coalesce({a}_rc.rate, {a}_nc.newest, 1.0)"


def rate_cs(a: str) -> str:
    return f"coalesce({a}_rc.rate, {a}_nc.newest)"


UNIVERSE_CTE = """site_bp AS (
  SELECT facility_id, bool_or(coalesce(upper(trim(facility_type)) = 'BP', false)) AS is_bp,
         min(go_live_date) AS site_go_live
  FROM facilities GROUP BY facility_id),
ku AS (
  SELECT k.kitchen_id, k.facility_id, k.country, k.status, k.size_sqm, k.created_date, s.is_bp
  FROM kitchens k JOIN site_bp s ON s.facility_id = k.facility_id
  WHERE starts_with(trim(k.kitchen_name), 'K') AND k.status IS NOT NULL AND trim(k.status) <> ''
    AND NOT coalesce(k.is_retired, false)
    AND k.country IN (SELECT country FROM countries))"""

DB_ONLY = """db AS (
  SELECT d.*, coalesce(lower(trim(d.stage)) = 'closed won', false) AS won,
         coalesce(CAST(d.monthly_fee AS DOUBLE), 0) * """ + rate_cf("x") + """ AS lf_usd,
         last_day(d.won_date) AS win_month, last_day(d.access_date) AS access_month,
         last_day(d.churn_date) AS churn_month
  FROM deals d""" + rates_join("x", "d.currency_code", "d.country", "d.won_date") + """
  WHERE (d.product IS NULL OR d.product = 'Delivery')
    AND d.kitchen_id IN (SELECT kitchen_id FROM ku WHERE NOT is_bp))"""

DEAL_BASE_CTE = FX_CTE + ",\n" + UNIVERSE_CTE + ",\n" + DB_ONLY

# Occupied book: one kept deal per (month end, unit) among won Delivery deals with
# access <= m < churn; all deals without a unit share one unit.
BOOK_ONLY = """bk_d AS (
  SELECT d.*, coalesce(CAST(d.monthly_fee AS DOUBLE), 0) * """ + rate_cf("x") + """ AS lf_usd,
         """ + rate_cf("x") + """ AS rate
  FROM deals d""" + rates_join("x", "d.currency_code", "d.country", "d.won_date") + """
  WHERE (d.product IS NULL OR d.product = 'Delivery')
    AND coalesce(lower(trim(d.stage)) = 'closed won', false) AND d.access_date IS NOT NULL),
bk_c AS (
  SELECT m.month_end, d.*,
         row_number() OVER (PARTITION BY m.month_end, d.kitchen_id
                            ORDER BY d.access_date DESC, d.won_date DESC NULLS LAST, d.deal_id DESC) AS rn
  FROM months m JOIN bk_d d ON d.access_date <= m.month_end
   AND (d.churn_date IS NULL OR d.churn_date > m.month_end)),
book AS (SELECT * EXCLUDE (rn) FROM bk_c WHERE rn = 1)"""

BOOK_CTE = FX_CTE + ",\n" + MONTHS_CTE + ",\n" + BOOK_ONLY

TOTAL_SQL = "CASE WHEN grouping(country) = 1 THEN 'TOTAL' ELSE country END AS country"

# Book of the previous month end, keyed by the following month.
PRIOR_BOOK_CTE = """pb AS (
  SELECT last_day(month_end + INTERVAL 1 MONTH) AS month_end, """ + TOTAL_SQL + """,
    sum(lf_usd) AS pbook, count(*) AS pocc
  FROM book GROUP BY GROUPING SETS ((month_end, country), (month_end)))"""


def with_sql(*ctes: str) -> str:
    """WITH clause of the given CTE texts; a text repeated inside a bundle appears once."""
    parts, seen = [], set()
    for c in ctes:
        for piece in _split(c):
            if piece not in seen:
                seen.add(piece)
                parts.append(piece)
    return "WITH " + ",\n".join(parts) + "\n"


def _split(bundle: str) -> list[str]:
    """Top-level CTE definitions of a bundle (split at commas outside parentheses)."""
    out, depth, start = [], 0, 0
    for i, ch in enumerate(bundle):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            out.append(bundle[start:i].strip())
            start = i + 1
    out.append(bundle[start:].strip())
    return [p for p in out if p]


def as_cte(name: str, sql: str) -> str:
    """Turn a full ``WITH ... SELECT ...`` statement into CTE text ending in
    ``name AS (SELECT ...)``, so one query's SQL can feed another's."""
    s = sql.strip()
    if not s.startswith("WITH "):
        return f"{name} AS ({s})"
    body = s[5:]
    depth, cut = 0, -1
    for i, ch in enumerate(body):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif depth == 0 and body.startswith("\nSELECT ", i):
            cut = i
    head, sel = body[:cut], body[cut + 1:]
    return head.rstrip().rstrip(",") + ",\n" + f"{name} AS ({sel})"
