"""Currency conversion with the fallback chains the metric jobs use.

Rates are keyed by (currency, month). For an amount at a month the chains are:
  currency_first   own currency at the month, own currency's newest rate,
                   market currency at the month, market currency's newest, 1
  country_only     market currency at the month, its newest, 1
  country_strict   market currency at the month, its newest, else NULL
"Newest" is the rate of the latest month on file for that currency, not an
as-of rate.

The rate table is folded into one row per currency holding a month -> rate
map and the newest rate, and into one row per market holding its currency's
map. Both are bounded by the number of currencies and markets (they do not
grow with the deals), so they are broadcast after a row-count check, and a
conversion is two map-side hash joins plus a map lookup, with no shuffle of
the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentbook.operators.joins import broadcast_checked
from rentbook.sources.tables import month_from_text

POLICIES = ("currency_first", "country_only", "country_strict")


def monthly_rates(fx_rates: DataFrame) -> DataFrame:
    """(currency_code, month_start, rate): text months parsed, repeated rows collapsed."""
    return (fx_rates.select("currency_code", month_from_text("month").alias("month_start"),
                            F.col("exchange_rate_usd").cast("double").alias("rate"))
            .filter(F.col("currency_code").isNotNull() & F.col("month_start").isNotNull()
                    & F.col("rate").isNotNull())
            .groupBy("currency_code", "month_start").agg(F.max("rate").alias("rate")))


def currency_lookup(rates: DataFrame) -> DataFrame:
    """One row per currency: ``rates`` (month start -> rate) and ``newest``."""
    return rates.groupBy("currency_code").agg(
        F.map_from_entries(F.collect_list(F.struct("month_start", "rate"))).alias("rates"),
        F.max_by("rate", "month_start").alias("newest"))


def market_lookup(countries: DataFrame, currencies: DataFrame) -> DataFrame:
    """One row per market: its currency's month map and newest rate (NULL when none)."""
    c = countries.select("country", "currency_code").dropDuplicates(["country"])
    return (c.join(currencies, "currency_code", "left")
            .select("country", F.col("rates").alias("m_rates"), F.col("newest").alias("m_newest")))


class FxTables:
    """The two broadcast lookups of one run."""

    def __init__(self, fx_rates: DataFrame, countries: DataFrame, max_rows: int):
        # One row per currency (at most the rate table's rows) and one per market
        # (at most the market table's rows): the source tables' counts bound them.
        cur = currency_lookup(monthly_rates(fx_rates))
        self.currencies = broadcast_checked(
            cur.select(F.col("currency_code").alias("_fx_cc"), F.col("rates").alias("o_rates"),
                       F.col("newest").alias("o_newest")), max_rows, bound_by=fx_rates)
        self.markets = broadcast_checked(
            market_lookup(countries, cur).withColumnRenamed("country", "_fx_ct"), max_rows, bound_by=countries)


def with_rates(df: DataFrame, fx: FxTables, currency_col: str | None, country_col: str,
               date_col, policies: dict[str, str]) -> DataFrame:
    """Add one rate column per entry of ``policies`` (output name -> policy), looked
    up at the month of ``date_col``. ``currency_col`` is needed by currency_first."""
    month = F.trunc(date_col if isinstance(date_col, Column) else F.col(date_col), "MM")
    out = df.join(fx.markets, F.col(country_col) == F.col("_fx_ct"), "left")
    need_own = "currency_first" in policies.values()
    if need_own:
        out = out.join(fx.currencies, F.col(currency_col) == F.col("_fx_cc"), "left")
    m_at = F.try_element_at(F.col("m_rates"), month)
    country = F.coalesce(m_at, F.col("m_newest"))
    cols = {}
    for name, policy in policies.items():
        if policy == "currency_first":
            own = F.coalesce(F.try_element_at(F.col("o_rates"), month), F.col("o_newest"))
            cols[name] = F.coalesce(own, country, F.lit(1.0))
        elif policy == "country_only":
            cols[name] = F.coalesce(country, F.lit(1.0))
        elif policy == "country_strict":
            cols[name] = country
        else:
            raise ValueError(f"unknown rate policy {policy!r}")
    drop = ["_fx_ct", "m_rates", "m_newest"] + (["_fx_cc", "o_rates", "o_newest"] if need_own else [])
    return out.withColumns(cols).drop(*drop)
