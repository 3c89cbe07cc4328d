"""Jobs derived from the fresh metrics: a stand-in recognized feed built from
deals (with the newest revenue months blanked, as the upstream feed delivers
them late), alternative productivity figures, replacement of invalid site
figures, whole-distribution fills, and comment mention extraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.functions.columns import ratio
from rentbook.plans import book, capacity, conform, flows, mart, team
from rentbook.plans.base import Build, inputs, memoized
from rentbook.plans.common import folded, full_join

TERM_FIELDS = ("cw_term_lte_6m", "cw_term_7_12m", "cw_term_13_18m", "cw_term_19_24m", "cw_term_25_36m",
               "cw_term_gt_36m")
RENEWAL_FLOWS = ("renewal_cws", "rrr_usd")
CHURN_COUNTS = ("churns_all", "transfers", "pre_access_churns", "non_live_churns")
CHURN_RATES = ("churn_rate_excl_transfers", "churn_rate_incl_transfers", "pct_pre_access_of_churns",
               "pct_non_live_of_churns", "pct_premature_churns")
STOCKS_OF_VALUE = ("outstanding_tcv_usd", "outstanding_tcv_duration", "pct_occupants_missing_rev")
SITE_COUNTS = ("all_facilities", "live_facilities")


@memoized
def derive_mart(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """A recognized-metrics feed rebuilt from deals, in the feed's layout (one
    monthly, all-team row per market and one region row per month): wins,
    churns, net adds, occupants, units, revenue flows and their rates over the
    previous book, duration, days to move-in, revenue segment shares, 12-month
    retention, team size and contract-length mix; renewals, the breakdown of churns,
    outstanding contract value, revenue age, sites and day-weighted headcount follow.
    Months from the lag window on (the current month and the one before, by default)
    carry no revenue, wins, renewals or churns yet and blank rates, as the upstream
    feed delivers them late."""
    c = inputs(spark, base_dir, cfg).cfg
    args = spark, base_dir, cfg
    with Build(spark, base_dir, [cfg]) as build:
        # What later jobs build on comes first.
        build.store_all({"units": conform.kitchen_universe, "deals": conform.deals_with_rates}, *args)
        build.store_all({"base": conform.deal_base_wide, "book": book.occupants}, *args)
        build.store_all({"wins": flows.closed_wins, "totals": book.gross_rr}, *args)
        part = build.store_all({job.__name__: job for job in (
            flows.closed_wins, flows.churns_strict, book.gross_rr, capacity.status_occupancy, flows.fresh_rr_flows,
            book.prior_book, flows.weighted_duration, flows.days_to_access, book.segment_mix, book.cohort_retention,
            team.roster_headcount, flows.win_mix, book.renewals, book.churn_breakdown, book.outstanding_contract_value,
            book.revenue_age, capacity.footprint, team.fte_headcount)}, *args)
        return build.publish(_feed_rows(part, c))


def _feed_rows(part: dict[str, DataFrame], c: Config) -> DataFrame:
    """The feed's rows from the figures of the jobs, by name."""
    k = ["month_end", "country"]
    parts = {
        "wins": part["closed_wins"],
        "churns": part["churns_strict"].select(*k, F.col("churns_excl_transfers").alias("churns")),
        "occupants": part["gross_rr"].select(*k, F.col("occupants").alias("occupied_kitchens")),
        "units": part["status_occupancy"].select(*k, F.col("total_kitchens").alias("all_kitchens")),
        "flows": part["fresh_rr_flows"].select(*k, "rra_usd", "rrl_usd"),
        "before": part["prior_book"].select(*k, "prior_book_usd"),
        "length": part["weighted_duration"],
        "days": part["days_to_access"].select(*k, "avg_days_cw_to_access"),
        "segments": part["segment_mix"].select(*k, "rr_pct_startups", "rr_pct_independents", "rr_pct_growth", "rr_pct_enterprise"),
        "retention": part["cohort_retention"].select(*k, "cw_ret_12m"),
        "team": part["roster_headcount"].select(*k, "sales_team_size"),
        "terms": part["win_mix"].select(*k, *TERM_FIELDS),
        "renewals": part["renewals"].select(*k, *RENEWAL_FLOWS, "rrr"),
        "breakdown": part["churn_breakdown"].select(*k, *CHURN_COUNTS, *CHURN_RATES),
        "value": part["outstanding_contract_value"].select(*k, *STOCKS_OF_VALUE),
        "age": part["revenue_age"].select(*k, "rr_age_months", "rrl_age_months"),
        "sites": part["footprint"].select(*k, *SITE_COUNTS),
        "reps": part["fte_headcount"].select(*k, "ae_fte"),
    }
    j = folded(parts, k).select(*k, *[F.col(f"{name}__{f.name}").cast(f.dataType).alias(f.name)
                                      for name, p in parts.items() for f in p.schema.fields if f.name not in k])
    j = j.filter(F.col("month_end").between(F.lit(c.spine_start), F.lit(c.spine_end)) & F.col("country").isNotNull())
    late = F.col("month_end") >= F.add_months(F.lit(c.current_month_start), -(c.feed_lag_months - 1))

    def money(x):
        return F.when(late, F.lit(0.0)).otherwise(F.coalesce(F.col(x).cast("double"), F.lit(0.0)))

    def rate(x):
        return F.when(late, F.lit(None).cast("double")).otherwise(x)
    rra = ratio("rra_usd", "prior_book_usd")
    rrl = ratio("rrl_usd", "prior_book_usd")
    region = F.col("country") == c.total_label
    return j.select(
        F.trunc("month_end", "MM").alias("period_start_date"), F.col("month_end").alias("period_end_date"),
        F.lit("monthly").alias("time_granularity"),
        F.when(region, "region").otherwise("country").alias("location_level"),
        F.when(region, F.lit(c.region_label)).otherwise(F.col("country")).alias("location"),
        F.lit("all").alias("team_level"), F.lit(c.region_label).alias("megaregion"),
        money("cws").alias("cws"), money("cws").alias("cws_no_transfer"), money("churns").alias("churns"),
        F.when(late, F.lit(0.0)).otherwise(F.coalesce(F.col("cws"), F.lit(0)) - F.coalesce(F.col("churns"), F.lit(0)))
        .cast("double").alias("net_adds"),
        F.col("occupied_kitchens").cast("double"), F.col("all_kitchens").cast("double"),
        money("rra_usd").alias("rra_usd"), money("rrl_usd").alias("rrl_usd"),
        rate(rra).alias("rra_pct"), rate(rrl).alias("rrl_pct"), rate(rra - rrl).alias("nrra_pct"),
        "cw_duration", F.col("avg_days_cw_to_access").cast("double"),
        rate(F.col("rr_pct_startups")).alias("rev_segment_a"), rate(F.col("rr_pct_independents")).alias("rev_segment_b"),
        rate(F.coalesce(F.col("rr_pct_growth"), F.lit(0.0)) + F.coalesce(F.col("rr_pct_enterprise"), F.lit(0.0)))
        .alias("rev_segment_c"),
        "cw_ret_12m", F.col("sales_team_size").cast("double"),
        *[money(t).alias(t) for t in (*TERM_FIELDS, *RENEWAL_FLOWS, *CHURN_COUNTS)],
        *[rate(F.col(r)).alias(r) for r in ("rrr", *CHURN_RATES, "rrl_age_months")],
        *STOCKS_OF_VALUE, "rr_age_months", *SITE_COUNTS, "ae_fte")


@memoized
def distribution_fill(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Revenue shares of the feed's three customer segments per month and market. Where
    they sum to zero in a month that is not in the future, all three are replaced by
    the fresh shares of the occupied book: start-ups, independents, and the rest."""
    c = inputs(spark, base_dir, cfg).cfg
    k = ["month_end", "country"]
    fresh = book.segment_mix(spark, base_dir, cfg).select(
        *k, F.col("rr_pct_startups").alias("f_a"), F.col("rr_pct_independents").alias("f_b"),
        (F.col("rr_pct_growth") + F.col("rr_pct_enterprise")).alias("f_c"))
    j = mart.mart_slice(spark, base_dir, cfg).select(*k, *mart.REV_SEGMENTS).join(fresh, k, "left")
    fill = (sum(F.col(x) for x in mart.REV_SEGMENTS) == 0) & (F.col("month_end") <= F.lit(c.current_month_end))
    return j.select(*k, fill.alias("filled"), *[F.when(fill, F.col(f)).otherwise(F.col(x)).alias(x)
                                                for x, f in zip(mart.REV_SEGMENTS, ("f_a", "f_b", "f_c"))])


@memoized
def productivity_variants(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Alternative per-rep figures per (month, market): units per producing rep
    and per ramped rep (4 decimals), wins and contract value per employed rep,
    and the feed's wins-per-head rescaled from the feed's team size to the
    day-weighted rep count over the real roster headcount (else the feed's own
    rate)."""
    k = ["month_end", "country"]
    pr = team.producing_reps(spark, base_dir, cfg)
    rh = team.ramped_headcount(spark, base_dir, cfg)
    j = full_join(pr, rh)
    j = (j.join(flows.closed_wins(spark, base_dir, cfg), k, "left")
         .join(flows.contract_value(spark, base_dir, cfg), k, "left")
         .join(team.fte_headcount(spark, base_dir, cfg).select(*k, "ae_fte"), k, "left")
         .join(team.roster_headcount(spark, base_dir, cfg).select(*k, "aes"), k, "left")
         .join(mart.mart_rows(spark, base_dir, cfg).select(*k, F.col("cws").alias("feed_cws"),
                                                           F.col("mart_sales_team_size").alias("feed_team")), k, "left"))
    feed_rate = ratio("feed_cws", "feed_team")
    rescaled = F.coalesce(feed_rate * F.col("ae_fte") / F.when(F.col("aes") > 0, F.col("aes")), feed_rate)
    return j.select(*k, F.round(ratio("ae_kitchens", "producing_aes"), 4).alias("deals_per_producing_rep"),
                    F.round(ratio("ae_kitchens", "ramped_aes"), 4).alias("deals_per_ramped_rep"),
                    ratio("cws", "employed_aes").alias("wins_per_employed_rep"),
                    ratio("tcv_usd", "employed_aes").alias("tcv_per_employed_rep"),
                    feed_rate.alias("feed_cw_per_head"), rescaled.alias("feed_cw_per_rep_rescaled"))


def _site_keys(spark, base_dir, cfg):
    from rentbook.plans.conform import site_types
    return site_types(spark, base_dir, cfg).select("facility_id", "site_name", "site_country",
                                                   F.upper(F.trim("site_name")).alias("_name_key"))


@memoized
def override_invalid(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> DataFrame:
    """Site figures of the recognized feed (matched to sites by trimmed,
    upper-cased name) with invalid values replaced: a negative mean days to
    move-in by the cleaned recomputation from deals (gaps of zero or more),
    and added/net revenue rates whose implied base (revenue over rate) is under
    the configured minimum by the fresh fill (fresh flow over the site's own
    previous book). One row per site, month and metric, flagged when replaced."""
    inp = inputs(spark, base_dir, cfg)
    c = inp.cfg
    from rentbook.plans.sites import own_site_name, site_flow_measures
    feed = inp.table("metrics_mart").filter(
        (F.col("time_granularity") == "monthly") & (F.col("location_level") == "facility"))
    feed = feed.select(F.col("period_end_date").alias("month_end"), F.upper(F.trim(own_site_name(c))).alias("_name_key"),
                       F.col("avg_days_cw_to_access").cast("double").alias("days"),
                       F.col("rra_usd").cast("double").alias("rra_usd"), F.col("rra_pct").cast("double").alias("rra"),
                       F.col("rrl_pct").cast("double").alias("rrl"), F.col("nrra_pct").cast("double").alias("nrra"))
    feed = feed.join(_site_keys(spark, base_dir, cfg), "_name_key", "inner")
    sf = site_flow_measures(spark, base_dir, cfg).select("month_end", "facility_id", F.col("rra_usd").alias("f_rra"),
                                                 F.col("rrl_usd").alias("f_rrl"),
                                                         F.col("avg_days_cw_to_access").alias("clean_days"))
    from rentbook.plans.conform import kitchen_universe
    units = kitchen_universe(spark, base_dir, cfg).select(F.col("kitchen_id").alias("_k"), F.col("facility_id").alias("_f"))
    sb = (book.occupied_book(spark, base_dir, cfg).join(units, F.col("kitchen_id") == F.col("_k"))
          .groupBy(F.last_day(F.add_months("month_end", 1)).alias("month_end"), F.col("_f").alias("facility_id"))
          .agg(F.sum("lf_usd").alias("site_book")))
    j = (feed.join(sf, ["month_end", "facility_id"], "left")
         .join(sb, ["month_end", "facility_id"], "left"))
    bad_base = F.coalesce(ratio("rra_usd", "rra") < c.min_implied_base, F.lit(False))
    fill_rra = ratio("f_rra", "site_book")
    fill_nrra = ratio(F.coalesce(F.col("f_rra"), F.lit(0.0)) - F.coalesce(F.col("f_rrl"), F.lit(0.0)), "site_book")
    bad_days = F.coalesce(F.col("days") < 0, F.lit(False))
    rows = F.array(
        F.struct(F.lit("avg_days_cw_to_access").alias("metric"), F.col("days").alias("feed_value"),
                 F.when(bad_days, F.col("clean_days")).otherwise(F.col("days")).alias("value"), bad_days.alias("replaced")),
        F.struct(F.lit("rra").alias("metric"), F.col("rra").alias("feed_value"),
                 F.when(bad_base, fill_rra).otherwise(F.col("rra")).alias("value"), bad_base.alias("replaced")),
        F.struct(F.lit("nrra").alias("metric"), F.col("nrra").alias("feed_value"),
                 F.when(bad_base, fill_nrra).otherwise(F.col("nrra")).alias("value"), bad_base.alias("replaced")))
    return j.select("month_end", "facility_id", "site_name", F.inline(rows))


# Address mentions in free text: an '@' followed by an e-mail address.
MENTION_PATTERN = r"@([A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,})"


def comment_mentions(comments: DataFrame) -> DataFrame:
    """Per comment: the addresses mentioned in its text merged with its explicit
    mention list (a JSON array; unreadable lists count as empty), lower-cased
    and de-duplicated."""
    from_text = F.regexp_extract_all(F.col("text"), F.lit(MENTION_PATTERN), 1)
    listed = F.coalesce(F.from_json(F.col("mentions_json"), "array<string>"), F.array().cast("array<string>"))
    merged = F.array_distinct(F.transform(F.array_union(from_text, listed), lambda a: F.lower(F.trim(a))))
    return comments.select("comment_id", "metric", "country", "month_end", "author",
                           F.filter(merged, lambda a: a != "").alias("mentions"))


def author_directory(comments: DataFrame) -> DataFrame:
    """One row per author address (lower-cased): the name on their earliest comment
    and their comment count."""
    return (comments.groupBy(F.lower(F.trim("author")).alias("address"))
            .agg(F.min_by("author_name", "created_at").alias("name"), F.count("*").alias("comments")))
