from datetime import date

import pytest
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.plans import book
from tests.compare import assert_matches

MK = ["month_end", "country"]
CASES = ["gross_rr", "net_rr", "revenue_churn_rate", "renewals", "outstanding_contract_value",
         "revenue_age", "segment_mix", "churn_breakdown", "cohort_retention"]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, name):
    sql = getattr(book, name.upper() + "_SQL")
    assert_matches(getattr(book, name)(spark, sf001), sql, sf001, MK)


def deals(spark, rows):
    return spark.createDataFrame(rows, "deal_id long, kitchen_id long, access_date date, won_date date, churn_date date")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]


def test_deals_of_the_kept_occupants_are_not_broadcast(spark):
    d = deals(spark, [(1, None, date(2024, 1, 5), None, None)])
    candidates = d.select("kitchen_id", book._order().alias("_order"), F.lit(date(2024, 1, 31)).alias("month_end"))
    kept = book._kept(candidates, d)
    assert [r.deal_id for r in kept.collect()] == [1]
    assert "SortMergeJoin" in plan(kept) and "BroadcastHashJoin" not in plan(kept)


def test_a_unit_has_one_occupant_a_month_and_deals_are_shuffled_once(spark):
    cfg = Config(spine_start=date(2020, 1, 31), spine_end=date(2024, 6, 30))
    d = deals(spark, [(1, 7, date(2019, 3, 1), None, None),                          # interrupted by the next two
                      (2, 7, date(2020, 3, 31), None, date(2020, 5, 1)),
                      (3, 7, date(2022, 8, 1), date(2022, 7, 1), date(2024, 6, 30)),  # over a border of the bit columns
                      (4, 7, date(2022, 8, 1), None, date(2024, 5, 31)),              # same move-in, no win: loses
                      (5, 8, date(2024, 6, 30), None, None), (6, 8, date(2024, 7, 1), None, None),
                      (9, 8, date(2020, 1, 1), None, date(2020, 1, 31))])
    got = book._kept_by_unit(d, cfg)
    months = {}
    for r in got.collect():
        months.setdefault(r.deal_id, []).append((r.month_end.year - 2020) * 12 + r.month_end.month)
    assert {k: sorted(v) for k, v in months.items()} == {
        1: [1, 2, *range(5, 32), 54], 2: [3, 4], 3: list(range(32, 54)), 5: [54]}
    assert plan(got).count("Exchange hashpartitioning") == 1 and plan(got).index("Generate") < plan(got).index("Exchange")
