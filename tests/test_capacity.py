import re

import pytest

from rentbook.plans import book, capacity, mart
from tests.compare import assert_matches

MK = ["month_end", "country"]
CASES = [("declared_capacity", MK), ("status_occupancy", MK), ("space_metrics", MK),
         ("net_sold_rate", ["month_end", "facility_id"]), ("non_live_sold_rate", MK),
         ("live_status_snapshot", MK), ("live_status_history", MK), ("vacant_approved_history", MK),
         ("live_sold_rates", MK), ("footprint", MK)]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, keys):
    sql = getattr(capacity, name.upper() + "_SQL")
    assert_matches(getattr(capacity, name)(spark, sf001), sql, sf001, keys)


@pytest.mark.parametrize("job,key", [
    (capacity.live_status_snapshot, "_ok"), (capacity.non_live_sold_rate, "_ak"), (capacity.live_status_history, "_cd"),
    (mart.true_sold_rate, "_pk"), (book.net_rr, "deal_id"), (book.outstanding_contract_value, "_s_deal")])
def test_what_grows_with_the_deals_is_not_broadcast(spark, sf001, job, key):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert any(key in line and "strategy=merge" in line for line in plan.splitlines() if "Join" in line)


def test_contract_ranges_move_before_they_are_repeated_by_month(spark, sf001):
    plan = capacity.contract_unit_months(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
    repeated = next(i for i, line in enumerate(plan) if "Generate explode(sequence" in line)
    assert not any("Exchange" in line for line in plan[:repeated])


@pytest.mark.parametrize("job", [
    capacity.space_metrics, capacity.net_sold_rate, capacity.non_live_sold_rate, capacity.live_status_snapshot, mart.true_sold_rate,
    book.net_rr, book.outstanding_contract_value])
def test_rows_repeated_by_month_are_not_joined(spark, sf001, job):
    """Every join keyed by unit or deal comes before the rows are repeated by month."""
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [line for line in plan if line.lstrip(" :+-").startswith("Join ")]
    assert joins and not any(re.search("(kitchen|deal)_id|_[po]k#", line) and re.search(r"(month_end|_[po]m)#\d+ = ", line) for line in joins)


def test_rows_repeated_by_month_stay_in_all_partitions(spark, sf001):
    """Partitions that are small before the repetition are not merged, or one task would sort the months of many."""
    plan = capacity.contract_unit_months(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan
