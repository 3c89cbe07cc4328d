import pytest

from rentbook.plans import conform
from tests.compare import assert_matches

CASES = [
    ("kitchen_universe", conform.KITCHEN_UNIVERSE_SQL, ["kitchen_id"]),
    ("fx_convert", conform.FX_CONVERT_SQL, ["deal_id"]),
    ("deal_base", conform.DEAL_BASE_SQL, ["deal_id"]),
    ("deal_flags", conform.DEAL_FLAGS_SQL, ["deal_id"]),
    ("facility_live", conform.FACILITY_LIVE_SQL, ["facility_id", "month_end"]),
    ("replay_churn_date", conform.REPLAY_CHURN_DATE_SQL, ["deal_id", "month_end"]),
    ("fee_at_event", conform.FEE_AT_EVENT_SQL, ["deal_id", "event"]),
    ("open_approvals", conform.OPEN_APPROVALS_SQL, ["kitchen_id", "month_end"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, keys):
    assert_matches(getattr(conform, name)(spark, sf001), sql, sf001, keys)
