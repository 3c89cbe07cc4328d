import pytest

from rentbook.plans import flows
from tests.compare import assert_matches

MK = ["month_end", "country"]
CASES = [
    ("closed_wins", MK), ("approved_deals", MK), ("fresh_rr_flows", MK), ("access_rr_flows", MK),
    ("new_occupied", MK), ("contract_value", MK), ("weighted_duration", MK), ("win_mix", MK),
    ("churns_strict", MK), ("approved_deals_strict", MK),
    ("approved_tcv_by_facility", ["month_end", "country", "facility"]),
    ("cloud_retail_flows", MK), ("inbound_share", MK), ("days_to_access", MK),
    ("access_rr_from_history", MK), ("prefix_segment_monthly", MK),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, keys):
    sql = getattr(flows, name.upper() + "_SQL")
    assert_matches(getattr(flows, name)(spark, sf001), sql, sf001, keys)
