"""The interval-heavy jobs against their SQL on the small tables with nulls,
repeated rows and repeated keys, when that folder is present."""

import os

import pytest

from rentbook.plans import book, capacity, conform, flows
from tests.compare import assert_matches

MK = ["month_end", "country"]
CASES = [(conform, "replay_churn_date", ["deal_id", "month_end"]), (conform, "open_approvals", ["kitchen_id", "month_end"]),
         (book, "gross_rr", MK), (book, "net_rr", MK), (book, "outstanding_contract_value", MK),
         (capacity, "live_status_history", MK), (capacity, "vacant_approved_history", MK),
         (capacity, "space_metrics", MK), (capacity, "footprint", MK), (flows, "access_rr_from_history", MK),
         (flows, "prefix_segment_monthly", MK)]


@pytest.fixture(scope="module")
def odd(data_root):
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd-row tables next to the scale folders")
    return d


@pytest.mark.parametrize("mod,name,keys", CASES, ids=[c[1] for c in CASES])
def test_odd_rows_match_sql(spark, odd, mod, name, keys):
    assert_matches(getattr(mod, name)(spark, odd), getattr(mod, name.upper() + "_SQL"), odd, keys)
