import os

import pytest

from rentbook.plans import sites
from tests.compare import assert_matches

CASES = [("site_roster", ["facility_id"]), ("site_recognized_metrics", ["month_end", "site"]),
         ("site_flows", ["month_end", "facility_id"]),
         ("occupancy_gaps", ["month_end", "country", "facility_id", "reason"]),
         ("other_leasable_panel", ["month_end", "country", "facility_id"])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, keys):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no tables in {folder}")
    assert_matches(getattr(sites, name)(spark, base), getattr(sites, name.upper() + "_SQL"), base, keys)
