import pytest

from rentbook.plans import team
from tests.compare import assert_matches

MK = ["month_end", "country"]
CASES = [("roster_headcount", MK), ("producing_reps", MK), ("rep_segment", ["ae_id"]),
         ("ramped_headcount", MK), ("fte_headcount", MK),
         ("rep_productivity_table", ["month_end", "country", "ae"]),
         ("rep_cohort_churn", ["month_end", "country", "ae"])]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, keys):
    sql = getattr(team, name.upper() + "_SQL")
    assert_matches(getattr(team, name)(spark, sf001), sql, sf001, keys)
