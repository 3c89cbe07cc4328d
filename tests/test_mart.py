import pytest

from rentbook.plans import mart
from tests.compare import assert_matches

MK = ["month_end", "country"]
CASES = [("mart_slice", MK), ("occupancy", MK), ("true_sold_rate", MK), ("churns_net_of_delayed", MK),
         ("lag_fill", MK), ("implied_base_rates", MK), ("carry_latest", MK), ("source_cutover", MK),
         ("team_productivity", MK), ("region_value", ["month_end", "metric"]),
         ("mask_prelaunch", ["month_end", "country", "metric"]), ("total_vs_parts", ["month_end", "metric"]),
         ("go_live_conflicts", ["facility_id"]), ("facility_dimension_copy", ["facility_id"])]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, keys):
    sql = getattr(mart, name.upper() + "_SQL")
    assert_matches(getattr(mart, name)(spark, sf001), sql, sf001, keys)


def test_flatline_check_matches_sql(spark, sf001):
    assert_matches(mart.flatline_check(spark, sf001), mart.FLATLINE_CHECK_SQL, sf001, ["country", "metric"])


def test_series_payload_aligns_every_market(spark, sf001):
    got = {r["metric"]: r for r in mart.series_payload(spark, sf001).collect()}
    rows = mart.mart_slice(spark, sf001).collect()
    months = sorted({r["month_end"] for r in rows})
    assert set(got) == set(mart.SERIES_METRICS)
    for metric, r in got.items():
        assert list(r["months"]) == months
        by = {}
        for x in rows:
            by.setdefault(x["country"], {})[x["month_end"]] = x[metric]
        assert list(r["total"]) == [by.get("TOTAL", {}).get(m) for m in months]
        assert set(r["by_country"]) == set(by) - {"TOTAL"}
        for country, series in r["by_country"].items():
            assert list(series) == [by[country].get(m) for m in months]
