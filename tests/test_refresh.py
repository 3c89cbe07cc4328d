"""Partial rebuild of the monthly tables."""

import math
import os
import shutil
import tempfile
from datetime import date

from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.plans.bridges import country_bridge
from rentbook.plans.refresh import month_ends, month_runs, refresh_bridge, touched_months
from rentbook.sources.tables import read_months


def rows_by_key(df):
    return {(r.month_end, r.country): r.asDict() for r in df.collect()}


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_only_months_of_a_changed_deal_are_rebuilt(spark, sf0001):
    root = tempfile.mkdtemp(prefix="rentbook-refresh-")
    before, after, table = (os.path.join(root, x) for x in ("before", "after", "table"))
    deals = spark.read.parquet(os.path.join(sf0001, "deals.parquet"))
    closed = deals.where("stage = 'Closed Won' and product = 'Delivery' and kitchen_id is not null and monthly_fee > 0 and "
                         "churn_date between '2023-06-01' and '2023-12-01' and won_date > '2022-09-01' and access_date > won_date")
    taken = spark.read.parquet(os.path.join(sf0001, "kitchens.parquet")).where("status = 'Occupied' and kitchen_name like 'K%'")
    deal = closed.join(taken, "kitchen_id", "left_semi").orderBy("deal_id").first()
    this = F.col("deal_id") == deal.deal_id
    for folder in (before, after):
        shutil.copytree(sf0001, folder, ignore=shutil.ignore_patterns("deals.parquet"))
        os.chmod(folder, 0o755)
    deals.write.parquet(os.path.join(before, "deals.parquet"))
    deals.withColumn("monthly_fee", F.when(this, F.col("monthly_fee") * 3).otherwise(F.col("monthly_fee")).cast("decimal(12,2)")) \
        .withColumn("churn_date", F.when(this, F.add_months("churn_date", 1)).otherwise(F.col("churn_date"))) \
        .write.parquet(os.path.join(after, "deals.parquet"))
    cfg = Config(spine_start=date(2022, 1, 31), spine_end=date(2024, 12, 31))
    assert refresh_bridge(spark, before, table, cfg) == month_ends(cfg.spine_start, cfg.spine_end)
    old = rows_by_key(read_months(spark, table))
    rebuilt = refresh_bridge(spark, after, table, cfg)
    assert 6 < len(rebuilt) < 24 and min(rebuilt) > date(2022, 1, 31)
    new, full = rows_by_key(read_months(spark, table)), rows_by_key(country_bridge(spark, after, cfg))
    assert new.keys() == full.keys() == old.keys()
    assert not [(k, c, new[k][c], full[k][c]) for k in full for c in full[k] if not same(new[k][c], full[k][c])][:5]
    assert any(not same(new[k][c], old[k][c]) for k in new for c in new[k])
    assert refresh_bridge(spark, after, table, cfg) == []


def test_months_before_and_after_a_change_are_touched(spark):
    schema = "deal_id long, digest long, first_month date, last_month date"
    d = date
    before = spark.createDataFrame([(1, 5, d(2024, 1, 31), d(2024, 2, 29)), (2, 6, d(2020, 1, 31), d(2026, 1, 31)),
                                    (3, 7, d(2024, 6, 30), d(2024, 6, 30))], schema)
    now = spark.createDataFrame([(1, 9, d(2024, 2, 29), d(2024, 3, 31)), (2, 6, d(2020, 1, 31), d(2026, 1, 31)),
                                 (4, 8, None, None)], schema)
    months = touched_months(before, now)
    assert months == [d(2024, 1, 31), d(2024, 2, 29), d(2024, 3, 31), d(2024, 6, 30)]
    assert month_runs(months) == [(d(2024, 1, 31), d(2024, 3, 31)), (d(2024, 6, 30), d(2024, 6, 30))]
