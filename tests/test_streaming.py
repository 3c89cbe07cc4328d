import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from rentbook.plans import flows
from rentbook.plans.base import inputs
from rentbook.plans.conform import kitchen_universe
from rentbook.streaming.wins import NEVER, count_changes, deal_versions, run_closed_wins


def test_streamed_win_counts_equal_the_batch_job(spark, sf001):
    root = tempfile.mkdtemp(prefix="rentbook-stream-test-")
    deals = inputs(spark, sf001).table("deals")
    early = F.coalesce(F.col("won_date") < F.lit("2024-01-01"), F.lit(False))
    deals.filter(early).write.parquet(os.path.join(root, "landing", "a1"))
    first = run_closed_wins(spark, os.path.join(root, "landing", "*"), sf001, os.path.join(root, "out"),
                            os.path.join(root, "ck"))
    # Only deals won before 2024 have landed so far.
    assert first.filter(F.col("month_end") >= F.lit("2024-01-01")).count() == 0
    deals.filter(~early).write.parquet(os.path.join(root, "landing", "a2"))
    # The first arrival lands again as a repeated file; its deals must not count twice.
    deals.filter(early).write.parquet(os.path.join(root, "landing", "a3"))
    got = run_closed_wins(spark, os.path.join(root, "landing", "*"), sf001, os.path.join(root, "out"),
                          os.path.join(root, "ck"))
    exp = flows.closed_wins(spark, sf001).filter(F.col("country").isNull() | (F.col("country") != "TOTAL"))
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_the_newest_version_of_a_deal_counts(spark, sf001):
    root = tempfile.mkdtemp(prefix="rentbook-stream-test-")
    deals = inputs(spark, sf001).table("deals")
    won = deals.join(flows_counted(spark, sf001), "deal_id", "left_semi").select(deals.columns).limit(3).persist()
    before = won.withColumn("stage", F.lit("Approved"))
    later = won.withColumn("modified_at", F.expr("modified_at + interval 3 years"))
    counts = []
    # approved first, then won; last an outdated file again, which must change nothing
    for n, landed in enumerate((before, later, before)):
        landed.write.parquet(os.path.join(root, "landing", f"a{n}"))
        got = run_closed_wins(spark, os.path.join(root, "landing", "*"), sf001, os.path.join(root, "out"), os.path.join(root, "ck"))
        counts.append(got.agg(F.coalesce(F.sum("cws"), F.lit(0))).first()[0])
    assert counts == [0, 3, 3]


class Stored:
    """The state of one deal, as Spark hands it over."""
    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_changes_of_one_deal():
    state, seen = Stored(), []
    for landed in ([(5, 100, "A"), (3, 90, "A")], [(4, 80, "B")], [(5, 100, "A")], [(7, 100, "B")], [(8, NEVER, None)],
                   [(9, NEVER, None)]):
        rows = pd.DataFrame(landed, columns=["changed", "month", "country"])
        seen.append([tuple(r) for out in count_changes((1,), iter([rows]), state) for r in out.itertuples(index=False)])
    assert seen == [[(100, "A", 1)], [], [], [(100, "A", -1), (100, "B", 1)], [(100, "B", -1)], []]


def flows_counted(spark, base):
    units = kitchen_universe(spark, base).filter(~F.col("is_bp"))
    return deal_versions(inputs(spark, base).table("deals"), units).where(F.col("month") != NEVER).select("deal_id")


def test_deals_with_neighbouring_ids_are_told_apart():
    state, seen = Stored(), []
    for landed in ([(0, 5, 100, "A"), (1, 5, 100, "A"), (7, 5, NEVER, None)], [(1, 6, 90, "B"), (0, 4, 90, "B"), (7, 6, 90, "B")]):
        rows = pd.DataFrame(landed, columns=["place", "changed", "month", "country"])
        seen.append([tuple(r) for out in count_changes((0,), iter([rows]), state) for r in out.itertuples(index=False)])
    assert seen == [[(100, "A", 2)], [(100, "A", -1), (90, "B", 2)]]
