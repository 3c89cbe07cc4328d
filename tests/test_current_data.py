"""Jobs called again in one session read the tables as they are by then."""

import os
import shutil
import tempfile

import pytest

from rentbook.plans import flows
from rentbook.plans.quality import read_baseline
from rentbook.sources.tables import read_current


def test_new_files_are_seen(spark, sf0001):
    base = tempfile.mkdtemp(prefix="rentbook-current-test-")
    for name in os.listdir(sf0001):
        if name != "deals.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(base, name))
    deals = os.path.join(base, "deals.parquet")
    os.mkdir(deals)
    shutil.copy(os.path.join(sf0001, "deals.parquet"), os.path.join(deals, "one.parquet"))

    def total():
        return flows.closed_wins(spark, base).where("country = 'TOTAL'").agg({"cws": "sum"}).first()[0]

    before = total()
    shutil.copy(os.path.join(sf0001, "deals.parquet"), os.path.join(deals, "two.parquet"))
    assert total() == 2 * before > 0


def test_every_write_gives_a_version(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="rentbook-current-test-"), "approvals")
    first = flows.write_approved_tcv_by_facility(spark, sf0001, path)
    second = flows.write_approved_tcv_by_facility(spark, sf0001, path)
    assert first != second and read_current(spark, path).count() == spark.read.parquet(first).count()


def test_only_a_missing_baseline_is_empty(spark):
    path = tempfile.mkdtemp(prefix="rentbook-current-test-")
    assert read_baseline(spark, os.path.join(path, "none")).count() == 0
    with open(os.path.join(path, "part-0.parquet"), "w") as f:
        f.write("not a table")  # deliberately broken for the test
    with pytest.raises(Exception):
        read_baseline(spark, path).count()
