"""Operators on small rows built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.operators.fx import FxTables, with_rates
from rentbook.operators.temporal import expand_active, expand_overlap
from rentbook.operators.totals import with_total

D = dt.date
CFG = Config(spine_start=D(2024, 1, 31), spine_end=D(2024, 6, 30))


def months_of(df):
    return sorted(r["month_end"] for r in df.collect())


def test_active_interval_excludes_the_churn_month_even_on_its_last_day(spark):
    rows = [(1, D(2024, 1, 15), D(2024, 3, 31)), (2, D(2024, 2, 29), D(2024, 3, 1)), (3, D(2024, 5, 31), None),
            (4, None, D(2024, 4, 1)), (5, D(2024, 4, 10), D(2024, 4, 20)), (6, D(2023, 6, 1), D(2024, 2, 1))]
    df = spark.createDataFrame(rows, "id int, s date, e date")
    got = {}
    for r in expand_active(df, "s", "e", CFG).collect():
        got.setdefault(r["id"], []).append(r["month_end"])
    assert sorted(got[1]) == [D(2024, 1, 31), D(2024, 2, 29)]
    assert got[2] == [D(2024, 2, 29)]
    assert sorted(got[3]) == [D(2024, 5, 31), D(2024, 6, 30)]
    assert 4 not in got and 5 not in got  # no start; starts and ends inside one month
    assert got[6] == [D(2024, 1, 31)]  # clamped to the first month of the range


def test_overlap_includes_the_end_month(spark):
    df = spark.createDataFrame([(1, D(2024, 2, 10), D(2024, 3, 1))], "id int, s date, e date")
    assert months_of(expand_overlap(df, "s", "e", CFG)) == [D(2024, 2, 29), D(2024, 3, 31)]


def test_currency_fallback_chains(spark):
    # Made-up currencies and rates.
    fx = spark.createDataFrame([("AAA", "2024-01-01 00:00:00+00:00", 2.0), ("AAA", "2024-03-01", 3.0),
                                ("BBB", "2024-02-01", 5.0), ("BBB", "2024-02-01", 5.0)],
                               "currency_code string, month string, exchange_rate_usd double")
    countries = spark.createDataFrame([("Here", "BBB"), ("Nowhere", None)], "country string, currency_code string")
    deals = spark.createDataFrame(
        [(1, "AAA", "Here", D(2024, 1, 9)), (2, "AAA", "Here", D(2024, 2, 9)), (3, "ZZZ", "Here", D(2024, 1, 9)),
         (4, "ZZZ", "Nowhere", D(2024, 1, 9)), (5, None, "Here", None)],
        "deal_id int, currency_code string, country string, won_date date")
    t = FxTables(fx, countries, 100)
    pol = {"cf": "currency_first", "co": "country_only", "cs": "country_strict"}
    got = {r["deal_id"]: r for r in with_rates(deals, t, "currency_code", "country", "won_date", pol).collect()}
    assert (got[1]["cf"], got[1]["co"], got[1]["cs"]) == (2.0, 5.0, 5.0)
    assert got[2]["cf"] == 3.0  # own currency's newest rate, not an as-of rate
    assert got[3]["cf"] == 5.0  # unknown currency falls to the market's currency
    assert (got[4]["cf"], got[4]["co"], got[4]["cs"]) == (1.0, 1.0, None)
    assert got[5]["cf"] == 5.0  # no win month: newest rates


def test_total_row_is_recomputed_from_detail(spark):
    df = spark.createDataFrame([("m", "A", 1), ("m", "A", 1), ("m", "B", 1), ("m", None, 7)],
                               "month string, country string, k int")
    got = {r["country"]: r for r in with_total(df, ["month"], "country",
                                               [F.count_distinct("k").alias("n"), F.sum("k").alias("s")]).collect()}
    assert got["TOTAL"]["n"] == 2 and got["TOTAL"]["s"] == 10
    assert got[None]["s"] == 7


def test_relational_helpers(spark):
    from rentbook.operators.relational import (add_columns, exists_flag, last_n_per_group, merge_aliased,
                                               ratio_to_previous, survivorship)
    df = spark.createDataFrame([("A", 1, 10.0), ("A", 2, 20.0), ("A", 3, 0.0), ("A", 4, 5.0), ("B", 1, 4.0)],
                               "k string, m int, v double")
    r = {(x["k"], x["m"]): x["r"] for x in ratio_to_previous(df, "v", "v", ["k"], "m", "r").collect()}
    assert r[("A", 1)] is None and r[("A", 2)] == 2.0 and r[("A", 4)] is None and r[("B", 1)] is None
    top = last_n_per_group(df, ["k"], [F.col("m").desc()], 2).collect()
    assert sorted((x["k"], x["m"]) for x in top) == [("A", 3), ("A", 4), ("B", 1)]
    assert add_columns(df, {"k": "int", "z": "date"}).columns == ["k", "m", "v", "z"]
    al = spark.createDataFrame([("A", "C"), ("B", "C")], "alias string, canonical string")
    mg = merge_aliased(df.withColumn("rate", F.col("v") / 10), al, "k", [], ["v"], ["rate"]).collect()
    assert len(mg) == 1 and mg[0]["k"] == "C" and mg[0]["v"] == 39.0 and abs(mg[0]["rate"] - 0.78) < 1e-9
    a = spark.createDataFrame([(1, None, "x"), (2, "p", None)], "id int, a string, b string")
    b = spark.createDataFrame([(1, "q", "y"), (3, "r", "z")], "id int, a string, b string")
    sv = {x["id"]: x for x in survivorship([a, b], "id", ["a", "b"]).collect()}
    assert (sv[1]["a"], sv[1]["b"], sv[1]["source"]) == ("q", "x", 0)
    assert (sv[3]["a"], sv[3]["source"]) == ("r", 1)
    fl = {x["id"]: x["has"] for x in exists_flag(a, b, ["id"], "has").collect()}
    assert fl == {1: True, 2: False}
