"""Running stocks against hand-worked values."""

from datetime import date

from pyspark.sql import functions as F

from rentbook.config import Config
from rentbook.operators.stocks import changes, running_stock, span


def test_stock_of_hand_worked_spans(spark):
    cfg = Config(spine_start=date(2024, 1, 31), spine_end=date(2024, 5, 31))
    rows = [("A", date(2023, 6, 1), None, 5),               # counts from the first month on
            ("A", date(2024, 2, 29), date(2024, 4, 30), 2),  # February and March
            ("A", date(2024, 3, 1), date(2024, 3, 31), 9),   # ends at the first month end: never
            ("B", date(2024, 4, 2), date(2024, 9, 9), None),
            ("B", date(2024, 7, 1), None, 7), ("B", None, date(2024, 2, 1), 7)]
    df = spark.createDataFrame(rows, "country string, s date, e date, v long")
    spec = span(F.col("s"), F.col("e"), {"n": F.lit(1), "v": F.coalesce("v", F.lit(0))})
    got = running_stock(changes(df, "country", ["n", "v"], spec), "country", ["n", "v"], cfg).collect()
    assert sorted((r.country, r.month_end.month, r.n, r.v) for r in got) == [
        ("A", 1, 1, 5), ("A", 2, 2, 7), ("A", 3, 2, 7), ("A", 4, 1, 5), ("A", 5, 1, 5),
        ("B", 4, 1, 0), ("B", 5, 1, 0),
        ("TOTAL", 1, 1, 5), ("TOTAL", 2, 2, 7), ("TOTAL", 3, 2, 7), ("TOTAL", 4, 2, 5), ("TOTAL", 5, 2, 5)]
