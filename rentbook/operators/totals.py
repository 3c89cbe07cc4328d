"""Per-grain rows plus a total row, computed in one aggregation.

``groupingSets([[keys..., grain], [keys...]])`` evaluates both levels from the
same scan (an Expand feeding one hash aggregate with map-side partial
aggregation), so totals are recomputed from detail: ratios and distinct counts
on the total row are right, and nothing is summed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_total(df: DataFrame, keys: list[str], grain: str, aggs: list[Column],
               label: str = "TOTAL") -> DataFrame:
    """Aggregate by (keys, grain) and by keys alone; the second level gets ``label`` as grain."""
    g = (df.groupingSets([[*keys, grain], list(keys)], *keys, grain)
         .agg(*aggs, F.grouping(grain).alias("_is_total")))
    out = [*keys, F.when(F.col("_is_total") == 1, F.lit(label)).otherwise(F.col(grain)).alias(grain)]
    rest = [x for x in g.columns if x not in (*keys, grain, "_is_total")]
    return g.select(*out, *rest)


def distinct_with_total(df: DataFrame, keys: list[str], grain: str, ids: dict[str, Column], label: str = "TOTAL") -> DataFrame:
    """Exact counts of distinct integer ids by (keys, grain) and by keys alone, in one pass.

    Ids are set as bits in one bitmap per 32,768 numbers. Bitmaps of several grain values
    merge exactly, so the total comes from them, and no input row is repeated for it."""
    rows = df.select(*keys, grain, *[i.cast("long").alias(name) for name, i in ids.items()])
    # the ids of a row differ by column, and each finds its own bitmap
    found = rows.select(*keys, grain, F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), F.col(name).alias("id")) for n, name in enumerate(ids)])).alias("_i")).where("_i.id is not null")
    maps = found.groupBy(*keys, grain, F.col("_i.n").alias("_n"), F.bitmap_bucket_number("_i.id").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_i.id")).alias("_bits"))
    counts = with_total(maps, [*keys, "_n", "_bucket"], grain, [F.bitmap_count(F.bitmap_or_agg("_bits")).alias("_count")], label)
    return counts.groupBy(*keys, grain).agg(*[
        F.sum(F.when(F.col("_n") == n, F.col("_count")).otherwise(0)).alias(name) for n, name in enumerate(ids)])
