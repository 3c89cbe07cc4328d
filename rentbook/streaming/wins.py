"""Monthly win counts kept current as deal files land in a folder.

Deal files (the deals table layout) are read with the file stream source. Spark's state
store holds the newest version of every deal: when it last changed, and the month and
market it counts for, if any. Deals with neighbouring ids share an entry of the store, since
handing over an entry costs far more than comparing a deal. A trigger reads only the files
that are new. For each deal
in them it compares the newest landed version with the stored one and passes on what
changes in the counts, so changed deals move, and late or repeated files change nothing.
The changes are added to the published counts.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rentbook.config import Config
from rentbook.functions.columns import is_delivery, is_won, not_true
from rentbook.plans.base import inputs
from rentbook.plans.conform import kitchen_universe
from rentbook.sources.tables import append_table, read_if_written, write_version


#: Stands for "no month" and "no time of change", so that both columns stay integers.
NEVER = -(1 << 31)
#: An entry of the state store holds the deals whose ids differ in these last bits alone.
PLACE_BITS = 8


def deal_versions(deals: DataFrame, units: DataFrame) -> DataFrame:
    """``deal_id``, ``changed`` (microseconds), ``month`` (days) and ``country`` of landed deals;
    the month is ``NEVER`` unless the deal is a signed Delivery deal, not a member transfer, on
    one of the counted ``units``."""
    counts = is_delivery("product") & is_won("stage") & not_true("member_transfer") & F.col("_k").isNotNull()
    joined = deals.join(units.select(F.col("kitchen_id").alias("_k")).distinct(), F.col("kitchen_id") == F.col("_k"), "left")
    month = F.when(counts, F.unix_date(F.last_day("won_date")))
    return joined.select("deal_id", F.coalesce(F.unix_micros("modified_at"), F.lit(NEVER)).alias("changed"),
                         F.coalesce(month, F.lit(NEVER)).alias("month"), "country")


def count_changes(_key: tuple, landed: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the newest landed versions of some deals change in the counts, given the stored ones.
    ``place`` tells the deals apart; rows without it are versions of one deal."""
    def age(version: tuple) -> tuple:
        changed, month, country = version
        return changed, month, country is not None, country or ""
    stored = {place: tuple(version) for place, *version in zip(*state.get)} if state.exists else {}
    newest = dict(stored)
    for rows in landed:
        places = rows["place"] if "place" in rows else [0] * len(rows)
        for place, *version in zip(places, rows["changed"], rows["month"], rows["country"]):
            if place not in newest or age(version) > age(newest[place]):
                newest[place] = tuple(version)
    changes = Counter()
    for place, new in newest.items():
        old = stored.get(place)
        if new != old:
            for version, n in ((old, -1), (new, 1)):
                if version and version[1] != NEVER:
                    changes[version[1:]] += n
    if newest != stored:
        state.update(tuple(map(list, zip(*((place, *version) for place, version in newest.items())))))
    if any(changes.values()):
        yield pd.DataFrame([(*of, n) for of, n in changes.items() if n], columns=["month", "country", "change"])


def _published(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """The counts after the last batch, or after the last one before batch ``before``."""
    log = read_if_written(lambda: spark.read.parquet(os.path.join(out_dir, "batches")))
    if log is not None and before is not None:
        log = log.where(F.col("batch") < before)
    newest = log.orderBy(F.desc("batch"), F.desc("folder")).first() if log is not None else None
    return spark.read.parquet(newest.folder) if newest else None


def run_closed_wins(spark: SparkSession, landing_dir: str, base_dir: str, out_dir: str, checkpoint_location: str,
                    cfg: Config | None = None) -> DataFrame:
    """Process every deal file that has landed since the last run (available-now trigger) and
    return the complete counts. ``out_dir`` holds the published counts and belongs to the same
    stream as ``checkpoint_location``, which holds the deals' state.

    A batch that runs again after a failure adds to the counts before it, not to its own."""
    units = kitchen_universe(spark, base_dir, cfg).filter(~F.col("is_bp"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counts = batch.select(F.date_from_unix_date("month").alias("month_end"), "country", F.col("change").alias("cws"))
        before = _published(session, out_dir, batch_id)
        counts = counts if before is None else counts.unionByName(before)
        counts = counts.groupBy("month_end", "country").agg(F.sum("cws").alias("cws")).where("cws != 0")
        folder = write_version(counts, os.path.join(out_dir, "counts"))
        append_table(session.createDataFrame([(batch_id, folder)], "batch long, folder string"), os.path.join(out_dir, "batches"))

    landed = spark.readStream.schema(inputs(spark, base_dir, cfg).table("deals").schema).parquet(landing_dir)
    place = F.coalesce(F.col("deal_id").bitwiseAND((1 << PLACE_BITS) - 1), F.lit(0)).cast("int")
    changes = (deal_versions(landed, units).withColumns({"entry": F.shiftright("deal_id", PLACE_BITS), "place": place})
               .groupBy("entry").applyInPandasWithState(
                   count_changes, "month int, country string, change long",
                   "place array<int>, changed array<long>, month array<int>, country array<string>",
                   "update", GroupStateTimeout.NoTimeout))
    q = (changes.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start())
    q.awaitTermination()
    found = _published(spark, out_dir)
    return found if found is not None else spark.createDataFrame([], "month_end date, country string, cws long")
