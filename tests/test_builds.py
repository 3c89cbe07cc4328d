import re
import time

from pyspark.sql import functions as F

from rentbook.plans import bridges
from rentbook.plans.base import SHUFFLE_CLEANUP, Build, inputs


def steps(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_jobs_of_a_build_read_what_earlier_ones_stored(spark, tmp_path):
    spark.range(100).withColumn("k", F.col("id") % 7).write.parquet(str(tmp_path / "numbers.parquet"))
    inp = inputs(spark, str(tmp_path))

    def counts():
        return inp.memo("counts", lambda: inp.table("numbers").groupBy("k").count())

    planned = counts()
    with Build(spark, str(tmp_path), [None]) as build:
        build.store(counts)
        assert "Aggregate" not in steps(counts())
        stored = counts().inputFiles()
        largest = build.publish(counts().agg(F.max("count").alias("n")))
    assert counts() is planned and largest.first().n == 15
    folder = spark._jvm.org.apache.hadoop.fs.Path(stored[0]).getParent()
    assert not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def test_shuffle_files_go_when_a_job_of_a_build_ends(spark, tmp_path):
    def shuffles():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")
        return set(re.findall(r"shuffle_\d+_", blocks))

    spark.range(100).write.parquet(str(tmp_path / "numbers.parquet"))
    before = shuffles()
    setting = spark.conf.get(SHUFFLE_CLEANUP, None)
    with Build(spark, str(tmp_path), [None]) as build:
        build.store(lambda: spark.range(1000).repartition(3, "id"))
        end = time.time() + 10      # Spark removes them in the background
        while shuffles() - before and time.time() < end:
            time.sleep(0.1)
        assert not shuffles() - before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting


def test_tables_are_read_without_planning_their_build_again(spark, sf0001):
    for table in (bridges.country_bridge(spark, sf0001), bridges.facility_bridge(spark, sf0001)):
        assert "Join" not in steps(table) and "Aggregate" not in steps(table)
