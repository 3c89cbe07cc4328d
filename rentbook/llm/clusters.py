"""Clustering of vectors around centroids in exact integer arithmetic.

Distances, the choice of the nearest centroid and the sums that move the centroids are
built-in Spark expressions. The centroids are literals of the plan: there are few, so
every pass over the vectors needs no join, and only sums per cluster are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.llm.texts import saved
from rentbook.sources.tables import read_table

CENTROIDS = 40
ROUNDS = 5
#: Components that a vector must have.
WIDTH = 64
#: Steps of the integer grid per unit.
SCALE = 256
#: Grid values are held within this bound, so that distances fit into 64 bits.
LARGEST = 1 << 26


def on_grid(vectors: DataFrame, width: int = WIDTH) -> DataFrame:
    """``vec_id`` and ``point``, the integers ``floor(256 * x)``, of every vector with
    ``width`` components, none of them null, infinite or undefined. Components beyond a
    quarter of a million in size count as that."""
    e = F.col("embedding").cast("array<double>")
    whole = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    grid = F.transform(e, lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))),
                                                       F.lit(float(-LARGEST)))))
    return vectors.where((F.size("embedding") == width) & whole).select("vec_id", grid.alias("point"))


def nearest_centroid(points: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``points`` with the number of the nearest centroid as ``cluster`` and the squared
    ``distance`` to it.

    Per centroid only the product with the point is summed and the centroid's own square
    added. The square of the point is the same for all, so it is added once at the end."""
    literal = ", ".join(f"struct(array({', '.join(f'{-2 * x}L' for x in c)}) as twice, {sum(x * x for x in c)}L as square)"
                        for c in centroids)
    near = F.expr(f"""array_min(transform(array({literal}), (centroid, n) -> struct(
        aggregate(zip_with(point, centroid.twice, (x, y) -> x * y), centroid.square, (total, x) -> total + x) as least,
        n as cluster)))""")
    square = F.expr("aggregate(point, 0L, (total, x) -> total + x * x)")
    return points.withColumn("near", near).select(
        "*", "near.cluster", (F.col("near.least") + square).alias("distance")).drop("near")


def first_centroids(points: DataFrame, count: int, seed: int) -> list[list[int]]:
    """Points with the smallest hash of seed and id. Rows without an id come last, and
    rows of one id follow each other by their components."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return [r.point for r in points.orderBy(order.asc_nulls_last(), "point").limit(count).collect()]


def clustered(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, width: int = WIDTH,
              seed: int = 2) -> DataFrame:
    """One row for every vector that ``on_grid`` keeps: ``vec_id``, its ``cluster``, the
    squared ``distance`` to the centroid, the ``centroid`` itself, and the distances summed
    over the cluster (``cluster_inertia``) and over all (``inertia``).

    Each of ``rounds`` moves every centroid to the rounded-down mean of its vectors; a
    centroid without vectors stays. Ties go to the smaller cluster number. A table with
    fewer vectors than ``count`` has as many centroids; an empty one gives no rows."""
    points = on_grid(vectors, width)
    centroids = first_centroids(points, count, seed)
    if not centroids:
        return points.selectExpr("vec_id", "0 as cluster", "0L as distance", "point as centroid",
                                 "0L as cluster_inertia", "0L as inertia")
    sums = [F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(width)]
    for _ in range(rounds):
        near = nearest_centroid(points, centroids)
        for row in near.groupBy("cluster").agg(F.count("*"), *sums).collect():
            cluster, members, *totals = row
            centroids[cluster] = [total // members for total in totals]
    near = saved(nearest_centroid(points, centroids).drop("point"))
    # at most one row per centroid
    inertia = {r.cluster: int(r.total) for r in near.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    limit = (1 << 63) - 1
    clusters = vectors.sparkSession.createDataFrame(
        [(n, centroids[n], min(total, limit), min(sum(inertia.values()), limit)) for n, total in inertia.items()],
        "cluster int, centroid array<bigint>, cluster_inertia long, inertia long")
    return near.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of the embeddings, each with the digest of its centroid."""
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return clustered(read_table(spark, base_dir, "embeddings")).withColumn("centroid_sha256", digest).drop("centroid")
