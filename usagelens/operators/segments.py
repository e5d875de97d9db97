"""K-means segments of platforms and the per-segment summary.

Platforms are points (z_hours, z_ratio): each measure standardized with its
population deviation over the *fitting* rows (both measures present and
finite).  MLlib's ``KMeans`` (k-means|| seeding, Lloyd iterations) fits the
points, then Lloyd steps written as DataFrame aggregates run until the
centres are the means of their own members and no cluster is empty.  Every
step reads the points once; only k centres (k <= 5) reach the driver.

MLlib's result with a fixed seed still depends on how the input is laid
out, so the points are hash-partitioned on the platform key into a count
that depends only on the number of points and sorted inside each partition:
the same input in any order or partitioning gives the same clusters.
Clusters are then numbered by their smallest platform name.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.operators.stats import deviation

KEY = "Most_Used_Platform"
HOURS = "Avg_Daily_Usage_Hours"
RATIO = "Verified_Account_Ratio"
USERS = "User_Count"

ROWS_PER_FIT_PARTITION = 200_000
CENTRE_TOLERANCE = 1e-12
# MLlib stops once no centre moves more than this; the Lloyd steps that follow
# take the centres the rest of the way to their members' exact means.
FIT_TOLERANCE = 1e-4


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _fitting(summary: DataFrame) -> Column:
    return _finite(F.col(HOURS)) & _finite(F.col(RATIO))


def _z(c: str, mean: float, std: float) -> Column:
    if not std:
        return F.lit(0.0)
    return (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(std))


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre to (z_hours, z_ratio); the lower index wins ties."""
    def d2(c):
        return (F.col("z_hours") - F.lit(c[0])) ** 2 + (F.col("z_ratio") - F.lit(c[1])) ** 2

    best_d = d2(centres[0])
    best_i: Column = F.lit(0)
    for i, c in enumerate(centres[1:], start=1):
        d = d2(c)
        best_i = F.when(d < best_d, F.lit(i)).otherwise(best_i)
        best_d = F.least(best_d, d)
    return best_i


def _distance_to(centres: list[tuple[float, float]], idx: Column) -> Column:
    cx = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), idx + 1)
    cy = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), idx + 1)
    return (F.col("z_hours") - cx) ** 2 + (F.col("z_ratio") - cy) ** 2


def _lloyd(points: DataFrame, centres: list[tuple[float, float]], max_steps: int = 300):
    """Lloyd steps until centres equal their members' means and none is empty."""
    k = len(centres)
    for _ in range(max_steps):
        assigned = points.withColumn("_c", _nearest(centres))
        rows = assigned.groupBy("_c").agg(
            F.avg("z_hours").alias("x"), F.avg("z_ratio").alias("y"), F.count(F.lit(1)).alias("n")
        ).collect()
        means = {r["_c"]: (r["x"], r["y"]) for r in rows}
        empty = [i for i in range(k) if i not in means]
        if empty:
            # an empty cluster restarts at the point farthest from its own centre
            far = (
                assigned.withColumn("_d", _distance_to(centres, F.col("_c")))
                .orderBy(F.desc("_d"), KEY)
                .select("z_hours", "z_ratio")
                .first()
            )
            centres = list(centres)
            centres[empty[0]] = (far["z_hours"], far["z_ratio"])
            continue
        new = [means[i] for i in range(k)]
        shift = max(abs(a[0] - b[0]) + abs(a[1] - b[1]) for a, b in zip(new, centres))
        centres = new
        if shift <= CENTRE_TOLERANCE:
            return centres
    raise RuntimeError(f"k-means centres still move after {max_steps} steps")


def assign_segments(summary: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 300) -> DataFrame:
    """The summary with ``z_hours``, ``z_ratio`` and ``Cluster`` (NULL if not fitted)."""
    fit_rows = summary.where(_fitting(summary))
    stats = fit_rows.agg(
        F.avg(HOURS).alias("mh"),
        deviation(HOURS).alias("sh"),
        F.avg(RATIO).alias("mr"),
        deviation(RATIO).alias("sr"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    null_double = F.lit(None).cast("double")
    if not stats["n"]:
        return summary.select(
            "*", null_double.alias("z_hours"), null_double.alias("z_ratio"),
            F.lit(None).cast("int").alias("Cluster"),
        )
    z_h = _z(HOURS, stats["mh"], stats["sh"])
    z_r = _z(RATIO, stats["mr"], stats["sr"])
    n_parts = max(1, math.ceil(stats["n"] / ROWS_PER_FIT_PARTITION))
    points = (
        fit_rows.select(KEY, z_h.alias("z_hours"), z_r.alias("z_ratio"))
        .repartition(n_parts, KEY)
        .sortWithinPartitions(KEY)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        distinct = points.select("z_hours", "z_ratio").distinct().count()
        k_eff = min(k, distinct)
        if k_eff == 1:
            centres = [tuple(points.agg(F.avg("z_hours"), F.avg("z_ratio")).first())]
        else:
            vectors = VectorAssembler(
                inputCols=["z_hours", "z_ratio"], outputCol="_features"
            ).transform(points)
            model = KMeans(
                k=k_eff, seed=seed, maxIter=max_iter, tol=FIT_TOLERANCE, featuresCol="_features"
            ).fit(vectors)
            centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
            if len(centres) < k_eff:
                # k-means|| may return fewer centres; add the farthest points
                while len(centres) < k_eff:
                    far = (
                        points.withColumn(
                            "_d", _distance_to(centres, _nearest(centres))
                        )
                        .orderBy(F.desc("_d"), KEY)
                        .first()
                    )
                    centres.append((far["z_hours"], far["z_ratio"]))
            centres = _lloyd(points, centres)
        # number clusters by their smallest member name
        firsts = (
            points.withColumn("_c", _nearest(centres))
            .groupBy("_c")
            .agg(F.min(KEY).alias("_first"))
            .collect()
        )
    finally:
        points.unpersist()
    order = sorted(firsts, key=lambda r: r["_first"].encode("utf-8"))
    label = {r["_c"]: i for i, r in enumerate(order)}
    raw = _nearest(centres) if len(centres) > 1 else F.lit(0)
    mapped = F.element_at(
        F.array(*[F.lit(label.get(i, None)).cast("int") for i in range(len(centres))]), raw + 1
    )
    fitted = _fitting(summary)
    with_z = summary.select(
        "*",
        F.when(fitted, z_h).alias("z_hours"),
        F.when(fitted, z_r).alias("z_ratio"),
    )
    return with_z.withColumn("Cluster", F.when(fitted, mapped).cast("int"))


def kmeans_segments(summary: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Platform, its z-scores and its cluster number."""
    return assign_segments(summary, k=k, seed=seed).select(KEY, "z_hours", "z_ratio", "Cluster")


def cluster_summary(segmented: DataFrame, digits: int = 2) -> DataFrame:
    """Per cluster: unweighted means, total users and the sorted member list.

    The member list is one string per cluster by definition, so it grows
    with the cluster; the means and totals are partial aggregates.
    """
    from usagelens.functions.formatting import round_half_even

    agg = (
        segmented.where(F.col("Cluster").isNotNull())
        .groupBy("Cluster")
        .agg(
            F.avg(HOURS).alias("Avg_Usage"),
            F.avg(RATIO).alias("Avg_Verified"),
            F.sum(USERS).cast("bigint").alias("Total_Users"),
            F.array_join(F.array_sort(F.collect_list(KEY)), ", ").alias("Platforms"),
        )
    )
    return agg.select(
        F.col("Cluster").cast("int").alias("Cluster"),
        round_half_even("Avg_Usage", digits).alias("Avg_Usage"),
        round_half_even("Avg_Verified", digits).alias("Avg_Verified"),
        "Total_Users",
        "Platforms",
    )
