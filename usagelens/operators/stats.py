"""Statistics across platform rows: Pearson correlations and z-scores.

Both are single global aggregates (partial per task, one final row), so
they scale with the number of platforms without a keyed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "Most_Used_Platform"
HOURS = "Avg_Daily_Usage_Hours"
RATIO = "Verified_Account_Ratio"
USERS = "User_Count"

CORRELATION_METRICS = (HOURS, RATIO, USERS)


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def _varies(c: Column) -> Column:
    return F.min(c) < F.max(c)


def deviation(c: str | Column) -> Column:
    """Population deviation; exactly 0 when all values are equal.

    The plain aggregate leaves a rounding error of a constant's mean, which
    z-scores would blow up.  Values whose squares pass the largest double are
    scaled down first.
    """
    c = F.col(c) if isinstance(c, str) else c
    scaled = F.stddev_pop(c * F.lit(2.0**-600)) * F.lit(2.0**600)
    return F.when(_varies(c), F.coalesce(_finite(F.stddev_pop(c)), scaled)).when(F.min(c).isNotNull(), 0.0)


def pearson(a: Column, b: Column) -> Column:
    """Pairwise-complete Pearson correlation; NULL when degenerate or not finite.

    ``regr_sxy``/``regr_sxx``/``regr_syy`` skip rows where either value is
    NULL and use a numerically stable update.
    """
    r = F.try_divide(
        F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a))
    )
    varies = _varies(F.when(b.isNotNull(), a)) & _varies(F.when(a.isNotNull(), b))
    return F.when(varies, _finite(r))


def metric_correlation(summary: DataFrame, metrics=CORRELATION_METRICS) -> DataFrame:
    """Long-form correlation matrix: one row per ordered metric pair."""
    metrics = list(metrics)
    vals = summary.select(*[F.col(m).cast("double").alias(m) for m in metrics])
    pairs = []
    aggs = []
    for i, a in enumerate(metrics):
        for j, b in enumerate(metrics):
            if j < i:
                continue
            alias = f"_c{i}_{j}"
            aggs.append(pearson(F.col(a), F.col(b)).alias(alias))
    wide = vals.agg(*aggs)
    for i, a in enumerate(metrics):
        for j, b in enumerate(metrics):
            alias = f"_c{min(i, j)}_{max(i, j)}"
            pairs.append(
                F.struct(
                    F.lit(a).alias("metric_a"),
                    F.lit(b).alias("metric_b"),
                    F.col(alias).alias("corr"),
                )
            )
    return wide.select(F.inline(F.array(*pairs)))


def feature_stats(summary: DataFrame, features=(HOURS, RATIO)) -> dict:
    """Mean and population deviation of each feature over its finite values.

    One global aggregate; the driver receives two numbers per feature.
    """
    aggs = []
    for f in features:
        v = _finite(F.col(f).cast("double"))
        aggs += [F.avg(v).alias(f"{f}_mean"), deviation(v).alias(f"{f}_std")]
    row = summary.agg(*aggs).first()
    return {f: (row[f"{f}_mean"], row[f"{f}_std"]) for f in features}


def z_score(c: Column, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std, 0 for a constant feature, NULL for NULL or non-finite x."""
    x = _finite(c.cast("double"))
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(mean))) / F.lit(float(std))


def standardize(summary: DataFrame) -> DataFrame:
    """Z-scores of mean hours and verified share with the population deviation."""
    stats = feature_stats(summary)
    return summary.select(
        KEY,
        z_score(F.col(HOURS), *stats[HOURS]).alias("z_hours"),
        z_score(F.col(RATIO), *stats[RATIO]).alias("z_ratio"),
    )


# ---- SQL statements of the same results, for checking ----------------------------

# Z-scores over the finite values of each measure, population deviation.
STANDARDIZE_SQL = """
WITH m AS (
  SELECT avg(Avg_Daily_Usage_Hours) FILTER (WHERE isfinite(Avg_Daily_Usage_Hours)) AS mh,
         stddev_pop(Avg_Daily_Usage_Hours) FILTER (WHERE isfinite(Avg_Daily_Usage_Hours)) AS sh,
         avg(Verified_Account_Ratio) FILTER (WHERE isfinite(Verified_Account_Ratio)) AS mr,
         stddev_pop(Verified_Account_Ratio) FILTER (WHERE isfinite(Verified_Account_Ratio)) AS sr
  FROM platform_stats
)
SELECT Most_Used_Platform,
       CASE WHEN NOT isfinite(Avg_Daily_Usage_Hours) THEN NULL
            WHEN sh = 0 THEN 0.0 ELSE (Avg_Daily_Usage_Hours - mh) / sh END AS z_hours,
       CASE WHEN NOT isfinite(Verified_Account_Ratio) THEN NULL
            WHEN sr = 0 THEN 0.0 ELSE (Verified_Account_Ratio - mr) / sr END AS z_ratio
FROM platform_stats, m
"""

# Pearson correlation of every ordered pair of the three metrics.
METRIC_CORRELATION_SQL = """
WITH v AS (
  SELECT Avg_Daily_Usage_Hours AS h, Verified_Account_Ratio AS r,
         CAST(User_Count AS DOUBLE) AS u
  FROM platform_stats
), c AS (
  SELECT corr(h, h) AS hh, corr(h, r) AS hr, corr(h, u) AS hu,
         corr(r, r) AS rr, corr(r, u) AS ru, corr(u, u) AS uu
  FROM v
), pairs AS (
  SELECT 'Avg_Daily_Usage_Hours' AS metric_a, 'Avg_Daily_Usage_Hours' AS metric_b, hh AS x FROM c
  UNION ALL SELECT 'Avg_Daily_Usage_Hours', 'Verified_Account_Ratio', hr FROM c
  UNION ALL SELECT 'Avg_Daily_Usage_Hours', 'User_Count', hu FROM c
  UNION ALL SELECT 'Verified_Account_Ratio', 'Avg_Daily_Usage_Hours', hr FROM c
  UNION ALL SELECT 'Verified_Account_Ratio', 'Verified_Account_Ratio', rr FROM c
  UNION ALL SELECT 'Verified_Account_Ratio', 'User_Count', ru FROM c
  UNION ALL SELECT 'User_Count', 'Avg_Daily_Usage_Hours', hu FROM c
  UNION ALL SELECT 'User_Count', 'Verified_Account_Ratio', ru FROM c
  UNION ALL SELECT 'User_Count', 'User_Count', uu FROM c
)
SELECT metric_a, metric_b, CASE WHEN isfinite(x) THEN x END AS corr FROM pairs
"""
