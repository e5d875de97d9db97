"""Per-platform summary of the user records.

The summary is one grouping: ``avg(minutes) / 60``, ``avg(flag)`` and
``count(*)`` per exact platform text, after dropping records whose platform
is missing.  Spark plans it as partial aggregate -> hash exchange on the
platform -> final aggregate, so a platform holding a large share of all rows
costs one partial row per task before the shuffle.

The same numbers can be built from *partials* (sums and counts per
platform) that merge by addition; the partitioned, per-batch, incremental and
streaming variants all use them and finish with ``finish_summary``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.cleaning import (
    FLAG_SQL,
    MINUTES_SQL,
    MISSING_TOKENS_SQL,
    encode_flag,
    is_missing,
    parse_minutes,
)

KEY = "Most_Used_Platform"
SUMMARY_COLUMNS = (KEY, "Avg_Daily_Usage_Hours", "Verified_Account_Ratio", "User_Count")
PARTIAL_COLUMNS = ("minutes_sum", "minutes_n", "flag_sum", "flag_n", "rows")


def _null_if_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def cleaned_for_summary(records: DataFrame, *keep: str) -> DataFrame:
    """Present platforms with numeric minutes, the 0/1 flag and the columns to ``keep``."""
    return records.where(~is_missing("platform")).select(
        *keep,
        F.col("platform").alias(KEY),
        parse_minutes("daily_time_spent_min").alias("minutes"),
        encode_flag("verified_account").alias("flag"),
    )


def summarize_clean(clean: DataFrame, keys=(KEY,)) -> DataFrame:
    """Summary columns from cleaned rows (``KEY``, ``minutes``, ``flag``)."""
    keys = list(keys)
    agg = clean.groupBy(*keys).agg(
        F.avg("minutes").alias("_mean_minutes"),
        F.avg("flag").alias("_ratio"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        *keys,
        _null_if_nan(F.col("_mean_minutes") / F.lit(60.0)).alias("Avg_Daily_Usage_Hours"),
        F.col("_ratio").cast("double").alias("Verified_Account_Ratio"),
        F.col("_rows").cast("bigint").alias("User_Count"),
    )


def platform_summary(records: DataFrame) -> DataFrame:
    """Mean daily hours, verified share and record count per platform."""
    return summarize_clean(cleaned_for_summary(records))


def mean_usage(records: DataFrame) -> DataFrame:
    """Mean daily minutes per platform over the values that parse."""
    clean = cleaned_for_summary(records)
    return clean.groupBy(KEY).agg(
        _null_if_nan(F.avg("minutes")).alias("Avg_Daily_Usage_Minutes")
    )


def verified_ratio(records: DataFrame) -> DataFrame:
    """Yes / (Yes + No) per platform; other flag values are in neither count."""
    clean = cleaned_for_summary(records)
    return clean.groupBy(KEY).agg(
        F.avg("flag").cast("double").alias("Verified_Account_Ratio")
    )


def user_count(records: DataFrame) -> DataFrame:
    """Records per platform, repeats and unusable measures included."""
    clean = cleaned_for_summary(records)
    return clean.groupBy(KEY).agg(F.count(F.lit(1)).cast("bigint").alias("User_Count"))


def summary_by_export_batch(records: DataFrame) -> DataFrame:
    """The platform summary per export batch and platform."""
    clean = records.where(~is_missing("platform")).select(
        "batch_id",
        F.col("platform").alias(KEY),
        parse_minutes("daily_time_spent_min").alias("minutes"),
        encode_flag("verified_account").alias("flag"),
    )
    return summarize_clean(clean, keys=("batch_id", KEY))


# ---- partial aggregates -------------------------------------------------------


def summary_partials(clean: DataFrame, keys=(KEY,)) -> DataFrame:
    """Sums and counts per key that merge by addition."""
    return clean.groupBy(*keys).agg(
        F.sum("minutes").alias("minutes_sum"),
        F.count("minutes").alias("minutes_n"),
        F.sum("flag").cast("bigint").alias("flag_sum"),
        F.count("flag").alias("flag_n"),
        F.count(F.lit(1)).alias("rows"),
    )


def merge_partials(partials: DataFrame, keys=(KEY,)) -> DataFrame:
    """Add partials of the same key together."""
    return partials.groupBy(*keys).agg(
        F.sum("minutes_sum").alias("minutes_sum"),
        F.sum("minutes_n").cast("bigint").alias("minutes_n"),
        F.sum("flag_sum").cast("bigint").alias("flag_sum"),
        F.sum("flag_n").cast("bigint").alias("flag_n"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def finish_summary(partials: DataFrame, keys=(KEY,)) -> DataFrame:
    """Summary columns from merged partials (means as sum / count, like ``avg``)."""
    minutes_mean = F.when(
        F.col("minutes_n") > 0, F.col("minutes_sum") / F.col("minutes_n").cast("double")
    )
    return partials.select(
        *keys,
        _null_if_nan(minutes_mean / F.lit(60.0)).alias("Avg_Daily_Usage_Hours"),
        F.when(
            F.col("flag_n") > 0, F.col("flag_sum").cast("double") / F.col("flag_n").cast("double")
        ).alias("Verified_Account_Ratio"),
        F.col("rows").cast("bigint").alias("User_Count"),
    )


def platform_summary_partitioned(records: DataFrame, partitions: int = 2) -> DataFrame:
    """The summary built from per-part partial aggregates merged together.

    Cleaned rows are split into ``partitions`` parts by a hash of the user,
    each part is aggregated per platform and the parts are merged.  The split
    also spreads a hot platform over ``partitions`` tasks in the first
    aggregation, so it doubles as a salted two-level aggregate.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    clean = records.where(~is_missing("platform")).select(
        F.col("platform").alias(KEY),
        parse_minutes("daily_time_spent_min").alias("minutes"),
        encode_flag("verified_account").alias("flag"),
        F.pmod(F.xxhash64("user_id"), F.lit(partitions)).alias("_part"),
    )
    parts = summary_partials(clean, keys=(KEY, "_part"))
    return finish_summary(merge_partials(parts.drop("_part")))


def summary_from_batches(records: DataFrame) -> DataFrame:
    """The summary as per-batch partials merged: batches aggregate independently."""
    clean = records.where(~is_missing("platform")).select(
        "batch_id",
        F.col("platform").alias(KEY),
        parse_minutes("daily_time_spent_min").alias("minutes"),
        encode_flag("verified_account").alias("flag"),
    )
    parts = summary_partials(clean, keys=("batch_id", KEY))
    return finish_summary(merge_partials(parts.drop("batch_id")))


# ---- approximate per-platform statistics --------------------------------------


def approx_distinct_users(records: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct user ids per platform.

    The sketch is a fixed-size partial aggregate, so a platform with a huge
    number of records still costs one sketch per task.
    """
    return (
        records.where(~is_missing("platform"))
        .groupBy(F.col("platform").alias(KEY))
        .agg(
            F.approx_count_distinct("user_id", rsd=relative_sd)
            .cast("bigint")
            .alias("approx_distinct_users")
        )
    )


def usage_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of minutes per platform.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per group (rank
    error about 1/accuracy of the group) whose answers are input values.
    """
    clean = cleaned_for_summary(records)
    q = F.percentile_approx("minutes", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    agg = clean.groupBy(KEY).agg(
        F.count("minutes").cast("bigint").alias("valid_minutes"), q.alias("_q")
    )
    return agg.select(
        KEY,
        "valid_minutes",
        F.when(F.col("valid_minutes") > 0, F.col("_q")[0]).cast("double").alias("p50_minutes"),
        F.when(F.col("valid_minutes") > 0, F.col("_q")[1]).cast("double").alias("p90_minutes"),
    )


# ---- SQL statements of the same results, for checking ----------------------------
_PRESENT_PLATFORM_SQL = (
    f"platform IS NOT NULL AND platform <> '' AND platform NOT IN ({MISSING_TOKENS_SQL})"
)

# Records per present platform text.
USER_COUNT_SQL = f"""
SELECT platform AS Most_Used_Platform, count(*) AS User_Count
FROM user_records WHERE {_PRESENT_PLATFORM_SQL}
GROUP BY platform
"""

# Yes / (Yes + No) per present platform text.
VERIFIED_RATIO_SQL = f"""
SELECT platform AS Most_Used_Platform,
       avg(CASE verified_account WHEN 'Yes' THEN 1.0::DOUBLE WHEN 'No' THEN 0.0::DOUBLE END)
         AS Verified_Account_Ratio
FROM user_records WHERE {_PRESENT_PLATFORM_SQL}
GROUP BY platform
"""


# Mean minutes / 60, mean flag and row count per present platform text.
PLATFORM_SUMMARY_SQL = f"""
WITH c AS (
  SELECT platform, {MINUTES_SQL} AS minutes, {FLAG_SQL} AS flag
  FROM user_records WHERE {_PRESENT_PLATFORM_SQL}
), g AS (
  SELECT platform, avg(minutes) AS m, avg(flag) AS r, count(*) AS n FROM c GROUP BY platform
)
SELECT platform AS Most_Used_Platform,
       CASE WHEN isnan(m / 60.0) THEN NULL ELSE m / 60.0 END AS Avg_Daily_Usage_Hours,
       CAST(r AS DOUBLE) AS Verified_Account_Ratio, n AS User_Count
FROM g
"""

# Mean of the parsed minutes per present platform text.
MEAN_USAGE_SQL = f"""
WITH g AS (
  SELECT platform, avg({MINUTES_SQL}) AS m
  FROM user_records WHERE {_PRESENT_PLATFORM_SQL} GROUP BY platform
)
SELECT platform AS Most_Used_Platform, CASE WHEN isnan(m) THEN NULL ELSE m END
         AS Avg_Daily_Usage_Minutes
FROM g
"""

# The platform summary per export batch.
SUMMARY_BY_EXPORT_BATCH_SQL = f"""
WITH c AS (
  SELECT batch_id, platform, {MINUTES_SQL} AS minutes, {FLAG_SQL} AS flag
  FROM user_records WHERE {_PRESENT_PLATFORM_SQL}
), g AS (
  SELECT batch_id, platform, avg(minutes) AS m, avg(flag) AS r, count(*) AS n
  FROM c GROUP BY batch_id, platform
)
SELECT batch_id, platform AS Most_Used_Platform,
       CASE WHEN isnan(m / 60.0) THEN NULL ELSE m / 60.0 END AS Avg_Daily_Usage_Hours,
       CAST(r AS DOUBLE) AS Verified_Account_Ratio, n AS User_Count
FROM g
"""
