"""Per-platform report metrics over a stored summary: narrow projections only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.formatting import decimal_label, round_half_even

KEY = "Most_Used_Platform"
HOURS = "Avg_Daily_Usage_Hours"
RATIO = "Verified_Account_Ratio"
USERS = "User_Count"

HOURS_SUFFIX = " ч"  # space and Cyrillic "ch", the hours unit of the labels

QUADRANT_BOTH_HIGH = "both_high"
QUADRANT_HOURS_ONLY = "hours_only"
QUADRANT_RATIO_ONLY = "ratio_only"
QUADRANT_BOTH_LOW = "both_low"


def hours_per_1k_column(hours: str = HOURS, users: str = USERS) -> Column:
    """Mean hours / (users / 1000); NULL for NULL hours or zero users."""
    per_k = F.col(users).cast("double") / F.lit(1000.0)
    return F.when(per_k != 0, F.col(hours) / per_k)


def hours_per_1k_users(summary: DataFrame) -> DataFrame:
    """The efficiency metric: mean hours per thousand user records."""
    return summary.select(KEY, HOURS, USERS, hours_per_1k_column().alias("Hours_per_1k_Users"))


def round_metrics(summary: DataFrame, digits: int = 2) -> DataFrame:
    """Every float column rounded half to even at ``digits`` places; others unchanged."""
    cols = []
    for field in summary.schema.fields:
        if field.dataType.typeName() in ("double", "float"):
            cols.append(round_half_even(field.name, digits).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return summary.select(*cols)


def hours_label(hours: str = HOURS) -> Column:
    return decimal_label(hours, 1, HOURS_SUFFIX)


def efficiency_label(value: Column | str) -> Column:
    return decimal_label(value, 2)


def value_labels(summary: DataFrame) -> DataFrame:
    """Bar labels: hours at one place with the unit, efficiency at two places."""
    return summary.select(
        KEY,
        hours_label().alias("hours_label"),
        efficiency_label(hours_per_1k_column()).alias("efficiency_label"),
    )


def quadrant_column(
    hours_threshold: float = 2.0, ratio_threshold: float = 0.5
) -> Column:
    """Quadrant of hours against verified share; a value on a line counts as high."""
    high_h = F.col(HOURS) >= F.lit(hours_threshold)
    high_r = F.col(RATIO) >= F.lit(ratio_threshold)
    return (
        F.when(F.col(HOURS).isNull() | F.col(RATIO).isNull(), F.lit(None).cast("string"))
        .when(high_h & high_r, F.lit(QUADRANT_BOTH_HIGH))
        .when(high_h, F.lit(QUADRANT_HOURS_ONLY))
        .when(high_r, F.lit(QUADRANT_RATIO_ONLY))
        .otherwise(F.lit(QUADRANT_BOTH_LOW))
    )


def usage_quadrants(
    summary: DataFrame, hours_threshold: float = 2.0, ratio_threshold: float = 0.5
) -> DataFrame:
    """The summary with each platform's quadrant."""
    return summary.select(
        KEY, HOURS, RATIO, USERS, quadrant_column(hours_threshold, ratio_threshold).alias("quadrant")
    )


# ---- SQL statements of the same results, for checking ----------------------------

# Mean hours per thousand user records.
HOURS_PER_1K_USERS_SQL = """
SELECT Most_Used_Platform, Avg_Daily_Usage_Hours, User_Count,
       CASE WHEN User_Count <> 0
            THEN Avg_Daily_Usage_Hours / (CAST(User_Count AS DOUBLE) / CAST(1000 AS DOUBLE))
       END AS Hours_per_1k_Users
FROM platform_stats
"""

# Quadrant of hours against verified share, split at 2.0 hours and a 0.5 ratio.
USAGE_QUADRANTS_SQL = """
SELECT Most_Used_Platform, Avg_Daily_Usage_Hours, Verified_Account_Ratio, User_Count,
       CASE WHEN Avg_Daily_Usage_Hours IS NULL OR Verified_Account_Ratio IS NULL THEN NULL
            WHEN Avg_Daily_Usage_Hours >= 2.0 AND Verified_Account_Ratio >= 0.5 THEN 'both_high'
            WHEN Avg_Daily_Usage_Hours >= 2.0 THEN 'hours_only'
            WHEN Verified_Account_Ratio >= 0.5 THEN 'ratio_only'
            ELSE 'both_low' END AS quadrant
FROM platform_stats
"""

# The summary with both measures rounded half to even at two places, in double.
ROUND_METRICS_SQL = """
SELECT Most_Used_Platform,
       round_even(Avg_Daily_Usage_Hours * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE)
         AS Avg_Daily_Usage_Hours,
       round_even(Verified_Account_Ratio * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE)
         AS Verified_Account_Ratio,
       User_Count
FROM platform_stats
"""
