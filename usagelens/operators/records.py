"""Record-level operators over the raw user records: cleaning and data quality.

Every operator is a narrow projection or filter except ``exact_duplicate_rows``
(one grouping, partially aggregated before its shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.cleaning import (
    FLAG_NO,
    FLAG_SQL,
    MINUTES_SQL,
    MISSING_TOKENS_SQL,
    PLATFORM_MISSING_SQL,
    FLAG_YES,
    encode_flag,
    is_missing,
    null_if_missing,
    parse_minutes,
)

RAW_COLUMNS = (
    "user_id",
    "platform",
    "daily_time_spent_min",
    "verified_account",
    "country",
    "age",
    "bio",
    "batch_id",
    "exported_at",
)

REASON_MISSING_PLATFORM = "missing_platform"
REASON_BAD_MINUTES = "bad_minutes"
REASON_BAD_FLAG = "bad_flag"


def flag_encode(records: DataFrame, column: str = "verified_account") -> DataFrame:
    """The raw flag text and its 1/0/NULL encoding, one row per record."""
    return records.select(
        F.col(column), encode_flag(column).alias("Verified_Account_Num")
    )


def numeric_coerce(records: DataFrame, column: str = "daily_time_spent_min") -> DataFrame:
    """The raw minutes text and its value as a double, one row per record."""
    return records.select(F.col(column), parse_minutes(column).alias("minutes"))


def clean_records(records: DataFrame) -> DataFrame:
    """Every record with platform, minutes and verified flag cleaned; no row dropped."""
    return records.select(
        "user_id",
        "batch_id",
        null_if_missing("platform").alias("platform"),
        parse_minutes("daily_time_spent_min").alias("minutes"),
        encode_flag("verified_account").alias("Verified_Account_Num"),
    )


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Raw records that fail a cleaning rule, with the list of reasons.

    The summary is unaffected: a quarantined record with a platform still
    counts in its platform's ``User_Count``.
    """
    reasons = F.filter(
        F.array(
            F.when(is_missing("platform"), F.lit(REASON_MISSING_PLATFORM)),
            F.when(parse_minutes("daily_time_spent_min").isNull(), F.lit(REASON_BAD_MINUTES)),
            F.when(
                F.coalesce(~F.col("verified_account").isin(FLAG_YES, FLAG_NO), F.lit(True)),
                F.lit(REASON_BAD_FLAG),
            ),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        records.select(
            "user_id",
            "batch_id",
            "platform",
            "daily_time_spent_min",
            "verified_account",
            reasons.alias("reasons"),
        )
        .where(F.size("reasons") > 0)
    )


def data_quality_counts(records: DataFrame) -> DataFrame:
    """Missing, invalid and valid counts of platform, minutes and flag.

    One pass over the records (a single global aggregate), unpivoted to
    three rows.
    """
    minutes_missing = is_missing("daily_time_spent_min")
    flag_missing = is_missing("verified_account")

    def n(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")

    counts = records.agg(
        F.count(F.lit(1)).alias("total"),
        n(is_missing("platform")).alias("platform_missing"),
        n(minutes_missing).alias("minutes_missing"),
        n(~minutes_missing & parse_minutes("daily_time_spent_min").isNull()).alias(
            "minutes_invalid"
        ),
        n(flag_missing).alias("flag_missing"),
        n(~flag_missing & ~F.col("verified_account").isin(FLAG_YES, FLAG_NO)).alias(
            "flag_invalid"
        ),
    )
    rows = F.inline(
        F.array(
            F.struct(
                F.lit("platform").alias("column_name"),
                F.col("platform_missing").alias("missing_rows"),
                F.lit(0).cast("bigint").alias("invalid_rows"),
            ),
            F.struct(
                F.lit("daily_time_spent_min").alias("column_name"),
                F.col("minutes_missing").alias("missing_rows"),
                F.col("minutes_invalid").alias("invalid_rows"),
            ),
            F.struct(
                F.lit("verified_account").alias("column_name"),
                F.col("flag_missing").alias("missing_rows"),
                F.col("flag_invalid").alias("invalid_rows"),
            ),
        )
    )
    long = counts.select(F.col("total").alias("total_rows"), rows)
    return long.select(
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.coalesce("missing_rows", F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce("invalid_rows", F.lit(0)).cast("bigint").alias("invalid_rows"),
        (
            F.col("total_rows")
            - F.coalesce("missing_rows", F.lit(0))
            - F.coalesce("invalid_rows", F.lit(0))
        )
        .cast("bigint")
        .alias("valid_rows"),
    )


def exact_duplicate_rows(records: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Groups of records identical in every column (NULL equal to NULL), with sizes.

    Grouping treats NULLs as equal, which is the copy rule.  Map-side partial
    aggregation collapses repeated rows before the shuffle, so a very large
    group of copies costs one row per task, not one per copy.
    """
    cols = list(columns)
    return (
        records.groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
        .select(*cols, "copies")
    )


# The flag encoding of every record.
FLAG_ENCODE_SQL = """
SELECT verified_account,
       CAST(CASE verified_account WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER)
         AS Verified_Account_Num
FROM user_records
"""


# Every record with its minutes parsed.
NUMERIC_COERCE_SQL = f"""
SELECT daily_time_spent_min, {MINUTES_SQL} AS minutes FROM user_records
"""

# Every record cleaned.
CLEAN_RECORDS_SQL = f"""
SELECT user_id, batch_id,
       CASE WHEN {PLATFORM_MISSING_SQL} THEN NULL ELSE platform END AS platform,
       {MINUTES_SQL} AS minutes, {FLAG_SQL} AS Verified_Account_Num
FROM user_records
"""

# Records failing a cleaning rule, with their reasons in rule order.
QUARANTINE_SQL = f"""
WITH r AS (
  SELECT user_id, batch_id, platform, daily_time_spent_min, verified_account,
         list_filter([
           CASE WHEN {PLATFORM_MISSING_SQL} THEN 'missing_platform' END,
           CASE WHEN ({MINUTES_SQL}) IS NULL THEN 'bad_minutes' END,
           CASE WHEN verified_account IS NULL OR verified_account NOT IN ('Yes', 'No')
                THEN 'bad_flag' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM user_records
)
SELECT * FROM r WHERE len(reasons) > 0
"""

# Missing, invalid and valid counts of the three columns the summary uses.
DATA_QUALITY_COUNTS_SQL = f"""
WITH f AS (
  SELECT {PLATFORM_MISSING_SQL} AS p_miss,
         (daily_time_spent_min IS NULL OR daily_time_spent_min = ''
          OR daily_time_spent_min IN ({MISSING_TOKENS_SQL})) AS m_miss,
         ({MINUTES_SQL}) IS NULL AS m_null,
         (verified_account IS NULL OR verified_account = ''
          OR verified_account IN ({MISSING_TOKENS_SQL})) AS f_miss,
         coalesce(verified_account IN ('Yes', 'No'), false) AS f_ok
  FROM user_records
), c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE p_miss) AS pm,
         count(*) FILTER (WHERE m_miss) AS mm,
         count(*) FILTER (WHERE NOT m_miss AND m_null) AS mi,
         count(*) FILTER (WHERE f_miss) AS fm,
         count(*) FILTER (WHERE NOT f_miss AND NOT f_ok) AS fi
  FROM f
)
SELECT 'platform' AS column_name, n AS total_rows, pm AS missing_rows, 0 AS invalid_rows,
       n - pm AS valid_rows FROM c
UNION ALL SELECT 'daily_time_spent_min', n, mm, mi, n - mm - mi FROM c
UNION ALL SELECT 'verified_account', n, fm, fi, n - fm - fi FROM c
"""

# Groups of identical records (NULL equal to NULL) and their sizes.
EXACT_DUPLICATE_ROWS_SQL = """
SELECT user_id, platform, daily_time_spent_min, verified_account, country, age, bio,
       batch_id, CAST(exported_at AS TIMESTAMP) AS exported_at, count(*) AS copies
FROM user_records GROUP BY ALL HAVING count(*) > 1
"""
