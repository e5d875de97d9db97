"""What single users do: their newest record, and where they go next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.cleaning import is_missing
from usagelens.operators.summary import platform_summary

RAW_VALUES = ("platform", "daily_time_spent_min", "verified_account")


def latest_records(records: DataFrame) -> DataFrame:
    """One record with a present platform per user: the newest.

    Records without an export time are the oldest.  Of equally new ones the
    largest batch counts, then the smallest texts, NULL first.  The choice is a
    minimum, so each task sends one candidate per user to the shuffle.
    """
    newest = F.min(
        F.struct(
            F.col("exported_at").isNull(),
            (-F.unix_micros("exported_at")).alias("age"),
            (-F.col("batch_id")).alias("batch"),
            *RAW_VALUES,
        )
    )
    found = records.where(~is_missing("platform")).groupBy("user_id").agg(newest.alias("newest"))
    return found.select("user_id", *[F.col(f"newest.{c}").alias(c) for c in RAW_VALUES])


def latest_user_summary(records: DataFrame) -> DataFrame:
    """The platform summary in which every user counts once, with the newest record as it is."""
    return platform_summary(latest_records(records))


def platform_switches(records: DataFrame) -> DataFrame:
    """How often, and by how many users, one platform was followed by another.

    A user's records are in the order of their export time, then of the
    platform's text; neighbours with different texts are a move.  Neighbours are
    looked for within each day first.  The ends of days, one row per user and
    day, are compared afterwards, so a user with very many records does not
    end up in one task.  Records without a platform or time are left out.
    """
    visits = records.where(~is_missing("platform") & F.col("exported_at").isNotNull()).select(
        "user_id",
        F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)).alias("day"),
        F.struct("exported_at", "platform").alias("visit"),
    )
    within = Window.partitionBy("user_id", "day").orderBy("visit")
    by_day = Window.partitionBy("user_id").orderBy("day")
    moves = visits.select("user_id", F.lag("visit.platform").over(within).alias("from_platform"), F.col("visit.platform").alias("to_platform"))
    days = visits.groupBy("user_id", "day").agg(F.min("visit").alias("first"), F.max("visit").alias("last"))
    overnight = days.select("user_id", F.lag("last.platform").over(by_day).alias("from_platform"), F.col("first.platform").alias("to_platform"))
    return (
        moves.unionAll(overnight)
        .where("from_platform <> to_platform")
        .groupBy("from_platform", "to_platform", "user_id")
        .agg(F.count("*").alias("moves"))
        .groupBy("from_platform", "to_platform")
        .agg(F.sum("moves").alias("moves"), F.count("*").alias("users"))
    )
