"""A platform summary per export day that every delivery keeps up to date.

Two tables are divided by day: ``<name>_parts`` holds the sums and counts of
each batch, day and platform, and ``<name>`` the summary made of them.  A load
replaces its batches' parts and rewrites only the days that these touch, so
late rows renew old days, a repeated load changes nothing, and a load that
failed midway is put right by loading the same batches again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import hadoop_path, target_table_name, written
from usagelens.operators.summary import KEY, cleaned_for_summary, finish_summary, merge_partials, summary_partials

DAY = "export_day"
_DAY_MICROS = 86_400_000_000


def with_export_day(records: DataFrame) -> DataFrame:
    """``records`` with the UTC date of their export, whatever the session's time zone; NULL without a time."""
    micros = F.unix_micros("exported_at")
    days = (micros - F.pmod(micros, F.lit(_DAY_MICROS))) / F.lit(_DAY_MICROS)
    return records.withColumn(DAY, F.date_from_unix_date(days.cast("int")))


class DailySummary:
    """The daily summary stored as ``name`` under the shared folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "daily_platform_summary"):
        self.spark = spark
        self.table, self.parts = (f"{root.rstrip('/')}/{target_table_name(name, s)}" for s in ("", "parts"))

    def read(self) -> DataFrame:
        """One row per export day and platform."""
        summary = self.spark.read.schema(f"{KEY} string, Avg_Daily_Usage_Hours double, Verified_Account_Ratio double, User_Count bigint, {DAY} date")
        return summary.parquet(self.table).where(F.col(KEY).isNotNull()).select(DAY, KEY, "Avg_Daily_Usage_Hours", "Verified_Account_Ratio", "User_Count")

    def load(self, records: DataFrame, batches: DataFrame | None = None) -> None:
        """Take in all ``records`` of one or more whole batches.

        ``batches`` (``batch_id``) names the batches when some may have no
        records any more: what was loaded of them before is taken out.
        """
        keys = (DAY, "batch_id", KEY)
        new = written(summary_partials(cleaned_for_summary(with_export_day(records), DAY, "batch_id"), keys), "daily-parts")
        ids = written((records if batches is None else batches).select("batch_id").distinct(), "daily-batches")
        fs, path = hadoop_path(self.spark, self.parts)
        if fs.exists(path):
            old = self.spark.read.schema(new.schema).parquet(self.parts)
            replaced = old.join(ids, "batch_id", "left_semi").select(DAY)
            days = written(new.select(DAY).unionAll(replaced).distinct(), "daily-days").withColumnRenamed(DAY, "day")
            kept = old.join(ids, "batch_id", "left_anti").join(days, F.col(DAY).eqNullSafe(F.col("day")), "left_semi")
            # A day that loses its last row keeps an empty one, which takes the place of its old file.
            marks = days.select(F.col("day").alias(DAY), *[F.lit(None).cast(f.dataType).alias(f.name) for f in new.schema.fields[1:]])
            new = written(kept.select(new.columns).unionAll(new).unionAll(marks), "daily-renewed")
        summary = finish_summary(merge_partials(new, (DAY, KEY)), (DAY, KEY))
        for df, target in ((new, self.parts), (summary, self.table)):
            # Each day's rows meet in one task and make one file; they are few, one per batch and platform.
            df.repartition(DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(target)
