"""Delivery quality of export batches: how late their rows were exported.

A row normally leaves the exporting system within the day before its batch
is received; older rows are late.  The batch table has one row per batch,
so Spark broadcasts it by its size in bytes and the records need no shuffle
for the join; the per-batch counts are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_AFTER_HOURS = 24.0


def export_batch_lateness(
    records: DataFrame, batches: DataFrame, late_after_hours: float = LATE_AFTER_HOURS
) -> DataFrame:
    """Per export batch: rows, rows without an export time, late rows and the largest delay.

    ``delay_hours`` of a row is ``received_at - exported_at`` in hours; a row
    is late when its delay exceeds ``late_after_hours``.  Batches that
    carried no rows are listed with zero counts.
    """
    info = batches.select("batch_id", "file_name", "received_at")
    delay = (
        F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("exported_at"))
    ) / F.lit(3_600_000_000.0)
    rows = records.select("batch_id", "exported_at").join(info, "batch_id", "inner")
    per_batch = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("exported_at").isNull(), 1)).alias("rows_without_export_time"),
        F.count(F.when(delay > F.lit(late_after_hours), 1)).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )
    return info.join(per_batch, "batch_id", "left").select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        "file_name",
        "received_at",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("rows_without_export_time", F.lit(0)).cast("bigint").alias("rows_without_export_time"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        F.col("max_delay_hours").cast("double").alias("max_delay_hours"),
    )


# Per export batch: rows, rows without an export time, late rows, largest delay.
EXPORT_BATCH_LATENESS_SQL = """
WITH d AS (
  SELECT u.batch_id,
         u.exported_at IS NULL AS no_time,
         (epoch_us(b.received_at) - epoch_us(u.exported_at)) / 3600000000.0 AS delay
  FROM user_records u JOIN export_batches b USING (batch_id)
), g AS (
  SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE no_time) AS nt,
         count(*) FILTER (WHERE delay > 24.0) AS late, max(delay) AS mx
  FROM d GROUP BY batch_id
)
SELECT b.batch_id, b.file_name, CAST(b.received_at AS TIMESTAMP) AS received_at,
       coalesce(g.n, 0) AS rows,
       coalesce(g.nt, 0) AS rows_without_export_time, coalesce(g.late, 0) AS late_rows,
       CAST(g.mx AS DOUBLE) AS max_delay_hours
FROM export_batches b LEFT JOIN g USING (batch_id)
"""
