"""Dense 1-based positions in a global order, without a single-partition window.

``row_number() over (order by ...)`` with no partition moves every row into
one task.  Here the frame is range-partitioned and sorted by Spark's global
sort, each row takes its index inside its sorted partition, partition sizes
are counted (one row per partition) and turned into offsets, and the small
offset table is broadcast back.  The numbered frame is checkpointed to the
shared checkpoint folder first, so recomputing a lost partition cannot
renumber it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in its low 33 bits


def add_positions(df: DataFrame, order, name: str = "rank_position") -> DataFrame:
    """``df`` with ``name`` = 1-based place in ``order``; ties must be fully broken."""
    spark = df.sparkSession
    shared_dir(spark)
    numbered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        )
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a bounded table, safe to order in one task and broadcast
    offsets = sizes.select(
        "_pid",
        (
            F.sum("_n").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(
            name,
            (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(1)).cast("int"),
        )
        .drop("_pid", "_local", "_offset")
    )


# Platforms numbered by user records, most first, names breaking ties.
POPULARITY_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY User_Count DESC, Most_Used_Platform) AS INTEGER)
         AS rank_position,
       Most_Used_Platform, User_Count
FROM platform_stats
"""
