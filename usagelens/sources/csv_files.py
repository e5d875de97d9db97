"""CSV export files on disk, whose quoted fields may hold line breaks.

A path may be one file, a folder or a glob.  Spark reads the files in blocks, so
one large file keeps many tasks busy.  Whether a line starts a record follows
from the number of double quotes before it in its file: quotes are counted per
block, summed over the blocks before, and continued line by line within each
block.  Only the lines of records that span several are then put together.

The records have the form of ``csv_lines``, which binds every file by its own
header and rejects broken files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.config import written
from usagelens.sources.csv_lines import (
    REQUIRED_HEADERS,
    STATUS_MISSING_COLUMN,
    file_headers,
    scan_csv_exports,
    validate_csv_files,
)

# Optional header names of an export file and the column each feeds.
OPTIONAL_HEADERS = {
    "User ID": "user_id",
    "Country": "country",
    "Age": "age",
    "Bio": "bio",
}


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files: ``file_id`` (the file's path), ``line_no`` and ``line``.

    A record ends at a line feed, or carriage return and line feed, outside
    quotes.  Records of nothing but spaces and tabs are left out.  ``line_no`` is
    where a record starts in its file, and 1 for the header, the first record.
    A file without any record does not appear.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
        # 1 if the line opens or closes a quoted field that goes on over its end
        ((F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2).alias("turns"),
    )
    blocks = written(
        lines.groupBy("file_id", "block").agg(F.sum("turns").alias("turns"), F.count("*").alias("n")),
        "csv-blocks",
    )
    earlier = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_id",
        "block",
        F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("turns_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"),
    )
    so_far = Window.partitionBy("file_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = lines.join(blocks, ["file_id", "block"]).select(
        "file_id",
        (F.col("lines_before") + F.count("*").over(so_far)).alias("line_no"),
        "line",
        "turns",
        (F.col("turns_before") + F.sum("turns").over(so_far) - F.col("turns")).alias("before"),
    )
    alone = (F.col("before") % 2 == 0) & (F.col("turns") == 0)
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = (
        placed.where(~alone)
        .groupBy("file_id", F.floor(F.col("before") / 2))
        .agg(F.min("line_no").alias("line_no"), F.array_join(parts["line"], "\n").alias("line"))
        .select("file_id", "line_no", "line")
    )
    records = placed.where(alone).select("file_id", "line_no", "line").unionAll(joined)
    bom = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^﻿", "")).otherwise(F.col("line"))
    records = written(
        records.withColumn("line", F.regexp_replace(bom, r"\r\z", "")).where(r"line rlike '[^ \\t]'"), "csv-records"
    )
    first = written(records.groupBy("file_id").agg(F.min("line_no").alias("first")), "csv-first-records")
    line_no = F.when(F.col("line_no") == F.col("first"), 1).otherwise(F.col("line_no"))
    return records.join(first, "file_id").select("file_id", line_no.alias("line_no"), "line")


def read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """Export rows from CSV files, bound by header name, every value as text.

    Files that lack a required column or have a row longer than their header
    are left out; ``ValueError`` is raised when no file has the required
    columns.  An optional column is NULL where a file lacks it, and further
    columns are ignored.  Empty fields and missing-value tokens are NULL.
    """
    records = read_csv_records(spark, path)
    headers = file_headers(records)
    status = written(validate_csv_files(records, headers), "csv-status")
    if status.where(F.col("status") != STATUS_MISSING_COLUMN).isEmpty():
        raise ValueError(f"no CSV header under {path} has the required columns {list(REQUIRED_HEADERS)}")
    return scan_csv_exports(records, status, headers, REQUIRED_HEADERS | OPTIONAL_HEADERS).drop("file_id", "line_no")
