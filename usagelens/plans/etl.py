"""ETL jobs: raw user records (or CSV export files) -> stored platform summary.

Each job is one Spark plan ending in one write: scan -> clean -> partial
aggregate -> hash exchange on the platform -> final aggregate -> write.
User rows never reach the driver; only table names and a few timings do.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import target_table_name, written
from usagelens.operators.records import quarantine_reasons
from usagelens.operators.runlog import fastest_mode
from usagelens.operators.summary import (
    KEY,
    platform_summary,
    platform_summary_partitioned,
    summarize_clean,
    summary_from_batches,
)
from usagelens.functions.cleaning import encode_flag, parse_minutes
from usagelens.sources.csv_lines import STATUS_OK, file_headers, scan_csv_exports, validate_csv_files
from usagelens.sources.csv_files import read_csv_records
from usagelens.sources.tables import read_user_records

DEFAULT_TABLE = "platform_analytics"
REJECTED_FILES_TABLE = "rejected_export_files"
QUARANTINE_TABLE = "quarantined_user_records"
RUN_LOG_TABLE = "etl_run_log"

# The three ways of computing the summary, in the order they run.
MODES = ("single", "hybrid", "parallel")


def write_summary(
    summary: DataFrame, store, name: str = DEFAULT_TABLE, suffix: str = ""
) -> str:
    """Replace table ``name`` (or ``name_suffix``) with ``summary``; return its name."""
    return store.write_replace(summary, target_table_name(name, suffix))


def etl_job(
    records: DataFrame, store, name: str = DEFAULT_TABLE, suffix: str = ""
) -> str:
    """Summarise raw user records per platform and replace the stored summary.

    Returns the name of the table written.  Running it twice on the same
    input leaves the same table.
    """
    return write_summary(platform_summary(records), store, name, suffix)


def validate_export_files(
    lines: DataFrame, store, rejected: str = REJECTED_FILES_TABLE, headers: DataFrame | None = None
) -> DataFrame:
    """Status of every export file, with the rejected files written as a side table.

    The status table holds one row per file; it is written first, so the
    side table and the returned frame come from one evaluation.
    """
    status = written(validate_csv_files(lines, headers), "csv-status")
    store.write_replace(status.where(F.col("status") != STATUS_OK), rejected)
    return status


def etl_job_csv(
    lines: DataFrame,
    store,
    name: str = DEFAULT_TABLE,
    suffix: str = "",
    rejected: str = REJECTED_FILES_TABLE,
) -> str:
    """Parse CSV export files by header name, reject broken files, summarise, replace.

    ``lines`` is the export files as ``(file_id, line_no, line)`` rows.  Files
    with a missing required column or an overlong row are written to the
    ``rejected`` table and contribute nothing.  Returns the summary table name.
    """
    headers = file_headers(lines)
    status = validate_export_files(lines, store, rejected, headers)
    rows = scan_csv_exports(lines, status, headers)
    summary = summarize_clean(
        rows.where(F.col("platform").isNotNull()).select(
            F.col("platform").alias(KEY),
            parse_minutes("daily_time_spent_min").alias("minutes"),
            encode_flag("verified_account").alias("flag"),
        )
    )
    return write_summary(summary, store, name, suffix)


def etl_job_csv_files(
    spark: SparkSession,
    path: str,
    store,
    name: str = DEFAULT_TABLE,
    suffix: str = "",
    rejected: str = REJECTED_FILES_TABLE,
) -> str:
    """Read CSV export files from ``path`` (file, folder or glob), summarise, replace.

    Each file is read by its own header, and quoted fields may hold line breaks.
    Broken files are listed in the ``rejected`` table with their path and the
    reason, and contribute nothing.  Returns the summary table name.
    """
    return etl_job_csv(read_csv_records(spark, path), store, name, suffix, rejected)


def quarantine_job(records: DataFrame, store, name: str = QUARANTINE_TABLE) -> str:
    """Write the records that fail a cleaning rule, with reasons, to a side table."""
    return store.write_replace(quarantine_reasons(records), name)


# ---- mode comparison ----------------------------------------------------------


def _summary_in_mode(records: DataFrame, mode: str) -> DataFrame:
    """The same summary, planned three ways.

    single: one grouping over the cleaned rows.
    hybrid: rows split into two parts, each aggregated, parts merged.
    parallel: each export batch aggregated on its own, batches merged.
    """
    if mode == "single":
        return platform_summary(records)
    if mode == "hybrid":
        return platform_summary_partitioned(records, partitions=2)
    if mode == "parallel":
        return summary_from_batches(records)
    raise ValueError(f"unknown mode {mode!r}")


@dataclass
class ModeComparison:
    """Outcome of a mode comparison: one timing row per mode and the winner."""

    timings: DataFrame
    fastest: str


def etl_mode_comparison(
    spark: SparkSession,
    data_dir: str,
    store,
    name: str = DEFAULT_TABLE,
    run_log: str = RUN_LOG_TABLE,
    run_id: int | None = None,
) -> ModeComparison:
    """Compute the summary in every mode, write ``name_<mode>`` and time the stages.

    Stages: *read* resolves the input (file listing and Parquet footers);
    *process* runs the aggregation and checkpoints the small summary to the
    shared folder; *load* writes it to the target table.  Spark pipelines
    the scan into the aggregation, so row reading is timed under process.
    One run-log row per mode is appended to ``run_log``.
    """
    run_id = int(run_id if run_id is not None else time.time() * 1000)
    rows = []
    for order, mode in enumerate(MODES):
        started = time.time()
        t0 = time.perf_counter()
        records = read_user_records(spark, data_dir)
        t1 = time.perf_counter()
        summary = _summary_in_mode(records, mode).checkpoint(eager=True)
        t2 = time.perf_counter()
        target = write_summary(summary, store, name, mode)
        t3 = time.perf_counter()
        rows.append(
            (run_id, mode, order, t1 - t0, t2 - t1, t3 - t2, started, target, data_dir)
        )
    log = spark.createDataFrame(
        rows,
        "run_id bigint, mode string, mode_order int, read_s double, process_s double, "
        "load_s double, started_at double, target_table string, input_path string",
    ).withColumn("started_at", F.timestamp_seconds("started_at"))
    log = log.checkpoint(eager=True)
    store.append(log, run_log)
    winner = fastest_mode(log).select("run_id", F.col("mode").alias("_winner"))
    timings = log.join(winner, "run_id").select(
        "mode",
        "mode_order",
        "target_table",
        "read_s",
        "process_s",
        "load_s",
        ((F.col("read_s") + F.col("process_s")) + F.col("load_s")).alias("total_s"),
        (F.col("mode") == F.col("_winner")).alias("fastest"),
    )
    fastest = winner.first()["_winner"]
    return ModeComparison(timings, fastest)


__all__ = [
    "DEFAULT_TABLE",
    "MODES",
    "ModeComparison",
    "etl_job",
    "etl_job_csv",
    "etl_job_csv_files",
    "etl_mode_comparison",
    "quarantine_job",
    "validate_export_files",
    "write_summary",
]
