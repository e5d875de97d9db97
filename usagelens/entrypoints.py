"""Every job of the library as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write tables write them to a fresh folder under the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote, read
back, so a caller sees the stored result rather than the plan that made it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import new_run_dir
from usagelens.operators import metrics, records, runlog, segments, stats, summary
from usagelens.operators import people
from usagelens.operators.batches import export_batch_lateness
from usagelens.operators.changes import summary_changes
from usagelens.operators.ranking import add_positions
from usagelens.operators.variants import platform_key_variants
from usagelens.plans import etl, incremental, report, runs
from usagelens.plans.daily import DailySummary
from usagelens.sources.csv_lines import scan_csv_exports, validate_csv_files
from usagelens.sources.store import ParquetTableStore
from usagelens.sources.tables import read_table, read_user_records
from usagelens.streaming import summary as streams

SUMMARY_TABLE = "platform_stats"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_user_records(spark, data_dir)


def _stored_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_store(spark, data_dir).read(SUMMARY_TABLE)


def input_store(spark: SparkSession, data_dir: str) -> ParquetTableStore:
    """The data folder as a read-only table store (``<name>.parquet``)."""
    return ParquetTableStore(spark, data_dir, extension=".parquet")


def output_store(spark: SparkSession, purpose: str) -> ParquetTableStore:
    """A fresh table store under the shared folder."""
    return ParquetTableStore(spark, new_run_dir(spark, purpose))


# ---- sources and sinks ---------------------------------------------------------


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_csv_exports(read_table(spark, data_dir, "export_lines"))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    store = output_store(spark, "csv-validation")
    return etl.validate_export_files(read_table(spark, data_dir, "export_lines"), store)


def table_write_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    store = output_store(spark, "write-replace")
    stored = _stored_summary(spark, data_dir)
    name = etl.write_summary(stored, store)
    return store.read(name)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_summary(spark, data_dir)


# ---- record cleaning -----------------------------------------------------------


def flag_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.flag_encode(_records(spark, data_dir))


def numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.numeric_coerce(_records(spark, data_dir))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.clean_records(_records(spark, data_dir))


def invalid_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    store = output_store(spark, "quarantine")
    name = etl.quarantine_job(_records(spark, data_dir), store)
    return store.read(name)


def data_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.data_quality_counts(_records(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.exact_duplicate_rows(_records(spark, data_dir))


# ---- ETL jobs ------------------------------------------------------------------


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = output_store(spark, "etl")
    return store.read(etl.etl_job(_records(spark, data_dir), store))


def etl_job_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    store = output_store(spark, "etl-csv")
    return store.read(etl.etl_job_csv(read_table(spark, data_dir, "export_lines"), store))


def etl_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    store = output_store(spark, "etl-modes")
    return etl.etl_mode_comparison(spark, data_dir, store).timings


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = report.report_job(
        input_store(spark, data_dir),
        input_name=SUMMARY_TABLE,
        output_store=output_store(spark, "report"),
    )
    return result.wide


def etl_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    store = output_store(spark, "etl-report")
    result = report.etl_then_report(_records(spark, data_dir), store)
    return result.wide.select(
        metrics.KEY,
        metrics.HOURS,
        metrics.RATIO,
        metrics.USERS,
        "Hours_per_1k_Users",
        "quadrant",
        "Cluster",
    )


def _report_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the report, read back by name after the report has written all of them."""
    store = output_store(spark, "report")
    written = report.report_job(input_store(spark, data_dir), input_name=SUMMARY_TABLE, output_store=store)
    return store.read(written.tables[table])


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's tables and the number of rows found in each."""
    store = output_store(spark, "report")
    written = report.report_job(input_store(spark, data_dir), input_name=SUMMARY_TABLE, output_store=store)
    return report.table_sizes(store, written.tables)


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_table(spark, data_dir, "preview")


def report_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_table(spark, data_dir, "usage")


def report_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_table(spark, data_dir, "quadrants")


def report_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_table(spark, data_dir, "segments")


def report_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_table(spark, data_dir, "popularity")


def report_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_table(spark, data_dir, "correlation")


def report_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_table(spark, data_dir, "efficiency")


def report_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_table(spark, data_dir, "cluster_summary")


def summary_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a summary of the current records would change in the stored one."""
    return summary_changes(_stored_summary(spark, data_dir), platform_summary(spark, data_dir))


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary per export day after the batches have arrived in three deliveries."""
    daily = DailySummary(spark, new_run_dir(spark, "daily"))
    for delivery in range(3):
        daily.load(_records(spark, data_dir).where(F.pmod("batch_id", F.lit(3)) == delivery))
    return daily.read()


class _StopMidway(Exception):
    pass


def incremental_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch with a planned stop and a crash midway, then resume.

    The first run stops after half of the batches; the second crashes after
    writing the state of its first batch but before committing it; the last
    run resumes and finishes.  The result is the published summary table.
    """
    root = new_run_dir(spark, "incremental")
    store = ParquetTableStore(spark, f"{root}/tables")
    recs = _records(spark, data_dir)
    batches = read_table(spark, data_dir, "export_batches")
    total = batches.count()
    loader = incremental.IncrementalSummaryLoader(spark, f"{root}/state", store)
    loader.run(recs, batches, max_batches=total // 2)

    def crash(batch_id):
        raise _StopMidway(batch_id)

    try:
        incremental.IncrementalSummaryLoader(spark, f"{root}/state", store).run(
            recs, batches, before_commit=crash
        )
    except _StopMidway:
        pass
    incremental.IncrementalSummaryLoader(spark, f"{root}/state", store).run(recs, batches)
    return store.read(etl.DEFAULT_TABLE)


def run_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = output_store(spark, "run-comparison")
    _, fastest = runs.run_comparison_job(read_table(spark, data_dir, "run_timings"), store)
    return store.read(fastest)


# ---- streaming -----------------------------------------------------------------


def _table_stream(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    # A stream takes a single file only by a pattern; it finds a folder of part files as well.
    return streams.read_parquet_stream(spark, f"{data_dir}/{name}.parque[t]", schema)


def streaming_platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-summary")
    store = ParquetTableStore(spark, f"{root}/tables")
    stream = _table_stream(spark, data_dir, "user_records", streams.RECORDS_SCHEMA)
    query = streams.start_platform_summary_stream(
        stream, store, etl.DEFAULT_TABLE, f"{root}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return store.read(etl.DEFAULT_TABLE)


def streaming_fastest_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-fastest")
    store = ParquetTableStore(spark, f"{root}/tables")
    stream = _table_stream(spark, data_dir, "run_timings", streams.RUN_LOG_SCHEMA)
    query = streams.start_fastest_mode_stream(
        stream, store, runs.FASTEST_MODE_TABLE, f"{root}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return store.read(runs.FASTEST_MODE_TABLE)


def streaming_csv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-csv")
    store = ParquetTableStore(spark, f"{root}/tables")
    stream = _table_stream(spark, data_dir, "export_lines", streams.LINES_SCHEMA)
    query = streams.start_csv_summary_stream(
        stream, root, store, etl.DEFAULT_TABLE, f"{root}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return store.read(etl.DEFAULT_TABLE)


# ---- report metrics over the stored summary --------------------------------------


def hours_per_1k_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hours_per_1k_users(_stored_summary(spark, data_dir))


def round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.round_metrics(_stored_summary(spark, data_dir))


def value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.value_labels(_stored_summary(spark, data_dir))


def usage_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.usage_quadrants(_stored_summary(spark, data_dir))


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.metric_correlation(_stored_summary(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.standardize(_stored_summary(spark, data_dir))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.kmeans_segments(_stored_summary(spark, data_dir))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.cluster_summary(segments.assign_segments(_stored_summary(spark, data_dir)))


def popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored_summary(spark, data_dir).select(metrics.KEY, metrics.USERS)
    ranked = add_positions(stored, [F.desc(metrics.USERS), F.asc(metrics.KEY)])
    return ranked.select("rank_position", metrics.KEY, metrics.USERS)


def efficiency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    values = metrics.hours_per_1k_users(_stored_summary(spark, data_dir)).select(
        metrics.KEY, "Hours_per_1k_Users"
    )
    ranked = add_positions(
        values, [F.desc_nulls_last("Hours_per_1k_Users"), F.asc(metrics.KEY)]
    )
    return ranked.select(
        "rank_position",
        metrics.KEY,
        "Hours_per_1k_Users",
        metrics.efficiency_label("Hours_per_1k_Users").alias("efficiency_label"),
    )


# ---- run log -------------------------------------------------------------------


def _run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_timings")


def run_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_stage_totals(_run_log(spark, data_dir))


def fastest_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.fastest_mode(_run_log(spark, data_dir))


def mode_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.mode_win_counts(_run_log(spark, data_dir))


def run_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_log_gaps(_run_log(spark, data_dir))


# ---- platform summary and its parts ----------------------------------------------


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.platform_summary(_records(spark, data_dir))


def platform_summary_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.platform_summary_partitioned(_records(spark, data_dir))


def mean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.mean_usage(_records(spark, data_dir))


def verified_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.verified_ratio(_records(spark, data_dir))


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.user_count(_records(spark, data_dir))


def summary_by_export_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_by_export_batch(_records(spark, data_dir))


def key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_key_variants(_records(spark, data_dir))


def approx_distinct_users_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.approx_distinct_users(_records(spark, data_dir))


def usage_quantiles_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.usage_quantiles(_records(spark, data_dir))


def batch_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_batch_lateness(
        _records(spark, data_dir), read_table(spark, data_dir, "export_batches")
    )


# ---- users -----------------------------------------------------------------------


def latest_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.latest_user_summary(_records(spark, data_dir))


def platform_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.platform_switches(_records(spark, data_dir))
