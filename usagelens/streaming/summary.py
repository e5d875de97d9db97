"""Streaming versions of the platform summary and the fastest mode per run.

Both are Structured Streaming aggregations whose state lives in Spark's
state store, with progress in a checkpoint folder on shared storage: a
restarted query resumes from its last committed offsets, so no input row is
skipped or counted twice.  After each micro-batch the complete updated
result is published by overwriting one table from ``foreachBatch``; the
write is idempotent, so a replayed micro-batch publishes the same table.

No watermark is set: late rows are never dropped, and the state grows with
the number of platforms (or runs), not with the number of rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagelens.operators.runlog import total_column
from usagelens.operators.summary import cleaned_for_summary, summarize_clean
from usagelens.sources.tables import USER_TEXT_COLUMNS

RECORDS_SCHEMA = (
    "user_id bigint, platform string, daily_time_spent_min string, "
    "verified_account string, country string, age string, bio string, "
    "batch_id bigint, exported_at timestamp"
)
RUN_LOG_SCHEMA = (
    "run_id bigint, mode string, mode_order int, read_s double, process_s double, "
    "load_s double, started_at timestamp, target_table string, input_path string"
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming read of the Parquet files that arrive under ``path``, a folder or a pattern."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _publisher(store, table: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write_replace(batch, table)

    return publish


def _start(result: DataFrame, store, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publisher(store, table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()


def streaming_summary_frame(records: DataFrame) -> DataFrame:
    """The running per-platform summary of a stream of raw user records."""
    text = records.select(
        *[F.col(c).cast("string").alias(c) if c in USER_TEXT_COLUMNS else F.col(c) for c in records.columns]
    )
    return summarize_clean(cleaned_for_summary(text))


def start_platform_summary_stream(
    records: DataFrame,
    store,
    table: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain ``table`` as the summary of every record that has arrived."""
    return _start(streaming_summary_frame(records), store, table, checkpoint, available_now)


def streaming_fastest_frame(run_log: DataFrame) -> DataFrame:
    """Per run, the fastest finished mode among the rows that have arrived.

    ``min`` over (total, mode_order, mode) is insensitive to arrival order
    and to a row arriving twice, so it needs no de-duplication state.
    """
    rows = run_log.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        F.col("mode"),
        F.col("mode_order").cast("int").alias("mode_order"),
        total_column().alias("total_s"),
    ).where(F.col("total_s").isNotNull())
    best = rows.groupBy("run_id").agg(
        F.min(F.struct("total_s", "mode_order", "mode")).alias("_w")
    )
    return best.select(
        "run_id", F.col("_w.mode").alias("mode"), F.col("_w.total_s").alias("total_s")
    )


def start_fastest_mode_stream(
    run_log: DataFrame,
    store,
    table: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain ``table`` with the fastest mode of every run seen so far."""
    return _start(streaming_fastest_frame(run_log), store, table, checkpoint, available_now)


# ---- CSV export files arriving in a folder -------------------------------------

LINES_SCHEMA = "file_id bigint, line_no int, line string"


def _csv_batch_handler(state, store, table: str, rejected_root: str):
    """foreachBatch body: validate this batch's files, merge their partials, publish.

    A file arrives whole, so each micro-batch holds complete files and is
    parsed on its own.  The micro-batch id is the step key of the durable
    partials: a batch replayed after a crash that had already committed is
    only republished, and one that had not is redone on the last commit.
    Rejected files go to ``rejected_root/batch=<id>``, overwritten on replay.
    """
    from usagelens.config import written
    from usagelens.functions.cleaning import encode_flag, parse_minutes
    from usagelens.operators.summary import KEY
    from usagelens.sources.csv_lines import STATUS_OK, file_headers, scan_csv_exports, validate_csv_files

    def handle(lines: DataFrame, batch_id: int) -> None:
        if not state.is_committed(batch_id):
            headers = file_headers(lines)
            status = written(validate_csv_files(lines, headers), "csv-status")
            status.where(F.col("status") != STATUS_OK).write.mode("overwrite").parquet(
                f"{rejected_root}/batch={batch_id}"
            )
            rows = scan_csv_exports(lines, status, headers).where(F.col("platform").isNotNull())
            clean = rows.select(
                F.col("platform").alias(KEY),
                parse_minutes("daily_time_spent_min").alias("minutes"),
                encode_flag("verified_account").alias("flag"),
            )
            state.apply(clean, batch_id, base_key=batch_id)
        store.write_replace(state.summary(), table)

    return handle


def start_csv_summary_stream(
    lines: DataFrame,
    state_root: str,
    store,
    table: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain ``table`` as the summary of every accepted CSV file that has arrived.

    ``lines`` is a streaming frame of ``(file_id, line_no, line)`` rows in
    which every file arrives whole.  Spark's checkpoint records which source
    files were read; ``state_root`` (shared storage) holds the merged
    partials, their commit log and the rejected-file side output, which
    ``rejected_files(spark, state_root)`` reads back.
    """
    from usagelens.plans.incremental import SummaryState

    state = SummaryState(lines.sparkSession, f"{state_root}/state")
    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_csv_batch_handler(state, store, table, f"{state_root}/rejected"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()


def rejected_files(spark: SparkSession, state_root: str) -> DataFrame:
    """Every rejected file listed by a CSV summary stream so far."""
    schema = "file_id bigint, status string, first_bad_line int, data_rows bigint, batch int"
    try:
        return spark.read.schema(schema).parquet(f"{state_root}/rejected")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
