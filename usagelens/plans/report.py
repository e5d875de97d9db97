"""The report over a stored platform summary.

The summary is read once and persisted; every report table is derived from
it.  Per-platform columns are narrow projections, the k-means fit reads the
persisted points a few times and returns only k centres, and the two
rankings are global sorts numbered without a single-partition window
(``ranking.add_positions``).  The wide per-platform frame is checkpointed,
and the report tables are written from it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.metrics import (
    HOURS,
    KEY,
    RATIO,
    USERS,
    efficiency_label,
    hours_label,
    hours_per_1k_column,
    quadrant_column,
    round_metrics,
)
from usagelens.operators.ranking import add_positions
from usagelens.operators.segments import assign_segments, cluster_summary
from usagelens.operators.stats import metric_correlation
from usagelens.plans.etl import DEFAULT_TABLE, etl_job

# Report table names, written with the caller's prefix.
REPORT_TABLES = (
    "preview",
    "usage",
    "quadrants",
    "segments",
    "popularity",
    "correlation",
    "efficiency",
    "cluster_summary",
)

WIDE_COLUMNS = (
    KEY,
    HOURS,
    RATIO,
    USERS,
    "hours_label",
    "quadrant",
    "Hours_per_1k_Users",
    "efficiency_label",
    "popularity_position",
    "efficiency_position",
    "Cluster",
)


def report_frame(summary: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """One wide row per platform with every per-platform report column."""
    segmented = assign_segments(summary, k=k, seed=seed)
    wide = segmented.select(
        KEY,
        HOURS,
        RATIO,
        USERS,
        hours_label().alias("hours_label"),
        quadrant_column().alias("quadrant"),
        hours_per_1k_column().alias("Hours_per_1k_Users"),
        F.col("Cluster"),
    ).withColumn("efficiency_label", efficiency_label("Hours_per_1k_Users"))
    wide = add_positions(wide, [F.desc(USERS), F.asc(KEY)], "popularity_position")
    wide = add_positions(
        wide, [F.desc_nulls_last("Hours_per_1k_Users"), F.asc(KEY)], "efficiency_position"
    )
    return wide.select(*WIDE_COLUMNS)


def report_tables(wide: DataFrame, summary: DataFrame) -> dict[str, DataFrame]:
    """The report's tables, by name, from the wide frame and the summary."""
    return {
        "preview": round_metrics(summary),
        "usage": wide.select(KEY, HOURS, RATIO, "hours_label"),
        "quadrants": wide.select(KEY, HOURS, RATIO, USERS, "quadrant"),
        "segments": wide.select(
            KEY, HOURS, RATIO, USERS, F.col("Cluster").cast("string").alias("Cluster")
        ),
        "popularity": wide.select(
            F.col("popularity_position").alias("rank_position"), KEY, USERS
        ),
        "correlation": metric_correlation(summary),
        "efficiency": wide.select(
            F.col("efficiency_position").alias("rank_position"),
            KEY,
            "Hours_per_1k_Users",
            "efficiency_label",
        ),
        "cluster_summary": cluster_summary(wide),
    }


@dataclass
class Report:
    """Names of the written report tables and the wide per-platform frame."""

    tables: dict[str, str]
    wide: DataFrame


def report_job(
    store,
    input_name: str = DEFAULT_TABLE,
    output_prefix: str = "report",
    k: int = 5,
    seed: int = 42,
    output_store=None,
) -> Report:
    """Read the named summary table whole and write every report table.

    ``output_store`` defaults to ``store``.  An output table that is the input
    itself is refused: overwriting the table a plan reads would leave it empty.
    """
    output_store = output_store or store
    names = {t: f"{output_prefix}_{t}" for t in REPORT_TABLES}
    if any(store.same_table(output_store, input_name, name) for name in names.values()):
        raise ValueError(f"report output would overwrite its input {input_name!r}")
    summary = store.read(input_name).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wide = report_frame(summary, k=k, seed=seed).checkpoint(eager=True)
        for table, df in report_tables(wide, summary).items():
            output_store.write_replace(df, names[table])
    finally:
        summary.unpersist()
    return Report(names, wide)


def table_sizes(store, tables: dict[str, str]) -> DataFrame:
    """``report_table`` and ``row_count`` of every table of a report, each read back by its stored name."""
    counts = [
        store.read(name).agg(F.count("*").alias("row_count")).select(F.lit(table).alias("report_table"), "row_count")
        for table, name in tables.items()
    ]
    return reduce(DataFrame.unionAll, counts)


def etl_then_report(records: DataFrame, store, k: int = 5, seed: int = 42) -> Report:
    """Run the ETL with its defaults, then the report on the table it returned."""
    written = etl_job(records, store)
    return report_job(store, input_name=written, k=k, seed=seed)
