"""Run-log analytics: stage totals, fastest mode per run, wins and gaps.

The run log holds one row per run and mode; a row logged twice is an exact
copy.  Everything groups by ``run_id`` (or by mode), with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPECTED_MODES = ("single", "hybrid", "parallel")  # in their run order 0, 1, 2
STAGES = ("read_s", "process_s", "load_s")


def total_column() -> Column:
    """read + process + load, added in that order; NULL if any stage is NULL."""
    return (F.col("read_s") + F.col("process_s")) + F.col("load_s")


def run_stage_totals(run_log: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per distinct (run, mode) with its stage seconds and total.

    A logged run log repeats a row only as an exact copy, so de-duplicating
    on ``(run_id, mode)`` keeps one of identical rows.  ``deduplicate=False``
    keeps every input row, for logs whose rows are all distinct by design.
    """
    rows = run_log.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        "mode",
        F.col("mode_order").cast("int").alias("mode_order"),
        *[F.col(s).cast("double").alias(s) for s in STAGES],
    )
    if deduplicate:
        rows = rows.dropDuplicates(["run_id", "mode"])
    return rows.withColumn("total_s", total_column())


def _winner_struct() -> Column:
    # smallest total first, then the earlier mode; NULL totals never reach here
    return F.struct(F.col("total_s"), F.col("mode_order"), F.col("mode"))


def fastest_mode(run_log: DataFrame) -> DataFrame:
    """Per run: the mode with the smallest finished total, the earlier mode on ties.

    Copies of a row cannot change a minimum, so duplicates need no separate
    pass; ``min`` of a struct is an ordinary partial aggregate.
    """
    rows = run_log.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        "mode",
        F.col("mode_order").cast("int").alias("mode_order"),
        total_column().alias("total_s"),
    ).where(F.col("total_s").isNotNull())
    best = rows.groupBy("run_id").agg(F.min(_winner_struct()).alias("_w"))
    return best.select(
        "run_id", F.col("_w.mode").alias("mode"), F.col("_w.total_s").alias("total_s")
    )


def mode_win_counts(run_log: DataFrame) -> DataFrame:
    """Per mode: runs finished, runs won and the mean finished total.

    One grouping by run holds its few modes, repeated rows once, and finds
    the winner among them.
    """
    rows = run_log.select(
        "run_id", total_column().alias("total_s"), F.col("mode_order").cast("int").alias("mode_order"), "mode"
    )
    per_run = rows.groupBy("run_id").agg(F.collect_set(_winner_struct()).alias("_modes"))
    finished = F.filter("_modes", lambda m: m["total_s"].isNotNull())
    marked = per_run.select(F.array_min(finished)["mode"].alias("_winner"), F.inline("_modes"))
    return marked.groupBy("mode").agg(
        F.min("mode_order").alias("mode_order"),
        F.count("total_s").cast("bigint").alias("runs_finished"),
        F.count(F.when(F.col("_winner") == F.col("mode"), 1)).cast("bigint").alias("runs_won"),
        F.avg("total_s").alias("avg_total_s"),
    )


def run_log_gaps(run_log: DataFrame, expected=EXPECTED_MODES) -> DataFrame:
    """Runs lacking an expected mode or holding a mode with an unfinished stage."""
    expected = list(expected)
    unfinished = F.col("read_s").isNull() | F.col("process_s").isNull() | F.col("load_s").isNull()
    per_run = run_log.groupBy(F.col("run_id").cast("bigint").alias("run_id")).agg(
        F.collect_set("mode").alias("_modes"),
        F.collect_set(F.when(unfinished, F.col("mode"))).alias("_unfinished"),
    )
    exp = F.array(*[F.lit(m) for m in expected])
    missing = F.filter(exp, lambda m: ~F.array_contains(F.col("_modes"), m))
    # unfinished modes in expected order first, then any other mode by name
    unfinished_sorted = F.concat(
        F.filter(exp, lambda m: F.array_contains(F.col("_unfinished"), m)),
        F.array_sort(F.filter(F.col("_unfinished"), lambda m: ~F.array_contains(exp, m))),
    )
    return (
        per_run.select(
            "run_id",
            missing.alias("missing_modes"),
            unfinished_sorted.alias("unfinished_modes"),
        )
        .where((F.size("missing_modes") > 0) | (F.size("unfinished_modes") > 0))
    )


# ---- SQL statements of the same results, for checking ----------------------------

# Stage seconds and total per distinct (run, mode).
RUN_STAGE_TOTALS_SQL = """
SELECT DISTINCT run_id, mode, mode_order, read_s, process_s, load_s,
       read_s + process_s + load_s AS total_s
FROM run_timings
"""

# Per run, the finished mode with the smallest total, the earlier mode on ties.
FASTEST_MODE_SQL = """
WITH t AS (
  SELECT DISTINCT run_id, mode, mode_order, read_s + process_s + load_s AS total_s
  FROM run_timings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY total_s, mode_order) AS rn
  FROM t WHERE total_s IS NOT NULL
)
SELECT run_id, mode, total_s FROM ranked WHERE rn = 1
"""

# Per mode: runs finished, runs won and the mean finished total.
MODE_WIN_COUNTS_SQL = f"""
WITH t AS (
  SELECT DISTINCT run_id, mode, mode_order, read_s + process_s + load_s AS total_s
  FROM run_timings
), w AS ({FASTEST_MODE_SQL})
SELECT t.mode, CAST(min(t.mode_order) AS INTEGER) AS mode_order,
       count(t.total_s) AS runs_finished, count(w.run_id) AS runs_won,
       avg(t.total_s) AS avg_total_s
FROM t LEFT JOIN w ON t.run_id = w.run_id AND t.mode = w.mode
GROUP BY t.mode
"""

# Runs lacking an expected mode or holding a mode with an unfinished stage.
RUN_LOG_GAPS_SQL = """
WITH per_run AS (
  SELECT run_id,
         list(DISTINCT mode) AS modes,
         coalesce(list(DISTINCT mode) FILTER (
           WHERE read_s IS NULL OR process_s IS NULL OR load_s IS NULL), []) AS unfinished
  FROM run_timings GROUP BY run_id
), gaps AS (
  SELECT run_id,
         list_filter(['single', 'hybrid', 'parallel'], lambda m: NOT list_contains(modes, m))
           AS missing_modes,
         list_filter(['single', 'hybrid', 'parallel'], lambda m: list_contains(unfinished, m))
           AS unfinished_modes
  FROM per_run
)
SELECT run_id, missing_modes, unfinished_modes FROM gaps
WHERE len(missing_modes) > 0 OR len(unfinished_modes) > 0
"""
