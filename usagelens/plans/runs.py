"""Run-log comparison job: stage totals and fastest modes stored as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from usagelens.operators.runlog import fastest_mode, run_stage_totals

STAGE_TOTALS_TABLE = "run_stage_totals"
FASTEST_MODE_TABLE = "run_fastest_mode"


def run_comparison_job(
    run_log: DataFrame,
    store,
    totals_name: str = STAGE_TOTALS_TABLE,
    fastest_name: str = FASTEST_MODE_TABLE,
) -> tuple[str, str]:
    """Write per-(run, mode) stage totals and per-run fastest modes, replacing both.

    Both are keyed aggregations over the run log (partial aggregation before
    the shuffle on ``run_id``).  Returns the two table names.
    """
    totals = store.write_replace(run_stage_totals(run_log), totals_name)
    fastest = store.write_replace(fastest_mode(run_log), fastest_name)
    return totals, fastest
