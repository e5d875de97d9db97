"""What a new platform summary would change in the stored one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.operators.summary import KEY

# Measures that differ by no more than this part of the larger one are the same.
TOLERANCE = 1e-9

_MEASURES = {"Avg_Daily_Usage_Hours": "hours", "Verified_Account_Ratio": "ratio", "User_Count": "users"}


def _same(a: str, b: str) -> Column:
    near = F.abs(F.col(a) - F.col(b)) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    finite = F.greatest(F.abs(a), F.abs(b)) < float("inf")
    return F.col(a).eqNullSafe(F.col(b)) | F.coalesce(finite & near, F.lit(False))


def summary_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per platform of either summary with both sides' values and a ``status``.

    The status is ``added`` (only in ``fresh``), ``removed`` (only in
    ``stored``), ``same`` or ``changed``.  Counts must be equal to be the same;
    hours and ratio may differ by rounding.  Names are compared exactly.
    """
    sides = [
        df.select(KEY, F.lit(True).alias(f"in_{side}"), *[F.col(c).alias(f"{side}_{short}") for c, short in _MEASURES.items()])
        for side, df in (("stored", stored), ("fresh", fresh))
    ]
    same = F.col("stored_users").eqNullSafe(F.col("fresh_users")) & _same("stored_hours", "fresh_hours") & _same("stored_ratio", "fresh_ratio")
    status = (
        F.when(F.col("in_stored").isNull(), "added").when(F.col("in_fresh").isNull(), "removed").when(same, "same").otherwise("changed")
    )
    return sides[0].join(sides[1], KEY, "full_outer").select(
        KEY, status.alias("status"), *[f"{side}_{short}" for short in _MEASURES.values() for side in ("stored", "fresh")]
    )
