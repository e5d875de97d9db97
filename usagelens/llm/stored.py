"""Tables written to the shared folder between the steps of a job, and names for added columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from usagelens.config import new_run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost. The shuffle files behind ``df`` are removed once it is
    written, so a job of many steps needs no more disk than its largest.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def fresh(columns: Iterable[str], name: str) -> str:
    """``name``, or a longer one if a column is already called that (in any case)."""
    taken = {c.lower() for c in columns}
    return name if name.lower() not in taken else f"{name}_{uuid.uuid4().hex[:8]}"
