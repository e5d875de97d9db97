"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import validate_identifier

# User columns of the raw export, all carried as text exactly as the CSV had them.
USER_TEXT_COLUMNS = (
    "platform",
    "daily_time_spent_min",
    "verified_account",
    "country",
    "age",
    "bio",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of a data folder (``<dir>/<name>.parquet``)."""
    validate_identifier(name)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw user records with every user column as text.

    The export carries user values as raw text; casting here keeps that
    contract even if a writer stored a column with another type.
    """
    df = read_table(spark, data_dir, "user_records")
    return df.select(
        *[
            F.col(c).cast("string").alias(c) if c in USER_TEXT_COLUMNS else F.col(c)
            for c in df.columns
        ]
    )
