"""Platform names the summary keeps apart that differ only in case, space or Unicode form.

Plan: the records are first reduced to one row per distinct raw platform
text with its row count (partial aggregate before the shuffle, so a platform
holding a large share of the rows costs one partial row per task).  Only
those distinct texts go through the normal-form function, an Arrow-batched
pandas UDF, because Spark has no built-in NFKC normalization or full case
folding.  A second grouping by the normal form collects the variants; a
normal form's list holds distinct raw texts, never records.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from usagelens.functions.cleaning import is_missing


# Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def normal_form_text(value: str | None) -> str | None:
    """NFKC, then full case folding, then white-space runs to one space, trimmed."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    return WHITE_SPACE.sub(" ", folded).strip(" ")


@pandas_udf(StringType())
def normal_form(values: pd.Series) -> pd.Series:
    """Vectorized ``normal_form_text`` over an Arrow batch of platform names."""
    return values.map(normal_form_text, na_action="ignore")


def platform_key_variants(records: DataFrame) -> DataFrame:
    """Normal forms reached by two or more distinct raw platform texts."""
    distinct_names = (
        records.where(~is_missing("platform"))
        .groupBy("platform")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    normalized = distinct_names.select(
        normal_form(F.col("platform")).alias("normal_form"), "platform", "_rows"
    )
    grouped = normalized.groupBy("normal_form").agg(
        F.array_sort(F.collect_list("platform")).alias("variants"),
        F.count(F.lit(1)).cast("bigint").alias("variant_count"),
        F.sum("_rows").cast("bigint").alias("row_count"),
    )
    return grouped.where(F.col("variant_count") >= 2).select(
        "normal_form", "variants", "variant_count", "row_count"
    )
