"""Cleaning rules for raw user fields, as Spark column expressions.

All rules are plain built-in expressions, so they stay inside whole-stage
codegen and push no Python into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values a CSV export uses for "no value"; a field equal to one of these
# (exactly, case and spaces included) is missing, like an empty field.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# A decimal number with optional sign, point and exponent, or inf/infinity
# in any case, with surrounding white space allowed.  Group 1 is the number
# without the white space.  Java regex: \d and \s are ASCII-only here.
NUMBER_PATTERN = (
    r"^\s*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity)))\s*\z"
)

FLAG_YES = "Yes"
FLAG_NO = "No"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the text is NULL, empty or a missing-value token."""
    c = _col(c)
    return c.isNull() | (c == "") | c.isin(*MISSING_TOKENS)


def null_if_missing(c: str | Column) -> Column:
    """The text unchanged, or NULL when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def parse_minutes(c: str | Column) -> Column:
    """Raw minutes text to double; NULL when missing or not a decimal number.

    Missing-value tokens never match the pattern, so they need no separate
    test.  Values too large for a double become +/-infinity, and no range
    check is applied.
    """
    c = _col(c)
    number = F.regexp_extract(c, NUMBER_PATTERN, 1)
    return F.when(number != "", number.try_cast("double"))


def encode_flag(c: str | Column) -> Column:
    """1 for exactly ``Yes``, 0 for exactly ``No``, NULL for anything else."""
    c = _col(c)
    return F.when(c == FLAG_YES, F.lit(1)).when(c == FLAG_NO, F.lit(0)).cast("int")


# The missing-value tokens as a SQL list, for the check queries of other modules.
MISSING_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

# The same rules as SQL expressions over the raw columns, for the check queries.
_SQL_SPACE = "[ \\t\\n\\x0B\\f\\r]*"
MINUTES_SQL = (
    "CASE WHEN regexp_full_match(daily_time_spent_min, '"
    + _SQL_SPACE
    + "[+-]?(?:(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))"
    + _SQL_SPACE
    + "') THEN TRY_CAST(trim(daily_time_spent_min, ' ' || chr(9) || chr(10) || chr(11)"
    " || chr(12) || chr(13)) AS DOUBLE) END"
)
FLAG_SQL = "CAST(CASE verified_account WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER)"
PLATFORM_MISSING_SQL = (
    f"(platform IS NULL OR platform = '' OR platform IN ({MISSING_TOKENS_SQL}))"
)
