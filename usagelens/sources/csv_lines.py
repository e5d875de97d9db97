"""CSV export files held as a table of physical lines.

Each file is a group of ``(file_id, line_no, line)`` rows.  Parsing stays in
Spark SQL: a line is split at commas outside double quotes with one regular
expression, quoted fields are unquoted, and columns are bound by the header
name of their own file, never by position.  Files with a missing required
column or a data row longer than the header are rejected whole.

Plan shape: the header lines are a filter of the same scan.  Headers and
file statuses are per-file tables (one row per file): they are written to the
shared folder, and Spark broadcasts them as long as their bytes allow, so the
data lines are parsed where they are read and never shuffled by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.config import written
from usagelens.functions.cleaning import null_if_missing

# Header names every export file must carry, and the output column each feeds.
REQUIRED_HEADERS = {
    "Platform": "platform",
    "Daily Time Spent (min)": "daily_time_spent_min",
    "Verified Account": "verified_account",
}

# One field per match, each match opening with the comma before its field (a
# comma is put in front of the line).  A field is a row of quoted parts, which may
# hold commas and line breaks, and of other text.  Nothing that was matched is
# given back, so a long field needs no backtracking stack.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
# The inside of a field's opening quoted part, doubled quotes included, and what follows it.
_QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)'

STATUS_OK = "ok"
STATUS_MISSING_COLUMN = "missing_column"
STATUS_TOO_MANY_FIELDS = "too_many_fields"


def _clean_line(line: Column, line_no: Column) -> Column:
    """Drop a carriage return at the end and a byte-order mark opening line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """array<string> of a line's fields, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, _QUOTED, 2),
            ),
        ).otherwise(f),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file that has a line 1: ``file_id`` and its ``header`` fields.

    The table is written once for all steps that bind lines to their header.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_id",
        split_fields(_clean_line(F.col("line"), F.col("line_no"))).alias("header"),
    )
    return written(headers, "csv-headers")


def _parsed(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """All lines with their fields, their file's header and whether they are data."""
    cleaned = lines.select(
        "file_id", "line_no", _clean_line(F.col("line"), F.col("line_no")).alias("line")
    )
    return cleaned.join(headers, "file_id", "left").select(
        "file_id",
        "line_no",
        "header",
        split_fields(F.col("line")).alias("fields"),
        ((F.col("line_no") > 1) & (F.col("line") != "")).alias("is_data"),
    )


def validate_csv_files(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Status of every export file: ok, missing_column or too_many_fields.

    ``first_bad_line`` is the first data line longer than the header (for
    any status) and ``data_rows`` counts the non-empty lines after line 1.
    One grouping gives all of it, with one partial row per file and task.
    """
    parsed = _parsed(lines, file_headers(lines) if headers is None else headers)
    required = F.array(*[F.lit(name) for name in REQUIRED_HEADERS])
    complete = F.coalesce(F.size(F.array_except(required, "header")) == 0, F.lit(False))
    too_many = F.col("is_data") & (F.size("fields") > F.size("header"))
    per_file = parsed.groupBy("file_id").agg(
        F.bool_and(complete).alias("complete"),
        F.min(F.when(too_many, F.col("line_no"))).cast("int").alias("first_bad_line"),
        F.count_if("is_data").alias("data_rows"),
    )
    return per_file.select(
        "file_id",
        F.when(~F.col("complete"), F.lit(STATUS_MISSING_COLUMN))
        .when(F.col("first_bad_line").isNotNull(), F.lit(STATUS_TOO_MANY_FIELDS))
        .otherwise(F.lit(STATUS_OK))
        .alias("status"),
        "first_bad_line",
        "data_rows",
    )


def _field(name: str) -> Column:
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    value = F.when(
        (pos > 0) & (pos <= F.size("fields")), F.element_at(F.col("fields"), pos)
    )
    return null_if_missing(value)


def scan_csv_exports(
    lines: DataFrame,
    status: DataFrame | None = None,
    headers: DataFrame | None = None,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of the accepted export files, bound by header name.

    One row per data line of a file whose status is ok: ``file_id``,
    ``line_no`` and the values of ``columns`` (header name to column, by default
    the required ones) as text, missing fields (absent, empty or a
    missing-value token) as NULL.  Pass ``status`` and ``headers``
    when they are already written, so they are not derived twice.
    """
    if headers is None:
        headers = file_headers(lines)
    if status is None:
        status = written(validate_csv_files(lines, headers), "csv-status")
    ok_files = status.where(F.col("status") == STATUS_OK).select("file_id")
    accepted = _parsed(lines, headers).where("is_data").join(ok_files, "file_id", "left_semi")
    return accepted.select(
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        *[_field(h).alias(out) for h, out in (columns or REQUIRED_HEADERS).items()],
    )
