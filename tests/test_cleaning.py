import math
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import reference
from usagelens.functions.cleaning import encode_flag, null_if_missing, parse_minutes
from usagelens.functions.formatting import decimal_label, round_half_even

MINUTE_TEXTS = [
    "90", "12.5", " 45 ", "\t30", "1.5E+02", "+7", "7.", ".5", "-3", "0", "1440", "99999",
    "inf", "Infinity", "-inf", "+INF", "1e400", "abc", "1d", "2f", "1,5", "1_000", "0x1p3",
    "12 min", "NaN", "nan", "", " ", None, "N/A", "e5", ".", "+", "1e", "1.2.3", "٣",
]


def test_parse_minutes_matches_rule(spark):
    df = spark.createDataFrame([(t,) for t in MINUTE_TEXTS], "t string")
    got = {r["t"]: r["m"] for r in df.select("t", parse_minutes("t").alias("m")).collect()}
    for t in MINUTE_TEXTS:
        want = reference.minutes(t)
        assert reference.close(got[t], want), (t, got[t], want)


def test_parse_minutes_examples(spark):
    df = spark.createDataFrame([("1.5E+02",), ("1e400",), ("-inf",), ("12 min",)], "t string")
    got = [r[0] for r in df.select(parse_minutes("t")).collect()]
    assert got[0] == 150.0 and got[1] == math.inf and got[2] == -math.inf and got[3] is None


def test_encode_flag_is_exact(spark):
    texts = ["Yes", "No", "yes", "YES", " Yes", "No ", "Y", "N", "1", "0", "true", "Maybe", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["f"] for r in df.select("t", encode_flag("t").alias("f")).collect()}
    assert got["Yes"] == 1 and got["No"] == 0
    assert all(got[t] is None for t in texts[2:])


def test_null_if_missing_keeps_other_text(spark):
    texts = ["N/A", "NA", "null", "<NA>", "#N/A", "", None, " ", " TikTok", "nan ", "NaN"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", null_if_missing("t").alias("p")).collect()}
    for t in texts:
        assert got[t] == (None if reference.missing(t) else t)


@pytest.mark.parametrize(
    "x,want", [(0.125, 0.12), (0.545, 0.55), (1.005, 1.0), (1.015, 1.01), (2.665, 2.66)]
)
def test_round_half_even_in_double(spark, x, want):
    got = spark.range(1).select(round_half_even(F.lit(x), 2)).first()[0]
    assert got == want


def _python_label(x, digits):
    scale = 10.0**digits
    text = format(Decimal(repr(float(np.rint(x * scale)) / scale)), "f")
    return text if "." in text else text + ".0"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e300, max_value=1e300, allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
@example([-0.0, -0.001, 333333333333333.3, 2e23, 8.41e21, 9.5e15, 1e15, 1e33, 1e300, 123456.785])
def test_decimal_label_is_shortest_repr(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double")
    got = df.select("i", decimal_label("x", 2), decimal_label("x", 1, " ч")).collect()
    for i, two, one in got:
        assert two == _python_label(xs[i], 2), xs[i]
        assert one == _python_label(xs[i], 1) + " ч", xs[i]


def test_decimal_label_examples(spark):
    row = spark.range(1).select(
        decimal_label(F.lit(5.0), 1), decimal_label(F.lit(3.666667), 2),
        decimal_label(F.lit(2.25), 1, " ч"), decimal_label(F.lit(None).cast("double"), 2),
    ).first()
    assert list(row) == ["5.0", "3.67", "2.2 ч", None]
