"""Rounding and label formatting for report values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Scale by 10**digits in double, round half to even, scale back.

    This is binary floating-point rounding: 1.015 becomes 1.01 because
    1.015 * 100 is 101.49999999999999 as a double.  ``round``/``bround``
    round the decimal value instead and would give 1.02.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _large_label(value: Column) -> Column:
    """The shortest decimal of a positive double that Spark prints with an exponent, written out.

    Spark may print one digit too many, so 15 and 16 digits are tried first:
    the first that reads back as the same double is it.
    """

    def written_out(text: Column) -> Column:
        exponent = F.substring_index(text, "E", -1).try_cast("int")
        mantissa = F.substring_index(text, "E", 1).try_cast("decimal(20,17)")
        tries = F.array(*[F.round(mantissa, places).cast("decimal(20,17)") for places in (14, 15)])
        same = F.filter(tries, lambda t: F.concat(t.cast("string"), F.lit("E"), exponent).try_cast("double") == value)
        return _let(F.coalesce(F.get(same, F.lit(0)), mantissa).cast("string"), lambda digits: placed(digits, exponent))

    def placed(digits: Column, exponent: Column) -> Column:
        whole = F.instr(digits, ".") - 1 + exponent
        digits = F.replace(digits, F.lit("."))
        rest = F.regexp_replace(F.substring(digits, whole + 1, F.length(digits)), "(?<=.)0+$", "")
        return F.concat(F.rpad(digits, whole, F.lit("0")), F.lit("."), F.when(rest == "", "0").otherwise(rest))

    return _let(value.cast("string"), written_out)


def decimal_label(c: str | Column, digits: int, suffix: str = "") -> Column:
    """Label text of a value rounded to ``digits`` places.

    The rounded double prints as its shortest round-trip decimal with at
    least one digit after the point and no exponent (5 prints ``5.0``).
    Up to 15 digits that is the whole number of 10**-digits itself, printed
    through a decimal.  NULL and non-finite values give NULL.
    """
    scale = 10**digits

    def label(units: Column) -> Column:
        as_decimal = units.try_cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")
        text = as_decimal.try_cast(f"decimal(38,{digits})").cast("string")
        plain = F.regexp_replace(text, r"(\.\d*?\d)0+$", "$1")
        large = _let(units / F.lit(float(scale)), _large_label)
        return F.when(units < 1e15, plain).when(units < float("inf"), large)

    # a value that rounds to zero keeps its minus sign, as the double does
    sign = F.when(_col(c).cast("string").startswith("-"), "-").otherwise("")
    return F.concat(sign, _let(F.abs(F.rint(_col(c) * F.lit(float(scale)))), label), F.lit(suffix))
