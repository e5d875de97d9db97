"""Column-level functions: cleaning rules and report formatting."""

from usagelens.functions.cleaning import (
    MISSING_TOKENS,
    NUMBER_PATTERN,
    encode_flag,
    is_missing,
    null_if_missing,
    parse_minutes,
)
from usagelens.functions.formatting import decimal_label, round_half_even

__all__ = [
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "encode_flag",
    "is_missing",
    "null_if_missing",
    "parse_minutes",
    "decimal_label",
    "round_half_even",
]
