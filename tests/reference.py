"""Plain-Python statements of the cleaning and summary rules, for brute-force checks."""

from __future__ import annotations

import math
import re

MISSING = {
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}

_NUMBER = re.compile(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))")


def missing(v):
    return v is None or v == "" or v in MISSING


def minutes(v):
    if missing(v):
        return None
    t = v.strip(" \t\n\r\f\v")
    if not _NUMBER.fullmatch(t):
        return None
    return float(t)


def flag(v):
    return {"Yes": 1, "No": 0}.get(v) if v is not None else None


def summary(rows):
    """rows: iterable of (platform, minutes_text, flag_text) -> {platform: (h, r, n)}."""
    groups = {}
    for p, m, f in rows:
        if missing(p):
            continue
        g = groups.setdefault(p, [[], [], 0])
        x = minutes(m)
        if x is not None:
            g[0].append(x)
        y = flag(f)
        if y is not None:
            g[1].append(y)
        g[2] += 1
    out = {}
    for p, (ms, fs, n) in groups.items():
        mean = math.fsum(ms) / len(ms) if ms else None
        if ms and any(math.isinf(v) for v in ms):
            mean = sum(ms) / len(ms)
        h = None if mean is None or math.isnan(mean) else mean / 60.0
        r = sum(fs) / len(fs) if fs else None
        out[p] = (h, r, n)
    return out


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
