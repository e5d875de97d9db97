import pytest

from usagelens.operators import runlog

MODES = ("single", "hybrid", "parallel")


@pytest.fixture(scope="module")
def log(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/run_timings.parquet")


@pytest.fixture(scope="module")
def distinct_rows(log):
    out = {}
    for r in log.collect():
        out[(r["run_id"], r["mode"])] = r
    return out


def _total(r):
    if r["read_s"] is None or r["process_s"] is None or r["load_s"] is None:
        return None
    return (r["read_s"] + r["process_s"]) + r["load_s"]


def _winners(distinct_rows):
    best = {}
    for (run, mode), r in distinct_rows.items():
        t = _total(r)
        if t is None:
            continue
        cand = (t, r["mode_order"], mode)
        if run not in best or cand < best[run]:
            best[run] = cand
    return best


def test_stage_totals(log, distinct_rows):
    got = {(r["run_id"], r["mode"]): r["total_s"] for r in runlog.run_stage_totals(log).collect()}
    assert got == {k: _total(r) for k, r in distinct_rows.items()}


def test_fastest_mode(log, distinct_rows):
    got = {r["run_id"]: (r["total_s"], r["mode"]) for r in runlog.fastest_mode(log).collect()}
    assert got == {k: (v[0], v[2]) for k, v in _winners(distinct_rows).items()}


def test_mode_win_counts(log, distinct_rows):
    win = _winners(distinct_rows)
    got = {r["mode"]: r for r in runlog.mode_win_counts(log).collect()}
    modes = {m for (_, m) in distinct_rows}
    assert set(got) == modes
    for m in modes:
        totals = [_total(r) for (run, mm), r in distinct_rows.items() if mm == m and _total(r) is not None]
        assert got[m]["runs_finished"] == len(totals)
        assert got[m]["runs_won"] == sum(1 for v in win.values() if v[2] == m)
    assert sum(r["runs_won"] for r in got.values()) == len(win)


def test_gaps(log, distinct_rows):
    runs = {}
    for (run, mode), r in distinct_rows.items():
        runs.setdefault(run, {})[mode] = r
    want = {}
    for run, ms in runs.items():
        missing = [m for m in MODES if m not in ms]
        unfinished = [m for m in MODES if m in ms and _total(ms[m]) is None]
        if missing or unfinished:
            want[run] = (missing, unfinished)
    got = {r[0]: (list(r[1]), list(r[2])) for r in runlog.run_log_gaps(log).collect()}
    assert got == want
