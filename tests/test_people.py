"""Per-user, per-day and change reports against plain loops over the rows."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests import reference
from usagelens.operators.changes import summary_changes
from usagelens.operators.people import latest_user_summary, platform_switches
from usagelens.operators.summary import platform_summary
from usagelens.plans.daily import DailySummary
from usagelens.sources.tables import read_user_records

FIELDS = "user_id long, platform string, daily_time_spent_min string, verified_account string, batch_id long, exported_at timestamp"
RECORDS = FIELDS.replace(" long", "").replace(" string", "").replace(" timestamp", "").split(", ")
NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["odd", "sf0.001", "made"])
def records(request, spark, data_root):
    if request.param != "made":
        return read_user_records(spark, f"{data_root}/{request.param}").select(RECORDS)
    # made-up records that tie in time, batch and platform
    texts = ["A", "a", "B", None, "N/A", "é"]
    rows = [
        (i % 7, texts[i * i % 6], [None, "60", "x", "90"][i % 4], ["Yes", None, "No"][i % 3], i % 4, None if i % 11 == 0 else NOON + timedelta(hours=7 * (i % 5)))
        for i in range(300)
    ]
    return spark.createDataFrame(rows + rows[:40], FIELDS).repartition(5)


@pytest.fixture(scope="module")
def rows(records):
    micros = F.unix_micros("exported_at").alias("time")
    return [r for r in records.select(*RECORDS[:-1], micros).collect() if not reference.missing(r.platform)]


def _key(text):
    return (text is not None, (text or "").encode())


def _check(got, want):
    assert got.keys() == want.keys()
    for key, (hours, ratio, n) in want.items():
        assert reference.close(got[key][0], hours) and reference.close(got[key][1], ratio) and got[key][2] == n


def test_newest_record_of_each_user(records, rows):
    best = {}
    for r in rows:
        rank = (r.time is None, -(r.time or 0), -r.batch_id, *map(_key, r[1:4]))
        if r.user_id not in best or rank < best[r.user_id][0]:
            best[r.user_id] = rank, r[1:4]
    _check({r[0]: tuple(r[1:]) for r in latest_user_summary(records).collect()}, reference.summary(v for _, v in best.values()))


def test_moves_between_platforms(records, rows):
    by_user, moves, users = defaultdict(set), Counter(), defaultdict(set)
    for r in rows:
        if r.time is not None:
            by_user[r.user_id].add((r.time, r.platform.encode(), r.platform))
    for user, visits in by_user.items():
        names = [v[2] for v in sorted(visits)]
        for pair in zip(names[:-1], names[1:]):
            if pair[0] != pair[1]:
                moves[pair] += 1
                users[pair].add(user)
    got = {(r[0], r[1]): (r.moves, r.users) for r in platform_switches(records).collect()}
    assert got == {pair: (n, len(users[pair])) for pair, n in moves.items()}


def _by_day(rows):
    days = defaultdict(list)
    for r in rows:
        day = None if r.time is None else datetime.fromtimestamp(r.time / 1e6, timezone.utc).date()
        days[day].append(r[1:4])
    return {(day, name): v for day, values in days.items() for name, v in reference.summary(values).items()}


def test_days_after_any_order_of_loads(spark, records, rows, tmp_path):
    ids = sorted({r.batch_id for r in rows})
    late, early = ids[len(ids) // 2 :], ids[: len(ids) // 2]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        daily = DailySummary(spark, str(tmp_path))
        for part in (late, early, late[:1]):
            daily.load(records.where(F.col("batch_id").isin(part)))
        _check({(r[0], r[1]): tuple(r[2:]) for r in daily.read().collect()}, _by_day(rows))
        # Batches that come again without rows are taken out.
        daily.load(records.where("false"), records.where(F.col("batch_id").isin(late)))
        _check({(r[0], r[1]): tuple(r[2:]) for r in daily.read().collect()}, _by_day([r for r in rows if r.batch_id in early]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_load_leaves_other_days_alone(spark, tmp_path):
    def delivery(batch, *days):
        return spark.createDataFrame([(1, "A", "60", "Yes", batch, NOON + timedelta(days=d)) for d in days], FIELDS)

    daily = DailySummary(spark, str(tmp_path), "days")
    daily.load(delivery(1, 0, 1, 2))
    files = {p for p in tmp_path.rglob("*.parquet")}
    daily.load(delivery(2, 1, 3))
    gone = {p.parent.name for p in files if not p.exists()}
    assert gone == {"export_day=2026-03-02"}
    assert [r.User_Count for r in daily.read().orderBy("export_day").collect()] == [1, 2, 1, 1]


def test_changes_between_summaries(spark):
    fields = "Most_Used_Platform string, Avg_Daily_Usage_Hours double, Verified_Account_Ratio double, User_Count long"
    inf = math.inf
    stored = {"same": (1.0, None, 3), "near": (1.0, 0.5, 3), "inf": (inf, 0.5, 3), "-inf": (inf, 0.5, 3), "count": (1.0, 0.5, 3), "null": (None, 0.5, 3), "far": (1.0, 0.5, 3), "old": (1.0, 0.5, 3), "Case": (0.0, 0.0, 1)}
    fresh = {"same": (1.0, None, 3), "near": (1.0 + 9e-10, 0.5, 3), "inf": (inf, 0.5, 3), "-inf": (-inf, 0.5, 3), "count": (1.0, 0.5, 4), "null": (2.0, 0.5, 3), "far": (1.0 + 2e-9, 0.5, 3), "new": (None, None, 1), "case": (0.0, 0.0, 1)}
    frames = [spark.createDataFrame([(k, *v) for k, v in side.items()], fields) for side in (stored, fresh)]
    got = {r[0]: r for r in summary_changes(*frames).collect()}
    assert {k: r.status for k, r in got.items()} == {
        "same": "same", "near": "same", "inf": "same", "-inf": "changed", "count": "changed", "null": "changed",
        "far": "changed", "old": "removed", "new": "added", "Case": "removed", "case": "added",
    }
    assert tuple(got["null"])[2:] == (None, 2.0, 0.5, 0.5, 3, 3)
    assert tuple(got["new"])[2:] == (None, None, None, None, None, 1)


def test_no_change_against_itself(records):
    summary = platform_summary(records)
    assert {r.status for r in summary_changes(summary, summary).collect()} == {"same"}
