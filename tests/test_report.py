import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.operators import metrics, segments, stats
from usagelens.operators.ranking import add_positions
from usagelens.plans import report
from usagelens.sources.store import ParquetTableStore

KEY, HOURS, RATIO, USERS = metrics.KEY, metrics.HOURS, metrics.RATIO, metrics.USERS


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/platform_stats.parquet")


@pytest.fixture(scope="module")
def rows(stored):
    return stored.collect()


def _finite(v):
    return v is not None and math.isfinite(v)


def test_quadrants(stored, rows):
    got = {r[KEY]: r["quadrant"] for r in metrics.usage_quadrants(stored).collect()}
    for r in rows:
        h, q = r[HOURS], r[RATIO]
        if h is None or q is None:
            want = None
        else:
            want = {(True, True): "both_high", (True, False): "hours_only",
                    (False, True): "ratio_only", (False, False): "both_low"}[(h >= 2.0, q >= 0.5)]
        assert got[r[KEY]] == want


def test_hours_per_1k(stored, rows):
    got = {r[KEY]: r["Hours_per_1k_Users"] for r in metrics.hours_per_1k_users(stored).collect()}
    for r in rows:
        want = None if r[HOURS] is None or r[USERS] == 0 else r[HOURS] / (r[USERS] / 1000)
        assert got[r[KEY]] == want


def test_positions_are_one_to_n(spark, stored, rows):
    ranked = add_positions(stored, [F.desc(USERS), F.asc(KEY)]).collect()
    want = sorted(rows, key=lambda r: (-r[USERS], r[KEY].encode("utf-8")))
    got = sorted(ranked, key=lambda r: r["rank_position"])
    assert [r["rank_position"] for r in got] == list(range(1, len(rows) + 1))
    assert [r[KEY] for r in got] == [r[KEY] for r in want]


def test_positions_across_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") % 97).alias("v"), F.col("id").cast("string").alias("k")
    )
    got = add_positions(df, [F.desc("v"), F.asc("k")]).collect()
    want = sorted(((r["v"], r["k"]) for r in got), key=lambda t: (-t[0], t[1]))
    by_pos = {r["rank_position"]: (r["v"], r["k"]) for r in got}
    assert [by_pos[i + 1] for i in range(len(want))] == want


def test_correlation_matches_numpy(stored, rows):
    got = {(r[0], r[1]): r[2] for r in stats.metric_correlation(stored).collect()}
    assert len(got) == 9
    cols = {HOURS: [r[HOURS] for r in rows], RATIO: [r[RATIO] for r in rows],
            USERS: [float(r[USERS]) for r in rows]}
    for (a, b), c in got.items():
        pairs = [(x, y) for x, y in zip(cols[a], cols[b]) if x is not None and y is not None]
        x = np.array([p[0] for p in pairs]); y = np.array([p[1] for p in pairs])
        want = None
        if len(pairs) >= 2 and x.std() > 0 and y.std() > 0:
            want = float(np.corrcoef(x, y)[0, 1])
            want = want if math.isfinite(want) else None
        assert (c is None) == (want is None) and (c is None or abs(c - want) < 1e-9), (a, b, c, want)
        assert c == got[(b, a)]


def test_standardize(stored, rows):
    got = {r[KEY]: (r["z_hours"], r["z_ratio"]) for r in stats.standardize(stored).collect()}
    for idx, col in ((0, HOURS), (1, RATIO)):
        vals = np.array([r[col] for r in rows if _finite(r[col])])
        m, s = vals.mean(), vals.std()
        for r in rows:
            z = got[r[KEY]][idx]
            if not _finite(r[col]):
                assert z is None
            else:
                assert abs(z - (0.0 if s == 0 else (r[col] - m) / s)) < 1e-9


def _check_partition(seg):
    fit = [r for r in seg if r["Cluster"] is not None]
    pts = np.array([(r["z_hours"], r["z_ratio"]) for r in fit])
    labels = np.array([r["Cluster"] for r in fit])
    distinct = len({tuple(p) for p in pts})
    k = len(set(labels))
    assert k == min(5, distinct)
    assert sorted(set(labels)) == list(range(k))
    means = np.array([pts[labels == c].mean(axis=0) for c in range(k)])
    d = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    firsts = [min((r["Most_Used_Platform"] for r in fit if r["Cluster"] == c), key=lambda s: s.encode()) for c in range(k)]
    assert firsts == sorted(firsts, key=lambda s: s.encode())


def test_kmeans_conditions_and_stability(spark, stored, rows):
    seg = segments.kmeans_segments(stored).collect()
    assert len(seg) == len(rows)
    _check_partition(seg)
    for r in seg:
        src = next(x for x in rows if x[KEY] == r[KEY])
        assert (r["Cluster"] is None) == (not (_finite(src[HOURS]) and _finite(src[RATIO])))
    shuffled = stored.repartition(5, F.rand(seed=3))
    again = {r[KEY]: r["Cluster"] for r in segments.kmeans_segments(shuffled).collect()}
    assert again == {r[KEY]: r["Cluster"] for r in seg}


def test_cluster_summary(spark, stored):
    seg = segments.assign_segments(stored)
    members = seg.collect()
    got = {r["Cluster"]: r for r in segments.cluster_summary(seg).collect()}
    for c, row in got.items():
        ms = [m for m in members if m["Cluster"] == c]
        assert row["Total_Users"] == sum(m[USERS] for m in ms)
        assert row["Platforms"] == ", ".join(sorted((m[KEY] for m in ms), key=lambda s: s.encode()))
        want = float(np.rint(np.mean([m[HOURS] for m in ms]) * 100)) / 100
        assert abs(row["Avg_Usage"] - want) < 1e-9


def test_report_job_writes_every_table(spark, stored, scratch, rows):
    store = ParquetTableStore(spark, scratch)
    store.write_replace(stored, "summary_in")
    result = report.report_job(store, input_name="summary_in", output_prefix="rep")
    assert set(result.tables) == set(report.REPORT_TABLES)
    for name in result.tables.values():
        store.read(name).count()
    wide = result.wide.collect()
    assert len(wide) == len(rows)
    assert sorted(r["popularity_position"] for r in wide) == list(range(1, len(rows) + 1))
    assert sorted(r["efficiency_position"] for r in wide) == list(range(1, len(rows) + 1))
    seg = {r[KEY]: r["Cluster"] for r in segments.kmeans_segments(stored).collect()}
    assert {r[KEY]: r["Cluster"] for r in wide} == seg
    with pytest.raises(ValueError):
        report.report_job(store, input_name="rep_usage", output_prefix="rep")


@pytest.mark.parametrize("hours,n", [(0.23, 7), (2.53, 103)])
def test_constant_measures(spark, hours, n):
    rows = [(f"p{i:03}", hours, i / n, i + 1) for i in range(n)]
    df = spark.createDataFrame(rows, f"{KEY} string, {HOURS} double, {RATIO} double, {USERS} long").repartition(3)
    corr = {(r[0], r[1]): r[2] for r in stats.metric_correlation(df).collect()}
    assert all((v is None) == (HOURS in pair) for pair, v in corr.items())
    assert {r["z_hours"] for r in stats.standardize(df).collect()} == {0.0}
    assert {r["z_hours"] for r in segments.kmeans_segments(df).collect()} == {0.0}


def test_report_refuses_its_input_under_another_store(spark, tmp_path):
    folder = str(tmp_path / "with space")
    rows = [("a", 1.0, 0.5, 10), ("b", 2.0, 0.1, 20)]
    df = spark.createDataFrame(rows, f"{KEY} string, {HOURS} double, {RATIO} double, {USERS} long")
    store, other = ParquetTableStore(spark, folder), ParquetTableStore(spark, folder + "/")
    store.write_replace(df, "report_usage")
    with pytest.raises(ValueError):
        report.report_job(store, "report_usage", output_store=other)
    with pytest.raises(ValueError):
        other.write_replace(store.read("report_usage"), "report_usage")
    assert sorted(map(tuple, store.read("report_usage").collect())) == rows


def test_etl_then_report_with_an_enormous_value(spark, tmp_path):
    rows = [("Big", "1e300", "Yes"), ("Big", "5", "No"), ("Small", "120", "Yes")]
    df = spark.createDataFrame(rows, "platform string, daily_time_spent_min string, verified_account string")
    store = ParquetTableStore(spark, str(tmp_path))
    result = report.etl_then_report(df, store)
    got = {r[KEY]: r for r in result.wide.collect()}
    assert got["Small"]["hours_label"] == "2.0 ч" and got["Small"]["quadrant"] == "both_high"
    assert got["Big"]["hours_label"].endswith("0.0 ч") and len(got["Big"]["hours_label"]) > 290
    usage = {r[KEY]: r["hours_label"] for r in store.read(result.tables["usage"]).collect()}
    assert usage == {k: r["hours_label"] for k, r in got.items()}


def test_jdbc_column_types_parse(spark):
    from usagelens.sources.store import JdbcTableStore

    df = spark.createDataFrame([("a", 1)], "`a b` string, n int")
    types = JdbcTableStore(spark, "jdbc:none", string_type="VARCHAR(9)").column_types(df)
    assert types == "`a b` VARCHAR(9)"
    assert spark._jvm.org.apache.spark.sql.types.StructType.fromDDL(types).fieldNames()[0] == "a b"


def test_every_table_of_the_report(spark, stored, rows, scratch):
    source = ParquetTableStore(spark, f"{scratch}/in")
    name = source.write_replace(stored, "summary")
    target = ParquetTableStore(spark, f"{scratch}/out")
    for _ in range(2):
        written = report.report_job(source, input_name=name, output_store=target)
    sizes = {r.report_table: r.row_count for r in report.table_sizes(target, written.tables).collect()}
    tables = {t: target.read(n).collect() for t, n in written.tables.items()}
    assert sizes == {t: len(found) for t, found in tables.items()}
    assert sizes["correlation"] == 9
    assert all(sizes[t] == len(rows) for t in ("preview", "usage", "quadrants", "segments", "popularity", "efficiency"))

    # Columns that the tables copy or derive, each against the stored row.
    own = {r[KEY]: r for r in rows}
    wide = {r[KEY]: r for r in written.wide.collect()}

    def rounded(v, digits):
        return v if v is None or not math.isfinite(v) else float(np.rint(v * 10**digits)) / 10**digits

    for r in tables["preview"]:
        s = own[r[KEY]]
        assert tuple(r) == (s[KEY], rounded(s[HOURS], 2), rounded(s[RATIO], 2), s[USERS])
    for r in tables["usage"]:
        s = own[r[KEY]]
        assert tuple(r)[:3] == (s[KEY], s[HOURS], s[RATIO])
        if s[HOURS] is None:
            assert r.hours_label is None
        elif s[HOURS] < 1e15:
            assert r.hours_label == f"{rounded(s[HOURS], 1)} ч"
    for r in tables["efficiency"]:
        s = own[r[KEY]]
        value = None if s[HOURS] is None or s[USERS] == 0 else s[HOURS] / (s[USERS] / 1000)
        assert r.Hours_per_1k_Users == value
        assert r.efficiency_label == (None if value is None else str(rounded(value, 2)))
    popular = sorted(rows, key=lambda r: (-r[USERS], r[KEY].encode()))
    assert [r[KEY] for r in sorted(tables["popularity"], key=lambda r: r.rank_position)] == [r[KEY] for r in popular]
    members = {}
    for r in tables["segments"]:
        assert tuple(r)[:4] == tuple(own[r[KEY]])
        assert r.Cluster == (None if wide[r[KEY]].Cluster is None else str(wide[r[KEY]].Cluster))
        members.setdefault(r.Cluster, []).append(r)
    for r in tables["cluster_summary"]:
        group = members[str(r.Cluster)]
        assert r.Total_Users == sum(m[USERS] for m in group)
        assert r.Platforms == ", ".join(sorted((m[KEY] for m in group), key=str.encode))
        assert abs(r.Avg_Usage - np.mean([m[HOURS] for m in group])) <= 0.00501
