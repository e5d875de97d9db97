import math

import pytest
from pyspark.sql import functions as F

from tests import reference
from usagelens.operators import records, summary
from usagelens.operators.variants import normal_form_text, platform_key_variants
from usagelens.sources.tables import read_user_records


@pytest.fixture(scope="module")
def odd_records(spark, odd_dir):
    return read_user_records(spark, odd_dir)


@pytest.fixture(scope="module")
def odd_rows(odd_records):
    return odd_records.collect()


def _expected(rows):
    return reference.summary(
        (r["platform"], r["daily_time_spent_min"], r["verified_account"]) for r in rows
    )


def _assert_summary(df, expected):
    got = {r[summary.KEY]: r for r in df.collect()}
    assert set(got) == set(expected)
    for p, (h, ratio, n) in expected.items():
        row = got[p]
        assert reference.close(row["Avg_Daily_Usage_Hours"], h), (p, row, h)
        assert reference.close(row["Verified_Account_Ratio"], ratio), (p, row, ratio)
        assert row["User_Count"] == n


def test_platform_summary_matches_brute_force(odd_records, odd_rows):
    df = summary.platform_summary(odd_records)
    assert [f.name for f in df.schema.fields] == list(summary.SUMMARY_COLUMNS)
    _assert_summary(df, _expected(odd_rows))


def test_counts_add_up_to_present_rows(odd_records, odd_rows):
    total = summary.user_count(odd_records).agg(F.sum("User_Count")).first()[0]
    assert total == sum(1 for r in odd_rows if not reference.missing(r["platform"]))


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_partitioned_summary_equals_single_pass(odd_records, odd_rows, parts):
    _assert_summary(summary.platform_summary_partitioned(odd_records, parts), _expected(odd_rows))


def test_batch_partials_merge_to_the_summary(odd_records, odd_rows):
    _assert_summary(summary.summary_from_batches(odd_records), _expected(odd_rows))


def test_summary_by_batch_sums_to_summary(odd_records):
    by_batch = summary.summary_by_export_batch(odd_records)
    totals = {r[0]: r[1] for r in by_batch.groupBy(summary.KEY).agg(F.sum("User_Count")).collect()}
    whole = {r[0]: r[1] for r in summary.user_count(odd_records).collect()}
    assert totals == whole


def test_mean_usage_and_ratio(odd_records, odd_rows):
    expected = _expected(odd_rows)
    means = {r[0]: r[1] for r in summary.mean_usage(odd_records).collect()}
    ratios = {r[0]: r[1] for r in summary.verified_ratio(odd_records).collect()}
    for p, (h, ratio, _) in expected.items():
        assert reference.close(means[p], None if h is None else h * 60.0, rel=1e-6)
        assert reference.close(ratios[p], ratio)


def test_approx_distinct_users_within_error(odd_records, odd_rows):
    exact = {}
    for r in odd_rows:
        if not reference.missing(r["platform"]):
            exact.setdefault(r["platform"], set()).add(r["user_id"])
    for p, est in summary.approx_distinct_users(odd_records).collect():
        n = len(exact[p])
        assert abs(est - n) <= max(1, 0.05 * n), (p, est, n)


def test_usage_quantiles_within_rank_error(odd_records, odd_rows):
    values = {}
    for r in odd_rows:
        if not reference.missing(r["platform"]):
            v = values.setdefault(r["platform"], [])
            m = reference.minutes(r["daily_time_spent_min"])
            if m is not None:
                v.append(m)
    for row in summary.usage_quantiles(odd_records).collect():
        v = sorted(values[row[summary.KEY]])
        assert row["valid_minutes"] == len(v)
        for q, got in ((0.5, row["p50_minutes"]), (0.9, row["p90_minutes"])):
            if not v:
                assert got is None
                continue
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks, (row, got)
            gap = 0 if ranks[0] <= target <= ranks[-1] else min(abs(target - ranks[0]), abs(target - ranks[-1]))
            assert gap <= 0.01 * len(v) + 1e-9


def test_data_quality_counts(odd_records, odd_rows):
    got = {r["column_name"]: r for r in records.data_quality_counts(odd_records).collect()}
    n = len(odd_rows)
    miss_p = sum(reference.missing(r["platform"]) for r in odd_rows)
    miss_m = sum(reference.missing(r["daily_time_spent_min"]) for r in odd_rows)
    bad_m = sum(
        not reference.missing(r["daily_time_spent_min"])
        and reference.minutes(r["daily_time_spent_min"]) is None
        for r in odd_rows
    )
    miss_f = sum(reference.missing(r["verified_account"]) for r in odd_rows)
    bad_f = sum(
        not reference.missing(r["verified_account"]) and r["verified_account"] not in ("Yes", "No")
        for r in odd_rows
    )
    assert tuple(got["platform"][1:]) == (n, miss_p, 0, n - miss_p)
    assert tuple(got["daily_time_spent_min"][1:]) == (n, miss_m, bad_m, n - miss_m - bad_m)
    assert tuple(got["verified_account"][1:]) == (n, miss_f, bad_f, n - miss_f - bad_f)


def test_exact_duplicates(odd_records, odd_rows):
    counts = {}
    for r in odd_rows:
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    want = {k: c for k, c in counts.items() if c > 1}
    got = {tuple(r[:-1]): r[-1] for r in records.exact_duplicate_rows(odd_records).collect()}
    assert got == want


def test_quarantine_reasons(odd_records, odd_rows):
    got = records.quarantine_reasons(odd_records).collect()
    want = []
    for r in odd_rows:
        reasons = []
        if reference.missing(r["platform"]):
            reasons.append("missing_platform")
        if reference.minutes(r["daily_time_spent_min"]) is None:
            reasons.append("bad_minutes")
        if r["verified_account"] not in ("Yes", "No"):
            reasons.append("bad_flag")
        if reasons:
            want.append((r["user_id"], r["batch_id"], r["platform"], r["daily_time_spent_min"], r["verified_account"], tuple(reasons)))
    key = lambda t: repr(t)
    assert sorted((tuple(x[:5]) + (tuple(x[5]),) for x in got), key=key) == sorted(want, key=key)


def test_clean_records_keeps_every_row(odd_records, odd_rows):
    df = records.clean_records(odd_records)
    assert df.count() == len(odd_rows)
    assert [f.name for f in df.schema.fields] == ["user_id", "batch_id", "platform", "minutes", "Verified_Account_Num"]


def test_key_variants_brute_force(odd_records, odd_rows):
    names = {}
    for r in odd_rows:
        p = r["platform"]
        if not reference.missing(p):
            names[p] = names.get(p, 0) + 1
    forms = {}
    for p, n in names.items():
        f = forms.setdefault(normal_form_text(p), [set(), 0])
        f[0].add(p)
        f[1] += n
    want = {k: (sorted(v[0], key=lambda s: s.encode("utf-8")), len(v[0]), v[1]) for k, v in forms.items() if len(v[0]) > 1}
    got = {r[0]: (list(r[1]), r[2], r[3]) for r in platform_key_variants(odd_records).collect()}
    assert got == want


def test_normal_form_examples():
    # made-up platform names for the test
    assert normal_form_text("  Tik \tTok ") == "tik tok"
    assert normal_form_text("Café") == normal_form_text("Café")
    assert normal_form_text("STRASSE") == normal_form_text("straße")


def test_export_batch_lateness_brute_force(spark, odd_dir, odd_rows):
    from usagelens.operators.batches import export_batch_lateness
    from usagelens.sources.tables import read_table

    batches = read_table(spark, odd_dir, "export_batches")
    recs = read_user_records(spark, odd_dir)
    got = {r["batch_id"]: r for r in export_batch_lateness(recs, batches).collect()}
    info = {r["batch_id"]: r["received_at"] for r in batches.collect()}
    assert set(got) == set(info)
    for b, received in info.items():
        rows = [r for r in odd_rows if r["batch_id"] == b]
        delays = [(received - r["exported_at"]).total_seconds() / 3600 for r in rows if r["exported_at"] is not None]
        g = got[b]
        assert g["rows"] == len(rows)
        assert g["rows_without_export_time"] == sum(r["exported_at"] is None for r in rows)
        assert g["late_rows"] == sum(d > 24.0 for d in delays)
        assert (g["max_delay_hours"] is None and not delays) or abs(g["max_delay_hours"] - max(delays)) < 1e-6
