import csv
import io

import pytest

from tests import reference
from usagelens.sources.csv_lines import scan_csv_exports, validate_csv_files
from usagelens.plans.etl import etl_job_csv
from usagelens.sources.store import ParquetTableStore

# Made-up CSV export files for the test: header orders, quotes, BOM, CR
# endings, short and overlong rows, blank and repeated lines.
FILES = {
    1: [
        "﻿Platform,Daily Time Spent (min),Verified Account,Bio",
        'TikTok,120,Yes,"likes, commas"',
        'TikTok,120,Yes,"likes, commas"',
        "",
        'Insta gram,"1,5",No,"say ""hi"""',
        "N/A,30,Yes,x",
        " TikTok,45",
    ],
    2: [
        "Verified Account,Age,Platform,Daily Time Spent (min)\r",
        "No,30,YouTube,60\r",
        "Yes,,YouTube,\r",
        "\r",
        "NA,22,,15\r",
    ],
    3: ["Platform,Verified Account", "TikTok,Yes"],
    4: ["Platform,Daily Time Spent (min),Verified Account", "TikTok,10,Yes", "TikTok,10,Yes,extra"],
    5: ["Platform,Daily Time Spent (min),Verified Account"],
    6: ['"Platform","Daily Time Spent (min)","Verified Account"', '"Snap, Chat",  7 ,"Yes"'],
}


def _lines(spark, files):
    rows = [(fid, i + 1, line) for fid, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string")


def _python_parse(files):
    """Brute force with the csv module: statuses and accepted rows."""
    status, rows = {}, []
    required = ["Platform", "Daily Time Spent (min)", "Verified Account"]
    for fid, lines in files.items():
        clean = [l[:-1] if l.endswith("\r") else l for l in lines]
        if clean and clean[0].startswith("﻿"):
            clean[0] = clean[0][1:]
        header = next(csv.reader(io.StringIO(clean[0])))
        data = [(i + 2, l) for i, l in enumerate(clean[1:]) if l != ""]
        parsed = [(n, next(csv.reader(io.StringIO(l)))) for n, l in data]
        bad = [n for n, f in parsed if len(f) > len(header)]
        if any(h not in header for h in required):
            st = "missing_column"
        elif bad:
            st = "too_many_fields"
        else:
            st = "ok"
        status[fid] = (st, bad[0] if bad else None, len(data))
        if st == "ok":
            for n, f in parsed:
                vals = []
                for h in required:
                    i = header.index(h)
                    v = f[i] if i < len(f) else None
                    vals.append(None if reference.missing(v) else v)
                rows.append((fid, n, *vals))
    return status, rows


def test_validation_matches_csv_module(spark):
    want, _ = _python_parse(FILES)
    got = {r[0]: tuple(r[1:]) for r in validate_csv_files(_lines(spark, FILES)).collect()}
    assert got == want
    assert got[3][0] == "missing_column" and got[4] == ("too_many_fields", 3, 2) and got[5] == ("ok", None, 0)


def test_scan_binds_by_header_name(spark):
    _, want = _python_parse(FILES)
    got = [tuple(r) for r in scan_csv_exports(_lines(spark, FILES)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    by_key = {(r[0], r[1]): r for r in got}
    assert by_key[(2, 2)][2:] == ("YouTube", "60", "No")
    assert by_key[(1, 5)][2:] == ("Insta gram", "1,5", "No")
    assert by_key[(1, 7)][2:] == (" TikTok", "45", None)


def test_csv_etl_ignores_column_order_and_file_split(spark, scratch):
    store = ParquetTableStore(spark, scratch)
    one = etl_job_csv(_lines(spark, FILES), store, suffix="a")
    # the same ok rows split over more files
    split = dict(FILES)
    split[7] = [FILES[1][0], FILES[1][1]]
    split[1] = FILES[1][:1] + FILES[1][2:]
    two = etl_job_csv(_lines(spark, split), store, suffix="b")
    assert one == "platform_analytics_a"
    a = sorted(tuple(r) for r in store.read(one).collect())
    b = sorted(tuple(r) for r in store.read(two).collect())
    assert a == b
    rejected = {r["file_id"] for r in store.read("rejected_export_files").collect()}
    assert rejected == {3, 4}


def test_csv_etl_summary_values(spark, scratch):
    store = ParquetTableStore(spark, scratch)
    got = {r[0]: tuple(r[1:]) for r in store.read(etl_job_csv(_lines(spark, FILES), store)).collect()}
    _, rows = _python_parse(FILES)
    want = reference.summary((r[2], r[3], r[4]) for r in rows)
    assert set(got) == set(want)
    for p, (h, r, n) in want.items():
        assert reference.close(got[p][0], h) and reference.close(got[p][1], r) and got[p][2] == n


def test_csv_files_read_by_header(spark, scratch):
    from usagelens.plans.etl import etl_job_csv_files
    from usagelens.sources.csv_files import read_csv_exports

    # made-up export files sharing one header, one with a quoted comma and quote
    folder = f"{scratch}/exports"
    import os

    os.makedirs(folder)
    header = "User ID,Platform,Daily Time Spent (min),Verified Account,Bio,Extra\n"
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as f:
        f.write(header)
        f.write('1,TikTok,120,Yes,"likes, commas",x\n')
        f.write('2,TikTok,abc,No,"say ""hi""",y\n')
        f.write("3,N/A,30,Yes,,z\n")
    with open(f"{folder}/b.csv", "w", encoding="utf-8") as f:
        f.write(header)
        f.write("4, TikTok,1.5E+02,yes,,\n")
        f.write("5,YouTube,,NA,,\n")
    rows = {r["user_id"]: r for r in read_csv_exports(spark, folder).collect()}
    assert rows["1"]["bio"] == "likes, commas"
    assert rows["2"]["bio"] == 'say "hi"'
    assert rows["3"]["platform"] is None
    assert rows["4"]["platform"] == " TikTok" and rows["5"]["verified_account"] is None
    store = ParquetTableStore(spark, f"{scratch}/tables")
    got = {r[0]: tuple(r[1:]) for r in store.read(etl_job_csv_files(spark, folder, store)).collect()}
    want = reference.summary((r["platform"], r["daily_time_spent_min"], r["verified_account"]) for r in rows.values())
    assert set(got) == set(want)
    for p, (h, ratio, n) in want.items():
        assert reference.close(got[p][0], h) and reference.close(got[p][1], ratio) and got[p][2] == n
    with open(f"{scratch}/bad.csv", "w", encoding="utf-8") as f:
        f.write("Platform,Verified Account\nTikTok,Yes\n")
    with pytest.raises(ValueError):
        read_csv_exports(spark, f"{scratch}/bad.csv")


def test_csv_files_with_headers_of_their_own(spark, tmp_path):
    from usagelens.sources.csv_files import read_csv_exports

    # made-up export files: other column orders, and one with an overlong row
    folder = tmp_path / "my exports"
    folder.mkdir()
    (folder / "a.csv").write_text("Platform,Daily Time Spent (min),Verified Account\nAlpha,10,No\nShort,5\n")
    (folder / "b.csv").write_text("\ufeffVerified Account,Platform,Daily Time Spent (min)\r\nYes,Beta,30\r\n")
    (folder / "c.csv").write_text("Platform,Daily Time Spent (min),Verified Account\nGamma,1,Yes\nDelta,2,No,\n")
    got = read_csv_exports(spark, str(folder)).select("platform", "daily_time_spent_min", "verified_account").collect()
    assert sorted(map(tuple, got), key=str) == [("Alpha", "10", "No"), ("Beta", "30", "Yes"), ("Short", "5", None)]


def test_very_long_quoted_field(spark):
    lines = [(1, 1, "Platform,Daily Time Spent (min),Verified Account"), (1, 2, '"' + '""' * 100_000 + '",7,Yes')]
    df = spark.createDataFrame(lines, "file_id long, line_no int, line string")
    row = scan_csv_exports(df).first()
    assert row["platform"] == '"' * 100_000 and row["daily_time_spent_min"] == "7"


def test_records_over_many_lines_and_blocks(spark, tmp_path):
    from usagelens.sources.csv_files import read_csv_exports

    # made-up exports: line breaks, commas and quotes inside a quoted field, read in blocks of a few lines
    rows = [
        [f"P{i % 5}", str(i), "Yes", "\n" * (i % 4) + f'text "{i}", more\r\n\n' * (i % 3) + "end"] for i in range(400)
    ]
    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n").writerows([["Platform", "Daily Time Spent (min)", "Verified Account", "Bio"], *rows])
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbf \t\r\n" + out.getvalue().encode() + b"   \n")
    (tmp_path / "b.csv").write_text("Verified Account,Platform,Daily Time Spent (min)\nNo,Last,7", newline="")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "700")
    try:
        got = read_csv_exports(spark, str(tmp_path)).select("platform", "daily_time_spent_min", "verified_account", "bio").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, got), key=str) == sorted([*map(tuple, rows), ("Last", "7", "No", None)], key=str)


def test_commas_between_quotes_never_split(spark):
    from pyspark.sql import functions as F

    from usagelens.sources.csv_lines import split_fields

    lines = {'"a,b"c,d': ["a,bc", "d"], 'x,"",""""': ["x", "", '"'], '"open, end': ["open, end"], ",": ["", ""], '"a\nb",c': ["a\nb", "c"]}
    got = spark.createDataFrame([(k,) for k in lines], "line string").select("line", split_fields(F.col("line"))).collect()
    assert {r[0]: r[1] for r in got} == lines
