import pytest
from pyspark.sql import functions as F

from tests.test_csv import FILES, _lines
from usagelens.operators import runlog, summary
from usagelens.plans import etl, runs
from usagelens.sources.store import ParquetTableStore
from usagelens.sources.tables import read_table, read_user_records
from usagelens.streaming import summary as streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same_summary(a, b):
    ra = {r[0]: r for r in a.collect()}
    rb = {r[0]: r for r in b.collect()}
    assert set(ra) == set(rb)
    for k in ra:
        x, y = ra[k], rb[k]
        assert x[3] == y[3]
        for i in (1, 2):
            assert (x[i] is None and y[i] is None) or abs(x[i] - y[i]) <= 1e-9 * max(1.0, abs(y[i])), (k, x, y)


@pytest.fixture(scope="module")
def recs(spark, sf_dir):
    return read_user_records(spark, sf_dir)


def test_etl_job_replaces_and_is_repeatable(spark, recs, scratch):
    store = ParquetTableStore(spark, scratch)
    name = etl.etl_job(recs, store)
    assert name == "platform_analytics"
    first = _rows(store.read(name))
    assert etl.etl_job(recs, store) == name
    assert _rows(store.read(name)) == first
    assert etl.etl_job(recs, store, suffix="x") == "platform_analytics_x"
    assert [f.name for f in store.read(name).schema.fields] == list(summary.SUMMARY_COLUMNS)


def test_write_replace_round_trip_and_refusal(spark, sf_dir, scratch):
    stats = read_table(spark, sf_dir, "platform_stats")
    store = ParquetTableStore(spark, scratch)
    etl.write_summary(stats, store, "copy")
    etl.write_summary(stats, store, "copy")
    back = store.read("copy")
    assert back.schema == stats.schema
    assert _rows(back) == _rows(stats)
    with pytest.raises(ValueError):
        etl.write_summary(store.read("copy"), store, "copy")
    with pytest.raises(ValueError):
        store.read("bad name; drop")


class Stop(Exception):
    pass


def test_streaming_summary_survives_restart(spark, recs, scratch):
    src = f"{scratch}/incoming"
    parts = recs.withColumn("_part", F.col("batch_id") % 3)
    for p in range(3):
        parts.where(F.col("_part") == p).drop("_part").write.mode("append").parquet(src)
    store = ParquetTableStore(spark, f"{scratch}/tables")
    ck = f"{scratch}/checkpoint"
    stream = streams.read_parquet_stream(spark, src, streams.RECORDS_SCHEMA, max_files_per_trigger=1)
    q = streams.start_platform_summary_stream(stream, store, "live", ck, available_now=True)
    q.awaitTermination()
    _same_summary(store.read("live"), summary.platform_summary(recs))
    # new rows arrive after a restart: only they are added
    extra = recs.where(F.col("batch_id") % 2 == 0)
    extra.write.mode("append").parquet(src)
    stream = streams.read_parquet_stream(spark, src, streams.RECORDS_SCHEMA)
    q = streams.start_platform_summary_stream(stream, store, "live", ck, available_now=True)
    q.awaitTermination()
    _same_summary(store.read("live"), summary.platform_summary(recs.unionByName(extra)))


def test_streaming_fastest_mode_with_repeats(spark, odd_dir, scratch):
    log = read_table(spark, odd_dir, "run_timings")
    src = f"{scratch}/runs"
    log.write.parquet(src)
    log.where(F.col("mode") == "single").write.mode("append").parquet(src)
    store = ParquetTableStore(spark, f"{scratch}/tables")
    stream = streams.read_parquet_stream(spark, src, streams.RUN_LOG_SCHEMA, max_files_per_trigger=2)
    q = streams.start_fastest_mode_stream(stream, store, "fastest", f"{scratch}/ck", available_now=True)
    q.awaitTermination()
    assert _rows(store.read("fastest")) == _rows(runlog.fastest_mode(log))


def test_csv_stream_matches_batch_job(spark, scratch):
    src = f"{scratch}/lines"
    for fid in FILES:
        # one Parquet file per CSV file: a file arrives whole
        _lines(spark, {fid: FILES[fid]}).coalesce(1).write.mode("append").parquet(src)
    store = ParquetTableStore(spark, f"{scratch}/tables")
    stream = streams.read_parquet_stream(spark, src, streams.LINES_SCHEMA, max_files_per_trigger=2)
    q = streams.start_csv_summary_stream(stream, f"{scratch}/state", store, "csv_live", f"{scratch}/ck", available_now=True)
    q.awaitTermination()
    batch_store = ParquetTableStore(spark, f"{scratch}/batch")
    name = etl.etl_job_csv(_lines(spark, FILES), batch_store)
    _same_summary(store.read("csv_live"), batch_store.read(name))
    rejected = {r["file_id"] for r in streams.rejected_files(spark, f"{scratch}/state").collect()}
    assert rejected == {3, 4}


def test_mode_comparison(spark, sf_dir, scratch, recs):
    store = ParquetTableStore(spark, scratch)
    result = etl.etl_mode_comparison(spark, sf_dir, store)
    rows = result.timings.collect()
    assert [r["mode"] for r in sorted(rows, key=lambda r: r["mode_order"])] == list(etl.MODES)
    assert sum(r["fastest"] for r in rows) == 1
    assert result.fastest == next(r["mode"] for r in rows if r["fastest"])
    base = summary.platform_summary(recs)
    for m in etl.MODES:
        _same_summary(store.read(f"platform_analytics_{m}"), base)
    assert store.read(etl.RUN_LOG_TABLE).count() == 3


def test_run_comparison_job(spark, odd_dir, scratch):
    log = read_table(spark, odd_dir, "run_timings")
    store = ParquetTableStore(spark, scratch)
    totals, fastest = runs.run_comparison_job(log, store)
    assert _rows(store.read(fastest)) == _rows(runlog.fastest_mode(log))
    assert store.read(totals).count() == log.dropDuplicates(["run_id", "mode"]).count()


@pytest.mark.parametrize("as_folder", [False, True])
def test_streaming_entry_points_read_files_and_folders(spark, sf_dir, tmp_path, as_folder):
    from usagelens import entrypoints

    for name in ("user_records", "run_timings", "export_lines"):
        table = read_table(spark, sf_dir, name)
        if as_folder:
            table.repartition(3, table.columns[0]).write.parquet(f"{tmp_path}/{name}.parquet")
        else:
            (tmp_path / f"{name}.parquet").symlink_to(f"{sf_dir}/{name}.parquet")
    data = str(tmp_path)
    _same_summary(entrypoints.streaming_platform_summary(spark, data), entrypoints.platform_summary(spark, data))
    _same_summary(entrypoints.streaming_csv_summary(spark, data), entrypoints.etl_job_csv(spark, data))
    assert _rows(entrypoints.streaming_fastest_mode(spark, data)) == _rows(entrypoints.fastest_mode(spark, data))


def test_partitioned_summary_reads_only_its_columns(spark, sf_dir):
    df = summary.platform_summary_partitioned(read_user_records(spark, sf_dir))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "bio" not in plan and "country" not in plan
