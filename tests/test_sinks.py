"""Load scenarios on catalog tables, load history, folder sinks and the
streaming daily counts, each in a fresh folder."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from ridelake.operators.cleaning import clean_trips, to_layout
from ridelake.schemas import CLEAN_TRIP_COLUMNS, RAW_TRIP_TYPES
from ridelake.sinks import history as hist
from ridelake.sinks import tables as sink
from ridelake.sinks.files import write_by_date
from ridelake.sinks.tables import TableRef
from ridelake.streaming import daily_counts as stream
from ridelake.streaming.trip_table import apply_records, newest_records
from tests.conftest import rows_of


def _clean(spark, built_dir, name="trips"):
    return clean_trips(spark.read.parquet(f"{built_dir}/{name}.parquet"))


def _bag(df):
    return rows_of(df.select(*CLEAN_TRIP_COLUMNS))


def _table(tmp_path, name):
    return TableRef(f"tests_db.{name}", str(tmp_path / name), ("request_date",))


def test_replace_is_idempotent_and_survives_a_lost_catalog_entry(spark, built_dir, tmp_path):
    t = _table(tmp_path, "replace_t")
    rows = _clean(spark, built_dir)
    sink.create_or_replace(rows, t, target_bytes=10_000)
    sink.create_or_replace(rows, t, target_bytes=10_000)
    assert _bag(spark.table(t.name)) == _bag(rows)
    spark.sql(f"DROP TABLE {t.name}")  # the folder stays; only the entry goes
    assert sink.table_exists(spark, t)
    sink.create_or_replace(rows.limit(5), t, target_bytes=None)
    assert spark.table(t.name).count() == 5


def test_overwrite_partitions_touches_only_present_dates(spark, built_dir, tmp_path):
    t = _table(tmp_path, "over_t")
    first, second = _clean(spark, built_dir), _clean(spark, built_dir, "resent_trips")
    assert sink.create_or_overwrite(first, t) == "replace"
    assert sink.create_or_overwrite(second, t) == "overwrite"
    dates = {r.request_date for r in second.select("request_date").distinct().collect()}
    expected = _bag(first.filter(~F.col("request_date").isin(list(dates))).unionByName(second))
    assert _bag(spark.table(t.name)) == expected
    sink.create_or_overwrite(second, t)
    assert _bag(spark.table(t.name)) == expected


def test_append_keeps_existing_rows(spark, built_dir, tmp_path):
    t = _table(tmp_path, "append_t")
    first, second = _clean(spark, built_dir), _clean(spark, built_dir, "resent_trips")
    sink.create_or_replace(first, t)
    sink.append_table(second, t)
    assert _bag(spark.table(t.name)) == _bag(first.unionByName(second))


def test_sized_layout_splits_a_busy_date(spark, built_dir, tmp_path):
    t = _table(tmp_path, "sized_t")
    rows = _clean(spark, built_dir)
    sink.create_or_replace(rows, t, target_bytes=2_000, bytes_per_row=1_000.0)
    files = sink.files_per_partition(spark, t)
    assert files.agg(F.max("files")).first()[0] > 1
    assert _bag(spark.table(t.name)) == _bag(rows)


def test_files_of_a_busy_date_have_about_the_wanted_size(spark, tmp_path):
    t, target = _table(tmp_path, "busy_t"), 200_000
    rows = spark.range(0, 400_000, 1, 40).selectExpr("id", "xxhash64(id) v", "if(id % 5 > 0, '2025-06-01', '2025-06-0' || id % 9) request_date")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting, None)
    sink.create_or_replace(rows, t, target)
    assert spark.conf.get(setting, None) == before
    busy = sink.files_per_partition(spark, t).where("partition = 'request_date=2025-06-01'").first()
    assert busy["files"] > 5 and 0.4 * target <= busy["bytes"] / busy["files"] and busy["max_file_bytes"] <= 2 * target
    assert spark.table(t.name).count() == 400_000


def test_history_reads_and_restores_earlier_loads(spark, built_dir, tmp_path):
    vt = hist.versioned("tests_db.hist_t", str(tmp_path / "hist_t"))
    first, second = _clean(spark, built_dir), _clean(spark, built_dir, "resent_trips")
    one = hist.load(first, vt, "create_or_overwrite")
    two = hist.load(second, vt, "create_or_overwrite")
    assert (one, two) == (1, 2)
    current = _bag(spark.table(vt.table.name))
    assert _bag(hist.read_as_of(spark, vt, one)) == _bag(first)
    assert _bag(hist.read_as_of(spark, vt, two)) == current
    assert _bag(spark.table(vt.table.name)) == current  # reading the past changes nothing
    hist.restore_load(spark, vt, one)
    hist.restore_load(spark, vt, one)
    assert _bag(spark.table(vt.table.name)) == _bag(first)
    four = hist.load(second, vt, "overwrite")
    assert _bag(spark.table(vt.table.name)) == current
    assert _bag(hist.read_as_of(spark, vt, four - 1)) == _bag(first)


def test_history_append_mode(spark, built_dir, tmp_path):
    vt = hist.versioned("tests_db.hist_append", str(tmp_path / "hist_append"))
    first, second = _clean(spark, built_dir), _clean(spark, built_dir, "resent_trips")
    hist.load(first, vt, "replace")
    hist.load(second, vt, "append")
    assert _bag(hist.read_as_of(spark, vt, 2)) == _bag(first.unionByName(second))
    assert _bag(hist.read_as_of(spark, vt, 1)) == _bag(first)


def test_loads_are_written_once_and_restored_without_rows(spark, tmp_path):
    def batch(low, high):
        value = F.expr("case id % 4 when 0 then null when 1 then 'a b' when 2 then '12:30' else 'it''s' end")
        return spark.range(low, high).withColumn("part", value).withColumn("v", F.col("id") * 2)

    def files():
        return {str(f) for f in tmp_path.rglob("*.parquet") if "loads" not in f.parts}

    vt = hist.versioned("tests_db.once", str(tmp_path), "part")
    hist.load(batch(0, 40), vt, "replace")
    hist.load(batch(40, 50), vt, "append")
    hist.load(batch(50, 51).where("part is not null"), vt, "overwrite")
    assert {r["part"] for r in spark.table(vt.table.name).collect()} == {None, "a b", "12:30", "it's"}
    written = files()
    assert sum(spark.read.parquet(f).count() for f in written) == 51
    assert hist.restore_load(spark, vt, 1) == 4
    assert rows_of(spark.table(vt.table.name)) == rows_of(batch(0, 40))
    assert files() == written
    hist.load(batch(90, 94), vt, "append")
    want = rows_of(batch(0, 40).unionByName(batch(90, 94)))
    assert rows_of(spark.table(vt.table.name)) == rows_of(hist.read_as_of(spark, vt, 5).select("id", "part", "v")) == want
    spark.sql(f"DROP VIEW {vt.table.name}")  # as in a new session without a shared catalog
    assert rows_of(hist.reopen(spark, vt).select("id", "part", "v")) == want
    assert spark.sql("SHOW TABLES IN tests_db LIKE 'once_load_*'").count() == 2


def test_a_loads_rows_are_counted_once(spark, tmp_path, monkeypatch):
    vt = hist.versioned("tests_db.counted", str(tmp_path / "t"), "part")
    rows = spark.range(10).withColumn("part", F.expr("if(id < 4, null, id % 2)"))
    plans, show = [], hist.show_loads

    def watched(session, table, load_id, pairs, schema):
        plans.append(pairs._jdf.queryExecution().withCachedData().toString())
        show(session, table, load_id, pairs, schema)

    monkeypatch.setattr(hist, "show_loads", watched)
    for mode in ("replace", "overwrite"):
        hist.load(rows, vt, mode)
        # What isn't kept from the first count would be scanned again for each use.
        outside = [line for line in plans[-1].splitlines() if "Relation [id#" in line and not line.strip(" :+-").startswith("InMemory")]
        assert "InMemoryRelation" in plans[-1] and not outside
        assert rows_of(spark.table(vt.table.name)) == rows_of(rows)
    log = hist.load_log(spark, vt).where("rows > 0").select("load_id", "partition_value", "rows")
    assert rows_of(log) == rows_of(spark.createDataFrame([(n, p, r) for n in (1, 2) for p, r in ((None, 4), (0, 3), (1, 3))], "a int, b long, c long"))


def test_the_next_load_needs_no_data_of_a_stopped_one(spark, tmp_path):
    vt = hist.versioned("tests_db.half_written", str(tmp_path), "part")
    hist.load(spark.range(4).withColumn("part", F.lit("a")), vt, "replace")
    broken = tmp_path / "history" / "load_id=7" / "part=a"
    broken.mkdir(parents=True)
    (broken / "part-00000.parquet").write_text("half a file, made up for the test")
    assert hist.next_load_id(spark, vt) == 8


def test_write_by_date_replaces_only_batch_dates(spark, built_dir, tmp_path):
    path = str(tmp_path / "by_date")
    rows = _clean(spark, built_dir)
    write_by_date(rows, path)
    one_day = rows.filter(F.col("request_date") == dt.date(2025, 7, 3))
    write_by_date(one_day, path)
    back = spark.read.parquet(path)
    assert _bag(back) == _bag(rows)


def test_stream_equals_batch_after_restart(spark, built_dir, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    first, second = _clean(spark, built_dir), _clean(spark, built_dir, "resent_trips")
    for batch in (first, second):
        stream.land_files(batch, landing)
        q = stream.daily_counts_query(spark, landing, out, ckpt, available_now=True)
        q.awaitTermination()
        q.stop()
    got = sorted(tuple(r) for r in stream.read_counts(spark, out).collect())
    want = sorted(tuple(r) for r in first.unionByName(second).groupBy("request_date").count().collect())
    assert got == want
    q = stream.daily_counts_query(spark, landing, out, ckpt, available_now=True)
    q.awaitTermination()
    q.stop()
    assert sorted(tuple(r) for r in stream.read_counts(spark, out).collect()) == want


def test_unknown_mode_is_rejected(spark, built_dir, tmp_path):
    with pytest.raises(ValueError):
        hist.load(_clean(spark, built_dir), hist.versioned("tests_db.bad", str(tmp_path / "bad")), "merge")


@pytest.mark.parametrize("mode", ["replace", "overwrite", "append"])
@pytest.mark.parametrize("first", [True, False])
@pytest.mark.parametrize("stops_at", ["table", "log"])
def test_a_failed_load_can_be_run_again(spark, tmp_path, monkeypatch, mode, first, stops_at):
    def batch(low, high):
        return spark.range(low, high).withColumn("request_date", F.expr("date_add(date'2025-06-01', cast(id % 3 as int))"))

    vt = hist.versioned(f"tests_db.retry_{tmp_path.name}", str(tmp_path / "t"))
    if not first:
        hist.load(batch(0, 10), vt, "replace")
    with monkeypatch.context() as m:
        if stops_at == "log":
            m.setattr(F, "localtimestamp", lambda: 1 / 0)  # used by the log alone
        else:
            m.setattr(hist, "show_loads", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            hist.load(batch(10, 16), vt, mode)
    done = hist.load(batch(10, 16), vt, mode)
    want = set(range(10, 16)) | (set() if first or mode != "append" else set(range(10)))
    for df in (spark.table(vt.table.name), hist.read_as_of(spark, vt, done)):
        assert sorted(r["id"] for r in df.collect()) == sorted(want)


def test_replace_forgets_partitions_and_reads_odd_paths(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a b"), (2, "12:30"), (3, "c")], "id long, request_date string")
    source = str(tmp_path / "raw files")
    rows.write.partitionBy("request_date").parquet(source)
    table = _table(tmp_path, "odd_paths")
    for kept in (3, 1):
        sink.create_or_replace(spark.read.parquet(source).filter(F.col("id") <= kept), table)
        assert spark.table(table.name).count() == kept
        assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == kept


def test_merge_replaces_adds_and_survives_a_failure(spark, tmp_path):
    table = TableRef("tests_db.merged", str(tmp_path / "one"), ())
    sink.create_or_replace(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), table)
    resent = spark.createDataFrame([(2, None), (2, None), (3, "c")], "id long, v string")
    with pytest.raises(Exception):
        sink.merge_records(resent.withColumn("v", F.raise_error(F.lit("stop")).cast("string")), table, "id")
    assert rows_of(spark.table(table.name)) == [(1, "a"), (2, "b")]
    for _ in range(2):  # merging again changes nothing
        sink.merge_records(resent, table, "id")
        assert rows_of(spark.table(table.name)) == [(1, "a"), (2, None), (3, "c")]
    sink.append_table(spark.createDataFrame([(4, "d")], "id long, v string"), table)
    for _ in range(2):
        assert rows_of(spark.table(table.name)) == [(1, "a"), (2, None), (3, "c"), (4, "d")]
        sink.merge_records(resent, table, "id")
    sink.create_or_replace(spark.createDataFrame([(5, "e")], "id long, v string"), table)
    assert rows_of(spark.table(table.name)) == [(5, "e")]


def test_counts_refresh_on_a_timer(spark, built_dir, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "counts", "ckpt"))
    rows = _clean(spark, built_dir)
    stream.land_files(rows, landing)
    query = stream.daily_counts_query(spark, landing, out, ckpt, refresh="1 second")
    try:
        for copies in (1, 2):
            end = time.monotonic() + 60
            while stream.read_counts(spark, out).agg(F.sum("row_count")).first()[0] != copies * rows.count():
                assert time.monotonic() < end and query.isActive
                time.sleep(0.5)
            if copies == 1:
                stream.land_files(rows, landing)
    finally:
        query.stop()


def _records(spark, *rows):
    """Raw trips made up for the tests, valid unless ``tips`` is negative."""
    given = spark.createDataFrame(rows, "trip_id long, request_datetime string, tips double")
    full = given.withColumns({c: F.lit(1.0) for c in RAW_TRIP_TYPES if c not in given.columns and RAW_TRIP_TYPES[c] in ("double", "bigint")})
    return to_layout(full, RAW_TRIP_TYPES)


def test_newest_delivery_decides_each_trip(spark, tmp_path):
    """Deliveries made up for the test: a trip moves to another date, one turns invalid, one is new."""
    vt = hist.versioned("tests_db.newest", str(tmp_path / "t"))
    first = _records(spark, (1, "2025-06-01 08:00:00", 1.0), (2, "2025-06-02 08:00:00", 1.0), (3, "2025-06-02 09:00:00", 1.0), (4, "2025-06-04 09:00:00", 1.0))
    second = _records(spark, (1, "2025-06-03 08:00:00", 5.0), (2, "2025-06-02 08:00:00", -1.0), (5, "2025-06-03 08:00:00", 2.0))
    apply_records(first, vt)
    want = [(1, "2025-06-03", 5.0), (3, "2025-06-02", 1.0), (4, "2025-06-04", 1.0), (5, "2025-06-03", 2.0)]
    for _ in range(2):  # a batch that runs again changes nothing
        apply_records(second, vt)
        assert rows_of(spark.table(vt.table.name).selectExpr("trip_id", "cast(request_date as string)", "tips")) == want
    both = first.withColumn("delivery", F.lit(1)).union(second.withColumn("delivery", F.lit(2)))
    assert rows_of(newest_records(both).select("trip_id", "tips")) == [(1, 5.0), (2, -1.0), (3, 1.0), (4, 1.0), (5, 2.0)]


def test_a_delivery_opens_only_the_dates_it_touches(spark, tmp_path, monkeypatch):
    """Trips without a request time count as a date of their own."""
    vt = hist.versioned("tests_db.touched", str(tmp_path / "t"))
    plans, load = [], hist.load

    def watched(df, *args, **kw):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return load(df, *args, **kw)

    monkeypatch.setattr(hist, "load", watched)
    apply_records(_records(spark, (1, None, 1.0), (2, None, 1.0), (3, "2025-06-02 09:00:00", 1.0), (4, "2025-06-04 09:00:00", 1.0)), vt)
    apply_records(_records(spark, (1, "2025-06-02 08:00:00", 2.0)), vt)
    assert "PartitionFilters: [(isnull(request_date" in plans[1]
    want = [(1, "2025-06-02", 2.0), (2, None, 1.0), (3, "2025-06-02", 1.0), (4, "2025-06-04", 1.0)]
    assert rows_of(spark.table(vt.table.name).selectExpr("trip_id", "cast(request_date as string)", "tips")) == want
    apply_records(_records(spark, (2, None, -1.0), (3, None, 3.0)), vt)
    want = [want[0], (3, None, 3.0), want[3]]
    assert rows_of(spark.table(vt.table.name).selectExpr("trip_id", "cast(request_date as string)", "tips")) == want
