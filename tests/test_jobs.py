"""Command line, the timer-driven report, and column casts."""

import datetime as dt
import subprocess
import sys
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridelake.__main__ import main
from ridelake.operators.cleaning import cast_columns, clean_trips
from ridelake.plans import load_jobs
from ridelake.sinks import tables as sink
from ridelake.sinks.tables import TableRef


def test_command_line_lists_jobs():
    repo = Path(__file__).resolve().parents[1]
    out = subprocess.run([sys.executable, "-m", "ridelake", "list"], capture_output=True, text=True, check=True,
                         cwd=repo)
    names = {line.split()[0] for line in out.stdout.splitlines() if line.strip()}
    assert {"clean_trips", "describe_quartiles", "load_trips_replace", "trip_profile_report"} <= names


def test_cast_columns_nulls_dirty_text(spark):
    df = spark.createDataFrame([("1", "2.5", "x"), ("n/a", "", "y")], "a string, b string, c string")
    out = cast_columns(df, {"a": "int", "b": "double"})
    assert out.columns == ["a", "b", "c"]
    assert [tuple(r) for r in out.collect()] == [(1, 2.5, "x"), (None, None, "y")]


def test_daily_report_appends_and_schedule_runs(spark, built_dir, tmp_path):
    table = TableRef("tests_db.report_src", str(tmp_path / "src"), ("request_date",))
    sink.create_or_replace(clean_trips(spark.read.parquet(f"{built_dir}/trips.parquet")), table)
    log = TableRef("tests_db.report_log", str(tmp_path / "log"), ())
    load_jobs.daily_report(spark, table.name, log, dt.datetime(2025, 8, 8, 10, 0))
    load_jobs.daily_report(spark, table.name, log, dt.datetime(2025, 8, 8, 10, 2))
    runs = spark.table(log.name).groupBy("run_ts").count().collect()
    assert len(runs) == 2 and runs[0]["count"] == runs[1]["count"]
    line = spark.table(log.name).select("line", "request_date", "row_count").first()
    assert line.line == f"{line.request_date:%Y-%m-%d}: {line.row_count}"
    query = load_jobs.schedule_daily_report(spark, table.name, log, str(tmp_path / "timer"), every="1 second")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table(log.name).select("run_ts").distinct().count() < 3:
            time.sleep(1)
    finally:
        query.stop()
    spark.catalog.refreshTable(log.name)
    assert spark.table(log.name).select(F.col("run_ts")).distinct().count() >= 3


def test_command_line_runs_a_job(built_dir, tmp_path):
    repo = Path(__file__).resolve().parents[1]
    out = str(tmp_path / "out")
    subprocess.run([sys.executable, "-m", "ridelake", "run", "trips_by_hour", "--input", built_dir,
                    "--output", out, "--master", "local[2]"], capture_output=True, text=True, check=True, cwd=repo)
    import pyarrow.parquet as pq

    table = pq.read_table(out)
    assert table.column_names == ["hour", "trip_count"] and table.num_rows == 24


def test_command_line_loads_and_reports_by_name(spark, built_dir, capsys):
    load = ["load", "cli_lake", "trips", "--source", f"{built_dir}/trips.parquet"]
    for _ in range(2):
        assert main(load) == 0
    assert main(["report", "cli_lake", "trips"]) == 0
    lines = [line for line in capsys.readouterr().out.splitlines() if line.startswith("20")]
    want = clean_trips(spark.read.parquet(f"{built_dir}/trips.parquet")).groupBy("request_date").count().orderBy("request_date")
    assert lines == [f"{r['request_date']} {r['count']}" for r in want.collect()]
    with pytest.raises(ValueError, match="no table"):
        main(["report", "cli_lake", "unknown"])
    assert not spark.catalog.tableExists("cli_lake.unknown")


def test_text_times_are_parsed_while_cleaning(spark, built_dir):
    trips = spark.read.parquet(f"{built_dir}/trips.parquet").withColumn("request_datetime", F.lit("2025-07-01 08:30:00"))
    row = clean_trips(trips.withColumn("on_scene_datetime", F.lit("n/a"))).first()
    assert (row.request_datetime, row.on_scene_datetime) == (dt.datetime(2025, 7, 1, 8, 30), None)
    assert row.request_date == dt.date(2025, 7, 1)
