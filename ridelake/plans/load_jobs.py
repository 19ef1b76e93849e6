"""Load jobs: raw trip files into the cleaned, date-partitioned trip table,
with replace, partition-overwrite and append modes, load history, the daily
report on the loaded table, and a two-stage (raw, then clean) load.

Each job writes below a folder it is given (``root``); when none is given a
fresh folder under the session's warehouse is used.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators import cleaning
from ridelake.operators.sampling import sample_fraction
from ridelake.schemas import CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA, RAW_TRIP_COLUMNS, RAW_TRIP_TYPES
from ridelake.session import work_area
from ridelake.sinks import history as hist
from ridelake.sinks import tables as sink
from ridelake.sinks.files import write_by_date, write_parquet
from ridelake.sinks.tables import TARGET_FILE_BYTES, TableRef
from ridelake.sources.files import scan_parquet_glob, scan_table_file, table_path

DATABASE = "ridelake"


def _root(spark: SparkSession, job: str, root: str | None) -> tuple[str, str]:
    """Folder and a run-unique table-name suffix for one run of a job."""
    root = root or work_area(spark, job)
    return root, uuid.uuid4().hex[:8]


def trip_table(root: str, suffix: str, name: str = "trips_clean") -> TableRef:
    return TableRef(f"{DATABASE}.{name}_{suffix}", f"{root.rstrip('/')}/{name}", ("request_date",))


def load_trips(spark: SparkSession, source: str, table: TableRef, mode: str = "replace",
               glob: str = "*.parquet", target_bytes: int | None = TARGET_FILE_BYTES) -> DataFrame:
    """Read every raw trip file in ``source`` (a folder, filtered by ``glob``, or
    one file), clean it and write ``table`` with ``mode``: ``replace``,
    ``overwrite`` (only the dates present), ``append`` or
    ``create_or_overwrite``. Returns the table as read back."""
    raw = scan_parquet_glob(spark, source, glob) if not source.endswith(".parquet") \
        else spark.read.parquet(source)
    clean = cleaning.clean_trips(raw)
    if mode == "create_or_overwrite":
        sink.create_or_overwrite(clean, table, target_bytes=target_bytes)
    elif mode == "replace":
        sink.create_or_replace(clean, table, target_bytes)
    elif mode == "overwrite":
        sink.overwrite_partitions(clean, table, target_bytes)
    elif mode == "append":
        sink.append_table(clean, table, target_bytes)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return read_clean_table(spark, table)


def read_clean_table(spark: SparkSession, table: TableRef) -> DataFrame:
    return sink.read_table(spark, table, CLEAN_TRIP_SCHEMA).select(*CLEAN_TRIP_COLUMNS)


def load_trips_replace(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Clean all raw trip files and replace the date-partitioned trip table."""
    root, suffix = _root(spark, "load_trips_replace", root)
    return load_trips(spark, table_path(base_dir, "trips"), trip_table(root, suffix), "replace")


def load_trips_overwrite_partitions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Create the table from cleaned trips, then let the resent delivery
    replace the dates it holds."""
    root, suffix = _root(spark, "load_trips_overwrite_partitions", root)
    table = trip_table(root, suffix)
    load_trips(spark, table_path(base_dir, "trips"), table, "create_or_overwrite")
    return load_trips(spark, table_path(base_dir, "resent_trips"), table, "create_or_overwrite")


def load_trips_append(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the table with cleaned trips, then append the cleaned resent delivery."""
    root, suffix = _root(spark, "load_trips_append", root)
    table = trip_table(root, suffix)
    load_trips(spark, table_path(base_dir, "trips"), table, "replace")
    return load_trips(spark, table_path(base_dir, "resent_trips"), table, "append")


def daily_counts_of(spark: SparkSession, table_name: str) -> DataFrame:
    """Rows per request date of a loaded trip table, read by name, in date order.

    A table that was never loaded with rows counts no dates.
    """
    rows = spark.table(table_name) if spark.catalog.tableExists(table_name) \
        else spark.createDataFrame([], CLEAN_TRIP_SCHEMA)
    return (rows.groupBy("request_date").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("request_date"))


def daily_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the trip table, then count its rows per request date by table name."""
    root, suffix = _root(spark, "daily_counts", root)
    table = trip_table(root, suffix)
    load_trips(spark, table_path(base_dir, "trips"), table, "replace")
    return daily_counts_of(spark, table.name)


def daily_report(spark: SparkSession, table_name: str, log: TableRef, run_ts: dt.datetime) -> None:
    """Append a timestamped copy of the per-day counts of ``table_name`` to ``log``.

    Errors propagate: a failed run raises instead of leaving the log silently
    unchanged.
    """
    counts = daily_counts_of(spark, table_name)
    entry = counts.select(
        F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("run_ts"),
        "request_date", "row_count",
        F.format_string("%s: %d", F.date_format("request_date", "yyyy-MM-dd"), F.col("row_count")).alias("line"))
    sink.append_table(entry, log, target_bytes=None)


def daily_report_log(spark: SparkSession, base_dir: str, root: str | None = None,
                     runs: tuple[str, ...] = ("2025-08-08 10:00:00", "2025-08-08 10:02:00")) -> DataFrame:
    """Load the trip table, run the daily report at each time in ``runs``, and
    return the report log."""
    root, suffix = _root(spark, "daily_report_log", root)
    table = trip_table(root, suffix)
    load_trips(spark, table_path(base_dir, "trips"), table, "replace")
    log = TableRef(f"{DATABASE}.daily_report_{suffix}", f"{root}/daily_report", ())
    for ts in runs:
        daily_report(spark, table.name, log, dt.datetime.fromisoformat(ts))
    log_schema = "run_ts timestamp_ntz, request_date date, row_count bigint, line string"
    return sink.read_table(spark, log, T.StructType.fromDDL(log_schema)).select(
        "run_ts", "request_date", "row_count", "line")


def schedule_daily_report(spark: SparkSession, table_name: str, log: TableRef, checkpoint: str,
                          every: str = "2 minutes"):
    """Run ``daily_report`` every ``every`` as a streaming query on a timer.

    The timer is Spark's own ``rate`` source with a processing-time trigger;
    each micro-batch runs one report with the batch's start time. Returns
    the running ``StreamingQuery``; stop it to stop the schedule.
    """
    def run(_batch: DataFrame, _epoch: int) -> None:
        daily_report(spark, table_name, log, dt.datetime.now().replace(microsecond=0))

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (ticks.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())


def load_named_table(spark: SparkSession, database: str, name: str, source: str, mode: str = "replace",
                     glob: str = "*.parquet") -> None:
    """Clean the raw trip files in ``source`` and write them to the table of that name with ``mode``."""
    table = sink.named_table(spark, database, name)
    sink.declare(spark, table, CLEAN_TRIP_SCHEMA)
    load_trips(spark, source, table, mode, glob)


def report_named_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Trips per request date of the table of that name; an unknown name is an error."""
    table = sink.named_table(spark, database, name)
    if not sink.table_exists(spark, table):
        raise ValueError(f"there is no table {table.name}")
    spark.catalog.refreshTable(table.name)  # another session may have loaded it since this one last read it
    return daily_counts_of(spark, table.name)


def load_and_report_by_name(spark: SparkSession, base_dir: str, database: str = "lake") -> DataFrame:
    """Load two trip tables by name, each load in a session of its own, and count their trips per day."""
    first, resent = table_path(base_dir, "trips"), table_path(base_dir, "resent_trips")
    for name, source, mode in [("trips_main", first, "replace"), ("trips_main", resent, "overwrite"),
                               ("trips_resent", resent, "replace"), ("trips_resent", resent, "replace")]:
        load_named_table(spark.newSession(), database, name, source, mode)
    main, other = (report_named_table(spark, database, name).select(F.lit(name).alias("table_name"), "request_date", "row_count")
                   for name in ("trips_main", "trips_resent"))
    return main.union(other)


def quarantine_invalid_trips(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the valid trips; set all others aside unchanged, with the checks they failed."""
    root, suffix = _root(spark, "quarantine_invalid_trips", root)
    trips = scan_table_file(spark, base_dir, "trips").select(*RAW_TRIP_COLUMNS)
    sink.create_or_replace(cleaning.clean_trips(trips), trip_table(root, suffix))
    rejected = trips.withColumn("failed_checks", cleaning.failed_checks()).where("failed_checks <> ''")
    quarantine = TableRef(f"{DATABASE}.trips_rejected_{suffix}", f"{root.rstrip('/')}/trips_rejected", ())
    sink.create_or_replace(rejected, quarantine)
    return sink.read_table(spark, quarantine, rejected.schema)


def load_mixed_layouts(spark: SparkSession, sources: list[str], table: TableRef) -> DataFrame:
    """Replace a raw trip table with the files of all ``sources``, whatever types, names and order their columns have.

    Each source is a file or a folder whose files share a layout. Spark can't merge
    layouts whose types differ, so each is read by its own and brought to the
    table's types. Text that is no number becomes null, and no row is dropped.
    """
    parts = [cleaning.to_layout(spark.read.parquet(source), RAW_TRIP_TYPES) for source in sources]
    rows = reduce(DataFrame.unionByName, parts)
    sink.create_or_replace(rows, table, target_bytes=None)
    return sink.read_table(spark, table, rows.schema)


def elt_two_stage(spark: SparkSession, base_dir: str, cutoff: str = "2025-07-15",
                  root: str | None = None) -> DataFrame:
    """Land raw trips in two parts (up to the cutoff, then the rest) in a raw
    table, clean that into the date-partitioned table, and count rows per day."""
    root, suffix = _root(spark, "elt_two_stage", root)
    raw_table = TableRef(f"{DATABASE}.trips_raw_{suffix}", f"{root}/trips_raw", ())
    clean_table = trip_table(root, suffix)
    first, rest = cleaning.split_by_date(scan_table_file(spark, base_dir, "trips"), "request_datetime", cutoff)
    sink.create_or_replace(first, raw_table, target_bytes=None)
    sink.append_table(rest, raw_table, target_bytes=None)
    raw = sink.read_table(spark, raw_table, first.schema).select(*RAW_TRIP_COLUMNS)
    sink.create_or_replace(cleaning.clean_trips(raw), clean_table)
    return daily_counts_of(spark, clean_table.name)


def _versioned_loads(spark: SparkSession, base_dir: str, job: str, root: str | None):
    root, suffix = _root(spark, job, root)
    vt = hist.versioned(f"{DATABASE}.trips_clean_{suffix}", f"{root}/trips_clean")
    first = hist.load(cleaning.clean_trips(scan_table_file(spark, base_dir, "trips")), vt, "create_or_overwrite")
    second = hist.load(cleaning.clean_trips(scan_table_file(spark, base_dir, "resent_trips")), vt,
                       "create_or_overwrite")
    return vt, first, second


def read_trips_as_of_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load trips, then the resent delivery over their dates, and read the
    table as it stood after the first load."""
    vt, first, _ = _versioned_loads(spark, base_dir, "read_trips_as_of_load", root)
    return hist.read_as_of(spark, vt, first, CLEAN_TRIP_SCHEMA).select(*CLEAN_TRIP_COLUMNS)


def restore_trips_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load trips and the resent delivery, then roll the table back to the first load."""
    vt, first, _ = _versioned_loads(spark, base_dir, "restore_trips_load", root)
    hist.restore_load(spark, vt, first)
    return read_clean_table(spark, vt.table)


def write_sized_files(spark: SparkSession, base_dir: str, root: str | None = None,
                      target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Write the cleaned trip table with data files of about ``target_bytes``;
    return the file count and sizes per date folder."""
    root, suffix = _root(spark, "write_sized_files", root)
    table = trip_table(root, suffix)
    sink.create_or_replace(cleaning.clean_trips(scan_table_file(spark, base_dir, "trips")), table, target_bytes)
    return sink.files_per_partition(spark, table)


def write_trips_by_date(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write cleaned trips to one subfolder per request date, twice (the second
    write replaces the same dates), and read the folder back."""
    root, _ = _root(spark, "write_trips_by_date", root)
    path = f"{root}/trips_by_date"
    clean = cleaning.clean_trips(scan_table_file(spark, base_dir, "trips"))
    write_by_date(clean, path, "request_date")
    write_by_date(clean, path, "request_date")
    return sink.read_folder(spark, path, CLEAN_TRIP_SCHEMA).select(*CLEAN_TRIP_COLUMNS)


def sample_trips_to_parquet(spark: SparkSession, base_dir: str, root: str | None = None,
                            fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Save a repeatable 5% sample of raw trips as Parquet and read it back."""
    root, _ = _root(spark, "sample_trips_to_parquet", root)
    path = f"{root}/trips_sample"
    write_parquet(sample_fraction(scan_table_file(spark, base_dir, "trips"), fraction, seed, "trip_id"), path)
    return spark.read.parquet(path)


def daily_counts_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Keep per-day counts current while two cleaned deliveries land.

    Cleaned trips land first and the stream processes them; the stream is
    stopped, the cleaned resent delivery lands, and the stream resumes from
    its checkpoint. Returns the final counts.
    """
    from ridelake.streaming import daily_counts as stream

    root, _ = _root(spark, "daily_counts_stream", root)
    landing, output, checkpoint = f"{root}/landing", f"{root}/daily_counts", f"{root}/checkpoint"
    for name in ("trips", "resent_trips"):
        stream.land_files(cleaning.clean_trips(scan_table_file(spark, base_dir, name)), landing)
        query = stream.daily_counts_query(spark, landing, output, checkpoint, available_now=True)
        query.awaitTermination()
        query.stop()
    return stream.read_counts(spark, output)


def trip_table_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The cleaned trip table, every trip once in its newest version, after two raw deliveries.

    The stream is stopped between the deliveries and resumes from its checkpoint.
    """
    from ridelake.streaming.trip_table import trip_table_query

    root, suffix = _root(spark, "trip_table_stream", root)
    vt = hist.versioned(f"{DATABASE}.trips_current_{suffix}", f"{root}/trips_current")
    for number, name in enumerate(("trips", "resent_trips"), 1):
        scan_table_file(spark, base_dir, name).select(*RAW_TRIP_COLUMNS).write.parquet(f"{root}/landing/delivery={number}")
        query = trip_table_query(spark, f"{root}/landing", vt, f"{root}/checkpoint", available_now=True)
        query.awaitTermination()
        query.stop()
    schema = T.StructType([T.StructField("trip_id", T.LongType()), *CLEAN_TRIP_SCHEMA])
    return sink.read_table(spark, vt.table, schema).select(*schema.names)


def _clean_sql(table: str) -> str:
    return f"""SELECT request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
  PULocationID, DOLocationID, trip_miles,
  base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee AS total_price,
  tips, driver_pay, shared_request_flag, shared_match_flag, CAST(request_datetime AS DATE) AS request_date
FROM {table} WHERE trip_miles > 0 AND trip_time > 0 AND driver_pay > 0 AND tips >= 0"""


def _daily_sql(rows: str) -> str:
    return (f"SELECT request_date, CAST(count(*) AS BIGINT) AS row_count FROM ({rows}) "
            f"GROUP BY request_date ORDER BY request_date")


LOAD_TRIPS_REPLACE_SQL = _clean_sql("trips")

LOAD_TRIPS_OVERWRITE_PARTITIONS_SQL = f"""
WITH first AS ({_clean_sql("trips")}), second AS ({_clean_sql("resent_trips")})
SELECT * FROM first WHERE request_date NOT IN (SELECT DISTINCT request_date FROM second)
UNION ALL SELECT * FROM second
"""

LOAD_TRIPS_APPEND_SQL = f"{_clean_sql('trips')}\nUNION ALL\n{_clean_sql('resent_trips')}"

DAILY_COUNTS_SQL = _daily_sql(_clean_sql("trips"))

DAILY_REPORT_LOG_SQL = f"""
WITH c AS ({DAILY_COUNTS_SQL})
SELECT r.run_ts, c.request_date, c.row_count, strftime(c.request_date, '%Y-%m-%d') || ': ' || c.row_count AS line
FROM c, (VALUES (TIMESTAMP '2025-08-08 10:00:00'), (TIMESTAMP '2025-08-08 10:02:00')) r(run_ts)
"""

ELT_TWO_STAGE_SQL = DAILY_COUNTS_SQL

READ_TRIPS_AS_OF_LOAD_SQL = _clean_sql("trips")

RESTORE_TRIPS_LOAD_SQL = _clean_sql("trips")

WRITE_TRIPS_BY_DATE_SQL = _clean_sql("trips")

DAILY_COUNTS_STREAM_SQL = _daily_sql(LOAD_TRIPS_APPEND_SQL)


SAMPLE_TRIPS_TO_PARQUET_SQL = """
SELECT * FROM trips
WHERE ('0x' || substr(md5('42:' || trip_id), 1, 8))::UBIGINT < 0.05 * 4294967296
"""


def merge_resent_trips(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The raw trip table after a re-sent delivery corrected and extended it."""
    root, suffix = _root(spark, "merge_resent_trips", root)
    table = TableRef(f"{DATABASE}.trips_raw_{suffix}", f"{root.rstrip('/')}/trips_raw", ())
    first, resent = (scan_table_file(spark, base_dir, name).select(*RAW_TRIP_COLUMNS) for name in ("trips", "resent_trips"))
    sink.create_or_replace(first.dropDuplicates(["trip_id"]), table)
    if not spark.catalog.tableExists(table.name):  # an empty first delivery
        return resent.dropDuplicates(["trip_id"])
    sink.merge_records(resent, table, "trip_id")
    return spark.table(table.name)


MERGE_RESENT_TRIPS_SQL = f"""
SELECT DISTINCT {", ".join(RAW_TRIP_COLUMNS)} FROM resent_trips
UNION ALL
SELECT DISTINCT {", ".join(RAW_TRIP_COLUMNS)} FROM trips WHERE trip_id NOT IN (SELECT trip_id FROM resent_trips)
"""

LOAD_AND_REPORT_BY_NAME_SQL = f"""
SELECT 'trips_main' AS table_name, * FROM ({_daily_sql(LOAD_TRIPS_OVERWRITE_PARTITIONS_SQL)})
UNION ALL SELECT 'trips_resent', * FROM ({_daily_sql(_clean_sql("resent_trips"))})
"""

QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT {", ".join(RAW_TRIP_COLUMNS)}, concat_ws(',',
  CASE WHEN trip_miles > 0 THEN NULL ELSE 'trip_miles' END, CASE WHEN trip_time > 0 THEN NULL ELSE 'trip_time' END,
  CASE WHEN driver_pay > 0 THEN NULL ELSE 'driver_pay' END, CASE WHEN tips >= 0 THEN NULL ELSE 'tips' END) AS failed_checks
FROM trips WHERE failed_checks <> ''
"""

TRIP_TABLE_STREAM_SQL = f"""
WITH newest AS ({MERGE_RESENT_TRIPS_SQL})
{_clean_sql("newest").replace("SELECT ", "SELECT trip_id, ", 1)}
"""
