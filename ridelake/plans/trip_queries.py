"""Questions answered on the raw trip records.

Filters, projections and aggregates on ``trips``; each one a single Spark
plan with the filter pushed into the Parquet scan and only the needed
columns read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import trips as tf
from ridelake.functions.time import seconds_between
from ridelake.operators import aggregates as agg
from ridelake.operators import cleaning
from ridelake.schemas import RAW_TRIP_COLUMNS, TRIP_FLAG_COLUMNS
from ridelake.sinks.files import write_parquet
from ridelake.session import work_area
from ridelake.sources.files import scan_table_file

_RAW = ", ".join(RAW_TRIP_COLUMNS)


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table_file(spark, base_dir, "trips")


def valid_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trips passing the pre-load validity checks, unchanged."""
    return cleaning.valid_trips(trips(spark, base_dir))


VALID_TRIPS_SQL = f"""
SELECT {_RAW} FROM trips
WHERE trip_miles > 0 AND trip_time > 0 AND driver_pay > 0 AND tips >= 0
"""


def fill_base_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trips with a missing originating base replaced by UNKWN."""
    return cleaning.fill_base_defaults(trips(spark, base_dir))


FILL_BASE_DEFAULTS_SQL = "SELECT " + ", ".join(
    "coalesce(originating_base_num, 'UNKWN') AS originating_base_num" if c == "originating_base_num" else c
    for c in RAW_TRIP_COLUMNS) + " FROM trips"


def trips_before_cutoff(spark: SparkSession, base_dir: str, cutoff: str = "2025-07-03",
                        target: str | None = None) -> DataFrame:
    """Save the trips requested up to ``cutoff`` (midnight, inclusive) as Parquet.

    The target folder is replaced; the saved subset is returned as read back.
    """
    target = target or work_area(spark, "trips_before_cutoff")
    write_parquet(cleaning.filter_before(trips(spark, base_dir), "request_datetime", cutoff), target)
    return spark.read.parquet(target)


TRIPS_BEFORE_CUTOFF_SQL = f"""
SELECT {_RAW} FROM trips WHERE request_datetime <= TIMESTAMP '2025-07-03 00:00:00'
"""


def trips_in_time_range(spark: SparkSession, base_dir: str, lo: str = "2025-07-01",
                        hi: str = "2025-07-02") -> DataFrame:
    """Trips requested between ``lo`` and ``hi``, both inclusive."""
    return cleaning.filter_time_range(trips(spark, base_dir), "request_datetime", lo, hi)


TRIPS_IN_TIME_RANGE_SQL = f"""
SELECT {_RAW} FROM trips
WHERE request_datetime BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2025-07-02 00:00:00'
"""


def split_trips_by_date(spark: SparkSession, base_dir: str, cutoff: str = "2025-07-15") -> DataFrame:
    """Every trip with ``split_part`` 1 (at or before the cutoff) or 2 (the rest)."""
    return trips(spark, base_dir).withColumn(
        "split_part", cleaning.split_part("request_datetime", cutoff))


SPLIT_TRIPS_BY_DATE_SQL = f"""
SELECT {_RAW},
  CAST(CASE WHEN request_datetime <= TIMESTAMP '2025-07-15 00:00:00' THEN 1 ELSE 2 END AS INTEGER) AS split_part
FROM trips
"""


def tipped_long_trips(spark: SparkSession, base_dir: str, min_miles: float = 5.0) -> DataFrame:
    """How many trips earned a tip and ran longer than ``min_miles``."""
    t = trips(spark, base_dir)
    return agg.row_count(t.filter((F.col("tips") > 0) & (F.col("trip_miles") > min_miles)))


TIPPED_LONG_TRIPS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count FROM trips WHERE tips > 0 AND trip_miles > 5
"""


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day, month, year, hour and weekday (Monday 0) of each request."""
    return trips(spark, base_dir).select("trip_id", *tf.calendar_columns())


CALENDAR_FEATURES_SQL = """
SELECT trip_id,
  CAST(day(request_datetime) AS INTEGER) AS day_req,
  CAST(month(request_datetime) AS INTEGER) AS month_req,
  CAST(year(request_datetime) AS INTEGER) AS year_req,
  CAST(hour(request_datetime) AS INTEGER) AS hour_req,
  CAST(isodow(request_datetime) - 1 AS INTEGER) AS week_day_req,
  CAST(isodow(request_datetime) - 1 AS INTEGER) AS dayofweek_req
FROM trips
"""


def date_arithmetic(spark: SparkSession, base_dir: str, as_of: str | None = "2025-09-01") -> DataFrame:
    """Request date, Sunday-1 weekday, day of year, a week later, and days up to ``as_of``.

    ``as_of=None`` measures up to the current date.
    """
    d = tf.request_date()
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return trips(spark, base_dir).select(
        "trip_id", d.alias("request_date"), F.dayofweek(d).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"), F.date_add(d, 7).alias("date_plus_7"),
        F.datediff(ref, d).alias("days_since"))


DATE_ARITHMETIC_SQL = """
SELECT trip_id, CAST(request_datetime AS DATE) AS request_date,
  CAST(dayofweek(request_datetime) + 1 AS INTEGER) AS day_of_week,
  CAST(dayofyear(request_datetime) AS INTEGER) AS day_of_year,
  CAST(CAST(request_datetime AS DATE) + INTERVAL 7 DAY AS DATE) AS date_plus_7,
  CAST(date_diff('day', CAST(request_datetime AS DATE), DATE '2025-09-01') AS INTEGER) AS days_since
FROM trips
"""


def wait_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from request to arrival and from arrival to pickup, per trip."""
    return trips(spark, base_dir).select("trip_id", *tf.wait_columns())


WAIT_DURATIONS_SQL = """
SELECT trip_id,
  date_sub('second', request_datetime, on_scene_datetime) AS time_wait_sec,
  date_sub('second', on_scene_datetime, pickup_datetime) AS time_wait_start_trip
FROM trips
"""


def trip_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip duration in minutes, with pickup and drop-off zones."""
    return trips(spark, base_dir).select("trip_id", "PULocationID", "DOLocationID", tf.trip_minutes())


TRIP_MINUTES_SQL = """
SELECT trip_id, PULocationID, DOLocationID, trip_time / 60.0 AS trip_time_minutes FROM trips
"""


def same_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each trip ends in the zone it started in."""
    return trips(spark, base_dir).select("trip_id", tf.is_same_zone().alias("is_same_zone"))


SAME_ZONE_SQL = """
SELECT trip_id, coalesce(PULocationID = DOLocationID, false) AS is_same_zone FROM trips
"""


def encode_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five yes/no flags as integers: "N" is 0, anything else 1."""
    return trips(spark, base_dir).select("trip_id", *tf.encoded_flag_columns())


_FLAG_SQL = ",\n  ".join(
    f"CAST(CASE WHEN {c} IS NOT DISTINCT FROM 'N' THEN 0 ELSE 1 END AS INTEGER) AS {c}"
    for c in ["shared_request_flag", "shared_match_flag", "access_a_ride_flag",
              "wav_request_flag", "wav_match_flag"])

ENCODE_FLAGS_SQL = f"SELECT trip_id,\n  {_FLAG_SQL}\nFROM trips"


def trip_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model-ready feature table: raw columns with encoded flags, plus
    calendar parts, waits and the same-zone test, in one projection."""
    encoded = dict(zip(TRIP_FLAG_COLUMNS, tf.encoded_flag_columns()))
    base = [encoded.get(c, F.col(c)) for c in RAW_TRIP_COLUMNS]
    calendar = tf.calendar_columns(
        order=["week_day_req", "day_req", "month_req", "year_req", "hour_req", "dayofweek_req"])
    return trips(spark, base_dir).select(
        *base, *calendar, *tf.wait_columns(), tf.is_same_zone().alias("is_same_zone"))


TRIP_FEATURES_SQL = "SELECT " + ", ".join(
    f"CAST(CASE WHEN {c} IS NOT DISTINCT FROM 'N' THEN 0 ELSE 1 END AS INTEGER) AS {c}"
    if c in TRIP_FLAG_COLUMNS else c for c in RAW_TRIP_COLUMNS) + """,
  CAST(isodow(request_datetime) - 1 AS INTEGER) AS week_day_req,
  CAST(day(request_datetime) AS INTEGER) AS day_req,
  CAST(month(request_datetime) AS INTEGER) AS month_req,
  CAST(year(request_datetime) AS INTEGER) AS year_req,
  CAST(hour(request_datetime) AS INTEGER) AS hour_req,
  CAST(isodow(request_datetime) - 1 AS INTEGER) AS dayofweek_req,
  date_sub('second', request_datetime, on_scene_datetime) AS time_wait_sec,
  date_sub('second', on_scene_datetime, pickup_datetime) AS time_wait_start_trip,
  coalesce(PULocationID = DOLocationID, false) AS is_same_zone
FROM trips"""


def clean_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned 13-column trip table built from the raw trips."""
    return cleaning.clean_trips(trips(spark, base_dir))


CLEAN_TRIPS_SQL = """
SELECT request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
  PULocationID, DOLocationID, trip_miles,
  base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee AS total_price,
  tips, driver_pay, shared_request_flag, shared_match_flag,
  CAST(request_datetime AS DATE) AS request_date
FROM trips
WHERE trip_miles > 0 AND trip_time > 0 AND driver_pay > 0 AND tips >= 0
"""


def trips_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per hour of the day of the request."""
    t = trips(spark, base_dir)
    return t.groupBy(F.hour("request_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("trip_count"))


TRIPS_BY_HOUR_SQL = """
SELECT CAST(hour(request_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trip_count
FROM trips GROUP BY 1
"""


def busiest_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hour with the most requests; the earliest on a tie."""
    return trips_by_hour(spark, base_dir).orderBy(F.desc("trip_count"), F.asc_nulls_last("hour")).limit(1)


BUSIEST_HOUR_SQL = f"""
SELECT * FROM ({TRIPS_BY_HOUR_SQL}) ORDER BY trip_count DESC, hour NULLS LAST LIMIT 1
"""


def mean_wait(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean seconds from request to driver arrival, over trips with an arrival."""
    wait = seconds_between(F.col("request_datetime"), F.col("on_scene_datetime"))
    return (trips(spark, base_dir).filter(F.col("on_scene_datetime").isNotNull())
            .agg(F.avg(wait).alias("mean_wait_sec"), F.count(F.lit(1)).alias("trip_count")))


MEAN_WAIT_SQL = """
SELECT avg(date_sub('second', request_datetime, on_scene_datetime)) AS mean_wait_sec,
  CAST(count(*) AS BIGINT) AS trip_count
FROM trips WHERE on_scene_datetime IS NOT NULL
"""


def monthly_trip_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request month: trips and mean trip time in minutes."""
    month = F.trunc(F.to_date("request_datetime"), "month")
    return (trips(spark, base_dir).groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.avg(F.col("trip_time") / F.lit(60.0)).alias("mean_trip_minutes")))


MONTHLY_TRIP_STATS_SQL = """
SELECT CAST(date_trunc('month', request_datetime) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS row_count, avg(trip_time / 60.0) AS mean_trip_minutes
FROM trips GROUP BY 1
"""


def top_receipts(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` most expensive trips by receipt total; ties by trip id.

    ``orderBy`` next to ``limit`` becomes a top-k: every task keeps only its
    ``k`` best rows.
    """
    t = trips(spark, base_dir).select("trip_id", tf.total_receipt().alias("total_receipt"),
                                      "PULocationID", "DOLocationID")
    return (t.filter(F.col("total_receipt").isNotNull())
            .orderBy(F.desc("total_receipt"), F.asc("trip_id")).limit(k))


TOP_RECEIPTS_SQL = """
SELECT trip_id, total_receipt, PULocationID, DOLocationID FROM (
  SELECT trip_id, base_passenger_fare + tolls + sales_tax + congestion_surcharge + airport_fee + tips
    AS total_receipt, PULocationID, DOLocationID FROM trips)
WHERE total_receipt IS NOT NULL ORDER BY total_receipt DESC, trip_id LIMIT 15
"""


def shared_request_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each shared-request flag value."""
    return agg.class_balance(trips(spark, base_dir), "shared_request_flag")


SHARED_REQUEST_BALANCE_SQL = """
SELECT shared_request_flag, CAST(count(*) AS BIGINT) AS row_count,
  count(*) / sum(count(*)) OVER () AS share
FROM trips WHERE shared_request_flag IS NOT NULL GROUP BY 1
"""


def trip_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All raw trip rows, repeats included."""
    return agg.row_count(trips(spark, base_dir))


TRIP_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM trips"


def request_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest request time."""
    return agg.value_range(trips(spark, base_dir), "request_datetime", "min_request", "max_request")


REQUEST_TIME_RANGE_SQL = """
SELECT min(request_datetime) AS min_request, max(request_datetime) AS max_request FROM trips
"""


def distinct_licensees(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct licensee codes, a missing code included."""
    return agg.distinct_values(trips(spark, base_dir), "hvfhs_license_num")


DISTINCT_LICENSEES_SQL = "SELECT DISTINCT hvfhs_license_num FROM trips"


def zone_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct pickup zones, drop-off zones and shared-request flags."""
    return agg.distinct_counts(trips(spark, base_dir),
                               ["PULocationID", "DOLocationID", "shared_request_flag"])


ZONE_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_non_null, "
    f"CAST(count(DISTINCT {c}) + coalesce(max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) "
    f"AS distinct_with_null "
    f"FROM trips" for c in ["PULocationID", "DOLocationID", "shared_request_flag"])


def top_tip_zones(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` drop-off zones with the highest mean tip, with their longest trip."""
    per_zone = trips(spark, base_dir).groupBy("DOLocationID").agg(
        F.avg("tips").alias("mean_tips"), F.max("trip_miles").alias("max_trip_miles"))
    return per_zone.orderBy(F.desc_nulls_last("mean_tips"), F.asc_nulls_last("DOLocationID")).limit(k)


TOP_TIP_ZONES_SQL = """
SELECT DOLocationID, avg(tips) AS mean_tips, max(trip_miles) AS max_trip_miles
FROM trips GROUP BY DOLocationID
ORDER BY mean_tips DESC NULLS LAST, DOLocationID NULLS LAST LIMIT 10
"""


def shared_requests_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared-ride requests per pickup zone."""
    t = trips(spark, base_dir).filter(F.col("shared_request_flag") == "Y")
    return agg.group_count(t, ["PULocationID"], "request_count")


SHARED_REQUESTS_BY_ZONE_SQL = """
SELECT PULocationID, CAST(count(*) AS BIGINT) AS request_count
FROM trips WHERE shared_request_flag = 'Y' GROUP BY 1
"""


def driver_pay_by_company(spark: SparkSession, base_dir: str, view: str = "raw_trips") -> DataFrame:
    """Total driver pay per licensee, through SQL on a registered view.

    The view name is bound with ``IDENTIFIER``, never pasted into the text.
    """
    trips(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(
        "SELECT hvfhs_license_num, SUM(driver_pay) AS total_driver_pay "
        "FROM IDENTIFIER(:view) GROUP BY hvfhs_license_num", args={"view": view})


DRIVER_PAY_BY_COMPANY_SQL = """
SELECT hvfhs_license_num, sum(driver_pay) AS total_driver_pay FROM trips GROUP BY 1
"""


def valid_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many valid trips were requested each day, straight from the raw files.

    The cleaning and the daily count in one plan, with no table in between:
    the filter runs in the Parquet scan, the count aggregates per task first.
    """
    clean = cleaning.clean_trips(trips(spark, base_dir))
    return (clean.groupBy("request_date").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("request_date"))


VALID_DAILY_COUNTS_SQL = f"""
SELECT request_date, CAST(count(*) AS BIGINT) AS row_count FROM ({CLEAN_TRIPS_SQL})
GROUP BY request_date ORDER BY request_date
"""


def sample_trips_n(spark: SparkSession, base_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` random raw trips (all when fewer), the same ones on every run."""
    from ridelake.operators.sampling import sample_n

    return sample_n(trips(spark, base_dir), n, seed, "trip_id")


def zone_hour_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and mean wait for the driver per pickup zone and request hour,
    the demand view a dispatcher plans with. Waits count only trips that
    record an arrival."""
    t = trips(spark, base_dir)
    wait = seconds_between(F.col("request_datetime"), F.col("on_scene_datetime"))
    return (t.groupBy("PULocationID", F.hour("request_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.avg(wait).alias("mean_wait_sec")))


ZONE_HOUR_DEMAND_SQL = """
SELECT PULocationID, CAST(hour(request_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trip_count,
  avg(date_sub('second', request_datetime, on_scene_datetime)) AS mean_wait_sec
FROM trips GROUP BY 1, 2
"""


SAMPLE_TRIPS_N_SQL = f"""
SELECT {_RAW} FROM trips
ORDER BY ('0x' || substr(md5('42:' || trip_id), 1, 8))::UBIGINT, trip_id LIMIT 10000
"""
