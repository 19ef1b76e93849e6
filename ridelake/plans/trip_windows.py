"""Per-zone and per-licensee questions that need row order (windows) or the
zone lookup (joins)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import seconds_between
from ridelake.operators import windows as win
from ridelake.operators.cleaning import valid_trips
from ridelake.operators.quantiles import grouped_exact_quantiles
from ridelake.operators.relational import broadcast_if_small, lookup_join
from ridelake.sources.files import scan_table_file


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table_file(spark, base_dir, "trips")


def _zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table_file(spark, base_dir, "zones")


def longest_trips_per_zone(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` longest-lasting trips of each pickup zone, with their place."""
    t = _trips(spark, base_dir).select("PULocationID", "trip_id", "trip_time")
    top = win.top_n_per_group(t, ["PULocationID"], [F.desc_nulls_last("trip_time"), F.asc("trip_id")], n)
    return top.select("PULocationID", F.col("place").cast("int").alias("place"), "trip_id", "trip_time")


LONGEST_TRIPS_PER_ZONE_SQL = """
SELECT PULocationID, CAST(place AS INTEGER) AS place, trip_id, trip_time FROM (
  SELECT PULocationID, trip_id, trip_time, row_number() OVER (PARTITION BY PULocationID
    ORDER BY trip_time DESC NULLS LAST, trip_id) AS place FROM trips)
WHERE place <= 3
"""


def rank_trips_in_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of every trip's distance within its pickup zone: plain, dense and row number.

    Ranks come from per-distance counts and range segments of each zone, so
    a busy zone (or a distance many trips share) is ranked by many tasks.
    """
    t = _trips(spark, base_dir).select("trip_id", "PULocationID", "trip_miles")
    ranked = win.rank_in_group(t, ["PULocationID"], "trip_miles", "trip_id", True, "r_")
    return ranked.select("trip_id", "PULocationID", "trip_miles",
                         F.col("r_rank").alias("rank_miles"), F.col("r_dense_rank").alias("dense_rank_miles"),
                         F.col("r_row_number").alias("row_number_miles"))


RANK_TRIPS_IN_ZONE_SQL = """
SELECT trip_id, PULocationID, trip_miles,
  CAST(rank() OVER (PARTITION BY PULocationID ORDER BY trip_miles DESC NULLS LAST) AS INTEGER) AS rank_miles,
  CAST(dense_rank() OVER (PARTITION BY PULocationID ORDER BY trip_miles DESC NULLS LAST) AS INTEGER) AS dense_rank_miles,
  CAST(row_number() OVER (PARTITION BY PULocationID ORDER BY trip_miles DESC NULLS LAST, trip_id) AS INTEGER)
    AS row_number_miles
FROM trips
"""


def running_pay_by_license(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative driver pay of each licensee in request order.

    A licensee's trips are summed per range segment of request order; each
    segment starts from the total of the segments before it.
    """
    t = _trips(spark, base_dir).select("trip_id", "hvfhs_license_num", "request_datetime", "driver_pay")
    return win.running_total(t, ["hvfhs_license_num"], "request_datetime", "trip_id", "driver_pay",
                             "running_driver_pay").select(
        "trip_id", "hvfhs_license_num", "request_datetime", "driver_pay", "running_driver_pay")


RUNNING_PAY_BY_LICENSE_SQL = """
SELECT trip_id, hvfhs_license_num, request_datetime, driver_pay,
  sum(driver_pay) OVER (PARTITION BY hvfhs_license_num ORDER BY request_datetime NULLS FIRST, trip_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_driver_pay
FROM trips
"""


def request_gap_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous and next request in the same pickup zone, and the gap to the previous one."""
    t = _trips(spark, base_dir).select("trip_id", "PULocationID", "request_datetime")
    out = win.compare_neighbours(t, ["PULocationID"], "request_datetime", "trip_id",
                                 "prev_request", "next_request")
    return out.select("trip_id", "PULocationID", "request_datetime", "prev_request", "next_request",
                      seconds_between(F.col("prev_request"), F.col("request_datetime")).alias("gap_sec"))


REQUEST_GAP_NEIGHBOURS_SQL = """
SELECT trip_id, PULocationID, request_datetime, prev_request, next_request,
  date_sub('second', prev_request, request_datetime) AS gap_sec FROM (
  SELECT trip_id, PULocationID, request_datetime,
    lag(request_datetime) OVER w AS prev_request, lead(request_datetime) OVER w AS next_request
  FROM trips WINDOW w AS (PARTITION BY PULocationID ORDER BY request_datetime NULLS FIRST, trip_id))
"""


def moving_average_daily_trips(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Daily trips per licensee and their mean over the last ``days`` days with trips.

    Trips are counted per licensee and date first, so the window only sees
    one row per licensee and day.
    """
    daily = (_trips(spark, base_dir)
             .groupBy("hvfhs_license_num", F.to_date("request_datetime").alias("request_date"))
             .agg(F.count(F.lit(1)).alias("trip_count")))
    return win.moving_average(daily, ["hvfhs_license_num"], "request_date", "trip_count", days, "moving_avg_7")


MOVING_AVERAGE_DAILY_TRIPS_SQL = """
SELECT hvfhs_license_num, request_date, trip_count,
  avg(trip_count) OVER (PARTITION BY hvfhs_license_num ORDER BY request_date
                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7
FROM (SELECT hvfhs_license_num, CAST(request_datetime AS DATE) AS request_date,
             CAST(count(*) AS BIGINT) AS trip_count FROM trips GROUP BY 1, 2)
"""


def fare_share_of_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trip's share of its pickup zone's total base fare."""
    t = _trips(spark, base_dir).select("trip_id", "PULocationID", "base_passenger_fare")
    out = win.share_of_group(t, ["PULocationID"], "base_passenger_fare", "fare_share")
    return out.select("trip_id", "PULocationID", "base_passenger_fare", "fare_share")


FARE_SHARE_OF_ZONE_SQL = """
SELECT trip_id, PULocationID, base_passenger_fare,
  CASE WHEN zone_total = 0 THEN NULL ELSE base_passenger_fare / zone_total END AS fare_share
FROM (SELECT trip_id, PULocationID, base_passenger_fare,
             sum(base_passenger_fare) OVER (PARTITION BY PULocationID) AS zone_total FROM trips)
"""


def trip_zone_inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips with their pickup borough and zone name; trips of unlisted zones are dropped."""
    t = _trips(spark, base_dir).select("trip_id", "PULocationID")
    return lookup_join(t, _zones(spark, base_dir), "PULocationID", "LocationID",
                       {"Borough": "pickup_borough", "Zone": "pickup_zone"}, "inner")


TRIP_ZONE_INNER_JOIN_SQL = """
SELECT t.trip_id, t.PULocationID, z.Borough AS pickup_borough, z.Zone AS pickup_zone
FROM trips t JOIN zones z ON t.PULocationID = z.LocationID
"""


def zone_trip_counts_right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per pickup zone for every listed zone, zones without trips at 0.

    Trips are counted per zone before the join, so only one row per zone
    meets the lookup.
    """
    counts = _trips(spark, base_dir).groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count"))
    zones = _zones(spark, base_dir).select("LocationID", "Borough", "Zone")
    joined = counts.join(zones, counts["PULocationID"] == zones["LocationID"], "right")
    return joined.select("LocationID", "Borough", "Zone",
                         F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"))


ZONE_TRIP_COUNTS_RIGHT_JOIN_SQL = """
SELECT z.LocationID, z.Borough, z.Zone, CAST(coalesce(c.trip_count, 0) AS BIGINT) AS trip_count
FROM (SELECT PULocationID, count(*) AS trip_count FROM trips GROUP BY 1) c
RIGHT JOIN zones z ON c.PULocationID = z.LocationID
"""


def trip_zone_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips with pickup and drop-off zone names; trips of unknown zones are kept."""
    t = _trips(spark, base_dir).select("trip_id", "PULocationID", "DOLocationID")
    zones = broadcast_if_small(_zones(spark, base_dir).select("LocationID", "Zone"))
    pu = zones.select(F.col("LocationID").alias("__pu"), F.col("Zone").alias("pickup_zone"))
    do = zones.select(F.col("LocationID").alias("__do"), F.col("Zone").alias("dropoff_zone"))
    out = (t.join(pu, t["PULocationID"] == pu["__pu"], "left")
           .join(do, t["DOLocationID"] == do["__do"], "left"))
    return out.select("trip_id", "PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone")


TRIP_ZONE_LEFT_JOIN_SQL = """
SELECT t.trip_id, t.PULocationID, t.DOLocationID, p.Zone AS pickup_zone, d.Zone AS dropoff_zone
FROM trips t LEFT JOIN zones p ON t.PULocationID = p.LocationID
LEFT JOIN zones d ON t.DOLocationID = d.LocationID
"""


def fare_per_mile_by_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median base fare per mile of trips with a positive distance, per pickup
    borough and licensee (borough null for zones not in the lookup).

    The zone lookup is broadcast after a size check; the medians are exact and
    computed per group with the bucketed ranking, so the busiest borough is
    split over many tasks.
    """
    t = (_trips(spark, base_dir).filter((F.col("trip_miles") > 0) & F.col("base_passenger_fare").isNotNull())
         .select("PULocationID", "hvfhs_license_num",
                 (F.col("base_passenger_fare") / F.col("trip_miles")).alias("fare_per_mile")))
    named = lookup_join(t, _zones(spark, base_dir), "PULocationID", "LocationID",
                        {"Borough": "pickup_borough"}, "left")
    med = grouped_exact_quantiles(named, ["pickup_borough", "hvfhs_license_num"], "fare_per_mile", [0.5])
    return med.select("pickup_borough", "hvfhs_license_num", F.col("n").alias("trip_count"),
                      F.col("q_0").alias("median_fare_per_mile"))


FARE_PER_MILE_BY_BOROUGH_SQL = """
SELECT z.Borough AS pickup_borough, t.hvfhs_license_num, CAST(count(*) AS BIGINT) AS trip_count,
  quantile_cont(t.base_passenger_fare / t.trip_miles, 0.5) AS median_fare_per_mile
FROM trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID
WHERE t.trip_miles > 0 AND t.base_passenger_fare IS NOT NULL
  AND NOT isnan(t.base_passenger_fare / t.trip_miles)
GROUP BY 1, 2
"""


def tip_rate_by_hour_and_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how much riders tip, per pickup borough and request hour.

    The share is of trips with a recorded tip; the mean is of tip over fare, for
    positive fares. Trips from zones not in the lookup have a null borough.
    """
    t = _trips(spark, base_dir).select("PULocationID", "request_datetime", "tips", "base_passenger_fare")
    named = lookup_join(t, _zones(spark, base_dir), "PULocationID", "LocationID", {"Borough": "pickup_borough"}, "left")
    tip = F.col("tips")
    return named.groupBy("pickup_borough", F.hour("request_datetime").alias("hour")).agg(
        F.count("*").alias("trip_count"),
        F.avg(F.when(tip.isNotNull(), (tip > 0).cast("int"))).alias("tipped_share"),
        F.avg(F.when(F.col("base_passenger_fare") > 0, tip / F.col("base_passenger_fare"))).alias("mean_tip_share"))


TIP_RATE_BY_HOUR_AND_BOROUGH_SQL = """
SELECT z.Borough AS pickup_borough, CAST(hour(t.request_datetime) AS INT) AS hour, count(*) AS trip_count,
  CAST(count(*) FILTER (tips > 0) AS DOUBLE) / nullif(count(tips), 0) AS tipped_share,
  avg(tips / base_passenger_fare) FILTER (base_passenger_fare > 0) AS mean_tip_share
FROM trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2
"""


def airport_trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips that start or end at an airport, per licensee and request month."""
    airports = _zones(spark, base_dir).filter(F.col("service_zone") == "Airports")
    t = _trips(spark, base_dir).select("PULocationID", "DOLocationID", "hvfhs_license_num", "request_datetime",
                                       "base_passenger_fare", "trip_time")
    for zone, flag in (("PULocationID", "from_airport"), ("DOLocationID", "to_airport")):
        t = lookup_join(t, airports, zone, "LocationID", {"service_zone": flag}, "left")
    at_airport = t.filter(F.col("from_airport").isNotNull() | F.col("to_airport").isNotNull())
    month = F.trunc("request_datetime", "month").alias("month")
    return at_airport.groupBy("hvfhs_license_num", month).agg(
        F.count("*").alias("trip_count"), F.sum("base_passenger_fare").alias("total_fare"),
        F.avg("base_passenger_fare").alias("mean_fare"), F.avg(F.col("trip_time") / 60).alias("mean_trip_minutes"))


AIRPORT_TRIP_SUMMARY_SQL = """
WITH airports AS (SELECT LocationID FROM zones WHERE service_zone = 'Airports')
SELECT hvfhs_license_num, CAST(date_trunc('month', request_datetime) AS DATE) AS month, count(*) AS trip_count,
  sum(base_passenger_fare) AS total_fare, avg(base_passenger_fare) AS mean_fare, avg(trip_time / 60) AS mean_trip_minutes
FROM trips
WHERE PULocationID IN (FROM airports) OR DOLocationID IN (FROM airports)
GROUP BY 1, 2
"""


def route_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical and slow duration of valid trips between every two zones, each trip counted once.

    Durations are whole seconds, so the exact quantiles work on a few thousand
    distinct values a route, counted before the shuffle.
    """
    t = valid_trips(_trips(spark, base_dir)).select("trip_id", "PULocationID", "DOLocationID", "trip_time").dropDuplicates(["trip_id"])
    quantiles = F.percentile("trip_time", F.array(F.lit(0.5), F.lit(0.9)))
    return t.groupBy("PULocationID", "DOLocationID").agg(F.count("*").alias("trip_count"), quantiles.alias("q")).select(
        "PULocationID", "DOLocationID", "trip_count", F.col("q")[0].alias("median_trip_sec"), F.col("q")[1].alias("p90_trip_sec"))


ROUTE_TRAVEL_TIMES_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS trip_count,
  quantile_cont(CAST(trip_time AS DOUBLE), 0.5) AS median_trip_sec, quantile_cont(CAST(trip_time AS DOUBLE), 0.9) AS p90_trip_sec
FROM (SELECT DISTINCT trip_id, PULocationID, DOLocationID, trip_time FROM trips
      WHERE trip_miles > 0 AND trip_time > 0 AND driver_pay > 0 AND tips >= 0)
GROUP BY 1, 2
"""


def recent_wait_by_license(spark: SparkSession, base_dir: str, trips: int = 100) -> DataFrame:
    """How long passengers of each licensee have been waiting lately: at every request,
    the mean wait of the licensee's last ``trips`` requests that record an arrival."""
    wait = seconds_between(F.col("request_datetime"), F.col("on_scene_datetime")).alias("wait_sec")
    rows = scan_table_file(spark, base_dir, "trips").select("trip_id", "hvfhs_license_num", "request_datetime", wait)
    return win.moving_average_of_rows(rows.where("wait_sec is not null").dropDuplicates(["trip_id"]), ["hvfhs_license_num"],
                                      "request_datetime", "trip_id", "wait_sec", trips, "recent_wait_sec")


RECENT_WAIT_BY_LICENSE_SQL = """
SELECT trip_id, hvfhs_license_num, request_datetime, wait_sec,
  avg(wait_sec) OVER (PARTITION BY hvfhs_license_num ORDER BY request_datetime, trip_id ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS recent_wait_sec
FROM (SELECT DISTINCT trip_id, hvfhs_license_num, request_datetime, date_sub('second', request_datetime, on_scene_datetime) AS wait_sec FROM trips)
WHERE wait_sec IS NOT NULL
"""
