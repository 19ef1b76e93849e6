"""Fleet planning: how many vehicles each licensee has on the road, and will need."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import as_ntz, weekday_monday0
from ridelake.operators.intervals import daily_peak_overlap
from ridelake.operators.quantiles import grouped_exact_quantiles
from ridelake.operators.relational import lookup_join
from ridelake.operators.windows import next_event, null_safe_join, sessions
from ridelake.session import checkpoint_dir
from ridelake.sources.files import scan_table_file

LICENSEE = "hvfhs_license_num"
# Zone ids that stand for an unknown place.
UNKNOWN_ZONES = (264, 265)
# Weeks of the pattern common to all licensees that count with a licensee's own weeks.
COMMON_WEEKS = 8


def _each_once(trips: DataFrame) -> DataFrame:
    """One row for each trip id.

    The rows are dealt out by id first: otherwise each task that reads a file would
    sort all rows of its share of it, which takes many times the memory of the file.
    """
    return trips.repartition("trip_id").dropDuplicates(["trip_id"])


def peak_trips_underway(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest number of each licensee's trips under way at one moment, per day."""
    trips = _each_once(scan_table_file(spark, base_dir, "trips"))
    peaks = daily_peak_overlap(trips, LICENSEE, "pickup_datetime", "dropoff_datetime")
    return peaks.select(LICENSEE, F.col("day").alias("trip_date"), F.col("peak").alias("peak_trips"),
                        F.col("first_at").alias("first_peak_at"))


PEAK_TRIPS_UNDERWAY_SQL = """
WITH t AS (
  SELECT DISTINCT trip_id, hvfhs_license_num, pickup_datetime AS a, dropoff_datetime AS b
  FROM trips WHERE dropoff_datetime > pickup_datetime),
moments AS (
  SELECT hvfhs_license_num, a AS moment, 1 AS change FROM t
  UNION ALL SELECT hvfhs_license_num, b, -1 FROM t
  UNION ALL SELECT hvfhs_license_num,
    unnest(generate_series(date_trunc('day', a)::TIMESTAMP, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)), 0 FROM t),
counts AS (SELECT *, sum(change) OVER (PARTITION BY hvfhs_license_num ORDER BY moment) AS n FROM moments)
SELECT hvfhs_license_num, CAST(moment AS DATE) AS trip_date, CAST(n AS BIGINT) AS peak_trips, moment AS first_peak_at
FROM counts WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY hvfhs_license_num, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""


def forecast_hourly_trips(spark: SparkSession, base_dir: str, learn_from: str = "2025-06-01",
                          first_day: str = "2025-08-01", days: int = 7) -> DataFrame:
    """Expected requests of each licensee in every hour of the week after the learned months.

    The expectation is the licensee's mean for that weekday and hour, drawn
    towards the weekly pattern that all licensees have in common; that steadies
    hours with few trips.
    """
    start, end = dt.date.fromisoformat(learn_from), dt.date.fromisoformat(first_day)
    trips = _each_once(scan_table_file(spark, base_dir, "trips").select("trip_id", LICENSEE, "request_datetime"))
    slot = [weekday_monday0(F.col("request_datetime")).alias("weekday"), F.hour("request_datetime").alias("hour")]
    counts = (trips.where((F.col("request_datetime") >= as_ntz(start)) & (F.col("request_datetime") < as_ntz(end)))
              .groupBy(LICENSEE, *slot).agg(F.count("*").alias("own")))

    seen = Counter((start + dt.timedelta(days=i)).weekday() for i in range((end - start).days))
    weeks = F.element_at(F.array(*[F.lit(float(seen[d])) for d in range(7)]), F.col("weekday") + 1)
    common = counts.groupBy("weekday", "hour").agg(F.sum("own").alias("all_own"))
    size = counts.groupBy(LICENSEE).agg(F.sum("own").alias("licensee_trips"))
    every = counts.agg(F.sum("own")).scalar()

    begin = as_ntz(end) + F.make_dt_interval(hours=F.col("id").cast("int"))
    hours = spark.range(24 * days).select(begin.alias("request_hour")).select(
        "request_hour", weekday_monday0(F.col("request_hour")).alias("weekday"), F.hour("request_hour").alias("hour"))
    grid = trips.select(LICENSEE).distinct().crossJoin(hours)  # the rows of the result
    grid = null_safe_join(grid, counts, [LICENSEE, "weekday", "hour"], "left")
    grid = null_safe_join(grid, size, [LICENSEE], "left").join(common, ["weekday", "hour"], "left")
    usual = F.try_divide(F.col("all_own"), weeks) * F.try_divide(F.col("licensee_trips"), every)
    expected = (F.coalesce("own", F.lit(0)) + COMMON_WEEKS * F.coalesce(usual, F.lit(0.0))) / (weeks + COMMON_WEEKS)
    return grid.select(LICENSEE, "request_hour", expected.alias("predicted_trips"))


def time_to_next_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long drivers wait where they drop a passenger: seconds until their company's next request from that zone.

    One row per drop-off zone and hour, with the exact median of the gaps and the
    number of drop-offs that no request follows.
    """
    trips = _each_once(scan_table_file(spark, base_dir, "trips").select(
        "trip_id", LICENSEE, "PULocationID", "DOLocationID", "request_datetime", "dropoff_datetime"))
    ends = (trips.where((F.col("dropoff_datetime") > F.col("request_datetime")) & ~F.col("DOLocationID").isin(*UNKNOWN_ZONES))
            .select(LICENSEE, F.col("DOLocationID").alias("zone"), F.col("dropoff_datetime").alias("at")))
    requests = trips.select(LICENSEE, F.col("PULocationID").alias("zone"), F.col("request_datetime").alias("at"))
    gap = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("next_at"))
    checkpoint_dir(spark)
    gaps = next_event(ends, requests, [LICENSEE, "zone"], "at", "next_at").select(
        F.col("zone").alias("DOLocationID"), F.hour("at").alias("dropoff_hour"), gap.alias("gap")).checkpoint()
    keys = ["DOLocationID", "dropoff_hour"]
    counts = gaps.groupBy(*keys).agg(F.count("*").alias("dropoff_count"), F.count_if(F.col("gap").isNull()).alias("without_next"))
    medians = grouped_exact_quantiles(gaps, keys, "gap", [0.5]).select(*keys, (F.col("q_0") / 1_000_000).alias("median_gap_sec"))
    return counts.join(medians, keys, "left")


TIME_TO_NEXT_REQUEST_SQL = """
WITH t AS (SELECT DISTINCT trip_id, hvfhs_license_num AS l, PULocationID AS p, DOLocationID AS d,
             request_datetime AS r, dropoff_datetime AS e FROM trips),
gaps AS (
  SELECT t.d, hour(t.e) AS h, epoch_us(n.r) - epoch_us(t.e) AS gap
  FROM (SELECT * FROM t WHERE e > r AND d NOT IN (264, 265)) t
  ASOF LEFT JOIN (SELECT DISTINCT l, p, r FROM t) n ON t.l = n.l AND t.d = n.p AND t.e <= n.r)
SELECT d AS DOLocationID, CAST(h AS INTEGER) AS dropoff_hour, count(*) AS dropoff_count,
  count(*) - count(gap) AS without_next, quantile_cont(gap, 0.5) / 1e6 AS median_gap_sec
FROM gaps GROUP BY ALL
"""


def shared_ride_potential(spark: SparkSession, base_dir: str, minutes: float = 5) -> DataFrame:
    """How many pairs of trips could have shared a vehicle, per licensee and pickup zone.

    Two trips can share when they are requested in the same zone at most ``minutes``
    apart and end in the same borough. In time order, a session of trips that each
    follow the last closely enough gives a pair for every two of them, and no choice of
    pairs gives more.
    """
    zones = scan_table_file(spark, base_dir, "zones").where(~F.col("LocationID").isin(*UNKNOWN_ZONES))
    trips = _each_once(scan_table_file(spark, base_dir, "trips").select(
        "trip_id", LICENSEE, "PULocationID", "DOLocationID", "request_datetime"))
    for end, borough in (("PULocationID", "from_borough"), ("DOLocationID", "to_borough")):
        trips = lookup_join(trips, zones, end, "LocationID", {"Borough": borough}, "inner")
    keys = [LICENSEE, "PULocationID", "to_borough"]
    rows = sessions(trips.select(*keys, "trip_id", "request_datetime"), keys, "request_datetime", "trip_id", 60 * minutes, "session")
    sizes = rows.groupBy(*keys, "session").agg(F.count("*").alias("trips"))
    return sizes.groupBy(LICENSEE, "PULocationID").agg(
        F.sum("trips").alias("trip_count"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs"))


SHARED_RIDE_POTENTIAL_SQL = """
WITH t AS (
  SELECT DISTINCT t.trip_id, t.hvfhs_license_num AS l, t.PULocationID AS p, d.Borough AS b, t.request_datetime AS r
  FROM trips t JOIN zones o ON o.LocationID = t.PULocationID JOIN zones d ON d.LocationID = t.DOLocationID
  WHERE t.PULocationID NOT IN (264, 265) AND t.DOLocationID NOT IN (264, 265)),
marked AS (SELECT *, coalesce(r - lag(r) OVER w > INTERVAL 5 MINUTE, true) AS begins FROM t WINDOW w AS (PARTITION BY l, p, b ORDER BY r, trip_id)),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY l, p, b ORDER BY r, trip_id) AS s FROM marked),
sizes AS (SELECT l, p, count(*) AS n FROM numbered GROUP BY l, p, b, s)
SELECT l AS hvfhs_license_num, p AS PULocationID, CAST(sum(n) AS BIGINT) AS trip_count, CAST(sum(n // 2) AS BIGINT) AS shared_pairs
FROM sizes GROUP BY l, p
"""
