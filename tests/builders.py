"""Small input tables built by the tests, with the awkward rows real data has:
nulls, NaN, exact repeats, a hot pickup zone and licensee, ties, very old and
late requests, blank and lower-case flags, and names with commas, quotes and
non-ASCII letters. All values are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import types as T

from ridelake.schemas import PASSENGER_SCHEMA, RAW_TRIP_COLUMNS

TRIP_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()), T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("dispatching_base_num", T.StringType()), T.StructField("originating_base_num", T.StringType()),
    T.StructField("request_datetime", T.TimestampNTZType()), T.StructField("on_scene_datetime", T.TimestampNTZType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()), T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()), T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("trip_miles", T.DoubleType()), T.StructField("trip_time", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ["base_passenger_fare", "tolls", "bcf", "sales_tax",
                                                 "congestion_surcharge", "airport_fee", "tips", "driver_pay"]],
    *[T.StructField(c, T.StringType()) for c in ["shared_request_flag", "shared_match_flag", "access_a_ride_flag",
                                                 "wav_request_flag", "wav_match_flag"]],
    T.StructField("cbd_congestion_fee", T.DoubleType()),
])
assert [f.name for f in TRIP_SCHEMA.fields] == RAW_TRIP_COLUMNS

ZONE_SCHEMA = "LocationID int, Borough string, Zone string, service_zone string"


def trip_rows(n: int = 400, seed: int = 7, id_offset: int = 0, start=dt.datetime(2025, 6, 1)):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        tid = id_offset + i + 1
        lic = rnd.choices(["HV0003", "HV0005", "HV0004", "hv0003 "], [60, 30, 8, 2])[0]
        req = start + dt.timedelta(seconds=rnd.randrange(0, 61 * 86400), microseconds=rnd.randrange(10 ** 6))
        if i % 97 == 3:
            req = dt.datetime(2008, 12, 31, 23, 59, 59) + dt.timedelta(seconds=rnd.randrange(0, 3))
        if i % 89 == 5:
            req = dt.datetime(2025, 5, 29, 12, 0, 0)
        if i % 53 == 7:
            req = dt.datetime(2025, 7, 3, 0, 0, 0)
        arrive = None if i % 11 == 0 else req + dt.timedelta(seconds=rnd.randrange(-30, 900))
        pick = req + dt.timedelta(seconds=rnd.randrange(60, 1200))
        ttime = rnd.choice([0, 5, 300, 300, 600, 1200, 2400, 5000])
        drop = pick + dt.timedelta(seconds=ttime + rnd.choice([0, 0, 7]))
        pu = 132 if rnd.random() < 0.3 else rnd.choice([1, 2, 3, 138, 264, 265, 50])
        do = rnd.choice([138, 138, 1, 2, 132, 264, 77])
        miles = rnd.choice([0.0, 0.5, 1.25, 1.25, 2.0, 3.5, 5.0, 7.75, 12.0, 30.0])
        fare = rnd.choice([-3.0, 0.0, 7.5, 12.25, 20.0, 45.0])
        tolls = rnd.choice([0.0, 0.0, 6.94, None, float("nan")]) if i % 5 == 0 else 0.0
        tips = rnd.choice([0.0, 0.0, 2.0, 5.5, -1.0, None])
        pay = rnd.choice([-2.0, 0.0, 5.0, 9.75, 22.5])
        flag = rnd.choice(["N", "N", "N", "Y", None, " ", "n"])
        rows.append((
            tid, lic, "B0" + str(tid % 3), None if i % 4 == 0 else ("B9" if i % 4 == 1 else " "),
            req, arrive, pick, drop, pu, do, miles, ttime, fare, tolls,
            round(fare * 0.03, 2), round(fare * 0.09, 2), rnd.choice([0.0, 2.75, None]),
            rnd.choice([0.0, 2.5, None]), tips, pay, flag, rnd.choice(["N", "Y", None]),
            rnd.choice(["N", " ", None, "Y"]), rnd.choice(["N", "Y"]), rnd.choice(["N", "Y", "n"]),
            rnd.choice([0.0, 1.5, None])))
    rows += rows[10:16]  # exact repeats of a few records
    return rows


def passenger_rows():
    names = ["Braund, Mr. Owen Harris", 'Cumings, Mrs. John "Florence" Briggs', "Heikkinen, Miss. Laina",
             "Øyvind, Mr. Ås", "Straße, Mr. Jürgen", "Long, " + "Name " * 40, "Dup, Mr. Same", "Dup, Mr. Same"]
    rows = []
    for i in range(60):
        rows.append((1000 + i * 3, i % 3 % 2, 1 + i % 3, names[i % len(names)], "male" if i % 2 else "female",
                     None if i % 5 == 0 else float(i % 70) + (0.42 if i % 13 == 0 else 0.0),
                     i % 4, 0 if i % 3 else i % 3 + 1, f"T {i}", None if i % 17 == 0 else float((i * 7) % 60),
                     None if i % 4 else f"C{i}", None if i % 19 == 0 else "SCQ"[i % 3]))
    return rows


def zone_rows():
    return [(1, "EWR", "Newark Airport", "EWR"), (2, "Queens", "Jamaica Bay", "Boro Zone"),
            (3, "Bronx", "Allerton ", "Boro Zone"), (50, "Manhattan", None, "Yellow Zone"),
            (77, "Brooklyn", "East New York", None), (132, "Queens", "JFK Airport", "Airports"),
            (138, "Queens", "LaGuardia Airport", "Airports"), (264, "Unknown", "N/A", None),
            (265, "N/A", "Outside", None), (300, "Nowhere", "No trips", None)]


def write_tables(spark, folder: str) -> str:
    trips = trip_rows()
    resent = [r for r in trips if dt.datetime(2025, 7, 25) <= r[4] < dt.datetime(2025, 8, 1)][::2]
    resent = [r[:18] + ((r[18] or 0.0) + 1.0,) + r[19:] if j % 3 == 0 else r for j, r in enumerate(resent)]
    resent += trip_rows(40, seed=11, id_offset=10_000, start=dt.datetime(2025, 8, 1))
    spark.createDataFrame(trips, TRIP_SCHEMA).coalesce(2).write.parquet(f"{folder}/trips.parquet")
    spark.createDataFrame(resent, TRIP_SCHEMA).coalesce(1).write.parquet(f"{folder}/resent_trips.parquet")
    spark.createDataFrame(passenger_rows(), PASSENGER_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/passengers.parquet")
    spark.createDataFrame(zone_rows(), ZONE_SCHEMA).coalesce(1).write.parquet(f"{folder}/zones.parquet")
    return folder


def write_empty_tables(spark, folder: str) -> str:
    """The same tables with no rows."""
    spark.createDataFrame([], TRIP_SCHEMA).write.parquet(f"{folder}/trips.parquet")
    spark.createDataFrame([], TRIP_SCHEMA).write.parquet(f"{folder}/resent_trips.parquet")
    spark.createDataFrame([], PASSENGER_SCHEMA).write.parquet(f"{folder}/passengers.parquet")
    spark.createDataFrame(zone_rows(), ZONE_SCHEMA).coalesce(1).write.parquet(f"{folder}/zones.parquet")
    return folder
