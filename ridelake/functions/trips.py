"""Derived fields of a trip record, as column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and cost nothing extra when combined in one ``select``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.time import seconds_between, weekday_monday0
from ridelake.schemas import TRIP_FLAG_COLUMNS


def _sum_strict(*names: str) -> Column:
    """Left-to-right sum that is null as soon as one term is null."""
    total = F.col(names[0])
    for name in names[1:]:
        total = total + F.col(name)
    return total


def total_price() -> Column:
    """Fare plus tolls, black-car fund, sales tax, congestion surcharge and airport fee."""
    return _sum_strict("base_passenger_fare", "tolls", "bcf", "sales_tax",
                       "congestion_surcharge", "airport_fee")


def total_receipt() -> Column:
    """What the rider paid: fare, tolls, tax, surcharges and tip (no black-car fund)."""
    return _sum_strict("base_passenger_fare", "tolls", "sales_tax",
                       "congestion_surcharge", "airport_fee", "tips")


def request_date(ts: str = "request_datetime") -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(F.col(ts))


CALENDAR_ORDER = ["day_req", "month_req", "year_req", "hour_req", "week_day_req", "dayofweek_req"]


def calendar_columns(ts: str = "request_datetime", order: list[str] = CALENDAR_ORDER) -> list[Column]:
    """Day, month, year, hour and two Monday-0 weekday columns of ``ts``, in ``order``."""
    c = F.col(ts)
    parts = {
        "day_req": F.dayofmonth(c),
        "month_req": F.month(c),
        "year_req": F.year(c),
        "hour_req": F.hour(c),
        "week_day_req": weekday_monday0(c),
        "dayofweek_req": weekday_monday0(c),
    }
    return [parts[name].alias(name) for name in order]


def wait_columns() -> list[Column]:
    """Seconds from request to driver arrival, and from arrival to pickup."""
    return [
        seconds_between(F.col("request_datetime"), F.col("on_scene_datetime")).alias("time_wait_sec"),
        seconds_between(F.col("on_scene_datetime"), F.col("pickup_datetime")).alias("time_wait_start_trip"),
    ]


def is_same_zone() -> Column:
    """True when the trip ends in its pickup zone; false when either zone is missing."""
    return F.coalesce(F.col("PULocationID") == F.col("DOLocationID"), F.lit(False))


def encode_flag(name: str) -> Column:
    """0 for exactly "N", 1 for anything else, a blank or null included."""
    return F.when(F.col(name).eqNullSafe(F.lit("N")), F.lit(0)).otherwise(F.lit(1))


def encoded_flag_columns(flags: list[str] = TRIP_FLAG_COLUMNS) -> list[Column]:
    return [encode_flag(name).alias(name) for name in flags]


def nonzero_indicator(name: str) -> Column:
    """0 when the value is 0, otherwise 1 (a null included)."""
    return F.when(F.col(name).eqNullSafe(F.lit(0)), F.lit(0)).otherwise(F.lit(1))


def trip_minutes() -> Column:
    return (F.col("trip_time") / F.lit(60.0)).alias("trip_time_minutes")


def md5_bucket(seed: int, key: str) -> Column:
    """A repeatable number in ``[0, 2^32)`` for a key: the first 8 hex digits
    of ``md5("<seed>:<key>")``. Any SQL engine with ``md5`` gives the same
    number, so a sample drawn with it can be reproduced elsewhere."""
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
