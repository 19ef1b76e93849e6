"""Counting intervals that are open at the same moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peak_overlap(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The most intervals of each ``key`` open at once, per calendar date: ``key, day, peak, first_at``.

    An interval is open from ``start`` up to, but not including, ``end``; one that
    doesn't end after it starts never is. ``first_at`` is the date's earliest moment
    with that number, midnight included. Dates without an open interval are absent.

    Openings and closings are counted within each hour first, from none open. What the
    hours before left open is then added to one row per hour, so the intervals are
    read once and no task sees more than one key's hour.
    """
    change = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).cast("long").alias("change")),
                               F.struct(F.col(end).alias("at"), F.lit(-1).cast("long").alias("change"))))
    changes = (intervals.where(F.col(end) > F.col(start)).select(key, change.alias("c")).groupBy(key, "c.at")
               .agg(F.sum("c.change").alias("change")))

    # Dealt out by expressions, so that day and hour needn't be shuffled too.
    by_hour = (changes.repartition(key, F.to_date("at"), F.hour("at"))
               .select(key, F.to_date("at").alias("day"), F.hour("at").alias("hour"), "at", "change"))
    rise = F.sum("change").over(Window.partitionBy(key, "day", "hour").orderBy("at"))
    hours = (by_hour.withColumn("rise", rise).groupBy(key, "day", "hour")
             .agg(F.sum("change").alias("net"), F.min("at").alias("begins"),
                  F.min(F.struct((-F.col("rise")).alias("less"), "at")).alias("best")))

    in_order = Window.partitionBy(key).orderBy("day", "hour")
    hours = (hours.withColumn("open_after", F.sum("net").over(in_order))
             .withColumn("next_begins", F.lead("begins").over(in_order)))
    # A row for the hour itself, and one for each midnight that passes before the next change while intervals stay open.
    last = F.when(F.col("open_after") > 0, F.to_date(F.col("next_begins") - F.lit(dt.timedelta(microseconds=1))))
    dates = hours.withColumn("date", F.explode(F.sequence("day", F.greatest("day", last))))
    own = F.col("date") == F.col("day")
    moments = dates.select(
        key, F.col("date").alias("day"),
        F.when(own, F.col("open_after") - F.col("net") - F.col("best.less")).otherwise(F.col("open_after")).alias("open"),
        F.when(own, F.col("best.at")).otherwise(F.col("date").cast("timestamp_ntz")).alias("at"))
    best = F.min(F.struct((-F.col("open")).alias("less"), "at"))
    return (moments.where("open > 0").groupBy(key, "day").agg(best.alias("best"))
            .select(key, "day", (-F.col("best.less")).alias("peak"), F.col("best.at").alias("first_at")))
