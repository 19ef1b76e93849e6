"""Data-quality checks on trip deliveries: records delivered more than once,
and records a later delivery re-sends with different values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schemas import RAW_TRIP_COLUMNS
from ridelake.sources.files import scan_table_file

_COMPARED = [c for c in RAW_TRIP_COLUMNS if c != "trip_id"]


def duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip ids that occur more than once in the trips delivery, with the
    number of copies. Counted per id with partial aggregation, so no id is
    ever gathered row by row."""
    t = scan_table_file(spark, base_dir, "trips")
    return (t.groupBy("trip_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


DUPLICATE_RECORDS_SQL = """
SELECT trip_id, CAST(count(*) AS BIGINT) AS copies FROM trips GROUP BY trip_id HAVING count(*) > 1
"""


def resent_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the re-sent delivery carries under an id already delivered, with
    different values: ``trip_id`` and the sorted names of the changed columns.

    Copies within a delivery are identical, so each side is reduced to one
    row per id first; the two sides are then joined on the id (a shuffle
    join: both sides grow with the data), and columns are compared null-safely.
    """
    first = scan_table_file(spark, base_dir, "trips").dropDuplicates(["trip_id"])
    later = scan_table_file(spark, base_dir, "resent_trips").dropDuplicates(["trip_id"])
    a = first.select("trip_id", *[F.col(c).alias(f"a_{c}") for c in _COMPARED])
    b = later.select("trip_id", *[F.col(c).alias(f"b_{c}") for c in _COMPARED])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in sorted(_COMPARED)]))
    return (a.join(b, "trip_id").select("trip_id", changed.alias("changed_columns"))
            .filter(F.size("changed_columns") > 0))


RESENT_CHANGES_SQL = """
SELECT trip_id, changed_columns FROM (
  SELECT a.trip_id, list_filter([""" + ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(_COMPARED)) + """], lambda x: x IS NOT NULL)
    AS changed_columns
  FROM (SELECT DISTINCT ON (trip_id) * FROM trips) a JOIN (SELECT DISTINCT ON (trip_id) * FROM resent_trips) b
  USING (trip_id))
WHERE len(changed_columns) > 0
"""
