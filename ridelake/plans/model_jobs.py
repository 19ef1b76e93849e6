"""Prediction jobs on the valid trips and on the passenger list: held-out records
are those whose id is divisible by 5, and repeats of a record are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import cleaning, models
from ridelake.sources.files import scan_table_file


def _split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    trips = cleaning.valid_trips(scan_table_file(spark, base_dir, "trips")).dropDuplicates(["trip_id"])
    rows = models.request_features(trips)
    held_out = (F.col("trip_id") % 5) == 0
    return rows.filter(~held_out), rows.filter(held_out)


def predict_trip_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted duration in seconds of every held-out valid trip."""
    train, test = _split(spark, base_dir)
    model = models.fit_trip_time(train)
    return models.predicted_value(model, test, "predicted_trip_time")


def predict_shared_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each held-out valid trip was requested as a shared ride."""
    train, test = _split(spark, base_dir)
    model = models.fit_shared_request(train)
    return models.predicted_probability(model, test, "probability")


def predict_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance of survival of every held-out passenger."""
    rows = models.passenger_features(scan_table_file(spark, base_dir, "passengers").dropDuplicates(["PassengerId"]))
    held_out = (F.col("PassengerId") % 5) == 0
    model = models.fit_survival(rows.where(~held_out & F.col("survived").isNotNull()))
    return models.predicted_probability(model, rows.where(held_out), "probability", "PassengerId")
