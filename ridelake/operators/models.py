"""Models with Spark ML: trip duration, shared-ride requests and passenger survival.

Trip features use only what is known when a ride is requested (distance as
quoted, zones, request time, licensee, request flags); never pickup,
drop-off or arrival times, fares, pay or tips. Training is distributed
(L-BFGS for the linear model, tree aggregation for boosted trees), and
scoring is a plain projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def request_features(trips: DataFrame) -> DataFrame:
    """Model inputs known at request time, one row per trip."""
    def flag(c: str):
        return F.when(F.col(c) == "Y", F.lit(1.0)).otherwise(F.lit(0.0))

    return trips.select(
        "trip_id", "trip_time",
        F.coalesce(F.col("shared_request_flag") == "Y", F.lit(False)).cast("double").alias("shared_label"),
        F.col("trip_miles").cast("double").alias("miles"),
        F.log1p(F.greatest(F.col("trip_miles"), F.lit(0.0))).alias("log_miles"),
        F.coalesce(F.col("PULocationID"), F.lit(0)).alias("pickup_zone"),
        F.coalesce(F.col("DOLocationID"), F.lit(0)).alias("dropoff_zone"),
        F.hour("request_datetime").alias("hour"), F.weekday("request_datetime").alias("weekday"),
        F.coalesce(F.col("hvfhs_license_num"), F.lit("unknown")).alias("licensee"),
        flag("shared_request_flag").alias("shared_request"), flag("wav_request_flag").alias("wav_request"),
        flag("access_a_ride_flag").alias("access_a_ride"))


def _encoders() -> list:
    return [StringIndexer(inputCol="licensee", outputCol="licensee_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["pickup_zone", "dropoff_zone", "hour", "weekday", "licensee_index"],
                          outputCols=["pickup_vec", "dropoff_vec", "hour_vec", "weekday_vec", "licensee_vec"],
                          handleInvalid="keep")]


def fit_trip_time(train: DataFrame) -> PipelineModel:
    """Linear model of trip seconds on distance, log distance, one-hot zones,
    hour, weekday and licensee, and the request flags."""
    assemble = VectorAssembler(
        inputCols=["miles", "log_miles", "pickup_vec", "dropoff_vec", "hour_vec", "weekday_vec",
                   "licensee_vec", "shared_request", "wav_request", "access_a_ride"],
        outputCol="features", handleInvalid="keep")
    model = LinearRegression(featuresCol="features", labelCol="trip_time", regParam=0.01)
    return Pipeline(stages=[*_encoders(), assemble, model]).fit(train)


def fit_shared_request(train: DataFrame, trees: int = 20, depth: int = 5) -> PipelineModel:
    """Boosted trees for the chance of a shared-ride request, from distance,
    zones, request hour and weekday, and licensee."""
    assemble = VectorAssembler(
        inputCols=["miles", "pickup_zone", "dropoff_zone", "hour", "weekday", "licensee_index"],
        outputCol="features", handleInvalid="keep")
    model = GBTClassifier(featuresCol="features", labelCol="shared_label", maxIter=trees, maxDepth=depth,
                          seed=42)
    return Pipeline(stages=[_encoders()[0], assemble, model]).fit(train)


def passenger_features(passengers: DataFrame) -> DataFrame:
    """Model inputs of each passenger; missing ages and fares stay null for the model to fill."""
    return passengers.select(
        "PassengerId", F.col("Survived").cast("double").alias("survived"),
        (F.col("Sex") == "female").cast("double").alias("female"),
        F.coalesce("Pclass", F.lit(0)).alias("travel_class"), F.coalesce("Embarked", F.lit("?")).alias("port"),
        F.col("Age").cast("double").alias("age"), F.log1p(F.greatest("Fare", F.lit(0.0))).alias("log_fare"),
        (F.coalesce("SibSp", F.lit(0)) + F.coalesce("Parch", F.lit(0))).cast("double").alias("relatives"),
        F.col("Cabin").isNotNull().cast("double").alias("cabin_known")).fillna(0.0, ["female"])


def fit_survival(train: DataFrame) -> PipelineModel:
    """Logistic model of survival on sex, class, age, fare, relatives aboard, port and cabin."""
    stages = [
        Imputer(inputCols=["age", "log_fare"], outputCols=["age_filled", "fare_filled"], strategy="median"),
        StringIndexer(inputCol="port", outputCol="port_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["travel_class", "port_index"], outputCols=["class_vec", "port_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["female", "age_filled", "fare_filled", "relatives", "cabin_known", "class_vec", "port_vec"],
                        outputCol="features"),
        LogisticRegression(labelCol="survived", regParam=0.001)]
    return Pipeline(stages=stages).fit(train)


def predicted_value(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    return model.transform(rows).select("trip_id", F.col("prediction").alias(name))


def predicted_probability(model: PipelineModel, rows: DataFrame, name: str, key: str = "trip_id") -> DataFrame:
    return model.transform(rows).select(key, vector_to_array("probability")[1].alias(name))
