"""Held-out quality of the prediction jobs on the sf0.01 tables."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ridelake.operators import cleaning
from ridelake.plans import model_jobs, planning_jobs
from tests.conftest import DATA_DIR

BASE = str(DATA_DIR / "sf0.01")


def _truth(spark):
    t = cleaning.valid_trips(spark.read.parquet(f"{BASE}/trips.parquet")).dropDuplicates(["trip_id"])
    return t.filter(F.col("trip_id") % 5 == 0)


def test_trip_time_beats_the_mean_clearly(spark):
    pred = model_jobs.predict_trip_time(spark, BASE)
    truth = _truth(spark)
    train_mean = (cleaning.valid_trips(spark.read.parquet(f"{BASE}/trips.parquet")).dropDuplicates(["trip_id"])
                  .filter(F.col("trip_id") % 5 != 0).agg(F.avg("trip_time")).first()[0])
    joined = truth.join(pred, "trip_id")
    assert joined.count() == truth.count() == pred.count()
    r = joined.agg(F.sqrt(F.avg(F.pow(F.col("predicted_trip_time") - F.col("trip_time"), 2))).alias("m"),
                   F.sqrt(F.avg(F.pow(F.lit(train_mean) - F.col("trip_time"), 2))).alias("b")).first()
    assert r.m <= 0.6 * r.b


def test_shared_request_ranks_well(spark):
    pred = model_jobs.predict_shared_request(spark, BASE)
    truth = _truth(spark).select(
        "trip_id", F.coalesce(F.col("shared_request_flag") == "Y", F.lit(False)).cast("double").alias("y"))
    joined = truth.join(pred, "trip_id")
    assert joined.count() == truth.count()
    assert joined.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="probability").evaluate(joined)
    assert not math.isnan(auc) and auc >= 0.65


def test_models_run_on_odd_rows(spark):
    odd = str(DATA_DIR / "odd")
    for job, col in ((model_jobs.predict_trip_time, "predicted_trip_time"),
                     (model_jobs.predict_shared_request, "probability")):
        out = job(spark, odd)
        assert out.filter(F.col(col).isNull()).count() == 0 and out.count() > 0


def test_survival_ranks_well(spark):
    pred = model_jobs.predict_survival(spark, BASE)
    truth = (spark.read.parquet(f"{BASE}/passengers.parquet").dropDuplicates(["PassengerId"]).filter("PassengerId % 5 = 0")
             .select("PassengerId", F.col("Survived").cast("double").alias("y")))
    joined = truth.join(pred, "PassengerId")
    assert joined.count() == truth.count() == pred.count()
    assert joined.filter("probability is null or probability < 0 or probability > 1").count() == 0
    assert BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="probability").evaluate(joined) >= 0.7


def test_hourly_forecast_beats_the_mean(spark):
    pred = planning_jobs.forecast_hourly_trips(spark, BASE)
    key = ["hvfhs_license_num", "request_hour"]
    trips, resent = (spark.read.parquet(f"{BASE}/{name}.parquet").dropDuplicates(["trip_id"]) for name in ("trips", "resent_trips"))
    hour = F.to_date("request_datetime").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("request_datetime"))
    actual = resent.groupBy("hvfhs_license_num", hour.alias("request_hour")).agg(F.count("*").alias("actual"))
    mean = (trips.filter("request_datetime >= '2025-06-01' and request_datetime < '2025-08-01'")
            .groupBy("hvfhs_license_num").agg((F.count("*") / (61 * 24)).alias("mean")))
    rows = pred.join(actual, key, "left").join(mean, "hvfhs_license_num").fillna(0, ["actual"])
    r = rows.agg(F.count("*").alias("n"), F.min("predicted_trips").alias("least"),
                 *[F.sqrt(F.avg((F.col(c) - F.col("actual")) ** 2)).alias(c) for c in ("predicted_trips", "mean")]).first()
    assert r.n == pred.count() == pred.select(*key).distinct().count() == 168 * trips.select(key[0]).distinct().count()
    assert r.least >= 0 and r.predicted_trips <= 0.85 * r["mean"]
