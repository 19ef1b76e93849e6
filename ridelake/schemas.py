"""Column lists and schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# The 26 columns of a raw trip delivery, in file order.
RAW_TRIP_COLUMNS = [
    "trip_id", "hvfhs_license_num", "dispatching_base_num", "originating_base_num",
    "request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime",
    "PULocationID", "DOLocationID", "trip_miles", "trip_time",
    "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge",
    "airport_fee", "tips", "driver_pay",
    "shared_request_flag", "shared_match_flag", "access_a_ride_flag",
    "wav_request_flag", "wav_match_flag", "cbd_congestion_fee",
]

# The 13 columns of the cleaned trip table, in table order.
CLEAN_TRIP_COLUMNS = [
    "request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime",
    "PULocationID", "DOLocationID", "trip_miles", "total_price", "tips",
    "driver_pay", "shared_request_flag", "shared_match_flag", "request_date",
]

CLEAN_TRIP_SCHEMA = T.StructType([
    T.StructField("request_datetime", T.TimestampNTZType()),
    T.StructField("on_scene_datetime", T.TimestampNTZType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("total_price", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("driver_pay", T.DoubleType()),
    T.StructField("shared_request_flag", T.StringType()),
    T.StructField("shared_match_flag", T.StringType()),
    T.StructField("request_date", T.DateType()),
])

# The five yes/no flags of a trip record.
TRIP_FLAG_COLUMNS = [
    "shared_request_flag", "shared_match_flag", "access_a_ride_flag",
    "wav_request_flag", "wav_match_flag",
]

# Categorical columns of a raw trip record.
TRIP_CATEGORICAL_COLUMNS = [
    "hvfhs_license_num", "dispatching_base_num", "originating_base_num",
    "shared_request_flag", "shared_match_flag", "access_a_ride_flag",
    "wav_request_flag", "wav_match_flag",
]

# Numeric money, distance and duration columns summarised by the profiles.
TRIP_MEASURE_COLUMNS = [
    "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax",
    "congestion_surcharge", "airport_fee", "tips", "driver_pay", "cbd_congestion_fee",
]

# Spark SQL types of the raw trip columns.
RAW_TRIP_TYPES = {
    c: "double" if c in TRIP_MEASURE_COLUMNS else "timestamp_ntz" if c.endswith("_datetime") else "string"
    for c in RAW_TRIP_COLUMNS
} | {"trip_id": "bigint", "trip_time": "bigint", "PULocationID": "int", "DOLocationID": "int"}

# The ten columns of the correlation matrix.
TRIP_CORRELATION_COLUMNS = TRIP_MEASURE_COLUMNS[:10]

# The five columns drawn in box plots and the scatter matrix.
TRIP_PLOT_COLUMNS = ["trip_miles", "trip_time", "base_passenger_fare", "driver_pay", "tips"]

PASSENGER_SCHEMA = T.StructType([
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("Pclass", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()),
    T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
])

PASSENGER_COLUMNS = [f.name for f in PASSENGER_SCHEMA.fields]

# Spark SQL type names of the raw trip columns, as stored in the files.
RAW_TRIP_TYPES = {
    "trip_id": "bigint", "hvfhs_license_num": "string", "dispatching_base_num": "string",
    "originating_base_num": "string", "request_datetime": "timestamp_ntz",
    "on_scene_datetime": "timestamp_ntz", "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz", "PULocationID": "int", "DOLocationID": "int",
    "trip_miles": "double", "trip_time": "bigint", "base_passenger_fare": "double",
    "tolls": "double", "bcf": "double", "sales_tax": "double", "congestion_surcharge": "double",
    "airport_fee": "double", "tips": "double", "driver_pay": "double",
    "shared_request_flag": "string", "shared_match_flag": "string",
    "access_a_ride_flag": "string", "wav_request_flag": "string", "wav_match_flag": "string",
    "cbd_congestion_fee": "double",
}
