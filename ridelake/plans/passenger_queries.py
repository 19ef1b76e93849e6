"""Questions on a passenger list: projections, filters, grouped statistics,
sorting and positional access, expressed as Spark plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.trips import nonzero_indicator
from ridelake.operators import aggregates as agg
from ridelake.operators import cleaning
from ridelake.operators.relational import concat_columns, row_positions, slice_rows
from ridelake.schemas import PASSENGER_COLUMNS
from ridelake.sources.files import scan_table_file

_ALL = ", ".join(PASSENGER_COLUMNS)


def passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table_file(spark, base_dir, "passengers")


def impute_age_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing ages replaced by the exact median age of the whole list."""
    return cleaning.impute_median(passengers(spark, base_dir), ["Age"])


IMPUTE_AGE_MEDIAN_SQL = "SELECT " + ", ".join(
    "coalesce(Age, (SELECT median(Age) FROM passengers)) AS Age" if c == "Age" else c
    for c in PASSENGER_COLUMNS) + " FROM passengers"


def passenger_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected, computed and test columns: upper-cased name, age plus ten,
    age and fare tests, family size; Cabin and the rest dropped."""
    p = passengers(spark, base_dir)
    return p.select(
        "PassengerId", "Name", F.upper("Name").alias("name_upper"), "Sex", "Age",
        (F.col("Age") + 10).alias("age_plus_10"), (F.col("Age") > 30).alias("age_over_30"),
        F.col("Age").isNull().alias("age_missing"), F.col("Fare").between(10, 50).alias("fare_10_to_50"),
        (F.col("SibSp") + F.col("Parch")).alias("family_size"))


# Spark upper-cases with Unicode's full mappings (ß becomes SS); DuckDB keeps
# one character, so the reference SQL spells that case out.
PASSENGER_PROJECTION_SQL = """
SELECT PassengerId, Name, replace(upper(Name), 'ẞ', 'SS') AS name_upper, Sex, Age, Age + 10 AS age_plus_10,
  Age > 30 AS age_over_30, Age IS NULL AS age_missing, Fare BETWEEN 10 AND 50 AS fare_10_to_50,
  SibSp + Parch AS family_size
FROM passengers
"""


def adult_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers older than 18."""
    return passengers(spark, base_dir).filter(F.col("Age") > 18)


ADULT_PASSENGERS_SQL = f"SELECT {_ALL} FROM passengers WHERE Age > 18"


def first_class_survivors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survivors who travelled first class."""
    return passengers(spark, base_dir).filter((F.col("Survived") == 1) & (F.col("Pclass") == 1))


FIRST_CLASS_SURVIVORS_SQL = f"SELECT {_ALL} FROM passengers WHERE Survived = 1 AND Pclass = 1"


def children_or_first_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers under ten or in first class."""
    return passengers(spark, base_dir).filter((F.col("Age") < 10) | (F.col("Pclass") == 1))


CHILDREN_OR_FIRST_CLASS_SQL = f"SELECT {_ALL} FROM passengers WHERE Age < 10 OR Pclass = 1"


def slice_passengers(spark: SparkSession, base_dir: str, start: int = 10, stop: int = 20) -> DataFrame:
    """Rows ``start`` to ``stop - 1`` of the list ordered by id, columns 1 to 3."""
    return slice_rows(passengers(spark, base_dir), [F.asc("PassengerId")], start, stop,
                      ["Survived", "Pclass", "Name"])


SLICE_PASSENGERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY PassengerId) - 1 + 10 AS BIGINT) AS position, Survived, Pclass, Name
FROM (SELECT * FROM passengers ORDER BY PassengerId LIMIT 10 OFFSET 10)
"""


def lookup_passenger(spark: SparkSession, base_dir: str, passenger_id: int | None = None) -> DataFrame:
    """Name and age of one passenger by id; by default the sixth smallest id present."""
    p = passengers(spark, base_dir)
    if passenger_id is None:
        key = p.select("PassengerId").orderBy("PassengerId").offset(5).limit(1).scalar()
    else:
        key = F.lit(passenger_id)
    return p.filter(F.col("PassengerId") == key).select("PassengerId", "Name", "Age")


LOOKUP_PASSENGER_SQL = """
SELECT PassengerId, Name, Age FROM passengers
WHERE PassengerId = (SELECT PassengerId FROM passengers ORDER BY PassengerId LIMIT 1 OFFSET 5)
"""


def passenger_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class and parent-or-child indicator: count, ages and the top fare."""
    p = passengers(spark, base_dir).withColumn(
        "has_parch", F.when(F.col("Parch") != 0, F.lit(1)).otherwise(F.lit(0)))
    return p.groupBy("Pclass", "has_parch").agg(
        F.count(F.lit(1)).alias("passenger_count"), F.count("Age").alias("age_count"),
        F.avg("Age").alias("mean_age"), F.min("Age").alias("min_age"), F.max("Age").alias("max_age"),
        F.max("Fare").alias("max_fare"))


PASSENGER_GROUP_STATS_SQL = """
SELECT Pclass, CAST(CASE WHEN Parch <> 0 THEN 1 ELSE 0 END AS INTEGER) AS has_parch,
  CAST(count(*) AS BIGINT) AS passenger_count, CAST(count(Age) AS BIGINT) AS age_count,
  avg(Age) AS mean_age, min(Age) AS min_age, max(Age) AS max_age, max(Fare) AS max_fare
FROM passengers GROUP BY 1, 2
"""


def survivors_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survivors and their mean age per class, fewest first."""
    p = passengers(spark, base_dir).filter(F.col("Survived") == 1)
    return (p.groupBy("Pclass").agg(F.count(F.lit(1)).alias("passenger_count"), F.avg("Age").alias("mean_age"))
            .orderBy("passenger_count", "Pclass"))


SURVIVORS_BY_CLASS_SQL = """
SELECT Pclass, CAST(count(*) AS BIGINT) AS passenger_count, avg(Age) AS mean_age
FROM passengers WHERE Survived = 1 GROUP BY Pclass ORDER BY passenger_count, Pclass
"""


def survived_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each survival outcome, largest first."""
    return agg.value_counts(passengers(spark, base_dir), "Survived")


SURVIVED_VALUE_COUNTS_SQL = """
SELECT Survived, CAST(count(*) AS BIGINT) AS row_count FROM passengers WHERE Survived IS NOT NULL
GROUP BY Survived ORDER BY row_count DESC, Survived
"""


def passenger_sql_group_count(spark: SparkSession, base_dir: str, view: str = "passengers_view",
                              key: str = "Pclass", counted: str = "PassengerId") -> DataFrame:
    """Passengers per class through SQL on a registered view, fewest first.

    View and column names are bound with ``IDENTIFIER`` parameters.
    """
    passengers(spark, base_dir).createOrReplaceTempView(view)
    # The grouped column keeps its own name, so no name enters the SQL text.
    return spark.sql(
        "SELECT IDENTIFIER(:key), COUNT(IDENTIFIER(:counted)) AS count_pssng "
        "FROM IDENTIFIER(:view) GROUP BY IDENTIFIER(:key) ORDER BY count_pssng",
        args={"view": view, "key": key, "counted": counted})


PASSENGER_SQL_GROUP_COUNT_SQL = """
SELECT Pclass, CAST(count(PassengerId) AS BIGINT) AS count_pssng FROM passengers GROUP BY Pclass
ORDER BY count_pssng
"""


def passengers_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passenger by class ascending, fare descending (missing last), then id,
    with the 1-based sort position.

    Positions are numbered per range segment of that order and offset by
    the sizes of earlier segments, so no task sorts the whole list.
    """
    order = [("Pclass", True, True), ("Fare", False, False), ("PassengerId", True, True)]
    return row_positions(passengers(spark, base_dir), order, "sort_position", start=1).select(
        *PASSENGER_COLUMNS, "sort_position")


PASSENGERS_SORTED_SQL = f"""
SELECT {_ALL}, CAST(row_number() OVER (ORDER BY Pclass NULLS FIRST, Fare DESC NULLS LAST, PassengerId) AS BIGINT)
  AS sort_position FROM passengers
"""


def cheapest_fares_first(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` cheapest fares, missing fares first, ties by id."""
    return (passengers(spark, base_dir).orderBy(F.asc_nulls_first("Fare"), F.asc("PassengerId")).limit(n))


CHEAPEST_FARES_FIRST_SQL = f"""
SELECT {_ALL} FROM passengers ORDER BY Fare NULLS FIRST, PassengerId LIMIT 20
"""


def passenger_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Travelling with parents or children (0 or 1) and family size."""
    return passengers(spark, base_dir).select(
        "PassengerId", nonzero_indicator("Parch").alias("parch_nonzero"),
        (F.col("SibSp") + F.col("Parch")).alias("family_size"))


PASSENGER_INDICATORS_SQL = """
SELECT PassengerId, CAST(CASE WHEN Parch IS NOT DISTINCT FROM 0 THEN 0 ELSE 1 END AS INTEGER) AS parch_nonzero,
  SibSp + Parch AS family_size FROM passengers
"""


def survivor_lists_side_by_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survivors and non-survivors side by side by position, each ordered by id."""
    p = passengers(spark, base_dir)
    left, right = p.filter(F.col("Survived") == 1), p.filter(F.col("Survived") == 0)
    by_id = [("PassengerId", True, True)]
    return concat_columns(
        left, right, by_id, by_id,
        {"PassengerId": "left_id", "Name": "left_name"}, {"PassengerId": "right_id", "Name": "right_name"})


SURVIVOR_LISTS_SIDE_BY_SIDE_SQL = """
SELECT coalesce(l.position, r.position) AS position, l.PassengerId AS left_id, l.Name AS left_name,
  r.PassengerId AS right_id, r.Name AS right_name
FROM (SELECT CAST(row_number() OVER (ORDER BY PassengerId) - 1 AS BIGINT) AS position, PassengerId, Name
      FROM passengers WHERE Survived = 1) l
FULL JOIN (SELECT CAST(row_number() OVER (ORDER BY PassengerId) - 1 AS BIGINT) AS position, PassengerId, Name
      FROM passengers WHERE Survived = 0) r ON l.position = r.position
"""
