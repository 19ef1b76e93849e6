"""Profiles of the raw trip table: what is in it, how it is spread, and the
numbers behind the usual exploration plots, all on the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import profiling as prof
from ridelake.schemas import (RAW_TRIP_COLUMNS, RAW_TRIP_TYPES, TRIP_CATEGORICAL_COLUMNS,
                              TRIP_CORRELATION_COLUMNS, TRIP_MEASURE_COLUMNS, TRIP_PLOT_COLUMNS)
from ridelake.sources.files import scan_table_file

_DOUBLES = [c for c in RAW_TRIP_COLUMNS if RAW_TRIP_TYPES[c] == "double"]
_NUMERIC = [c for c in RAW_TRIP_COLUMNS if RAW_TRIP_TYPES[c] in ("int", "bigint", "double")]


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table_file(spark, base_dir, "trips")


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"({c} IS NULL)"


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every raw trip column."""
    return prof.table_profile(_trips(spark, base_dir))


TABLE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{RAW_TRIP_TYPES[c]}' AS data_type, "
    f"CAST(count({c}) AS BIGINT) AS non_null_count, CAST(count(*) AS BIGINT) AS row_count FROM trips"
    for i, c in enumerate(RAW_TRIP_COLUMNS))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per raw trip column; NaN counts as missing."""
    return prof.null_counts(_trips(spark, base_dir))


NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing_sql(c)}) AS BIGINT) AS null_count FROM trips"
    for c in RAW_TRIP_COLUMNS)


def cardinality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct values per raw trip column, a null counting as one value."""
    return prof.cardinality_profile(_trips(spark, base_dir))


CARDINALITY_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) + coalesce(max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END), 0) "
    f"AS BIGINT) AS distinct_count FROM trips" for c in RAW_TRIP_COLUMNS)


def approx_cardinality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct non-null values per raw trip column (HyperLogLog++, 2% relative deviation)."""
    return prof.cardinality_profile(_trips(spark, base_dir), approximate=True)


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every value, null included, in each categorical trip column."""
    return prof.category_counts(_trips(spark, base_dir), TRIP_CATEGORICAL_COLUMNS)


CATEGORY_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS row_count FROM trips GROUP BY {c}"
    for c in TRIP_CATEGORICAL_COLUMNS)


def describe_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the numeric trip measures."""
    return prof.describe_basic(_trips(spark, base_dir), TRIP_MEASURE_COLUMNS)


def _describe_sql(quartiles: bool) -> str:
    parts = []
    for c in TRIP_MEASURE_COLUMNS:
        v = f"(CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END)"
        q = (f", quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
             f"quantile_cont({v}, 0.75) AS q75" if quartiles else "")
        parts.append(f"SELECT '{c}' AS column_name, CAST(count({v}) AS BIGINT) AS count, avg({v}) AS mean, "
                     f"stddev_samp({v}) AS stddev, min({v}) AS min{q}, max({v}) AS max FROM trips")
    return "\nUNION ALL ".join(parts)


DESCRIBE_BASIC_SQL = _describe_sql(False)


def describe_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """``describe_basic`` plus exact interpolated quartiles."""
    return prof.describe_quartiles(_trips(spark, base_dir), TRIP_MEASURE_COLUMNS)


DESCRIBE_QUARTILES_SQL = _describe_sql(True)


def approx_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles (rank error at most 1/10000 of the rows) of the trip measures."""
    return prof.quartiles_approx(_trips(spark, base_dir), TRIP_MEASURE_COLUMNS)


def zone_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson's r and sample covariance of pickup and drop-off zone ids."""
    return prof.correlation_and_covariance(_trips(spark, base_dir), "PULocationID", "DOLocationID")


ZONE_CORRELATION_SQL = """
SELECT CASE WHEN var_samp(PULocationID) > 0 AND var_samp(DOLocationID) > 0
            THEN corr(DOLocationID, PULocationID) END AS correlation,
       covar_samp(PULocationID, DOLocationID) AS covariance
FROM trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
"""


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson's r of every pair of ten trip measures, each on its complete rows."""
    return prof.correlation_matrix(_trips(spark, base_dir), TRIP_CORRELATION_COLUMNS)


def _corr_sql(a: str, b: str) -> str:
    # NaN counts as missing, as in the null counts.
    x, y = (f"(CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END)" for c in (a, b))
    cond = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_samp({x}) FILTER (WHERE {cond}) > 0 "
            f"AND var_samp({y}) FILTER (WHERE {cond}) > 0 THEN corr({y}, {x}) END AS corr FROM trips")


CORRELATION_MATRIX_SQL = "\nUNION ALL ".join(
    _corr_sql(a, b) for a in TRIP_CORRELATION_COLUMNS for b in TRIP_CORRELATION_COLUMNS)


def crosstab_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contingency table of shared-ride request against match flags, in long form."""
    return prof.crosstab(_trips(spark, base_dir), "shared_request_flag", "shared_match_flag")


CROSSTAB_COUNTS_SQL = """
WITH kept AS (SELECT shared_request_flag, shared_match_flag FROM trips
              WHERE shared_request_flag IS NOT NULL AND shared_match_flag IS NOT NULL)
SELECT r.shared_request_flag, m.shared_match_flag, CAST(count(k.shared_request_flag) AS BIGINT) AS row_count
FROM (SELECT DISTINCT shared_request_flag FROM kept) r
CROSS JOIN (SELECT DISTINCT shared_match_flag FROM kept) m
LEFT JOIN kept k ON k.shared_request_flag = r.shared_request_flag AND k.shared_match_flag = m.shared_match_flag
GROUP BY 1, 2
"""


def crosstab_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each shared-request flag value within each request hour."""
    t = _trips(spark, base_dir).select(F.hour("request_datetime").alias("hour"), "shared_request_flag")
    return prof.crosstab_shares(t, "hour", "shared_request_flag")


CROSSTAB_NORMALIZED_SQL = """
WITH kept AS (SELECT CAST(hour(request_datetime) AS INTEGER) AS hour, shared_request_flag FROM trips
              WHERE shared_request_flag IS NOT NULL AND request_datetime IS NOT NULL),
pairs AS (SELECT h.hour, f.shared_request_flag FROM (SELECT DISTINCT hour FROM kept) h
          CROSS JOIN (SELECT DISTINCT shared_request_flag FROM kept) f),
counts AS (SELECT hour, shared_request_flag, count(*) AS n FROM kept GROUP BY 1, 2),
totals AS (SELECT hour, count(*) AS t FROM kept GROUP BY 1)
SELECT p.hour, p.shared_request_flag, coalesce(c.n, 0) / tt.t AS share
FROM pairs p JOIN totals tt USING (hour)
LEFT JOIN counts c ON c.hour = p.hour AND c.shared_request_flag = p.shared_request_flag
"""


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts of five trip measures."""
    return prof.box_stats(_trips(spark, base_dir), TRIP_PLOT_COLUMNS)


def _box_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, q1, median, q3, q3 - q1 AS iqr,
  q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  (SELECT min({c}) FROM trips WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max({c}) FROM trips WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT CAST(count(*) AS BIGINT) FROM trips WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1))
    AS outlier_count
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
             quantile_cont({c}, 0.75) AS q3 FROM trips)"""


BOX_STATS_SQL = "\nUNION ALL ".join(_box_sql(c) for c in TRIP_PLOT_COLUMNS)


def outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips whose distance a box plot draws beyond its whiskers."""
    return prof.outlier_rows(_trips(spark, base_dir), "trip_miles")


OUTLIER_ROWS_SQL = f"""
WITH q AS (SELECT quantile_cont(trip_miles, 0.25) AS q1, quantile_cont(trip_miles, 0.75) AS q3 FROM trips)
SELECT {", ".join(RAW_TRIP_COLUMNS)} FROM trips, q
WHERE trip_miles < q1 - 1.5 * (q3 - q1) OR trip_miles > q3 + 1.5 * (q3 - q1)
"""


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histogram of trip distance with an automatic bin width."""
    return prof.histogram(_trips(spark, base_dir), "trip_miles")


HISTOGRAM_SQL = """
WITH v AS (SELECT trip_miles AS v FROM trips WHERE trip_miles IS NOT NULL AND NOT isnan(trip_miles)),
s AS (SELECT count(*)::DOUBLE AS n, min(v) AS lo, max(v) AS hi,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v),
w AS (SELECT *, hi - lo AS r,
        (hi - lo) / (log2(n) + 1) AS sturges,
        greatest(2 * (q3 - q1) * pow(n, -1.0 / 3.0), (hi - lo) / (2 * sqrt(n))) AS fd FROM s WHERE n > 0),
k AS (SELECT lo, hi, CASE WHEN r = 0 THEN 1
        ELSE CAST(ceil(r / CASE WHEN fd > 0 THEN least(sturges, fd) ELSE sturges END) AS INTEGER) END AS k FROM w),
e AS (SELECT i AS bin_index,
        CASE WHEN i >= k THEN hi ELSE lo + i * ((hi - lo) / k) END AS bin_start,
        CASE WHEN i + 1 >= k THEN hi ELSE lo + (i + 1) * ((hi - lo) / k) END AS bin_end, k
      FROM k, range(0, (SELECT k FROM k)) t(i))
SELECT CAST(bin_index AS INTEGER) AS bin_index, bin_start, bin_end,
  CAST((SELECT count(*) FROM v WHERE v.v >= e.bin_start AND (v.v < e.bin_end OR (e.bin_index = e.k - 1 AND v.v <= e.bin_end)))
       AS BIGINT) AS row_count
FROM e
"""


def density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of trip distance on 200 points, overall and per shared-request flag."""
    return prof.kernel_density(_trips(spark, base_dir), "trip_miles", by="shared_request_flag")


DENSITY_SQL = """
WITH v AS (SELECT trip_miles AS v, shared_request_flag AS g FROM trips WHERE trip_miles IS NOT NULL),
grp AS (SELECT NULL::VARCHAR AS g, true AS overall, v FROM v
        UNION ALL SELECT g, false AS overall, v FROM v WHERE g IS NOT NULL),
st AS (SELECT g, overall, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi,
              stddev_samp(v) * pow(count(*)::DOUBLE, -0.2) AS h
       FROM grp GROUP BY g, overall HAVING count(*) >= 2 AND stddev_samp(v) > 0),
grid AS (SELECT st.*, i AS grid_index, CASE WHEN i = 199 THEN hi ELSE lo + i * ((hi - lo) / 199) END AS x
         FROM st, range(0, 200) t(i))
SELECT grid.g AS shared_request_flag, CAST(grid_index AS INTEGER) AS grid_index, x,
  sum(exp(-pow((x - grp.v) / h, 2) / 2)) * (1 / sqrt(2 * pi())) / (n * h) AS density
FROM grid JOIN grp ON grp.overall = grid.overall AND grp.g IS NOT DISTINCT FROM grid.g
GROUP BY grid.g, grid.overall, grid_index, x, n, h
"""


def pair_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joint 10x10 binned counts of each pair of five trip measures, by shared-request flag."""
    return prof.pair_distribution(_trips(spark, base_dir), TRIP_PLOT_COLUMNS, "shared_request_flag")


def _pair_sql() -> str:
    cols = TRIP_PLOT_COLUMNS
    rng = ", ".join(f"min({c}) AS lo{i}, max({c}) AS hi{i}" for i, c in enumerate(cols))
    binexp = {c: f"CAST(CASE WHEN hi{i} = lo{i} THEN 0 ELSE least(floor(10.0 * ({c} - lo{i}) / (hi{i} - lo{i})), 9) END AS INTEGER)"
              for i, c in enumerate(cols)}
    parts = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i < j:
                parts.append(f"SELECT '{a}' AS x_col, '{b}' AS y_col, {binexp[a]} AS x_bin, {binexp[b]} AS y_bin, "
                             f"shared_request_flag, CAST(count(*) AS BIGINT) AS row_count FROM trips, r "
                             f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 3, 4, 5")
    return f"WITH r AS (SELECT {rng} FROM trips)\n" + "\nUNION ALL ".join(parts)


PAIR_DISTRIBUTION_SQL = _pair_sql()


def time_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per weekday, hour and day of month of the request."""
    return prof.time_distribution(_trips(spark, base_dir), "request_datetime")


TIME_DISTRIBUTION_SQL = """
SELECT 'week_day_req' AS feature, CAST(isodow(request_datetime) - 1 AS INTEGER) AS value,
  CAST(count(*) AS BIGINT) AS row_count FROM trips WHERE request_datetime IS NOT NULL GROUP BY 2
UNION ALL SELECT 'hour_req', CAST(hour(request_datetime) AS INTEGER), CAST(count(*) AS BIGINT)
  FROM trips WHERE request_datetime IS NOT NULL GROUP BY 2
UNION ALL SELECT 'day_req', CAST(day(request_datetime) AS INTEGER), CAST(count(*) AS BIGINT)
  FROM trips WHERE request_datetime IS NOT NULL GROUP BY 2
"""


def trip_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One long table profiling every raw trip column at once."""
    return prof.profile_report(_trips(spark, base_dir))


def _report_sql() -> str:
    parts = []
    for c in RAW_TRIP_COLUMNS:
        parts.append(f"SELECT '{c}' AS column_name, 'rows' AS statistic, count(*)::DOUBLE AS value FROM trips")
        parts.append(f"SELECT '{c}', 'nulls', (count(*) FILTER (WHERE {_missing_sql(c)}))::DOUBLE FROM trips")
        parts.append(f"SELECT '{c}', 'distinct', (count(DISTINCT {c}) + coalesce(max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END), 0))::DOUBLE FROM trips")
    for c in _NUMERIC:
        v = f"(CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END)"
        for stat, e in [("mean", f"avg({v})"), ("stddev", f"stddev_samp({v})"), ("min", f"min({v})"),
                        ("q25", f"quantile_cont({v}, 0.25)"), ("q50", f"quantile_cont({v}, 0.5)"),
                        ("q75", f"quantile_cont({v}, 0.75)"), ("max", f"max({v})")]:
            parts.append(f"SELECT '{c}', '{stat}', {e}::DOUBLE FROM trips")
    return "\nUNION ALL ".join(parts)


TRIP_PROFILE_REPORT_SQL = _report_sql()
