"""Whole-table profiling: counts, distinct values, moments, quantiles,
correlations, contingency tables and the numbers behind common plots.

Wide statistics are computed in one aggregate over all requested columns
(one scan, partial aggregation in every task) and turned into a long table
with ``inline`` of an array of structs, so the number of scans does not grow
with the number of columns. Results are long tables
``(column_name, statistic ...)``; pivot them when a wide view is wanted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.quantiles import approx_quantiles, exact_quantiles, long_values
from ridelake.operators.windows import null_safe_join

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def _is_fractional(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))


def _missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN in a floating-point column."""
    cond = F.col(c).isNull()
    if _is_fractional(df, c):
        cond = cond | F.isnan(F.col(c))
    return cond


def _present(df: DataFrame, c: str) -> Column:
    """The value as a double, NaN turned into null."""
    v = F.col(c).cast("double")
    return F.when(~_missing(df, c), v)


def _long(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def table_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and non-null count of each column, and the row count."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    return _long(wide, [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"__nn{i}").alias("non_null_count"),
                                 F.col("__rows").alias("row_count"))
                        for i, f in enumerate(fields)])


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column; NaN counts as missing in floating columns."""
    cols = df.columns
    wide = df.agg(*[F.count_if(_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(cols)])
    return _long(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("null_count"))
                        for i, c in enumerate(cols)])


def _typed_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(c, l, d, t, s)`` rows: column index and its value in one typed slot.

    Integers go to ``l``, floating values to ``d``, timestamps and dates to
    ``t`` and everything else to ``s`` (as text), so values compare exactly
    within a column while all columns share one narrow row layout.
    """
    structs = []
    for i, c in enumerate(cols):
        t = df.schema[c].dataType
        slot = ("l" if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) else
                "d" if isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)) else
                "t" if isinstance(t, (T.TimestampNTZType, T.TimestampType, T.DateType)) else "s")
        values = {
            "l": F.col(c).cast("long") if slot == "l" else F.lit(None).cast("long"),
            "d": F.col(c).cast("double") if slot == "d" else F.lit(None).cast("double"),
            "t": F.col(c).cast("timestamp_ntz") if slot == "t" else F.lit(None).cast("timestamp_ntz"),
            "s": F.col(c).cast("string") if slot == "s" else F.lit(None).cast("string"),
        }
        structs.append(F.struct(F.lit(i).alias("c"), *[v.alias(k) for k, v in values.items()]))
    return df.select(F.inline(F.array(*structs)))


def exact_distinct_counts(df: DataFrame, cols: list[str], name: str = "distinct_count") -> DataFrame:
    """Distinct values per column, a null counting as one value.

    All columns are unpivoted into one narrow typed layout and deduplicated
    together (partial deduplication in every task, then one shuffle), which
    is several times cheaper than one ``count(DISTINCT)`` per column.
    """
    spark = df.sparkSession
    counts = _typed_long(df, cols).distinct().groupBy("c").agg(F.count(F.lit(1)).alias(name))
    names = spark.createDataFrame(list(enumerate(cols)), "c int, column_name string")
    return names.join(counts, "c", "left").select(
        "column_name", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))


def cardinality_profile(df: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Distinct values per column.

    Exact: distinct values plus one when a null occurs (``distinct_count``).
    Approximate: HyperLogLog++ estimate of distinct non-null values
    (``distinct_estimate``), one bounded sketch per column and task.
    """
    cols = df.columns
    if approximate:
        return approx_distinct_counts(df, cols, rsd)
    return exact_distinct_counts(df, cols)


def approx_distinct_counts(df: DataFrame, cols: list[str], rsd: float = 0.02,
                           name: str = "distinct_estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column.

    Columns are unpivoted into the narrow typed layout and sketched per
    column, so each task keeps one small sketch per column, whatever the
    number of columns (one wide aggregate would generate code for every
    sketch register of every column).
    """
    spark = df.sparkSession
    long = _typed_long(df, cols)
    present = F.col("l").isNotNull() | F.col("d").isNotNull() | F.col("t").isNotNull() | F.col("s").isNotNull()
    key = F.xxhash64("l", "d", "t", "s")
    est = long.filter(present).groupBy("c").agg(F.approx_count_distinct(key, rsd).alias(name))
    names = spark.createDataFrame(list(enumerate(cols)), "c int, column_name string")
    return names.join(est, "c", "left").select(
        "column_name", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))


def category_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per (column, value) for each categorical column; null is its own value."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def _moment_aggs(df: DataFrame, cols: list[str]) -> list[Column]:
    out = []
    for i, c in enumerate(cols):
        v = _present(df, c)
        out += [F.count(v).alias(f"__c{i}"), F.avg(v).alias(f"__mean{i}"),
                F.stddev_samp(v).alias(f"__sd{i}"), F.min(v).alias(f"__min{i}"),
                F.max(v).alias(f"__max{i}")]
    return out


def describe_basic(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per column, as numbers."""
    wide = df.agg(*_moment_aggs(df, cols))
    return _long(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias("count"),
                                 F.col(f"__mean{i}").alias("mean"), F.col(f"__sd{i}").alias("stddev"),
                                 F.col(f"__min{i}").alias("min"), F.col(f"__max{i}").alias("max"))
                        for i, c in enumerate(cols)])


def describe_quartiles(df: DataFrame, cols: list[str]) -> DataFrame:
    """``describe_basic`` plus exact interpolated quartiles."""
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"))
    return describe_basic(df, cols).join(q, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max")


def quartiles_approx(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles with rank error at most ``n / accuracy``."""
    return approx_quantiles(df, cols, [0.25, 0.5, 0.75], accuracy).select(
        "column_name", F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"))


def _safe_corr(y: Column, x: Column) -> Column:
    """Pearson's r over rows where both are present; null when either is constant.

    ``regr_*`` skip incomplete pairs (unlike ``DataFrame.stat.corr``), and
    ``try_divide`` gives null instead of an ANSI division error.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_and_covariance(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson's r and sample covariance of two columns on their complete rows."""
    both = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    return both.agg(_safe_corr(y, x).alias("correlation"), F.covar_samp(x, y).alias("covariance"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson's r for every ordered pair of ``cols``, each pair on its complete rows.

    Every row yields one ``(pair, x, y)`` entry per distinct pair
    (``k (k + 1) / 2``); a grouped aggregate per pair reduces each task to one
    partial row per pair before the shuffle. The result is mirrored into all
    ``k^2`` ordered pairs.
    """
    spark = df.sparkSession
    # Clean each column once; the pairs then refer to plain columns.
    values = df.select(*[_present(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.array(*[F.struct(F.lit(i * len(cols) + j).alias("pair"), F.col(f"v{i}").alias("x"),
                                 F.col(f"v{j}").alias("y")) for i, j in pairs])
    per_pair = (values.select(F.inline(entries)).groupBy("pair")
                .agg(_safe_corr(F.col("y"), F.col("x")).alias("corr")))
    k = len(cols)
    grid = spark.createDataFrame(
        [(a, b, min(i, j) * k + max(i, j)) for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "col_a string, col_b string, pair int")
    return grid.join(per_pair, "pair", "left").select("col_a", "col_b", "corr")


def crosstab(df: DataFrame, row: str, col: str, name: str = "row_count") -> DataFrame:
    """Contingency table in long form: every present row value with every
    present column value, absent pairs as 0. Rows with a null key are left out.

    Pairs are counted in one aggregate; the two lists of distinct values are
    then crossed, as the result holds every combination. Values that differ only
    in case stay apart, which a pivot's column names would not.
    """
    kept = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = kept.groupBy(row, col).agg(F.count(F.lit(1)).alias(name))
    grid = kept.select(row).distinct().crossJoin(kept.select(col).distinct())
    return (null_safe_join(grid, counts, [row, col], "left")
            .select(row, col, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)))


def crosstab_shares(df: DataFrame, row: str, col: str, name: str = "share") -> DataFrame:
    """``crosstab`` with each row's counts divided by the row total."""
    counts = crosstab(df, row, col, "__n")
    total = F.sum("__n").over(Window.partitionBy(row))
    return counts.select(row, col, (F.col("__n") / total).alias(name))


def fences(df: DataFrame, cols: list[str], whis: float = 1.5) -> DataFrame:
    """Per column: exact quartiles, IQR and the Tukey fences ``whis`` IQR beyond them."""
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    iqr = F.col("q3") - F.col("q1")
    return (q.select("column_name", "ordinal", F.col("q_0").alias("q1"), F.col("q_1").alias("median"),
                     F.col("q_2").alias("q3"))
            .withColumn("iqr", iqr)
            .withColumn("lower_fence", F.col("q1") - F.lit(whis) * F.col("iqr"))
            .withColumn("upper_fence", F.col("q3") + F.lit(whis) * F.col("iqr")))


def box_stats(df: DataFrame, cols: list[str], whis: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers (furthest observed values inside the fences)
    and outlier counts per column.

    The fence table has one row per column, so it is broadcast to the scan.
    """
    f = fences(df, cols, whis)
    v = F.col("value")
    lo, hi = F.col("lower_fence"), F.col("upper_fence")
    tails = (long_values(df, cols).join(F.broadcast(f.select("column_name", "lower_fence", "upper_fence")),
                                        "column_name")
             .groupBy("column_name")
             .agg(F.min(F.when(v >= lo, v)).alias("lower_whisker"),
                  F.max(F.when(v <= hi, v)).alias("upper_whisker"),
                  F.count_if((v < lo) | (v > hi)).alias("outlier_count")))
    return (f.join(tails, "column_name", "left")
            .select("column_name", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
                    "lower_whisker", "upper_whisker",
                    F.coalesce("outlier_count", F.lit(0)).alias("outlier_count")))


def outlier_rows(df: DataFrame, col: str, whis: float = 1.5) -> DataFrame:
    """The rows whose ``col`` lies beyond the box-plot fences of the whole table."""
    # Two numbers for the whole table, read once.
    f = fences(df, [col], whis).select("lower_fence", "upper_fence").first()
    if f is None or f["lower_fence"] is None:
        return df.limit(0)
    v = F.col(col)
    return df.filter((v < F.lit(f["lower_fence"])) | (v > F.lit(f["upper_fence"])))


def histogram(df: DataFrame, col: str) -> DataFrame:
    """Equal-width histogram with an automatic bin width, empty bins included.

    Width: the smaller of Sturges' ``r / (log2 n + 1)`` and Freedman-Diaconis'
    ``2 IQR n^(-1/3)`` (at least ``r / (2 sqrt n)``), Sturges alone when the
    latter is 0. Edges run evenly from min to max; a value belongs to the bin
    whose start it reaches and whose end it stays below, and the last bin
    also holds the maximum.
    """
    vals = df.select(_present(df, col).alias("v")).filter(F.col("v").isNotNull())
    # Quantiles 0 and 1 are the exact minimum and maximum.
    stats = exact_quantiles(df, [col], [0.0, 0.25, 0.75, 1.0])
    n, lo, hi = F.col("n").cast("double"), F.col("q_0"), F.col("q_3")
    r = hi - lo
    sturges = r / (F.log2(n) + 1)
    fd = F.greatest(F.lit(2.0) * (F.col("q_2") - F.col("q_1")) * F.pow(n, F.lit(-1.0 / 3.0)),
                    r / (F.lit(2.0) * F.sqrt(n)))
    width = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
    k = F.when(r == 0, F.lit(1)).otherwise(F.ceil(r / width).cast("int"))
    # One row of three numbers: read it once and plan the binning with literals.
    spec = stats.filter(F.col("n") > 0).select(lo.alias("lo"), hi.alias("hi"), k.alias("k")).first()
    spark = df.sparkSession
    if spec is None:
        return spark.createDataFrame([], "bin_index int, bin_start double, bin_end double, row_count bigint")
    lo_v, hi_v, k_v = float(spec["lo"]), float(spec["hi"]), int(spec["k"])
    step_v = (hi_v - lo_v) / k_v

    def edge(i: Column) -> Column:
        return F.when(i >= F.lit(k_v), F.lit(hi_v)).otherwise(F.lit(lo_v) + i * F.lit(step_v))

    v = F.col("v")
    raw = (F.lit(0) if hi_v == lo_v else F.floor((v - F.lit(lo_v)) * F.lit(k_v / (hi_v - lo_v)))).cast("int")
    first = F.least(F.greatest(raw, F.lit(0)), F.lit(k_v - 1))
    binned = (vals.select(v, first.alias("b0"))
              .withColumn("b1", F.when((v < edge(F.col("b0"))) & (F.col("b0") > 0), F.col("b0") - 1)
                          .otherwise(F.col("b0")))
              .withColumn("bin_index", F.when((v >= edge(F.col("b1") + 1)) & (F.col("b1") < k_v - 1),
                                              F.col("b1") + 1).otherwise(F.col("b1"))))
    counts = binned.groupBy("bin_index").agg(F.count(F.lit(1)).alias("row_count"))
    bins = spark.range(k_v).select(F.col("id").cast("int").alias("bin_index"))
    return (bins.join(counts, "bin_index", "left")
            .select(F.col("bin_index").cast("int").alias("bin_index"),
                    edge(F.col("bin_index")).alias("bin_start"),
                    edge(F.col("bin_index") + 1).alias("bin_end"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


# exp(-x * x / 2) is 0 in double precision from here on.
KERNEL_REACH = 39.0


def kernel_density(df: DataFrame, col: str, by: str | None = None, grid: int = 200) -> DataFrame:
    """Gaussian kernel density of ``col`` on ``grid`` points, overall and per ``by`` value.

    Bandwidth ``h = s n^(-1/5)`` (Scott). Values are counted first (with
    grouping sets, so the overall group and the per-group split come from one
    aggregate), and each distinct value adds ``count x kernel`` to the grid
    points within ``KERNEL_REACH`` bandwidths; beyond, a kernel is exactly 0 in
    double precision, so nothing is lost. The more rows, the narrower the kernels and
    the fewer points a value meets. The contributions are summed with partial
    aggregation. Groups with fewer than 2 values or no spread give no rows.
    """
    v = _present(df, col).alias("v")
    base = df.select(v, F.col(by).alias("g") if by else F.lit(None).cast("string").alias("g")) \
        .filter(F.col("v").isNotNull())
    stats = (base.groupingSets([["g"], []], "g")
             .agg(F.grouping("g").alias("overall"), F.count(F.lit(1)).alias("n"),
                  F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi"))
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .filter((F.col("overall") == 1) | F.col("g").isNotNull())
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    counts = (base.groupingSets([["g", "v"], ["v"]], "g", "v")
              .agg(F.grouping("g").alias("overall"), F.count(F.lit(1)).alias("cnt"))
              .filter((F.col("overall") == 1) | F.col("g").isNotNull()))
    if not by:
        stats = stats.filter(F.col("overall") == 1)
        counts = counts.filter(F.col("overall") == 1)
    keys = ["overall", "g"]
    st = stats.select(F.col("overall").alias("s_overall"), F.col("g").alias("s_g"),
                      "n", "h", "lo", "hi")
    joined = (counts.join(st, (F.col("overall") == F.col("s_overall")) & F.col("g").eqNullSafe(F.col("s_g")))
              .select("overall", "g", "v", "cnt", "n", "h", "lo", "hi"))
    step = (F.col("hi") - F.col("lo")) / F.lit(grid - 1)
    norm = F.lit(1.0 / math.sqrt(2 * math.pi))
    reach = KERNEL_REACH * F.col("h")
    first = F.greatest(F.lit(0), F.floor((F.col("v") - reach - F.col("lo")) / step)).cast("int")
    last = F.least(F.lit(grid - 1), F.ceil((F.col("v") + reach - F.col("lo")) / step)).cast("int")
    x = F.when(F.col("grid_index") == grid - 1, F.col("hi")).otherwise(F.col("lo") + F.col("grid_index") * step)
    near = (joined.withColumn("grid_index", F.explode(F.sequence(first, last))).withColumn("x", x)
            .withColumn("k", F.col("cnt") * F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / 2)))
    # Points that no value reaches have a density of 0.
    points = (stats.withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(grid - 1)))).withColumn("x", x)
              .withColumn("k", F.lit(0.0)))
    wanted = [*keys, "grid_index", "x", "n", "h", "k"]
    contrib = near.select(*wanted).unionByName(points.select(*wanted))
    dens = (contrib.groupBy(*keys, "grid_index", "x", "n", "h")
            .agg(F.sum("k").alias("ksum"))
            .select(F.when(F.col("overall") == 0, F.col("g")).alias(by or "group"),
                    F.col("grid_index").cast("int").alias("grid_index"), "x",
                    (F.col("ksum") * norm / (F.col("n") * F.col("h"))).alias("density")))
    return dens


def pair_distribution(df: DataFrame, cols: list[str], label: str, bins: int = 10) -> DataFrame:
    """Joint binned counts of every column pair, split by ``label``.

    Each column is cut into ``bins`` equal-width bins between its global
    minimum and maximum (the maximum in the last bin). Every row yields one
    entry per pair where both values are present, so the work is rows times
    pairs, aggregated per task before the shuffle.
    """
    present = {c: _present(df, c) for c in cols}
    # The global range of every column: one row, read once.
    r = df.agg(*[F.min(present[c]).alias(f"lo{i}") for i, c in enumerate(cols)],
               *[F.max(present[c]).alias(f"hi{i}") for i, c in enumerate(cols)]).first()

    def bin_of(i: int, c: str) -> Column:
        lo, hi = r[f"lo{i}"], r[f"hi{i}"]
        if lo is None:
            return F.lit(None).cast("int")
        if hi == lo:
            return F.when(present[c].isNull(), F.lit(None)).otherwise(F.lit(0)).cast("int")
        raw = F.floor(F.lit(float(bins)) * (present[c] - F.lit(lo)) / F.lit(hi - lo))
        # Not least(): it skips nulls, and a missing value must stay missing.
        capped = F.when(raw > bins - 1, F.lit(bins - 1)).otherwise(raw)
        return F.when(present[c].isNull(), F.lit(None)).otherwise(capped).cast("int")

    binned = df.select(F.col(label).alias(label), *[bin_of(i, c).alias(f"b{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"),
                                 F.col(f"b{i}").alias("x_bin"), F.col(f"b{j}").alias("y_bin"))
                        for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j])
    exploded = binned.select(F.col(label), F.inline(entries)).filter(
        F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return (exploded.groupBy("x_col", "y_col", "x_bin", "y_bin", label)
            .agg(F.count(F.lit(1)).alias("row_count")))


def time_distribution(df: DataFrame, ts: str) -> DataFrame:
    """Rows per weekday (Monday 0), hour and day of month of ``ts``."""
    c = F.col(ts)
    parts = df.select(F.weekday(c).alias("week_day_req"), F.hour(c).alias("hour_req"),
                      F.dayofmonth(c).alias("day_req"))
    long = parts.unpivot([], ["week_day_req", "hour_req", "day_req"], "feature", "value")
    return (long.filter(F.col("value").isNotNull()).groupBy("feature", "value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def _stat(column: str, statistic: str, value: Column) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(statistic).alias("statistic"),
                    value.alias("value"))


def profile_report(df: DataFrame) -> DataFrame:
    """Every column's rows, nulls and distinct values, and for numeric columns
    mean, sample deviation, min, exact quartiles and max, as one long table
    ``(column_name, statistic, value)``."""
    cols = df.columns
    nums = numeric_columns(df)
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(cols)],
                  *_moment_aggs(df, nums))
    def d(x: Column) -> Column:
        return x.cast("double")

    structs = []
    for i, c in enumerate(cols):
        structs += [_stat(c, "rows", d(F.col("__rows"))),
                    _stat(c, "nulls", d(F.col(f"__m{i}")))]
    for i, c in enumerate(nums):
        for stat, name in [("mean", f"__mean{i}"), ("stddev", f"__sd{i}"), ("min", f"__min{i}"),
                           ("max", f"__max{i}")]:
            structs.append(_stat(c, stat, d(F.col(name))))
    basic = _long(wide, structs).unionByName(
        exact_distinct_counts(df, cols).select("column_name", F.lit("distinct").alias("statistic"),
                                               F.col("distinct_count").cast("double").alias("value")))
    if not nums:
        return basic
    q = exact_quantiles(df, nums, [0.25, 0.5, 0.75])
    qlong = q.select("column_name", F.inline(F.array(
        *[F.struct(F.lit(stat).alias("statistic"), F.col(name).alias("value"))
          for stat, name in [("q25", "q_0"), ("q50", "q_1"), ("q75", "q_2")]])))
    return basic.unionByName(qlong)
