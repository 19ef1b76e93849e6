"""Exact and approximate quantiles of many columns at once.

``exact_quantiles`` never gathers a column into one task. Spark's own
``percentile`` aggregate keeps every distinct value of a column in one
in-memory buffer, which does not survive a column with billions of distinct
values. Instead the wanted values are selected in two scans:

1. approximate quantiles a little below and above each wanted one give a range
   that is sure to hold it (bounded memory, one small row per column);
2. rows outside these ranges are only counted, by the gap they fall into, and
   those inside by value. Both are summed before the shuffle, so a value that
   very many rows share costs one row a task.

Counted up in order, this small table has the exact position of every value
inside a range, and ``floor(h)`` and ``ceil(h)`` (``h = p (n - 1)``) are
interpolated linearly, as ``percentile`` and DuckDB's ``quantile_cont`` do.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.broadcasting import summary_side

# The approximation's largest error in rank, as a share of all values, is one part in so many.
ACCURACY = 20_000


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value)`` rows of the non-missing values of ``cols`` as doubles.

    NaN counts as missing, as it does in the null counts.
    """
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "value")
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], accuracy: int = ACCURACY) -> DataFrame:
    """One row per column: ``column_name``, ``n`` and ``q_0 .. q_k`` for ``probs``.

    ``q_j`` is the exact ``probs[j]`` quantile of the column's non-missing
    values with linear interpolation between closest ranks; null when the
    column has no values. ``accuracy`` never changes a result: about
    ``4 / accuracy`` of a column's values are counted one by one for each quantile.
    """
    long = long_values(df, cols).withColumnRenamed("column_name", "__key")
    # One row of ranges per column: small by construction, so broadcast.
    q = _quantiles_by_key(long, probs, accuracy, F.broadcast)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, ordinal int")
    return (names.join(q.withColumnRenamed("__key", "column_name"), "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).alias("n"),
                    *[f"q_{j}" for j in range(len(probs))], "ordinal"))


def grouped_exact_quantiles(df: DataFrame, keys: list[str], value, probs: list[float], accuracy: int = ACCURACY) -> DataFrame:
    """Exact quantiles of ``value`` (a column name or expression) per group of
    ``keys``: the keys, ``n`` and ``q_0 .. q_k``. Groups with no value are absent.

    The same selection as ``exact_quantiles``, so a group holding a large share
    of the rows is counted by many tasks.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    long = (df.select(F.struct(*keys).alias("__key"), v.alias("value"))
            .filter(F.col("value").isNotNull() & ~F.isnan("value")))
    q = _quantiles_by_key(long, probs, accuracy, summary_side)
    return q.select(*[F.col("__key")[k].alias(k) for k in keys], "n", *[f"q_{j}" for j in range(len(probs))])


def _quantiles_by_key(long: DataFrame, probs: list[float], accuracy: int, side: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(__key, n, q_0 ..)`` from ``(__key, value)`` rows of non-missing values.

    ``side`` readies the ranges, one row per key, for the join with all rows.
    """
    k, margin = len(probs), 2 / accuracy
    ends = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    # With few values the error is less than one rank and rounding counts for more: all of them are inside.
    few = F.count(F.lit(1)) < 4 * accuracy
    everything = F.array(*[F.lit(float(x)) for x in ["-inf"] * k + ["inf"] * k])
    ranges = long.groupBy("__key").agg(F.when(few, everything).otherwise(F.percentile_approx("value", ends, accuracy)).alias("ends"))
    v, lows, highs = F.col("value"), [F.col("ends")[j] for j in range(k)], [F.col("ends")[k + j] for j in range(k)]
    lows = [low if ends[j] > 0 else F.lit(float("-inf")) for j, low in enumerate(lows)]
    highs = [high if ends[k + j] < 1 else F.lit(float("inf")) for j, high in enumerate(highs)]
    inside = reduce(or_, [v.between(low, high) for low, high in zip(lows, highs)])
    # A value outside stands behind the last range below it.
    gap = F.array_max(F.array(*[F.when(high < v, high) for high in highs]))
    counts = (long.join(side(ranges), "__key")
              .groupBy("__key", F.when(inside, v).otherwise(gap).alias("value"), (~inside).alias("outside"))
              .agg(F.count(F.lit(1)).alias("cnt")))

    order = Window.partitionBy("__key").orderBy(F.asc_nulls_first("value"), "outside")
    placed = (counts.withColumn("last_pos", F.sum("cnt").over(order.rowsBetween(Window.unboundedPreceding, 0)) - 1)
              .withColumn("n", F.sum("cnt").over(Window.partitionBy("__key"))))

    def value_at(pos: Column) -> Column:
        here = ~F.col("outside") & (pos <= F.col("last_pos")) & (pos > F.col("last_pos") - F.col("cnt"))
        return F.coalesce(F.max(F.when(here, v)), F.raise_error(F.lit("a quantile lies outside its approximate range")).cast("double"))

    found = []
    for j, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("n") - 1)
        low, high = value_at(F.floor(h)), value_at(F.ceil(h))
        found.append((low + F.max(h - F.floor(h)) * (high - low)).alias(f"q_{j}"))
    return placed.groupBy("__key").agg(F.max("n").alias("n"), *found)


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles: returned values are observed values whose
    rank lies within ``n / accuracy`` of ``p n``. One pass, bounded memory."""
    return (long_values(df, cols).groupBy("column_name")
            .agg(F.percentile_approx("value", probs, accuracy).alias("qs"))
            .select("column_name", *[F.col("qs")[j].alias(f"q_{j}") for j in range(len(probs))]))
