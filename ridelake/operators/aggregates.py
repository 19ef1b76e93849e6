"""Grouped counts, value frequencies, class balance and distinct counts.

Every aggregate here is one ``groupBy().agg()``: Spark aggregates each
partition first and shuffles only partial results, so a hot key costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def value_range(df: DataFrame, col: str, lo: str = "min_value", hi: str = "max_value") -> DataFrame:
    return df.agg(F.min(col).alias(lo), F.max(col).alias(hi))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Unique values of ``col``, a null included when present."""
    return df.select(col).distinct()


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: distinct non-null values, and that plus one when a null occurs."""
    aggs = []
    for c in cols:
        aggs += [F.count_distinct(F.col(c)).alias(f"{c}__d"),
                 F.max(F.col(c).isNull().cast("int")).alias(f"{c}__n")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.col(f"{c}__d").alias("distinct_non_null"),
                     (F.col(f"{c}__d") + F.coalesce(F.col(f"{c}__n"), F.lit(0))).alias("distinct_with_null"))
            for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def group_count(df: DataFrame, keys: list[str], name: str = "row_count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, col: str, name: str = "row_count") -> DataFrame:
    """Frequency of each non-null value, largest first."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), F.asc(col)))


def class_balance(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-null class.

    The grand total is a window over the (small) per-class result, not over
    the input rows.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(col, "row_count", (F.col("row_count") / total).alias("share"))
