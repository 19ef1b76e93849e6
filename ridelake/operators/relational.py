"""Joins, stacking, sorting and row positions.

Spark tables have no row order, so anything "by position" is defined by an
explicit order with a unique tie-break. Positions are computed without a
global window (which would pull every row into one task): rows are cut into
ordered segments, each segment is numbered on its own, and segment offsets
come from a small table of per-segment counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.broadcasting import broadcast_if_small
from ridelake.operators.windows import OrderSpec, spark_order, with_range_segment


def lookup_join(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                cols: dict[str, str], how: str = "inner", max_lookup_rows: int = 1_000_000) -> DataFrame:
    """Attach ``cols`` (lookup name -> output name) of ``lookup`` to each fact row
    whose ``fact_key`` equals ``lookup_key``; the key appears once, as ``fact_key``.

    A lookup of checked small size is broadcast, so the fact table is never
    shuffled and a hot key costs nothing extra.
    """
    side = lookup.select(F.col(lookup_key).alias("__lk"), *[F.col(k).alias(v) for k, v in cols.items()])
    side = broadcast_if_small(side, max_lookup_rows)
    return facts.join(side, facts[fact_key] == side["__lk"], how).drop("__lk")


def concat_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Stack tables by column name; duplicates stay, missing columns become null.

    Columns come in the first table's order, then any new ones.
    """
    out = first
    for other in others:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def sort_rows(df: DataFrame, *order: Column) -> DataFrame:
    """A total sort (range-partitioned, so every task sorts a slice)."""
    return df.orderBy(*order)


def first_rows(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k: every task keeps only ``n``)."""
    return df.orderBy(*order).limit(n)


def row_positions(df: DataFrame, order: list[OrderSpec], name: str = "position", start: int = 0,
                  segments: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order`` (``(column, ascending,
    nulls first)`` specs ending in a unique column), without a global window.

    Rows are cut into range segments of the order; each segment is numbered
    on its own and offset by the rows of all earlier segments. Only the
    per-segment counts (one row per segment) are ordered in one task.
    """
    keyed = with_range_segment(df, [], order, segments=segments)
    counts = keyed.groupBy("__seg").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__seg", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    local = Window.partitionBy("__seg").orderBy(*spark_order(order))
    out = keyed.join(F.broadcast(offsets), "__seg")  # one row per segment
    return (out.withColumn(name, (F.col("__offset") + F.row_number().over(local) - 1 + start).cast("long"))
            .drop("__seg", "__offset"))


def slice_rows(df: DataFrame, order: list[Column], start: int, stop: int, cols: list[str],
               name: str = "position") -> DataFrame:
    """Rows ``start`` (inclusive) to ``stop`` (exclusive) in ``order`` and the
    given columns, with their position. Sort, offset and limit plan as one
    top-k that keeps only ``stop`` rows per task."""
    block = df.orderBy(*order).offset(start).limit(stop - start)
    w = Window.orderBy(*order)
    return block.select((F.row_number().over(w) - 1 + start).cast("long").alias(name), *cols)


def concat_columns(left: DataFrame, right: DataFrame, left_order: list[OrderSpec],
                   right_order: list[OrderSpec], left_cols: dict[str, str], right_cols: dict[str, str],
                   name: str = "position") -> DataFrame:
    """Two tables side by side by position; the shorter one is padded with nulls.

    Each side is numbered with ``row_positions`` and the two are joined on the
    position (a full outer join, shuffled by position).
    """
    lp = row_positions(left, left_order, name).select(
        name, *[F.col(k).alias(v) for k, v in left_cols.items()])
    rp = row_positions(right, right_order, name).select(
        F.col(name).alias("__rp"), *[F.col(k).alias(v) for k, v in right_cols.items()])
    joined = lp.join(rp, lp[name] == rp["__rp"], "full")
    return joined.select(F.coalesce(F.col(name), F.col("__rp")).alias(name),
                         *left_cols.values(), *right_cols.values())
