"""Broadcasting a join side only after measuring it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.session import checkpoint_dir

MOST_BYTES = 128 * 1024 * 1024


def _width(field: T.StructField) -> Column:
    """About how many bytes a value takes."""
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
    if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(field.name))), F.lit(0)) + 8
    return F.lit(8)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000, max_bytes: int = MOST_BYTES) -> DataFrame:
    """Hint a broadcast only after checking that the table has at most ``max_rows``
    rows and about ``max_bytes`` bytes.

    Larger tables are left to the planner, which joins them by shuffle (and
    still broadcasts at run time when adaptive execution finds them small).
    """
    width = sum((_width(f) for f in df.schema.fields), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def summary_side(summary: DataFrame) -> DataFrame:
    """An aggregate to be joined back to its rows: computed once, and broadcast if it is small.

    The rows are then joined where they are, without a shuffle.
    """
    checkpoint_dir(summary.sparkSession)
    return broadcast_if_small(summary.checkpoint())
