"""Cleaning: validity filters, defaults, imputation and date splits.

All of these are narrow transformations (no shuffle) except ``impute_median``,
which needs one aggregate of the column.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import trips as tf
from ridelake.functions.time import as_ntz, parse_timestamp
from ridelake.schemas import CLEAN_TRIP_COLUMNS

TIME_COLUMNS = ["request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime"]


def trip_checks() -> dict[str, Column]:
    """What a trip must fulfil, by the column that is checked: positive distance,
    duration and pay, and a tip that is not negative."""
    return {"trip_miles": F.col("trip_miles") > 0, "trip_time": F.col("trip_time") > 0,
            "driver_pay": F.col("driver_pay") > 0, "tips": F.col("tips") >= 0}


def valid_trip_condition() -> Column:
    """Whether a trip passes every check; a null makes its check null, and ``filter`` drops the row."""
    return reduce(and_, trip_checks().values())


def failed_checks() -> Column:
    """The columns that fail their check, joined by commas; a null fails, and valid trips give empty text."""
    return F.concat_ws(",", *[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in trip_checks().items()])


def valid_trips(trips: DataFrame) -> DataFrame:
    """Keep the trips that pass the pre-load validity checks, unchanged."""
    return trips.filter(valid_trip_condition())


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls column by column with a constant."""
    return df.fillna(values)


def fill_base_defaults(trips: DataFrame, code: str = "UNKWN") -> DataFrame:
    """Missing originating base numbers become ``code``."""
    return fill_constants(trips, {"originating_base_num": code})


def with_real_times(trips: DataFrame) -> DataFrame:
    """Trip times given as text, such as ``2025-06-01 08:30:00``, as timestamps; other text becomes null."""
    texts = [c for c in TIME_COLUMNS if isinstance(trips.schema[c].dataType, T.StringType)]
    return trips.withColumns({c: parse_timestamp(F.col(c), "yyyy-MM-dd HH:mm:ss") for c in texts}) if texts else trips


def clean_trips(trips: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Raw trip records to the 13-column cleaned trip table, after the raw columns named in ``also``.

    Valid trips only, ``total_price`` added, ``request_date`` derived from the
    zone-less request time, which may be text. One filter and one projection: Spark pushes the
    filter into the Parquet scan and reads only the columns used.
    """
    exprs = {
        "total_price": tf.total_price(),
        "request_date": tf.request_date(),
    }
    return (with_real_times(trips).filter(valid_trip_condition())
            .select(*also, *[exprs[c].alias(c) if c in exprs else F.col(c) for c in CLEAN_TRIP_COLUMNS]))


def filter_before(df: DataFrame, col: str, cutoff, inclusive: bool = True) -> DataFrame:
    """Rows with ``col`` before (or at) ``cutoff``; a date means its midnight."""
    bound = as_ntz(cutoff)
    return df.filter(F.col(col) <= bound if inclusive else F.col(col) < bound)


def filter_time_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``; dates mean midnight."""
    return df.filter(F.col(col).between(as_ntz(lo), as_ntz(hi)))


def split_part(col: str, cutoff) -> Column:
    """1 for rows at or before ``cutoff``, 2 for the rest, null times included."""
    return F.when(F.col(col) <= as_ntz(cutoff), F.lit(1)).otherwise(F.lit(2))


def split_by_date(df: DataFrame, col: str, cutoff) -> tuple[DataFrame, DataFrame]:
    """Two complementary parts: ``col <= cutoff`` and everything else."""
    part = split_part(col, cutoff)
    return df.filter(part == 1), df.filter(part == 2)


def impute_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace nulls in ``cols`` by the exact median of each column.

    The medians come from the distributed exact-quantile operator and are
    attached as a one-row scalar subquery, so the table is never collected
    and the plan stays lazy.
    """
    from ridelake.operators.quantiles import exact_quantiles

    med = exact_quantiles(df, cols, [0.5])
    out = df
    for c in cols:
        value = med.filter(F.col("column_name") == c).select(F.col("q_0")).scalar()
        out = out.withColumn(c, F.coalesce(F.col(c), value.cast(df.schema[c].dataType)))
    return out


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast columns to the given Spark SQL types, keeping column order.

    Text that does not convert becomes null (``try_cast``), as dirty CSV
    input needs; ``strict=True`` uses ``cast`` and fails on such text when
    ANSI mode is on.
    """
    def convert(c: str) -> Column:
        if c not in types:
            return F.col(c)
        target = types[c]
        return (F.col(c).cast(target) if strict else F.col(c).try_cast(target)).alias(c)

    return df.select(*[convert(c) for c in df.columns])


def to_layout(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """The columns named in ``types``, in that order and with those types, and no others.

    Names match whatever their case. A column that ``df`` lacks is null, and so is a
    value that does not convert.
    """
    found = {c.lower(): c for c in df.columns}
    present = df.select(*[F.col(f"`{found[c.lower()]}`").alias(c) for c in types if c.lower() in found])
    cast = cast_columns(present, types)
    return cast.select(*[F.col(c) if c in cast.columns else F.lit(None).cast(t).alias(c) for c, t in types.items()])
