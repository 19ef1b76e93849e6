"""Repeatable samples.

Spark's ``sample`` draws per partition, so the same seed gives different
rows when the input is split differently. These samplers decide by a hash of
``(seed, key)`` instead: the same seed and input give the same rows on any
cluster, and rows sharing a key (exact copies of a record) are decided
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.trips import md5_bucket

BUCKETS = float(2 ** 32)


def sample_fraction(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Keep each key with probability ``fraction`` (Bernoulli, without replacement):
    rows whose ``md5_bucket(seed, key)`` lies below ``fraction * 2^32``."""
    return df.filter(md5_bucket(seed, key) < F.lit(float(fraction) * BUCKETS))


def sample_n(df: DataFrame, n: int, seed: int, key: str, accuracy: int = 100_000) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, each row equally likely, repeatable.

    Rows are ranked by ``(md5_bucket(seed, key), key)`` and the ``n`` smallest
    kept. To keep the
    final top-``n`` small on a large table, rows are first cut at a hash
    threshold taken from ``percentile_approx`` just above the wanted share:
    its rank error is at most ``rows / accuracy``, so asking for
    ``n / rows + 2 / accuracy`` always leaves at least ``n`` candidates and
    at most about ``n + 3 rows / accuracy``.
    """
    u = md5_bucket(seed, key).cast("double")
    total = df.count()
    keyed = df.withColumn("__u", u)
    if total > n:
        share = min(1.0, n / total + 2.0 / accuracy)
        threshold = keyed.agg(F.percentile_approx("__u", share, accuracy)).scalar()
        keyed = keyed.filter(F.col("__u") <= threshold)
    return keyed.orderBy("__u", key).limit(n).drop("__u")
