"""Mixing sources to target weights with hash thresholds.

Every document has a fixed pseudo-random place between 0 and 1 within its
source. A source's share of the mix is the documents below a threshold, found
from sums of words by source and hash bucket: the bucket in which the budget
runs out is cut into finer buckets, and only it is read again. Nothing is
sorted, and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.storage import saved
from ridelake.operators.relational import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS, LEVELS = 10, 3


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words wanted of each source, from one row per source with its ``source_size``.

    ``weights`` are dealt in turn to the sources in code point order, null last.
    Together the sources give ``share`` times their size; none gives over
    ``most`` times its own, and what it can't give goes to the others by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    limit = most * F.col("source_size")
    # With the sources whose limit is lowest for their weight held at it, the others
    # share the rest; the right number of held sources gives the highest level.
    held = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    rest = share * F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(held), F.lit(0))
    level = rest / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(held), F.lit(0)))
    return (totals.withColumn("weight", weight).withColumn("level", level)
            .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(every)))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``doc_id, size, source_size, target, taken, source, copies`` for every
    row; ``taken`` is ``copies`` times ``size``, with at most ``most`` copies. A null
    text has size 0, and null sources form a source of their own. Rows with equal
    ``doc_id`` and source are taken or left together. Empty tables give empty results.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BUCKET_BITS * LEVELS)
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(totals, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = saved(plan.withColumn("copies", whole.cast("int")).withColumn(
        "budget", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("threshold", F.lit(0).cast("long")),
        "source_plan")
    for level in range(1, LEVELS + 1):
        plan = saved(_refine(sizes, plan, BUCKET_BITS * (LEVELS - level), last=level == LEVELS), "source_plan")
    side = broadcast_if_small(plan.withColumnRenamed("source", "plan_source"))
    copies = F.col("copies") + (F.col("place") < F.col("threshold")).cast("int")
    return (sizes.join(side, F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies"))


def _refine(sizes: DataFrame, plan: DataFrame, low_bits: int, last: bool) -> DataFrame:
    """Move each source's threshold to the start of the bucket of ``2 ** low_bits``
    places in which its budget runs out; the last time, past it if that is nearer."""
    width = 1 << low_bits
    side = broadcast_if_small(plan.select(F.col("source").alias("plan_source"), "threshold", "budget"))
    inside = (F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("budget") > 0)
              & (F.col("place") >= F.col("threshold")) & (F.col("place") < F.col("threshold") + (width << BUCKET_BITS)))
    buckets = (sizes.join(side, inside)
               .groupBy("source", "budget", (F.floor(F.col("place") / width) * width).alias("start"))
               .agg(F.sum("size").alias("words")))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("start")) - F.col("words")
    rest = F.col("budget") - F.col("before")
    edge = (buckets.withColumn("before", before).where((rest >= 0) & (rest < F.col("words")))
            .select(F.col("source").alias("edge_source"), (F.col("start") + (
                F.when(rest * 2 > F.col("words"), width).otherwise(0) if last else F.lit(0))).alias("edge"),
                rest.alias("rest")))
    return plan.join(edge, F.col("source").eqNullSafe(F.col("edge_source")), "left").select(
        "source", "source_size", "target", "copies", F.coalesce("rest", F.lit(0.0)).alias("budget"),
        F.coalesce("edge", "threshold").alias("threshold"))
