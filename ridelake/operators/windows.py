"""Window operators that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a
licensee or pickup zone with a third of all trips would make that one task
sort a third of the table. The operators here cut the whole window order
``(keys, order columns)`` into *range segments* of about equal size, the way
a range-partitioned sort does:

* segment boundaries come from a repeatable hash sample of the sort keys,
  sorted by Spark and cut every ``1 / segments`` of the way; each row finds its
  segment by a binary search over the boundaries, so a busy key spans many
  segments and a quiet one shares a segment with its neighbours;
* the window runs per ``(key, segment)``, so tasks stay small;
* what a row needs from earlier segments (a running sum, a row count, the
  last value of the previous segment) comes from a per-segment summary with
  one row per ``(key, segment)`` (at most keys plus segments rows), whose
  own window is tiny;
* the summary joins back on ``(key, segment)``.

Ranks are computed from per-value counts rather than per-row windows, so a
single value shared by many rows never has to be ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.broadcasting import summary_side
from ridelake.session import checkpoint_dir

# (column, ascending, nulls first)
OrderSpec = tuple[str, bool, bool]


def default_segments(spark) -> int:
    """Four segments per shuffle partition, and at least 16."""
    return max(16, 4 * int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _sortable(df: DataFrame, name: str, ascending: bool) -> Column:
    """The column as a number or text that sorts like it, without any time zone."""
    t = df.schema[name].dataType
    c = F.col(name)
    if isinstance(t, (T.TimestampNTZType, T.TimestampType)):
        c = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                             c.cast("timestamp_ntz"))
    elif isinstance(t, T.DateType):
        c = F.datediff(c, F.lit("1970-01-01").cast("date"))
    elif isinstance(t, T.BooleanType):
        c = c.cast("int")
    elif isinstance(t, (T.FloatType, T.DoubleType)):
        # NaN sorts above every number, and as +inf it still does when negated.
        c = F.when(F.isnan(c), F.lit(float("inf"))).otherwise(c.cast("double"))
    if not ascending:
        if isinstance(t, (T.StringType, T.BinaryType)):
            raise ValueError(f"descending order on text column {name} is not supported here")
        c = -c
    return c


def sort_key(df: DataFrame, keys: list[str], order: list[OrderSpec]) -> Column:
    """One struct that sorts ascending exactly like ``keys`` then ``order``.

    Each column contributes a null flag (placing nulls first or last) and
    its value, negated for descending order.
    """
    fields = []
    for i, k in enumerate(keys):
        fields += [F.col(k).isNotNull().alias(f"k{i}_set"), _sortable(df, k, True).alias(f"k{i}")]
    for j, (c, asc, nulls_first) in enumerate(order):
        flag = F.col(c).isNotNull() if nulls_first else F.col(c).isNull()
        fields += [flag.alias(f"o{j}_flag"), _sortable(df, c, asc).alias(f"o{j}")]
    return F.struct(*fields)


def _boundaries(df: DataFrame, key: Column, rows: int, segments: int, per_segment: int, seed: int) -> Column:
    """``segments - 1`` sort keys in order that cut ``df`` into parts of about equal size.

    The keys come from a hash sample, which is the same on every run and
    partitioning. Copies of a key count once, so the sample has about
    ``segments * per_segment`` keys however often one occurs. It is sorted and
    thinned out by Spark, and the driver never handles single keys.
    """
    share = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11).cast("double") / F.lit(float(2 ** 53))
    sample = df.select(key.alias("k")).filter(share < F.lit(segments * per_segment / rows)).distinct()
    place = lambda i: F.floor(i * F.size("sorted") / segments).cast("int") + 1
    cuts = F.transform(F.sequence(F.lit(1), F.lit(segments - 1)), lambda i: F.try_element_at("sorted", place(i)))
    checkpoint_dir(df.sparkSession)
    return sample.agg(F.sort_array(F.collect_list("k")).alias("sorted")).select(cuts.alias("cuts")).checkpoint().scalar()


def with_range_segment(df: DataFrame, keys: list[str], order: list[OrderSpec], name: str = "__seg",
                       segments: int | None = None, per_segment: int = 32, seed: int = 17) -> DataFrame:
    """Add the segment number of each row in the window order.

    A row's segment is the number of boundaries below its sort key, found by
    a binary search; rows with equal sort keys share a segment. The search is one
    fold over its steps: as a column for each step, each naming the one before
    several times, the plan would grow exponentially when Spark merges them.
    """
    segments = segments or default_segments(df.sparkSession)
    rows = df.count()
    if rows == 0 or segments <= 1:
        return df.withColumn(name, F.lit(0))
    key = sort_key(df, keys, order)
    bounds = _boundaries(df, key, rows, segments, per_segment, seed)
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range((segments - 1).bit_length()))])

    def search(sought: Column) -> Column:
        def narrow(found: Column, step: Column) -> Column:
            below = (found + step < F.lit(segments)) & (F.try_element_at("__cuts", found + step) < sought)
            return F.when(below, found + step).otherwise(found)

        return F.aggregate(steps, F.lit(0), narrow)

    # In an array of one, the key is made once for a row and not at every step.
    segment = F.coalesce(F.transform(F.array(key), search)[0], F.lit(0))
    return df.withColumn("__cuts", bounds).withColumn(name, segment).drop("__cuts")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where null matches null; the keys appear once."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def spark_order(order: list[OrderSpec]) -> list[Column]:
    """Sort expressions for ``(column, ascending, nulls first)`` specs."""
    out = []
    for c, asc, nulls_first in order:
        if asc:
            out.append(F.asc_nulls_first(c) if nulls_first else F.asc_nulls_last(c))
        else:
            out.append(F.desc_nulls_first(c) if nulls_first else F.desc_nulls_last(c))
    return out


def _with_segment_summary(seg_df: DataFrame, keys: list[str], aggs: dict[str, Column], derive) -> DataFrame:
    """Attach to every row a summary of its segment and the segments before it.

    ``seg_df`` carries ``__seg``; ``aggs`` are aggregates per ``(keys, __seg)``;
    ``derive(window)`` turns them into the columns to attach, given a window
    over the segments of a key (at most keys plus segments rows in all).
    """
    per_seg = seg_df.groupBy(*keys, "__seg").agg(*[e.alias(n) for n, e in aggs.items()])
    w = Window.partitionBy(*keys).orderBy("__seg")
    summary = per_seg.select(*keys, "__seg", *derive(w))
    return null_safe_join(seg_df, summary_side(summary), keys + ["__seg"])


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    name: str = "place") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their place 1..n.

    Filtering on ``row_number`` lets Spark limit each group inside every task
    before the shuffle, so a hot group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def rank_in_group(df: DataFrame, keys: list[str], value: str, tiebreak: str,
                  descending: bool = True, prefix: str = "", segments: int | None = None) -> DataFrame:
    """Plain, dense and row-number ranks of ``value`` within each group; nulls rank last.

    Rank and dense rank depend only on the value, so they are computed on
    the table of distinct ``(keys, value)`` with their row counts: a running
    sum of counts (rows with a better value) and a running count (better
    values), both segmented, then joined back. Row numbers break ties by
    ``tiebreak`` with a segmented running count over the rows themselves.
    A value shared by many rows is thus never ranked in one task.
    """
    vorder: list[OrderSpec] = [(value, not descending, False)]

    def before(w):
        return w.rowsBetween(Window.unboundedPreceding, -1)

    # The per-value table is counted, sampled and ranked: checkpoint it once
    # (to the session's checkpoint folder) instead of aggregating three times.
    checkpoint_dir(df.sparkSession)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__cnt")).checkpoint(eager=True)
    cseg = with_range_segment(counts, keys, vorder, segments=segments)

    def prior_counts(w):
        return [F.coalesce(F.sum("rows").over(before(w)), F.lit(0)).alias("__prior_rows"),
                F.coalesce(F.sum("values").over(before(w)), F.lit(0)).alias("__prior_values")]

    csum = _with_segment_summary(cseg, keys, {"rows": F.sum("__cnt"), "values": F.count(F.lit(1))},
                                 prior_counts)
    local = before(Window.partitionBy(*keys, "__seg").orderBy(*spark_order(vorder)))
    ranks = csum.select(
        *keys, value,
        (F.col("__prior_rows") + F.coalesce(F.sum("__cnt").over(local), F.lit(0)) + 1).cast("int")
        .alias(f"{prefix}rank"),
        (F.col("__prior_values") + F.count(F.lit(1)).over(local) + 1).cast("int").alias(f"{prefix}dense_rank"))

    rorder: list[OrderSpec] = vorder + [(tiebreak, True, False)]
    rseg = with_range_segment(df, keys, rorder, segments=segments)

    def prior_rows(w):
        return [F.coalesce(F.sum("rows").over(before(w)), F.lit(0)).alias("__prior")]

    rows = _with_segment_summary(rseg, keys, {"rows": F.count(F.lit(1))}, prior_rows)
    numbered = rows.withColumn(
        f"{prefix}row_number",
        (F.col("__prior") + F.row_number().over(Window.partitionBy(*keys, "__seg").orderBy(*spark_order(rorder))))
        .cast("int")).drop("__seg", "__prior")
    return null_safe_join(numbered, ranks, keys + [value], "left")


def running_total(df: DataFrame, keys: list[str], ts: str, tiebreak: str, value: str,
                  name: str, segments: int | None = None) -> DataFrame:
    """Cumulative sum of ``value`` per group in ``(ts, tiebreak)`` order.

    Each row adds the totals of all earlier segments of its group to its
    running sum inside its segment.
    """
    order: list[OrderSpec] = [(ts, True, True), (tiebreak, True, True)]

    def derive(w):
        prior = F.sum("total").over(w.rowsBetween(Window.unboundedPreceding, -1))
        return [F.coalesce(prior, F.lit(0.0)).alias("__prior")]

    out = _with_segment_summary(with_range_segment(df, keys, order, segments=segments), keys,
                                {"total": F.sum(value)}, derive)
    local = (Window.partitionBy(*keys, "__seg").orderBy(*spark_order(order))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (out.withColumn(name, F.col("__prior") + F.coalesce(F.sum(value).over(local), F.lit(0.0)))
            .drop("__seg", "__prior"))


def compare_neighbours(df: DataFrame, keys: list[str], ts: str, tiebreak: str,
                       prev_name: str, next_name: str, segments: int | None = None) -> DataFrame:
    """Previous and next ``ts`` of each row within its group in ``(ts, tiebreak)``
    order; null at the ends. Across a segment boundary the neighbour is the
    last (first) row of the adjacent segment of the same group."""
    order: list[OrderSpec] = [(ts, True, True), (tiebreak, True, True)]
    key = sort_key(df, [], order)

    def derive(w):
        return [F.lag("last_ts").over(w).alias("__prev_last"),
                F.lead("first_ts").over(w).alias("__next_first"),
                F.col("rows").alias("__rows")]

    out = _with_segment_summary(with_range_segment(df, keys, order, segments=segments), keys,
                                {"first_ts": F.min_by(ts, key), "last_ts": F.max_by(ts, key),
                                 "rows": F.count(F.lit(1))}, derive)
    local = Window.partitionBy(*keys, "__seg").orderBy(*spark_order(order))
    return (out.withColumn("__rn", F.row_number().over(local))
            .withColumn(prev_name, F.when(F.col("__rn") == 1, F.col("__prev_last"))
                        .otherwise(F.lag(ts).over(local)))
            .withColumn(next_name, F.when(F.col("__rn") == F.col("__rows"), F.col("__next_first"))
                        .otherwise(F.lead(ts).over(local)))
            .drop("__seg", "__prev_last", "__next_first", "__rows", "__rn"))


def next_event(marks: DataFrame, events: DataFrame, keys: list[str], ts: str, name: str, segments: int | None = None) -> DataFrame:
    """Add to each row of ``marks`` the earliest ``ts`` in ``events``, at or after its own, with the same ``keys``.

    Null when there is none; rows whose keys or ``ts`` are null have none either. Both
    sides are laid in one time order and cut into segments. A row looks at the rest of
    its segment, then at the first event of the later ones, so a busy key is spread
    over many tasks and nothing is paired up.
    """
    both = marks.withColumn("__event", F.lit(0)).unionByName(
        events.select(*keys, ts).withColumn("__event", F.lit(1)), allowMissingColumns=True)
    order: list[OrderSpec] = [(ts, True, True), ("__event", True, True)]
    event = F.when(F.col("__event") == 1, F.col(ts))

    def derive(w):
        later = w.orderBy(F.desc("__seg")).rowsBetween(Window.unboundedPreceding, -1)
        return [F.min("first_event").over(later).alias("__later")]

    out = _with_segment_summary(with_range_segment(both, keys, order, segments=segments), keys, {"first_event": F.min(event)}, derive)
    rest = (Window.partitionBy(*keys, "__seg").orderBy(F.desc_nulls_last(ts), F.desc("__event"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    usable = F.lit(True)
    for c in [*keys, ts]:
        usable &= F.col(c).isNotNull()
    return (out.withColumn(name, F.when(usable, F.coalesce(F.min(event).over(rest), F.col("__later"))))
            .where("__event = 0").select(*marks.columns, name))


def sessions(df: DataFrame, keys: list[str], ts: str, tiebreak: str, most_seconds: float, name: str,
             segments: int | None = None) -> DataFrame:
    """Number the sessions of each group: rows that follow the one before by at most ``most_seconds`` are in its session."""
    near = compare_neighbours(df, keys, ts, tiebreak, "__prev", "__next", segments)
    gap = F.timestamp_diff("MICROSECOND", F.col("__prev"), F.col(ts))
    begins = near.withColumn("__begins", F.coalesce((gap > int(most_seconds * 1_000_000)).cast("int"), F.lit(1)))
    numbered = running_total(begins, keys, ts, tiebreak, "__begins", name, segments)
    return numbered.withColumn(name, F.col(name).cast("bigint")).drop("__prev", "__next", "__begins")


def moving_average(df: DataFrame, keys: list[str], order: str, col: str, n: int, name: str) -> DataFrame:
    """Mean of ``col`` over each row and up to ``n - 1`` rows before it in its group.

    Meant for pre-aggregated series (one row per group and date), where a
    group holds one row per period rather than raw records.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)
    return df.withColumn(name, F.avg(col).over(w))


def moving_average_of_rows(df: DataFrame, keys: list[str], ts: str, tiebreak: str, col: str, n: int, name: str,
                           block: int = 100_000, segments: int | None = None) -> DataFrame:
    """``moving_average`` over raw records in ``(ts, tiebreak)`` order, spread over many tasks.

    Rows are numbered within their group and cut into blocks of ``block`` successive
    ones. The last ``n - 1`` rows of a block also go to the next, where they only fill
    the frames of its first rows, so no task ever holds a whole busy group.
    """
    order: list[OrderSpec] = [(ts, True, True), (tiebreak, True, True)]
    size = max(block, n)

    def derive(w):
        return [F.coalesce(F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__prior")]

    seg = _with_segment_summary(with_range_segment(df, keys, order, segments=segments), keys, {"rows": F.count(F.lit(1))}, derive)
    local = Window.partitionBy(*keys, "__seg").orderBy(*spark_order(order))
    pos = seg.withColumn("__pos", F.col("__prior") + F.row_number().over(local) - 1).withColumn("__own", F.floor(F.col("__pos") / size))
    last = F.col("__pos") % size > size - n
    held = pos.withColumn("__block", F.explode(F.when(last, F.array("__own", F.col("__own") + 1)).otherwise(F.array("__own"))))
    frame = Window.partitionBy(*keys, "__block").orderBy("__pos").rowsBetween(1 - n, 0)
    return held.withColumn(name, F.avg(col).over(frame)).where("__block = __own").select(*df.columns, name)


def share_of_group(df: DataFrame, keys: list[str], col: str, name: str,
                   total_name: str = "group_total") -> DataFrame:
    """Each row's share of its group's total of ``col``.

    The totals are an aggregate (one row per group) joined back, rather than
    a window over whole groups; small totals are broadcast, so that the rows
    stay where they are.
    """
    totals = summary_side(df.groupBy(*keys).agg(F.sum(col).alias(total_name)))
    out = null_safe_join(df, totals, keys, "left")
    return out.withColumn(name, F.try_divide(F.col(col), F.col(total_name)))
