"""Operators against brute-force versions on small rows built here."""

import time
import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelake.operators.windows import with_range_segment
from ridelake.operators import profiling, windows
from ridelake.operators.intervals import daily_peak_overlap
from ridelake.operators.quantiles import approx_quantiles, exact_quantiles
from ridelake.operators.relational import concat_columns, row_positions
from ridelake.operators.sampling import sample_fraction, sample_n
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def hot(spark):
    """One key holds most rows; values tie often; some are null."""
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None])
        ts = dt.datetime(2025, 7, 1) + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400))
        val = None if i % 37 == 0 else float(rnd.choice([0, 1, 1, 2, 3.5, 8, 13, 40]))
        rows.append((i, key, ts, val))
    rows += rows[:20]
    return spark.createDataFrame(rows, "id long, k string, ts timestamp_ntz, v double").repartition(7)


def _by_id(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_rank_in_group_matches_plain_window(spark, hot):
    got = windows.rank_in_group(hot, ["k"], "v", "id", descending=True, prefix="r_", segments=37)
    w = Window.partitionBy("k").orderBy(F.desc_nulls_last("v"))
    want = hot.select("*", F.rank().over(w).alias("r_rank"), F.dense_rank().over(w).alias("r_dense_rank"))
    cols = ["id", "k", "v", "r_rank", "r_dense_rank"]
    assert _by_id(got, cols) == _by_id(want, cols)
    # Row numbers are a permutation of 1..n per key, in value order.
    rn = got.groupBy("k").agg(F.count("*").alias("n"), F.max("r_row_number").alias("m"),
                              F.count_distinct("r_row_number").alias("d"))
    assert all(r.n == r.m == r.d for r in rn.collect())


def test_running_total_matches_plain_window(spark, hot):
    got = windows.running_total(hot, ["k"], "ts", "id", "v", "run", segments=41)
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = hot.withColumn("run", F.coalesce(F.sum("v").over(w), F.lit(0.0)))
    a = {(r.id, round(r.run, 6)) for r in got.collect()}
    b = {(r.id, round(r.run, 6)) for r in want.collect()}
    assert a == b


def test_neighbours_match_plain_window(spark, hot):
    got = windows.compare_neighbours(hot, ["k"], "ts", "id", "p", "n", segments=43)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = hot.select("*", F.lag("ts").over(w).alias("p"), F.lead("ts").over(w).alias("n"))
    cols = ["id", "k", "ts", "p", "n"]
    assert _by_id(got, cols) == _by_id(want, cols)


def test_top_n_per_group_keeps_n(spark, hot):
    got = windows.top_n_per_group(hot, ["k"], [F.desc_nulls_last("v"), F.asc("id")], 3)
    assert got.groupBy("k").count().agg(F.max("count")).first()[0] == 3


def test_exact_quantiles_match_numpy(spark, hot):
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(hot, ["v", "id"], probs, accuracy=8).collect()
    for r in got:
        vals = np.array([x[0] for x in hot.select(r.column_name).collect() if x[0] is not None], dtype=float)
        assert r.n == len(vals)
        for j, p in enumerate(probs):
            assert math.isclose(r[f"q_{j}"], np.quantile(vals, p), rel_tol=1e-12, abs_tol=1e-9)


def test_exact_quantiles_empty_and_single(spark):
    df = spark.createDataFrame([(None, 5.0), (None, None)], "a double, b double")
    got = {r.column_name: r for r in exact_quantiles(df, ["a", "b"], [0.5]).collect()}
    assert got["a"].n == 0 and got["a"].q_0 is None
    assert got["b"].n == 1 and got["b"].q_0 == 5.0


def test_approx_quantiles_rank_error(spark, hot):
    got = approx_quantiles(hot, ["id"], [0.25, 0.5, 0.75]).first()
    ids = sorted(r.id for r in hot.select("id").collect())
    n = len(ids)
    for j, p in enumerate([0.25, 0.5, 0.75]):
        rank = sum(1 for x in ids if x <= got[f"q_{j}"])
        assert abs(rank - p * n) <= 0.01 * n + 1


def test_histogram_counts_add_up(spark, hot):
    h = profiling.histogram(hot, "v").orderBy("bin_index").collect()
    assert sum(r.row_count for r in h) == hot.filter(F.col("v").isNotNull()).count()
    assert [r.bin_index for r in h] == list(range(len(h)))
    assert all(math.isclose(a.bin_end, b.bin_start) for a, b in zip(h, h[1:]))


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,)], "v double")
    h = profiling.histogram(df, "v").collect()
    assert [(r.bin_index, r.row_count) for r in h] == [(0, 2)]


def test_density_integrates_to_about_one(spark, hot):
    d = profiling.kernel_density(hot, "v").orderBy("grid_index").collect()
    xs, ys = np.array([r.x for r in d]), np.array([r.density for r in d])
    assert 0.5 < np.trapezoid(ys, xs) <= 1.0 + 1e-9


def test_density_equals_the_formula_far_from_all_values(spark):
    values = np.append(np.random.default_rng(2).normal(0, 1, 5000), [400.0, 1000.0])
    d = profiling.kernel_density(spark.createDataFrame([(float(v),) for v in values], "v double"), "v").orderBy("grid_index").collect()
    h = values.std(ddof=1) * len(values) ** -0.2
    xs = np.linspace(values.min(), values.max(), 200)
    want = np.exp(-((xs[:, None] - values) / h) ** 2 / 2).sum(1) / (len(values) * h * math.sqrt(2 * math.pi))
    assert (want == 0).any()
    np.testing.assert_allclose([r.density for r in d], want, rtol=1e-9, atol=1e-300)


def test_crosstab_lists_every_pair_of_many_values(spark):
    df = spark.range(20_000).selectExpr("cast(id as string) c", "id % 2 r")
    out = profiling.crosstab(df, "r", "c")
    assert out.agg({"row_count": "sum", "*": "count"}).first().asDict() == {"sum(row_count)": 20_000, "count(1)": 40_000}


def test_crosstab_shares_add_to_one(spark, hot):
    s = profiling.crosstab_shares(hot.withColumn("v", F.col("v").cast("string")), "k", "v")
    for r in s.groupBy("k").agg(F.sum("share").alias("t")).collect():
        assert math.isclose(r.t, 1.0)


def test_correlation_matrix_symmetric(spark, hot):
    m = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(hot, ["v", "id"]).collect()}
    assert m[("v", "id")] == m[("id", "v")]
    assert math.isclose(m[("v", "v")], 1.0)


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    r = profiling.correlation_and_covariance(df, "a", "b").first()
    assert r.correlation is None and r.covariance == 0.0


def test_row_positions_without_global_window(spark, hot):
    distinct = hot.dropDuplicates(["id"])
    got = row_positions(distinct, [("v", False, False), ("id", True, True)], segments=29)
    w = Window.orderBy(F.desc_nulls_last("v"), F.asc("id"))
    want = distinct.select("id", (F.row_number().over(w) - 1).alias("position"))
    assert _by_id(got, ["id", "position"]) == _by_id(want, ["id", "position"])


def test_concat_columns_pads_shorter(spark):
    left = spark.createDataFrame([(i, f"l{i}") for i in range(5)], "id long, name string")
    right = spark.createDataFrame([(i, f"r{i}") for i in range(10, 12)], "id long, name string")
    got = concat_columns(left, right, [("id", True, True)], [("id", True, True)], {"id": "lid", "name": "lname"},
                         {"id": "rid", "name": "rname"}).orderBy("position").collect()
    assert [(r.position, r.lid, r.rid) for r in got] == [(0, 0, 10), (1, 1, 11), (2, 2, None), (3, 3, None),
                                                          (4, 4, None)]


def test_sample_fraction_ignores_partitioning(spark, hot):
    a = {r.id for r in sample_fraction(hot.repartition(3), 0.2, 42, "id").collect()}
    b = {r.id for r in sample_fraction(hot.repartition(11), 0.2, 42, "id").collect()}
    assert a == b and 400 < len(a) < 800


def test_sample_n_exact_and_repeatable(spark, hot):
    a = sample_n(hot.repartition(5), 100, 42, "id").collect()
    b = sample_n(hot.repartition(9), 100, 42, "id").collect()
    assert len(a) == 100 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(sample_n(hot, 10 ** 6, 42, "id").collect()) == hot.count()


def test_approx_distinct_within_bounds(spark, built_dir):
    trips = spark.read.parquet(f"{built_dir}/trips.parquet").withColumn("one", F.lit("x")) \
        .withColumn("none", F.lit(None).cast("string"))
    exact = {r.column_name: r.distinct_count for r in profiling.cardinality_profile(trips).collect()}
    nulls = {r.column_name: r.null_count for r in profiling.null_counts(trips).collect()}
    est = {r.column_name: r.distinct_estimate
           for r in profiling.cardinality_profile(trips, approximate=True).collect()}
    assert est["one"] == 1 and est["none"] == 0
    for c, n in exact.items():
        true = n - (1 if trips.filter(F.col(c).isNull()).count() else 0)
        assert abs(est[c] - true) <= 0.1 * true, (c, est[c], true, nulls[c])


def test_one_tie_holding_most_rows_is_split(spark):
    """A single (key, value) with most of the rows still gets exact ranks, and
    its rows spread over several segments."""
    rows = [(i, "hot", 0.0 if i % 10 else float(i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, k string, v double")
    order = [("v", False, False), ("id", True, True)]
    seg = windows.with_range_segment(df, ["k"], order, segments=20)
    assert seg.select("__seg").distinct().count() > 5
    got = windows.rank_in_group(df, ["k"], "v", "id", segments=20)
    w = Window.partitionBy("k").orderBy(F.desc_nulls_last("v"))
    want = df.select("id", F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"),
                     F.row_number().over(w.orderBy(F.desc_nulls_last("v"), "id")).alias("row_number"))
    cols = ["id", "rank", "dense_rank", "row_number"]
    assert _by_id(got, cols) == _by_id(want, cols)


def test_many_segments_plan_quickly_and_stay_even(spark):
    rows = spark.range(200_000).select((F.col("id") % 3).alias("k"), F.when(F.col("id") % 2 == 0, F.hash("id")).alias("v"), "id")
    began = time.monotonic()
    cut = with_range_segment(rows, ["k"], [("v", False, True), ("id", True, True)], segments=2048)
    cut._jdf.queryExecution().executedPlan()
    assert time.monotonic() - began < 20
    sizes = [r["count"] for r in cut.groupBy("__seg").count().collect()]
    assert len(sizes) > 1900 and max(sizes) < 400


def test_moving_average_of_rows_equals_a_plain_window(spark):
    """One group has most rows, and blocks are shorter than it and than the frame."""
    rows = spark.range(3000).selectExpr("id", "if(id % 10 < 8, null, id % 3) as g", "id * 7919 % 500 as t", "if(id % 11 = 0, null, id % 17) as v",
                                        "'kept' as extra")
    plain = Window.partitionBy("g").orderBy(F.asc_nulls_first("t"), "id").rowsBetween(-6, 0)
    want = sorted(map(str, rows.withColumn("mean", F.avg("v").over(plain)).collect()))
    for block in (3, 50, 10_000):
        found = windows.moving_average_of_rows(rows, ["g"], "t", "id", "v", 7, "mean", block=block)
        assert sorted(map(str, found.collect())) == want


@pytest.mark.parametrize("segments", [1, 7, 40])
def test_next_event_equals_a_search_for_each_row(spark, segments):
    rng = np.random.default_rng(segments)
    marks = [(i, None if i % 29 == 0 else int(rng.integers(0, 3) ** 2), None if i % 31 == 0 else int(rng.integers(0, 500))) for i in range(300)]
    events = [(None if i % 17 == 0 else int(rng.integers(0, 3) ** 2), int(rng.integers(0, 450))) for i in range(60)]
    time = F.expr("timestamp_ntz'2025-06-01' + make_dt_interval(0, 0, 0, t)")
    out = windows.next_event(spark.createDataFrame(marks, "id int, k int, t int").withColumn("t", time),
                             spark.createDataFrame(events, "k int, t int").withColumn("t", time), ["k"], "t", "next", segments)
    seconds = F.timestamp_diff("SECOND", F.lit("2025-06-01").cast("timestamp_ntz"), F.col("next"))
    got = {r[0]: r[1] for r in out.select("id", seconds).collect()}
    want = {i: min((e for g, e in events if k is not None and t is not None and g == k and e >= t), default=None) for i, k, t in marks}
    assert got == want and out.columns == ["id", "k", "t", "next"]


def test_sessions_end_after_a_longer_gap(spark):
    rng = np.random.default_rng(1)
    rows = [(i, i % 2, int(t)) for i, t in enumerate(np.cumsum(rng.integers(0, 9, 200)))]
    df = spark.createDataFrame(rows, "id int, k int, s int").withColumn(
        "t", F.expr("timestamp_ntz'2025-06-01' + make_dt_interval(0, 0, 0, s)"))
    got = {r.id: r.session for r in windows.sessions(df, ["k"], "t", "id", 8, "session", 9).collect()}
    for k in (0, 1):
        number, last = 0, -100
        for i, _, s in (r for r in rows if r[1] == k):
            number, last = number + (s - last > 8), s
            assert got[i] == number


def test_positions_plan_with_as_many_segments_as_a_default_session_has(spark):
    """Joining the summary of 800 segments to their rows must not multiply the search for a row's segment."""
    rows = spark.range(2000).select((F.col("id") * 7919 % 2003).alias("v"), "id")
    numbered = row_positions(rows, [("v", True, True), ("id", True, True)], "at", segments=800)
    assert len(numbered._jdf.queryExecution().executedPlan().toString()) < 20_000
    assert [r.at for r in numbered.orderBy("v", "id").collect()] == list(range(2000))


def test_moving_average_plans_with_800_segments(spark):
    rows = spark.range(500).selectExpr("id % 2 as g", "id as t", "id", "id as v")
    found = windows.moving_average_of_rows(rows, ["g"], "t", "id", "v", 3, "mean", segments=800)
    assert len(found._jdf.queryExecution().executedPlan().toString()) < 20_000
    assert {r.id: r["mean"] for r in found.collect()} == {i: sum(x := [j for j in (i, i - 2, i - 4) if j >= 0]) / len(x) for i in range(500)}


def test_sessions_plan_with_800_segments(spark):
    """Sessions search for segments twice, the second time over the result of the first."""
    rows = spark.range(300).selectExpr("id", "id % 2 as k", "timestamp_ntz'2025-06-01' + make_dt_interval(0, 0, 0, id + id div 100 * 60) as t")
    found = windows.sessions(rows, ["k"], "t", "id", 30, "session", 800)
    assert len(found._jdf.queryExecution().executedPlan().toString()) < 40_000
    assert {(r.id, r.session) for r in found.collect()} == {(i, i // 100 + 1) for i in range(300)}


def test_tables_side_by_side_plan_in_a_session_with_200_partitions(spark):
    was = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        left, right, order = spark.range(40), spark.range(100, 130), [("id", True, True)]
        found = concat_columns(left, right, order, order, {"id": "a"}, {"id": "b"})
        assert len(found._jdf.queryExecution().executedPlan().toString()) < 30_000
        assert sorted(map(tuple, found.collect())) == [(i, i, i + 100 if i < 30 else None) for i in range(40)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", was)


def test_peak_overlap_around_midnight(spark):
    intervals = spark.createDataFrame([
        ("ends", "2025-06-01 23:00:00", "2025-06-02 00:00:00"), ("ends", "2025-06-02 00:00:00", "2025-06-02 00:30:00"),
        ("long", "2025-06-01 10:15:00", "2025-06-03 05:00:00"), ("long", "2025-06-01 12:00:00", "2025-06-02 00:00:00"),
        ("late", "2025-06-01 22:00:00", "2025-06-02 00:20:00"), ("late", "2025-06-01 22:00:00", "2025-06-02 00:20:00"),
        ("late", "2025-06-02 00:20:00", "2025-06-02 00:40:00"),
        (None, "2025-06-01 08:00:00", "2025-06-01 08:10:00"), (None, "2025-06-01 08:05:00", "2025-06-01 08:10:00"),
        (None, "2025-06-01 08:10:00", "2025-06-01 08:20:00"), (None, "2025-06-01 08:06:00", "2025-06-01 08:06:00"),
        (None, "2025-06-01 08:06:00", None), ("none", "2025-06-01 08:06:00", "2025-06-01 08:00:00"),
    ], "k string, a string, b string").select("k", F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))
    found = daily_peak_overlap(intervals, "k", "a", "b").selectExpr("k", "cast(day as string)", "peak", "cast(first_at as string)")
    assert rows_of(found) == [
        ("ends", "2025-06-01", 1, "2025-06-01 23:00:00"), ("ends", "2025-06-02", 1, "2025-06-02 00:00:00"),
        ("late", "2025-06-01", 2, "2025-06-01 22:00:00"), ("late", "2025-06-02", 2, "2025-06-02 00:00:00"),
        ("long", "2025-06-01", 2, "2025-06-01 12:00:00"), ("long", "2025-06-02", 1, "2025-06-02 00:00:00"),
        ("long", "2025-06-03", 1, "2025-06-03 00:00:00"), (None, "2025-06-01", 2, "2025-06-01 08:05:00")]
