"""The physical plans have the shape the jobs are written for."""

from ridelake.plans import passenger_queries, planning_jobs, profile_queries, trip_queries, trip_windows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_validity_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(trip_queries.clean_trips(spark, small_dir))
    assert "PushedFilters: [IsNotNull(trip_miles)" in plan or "GreaterThan(trip_miles" in plan
    # Columns the cleaned table does not use are never read.
    assert "hvfhs_license_num" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_is_planned_as_one(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(trip_queries.top_receipts(spark, small_dir))
    assert "TakeOrderedAndProject" in _plan(passenger_queries.cheapest_fares_first(spark, small_dir))


def test_per_group_limit_happens_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in _plan(trip_windows.longest_trips_per_zone(spark, small_dir))


def test_no_python_in_trip_and_profile_queries(spark, small_dir):
    for df in (trip_queries.trip_features(spark, small_dir), profile_queries.describe_basic(spark, small_dir),
               trip_windows.running_pay_by_license(spark, small_dir), profile_queries.density(spark, small_dir)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_zone_lookup_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(trip_windows.trip_zone_left_join(spark, small_dir))


def test_one_scan_for_many_columns(spark, small_dir):
    plan = _plan(profile_queries.null_counts(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_trips_are_dealt_out_before_repeats_are_dropped(spark, small_dir):
    """A task that reads a file only passes its rows on, whatever the size of the file."""
    trips = spark.read.parquet(f"{small_dir}/trips.parquet")
    found = planning_jobs._each_once(trips.union(trips))
    dealt = _plan(found).split("Exchange hashpartitioning(trip_id")
    assert len(dealt) == 2 and "Aggregate" not in dealt[1] and "Sort" not in dealt[1]
    assert found.count() == trips.select("trip_id").distinct().count()


def test_trips_underway_are_counted_from_one_read(spark, small_dir):
    plan = _plan(planning_jobs.peak_trips_underway(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    # By trip, by moment, by hour, and the few rows of hours by licensee.
    assert plan.count("Exchange hashpartitioning") == 4
