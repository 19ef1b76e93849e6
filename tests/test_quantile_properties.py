"""Exact quantiles equal NumPy's linear interpolation on random columns with
repeats, NaN and nulls, however narrow the ranges."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelake.operators.quantiles import exact_quantiles, grouped_exact_quantiles

values = st.one_of(st.none(), st.just(float("nan")),
                   st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(values, min_size=0, max_size=60), accuracy=st.sampled_from([1, 9, 40, 1000]),
       probs=st.lists(st.floats(0, 1), min_size=1, max_size=4))
def test_exact_quantiles_match_numpy(spark, rows, accuracy, probs):
    df = spark.createDataFrame([(v,) for v in rows], "v double")
    got = exact_quantiles(df, ["v"], probs, accuracy=accuracy).first()
    present = np.array([v for v in rows if v is not None and not math.isnan(v)])
    assert got.n == len(present)
    for j, p in enumerate(probs):
        if len(present) == 0:
            assert got[f"q_{j}"] is None
        else:
            assert math.isclose(got[f"q_{j}"], float(np.quantile(present, p)), rel_tol=1e-9, abs_tol=1e-6)


def test_quantiles_of_a_large_column_with_heavy_ties(spark):
    """Every second value is 7, and the ranges around each quantile are narrow."""
    rows = spark.range(100_000).selectExpr("id % 3 as part", "if(id % 2 = 0, 7D, pmod(xxhash64(id), 30011) / 3D) as v")
    probs = [0.0, 0.001, 0.25, 0.5, 0.501, 0.9999, 1.0]
    values = {part: own.v.to_numpy() for part, own in rows.toPandas().groupby("part")}
    values[None] = np.concatenate(list(values.values()))
    found = {r.part: r for r in grouped_exact_quantiles(rows, ["part"], "v", probs, accuracy=2000).collect()}
    found[None] = exact_quantiles(rows, ["v"], probs, accuracy=2000).first()
    for part, own in values.items():
        assert found[part].n == len(own)
        assert np.allclose([found[part][f"q_{j}"] for j in range(len(probs))], np.quantile(own, probs), rtol=1e-12)
