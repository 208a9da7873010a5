"""The distributed exact quantile kernel against NumPy, on random and adversarial data."""
import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparkeda.operators.quantiles import exact_quantiles, modes, near_wanted_ranks, value_weights

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]

values = st.lists(st.one_of(st.integers(-5, 5).map(float),
                            st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
                  min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.lists(values, min_size=1, max_size=3), slices=st.integers(1, 7))
def test_matches_numpy(spark, groups, slices):
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "k int, value double")
    got = {(r.k, r.p): r.quantile for r in exact_quantiles(df, ["k"], PROBS, num_slices=slices).collect()}
    for g, vals in enumerate(groups):
        for p in PROBS:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-9)


def test_hot_value_and_partitioning(spark):
    # One value holds a third of the rows; results must not depend on the slicing.
    rng = np.random.default_rng(7)
    vals = np.concatenate([np.full(3000, 42.0), rng.normal(0, 50, 6000)])
    df = spark.createDataFrame([(0, float(v)) for v in vals], "k int, value double").repartition(5)
    for slices in (1, 3, 16):
        got = {r.p: r.quantile for r in exact_quantiles(df, ["k"], PROBS, num_slices=slices).collect()}
        for p in PROBS:
            assert got[p] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12)


def test_modes_break_ties_by_smallest(spark):
    df = spark.createDataFrame([(0, 3.0), (0, 1.0), (0, 3.0), (0, 1.0), (0, 2.0), (1, 9.0)], "k int, value double")
    got = {r.k: (r.mode, r.mode_count) for r in modes(df, ["k"]).collect()}
    assert got == {0: (1.0, 2), 1: (9.0, 1)}


def test_sketch_brackets_keep_ranks_and_collapse_the_rest(spark):
    rng = np.random.default_rng(8)
    n = 60_000
    columns = [rng.normal(size=n), np.round(rng.exponential(5, n)), np.where(rng.random(n) < 0.4, 7.5, rng.normal(0, 1e9, n)),
               np.arange(n)[::-1] * 1.0, np.r_[np.full(n - 3, 2.0), 1.0, 3.0, np.inf]]
    long = spark.createDataFrame([(i, float(v)) for i, c in enumerate(columns) for v in c], "col_idx int, value double").repartition(6)
    probs = [0.0, 0.25, 0.5, 0.75, 0.9999, 1.0]
    got = {(r["col_idx"], r["p"]): r["quantile"] for r in exact_quantiles(long, ["col_idx"], probs).collect()}
    for i, c in enumerate(columns):
        for p in probs:
            at = np.sort(c)[[int(p * (n - 1)), min(int(p * (n - 1)) + 1, n - 1)]]
            want = at[0] if p * (n - 1) % 1 == 0 else at[0] + (at[1] - at[0]) * (p * (n - 1) % 1)
            assert got[i, p] == pytest.approx(want), (i, p)
    few = value_weights(near_wanted_ranks(long, ["col_idx"], [0.25, 0.5, 0.75]), ["col_idx"]).count()
    assert few < 0.02 * value_weights(long, ["col_idx"]).count()
