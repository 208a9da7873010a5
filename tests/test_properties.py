"""Properties that must hold for any input: idempotence, preservation, symmetry, partition-independence."""
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparkeda.operators import cleaning, correlation, profile

from conftest import assert_same_rows

cell = st.one_of(st.none(), st.integers(-3, 3).map(float), st.just(float("nan")))
rows = st.lists(st.tuples(st.integers(0, 3), cell, cell, st.sampled_from(["a", "b", "B", " a", None])),
                min_size=0, max_size=25)
SCHEMA = "k long, x double, y double, g string"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows)
def test_dedupe_is_idempotent(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = cleaning.drop_duplicates(df)
    assert_same_rows(cleaning.drop_duplicates(once).collect(), once.collect())
    assert profile.quality_summary(once).collect()[0].duplicate_rows == 0


@SETTINGS
@given(data=rows, method=st.sampled_from(["Mean", "Median", "Mode"]))
def test_fills_keep_present_values(spark, data, method):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(data)], "rid long, " + SCHEMA)
    filled = {r.rid: r for r in cleaning.clean(df, fill=method).collect()}
    for i, r in enumerate(data):
        for name, v in (("x", r[1]), ("y", r[2])):
            if v is not None and v == v:
                assert filled[i][name] == v


@SETTINGS
@given(data=rows)
def test_matrix_is_symmetric(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    m = {(r.feature_1, r.feature_2): r.correlation for r in correlation.correlation_matrix(df).collect()}
    for (a, b), r in m.items():
        assert m[(b, a)] == r


@SETTINGS
@given(data=rows, method=st.sampled_from(["Mean", "Median", "Mode", "None"]), dedupe=st.booleans())
def test_cleaned_outliers_without_filling_rows(spark, data, method, dedupe):
    from sparkeda.operators import outliers
    df = spark.createDataFrame(data, SCHEMA)
    want = outliers.outlier_summary(cleaning.clean(df, dedupe=dedupe, fill=method)).collect()
    got = outliers.cleaned_outlier_summary(df, dedupe=dedupe, fill=method).collect()
    assert_same_rows(got, want, rel=1e-9)
