"""Small hand-checked tables for each semantic decision (nulls, NaN, ties, fences, empties)."""
import math
import warnings

import pytest

from sparkeda.operators import (categories, cleaning, correlation, insights, outliers,
                                profile)

MINI = [(1, 1.0, 10.0, "a"), (1, 1.0, 10.0, "a"), (2, 2.0, None, "a"), (3, None, 30.0, "b"),
        (4, 4.0, 40.0, None), (5, 100.0, 50.0, "b"), (2, 2.0, None, "a")]


@pytest.fixture(scope="module")
def mini(spark):
    return spark.createDataFrame(MINI, "id long, x double, y double, g string")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_quality_summary_mini(mini):
    assert tuple(one(profile.quality_summary(mini))) == (7, 4, 4, 2)


def test_cleaning_row_counts(mini):
    assert cleaning.drop_duplicates(mini).count() == 5
    assert cleaning.drop_missing(mini).count() == 3
    assert cleaning.drop_missing(cleaning.drop_duplicates(mini)).count() == 2


def test_fill_values_mini(mini):
    t = {r.column: r for r in cleaning.fill_value_table(mini).collect()}
    assert t["x"].mean_fill == pytest.approx(18.3333, abs=1e-4)
    assert t["x"].median_fill == 2.0 and t["x"].mode_fill == 1.0
    assert (t["y"].mean_fill, t["y"].median_fill, t["y"].mode_fill) == (28.0, 30.0, 10.0)
    d = {r.column: r for r in cleaning.fill_value_table(cleaning.drop_duplicates(mini)).collect()}
    assert (d["x"].mean_fill, d["x"].median_fill, d["x"].mode_fill) == (26.75, 3.0, 1.0)


def test_describe_mini(mini):
    x = {r.column: r for r in profile.describe(mini).collect()}["x"]
    assert (x["count"], x.std, x.q25, x.q50, x.q75) == (6, 40.02, 1.25, 2.0, 3.5)


def test_outlier_summary_mini(mini):
    x = {r.column: r for r in outliers.outlier_summary(mini).collect()}["x"]
    assert (x.lower, x.upper, x.outlier_count, x.outlier_pct) == (-2.125, 6.875, 1, 14.29)


def test_insights_mini(mini):
    rows = insights.insights(mini).collect()
    got = [(r.seq, r.kind, r.column_1, r.column_2, r.value, round(r.score, 2)) for r in rows]
    assert got == [(1, "Strong", "id", "x", None, 0.76), (2, "Strong", "id", "y", None, 1.0),
                   (3, "Strong", "x", "y", None, 0.75), (4, "Category", "g", None, "a", 57.14)]
    assert rows[3].message.startswith("Category:") and "57.1%" in rows[3].message


def test_int_gap_mean_fill(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x long")
    assert sorted(r.x for r in cleaning.fill_mean(df).collect()) == [1.0, 1.5, 2.0]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert one(profile.missing_summary(df)).missing_count == 2


def test_fill_can_create_duplicates(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None)], "k long, x double")
    cleaned = cleaning.clean(df, dedupe=True, fill="Mean")
    assert one(profile.quality_summary(cleaned)).duplicate_rows == 1


def test_all_null_columns(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b")], "x double, g string")
    for f in ("Mean", "Median", "Mode"):
        assert [r.x for r in cleaning.clean(df, fill=f).collect()] == [None, None]
    assert cleaning.drop_missing(df).count() == 0


def test_empty_table(spark):
    df = spark.createDataFrame([], "x double, g string")
    assert tuple(one(profile.quality_summary(df))) == (0, 2, 0, 0)
    prof = profile.column_profile(df).collect()
    assert all(r.non_null == 0 and r.null_pct is None for r in prof)
    assert one(outliers.outlier_summary(df)).outlier_count == 0
    assert one(insights.insights(df)).kind == "None"


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 5.0), (None, 9.0), (4.0, 4.0)],
                               "x double, y double")
    assert one(correlation.correlation_pairs(df)).correlation == pytest.approx(0.785714, abs=1e-6)


def test_value_on_fence_is_not_outlier(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 2.0, 3.0, 4.0, 7.0]], "x double")
    r = one(outliers.outlier_summary(df))
    assert (r.upper, r.outlier_count) == (7.0, 0)


def test_exactly_forty_percent_is_not_dominant(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), (None,)], "g string")
    rows = insights.insights(df).collect()
    assert [(r.seq, r.kind) for r in rows] == [(1, "None")]


def test_category_share_ties_by_value(spark):
    vals = [chr(ord("a") + i) for i in range(12)]
    df = spark.createDataFrame([(v,) for v in reversed(vals)], "g string")
    rows = categories.category_share(df, "g", 10).orderBy("rank").collect()
    assert [r.value for r in rows] == vals[:10]
    assert all(r.share_pct == pytest.approx(10.0) for r in rows)


def test_awkward_column_names(spark):
    # Made-up names that collide with generated column names or need quoting.
    df = spark.createDataFrame([(1.0, 2.0, "u", "v", 3.0), (2.0, 1.0, "u", "w", 5.0), (3.0, 5.0, "x", "v", None)],
                               "`a.b` double, `count` double, `value` string, `r (x): y` string, `café` double")
    assert one(profile.quality_summary(df)).n_rows == 3
    assert {r.column for r in profile.describe(df).collect()} == {"a.b", "count", "café"}
    assert {r.column for r in categories.value_counts(df).collect()} == {"value", "r (x): y"}
    assert cleaning.drop_duplicates(df).count() == 3
    assert cleaning.fill_median(df).where("`café` = 4.0").count() == 1
    findings = insights.report_findings(insights.insights(df)).collect()
    assert findings and all(all(ord(ch) < 128 for ch in r.text) for r in findings)
    assert any("caf'" in r.text for r in findings)


def test_drop_wins_with_warning(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "x double")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = cleaning.clean(df, drop_missing=True, fill="Mean")
    assert out.count() == 1 and any("drop" in str(w.message) for w in caught)


def test_insight_cards_and_counts(mini):
    ins = insights.insights(mini)
    counts = one(insights.insight_counts(ins))
    assert tuple(counts) == (4, 3, 0, 0, 1, 0)
    cards = {r.seq: r for r in insights.insight_cards(ins).collect()}
    assert cards[1].label == "Strong Correlation" and cards[1].score_text == "0.76"
    assert cards[4].label == "Dominant Category" and cards[4].score_text is None
    assert [r.seq for r in insights.filter_insights(ins, "Category").collect()] == [4]


def test_mode_keeps_integer_type(spark):
    df = spark.createDataFrame([(3,), (3,), (5,), (5,), (None,)], "x long")
    out = cleaning.fill_mode(df)
    assert dict(out.dtypes)["x"] == "bigint"
    assert sorted(r.x for r in out.collect()) == [3, 3, 3, 5, 5]


def test_report_sections(mini):
    from sparkeda.plans.report import report
    rows = report(mini).collect()
    assert {r.section_no for r in rows} == {0, 1, 2, 3, 4, 5, 6}
    heads = {r.metric for r in rows if r.section_no == 4}
    assert "Strong" in heads and "Category" in heads


def test_cards_and_findings_follow_the_insight_list(spark, sf001):
    from sparkeda.plans import exports
    labels = {"Strong": "Strong Correlation", "Moderate": "Moderate Correlation", "Weak": "Weak Correlation",
              "Category": "Dominant Category", "None": "All Clear"}
    ins = {r.seq: r for r in exports.survey_insights(spark, sf001).collect()}
    cards = {r.seq: r for r in exports.survey_insight_cards(spark, sf001).collect()}
    assert cards.keys() == ins.keys()
    for seq, r in ins.items():
        assert cards[seq].label == labels[r.kind]
        want = None if r.kind in ("Category", "None") else f"{round(r.score * 100) / 100:.2f}"
        assert cards[seq].score_text == want
    staff = {r.seq: r for r in exports.staff_insights(spark, sf001).collect()}
    for f in exports.staff_report_findings(spark, sf001).collect():
        kind = staff[f.seq].kind
        assert f.heading == (kind if kind != "None" else "Observation")
        assert f.text and all(ord(ch) < 128 for ch in f.text)
