"""Repeated rows are counted by keys of whole rows, which must tell apart what a comparison of all columns does."""
import re

import pytest

from sparkeda.operators import cleaning, profile

CASES = {
    "gaps_in_other_columns": ("a long, b long", [(1, None), (None, 1), (None, None), (None, None)]),
    "same_letters_split_elsewhere": ("a string, b string", [("ab", "c"), ("a", "bc"), ("", "abc"), ("abc", "")]),
    "nan_is_a_gap": ("a double, b double", [(float("nan"), 1.0), (None, 1.0), (1.0, float("nan")), (1.0, None)]),
    "signed_zero": ("a double", [(0.0,), (-0.0,), (1.0,)]),
    "gaps_inside_arrays": ("a array<long>", [([1, None],), ([None, 1],), ([1],), ([1],), (None,)]),
    "gaps_inside_structs": ("s struct<x: long, y: long>", [((1, None),), ((None, 1),), ((None, 1),), (None,)]),
    "case_and_blanks": ("a string", [("x",), ("X",), ("x ",), ("x",)]),
    "empty": ("a long, b string", []),
}


@pytest.mark.parametrize("name", CASES)
def test_counts_equal_a_comparison_of_all_columns(spark, name):
    schema, rows = CASES[name]
    df = spark.createDataFrame(rows, schema)
    got = profile.quality_summary(df).first()
    assert got.n_rows == len(rows)
    assert got.duplicate_rows == len(rows) - cleaning.drop_duplicates(df).count()


def test_wide_texts_are_not_shuffled(spark, tmp_path):
    path = str(tmp_path / "wide")
    spark.range(10).selectExpr("id", "repeat('x', 1000) as long_text").write.parquet(path)
    plan = profile.quality_summary(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and all(re.fullmatch(r"k1#\d+L, k2#\d+L, \d+", k) for k in keys)
