"""Sections of the automatic analysis against the operators that they come from."""
import pytest

from sparkeda.operators import outliers, profile
from sparkeda.plans.auto_eda import auto_eda

from conftest import assert_same_rows


@pytest.fixture(scope="module")
def staff(spark, sf001):
    return spark.read.parquet(f"{sf001}/staff_roster.parquet").select("dept", "age", "salary", "bonus")


def test_numeric_sections(staff):
    sections = auto_eda(staff, materialize_input=False)
    for name, operator in (("summary", profile.describe), ("box", outliers.box_stats), ("outliers", outliers.outlier_summary)):
        want = operator(staff)
        assert set(sections[name].columns) == set(want.columns), name
        assert_same_rows(sections[name].select(*want.columns).collect(), want.collect())
