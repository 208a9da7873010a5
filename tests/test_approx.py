"""Approximate variants stay within their stated error bounds."""
import numpy as np
import pandas as pd
import pytest

from sparkeda.plans import exports


@pytest.fixture(scope="module")
def txn(sf001):
    return pd.read_parquet(f"{sf001}/shop_txn.parquet")


def _rank_ok(values, q, p):
    """q is one of the values and some tie position of it is within 1% of n of p*n."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, q, side="left") + 1
    hi = np.searchsorted(v, q, side="right")
    if lo > hi:
        return False
    target = p * n
    return (lo - 0.01 * n) <= target <= (hi + 0.01 * n)


def test_describe_approx_quartiles(spark, sf001, txn):
    for r in exports.txn_describe_approx(spark, sf001).collect():
        vals = txn[r.column].astype(float).dropna().to_numpy()
        assert r["count"] == len(vals)
        assert r.mean == pytest.approx(vals.mean(), rel=1e-9)
        assert r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, q, p), (r.column, p, q)


def test_outlier_summary_approx_counts_are_exact_for_fences(spark, sf001, txn):
    for r in exports.txn_outlier_summary_approx(spark, sf001).collect():
        vals = txn[r.column].astype(float).dropna().to_numpy()
        assert _rank_ok(vals, r.q1, 0.25) and _rank_ok(vals, r.q3, 0.75)
        assert r.outlier_count == int(((vals < r.lower) | (vals > r.upper)).sum())


def test_cardinality_within_five_percent(spark, sf001, txn):
    for r in exports.txn_category_cardinality_approx(spark, sf001).collect():
        exact = txn[r.column].dropna().nunique()
        assert abs(r.n_unique_approx - exact) <= 0.05 * max(exact, 1)


def test_fill_median_approx(spark, sf001):
    ads = pd.read_parquet(f"{sf001}/ad_campaign_days.parquet")
    for r in exports.ads_fill_median_approx(spark, sf001).collect():
        vals = ads[r.column].astype(float).dropna().to_numpy()
        assert r.filled_cells == int(ads[r.column].isna().sum())
        assert _rank_ok(vals, r.fill_value, 0.5)
