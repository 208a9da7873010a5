"""Insights by month, and expected revenues, against plain versions of them."""
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkeda.operators import cleaning, estimates, insights
from sparkeda.operators.moments import block_of
from sparkeda.plans import history, reviews
from sparkeda.sources.versions import Versions

from conftest import assert_same_rows

COLUMNS = ["seq", "kind", "column_1", "column_2", "value", "direction", "score"]


def test_history_month_by_month_and_at_once(spark, odd_dir, tmp_path):
    txn = spark.read.parquet(f"{odd_dir}/shop_txn.parquet")
    month = F.date_format("loaded_at", "yyyy-MM")
    months = sorted(r[0] for r in txn.select(month).distinct().collect())
    at_once = history.txn_insight_history(spark, odd_dir, str(tmp_path / "once")).collect()
    versions = Versions(spark, str(tmp_path / "steps"))
    for last in (months[4], months[5], months[-1], months[-1]):
        steps = history.add_months(versions, txn.where(month <= last)).collect()
    assert_same_rows(steps, at_once, rel=1e-6)
    held = {m: {tuple(r[k] for k in history.WHAT) for r in at_once if r["month"] == m} for m in months}
    for r in at_once:
        run = list(itertools.takewhile(lambda m: tuple(r[k] for k in history.WHAT) in held[m],
                                       reversed(months[:months.index(r["month"]) + 1])))
        assert r["since"] == run[-1]
    for m in (months[0], months[7], months[-1]):
        want = insights.insights(cleaning.drop_duplicates(txn.where(month <= m))).select(*COLUMNS).collect()
        assert_same_rows([tuple(r[k] for k in COLUMNS) for r in at_once if r["month"] == m], want, rel=1e-6)


def test_blocks_merge_to_the_whole():
    rng = np.random.default_rng(3)
    x = rng.normal(1e6, 1, (300, 4))
    x[rng.random(x.shape) < 0.3] = np.nan
    x[:, 2] = np.where(np.isnan(x[:, 2]), np.nan, 0.1)  # constant
    parts = [block_of(p) for p in np.split(x, [1, 5, 6, 200])]
    merged, whole = parts[0], block_of(x)
    for part in parts[1:]:
        merged = merged.merge(part)
    for name in ("n", "mean", "low", "high"):
        assert getattr(merged, name) == pytest.approx(getattr(whole, name))
    both = ~np.isnan(x[:, 0]) & ~np.isnan(x[:, 1])
    r = merged.products[0, 1] / np.sqrt(merged.squares[0, 1] * merged.squares[1, 0])
    assert r == pytest.approx(np.corrcoef(x[both, 0], x[both, 1])[0, 1], abs=1e-9) and merged.low[2, 0] == merged.high[2, 0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_revenue(spark, data_root, folder, tmp_path):
    rows = reviews.txn_expected_revenue(spark, f"{data_root}/{folder}", str(tmp_path / "out")).toPandas()
    txn = cleaning.drop_duplicates(spark.read.parquet(f"{data_root}/{folder}/shop_txn.parquet")).toPandas()
    assert len(rows) == len(txn) and np.isfinite(rows["expected"]).all()
    cost = txn.drop_duplicates(["txn_id", "loaded_at"])
    both = rows.merge(cost[["txn_id", "loaded_at", "cost"]], on=["txn_id", "loaded_at"]).dropna(subset=["revenue", "cost"]).query("cost > 0")
    by_cost = (both["revenue"] - (both["revenue"] / both["cost"]).median() * both["cost"]).abs().mean()
    assert (both["revenue"] - both["expected"]).abs().mean() <= 0.9 * by_cost
    table = spark.read.parquet(str(tmp_path / "out" / "table"))
    assert table.columns == list(txn.columns) and table.where("revenue is null or isnan(revenue)").count() == 0


def test_expected_revenue_of_few_transactions(spark):
    schema = "txn_id long, quantity long, unit_price double, discount_pct double, cost double, revenue double"
    gap = (None,) * 4
    find = lambda *rows: {(r.txn_id, r.expected) for r in
                          estimates.with_expected_revenue(spark.createDataFrame(rows, schema)).collect()}
    assert find((1, *gap, 5.0), (1, *gap, 6.0)) == {(1, None)}
    assert find((1, *gap, 5.0), (2, *gap, None)) == {(1, None), (2, 5.0)}
    for other in range(2, 12):  # in the same fold or in another
        assert find((1, *gap, 5.0), (other, *gap, 7.0)) == {(1, 7.0), (other, 5.0)}
