"""Every table job with a reference SQL file returns what DuckDB returns over the same tables."""
import os

import duckdb
import pytest

from sparkeda.plans import exports, reference_sql, reference_sql_names, reviews
from sparkeda.streaming import jobs as streams

from conftest import assert_same_rows

TABLES = ["shop_txn", "staff_roster", "ad_campaign_days", "survey_responses"]

# SQL files that describe a streaming job's final table.
STREAMED = {
    "ads_missing_summary": streams.ads_stream_missing_summary,
    "txn_dedupe_sink": streams.txn_stream_dedupe_sink,
    "txn_current_rows": streams.txn_stream_current,
}


def _job(name):
    return STREAMED.get(name) or getattr(exports, name, None) or getattr(reviews, name)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    got = _job(name)(spark, path).collect()
    want = _duck(path).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, want)
