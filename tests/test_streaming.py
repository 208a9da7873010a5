"""Streaming jobs: split input into load files, stop and restart, compare with the batch result."""
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from sparkeda.operators import categories, cleaning, insights, profile, running
from sparkeda.sources.versions import Versions
from sparkeda.streaming import jobs

from conftest import assert_same_rows


def split_table(src, name, parts):
    """Write the table as ``parts`` load files in file order, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="loads-")
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), os.path.join(folder, f"{name}-{k:03d}.parquet"))
    return folder


def staged(spark, folder, name, first):
    """A second folder holding only the first ``first`` load files, to stop half way."""
    part = tempfile.mkdtemp(prefix="loads-part-")
    for f in sorted(os.listdir(folder))[:first]:
        os.link(os.path.join(folder, f), os.path.join(part, f))
    return part


def test_quality_summary_survives_restart(spark, sf001):
    folder = split_table(f"{sf001}/shop_txn.parquet", "shop_txn", 5)
    out = tempfile.mkdtemp(prefix="out-")
    part = staged(spark, folder, "shop_txn", 2)
    jobs.quality_counts(jobs.table_stream(spark, part, "shop_txn-*.parquet", 1), out)
    for f in sorted(os.listdir(folder))[2:]:
        os.link(os.path.join(folder, f), os.path.join(part, f))
    got = jobs.quality_counts(jobs.table_stream(spark, part, "shop_txn-*.parquet", 1), out).collect()
    want = profile.quality_summary(spark.read.parquet(f"{sf001}/shop_txn.parquet")).collect()
    assert_same_rows(got, want)


def test_dedupe_sink_survives_restart(spark, sf001):
    folder = split_table(f"{sf001}/shop_txn.parquet", "shop_txn", 4)
    out = tempfile.mkdtemp(prefix="out-")
    part = staged(spark, folder, "shop_txn", 1)
    jobs.dedupe_to_folder(jobs.table_stream(spark, part, "shop_txn-*.parquet", 1), f"{out}/sink", f"{out}/ck")
    for f in sorted(os.listdir(folder))[1:]:
        os.link(os.path.join(folder, f), os.path.join(part, f))
    jobs.dedupe_to_folder(jobs.table_stream(spark, part, "shop_txn-*.parquet", 1), f"{out}/sink", f"{out}/ck")
    got = spark.read.parquet(f"{out}/sink")
    want = cleaning.drop_duplicates(spark.read.parquet(f"{sf001}/shop_txn.parquet"))
    assert got.count() == want.count()
    assert profile.quality_summary(got).collect()[0].duplicate_rows == 0


def test_dedupe_sink_reads_a_table_in_part_files(spark, tmp_path):
    rows = spark.range(60).selectExpr("id % 40 AS txn_id", "CAST(id % 40 AS double) AS revenue")
    rows.repartition(3).write.parquet(f"{tmp_path}/shop_txn.parquet")
    got = [r.txn_id for r in jobs.txn_stream_dedupe_sink(spark, str(tmp_path)).collect()]
    assert sorted(got) == list(range(40))


def test_value_counts_in_batches(spark, sf001):
    folder = split_table(f"{sf001}/shop_txn.parquet", "shop_txn", 3)
    got = jobs.value_count_stream(jobs.table_stream(spark, folder, "shop_txn-*.parquet", 1),
                                  tempfile.mkdtemp(prefix="out-")).collect()
    want = categories.value_counts(spark.read.parquet(f"{sf001}/shop_txn.parquet")).collect()
    assert_same_rows(got, want)


def test_missing_summary_follows_new_files(spark, sf001):
    folder = split_table(f"{sf001}/ad_campaign_days.parquet", "ads", 2)
    part, out = staged(spark, folder, "ads", 1), tempfile.mkdtemp(prefix="out-")
    before = {q.id for q in spark.streams.active}
    first = jobs.missing_summary_stream(jobs.table_stream(spark, part, "ads-*.parquet"), out, available_now=False)
    query, = [q for q in spark.streams.active if q.id not in before]
    try:
        assert_same_rows(first.collect(), profile.missing_summary(spark.read.parquet(part)).collect())
        os.link(f"{folder}/ads-001.parquet", f"{part}/ads-001.parquet")
        query.processAllAvailable()
        assert_same_rows(running.missing_summary(*jobs.statistics(Versions(spark, out), "columns")).collect(),
                         profile.missing_summary(spark.read.parquet(folder)).collect())
    finally:
        query.stop()


def test_missing_summary_in_batches(spark, sf001):
    folder = split_table(f"{sf001}/ad_campaign_days.parquet", "ads", 3)
    got = jobs.missing_summary_stream(jobs.table_stream(spark, folder, "ads-*.parquet", 1),
                                      tempfile.mkdtemp(prefix="out-")).collect()
    want = profile.missing_summary(spark.read.parquet(f"{sf001}/ad_campaign_days.parquet")).collect()
    assert_same_rows(got, want)


def test_insights_in_batches_with_restart(spark, sf001):
    folder = split_table(f"{sf001}/survey_responses.parquet", "survey", 4)
    out = tempfile.mkdtemp(prefix="out-")
    part = staged(spark, folder, "survey", 2)
    jobs.insight_stream(jobs.table_stream(spark, part, "survey-*.parquet", 1), out)
    for f in sorted(os.listdir(folder))[2:]:
        os.link(os.path.join(folder, f), os.path.join(part, f))
    got = jobs.insight_stream(jobs.table_stream(spark, part, "survey-*.parquet", 1), out).collect()
    want = insights.insights(spark.read.parquet(f"{sf001}/survey_responses.parquet")).drop("message").collect()
    assert_same_rows(got, want, rel=1e-9)


def test_upload_profiles_in_batches(spark, sf001):
    from sparkeda.plans import uploads
    folder = split_table(f"{sf001}/csv_uploads.parquet", "uploads", 3)
    got = jobs.upload_profile_stream(jobs.table_stream(spark, folder, "uploads-*.parquet", 1),
                                     tempfile.mkdtemp(prefix="out-")).collect()
    want = uploads.upload_schema_inference(spark, sf001).collect()
    assert_same_rows(got, want)


def test_upload_profiles_of_a_table_in_part_files(spark, tmp_path):
    rows = [(i, 1, f"{i}.csv", False, False, "None", "a,b\n1,x\n,y\n") for i in range(6)]  # made up for this test
    spark.createDataFrame(rows, "upload_id long, owner_id long, file_name string, remove_duplicates boolean, "
                          "drop_missing boolean, fill_method string, body string") \
        .repartition(3).write.parquet(f"{tmp_path}/csv_uploads.parquet")
    got = [(r.upload_id, r.column_name, r.missing_count, r.row_count)
           for r in jobs.upload_stream_profile(spark, str(tmp_path)).collect()]
    assert sorted(got) == [(i, name, missing, 2) for i in range(6) for name, missing in (("a", 1), ("b", 0))]


def test_upload_stream_quarantines_unreadable_files(spark, sf001):
    from sparkeda.plans import uploads
    folder = split_table(f"{sf001}/csv_uploads.parquet", "uploads", 2)
    out = tempfile.mkdtemp(prefix="out-")
    jobs.upload_profile_stream(jobs.table_stream(spark, folder, "uploads-*.parquet", 1), out)
    quarantined = {r.upload_id for r in spark.read.parquet(f"{out}/quarantine").collect()}
    rejected = {r.upload_id for r in uploads.upload_parse_rejects(spark, sf001).collect()}
    assert quarantined == rejected and rejected


def current_by_hand(rows):
    newest = {}
    for r in rows:
        if r["txn_id"] not in newest or r["loaded_at"] > newest[r["txn_id"]]["loaded_at"]:
            newest[r["txn_id"]] = r
    return newest


@pytest.mark.parametrize("backwards", [False, True])
def test_current_rows_in_any_order_with_restart(spark, odd_dir, backwards):
    folder = split_table(f"{odd_dir}/shop_txn.parquet", "txn", 5)
    part, out = tempfile.mkdtemp(prefix="loads-"), tempfile.mkdtemp(prefix="out-")
    files = sorted(os.listdir(folder), reverse=backwards)  # backwards, almost every row is older than the kept one
    for some in (files[:2], files[2:], []):
        for f in some:
            os.link(f"{folder}/{f}", f"{part}/{f}")
        kept = jobs.current_rows_stream(jobs.table_stream(spark, part, "txn-*.parquet", 1), "txn_id", "loaded_at", out)
        source = spark.read.parquet(part)
        want = current_by_hand(source.collect())
        got = kept.collect()
        assert kept.columns == source.columns and len(got) == len(want)
        assert_same_rows(got, want.values())


def test_dashboard_versions_are_whole(spark, odd_dir):
    folder = split_table(f"{odd_dir}/shop_txn.parquet", "txn", 3)
    part, out = tempfile.mkdtemp(prefix="loads-"), tempfile.mkdtemp(prefix="out-")
    for f in sorted(os.listdir(folder)):
        os.link(f"{folder}/{f}", f"{part}/{f}")
        got = jobs.dashboard_stream(jobs.table_stream(spark, part, "txn-*.parquet", 1), out).collect()
        source = spark.read.parquet(part)
        counts = profile.quality_summary(source).first()
        want = [("quality", name, None, None, None, float(n)) for name, n in zip(("rows", "columns", "missing", "duplicates"), counts)]
        want += [("values", "count", c, None, v, float(n)) for c, v, n in categories.value_counts(source).collect()]
        want += [("insights", r.kind, r.column_1, r.column_2, r.value, r.score) for r in insights.insights(source).collect()]
        assert_same_rows(got, want)


def test_an_unfinished_version_is_never_read(spark):
    versions = Versions(spark, tempfile.mkdtemp(prefix="versions-"))
    rows = lambda *n: spark.createDataFrame([(i,) for i in n], "n long")
    read = lambda: sorted(r.n for r in versions.read("s", "n long").collect())
    assert read() == [] and versions.latest().number == -1
    for number, n in enumerate([1, 2, 3]):
        version = versions.latest(before=number)
        versions.add(version, "s", rows(n), lambda df: df)
        assert read() == list(range(1, n))  # stored, but not published: as after a crash
        versions.publish(version, number)
        assert read() == list(range(1, n + 1))
    again = versions.latest(before=2)  # the last batch is repeated after a restart
    versions.add(again, "s", rows(3), lambda df: df)
    versions.publish(again, 2)
    assert read() == [1, 2, 3]
