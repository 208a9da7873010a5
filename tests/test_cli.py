"""The command-line runner lists the jobs and runs one to a folder."""
import os
import tempfile

from sparkeda.__main__ import jobs, main


def test_lists_jobs_of_every_module(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("exports.txn_cleaned_outliers", "uploads.upload_describe", "streaming.txn_stream_quality_summary"):
        assert name in out
    assert all(fn.__doc__ for fn in jobs().values())


def test_runs_a_job_to_parquet(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "overview")
    assert main(["run", "exports.staff_overview", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_unknown_job(capsys):
    assert main(["run", "exports.no_such_job", "/nowhere"]) == 2
