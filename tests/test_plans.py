"""Physical plans: work stays in the JVM, scans read only the needed columns, top-k cuts early."""
import pytest

from sparkeda.operators import categories, correlation, outliers, profile
from sparkeda.operators.columns import select_numeric


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def txn(spark, sf001):
    return spark.read.parquet(f"{sf001}/shop_txn.parquet")


@pytest.mark.parametrize("op", [profile.describe, profile.quality_summary, outliers.outlier_summary,
                                categories.category_summary, correlation.correlation_pairs])
def test_no_python_in_table_operators(txn, op):
    text = plan(op(txn))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_numeric_columns(txn):
    text = plan(select_numeric(txn))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "note" not in schema and "product" not in schema and "txn_id" in schema


def test_top_categories_limits_before_shuffle(txn):
    text = plan(categories.top_categories(txn, k=20))
    assert "WindowGroupLimit" in text


def test_fences_reach_rows_without_a_join(txn):
    text = plan(outliers.outlier_rows(txn, "revenue"))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_exact_quantiles_use_no_single_buffer_percentile(txn):
    from sparkeda.operators.long_form import numeric_long
    from sparkeda.operators.quantiles import exact_quantiles_wide
    long, _ = numeric_long(txn)
    text = plan(exact_quantiles_wide(long, ["col_idx"], [0.25, 0.5, 0.75], ["a", "b", "c"]))
    assert "percentile(" not in text.lower()  # the sketch, percentile_approx, has a bounded buffer
    assert "rangepartitioning" in text


def test_building_a_cleaned_frame_runs_no_deduplication(spark, txn):
    """Filling with medians plans the same jobs whether or not the rows are deduplicated first."""
    from sparkeda.operators import cleaning
    tracker = spark.sparkContext.statusTracker()

    def jobs(dedupe):
        spark.sparkContext.setJobGroup(f"build-{dedupe}", "build a plan")
        cleaning.clean(txn, dedupe=dedupe, fill="Median")
        return len(tracker.getJobIdsForGroup(f"build-{dedupe}"))
    assert jobs(True) == jobs(False)


def test_upload_results_do_not_parse_again(spark, sf001):
    from sparkeda.plans.uploads import load
    batch = load(spark, sf001, materialize=False)
    for df in (batch.types, batch.status, batch.rows, batch.columns):
        assert "MapInPandas" not in plan(df)


def test_stored_copy_keeps_names_and_reads_only_used_columns(spark):
    from pyspark.sql import functions as F
    from sparkeda.sources.workdir import stored
    df = spark.range(5).select("id", F.lit(1).alias("a b,c"), F.lit("x").alias("ID."))
    copy = stored(df, "names")
    assert copy.columns == df.columns and sorted(map(tuple, copy.collect())) == sorted(map(tuple, df.collect()))
    assert "ReadSchema: struct<c0:bigint>" in plan(copy.select("id"))


def test_one_large_upload_is_split_over_tasks(spark):
    """Rows of one upload that a shuffle join puts in one partition are dealt out again before they are grouped."""
    from pyspark.sql import functions as F
    from sparkeda.operators import keyed
    settings = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    cells = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 50 == 0, F.col("id") % 40).otherwise(-1).alias("upload_id"), F.lit(1).alias("position"),
        F.xxhash64("id").cast("double").alias("value"))
    columns = cells.select("upload_id", "position").distinct()
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = keyed.box_stats(cells, columns)
        joined.collect()
        assert "SortMergeJoin(skew=true)" in plan(joined)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
