"""Jobs that look for trouble in the business exports: outliers to review, feeds that
broke, spellings that split a category, and measures that move together.

Every job takes ``(spark, tables_dir)``, like those in ``exports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.functions.expressions import col, direction, is_missing, pct, present
from sparkeda.functions.roles import categorical_columns
from sparkeda.operators import cleaning, dependencies, estimates, outliers, profile
from sparkeda.operators.correlation import pair_correlations
from sparkeda.plans.exports import BUSINESS_TABLES, SURVEY, TXN
from sparkeda.sources.tables import read_table, table_path
from sparkeda.sources.workdir import run_folder


def txn_outlier_rows_by_column(spark, tables_dir):
    """Transactions outside the fences of any numeric column, once for each such column."""
    return outliers.outlier_rows_by_column(read_table(spark, tables_dir, TXN))


def column_profile_by_table_size(spark, tables_dir):
    """Column profile of every export with the bytes of its stored files."""
    out = None
    for name in BUSINESS_TABLES:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(tables_dir, name))
        size = files.agg(F.sum("length")).scalar()
        one = profile.column_profile(read_table(spark, tables_dir, name)).select(
            F.lit(name).alias("table_name"), "*", size.alias("table_bytes"))
        out = one if out is None else out.unionByName(one)
    return out


def text_values(df: DataFrame, *extra) -> DataFrame:
    """``(column, value)`` of every present text cell, with further columns in front."""
    cells = F.array(*[F.struct(F.lit(n).alias("column"), col(n).alias("value")) for n in categorical_columns(df)])
    return df.select(*extra, F.inline(cells)).where(F.col("value").isNotNull())


def txn_monthly_drift(spark, tables_dir):
    """Missing share of every column in each load month, the month before, and values never seen earlier."""
    txn = read_table(spark, tables_dir, TXN)
    month = F.date_format("loaded_at", "yyyy-MM").alias("month")
    wide = txn.groupBy(month).agg(F.count("*").alias("n_rows"), *[
        F.count_if(is_missing(txn, n)).alias(f"m{i}") for i, n in enumerate(txn.columns)])
    gaps = wide.select("month", "n_rows", F.inline(F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(f"m{i}").alias("missing")) for i, n in enumerate(txn.columns)])))
    first_seen = text_values(txn, month).groupBy("column", "value").agg(F.min("month").alias("month"))
    new = first_seen.groupBy("column", "month").agg(F.count("*").alias("new"))
    share = pct(F.col("missing"), F.col("n_rows"))
    is_text = F.col("column").isin(*categorical_columns(txn))
    return gaps.join(new, ["column", "month"], "left").select(
        "month", "column", "n_rows", share.alias("missing_pct"),
        F.lag(share).over(Window.partitionBy("column").orderBy("month")).alias("previous_pct"),
        F.when(is_text, F.coalesce("new", F.lit(0))).alias("new_values"))


def spelling_replacements(df: DataFrame) -> DataFrame:
    """``(column, spelling, replacement, cells)``: spellings that differ from a commoner one
    only in case or in white space at the ends; ties go to the smallest."""
    counts = text_values(df).groupBy("column", F.col("value").alias("spelling")).agg(F.count("*").alias("cells"))
    counts = counts.withColumn("_key", F.lower(F.btrim("spelling", F.lit(" \t\r\n"))))
    best = counts.groupBy("column", "_key").agg(F.min(F.struct(-F.col("cells"), "spelling")).alias("_best"))
    return (counts.join(best, ["column", "_key"]).withColumn("replacement", F.col("_best.spelling"))
            .where("spelling <> replacement").select("column", "spelling", "replacement", "cells"))


def txn_unify_spellings(spark, tables_dir, out_dir: str | None = None):
    """Write the transactions with one spelling for each text value; return what was replaced."""
    txn = read_table(spark, tables_dir, TXN)
    out_dir = out_dir or run_folder(spark, "unified-spellings")
    spelling_replacements(txn).write.parquet(f"{out_dir}/replacements")
    replaced = spark.read.parquet(f"{out_dir}/replacements")
    clean = txn
    for name in categorical_columns(txn):
        own = replaced.where(F.col("column") == name).select(F.col("spelling").alias("_found"), F.col("replacement").alias("_new"))
        clean = (clean.join(own, F.col(name) == F.col("_found"), "left")
                 .withColumn(name, F.coalesce("_new", name)).select(*txn.columns))
    clean.write.parquet(f"{out_dir}/table")
    return replaced


MEASURES = ["sales", "revenue", "return_share", "rating", "satisfaction", "recommend"]


def store_scorecard_trends(spark, tables_dir):
    """How strongly each two of the stores' sales and survey measures move together."""
    txn = cleaning.drop_duplicates(read_table(spark, tables_dir, TXN))
    survey = cleaning.drop_duplicates(read_table(spark, tables_dir, SURVEY))
    sales = txn.groupBy("store_code").agg(
        F.count("*").cast("double").alias("sales"), F.sum(present(txn, "revenue")).alias("revenue"),
        F.avg(F.col("returned").cast("int")).alias("return_share"), F.avg(present(txn, "rating")).alias("rating"))
    views = survey.groupBy("store_code").agg(F.avg("q_satisfaction").alias("satisfaction"), F.avg("q_recommend").alias("recommend"))
    stores = sales.join(views, "store_code").select(*MEASURES)
    pairs = [(i, j) for i in range(len(MEASURES)) for j in range(i + 1, len(MEASURES))]
    counts = stores.agg(*[F.count_if(F.col(MEASURES[i]).isNotNull() & F.col(MEASURES[j]).isNotNull()).alias(f"n{i}_{j}")
                          for i, j in pairs])
    rows = counts.select(F.inline(F.array(*[F.struct(
        F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(MEASURES[i]).alias("measure_1"), F.lit(MEASURES[j]).alias("measure_2"),
        F.col(f"n{i}_{j}").alias("n_stores")) for i, j in pairs])))
    r = F.col("correlation")
    kind = (F.when(F.abs(r) > 0.7, "Strong").when(F.abs(r) > 0.4, "Moderate").when(F.abs(r) > 0.1, "Weak"))
    return rows.join(pair_correlations(stores, MEASURES), ["i", "j"], "left").select(
        "measure_1", "measure_2", "n_stores", "correlation", kind.alias("kind"),
        F.when(kind.isNotNull(), direction(r)).alias("direction"))


def txn_column_rules(spark, tables_dir):
    """How far each text column of the transactions determines each other one."""
    return dependencies.column_rules(cleaning.drop_duplicates(read_table(spark, tables_dir, TXN)))


def txn_expected_revenue(spark, tables_dir, out_dir: str | None = None):
    """Write the transactions with missing revenues filled in; return every row's revenue and estimate."""
    rows = estimates.with_expected_revenue(cleaning.drop_duplicates(read_table(spark, tables_dir, TXN)))
    out_dir = out_dir or run_folder(spark, "expected-revenue")
    rows.write.parquet(f"{out_dir}/estimates")
    rows = spark.read.schema(rows.schema).parquet(f"{out_dir}/estimates")
    revenue = present(rows, "revenue")
    rows.withColumn("revenue", F.coalesce(revenue, "expected")).drop("expected").write.parquet(f"{out_dir}/table")
    return rows.select("txn_id", "loaded_at", revenue.alias("revenue"), "expected")
