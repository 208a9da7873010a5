"""Frequencies of categorical values: counts, summaries, top-k and shares.

All of them start from one grouped count over the long view of the string
columns, map-side combined, so a value that fills a third of the table is
one partial count per task.  Values compare exactly (case, white space and
Unicode form all distinguish); string order is code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.functions.expressions import col
from sparkeda.functions.roles import categorical_columns
from sparkeda.operators.long_form import COL_IDX, VALUE, names_frame, string_long


def value_count_long(df: DataFrame, cols=None) -> tuple[DataFrame, list[str]]:
    """``(col_idx, value, count)`` and the column names."""
    long, names = string_long(df, cols)
    return long.groupBy(COL_IDX, VALUE).agg(F.count(F.lit(1)).alias("count")), names


def value_counts(df: DataFrame, cols=None) -> DataFrame:
    """``(column, value, count)`` for every present value of every categorical column."""
    counts, names = value_count_long(df, cols)
    return counts.join(F.broadcast(names_frame(df.sparkSession, names)), COL_IDX) \
        .select("column", VALUE, "count")


def top_values(counts: DataFrame, keys) -> DataFrame:
    """``(keys..., n_unique, top_value, top_count)`` from grouped counts."""
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col(VALUE).alias("v")))
    return counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_unique"), best.alias("_b")).select(
        *keys, "n_unique", F.col("_b.v").alias("top_value"), (-F.col("_b.neg")).alias("top_count"))


def category_summary(df: DataFrame, cols=None) -> DataFrame:
    """``(column, n_unique, top_value, top_count)``; ties go to the smallest value."""
    counts, names = value_count_long(df, cols)
    tops = top_values(counts, [COL_IDX])
    return names_frame(df.sparkSession, names).join(tops, COL_IDX, "left").select(
        "column", F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
        "top_value", "top_count")


def ranked(counts: DataFrame, keys, k: int) -> DataFrame:
    """Rows of ``counts`` ranked by count descending then value, cut at ``k`` per key.

    The cut is a ``row_number`` filter, which Spark turns into a per-task
    group limit before the shuffle, so each key's final task sees at most
    ``k`` rows per upstream partition.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("count").desc(), F.col(VALUE).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_categories(df: DataFrame, cols=None, k: int = 20) -> DataFrame:
    """``(column, rank, value, count)``: the ``k`` most frequent values per column."""
    counts, names = value_count_long(df, cols)
    return ranked(counts, [COL_IDX], k).join(F.broadcast(names_frame(df.sparkSession, names)), COL_IDX) \
        .select("column", "rank", VALUE, "count")


def category_share(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """``(rank, value, count, share_pct)``: top ``k`` values and their share of those ``k``."""
    counts = df.where(col(column).isNotNull()).groupBy(col(column).alias(VALUE)) \
        .agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col(VALUE).asc()).limit(k)
    whole = Window.partitionBy()
    order = Window.orderBy(F.col("count").desc(), F.col(VALUE).asc())
    return top.select(F.row_number().over(order).alias("rank"), VALUE, "count",
                      (F.col("count") * F.lit(100.0) / F.sum("count").over(whole)).alias("share_pct"))


def category_cardinality_approx(df: DataFrame, cols=None, rsd: float = 0.01) -> DataFrame:
    """``(column, n_unique_approx)`` from HyperLogLog++ sketches, one pass for all columns."""
    names = categorical_columns(df, cols)
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame([], "column string, n_unique_approx long")
    wide = df.agg(*[F.approx_count_distinct(col(n), rsd).alias(f"d{i}") for i, n in enumerate(names)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(f"d{i}").alias("n_unique_approx"))
        for i, n in enumerate(names)])))
