"""Table statistics in parts that can be merged: quality counts, value counts and insights.

Each section is a small table computed from some of the rows, and the merged
sections of all parts equal those of the whole table.  Streams and monthly
histories keep them, so that only new rows are ever read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expressions import is_missing, pct, present, round_half_even, row_key
from sparkeda.functions.roles import categorical_columns, numeric_columns
from sparkeda.operators import insights
from sparkeda.operators.moments import SCHEMA as MOMENTS
from sparkeda.operators.moments import correlation_of_moments, merged_moments, pair_moments

COLUMNS = "i int, column string, n_rows long, missing long"
VALUES = "i int, column string, value string, n long"
PAIRS = f"column_1 string, column_2 string, {MOMENTS}"
ROWS = "k1 long, k2 long, n long"


def column_gaps(df: DataFrame) -> DataFrame:
    """Rows and missing cells of each column."""
    counts = df.agg(F.count("*").alias("n"), *[F.count_if(is_missing(df, n)).alias(f"m{i}") for i, n in enumerate(df.columns)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(n).alias("column"), F.col("n").alias("n_rows"), F.col(f"m{i}").alias("missing"))
        for i, n in enumerate(df.columns)])))


def merged_gaps(parts: DataFrame) -> DataFrame:
    return parts.groupBy("i", "column").agg(F.sum("n_rows").alias("n_rows"), F.sum("missing").alias("missing"))


def text_values(df: DataFrame) -> DataFrame:
    """How often each present value stands in each text column."""
    cells = [F.struct(F.lit(i).alias("i"), F.lit(n).alias("column"), present(df, n).alias("value"))
             for i, n in enumerate(categorical_columns(df))]
    if not cells:
        return df.sparkSession.createDataFrame([], VALUES)
    return (df.select(F.inline(F.array(*cells))).where(F.col("value").isNotNull())
            .groupBy("i", "column", "value").agg(F.count("*").alias("n")))


def merged_values(parts: DataFrame) -> DataFrame:
    return parts.groupBy("i", "column", "value").agg(F.sum("n").alias("n"))


def column_pairs(df: DataFrame) -> DataFrame:
    """Co-moments of every pair of numeric columns."""
    names = numeric_columns(df)
    if len(names) < 2:
        return df.sparkSession.createDataFrame([], PAIRS)
    lookup = F.array(*[F.lit(n) for n in names])
    return merged_moments(pair_moments(df, names)).select(lookup[F.col("i")].alias("column_1"),
                                                          lookup[F.col("j")].alias("column_2"), "*")


def merged_pairs(parts: DataFrame) -> DataFrame:
    return merged_moments(parts, ("column_1", "column_2", "i", "j"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """The key of each distinct row and how often the row stands there."""
    return df.select(*row_key(df)).groupBy("k1", "k2").agg(F.count("*").alias("n"))


def merged_rows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("k1", "k2").agg(F.sum("n").alias("n"))


#: For each section: its schema, how to compute it from rows, and how to merge parts of it.
SECTIONS = {
    "columns": (COLUMNS, column_gaps, merged_gaps),
    "values": (VALUES, text_values, merged_values),
    "pairs": (PAIRS, column_pairs, merged_pairs),
    "rows": (ROWS, distinct_rows, merged_rows),
}


def quality_summary(columns: DataFrame, rows: DataFrame) -> DataFrame:
    """(n_rows, n_columns, missing_cells, duplicate_rows) from merged sections."""
    counts = columns.agg(F.coalesce(F.max("n_rows"), F.lit(0)).alias("n_rows"), F.count("*").cast("int").alias("n_columns"),
                         F.coalesce(F.sum("missing"), F.lit(0)).alias("missing_cells"))
    return counts.withColumn("duplicate_rows", F.col("n_rows") - rows.agg(F.count("*")).scalar())


def missing_summary(columns: DataFrame) -> DataFrame:
    """(column, missing_count, missing_pct) of columns with gaps, from the merged section."""
    return columns.where("missing > 0").select(
        "column", F.col("missing").alias("missing_count"),
        round_half_even(pct(F.col("missing"), F.col("n_rows")), 2).alias("missing_pct"))


def best_value() -> Column:
    """The most frequent of some (value, n), ties to the smallest, as a struct (less, value) with n negated."""
    return F.min(F.struct((-F.col("n")).alias("less"), "value"))


def insight_list(columns: DataFrame, values: DataFrame, pairs: DataFrame) -> DataFrame:
    """The insight list from merged sections."""
    found = pairs.select("i", "j", "column_1", "column_2", correlation_of_moments().alias("correlation"))
    top = values.groupBy("i", F.col("column").alias("column_1")).agg(best_value().alias("_top"))
    tops = top.select("i", "column_1", F.col("_top.value").alias("top_value"), (-F.col("_top.less")).alias("top_count"),
                      columns.agg(F.max("n_rows")).scalar().alias("n_rows"))
    rows = insights.pair_insights_from(found).unionByName(insights.category_insights_from(tops))
    return insights.number_insights(rows, fallback=columns.sparkSession.range(1).select())
