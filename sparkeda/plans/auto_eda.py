"""The automatic analysis: every profile, distribution, outlier, category and
correlation section of one table, as named lazy DataFrames.

Sections share their expensive parts: an input that has to be computed first,
such as a cleaned table, is written once as Parquet, and so is the numeric
summary behind three of the sections.  Sections without the columns they need
are left out: no numeric sections without a numeric column, no correlation
below two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expressions import pct, round_half_even
from sparkeda.functions.roles import categorical_columns, numeric_columns
from sparkeda.operators import categories, correlation, distributions, outliers, profile
from sparkeda.sources.workdir import stored


def auto_eda(df: DataFrame, materialize_input: bool = True) -> dict[str, DataFrame]:
    """Named sections of the automatic analysis, in display order.

    A table read straight from columnar files needs no copy: pass
    ``materialize_input=False`` and each section scans only its own columns.
    """
    if materialize_input:
        df = stored(df, "analysis-input")
    nums, cats = numeric_columns(df), categorical_columns(df)
    out: dict[str, DataFrame] = {
        "overview": profile.overview(df),
        "column_types": profile.column_profile(df),
        "missing": profile.missing_summary(df),
    }
    if nums:
        # Summary, box and outlier sections read one small table with a row for each column.
        stats = stored(outliers.numeric_summary(df), "numeric-summary")
        r2 = [round_half_even(F.col(c), 2).alias(c) for c in ("mean", "std", "min")]
        out["summary"] = stats.select(
            "column", "count", *r2, round_half_even(F.col("q1"), 2).alias("q25"),
            round_half_even(F.col("q50"), 2).alias("q50"), round_half_even(F.col("q3"), 2).alias("q75"),
            round_half_even(F.col("max"), 2).alias("max"))
        out["histogram"] = distributions.histogram(df)
        out["box"] = stats.select("column", "whisker_low", "q1", F.col("q50").alias("median"), "q3",
                                  "whisker_high", F.col("outlier_count").alias("n_outliers"))
        out["outliers"] = stats.select(
            "column", "outlier_count",
            round_half_even(pct(F.col("outlier_count"), F.col("n_rows")), 2).alias("outlier_pct"),
            "lower", "upper")
    if cats:
        out["categories"] = categories.category_summary(df)
        out["top_categories"] = categories.top_categories(df, k=20)
    if len(nums) >= 2:
        out["correlation"] = correlation.correlation_matrix(df)
        out["top_correlations"] = correlation.top_correlations(df, k=10)
    return out


# Columns that name the item a section row is about; the rest are metrics.
ITEM_COLUMNS = ["column", "feature_1", "table_name", "stage"]
SUB_ITEM_COLUMNS = ["feature_2", "bin", "rank", "point", "value"]


def stack(name: str, df: DataFrame) -> DataFrame:
    """One section as ``(section, item, metric, value)`` text rows."""
    item_cols = [c for c in df.columns if c in ITEM_COLUMNS]
    sub_cols = [c for c in df.columns if c in SUB_ITEM_COLUMNS and c != "value"]
    metrics = [c for c in df.columns if c not in item_cols and c not in sub_cols]
    parts = [F.col(c).cast("string") for c in item_cols + sub_cols]
    item = F.concat_ws(" | ", *parts) if parts else F.lit("table")
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                      for m in metrics])
    return df.select(F.lit(name).alias("section"), item.alias("item"), F.inline(cells))


def stack_sections(sections: dict[str, DataFrame]) -> DataFrame:
    """All sections stacked into one ``(section, item, metric, value)`` frame."""
    out = None
    for name, df in sections.items():
        s = stack(name, df)
        out = s if out is None else out.unionByName(s)
    return out
