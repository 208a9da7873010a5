"""sparkeda: data cleaning, profiling and rule-based insights on Spark DataFrames.

The most used operators are re-exported here; every one takes and returns a
DataFrame and works with ``df.transform``.
"""

from sparkeda.operators.categories import (category_cardinality_approx, category_share, category_summary,
                                           top_categories, value_counts)
from sparkeda.operators.cleaning import (clean, drop_duplicates, drop_missing, fill_mean, fill_median,
                                         fill_mode, fill_value_table)
from sparkeda.operators.columns import select_categorical, select_numeric
from sparkeda.operators.correlation import correlation_matrix, correlation_pairs, top_correlations
from sparkeda.operators.insights import (correlation_insights, dominant_categories, filter_insights,
                                         insight_cards, insight_counts, insights, report_findings)
from sparkeda.operators.outliers import (box_stats, iqr_bounds, outlier_rows, outlier_summary,
                                         outlier_summary_approx)
from sparkeda.operators.profile import (column_profile, describe, describe_approx, missing_summary,
                                        overview, quality_summary)
from sparkeda.plans.auto_eda import auto_eda
from sparkeda.plans.report import report
from sparkeda.sources.csv_io import read_csv, write_csv

__all__ = [
    "auto_eda", "box_stats", "category_cardinality_approx", "category_share", "category_summary",
    "clean", "column_profile", "correlation_insights", "correlation_matrix", "correlation_pairs",
    "describe", "describe_approx", "dominant_categories", "drop_duplicates",
    "drop_missing", "fill_mean", "fill_median", "fill_mode", "fill_value_table", "filter_insights",
    "insight_cards", "insight_counts", "insights", "iqr_bounds",
    "missing_summary", "outlier_rows", "outlier_summary", "outlier_summary_approx", "overview",
    "quality_summary", "read_csv", "report", "report_findings", "select_categorical",
    "select_numeric", "top_categories", "top_correlations", "value_counts", "write_csv",
]
