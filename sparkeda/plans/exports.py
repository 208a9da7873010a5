"""Jobs over the business exports, one function per question.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
Parquet file per table (``shop_txn``, ``staff_roster``, ``ad_campaign_days``,
``survey_responses``), reads what it needs lazily and returns a DataFrame.
Jobs that export files write them under the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkeda.operators import (categories, cleaning, correlation, distributions, insights,
                                outliers, profile)
from sparkeda.operators.columns import select_categorical, select_numeric
from sparkeda.sources.csv_io import read_csv, write_csv
from sparkeda.sources.tables import read_table
from sparkeda.sources.workdir import run_folder, stored

TXN, STAFF, ADS, SURVEY = "shop_txn", "staff_roster", "ad_campaign_days", "survey_responses"
BUSINESS_TABLES = [TXN, STAFF, ADS, SURVEY]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _materialized(df: DataFrame, cols=None) -> DataFrame:
    """Write ``df`` (or only ``cols``) once to the checkpoint folder and read it from there.

    Used where a cleaned table feeds three or more passes: the deduplication
    shuffle and fill statistics then run once, and the lineage is cut.
    """
    part = df if cols is None else df.select(*[F.col(f"`{c}`") for c in cols])
    return stored(part, "cleaned")


# --- profile and quality -------------------------------------------------------------

def staff_overview(spark, tables_dir):
    """Shape of the HR export and how many columns are numeric and categorical."""
    return profile.overview(_t(spark, tables_dir, STAFF))


def txn_quality_summary(spark, tables_dir):
    """Dashboard headline counts of the raw transaction export."""
    return profile.quality_summary(_t(spark, tables_dir, TXN))


def txn_column_profile(spark, tables_dir):
    """Type, present count and missing share of every transaction column."""
    return profile.column_profile(_t(spark, tables_dir, TXN))


def staff_missing_summary(spark, tables_dir):
    """HR columns with gaps and the size of each gap."""
    return profile.missing_summary(_t(spark, tables_dir, STAFF))


def staff_describe(spark, tables_dir):
    """Statistical summary of every numeric HR column."""
    return profile.describe(_t(spark, tables_dir, STAFF))


def txn_describe_approx(spark, tables_dir):
    """Summary of the numeric transaction columns with sketch quartiles."""
    return profile.describe_approx(_t(spark, tables_dir, TXN))


def profile_all_tables(spark, tables_dir):
    """One column profile across all four business exports."""
    out = None
    for name in BUSINESS_TABLES:
        p = profile.column_profile(_t(spark, tables_dir, name)).select(
            F.lit(name).alias("table_name"), "*")
        out = p if out is None else out.unionByName(p)
    return out


def txn_quality_before_after(spark, tables_dir):
    """Headline counts of the transaction export raw and after dedupe plus a mode fill."""
    raw = _t(spark, tables_dir, TXN)
    cleaned = cleaning.clean(raw, dedupe=True, fill="Mode")
    return profile.quality_summary(raw).select(F.lit("raw").alias("stage"), "*").unionByName(
        profile.quality_summary(cleaned).select(F.lit("cleaned").alias("stage"), "*"))


def txn_fill_value_table(spark, tables_dir):
    """Mean, median and mode a fill would write into each numeric transaction column."""
    return cleaning.fill_value_table(cleaning.drop_duplicates(_t(spark, tables_dir, TXN)))


# --- projections ---------------------------------------------------------------------

def txn_select_numeric(spark, tables_dir):
    """The numeric transaction columns, every row, values unchanged."""
    return select_numeric(_t(spark, tables_dir, TXN))


def survey_select_categorical(spark, tables_dir):
    """The text survey columns, every row, values unchanged."""
    return select_categorical(_t(spark, tables_dir, SURVEY))


def txn_scatter_points(spark, tables_dir):
    """Quantity against revenue, coloured by category, every plottable row."""
    return distributions.scatter_points(_t(spark, tables_dir, TXN), "quantity", "revenue", "category")


# --- cleaning ------------------------------------------------------------------------

def survey_drop_duplicates(spark, tables_dir):
    """Survey submissions with repeated whole rows removed."""
    return cleaning.drop_duplicates(_t(spark, tables_dir, SURVEY))


def ads_drop_missing(spark, tables_dir):
    """Only the complete rows of the advertising export."""
    return cleaning.drop_missing(_t(spark, tables_dir, ADS))


def staff_fill_mean(spark, tables_dir):
    """HR numeric gaps filled with each column's mean."""
    return cleaning.fill_mean(_t(spark, tables_dir, STAFF))


def ads_fill_median(spark, tables_dir):
    """Advertising numeric gaps filled with each column's exact median."""
    return cleaning.fill_median(_t(spark, tables_dir, ADS))


def survey_fill_mode(spark, tables_dir):
    """Survey numeric gaps filled with each column's most frequent value."""
    return cleaning.fill_mode(_t(spark, tables_dir, SURVEY))


def txn_clean_all_options(spark, tables_dir):
    """Dedupe, drop missing and a mean fill together: dropping wins, with a warning."""
    return cleaning.clean(_t(spark, tables_dir, TXN), dedupe=True, drop_missing=True, fill="Mean")


def ads_fill_median_approx(spark, tables_dir, out_dir: str | None = None):
    """Fill advertising gaps with sketch medians, write the filled table, report the fills.

    Returns ``(column, fill_value, filled_cells)``.  The filled table (numeric
    columns as double) is written as Parquet to ``out_dir``.
    """
    from sparkeda.functions.expressions import is_missing
    from sparkeda.functions.roles import numeric_columns
    from sparkeda.operators.long_form import COL_IDX, names_frame, numeric_long
    from sparkeda.operators.quantiles import approx_quantiles
    df = _t(spark, tables_dir, ADS)
    names = numeric_columns(df)
    long, _ = numeric_long(df, names)
    med = approx_quantiles(long, [COL_IDX], [0.5]).select(COL_IDX, F.col("quantile").alias("fill_value"))
    fills = med.agg(F.struct(*[F.max(F.when(F.col(COL_IDX) == i, F.col("fill_value"))).alias(f"f{i}")
                               for i in range(len(names))]).alias("fill")).scalar()
    filled = cleaning._apply_fills(df, names, fills, to_double=True)
    out_dir = out_dir or run_folder(spark, "ads-filled")
    filled.write.mode("errorifexists").parquet(out_dir)
    counts = df.agg(*[F.count_if(is_missing(df, n)).alias(f"m{i}") for i, n in enumerate(names)])
    cells = counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias(COL_IDX), F.col(f"m{i}").alias("filled_cells")) for i in range(len(names))])))
    return names_frame(spark, names).join(med, COL_IDX, "left").join(cells, COL_IDX) \
        .select("column", "fill_value", "filled_cells")


def txn_cleaned_outliers(spark, tables_dir):
    """Dedupe, median fill, then IQR outlier counts per numeric column."""
    return outliers.cleaned_outlier_summary(_t(spark, tables_dir, TXN), dedupe=True, fill="Median")


def txn_clean_export(spark, tables_dir, out_dir: str | None = None):
    """Dedupe and median-fill the transactions, write CSV, report counts of the written table."""
    cleaned = cleaning.clean(_t(spark, tables_dir, TXN), dedupe=True, fill="Median")
    out_dir = out_dir or run_folder(spark, "txn-clean-export")
    write_csv(cleaned, out_dir)
    written = read_csv(spark, out_dir, types=_csv_types(cleaned), missing_tokens=False)
    return profile.quality_summary(written)


def _csv_types(df: DataFrame) -> dict:
    """CSV type names that read an exported frame back with its own column types."""
    from pyspark.sql import types as T
    out = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.IntegralType):
            out[f.name] = "long"
        elif isinstance(f.dataType, T.NumericType):
            out[f.name] = "double"
        else:
            out[f.name] = "string"
    return out


def txn_write_cleaned_csv(spark, tables_dir, out_dir: str | None = None):
    """Write the deduplicated transactions as CSV and return the written rows as read back."""
    cleaned = cleaning.drop_duplicates(_t(spark, tables_dir, TXN))
    out_dir = out_dir or run_folder(spark, "txn-cleaned-csv")
    write_csv(cleaned, out_dir)
    return read_csv(spark, out_dir, types={n: "string" for n in cleaned.columns}, missing_tokens=False)


def staff_csv_round_trip(spark, tables_dir, out_dir: str | None = None):
    """Export the HR table as CSV, then read it back with the uploader's type inference."""
    df = _t(spark, tables_dir, STAFF)
    out_dir = out_dir or run_folder(spark, "staff-csv")
    write_csv(df, out_dir)
    return read_csv(spark, out_dir)


# --- outliers and distributions -----------------------------------------------------

def survey_iqr_bounds(spark, tables_dir):
    """IQR and 1.5-IQR fences of every numeric survey column."""
    return outliers.iqr_bounds(_t(spark, tables_dir, SURVEY))


def ads_outlier_summary(spark, tables_dir):
    """IQR outlier counts and shares of every numeric advertising column."""
    return outliers.outlier_summary(_t(spark, tables_dir, ADS))


def txn_outlier_summary_approx(spark, tables_dir):
    """IQR outlier counts of transaction columns from sketch quartiles."""
    return outliers.outlier_summary_approx(_t(spark, tables_dir, TXN))


def txn_revenue_outlier_rows(spark, tables_dir):
    """Transactions whose revenue lies strictly outside the 1.5-IQR fences."""
    return outliers.outlier_rows(_t(spark, tables_dir, TXN), "revenue")


def txn_box_stats(spark, tables_dir):
    """Box-plot statistics of every numeric transaction column."""
    return outliers.box_stats(_t(spark, tables_dir, TXN))


def survey_histogram(spark, tables_dir):
    """Equal-width bin counts of every numeric survey column."""
    return distributions.histogram(_t(spark, tables_dir, SURVEY))


def txn_histogram(spark, tables_dir):
    """Equal-width bin counts of every numeric transaction column."""
    return distributions.histogram(_t(spark, tables_dir, TXN))


def staff_kde(spark, tables_dir):
    """Gaussian density curve of every numeric HR column."""
    return distributions.kde(_t(spark, tables_dir, STAFF))


def survey_kde_approx(spark, tables_dir):
    """Density curves of numeric survey columns from pre-binned values."""
    return distributions.kde_approx(_t(spark, tables_dir, SURVEY))


def txn_density_overlay(spark, tables_dir):
    """Density curves of transaction columns scaled onto their histograms."""
    return distributions.density_overlay(_t(spark, tables_dir, TXN))


# --- categories ----------------------------------------------------------------------

def txn_value_counts(spark, tables_dir):
    """Frequency of every present value of every transaction text column."""
    return categories.value_counts(_t(spark, tables_dir, TXN))


def txn_category_summary(spark, tables_dir):
    """Distinct count and most common value of each transaction text column."""
    return categories.category_summary(_t(spark, tables_dir, TXN))


def txn_top_categories(spark, tables_dir):
    """The twenty most frequent values of every transaction text column."""
    return categories.top_categories(_t(spark, tables_dir, TXN), k=20)


def txn_category_share(spark, tables_dir):
    """The ten most frequent product categories and their share of those ten."""
    return categories.category_share(_t(spark, tables_dir, TXN), "category", k=10)


def txn_category_cardinality_approx(spark, tables_dir):
    """Approximate distinct counts of the transaction text columns."""
    return categories.category_cardinality_approx(_t(spark, tables_dir, TXN))


# --- correlation ---------------------------------------------------------------------

def staff_correlation_matrix(spark, tables_dir):
    """Pearson correlation of every ordered pair of numeric HR columns."""
    return correlation.correlation_matrix(_t(spark, tables_dir, STAFF))


def txn_correlation_pairs(spark, tables_dir):
    """Each pair of numeric transaction columns once, with r and |r|."""
    return correlation.correlation_pairs(_t(spark, tables_dir, TXN))


def survey_top_correlations(spark, tables_dir):
    """The ten most strongly correlated pairs of numeric survey columns."""
    return correlation.top_correlations(_t(spark, tables_dir, SURVEY), k=10)


# --- insights ------------------------------------------------------------------------

def staff_correlation_insights(spark, tables_dir):
    """Strong, moderate and weak trends among numeric HR column pairs."""
    return insights.correlation_insights(_t(spark, tables_dir, STAFF))


def staff_dominant_categories(spark, tables_dir):
    """HR text columns whose top value covers more than 40% of rows."""
    return insights.dominant_categories(_t(spark, tables_dir, STAFF))


def staff_insights(spark, tables_dir):
    """The full insight list of the HR export, with sentences."""
    return insights.insights(_t(spark, tables_dir, STAFF))


def survey_insight_counts(spark, tables_dir):
    """Insight counts per kind for the survey export."""
    return insights.insight_counts(insights.insights(_t(spark, tables_dir, SURVEY)))


def survey_strong_insights(spark, tables_dir):
    """Only the strong-trend insights of the survey export."""
    return insights.filter_insights(insights.insights(_t(spark, tables_dir, SURVEY)), "Strong") \
        .drop("message")


def survey_insight_cards(spark, tables_dir):
    """Display cards for the survey insights."""
    return insights.insight_cards(insights.insights(_t(spark, tables_dir, SURVEY)))


def staff_report_findings(spark, tables_dir):
    """Report findings of the HR export: heading and text per insight."""
    return insights.report_findings(insights.insights(_t(spark, tables_dir, STAFF)))


def txn_insights(spark, tables_dir):
    """Insights of the transactions after removing repeated rows."""
    df = cleaning.drop_duplicates(_t(spark, tables_dir, TXN))
    return insights.insights(df).drop("message")


def survey_insights(spark, tables_dir):
    """Insights of the raw survey export."""
    return insights.insights(_t(spark, tables_dir, SURVEY)).drop("message")


def campaign_insights(spark, tables_dir):
    """Insights of the advertising export after dedupe and a mean fill."""
    df = cleaning.clean(_t(spark, tables_dir, ADS), dedupe=True, fill="Mean")
    return insights.insights(_materialized(df)).drop("message")


# --- composite -----------------------------------------------------------------------

def staff_auto_eda(spark, tables_dir):
    """Every automatic-analysis section of the HR export, stacked as rows."""
    from sparkeda.plans.auto_eda import auto_eda, stack_sections
    return stack_sections(auto_eda(_t(spark, tables_dir, STAFF), materialize_input=False))


def txn_auto_eda(spark, tables_dir):
    """Every automatic-analysis section of the cleaned transaction export, stacked."""
    from sparkeda.plans.auto_eda import auto_eda, stack_sections
    df = cleaning.clean(_t(spark, tables_dir, TXN), dedupe=True, fill="Median")
    return stack_sections(auto_eda(df))


def txn_report(spark, tables_dir):
    """The six-section report of the transaction export as rows."""
    from sparkeda.plans.report import report
    return report(_t(spark, tables_dir, TXN), materialize_input=False)


def txn_report_file(spark, tables_dir, out_dir: str | None = None):
    """Write the transaction report as CSV and return where it went."""
    from sparkeda.plans.report import report
    out_dir = out_dir or run_folder(spark, "txn-report")
    write_csv(report(_t(spark, tables_dir, TXN), materialize_input=False), out_dir)
    return os.path.abspath(out_dir)
