"""The downloadable report as rows: ``(section_no, section, item, metric, value)``.

Sections, in order: 0 header (generation time), 1 overview (headline counts),
2 missing values (or a single "none" row), 3 outliers, 4 findings (insight
sentences split into heading and text), 5 correlation matrix, 6
distributions (histogram counts and density curve per numeric column).
Percentages are shown to one place, correlations to two, as the printed
report does.  Any Spark writer can save the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expressions import fmt, generated_at, round_half_even
from sparkeda.functions.roles import numeric_columns
from sparkeda.operators import correlation, distributions, insights, outliers, profile
from sparkeda.sources.workdir import stored

REPORT_COLUMNS = ["section_no", "section", "item", "metric", "value"]


def _rows(no: int, section: str, item, metric, value) -> list:
    return [F.lit(no).alias("section_no"), F.lit(section).alias("section"), item.alias("item"),
            metric.alias("metric"), value.cast("string").alias("value")]


def report_sections(df: DataFrame) -> list[DataFrame]:
    spark = df.sparkSession
    header = spark.range(1).select(*_rows(0, "report", F.lit("report"), F.lit("generated_at"),
                                          generated_at()))
    q = profile.quality_summary(df)
    overview = q.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
        for m in ["n_rows", "n_columns", "missing_cells", "duplicate_rows"]]))) \
        .select(*_rows(1, "overview", F.lit("table"), F.col("metric"), F.col("value")))
    miss = profile.missing_summary(df)
    miss_rows = miss.select(F.inline(F.array(
        F.struct(F.col("column").alias("item"), F.lit("missing_count").alias("metric"),
                 F.col("missing_count").cast("string").alias("value")),
        F.struct(F.col("column").alias("item"), F.lit("missing_pct").alias("metric"),
                 F.concat(fmt(F.col("missing_pct"), 1), F.lit("%")).alias("value"))))) \
        .select(*_rows(2, "missing values", F.col("item"), F.col("metric"), F.col("value")))
    none_row = spark.range(1).where(miss.agg(F.count(F.lit(1))).scalar() == 0) \
        .select(*_rows(2, "missing values", F.lit("table"), F.lit("missing_cells"), F.lit("none")))
    parts = [header, overview, miss_rows, none_row]
    if numeric_columns(df):
        out = outliers.outlier_summary(df)
        parts.append(out.select(F.inline(F.array(
            F.struct(F.col("column").alias("item"), F.lit("outlier_count").alias("metric"),
                     F.col("outlier_count").cast("string").alias("value")),
            F.struct(F.col("column").alias("item"), F.lit("outlier_pct").alias("metric"),
                     F.concat(fmt(F.col("outlier_pct"), 1), F.lit("%")).alias("value")))))
            .select(*_rows(3, "outliers", F.col("item"), F.col("metric"), F.col("value"))))
    findings = insights.report_findings(insights.insights(df))
    parts.append(findings.select(*_rows(4, "findings", F.col("seq").cast("string"), F.col("heading"),
                                        F.col("text"))))
    if len(numeric_columns(df)) >= 2:
        m = correlation.correlation_matrix(df)
        parts.append(m.select(*_rows(5, "correlation", F.col("feature_1"), F.col("feature_2"),
                                     F.format_number(round_half_even(F.col("correlation"), 2), 2))))
    if numeric_columns(df):
        h = distributions.histogram(df)
        parts.append(h.select(*_rows(6, "distributions", F.col("column"),
                                     F.concat(F.lit("bin "), F.col("bin").cast("string")), F.col("count"))))
        d = distributions.density_overlay(df)
        parts.append(d.select(*_rows(6, "distributions", F.col("column"),
                                     F.concat(F.lit("density "), F.col("point").cast("string")),
                                     F.col("scaled"))))
    return parts


def report(df: DataFrame, materialize_input: bool = True) -> DataFrame:
    """All report sections stacked; the input is written once first unless it is stored already."""
    if materialize_input:
        df = stored(df, "report-input")
    parts = report_sections(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
