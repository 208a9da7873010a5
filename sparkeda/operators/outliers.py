"""IQR fences, outlier counts, outlier rows and box-plot statistics.

Fences come from the exact quartiles (or the sketch quartiles in the
``_approx`` variants).  Counting against them is a single wide aggregate over
the table, with the fences handed to every task as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expressions import col, pct, present, round_half_even
from sparkeda.functions.roles import numeric_columns
from sparkeda.operators.long_form import COL_IDX, VALUE, names_frame, numeric_long
from sparkeda.operators.quantiles import approx_quantiles, exact_quantiles_wide, pivot_quantiles

_F = "__sparkeda_fences"


# Quartiles asked of the quantile kernel everywhere, so that describe, box and outlier
# sections of one plan share the same sub-plan (and Spark reuses its shuffles).
QUARTILES = [0.25, 0.5, 0.75]


def fence_table(df: DataFrame, names: list[str], k: float = 1.5, approx: bool = False,
                accuracy: int = 10000) -> DataFrame:
    """``(col_idx, q1, q50, q3, iqr, lower, upper)`` for columns with values."""
    long, _ = numeric_long(df, names)
    probs = QUARTILES
    qnames = ["q1", "q50", "q3"]
    wide = pivot_quantiles(approx_quantiles(long, [COL_IDX], probs, accuracy), [COL_IDX], probs, qnames) \
        if approx else exact_quantiles_wide(long, [COL_IDX], probs, qnames)
    iqr = F.col("q3") - F.col("q1")
    return wide.select(COL_IDX, *qnames, iqr.alias("iqr"),
                       (F.col("q1") - F.lit(k) * iqr).alias("lower"),
                       (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def _fence_struct(fences: DataFrame, names: list[str], fields=("lower", "upper")):
    """One struct value holding every column's fences as l0, u0, l1, u1, ..."""
    aggs = []
    for i in range(len(names)):
        for f in fields:
            aggs.append(F.max(F.when(F.col(COL_IDX) == i, F.col(f))).alias(f"{f}{i}"))
    return fences.agg(F.struct(*aggs).alias("s")).scalar()


def iqr_bounds(df: DataFrame, cols=None, k: float = 1.5) -> DataFrame:
    """``(column, q1, q3, iqr, lower, upper)``; all null for a column with no values."""
    names = numeric_columns(df, cols)
    fences = fence_table(df, names, k)
    return names_frame(df.sparkSession, names).join(fences, COL_IDX, "left") \
        .select("column", "q1", "q3", "iqr", "lower", "upper")


def _outside_counts(df: DataFrame, names: list[str], fences: DataFrame) -> DataFrame:
    """``(col_idx, outlier_count, n_rows)``: values strictly outside each column's fences."""
    s = _fence_struct(fences, names)
    withf = df.select(*[present(df, n).cast("double").alias(f"v{i}") for i, n in enumerate(names)],
                      s.alias(_F))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i in range(len(names)):
        v = F.col(f"v{i}")
        out = (v < F.col(f"{_F}.lower{i}")) | (v > F.col(f"{_F}.upper{i}"))
        aggs.append(F.count_if(F.coalesce(out, F.lit(False))).alias(f"o{i}"))
    wide = withf.agg(*aggs)
    return wide.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(i).alias(COL_IDX), F.col(f"o{i}").alias("outlier_count"))
        for i in range(len(names))])))


def outlier_summary(df: DataFrame, cols=None, k: float = 1.5, places: int = 2) -> DataFrame:
    """``(column, outlier_count, outlier_pct, lower, upper)``, one row per numeric column.

    A value on a fence or a missing value is never an outlier; the share is of
    all rows.  Fences are unrounded.
    """
    names = numeric_columns(df, cols)
    if not names:
        return df.sparkSession.createDataFrame([], "column string, outlier_count long, outlier_pct double, lower double, upper double")
    fences = fence_table(df, names, k)
    counts = _outside_counts(df, names, fences)
    return names_frame(df.sparkSession, names).join(counts, COL_IDX) \
        .join(fences, COL_IDX, "left").select(
            "column", "outlier_count",
            round_half_even(pct(F.col("outlier_count"), F.col("_rows")), places).alias("outlier_pct"),
            "lower", "upper")


def outlier_summary_approx(df: DataFrame, cols=None, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """``(column, q1, q3, lower, upper, outlier_count, outlier_pct)`` from sketch quartiles.

    Counting is exact for the reported fences.
    """
    names = numeric_columns(df, cols)
    fences = fence_table(df, names, k, approx=True, accuracy=accuracy)
    counts = _outside_counts(df, names, fences)
    return names_frame(df.sparkSession, names).join(counts, COL_IDX) \
        .join(fences, COL_IDX, "left").select(
            "column", "q1", "q3", "lower", "upper", "outlier_count",
            round_half_even(pct(F.col("outlier_count"), F.col("_rows")), 2).alias("outlier_pct"))


def outlier_rows(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Every row whose value in ``column`` is present and strictly outside the fences."""
    fences = fence_table(df, [column], k)
    s = _fence_struct(fences, [column])
    v = present(df, column).cast("double")
    return df.select("*", s.alias(_F)).where(
        (v < F.col(f"{_F}.lower0")) | (v > F.col(f"{_F}.upper0"))).select(*[col(n) for n in df.columns])


def outlier_rows_by_column(df: DataFrame, cols=None, k: float = 1.5) -> DataFrame:
    """``(outlier_column, *row)``: each row once for every numeric column in which it lies outside the fences."""
    names = numeric_columns(df, cols)
    if not names:
        return df.select(F.lit("").alias("outlier_column"), *[col(n) for n in df.columns]).where(F.lit(False))
    withf = df.select("*", _fence_struct(fence_table(df, names, k), names).alias(_F))
    outside = []
    for i, n in enumerate(names):
        v = present(df, n).cast("double")
        outside.append(F.when((v < F.col(f"{_F}.lower{i}")) | (v > F.col(f"{_F}.upper{i}")), F.lit(n)))
    return withf.select(F.explode(F.array_compact(F.array(*outside))).alias("outlier_column"), *[col(n) for n in df.columns])


def box_stats(df: DataFrame, cols=None, k: float = 1.5) -> DataFrame:
    """``(column, whisker_low, q1, median, q3, whisker_high, n_outliers)`` per numeric column.

    Whiskers are the most extreme values inside the fences; ``n_outliers``
    counts values strictly outside.
    """
    names = numeric_columns(df, cols)
    if not names:
        return df.sparkSession.createDataFrame([], "column string, whisker_low double, q1 double, median double, q3 double, whisker_high double, n_outliers long")
    spark = df.sparkSession
    fences = fence_table(df, names, k)
    s = _fence_struct(fences, names)
    withf = df.select(*[present(df, n).cast("double").alias(f"v{i}") for i, n in enumerate(names)],
                      s.alias(_F))
    aggs = []
    for i in range(len(names)):
        v, lo, hi = F.col(f"v{i}"), F.col(f"{_F}.lower{i}"), F.col(f"{_F}.upper{i}")
        aggs += [F.min(F.when(v >= lo, v)).alias(f"wl{i}"), F.max(F.when(v <= hi, v)).alias(f"wh{i}"),
                 F.count_if(F.coalesce((v < lo) | (v > hi), F.lit(False))).alias(f"o{i}")]
    wide = withf.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias(COL_IDX), F.col(f"wl{i}").alias("whisker_low"),
                 F.col(f"wh{i}").alias("whisker_high"), F.col(f"o{i}").alias("n_outliers"))
        for i in range(len(names))])))
    return names_frame(spark, names).join(wide, COL_IDX).join(fences, COL_IDX, "left").select(
        "column", "whisker_low", "q1", F.col("q50").alias("median"), "q3", "whisker_high",
        "n_outliers")


def numeric_summary(df: DataFrame, cols=None, k: float = 1.5) -> DataFrame:
    """Everything the summary, box and outlier sections need, from one quantile run and one pass.

    ``(column, col_idx, n_rows, count, mean, std, min, max, q1, q50, q3, lower, upper,
    whisker_low, whisker_high, outlier_count)``, unrounded, one row per numeric column.
    """
    names = numeric_columns(df, cols)
    fences = fence_table(df, names, k)
    s = _fence_struct(fences, names)
    withf = df.select(*[present(df, n).cast("double").alias(f"v{i}") for i, n in enumerate(names)],
                      s.alias(_F))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i in range(len(names)):
        v, lo, hi = F.col(f"v{i}"), F.col(f"{_F}.lower{i}"), F.col(f"{_F}.upper{i}")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"),
                 F.min(F.when(v >= lo, v)).alias(f"wl{i}"), F.max(F.when(v <= hi, v)).alias(f"wh{i}"),
                 F.count_if(F.coalesce((v < lo) | (v > hi), F.lit(False))).alias(f"o{i}")]
    wide = withf.agg(*aggs).select("_rows", F.inline(F.array(*[
        F.struct(F.lit(i).alias(COL_IDX), F.col(f"n{i}").alias("count"), F.col(f"a{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"), F.col(f"mn{i}").alias("min"), F.col(f"mx{i}").alias("max"),
                 F.col(f"wl{i}").alias("whisker_low"), F.col(f"wh{i}").alias("whisker_high"),
                 F.col(f"o{i}").alias("outlier_count"))
        for i in range(len(names))])))
    return names_frame(df.sparkSession, names).join(wide, COL_IDX).join(fences, COL_IDX, "left").select(
        "column", COL_IDX, F.col("_rows").alias("n_rows"), "count", "mean", "std", "min", "max",
        "q1", "q50", "q3", "lower", "upper", "whisker_low", "whisker_high", "outlier_count")


def cleaned_outlier_summary(df: DataFrame, dedupe: bool = True, fill: str | None = "Median",
                            cols=None, k: float = 1.5, places: int = 2) -> DataFrame:
    """``outlier_summary`` of ``clean(df, dedupe, fill=fill)`` without writing the cleaned table.

    A filled column holds its present values plus one copy of the fill value
    per gap, so its quartiles, fences and outlier count all follow from the
    distinct-value weights of the (deduplicated) present values with the fill
    value's weight raised by the number of gaps.  One deduplication, one
    weight table, two quantile runs; the rows are never filled.
    """
    from sparkeda.operators.cleaning import drop_duplicates
    from sparkeda.operators.quantiles import (modes_from_weights, quantiles_from_weights,
                                              quantiles_wide_from_weights, value_weights)
    base = drop_duplicates(df) if dedupe else df
    names = numeric_columns(base, cols)
    spark = df.sparkSession
    long, _ = numeric_long(base, names)
    dv = value_weights(long, [COL_IDX])
    counts = base.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count(present(base, n)).alias(f"p{i}") for i, n in enumerate(names)])
    gaps = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(i).alias(COL_IDX), (F.col("_rows") - F.col(f"p{i}")).alias("gaps"))
        for i in range(len(names))])))
    method = None if fill is None or str(fill).lower() == "none" else str(fill).lower()
    if method == "median":
        fills = quantiles_from_weights(dv, [COL_IDX], [0.5]).select(COL_IDX, F.col("quantile").alias("fill"))
    elif method == "mean":
        fills = dv.groupBy(COL_IDX).agg((F.sum(F.col(VALUE) * F.col("w")) / F.sum("w")).alias("fill"))
    elif method == "mode":
        fills = modes_from_weights(dv, [COL_IDX]).select(COL_IDX, F.col("mode").alias("fill"))
    elif method is None:
        fills = None
    else:
        raise ValueError(f"unknown fill method {fill!r}; use Mean, Median, Mode or None")
    filled = dv
    if fills is not None:
        extra = fills.join(gaps, COL_IDX).where((F.col("gaps") > 0) & F.col("fill").isNotNull()) \
            .select(COL_IDX, F.col("fill").alias(VALUE), F.col("gaps").alias("w"))
        filled = dv.unionByName(extra)
    q = quantiles_wide_from_weights(filled, [COL_IDX], [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(COL_IDX, (F.col("q1") - F.lit(k) * iqr).alias("lower"),
                      (F.col("q3") + F.lit(k) * iqr).alias("upper"))
    outside = filled.join(F.broadcast(fences), COL_IDX).groupBy(COL_IDX).agg(F.sum(F.when(
        (F.col(VALUE) < F.col("lower")) | (F.col(VALUE) > F.col("upper")), F.col("w")).otherwise(0))
        .alias("_o"))
    n = F.coalesce(F.col("_o"), F.lit(0)).cast("long")
    return names_frame(spark, names).join(gaps, COL_IDX).join(fences, COL_IDX, "left") \
        .join(outside, COL_IDX, "left").select(
            "column", n.alias("outlier_count"),
            round_half_even(pct(n, F.col("_rows")), places).alias("outlier_pct"), "lower", "upper")
