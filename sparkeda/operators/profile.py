"""Table profile: shape, quality headline counts, per-column profile, summary.

Each operator is one wide aggregate over the table (every column's counters
in a single pass), reshaped into rows afterwards.  ``describe`` adds the exact
quartiles from the distributed quantile kernel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkeda.functions.expressions import is_missing, pct, present, round_half_even, row_key
from sparkeda.functions.roles import categorical_columns, numeric_columns
from sparkeda.operators.cleaning import _check_groupable, _positional
from sparkeda.operators.long_form import COL_IDX, names_frame, numeric_long
from sparkeda.operators.quantiles import exact_quantiles_wide, pivot_quantiles


def overview(df: DataFrame) -> DataFrame:
    """``(n_rows, n_columns, n_numeric, n_categorical)``; roles come from the schema."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.lit(len(numeric_columns(df))).cast("int").alias("n_numeric"),
        F.lit(len(categorical_columns(df))).cast("int").alias("n_categorical"),
    )


def quality_summary(df: DataFrame) -> DataFrame:
    """``(n_rows, n_columns, missing_cells, duplicate_rows)``.

    Rows are grouped by a 128-bit key of their whole content (NaN folded into
    null, so missing equals missing; see ``row_key``), so only keys and counts are
    shuffled, however wide the rows are.  Arrays and structs are compared whole,
    because hashes skip the nulls inside them.  The grouping is map-side combined,
    so heavily repeated rows cost one entry per task.  ``duplicate_rows`` is rows
    minus groups.
    """
    _check_groupable(df)
    pos = _positional(df)
    nested = [f.name for f in pos.schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType))]
    row_missing = sum((is_missing(pos, n).cast("long") for n in pos.columns), F.lit(0).cast("long"))
    grouped = pos.select(*row_key(pos, [n for n in pos.columns if n not in nested]), *nested,
                         row_missing.alias("_missing")) \
        .groupBy("k1", "k2", *nested).agg(F.count(F.lit(1)).alias("_n"), F.sum("_missing").alias("_missing"))
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("long").alias("missing_cells"),
        F.count(F.lit(1)).alias("_groups"),
    ).select("n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"),
             "missing_cells", (F.col("n_rows") - F.col("_groups")).alias("duplicate_rows"))


def _present_counts(df: DataFrame) -> DataFrame:
    """One row: total rows and the present count of every column."""
    return df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(present(df, n)).alias(f"p{i}") for i, n in enumerate(df.columns)])


def column_profile(df: DataFrame) -> DataFrame:
    """``(column, data_type, non_null, null_pct)``, one row per column."""
    counts = _present_counts(df)
    rows = F.array(*[
        F.struct(F.lit(n).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"p{i}").alias("non_null"))
        for i, (n, f) in enumerate(zip(df.columns, df.schema.fields))
    ])
    return counts.select("_rows", F.inline(rows)).select(
        "column", "data_type", "non_null",
        round_half_even(pct(F.col("_rows") - F.col("non_null"), F.col("_rows")), 2).alias("null_pct"))


def missing_summary(df: DataFrame) -> DataFrame:
    """``(column, missing_count, missing_pct)`` for the columns that have gaps."""
    counts = _present_counts(df)
    rows = F.array(*[
        F.struct(F.lit(n).alias("column"), (F.col("_rows") - F.col(f"p{i}")).alias("missing_count"))
        for i, n in enumerate(df.columns)
    ])
    return counts.select("_rows", F.inline(rows)).where(F.col("missing_count") > 0).select(
        "column", "missing_count",
        round_half_even(pct(F.col("missing_count"), F.col("_rows")), 2).alias("missing_pct"))


def moments(df: DataFrame, names: list[str]) -> DataFrame:
    """``(col_idx, count, mean, std, min, max)`` from one wide aggregate."""
    aggs = []
    for i, n in enumerate(names):
        v = present(df, n).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias(COL_IDX), F.col(f"n{i}").alias("count"), F.col(f"a{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i in range(len(names))])))


def describe(df: DataFrame, cols=None, places: int | None = 2) -> DataFrame:
    """``(column, count, mean, std, min, q25, q50, q75, max)`` per numeric column."""
    names = numeric_columns(df, cols)
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame([], "column string, count long, mean double, std double, "
                                         "min double, q25 double, q50 double, q75 double, max double")
    long, _ = numeric_long(df, names)
    probs, qnames = [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    q = exact_quantiles_wide(long, [COL_IDX], probs, qnames)
    out = names_frame(spark, names).join(moments(df, names), COL_IDX).join(q, COL_IDX, "left")

    def r(c):
        return round_half_even(F.col(c), places).alias(c) if places is not None else F.col(c)

    return out.select("column", "count", r("mean"), r("std"), r("min"), r("q25"), r("q50"),
                      r("q75"), r("max"))


def describe_approx(df: DataFrame, cols=None, accuracy: int = 10000) -> DataFrame:
    """``describe`` with sketch quartiles; count, mean, std, min and max stay exact, unrounded."""
    from sparkeda.operators.quantiles import approx_quantiles
    names = numeric_columns(df, cols)
    spark = df.sparkSession
    long, _ = numeric_long(df, names)
    probs, qnames = [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    q = pivot_quantiles(approx_quantiles(long, [COL_IDX], probs, accuracy), [COL_IDX], probs, qnames)
    return names_frame(spark, names).join(moments(df, names), COL_IDX).join(q, COL_IDX, "left") \
        .select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
