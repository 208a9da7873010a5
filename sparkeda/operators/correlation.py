"""Pairwise Pearson correlation.

Each pair is computed over the rows where both values are present, from the
co-moments of all columns (``moments``): ``sxy / sqrt(sxx * syy)``, or null,
not an error, when fewer than two rows remain or either side is constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.functions.expressions import present
from sparkeda.functions.roles import numeric_columns
from sparkeda.operators.moments import correlation_of_moments, merged_moments, pair_moments

PAIR_SCHEMA = "i int, j int, correlation double"


def coefficient(sxy, sxx, syy):
    """Pearson's r; null, never NaN, where it is undefined or a value is infinite."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(~F.isnan(r), r)


def pair_correlations(df: DataFrame, names: list[str]) -> DataFrame:
    """``(i, j, correlation)`` for every pair ``i < j`` (null when undefined)."""
    spark = df.sparkSession
    k = len(names)
    if k < 2:
        return spark.createDataFrame([], PAIR_SCHEMA)
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    found = merged_moments(pair_moments(df, names)).select("i", "j", correlation_of_moments().alias("correlation"))
    every = spark.createDataFrame(pairs, "i int, j int")
    return every.join(F.broadcast(found), ["i", "j"], "left")


def _variances(df: DataFrame, names: list[str]) -> DataFrame:
    """``(i, has_var)``: whether each column has two or more distinct present values."""
    wide = df.agg(*[F.var_samp(present(df, n).cast("double")).alias(f"v{i}") for i, n in enumerate(names)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), (F.coalesce(F.col(f"v{i}"), F.lit(0.0)) > 0).alias("has_var"))
        for i in range(len(names))])))


def _names(df: DataFrame, names: list[str], left: str, right: str) -> tuple[DataFrame, DataFrame]:
    spark = df.sparkSession
    a = spark.createDataFrame(list(enumerate(names)), f"i int, {left} string")
    b = spark.createDataFrame(list(enumerate(names)), f"j int, {right} string")
    return a, b


def correlation_matrix(df: DataFrame, cols=None) -> DataFrame:
    """``(feature_1, feature_2, correlation)`` for all ordered pairs, diagonal included."""
    names = numeric_columns(df, cols)
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame([], "feature_1 string, feature_2 string, correlation double")
    pairs = pair_correlations(df, names)
    mirrored = pairs.unionByName(pairs.select(F.col("j").alias("i"), F.col("i").alias("j"), "correlation"))
    diag = _variances(df, names).select("i", F.col("i").alias("j"),
                                        F.when(F.col("has_var"), F.lit(1.0)).alias("correlation"))
    a, b = _names(df, names, "feature_1", "feature_2")
    return mirrored.unionByName(diag).join(F.broadcast(a), "i").join(F.broadcast(b), "j") \
        .select("feature_1", "feature_2", "correlation")


def defined_pairs(df: DataFrame, cols=None) -> tuple[DataFrame, list[str]]:
    """``(i, j, correlation, abs_correlation)`` for pairs with a defined coefficient."""
    names = numeric_columns(df, cols)
    pairs = pair_correlations(df, names).where(F.col("correlation").isNotNull())
    return pairs.withColumn("abs_correlation", F.abs("correlation")), names


def correlation_pairs(df: DataFrame, cols=None) -> DataFrame:
    """``(feature_1, feature_2, correlation, abs_correlation)``, each pair once, i < j."""
    pairs, names = defined_pairs(df, cols)
    a, b = _names(df, names, "feature_1", "feature_2")
    return pairs.join(F.broadcast(a), "i").join(F.broadcast(b), "j") \
        .select("feature_1", "feature_2", "correlation", "abs_correlation")


def top_correlations(df: DataFrame, cols=None, k: int = 10, places: int = 3) -> DataFrame:
    """``(rank, feature_1, feature_2, correlation)``: the ``k`` pairs with the largest |r|.

    Ranked on unrounded |r|, ties by the pair's schema positions; the signed
    coefficient is shown rounded half to even.
    """
    from sparkeda.functions.expressions import round_half_even
    pairs, names = defined_pairs(df, cols)
    keys = [F.col("abs_correlation").desc(), F.col("i"), F.col("j")]
    top = pairs.orderBy(*keys).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*keys)))
    a, b = _names(df, names, "feature_1", "feature_2")
    return top.join(F.broadcast(a), "i").join(F.broadcast(b), "j").select(
        F.col("rank").cast("int").alias("rank"), "feature_1", "feature_2",
        round_half_even(F.col("correlation"), places).alias("correlation"))
