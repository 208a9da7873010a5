"""Long ("tidy") views of a wide table: one row per present cell.

Statistics that need ordered values (quantiles, modes, bins, densities) run
on these views, keyed by the column's 0-based index in the chosen column
list.  The index is an int rather than the name, so shuffles carry four bytes
per row and the name is attached only to the small final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expressions import col, present
from sparkeda.functions.roles import categorical_columns, numeric_columns

COL_IDX = "col_idx"
VALUE = "value"


def numeric_long(df: DataFrame, cols=None, finite: bool = False) -> tuple[DataFrame, list[str]]:
    """``(col_idx, value double)`` for every present numeric cell.

    NaN counts as missing.  With ``finite=True`` infinities are left out too,
    which is what bins and densities need.
    """
    names = numeric_columns(df, cols)
    if not names:
        empty = df.sparkSession.createDataFrame([], f"{COL_IDX} int, {VALUE} double")
        return empty, names
    cells = F.array(*[
        F.struct(F.lit(i).alias(COL_IDX), present(df, n).cast("double").alias(VALUE))
        for i, n in enumerate(names)
    ])
    long = df.select(F.inline(cells)).where(F.col(VALUE).isNotNull())
    if finite:
        long = long.where(F.abs(F.col(VALUE)) < F.lit(float("inf")))
    return long, names


def string_long(df: DataFrame, cols=None) -> tuple[DataFrame, list[str]]:
    """``(col_idx, value string)`` for every non-null categorical cell."""
    names = categorical_columns(df, cols)
    if not names:
        empty = df.sparkSession.createDataFrame([], f"{COL_IDX} int, {VALUE} string")
        return empty, names
    cells = F.array(*[
        F.struct(F.lit(i).alias(COL_IDX), col(n).cast("string").alias(VALUE))
        for i, n in enumerate(names)
    ])
    return df.select(F.inline(cells)).where(F.col(VALUE).isNotNull()), names


def names_frame(spark, names: list[str], name_col: str = "column") -> DataFrame:
    """Small ``(col_idx, column)`` frame listing every chosen column."""
    return spark.createDataFrame(list(enumerate(names)), f"{COL_IDX} int, {name_col} string")
