"""Projections by column role."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkeda.functions.expressions import col
from sparkeda.functions.roles import categorical_columns, numeric_columns


def select_numeric(df: DataFrame) -> DataFrame:
    """The numeric columns in schema order, values unchanged (NaN kept)."""
    return df.select(*[col(n) for n in numeric_columns(df)])


def select_categorical(df: DataFrame) -> DataFrame:
    """The string columns in schema order, values unchanged."""
    return df.select(*[col(n) for n in categorical_columns(df)])
