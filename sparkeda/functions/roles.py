"""Column roles decided from the schema alone.

A column is *numeric* when its type is an integer, floating or decimal type,
and *categorical* when it is a string.  Booleans, timestamps, arrays and the
rest have no role: they still count in row counts, null counts and
deduplication, but no statistic is computed on them.  Numeric ids are
numeric like any other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_integral_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.IntegralType)


def is_floating_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_categorical_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def numeric_columns(df: DataFrame, cols=None) -> list[str]:
    """Numeric column names in schema order (optionally restricted to ``cols``)."""
    wanted = None if cols is None else set(cols)
    return [f.name for f in df.schema.fields
            if is_numeric_type(f.dataType) and (wanted is None or f.name in wanted)]


def categorical_columns(df: DataFrame, cols=None) -> list[str]:
    """String column names in schema order (optionally restricted to ``cols``)."""
    wanted = None if cols is None else set(cols)
    return [f.name for f in df.schema.fields
            if is_categorical_type(f.dataType) and (wanted is None or f.name in wanted)]
