"""Cleaning: deduplicate, drop incomplete rows, fill numeric gaps.

Fill values are column statistics computed once and applied to every row
through a scalar subquery, which Spark runs before the row pass and hands to
each task as a constant; no join, no broadcast of data.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkeda.functions.expressions import col, is_missing, present
from sparkeda.functions.roles import is_floating_type, is_integral_type, numeric_columns
from sparkeda.operators.long_form import COL_IDX, VALUE
from sparkeda.operators.quantiles import exact_quantiles_wide, modes

_FILL = "__sparkeda_fill"


def _positional(df: DataFrame) -> DataFrame:
    """Rename columns to c0, c1, ... so arbitrary names cannot break resolution."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def _check_groupable(df: DataFrame) -> None:
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            raise TypeError(f"column {f.name!r} is a map; whole-row comparison is not defined for maps")


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of each whole row; missing equals missing, strings compare exactly.

    Floating columns are compared with NaN folded into null, while the kept
    row keeps its own values.
    """
    _check_groupable(df)
    names = df.columns
    pos = _positional(df)
    floats = [f"c{i}" for i, f in enumerate(df.schema.fields) if is_floating_type(f.dataType)]
    if not floats:
        return pos.dropDuplicates().toDF(*names)
    keys = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in floats}
    keyed = pos.select("*", *[k.alias(f"k_{c}") for c, k in keys.items()])
    subset = [c for c in pos.columns if c not in keys] + [f"k_{c}" for c in floats]
    return keyed.dropDuplicates(subset).select(*pos.columns).toDF(*names)


def drop_missing(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in a floating column."""
    return _complete_rows(df)


def _complete_rows(df: DataFrame) -> DataFrame:
    if not df.columns:
        return df
    complete = None
    for n in df.columns:
        c = ~is_missing(df, n)
        complete = c if complete is None else complete & c
    return df.where(complete)


def _apply_fills(df: DataFrame, names: list[str], fill_struct: Column, to_double: bool) -> DataFrame:
    """Replace gaps of ``names`` with the fields f0, f1, ... of a one-value struct."""
    idx = {n: i for i, n in enumerate(names)}
    withfill = df.select("*", fill_struct.alias(_FILL))
    out = []
    for n in df.columns:
        if n in idx:
            base = present(df, n)
            base = base.cast("double") if to_double else base
            out.append(F.coalesce(base, F.col(f"{_FILL}.f{idx[n]}")).alias(n))
        else:
            out.append(col(n))
    return withfill.select(*out)


def mean_values(df: DataFrame, names: list[str]) -> DataFrame:
    """One row, one struct ``fill`` with the mean of each named column as f0, f1, ..."""
    return df.agg(F.struct(*[F.avg(present(df, n)).alias(f"f{i}")
                             for i, n in enumerate(names)]).alias("fill"))


def median_values(df: DataFrame, names: list[str]) -> DataFrame:
    """One row, one struct ``fill`` with the exact median of each named column."""
    from sparkeda.operators.long_form import numeric_long
    long, _ = numeric_long(df, names)
    q = exact_quantiles_wide(long, [COL_IDX], [0.5], ["median"])
    return q.agg(F.struct(*[F.max(F.when(F.col(COL_IDX) == i, F.col("median"))).alias(f"f{i}")
                            for i in range(len(names))]).alias("fill"))


def mode_values(df: DataFrame, names: list[str]) -> DataFrame:
    """One row, one struct ``fill`` with the most frequent value of each column.

    Ties go to the smallest value.  Integer columns are ranked as integers and
    the others as doubles, so each field keeps its column's type.
    """
    def kind(n):
        return "long" if is_integral_type(df.schema[n].dataType) else "double"

    frames = []
    for dtype, other in (("long", "double"), ("double", "long")):
        group = [(i, n) for i, n in enumerate(names) if kind(n) == dtype]
        if not group:
            continue
        cells = F.array(*[F.struct(F.lit(i).alias(COL_IDX), present(df, n).cast(dtype).alias(VALUE))
                          for i, n in group])
        long = df.select(F.inline(cells)).where(F.col(VALUE).isNotNull())
        frames.append(modes(long, [COL_IDX]).select(
            COL_IDX, F.col("mode").alias(f"mode_{dtype}"), F.lit(None).cast(other).alias(f"mode_{other}")))
    both = frames[0]
    for f in frames[1:]:
        both = both.unionByName(f)
    return both.agg(F.struct(*[F.max(F.when(F.col(COL_IDX) == i, F.col(f"mode_{kind(n)}"))).alias(f"f{i}")
                               for i, n in enumerate(names)]).alias("fill"))


def fill_mean(df: DataFrame, cols=None) -> DataFrame:
    """Fill each numeric column's gaps with its mean; the columns become double."""
    names = numeric_columns(df, cols)
    if not names:
        return df
    return _apply_fills(df, names, mean_values(df, names).scalar(), to_double=True)


def fill_median(df: DataFrame, cols=None) -> DataFrame:
    """Fill each numeric column's gaps with its exact median; the columns become double."""
    names = numeric_columns(df, cols)
    if not names:
        return df
    return _apply_fills(df, names, median_values(df, names).scalar(), to_double=True)


def fill_mode(df: DataFrame, cols=None) -> DataFrame:
    """Fill each numeric column's gaps with its most frequent value, keeping its type."""
    names = numeric_columns(df, cols)
    if not names:
        return df
    fills = mode_values(df, names).scalar()
    idx = {n: i for i, n in enumerate(names)}
    withfill = df.select("*", fills.alias(_FILL))
    out = []
    for n in df.columns:
        if n in idx:
            dt = df.schema[n].dataType
            out.append(F.coalesce(present(df, n), F.col(f"{_FILL}.f{idx[n]}").cast(dt)).alias(n))
        else:
            out.append(col(n))
    return withfill.select(*out)


FILLERS = {"mean": fill_mean, "median": fill_median, "mode": fill_mode}


def clean(df: DataFrame, dedupe: bool = False, drop_missing: bool = False,
          fill: str | None = None) -> DataFrame:
    """The cleaning step: dedupe first, then drop incomplete rows or fill gaps.

    ``fill`` is ``Mean``, ``Median``, ``Mode`` or ``None``.  Dropping wins when
    both a drop and a fill are requested; a warning says so.  Fill statistics
    come from the deduplicated rows.
    """
    method = None if fill is None or str(fill).lower() == "none" else str(fill).lower()
    if method is not None and method not in FILLERS:
        raise ValueError(f"unknown fill method {fill!r}; use Mean, Median, Mode or None")
    out = drop_duplicates(df) if dedupe else df
    if drop_missing:
        if method is not None:
            warnings.warn("drop_missing and a fill are both set: rows with gaps are dropped "
                          "and the fill has nothing left to do", UserWarning, stacklevel=2)
        return _complete_rows(out)
    if method is not None:
        return FILLERS[method](out)
    return out


def fill_value_table(df: DataFrame, cols=None) -> DataFrame:
    """Per numeric column: missing cells and the mean, median and mode a fill would write."""
    from sparkeda.operators.long_form import numeric_long, names_frame
    names = numeric_columns(df, cols)
    if not names:
        return df.sparkSession.createDataFrame([], "column string, missing_count long, mean_fill double, median_fill double, mode_fill double")
    spark = df.sparkSession
    missing = df.agg(*[F.count_if(is_missing(df, n)).alias(f"m{i}") for i, n in enumerate(names)],
                     *[F.avg(present(df, n)).alias(f"a{i}") for i, n in enumerate(names)])
    wide = missing.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias(COL_IDX), F.col(f"m{i}").alias("missing_count"),
                 F.col(f"a{i}").alias("mean_fill")) for i in range(len(names))])))
    from sparkeda.operators.quantiles import modes_from_weights, quantiles_wide_from_weights, value_weights
    long, _ = numeric_long(df, names)
    dv = value_weights(long, [COL_IDX])
    med = quantiles_wide_from_weights(dv, [COL_IDX], [0.5], ["median_fill"])
    mod = modes_from_weights(dv, [COL_IDX]).select(COL_IDX, F.col("mode").alias("mode_fill"))
    return names_frame(spark, names).join(wide, COL_IDX).join(med, COL_IDX, "left") \
        .join(mod, COL_IDX, "left") \
        .select("column", "missing_count", "mean_fill", "median_fill", "mode_fill")
