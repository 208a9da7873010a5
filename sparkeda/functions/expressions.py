"""Scalar column expressions shared by the operators.

Everything here builds a JVM-side ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.roles import is_floating_type


def col(name: str) -> Column:
    """Column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN folded into null, so that one test finds every gap."""
    c = col(name)
    if is_floating_type(df.schema[name].dataType):
        return F.nanvl(c, F.lit(None).cast(df.schema[name].dataType))
    return c


def is_missing(df: DataFrame, name: str) -> Column:
    """True for null, and for NaN in a floating column."""
    c = col(name)
    if is_floating_type(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def pct(part: Column, total: Column) -> Column:
    """``part / total * 100``; null instead of an error when ``total`` is zero."""
    return F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)


def round_half_even(x: Column, places: int) -> Column:
    """Round by scaling and going half to even, as table displays do.

    ``rint(x * 10^d) / 10^d`` works on the binary value, so 0.125 becomes 0.12
    and 1.015 becomes 1.01 (``bround`` would give 1.02).
    """
    scale = float(10 ** places)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def magnitude(r: Column) -> Column:
    return F.abs(r)


def direction(r: Column) -> Column:
    """Sign label of a correlation: Positive when r > 0, else Negative."""
    return F.when(r > 0, F.lit("Positive")).otherwise(F.lit("Negative"))


def fmt(x: Column, places: int) -> Column:
    """Fixed decimals with thousands separators, for sentences."""
    return F.format_number(x, places)


def fixed_decimals(x: Column, places: int) -> Column:
    """Fixed decimals without separators, a leading minus when negative."""
    return F.format_string(f"%.{places}f", round_half_even(x, places))


# Python's str.strip() whitespace within ASCII: space, \t \n \v \f \r and \x1c-\x1f.
_ASCII_SPACE = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]"


def strip_ascii_space(s: Column) -> Column:
    return F.regexp_replace(s, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")


def ascii_only(s: Column) -> Column:
    """Remove every non-ASCII character (accents and emoji alike), then trim."""
    return strip_ascii_space(F.regexp_replace(s, "[^\\x00-\\x7F]+", ""))


def has_kind(kind_col: Column, kind: str) -> Column:
    return kind_col == F.lit(kind)


def split_heading(s: Column) -> Column:
    """Text before the first colon, trimmed; 'Observation' when there is none."""
    return F.when(F.instr(s, ":") > 0, strip_ascii_space(F.substring_index(s, ":", 1))) \
        .otherwise(F.lit("Observation"))


def split_text(s: Column) -> Column:
    """Text after the first colon, trimmed; the whole text when there is none."""
    pos = F.instr(s, ":")
    return F.when(pos > 0, strip_ascii_space(F.substr(s, pos + F.lit(1)))) \
        .otherwise(strip_ascii_space(s))


def generated_at() -> Column:
    """Report timestamp; the only clock reading in the library."""
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")


def row_key(df, names: list[str] | None = None) -> list[Column]:
    """Two 64-bit hashes ``k1`` and ``k2`` that are equal for equal rows, with NaN and null alike.

    Together they are 128 bits: among 10^13 unlike rows, two share a key with a
    probability of about 10^-13.  Hashes skip nulls, so their places are hashed too.
    """
    values = [present(df, n) for n in (df.columns if names is None else names)]
    gaps = F.concat(F.lit(""), *[F.when(v.isNull(), "1").otherwise("0") for v in values])
    return [F.xxhash64(gaps, *values).alias("k1"), F.xxhash64(F.lit(1), *reversed(values), gaps).alias("k2")]
