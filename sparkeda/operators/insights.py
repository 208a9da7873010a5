"""Rule-based insights: correlation trends and dominant categories.

An insight row is ``(seq, kind, column_1, column_2, value, direction, score,
message)``.  Kinds are ``Strong``, ``Moderate`` and ``Weak`` for a pair of
numeric columns (strict tests on the unrounded |r| against 0.7, 0.4 and
0.1), ``Category`` for a categorical column whose most frequent value covers
more than 40% of all rows (nulls count in the denominator), and ``None`` for
the single fallback row when nothing else applies.  ``seq`` numbers pairs in
(i, j) order first, then categories in column order.

The frames involved are bounded by the number of column pairs and columns,
so the final numbering runs in one small task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.functions.expressions import (ascii_only, direction, fixed_decimals, fmt, has_kind,
                                            magnitude, split_heading, split_text)
from sparkeda.operators.categories import top_values, value_count_long
from sparkeda.operators.correlation import defined_pairs

STRONG, MODERATE, WEAK = 0.7, 0.4, 0.1
DOMINANT_PCT = 40.0

INSIGHT_COLUMNS = ["seq", "kind", "column_1", "column_2", "value", "direction", "score", "message"]

# Card label per insight kind.
CARD_LABELS = {
    "Strong": "Strong Correlation",
    "Moderate": "Moderate Correlation",
    "Weak": "Weak Correlation",
    "Category": "Dominant Category",
    "None": "All Clear",
}

FALLBACK_MESSAGE = "No notable patterns found"

# Insight rows before numbering: (_sec, _a, _b) orders them.
ORDERED_INSIGHT_SCHEMA = ("_sec int, _a int, _b int, kind string, column_1 string, column_2 string, "
                          "value string, direction string, score double, message string")


def strength(r: Column, strong=STRONG, moderate=MODERATE, weak=WEAK) -> Column:
    """Kind of a correlation by strict tests on the unrounded magnitude; null below ``weak``."""
    a = magnitude(r)
    return F.when(a > strong, "Strong").when(a > moderate, "Moderate").when(a > weak, "Weak")


def correlation_message(kind: Column, c1: Column, c2: Column, dirn: Column, r: Column) -> Column:
    return F.concat(kind, F.lit(": '"), c1, F.lit("' and '"), c2, F.lit("' show a "),
                    F.lower(kind), F.lit(" "), F.lower(dirn), F.lit(" correlation ("),
                    fmt(r, 2), F.lit(")"))


def category_message(column: Column, value: Column, share: Column) -> Column:
    return F.concat(F.lit("Category: '"), value, F.lit("' makes up "), fmt(share, 1),
                    F.lit("% of '"), column, F.lit("'"))


def pair_insights_from(pairs: DataFrame, keys=(), strong=STRONG, moderate=MODERATE, weak=WEAK) -> DataFrame:
    """Classify ``(keys..., i, j, column_1, column_2, correlation)`` pairs.

    Returns ``(keys..., _sec, _a, _b, kind, column_1, column_2, value, direction, score, message)``
    where ``(_sec, _a, _b)`` orders the rows.
    """
    kind = strength(F.col("correlation"), strong, moderate, weak)
    dirn = direction(F.col("correlation"))
    out = pairs.select(*keys, "i", "j", "column_1", "column_2", "correlation", kind.alias("kind"),
                       dirn.alias("direction")).where(F.col("kind").isNotNull())
    return out.select(*keys, F.lit(0).alias("_sec"), F.col("i").alias("_a"), F.col("j").alias("_b"), "kind",
                      "column_1", "column_2", F.lit(None).cast("string").alias("value"), "direction",
                      F.col("correlation").alias("score"),
                      correlation_message(F.col("kind"), F.col("column_1"), F.col("column_2"),
                                          F.col("direction"), F.col("correlation")).alias("message"))


def category_insights_from(tops: DataFrame, keys=(), threshold=DOMINANT_PCT) -> DataFrame:
    """Flag ``(keys..., i, column_1, top_value, top_count, n_rows)`` tops above the threshold."""
    share = F.col("top_count").cast("double") / F.col("n_rows").cast("double") * F.lit(100.0)
    out = tops.select(*keys, "i", "column_1", "top_value", share.alias("score")) \
        .where(F.col("top_value").isNotNull() & (F.col("score") > F.lit(float(threshold))))
    return out.select(*keys, F.lit(1).alias("_sec"), F.col("i").alias("_a"), F.lit(0).alias("_b"),
                      F.lit("Category").alias("kind"), "column_1",
                      F.lit(None).cast("string").alias("column_2"), F.col("top_value").alias("value"),
                      F.lit(None).cast("string").alias("direction"), "score",
                      category_message(F.col("column_1"), F.col("top_value"), F.col("score")).alias("message"))


def number_insights(rows: DataFrame, keys=(), fallback: DataFrame | None = None) -> DataFrame:
    """Add ``seq`` per key and, when given, the fallback row for keys with no insight.

    ``fallback`` is a ``(keys...)`` frame of every key that should get a
    fallback row when it has no other row; with no keys it is any one-row frame.
    """
    keys = list(keys)
    if fallback is not None:
        base = fallback.join(rows.select(*keys).distinct(), keys, "left_anti") if keys else fallback
        fb = base.select(*keys, F.lit(2).alias("_sec"), F.lit(0).alias("_a"), F.lit(0).alias("_b"),
                         F.lit("None").alias("kind"), F.lit(None).cast("string").alias("column_1"),
                         F.lit(None).cast("string").alias("column_2"),
                         F.lit(None).cast("string").alias("value"),
                         F.lit(None).cast("string").alias("direction"),
                         F.lit(None).cast("double").alias("score"),
                         F.lit(FALLBACK_MESSAGE).alias("message"))
        rows = rows.unionByName(fb)
    order = Window.partitionBy(*keys).orderBy("_sec", "_a", "_b")
    out = rows.withColumn("seq", F.row_number().over(order).cast("int"))
    if fallback is not None and not keys:
        # One table: the fallback row survives only when no other row exists.
        real = F.sum(F.when(F.col("_sec") < 2, 1).otherwise(0)).over(Window.partitionBy())
        out = out.withColumn("_real", real).where((F.col("_sec") < 2) | (F.col("_real") == 0))
    return out.select(*keys, *INSIGHT_COLUMNS)


def _pairs_named(df: DataFrame) -> DataFrame:
    pairs, names = defined_pairs(df)
    spark = df.sparkSession
    a = spark.createDataFrame(list(enumerate(names)), "i int, column_1 string")
    b = spark.createDataFrame(list(enumerate(names)), "j int, column_2 string")
    return pairs.join(F.broadcast(a), "i").join(F.broadcast(b), "j")


def _tops_named(df: DataFrame) -> DataFrame:
    counts, names = value_count_long(df)
    spark = df.sparkSession
    tops = top_values(counts, ["col_idx"]).withColumnRenamed("col_idx", "i")
    cols = spark.createDataFrame(list(enumerate(names)), "i int, column_1 string")
    n_rows = df.agg(F.count(F.lit(1)).alias("n_rows")).scalar()
    return tops.join(F.broadcast(cols), "i").withColumn("n_rows", n_rows)


def correlation_insights(df: DataFrame) -> DataFrame:
    """Pair insights only, numbered from 1 in (i, j) order; no fallback row."""
    return number_insights(pair_insights_from(_pairs_named(df))).drop("message")


def dominant_categories(df: DataFrame, threshold: float = DOMINANT_PCT) -> DataFrame:
    """Category insights only, numbered from 1 in column order; no fallback row."""
    return number_insights(category_insights_from(_tops_named(df), threshold=threshold)).drop("message")


def insights(df: DataFrame) -> DataFrame:
    """The full insight list with messages: pairs, then categories, or one fallback row."""
    rows = pair_insights_from(_pairs_named(df)).unionByName(category_insights_from(_tops_named(df)))
    one = df.sparkSession.range(1).select()
    return number_insights(rows, fallback=one)


def insight_counts(ins: DataFrame) -> DataFrame:
    """``(total, strong, moderate, weak, category, none)`` counts, zeros included."""
    def n(kind):
        return F.count_if(F.col("kind") == kind).cast("long")
    return ins.agg(F.count(F.lit(1)).cast("long").alias("total"), n("Strong").alias("strong"),
                   n("Moderate").alias("moderate"), n("Weak").alias("weak"),
                   n("Category").alias("category"), n("None").alias("none"))


def filter_insights(ins: DataFrame, kind: str = "All") -> DataFrame:
    """Keep one kind (``All`` keeps everything); ``seq`` keeps the full list's numbering."""
    return ins if kind == "All" else ins.where(has_kind(F.col("kind"), kind))


def insight_cards(ins: DataFrame) -> DataFrame:
    """``(seq, label, description, score_text)`` for display cards."""
    label = F.create_map(*[x for k, v in CARD_LABELS.items() for x in (F.lit(k), F.lit(v))])[F.col("kind")]
    pair = F.col("column_1").isNotNull() & F.col("column_2").isNotNull()
    desc = F.when(pair, F.concat(F.lit("'"), F.col("column_1"), F.lit("' and '"), F.col("column_2"),
                                 F.lit("' have a "), F.lower("kind"), F.lit(" "), F.lower("direction"),
                                 F.lit(" trend")))
    desc = desc.when(F.col("kind") == "Category",
                     F.concat(F.lit("In '"), F.col("column_1"), F.lit("', '"), F.col("value"),
                              F.lit("' covers "), fmt(F.col("score"), 1), F.lit("% of the rows")))
    desc = desc.otherwise(F.lit(FALLBACK_MESSAGE))
    score_text = F.when(pair, fixed_decimals(F.col("score"), 2))
    return ins.select("seq", label.alias("label"), desc.alias("description"), score_text.alias("score_text"))


def report_findings(ins: DataFrame) -> DataFrame:
    """``(seq, heading, text)``: messages stripped to ASCII and split at the first colon."""
    clean = ascii_only(F.col("message"))
    kept = ins.select("seq", clean.alias("_m")).where(F.length("_m") > 0)
    return kept.select("seq", split_heading(F.col("_m")).alias("heading"),
                       split_text(F.col("_m")).alias("text"))
