"""The table operators for many small tables at once.

Each input is a keyed view: rows ``(upload_id, rec_no, vals, types)`` where
``vals`` holds one canonical text per column, or cells
``(upload_id, position, value)``.  Every statistic groups by the key
``(upload_id, position)``, so thousands of uploaded files are analysed by the
same few shuffles as one table, and no file's data meets another's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expressions import pct, round_half_even
from sparkeda.operators.categories import ranked, top_values
from sparkeda.operators.correlation import coefficient
from sparkeda.operators.quantiles import exact_quantiles_wide, value_weights

KEYS = ["upload_id", "position"]
NUMERIC_TYPES = ("long", "double")


def _cells(rows: DataFrame, types) -> DataFrame:
    z = rows.select("upload_id", F.inline(F.arrays_zip(
        F.sequence(F.lit(1), F.size("vals")).alias("position"), F.col("vals").alias("v"),
        F.col("types").alias("t"))))
    return z.where(F.col("t").isin(*types)).select(
        "upload_id", F.col("position").cast("int").alias("position"), "v")


def numeric_cells(rows: DataFrame) -> DataFrame:
    """``(upload_id, position, value double)`` for present cells of numeric columns."""
    return _cells(rows, NUMERIC_TYPES).where(F.col("v").isNotNull()) \
        .select(*KEYS, F.col("v").cast("double").alias("value"))


def string_cells(rows: DataFrame) -> DataFrame:
    """``(upload_id, position, value)`` for present cells of string columns."""
    return _cells(rows, ("string",)).where(F.col("v").isNotNull()) \
        .select(*KEYS, F.col("v").alias("value"))


def has_gap(vals: Column) -> Column:
    """True when any cell of the row array is missing."""
    return F.exists(vals, lambda x: x.isNull())


def _number_text(value: Column, kind: Column) -> Column:
    """Text of a fill value; whole numbers in integer columns have no fraction."""
    whole = (kind == "long") & (value == F.floor(value)) & (F.abs(value) < F.lit(2.0 ** 63))
    return F.when(whole, value.try_cast("bigint").cast("string")).otherwise(value.cast("string"))


def _most_frequent(rows: DataFrame) -> DataFrame:
    """``(upload_id, position, number, text)``: each numeric column's most frequent value, ties to the smallest.

    Integers are counted and compared as integers, so those above 2^53 stay exact.
    """
    counts = _cells(rows, NUMERIC_TYPES).where(F.col("v").isNotNull()).groupBy(*KEYS, "v").agg(F.count("*").alias("n"))
    number = F.col("v").cast("double")
    best = F.min(F.struct(-F.col("n"), number, F.col("v").try_cast("bigint"), F.col("v").alias("text")))
    return counts.groupBy(*KEYS).agg(best.alias("_b")).select(*KEYS, F.lit(None).cast("double").alias("number"), "_b.text")


def clean_rows(rows: DataFrame, options: DataFrame) -> DataFrame:
    """Apply each upload's own options: dedupe, then drop rows with gaps or fill them.

    ``options`` is ``(upload_id, remove_duplicates, drop_missing, fill_method)``.
    Dropping wins over a fill.  Fill values (mean, median with the middle two
    averaged, or most frequent with ties to the smallest) come from the
    present values after deduplication; a column with none stays missing.
    One ``dropDuplicates`` serves every upload: rows of uploads that keep
    repeats carry their record number in the key, so none of them collapse.
    """
    r = rows.join(options, "upload_id")
    rec_key = F.when(F.col("remove_duplicates"), F.lit(-1)).otherwise(F.col("rec_no"))
    deduped = r.withColumn("_rk", rec_key).dropDuplicates(["upload_id", "vals", "_rk"]).drop("_rk")
    kept = deduped.where(~F.col("drop_missing") | ~has_gap(F.col("vals")))
    method = F.when(~F.col("drop_missing"), F.col("fill_method"))
    kept = kept.withColumn("_method", method)
    using = lambda method: kept.where(F.col("_method") == method)
    means = value_weights(numeric_cells(using("Mean")), KEYS).groupBy(*KEYS).agg(
        (F.sum(F.col("value") * F.col("w")) / F.sum("w")).alias("number"))
    medians = exact_quantiles_wide(numeric_cells(using("Median")), KEYS, [0.5], ["number"])
    text = F.lit(None).cast("string").alias("text")
    fills = means.select(*KEYS, "number", text).union(medians.select(*KEYS, "number", text)).union(_most_frequent(using("Mode")))
    fills = fills.groupBy("upload_id").agg(F.map_from_entries(F.collect_list(
        F.struct("position", F.struct("number", "text")))).alias("_fills"))

    def fill(i: Column) -> Column:
        own = F.try_element_at(F.col("_fills"), i + 1)
        return F.coalesce(own["text"], _number_text(own["number"], F.element_at("types", i + 1)))

    filled = kept.join(fills, "upload_id", "left").withColumn("vals", F.transform("vals", lambda v, i: F.coalesce(v, fill(i))))
    return filled.select("upload_id", "rec_no", "vals", "types")


def column_frame(types: DataFrame, kinds) -> DataFrame:
    """``(upload_id, position)`` of the columns whose inferred type is in ``kinds``."""
    return types.where(F.col("inferred_type").isin(*kinds)).select(*KEYS)


def row_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"))


def describe(cells: DataFrame, num_cols: DataFrame) -> DataFrame:
    """``(upload_id, position, count, mean, std, min, q25, q50, q75, max)``, 2 places."""
    m = cells.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
                                 F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                                 F.max("value").alias("max"))
    q = exact_quantiles_wide(cells, KEYS, [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    out = num_cols.join(m, KEYS, "left").join(q, KEYS, "left")
    r = [round_half_even(F.col(c), 2).alias(c) for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]]
    return out.select(*KEYS, F.coalesce("count", F.lit(0)).cast("long").alias("count"), *r) \
        .select(*KEYS, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def fences(cells: DataFrame, k: float = 1.5) -> DataFrame:
    q = exact_quantiles_wide(cells, KEYS, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(*KEYS, "q1", "median", "q3", (F.col("q1") - F.lit(k) * iqr).alias("lower"),
                    (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def outlier_summary(cells: DataFrame, num_cols: DataFrame, rows: DataFrame, k: float = 1.5) -> DataFrame:
    """``(upload_id, position, outlier_count, outlier_pct, lower, upper)``."""
    f = fences(cells, k)
    counts = cells.join(f, KEYS).groupBy(*KEYS).agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("o"))
    out = num_cols.join(f, KEYS, "left").join(counts, KEYS, "left").join(row_counts(rows), "upload_id", "left")
    n = F.coalesce("o", F.lit(0)).cast("long")
    return out.select(*KEYS, n.alias("outlier_count"),
                      round_half_even(pct(n, F.col("n_rows")), 2).alias("outlier_pct"), "lower", "upper")


def box_stats(cells: DataFrame, num_cols: DataFrame, k: float = 1.5) -> DataFrame:
    """``(upload_id, position, whisker_low, q1, median, q3, whisker_high, n_outliers)``, all null without values."""
    f = fences(cells, k)
    w = cells.join(f, KEYS).groupBy(*KEYS).agg(
        F.min(F.when(F.col("value") >= F.col("lower"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("upper"), F.col("value"))).alias("whisker_high"),
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("n_outliers"))
    return num_cols.join(f, KEYS, "left").join(w, KEYS, "left").select(
        *KEYS, "whisker_low", "q1", "median", "q3", "whisker_high",
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"))


def value_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*KEYS, "value").agg(F.count(F.lit(1)).alias("count"))


def category_summary(cells: DataFrame, str_cols: DataFrame) -> DataFrame:
    """``(upload_id, position, n_unique, top_value, top_count)``."""
    tops = top_values(value_counts(cells), KEYS)
    return str_cols.join(tops, KEYS, "left").select(
        *KEYS, F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"), "top_value", "top_count")


def top_categories(cells: DataFrame, k: int = 20) -> DataFrame:
    """``(upload_id, position, rank, value, count)`` for ranks 1..k."""
    return ranked(value_counts(cells), KEYS, k).select(*KEYS, F.col("rank").cast("int").alias("rank"),
                                                       "value", "count")


def missing_counts(rows: DataFrame) -> DataFrame:
    """``(upload_id, position, missing_count, n_rows)`` for every column."""
    cells = rows.select("upload_id", F.posexplode("vals").alias("pos0", "v"))
    return cells.groupBy("upload_id", (F.col("pos0") + 1).cast("int").alias("position")).agg(
        F.count_if(F.col("v").isNull()).alias("missing_count"), F.count(F.lit(1)).alias("n_rows"))


def pair_correlations(rows: DataFrame) -> DataFrame:
    """``(upload_id, position_1, position_2, correlation)`` for numeric pairs, null when undefined.

    Each row is exploded into its numeric column pairs with both values
    present; the co-moments are then grouped by upload and pair.
    """
    numeric_pos = F.filter(F.sequence(F.lit(1), F.size("vals")),
                           lambda p: F.element_at("types", p).isin(*NUMERIC_TYPES))
    r = rows.select("upload_id", "vals", numeric_pos.alias("_np"))
    pairs = F.flatten(F.transform("_np", lambda a: F.transform(
        F.filter("_np", lambda b: b > a),
        lambda b: F.struct(a.alias("position_1"), b.alias("position_2"),
                           F.element_at("vals", a).cast("double").alias("x"),
                           F.element_at("vals", b).cast("double").alias("y")))))
    exploded = r.select("upload_id", F.inline(pairs)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = exploded.groupBy("upload_id", "position_1", "position_2").agg(
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    return g.select("upload_id", F.col("position_1").cast("int").alias("position_1"),
                    F.col("position_2").cast("int").alias("position_2"),
                    coefficient(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("correlation"))


def insights(rows: DataFrame, types: DataFrame, readable: DataFrame) -> DataFrame:
    """``(upload_id, seq, kind, column_1, column_2, value, direction, score)`` per upload."""
    from sparkeda.operators import insights as ins
    names = types.select(*KEYS, "column_name")
    pairs = pair_correlations(rows).where(F.col("correlation").isNotNull())
    n1 = names.select("upload_id", F.col("position").alias("position_1"), F.col("column_name").alias("column_1"))
    n2 = names.select("upload_id", F.col("position").alias("position_2"), F.col("column_name").alias("column_2"))
    named = pairs.join(n1, ["upload_id", "position_1"]).join(n2, ["upload_id", "position_2"]) \
        .select("upload_id", F.col("position_1").alias("i"), F.col("position_2").alias("j"),
                "column_1", "column_2", "correlation")
    pair_rows = ins.pair_insights_from(named, keys=["upload_id"])
    tops = top_values(value_counts(string_cells(rows)), KEYS).join(names, KEYS) \
        .join(row_counts(rows), "upload_id") \
        .select("upload_id", F.col("position").alias("i"), F.col("column_name").alias("column_1"),
                "top_value", "top_count", "n_rows")
    cat_rows = ins.category_insights_from(tops, keys=["upload_id"])
    out = ins.number_insights(pair_rows.unionByName(cat_rows), keys=["upload_id"], fallback=readable)
    return out
