"""Exact and approximate quantiles and modes over long views.

Exact quantiles use linear interpolation at the 0-based position
``p * (n - 1)`` of the sorted present values, the rule of pandas, NumPy and
DuckDB's ``quantile_cont``.

Spark's built-in ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a single column of a very large table would have to fit
in one task.  ``exact_quantiles`` instead ranks values with a distributed sort:

1. collapse repeated values into ``(keys, value, weight)`` with a map-side
   combined aggregate, so a value that fills a third of the table becomes one
   row; for the columns of one table, a sketch first brackets the wanted ranks
   and everything outside collapses too (``near_wanted_ranks``);
2. range-partition the distinct values; each slice holds a bounded share of
   them, and slices are ordered;
3. total the weights per slice (a small table) and locate the slice that
   holds each wanted rank;
4. sort only those slices: cumulative weights inside a slice plus the
   weights of earlier slices give each value its rank interval, and the
   values covering the wanted ranks are interpolated.

Both uses of the sliced values read one range exchange (Spark reuses it),
so slice numbers agree between the totals and the sorted slices; a session
that turns exchange reuse off gets the sliced values written once instead.

Every step is a DataFrame operation; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.sources.tables import input_bytes
from sparkeda.sources.workdir import stored

VALUE = "value"
SLICE_BYTES = 64 << 20
#: Accuracy of the sketch that brackets the wanted ranks, and the least number of values for which it is used.
ACCURACY, SKETCHED = 1000, 10_000


def _n_slices(spark, num_slices, source: DataFrame | None = None) -> int:
    """How many ordered slices to cut the distinct values into.

    One slice for every ``SLICE_BYTES`` that the source reads, whatever the
    table size, and never fewer than the session's shuffle partitions.
    """
    if num_slices:
        return int(num_slices)
    base = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return base if source is None else max(base, input_bytes(source) // SLICE_BYTES)


def value_weights(long_df: DataFrame, keys) -> DataFrame:
    """``(keys..., value, w)``: each distinct present value with its count."""
    return long_df.groupBy(*keys, VALUE).agg(F.count(F.lit(1)).alias("w"))


def near_wanted_ranks(long_df: DataFrame, keys, probs) -> DataFrame:
    """``long_df`` with values far from all wanted ranks moved to the edge of the nearest bracket below.

    A sketch of bounded size gives each wanted rank a bracket that surely holds
    it, and moving what lies outside to an edge changes no rank inside.  So
    nearly all rows collapse into a few values before anything is shuffled.
    Groups of fewer than ``SKETCHED`` values stay as they are.
    """
    keys, margin = list(keys), 2.0 / ACCURACY
    probs = sorted(set(map(float, probs)))
    edges = [min(max(p + side * margin, 0.0), 1.0) for p in probs for side in (-1, 1)]
    sketch = long_df.groupBy(*keys).agg(F.percentile_approx(VALUE, edges, ACCURACY).alias("_edge"), F.count(VALUE).alias("_n"))
    value, moved = F.col(VALUE), None
    for i, p in enumerate(probs):
        low = F.col("_edge")[2 * i] if p > margin else F.lit(float("-inf"))
        high = F.col("_edge")[2 * i + 1] if p < 1 - margin else F.lit(float("inf"))
        inside = F.least(value, high)
        moved = F.greatest(inside, low) if moved is None else F.when(value >= low, inside).otherwise(moved)
    kept = F.when(F.col("_n") < SKETCHED, value).otherwise(moved)
    return long_df.join(F.broadcast(sketch), keys).select(*keys, kept.cast(long_df.schema[VALUE].dataType).alias(VALUE))


def _weights_near_ranks(long_df: DataFrame, keys, probs) -> DataFrame:
    """Distinct values with their counts, few of them where the groups are the columns of one table."""
    return value_weights(near_wanted_ranks(long_df, keys, probs) if list(keys) == ["col_idx"] else long_df, list(keys))


def exact_quantiles(long_df: DataFrame, keys, probs, num_slices=None) -> DataFrame:
    """``(keys..., p, quantile, n)`` for every key with at least one value."""
    slices = _n_slices(long_df.sparkSession, num_slices, long_df)
    return quantiles_from_weights(_weights_near_ranks(long_df, keys, probs), keys, probs, slices)


def _rank_hits(dv: DataFrame, keys, probs, num_slices=None) -> DataFrame:
    """``(keys..., p, side, value, n)``: the values at ranks ``floor(p*(n-1))`` (side 0) and the next.

    Two-pass selection: slice totals locate the slice holding each wanted
    rank, and only those slices are sorted; the rest of the distinct values
    are counted but never ordered.
    """
    keys = list(keys)
    spark = dv.sparkSession
    sliced = dv.repartitionByRange(_n_slices(spark, num_slices, dv), *keys, VALUE) \
        .withColumn("_slice", F.spark_partition_id())
    if spark.conf.get("spark.sql.exchange.reuse", "true").lower() == "false":
        # Both branches below must see one slicing; without exchange reuse, write it once.
        sliced = stored(sliced, "slices")
    totals = sliced.groupBy(*keys, "_slice").agg(F.sum("w").alias("_tot"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = totals.select(*keys, "_slice", "_tot",
                           F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"),
                           F.sum("_tot").over(Window.partitionBy(*keys)).alias("n"))
    n1 = F.col("n") - F.lit(1)
    wanted = F.array(*[
        F.struct(F.lit(float(p)).alias("p"), F.lit(side).alias("side"),
                 F.least(F.floor(F.lit(float(p)) * n1).cast("long") + F.lit(side), n1).alias("rank"))
        for p in probs for side in (0, 1)
    ])
    targets = slices.select(*keys, "_slice", "_tot", "_off", "n", F.inline(wanted)) \
        .where((F.col("_off") <= F.col("rank")) & (F.col("rank") < F.col("_off") + F.col("_tot"))) \
        .select(*keys, "_slice", "_off", "n", "p", "side", "rank")
    hot = targets.select(*keys, "_slice")
    hot = F.broadcast(hot) if keys == ["col_idx"] else hot
    candidates = sliced.join(hot, [*keys, "_slice"], "left_semi")
    in_slice = Window.partitionBy("_slice", *keys).orderBy(VALUE) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = candidates.withColumn("_cum", F.sum("w").over(in_slice))
    return cum.join(targets, [*keys, "_slice"]).where(
        (F.col("_off") + F.col("_cum") - F.col("w") <= F.col("rank"))
        & (F.col("rank") < F.col("_off") + F.col("_cum"))).select(*keys, "p", "side", VALUE, "n")


def _interpolate(p: float, v_lo, v_hi, n):
    pos = F.lit(float(p)) * (n - F.lit(1))
    frac = pos - F.floor(pos)
    return F.when(frac == 0, v_lo).otherwise(v_lo + (v_hi - v_lo) * frac)


def quantiles_from_weights(dv: DataFrame, keys, probs, num_slices=None) -> DataFrame:
    """``exact_quantiles`` from precomputed ``(keys..., value, w)`` weights."""
    keys = list(keys)
    picked = _rank_hits(dv, keys, probs, num_slices).groupBy(*keys, "p").agg(
        F.max(F.when(F.col("side") == 0, F.col(VALUE))).alias("v_lo"),
        F.max(F.when(F.col("side") == 1, F.col(VALUE))).alias("v_hi"),
        F.max("n").alias("n"))
    pos = F.col("p") * (F.col("n") - F.lit(1))
    frac = pos - F.floor(pos)
    q = F.when(frac == 0, F.col("v_lo")) \
        .otherwise(F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac)
    return picked.select(*keys, "p", q.alias("quantile"), "n")


def exact_quantiles_wide(long_df: DataFrame, keys, probs, names, num_slices=None) -> DataFrame:
    """``(keys..., <name per p>)``: exact quantiles as columns, one row per key with values."""
    slices = _n_slices(long_df.sparkSession, num_slices, long_df)
    return quantiles_wide_from_weights(_weights_near_ranks(long_df, keys, probs), keys, probs, names, slices)


def quantiles_wide_from_weights(dv: DataFrame, keys, probs, names, num_slices=None) -> DataFrame:
    """``exact_quantiles_wide`` from ``(keys..., value, w)`` weights (a value may repeat)."""
    keys = list(keys)
    hits = _rank_hits(dv, keys, probs, num_slices)
    aggs = [F.max("n").alias("_n")]
    for i, p in enumerate(probs):
        for side in (0, 1):
            hit = (F.col("p") == F.lit(float(p))) & (F.col("side") == side)
            aggs.append(F.max(F.when(hit, F.col(VALUE))).alias(f"_v{i}_{side}"))
    wide = hits.groupBy(*keys).agg(*aggs)
    return wide.select(*keys, *[
        _interpolate(p, F.col(f"_v{i}_0"), F.col(f"_v{i}_1"), F.col("_n")).alias(name)
        for i, (p, name) in enumerate(zip(probs, names))])


def approx_quantiles(long_df: DataFrame, keys, probs, accuracy: int = 10000) -> DataFrame:
    """``(keys..., p, quantile)`` from Spark's bounded-memory quantile sketch.

    Each returned value is one of the column's values and its rank is within
    ``n / accuracy`` of ``p * n``; memory per group is bounded by ``accuracy``.
    """
    keys = list(keys)
    agg = long_df.groupBy(*keys).agg(
        F.percentile_approx(VALUE, [float(p) for p in probs], accuracy).alias("_qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                         F.col("_qs").alias("quantile"))
    return agg.select(*keys, F.inline(pairs))


def pivot_quantiles(q_long: DataFrame, keys, probs, names) -> DataFrame:
    """Turn ``(keys, p, quantile)`` into one row per key with a column per p."""
    return q_long.groupBy(*keys).agg(*[
        F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(name)
        for p, name in zip(probs, names)
    ])


def modes(long_df: DataFrame, keys) -> DataFrame:
    """``(keys..., mode, mode_count)``: most frequent value, ties by smallest."""
    return modes_from_weights(value_weights(long_df, list(keys)), keys)


def modes_from_weights(dv: DataFrame, keys) -> DataFrame:
    """``modes`` from precomputed ``(keys..., value, w)`` weights."""
    keys = list(keys)
    best = F.min(F.struct((-F.col("w")).alias("neg_w"), F.col(VALUE).alias("v")))
    return dv.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, F.col("_b.v").alias("mode"), (-F.col("_b.neg_w")).alias("mode_count"))
