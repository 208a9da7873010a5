"""Expected revenue of transactions, from what else is known about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expressions import present

#: Transactions are dealt to so many folds; each is judged by what the others show.
FOLDS = 10
#: A list price is believed if it is within this factor of what the cost suggests.
BELIEVED = 5.0


def _ratio(a: Column, b: Column) -> Column:
    return F.when((b > 0) & (F.abs(a) < float("inf")), a / b)


def with_expected_revenue(df: DataFrame) -> DataFrame:
    """Add ``expected``, the revenue that a transaction's other columns suggest.

    The list price (quantity times unit price less the discount) and the cost
    each give an estimate, scaled by its median ratio to revenue.  The first is
    the better one, but a mistyped price is far off, so it must roughly agree
    with the cost, or with typical revenues where the cost is missing.  Without
    either, the typical revenue is expected.

    No estimate uses revenues of its own ``txn_id``: medians come from other
    folds of transactions, and where these have no revenue, another transaction's
    is taken.  ``expected`` is null only if there is none.
    """
    def known(name: str) -> Column:
        value = present(df, name).cast("double")
        return F.when(F.abs(value) < float("inf"), value)

    revenue, cost = known("revenue"), F.when(known("cost") > 0, known("cost"))
    price = known("quantity") * known("unit_price") * (1 - F.coalesce(known("discount_pct"), F.lit(0.0)))
    rows = df.select("*", F.pmod(F.xxhash64("txn_id"), F.lit(FOLDS)).alias("_fold"), revenue.alias("_revenue"),
                     cost.alias("_cost"), F.when(price > 0, price).alias("_price"))

    median = lambda c: F.percentile_approx(c, 0.5, 10_000)
    other_folds = F.explode(F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda f: f != F.col("_fold")))
    typical = (rows.where("_revenue is not null").withColumn("_for", other_folds).groupBy(F.col("_for").cast("long").alias("_fold"))
               .agg(median(_ratio(F.col("_revenue"), F.col("_price"))).alias("_by_price"),
                    median(_ratio(F.col("_revenue"), F.col("_cost"))).alias("_by_cost"), median(F.col("_revenue")).alias("_typical"),
                    F.percentile_approx(F.abs("_revenue"), 0.99, 10_000).alias("_high")))
    # where other folds have no revenue, that of another transaction will do: two of them are enough for everybody
    ends = rows.where("_revenue is not null").agg(F.struct(
        F.min("txn_id").alias("first"), F.min_by("_revenue", "txn_id").alias("of_first"),
        F.max("txn_id").alias("last"), F.max_by("_revenue", "txn_id").alias("of_last"))).scalar()

    by_price, by_cost = F.col("_price") * F.col("_by_price"), F.col("_cost") * F.col("_by_cost")
    agree = F.coalesce(by_price.between(by_cost / BELIEVED, by_cost * BELIEVED), by_price <= F.col("_high"))
    another = (F.when(F.col("txn_id") != F.col("_ends.first"), F.col("_ends.of_first"))
               .when(F.col("txn_id") != F.col("_ends.last"), F.col("_ends.of_last")))
    expected = F.coalesce(F.when(agree, by_price), by_cost, "_typical", another)
    return (rows.join(F.broadcast(typical), "_fold", "left").withColumn("_ends", ends)
            .select(*df.columns, expected.alias("expected")))
