"""Text columns that determine another one, such as a product its category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expressions import col
from sparkeda.functions.roles import categorical_columns


def column_rules(df: DataFrame) -> DataFrame:
    """How well each text column predicts each other one, for every ordered pair of text columns.

    ``(determinant, dependent, n_rows, n_values, exceptions, strength, baseline)``
    over rows with both values whose determinant value has at least two such
    rows.  ``exceptions`` are rows without their determinant value's most
    frequent dependent value, ``strength`` is the share of the others, and
    ``baseline`` that of the most frequent dependent value of all.

    Rows are first counted by both values, so a frequent value is one row from
    there on, and no value's partners ever meet in one task.
    """
    names = categorical_columns(df)
    pairs = [(a, b) for k, a in enumerate(names) for b in names[k + 1:]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "determinant string, dependent string, n_rows long, n_values long, "
                                                   "exceptions long, strength double, baseline double")
    cells = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), col(a).alias("x"), col(b).alias("y")) for a, b in pairs])
    counts = (df.select(F.inline(cells)).where("x is not null and y is not null")
              .groupBy("a", "b", "x", "y").agg(F.count("*").alias("n")))
    both = counts.select(F.col("a").alias("determinant"), F.col("b").alias("dependent"), "x", "y", "n").union(
        counts.select("b", "a", "y", "x", "n"))
    key = ["determinant", "dependent"]
    values = both.groupBy(*key, "x").agg(F.sum("n").alias("n"), F.max("n").alias("top"), F.any_value("y").alias("y"))
    kept = values.where("n > 1").groupBy(*key).agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_values"),
                                                   F.sum(F.col("n") - F.col("top")).alias("exceptions"))
    # rows with a determinant value of their own are taken off the dependent value's total
    lone = values.where("n = 1").select(*key, "y", (-F.col("n")).alias("n"))
    frequent = (both.select(*key, "y", "n").union(lone).groupBy(*key, "y").agg(F.sum("n").alias("n"))
                .groupBy(*key).agg(F.max("n").alias("most")))
    every = df.sparkSession.createDataFrame(pairs + [(b, a) for a, b in pairs], "determinant string, dependent string")
    found = every.join(kept, key, "left").join(frequent, key, "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.select(*key, count("n_rows"), count("n_values"), count("exceptions"),
                        (1 - F.col("exceptions") / F.col("n_rows")).alias("strength"),
                        (F.when(F.col("n_rows") > 0, F.col("most")) / F.col("n_rows")).alias("baseline"))
