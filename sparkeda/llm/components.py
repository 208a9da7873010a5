"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, class) for each node in ``links`` (columns a and b); the class is its smallest node.

    Every round gives a node the smallest class among its neighbours, then the
    class of that class's own node, so that chains shorten by more than half.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    classes = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("class")), "classes")
    while True:
        near = (both.join(classes.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("class").alias("_near")))
        lower = classes.join(near, "node").select("node", F.col("class").alias("_old"), F.least("class", "_near").alias("_new"))
        above = classes.select(F.col("node").alias("_new"), F.col("class").alias("_above"))
        after = stored(lower.join(above, "_new", "left")
                       .select("node", F.least("_new", "_above").alias("class"), "_old"), "classes")
        if after.where("class < _old").isEmpty():
            return after.select("node", "class")
        classes = after.select("node", "class")
