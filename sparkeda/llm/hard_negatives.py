"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

A multiway hyperplane tree (``vector_tree``) deals all rows to leaves.  Each
anchor first looks into its own leaf; what it finds there is a lower limit for
the scores that still matter.  It then visits only the leaves that may hold
rows between this limit and the upper end of the wanted window, where scores
are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.llm.samples import thinned
from sparkeda.llm.storage import stored
from sparkeda.llm.vector_tree import VectorTree
from sparkeda.llm.vectors import dealt, every, first_of_each, lightest, matrix, pair, stretches

#: Most rows that the split points are chosen from, and rows of a leaf; those of large tables hold more.
SAMPLE, LEAF, LEAVES = 20_000, 256, 256
#: Most rows of a leaf, and about as many queries, that meet in one task; the others are dealt to further tasks.
HELD = 32_768
#: Copies of queries that are handed on at once.
VISITS = 8_192
NO_LIMIT = 1 << 52
ASKED = "id long, label string, vector array<long>, lows array<long>, highs array<long>"


class _Search:
    """All rows in the leaves of a tree, and the search for queries with windows of scores."""

    def __init__(self, rows: DataFrame):
        n = rows.count()
        sample = thinned(rows.select("id", "vector"), "id", SAMPLE).orderBy("id").select("vector").toPandas()["vector"]
        width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
        leaf = max(16, max(LEAF, n // LEAVES) * len(sample) // max(n, 1))
        tree = VectorTree(matrix(sample, width), leaf) if len(sample) else VectorTree(np.zeros((1, width)), 1)
        shared = rows.sparkSession.sparkContext.broadcast(tree)

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(leaf=shared.value.leaf_of(matrix(batch["vector"], width)))

        def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = shared.value.ranges(matrix(batch["vector"], width))
                yield pd.DataFrame(found, columns=["node", "below", "split", "near", "far"])

        ranges = (rows.select("vector").mapInPandas(measure, "node int, below int, split int, near double, far double")
                  .groupBy("node", "below", "split").agg(F.min("near"), F.max("far")))
        tree.widen(ranges.collect())  # as many as the tree has split points, times WAYS
        self.width, self.tree = width, rows.sparkSession.sparkContext.broadcast(tree)
        placed = stored(rows.mapInPandas(place, "id long, label string, vector array<long>, leaf long"), "leaves")
        wide = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        lot = min(max(LEAF, n // wide), HELD)
        self.lots = stored(placed.groupBy("leaf").agg(F.ceil(F.count("*") / lot).alias("lots")), "lots")
        self.rows = stored(placed.join(F.broadcast(self.lots), "leaf").withColumn("lot", F.pmod(F.xxhash64("id"), "lots")),
                           "lots").drop("lots")

    def _leaves(self, queries: DataFrame, home: bool) -> DataFrame:
        """Each query once for every leaf that it has to visit."""
        tree, width = self.tree, self.width

        def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x = matrix(batch["vector"], width)
                if home:
                    yield batch.assign(leaf=tree.value.leaf_of(x))
                    continue
                places = batch["lows"].map(len)
                for part in stretches(len(batch), tree.value.leaves * max(places, default=1)):
                    own = batch.iloc[part]
                    query = np.repeat(np.arange(len(own)), places.iloc[part])
                    if len(query):
                        low, high = (np.concatenate(own[c].to_list()).astype(float) for c in ("lows", "highs"))
                        at, leaf = tree.value.search(x[part][query], np.where(low <= -NO_LIMIT, -np.inf, low), high)
                        query, leaf = np.divmod(np.unique(query[at] * tree.value.leaves + leaf), tree.value.leaves)
                        for i in range(0, len(leaf), VISITS):
                            yield own.iloc[query[i:i + VISITS]].assign(leaf=leaf[i:i + VISITS])

        return queries.mapInPandas(visits, f"{ASKED}, leaf long")

    def best(self, queries: DataFrame, same_label: bool, k: int, home: bool = False) -> DataFrame:
        """(id, place, row, score, rank): the ``k`` best rows inside each window of each query, or those of its part of its own leaf."""
        def look(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            found = [pd.DataFrame({"id": [], "place": [], "row": [], "score": []})]
            if asked.empty or held.empty:
                return found[0]
            q, x = lightest(*pair(asked["vector"], held["vector"]))
            ids, rows = asked["id"].to_numpy(), held["id"].to_numpy()
            labels = pd.factorize(pd.concat([asked["label"], held["label"]]))[0].astype(np.int32)
            labels, other = labels[:len(q)], labels[len(q):]
            places = asked["lows"].map(len).max()
            lows, highs = (np.array([[*own, *[none] * (places - len(own))] for own in asked[c]], float)
                           for c, none in (("lows", np.inf), ("highs", -np.inf)))
            lowest = lows.min(axis=1, keepdims=True).astype(q.dtype)
            for part in stretches(len(q), len(x)):
                score = q[part] @ x.T
                a, b = np.nonzero((score >= lowest[part]) & ((labels[part, None] == other) == same_label))
                score, a = score[a, b].astype(np.int64), a + part.start
                for place in range(places):
                    fits = np.flatnonzero((score >= lows[a, place]) & (score <= highs[a, place]) & (ids[a] != rows[b]))
                    top = fits[first_of_each(a[fits], score[fits], rows[b[fits]], k)]
                    found.append(pd.DataFrame({"id": ids[a[top]], "place": place, "row": rows[b[top]], "score": score[top]}))
            return pd.concat(found)

        visits, rows = self._leaves(queries, home).join(F.broadcast(self.lots), "leaf"), self.rows
        if home:  # the rows dealt to the same task as the query are enough for a limit
            visits, keys = visits.withColumn("lot", F.pmod(F.xxhash64("id"), "lots")), ["leaf", "lot"]
        else:
            blocks, keys = max(1, -(-queries.count() // HELD)), ["leaf", "lot", "block"]
            visits = (visits.withColumn("lot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1)))
                      .withColumn("block", dealt("id", blocks)))
            rows = rows.withColumn("block", every(blocks))
        found = visits.drop("lots").groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(
            look, "id long, place int, row long, score long")
        rank = F.row_number().over(Window.partitionBy("id", "place").orderBy(F.desc("score"), "row"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    def exact(self, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        """``best`` over all rows, with windows first cut off below what each query's own leaf holds."""
        limits = (self.best(queries, same_label, k, home=True).where(F.col("rank") == k).groupBy("id")
                  .agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("limits")))
        raised = F.transform("lows", lambda low, i: F.coalesce(F.try_element_at("limits", i), low))
        narrowed = stored(queries.join(limits, "id", "left").withColumn("lows", raised).drop("limits"), "windows")
        return self.best(narrowed, same_label, k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30,
                   highest: int = 90, row_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    ``vector`` holds whole numbers (see ``integer_vectors``).  An anchor's
    positives are the ``positives`` rows of its label with the highest inner
    product; its negatives for one of them are the ``negatives`` best rows of
    another label whose score is from ``lowest`` to ``highest`` percent of the
    positive's, all if there are fewer.  Ties go to the smaller id.  Rows
    without a label take no part; anchors without positives, or whose positives
    score below zero, have no rows.
    """
    labelled = rows.where(F.col(label).isNotNull())
    whole = stored(labelled.select(F.col(row_id).alias("id"), F.col(label).cast("string").alias("label"),
                                   F.col(vector).alias("vector"), is_anchor.alias("asks")), "vectors")
    search = _Search(whole.drop("asks"))
    anchors = whole.where("asks").drop("asks").dropDuplicates(["id"])
    all_scores = [F.array(F.lit(limit)).alias(name) for name, limit in (("lows", -NO_LIMIT), ("highs", NO_LIMIT))]
    near = stored(search.exact(anchors.select("*", *all_scores), True, positives).where("score >= 0"), "positives")

    windows = (near.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("own"))
               .select("id", F.transform("own", lambda p: F.ceil(p["score"] * lowest / 100)).alias("lows"),
                       F.transform("own", lambda p: F.floor(p["score"] * highest / 100)).alias("highs")))
    found = search.exact(anchors.join(windows, "id"), False, negatives)
    scores = near.select("id", (F.col("rank") - 1).alias("place"), F.col("row").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return found.join(scores, ["id", "place"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
