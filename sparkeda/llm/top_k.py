"""Exact search for the rows with the highest inner product with each query.

Three-phase uniform threshold: a score is the sum of the scores of ``SLICES``
slices of the vector, each with a list of its own.

1. Every task sends, for each query, the best totals among the heads of its
   lists.  The ``k``-th best of all is a safe cutoff: no row below it can be
   among the first ``k``.
2. The cutoff goes back to all tasks.  A total that reaches it has at least one
   slice with its even share of the cutoff, so the entries from there up in
   each list are sufficient.
3. The slices that such an entry has not been seen in are resolved exactly, and
   the totals that reach the cutoff are ranked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.llm.storage import stored
from sparkeda.llm.vectors import first_of_each, grid, pair, pair_scores, stretches

SLICES = 2


def _slices(width: int) -> list[np.ndarray]:
    return np.array_split(np.arange(width), SLICES)


def head_totals(q: np.ndarray, x: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """(query x k) best totals among the ``k`` first rows of each slice's list, -inf where there are fewer.

    ``own`` marks the pairs (query x row) that don't count.
    """
    heads = []
    for s in _slices(q.shape[1]):
        score = np.where(own, -np.inf, q[:, s] @ x[:, s].T)
        heads.append(np.argpartition(-score, min(k, score.shape[1]) - 1, axis=1)[:, :k])
    rows = np.sort(np.concatenate(heads, axis=1), axis=1)
    a = np.repeat(np.arange(len(q)), rows.shape[1])
    total = pair_scores(q, x, a, rows.ravel()).reshape(rows.shape)
    total[np.take_along_axis(own, rows, 1)] = -np.inf
    total[:, 1:][rows[:, 1:] == rows[:, :-1]] = -np.inf
    return -np.sort(-total, axis=1)[:, :k]


def sufficient(q: np.ndarray, x: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, total) of all pairs whose total reaches the query's cutoff."""
    seen = np.zeros((len(q), len(x)), bool)
    for s in _slices(q.shape[1]):
        seen |= q[:, s] @ x[:, s].T >= cutoff[:, None] / SLICES
    a, b = np.nonzero(seen)
    total = pair_scores(q, x, a, b)
    reached = total >= cutoff[a]
    return a[reached], b[reached], total[reached]


def nearest(rows: DataFrame, is_query: Column, k: int, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best other rows of each query, as (query_id, rank, ``row_id``, score); all if there are fewer.

    ``vector`` holds whole numbers (see ``integer_vectors``) and scores are
    inner products; shorter vectors count as padded with zeros.  Ties go to the
    smaller id.  Rows with the query's id are the query itself.  Without
    queries, or without other rows, the result is empty.
    """
    rows = stored(rows.select(F.col(row_id).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")), "vectors")
    queries, rows = rows.where("asks").select("id", "vector").dropDuplicates(["id"]), rows.select("id", "vector")

    def gather(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"id": [], "score": []})
        q, x = pair(asked["vector"], held["vector"])
        ids, found = asked["id"].to_numpy(), []
        for part in stretches(len(q), len(x)):
            best = head_totals(q[part], x, ids[part, None] == held["id"].to_numpy(), k)
            a, place = np.nonzero(best > -np.inf)
            found.append(pd.DataFrame({"id": ids[part][a], "score": best[a, place].astype(np.int64)}))
        return pd.concat(found)

    heads = grid(queries, rows, "id", "id").applyInPandas(gather, "id long, score long")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score")))
    cutoffs = heads.withColumn("place", place).where(F.col("place") == k).select("id", F.col("score").alias("cutoff"))
    queries = stored(queries.join(cutoffs, "id", "left"), "cutoffs")

    def collect(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "row_id": [], "score": []})
        q, x = pair(asked["vector"], held["vector"])
        ids, others = asked["id"].to_numpy(), held["id"].to_numpy()
        cutoff, found = asked["cutoff"].astype(float).fillna(-np.inf).to_numpy(), []
        for part in stretches(len(q), len(x)):
            a, b, total = sufficient(q[part], x, cutoff[part])
            other = ids[part][a] != others[b]
            a, b, total = a[other], b[other], total[other]
            best = first_of_each(a, total, others[b], k)
            found.append(pd.DataFrame({"query_id": ids[part][a[best]], "row_id": others[b[best]],
                                       "score": total[best].astype(np.int64)}))
        return pd.concat(found)

    entries = grid(queries, rows, "id", "id").applyInPandas(collect, "query_id long, row_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "row_id"))
    return entries.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("row_id").alias(row_id), "score")
