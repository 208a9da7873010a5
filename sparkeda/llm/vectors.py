"""Integer vectors, and grids in which every query vector meets every row once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows, and most queries, that one task holds at a time.
CELL = 16_384
#: Smaller tables are spread over the session's shuffle partitions, down to so many rows for each.
SPREAD = 512
#: Most scores, and most components of vector pairs, that are computed at once.
SCORES, COMPONENTS = 2_000_000, 8_000_000


def integer_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """Replace ``vector`` by the whole numbers below ``scale`` times each component.

    Rows whose vector is null, or has a null, NaN or infinite component, are left out.
    """
    sound = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return rows.where(sound).withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows of doubles, in which whole numbers stay exact; short ones are padded with zeros.

    Scores are exact as long as they stay below 2^53.
    """
    sizes = vectors.map(len)
    out = np.zeros((len(vectors), max(width, sizes.max() if len(sizes) else 0)))
    if len(sizes) and sizes.min() == out.shape[1]:
        out[:] = np.stack(vectors.to_numpy())
    else:
        for row, own in zip(out, vectors):
            row[: len(own)] = own
    return out


def pair(queries: pd.Series, rows: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Matrices of the same width."""
    q = matrix(queries)
    x = matrix(rows, q.shape[1])
    return (q if q.shape[1] == x.shape[1] else matrix(queries, x.shape[1])), x


def lightest(q: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices of whole numbers in single precision, if their inner products stay exact in it."""
    longest = [np.einsum("ij,ij->i", m, m).max(initial=0) for m in (q, x)]
    return (q.astype(np.float32), x.astype(np.float32)) if longest[0] * longest[1] < 2.0 ** 48 else (q, x)


def stretches(n: int, across: int) -> Iterator[slice]:
    """Parts of ``n`` queries whose scores with ``across`` rows fit the limit."""
    step = max(1, SCORES // max(across, 1))
    return (slice(i, i + step) for i in range(0, n, step))


def pair_scores(q: np.ndarray, x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``a`` of ``q`` with the rows ``b`` of ``x``."""
    step = max(1, COMPONENTS // max(q.shape[1], 1))
    parts = [np.einsum("ij,ij->i", q[a[i:i + step]], x[b[i:i + step]]) for i in range(0, len(a), step)]
    return np.concatenate(parts) if parts else np.empty(0)


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, -score, group))
    own = group[order]
    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.empty(0, np.int64)
    place = np.arange(len(own)) - np.repeat(starts, np.diff(np.append(starts, len(own))))
    return order[place < k]


def parts_for(df: DataFrame, n: int) -> int:
    """How many parts to deal ``n`` rows to."""
    wide = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(-(-n // SPREAD), wide), -(-n // CELL))


def dealt(by: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(by), F.lit(parts)).cast("int")


def every(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def grid(queries: DataFrame, rows: DataFrame, query: str, row: str):
    """Both tables grouped by cell: every query meets every row in exactly one cell of bounded size.

    ``query`` and ``row`` name the ids.  With n rows and q queries in parts of
    ``CELL``, each row is copied q / ``CELL`` times and each query n / ``CELL`` times.
    """
    across, down = parts_for(rows, rows.count()), max(1, -(-queries.count() // CELL))
    queries = queries.withColumn("_down", dealt(query, down)).withColumn("_across", every(across))
    rows = rows.withColumn("_across", dealt(row, across)).withColumn("_down", every(down))
    return queries.groupBy("_across", "_down").cogroup(rows.groupBy("_across", "_down"))
