"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def thinned(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``; all rows if there are fewer."""
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * most / n))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, doc_id: str = "doc_id",
                   text: str = "text") -> tuple[list[str], list]:
    """Texts and labels of about ``most`` documents; only the ids of the sample travel to the documents."""
    picked = thinned(labels.where(F.col(label).isNotNull()).select(doc_id, F.col(label).alias("_label")), doc_id, most)
    rows = (docs.select(doc_id, text).where(F.col(text).isNotNull()).join(F.broadcast(picked), doc_id)
            .select(doc_id, text, "_label").collect())
    rows.sort(key=lambda r: r[0])
    return [r[1] for r in rows], [r[2] for r in rows]
