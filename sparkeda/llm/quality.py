"""Quality of documents: a text classifier combined with what is known of the document's site.

The classifier reads how a text is written: its symbols, capitals, repeated
words and word lengths.  Its expected number of good documents is summed for
each host and each path, and hierarchical empirical Bayes turns the sums into
posteriors: a path with few documents is drawn towards its host, and a host
towards all documents, the more so the less sites really differ.  A document's
odds are those of its text times how far the site's odds differ from the
global ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.llm.regression import logistic
from sparkeda.llm.reputation import shrunk
from sparkeda.llm.samples import labelled_texts
from sparkeda.llm.storage import free_name, stored
from sparkeda.llm.text_arrays import chunks, read_texts

#: Most labelled documents that the classifier is fitted on.
SAMPLE = 8000
MIN_QUALITY = 0.5
_CLASSES = [b"#*$%&", b"|<>{}[]\\^~=_", b"!", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"\n"]
_CLASS = np.zeros((len(_CLASSES), 256), np.int32)
for _k, _members in enumerate(_CLASSES):
    _CLASS[_k, list(_members)] = 1


def features(texts: list[str]) -> np.ndarray:
    """How each text is written; one row for each, the last column is 1."""
    arrays = read_texts(texts)
    words, owner, n = arrays.word_hash, arrays.owner(), np.maximum(arrays.n_words, 1)
    size = np.maximum(np.bincount(owner, arrays.ends - arrays.starts, len(texts)), 1)
    shares = [np.add.reduceat(row[arrays.data], np.stack([arrays.text_starts, arrays.text_ends], 1).ravel())[::2]
              * (arrays.text_ends > arrays.text_starts) / size for row in _CLASS]
    again = np.bincount(owner[1:], (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]), len(texts)) / n
    _, first_seen = np.unique(words + owner.astype(np.uint64) * np.uint64(0xA24BAED4963EE407), return_index=True)
    distinct = np.bincount(owner[first_seen], minlength=len(texts)) / n
    columns = [*shares, again, distinct, np.log(n) / 8, size / n / 10, arrays.n_words == 0]
    x = np.stack(columns, axis=1).astype(float)
    return np.concatenate([x, np.sqrt(x[:, : len(shares) + 1]), np.ones((len(texts), 1))], axis=1)



@dataclass
class QualityModel:
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(texts) @ self.weights, -15, 15)))


def fit(texts: list[str], labels: list[int]) -> QualityModel:
    """Logistic regression on labelled texts; without labels every text scores 1/2."""
    if not texts:
        return QualityModel(np.zeros(features([""]).shape[1]))
    x = np.concatenate([features(part) for part in chunks(texts)])
    return QualityModel(logistic(x, np.asarray(labels, float), 0.1))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Fit on about ``sample`` documents with a label, chosen by a hash of their id."""
    return fit(*labelled_texts(docs, labels, label, sample))


def _odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def site_quality(scored: DataFrame, host: str, path: str, score: str) -> DataFrame:
    """(host, path, shift): how far the odds of each path's documents lie from the global ones.

    Scores are summed for each path first, so a host with a third of all rows
    is a few sums by the time it is shuffled.
    """
    paths = stored(scored.groupBy(F.col(host).alias("_host"), F.col(path).alias("_path"))
                   .agg(F.count("*").alias("n"), F.sum(score).alias("good")), "paths")
    n, good = paths.agg(F.sum("n"), F.sum("good")).first()
    everywhere = F.lit(((good or 0.0) + 1) / ((n or 0) + 2))
    hosts = shrunk(paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
                   .withColumn("posterior", everywhere), "posterior")
    above = hosts.select(F.col("_host").alias("_own"), "posterior")
    return (shrunk(paths.join(above, F.col("_host").eqNullSafe(F.col("_own"))).drop("_own"), "posterior")
            .select("_host", "_path", (_odds(F.col("posterior")) - _odds(everywhere)).alias("_shift")))


def with_quality(docs: DataFrame, model: QualityModel, host: str = "source", path: str = "lang", text: str = "text",
                 into: str = "quality") -> DataFrame:
    """Add the probability that each document is good.

    ``host`` and ``path`` are the columns that name a document's site and the
    part of the site; null is a value like any other.  Null and empty texts
    are scored as texts without words.  All other columns and the number of
    rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [shared.value.scores(part) for part in chunks(batch)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    scored = docs.withColumn(into, F.pandas_udf(score, "double")(text))
    own_host, own_path, shift = (free_name(scored, name) for name in ("site_host", "site_path", "site_shift"))
    sites = site_quality(scored, host, path, into).toDF(own_host, own_path, shift)
    same = F.col(host).eqNullSafe(F.col(own_host)) & F.col(path).eqNullSafe(F.col(own_path))
    odds = _odds(F.col(into)) + F.coalesce(shift, F.lit(0.0))
    return scored.join(sites, same, "left").withColumn(into, 1 / (1 + F.exp(-odds))).select(*scored.columns)
