"""Language of each word, and of whole texts, by a linear-chain conditional random field.

A word's letters speak for a language through a lexicon, its first and last
letters and its letter trigrams.  The chain adds learned weights for going from
one language to the next, so that a word that several languages share takes
the language of its neighbours, and a quoted passage keeps its own.  The
forward-backward algorithm gives each word's probabilities.  Long texts are cut
to runs of ``RUN`` words that are worked through side by side; what each run
does to the messages that enter it is a small matrix, so the chain goes on
across the cuts and the result is that of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.llm.evidence import Family, learn
from sparkeda.llm.samples import thinned
from sparkeda.llm.text_arrays import chunks, read_texts

RUN = 128
BITS = 18
FAMILIES = (Family(0, "word"), Family(3, "start"), Family(3, "end"), Family(3, "inside"))
#: Most documents that the model is fitted on, and runs that the chain's weights are fitted on.
SAMPLE, RUNS = 6000, 600
STEPS, RATE, RIDGE = 80, 0.1, 1e-3
UNKNOWN = "und"


def _values(texts: list[str], tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(word x family x language) evidence, and the first word of each text."""
    arrays = read_texts(texts, lower=True, plain=True)
    out = np.zeros((len(arrays.starts), len(FAMILIES), tables[0].shape[1]), np.float32)
    for k, (family, table) in enumerate(zip(FAMILIES, tables)):
        bucket, word = family.buckets(arrays, BITS)
        value = table[bucket]
        if family.place == "inside" and len(value):
            first = np.searchsorted(word, np.arange(len(out)))
            value = np.add.reduceat(value, first) / np.diff(np.append(first, len(word)))[:, None]
        out[:, k] = value
    return out, arrays.first_word


def _runs(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place x run) word numbers, -1 beyond a run's end, and each run's text."""
    n = np.diff(first)
    count = -(-n // RUN)
    text = np.repeat(np.arange(len(n)), count)
    place = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * RUN + np.arange(RUN)[:, None]
    return np.where(place < n[text], first[text] + place, -1), text


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def _weights(emission: np.ndarray, there: np.ndarray) -> np.ndarray:
    return np.where(there[:, :, None], np.exp(emission - emission.max(axis=2, keepdims=True)), 1).astype(np.float64)


def messages(emission: np.ndarray, there: np.ndarray, moves: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What enters each run from the words before it, and from those behind it; ones at the ends of a text.

    ``text`` has each run's text, in order.
    """
    k = emission.shape[2]
    before, behind = np.ones((len(text), k)), np.ones((len(text), k))
    same = text[1:] == text[:-1]
    long_ = np.flatnonzero(np.append(same, False) | np.append(False, same))
    if not len(long_):
        return before, behind
    given, go = _weights(emission[:, long_], there[:, long_]), np.exp(moves)
    through = np.broadcast_to(np.eye(k), (len(long_), k, k))  # from the label before a run to that of its last word
    for t in range(len(given)):
        step = (through @ go) * given[t][:, None, :]
        through = np.where(there[t, long_][:, None, None], step / step.sum(axis=(1, 2), keepdims=True), through)
    own = text[long_]
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    size = np.diff(np.append(first, len(own)))
    start = given[0, first]
    for t in range(1, len(given)):  # the first run of a text has no label before it
        start = _normal(np.where(there[t, long_[first]][:, None], start @ go * given[t, first], start))
    last = start
    for run in range(1, size.max()):
        here = first[size > run] + run
        last = last[size[size > run - 1] > run] if run > 1 else last
        before[long_[here]] = last @ go
        last = _normal(np.einsum("ni,nij->nj", last, through[here]))
    for run in range(size.max() - 1, 0, -1):
        here = first[size > run] + run
        behind[long_[here - 1]] = _normal(np.einsum("nij,nj->ni", through[here], behind[long_[here]]))
    return before, behind


def forward_backward(emission: np.ndarray, there: np.ndarray, moves: np.ndarray, before: np.ndarray | float = 1.0,
                     behind: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities (place x run x label) and the expected number of moves between labels.

    ``emission`` has each word's scores, ``there`` marks words, ``moves`` has
    the scores of going from one label (row) to another; ``before`` and
    ``behind`` are the ``messages`` that enter each run.
    """
    steps, n, k = emission.shape
    given = _weights(emission, there)
    go, ahead = np.exp(moves), np.empty((steps, n, k))
    ahead[0] = _normal(given[0] * before)
    for t in range(1, steps):
        ahead[t] = np.where(there[t][:, None], _normal(ahead[t - 1] @ go * given[t] + 1e-300), ahead[t - 1])
    back, expected = np.ones((n, k)) if behind is None else behind, np.zeros((k, k))
    out = np.empty((steps, n, k))
    for t in range(steps - 1, -1, -1):
        out[t] = _normal(ahead[t] * back)
        if t:
            arriving = given[t] * back
            total = np.einsum("ni,ij,nj->n", ahead[t - 1], go, arriving)
            expected += go * ((ahead[t - 1] * (there[t] / total)[:, None]).T @ arriving)
            back = np.where(there[t][:, None], _normal(arriving @ go.T), back)
    return out, expected


@dataclass
class LanguageModel:
    languages: list[str]
    tables: list[np.ndarray]
    families: np.ndarray
    moves: np.ndarray

    def word_probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(word x language) probabilities and the first word of each text."""
        values, first = _values(texts, self.tables)
        out = np.zeros((len(values), len(self.languages)))
        if len(values):
            rows, text = _runs(first)
            scores = np.einsum("wfk,f->wk", values, self.families)[rows]
            found, _ = forward_backward(scores, rows >= 0, self.moves, *messages(scores, rows >= 0, self.moves, text))
            out[rows[rows >= 0]] = found[rows >= 0]
        return out, first

    def label(self, texts: list[str]) -> list[tuple[str, float, list[tuple[str, int]]]]:
        """For each text: language, its mean probability, and (language, words) of each stretch of words."""
        if not self.languages:
            return [(UNKNOWN, 0.0, []) for _ in texts]
        found, first = self.word_probabilities(texts)
        best = found.argmax(axis=1)
        total = np.concatenate((np.zeros((1, len(self.languages))), np.cumsum(found, axis=0)))
        out = []
        for text, a, b in zip(texts, first[:-1], first[1:]):
            if a == b or not any(map(str.isalpha, text)):
                out.append((UNKNOWN, 0.0, []))
                continue
            mean = (total[b] - total[a]) / (b - a)
            k = int(mean.argmax())
            edges = np.concatenate(([a], np.flatnonzero(np.diff(best[a:b])) + a + 1, [b]))
            stretches = [(self.languages[best[i]], int(j - i)) for i, j in zip(edges[:-1], edges[1:])]
            out.append((self.languages[k], float(min(mean[k], 1.0)), stretches))
        return out


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Learn word evidence from all texts; the chain's weights from texts whose evidence came from the others."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], [], np.ones(len(FAMILIES)), np.eye(0))
    gold = np.array([languages.index(x) for x in labels])
    half = [list(range(k, len(texts), 2)) for k in (0, 1)]
    tables = lambda own: [learn(f, [texts[i] for i in own], gold[own], len(languages), BITS) for f in FAMILIES]
    model = LanguageModel(languages, tables(range(len(texts))), np.ones(len(FAMILIES)), np.eye(len(languages)))
    if len(languages) < 2 or not half[1]:
        return model
    seen, parts, n = tables(half[0]), [], 0
    for part in chunks(texts[i] for i in half[1]):
        values, first = _values(part, seen)
        rows, text = _runs(first)
        padded = np.concatenate((values, np.zeros_like(values[:1])))
        parts.append((padded[rows], rows >= 0, gold[half[1]][n + text]))
        n += len(part)
        if sum(len(p[2]) for p in parts) >= RUNS:
            break
    values, there, label = (np.concatenate([p[i] for p in parts], axis=a) for i, a in enumerate((1, 1, 0)))
    target = np.eye(len(languages))[label]
    n_words = there.sum()
    stays = (there[1:].sum(axis=0)[:, None] * target).sum(axis=0)
    moment = [np.zeros(len(FAMILIES)), np.zeros_like(model.moves)]
    for _ in range(STEPS):
        found, expected = forward_backward(np.einsum("tnfk,f->tnk", values, model.families), there, model.moves)
        wrong = (target - found) * there[:, :, None]
        slope = (np.einsum("tnfk,tnk->f", values, wrong) / n_words - RIDGE * model.families,
                 (np.diag(stays) - expected) / n_words - RIDGE * model.moves)
        for m, g in zip(moment, slope):
            m *= 0.9
            m += g
        model.families += RATE * moment[0]
        model.moves += RATE * moment[1]
    return model


def fit_language(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                 sample: int = SAMPLE) -> LanguageModel:
    """Fit on about ``sample`` documents with a text and a language, chosen by a hash of their id."""
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(doc_id, text, lang)
    rows = sorted(thinned(known, doc_id, sample).collect(), key=lambda r: r[0])
    return fit([r[1] for r in rows], [r[2] for r in rows])


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct: ``lang``, its ``score`` from 0 to 1, and ``stretches`` of words in one language.

    Texts that are null or have no letter get ``und`` with score 0, and so do
    all texts if the model was fitted without any language.  A column named
    ``into`` is replaced; all others and the number of rows stay as they are.
    Memory grows with the longest text, by about 60 bytes a character.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for part in chunks(batch) for row in shared.value.label(part)]
            yield pd.DataFrame(rows, columns=["lang", "score", "stretches"])

    kind = "lang string, score double, stretches array<struct<lang:string,words:int>>"
    return docs.withColumn(into, F.pandas_udf(label, kind)(text))
