"""Toxicity of whole texts by a bidirectional gated recurrent network with attention.

Inputs of a word are its own evidence for toxicity and that of the letter runs
inside it, so that misspelt and inflected forms count.  The network reads
windows of ``WINDOW`` words that overlap by half, weighs their words by
attention and gives each window a score; a text's score is a logistic function
of its windows' scores.  Training runs in NumPy on a bounded sample.  The
evidence for one half of the sample is learned from the other half, so the
network sees during training how reliable it is on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.llm.evidence import Family, learn
from sparkeda.llm.regression import logistic
from sparkeda.llm.samples import labelled_texts
from sparkeda.llm.text_arrays import chunks, read_texts

WINDOW, STRIDE = 32, 16
UNITS = 8
BITS = 20
FAMILIES = (Family(0, "word"), Family(4, "inside"), Family(6, "inside"))
INPUTS = 5
#: Most labelled documents that the model is fitted on.
SAMPLE = 6000
STEPS, BATCH, RATE, WINDOWS_PER_TEXT = 500, 256, 0.01, 12


def _inputs(texts: list[str], tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Evidence of each word, after one empty row, and the first word of each text."""
    arrays = read_texts(texts, lower=True, plain=True)
    out = np.zeros((len(arrays.starts) + 1, INPUTS), np.float32)
    column = 0
    for family, table in zip(FAMILIES, tables):
        bucket, word = family.buckets(arrays, BITS)
        value = table[bucket]
        if family.place == "word":
            out[1:, column] = value
            column += 1
        elif len(value):
            first = np.searchsorted(word, np.arange(len(arrays.starts)))
            out[1:, column] = np.maximum.reduceat(value, first)
            out[1:, column + 1] = np.add.reduceat(value, first) / np.diff(np.append(first, len(word)))
            column += 2
    return out, arrays.first_word


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(window x place) of rows in ``_inputs``, 0 beyond a text's end, and each window's text."""
    n = np.diff(first)
    count = np.where(n > 0, np.maximum(-(-(n - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(n)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    place = start[:, None] + np.arange(WINDOW)
    return np.where(place < n[text][:, None], first[text][:, None] + place + 1, 0), text


def _tables(texts: list[str], labels: np.ndarray) -> list[np.ndarray]:
    return [np.ascontiguousarray(learn(f, texts, labels, 2, BITS)[:, 1]) for f in FAMILIES]


class Network:
    """Two gated recurrent layers (one for each direction), attention, and a linear output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"attend": np.zeros(2 * UNITS, np.float32), "out": draw(2 * UNITS), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"in_{d}": draw(INPUTS, 3 * UNITS), f"state_{d}": draw(UNITS, 3 * UNITS),
                       f"bias_{d}": np.zeros(3 * UNITS, np.float32)}

    def _run(self, x: np.ndarray, there: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """States (place x window x unit) of one direction; places outside a text leave the state as it is."""
        steps = range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1)
        state, weights, u = np.zeros((x.shape[1], UNITS), np.float32), self.p[f"state_{d}"], UNITS
        out = np.empty((WINDOW, x.shape[1], UNITS), np.float32)
        for t in steps:
            given = x[t] @ self.p[f"in_{d}"] + self.p[f"bias_{d}"]
            held = state @ weights
            gates = np.tanh((given[:, : 2 * u] + held[:, : 2 * u]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            new = np.tanh(given[:, 2 * u :] + gates[:, u:] * held[:, 2 * u :])
            stay = gates[:, :u] * there[t] + (1 - there[t])
            if keep is not None:
                keep.append((t, state, gates, new, held[:, 2 * u :], stay))
            state = new + stay * (state - new)
            out[t] = state
        return out

    def scores(self, x: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-odds of each window; ``x`` is place x window x input, ``there`` place x window x 1."""
        steps = {"f": None, "b": None} if keep is None else {"f": [], "b": []}
        states = np.concatenate([self._run(x, there, d, steps[d]) for d in "fb"], axis=2)
        heat = states @ self.p["attend"] - 1e9 * (1 - there[:, :, 0])
        share = np.exp(heat - heat.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("twu,tw->wu", states, share)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "share": share, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"]

    def gradient(self, x: np.ndarray, there: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        kept: dict = {}
        score = self.scores(x, there, kept)
        error = (1 / (1 + np.exp(-score)) - label).astype(np.float32) / len(label)
        states, share, u = kept["states"], kept["share"], UNITS
        grad = {"out": kept["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_share = np.einsum("twu,wu->tw", states, to_pooled)
        to_heat = share * (to_share - (share * to_share).sum(axis=0))
        grad["attend"] = np.einsum("twu,tw->u", states, to_heat)
        to_states = share[:, :, None] * to_pooled + to_heat[:, :, None] * self.p["attend"]
        for d, part in (("f", slice(0, u)), ("b", slice(u, 2 * u))):
            weights = self.p[f"state_{d}"]
            grad |= {f"{k}_{d}": np.zeros_like(self.p[f"{k}_{d}"]) for k in ("in", "state", "bias")}
            later = np.zeros((x.shape[1], u), np.float32)
            for t, before, gates, new, held, stay in reversed(kept["steps"][d]):
                later = later + to_states[t, :, part]
                to_new = later * (1 - stay) * (1 - new**2)
                to_stay = later * (before - new) * there[t] * gates[:, :u] * (1 - gates[:, :u])
                reset = gates[:, u:]
                to_reset = to_new * held * reset * (1 - reset)
                to_given = np.concatenate([to_stay, to_reset, to_new], axis=1)
                to_held = np.concatenate([to_stay, to_reset, to_new * reset], axis=1)
                grad[f"in_{d}"] += x[t].T @ to_given
                grad[f"bias_{d}"] += to_given.sum(axis=0)
                grad[f"state_{d}"] += before.T @ to_held
                later = later * stay + to_held @ weights.T
        return grad

    def train(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> None:
        """Adam over random batches; ``x`` is place x window x input."""
        rng = np.random.default_rng(1)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for step in range(1, STEPS + 1):
            own = rng.integers(0, len(labels), min(BATCH, len(labels)))
            rate = RATE * (1 - step / (STEPS + 1))
            for k, g in self.gradient(x[:, own], there[:, own], labels[own]).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                self.p[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


def _summaries(score: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Of each text's window scores: highest, share of positive ones, mean, and the log of their number."""
    out = np.zeros((n_texts, 5))
    out[:, 4] = 1
    if len(score):
        count = np.bincount(text, minlength=n_texts)
        some = count > 0
        first = np.flatnonzero(np.concatenate(([True], np.diff(text) != 0)))
        out[some, 0] = np.maximum.reduceat(score, first)
        out[some, 1] = (np.bincount(text, 1 / (1 + np.exp(-score)), n_texts) / np.maximum(count, 1))[some]
        out[some, 2] = (np.bincount(text, score, n_texts) / np.maximum(count, 1))[some]
        out[some, 3] = np.log(count[some])
    return out


@dataclass
class ToxicityModel:
    tables: list[np.ndarray]
    network: Network
    weights: np.ndarray

    def window_scores(self, texts: list[str], tables: list[np.ndarray]) -> np.ndarray:
        """Summaries of the window scores of each text."""
        inputs, first = _inputs(texts, tables)
        rows, text = _windows(first)
        score = [self.network.scores(inputs[own.T], (own.T > 0)[:, :, None].astype(np.float32))
                 for own in (rows[at : at + 2048] for at in range(0, len(rows), 2048))]
        return _summaries(np.concatenate(score) if score else np.empty(0), text, len(texts))

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.window_scores(texts, self.tables) @ self.weights, -30, 30)))


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit on labelled texts; without both labels among them every text scores their share of 1 (or 0)."""
    label = np.asarray(labels, np.int64)
    model = ToxicityModel(_tables(texts, label), Network(), np.zeros(5))
    if len(np.unique(label)) < 2:
        model.weights[4] = 30.0 if label.any() else -30.0
        return model
    fold = np.zeros(len(label), np.int64)
    for k in (0, 1):
        fold[np.flatnonzero(label == k)[::2]] = 1
    rng, parts, others = np.random.default_rng(2), [], {}
    for k in (0, 1):
        learned = np.flatnonzero(fold != k)
        others[k] = _tables([texts[i] for i in learned], label[learned])
        own = np.flatnonzero(fold == k)
        at = 0
        for part in chunks(texts[i] for i in own):
            inputs, first = _inputs(part, others[k])
            rows, text = _windows(first)
            pick = rng.random(len(text)) * np.bincount(text, minlength=len(part))[text] < WINDOWS_PER_TEXT
            parts.append((inputs[rows[pick]], rows[pick] > 0, label[own][at + text[pick]]))
            at += len(part)
    x, there, y = (np.concatenate(p) for p in zip(*parts))
    model.network.train(np.ascontiguousarray(x.transpose(1, 0, 2)), there.T[:, :, None].astype(np.float32), y)
    summaries = np.zeros((len(label), 5))
    for k in (0, 1):
        own = np.flatnonzero(fold == k)
        summaries[own] = np.concatenate([model.window_scores(part, others[k]) for part in chunks(texts[i] for i in own)])
    model.weights = logistic(summaries, label)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit on about ``sample`` documents with a label, chosen by a hash of their id."""
    return fit(*labelled_texts(docs, labels, label, sample))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 for each whole text.

    Null texts and texts without a word get the model's score for an empty
    text.  All other columns and the number of rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [shared.value.scores(part) for part in chunks(batch)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn(into, F.pandas_udf(score, "double")(text))
