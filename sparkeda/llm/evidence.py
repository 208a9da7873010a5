"""Which labels a word speaks for, learned from the documents that hold its spelling.

For each family of features (whole words, first and last letters, letter
n-grams) a table maps a feature's hash to one value per label: the logarithm
of how much likelier the label is among labelled documents with that feature,
shrunk towards no difference where few documents have it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sparkeda.llm.text_arrays import TextArrays, chunks, mix, read_texts

#: Documents' worth of belief that a feature says nothing.
DOUBT = 4.0


@dataclass(frozen=True)
class Family:
    """Features of a word: all of it (0, ""), its ends, or all runs of ``length`` bytes inside."""

    length: int
    place: str  # "word", "start", "end" or "inside"

    def spans(self, arrays: TextArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, number of the word) of each feature, in order of the words."""
        starts, ends = arrays.starts, arrays.ends
        words = np.arange(len(starts))
        if self.place == "start":
            return starts, np.minimum(starts + self.length, ends), words
        if self.place == "end":
            return np.maximum(ends - self.length, starts), ends, words
        if self.place == "inside":  # a word that is too short counts as one run
            n = np.maximum(ends - starts - self.length + 1, 1)
            word = np.repeat(words, n)
            at = starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n)
            return at, np.minimum(at + self.length, ends[word]), word
        return starts, ends, words

    def buckets(self, arrays: TextArrays, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """(bucket, number of the word) of each feature."""
        start, end, word = self.spans(arrays)
        hashed = arrays.word_hash if self.place == "word" else arrays.span_hash(start, end)
        return (mix(hashed + np.uint64(self.length)) >> np.uint64(64 - bits)).astype(np.int64), word


def learn(family: Family, texts: list[str], labels: np.ndarray, n_labels: int, bits: int) -> np.ndarray:
    """The table (bucket x label) of one family; each document counts once for a feature."""
    counts = np.zeros((n_labels, 1 << bits))
    at = 0
    for part in chunks(texts):
        arrays = read_texts(part, lower=True, plain=True)
        bucket, word = family.buckets(arrays, bits)
        owner = arrays.owner()[word]
        once = np.unique((owner << bits) + bucket)
        label, bucket = labels[at + (once >> bits)], once & (1 << bits) - 1
        for k in range(n_labels):
            counts[k] += np.bincount(bucket[label == k], minlength=1 << bits)
        at += len(part)
    share = (np.bincount(labels, minlength=n_labels) + 1.0) / (len(labels) + n_labels)
    value = np.log((counts + DOUBT * share[:, None]) / (counts.sum(axis=0) + DOUBT) / share[:, None])
    return np.ascontiguousarray(value.T, np.float32)
