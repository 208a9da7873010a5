"""Find short benchmark items inside long documents.

Item and document differ too much in size for their MinHash signatures to
agree, so both sides are cut to size: items fall into classes by their number
of word shingles, each up to twice the class before, and for each class
documents are read in half-overlapping windows of twice its size.  A run as
long as an item then lies whole inside a window of which it is a good part.  A
window that shares the minimum of one of ``HASHES`` hash functions with an item
makes a candidate, and the share of the item's shingles found in the document
decides.  Items of fewer words than a shingle are looked for as a whole.  The
items travel to the documents in blocks of bounded size, one after another, so
documents are never shuffled and no process holds more than one block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.llm.storage import free_name, stored
from sparkeda.llm.text_arrays import chunks, mix, read_texts, shingles

WORDS = 5
MIN_CONTAINMENT = 0.8
HASHES = 48
ITEMS_AT_ONCE = 20_000
#: Odd factors; each orders the (already scrambled) upper halves of shingle hashes anew.
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _short(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.uint32)


class ItemIndex:
    """MinHash minima and shingle sets of up to ``ITEMS_AT_ONCE`` items."""

    def __init__(self, texts: list[str]):
        arrays = read_texts(texts, lower=True)
        keys, at = shingles(arrays, WORDS)
        owner = arrays.owner()[at]
        #: For each number of words below ``WORDS``: hashes of the items that have so many, in order, and the items.
        self.short = {}
        for n in range(1, WORDS):
            runs, first = shingles(arrays, n)
            whole = np.flatnonzero(arrays.n_words[arrays.owner()[first]] == n)
            order = whole[np.argsort(runs[whole])]
            if len(order):
                self.short[n] = runs[order], arrays.owner()[first[order]]
        self.sets = [np.unique(keys[a:b]) for a, b in
                     zip(*(np.searchsorted(owner, np.arange(len(texts)), side=s) for s in ("left", "right")))]
        by_class: dict[int, list[int]] = {}
        for item, found in enumerate(self.sets):
            if len(found):
                by_class.setdefault(1 << (len(found) - 1).bit_length(), []).append(item)
        self.classes = []
        for size, items in sorted(by_class.items()):
            minima = np.stack([(_short(self.sets[i]) * _FACTORS[:, None]).min(axis=1) for i in items], axis=1)
            present = np.zeros((HASHES, 1 << 16), bool)
            for k, row in enumerate(minima):
                present[k, row & np.uint32(0xFFFF)] = True
            self.classes.append((size, np.array(items), minima, present))

    def search(self, texts: list[str], least: float) -> list[list[tuple[int, float]]]:
        """For each text: the items that it contains to a share of ``least``, with the share."""
        found: list[list[tuple[int, float]]] = [[] for _ in texts]
        arrays = read_texts(texts, lower=True)
        for n, (hashes, items) in self.short.items():
            runs, at = shingles(arrays, n)
            low, high = (np.searchsorted(hashes, runs, side=side) for side in ("left", "right"))
            hit = np.flatnonzero(low < high)
            owner = arrays.owner()[at[hit]]
            for text, a, b in np.unique(np.stack((owner, low[hit], high[hit])), axis=1).T:
                found[text] += [(int(i), 1.0) for i in items[a:b]]
        keys, at = shingles(arrays, WORDS)
        if not len(keys):
            return found
        owner = arrays.owner()[at]
        first = np.searchsorted(owner, np.arange(len(texts) + 1))
        candidates = set()
        steps, bounds, size_before = [], first, 1  # of each class: where its half windows start in those of the class before
        for size, *_ in self.classes:
            n = -(-np.diff(bounds) // (size // size_before))
            after = np.concatenate(([0], np.cumsum(n)))
            text = np.repeat(np.arange(len(texts)), n)
            steps.append((bounds[text] + (np.arange(len(text)) - after[text]) * (size // size_before), text[1:] == text[:-1], text))
            bounds, size_before = after, size
        short = _short(keys)
        for k, factor in enumerate(_FACTORS):
            low = short * factor
            for (_, items, minima, present), (starts, inside, text) in zip(self.classes, steps):
                low = np.minimum.reduceat(low, starts)
                window = low.copy()
                np.minimum(low[:-1], low[1:], out=window[:-1], where=inside)
                for w in np.flatnonzero(present[k, window & np.uint32(0xFFFF)]):
                    for i in items[minima[k] == window[w]]:
                        candidates.add((int(text[w]), int(i)))
        whole: dict[int, np.ndarray] = {}
        for text, item in sorted(candidates):
            if text not in whole:
                whole = {text: np.unique(keys[first[text] : first[text + 1]])}
            share = float(np.isin(self.sets[item], whole[text], assume_unique=True).mean())
            if share >= least:
                found[text].append((item, share))
        return found


def _search(index: Broadcast, ids: list, least: float) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[(ids[i], share) for i, share in hits] for part in chunks(batch)
                             for hits in index.value.search(part, least)], dtype=object)
    return search


def with_items(docs: DataFrame, items: DataFrame, text: str = "text", into: str = "items", item_id: str = "item_id",
               item_text: str = "text", least: float = MIN_CONTAINMENT) -> DataFrame:
    """Add an array of (item, containment) with the items that each document contains.

    Words are compared in lower case.  Containment is the share of an item's
    distinct runs of five words that occur in the document; items of fewer
    words are contained if all of their words follow each other there.  Items
    without a word are never reported, and null texts contain nothing.  A column
    named ``into`` is replaced; all others and the number of rows stay as they
    are.  With more than ``ITEMS_AT_ONCE`` items the documents are written once
    and read again for each block of items.
    """
    key = items.schema[item_id].dataType.simpleString()
    kind = f"array<struct<item:{key},containment:double>>"
    n = math.ceil(items.count() / ITEMS_AT_ONCE)

    def search(block: int) -> Callable:
        own = items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(max(n, 1))) == block).select(item_id, item_text)
        rows = [r for r in own.collect() if r[1]]
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r[1] for r in rows]))
        return F.pandas_udf(_search(index, [r[0] for r in rows], least), kind)

    if n <= 1:
        return docs.withColumn(into, search(0)(text))
    row, hits = free_name(docs, "_row"), free_name(docs, "_hits")
    numbered = stored(docs.drop(into).withColumn(row, F.monotonically_increasing_id()), "documents")
    found = None
    for block in range(n):
        own = stored(numbered.select(row, search(block)(text).alias(hits)).where(F.size(hits) > 0), "items")
        found = own if found is None else found.union(own)
    found = found.groupBy(row).agg(F.flatten(F.collect_list(hits)).alias(into))
    return numbered.join(found, row, "left").withColumn(into, F.coalesce(into, F.array().cast(kind))).drop(row)
