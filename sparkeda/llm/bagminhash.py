"""BagMinHash signatures: two multisets agree in a position with the probability of their weighted Jaccard similarity.

A multiset is a region of unit cells: an element that occurs ``w`` times covers
the levels 0 to w - 1.  Every element has a Poisson process of points over
(time, level, signature position), drawn from the element's hash and so the
same in all texts, and a position's value is the first point inside the region.
Levels are drawn in blocks of doubling size, points outside the region are
left out, so a count of a thousand needs ten processes and not a thousand.
Points are drawn only up to the time by which all positions are likely to be
filled; texts that still have gaps are drawn again up to twice that time.
"""

from __future__ import annotations

import numpy as np

from sparkeda.llm.text_arrays import mix, read_texts, shingles

WORDS = 5
BANDS, ROWS = 32, 7
SIZE = BANDS * ROWS
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def bags(texts: list[str], n: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle hash, count) of the distinct runs of ``n`` lower-cased words of each text."""
    arrays = read_texts(texts, lower=True)
    keys, at = shingles(arrays, n)
    if not len(keys):
        return np.empty(0, np.int64), keys, np.empty(0, np.int64)
    owner = arrays.owner()[at]
    salted = keys + owner.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    order = np.argsort(salted)
    first = np.flatnonzero(np.concatenate(([True], np.diff(salted[order]) != 0)))
    one = order[first]
    return owner[one], keys[one], np.diff(np.append(first, len(keys)))


def _draw(text: np.ndarray, keys: np.ndarray, counts: np.ndarray, until: np.ndarray, values: np.ndarray) -> None:
    """Lower ``values`` (text x position) by all points of the elements up to each text's time."""
    blocks = np.ceil(np.log2(counts)).astype(np.int64) + 1
    text, key, count = (np.repeat(a, blocks) for a in (text, keys, counts))
    block = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    size = np.where(block == 0, 1, 1 << np.maximum(block - 1, 0))
    low = np.where(block == 0, 0, size)
    key = mix(key + block.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    time = np.zeros(len(text))
    flat = values.reshape(-1)
    while len(text):
        together = int(np.clip(40_000 // len(text), 1, 64))  # points of each process drawn at once
        seeds = mix(key[:, None] + _NEXT * np.arange(1, together + 1, dtype=np.uint64))
        key = key + _NEXT * np.full(1, together, np.uint64)
        wait = -np.log(((seeds >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / size[:, None]
        wait[:, 0] += time
        times = np.cumsum(wait, axis=1) if together > 1 else wait
        time = times[:, -1]
        places = mix(seeds)
        level = low[:, None] + ((places & np.uint64(0xFFFFFFFF)) * size[:, None].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        inside = (times <= until[text][:, None]) & (level < count[:, None])
        position = ((places >> np.uint64(32)) * np.uint64(SIZE) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(flat, (text[:, None] * SIZE + position)[inside], times[inside].astype(np.float32))
        more = time <= until[text]
        text, key, count, size, low, time = (a[more] for a in (text, key, count, size, low, time))


def signatures(texts: list[str]) -> np.ndarray:
    """One row of ``SIZE`` values for each text; infinite where a text has fewer words than a shingle."""
    text, keys, counts = bags(texts)
    values = np.full((len(texts), SIZE), np.inf, np.float32)
    weight = np.bincount(text, counts, len(texts))
    until = (np.log(SIZE) + 2) * SIZE / np.maximum(weight, 1)
    while len(text):
        _draw(text, keys, counts, until, values)
        gaps = np.isinf(values).any(axis=1)[text]
        text, keys, counts = text[gaps], keys[gaps], counts[gaps]
        until *= 2
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each band of a signature and the band's number."""
    rows = values.view(np.uint32).reshape(len(values), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        key = mix(key * _NEXT + rows[:, :, k])
    return key.view(np.int64)


def similarities(left: list[str], right: list[str]) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingle multisets of paired texts."""
    n = len(left)
    text, keys, counts = bags([*left, *right])
    pair = text % n
    order = np.lexsort((keys, pair))
    pair, keys, counts = pair[order], keys[order], counts[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (keys[1:] == keys[:-1]))
    common = np.bincount(pair[both], np.minimum(counts[both], counts[both + 1]), n)
    return common / np.maximum(np.bincount(pair, counts, n) - common, 1)


def cells(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each element of each multiset; one that occurs ``w`` times is ``w`` different ones."""
    text, keys, counts = bags(texts)
    level = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(text, counts), mix(np.repeat(keys, counts) + level.astype(np.uint64) * _NEXT)


def rarest(texts: list[str], load: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, leads, size) of each text's rarest elements, as many as a similar text must share one of.

    ``load`` counts elements by hash, modulo its length, and so orders them
    from rare to common in the same way for all texts.  If two texts have a
    similarity of ``least``, the first that they share lies among the returned
    ones of both, and ``leads`` in the one with fewer elements.
    """
    text, hashes = cells(texts)
    order = np.lexsort((hashes, load[(hashes % np.uint64(len(load))).astype(np.int64)], text))
    text, hashes = text[order], hashes[order]
    size = np.bincount(text, minlength=len(texts))[text]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    # so many elements must be shared with any text, and with one that is not smaller
    any_, larger = (np.ceil(share * size - 1e-9) for share in (least, 2 * least / (1 + least)))
    kept = place <= size - any_
    return text[kept], hashes[kept], (place <= size - larger)[kept], size[kept]


def cross_similarities(texts: list[str], left: np.ndarray, right: np.ndarray, columns: int = 4096) -> np.ndarray:
    """Exact weighted Jaccard similarity of each text of ``left`` with each of ``right`` (places in ``texts``).

    Of a text with itself it is too low: what no other text has is left out.
    An element that occurs ``w`` times counts as ``w`` different ones, so that
    common weights are a matrix product, taken over ``columns`` elements at once.
    """
    text, hashes = cells(texts)
    weight = np.bincount(text, minlength=len(texts))
    order = np.argsort(hashes)
    text, hashes = text[order], hashes[order]
    new = np.concatenate(([True], hashes[1:] != hashes[:-1])) if len(hashes) else np.empty(0, bool)
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1 if len(hashes) else new
    text, column = text[shared], np.cumsum(new[shared]) - 1
    common = np.zeros((len(left), len(right)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, (at, at + columns))
        has = np.zeros((len(texts), int(column[b - 1]) - at + 1), np.float32)
        has[text[a:b], column[a:b] - at] = 1
        common += has[left] @ has[right].T
    return common / np.maximum(weight[left][:, None] + weight[right] - common, 1)
