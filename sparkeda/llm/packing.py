"""Pack tokenized documents into sequences of a fixed length with as little padding as possible.

Minimum bin slack: each sequence starts with the longest piece that is left,
and a subset-sum over the remaining lengths, held as the bits of one integer,
finds the combination that fills it best.  Which documents have those lengths
does not matter, so the search runs on the number of pieces of each length.
A combination stays the fullest one until a length in it runs out, and is
repeated until then.  The plan therefore has at most one entry for each
length and use, however many documents there are; the documents are then
dealt to it by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import string
import struct
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.llm.ranks import with_rank
from sparkeda.llm.storage import free_name, stored

CAPACITY = 4096
CACHED_WORDS = 200_000
_OUT_BYTES = 2_000_000


class WordTokens(dict):
    """Token ids of a word, as little-endian 32-bit bytes, worked out once for each word.

    For a tokenizer that drops white space and never joins characters across it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _encode(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(string.punctuation)
        plain = core.lower()
        if not plain.isalpha() or "Σ" in core or not unicodedata.is_normalized("NFC", core):
            ids = self._encode(word)
        elif plain != word:  # letters and the marks after them never share a token
            ids = self[plain] if core == word else self[plain] + self[word[len(core):]]
        else:
            symbols = word if word.isascii() else self._bytes.pre_tokenize_str(word)[0][0]
            ids = _packed([token.id for token in self._model.tokenize(symbols)])
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split, but not to tokenizers
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.split()))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _word_tokens(path: str, changed: int) -> WordTokens:
    """Kept for the next partition in the same process, as long as the file is the same."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each document, cut only where they exceed ``capacity``.

    Columns: the id column, ``piece`` (from 0), ``start`` (the document's ids
    before the piece), ``length`` and ``ids`` (little-endian 32-bit).  Every
    document ends with ``end_id``; a null text counts as empty, so it gives
    one piece of length 1.
    """
    end = end_id.to_bytes(4, "little")
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(tokenizer, os.stat(tokenizer).st_mtime_ns)
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            rows, pieces, starts, ids, size = [], [], [], [], 0

            def flush() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    [doc_id, "piece", "start", "length", "ids"])

            for row in range(len(batch)):
                whole = words.text(texts[row].as_py() or "") + end
                for piece, at in enumerate(range(0, len(whole), 4 * capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    ids.append(whole[at : at + 4 * capacity])
                size += len(whole)
                if size > _OUT_BYTES:
                    yield flush()
                    rows, pieces, starts, ids, size = [], [], [], [], 0
                if len(words) > CACHED_WORDS:
                    words.clear()
            if rows:
                yield flush()

    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {kind}, piece int, start long, length long, ids binary")


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """The longest length that is left, then those that together fill ``capacity`` best."""
    lengths = sorted(counts, reverse=True)
    first, room = lengths[0], capacity - lengths[0]
    reach, full = 1, (1 << room + 1) - 1
    steps = []  # (length, copies taken together, sums reached before it)
    for length in lengths:
        if reach >> room & 1:
            break
        left, together = min(counts[length] - (length == first), room // length), 1
        while left > 0:
            take = min(together, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & full
            left, together = left - take, 2 * together
    target, chosen = reach.bit_length() - 1, [first]
    for length, take, before in reversed(steps):
        if not before >> target & 1:
            chosen += [length] * take
            target -= length * take
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each length: (first rank, first sequence, pieces in each sequence, offset of the first).

    ``counts`` has the number of pieces of each length up to ``capacity``.
    """
    left = {length: n for length, n in counts.items() if n}
    used: dict[int, int] = defaultdict(int)
    uses: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    sequence = 0
    while left:
        chosen = fullest(left, capacity)
        copies = {length: chosen.count(length) for length in dict.fromkeys(chosen)}
        times = min(left[length] // n for length, n in copies.items())
        offset = 0
        for length, n in copies.items():
            uses[length].append((used[length], sequence, n, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += times
    return dict(uses)


def pack(pieces: DataFrame, capacity: int = CAPACITY, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``keys`` name each piece.  Pieces of a sequence lie next to each other
    from offset 0.  Other columns are kept, but for older ones named like the
    two that are added; leave wide ones out and join them later, because the
    rows are shuffled.  Only the counts of at most
    ``capacity`` lengths reach the driver.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    rank, place_ = free_name(pieces, "_rank"), free_name(pieces, "_place")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    uses = plan(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = []
        for n, r in zip(length, rank):
            first, sequence, copies, offset = uses[n][bisect_right(uses[n], r, key=lambda u: u[0]) - 1]
            out.append((sequence + (r - first) // copies, offset + (r - first) % copies * n))
        return pd.DataFrame(out, columns=["sequence_id", "offset"], dtype="int64")

    ranked = with_rank(pieces, ["length"], list(keys), rank).withColumn(place_, place("length", rank))
    return ranked.select(*pieces.columns, f"{place_}.sequence_id", f"{place_}.offset")
