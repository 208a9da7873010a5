"""Quality rules on repeated text: how many characters lie in repeated lines and word runs.

Windows of several lengths are hashed from their words' hashes, and a window
whose hash occurs twice in the same text marks the words that it covers.  The
characters of marked words, divided by all characters in words, give one
coverage for each length; a text with too high a coverage is rejected.  Each
text is judged alone, so the work needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.llm.text_arrays import TextArrays, chunks, read_texts, shingles

#: Highest accepted share of characters inside repeated runs, by run length in words.
MAX_COVERAGE = {5: 0.30, 8: 0.25, 12: 0.20}
#: Highest accepted share of characters inside lines that repeat an earlier line.
MAX_LINE_COVERAGE = 0.30
#: Run length of the base rule, fewest words, and highest share of words in repeated runs (percent).
BASE_RUN, MIN_WORDS, MAX_REPEAT_PCT = 8, 20, 30

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "line_coverage double, run_coverage array<double>, base_failed boolean, kept boolean")
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _totals(per_item: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive items between each two bounds."""
    running = np.concatenate(([0], np.cumsum(per_item)))
    return running[bounds[1:]] - running[bounds[:-1]]


def _later_copies(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur at least twice, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    later[order[1:][same]] = True
    return repeated, later


def _words_in_repeats(arrays: TextArrays, owner: np.ndarray, n: int) -> np.ndarray:
    """Marks the words inside runs of ``n`` words that the same text has twice or more."""
    keys, at = shingles(arrays, n)
    repeated, _ = _later_copies(keys + owner[at].astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, at[repeated], 1)
    np.add.at(cover, at[repeated] + n, -1)
    return np.cumsum(cover[:-1]) > 0


def measure(texts: list[str]) -> pd.DataFrame:
    """The columns of ``RESULT`` for each text."""
    arrays = read_texts(texts)
    owner, first = arrays.owner(), arrays.first_word
    chars = np.concatenate(([0], np.cumsum((arrays.data & 0xC0) != 0x80)))
    word_chars = chars[arrays.ends] - chars[arrays.starts]
    total = _totals(word_chars, first)
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[arrays.data])))

    # lines: from the byte after a line feed up to the next one, where a word lies between
    breaks = np.flatnonzero(arrays.data == 10)
    starts, ends = breaks[:-1] + 1, breaks[1:]
    words_before = np.searchsorted(arrays.starts, breaks)
    filled = np.diff(words_before) > 0
    starts, ends = starts[filled], ends[filled]
    line_owner = np.searchsorted(arrays.text_starts, starts, side="right") - 1
    line_chars = np.diff(np.concatenate(([0], np.cumsum(word_chars)))[words_before])[filled]
    _, later = _later_copies(arrays.span_hash(starts, ends) + line_owner.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    bounds = np.searchsorted(line_owner, np.arange(len(texts) + 1))

    share = lambda part: part / np.maximum(total, 1)
    line_coverage = share(_totals(line_chars * later, bounds))
    marked = {n: _words_in_repeats(arrays, owner, n) for n in {BASE_RUN, *MAX_COVERAGE}}
    coverage = np.stack([share(_totals(word_chars * marked[n], first)) for n in MAX_COVERAGE], axis=1)
    repeat_words, n_words = _totals(marked[BASE_RUN], first), arrays.n_words
    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PCT * n_words)
    fine = (line_coverage <= MAX_LINE_COVERAGE) & (coverage <= list(MAX_COVERAGE.values())).all(axis=1)
    return pd.DataFrame({
        "n_words": n_words, "word_chars": total, "n_symbols": symbols[arrays.text_ends] - symbols[arrays.text_starts],
        "n_dup_lines": _totals(later, bounds), "n_repeat_words": repeat_words, "line_coverage": line_coverage,
        "run_coverage": list(coverage), "base_failed": base_failed, "kept": ~base_failed & fine})


def _measure_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [measure(part) for part in chunks(batch)]
        yield pd.concat(parts, ignore_index=True) if parts else measure([])


def with_repetition(docs: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """Add a struct column of word counts, repetition coverages and the verdict ``kept``.

    A null text counts as empty; texts without words have coverage 0 and fail
    the base rule, which asks for ``MIN_WORDS`` words.  All other columns and
    the number of rows stay as they are.
    """
    return docs.withColumn(into, F.pandas_udf(_measure_all, RESULT)(text))
