"""Co-moments of all pairs of numeric columns, in blocks that can be merged.

A task turns its rows into a few matrix products over all columns at once and
sends one row for each pair: how many rows hold both values, and their means,
squared deviations and ranges.  No row is multiplied into its pairs.  Blocks
from tasks, files or batches merge into those of all their rows, so a stored
block never has to be computed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expressions import present

FIELDS = ["n", "mean_x", "mean_y", "sxx", "syy", "sxy", "low_x", "high_x", "low_y", "high_y"]
SCHEMA = "i int, j int, n long, " + ", ".join(f"{name} double" for name in FIELDS[1:])


@dataclass
class Block:
    """Matrices over (column a, column b), each over the rows where both have a value; ``mean`` etc. are of a."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def merge(self, other: Block) -> Block:
        n = self.n + other.n
        weight = np.divide(self.n * other.n, n, out=np.zeros_like(n), where=n > 0)
        share = np.divide(other.n, n, out=np.zeros_like(n), where=n > 0)
        apart = np.where(self.n > 0, other.mean - self.mean, 0)
        mean = np.where(self.n > 0, self.mean + apart * share, other.mean)
        apart = np.where(other.n > 0, apart, 0)
        return Block(n, np.where(other.n > 0, mean, self.mean), self.squares + other.squares + apart ** 2 * weight,
                     self.products + other.products + apart * apart.T * weight, np.minimum(self.low, other.low),
                     np.maximum(self.high, other.high))


def block_of(x: np.ndarray) -> Block:
    """The block of some rows; NaN is missing, and an infinite value makes the deviations of its pairs NaN."""
    finite = np.isfinite(x)
    there, infinite = finite.astype(float), np.isinf(x).astype(float)
    centre = np.divide(np.where(finite, x, 0).sum(0), finite.sum(0), out=np.zeros(x.shape[1]), where=finite.any(0))
    c = np.where(finite, x - centre, 0)
    n = there.T @ there
    total = c.T @ there
    mean = np.divide(total, n, out=np.zeros_like(n), where=n > 0)
    spoiled = np.where(infinite.T @ (there + infinite) + there.T @ infinite > 0, np.nan, 0)
    low, high = np.full_like(n, np.inf), np.full_like(n, -np.inf)
    for b in range(x.shape[1]):
        own = np.where(finite[:, [b]] & finite, x, np.nan)
        low[:, b], high[:, b] = np.fmin.reduce(own, 0, initial=np.inf), np.fmax.reduce(own, 0, initial=-np.inf)
    return Block(n, centre[:, None] + mean, (c * c).T @ there - total * mean + spoiled,
                 c.T @ c - total * mean.T + spoiled, low, high)


def _rows_of(block: Block, group: list) -> pa.RecordBatch:
    i, j = np.triu_indices(len(block.n), 1)
    columns = [i.astype(np.int32), j.astype(np.int32), block.n[i, j].astype(np.int64), block.mean[i, j], block.mean[j, i],
               block.squares[i, j], block.squares[j, i], block.products[i, j], block.low[i, j], block.high[i, j],
               block.low[j, i], block.high[j, i]]
    groups = [pa.array([g] * len(i), pa.string()) for g in group]
    return pa.RecordBatch.from_arrays([*groups, *map(pa.array, columns)], names=["group"] * len(groups) + ["i", "j", *FIELDS])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = None
    for batch in batches:
        if batch.num_rows:
            block = block_of(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            found = block if found is None else found.merge(block)
    if found is not None:
        yield _rows_of(found, [])


def _grouped_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, Block] = {}
    for batch in batches:
        codes = batch.column(0).dictionary_encode()
        values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
        for code, group in enumerate(codes.dictionary.to_pylist()):
            block = block_of(values[codes.indices.to_numpy(zero_copy_only=False) == code])
            found[group] = found[group].merge(block) if group in found else block
    for group, block in found.items():
        yield _rows_of(block, [group])


def pair_moments(df: DataFrame, names: list[str], by: Column | None = None) -> DataFrame:
    """Blocks (``SCHEMA``) of every pair i < j of the numeric columns ``names``: one row for each pair and task.

    With ``by``, a text of which a task sees few values, there is a block for
    each of its values, named in a column ``group`` in front.
    """
    values = [present(df, n).cast("double").alias(f"c{i}") for i, n in enumerate(names)]
    if by is None:
        return df.select(*values).mapInArrow(_blocks, SCHEMA)
    return df.select(by.alias("group"), *values).mapInArrow(_grouped_blocks, f"group string, {SCHEMA}")


def merge_blocks(blocks: Column) -> Column:
    """One block from an array of them, as structs of ``FIELDS``."""
    def merge(a: Column, b: Column) -> Column:
        n = a["n"] + b["n"]
        share = b["n"] / F.greatest(n, F.lit(1))  # blocks of infinite values alone have no rows
        weight, dx, dy = a["n"] * share, b["mean_x"] - a["mean_x"], b["mean_y"] - a["mean_y"]
        return F.struct(
            n.alias("n"), (a["mean_x"] + dx * share).alias("mean_x"), (a["mean_y"] + dy * share).alias("mean_y"),
            (a["sxx"] + b["sxx"] + dx * dx * weight).alias("sxx"), (a["syy"] + b["syy"] + dy * dy * weight).alias("syy"),
            (a["sxy"] + b["sxy"] + dx * dy * weight).alias("sxy"), F.least(a["low_x"], b["low_x"]).alias("low_x"),
            F.greatest(a["high_x"], b["high_x"]).alias("high_x"), F.least(a["low_y"], b["low_y"]).alias("low_y"),
            F.greatest(a["high_y"], b["high_y"]).alias("high_y"))
    return F.when(F.size(blocks) > 0, F.reduce(F.slice(blocks, 2, F.greatest(F.size(blocks), F.lit(1))), blocks[0], merge))


def merged_moments(blocks: DataFrame, keys: tuple[str, ...] = ("i", "j")) -> DataFrame:
    """One block for each pair from any number of them."""
    own = blocks.where("n > 0 or isnan(sxy)").groupBy(*keys).agg(F.collect_list(F.struct(*FIELDS)).alias("_b"))
    return own.select(*keys, merge_blocks(F.col("_b")).alias("_m")).select(*keys, "_m.*")


def correlation_of_moments() -> Column:
    """Pearson's r of a merged block; null if a side is constant, or fewer than two rows or an infinite value are in it."""
    varies = (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    r = F.try_divide("sxy", F.sqrt(F.col("sxx") * F.col("syy")))
    return F.when(varies & ~F.isnan(r), r)
