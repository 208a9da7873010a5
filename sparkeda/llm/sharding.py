"""Shards of nearly equal size in bytes, where equal texts stay together.

Karmarkar-Karp differencing: every group of equal texts starts as a partition
of its own, with all of its bytes in one part.  The two partitions whose parts
differ most in size are combined, the largest part of one with the smallest of
the other, until one is left.  Blocks of groups are reduced in parallel; the
partition that remains of each block is an item of the next level, so no task
sees more than ``FAN_IN`` items and the number of levels grows with the
logarithm of the input.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.llm.ranks import with_rank
from sparkeda.llm.storage import stored

FAN_IN = 20_000
#: At least one in so many items skips each level.
HELD_BACK = 20
ROW_BYTES = 8


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions, one per row of ``sums`` with the size of each part.

    Returns, for each of them, the final part that each of its parts goes to,
    and the sizes of the final parts.
    """
    n, k = sums.shape
    order = np.argsort(-sums, axis=1, kind="stable")
    nodes = list(np.take_along_axis(sums, order, 1))  # sizes in falling order
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(nodes)]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = nodes[a] + nodes[b][::-1]
        nodes[a] = nodes[b] = None
        by_size = np.argsort(-total, kind="stable")
        total = total[by_size]
        heapq.heappush(heap, (int(total[-1] - total[0]), len(nodes)))
        nodes.append(total)
        joined.append((a, b, by_size))
    part = np.empty((len(nodes), k), np.int32)
    part[-1] = np.arange(k)
    for node in range(len(nodes) - 1, n - 1, -1):
        a, b, by_size = joined[node - n]
        part[a, by_size] = part[node]
        part[b, k - 1 - by_size] = part[node]
    final = np.empty((n, k), np.int32)
    np.put_along_axis(final, order, part[:n], 1)
    return final, nodes[-1]


def _settle(items: DataFrame, parts: int, fan_in: int, level: int = 1) -> DataFrame:
    """(item, sums array) to (item, final part of each of its sums)."""
    n = items.count()
    blocks = max(1, math.ceil(n / fan_in))
    held_back = max(2, min(HELD_BACK, n // fan_in))

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("item", ignore_index=True)  # rows arrive in any order; the result must not depend on it
        sums = np.zeros((len(block), parts), np.int64)
        for row, own in zip(sums, block["sums"]):
            row[: len(own)] = own
        # what is too large for this block waits for the next level, with some small items to even it out there
        large = np.ptp(sums, axis=1) > sums.sum() / parts
        wait = (large | (np.arange(len(sums)) % held_back == 0)) & (blocks > 1)
        out = pd.DataFrame({"item": block["item"], "above": None, "part": None, "sums": block["sums"]})[wait]
        if wait.all():
            return out
        final, total = difference(sums[~wait])
        key = -(level << 40) - int(block["block"].iloc[0])
        done = pd.DataFrame({"item": block["item"][~wait], "above": key, "part": list(final), "sums": None})
        return pd.concat([out, done, pd.DataFrame({"item": [key], "above": None, "part": None, "sums": [total]})])

    rows = (items.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
            .groupBy("block").applyInPandas(reduce, "item long, above long, part array<int>, sums array<long>"))
    if blocks == 1:
        return rows.where("part is not null").select("item", "part")
    rows = stored(rows, "partitions")
    above = _settle(rows.where("sums is not null").select("item", "sums"), parts, fan_in, level + 1)
    higher = above.select(F.col("item").alias("above"), F.col("part").alias("_higher"))
    return (rows.where("part is not null").join(higher, "above")
            .select("item", F.transform("part", lambda p: F.col("_higher")[p]).alias("part")).union(above))


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                    fan_in: int = FAN_IN) -> DataFrame:
    """The shard of each document, as (id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``; a null text has no
    bytes and goes with the empty ones.  ``slot`` numbers the rows of a shard
    from 0 without gaps.  An empty table gives an empty result, and with fewer
    groups than shards some shards stay empty.  Rows that repeat an id each get
    a slot of their own.  The order of rows does not matter.  Only ids, sizes and hashes are
    shuffled, never texts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(F.col(doc_id), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
                              F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("item")), "sizes")
    groups = stored(rows.groupBy("item").agg(F.array(F.sum("size")).alias("sums")), "groups")
    settled = stored(_settle(groups, shards, fan_in).select("item", F.col("part")[0].alias("shard")), "shards")
    return with_rank(rows.join(settled, "item").drop("item"), ["shard"], [doc_id], "slot")
