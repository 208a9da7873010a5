"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

A row's digest is a leaf.  The leaves of a group stand in order, and every
``FAN`` neighbours are hashed into one node until a single node is left, the
group's root; the group roots are joined in the same way.  A level of the tree
is kept as concatenated hexadecimal digests: blocks of ``BLOCK`` neighbours
hold one string for each level, parents are hashes of its fixed-width
substrings, and what stands left and right of a node in its run is its part of
the proof.  The roots of the blocks are the nodes of the next round, so no task
sees more than ``BLOCK`` nodes, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.llm.storage import stored

FAN, LEVELS, WIDTH = 8, 3, 64
BLOCK = FAN ** LEVELS
SIDES = "array<struct<before:binary,after:binary>>"


def row_digest(*columns: Column) -> Column:
    """Hexadecimal SHA-256 of a row: each value as its bytes' number, a colon and its text; ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``: the number of each row in its group from 0, in order.

    Rows are sorted in ranges, so a large group is spread over many tasks;
    only each range's first number and size are summed up across them.
    """
    ranges = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("_at", 33)
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    return (ranges.withColumn("_part", part).join(starts, ["tree", "_part"])
            .withColumn("place", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_part", "_first", "_before"))


def _parents(level: Column) -> Column:
    """Concatenated digests of every ``FAN`` neighbours in a string of concatenated digests."""
    run = FAN * WIDTH
    starts = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)),
                        "").cast("binary")


def _blocks(nodes: DataFrame, held: list[str]) -> DataFrame:
    """(tree, block, members, level0 .. level3, top): a level is null once its block's tree has a single node left."""
    sizes = nodes.groupBy("tree").agg((F.max("place") < BLOCK).alias("_whole"))
    member = F.struct("place", "digest", *held)
    blocks = (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(member)).alias("members")).join(sizes, "tree")
              .withColumn("level0", F.array_join("members.digest", "").cast("binary")))
    top = F.col("level0")
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        ended = F.col("_whole") & (F.octet_length(level) == WIDTH)
        blocks = blocks.withColumn(f"level{k + 1}", F.when(level.isNotNull() & ~ended, _parents(level)))
        top = F.coalesce(F.col(f"level{k + 1}"), top)
    return blocks.withColumn("top", top.cast("string")).drop("_whole")


def _sides(place: Column) -> Column:
    """What stands before and after a node in its run, for each level of its block that was hashed."""
    sides = []
    for k in range(LEVELS):
        level, at = F.col(f"level{k}"), F.floor(place % BLOCK / FAN ** k).cast("int")
        first = (at - at % FAN) * WIDTH
        side = F.struct(F.substring(level, first + 1, at % FAN * WIDTH).alias("before"),
                        F.substring(level, (at + 1) * WIDTH + 1, (FAN - 1 - at % FAN) * WIDTH).alias("after"))
        sides.append(F.when(F.col(f"level{k + 1}").isNotNull(), side))
    return F.filter(F.array(*sides), lambda s: s.isNotNull())


def _climb(nodes: DataFrame, most: int, held: list[str]) -> tuple[DataFrame, DataFrame]:
    """(tree, place, held columns, sides, top) of nodes (tree, place, digest), and (tree, top) of each tree.

    ``most`` is the number of nodes of the largest tree.
    """
    blocks = stored(_blocks(nodes, held), "manifest-blocks")
    if most > BLOCK:
        above = blocks.select("tree", F.col("block").alias("place"), F.col("top").alias("digest"))
        upper, tops = _climb(above, -(-most // BLOCK), [])
        upper = upper.select("tree", F.col("place").alias("block"), F.col("sides").alias("_upper"), "top")
        blocks = blocks.drop("top").join(upper, ["tree", "block"])
    else:
        tops = blocks.select("tree", "top")
        blocks = blocks.withColumn("_upper", F.array().cast(SIDES))
    rows = F.transform("members", lambda m: F.struct(
        m["place"].alias("place"), *[m[h].alias(h) for h in held], F.concat(_sides(m["place"]), "_upper").alias("sides")))
    return blocks.select("tree", "top", F.inline(rows)), tops


def manifest(docs: DataFrame, columns: list[str], group: str, order: str, received: Column | None = None) -> DataFrame:
    """Digests and proofs of all rows of ``docs``, as (``order`` column, leaf, subroot, root, proof_sha256, folded_root).

    ``columns`` make up a row's digest.  Rows are grouped by ``group`` (a null
    is a group of its own and comes first) and stand in the order of ``order``,
    ties by digest.  ``received`` is the digest of the copy to be verified,
    the row's own if left out: ``folded_root`` is the root that it leads to with
    the original siblings, so it equals ``root`` only for an unchanged row.
    ``proof_sha256`` is the hash of all those siblings.  An empty table gives an
    empty result; a single row is its own root and has an empty proof.
    """
    leaf = row_digest(*[F.col(c) for c in columns])
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(key.alias("tree"), F.col(order).alias("id"), leaf.alias("digest"),
                         (leaf if received is None else received).alias("received"))
    leaves = stored(leaves, "manifest-leaves")  # texts are read and hashed once
    placed = stored(_placed(leaves, ["id", "digest"]), "manifest-places")
    most = placed.agg(F.max("place")).first()[0]
    rows, tops = _climb(placed.withColumn("leaf", F.col("digest")), (most or 0) + 1, ["id", "leaf", "received"])

    groups = _placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("own"), F.col("top").alias("digest")), ["own"])
    groups = stored(groups, "manifest-groups")
    most = groups.agg(F.max("place")).first()[0]
    joined, _ = _climb(groups, (most or 0) + 1, ["own"])
    roots = joined.select(F.col("own").alias("tree"), F.col("top").alias("root"), F.col("sides").alias("_last"))
    sides = F.concat("sides", "_last")
    proof = F.aggregate(sides, F.lit("").cast("binary"), lambda all_, s: F.concat(all_, s["before"], s["after"]))
    folded = F.aggregate(sides, F.col("received"),
                         lambda node, s: F.sha2(F.concat(s["before"], node.cast("binary"), s["after"]), 256))
    return rows.join(roots, "tree").select(F.col("id").alias(order), "leaf", F.col("top").alias("subroot"), "root",
                                           F.sha2(proof, 256).alias("proof_sha256"), folded.alias("folded_root"))
