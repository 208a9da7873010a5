"""Classes of documents that are near copies of each other.

Equal texts are one text from the start.  Texts that share a band of their
BagMinHash signatures meet in a bucket, and links are accepted only after the
exact weighted Jaccard similarity of their five-word shingles.  A bucket of n
texts is not compared pair by pair:

1. Each text is compared with the bucket's most central one, that is the one
   that meets others most often.  This settles groups of near copies of any
   size with one comparison for each text and centre.
2. What is still in different classes of a bucket of up to ``SMALL`` texts is
   compared pair by pair.
3. The unsettled texts of larger buckets meet again by their rarest shingles.
   Similar texts share one of these (a prefix filter), and it stands especially
   far in front in the smaller text.  Texts that have only a template in common
   meet nowhere, so a family of them costs no more than its number of texts.
   Where many texts do share a rare shingle, they are compared by matrix
   products over blocks, without the pairs inside the largest class.

So any two similar texts that share a band are in one class or were compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.llm.bagminhash import band_keys, cells, cross_similarities, rarest, signatures, similarities
from sparkeda.llm.components import components
from sparkeda.llm.storage import stored
from sparkeda.llm.text_arrays import chunks

MIN_SIMILARITY = 0.8
SMALL = 24
#: Texts in a block of a larger bucket, on average.
BLOCK = 256
#: Bits of the map that finds candidates' texts (4 MB).
MARKS = 1 << 25
#: Counters that tell common shingles from rare ones.
COUNTERS = 1 << 18
_MOST = np.iinfo(np.int64).max


def _bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        out = []
        for part in chunks(batch):
            values = signatures(part)
            out += [keys if filled else None for keys, filled in zip(band_keys(values), values[:, 0] < float("inf"))]
        yield pd.Series(out, dtype=object)


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.iloc[at : at + 200]
            part = part.assign(similarity=similarities(list(part["_left"]), list(part["_right"])))
            yield part[["a", "b", "similarity"]]


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough; ``texts`` has node and text.

    Each side shuffles only the texts that its own column of ``pairs`` names.
    """
    left = _likely(texts.toDF("a", "_left"), pairs, "a")
    right = _likely(texts.toDF("b", "_right"), pairs, "b")
    kind = texts.schema["node"].dataType.simpleString()
    found = pairs.join(left, "a").join(right, "b").select("a", "b", "_left", "_right").mapInPandas(
        _similar, f"a {kind}, b {kind}, similarity double")
    return stored(found.where(F.col("similarity") >= least), "similar")


def _starred(members: DataFrame, bucket: str) -> DataFrame:
    """Each member of a bucket with the bucket's most central one."""
    centre = members.groupBy(bucket).agg(F.max_by("node", F.struct("weight", "node")).alias("b"))
    return members.join(centre, bucket).where("node <> b").select(F.col("node").alias("a"), "b")


def _paired(members: DataFrame, bucket: str) -> DataFrame:
    """All pairs in different classes of buckets that are known to be small."""
    other = members.select(bucket, F.col("node").alias("b"), F.col("class").alias("_class"))
    return members.join(other, bucket).where("node < b and class <> _class").select(F.col("node").alias("a"), "b")


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[str]]]:
    """Rows with their texts, a bounded number of characters at a time."""
    for batch in batches:
        at = 0
        for part in chunks(batch["text"]):
            yield batch.iloc[at : at + len(part)], part
            at += len(part)


def _by_rare_shingles(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """(bucket, node, class, elements, leads, size): texts by the rare shingles that they share with another class.

    ``members`` has distinct (node, class).  Only shingles that lead in one of
    their texts are kept, see ``bagminhash.rarest``.
    """
    bodies = stored(members.join(_likely(texts, members, "node"), "node").withColumn("code", F.xxhash64("class")), "unsettled-bodies")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, low, high = np.zeros(COUNTERS, np.int64), np.full(COUNTERS, _MOST), np.full(COUNTERS, -_MOST)
        for batch, part in _parts(batches):
            text, hashes = cells(part)
            place, code = _place(hashes), batch["code"].to_numpy()[text]
            total += np.bincount(place, minlength=COUNTERS)
            np.minimum.at(low, place, code)
            np.maximum.at(high, place, code)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"place": used, "n": total[used], "low": low[used], "high": high[used]})

    found = (bodies.select("text", "code").mapInPandas(count, "place long, n long, low long, high long")
             .groupBy("place").agg(F.sum("n").alias("n"), (F.min("low") != F.max("high")).alias("mixed")).toPandas())
    load, mixed = np.zeros(COUNTERS, np.int64), np.zeros(COUNTERS, bool)
    load[found["place"]], mixed[found["place"]] = found["n"], found["mixed"]
    shared = texts.sparkSession.sparkContext.broadcast((load, mixed))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        load, mixed = shared.value
        for own, part in _parts(batches):
            text, keys, leads, size = rarest(part, load, least)
            met = mixed[_place(keys)]  # shingles of a single class lead nowhere
            yield pd.DataFrame({"bucket": keys[met].view(np.int64), "node": own["node"].to_numpy()[text[met]],
                                "class": own["class"].to_numpy()[text[met]], "elements": size[met], "leads": leads[met]})

    kind = texts.schema["node"].dataType.simpleString()
    keys = stored(bodies.drop("code").mapInPandas(choose, f"bucket long, node {kind}, class {kind}, elements long, leads boolean"), "rare-shingles")
    return stored(_sized(keys, "bucket", F.max("leads")), "met-again")


def _led(members: DataFrame) -> DataFrame:
    """Pairs in different classes of small buckets whose smaller text the shingle leads in."""
    other = members.select("bucket", F.col("node").alias("b"), F.col("class").alias("_class"), F.col("elements").alias("_elements"))
    return (members.where("leads").join(other, "bucket").where("class <> _class and elements <= _elements")
            .select(F.col("node").alias("a"), "b"))


def _crossed(members: DataFrame) -> DataFrame:
    """Members of large buckets, dealt to cells so that any two of different classes meet in one.

    A cell holds two blocks, ``first`` and not.  The largest class has its own
    blocks, which never meet each other.
    """
    sizes = (members.groupBy("bucket", "class").agg(F.count("*").alias("n")).groupBy("bucket")
             .agg(F.max_by("class", F.struct("n", "class")).alias("_main"), F.max("n").alias("_most"), F.sum("n").alias("_all"))
             .select("bucket", "_main", F.ceil((F.col("_all") - F.col("_most")) / BLOCK).alias("_others"),
                     F.ceil(F.col("_most") / BLOCK).alias("_mains")))
    deal = F.xxhash64("node")
    block = F.when(F.col("class") != F.col("_main"), F.pmod(deal, "_others")).otherwise(F.col("_others") + F.pmod(deal, "_mains"))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_others") + F.col("_mains") - 1))
    return (members.join(sizes, "bucket").select("bucket", "node", "class", "_others", block.alias("_own"), met.alias("_met"))
            .withColumns({"low": F.least("_own", "_met"), "high": F.greatest("_own", "_met")}).where("low < _others")
            .select("bucket", "low", "high", "node", "class", (F.col("_own") == F.col("low")).alias("first")))


def _class_links(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def links(cell: pd.DataFrame) -> pd.DataFrame:
        """Pairs of classes with similar texts in a cell, as few as connect them."""
        codes, classes = pd.factorize(cell["class"])
        first = cell["first"].to_numpy(bool)
        left = np.flatnonzero(first)
        right = left if cell["low"].iloc[0] == cell["high"].iloc[0] else np.flatnonzero(~first)
        i, j = np.nonzero(cross_similarities(list(cell["text"]), left, right) >= least)
        label, found = np.arange(len(classes)), []
        for a, b in np.unique(np.stack([codes[left[i]], codes[right[j]]], axis=1), axis=0):
            if label[a] != label[b]:
                label[label == label[b]] = label[a]
                found.append((classes[a], classes[b]))
        return pd.DataFrame(found, columns=["a", "b"])
    return links


def _sized(members: DataFrame, bucket: str, wanted: Column | None = None) -> DataFrame:
    """Members of buckets with two classes or more, with the bucket's number of rows.

    ``wanted`` is an aggregate over a bucket that must be true as well.
    """
    sizes = (members.groupBy(bucket).agg(F.count("*").alias("size"), F.min("class").alias("_low"), F.max("class").alias("_high"),
                                         (F.lit(True) if wanted is None else wanted).alias("_wanted"))
             .where("_low <> _high and _wanted").select(bucket, "size"))
    return members.drop("size").join(sizes, bucket)


def _likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose key may be among the wanted ones, found without a shuffle of ``rows``.

    The wanted keys set bits in a map of ``MARKS`` bits, which is all that is
    broadcast; with very many keys it lets more rows through, never fewer.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARKS))
    bit = F.bitmap_bit_position(place)
    marks = (wanted.groupBy(F.bitmap_bucket_number(place).alias("_part"))
             .agg(F.bitmap_construct_agg(bit).alias("_marks")))
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_part")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    least: float = MIN_SIMILARITY) -> DataFrame:
    """(id, class_id, class_size) of every document; the class id is the smallest id in the class.

    Classes are connected by links of a weighted Jaccard similarity of at
    least ``least`` between multisets of five lower-cased words.  Texts of
    fewer words are only grouped with equal ones; null texts stand alone.
    Ids must be distinct.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = stored(source.select("id", F.xxhash64("text").alias("k1"), F.crc32("text").alias("k2"),
                                F.pandas_udf(_bands, "array<long>")("text").alias("bands")), "signatures")
    nodes = stored(rows.where("k2 is not null").groupBy("k1", "k2")
                   .agg(F.min("id").alias("node"), F.any_value("bands").alias("bands")), "texts")
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(buckets.join(sizes, "bucket"), "buckets")
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    shared = stored(shared.join(weights, "node"), "members")
    texts = stored(_likely(source.withColumnRenamed("id", "node"), weights, "node"), "bodies")

    stars = stored(_starred(shared, "bucket").distinct(), "pairs")
    links = _verified(stars, texts, least)
    classes = components(links)

    members = shared.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    unsettled = stored(_sized(members, "bucket"), "unsettled")
    small = _paired(unsettled.where(F.col("size") <= SMALL), "bucket")
    tested = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    large = stored(unsettled.where(F.col("size") > SMALL).select("node", "class").distinct(), "unsettled")
    again = _by_rare_shingles(large, texts, least)
    small = small.union(_led(again.where(F.col("size") <= SMALL)))
    rest = stored(small.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                  .join(tested, ["a", "b"], "left_anti"), "pairs")
    blocks = stored(_crossed(again.where(F.col("size") > SMALL)), "cells")
    kind = texts.schema["node"].dataType.simpleString()
    crossed = (blocks.join(_likely(texts, blocks, "node"), "node").groupBy("bucket", "low", "high")
               .applyInPandas(_class_links(least), f"a {kind}, b {kind}"))
    more = stored(_verified(rest, texts, least).select("a", "b").union(crossed), "links")
    if not more.isEmpty():
        classes = components(links.select("a", "b").union(more))

    named = nodes.select("k1", "k2", "node").join(classes, "node", "left").select(
        "k1", "k2", F.coalesce("class", "node").alias("class_id"))
    out = stored(rows.select("id", "k1", "k2").join(named, ["k1", "k2"], "left")
                 .select("id", F.coalesce("class_id", "id").alias("class_id")), "classes")
    count = out.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return out.join(count, "class_id").select(F.col("id").alias(doc_id), "class_id", "class_size")
