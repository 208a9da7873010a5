"""From raw documents to packed token sequences.

Each stage gets what the one before it kept, written as Parquet in the shared
checkpoint folder, and returns documents with the same columns; the last one
returns token pieces and the sequence that each lies in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkeda.llm import contamination, near_duplicates, packing, quality, toxicity
from sparkeda.llm.queries import tokenizer_path
from sparkeda.llm.storage import free_name, stored
from sparkeda.sources.tables import table_path

MAX_TOXICITY = 0.5


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier not toxic."""
    model = toxicity.fit_toxicity(docs, _table(spark, sf_dir, "labels"))
    score = free_name(docs, "toxicity")
    return toxicity.with_toxicity(docs, model, into=score).where(F.col(score) < MAX_TOXICITY).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier good, given their text and site."""
    model = quality.fit_quality(docs, _table(spark, sf_dir, "labels"))
    score = free_name(docs, "quality")
    return quality.with_quality(docs, model, into=score).where(F.col(score) >= quality.MIN_QUALITY).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    classes = near_duplicates.near_duplicates(docs)
    return docs.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = free_name(docs, "items")
    found = contamination.with_items(docs, _table(spark, sf_dir, "benchmark"), into=items)
    return found.where(F.size(items) == 0).select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, dealt to sequences of up to 4096 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_path())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
