"""Jobs over a folder of corpus tables: ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each takes (spark, tables_dir), applies one operator to the whole table and
returns its full result.  Token vocabularies are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkeda.llm import (contamination, extraction, hard_negatives, language, manifest, near_duplicates, packing, quality,
                          repetition, reputation, sharding, top_k, toxicity)
from sparkeda.llm.vectors import integer_vectors
from sparkeda.sources.tables import table_path

SHARDS = 24
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _remainder(divisor: int) -> Column:
    """Deals documents to folds by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is never trained on."""
    docs = _read(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, _read(spark, tables_dir, "labels").where(_remainder(5) != 0))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and of the stretches inside it; a third of them is never trained on."""
    docs = _read(spark, tables_dir, "documents")
    model = language.fit_language(docs.where(_remainder(3) != 1))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
        "language.stretches")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and its site, and whether it is kept."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    model = quality.fit_quality(docs, _read(spark, tables_dir, "labels"))
    return quality.with_quality(docs, model).select(
        "doc_id", F.col("quality").alias("score"), (F.col("quality") >= quality.MIN_QUALITY).alias("kept"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; equal texts share a shard."""
    rows = sharding.shard_documents(_read(spark, tables_dir, "documents"), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = repetition.with_repetition(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "repetition.*")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(_read(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the URL rules, else by the labelled documents that its host shows."""
    labels = _read(spark, tables_dir, "labels").select("doc_id", (
        (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    return reputation.filter_urls(_read(spark, tables_dir, "pages"), labels, URL_RULES, document="doc_id")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with each benchmark item that it contains."""
    docs = contamination.with_items(_read(spark, tables_dir, "documents").select("doc_id", "text"),
                                    _read(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", F.inline("items")).withColumnRenamed("item", "item_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extraction.with_main_text(_read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.char_length("main_text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces, dealt to sequences of up to 4096 tokens."""
    pieces = packing.token_pieces(_read(spark, tables_dir, "documents"), tokenizer_path())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest and proof of every document, and whether a copy whose third was lower-cased still leads to the root."""
    docs = _read(spark, tables_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.when(_remainder(3) == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    received = manifest.row_digest(*[F.col(c) for c in columns[:-1]], F.coalesce(lowered, "text"))
    rows = manifest.manifest(docs, columns, "lang", "doc_id", received)
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with the label of every seventh moved on by one."""
    rows = _read(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(integer_vectors(rows.withColumn("label", moved), "embedding", 256),
                                         F.col("vec_id") % 100 == 0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best other embeddings for every twentieth one."""
    return top_k.nearest(integer_vectors(_read(spark, tables_dir, "embeddings"), "embedding", 64),
                         F.col("vec_id") % 20 == 0, 20)
