"""Structured Streaming versions of the quality, frequency, dedupe and insight jobs.

Sources are folders of Parquet load files read with ``readStream``; every
query keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off without losing or repeating input.  Running statistics and current
rows are kept in mergeable parts and published as whole versions
(``sources.versions``), so readers never see a missing, half-written or mixed
result.  The deduplicating sink keeps its rows in Spark's state store, backed
by RocksDB so that it can spill to local disk and grow with the data.

The ``(spark, tables_dir)`` jobs stream one table file of ``tables_dir`` to
completion (``availableNow``) and return the final table, which equals the
batch result however the input was split into micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkeda.functions.expressions import col, present
from sparkeda.functions.roles import is_floating_type
from sparkeda.operators import running
from sparkeda.sources.versions import Versions
from sparkeda.sources.workdir import run_folder

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Back streaming state with RocksDB unless the session already chose a provider."""
    current = spark.conf.get(PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_CONF, ROCKSDB)


def table_stream(spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet tables of ``folder`` whose names match ``pattern``, oldest file first.

    A table is a single file or a folder of part files.
    """
    schema = spark.read.parquet(os.path.join(folder, pattern)).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(folder, f"{{{pattern}}}"))  # streams take a single file only by a glob


def _run(writer, checkpoint: str, available_now: bool = True):
    """Start a query and wait until it has handled all present input; without
    ``available_now`` it then keeps running and handles new files as they come."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start()
    if available_now:
        q.awaitTermination()
    else:
        q.processAllAvailable()
    return q


# --- running statistics --------------------------------------------------------------

def keep_statistics(stream: DataFrame, out_dir: str, sections: tuple[str, ...], available_now: bool = True) -> Versions:
    """Keep some sections of ``operators.running`` over everything that has streamed in.

    Every batch adds its own part to each section and then publishes all of
    them as one version, so they always describe the same rows.  A batch that
    is repeated after a crash builds on the version before it again.
    """
    versions = Versions(stream.sparkSession, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        version = versions.latest(before=batch_id)
        batch.persist()
        for section in sections:
            _, summarise, merge = running.SECTIONS[section]
            versions.add(version, section, summarise(batch), merge)
        batch.unpersist()
        versions.publish(version, batch_id)

    _run(stream.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint", available_now)
    return versions


def statistics(versions: Versions, *sections: str) -> list[DataFrame]:
    """The merged sections of the newest version."""
    newest = versions.latest()
    found = []
    for section in sections:
        schema, _, merge = running.SECTIONS[section]
        found.append(merge(versions.read(section, schema, newest)))
    return found


def quality_counts(stream: DataFrame, out_dir: str, available_now: bool = True) -> DataFrame:
    """Running ``(n_rows, n_columns, missing_cells, duplicate_rows)`` of a stream."""
    versions = keep_statistics(stream, out_dir, ("columns", "rows"), available_now)
    return running.quality_summary(*statistics(versions, "columns", "rows"))


def txn_stream_quality_summary(spark, tables_dir, out_dir: str | None = None):
    """Running headline quality counts of the streamed transactions."""
    stream = table_stream(spark, tables_dir, "shop_txn.parquet")
    return quality_counts(stream, out_dir or run_folder(spark, "stream-quality"))


def value_count_stream(stream: DataFrame, out_dir: str, available_now: bool = True) -> DataFrame:
    """Running ``(column, value, count)`` of every string column."""
    versions = keep_statistics(stream, out_dir, ("values",), available_now)
    return statistics(versions, "values")[0].select("column", "value", F.col("n").alias("count"))


def txn_stream_value_counts(spark, tables_dir, out_dir: str | None = None):
    """Running frequencies of every text value in the streamed transactions."""
    stream = table_stream(spark, tables_dir, "shop_txn.parquet")
    return value_count_stream(stream, out_dir or run_folder(spark, "stream-value-counts"))


def missing_summary_stream(stream: DataFrame, out_dir: str, available_now: bool = True) -> DataFrame:
    """Running ``(column, missing_count, missing_pct)`` for columns with gaps."""
    versions = keep_statistics(stream, out_dir, ("columns",), available_now)
    return running.missing_summary(*statistics(versions, "columns"))


def ads_stream_missing_summary(spark, tables_dir, out_dir: str | None = None):
    """Running missing-value summary of the advertising export streamed as loads."""
    stream = table_stream(spark, tables_dir, "ad_campaign_days.parquet")
    return missing_summary_stream(stream, out_dir or run_folder(spark, "stream-missing"))


def insight_stream(stream: DataFrame, out_dir: str, available_now: bool = True) -> DataFrame:
    """The insight list of a stream."""
    versions = keep_statistics(stream, out_dir, ("columns", "values", "pairs"), available_now)
    return running.insight_list(*statistics(versions, "columns", "values", "pairs")).drop("message")


def survey_stream_insights(spark, tables_dir, out_dir: str | None = None):
    """Insight list of the survey kept current while submissions stream in."""
    stream = table_stream(spark, tables_dir, "survey_responses.parquet")
    return insight_stream(stream, out_dir or run_folder(spark, "stream-insights"))


def dashboard(versions: Versions) -> DataFrame:
    """Quality counts, category counts and insights of one version of the statistics.

    ``(section, name, column_1, column_2, value, number)``: ``quality`` has the
    headline counts by name, ``values`` the count of each value of ``column_1``,
    and ``insights`` the kind as name and the score as number.
    """
    columns, values, pairs, rows = statistics(versions, "columns", "values", "pairs", "rows")
    counts = running.quality_summary(columns, rows)
    none = F.lit(None).cast("string")
    quality = counts.select(F.inline(F.array(*[
        F.struct(F.lit("quality").alias("section"), F.lit(name).alias("name"), none.alias("column_1"), none.alias("column_2"),
                 none.alias("value"), F.col(count).cast("double").alias("number"))
        for name, count in (("rows", "n_rows"), ("columns", "n_columns"), ("missing", "missing_cells"),
                            ("duplicates", "duplicate_rows"))])))
    frequent = values.select(F.lit("values"), F.lit("count"), "column", none, "value", F.col("n").cast("double"))
    found = running.insight_list(columns, values, pairs).select(F.lit("insights"), "kind", "column_1", "column_2", "value", "score")
    return quality.union(frequent).union(found)


def dashboard_stream(stream: DataFrame, out_dir: str, available_now: bool = True) -> DataFrame:
    """Keep the ``dashboard`` of a stream; read it at any time with ``dashboard(Versions(spark, out_dir))``."""
    return dashboard(keep_statistics(stream, out_dir, tuple(running.SECTIONS), available_now))


def txn_stream_dashboard(spark, tables_dir, out_dir: str | None = None):
    """Quality counts, category counts and insights of the streamed transactions, published together."""
    stream = table_stream(spark, tables_dir, "shop_txn.parquet")
    return dashboard_stream(stream, out_dir or run_folder(spark, "stream-dashboard"))


# --- one current row for each key ------------------------------------------------------

def newest_rows(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the highest ``order`` of each ``key``, whole; of several, always the same one."""
    whole = F.struct(*[col(n) for n in rows.columns])
    age = F.struct(col(order), F.xxhash64(whole))
    return rows.groupBy(col(key).alias("_key")).agg(F.max_by(whole, age).alias("_row")).select("_row.*")


def current_rows_stream(stream: DataFrame, key: str, order: str, out_dir: str, available_now: bool = True) -> DataFrame:
    """Keep one row for each ``key``, the one with the highest ``order``, whenever it arrives.

    The kept table lies in parts in ``out_dir``.  A batch only adds the newest
    of its own rows, and parts of similar size are merged, so a late row costs
    no more than another and the table is never rewritten as a whole for a few
    rows.  The highest of several parts wins, so order, batches and repeated
    rows make no difference.
    """
    versions = Versions(stream.sparkSession, out_dir)
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in stream.schema.fields)

    def write(batch: DataFrame, batch_id: int) -> None:
        version = versions.latest(before=batch_id)
        versions.add(version, "rows", newest_rows(batch, key, order), lambda rows: newest_rows(rows, key, order))
        versions.publish(version, batch_id)

    _run(stream.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint", available_now)
    return newest_rows(versions.read("rows", schema), key, order)


def txn_stream_current(spark, tables_dir, out_dir: str | None = None):
    """One current row for each transaction while loads, double sends and corrections stream in."""
    stream = table_stream(spark, tables_dir, "shop_txn.parquet")
    return current_rows_stream(stream, "txn_id", "loaded_at", out_dir or run_folder(spark, "stream-current"))


# --- deduplicating sink ------------------------------------------------------------

def dedupe_to_folder(stream: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True):
    """Append each distinct whole row once to a Parquet folder.

    Rows are compared with NaN folded into null; the first copy is written
    with its own values.  The file sink's commit log and the checkpoint make
    restarts exactly-once.
    """
    use_rocksdb_state(stream.sparkSession)
    floats = [f.name for f in stream.schema.fields if is_floating_type(f.dataType)]
    keyed = stream.select("*", *[present(stream, n).alias(f"__key_{i}") for i, n in enumerate(floats)])
    subset = [n for n in stream.columns if n not in floats] + [f"__key_{i}" for i in range(len(floats))]
    out = keyed.dropDuplicates(subset).select(*[col(n) for n in stream.columns])
    return _run(out.writeStream.outputMode("append").format("parquet").option("path", sink_dir),
                checkpoint, available_now)


def txn_stream_dedupe_sink(spark, tables_dir, out_dir: str | None = None):
    """Transactions streamed into a folder with exact repeats removed."""
    stream = table_stream(spark, tables_dir, "shop_txn.parquet")
    out_dir = out_dir or run_folder(spark, "stream-dedupe")
    dedupe_to_folder(stream, f"{out_dir}/sink", f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/sink")


# --- per-upload profiles -------------------------------------------------------------

def upload_profile_stream(stream: DataFrame, out_dir: str, available_now: bool = True) -> DataFrame:
    """Profile each arriving upload (types, missing counts); quarantine unreadable ones.

    Every upload is one input row, so a micro-batch holds whole uploads and
    profiles them statelessly; results of batch ``k`` go to ``batch=k``
    folders, overwritten if the batch is replayed after a restart.
    """
    from sparkeda.plans.uploads import UploadBatch
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        b = UploadBatch(batch, materialize=False)
        b.types.write.mode("overwrite").parquet(f"{out_dir}/profiles/batch={batch_id}")
        b.status.where(~F.col("readable")).select("upload_id", "file_name", "bad_records") \
            .join(batch.select("upload_id", "body"), "upload_id") \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint", available_now)
    return spark.read.parquet(f"{out_dir}/profiles").drop("batch")


def upload_stream_profile(spark, tables_dir, out_dir: str | None = None):
    """Column types and missing counts of each upload as it arrives."""
    stream = table_stream(spark, tables_dir, "csv_uploads.parquet")
    return upload_profile_stream(stream, out_dir or run_folder(spark, "stream-uploads"))
