"""Uploaded CSV files stored one per row (``upload_id``, options, ``body``).

Parsing splits each body into records with Python's standard ``csv`` module
inside ``mapInPandas``: each body is one cell of the input, so each is read
by the task that holds it, and Arrow carries the records back.  Everything
after that is Spark: header naming, missing tokens, type inference, the
per-upload cleaning options and all statistics, keyed by
``(upload_id, position)``.

Dialect: UTF-8, commas, double quotes doubled inside quoted fields, quoted
line breaks, LF or CRLF, a leading byte-order mark ignored, blank lines
skipped, header first.  A record with more fields than the header makes the
whole upload unreadable; short records are padded with missing cells.

Rows are kept as arrays of canonical text, one entry per column: integers
with all of their 64 bits and without sign or zeros in front, other numbers as
the text of their double value (so ``1``, ``1.0`` and ``+1`` compare equal, and
so do ``0`` and ``-0``), booleans as ``True``/``False``, text as parsed, missing as null.  Row
equality for deduplication is array equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.sources.csv_io import (FALSE_TOKENS, TRUE_TOKENS, decide_type, null_tokens,
                                     type_evidence)

RECORD_SCHEMA = "upload_id long, rec_no int, fields array<string>"
KEYS = ["upload_id", "position"]


CHUNK_RECORDS = 50_000


def split_records(batches):
    """``mapInPandas`` body: one output row per CSV record of each upload body.

    Records are yielded body by body, and in chunks of ``CHUNK_RECORDS``
    within a large body, so memory holds one chunk, not a whole batch of files.
    """
    import csv
    import io
    import sys

    import pandas as pd

    csv.field_size_limit(sys.maxsize)

    def frame(ids, nos, fields):
        return pd.DataFrame({"upload_id": pd.Series(ids, dtype="int64"),
                             "rec_no": pd.Series(nos, dtype="int32"), "fields": fields})

    for pdf in batches:
        for uid, body in zip(pdf["upload_id"], pdf["body"]):
            text = body or ""
            if text.startswith("\ufeff"):
                text = text[1:]
            ids, nos, fields = [], [], []
            n = 0
            for rec in csv.reader(io.StringIO(text, newline="")):
                if not rec:
                    continue
                ids.append(int(uid))
                nos.append(n)
                fields.append(rec)
                n += 1
                if len(ids) >= CHUNK_RECORDS:
                    yield frame(ids, nos, fields)
                    ids, nos, fields = [], [], []
            if ids:
                yield frame(ids, nos, fields)


def parse_records(uploads: DataFrame) -> DataFrame:
    """``(upload_id, rec_no, fields)``; record 0 is the header."""
    return uploads.select("upload_id", "body").mapInPandas(split_records, RECORD_SCHEMA)


def upload_status(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """``(upload_id, file_name, n_columns, rows_in, bad_records, readable)`` per upload."""
    header = records.where(F.col("rec_no") == 0).select("upload_id", F.size("fields").alias("n_columns"))
    data = records.where(F.col("rec_no") > 0).join(header, "upload_id").groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.size("fields") > F.col("n_columns")).alias("bad_records"))
    return uploads.select("upload_id", "file_name").join(header, "upload_id", "left") \
        .join(data, "upload_id", "left").select(
            "upload_id", "file_name", "n_columns",
            F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"),
            F.coalesce("bad_records", F.lit(0)).cast("long").alias("bad_records"),
            (F.col("n_columns").isNotNull() & (F.coalesce("bad_records", F.lit(0)) == 0)).alias("readable"))


def header_columns(records: DataFrame, readable: DataFrame) -> DataFrame:
    """``(upload_id, position, column_name)``: blank names become ``Unnamed: k``,
    repeats get ``.1``, ``.2`` in order."""
    header = records.where(F.col("rec_no") == 0).join(readable, "upload_id", "left_semi")
    cols = header.select("upload_id", F.posexplode("fields").alias("pos0", "raw"))
    named = cols.select("upload_id", (F.col("pos0") + 1).cast("int").alias("position"),
                        F.when(F.col("raw") == "", F.concat(F.lit("Unnamed: "), F.col("pos0").cast("string")))
                        .otherwise(F.col("raw")).alias("_name"))
    seen = Window.partitionBy("upload_id", "_name").orderBy("position")
    k = F.row_number().over(seen) - 1
    return named.withColumn("_k", k).select(
        "upload_id", "position",
        F.when(F.col("_k") == 0, F.col("_name"))
        .otherwise(F.concat(F.col("_name"), F.lit("."), F.col("_k").cast("string"))).alias("column_name"))


def raw_rows(records: DataFrame, status: DataFrame) -> DataFrame:
    """``(upload_id, rec_no, cells)`` for readable uploads: token-nulled text, padded to the header."""
    ok = status.where("readable").select("upload_id", "n_columns")
    data = records.where(F.col("rec_no") > 0).join(ok, "upload_id")
    cells = F.transform(F.sequence(F.lit(1), F.col("n_columns")),
                        lambda p: null_tokens(F.try_element_at("fields", p)))
    return data.select("upload_id", "rec_no", cells.alias("cells"))


def column_types(rows: DataFrame, columns: DataFrame, status: DataFrame) -> DataFrame:
    """``(upload_id, position, column_name, inferred_type, missing_count, row_count)``."""
    cells = rows.select("upload_id", F.posexplode("cells").alias("pos0", "cell"))
    ev = cells.groupBy("upload_id", (F.col("pos0") + 1).cast("int").alias("position")) \
        .agg(*type_evidence(F.col("cell")))
    counts = status.select("upload_id", F.col("rows_in").alias("row_count"))
    out = columns.join(counts, "upload_id").join(ev, KEYS, "left")
    t = decide_type(F.coalesce("_rows", F.lit(0)), F.coalesce("_present", F.lit(0)),
                    F.coalesce("_all_long", F.lit(True)), F.coalesce("_all_double", F.lit(True)),
                    F.coalesce("_all_bool", F.lit(True)))
    return out.select("upload_id", "position", "column_name", t.alias("inferred_type"),
                      (F.col("row_count") - F.coalesce("_present", F.lit(0))).cast("long").alias("missing_count"),
                      F.col("row_count").cast("long").alias("row_count"))


def type_arrays(types: DataFrame) -> DataFrame:
    """``(upload_id, types)``: the inferred type names in position order."""
    ordered = F.sort_array(F.collect_list(F.struct("position", "inferred_type")))
    return types.groupBy("upload_id").agg(F.transform(ordered, lambda s: s["inferred_type"]).alias("types"))


def canonical_rows(rows: DataFrame, types: DataFrame) -> DataFrame:
    """``(upload_id, rec_no, vals, types)`` with each cell in canonical text for its type."""
    def canon(c, i):
        t = F.element_at(F.col("types"), i + 1)
        as_num = (c.cast("double") + F.lit(0.0)).cast("string")  # adding zero drops the sign of -0
        as_int = F.coalesce(F.trim(c).try_cast("bigint").cast("string"), as_num)
        as_bool = F.when(c.isin(*TRUE_TOKENS), F.lit("True")).when(c.isin(*FALSE_TOKENS), F.lit("False"))
        return F.when(t == "long", as_int).when(t == "double", as_num).when(t == "boolean", as_bool).otherwise(c)
    return rows.join(type_arrays(types), "upload_id") \
        .select("upload_id", "rec_no", F.transform("cells", canon).alias("vals"), "types")
