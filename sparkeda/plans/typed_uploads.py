"""Every readable upload as a stored table with typed columns of its own.

Uploads differ in their columns, but a column of a type needs no more than a
place among the upload's columns of that type.  So all uploads are written by
one job to one Parquet table with typed places, in a folder for each upload,
and a catalogue says which place holds which column.  An upload without long
columns has nothing stored for them.  Opening a table reads its own folder only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkeda.operators.keyed import KEYS
from sparkeda.plans.uploads import UploadBatch, load
from sparkeda.sources.workdir import run_folder

TYPES = {"long": "bigint", "double": "double", "boolean": "boolean", "string": "string"}
#: Columns that describe the stored tables.
CATALOGUE = [*KEYS, "column_name", "data_type", "n_rows", "present", "n_distinct"]


def _place(kind: str, number: int) -> Column:
    """Value of the upload's ``number``-th column of a type, or null if it has fewer."""
    at = F.filter(F.sequence(F.lit(1), F.size("vals")), lambda p: F.element_at("types", p) == kind)
    return F.try_element_at("vals", F.try_element_at(at, F.lit(number))).cast(TYPES[kind]).alias(f"{kind}_{number}")


def store_uploads(batch: UploadBatch, folder: str) -> DataFrame:
    """Write all readable uploads to a new ``folder`` and return their catalogue.

    The catalogue has a row for each column: its type, the table's rows, the
    present cells and the distinct ones.  A large upload is written by several
    tasks; ``row_no`` keeps its order.
    """
    spark = batch.spark
    same_type = Window.partitionBy("upload_id", "inferred_type").orderBy("position")
    columns = batch.types.withColumn("place", F.row_number().over(same_type))
    widest = {r[0]: r[1] for r in columns.groupBy("inferred_type").agg(F.max("place")).collect()}
    places = [_place(kind, k) for kind in TYPES for k in range(1, widest.get(kind, 0) + 1)]
    (batch.rows.select("upload_id", F.col("rec_no").alias("row_no"), *places).repartitionByRange("upload_id", "row_no")
     .sortWithinPartitions("upload_id", "row_no").write.partitionBy("upload_id").parquet(f"{folder}/tables"))

    cells = batch.rows.select("upload_id", F.posexplode("vals").alias("position", "v")).where(F.col("v").isNotNull())
    distinct = (cells.groupBy("upload_id", (F.col("position") + 1).alias("position"), "v").agg(F.count("*").alias("n"))
                .groupBy(*KEYS).agg(F.sum("n").alias("present"), F.count("*").alias("n_distinct")))
    zero = F.lit(0).cast("long")
    (columns.join(distinct, KEYS, "left").select(
        *KEYS, "column_name", F.col("inferred_type").alias("data_type"), F.col("row_count").alias("n_rows"),
        F.coalesce("present", zero).alias("present"), F.coalesce("n_distinct", zero).alias("n_distinct"), "place")
     .write.parquet(f"{folder}/catalogue"))
    return spark.read.parquet(f"{folder}/catalogue").withColumn("data_type", F.replace("data_type", F.lit("long"), F.lit("bigint")))


def open_upload(spark: SparkSession, folder: str, upload_id: int) -> DataFrame:
    """One stored upload under its own column names; an upload without records gives no rows.

    Names that differ only in case are different columns; set
    ``spark.sql.caseSensitive`` to tell them apart by name.  An id that is not
    in the catalogue raises ``KeyError``.
    """
    columns = (spark.read.parquet(f"{folder}/catalogue").where(F.col("upload_id") == upload_id).orderBy("position")
               .select("column_name", "data_type", "place").collect())
    if not columns:
        raise KeyError(f"no readable upload {upload_id}")
    schema = "row_no int, " + ", ".join(f"{c.data_type}_{c.place} {TYPES[c.data_type]}" for c in columns) + ", upload_id long"
    rows = spark.read.schema(schema).parquet(f"{folder}/tables").where(F.col("upload_id") == upload_id)
    return rows.select(*[f"{c.data_type}_{c.place}" for c in columns]).toDF(*[c.column_name for c in columns])


def upload_typed_tables(spark, tables_dir, folder: str | None = None):
    """Store every readable upload as a typed table and describe the stored columns."""
    return store_uploads(load(spark, tables_dir), folder or run_folder(spark, "typed-uploads")).select(*CATALOGUE)
