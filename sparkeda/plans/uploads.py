"""Jobs over the table of uploaded CSV files, every readable upload at once.

``UploadBatch`` parses the bodies once, materializes the records in the
checkpoint folder (so the Python parse never reruns for later sections),
infers column types, and applies each upload's own cleaning options.  The
query functions take ``(spark, tables_dir)`` and read ``csv_uploads``.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkeda.operators import keyed
from sparkeda.operators.distributions import histogram_long, kde_long
from sparkeda.sources import uploads as up
from sparkeda.sources.csv_io import TRUE_TOKENS
from sparkeda.sources.tables import read_table
from sparkeda.sources.workdir import run_folder, stored

KEYS = keyed.KEYS
UPLOADS = "csv_uploads"


class UploadBatch:
    """Parsed, typed and cleaned uploads.

    The parsed records are written once to the checkpoint folder, so that each
    body is parsed once however many results need it.  With ``materialize``
    (the default) the column types, the typed rows and the cleaned rows are
    written too, for jobs that read them in several sections.
    """

    def __init__(self, uploads: DataFrame, materialize: bool = True):
        self.spark = uploads.sparkSession
        self.uploads = uploads

        def keep(df: DataFrame, purpose: str) -> DataFrame:
            return stored(df, purpose) if materialize else df

        records = stored(up.parse_records(uploads), "upload-records")
        self.records = records
        self.status = keep(up.upload_status(uploads, records), "upload-status")
        self.readable = self.status.where("readable").select("upload_id")
        self.columns = up.header_columns(records, self.readable)
        raw = up.raw_rows(records, self.status)
        self.types = keep(up.column_types(raw, self.columns, self.status), "upload-types")
        self.rows = keep(up.canonical_rows(raw, self.types), "upload-rows")
        self.options = uploads.select(
            "upload_id", F.coalesce("remove_duplicates", F.lit(False)).alias("remove_duplicates"),
            F.coalesce("drop_missing", F.lit(False)).alias("drop_missing"),
            F.coalesce("fill_method", F.lit("None")).alias("fill_method"))
        self.cleaned = keep(keyed.clean_rows(self.rows, self.options), "upload-cleaned")

    @property
    def numeric_columns(self) -> DataFrame:
        return keyed.column_frame(self.types, keyed.NUMERIC_TYPES)

    @property
    def string_columns(self) -> DataFrame:
        return keyed.column_frame(self.types, ("string",))

    def numeric_cells(self) -> DataFrame:
        return keyed.numeric_cells(self.cleaned)

    def finite_cells(self) -> DataFrame:
        """Numeric cells without infinities, which have no place in bins and densities."""
        return self.numeric_cells().where(F.abs("value") < float("inf"))

    def string_cells(self) -> DataFrame:
        return keyed.string_cells(self.cleaned)


def load(spark: SparkSession, tables_dir: str, materialize: bool = True) -> UploadBatch:
    """Parse, type and clean the uploads table of ``tables_dir``."""
    return UploadBatch(read_table(spark, tables_dir, UPLOADS), materialize)


# --- reading ------------------------------------------------------------------------

def upload_schema_inference(spark, tables_dir):
    """Column names, inferred types and missing counts of every readable upload."""
    return load(spark, tables_dir, materialize=False).types


def upload_parse_rejects(spark, tables_dir, quarantine_dir: str | None = None):
    """Uploads with a record longer than the header, also written to a quarantine folder."""
    b = load(spark, tables_dir, materialize=False)
    rejects = b.status.where(~F.col("readable")).select(
        "upload_id", "file_name", "bad_records",
        F.when(F.col("n_columns").isNull(), F.lit("no header"))
        .otherwise(F.concat(F.col("bad_records").cast("string"),
                            F.lit(" record(s) with more fields than the header"))).alias("reason"))
    quarantine_dir = quarantine_dir or run_folder(spark, "upload-quarantine")
    rejects.join(b.uploads.select("upload_id", "body"), "upload_id") \
        .write.mode("errorifexists").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir).select("upload_id", "file_name", "bad_records")


def read_upload(batch: UploadBatch, upload_id: int) -> DataFrame:
    """One readable upload as a typed wide DataFrame, with its own column names.

    The column list of that single file is fetched first (one small job);
    rows stay distributed.
    """
    cols = batch.types.where(F.col("upload_id") == upload_id).orderBy("position") \
        .select("position", "column_name", "inferred_type").collect()
    rows = batch.rows.where(F.col("upload_id") == upload_id)
    out = []
    for c in cols:
        v = F.element_at("vals", c.position)
        if c.inferred_type == "long":
            v = v.cast("bigint")
        elif c.inferred_type == "double":
            v = v.cast("double")
        elif c.inferred_type == "boolean":
            v = v.isin(*TRUE_TOKENS)
        out.append(v.alias(c.column_name))
    return rows.select(*out)


def read_first_upload(spark, tables_dir):
    """The readable upload with the smallest id as a typed table under its own column names."""
    batch = load(spark, tables_dir, materialize=False)
    return read_upload(batch, batch.readable.agg(F.min("upload_id")).first()[0])


def read_uploads_typed(spark, tables_dir):
    """Every readable upload loaded with its inferred types, as typed cells.

    ``(upload_id, row_no, position, column_name, inferred_type, text, number, flag)``:
    numbers in ``number``, booleans in ``flag``, text in ``text``.
    """
    b = load(spark, tables_dir, materialize=False)
    cells = b.rows.select("upload_id", F.col("rec_no").alias("row_no"),
                          F.posexplode("vals").alias("pos0", "v"))
    t = b.types.select(*KEYS, "column_name", "inferred_type")
    return cells.select("upload_id", "row_no", (F.col("pos0") + 1).cast("int").alias("position"), "v") \
        .join(t, KEYS).select(
            "upload_id", "row_no", "position", "column_name", "inferred_type",
            F.when(F.col("inferred_type") == "string", F.col("v")).alias("text"),
            F.when(F.col("inferred_type").isin(*keyed.NUMERIC_TYPES), F.col("v").cast("double")).alias("number"),
            F.when(F.col("inferred_type") == "boolean", F.col("v") == "True").alias("flag"))


def version_changes(types: DataFrame, uploads: DataFrame) -> DataFrame:
    """What changed in each upload's columns since its owner's previous upload of the same file name.

    ``types`` is that of an ``UploadBatch`` and so has readable uploads only;
    others are never anyone's previous version.
    """
    files = uploads.join(types.select("upload_id").distinct(), "upload_id")
    line = Window.partitionBy("owner_id", "file_name").orderBy("uploaded_at", "upload_id")
    steps = files.select("upload_id", F.lag("upload_id").over(line).alias("previous_id")).where("previous_id is not null")
    missing = F.try_divide(F.col("missing_count").cast("double"), "row_count") * 100
    first = F.min_by(F.struct("inferred_type", missing.alias("missing_pct")), "position")
    columns = types.groupBy("upload_id", "column_name").agg(first.alias("own"))
    new = steps.join(columns.withColumnRenamed("own", "new"), "upload_id")
    old = steps.join(columns.select(F.col("upload_id").alias("previous_id"), "column_name", F.col("own").alias("old")), "previous_id")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old.inferred_type") != F.col("new.inferred_type"), "retyped").otherwise("same"))
    return new.join(old, ["upload_id", "previous_id", "column_name"], "full").select(
        "upload_id", "column_name", "previous_id", change.alias("change"), F.col("old.inferred_type").alias("old_type"),
        F.col("new.inferred_type").alias("new_type"), F.col("old.missing_pct").alias("old_missing_pct"),
        F.col("new.missing_pct").alias("new_missing_pct"))


def upload_version_changes(spark, tables_dir):
    """Columns that appeared, vanished, changed type or lost data in each newer version of a file."""
    batch = load(spark, tables_dir, materialize=False)
    return version_changes(stored(batch.types, "upload-types"), batch.uploads)


# --- cleaning -----------------------------------------------------------------------

def _csv_field(text):
    """Render one canonical cell as CSV text, in quotes when needed."""
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text), F.lit(""))


def write_cleaned(batch: UploadBatch, out_dir: str) -> str:
    """Write each cleaned upload as CSV under ``upload_id=<id>/``.

    Header first, no index, missing cells empty.  Lines are range-partitioned
    by ``(upload_id, rec_no)``, so a very large upload is written by several
    tasks as consecutive part files; concatenating an upload's parts in name
    order gives its file, header first.
    """
    header = batch.columns.groupBy("upload_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_h")) \
        .select("upload_id", F.lit(-1).alias("rec_no"),
                F.concat_ws(",", F.transform("_h", lambda s: _csv_field(s["column_name"])))
                .alias("value"))
    line = F.concat_ws(",", F.transform("vals", _csv_field))
    only_gap = (F.size("vals") == 1) & (line == "")  # as a blank line it would be skipped
    body = batch.cleaned.select("upload_id", "rec_no", F.when(only_gap, '""').otherwise(line).alias("value"))
    lines = header.unionByName(body)
    lines.repartitionByRange("upload_id", "rec_no").sortWithinPartitions("upload_id", "rec_no") \
        .select("upload_id", "value").write.mode("errorifexists").partitionBy("upload_id").text(out_dir)
    return out_dir


def upload_clean_summary(spark, tables_dir, out_dir: str | None = None):
    """Clean every readable upload with its own options, write it, and count the result.

    Uploads that ask for both a drop and a fill get one warning row each in
    ``<out_dir>/_warnings`` (written by the executors) and the driver warns
    once with their number; dropping wins for them.
    """
    b = load(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "uploads-cleaned")
    conflicts = b.options.where(F.col("drop_missing") & (F.col("fill_method") != "None")) \
        .join(b.readable, "upload_id", "left_semi").join(b.uploads.select("upload_id", "file_name"), "upload_id")
    conflicts.select("upload_id", "file_name", F.concat(
        F.lit("drop_missing and the "), F.col("fill_method"),
        F.lit(" fill are both set; rows with gaps were dropped and the fill did nothing")).alias("message")) \
        .write.mode("errorifexists").parquet(f"{out_dir}/_warnings")
    n_conflicts = spark.read.parquet(f"{out_dir}/_warnings").count()
    if n_conflicts:
        warnings.warn(f"{n_conflicts} upload(s) set both drop_missing and a fill; rows with gaps "
                      f"were dropped and the fill did nothing (listed in {out_dir}/_warnings)",
                      UserWarning, stacklevel=2)
    write_cleaned(b, f"{out_dir}/files")
    stats = b.cleaned.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.sum(F.size(F.filter("vals", lambda x: x.isNull()))).alias("missing_out"))
    distinct = b.cleaned.select("upload_id", "vals").distinct().groupBy("upload_id") \
        .agg(F.count(F.lit(1)).alias("_distinct"))
    base = b.status.where("readable").join(b.options, "upload_id")
    return base.join(stats, "upload_id", "left").join(distinct, "upload_id", "left").select(
        "upload_id", "rows_in",
        F.coalesce("rows_out", F.lit(0)).cast("long").alias("rows_out"),
        F.col("n_columns").cast("int").alias("n_columns"),
        F.coalesce("missing_out", F.lit(0)).cast("long").alias("missing_out"),
        (F.coalesce("rows_out", F.lit(0)) - F.coalesce("_distinct", F.lit(0))).cast("long").alias("duplicates_out"),
        (F.col("drop_missing") & (F.col("fill_method") != "None")).alias("conflict"))


# --- statistics ---------------------------------------------------------------------

def upload_describe(spark, tables_dir):
    """Statistical summary of every numeric column of every readable upload."""
    b = load(spark, tables_dir)
    return keyed.describe(b.numeric_cells(), b.numeric_columns)


def upload_outlier_summary(spark, tables_dir):
    """IQR outlier counts of every numeric column of every readable upload."""
    b = load(spark, tables_dir)
    return keyed.outlier_summary(b.numeric_cells(), b.numeric_columns, b.cleaned)


def upload_category_summary(spark, tables_dir):
    """Distinct count and top value of every text column of every upload."""
    b = load(spark, tables_dir)
    return keyed.category_summary(b.string_cells(), b.string_columns)


def upload_top_categories(spark, tables_dir):
    """The twenty most frequent values of every text column of every upload."""
    b = load(spark, tables_dir)
    return keyed.top_categories(b.string_cells(), k=20)


def upload_correlation_pairs(spark, tables_dir):
    """Pairwise correlations of the numeric columns of every upload, each pair once."""
    b = load(spark, tables_dir)
    return keyed.pair_correlations(b.cleaned).where(F.col("correlation").isNotNull()) \
        .withColumn("abs_correlation", F.abs("correlation"))


def upload_insights(spark, tables_dir):
    """Insight rows for every readable upload after its own cleaning."""
    b = load(spark, tables_dir)
    return keyed.insights(b.cleaned, b.types, b.readable).drop("message")


# --- composite ----------------------------------------------------------------------

def _integral(b: UploadBatch) -> DataFrame:
    return b.types.select(*KEYS, (F.col("inferred_type") == "long").alias("integral"))


def _stack(name: str, df: DataFrame, item_cols, metrics) -> DataFrame:
    item = F.concat_ws(" | ", *[F.col(c).cast("string") for c in item_cols])
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                      for m in metrics])
    return df.select("upload_id", F.lit(name).alias("section"), item.alias("item"), F.inline(cells))


def upload_auto_eda(spark, tables_dir):
    """Every automatic-analysis section of every readable upload, stacked as
    ``(upload_id, section, item, metric, value)``; items name the column."""
    b = load(spark, tables_dir)
    names = b.types.select(*KEYS, "column_name")
    num, txt = b.numeric_cells(), b.string_cells()
    n_rows = keyed.row_counts(b.cleaned)
    overview = b.readable.join(n_rows, "upload_id", "left").join(
        b.types.groupBy("upload_id").agg(
            F.count(F.lit(1)).alias("n_columns"),
            F.count_if(F.col("inferred_type").isin(*keyed.NUMERIC_TYPES)).alias("n_numeric"),
            F.count_if(F.col("inferred_type") == "string").alias("n_categorical")), "upload_id", "left") \
        .select("upload_id", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_columns", "n_numeric",
                "n_categorical")
    missing = keyed.missing_counts(b.cleaned).where(F.col("missing_count") > 0) \
        .withColumn("missing_pct", F.round(F.col("missing_count") * 100.0 / F.col("n_rows"), 2))
    parts = [
        _stack("overview", overview.withColumn("t", F.lit("table")), ["t"],
               ["n_rows", "n_columns", "n_numeric", "n_categorical"]),
        _stack("column_types", b.types, ["column_name"], ["inferred_type"]),
        _stack("missing", missing.join(names, KEYS), ["column_name"], ["missing_count", "missing_pct"]),
        _stack("summary", keyed.describe(num, b.numeric_columns).join(names, KEYS), ["column_name"],
               ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        _stack("histogram", histogram_long(b.finite_cells(), KEYS, _integral(b)).join(names, KEYS), ["column_name", "bin"],
               ["lower", "upper", "count"]),
        _stack("box", keyed.box_stats(num, b.numeric_columns).join(names, KEYS), ["column_name"],
               ["whisker_low", "q1", "median", "q3", "whisker_high", "n_outliers"]),
        _stack("outliers", keyed.outlier_summary(num, b.numeric_columns, b.cleaned).join(names, KEYS),
               ["column_name"], ["outlier_count", "outlier_pct", "lower", "upper"]),
        _stack("categories", keyed.category_summary(txt, b.string_columns).join(names, KEYS),
               ["column_name"], ["n_unique", "top_value", "top_count"]),
        _stack("top_categories", keyed.top_categories(txt, 20).join(names, KEYS), ["column_name", "rank"],
               ["value", "count"]),
        _stack("correlation", keyed.pair_correlations(b.cleaned).join(
            names.select("upload_id", F.col("position").alias("position_1"), F.col("column_name").alias("f1")),
            ["upload_id", "position_1"]).join(
            names.select("upload_id", F.col("position").alias("position_2"), F.col("column_name").alias("f2")),
            ["upload_id", "position_2"]), ["f1", "f2"], ["correlation"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_or_none(batch: UploadBatch) -> DataFrame:
    """``(upload_id, position, column_name, missing_count, missing_pct)`` of columns with gaps after
    cleaning; an upload without any has one row with position 0 and no name."""
    gaps = keyed.missing_counts(batch.cleaned).where(F.col("missing_count") > 0).join(
        batch.types.select(*KEYS, "column_name"), KEYS)
    zero = F.lit(0)
    return batch.readable.join(gaps, "upload_id", "left").select(
        "upload_id", F.coalesce("position", zero).alias("position"), "column_name",
        F.coalesce("missing_count", zero).cast("long").alias("missing_count"),
        F.coalesce(F.col("missing_count") / F.col("n_rows") * 100, F.lit(0.0)).alias("missing_pct"))


def upload_missing_summary(spark, tables_dir):
    """What is still missing in every readable upload after its own cleaning."""
    return missing_or_none(load(spark, tables_dir))


def upload_report(spark, tables_dir):
    """The downloadable report of every readable upload, as
    ``(upload_id, section_no, section, item, metric, value)`` rows."""
    b = load(spark, tables_dir)
    names = b.types.select(*KEYS, "column_name")
    num = b.numeric_cells()
    cleaned = b.cleaned
    n_rows = keyed.row_counts(cleaned)
    distinct = cleaned.select("upload_id", "vals").distinct().groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("_d"))
    miss_cells = cleaned.groupBy("upload_id").agg(
        F.sum(F.size(F.filter("vals", lambda x: x.isNull()))).alias("missing_cells"))
    ncols = b.types.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_columns"))
    overview = b.readable.join(n_rows, "upload_id", "left").join(distinct, "upload_id", "left") \
        .join(miss_cells, "upload_id", "left").join(ncols, "upload_id", "left").select(
            "upload_id", F.lit("table").alias("t"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            "n_columns", F.coalesce("missing_cells", F.lit(0)).alias("missing_cells"),
            (F.coalesce("n_rows", F.lit(0)) - F.coalesce("_d", F.lit(0))).alias("duplicate_rows"))
    miss = missing_or_none(b).withColumn("missing_pct", F.format_number("missing_pct", 1)) \
        .withColumn("column_name", F.coalesce("column_name", F.lit("No missing values")))
    outl = keyed.outlier_summary(num, b.numeric_columns, cleaned).join(names, KEYS) \
        .withColumn("outlier_pct", F.format_number("outlier_pct", 1))
    from sparkeda.functions.expressions import ascii_only, split_heading, split_text
    findings = keyed.insights(cleaned, b.types, b.readable) \
        .select("upload_id", "seq", ascii_only(F.col("message")).alias("_m")).where(F.length("_m") > 0) \
        .select("upload_id", "seq", split_heading(F.col("_m")).alias("heading"), split_text(F.col("_m")).alias("text"))
    corr = keyed.pair_correlations(cleaned).join(
        names.select("upload_id", F.col("position").alias("position_1"), F.col("column_name").alias("f1")),
        ["upload_id", "position_1"]).join(
        names.select("upload_id", F.col("position").alias("position_2"), F.col("column_name").alias("f2")),
        ["upload_id", "position_2"]).withColumn("correlation", F.format_number("correlation", 2))
    hist = histogram_long(b.finite_cells(), KEYS, _integral(b)).join(names, KEYS)
    dens = kde_long(b.finite_cells(), KEYS).join(names, KEYS)

    def sec(no, name, df, item_cols, metrics):
        return _stack(name, df, item_cols, metrics).select(
            "upload_id", F.lit(no).alias("section_no"), "section", "item", "metric", "value")

    parts = [
        sec(1, "overview", overview, ["t"], ["n_rows", "n_columns", "missing_cells", "duplicate_rows"]),
        sec(2, "missing values", miss, ["column_name"], ["missing_count", "missing_pct"]),
        sec(3, "outliers", outl, ["column_name"], ["outlier_count", "outlier_pct"]),
        sec(4, "findings", findings, ["seq"], ["heading", "text"]),
        sec(5, "correlation", corr, ["f1", "f2"], ["correlation"]),
        sec(6, "distributions", hist, ["column_name", "bin"], ["count"]),
        sec(6, "distributions", dens, ["column_name", "point"], ["density"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upload_histogram(spark, tables_dir):
    """Equal-width bin counts of every numeric column of every readable upload after cleaning."""
    b = load(spark, tables_dir)
    return histogram_long(b.finite_cells(), KEYS, _integral(b))


def upload_box_stats(spark, tables_dir):
    """Box-plot statistics of every numeric column of every readable upload after cleaning."""
    b = load(spark, tables_dir)
    return keyed.box_stats(b.numeric_cells(), b.numeric_columns)


def upload_density_overlay(spark, tables_dir):
    """Density curves of every numeric column of every readable upload, scaled onto its histogram.

    ``(upload_id, position, point, x, density, scaled)`` with
    ``scaled = density * n * bin width`` from the automatic bin rule.
    """
    from sparkeda.operators.distributions import histogram_spec
    b = load(spark, tables_dir)
    cells = b.finite_cells()
    spec = histogram_spec(cells, KEYS, _integral(b)).select(*KEYS, "bin_width")
    return kde_long(cells, KEYS).join(spec, KEYS).select(
        *KEYS, "point", "x", "density", (F.col("density") * F.col("n") * F.col("bin_width")).alias("scaled"))
