"""CSV in and out, with the type inference of a spreadsheet-style uploader.

Reading keeps every cell as text first, turns the missing-value tokens into
null, decides one type per column from a single aggregate over the data, and
only then casts.  This is stricter than Spark's ``inferSchema``, which reads a
number column holding ``NA`` as text and parses dates.

Type rules, per column over its present cells:

* ``long`` when every cell is an optionally signed run of digits that fits in
  64 bits;
* ``double`` when every cell is a decimal number, or when no cell is present;
* ``boolean`` when every cell is True/TRUE/true/False/FALSE/false and none is
  missing;
* ``string`` otherwise, and for every column of a file with no data records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkeda.functions.expressions import col

# Cell texts read as missing (exact, case-sensitive matches).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Cell texts read as booleans.
TRUE_TOKENS = ["True", "TRUE", "true"]
FALSE_TOKENS = ["False", "FALSE", "false"]

LONG_PATTERN = r"^[+-]?[0-9]+\z"  # $ would also match before a final line break
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def null_tokens(cell: Column) -> Column:
    """The cell, or null when it is one of the missing-value tokens."""
    return F.when(cell.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(cell)


def is_long_text(cell: Column) -> Column:
    return cell.rlike(LONG_PATTERN) & cell.try_cast("bigint").isNotNull()


def is_double_text(cell: Column) -> Column:
    return cell.rlike(DOUBLE_PATTERN)


def is_bool_text(cell: Column) -> Column:
    return cell.isin(*TRUE_TOKENS, *FALSE_TOKENS)


def type_evidence(cell: Column) -> list[Column]:
    """Aggregates over one column's (token-nulled) cells that decide its type."""
    present = cell.isNotNull()
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.count(cell).alias("_present"),
        F.coalesce(F.bool_and(F.when(present, is_long_text(cell))), F.lit(True)).alias("_all_long"),
        F.coalesce(F.bool_and(F.when(present, is_double_text(cell))), F.lit(True)).alias("_all_double"),
        F.coalesce(F.bool_and(F.when(present, is_bool_text(cell))), F.lit(True)).alias("_all_bool"),
    ]


def decide_type(rows: Column, present: Column, all_long: Column, all_double: Column,
                all_bool: Column) -> Column:
    """The type name chosen from the evidence aggregates."""
    return F.when(rows == 0, "string") \
        .when(present == 0, "double") \
        .when(all_long, "long") \
        .when(all_double, "double") \
        .when(all_bool & (present == rows), "boolean") \
        .otherwise("string")


def typed_cell(cell: Column, type_name: str) -> Column:
    """Cast a token-nulled text cell to the chosen type."""
    if type_name == "long":
        return cell.cast("bigint")
    if type_name == "double":
        return cell.cast("double")
    if type_name == "boolean":
        return F.when(cell.isin(*TRUE_TOKENS), F.lit(True)).when(cell.isin(*FALSE_TOKENS), F.lit(False))
    return cell


SPARE = "__sparkeda_extra_field"


def infer_types(text_df: DataFrame) -> dict[str, str]:
    """Type name per column of an all-text frame, from one aggregate job.

    A column named ``SPARE`` catches the first field beyond the header; if
    any record fills it, the file is not readable and ``ValueError`` says so.
    """
    names = [n for n in text_df.columns if n != SPARE]
    aggs = [F.struct(*type_evidence(null_tokens(col(n)))).alias(f"e{i}") for i, n in enumerate(names)]
    if SPARE in text_df.columns:
        aggs.append(F.count(F.col(SPARE)).alias("_extra"))
    evidence = text_df.agg(*aggs).first()
    if SPARE in text_df.columns and evidence["_extra"]:
        raise ValueError(f"{evidence['_extra']} record(s) have more fields than the header")
    out = {}
    for i, n in enumerate(names):
        e = evidence[f"e{i}"]
        if e["_rows"] == 0:
            t = "string"
        elif e["_present"] == 0:
            t = "double"
        elif e["_all_long"]:
            t = "long"
        elif e["_all_double"]:
            t = "double"
        elif e["_all_bool"] and e["_present"] == e["_rows"]:
            t = "boolean"
        else:
            t = "string"
        out[n] = t
    return out


def read_csv(spark: SparkSession, path: str, multi_line: bool = True, types: dict | None = None,
             missing_tokens: bool = True, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header into a typed DataFrame.

    Commas, double quotes doubled inside quoted fields, quoted line breaks,
    blank lines skipped.  ``multi_line=True`` keeps quoted line breaks
    correct at the price of reading each file in one task; turn it off for
    large files known to have none.  ``types`` (column to ``long``,
    ``double``, ``boolean`` or ``string``) or ``schema`` skip inference.  With
    ``missing_tokens=False`` only empty unquoted cells are missing and a
    quoted empty cell stays an empty string, which reads a file written by
    ``write_csv`` back exactly.  When types are inferred, a record with more
    fields than the header raises ``ValueError`` (Spark would silently cut it).
    """
    # Spark nulls any cell equal to nullValue, quoted or not; a marker that cannot occur keeps
    # a quoted empty cell as an empty string while an unquoted empty cell is still null.
    null_marker = "" if missing_tokens else "\u0000"
    reader = spark.read.options(header=True, escape='"', multiLine=multi_line, inferSchema=False,
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                                nullValue=null_marker, emptyValue="", mode="PERMISSIVE")
    text = reader.csv(path)
    names = text.columns
    if schema is None and types is None:
        spare = T.StructType([T.StructField(n, T.StringType()) for n in names]
                             + [T.StructField(SPARE, T.StringType())])
        text = reader.schema(spare).option("enforceSchema", True).csv(path)
    cell = null_tokens if missing_tokens else (lambda c: c)
    if schema is not None:
        def typed(field: T.StructField) -> Column:
            value = cell(col(field.name))
            return value if isinstance(field.dataType, T.StringType) else F.nullif(value, F.lit("")).cast(field.dataType)
        return text.select(*[typed(f).alias(f.name) for f in schema.fields])
    chosen = types if types is not None else infer_types(text)
    return text.select(*[typed_cell(cell(col(n)), chosen[n]).alias(n) for n in names])


def csv_ready(df: DataFrame) -> DataFrame:
    """Columns rendered as the export writes them: booleans as True/False, timestamps plain."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
            c = F.when(F.date_format(c, "SSSSSS") == "000000", whole) \
                .otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a folder of CSV part files with a header and no index.

    Each task writes its own part in parallel; fields holding commas, quotes
    or line breaks are quoted with doubled quotes, nulls are empty cells.  The
    only cell of a one-column table is written as ``""`` when it is null,
    because readers skip blank lines.
    Concatenating the parts in name order (dropping repeated header lines)
    gives the single downloadable file.
    """
    ready = csv_ready(df)
    if len(ready.columns) == 1:
        ready = ready.select(F.coalesce(col(ready.columns[0]).cast("string"), F.lit("")).alias(ready.columns[0]))
    ready.write.mode(mode).options(header=True, escape='"', quote='"', nullValue="",
                                           ignoreLeadingWhiteSpace=False,
                                           ignoreTrailingWhiteSpace=False).csv(path)
    return path
