"""Numbers without gaps inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.llm.storage import free_name

BUCKETS = 512


def with_rank(df: DataFrame, group: list[str], ids: list[str], into: str, buckets: int = BUCKETS) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a fixed but arbitrary order.

    A group is dealt to ``buckets`` parts by its rows' ids; each part is
    numbered alone and starts after the rows of the parts before it.  So no
    task gets a whole group, and only counts are added up across parts.
    ``ids`` must name each row and ``group`` columns must not be null.
    """
    bucket, rows, earlier, place = (free_name(df, name) for name in ("_bucket", "_rows", "_earlier", "_place"))
    parts = df.withColumn(bucket, F.pmod(F.xxhash64(*ids), F.lit(buckets)).cast("int"))
    key = [*group, bucket]
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy(*key).agg(F.count("*").alias(rows))
              .select(*key, F.coalesce(F.sum(rows).over(before), F.lit(0)).alias(earlier)))
    numbered = parts.withColumn(place, F.row_number().over(Window.partitionBy(*key).orderBy(*ids)) - 1)
    return numbered.join(starts, key).select(*df.columns, (F.col(earlier) + F.col(place)).alias(into))
