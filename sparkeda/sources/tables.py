"""Reading the business exports from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def input_bytes(df: DataFrame) -> int:
    """Stored bytes that ``df`` reads, from the planner's statistics; 0 where they are unknown.

    Nothing is executed, also when ``df`` holds shuffles.
    """
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sizes = [leaves.apply(i).stats().sizeInBytes().toLong() for i in range(leaves.size())]
    except AttributeError:  # a remote session has no planner in this process
        return 0
    return sum(s for s in sizes if 0 < s < 1 << 60)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` lazily; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
