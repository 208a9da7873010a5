"""Where jobs keep files they write for themselves (checkpoints, exports, state).

The folder is the cluster's shared ``spark.checkpoint.dir``.  Only when that
setting is absent on a local master (tests, a laptop) does the library pick a
fresh temporary folder and record it in the session; on a cluster a missing
setting is an error, because a machine-local folder would not be seen by
other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="sparkeda-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    The result no longer depends on how it was computed, and later passes read
    only the columns they use.  Files hold numbered columns, so names that
    Parquet refuses or that differ only in case survive.
    """
    folder = run_folder(df.sparkSession, purpose)
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    numbered.write.parquet(folder)
    return df.sparkSession.read.schema(numbered.schema).parquet(folder).toDF(*df.columns)
