"""Results that readers only ever see as complete versions.

A version is a list of stored parts for each of its sections.  Parts are
written once under names of their own and never changed.  A version exists from
the moment its single row in the log is there, so a reader sees all of it or
the one before, also after a crash half way.

New data is added as a new part.  Parts of similar size are then merged, so
that a section has few parts and each row is rewritten only a few times, like
the levels of a log-structured merge tree.  Older parts stay, because somebody
may be reading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "number long, attempt string, parts map<string,array<struct<name:string,rows:long>>>"


@dataclass
class Version:
    number: int = -1
    #: For each section: (name, rows) of its parts, oldest first.
    parts: dict[str, list[tuple[str, int]]] = field(default_factory=dict)


class Versions:
    """The versions kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def latest(self, before: int | None = None) -> Version:
        """The newest complete version, or the newest one below ``before``; an empty one if there is none."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.folder}/versions")
            rows = log.where(F.lit(True) if before is None else F.col("number") < before)
            row = rows.agg(F.max_by(F.struct("number", "parts"), F.struct("number", "attempt"))).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            row = None
        return Version(row[0], {k: [tuple(p) for p in parts] for k, parts in row[1].items()}) if row else Version()

    def read(self, section: str, schema: str, version: Version | None = None) -> DataFrame:
        """All parts of a section, one below the other; no rows if the version has none."""
        parts = (version or self.latest()).parts.get(section, [])
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{section}/{name}" for name, _ in parts])

    def add(self, version: Version, section: str, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Store ``rows`` as a new part of ``version``, which is not published yet.

        ``merge`` turns several parts into one that says the same.
        """
        part, schema = self._write(section, rows), rows.schema
        older, size = version.parts.get(section, []), part[1]
        keep = len(older)
        while keep and older[keep - 1][1] <= size:
            keep -= 1
            size += older[keep][1]
        parts = [*older[keep:], part]
        if len(parts) > 1:
            parts = [self._write(section, merge(self.read(section, schema, Version(0, {section: parts}))))]
        version.parts[section] = [*older[:keep], *parts]

    def _write(self, section: str, rows: DataFrame) -> tuple[str, int]:
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/{section}/{name}")
        return name, self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{section}/{name}").count()

    def publish(self, version: Version, number: int) -> None:
        """Make ``version`` the one that readers see, as version ``number``."""
        row = (number, uuid.uuid4().hex, version.parts)
        self.spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")
