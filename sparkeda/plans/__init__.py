"""Composite jobs: per-table questions, uploaded files, the automatic analysis and the report.

Each ``<name>.sql`` file in this folder is DuckDB SQL that states, over the
same Parquet tables registered as views, what the job of that name returns;
the tests compare the Spark jobs with it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what the job ``name`` returns."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
