"""Runnable jobs: each reads a folder of exported tables and returns a DataFrame.

Every job here has the form ``job(spark, tables_dir, **parameters)``.  Jobs
that write (targets, audit tables, checkpoints) write below the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """DuckDB SQL that states the result of job ``name`` over the same tables, if any."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
