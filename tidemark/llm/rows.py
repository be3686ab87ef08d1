"""A key for rows of documents that also serves rows without an id, or with a repeated one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a hash of id and text; rows that repeat both share it."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def set_aside(docs: DataFrame, *own: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its columns called like one of ``own`` renamed, and the names to give back to them."""
    used, back = {c.lower() for c in docs.columns} | set(own), {}
    for column in [c for c in docs.columns if c.lower() in own]:
        name = column
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        back[name] = column
    return docs.withColumnsRenamed({old: new for new, old in back.items()}), back
