"""Compare a migrated table with its source, row by row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of rows that aren't equal on both sides, with ``kind`` and ``columns_changed``.

    ``kind`` is ``missing`` (only in the source), ``surplus`` (only in the target)
    or ``different``; for the last, ``columns_changed`` names the columns whose
    values differ, in the source's order.  Both tables have the source's columns,
    and ``keys`` identify their rows; a NULL in a key equals another.  NULL equals
    only NULL, NaN equals NaN, -0 equals 0, and texts compare exactly.
    """
    rest = [c for c in source.columns if c not in keys]

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*[F.col(k).alias(f"{name}_key{i}") for i, k in enumerate(keys)],
                            *[F.col(c).alias(f"{name}_{i}") for i, c in enumerate(rest)], F.lit(True).alias(f"in_{name}"))

    same_key = reduce(lambda a, b: a & b, [F.col(f"source_key{i}").eqNullSafe(F.col(f"target_key{i}")) for i in range(len(keys))])
    both = F.col("in_source") & F.col("in_target")
    changed = [F.when(both & ~F.col(f"source_{i}").eqNullSafe(F.col(f"target_{i}")), F.lit(c)) for i, c in enumerate(rest)]
    kind = F.when(F.col("in_target").isNull(), "missing").when(F.col("in_source").isNull(), "surplus").when(F.size("columns_changed") > 0, "different")
    return (
        side(source, "source").join(side(target, "target"), same_key, "full")
        .select(*[F.coalesce(f"source_key{i}", f"target_key{i}").alias(k) for i, k in enumerate(keys)], "in_source", "in_target",
                F.array_compact(F.array(*changed).cast("array<string>")).alias("columns_changed"))
        .select(*keys, kind.alias("kind"), "columns_changed")
        .filter("kind is not null")
    )
