"""Ordered scans that stay parallel when one key holds a large share of rows.

A window partitioned by a key sends all rows of that key to one task.  Here
rows are range-partitioned on (key, order) instead, so a hot key spreads
over several chunks of similar size.  Each chunk is scanned on its own, and
the value that ends one chunk is carried into the next through a small
per-chunk summary (at most one row per key and chunk).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_root

_CHUNK = "_chunk"


def _chunked(df: DataFrame, cols: Sequence[str], chunks: int) -> DataFrame:
    """Rows range-partitioned on ``cols`` and tagged with their chunk.

    Range bounds come from a sample, so two evaluations could cut the data
    differently; a reliable checkpoint (in the shared checkpoint folder)
    fixes one cut for every branch that reads the chunks.
    """
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(chunks, *[F.col(c).asc() for c in cols]).withColumn(
        _CHUNK, F.spark_partition_id()
    )
    return ranged.checkpoint(eager=True)


def previous_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    chunks: int,
) -> DataFrame:
    """Add ``out``: ``value`` of the preceding row of the same key in ``order``.

    ``order`` columns must not be NULL.  Rows that tie on (keys, order) are
    taken in an arbitrary but fixed order.  ``out`` is NULL for a key's first row.
    """
    ranged = _chunked(df, [*keys, *order], chunks)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    local = ranged.withColumn(out, F.lag(value).over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    tails = ranged.groupBy(*keys, _CHUNK).agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_tail")
    )
    carry = tails.withColumn(
        "_carry", F.lag("_tail").over(Window.partitionBy(*keys).orderBy(_CHUNK))
    ).select(*keys, _CHUNK, "_carry")
    return (
        local.join(carry, [*keys, _CHUNK], "left")
        .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out)))
        .drop("_first", "_carry", _CHUNK)
    )


def latest_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], chunks: int) -> DataFrame:
    """``df`` with each of ``values`` NULL replaced by the last one that is set in an earlier row of the same key.

    ``order`` columns must not be NULL, and rows of a key must differ in them.
    """
    ranged = _chunked(df, [*keys, *order], chunks)
    upto = Window.partitionBy(*keys, _CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    tails = ranged.groupBy(*keys, _CHUNK).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(f"_tail_{v}") for v in values])
    carry = tails.select(*keys, _CHUNK, *[F.last(f"_tail_{v}", ignorenulls=True).over(earlier).alias(f"_carry_{v}") for v in values])
    rows = ranged.select([c for c in df.columns if c not in values] + [_CHUNK] + [F.last(v, ignorenulls=True).over(upto).alias(v) for v in values])
    return rows.join(carry, [*keys, _CHUNK], "left").select(*[F.coalesce(c, f"_carry_{c}").alias(c) if c in values else c for c in df.columns])


def max_before(df: DataFrame, order: str, value: str, out: str, chunks: int) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows whose integral
    ``order`` is strictly smaller (NULL if there is none).

    Equal ``order`` values always share a chunk, so the per-chunk frame sees
    them together; the running maximum of earlier chunks comes from a
    summary of exactly ``chunks`` rows, which is broadcast.
    """
    ranged = _chunked(df, [order], chunks)
    frame = Window.partitionBy(_CHUNK).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(frame))
    summary = ranged.groupBy(_CHUNK).agg(F.max(value).alias("_cmax"))
    before = summary.withColumn(
        "_before",
        F.max("_cmax").over(Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)),
    ).select(_CHUNK, "_before")
    return (
        local.join(F.broadcast(before), _CHUNK, "left")
        .withColumn(out, F.greatest("_local", "_before"))
        .drop("_local", "_before", _CHUNK)
    )


def running_sum(df: DataFrame, order: Sequence[str], value: str, out: str, chunks: int) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this
    one in ``order`` (ties in ``order`` share a chunk; NOT NULL columns)."""
    ranged = _chunked(df, order, chunks)
    frame = Window.partitionBy(_CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(frame))
    summary = ranged.groupBy(_CHUNK).agg(F.sum(value).alias("_ctotal"))
    before = summary.withColumn(
        "_before",
        F.sum("_ctotal").over(Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)),
    ).select(_CHUNK, "_before")
    return (
        local.join(F.broadcast(before), _CHUNK, "left")
        .withColumn(out, F.col("_local") + F.coalesce(F.col("_before"), F.lit(0)))
        .drop("_local", "_before", _CHUNK)
    )


def count_at_or_before(values: DataFrame, at: str, points: DataFrame, point_keys: Sequence[str],
                       point_at: str, out: str, chunks: int) -> DataFrame:
    """``points`` (unique on ``point_keys``) with ``out`` = how many ``values``
    rows have ``at`` <= the point's ``point_at``.

    Values are counted per instant first, so many rows at one instant cost
    one row; the count is then a running sum over values and points in one
    order, points after values at the same instant.
    """
    key = F.struct(*[F.col(k) for k in point_keys])
    weights = values.groupBy(F.col(at).alias("_at")).agg(F.count(F.lit(1)).alias("_w")) \
        .withColumn("_kind", F.lit(0)).withColumn("_pk", F.lit(None).cast(points.select(key).schema[0].dataType))
    probes = points.select(F.col(point_at).alias("_at"), F.lit(0).cast("long").alias("_w"),
                           F.lit(1).alias("_kind"), key.alias("_pk"))
    summed = running_sum(weights.unionByName(probes), ["_at", "_kind"], "_w", out, chunks)
    counts = summed.filter(F.col("_kind") == 1).select(*[F.col("_pk")[k].alias(k) for k in point_keys], out)
    return points.join(counts, list(point_keys))
