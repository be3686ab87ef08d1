"""Reading source tables straight from a database over JDBC.

A large table is read by many tasks in parallel: either by ranges of a
numeric, date or timestamp column (``partition_column`` with bounds), or by a
list of disjoint predicates (for example one per partition of the source
table).  Each task opens its own connection, so the caller must pin the
reads to one consistent snapshot on the source side (a flashback query or a
read-only standby); without that, parallel reads may see different points in
time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` (a name or a parenthesised query) in parallel.

    With ``predicates`` each predicate becomes one task; with
    ``partition_column`` Spark splits [lower_bound, upper_bound) into
    ``num_partitions`` strides (rows outside the bounds still land in the
    first or last task).  Without either, one task reads the whole table.
    """
    props = {"fetchsize": str(fetch_size), **properties}
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def hash_predicates(column: str, buckets: int, hash_sql: str = "ORA_HASH({c}, {n})") -> list[str]:
    """Disjoint predicates that split a table by a hash of ``column``.

    ``hash_sql`` is the source's hash expression with placeholders for the
    column and the highest bucket number; the default suits databases that
    provide ``ORA_HASH``.
    """
    expr = hash_sql.format(c=column, n=buckets - 1)
    return [f"{expr} = {b}" for b in range(buckets)]
