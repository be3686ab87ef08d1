"""Partitioning: the source's partition metadata, and routing rows to partitions.

Metadata relations come from the dictionary snapshot.  Routing evaluates
list, range and hash schemes on each row with native expressions: a small
broadcast join for list values (the value list is part of the plan, so its
size is known), a balanced ``when`` tree for range bounds, and a stable hash
for hash partitions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.system import not_system
from tidemark.sources.dictionary import Snapshot

SUPPORTED = ("LIST", "RANGE", "HASH")


def partition_columns(s: Snapshot) -> DataFrame:
    """One row per partition and key column of list, range and hash partitioned user tables."""
    p = s.partitions
    rows = p.filter(F.col("subpartition_name").isNull() & not_system(F.col("table_owner"))
                    & F.col("partitioning_type").isin(*SUPPORTED))
    return rows.select(
        "source_id", F.col("table_owner").alias("schema"), "table_name", "partition_name",
        F.posexplode("partition_key").alias("pos", "column_name"),
        F.col("partitioning_type").alias("type"), F.col("partition_position").cast("int").alias("position"),
        F.col("high_value").alias("values"),
    ).select("source_id", "schema", "table_name", "partition_name", "column_name",
             (F.col("pos") + 1).cast("int").alias("column_position"), "type", "position", "values")


def subpartition_columns(s: Snapshot) -> DataFrame:
    """One row per subpartition and key column, when both levels are list, range or hash."""
    p = s.partitions
    rows = p.filter(F.col("subpartition_name").isNotNull() & not_system(F.col("table_owner"))
                    & F.col("partitioning_type").isin(*SUPPORTED)
                    & F.col("subpartitioning_type").isin(*SUPPORTED))
    return rows.select(
        "source_id", F.col("table_owner").alias("schema"), "table_name", "partition_name",
        "subpartition_name", F.posexplode("subpartition_key").alias("pos", "column_name"),
        F.col("subpartitioning_type").alias("type"),
        F.col("subpartition_position").cast("int").alias("position"), F.col("high_value").alias("values"),
    ).select("source_id", "schema", "table_name", "partition_name", "subpartition_name", "column_name",
             (F.col("pos") + 1).cast("int").alias("column_position"), "type", "position", "values")


def keyed_partitions(cols: DataFrame, group: list[str]) -> DataFrame:
    """``group``, ``type, position, values, key, columns``: each distinct partition with its key columns and their number."""
    names = F.array_distinct(F.transform(F.array_sort(F.collect_set(F.struct("column_position", "column_name"))), lambda x: x["column_name"]))
    return cols.groupBy(*group, "type", "position", "values").agg(names.alias("names")).select(
        *group, "type", "position", "values", F.array_join("names", ", ").alias("key"), F.size("names").alias("columns"))


def bounds_order(name: str) -> list:
    """The order of an object's partitions, also of those listed at one position."""
    return ["position", F.col("values").asc_nulls_first(), name]


def _bounds(cols: DataFrame, group: list[str], scope: list[str]) -> DataFrame:
    keyed = keyed_partitions(cols, group)
    t, v = F.col("type"), F.col("values")
    pieces = F.when(v == "", F.array().cast("array<string>")).otherwise(F.split(v, ",", -1))
    lists = keyed.filter((t == "LIST") & (F.col("columns") == 1)).select(
        *group, "type", "key", F.coalesce(v == "DEFAULT", F.lit(False)).alias("is_default"),
        pieces.alias("values"))
    previous = F.lag("values", 1, "MINVALUE").over(
        Window.partitionBy(*scope).orderBy(*bounds_order(group[-1])))
    ranges = keyed.filter((t == "RANGE") & (F.col("columns") == 1)).select(
        *group, "type", "key", F.lit(False).alias("is_default"), F.array(previous, v).alias("values"))
    hashes = keyed.filter(t == "HASH").select(
        *group, "type", "key", F.lit(False).alias("is_default"),
        F.array((F.col("position") - 1).cast("string")).alias("values"))
    return lists.unionByName(ranges).unionByName(hashes)


def partitions(partition_columns_df: DataFrame) -> DataFrame:
    """Each partition by key and bounds: list values split at commas, range as
    [previous bound, own bound], hash as [remainder]."""
    return _bounds(partition_columns_df, ["source_id", "schema", "table_name", "partition_name"],
                   ["source_id", "schema", "table_name"])


def subpartitions(subpartition_columns_df: DataFrame) -> DataFrame:
    """As ``partitions``; range bounds restart inside each parent partition."""
    return _bounds(subpartition_columns_df,
                   ["source_id", "schema", "table_name", "partition_name", "subpartition_name"],
                   ["source_id", "schema", "table_name", "partition_name"])


# ---- routing --------------------------------------------------------------------

MINVALUE = "MINVALUE"
MAXVALUE = "MAXVALUE"


@dataclass(frozen=True)
class ListScheme:
    column: str
    partitions: tuple[tuple[str, tuple], ...]   # (partition name, values)
    default: str | None = None


@dataclass(frozen=True)
class RangeScheme:
    column: str
    partitions: tuple[tuple[str, object], ...]  # (partition name, upper bound), ascending; MAXVALUE last


@dataclass(frozen=True)
class HashScheme:
    columns: tuple[str, ...]
    modulus: int


def route_list(df: DataFrame, scheme: ListScheme, out: str = "partition_name") -> DataFrame:
    """Add the list partition naming the row's key value, else the default
    (NULL if there is none).  Values match exactly, typed as the key."""
    key_type = df.schema[scheme.column].dataType
    pairs = [(str(v), name) for name, values in scheme.partitions for v in values]
    lookup = df.sparkSession.createDataFrame(pairs, "_value string, _partition string").select(
        F.col("_value").cast(key_type).alias("_value"), "_partition")
    routed = df.join(F.broadcast(lookup), F.col(scheme.column) == F.col("_value"), "left")
    return routed.withColumn(out, F.coalesce(F.col("_partition"), F.lit(scheme.default).cast("string"))) \
        .drop("_value", "_partition")


def _range_tree(key: Column, parts: Sequence[tuple[str, object]], key_type) -> Column:
    if len(parts) == 1:
        name, upper = parts[0]
        if upper == MAXVALUE:
            return F.lit(name)
        return F.when(key < F.lit(upper).cast(key_type), F.lit(name))
    mid = len(parts) // 2
    upper = parts[mid - 1][1]
    return F.when(key < F.lit(upper).cast(key_type), _range_tree(key, parts[:mid], key_type)) \
        .otherwise(_range_tree(key, parts[mid:], key_type))


def range_expression(df: DataFrame, scheme: RangeScheme) -> Column:
    """The range partition holding the key (lower bound included, upper excluded)."""
    key = F.col(scheme.column)
    return F.when(key.isNotNull(), _range_tree(key, list(scheme.partitions), df.schema[scheme.column].dataType))


def route_range(df: DataFrame, scheme: RangeScheme, out: str = "partition_name") -> DataFrame:
    return df.withColumn(out, range_expression(df, scheme))


def hash_expression(scheme: HashScheme) -> Column:
    """A remainder in [0, modulus) that depends only on the key values."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in scheme.columns]), F.lit(scheme.modulus)).cast("int")


def route_hash(df: DataFrame, scheme: HashScheme, out: str = "remainder") -> DataFrame:
    return df.withColumn(out, hash_expression(scheme))


def write_partitioned(df: DataFrame, level1: RangeScheme | ListScheme, level2: HashScheme, path: str,
                      rejects_path: str | None = None) -> DataFrame:
    """Route on two levels and write one folder per partition and subpartition.

    Rows that fit no partition are written to ``rejects_path`` (or make the
    write fail).  A rebalance on the folder columns lets adaptive execution
    split a hot partition across several writers.
    """
    routed = (route_range(df, level1) if isinstance(level1, RangeScheme) else route_list(df, level1))
    routed = route_hash(routed, level2)
    fits = F.col("partition_name").isNotNull()
    if rejects_path is not None:
        routed.filter(~fits).drop("partition_name", "remainder").write.mode("overwrite").parquet(rejects_path)
        good = routed.filter(fits)
    else:
        good = routed.filter(
            F.when(~fits, F.raise_error(F.lit("a row fits no partition"))).otherwise(F.lit(True)))
    (good.hint("rebalance", "partition_name", "remainder")
     .write.mode("overwrite").partitionBy("partition_name", "remainder").parquet(path))
    return df.sparkSession.read.parquet(path)


# ---- schemes from the dictionary's partition bounds -----------------------------------

_QUOTED = r"'(?:[^']|'')*'"
_NUMBER = r"[+-]?\d+(?:\.\d+)?"
_TO_DATE = (r"(?i)TO_DATE\(\s*'\s*(-?\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})'\s*,\s*'S?YYYY-MM-DD HH24:MI:SS'"
            r"(?:\s*,\s*'[^']*')?\s*\)")


class UnsupportedBound(ValueError):
    """A bound that routing cannot evaluate; the table is then written unpartitioned."""


def parse_bound(text: str):
    """A bound's source SQL text as a value: a quoted string, a number, a
    ``TO_DATE`` timestamp text, or ``MINVALUE``/``MAXVALUE``/``DEFAULT``."""
    t = text.strip()
    if t.upper() in ("MINVALUE", "MAXVALUE", "DEFAULT"):
        return t.upper()
    if re.fullmatch(_QUOTED, t):
        return t[1:-1].replace("''", "'")
    if re.fullmatch(_NUMBER, t):
        return Decimal(t)
    m = re.fullmatch(_TO_DATE, t)
    if m:
        return m.group(1)
    raise UnsupportedBound(text)


def list_values(pieces: Sequence[str]) -> list:
    """List bounds split at every comma, joined again and split between
    literals, so that commas inside quotes stay."""
    text = ",".join(pieces)
    literals = re.findall(rf"\s*({_QUOTED}|[^,']+)\s*(?:,|$)", text)
    if ",".join(literals).replace(" ", "") != text.replace(" ", ""):
        raise UnsupportedBound(text)
    return [parse_bound(x) for x in literals]


def scheme_of(rows: Sequence, key_column: str) -> ListScheme | RangeScheme | HashScheme:
    """The routing scheme of one table's partitions (rows of ``partitions``,
    or of ``subpartitions`` for one parent), in position order."""
    kinds = {r["type"] for r in rows}
    if len(kinds) != 1:
        raise UnsupportedBound(f"mixed partitioning types {sorted(kinds)}")
    kind = kinds.pop()
    if kind == "HASH":
        columns = tuple(c.strip() for c in rows[0]["key"].split(","))
        return HashScheme(columns, len(rows))
    if kind == "LIST":
        default = None
        parts = []
        for r in rows:
            if r["is_default"]:
                default = r["partition_name"]
            else:
                parts.append((r["partition_name"], tuple(list_values(r["values"]))))
        return ListScheme(key_column, tuple(parts), default)
    if kind == "RANGE":
        parts = []
        for r in rows:
            upper = parse_bound(r["values"][1])
            parts.append((r["partition_name"], MAXVALUE if upper == "MAXVALUE" else
                          (str(upper) if isinstance(upper, Decimal) else upper)))
        return RangeScheme(key_column, tuple(parts))
    raise UnsupportedBound(kind)


def _range_order(rows: Sequence) -> list:
    """Range partitions in bound order: each one's lower bound is the previous one's upper."""
    by_lower = {r["values"][0]: r for r in rows}
    ordered, lower = [], "MINVALUE"
    while lower in by_lower and len(ordered) < len(rows):
        r = by_lower[lower]
        ordered.append(r)
        lower = r["values"][1]
    if len(ordered) != len(rows):
        raise UnsupportedBound("range bounds do not chain from MINVALUE")
    return ordered


def table_scheme(partitions_df: DataFrame, source_id: int, schema: str, table_name: str):
    """The first-level scheme of one source table, or None when it cannot be
    routed (the table is then written without partitions).

    Only that table's partition rows reach the driver, at most one per partition.
    """
    rows = partitions_df.filter((F.col("source_id") == source_id) & (F.col("schema") == schema)
                                & (F.col("table_name") == table_name)).collect()
    if not rows:
        return None
    try:
        if rows[0]["type"] == "RANGE":
            rows = _range_order(rows)
        return scheme_of(rows, rows[0]["key"])
    except UnsupportedBound:
        return None
