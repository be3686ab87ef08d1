"""Constraint checks on exported rows.

The target of a Parquet load enforces no constraint, so NOT NULL, length,
key, foreign-key and check rules become jobs that return the violations.
NULL follows standard SQL: it passes length and check rules, is exempt
from foreign keys and unique keys, and breaks a primary key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.encoding import as_text, bad_utf8, bad_utf16be, utf16_units
from tidemark.operators.audit import base_type
from tidemark.operators.load import MAX_LONG
from tidemark.sources.layout import SourceColumn

_LENGTH_TYPES = ("VARCHAR2", "NVARCHAR2", "CHAR", "NCHAR", "VARCHAR")
_NATIONAL = ("NVARCHAR2", "NCHAR")
_LONG_TYPES = ("LONG", "LONG RAW", "XMLTYPE", "SYS.XMLTYPE")

_FINDING = "struct<column_name:string,rule:string,actual:bigint>"


def _is_binary(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() == "binary"


def check_columns(df: DataFrame, rowid: str, columns: Sequence[SourceColumn],
                  max_long: int = MAX_LONG) -> DataFrame:
    """(rowid, column_name, rule, actual) for every broken column rule.

    ``not null``: NULL or empty text in a NOT NULL column.  ``length``: more
    characters (UTF-16 units for national types) than declared; values not
    valid in their charset are not measured.  ``max_long``: a long value over
    ``max_long`` bytes.
    """
    findings = []
    for c in columns:
        col = F.col(c.column)
        t = base_type(c.type_name)
        binary = _is_binary(df, c.column)
        empty = (F.octet_length(col) == 0) if binary else (F.char_length(col) == 0)
        if not c.nullable:
            findings.append(F.when(col.isNull() | empty,
                                   F.struct(F.lit(c.name), F.lit("not null"), F.lit(None).cast("bigint"))))
        if t in _LENGTH_TYPES and c.length is not None:
            if t in _NATIONAL:
                measured = F.when(~bad_utf16be(col), utf16_units(col))
            else:
                measured = F.when(~bad_utf8(col), F.char_length(as_text(col)).cast("long"))
            findings.append(F.when(measured > c.length,
                                   F.struct(F.lit(c.name), F.lit("length"), measured.cast("bigint"))))
        if t in _LONG_TYPES:
            size = F.octet_length(col).cast("bigint")
            findings.append(F.when(size > max_long, F.struct(F.lit(c.name), F.lit("max_long"), size)))
    if not findings:
        return df.sparkSession.createDataFrame([], "rowid string, column_name string, rule string, actual bigint")
    found = F.filter(F.array(*[f.cast(_FINDING) for f in findings]), lambda x: x.isNotNull())
    return df.select(F.col(rowid).alias("rowid"), F.explode(found).alias("f")).select(
        "rowid", F.col("f.column_name"), F.col("f.rule"), F.col("f.actual")
    )


def check_keys(df: DataFrame, keys: Sequence[str], primary: bool = True) -> DataFrame:
    """Values that break a key: (kind, *keys, rows).

    ``duplicate`` for every key value held by more than one row; for a
    primary key also one ``null`` row counting rows with a NULL key part.
    The count is aggregated map-side first, so a hot value costs one row per
    map task.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.select(*keys, any_null.alias("_null")).groupBy("_null", *keys).agg(
        F.count(F.lit(1)).alias("rows")
    )
    dups = counted.filter(~F.col("_null") & (F.col("rows") > 1)).select(
        F.lit("duplicate").alias("kind"), *keys, "rows"
    )
    if not primary:
        return dups
    nulls = counted.filter(F.col("_null")).groupBy().agg(F.sum("rows").alias("rows")).filter(
        F.col("rows").isNotNull()
    ).select(F.lit("null").alias("kind"), *[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys],
             F.col("rows").cast("long").alias("rows"))
    return dups.unionByName(nulls)


def check_foreign_keys(child: DataFrame, parent: DataFrame, child_cols: Sequence[str],
                       parent_cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Distinct child rows (``keep`` columns) whose key names no parent row.

    A NULL in any key column exempts the row.  Children are de-duplicated
    before the anti join, so repeated rows cost one row per map task.
    """
    cond = F.lit(True)
    for c in child_cols:
        cond = cond & F.col(c).isNotNull()
    kids = child.filter(cond).select(*keep).distinct()
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)])
    return kids.join(parents, list(child_cols), "left_anti").select(*keep)


def check_conditions(df: DataFrame, id_cols: Sequence[str], checks: Mapping[str, str]) -> DataFrame:
    """(*id_cols, constraint_name) for every row where a check is false.

    All checks run in one projection; a check that is unknown (NULL) passes.
    """
    flags = F.array(*[F.when(F.expr(cond).eqNullSafe(False), F.lit(name)) for name, cond in checks.items()])
    return df.select(*id_cols, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("constraint_name"))
