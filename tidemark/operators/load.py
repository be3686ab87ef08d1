"""Reading source tables under target names, cleaning and converting them.

Conversion never guesses: a value that does not fit its target type exactly
(too long, badly encoded, unparsable, out of range, or a number that would
need rounding) sets the whole row aside with the first failing column.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.encoding import (
    as_text, bad_utf8, bad_utf16be, has_nul_byte, has_nul_unit_utf16be, strip_nul_bytes, utf16_units,
)
from tidemark.operators.audit import base_type
from tidemark.sources.layout import SourceColumn

# Longest LONG, LONG RAW or XMLTYPE value the load carries, in bytes.
MAX_LONG = 32767

_DATE_PATTERN = r"^(-?\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def scan_table(df: DataFrame, columns: Sequence[SourceColumn]) -> DataFrame:
    """The table's columns in source position order, under their target names.

    Only a projection: the scan reads no other column (the row id included).
    """
    return df.select(*[F.col(c.column).alias(c.target_name) for c in columns])


def strip_zeros(df: DataFrame, rowid: str, columns: Sequence[SourceColumn]) -> DataFrame:
    """Remove NUL bytes from the columns with the ``strip_zeros`` option; all
    other bytes, valid or not, stay as they are."""
    return df.select(
        F.col(rowid),
        *[(strip_nul_bytes(F.col(c.column)) if c.strip_zeros else F.col(c.column)).alias(c.column)
          for c in columns],
    )


def _empty_is_null(c: Column, binary: bool) -> Column:
    return F.when((F.octet_length(c) if binary else F.char_length(c)) > 0, c)


def _number(text: Column, precision: int | None, scale: int | None) -> tuple[Column, Column]:
    """(fits, value) for a NUMBER(p, s) given as text: optional sign, digits,
    at most ``s`` fraction digits, below 10^(p - s); never rounded."""
    t = F.trim(text)
    if precision is None:
        # NUMBER without precision: up to 28 integer and 10 fraction digits fit exactly.
        value = t.try_cast("decimal(38,10)")
        return t.rlike(r"^[+-]?\d+(\.\d{0,10})?\z") & value.isNotNull(), value
    s = scale or 0
    pattern = r"^[+-]?\d+\z" if s <= 0 else rf"^[+-]?\d+(\.\d{{0,{s}}})?\z"
    wide = t.try_cast(f"decimal(38,{max(s, 0)})")
    fits = t.rlike(pattern) & wide.isNotNull() & (F.abs(wide) < F.lit(Decimal(10) ** (precision - s)))
    return fits, wide


def date_value(text: Column) -> tuple[Column, Column]:
    """(fits, value) for a DATE given as ``[-]YYYY-MM-DD HH24:MI:SS``."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _DATE_PATTERN, i).try_cast("int")

    value = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    fits = text.rlike(_DATE_PATTERN) & (part(6) < 60) & value.isNotNull()
    return fits, value


_FLOAT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _float(text: Column, spark_type: str, special: bool) -> tuple[Column, Column]:
    """(fits, value) for a floating-point number; ``special`` admits ``Nan``, ``Inf`` and ``-Inf``."""
    t = F.trim(text)
    value = t.try_cast(spark_type)
    fits = t.rlike(_FLOAT_PATTERN) & (F.abs(value) < F.lit("inf").cast(spark_type))
    return (fits | t.rlike(r"(?i)^(nan|-?inf)\z") if special else fits), value


def _timestamp(text: Column, digits: int, zone: bool) -> tuple[Column, Column]:
    """(fits, value) for ``YYYY-MM-DD HH24:MI:SS`` with up to ``digits`` fraction digits, rounded to
    microseconds, halves up.  With ``zone`` an offset follows, and the value is the instant."""
    offset = r" ([+-])(\d{2}):(\d{2})" if zone else ""
    pattern = rf"^(\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}})(?:\.(\d{{1,{digits}}}))?{offset}\z"
    part = lambda i: F.regexp_extract(text, pattern, i)
    fits, whole = date_value(part(1))
    fits = text.rlike(pattern) & fits & (F.substring(text, 1, 4) != "0000")
    nanos = F.rpad(part(2), 9, "0").try_cast("long")
    micros = F.expr("interval 1 microsecond") * F.floor((nanos + 500) / 1000)
    if not zone:
        return fits, whole + micros
    minutes = (part(4).try_cast("int") * 60 + part(5).try_cast("int")) * F.when(part(3) == "-", -1).otherwise(1)
    # without the detour over text, the session's time zone would matter
    utc = F.concat((whole + micros - F.expr("interval 1 minute") * minutes).cast("string"), F.lit("Z")).try_cast("timestamp")
    return fits & (part(5).try_cast("int") < 60) & minutes.between(-12 * 60, 14 * 60), utc


def _day_interval(text: Column, day_digits: int, digits: int) -> tuple[Column, Column]:
    """(fits, value) for ``[+-]DD HH24:MI:SS`` with up to ``digits`` fraction digits."""
    pattern = rf"^([+-]?)(\d{{1,{day_digits}}}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d(?:\.\d{{1,{digits}}})?)\z"
    part = lambda i: F.regexp_extract(text, pattern, i)
    value = F.make_dt_interval(
        *[part(i).try_cast("int") for i in (2, 3, 4)], part(5).try_cast("decimal(18,6)"))
    return text.rlike(pattern), F.when(part(1) == "-", -value).otherwise(value)


def _month_interval(text: Column, year_digits: int) -> tuple[Column, Column]:
    """(fits, value) for ``[+-]YY-MM``."""
    pattern = rf"^([+-]?)(\d{{1,{year_digits}}})-(0\d|1[01])\z"
    part = lambda i: F.regexp_extract(text, pattern, i)
    value = F.make_ym_interval(part(2).try_cast("int"), part(3).try_cast("int"))
    return text.rlike(pattern), F.when(part(1) == "-", -value).otherwise(value)


def _measurement(c: SourceColumn, value: Column) -> tuple[Column, Column, str] | None:
    """As ``convert`` for floating-point, raw, timestamp and interval types, else None."""
    kind = re.sub(r"\s*\(\d+\)", "", c.type_name).upper()
    sizes = [int(n) for n in re.findall(r"\((\d+)\)", c.type_name)]
    size = lambda i, default: sizes[i] if i < len(sizes) else default
    if kind in ("FLOAT", "BINARY_FLOAT", "BINARY_DOUBLE"):
        short = kind == "BINARY_FLOAT" or kind == "FLOAT" and (c.precision or size(0, 126)) <= 24
        spark_type = "float" if short else "double"
        return *_float(value, spark_type, kind != "FLOAT"), spark_type
    if kind == "RAW":
        most = c.length or size(0, 2000)
        # pairs of digits, counted apart: a long repetition would make the pattern slow
        fits = value.rlike(r"^[0-9A-Fa-f]+\z") & (F.length(value) % 2 == 0) & (F.length(value) <= 2 * most)
        return fits, F.unhex(F.when(fits, value)), "binary"
    if kind == "TIMESTAMP":
        return *_timestamp(value, size(0, 6), False), "timestamp_ntz"
    if kind == "TIMESTAMP WITH TIME ZONE":
        return *_timestamp(value, size(0, 6), True), "timestamp"
    if kind == "INTERVAL DAY TO SECOND":
        return *_day_interval(value, size(0, 2), size(1, 6)), "interval day to second"
    if kind == "INTERVAL YEAR TO MONTH":
        return *_month_interval(value, size(0, 2)), "interval year to month"
    return None


def convert(c: SourceColumn, value: Column) -> tuple[Column, Column, str]:
    """(fits, converted value, Spark type) of one source column."""
    if measurement := _measurement(c, value):
        return measurement
    t = base_type(c.type_name)
    if t in ("VARCHAR2", "CHAR", "VARCHAR"):
        text = as_text(value)
        fits = ~bad_utf8(value) & ~has_nul_byte(value)
        if c.length is not None:
            fits = fits & (F.char_length(text) <= c.length)
        out = F.rpad(text, c.length, " ") if (t == "CHAR" and c.length) else text
        return fits, out, "string"
    if t in ("NVARCHAR2", "NCHAR"):
        fits = ~bad_utf16be(value) & ~has_nul_unit_utf16be(value)
        if c.length is not None:
            fits = fits & (utf16_units(value) <= c.length)
        text = F.when(fits, F.decode(value, "UTF-16BE"))
        out = F.rpad(text, c.length, " ") if (t == "NCHAR" and c.length) else text
        return fits, out, "string"
    if t in ("LONG", "CLOB", "XMLTYPE", "SYS.XMLTYPE"):
        text = as_text(value)
        fits = F.octet_length(text) <= MAX_LONG if t != "CLOB" else F.lit(True)
        return fits, text, "string"
    if t == "NUMBER":
        fits, wide = _number(value, c.precision, c.scale)
        s = c.scale or 0
        p = c.precision
        if p is None:
            return fits, wide, "decimal(38,10)"
        if s == 0:
            spark_t = "smallint" if p < 5 else "int" if p < 10 else "bigint" if p < 19 else f"decimal({p},0)"
        elif s < 0:
            # negative scale: whole multiples of 10^-s only, so nothing is rounded
            fits = fits & (F.pmod(wide, F.lit(Decimal(10) ** -s)) == 0)
            spark_t = f"decimal({p - s},0)"
        else:
            spark_t = f"decimal({max(p, s)},{s})"
        return fits, wide.cast(spark_t), spark_t
    if t == "DATE":
        fits, v = date_value(value)
        return fits, v, "timestamp_ntz"
    raise ValueError(f"no conversion for source type {c.type_name}")


def _is_binary(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() == "binary"


def conform_types(df: DataFrame, rowid: str | Sequence[str], columns: Sequence[SourceColumn]) -> DataFrame:
    """One row per row: the row id (or several columns to carry along), every column converted to its target type
    (under its target name) and ``reject_reason``, the first source column in
    position order whose value does not fit, or NULL.  A rejected row has all
    converted values NULL.  Empty text counts as NULL."""
    carried = [rowid] if isinstance(rowid, str) else list(rowid)
    converted = []
    for c in columns:
        raw = _empty_is_null(F.col(c.column), _is_binary(df, c.column))
        fits, value, spark_t = convert(c, raw)
        converted.append((c, raw.isNull() | F.coalesce(fits, F.lit(False)), F.when(raw.isNotNull(), value), spark_t))
    reason = F.coalesce(*[F.when(~ok, F.lit(c.name)) for c, ok, _, _ in converted], F.lit(None).cast("string"))
    return df.select(*carried, *[F.when(ok, v).alias(c.target_name) for c, ok, v, _ in converted],
                     reason.alias("reject_reason")) \
        .select(*carried,
                *[F.when(F.col("reject_reason").isNull(), F.col(c.target_name)).cast(t).alias(c.target_name)
                  for c, _, _, t in converted],
                "reject_reason")
