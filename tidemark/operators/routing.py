"""Route rows of many tables at once, by the partition bounds that the source dictionary holds.

All tables share one plan.  Values that a list names, and the remainders of a hash, are looked up by a join on table and value.
Ranges are searched in order: rows and bounds are sorted together, and a row takes the nearest bound above its key.
That scan is cut into chunks, so a table with most of the rows spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.load import date_value
from tidemark.operators.partition import bounds_order, keyed_partitions
from tidemark.operators.scan import latest_in_key
from tidemark.session import shared_root

_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)"
_QUOTED = r"'[^']*+(?:''[^']*+)*+'"
_LITERAL = rf"(?:{_QUOTED}|NULL|{_NUMBER})"
_DATE = r"(?i)^\s*TO_DATE\(\s*'\s*(-?\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})'\s*,\s*'S?YYYY-MM-DD HH24:MI:SS'\s*(?:,\s*'[^']*'\s*)?\)\s*\z"
#: Range keys, also dates, as numbers; Spark negates up to 34 digits exactly.
_ORDINAL = "decimal(34,10)"
_HIGHEST = "9" * 24 + "." + "9" * 10


def _number_match(text: Column) -> Column:
    """One text for all spellings of a number, NULL if ``text`` is none."""
    part = lambda i: F.regexp_extract(text, r"^([+-]?)0*(\d*)\.?(\d*?)0*\z", i)
    size = F.concat(part(2), F.lit("."), part(3))
    return F.when(text.rlike(rf"^{_NUMBER}\z"), F.concat(F.lit("n"), F.when((part(1) == "-") & (size != "."), "-").otherwise(""), size))


def _literal_match(literal: Column) -> Column:
    """What a value must equal to be the one that a list's ``literal`` names."""
    text = F.replace(F.substring(literal, F.lit(2), F.length(literal) - 2), F.lit("''"), F.lit("'"))
    return F.when(literal.startswith("'"), F.concat(F.lit("t"), text)).when(F.upper(literal) == "NULL", "null").otherwise(_number_match(literal))


def _date_ordinal(text: Column) -> Column:
    """Dates as numbers in the order of time, NULL if ``text`` is no date."""
    fits, value = date_value(text)
    return F.when(fits, (F.year(value).cast("long") * 10**10 + F.date_format(value, "MMddHHmmss").cast("long")).cast(_ORDINAL))


def _ordinal(text: Column) -> Column:
    return F.when(text.rlike(rf"^{_NUMBER}\z"), text.try_cast(_ORDINAL))


def routing_bounds(columns: DataFrame, scope: Sequence[str], name: str) -> tuple[DataFrame, DataFrame]:
    """The schemes of partitioned objects and their partitions, from the rows of ``partition_columns`` or ``subpartition_columns``.

    ``scope`` identifies the object, ``name`` its partitions.  A scheme is usable if all partitions share type and key, and the type
    is HASH, or LIST or RANGE with one key column and bounds that can be read.  Others are left out.
    """
    p = keyed_partitions(columns, [*scope, name])
    p = p.withColumn("place", F.row_number().over(Window.partitionBy(*scope).orderBy(*bounds_order(name))) - 1)
    shared_root(columns.sparkSession)
    bound, t = F.col("values"), F.col("type")
    date, number = _date_ordinal(F.regexp_extract(bound, _DATE, 1)), _ordinal(F.trim(bound))
    default, top = F.coalesce(F.trim(bound) == "DEFAULT", F.lit(False)), F.coalesce(F.trim(bound) == "MAXVALUE", F.lit(False))
    listed = default | bound.rlike(rf"(?i)^\s*{_LITERAL}(?:\s*,\s*{_LITERAL})*+\s*\z")
    readable = (t == "HASH") | (F.col("columns") == 1) & F.when(t == "LIST", listed).otherwise(top | date.isNotNull() | number.isNotNull())
    p = p.withColumn("readable", F.coalesce(readable, F.lit(False))).withColumn("upper", F.when(t == "RANGE", F.when(top, F.lit(_HIGHEST).cast(_ORDINAL)).otherwise(F.coalesce(date, number)))).withColumn(
        "dated", F.when((t == "RANGE") & ~top, date.isNotNull())).checkpoint()  # bounds are read once
    schemes = p.groupBy(*scope).agg(
        F.min("type").alias("type"), F.count(F.lit(1)).alias("parts"), F.bool_or("dated").alias("dated"),
        F.min_by(name, F.when((F.col("type") == "LIST") & (F.trim("values") == "DEFAULT"), F.col("place"))).alias("fallback"),
        ((F.min("type") == F.max("type")) & (F.min("key") == F.max("key")) & F.every("readable")
         & F.coalesce(F.min("dated") == F.max("dated"), F.lit(True))).alias("usable"))
    return schemes.filter("usable").drop("usable"), p


def route(rows: DataFrame, columns: DataFrame, scope: Sequence[str], name: str, values: str, chunks: int) -> DataFrame:
    """``rows`` with the partition that holds each: its ``name``, the ``type`` of the scheme and the ``remainder`` of a hash.

    ``values`` is an array with the row's key as text.  All three are NULL without a usable scheme; ``name`` is also NULL if no partition fits.
    """
    schemes, partitions = routing_bounds(columns, scope, name)
    scope, given = list(scope), [c for c in rows.columns if c not in (name, "type", "remainder")]
    partitions = partitions.join(schemes.select(*scope), scope, "left_semi")
    rows = rows.select(*given).join(schemes, scope, "left")
    key = F.get(F.col(values), F.lit(0))
    remainder = F.when(F.col("type") == "HASH", F.pmod(F.xxhash64(values), "parts").cast("int"))
    rows = rows.withColumn("remainder", remainder)

    kind = partitions["type"]
    literals = F.transform(F.regexp_extract_all("values", F.lit(f"(?i){_LITERAL}"), 0), _literal_match)
    named = partitions.filter(kind.isin("LIST", "HASH") & ~F.coalesce(F.trim("values") == "DEFAULT", F.lit(False))).select(
        *scope, name, "place", F.explode(F.when(kind == "HASH", F.array(F.concat(F.lit("h"), "place"))).otherwise(literals)).alias("match"))
    named = named.groupBy(*scope, "match").agg(F.min(F.struct("place", name)).alias("hit"))
    other = rows.filter("type is null or type <> 'RANGE'")
    first = F.when(F.col("type") == "HASH", F.concat(F.lit("h"), "remainder")).when(F.col("type") == "LIST", F.coalesce(F.concat(F.lit("t"), key), F.lit("null")))
    other = other.withColumn("match", first).join(named.withColumnRenamed("hit", "by_text"), [*scope, "match"], "left")
    other = other.withColumn("match", F.when(F.col("type") == "LIST", _number_match(key))).join(named.withColumnRenamed("hit", "by_number"), [*scope, "match"], "left")
    found = other.select(*given, F.coalesce(F.least("by_text", "by_number")[name], "fallback").alias(name), "type", "remainder")

    # a bound below an earlier one holds nothing; the others ascend
    before = F.max("upper").over(Window.partitionBy(*scope).orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    uppers = partitions.filter(kind == "RANGE").withColumn("before", before).filter("before is null or upper > before").select(
        *scope, (-F.col("upper")).alias("down"), F.lit(1).alias("bound"), F.col(name).alias("hit"))
    ranged = rows.filter("type = 'RANGE'").withColumn("down", -F.when(F.col("dated"), _date_ordinal(key)).otherwise(_ordinal(key)))
    searched = ranged.filter("down is not null").withColumn("bound", F.lit(0)).withColumn("hit", F.lit(None).cast("string"))
    searched = latest_in_key(searched.unionByName(uppers, allowMissingColumns=True), scope, ["down", "bound"], ["hit"], chunks).filter("bound = 0")
    lost = ranged.filter("down is null").withColumn("hit", F.lit(None).cast("string"))
    return found.unionByName(searched.unionByName(lost, allowMissingColumns=True).select(*given, F.col("hit").alias(name), "type", "remainder"))
