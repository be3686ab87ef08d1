"""Migration effort estimates per schema, from the catalog.

Rates are planning constants, not measurements: ten tables, 25 GiB of
table data or 512 bytes of stored code per hour.  Hours round up once per
schema and task; a schema with nothing of a kind has no row for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Planning rates of the effort estimate.
TABLES_PER_HOUR = 10
DATA_BYTES_PER_HOUR = 26843545600
CODE_BYTES_PER_HOUR = 512

ESTIMATE_COLUMNS = ["source_id", "schema", "task_type", "task_content", "task_unit", "migration_hours"]


def _estimate(grouped: DataFrame, task_type: str, unit: str, per_hour: int) -> DataFrame:
    return grouped.select(
        "source_id", "schema", F.lit(task_type).alias("task_type"),
        F.col("_content").cast("long").alias("task_content"), F.lit(unit).alias("task_unit"),
        F.ceil(F.col("_content") / F.lit(per_hour)).cast("int").alias("migration_hours"),
    )


def cost_tables(tables: DataFrame) -> DataFrame:
    g = tables.groupBy("source_id", "schema").agg(F.count(F.lit(1)).alias("_content"))
    return _estimate(g, "tables", "count", TABLES_PER_HOUR)


def table_bytes(segments: DataFrame, tables: DataFrame) -> DataFrame:
    """(source_id, schema, table_name, bytes) from the tables' own ``TABLE`` segments."""
    own = segments.filter(F.col("segment_type") == "TABLE").select(
        "source_id", "schema", F.col("segment_name").alias("table_name"), "bytes")
    return own.join(tables.select("source_id", "schema", "table_name"),
                    ["source_id", "schema", "table_name"])


def cost_data(segments: DataFrame, tables: DataFrame) -> DataFrame:
    g = table_bytes(segments, tables).groupBy("source_id", "schema").agg(F.sum("bytes").alias("_content"))
    return _estimate(g, "data_migration", "bytes", DATA_BYTES_PER_HOUR)


def _code(df: DataFrame, text: str, task_type: str) -> DataFrame:
    g = df.groupBy("source_id", "schema").agg(
        F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("_content"))
    return _estimate(g, task_type, "characters", CODE_BYTES_PER_HOUR)


def cost_functions(functions: DataFrame) -> DataFrame:
    return _code(functions, "source", "functions")


def cost_triggers(trigger_bodies: DataFrame) -> DataFrame:
    return _code(trigger_bodies, "trigger_body", "triggers")


def cost_packages(packages: DataFrame) -> DataFrame:
    return _code(packages.filter("is_body"), "source", "packages")


def cost_views(views: DataFrame) -> DataFrame:
    return _code(views, "definition", "views")


# Source object types whose stored code is ported, by estimate task.
CODE_TASKS = {"FUNCTION": "functions", "PROCEDURE": "functions", "TRIGGER": "triggers",
              "PACKAGE BODY": "packages", "VIEW": "views"}


def code_costs(source_lines: DataFrame) -> DataFrame:
    """All stored-code estimates in one aggregation over source lines.

    Objects are their lines joined with nothing between them, so an
    object's size in bytes is the sum of its lines' sizes: no text is
    assembled.  ``source_lines`` holds ``source_id``, ``schema``, ``type``
    and ``text`` of user schemas.
    """
    task = F.element_at(F.create_map(*[F.lit(x) for kv in CODE_TASKS.items() for x in kv]), F.col("type"))
    g = source_lines.select("source_id", "schema", task.alias("task_type"), F.octet_length("text").alias("_b")) \
        .filter(F.col("task_type").isNotNull()) \
        .groupBy("source_id", "schema", "task_type").agg(F.coalesce(F.sum("_b"), F.lit(0)).alias("_content"))
    return g.select(
        "source_id", "schema", "task_type", F.col("_content").cast("long").alias("task_content"),
        F.lit("characters").alias("task_unit"),
        F.ceil(F.col("_content") / F.lit(CODE_BYTES_PER_HOUR)).cast("int").alias("migration_hours"),
    )


def cost_report(estimate: DataFrame, exclude_tasks: Sequence[str] = ()) -> DataFrame:
    """Detail rows plus one subtotal of hours per schema, ordered with the subtotal last."""
    detail = estimate.filter(~F.col("task_type").isin(*exclude_tasks)) if exclude_tasks else estimate
    detail = detail.withColumn("migration_hours", F.col("migration_hours").cast("long"))
    subtotal = detail.groupBy("source_id", "schema").agg(
        F.sum("migration_hours").cast("long").alias("migration_hours")
    ).select("source_id", "schema", F.lit(None).cast("string").alias("task_type"),
             F.lit(None).cast("long").alias("task_content"), F.lit(None).cast("string").alias("task_unit"),
             "migration_hours")
    return detail.select(*ESTIMATE_COLUMNS).unionByName(subtotal).orderBy(
        "source_id", "schema", F.col("task_type").asc_nulls_last())


def largest_tables(table_bytes_df: DataFrame, top: int = 5, spread: int = 64) -> DataFrame:
    """The ``top`` tables per source by bytes (ties by schema, then name).

    A source may hold a large share of all tables, so the ranking runs in
    two steps: first within ``spread`` hash slices of each source, keeping
    ``top`` per slice, then over those few candidates per source.
    """
    sized = table_bytes_df.groupBy("source_id", "schema", "table_name").agg(F.sum("bytes").alias("bytes"))
    order = [F.desc("bytes"), F.col("schema").asc(), F.col("table_name").asc()]
    slice_ = F.pmod(F.xxhash64("schema", "table_name"), F.lit(spread))
    candidates = sized.withColumn("_slice", slice_).withColumn(
        "_r", F.row_number().over(Window.partitionBy("source_id", "_slice").orderBy(*order))
    ).filter(F.col("_r") <= top)
    w = Window.partitionBy("source_id").orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top) \
        .select("source_id", "rank", "schema", "table_name", F.col("bytes").cast("long").alias("bytes"))


def estate_overview(tables: DataFrame, types: DataFrame, code_lines: DataFrame, table_bytes_df: DataFrame,
                    estimate: DataFrame) -> DataFrame:
    """Per source: schemas and tables to migrate, catalog columns, views, stored-code
    objects, columns falling back to text, table bytes and estimated hours.

    Each input is aggregated once by source (combined map-side), and the
    measures are joined on the source.
    """
    obj = F.struct("schema", "type", "name")
    code_types = [t for t in CODE_TASKS if t != "VIEW"]
    parts = [
        tables.groupBy("source_id").agg(F.countDistinct("schema").alias("schemas"),
                                        F.count(F.lit(1)).alias("tables")),
        types.groupBy("source_id").agg(F.count(F.lit(1)).alias("columns"),
                                       F.count(F.when(F.col("fallback"), F.lit(1))).alias("fallback_columns")),
        code_lines.groupBy("source_id").agg(
            F.count_distinct(F.when(F.col("type") == "VIEW", obj)).alias("views"),
            F.count_distinct(F.when(F.col("type").isin(*code_types), obj)).alias("code_objects")),
        table_bytes_df.groupBy("source_id").agg(F.sum("bytes").alias("table_bytes")),
        estimate.groupBy("source_id").agg(F.sum("migration_hours").alias("migration_hours")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "source_id", "full")
    counts = ["schemas", "tables", "columns", "views", "code_objects", "fallback_columns", "table_bytes",
              "migration_hours"]
    return out.select("source_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
