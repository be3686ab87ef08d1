"""Catalog normalisation: dictionary snapshots to the relations a migration reads.

Three filters recur, and each relation applies its own subset of them:

* SYS: the owner is not a system schema;
* REAL: the table is not temporary, secondary, nested or dropped
  (``Y``/``N`` and ``YES``/``NO`` compared exactly, NULL fails);
* MV / MVLOG: the table is not the container of a materialized view, or a
  materialized-view log.

All relations lead with ``source_id``, so one job covers a whole estate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.system import is_system, not_system
from tidemark.sources.dictionary import Snapshot

OBJ = ["source_id", "owner", "table_name"]


def real(t: DataFrame) -> Column:
    return (
        (F.col("temporary") == "N") & (F.col("secondary") == "N")
        & (F.col("nested") == "NO") & (F.col("dropped") == "NO")
    )


def not_mview(t: DataFrame) -> Column:
    return F.coalesce(F.col("mview_kind") != "MVIEW", F.lit(True))


def not_mview_log(t: DataFrame) -> Column:
    return F.coalesce(F.col("mview_kind") != "MVIEW LOG", F.lit(True))


def joined_text(line: str, text: str) -> Column:
    """Lines of one object joined in line order with nothing between them; NULL lines add nothing."""
    return F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(line).alias("l"), F.col(text).alias("t")))),
                    lambda x: x["t"]),
        "",
    )


def system_owners(s: Snapshot) -> DataFrame:
    """(source_id, owner, tables) for owners that are system schemas."""
    return s.tables.filter(is_system(F.col("owner"))).groupBy("source_id", "owner").agg(
        F.count(F.lit(1)).alias("tables")
    )


def schemas(s: Snapshot) -> DataFrame:
    """(source_id, schema): every user schema that owns anything, tables or not."""
    owners = s.tables.select("source_id", "owner")
    for other, owner in ((s.source, "owner"), (s.segments, "owner"), (s.constraints, "owner"), (s.sequences, "sequence_owner"), (s.partitions, "table_owner")):
        owners = owners.union(other.select("source_id", owner))
    return owners.filter(not_system(F.col("owner"))).select("source_id", F.col("owner").alias("schema")).distinct()


def _tables(s: Snapshot) -> DataFrame:
    t = s.tables
    return t.filter(not_system(F.col("owner")) & real(t) & not_mview(t) & not_mview_log(t))


def tables(s: Snapshot) -> DataFrame:
    """(source_id, schema, table_name) of the real user tables to migrate."""
    return _tables(s).select("source_id", F.col("owner").alias("schema"), "table_name")


def table_comments(s: Snapshot) -> DataFrame:
    return _tables(s).select("source_id", F.col("owner").alias("schema"), "table_name",
                             F.col("comments").alias("table_comment"))


def _column_objects(s: Snapshot) -> DataFrame:
    t = s.tables
    real_tables = t.filter(not_system(F.col("owner")) & real(t)).select(*OBJ)
    views = s.source.filter((F.col("type") == "VIEW") & not_system(F.col("owner"))).select(
        "source_id", "owner", F.col("name").alias("table_name")
    )
    mviews = t.filter(F.col("mview_kind").isin("MVIEW", "MVIEW LOG")).select(*OBJ)
    return real_tables.union(views).distinct().join(mviews, OBJ, "left_anti")


def _columns(s: Snapshot) -> DataFrame:
    return s.columns.join(_column_objects(s), OBJ, "left_semi")


def columns(s: Snapshot) -> DataFrame:
    """Columns of real tables and views with type, length, precision, scale, nullability, default."""
    c = _columns(s)
    type_name = F.when(F.col("data_type_owner").isNotNull(),
                       F.concat(F.col("data_type_owner"), F.lit("."), F.col("data_type"))
                       ).otherwise(F.col("data_type"))
    return c.select(
        "source_id", F.col("owner").alias("schema"), "table_name", "column_name",
        F.col("column_id").cast("int").alias("position"),
        type_name.alias("type_name"),
        F.col("char_length").cast("int").alias("length"),
        F.col("data_precision").cast("int").alias("precision"),
        F.col("data_scale").cast("int").alias("scale"),
        (F.col("nullable") == "Y").alias("nullable"),
        F.col("data_default").alias("default_value"),
    )


def column_comments(s: Snapshot) -> DataFrame:
    return _columns(s).select("source_id", F.col("owner").alias("schema"), "table_name", "column_name",
                              F.col("comments").alias("comment"))


def _enabled(kind: Column) -> Column:
    return kind & (F.col("status") == "ENABLED") & (F.col("validated") == "VALIDATED") \
        & not_system(F.col("owner"))


def _flags() -> list[Column]:
    return [(F.col("deferrable") == "DEFERRABLE").alias("deferrable"),
            (F.col("deferred") == "DEFERRED").alias("deferred")]


def checks(s: Snapshot) -> DataFrame:
    """Enabled, validated, valid check constraints of real tables (no materialized-view filter)."""
    t = s.tables
    owners = t.filter(real(t)).select(*OBJ)
    cons = s.constraints.filter(_enabled(F.col("constraint_type") == "C") & F.col("invalid").isNull())
    return cons.join(owners, OBJ, "left_semi").select(
        "source_id", F.col("owner").alias("schema"), "table_name", "constraint_name", *_flags(),
        F.col("search_condition").alias("condition"),
    )


def foreign_keys(s: Snapshot) -> DataFrame:
    """Enabled, validated foreign keys, one row per column paired with the referenced column."""
    fk = s.constraints.filter(_enabled(F.col("constraint_type") == "R"))
    fk_cols = fk.select("source_id", "owner", "table_name", "constraint_name", "deferrable", "deferred",
                        "delete_rule", "r_owner", "r_constraint_name",
                        F.posexplode("column_names").alias("pos", "column_name"))
    ref_cols = s.constraints.select(
        "source_id", F.col("owner").alias("r_owner"), F.col("constraint_name").alias("r_constraint_name"),
        F.col("owner").alias("remote_schema"), F.col("table_name").alias("remote_table"),
        F.posexplode("column_names").alias("pos", "remote_column"),
    )
    return fk_cols.join(ref_cols, ["source_id", "r_owner", "r_constraint_name", "pos"]).select(
        "source_id", F.col("owner").alias("schema"), "table_name", "constraint_name", *_flags(),
        "delete_rule", "column_name", (F.col("pos") + 1).cast("int").alias("position"),
        "remote_schema", "remote_table", "remote_column",
    )


def unresolved_foreign_keys(s: Snapshot) -> DataFrame:
    """Enabled, validated foreign keys that ``foreign_keys`` cannot pair in full.

    ``missing referenced key``: no constraint of the same source with the
    referenced owner and name; ``column count differs``: the two keys list a
    different number of columns, so some positions have no partner.
    """
    fk = s.constraints.filter(_enabled(F.col("constraint_type") == "R"))
    ref = s.constraints.select("source_id", F.col("owner").alias("r_owner"),
                               F.col("constraint_name").alias("r_constraint_name"),
                               F.size("column_names").alias("_ref_cols")).dropDuplicates(
        ["source_id", "r_owner", "r_constraint_name"])
    joined = fk.join(ref, ["source_id", "r_owner", "r_constraint_name"], "left")
    reason = F.when(F.col("_ref_cols").isNull(), F.lit("missing referenced key")) \
        .when(F.col("_ref_cols") != F.size("column_names"), F.lit("column count differs"))
    return joined.select("source_id", F.col("owner").alias("schema"), "table_name", "constraint_name",
                         "r_owner", "r_constraint_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def keys(s: Snapshot) -> DataFrame:
    """Enabled, validated primary and unique keys of real tables, one row per column."""
    t = s.tables
    owners = t.filter(real(t) & not_mview(t)).select(*OBJ)
    cons = s.constraints.filter(_enabled(F.col("constraint_type").isin("P", "U")))
    return cons.join(owners, OBJ, "left_semi").select(
        "source_id", F.col("owner").alias("schema"), "table_name", "constraint_name", *_flags(),
        F.posexplode("column_names").alias("pos", "column_name"),
        (F.col("constraint_type") == "P").alias("is_primary"),
    ).select("source_id", "schema", "table_name", "constraint_name", "deferrable", "deferred",
             "column_name", (F.col("pos") + 1).cast("int").alias("position"), "is_primary")


def _source_of(s: Snapshot, *types: str) -> DataFrame:
    return s.source.filter(F.col("type").isin(*types) & not_system(F.col("owner")))


def views(s: Snapshot) -> DataFrame:
    """(source_id, schema, view_name, definition) with the view's full text."""
    return _source_of(s, "VIEW").groupBy("source_id", "owner", "name").agg(
        joined_text("line", "text").alias("definition")
    ).select("source_id", F.col("owner").alias("schema"), F.col("name").alias("view_name"), "definition")


def function_lines(s: Snapshot) -> DataFrame:
    return _source_of(s, "FUNCTION", "PROCEDURE").select(
        "source_id", F.col("owner").alias("schema"), F.col("name").alias("function_name"),
        (F.col("type") == "PROCEDURE").alias("is_procedure"),
        F.col("line").cast("int").alias("line_number"), F.col("text").alias("line"),
    )


def functions(function_lines_df: DataFrame) -> DataFrame:
    return function_lines_df.groupBy("source_id", "schema", "function_name", "is_procedure").agg(
        joined_text("line_number", "line").alias("source")
    )


def package_lines(s: Snapshot) -> DataFrame:
    return _source_of(s, "PACKAGE", "PACKAGE BODY").select(
        "source_id", F.col("owner").alias("schema"), F.col("name").alias("package_name"),
        F.col("type").alias("src_type"), F.col("line").cast("int").alias("line_number"),
        F.col("text").alias("line"),
    )


def packages(package_lines_df: DataFrame) -> DataFrame:
    return package_lines_df.groupBy("source_id", "schema", "package_name", "src_type").agg(
        joined_text("line_number", "line").alias("source")
    ).select("source_id", "schema", "package_name", (F.col("src_type") == "PACKAGE BODY").alias("is_body"),
             "source")


def trigger_rows(s: Snapshot, triggers: DataFrame) -> DataFrame:
    """Enabled row and statement triggers on user tables and views, neither cross-edition nor
    compound, each with its source text (NULL if the dictionary has none)."""
    keep = not_system(F.col("table_owner")) & F.col("base_object_type").isin("TABLE", "VIEW") \
        & (F.col("status") == "ENABLED") & (F.col("crossedition") == "NO") & (F.col("trigger_type") != "COMPOUND")
    bodies = s.source.filter(F.col("type") == "TRIGGER").groupBy(
        "source_id", "owner", F.col("name").alias("trigger_name")).agg(joined_text("line", "text").alias("trigger_body"))
    return triggers.filter(keep).join(bodies, ["source_id", "owner", "trigger_name"], "left").select(
        "source_id", F.col("table_owner").alias("schema"), "table_name", "trigger_name", "trigger_type",
        "triggering_event", "when_clause", "referencing_names", "trigger_body")


def triggers(trigger_rows_df: DataFrame) -> DataFrame:
    """Timing shortened to BEFORE or AFTER (others kept), and whether the trigger fires per row."""
    t = F.col("trigger_type")
    return trigger_rows_df.select(
        "source_id", "schema", "table_name", "trigger_name",
        F.when(t.startswith("BEFORE "), F.lit("BEFORE")).when(t.startswith("AFTER "), F.lit("AFTER"))
        .otherwise(t).alias("trigger_type"),
        "triggering_event", t.endswith("EACH ROW").alias("for_each_row"),
        "when_clause", "referencing_names", "trigger_body",
    )


def sequences(s: Snapshot) -> DataFrame:
    """User sequences with 28-digit bounds, step and last value, cycle flag and cache."""
    d = "decimal(28,0)"
    return s.sequences.filter(not_system(F.col("sequence_owner"))).select(
        "source_id", F.col("sequence_owner").alias("schema"), "sequence_name",
        F.col("min_value").cast(d).alias("min_value"), F.col("max_value").cast(d).alias("max_value"),
        F.col("increment_by").cast(d).alias("increment_by"), (F.col("cycle_flag") == "Y").alias("cyclical"),
        F.col("cache_size").cast("int").alias("cache_size"), F.col("last_number").cast(d).alias("last_value"),
    )


def segments(s: Snapshot) -> DataFrame:
    """Storage segments of user schemas, repeated rows kept."""
    return s.segments.filter(not_system(F.col("owner"))).select(
        "source_id", F.col("owner").alias("schema"), "segment_name", "segment_type",
        F.col("bytes").cast("long").alias("bytes"),
    )


def index_expressions(s: Snapshot, entries: DataFrame) -> DataFrame:
    """Columns and expressions of user indexes on real tables, leaving out LOB,
    domain and dropped indexes, indexes backing a constraint (a constraint
    without an index owner matches any owner), and materialized views and
    their logs.  ``entries`` has one row per index and position."""
    t, on = s.tables, ["source_id", "table_owner", "table_name"]
    tables = t.filter(real(t) & not_mview(t) & not_mview_log(t)).select("source_id", F.col("owner").alias("table_owner"), "table_name")
    i = entries.filter(not_system(F.col("table_owner")) & ~F.col("index_type").isin("LOB", "DOMAIN")
                       & (F.coalesce(F.col("dropped"), F.lit("NO")) == "NO")).join(tables, on, "left_semi")
    c = s.constraints.filter(F.col("index_name").isNotNull()).select(
        "source_id", F.col("owner").alias("table_owner"), "table_name", "index_owner", "index_name")
    backing = (i["source_id"] == c["source_id"]) & (i["table_owner"] == c["table_owner"]) \
        & (i["table_name"] == c["table_name"]) & (i["index_name"] == c["index_name"]) \
        & (F.coalesce(c["index_owner"], i["owner"]) == i["owner"])
    return i.join(c, backing, "left_anti").select(
        "source_id", F.col("table_owner").alias("schema"), "table_name", "index_name",
        (F.col("uniqueness") == "UNIQUE").alias("uniqueness"), F.col("column_position").cast("int").alias("position"),
        (F.col("descend") == "DESC").alias("descend"), F.col("column_name").alias("col_name"),
        F.col("column_expression").alias("col_expression"))


def index_columns(entries: DataFrame) -> DataFrame:
    """Entries as plain columns or expressions; a descending entry that is a
    single quoted name is a plain column, unquoted."""
    single_quoted = F.col("col_expression").rlike(r'^"[^"]*"\z')
    desc = F.col("descend")
    is_expr = F.col("col_expression").isNotNull() & ~(desc & single_quoted)
    name = F.when(F.col("col_expression").isNull(), F.col("col_name")) \
        .when(desc & single_quoted, F.regexp_replace("col_expression", '"', "")) \
        .otherwise(F.col("col_expression"))
    return entries.select("source_id", "schema", "table_name", "index_name", "position",
                          desc.alias("descend"), is_expr.alias("is_expression"), name.alias("column_name"))


def indexes(entries: DataFrame) -> DataFrame:
    return entries.select("source_id", "schema", "table_name", "index_name", "uniqueness").distinct() \
        .withColumn("where_clause", F.lit(None).cast("string"))


# ---- grants ------------------------------------------------------------------------------

def _real_or_undropped(t: DataFrame, null_dropped_passes: bool) -> Column:
    dropped = F.coalesce(F.col("dropped"), F.lit("NO")) if null_dropped_passes else F.col("dropped")
    return (F.col("temporary") == "N") & (F.col("secondary") == "N") & (F.col("nested") == "NO") \
        & (dropped == "NO")


def _grants(s: Snapshot, privs: DataFrame, null_dropped_passes: bool, extra: list[str]) -> DataFrame:
    t = s.tables
    owners = t.filter(_real_or_undropped(t, null_dropped_passes) & not_mview(t) & not_mview_log(t)) \
        .select(*OBJ)
    keep = not_system(F.col("owner")) & not_system(F.col("grantor")) & not_system(F.col("grantee"))
    return privs.filter(keep).join(owners, OBJ, "left_semi").select(
        "source_id", F.col("owner").alias("schema"), "table_name", *extra, "privilege", "grantor", "grantee",
        (F.col("grantable") == "YES").alias("grantable"))


def table_privs(s: Snapshot, tab_privs: DataFrame) -> DataFrame:
    """Table grants between user schemas on migrated tables (a NULL ``dropped`` passes)."""
    return _grants(s, tab_privs, True, [])


def column_privs(s: Snapshot, col_privs: DataFrame) -> DataFrame:
    """Column grants between user schemas on migrated tables (a NULL ``dropped`` does not pass)."""
    return _grants(s, col_privs, False, ["column_name"])
