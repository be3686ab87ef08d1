"""Estate jobs: catalog, partition metadata, assessment and translation.

Every job reads the dictionary snapshot of an estate of source databases
(``dict_*`` relations below ``tables_dir``) and returns one relation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.system import not_system
from tidemark.operators import assess as E
from tidemark.operators import catalog as C
from tidemark.operators import graph as G
from tidemark.operators import partition as P
from tidemark.operators import translate as X
from tidemark.plans.views import create_views
from tidemark.session import new_run_dir
from tidemark.sources.dictionary import Snapshot, land_relations, land_snapshot
from tidemark.sources.files import read_table


def _snap(spark: SparkSession, tables_dir: str) -> Snapshot:
    return Snapshot.read(spark, tables_dir)


# ---- catalog ------------------------------------------------------------------------

def system_owners_job(spark, tables_dir):
    """Owners that are system schemas, per source, with their table count."""
    return C.system_owners(_snap(spark, tables_dir))


def catalog_schemas_job(spark, tables_dir):
    """Every user schema owning a table, per source."""
    return C.schemas(_snap(spark, tables_dir))


def catalog_tables_job(spark, tables_dir):
    """Real user tables to migrate."""
    return C.tables(_snap(spark, tables_dir))


def catalog_table_comments_job(spark, tables_dir):
    return C.table_comments(_snap(spark, tables_dir))


def catalog_columns_job(spark, tables_dir):
    """Columns of real tables and views, with type, length, precision, scale, nullability, default."""
    return C.columns(_snap(spark, tables_dir))


def catalog_column_comments_job(spark, tables_dir):
    return C.column_comments(_snap(spark, tables_dir))


def catalog_checks_job(spark, tables_dir):
    return C.checks(_snap(spark, tables_dir))


def catalog_foreign_keys_job(spark, tables_dir):
    return C.foreign_keys(_snap(spark, tables_dir))


def unresolved_foreign_keys_job(spark, tables_dir):
    """Foreign keys the catalog cannot recreate in full, with the reason."""
    return C.unresolved_foreign_keys(_snap(spark, tables_dir))


def catalog_keys_job(spark, tables_dir):
    return C.keys(_snap(spark, tables_dir))


def catalog_views_job(spark, tables_dir):
    return C.views(_snap(spark, tables_dir))


def catalog_function_lines_job(spark, tables_dir):
    return C.function_lines(_snap(spark, tables_dir))


def catalog_functions_job(spark, tables_dir):
    return C.functions(C.function_lines(_snap(spark, tables_dir)))


def catalog_package_lines_job(spark, tables_dir):
    return C.package_lines(_snap(spark, tables_dir))


def catalog_packages_job(spark, tables_dir):
    return C.packages(C.package_lines(_snap(spark, tables_dir)))


def catalog_sequences_job(spark, tables_dir):
    return C.sequences(_snap(spark, tables_dir))


def catalog_segments_job(spark, tables_dir):
    return C.segments(_snap(spark, tables_dir))


def _trigger_rows(spark, tables_dir):
    return C.trigger_rows(_snap(spark, tables_dir), read_table(spark, tables_dir, "dict_triggers"))


def _index_expressions(spark, tables_dir):
    return C.index_expressions(_snap(spark, tables_dir), read_table(spark, tables_dir, "dict_indexes"))


def catalog_trigger_rows_job(spark, tables_dir):
    """Enabled triggers on user tables and views, with event, condition and text."""
    return _trigger_rows(spark, tables_dir)


def catalog_triggers_job(spark, tables_dir):
    return C.triggers(_trigger_rows(spark, tables_dir))


def catalog_index_expressions_job(spark, tables_dir):
    """Columns and expressions of the indexes that no constraint brings along."""
    return _index_expressions(spark, tables_dir)


def catalog_index_columns_job(spark, tables_dir):
    return C.index_columns(_index_expressions(spark, tables_dir))


def catalog_indexes_job(spark, tables_dir):
    return C.indexes(_index_expressions(spark, tables_dir))


def catalog_table_privs_job(spark, tables_dir):
    """Grants on whole tables, to repeat on the target."""
    privs = read_table(spark, tables_dir, "dict_privs")
    return C.table_privs(_snap(spark, tables_dir), privs.filter("column_name = ''"))


def catalog_column_privs_job(spark, tables_dir):
    """Grants on single columns, to repeat on the target."""
    privs = read_table(spark, tables_dir, "dict_privs")
    return C.column_privs(_snap(spark, tables_dir), privs.filter("column_name <> ''"))


def regrant_order_job(spark, tables_dir):
    """Table grants with the step at which each can be repeated on the target, NULL if its grantor would lack the right."""
    return G.regrant_order(catalog_table_privs_job(spark, tables_dir))


def _references(spark, tables_dir):
    s = _snap(spark, tables_dir)
    tables = C.tables(s)
    return tables, G.references(tables, C.foreign_keys(s))


def load_waves_job(spark, tables_dir):
    """The wave in which to load each table, after all tables it refers to."""
    return G.load_waves(*_references(spark, tables_dir))


def needed_tables_job(spark, tables_dir):
    """Tables of other schemas that a schema needs when it is migrated on its own."""
    return G.needed_tables(*_references(spark, tables_dir))


def snapshot_dictionary_job(spark, tables_dir, snapshot_dir: str | None = None):
    """Land every dictionary relation partitioned by source; rows landed per relation and source."""
    return land_snapshot(spark, tables_dir, snapshot_dir or new_run_dir(spark, "snapshot"))


# ---- partitions -----------------------------------------------------------------------

def partition_columns_job(spark, tables_dir):
    return P.partition_columns(_snap(spark, tables_dir))


def partitions_job(spark, tables_dir):
    return P.partitions(P.partition_columns(_snap(spark, tables_dir)))


def subpartition_columns_job(spark, tables_dir):
    return P.subpartition_columns(_snap(spark, tables_dir))


def subpartitions_job(spark, tables_dir):
    return P.subpartitions(P.subpartition_columns(_snap(spark, tables_dir)))


# Partitioning of CRM.BOOKINGS on the target.
BOOKINGS_BY_STATUS = P.ListScheme(
    "status",
    (("bookings_open", ("CONFIRMED", "HELD")),
     ("bookings_closed", ("CANCELLED", "NO SHOW", "CHECKED IN"))),
    default="bookings_other",
)
BOOKINGS_BY_CHECK_IN = P.RangeScheme(
    "check_in",
    (("bookings_old", "2025-07-01 00:00:00"),
     ("bookings_late_2025", "2026-01-01 00:00:00"),
     ("bookings_new", P.MAXVALUE)),
)
BOOKINGS_BY_ID = P.HashScheme(("booking_id",), 4)


def route_list_job(spark, tables_dir):
    """The list partition of every booking, by status."""
    return P.route_list(read_table(spark, tables_dir, "bookings"), BOOKINGS_BY_STATUS) \
        .select("booking_id", "partition_name")


def route_range_job(spark, tables_dir):
    """The range partition of every booking, by check-in time."""
    return P.route_range(read_table(spark, tables_dir, "bookings"), BOOKINGS_BY_CHECK_IN) \
        .select("booking_id", "partition_name")


def route_hash_job(spark, tables_dir):
    """The hash partition (remainder) of every booking, by key."""
    return P.route_hash(read_table(spark, tables_dir, "bookings"), BOOKINGS_BY_ID) \
        .select("booking_id", "remainder")


def write_partitioned_job(spark, tables_dir, path: str | None = None):
    """Write bookings range-then-hash partitioned; what was written, read back."""
    out = path or f"{new_run_dir(spark, 'partitioned')}/bookings"
    written = P.write_partitioned(read_table(spark, tables_dir, "bookings"), BOOKINGS_BY_CHECK_IN,
                                  BOOKINGS_BY_ID, out)
    return written.select("booking_id", "partition_name", F.col("remainder").cast("int").alias("remainder"))


# ---- assessment -------------------------------------------------------------------------

def _code_lines(s: Snapshot) -> DataFrame:
    return s.source.filter(not_system(F.col("owner"))).select(
        "source_id", F.col("owner").alias("schema"), "name", "type", "text")


def _estimate(s: Snapshot) -> DataFrame:
    tables = C.tables(s)
    return (E.cost_tables(tables)
            .unionByName(E.cost_data(C.segments(s), tables))
            .unionByName(E.code_costs(_code_lines(s))))


def _code_task(spark, tables_dir, task: str) -> DataFrame:
    return E.code_costs(_code_lines(_snap(spark, tables_dir))).filter(F.col("task_type") == task)


def cost_tables_job(spark, tables_dir):
    return E.cost_tables(C.tables(_snap(spark, tables_dir)))


def cost_data_job(spark, tables_dir):
    s = _snap(spark, tables_dir)
    return E.cost_data(C.segments(s), C.tables(s))


def cost_functions_job(spark, tables_dir):
    """Effort of porting functions and procedures, by their source size."""
    return _code_task(spark, tables_dir, "functions")


def cost_triggers_job(spark, tables_dir):
    return _code_task(spark, tables_dir, "triggers")


def cost_packages_job(spark, tables_dir):
    return _code_task(spark, tables_dir, "packages")


def cost_views_job(spark, tables_dir):
    return _code_task(spark, tables_dir, "views")


def cost_estimate_job(spark, tables_dir):
    """All six task estimates per schema."""
    return _estimate(_snap(spark, tables_dir))


def cost_report_job(spark, tables_dir, exclude_tasks: Sequence[str] = (), snapshot_dir: str | None = None):
    """Land the snapshot, build the catalog, report the estimate with a subtotal per schema last."""
    landed = snapshot_dir or new_run_dir(spark, "snapshot")
    land_relations(spark, tables_dir, landed)
    return E.cost_report(_estimate(Snapshot.landed(spark, landed)), exclude_tasks)


def estate_overview_job(spark, tables_dir):
    """One row per source database: its size and estimated effort, to choose what to migrate first."""
    s = _snap(spark, tables_dir)
    tables = C.tables(s)
    return E.estate_overview(tables, X.map_types(C.columns(s)), _code_lines(s),
                             E.table_bytes(C.segments(s), tables), _estimate(s))


def largest_tables_job(spark, tables_dir):
    """The five largest tables of each source by the bytes of their own segments."""
    s = _snap(spark, tables_dir)
    return E.largest_tables(E.table_bytes(C.segments(s), C.tables(s)))


# ---- translation --------------------------------------------------------------------------

def map_names_job(spark, tables_dir):
    s = _snap(spark, tables_dir)
    return X.map_names(C.tables(s), C.columns(s))


def map_types_job(spark, tables_dir):
    return X.map_types(C.columns(_snap(spark, tables_dir)))


def type_profile_job(spark, tables_dir):
    return X.type_profile(X.map_types(C.columns(_snap(spark, tables_dir))))


def rewrite_expressions_job(spark, tables_dir):
    s = _snap(spark, tables_dir)
    return X.rewrite_expressions(C.columns(s), C.checks(s), C.views(s))


def build_plan_job(spark, tables_dir, only_schemas: Sequence[str] | None = None, plan_dir: str | None = None):
    """Build the editable plan, write it for editing and return it read back."""
    s = _snap(spark, tables_dir)
    plan = X.build_plan(C.tables(s), C.columns(s), C.keys(s), only_schemas)
    out = plan_dir or f"{new_run_dir(spark, 'plan')}/columns"
    plan.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sync_sequences_job(spark, tables_dir):
    s = _snap(spark, tables_dir)
    return X.sync_sequences(C.sequences(s), s.sequences)


def migrate_views_job(spark, tables_dir):
    """Create every user view that Spark can analyse; one log row per view, with Spark's message where it can't."""
    s = _snap(spark, tables_dir)
    return create_views(C.views(s), C.tables(s), C.columns(s))
