"""Load jobs: read under target names, strip NUL bytes, convert, copy.

``load_tables`` copies every flagged table.  A table with any row that
cannot be converted is not written at all and is logged; the others go on.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import load as L
from tidemark.operators import partition as P
from tidemark.operators.routing import route, routing_bounds
from tidemark.plans.layouts import BOOKINGS, GUESTS, MEASUREMENTS
from tidemark.session import new_run_dir, shuffle_partitions
from tidemark.sources.dictionary import Snapshot
from tidemark.sources.files import read_table, spread
from tidemark.sources.layout import SourceTable

LOG = logging.getLogger(__name__)

LOG_SCHEMA = ("operation string, schema_name string, object_name string, failed boolean, "
              "rows_loaded bigint, error_message string")


def _guests(spark, tables_dir):
    return read_table(spark, tables_dir, GUESTS.export)


def scan_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM.GUESTS under its target column names, with the plan's rename of PROFILE."""
    columns = [dataclasses.replace(c, target="profile_text") if c.name == "PROFILE" else c
               for c in GUESTS.columns]
    return L.scan_table(_guests(spark, tables_dir), columns)


def strip_zeros_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM.GUESTS name and e-mail with NUL bytes removed, other bytes untouched."""
    flagged = [c for c in GUESTS.columns if c.strip_zeros]
    return L.strip_zeros(_guests(spark, tables_dir), GUESTS.rowid, flagged)


def conform_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM.GUESTS converted to target types, with the reason of each rejected row."""
    return L.conform_types(_guests(spark, tables_dir), GUESTS.rowid, GUESTS.columns)


def prepared(spark: SparkSession, tables_dir: str, t: SourceTable) -> DataFrame:
    """The rows of ``t`` ready to write, with ``reject_reason`` when it has a layout."""
    df = read_table(spark, tables_dir, t.export)
    if not t.columns:
        return df.withColumn("reject_reason", F.lit(None).cast("string"))
    cleaned = L.strip_zeros(df, t.rowid, t.columns)
    return L.conform_types(cleaned, t.rowid, t.columns).drop(t.rowid)


def load_tables(spark: SparkSession, tables_dir: str, plan: Sequence[SourceTable], target_dir: str,
                parallel: int = 4) -> DataFrame:
    """Copy each flagged table to ``target_dir/<schema>/<table>``; returns the load log.

    A table that cannot be read, such as one without an export, is logged and the others
    go on.  Each table is validated in one aggregation first; only a table without
    rejected rows is written, so a failed table is absent, never half-written.
    Tables are copied by concurrent jobs.  Failures are also appended to the
    error log below ``target_dir``, and their number is logged.
    """
    def copy(t: SourceTable) -> tuple:
        try:
            return checked_copy(t)
        except (PySparkException, Py4JJavaError) as error:  # e.g. a missing or unreadable export
            return ("copy", t.target_schema, t.target_name, True, None, str(error).split("\n")[0])

    def checked_copy(t: SourceTable) -> tuple:
        rows = prepared(spark, tables_dir, t)
        rejects = rows.filter(F.col("reject_reason").isNotNull()).agg(
            F.count(F.lit(1)).alias("n"), F.min("reject_reason").alias("first")
        ).collect()[0]
        if rejects["n"]:
            msg = f"{rejects['n']} rows cannot be converted, first failing column {rejects['first']}"
            return ("copy", t.target_schema, t.target_name, True, None, msg)
        counted = Observation(f"load_{t.target_schema}_{t.target_name}")
        (rows.drop("reject_reason").observe(counted, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{target_dir}/{t.target_schema}/{t.target_name}"))
        return ("copy", t.target_schema, t.target_name, False, counted.get["rows"], None)

    flagged = [t for t in plan if t.migrate]
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(flagged)))) as pool:
        log = list(pool.map(copy, flagged))
    failures = sum(1 for r in log if r[3])
    LOG.warning("%d of %d tables failed to load", failures, len(log))
    result = spark.createDataFrame(log, LOG_SCHEMA)
    result.filter("failed").write.mode("append").parquet(f"{target_dir}/_migrate_log")
    return result


def load_tables_job(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load CRM.GUESTS and CRM.BOOKINGS; the log row of each, failures included."""
    return load_tables(spark, tables_dir, [GUESTS, BOOKINGS], target_dir or new_run_dir(spark, "load"))


# ---- partitioned tables -------------------------------------------------------------

TABLE = ["source_id", "schema", "table_name"]
#: Folders of a load: what became of a row, its table, its partition.
FOLDERS = ["outcome", *TABLE, "partition_name", "subpartition_name"]


def conform_measurements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of all exported partitioned tables as typed values, with the reason of each rejected row."""
    return L.conform_types(read_table(spark, tables_dir, "partition_export"), "row_ref", MEASUREMENTS)


def route_from_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partition of every exported row, by the bounds in its source's dictionary."""
    rows = read_table(spark, tables_dir, "partition_export").select(
        "row_ref", "source_id", F.col("table_owner").alias("schema"), "table_name", "partition_values")
    columns = P.partition_columns(Snapshot.read(spark, tables_dir))
    routed = route(rows, columns, TABLE, "partition_name", "partition_values", shuffle_partitions(spark))
    return routed.select("row_ref", "type", F.when(F.col("type") != "HASH", F.col("partition_name")).alias("partition_name"), "remainder")


def load_partitioned_tables(rows: DataFrame, first: DataFrame, second: DataFrame, target_dir: str, chunks: int = 200) -> DataFrame:
    """Write the rows of many tables under the one or two levels of partitions that the dictionary describes.

    ``rows`` has ``source_id, schema, table_name, partition_values, subpartition_values`` and typed columns with ``reject_reason``;
    ``first`` and ``second`` are the rows of ``partition_columns`` and ``subpartition_columns``.  A table whose first level can't be
    used is written unpartitioned, and a second level only counts if every partition has a usable one.

    One write leaves a folder for each table, partition and subpartition below ``outcome=loaded``.  Rows that did not convert
    or fit no partition are kept beside them.  Returns each table's layout and its rows by outcome.
    """
    schemes, _ = routing_bounds(first, TABLE, "partition_name")
    within = [*TABLE, "partition_name"]
    below, _ = routing_bounds(second, within, "subpartition_name")
    below = first.select(*within).distinct().join(below, within, "left").groupBy(*TABLE).agg(
        F.min("type").alias("below"), (F.every(F.col("type").isNotNull()) & (F.min("type") == F.max("type"))).alias("usable"))
    layouts = schemes.select(*TABLE, "type").join(below.filter("usable").drop("usable"), TABLE, "left").checkpoint()

    routed = route(rows.checkpoint(), first, TABLE, "partition_name", "partition_values", chunks).drop("type", "remainder").checkpoint()
    second = second.join(layouts.filter("below is not null"), TABLE, "left_semi")
    routed = route(routed, second, within, "subpartition_name", "subpartition_values", chunks).drop("type", "remainder")
    routed = routed.join(layouts, TABLE, "left")
    misfit = F.col("type").isNotNull() & F.col("partition_name").isNull() | F.col("below").isNotNull() & F.col("subpartition_name").isNull()
    outcome = F.when(F.col("reject_reason").isNotNull(), "unconverted").when(misfit, "unplaced").otherwise("loaded")
    # written and counted from one copy: the folders may hold millions of small files
    written = routed.withColumn("outcome", outcome).drop("type", "below").checkpoint()
    spread(written.withColumn("_row", F.xxhash64(*written.columns)), *FOLDERS, "_row").drop("_row").write.partitionBy(*FOLDERS).parquet(target_dir)
    count = lambda name: F.count_if(F.col("outcome") == name).alias(f"rows_{name}")
    return written.groupBy(*TABLE).agg(F.count(F.lit(1)).alias("rows_read"), count("unconverted"), count("unplaced"), count("loaded")).join(
        layouts, TABLE, "left").select(*TABLE, F.coalesce(F.when(F.col("type").isNotNull(), F.concat_ws("-", "type", "below")), F.lit("NONE")).alias("layout"),
                                       "rows_read", "rows_unconverted", "rows_unplaced", "rows_loaded")


def load_partitioned_tables_job(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load every exported partitioned table under its source's own layout; each table's layout and rows by outcome."""
    s = Snapshot.read(spark, tables_dir)
    export = read_table(spark, tables_dir, "partition_export").withColumnRenamed("table_owner", "schema")
    rows = L.conform_types(export, ["row_ref", *TABLE, "partition_values", "subpartition_values"], MEASUREMENTS)
    return load_partitioned_tables(rows, P.partition_columns(s), P.subpartition_columns(s), target_dir or new_run_dir(spark, "partitioned_tables"),
                                   shuffle_partitions(spark))
