"""Streaming jobs over the exported tables, run to completion (available-now)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.watermark import safe_watermark
from tidemark.plans.replication import BOOKING_BUCKETS, BOOKING_KEYS, FIRST_START
from tidemark.plans.store import ReplicaStore
from tidemark.session import new_run_dir
from tidemark.sources.files import read_table, table_path
from tidemark.streaming.capture import start_capture
from tidemark.streaming.catch_up import start_catch_up


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """An exported table read as a stream of its files."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if "://" not in path and os.path.isfile(path):
        # A stream source watches a folder: watch the export folder for this one file.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def latest_watermark(spark: SparkSession, tables_dir: str):
    """The safe watermark of the latest observation of open transactions."""
    open_txns = read_table(spark, tables_dir, "open_txns")
    now = open_txns.agg(F.max("observed_at")).collect()[0][0]
    return safe_watermark(open_txns, now).collect()[0]["watermark"]


def stream_catch_up_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep bookings current from its change log read as a stream; the published table."""
    run = root or new_run_dir(spark, "stream_catch_up")
    store = ReplicaStore(spark, f"{run}/replica")
    base = read_table(spark, tables_dir, "bookings")
    q = start_catch_up(table_stream(spark, tables_dir, "booking_log"), store, "bookings", base, BOOKING_KEYS,
                       lambda: latest_watermark(spark, tables_dir), FIRST_START, f"{run}/_stream",
                       buckets=BOOKING_BUCKETS)
    q.awaitTermination()
    m = store.latest()
    return store.read("bookings", m) if m else base


def stream_capture_changes_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Capture payment row events from a stream into the change log; the log read back."""
    run = root or new_run_dir(spark, "stream_capture")
    q = start_capture(table_stream(spark, tables_dir, "payment_events"), "payment_id",
                      f"{run}/payment_log", f"{run}/_stream")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/payment_log")
