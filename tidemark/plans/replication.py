"""Replication jobs: watermark, windows, replay, catch-up, cut-over, monitoring.

The replicated table is ``bookings`` (key ``booking_id``) with its change
log ``booking_log``; ``open_txns`` holds observations of the source's open
transactions, from which the safe watermark is computed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.functions.instants import instant
from tidemark.operators import replicate as R
from tidemark.operators.scan import count_at_or_before
from tidemark.operators.translate import sync_sequences
from tidemark.operators.verify import compare_tables
from tidemark.operators.watermark import safe_watermark, watermarks
from tidemark.plans.store import BUCKETS, CONFLICTS, PART_SEP, Manifest, ReplicaStore
from tidemark.session import new_run_dir, shuffle_partitions
from tidemark.sources.files import read_table

# The saved start of the very first catch-up.
FIRST_START = datetime(2000, 1, 1)
# Default observation instant and window used by the jobs below.
DEFAULT_NOW = datetime(2026, 3, 15, 12, 0, 0)
DEFAULT_WINDOW = (datetime(2026, 3, 7), datetime(2026, 3, 15))
DEFAULT_REPLAY_END = datetime(2026, 3, 15)
# The source's state that a migrated table is verified against.
DEFAULT_SOURCE_END = datetime(2026, 3, 16)

BOOKING_KEYS = ("booking_id",)
# Key-hash buckets of the published bookings table.
BOOKING_BUCKETS = 8


@dataclass
class ReplicatedTable:
    """A target table kept current from a change log."""

    name: str
    base: DataFrame
    log: DataFrame
    keys: tuple[str, ...]
    migrate: bool = True
    # Key-hash buckets of the published table (0: one folder per version).
    # A catch-up rewrites only the buckets its window touches, so choose
    # about one bucket per GiB of table.  The first catch-up records the number,
    # and later ones keep to it.
    buckets: int = 0


def _bookings(spark: SparkSession, tables_dir: str) -> ReplicatedTable:
    return ReplicatedTable(
        "bookings",
        read_table(spark, tables_dir, "bookings"),
        read_table(spark, tables_dir, "booking_log"),
        BOOKING_KEYS,
        buckets=BOOKING_BUCKETS,
    )


def _window_has_changes(log: DataFrame, keys, from_ts, to_ts) -> bool:
    window = R.change_window(log, from_ts, to_ts).filter(R.is_valid(keys))
    return bool(window.limit(1).count())


def catch_up(spark: SparkSession, store: ReplicaStore, tables: list[ReplicatedTable],
             watermark: datetime, first_start: datetime = FIRST_START,
             report_conflicts: bool = True, parallel: int = 4,
             sequences: tuple[DataFrame, DataFrame] | None = None) -> Manifest | None:
    """Replay every flagged table over one shared window and publish.

    The window runs from the saved end of the last published manifest (or
    ``first_start``) to ``watermark``; it never moves backwards.  Tables are
    replayed concurrently, each into a new version folder; a table without
    changes in the window keeps its version.  With ``sequences`` (the target
    sequences and the source's sequence snapshot) the sequences are synced
    to the source's last values too.  The manifest, and with it the new
    start, is written only after all of that is written, so a stop before
    it repeats the same window.
    """
    current = store.latest()
    from_ts = current.window_end if current else first_start
    to_ts = max(watermark, from_ts)
    if current is not None and to_ts <= from_ts:
        return current
    version = (current.version + 1) if current else 1
    chunks = shuffle_partitions(spark)

    noted: dict[str, str] = {}  # what this run adds to the manifest's state

    def one(t: ReplicatedTable) -> tuple[str, str | None, dict, str | None]:
        if t.buckets:
            return bucketed(t)
        has_version = current is not None and t.name in current.tables
        base = spark.read.parquet(current.tables[t.name]) if has_version else t.base
        window = R.change_window(t.log, from_ts, to_ts)
        if has_version and not _window_has_changes(t.log, t.keys, from_ts, to_ts):
            report(t, base, window)
            return t.name, current.tables[t.name], {}, None
        settled = settle(t, window, base.columns)
        path = store.new_path("tables", t.name, version)
        R.apply_settled(base, settled, t.keys, base.columns).write.parquet(path)
        report(t, base, window)
        return t.name, path, {}, None

    def settle(t: ReplicatedTable, window: DataFrame, columns) -> DataFrame:
        payload = [c for c in columns if c not in t.keys]
        state_path = store.new_path("state", t.name, version)
        R.settle_changes(window, t.keys, payload).write.parquet(state_path)
        return spark.read.parquet(state_path)

    def report(t: ReplicatedTable, base: DataFrame, window: DataFrame) -> None:
        if report_conflicts:
            path = store.new_path("conflicts", t.name, version)
            R.replay_conflicts(base, window, t.keys, chunks=chunks).write.parquet(path)
            noted[CONFLICTS + t.name] = path

    def bucketed(t: ReplicatedTable) -> tuple[str, None, dict, str]:
        buckets = current.bucket_count(t.name, t.buckets) if current else t.buckets
        noted[BUCKETS + t.name] = str(buckets)
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in t.keys]), F.lit(buckets)).cast("int")
        columns = t.base.columns
        schema = t.base.schema.json()
        first = current is None or t.name not in current.schemas
        window = R.change_window(t.log, from_ts, to_ts)
        settled = settle(t, window, columns)
        if first:
            touched = set(range(buckets))
            base = t.base
        else:
            touched = {r[0] for r in settled.select(bucket.alias("b")).distinct().collect()}
            if not touched:
                report(t, store.read(t.name, current, touched), window)
                return t.name, None, current.buckets_of(t.name), schema
            base = store.read(t.name, current, touched)
        path = store.new_path("tables", t.name, version)
        (R.apply_settled(base, settled, t.keys, columns)
         .withColumn("_bucket", bucket).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path))
        with_bucket = StructType([*t.base.schema.fields, StructField("_bucket", IntegerType())])
        written = {int(f.split("_bucket=")[1].split("/")[0])
                   for f in spark.read.schema(with_bucket).parquet(path).inputFiles() if "_bucket=" in f}
        folders = {} if first else {b: p for b, p in current.buckets_of(t.name).items() if b not in touched}
        folders.update({b: f"{path}/_bucket={b}" for b in written})
        report(t, base, window)
        return t.name, None, folders, schema

    flagged = [t for t in tables if t.migrate]
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(flagged)))) as pool:
        results = list(pool.map(one, flagged))
    tables_now = dict(current.tables) if current else {}
    parts_now = dict(current.parts) if current else {}
    schemas_now = dict(current.schemas) if current else {}
    for name, path, folders, schema in results:
        if path is not None:
            tables_now[name] = path
            continue
        parts_now = {k: v for k, v in parts_now.items() if not k.startswith(name + PART_SEP)}
        parts_now.update({f"{name}{PART_SEP}{b}": p for b, p in folders.items()})
        schemas_now[name] = schema
    state = (dict(current.state) if current else {}) | noted
    if sequences is not None:
        path = store.new_path("sequences", "all", version)
        sync_sequences(*sequences).write.parquet(path)
        state["sequences"] = path
    return store.publish(Manifest(version, from_ts, to_ts, tables_now, state, parts=parts_now,
                                  schemas=schemas_now))


def watermark_value(spark: SparkSession, tables_dir: str, now: datetime) -> datetime:
    """The safe watermark at ``now`` as a value (one aggregated row)."""
    return safe_watermark(read_table(spark, tables_dir, "open_txns"), now).collect()[0]["watermark"]


# ---- jobs over a folder of tables -------------------------------------------------


def safe_watermark_job(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The instant up to which the change log is complete, at observation ``now``."""
    return safe_watermark(read_table(spark, tables_dir, "open_txns"), now)


def change_window_job(spark: SparkSession, tables_dir: str,
                      from_ts: datetime = DEFAULT_WINDOW[0], to_ts: datetime = DEFAULT_WINDOW[1]) -> DataFrame:
    """Every logged change of the window (from_ts, to_ts], exactly as logged."""
    return R.change_window(read_table(spark, tables_dir, "booking_log"), from_ts, to_ts)


def replay_changes_job(spark: SparkSession, tables_dir: str,
                       from_ts: datetime = FIRST_START, to_ts: datetime = DEFAULT_REPLAY_END) -> DataFrame:
    """``bookings`` after replaying the logged changes of (from_ts, to_ts]."""
    t = _bookings(spark, tables_dir)
    return R.replay_changes(t.base, t.log, t.keys, from_ts, to_ts)


def replay_conflicts_job(spark: SparkSession, tables_dir: str,
                         from_ts: datetime = FIRST_START, to_ts: datetime = DEFAULT_REPLAY_END) -> DataFrame:
    """Log rows of the window a strict replay would abort on, one row per occurrence and kind."""
    t = _bookings(spark, tables_dir)
    return R.replay_conflicts(t.base, t.log, t.keys, from_ts, to_ts, chunks=shuffle_partitions(spark))


def replay_outcomes_job(spark: SparkSession, tables_dir: str,
                        from_ts: datetime = FIRST_START, to_ts: datetime = DEFAULT_REPLAY_END) -> DataFrame:
    """What replaying (from_ts, to_ts] does to bookings: keys inserted, updated, deleted, without effect."""
    t = _bookings(spark, tables_dir)
    return R.replay_outcomes(t.base, t.log, t.keys, from_ts, to_ts)


def verify_target_job(spark: SparkSession, tables_dir: str, source_ts: datetime = DEFAULT_SOURCE_END,
                      target_ts: datetime = DEFAULT_REPLAY_END) -> DataFrame:
    """Bookings that are missing, surplus or different in the target, replayed up to
    ``target_ts``, as against the source's state at ``source_ts``."""
    source, target = (replay_changes_job(spark, tables_dir, to_ts=end) for end in (source_ts, target_ts))
    return compare_tables(source, target, BOOKING_KEYS)


def payment_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the change log captured from payment events that a strict replay
    onto an empty payments table would abort on, one row per occurrence and kind."""
    events = read_table(spark, tables_dir, "payment_events")
    log = R.capture_changes(events, "payment_id")
    fields = events.schema["after"].dataType
    empty = spark.createDataFrame([], fields)
    return R.replay_conflicts(empty, log, ["payment_id"], chunks=shuffle_partitions(spark)) \
        .select("kind", "op", "payment_id", "change_time", "change_seq")


def late_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows stamped earlier than changes logged before them."""
    log = read_table(spark, tables_dir, "booking_log")
    return R.late_changes(log, "booking_id", chunks=shuffle_partitions(spark))


def catch_up_job(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW,
                 root: str | None = None) -> DataFrame:
    """One catch-up of ``bookings`` up to the safe watermark at ``now``; returns the published table."""
    store = ReplicaStore(spark, root or new_run_dir(spark, "catch_up"))
    watermark = watermark_value(spark, tables_dir, now)  # the watermark is read before the log
    t = _bookings(spark, tables_dir)
    m = catch_up(spark, store, [t], watermark)
    return store.read("bookings", m) if m else t.base


def cut_over_rounds(spark: SparkSession, open_txns: DataFrame, log: DataFrame, keys,
                    first_start: datetime = FIRST_START) -> DataFrame:
    """Rounds of a cut-over, one per observation instant (ascending).

    Round k ends at the greater of the previous end and the safe watermark
    of instant k, and counts the distinct valid changes of its window.
    """
    marks = watermarks(open_txns)
    w = Window.orderBy("now").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = marks.select(
        F.row_number().over(Window.orderBy("now")).cast("int").alias("round"),
        F.greatest(F.max("watermark").over(w), instant(first_start)).alias("window_end"),
    )
    rounds = ends.select(
        "round",
        F.coalesce(F.lag("window_end").over(Window.orderBy("round")),
                   instant(first_start)).alias("window_start"),
        "window_end",
    )
    distinct_changes = log.filter(R.is_valid(keys)).distinct().select("change_time")
    counted = pending_changes(distinct_changes, rounds, ["round"], "window_start", "window_end", "changes",
                              shuffle_partitions(spark))
    return counted.select("round", "window_start", "window_end", F.col("changes").cast("long").alias("changes"))


def cut_over(spark: SparkSession, store: ReplicaStore, table: ReplicatedTable,
             open_txns: DataFrame) -> DataFrame:
    """Catch up at each observation until a round brings no change; returns the rounds run."""
    rounds = cut_over_rounds(spark, open_txns, table.log, table.keys)
    plan = rounds.orderBy("round").collect()  # one row per observation instant
    last = 0
    for r in plan:
        catch_up(spark, store, [table], r["window_end"], report_conflicts=False)
        last = r["round"]
        if r["changes"] == 0:
            break
    # counting the rounds takes the whole log, so the counts aren't taken again
    return spark.createDataFrame([r for r in plan if r["round"] <= last], rounds.schema)


def cut_over_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Repeat catch-ups at successive observations until a window brings no change."""
    store = ReplicaStore(spark, root or new_run_dir(spark, "cut_over"))
    return cut_over(spark, store, _bookings(spark, tables_dir), read_table(spark, tables_dir, "open_txns"))


def pending_changes(log_times: DataFrame, windows: DataFrame, keys, lo: str, hi: str, out: str,
                    chunks: int) -> DataFrame:
    """``windows`` with ``out`` = log rows with ``lo < change_time <= hi``.

    Counted from one running total, which never pairs rows with windows: the log is sorted once for both ends.
    """
    ends = windows.select(*keys, F.posexplode(F.array(lo, hi)).alias("_end", "_at"))
    upto = count_at_or_before(log_times, "change_time", ends, [*keys, "_end"], "_at", "_upto", chunks)
    within = upto.groupBy(*keys).agg(F.sum(F.when(F.col("_end") == 1, F.col("_upto")).otherwise(-F.col("_upto"))).alias(out))
    return windows.join(within, list(keys)).withColumn(out, F.greatest(F.col(out), F.lit(0)))


def replication_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation: the safe watermark, how far it trails and the changes waiting behind it."""
    marks = watermarks(read_table(spark, tables_dir, "open_txns"))
    log = read_table(spark, tables_dir, "booking_log").filter(R.is_valid(BOOKING_KEYS))
    counted = pending_changes(log.select("change_time"), marks.select("now", "watermark"), ["now"],
                              "watermark", "now", "pending", shuffle_partitions(spark))
    return counted.select(
        "now", "watermark",
        F.timestamp_diff("SECOND", F.col("watermark"), F.col("now")).cast("long").alias("lag_seconds"),
        F.col("pending").cast("long").alias("pending"),
    )


def capture_changes_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Capture payment row events as a change log, append it to the log folder, return the appended rows."""
    target = f"{root or new_run_dir(spark, 'capture')}/payment_log"
    events = read_table(spark, tables_dir, "payment_events")
    R.capture_changes(events, "payment_id").write.mode("append").parquet(target)
    return spark.read.parquet(target)


def apply_captured_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current payments table rebuilt from its row events alone."""
    events = read_table(spark, tables_dir, "payment_events")
    log = R.capture_changes(events, "payment_id")
    columns = events.schema["after"].dataType.fieldNames()
    return R.replay_changes(None, log, ["payment_id"], columns=columns)


def payment_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every payment, keyed by booking and payment, with the time span in which it was valid."""
    events, keys = read_table(spark, tables_dir, "payment_events"), ["booking_id", "payment_id"]
    columns = [*keys, "amount", "currency", "state"]
    return R.row_history(R.capture_changes(events, keys), keys, columns, shuffle_partitions(spark))


def capture_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment events that contradict the events captured before them."""
    return R.capture_gaps(read_table(spark, tables_dir, "payment_events"), "payment_id", chunks=shuffle_partitions(spark))
