"""Catch-up checkpoints and the streaming jobs, on small tables written for the test."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tidemark.operators import replicate as R
from tidemark.plans.replication import ReplicatedTable, catch_up
from tidemark.plans.store import ReplicaStore
from tidemark.streaming.capture import start_capture
from tidemark.streaming.catch_up import start_catch_up

BASE = "id long, v string"
LOG = "op string, change_time timestamp_ntz, change_seq long, id long, v string"
T0 = datetime(2026, 3, 1)
START = datetime(2000, 1, 1)


def t(s):
    return T0 + timedelta(seconds=s)


LOG_ROWS = [
    ("I", t(1), 1, 3, "c"), ("U", t(2), 2, 1, "a2"), ("D", t(3), 3, 2, None), ("I", t(4), 4, 4, "d"),
    ("U", t(5), 5, 4, None), ("D", t(6), 6, 4, None), ("I", t(6), 6, 99, "moved"), ("X", t(7), 7, 1, "bad"),
    ("U", t(8), 8, 1, "a3"), ("U", t(8), 8, 1, "a3"), ("I", t(9), None, None, "nokey"), ("D", t(10), 10, 3, None),
]


def frames(spark):
    return spark.createDataFrame([(1, "a"), (2, "b")], BASE), spark.createDataFrame(LOG_ROWS, LOG)


def table(df):
    return sorted(tuple(r) for r in df.collect())


def expected(spark, upto):
    base, log = frames(spark)
    return table(R.replay_changes(base, log, ["id"], START, upto))


def test_rerun_changes_nothing_and_split_windows_equal_one(spark, scratch_dir):
    base, log = frames(spark)
    one = ReplicaStore(spark, f"{scratch_dir}/one")
    m1 = catch_up(spark, one, [ReplicatedTable("t", base, log, ("id",))], t(8))
    assert (m1.window_start, m1.window_end) == (START, t(8))
    assert table(one.read("t")) == expected(spark, t(8))
    again = catch_up(spark, one, [ReplicatedTable("t", base, log, ("id",))], t(8))
    assert again.version == m1.version and table(one.read("t")) == expected(spark, t(8))
    m2 = catch_up(spark, one, [ReplicatedTable("t", base, log, ("id",))], t(20))
    assert (m2.window_start, m2.window_end) == (t(8), t(20))
    whole = ReplicaStore(spark, f"{scratch_dir}/whole")
    catch_up(spark, whole, [ReplicatedTable("t", base, log, ("id",))], t(20))
    assert table(one.read("t")) == table(whole.read("t")) == expected(spark, t(20))


def test_checkpoint_never_moves_backwards(spark, scratch_dir):
    base, log = frames(spark)
    store = ReplicaStore(spark, scratch_dir)
    catch_up(spark, store, [ReplicatedTable("t", base, log, ("id",))], t(6))
    m = catch_up(spark, store, [ReplicatedTable("t", base, log, ("id",))], t(2))
    assert m.window_end == t(6)
    assert table(store.read("t")) == expected(spark, t(6))


def test_stop_before_the_checkpoint_repeats_the_same_window(spark, scratch_dir):
    base, log = frames(spark)
    store = ReplicaStore(spark, scratch_dir)
    first = catch_up(spark, store, [ReplicatedTable("t", base, log, ("id",))], t(4))
    # a run that wrote its table version but stopped before publishing
    R.replay_changes(store.read("t"), log, ["id"], t(4), t(9)).write.parquet(store.new_path("tables", "t", 2))
    assert store.latest().version == first.version
    m = catch_up(spark, store, [ReplicatedTable("t", base, log, ("id",))], t(9))
    assert (m.window_start, m.window_end) == (t(4), t(9))
    assert table(store.read("t")) == expected(spark, t(9))


def split_into_files(spark, rows, schema, folder, parts):
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("buckets", [0, 4])
def test_stream_equals_batch_however_it_is_cut_and_a_restart_applies_nothing_twice(spark, scratch_dir, buckets):
    base, _ = frames(spark)
    split_into_files(spark, LOG_ROWS, LOG, f"{scratch_dir}/log", 4)
    store = ReplicaStore(spark, f"{scratch_dir}/replica")
    for _ in range(2):  # the second run restarts from the stream checkpoint
        stream = spark.readStream.schema(LOG).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/log")
        q = start_catch_up(stream, store, "t", base, ["id"], lambda: t(8), START, f"{scratch_dir}/_stream",
                           buckets=buckets)
        q.awaitTermination()
        assert table(store.read("t")) == expected(spark, t(8))
    # a new observation moves the watermark: held-back changes are applied
    spark.createDataFrame([("U", t(11), 11, 1, "a4")], LOG).write.mode("append").parquet(f"{scratch_dir}/log")
    stream = spark.readStream.schema(LOG).parquet(f"{scratch_dir}/log")
    start_catch_up(stream, store, "t", base, ["id"], lambda: t(30), START, f"{scratch_dir}/_stream",
                   buckets=buckets).awaitTermination()
    base2, log2 = frames(spark)
    full = log2.unionByName(spark.createDataFrame([("U", t(11), 11, 1, "a4")], LOG))
    assert table(store.read("t")) == table(R.replay_changes(base2, full, ["id"], START, t(30)))


def test_stream_capture_equals_batch_capture_and_restarts_append_nothing_twice(spark, scratch_dir):
    schema = "event_time timestamp_ntz, event_seq long, before struct<pid:long,n:int>, after struct<pid:long,n:int>"
    events = [(t(1), 1, None, (1, 1)), (t(2), 2, (1, 1), (1, 2)), (t(3), 3, (1, 2), (2, 2)),
              (t(4), 4, (2, 2), None), (t(5), 5, None, (3, 3)), (t(5), 5, None, (3, 3))]
    split_into_files(spark, events, schema, f"{scratch_dir}/events", 3)
    for _ in range(2):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/events")
        start_capture(stream, "pid", f"{scratch_dir}/log", f"{scratch_dir}/_stream").awaitTermination()
    batch = R.capture_changes(spark.createDataFrame(events, schema), "pid")
    assert table(spark.read.parquet(f"{scratch_dir}/log")) == table(batch)


def test_bucketed_target_rewrites_only_touched_buckets(spark, scratch_dir):
    base, log = frames(spark)
    store = ReplicaStore(spark, scratch_dir)
    table = ReplicatedTable("t", base, log, ("id",), buckets=4)
    m1 = catch_up(spark, store, [table], t(3))
    assert table_rows(store, "t") == expected(spark, t(3))
    first_parts = m1.buckets_of("t")
    m2 = catch_up(spark, store, [table], t(4))          # one insert: one bucket rewritten
    changed = {b for b, p in m2.buckets_of("t").items() if first_parts.get(b) != p}
    assert len(changed) == 1
    assert table_rows(store, "t") == expected(spark, t(4))
    catch_up(spark, store, [table], t(7))
    catch_up(spark, store, [table], t(20))
    assert table_rows(store, "t") == expected(spark, t(20))
    gone = spark.createDataFrame([("D", t(30), 30, k, None) for k in (1, 99)], LOG)
    catch_up(spark, store, [ReplicatedTable("t", base, log.unionByName(gone), ("id",), buckets=4)], t(40))
    assert table_rows(store, "t") == []


def table_rows(store, name):
    return table(store.read(name))


def test_cut_over_final_table_equals_one_replay_to_its_last_window_end(spark, scratch_dir):
    from conftest import data_dir
    from tidemark.plans.replication import cut_over_job
    from tidemark.sources.files import read_table

    tables = data_dir("sf0.001")
    rounds = cut_over_job(spark, tables, root=scratch_dir).collect()
    last_end = max(r.window_end for r in rounds)
    published = ReplicaStore(spark, scratch_dir).read("bookings")
    once = R.replay_changes(read_table(spark, tables, "bookings"), read_table(spark, tables, "booking_log"),
                            ["booking_id"], START, last_end)
    assert table(published) == table(once)
