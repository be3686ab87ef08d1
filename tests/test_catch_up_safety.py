"""Situations in which a catch-up must not lose or misplace changes."""

import os
import time
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from conftest import data_dir
from tidemark.operators.watermark import safe_watermark
from tidemark.plans.replication import ReplicatedTable, catch_up, cut_over_job
from tidemark.plans.store import CONFLICTS, ReplicaStore
from tidemark.streaming.catch_up import CatchUpBatch

DAY = datetime(2026, 3, 1)
LOG = "op string, change_time timestamp_ntz, change_seq long, id long, v string"


def at(hours):
    return DAY + timedelta(hours=hours)


def table(spark, changes, buckets=4):
    base = spark.createDataFrame([(i, "old") for i in range(12)], "id long, v string")
    return ReplicatedTable("t", base, spark.createDataFrame(changes, LOG), ("id",), buckets=buckets)


def rows(df):
    return dict(map(tuple, df.collect()))


@pytest.fixture()
def new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_watermark_does_not_depend_on_the_process_time_zone(spark, new_york):
    txns = spark.createDataFrame([("a", "03/01/26 07:00:00", at(12))], "txn_id string, start_time string, observed_at timestamp_ntz")
    got = safe_watermark(txns, at(12)).selectExpr("open_count", "string(watermark)").first()
    assert tuple(got) == (1, "2026-03-01 06:59:59")


@pytest.mark.parametrize("later", [8, 3])
def test_a_changed_bucket_count_loses_no_update(spark, scratch_dir, later):
    changes = [("U", at(1), 1, i, "one") for i in range(12)] + [("U", at(3), 2, i, "two") for i in range(12)]
    store, t = ReplicaStore(spark, scratch_dir), table(spark, changes)
    catch_up(spark, store, [t], at(2))
    m = catch_up(spark, store, [replace(t, buckets=later)], at(4))
    assert rows(store.read("t", m)) == {i: "two" for i in range(12)}


def test_a_stop_while_publishing_does_not_block_the_next_run(spark, scratch_dir):
    t = table(spark, [("U", at(1), 1, 5, "new")])
    os.makedirs(f"{scratch_dir}/_manifests/000000001/_temporary/0")  # as a stopped attempt leaves it
    os.makedirs(f"{scratch_dir}/_manifests/000000001-0badcafe/_temporary/0")
    m = catch_up(spark, ReplicaStore(spark, scratch_dir), [t], at(2))
    assert rows(ReplicaStore(spark, scratch_dir).read("t"))[5] == "new" and m.version == 1


def test_a_window_of_invalid_rows_only_is_reported(spark, scratch_dir):
    t = table(spark, [("U", at(1), 1, 5, "new"), ("UPD", at(3), 2, 5, "bad"), ("D", at(3), 3, None, None)])
    store = ReplicaStore(spark, scratch_dir)
    catch_up(spark, store, [t], at(2))
    m = catch_up(spark, store, [t], at(4))
    assert spark.read.parquet(m.state[CONFLICTS + "t"]).count() == 2


@pytest.mark.parametrize("buckets", [0, 4])
def test_a_stream_with_a_new_checkpoint_is_not_taken_for_repeated_batches(spark, scratch_dir, buckets):
    store = ReplicaStore(spark, scratch_dir)
    t = table(spark, [])
    apply = CatchUpBatch(store, "t", t.base, ["id"], lambda: at(9), DAY, buckets=buckets)
    sc = spark.sparkContext
    try:
        sc.setLocalProperty("sql.streaming.queryId", "first")
        apply(spark.createDataFrame([("U", at(1), 1, 5, "new")], LOG), 0)
        sc.setLocalProperty("sql.streaming.queryId", "second")
        apply(spark.createDataFrame([("D", at(2), 2, 6, None)], LOG), 0)
    finally:
        sc.setLocalProperty("sql.streaming.queryId", None)
    got = rows(store.read("t"))
    assert 6 not in got and got[5] == "new" and len(got) == 11


def test_a_first_bucketed_write_leaves_one_file_per_bucket(spark, scratch_dir):
    t = table(spark, [("U", at(1), 1, 5, "new")])
    t = replace(t, base=t.base.repartition(16))
    m = catch_up(spark, ReplicaStore(spark, scratch_dir), [t], at(2))
    files = [f for p in m.parts.values() for f in os.listdir(p.removeprefix("file:")) if f.endswith(".parquet")]
    assert len(files) == len(m.parts) <= 4


def test_the_rounds_of_a_cut_over_are_not_counted_again(spark):
    rounds = cut_over_job(spark, data_dir("sf0.001"))
    assert rounds.count() and not rounds.inputFiles()
