"""Replay, conflicts, capture, watermark and late changes on small hand-built logs."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import replicate as R
from tidemark.operators.watermark import safe_watermark, watermarks

BASE_SCHEMA = "id long, v string"
LOG_SCHEMA = "op string, change_time timestamp_ntz, change_seq long, id long, v string"
T0 = datetime(2026, 3, 1)


def t(s):
    return T0 + timedelta(seconds=s)


def replayed(spark, base, log, lo=None, hi=None, keys=("id",)):
    b = spark.createDataFrame(base, BASE_SCHEMA)
    lg = spark.createDataFrame(log, LOG_SCHEMA)
    out = R.replay_changes(b, lg, list(keys), lo, hi)
    return sorted(tuple(r) for r in out.collect())


def sequential(base, log):
    """Row-by-row replay in log order: the behaviour the closed form must equal."""
    rank = {"D": 0, "I": 1, "U": 2}
    state = dict(base)
    valid = [r for r in log if r[0] in rank and r[3] is not None]
    for op, _, _, key, v in sorted(valid, key=lambda r: (r[1], r[2] is not None, r[2] or 0, rank[r[0]])):
        if op == "I":
            state[key] = v
        elif op == "U" and key in state:
            state[key] = v
        elif op == "D":
            state.pop(key, None)
    return sorted(state.items())


def test_trace_of_inserts_updates_moves_and_deletes(spark):
    base = [(1, "a"), (2, "b")]
    log = [
        ("I", t(1), 1, 3, "c"),
        ("I", t(2), 2, 4, "d"),
        ("U", t(3), 3, 4, None),          # an update to NULL survives
        ("D", t(4), 4, 4, None),          # key move 4 -> 99 at one instant
        ("I", t(4), 4, 99, "newstring"),
    ]
    assert replayed(spark, base, log) == [(1, "a"), (2, "b"), (3, "c"), (99, "newstring")]
    log2 = log + [("D", t(5), 5, 99, None), ("D", t(6), 6, 3, None)]
    assert replayed(spark, base, log2) == [(1, "a"), (2, "b")]


def test_update_after_delete_does_not_revive_and_absent_keys_stay_absent(spark):
    base = [(1, "a")]
    log = [("D", t(1), 1, 1, None), ("U", t(2), 2, 1, "x"), ("U", t(3), 3, 7, "y"), ("D", t(4), 4, 8, None)]
    assert replayed(spark, base, log) == []


def test_insert_on_live_key_replaces_and_invalid_rows_are_ignored(spark):
    base = [(1, "a")]
    log = [("I", t(1), 1, 1, "b"), ("X", t(2), 2, 1, "bad"), ("u", t(3), 3, 1, "bad"),
           ("I", t(4), 4, None, "nokey"), ("d ", t(5), 5, 1, None)]
    assert replayed(spark, base, log) == [(1, "b")]


def test_window_bounds_exclusive_start_inclusive_end(spark):
    base = [(1, "a")]
    log = [("U", t(10), 1, 1, "at_start"), ("U", t(20), 2, 1, "at_end"), ("U", t(21), 3, 1, "after")]
    assert replayed(spark, base, log, t(10), t(20)) == [(1, "at_end")]
    assert replayed(spark, base, log, t(20), t(20)) == [(1, "a")]


def test_ties_order_null_sequence_first_then_delete_insert_update(spark):
    log = [("U", t(1), 5, 1, "seq5"), ("U", t(1), None, 1, "noseq"), ("I", t(1), None, 1, "ins")]
    assert replayed(spark, [], log) == [(1, "seq5")]
    moved = [("I", t(1), 7, 1, "again"), ("D", t(1), 7, 1, None)]
    assert replayed(spark, [(1, "old")], moved) == [(1, "again")]


def test_composite_key(spark):
    b = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "k1 long, k2 long, v string")
    lg = spark.createDataFrame(
        [("U", t(1), 1, 1, 2, "B"), ("D", t(2), 2, 1, 1, None), ("I", t(3), 3, 2, 1, "c")],
        "op string, change_time timestamp_ntz, change_seq long, k1 long, k2 long, v string")
    out = sorted(tuple(r) for r in R.replay_changes(b, lg, ["k1", "k2"]).collect())
    assert out == [(1, 2, "B"), (2, 1, "c")]


ops = st.sampled_from(["I", "U", "D"])
case = st.tuples(st.sets(st.integers(1, 3)), st.lists(st.tuples(ops, st.integers(1, 3)), max_size=7),
                 st.integers(0, 8))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases=st.lists(case, min_size=30, max_size=60))
def test_closed_form_equals_sequential_replay_in_one_and_two_windows(spark, cases):
    """Many independent cases at once, each on its own keys: one replay
    over the whole log and one split at the case's cut must both equal a
    row-by-row replay."""
    base, log, expected, cuts = [], [], [], {}
    for n, (base_keys, steps, cut) in enumerate(cases):
        k0 = 10 * n
        b = [(k0 + k, f"base{k}") for k in sorted(base_keys)]
        lg = [(op, t(i + 1), i + 1, k0 + k, f"{op}{i}") for i, (op, k) in enumerate(steps)]
        base += b
        log += lg
        expected += sequential(b, lg)
        cuts[n] = cut
    expected = sorted(expected)
    assert replayed(spark, base, log) == expected
    # two windows: each case cut at its own instant, so split the log by case
    first_part = [r for r in log if r[1] <= t(cuts[r[3] // 10])]
    second_part = [r for r in log if r[1] > t(cuts[r[3] // 10])]
    first = replayed(spark, base, first_part)
    b2 = spark.createDataFrame(first, BASE_SCHEMA)
    lg2 = spark.createDataFrame(second_part, LOG_SCHEMA)
    second = sorted(tuple(r) for r in R.replay_changes(b2, lg2, ["id"]).collect())
    assert second == expected


def test_conflicts_are_reported_per_occurrence_and_kind(spark):
    base = spark.createDataFrame([(1, "a")], BASE_SCHEMA)
    log = spark.createDataFrame([
        ("I", t(1), 1, 1, "dup"),           # insert on a live key (in base)
        ("X", t(2), 2, 2, "bad"),           # unknown operation
        ("U", t(3), 3, None, "nokey"),      # NULL key
        ("I", t(4), 4, 5, "x"),             # first insert of key 5: fine
        ("I", t(4), 4, 5, "x"),             # an exact repeat: repeated and live
        ("D", t(5), 5, 5, None),
        ("I", t(6), 6, 5, "y"),             # after a delete: fine
    ], LOG_SCHEMA)
    got = sorted((r.kind, r.id, r.change_seq) for r in R.replay_conflicts(base, log, ["id"], chunks=3).collect())
    assert got == sorted([
        ("insert_on_live_key", 1, 1), ("unknown_op", 2, 2), ("null_key", None, 3),
        ("repeated_change", 5, 4), ("repeated_change", 5, 4), ("insert_on_live_key", 5, 4),
    ])


def test_capture_turns_events_into_changes(spark):
    schema = ("event_time timestamp_ntz, event_seq long, "
              "before struct<pid:long,amount:int>, after struct<pid:long,amount:int>")
    events = spark.createDataFrame([
        (t(1), 1, None, (1, 10)),            # insert
        (t(2), 2, (1, 10), (1, 11)),         # update
        (t(3), 3, (1, 11), (2, 11)),         # key move: D 1, I 2
        (t(4), 4, (2, 11), None),            # delete
        (t(5), 5, None, None),               # nothing
        (t(6), 6, None, (3, 30)), (t(6), 6, None, (3, 30)),  # repeated event
    ], schema)
    got = sorted(tuple(r) for r in R.capture_changes(events, "pid").collect())
    assert got == sorted([
        ("I", t(1), 1, 1, 10), ("U", t(2), 2, 1, 11), ("D", t(3), 3, 1, None), ("I", t(3), 3, 2, 11),
        ("D", t(4), 4, 2, None), ("I", t(6), 6, 3, 30), ("I", t(6), 6, 3, 30),
    ])
    state = R.replay_changes(None, R.capture_changes(events, "pid"), ["pid"], columns=["pid", "amount"])
    assert sorted(tuple(r) for r in state.collect()) == [(3, 30)]


def test_safe_watermark(spark):
    now = datetime(2026, 3, 15, 12, 0, 0)
    txns = spark.createDataFrame([
        ("a", "03/15/26 06:48:57", now), ("b", "03/14/26 23:00:00", now), ("c", "13/45/26 99:00:00", now),
        ("d", None, now), ("e", "03/01/26 00:00:00", datetime(2026, 3, 8, 12)),
    ], "txn_id string, start_time string, observed_at timestamp_ntz")
    r = safe_watermark(txns, now).collect()[0]
    assert (r.open_count, r.watermark) == (2, datetime(2026, 3, 14, 22, 59, 59))
    quiet = safe_watermark(txns, datetime(2026, 3, 20, 12, 0, 0, 500)).collect()[0]
    assert (quiet.open_count, quiet.watermark) == (0, datetime(2026, 3, 20, 11, 59, 59))
    marks = {r.now: r.watermark for r in watermarks(txns).collect()}
    assert marks[datetime(2026, 3, 8, 12)] == datetime(2026, 2, 28, 23, 59, 59)


def test_late_changes_use_strictly_smaller_sequences(spark):
    log = spark.createDataFrame([
        ("I", t(10), 1, 1, "a"), ("U", t(30), 2, 1, "b"), ("U", t(20), 3, 1, "late"),
        ("U", t(20), 3, 1, "late"), ("U", t(5), None, 1, "noseq"), ("U", t(25), 4, 2, "late2"),
    ], LOG_SCHEMA)
    got = sorted((r.change_seq, r.ahead_time, r.lag_seconds)
                 for r in R.late_changes(log, "id", chunks=2).collect())
    assert got == [(3, t(30), 10), (4, t(30), 5)]


def test_pending_changes_are_counted_without_pairing_rows_and_windows(spark):
    from conftest import data_dir
    from tidemark.plans import replication as RP
    from tidemark.sources.files import read_table

    tables = data_dir("sf0.001")
    times = [r[0] for r in read_table(spark, tables, "booking_log").filter(R.is_valid(["booking_id"])).select("change_time").collect()]
    lag = RP.replication_lag_job(spark, tables)
    assert "NestedLoop" not in lag._jdf.queryExecution().executedPlan().toString()
    rows = lag.collect()
    assert rows and all(r.pending == sum(r.watermark < x <= r.now for x in times) for r in rows)


def test_both_ends_of_windows_are_counted_in_one_pass(spark, monkeypatch):
    from tidemark.plans import replication as RP

    passes, count = [], RP.count_at_or_before
    monkeypatch.setattr(RP, "count_at_or_before", lambda *args: passes.append(args) or count(*args))
    times = spark.createDataFrame([(t(s),) for s in (0, 1, 1, 5, 9)], "change_time timestamp_ntz")
    windows = spark.createDataFrame([(1, t(0), t(1)), (2, t(1), t(9)), (3, t(9), t(4))], "round int, a timestamp_ntz, b timestamp_ntz")
    counted = RP.pending_changes(times, windows, ["round"], "a", "b", "n", 2).collect()
    assert {r.round: r.n for r in counted} == {1: 2, 2: 2, 3: 0} and len(passes) == 1


def test_settled_changes_are_applied(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], BASE_SCHEMA)
    log = spark.createDataFrame([
        ("U", t(1), 1, 1, "a1"), ("D", t(2), 2, 2, None), ("I", t(3), 3, 4, "d"), ("U", t(4), 4, 5, "none"),
        ("D", t(5), 5, 6, None), ("I", t(6), 6, 2, "b2"), ("I", t(7), 7, 7, None), ("D", t(8), 8, 7, None),
    ], LOG_SCHEMA)
    settled = R.settle_changes(log, ["id"], ["v"])
    got = sorted(tuple(r) for r in R.apply_settled(base, settled, ["id"], ["id", "v"]).collect())
    assert got == [(1, "a1"), (2, "b2"), (3, "c"), (4, "d")]
