"""Row versions and capture gaps against a sequential model, on made-up events with ties, repeats and key moves."""

import collections
import datetime
import random

import pytest

from conftest import data_dir
from tidemark.operators import replicate as R
from tidemark.plans import replication
from tidemark.sources.files import read_table

ROW = "struct<payment_id:long,booking_id:long,state:string>"
EVENTS = f"event_time timestamp_ntz, event_seq long, before {ROW}, after {ROW}"
KEYS = ["booking_id", "payment_id"]


def made_events(seed):
    rng = random.Random(seed)
    row = lambda: rng.choice([None, (rng.choice([1, 2, 3, None]), rng.choice([7, 8, None]), rng.choice(["a", "A", None]))])
    out = []
    for i in range(150):
        t = datetime.datetime(2026, 1, 1) + datetime.timedelta(minutes=i // 3)
        out.append((t, rng.randrange(4), row(), row()))
    return out + out[:9]


def gaps(events):
    """Row by row, as a reader of the log would."""
    seen, found = set(events), []
    for t, s, before, after in seen:
        if not before or before[0] is None:
            continue
        p = before[0]
        earlier = [e for e in seen if e[:2] < (t, s) and p in [x[0] for x in e[2:] if x]]
        if earlier:
            last = max(e[:2] for e in earlier)
            left = [e[3] if e[3] and e[3][0] == p else None for e in earlier if e[:2] == last]
            if before not in left:
                found.append((t, s, p, "changed" if any(left) else "absent"))
    return collections.Counter(found)


def versions(events):
    """Replays the captured changes one by one and notes each state that a time ends with."""
    changes = []
    for t, s, before, after in set(events):
        key = lambda r: (r[1], r[0]) if r else None
        if before and after and key(before) == key(after):
            changes.append((t, s, 2, key(after), after[2]))
        else:
            changes += [(t, s, 0, key(before), None)] if before else []
            changes += [(t, s, 1, key(after), after[2])] if after else []
    tied = {c[:4]: [] for c in changes}
    for c in changes:
        tied[c[:4]].append(c[4])
    table, spans, open_ = {}, [], {}
    order = sorted((c for c in tied if None not in c[3]), key=lambda c: c[:3])
    for i, (t, s, op, key, *_) in enumerate(order):
        state = max(tied[t, s, op, key], key=lambda v: (v is not None, v or ""))
        row = {0: lambda: (None, state), 1: lambda: ("live", state), 2: lambda: (table.get(key, (None, None))[0], state)}[op]()
        table[key] = row if op else (None, table.get(key, (None, None))[1])
        if i + 1 == len(order) or order[i + 1][0] != t:
            for k in {c[3] for c in order if c[0] == t}:
                now = table[k] if table[k][0] else None
                if k in open_ and (now is None or open_[k][1] != now):
                    start, was = open_.pop(k)
                    spans.append((*k, start, t, was[1]))
                if now and k not in open_:
                    open_[k] = (t, now)
    return collections.Counter(spans + [(*k, start, None, row[1]) for k, (start, row) in open_.items()])


@pytest.mark.parametrize("seed", range(3))
def test_gaps_and_versions(spark, seed):
    events = made_events(seed)
    df = spark.createDataFrame(events, EVENTS).repartition(3)
    assert collections.Counter(map(tuple, R.capture_gaps(df, "payment_id", chunks=4).collect())) == gaps(events)
    history = R.row_history(R.capture_changes(df, KEYS), KEYS, [*KEYS, "state"], chunks=4)
    assert collections.Counter(map(tuple, history.collect())) == versions(events)


def test_a_lost_change_shows(spark):
    t = datetime.datetime(2026, 1, 1)
    events = [(t, 1, None, (1, 7, "new")), (t, 3, (1, 7, "paid"), (1, 7, "sent")), (t, 4, (1, 7, "sent"), None), (t, 5, (1, 7, "sent"), None)]
    found = R.capture_gaps(spark.createDataFrame(events, EVENTS), "payment_id", chunks=2).collect()
    assert sorted((r.event_seq, r.kind) for r in found) == [(3, "changed"), (5, "absent")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_events(spark, folder):
    """The open versions are the current table, and versions of a key never overlap."""
    history = replication.payment_history_job(spark, data_dir(folder)).collect()
    events = read_table(spark, data_dir(folder), "payment_events")
    now = R.replay_changes(None, R.capture_changes(events, KEYS), KEYS, columns=[*KEYS, "amount", "currency", "state"])
    assert {(r.booking_id, r.payment_id, r.amount, r.currency, r.state) for r in history if not r.valid_to} == set(map(tuple, now.collect()))
    spans = sorted((r.booking_id, r.payment_id, r.valid_from, r.valid_to or datetime.datetime.max) for r in history)
    assert all(a[2] < a[3] and (a[:2] != b[:2] or a[3] <= b[2]) for a, b in zip(spans, [*spans[1:], spans[-1][:2] + (datetime.datetime.max,)]))
    rows = [(r.event_time, r.event_seq, r.before and tuple(r.before), r.after and tuple(r.after)) for r in events.collect()]
    assert collections.Counter(map(tuple, replication.capture_gaps_job(spark, data_dir(folder)).collect())) == gaps(rows)
