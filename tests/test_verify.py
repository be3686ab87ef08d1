"""Comparison of a migrated table with its source, on made-up rows and on replayed bookings."""

from conftest import data_dir
from tidemark.operators.verify import compare_tables
from tidemark.plans import replication

NAN = float("nan")
SCHEMA = "id long, part string, price double, `full name` string, source_0 int"
SOURCE = [(1, "a", NAN, "Zoë", 1), (1, "b", 0.0, None, None), (2, None, 1.0, "x", 2), (3, "a", 1.0, "x ", 3), (4, "a", None, "\u00e9", 4), (5, "a", 2.0, "y", 5)]
TARGET = [(1, "a", NAN, "Zoë", 1), (1, "b", -0.0, None, None), (2, None, 1.0, "X", None), (3, "a", 1.0, "x", 3), (4, "a", 0.0, "e\u0301", 4), (6, "a", 2.0, "y", 5)]


def compared(source, target):
    return {(r.id, r.part): (r.kind, r.columns_changed) for r in compare_tables(source, target, ["id", "part"]).collect()}


def test_rows_and_columns_that_differ(spark):
    source, target = spark.createDataFrame(SOURCE, SCHEMA), spark.createDataFrame(TARGET, SCHEMA)
    want = {(2, None): ("different", ["full name", "source_0"]), (3, "a"): ("different", ["full name"]),
            (4, "a"): ("different", ["price", "full name"]), (5, "a"): ("missing", []), (6, "a"): ("surplus", [])}
    assert compared(source, target) == want
    swap = {"missing": "surplus", "surplus": "missing", "different": "different"}
    assert compared(target, source) == {k: (swap[kind], changed) for k, (kind, changed) in want.items()}
    assert compared(source, source) == {}
    assert len(compared(source, source.limit(0))) == len(SOURCE)


def test_bookings_differ_only_where_the_source_went_on(spark):
    folder = data_dir("sf0.001")
    source, target = ({r.booking_id: r.asDict() for r in replication.replay_changes_job(spark, folder, to_ts=end).collect()}
                      for end in (replication.DEFAULT_SOURCE_END, replication.DEFAULT_REPLAY_END))
    want = {}
    for key in source.keys() | target.keys():
        a, b = source.get(key), target.get(key)
        if a != b:
            want[key] = ("surplus", []) if a is None else ("missing", []) if b is None else ("different", [c for c in a if a[c] != b[c]])
    got = [(r.booking_id, (r.kind, r.columns_changed)) for r in replication.verify_target_job(spark, folder).collect()]
    assert want and sorted(got) == sorted(want.items())
