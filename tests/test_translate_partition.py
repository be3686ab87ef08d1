"""Name folding, type rules, expression rewrites, partition bounds and routing."""

import logging
from datetime import datetime

import pytest
from tidemark.operators import partition as P


def test_partition_bounds(spark):
    cols = spark.createDataFrame([
        (1, "S", "T", "P1", "C1", 1, "LIST", 1, "'A', 'x y'"),
        (1, "S", "T", "P2", "C1", 1, "LIST", 2, "DEFAULT"),
        (1, "S", "R", "R1", "K", 1, "RANGE", 1, "10"),
        (1, "S", "R", "R2", "K", 1, "RANGE", 2, "MAXVALUE"),
        (1, "S", "H", "H1", "A", 1, "HASH", 1, None),
        (1, "S", "H", "H1", "B", 2, "HASH", 1, None),
        (1, "S", "M", "M1", "A", 1, "RANGE", 1, "1, 2"),
        (1, "S", "M", "M1", "B", 2, "RANGE", 1, "1, 2"),
    ], "source_id long, schema string, table_name string, partition_name string, column_name string, "
       "column_position int, type string, position int, values string")
    got = {r.partition_name: (r.key, r.is_default, r["values"]) for r in P.partitions(cols).collect()}
    assert got == {
        "P1": ("C1", False, ["'A'", " 'x y'"]), "P2": ("C1", True, ["DEFAULT"]),
        "R1": ("K", False, ["MINVALUE", "10"]), "R2": ("K", False, ["10", "MAXVALUE"]),
        "H1": ("A, B", False, ["0"]),
    }


def test_routing_and_partitioned_write(spark, scratch_dir):
    rows = [(1, "CONFIRMED", datetime(2025, 6, 30)), (2, " HELD", datetime(2025, 7, 1)),
            (3, "confirmed", datetime(2026, 1, 1)), (4, "NO SHOW", datetime(1999, 1, 1))]
    d = spark.createDataFrame(rows, "id long, status string, check_in timestamp_ntz")
    lists = P.ListScheme("status", (("open", ("CONFIRMED", "HELD")), ("closed", ("NO SHOW",))), default="other")
    ranges = P.RangeScheme("check_in", (("old", "2025-07-01 00:00:00"), ("late", "2026-01-01 00:00:00"),
                                        ("new", P.MAXVALUE)))
    hashes = P.HashScheme(("id",), 4)
    assert sorted(tuple(r) for r in P.route_list(d, lists).select("id", "partition_name").collect()) == \
        [(1, "open"), (2, "other"), (3, "other"), (4, "closed")]
    assert sorted(tuple(r) for r in P.route_range(d, ranges).select("id", "partition_name").collect()) == \
        [(1, "old"), (2, "late"), (3, "new"), (4, "old")]
    first = {r.id: r.remainder for r in P.route_hash(d, hashes).collect()}
    again = {r.id: r.remainder for r in P.route_hash(d.repartition(3), hashes).collect()}
    assert first == again and all(0 <= v < 4 for v in first.values())
    written = P.write_partitioned(d, ranges, hashes, f"{scratch_dir}/t")
    assert sorted((r.id, r.status, r.check_in) for r in written.collect()) == sorted(rows)
    assert {(r.id, r.partition_name) for r in written.collect()} == {(1, "old"), (2, "late"), (3, "new"), (4, "old")}


def test_schemes_from_dictionary_bounds_route_like_the_source(spark):
    schema = "source_id long, schema string, table_name string, partition_name string, type string, key string, " \
             "is_default boolean, values array<string>"
    parts = spark.createDataFrame([
        (1, "S", "PART1", "PART1_A", "LIST", "C1", False, ["1", " 2", " 3"]),
        (1, "S", "PART1", "PART1_B", "LIST", "C1", False, ["4", " 5"]),
        (1, "S", "PART1", "PART1_DEFAULT", "LIST", "C1", True, ["DEFAULT"]),
        (1, "S", "PART2", "PART2_C", "RANGE", "R1", False, ["100", "MAXVALUE"]),
        (1, "S", "PART2", "PART2_A", "RANGE", "R1", False, ["MINVALUE", "10"]),
        (1, "S", "PART2", "PART2_B", "RANGE", "R1", False, ["10", "100"]),
        (1, "S", "Q", "Q1", "LIST", "C", False, ["'a", "b'", " 'c'"]),
        (1, "S", "BAD", "B1", "RANGE", "D", False, ["MINVALUE", "SYSDATE"]),
    ], schema)
    rows = spark.createDataFrame([(1,), (5,), (10,), (50,), (500,)], "v int")
    p1 = P.table_scheme(parts, 1, "S", "PART1")
    p1 = P.ListScheme("v", p1.partitions, p1.default)
    assert [r.partition_name for r in P.route_list(rows, p1).orderBy("v").collect()] == \
        ["PART1_A", "PART1_B", "PART1_DEFAULT", "PART1_DEFAULT", "PART1_DEFAULT"]
    p2 = P.table_scheme(parts, 1, "S", "PART2")
    p2 = P.RangeScheme("v", p2.partitions)
    assert [r.partition_name for r in P.route_range(rows, p2).orderBy("v").collect()] == \
        ["PART2_A", "PART2_A", "PART2_B", "PART2_B", "PART2_C"]
    assert P.table_scheme(parts, 1, "S", "Q").partitions == (("Q1", ("a,b", "c")),)
    assert P.table_scheme(parts, 1, "S", "BAD") is None
    assert P.table_scheme(parts, 1, "S", "NONE") is None
