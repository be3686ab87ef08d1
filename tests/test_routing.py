"""Conversion of measurements by hand-made cases; routing and partitioned loads against a reader of single bounds."""

import collections
import datetime
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators import load as L
from tidemark.operators import partition as P
from tidemark.operators.routing import route
from tidemark.plans import load
from tidemark.plans.layouts import MEASUREMENTS
from tidemark.sources.dictionary import Snapshot
from tidemark.sources.files import read_table
from tidemark.sources.layout import SourceColumn

TABLE = ["source_id", "schema", "table_name"]


def converted(spark, type_name, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, value string")
    rows = {r.n: r for r in L.conform_types(df, "n", [SourceColumn("VALUE", "value", type_name)]).collect()}
    return ["rejected" if rows[i].reject_reason else rows[i].value for i in range(len(texts))]


def test_floats(spark):
    got = converted(spark, "FLOAT(24)", [" -1.5e2 ", ".5", "5.", "3.5e38", "1e39", "Inf", "1,5", "1.2.3", ".", "", None, "7\n", "1d"])
    assert got == [-150.0, 0.5, 5.0, "rejected", "rejected", "rejected", "rejected", "rejected", "rejected", None, None, "rejected", "rejected"]
    got = converted(spark, "BINARY_DOUBLE", ["1e308", "1e309", "inf", "-INF", "+Inf", "infinity", "nan"])
    assert got[:6] == [1e308, "rejected", math.inf, -math.inf, "rejected", "rejected"] and math.isnan(got[6])


def test_raw_bytes(spark):
    got = converted(spark, "RAW(2)", ["0aFF", "0a", "0", "0aff00", "0g", " 0a", ""])
    assert got == [b"\x0a\xff", b"\x0a", "rejected", "rejected", "rejected", "rejected", None]


def test_timestamps(spark):
    at = lambda *p: datetime.datetime(2026, *p)
    got = converted(spark, "TIMESTAMP(9)", ["2026-02-28 23:59:59.999999500", "2026-03-01 10:00:00.0000004", "2026-03-01 10:00:00", "2026-03-01 10:00:00.",
                                            "2026-02-29 10:00:00", "2026-03-01 24:00:00", "2026-03-01 10:00:60", "2026-03-01", "0000-01-01 00:00:00"])
    assert got == [at(3, 1), at(3, 1, 10), at(3, 1, 10), *["rejected"] * 6]
    utc = converted(spark.newSession(), "TIMESTAMP(6) WITH TIME ZONE", [
        "2026-03-29 02:30:00.5 +02:00", "2026-03-29 02:30:00 -12:00", "2026-03-29 02:30:00 +14:00", "2026-03-29 02:30:00 +14:01", "2026-03-29 02:30:00 -12:30",
        "2026-03-29 02:30:00 +01:60", "2026-03-29 02:30:00.1234567 +01:00", "2026-03-29 02:30:00", "2026-03-29 02:30:00 Europe/Berlin"])
    instants = [t if t == "rejected" else t.astimezone(datetime.timezone.utc).replace(tzinfo=None) for t in utc]
    assert instants == [at(3, 29, 0, 30, 0, 500000), at(3, 29, 14, 30), at(3, 28, 12, 30), *["rejected"] * 6]


def test_intervals(spark):
    got = converted(spark, "INTERVAL DAY(2) TO SECOND(6)", ["-01 02:03:04.5", "+99 23:59:59.999999", "1 00:00:00", "100 00:00:00", "1 24:00:00", "1 00:00", "1 00:60:00"])
    span = datetime.timedelta
    assert got == [-span(1, 3600 * 2 + 184, 500000), span(99, 86399, 999999), span(1), *["rejected"] * 4]


def test_the_first_failing_column_is_named(spark):
    df = spark.createDataFrame([("a", "1", "x", "zz", None, None, None)], "row_ref string, share string, reading string, token string, logged_at string, seen_at string, took string")
    assert tuple(L.conform_types(df, "row_ref", MEASUREMENTS).first()) == ("a", *[None] * 6, "READING")


# ---- routing ---------------------------------------------------------------------------

def literals(text):
    """The values of a list bound, read character by character; None if it can't be read."""
    out, i = [], 0
    while True:
        while text[i : i + 1] == " ":
            i += 1
        if text[i : i + 1] == "'":
            value, i = "", i + 1
            while text[i : i + 2] == "''" or text[i : i + 1] not in ("'", ""):
                value, i = value + text[i], i + (2 if text[i] == "'" else 1)
            if not text[i:]:
                return None
            out.append(value)
            i += 1
        else:
            j = text.find(",", i) if "," in text[i:] else len(text)
            out.append(None if text[i:j].strip() == "NULL" else number(text[i:j].strip()))
            if out[-1] is math.nan:
                return None
            i = j
        rest = text[i:].lstrip()
        if not rest:
            return out
        if rest[0] != ",":
            return None
        i = text.index(",", i) + 1


def number(text):
    try:
        return Decimal(text) if text and set(text) <= set("+-.0123456789") else math.nan
    except ArithmeticError:
        return math.nan


def upper(text):
    if text == "MAXVALUE":
        return math.inf
    if text and text.startswith("TO_DATE('"):
        return datetime.datetime.fromisoformat(text.split("'")[1].strip())
    return number(text or "")


def scheme(parts):
    """Type and ordered ``(name, bound)`` of an object's partitions, None if they can't be used."""
    parts = sorted(set(parts), key=lambda p: (p[2] is not None, p[2] or 0, p[4] is not None, p[4] or "", p[0]))
    if not parts or len({(p[1], p[3]) for p in parts}) > 1:
        return None
    kind = parts[0][1]
    if kind == "HASH":
        return kind, [(p[0], None) for p in parts]
    bounds = [(p[0], p[4] if p[4] == "DEFAULT" else p[4] and literals(p[4]) if kind == "LIST" else upper(p[4])) for p in parts]
    kinds = {type(b) for _, b in bounds if b != math.inf}
    if len(parts[0][3]) > 1 or any(b is None or b is math.nan for _, b in bounds) or kind == "RANGE" and len(kinds) > 1:
        return None
    return kind, bounds


def placed(found, key):
    kind, bounds = found
    if kind == "LIST":
        same = lambda v: v == key if not isinstance(v, Decimal) else key is not None and number(key) == v
        return next((n for n, b in bounds if b != "DEFAULT" and any(same(v) for v in b)), next((n for n, b in bounds if b == "DEFAULT"), None))
    dated = any(isinstance(b, datetime.datetime) for _, b in bounds)
    try:
        key = datetime.datetime.fromisoformat(key) if dated else number(key)
    except (TypeError, ValueError):
        return None
    return next((n for n, b in bounds if b == math.inf or key < b), None) if key is not math.nan else None


def listed(columns, scope, name):
    rows = collections.defaultdict(list)
    for r in columns.collect():
        rows[tuple(r[c] for c in scope), r[name], r.type, r.position, r["values"]].append((r.column_position, r.column_name))
    out = collections.defaultdict(list)
    for (at, part, kind, position, bound), key in rows.items():
        out[at].append((part, kind, position, tuple(c for _, c in sorted(set(key))), bound))
    return {at: found for at, parts in out.items() if (found := scheme(parts))}


COLUMNS = "source_id long, schema string, table_name string, partition_name string, column_name string, column_position int, type string, position int, values string"
MADE = {
    "QUOTES": ("LIST", [("p1", "'C,D', 'it''s'"), ("p2", "5, NULL,'5x'"), ("p3", "'C'"), ("rest", "DEFAULT")]),
    "NO_DEFAULT": ("LIST", [("p1", "'A'"), ("p2", "'A', 'B'")]),
    "NUMBERS": ("RANGE", [("low", "10"), ("none", "5"), ("mid", "20.5"), ("top", "MAXVALUE")]),
    "DATES": ("RANGE", [("old", "TO_DATE(' 2026-01-01 00:00:00', 'SYYYY-MM-DD HH24:MI:SS', 'NLS_CALENDAR=GREGORIAN')"),
                        ("new", "TO_DATE(' 2026-02-01 00:00:00', 'SYYYY-MM-DD HH24:MI:SS', 'NLS_CALENDAR=GREGORIAN')")]),
    "MIXED": ("RANGE", [("a", "10"), ("b", "TO_DATE(' 2026-02-01 00:00:00', 'SYYYY-MM-DD HH24:MI:SS', 'NLS_CALENDAR=GREGORIAN')")]),
    "UNREADABLE": ("LIST", [("a", "'A'"), ("b", "'B' || 'C'")]),
    "HASHED": ("HASH", [("h0", None), ("h1", None), ("h2", None)]),
}
EXPECTED = {
    "QUOTES": {"C,D": "p1", "it's": "p1", "5": "p2", "05.0": "p2", None: "p2", "5x": "p2", "C": "p3", "c": "rest", "": "rest"},
    "NO_DEFAULT": {"A": "p1", "B": "p2", "Z": None, None: None},
    "NUMBERS": {"9.99": "low", "-3": "low", "10": "mid", "20.5": "top", "1e3": None, None: None, "x": None},
    "DATES": {"2025-12-31 23:59:59": "old", "2026-01-01 00:00:00": "new", "2026-02-01 00:00:00": None, "2026-02-30 00:00:00": None},
    "MIXED": {"1": None}, "UNREADABLE": {"A": None}, "UNKNOWN": {"A": None},
}


def test_made_up_bounds(spark):
    parts = [(1, "S", t, name, "K", 1, kind, i + 1, bound) for t, (kind, bounds) in MADE.items() for i, (name, bound) in enumerate(bounds)]
    keys = [(1, "S", t, [k], want) for t, cases in EXPECTED.items() for k, want in cases.items()] + [(1, "S", "HASHED", [str(i // 2)], None) for i in range(80)]
    rows = spark.createDataFrame(keys, "source_id long, schema string, table_name string, keys array<string>, want string")
    got = route(rows, spark.createDataFrame(parts + parts[:1], COLUMNS), TABLE, "partition_name", "keys", chunks=3).collect()
    assert len(got) == len(keys)
    for r in got:
        usable = r.table_name not in ("MIXED", "UNREADABLE", "UNKNOWN")
        assert r.type == (MADE[r.table_name][0] if usable else None)
        if r.table_name == "HASHED":
            assert r.partition_name == f"h{r.remainder}"
        else:
            assert (r.partition_name, r.remainder) == (r.want, None), r
    hashed = {(r["keys"][0], r.remainder) for r in got if r.table_name == "HASHED"}
    assert len(hashed) == 40 and {r for _, r in hashed} == {0, 1, 2}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_tables(spark, folder, scratch_dir):
    s = Snapshot.read(spark, data_dir(folder))
    first, within = listed(P.partition_columns(s), TABLE, "partition_name"), [*TABLE, "partition_name"]
    second = listed(P.subpartition_columns(s), within, "subpartition_name")
    rows = {r.row_ref: r for r in read_table(spark, data_dir(folder), "partition_export").collect()}
    routed = load.route_from_dictionary_job(spark, data_dir(folder)).collect()
    assert len(routed) == len(rows)
    for r in routed:
        row = rows[r.row_ref]
        found = first.get((row.source_id, row.table_owner, row.table_name))
        assert r.type == (found and found[0])
        if found and found[0] == "HASH":
            assert r.partition_name is None and 0 <= r.remainder < len(found[1])
        else:
            assert r.partition_name == (found and placed(found, (row.partition_values or [None])[0])) and r.remainder is None

    names = collections.defaultdict(set)
    for r in P.partition_columns(s).collect():
        names[tuple(r[c] for c in TABLE)].add(r.partition_name)
    below = {t: k.pop() for t in first if None not in (k := {(second.get((*t, n)) or [None])[0] for n in names[t]}) and len(k) == 1}
    reasons = {r.row_ref: r.reject_reason for r in load.conform_measurements_job(spark, data_dir(folder)).collect()}
    want = collections.defaultdict(collections.Counter)
    for row in rows.values():
        t = row.source_id, row.table_owner, row.table_name
        outcome = "unconverted" if reasons[row.row_ref] else "loaded"
        if outcome == "loaded" and t in first and first[t][0] != "HASH":
            part = placed(first[t], (row.partition_values or [None])[0])
            if part is None or t in below and below[t] != "HASH" and placed(second[*t, part], (row.subpartition_values or [None])[0]) is None:
                outcome = "unplaced"
        want[t][outcome] += 1
    got = load.load_partitioned_tables_job(spark, data_dir(folder), f"{scratch_dir}/loaded").collect()
    assert {tuple(r[:3]) for r in got} == set(want)
    for r in got:
        t = tuple(r[:3])
        assert r.layout == "-".join(filter(None, [first.get(t, [None])[0], below.get(t)])) or r.layout == "NONE" and t not in first
        assert r.rows_unconverted + r.rows_unplaced + r.rows_loaded == r.rows_read == sum(want[t].values())
        if not r.layout.startswith("HASH-"):
            assert (r.rows_unconverted, r.rows_unplaced, r.rows_loaded) == tuple(want[t][o] for o in ("unconverted", "unplaced", "loaded"))
    kept = spark.read.parquet(f"{scratch_dir}/loaded").filter("outcome = 'unconverted'")
    assert kept.filter("reject_reason is null").count() == 0


def test_all_cores_write_the_folders_of_a_small_load(spark, scratch_dir):
    rows = spark.range(1200, numPartitions=1).selectExpr(
        "id as row_ref", "1L as source_id", "'S' as schema", "concat('T', id % 300) as table_name", "array('1') as partition_values",
        "array('1') as subpartition_values", "string(null) as reject_reason")
    first = spark.createDataFrame([], COLUMNS)
    second = first.withColumn("subpartition_name", F.lit("")).select("subpartition_name", *first.columns)
    got = load.load_partitioned_tables(rows, first, second, f"{scratch_dir}/small", chunks=3).collect()
    assert len(got) == 300 and all((r.layout, r.rows_read, r.rows_loaded) == ("NONE", 4, 4) for r in got)
    files = [name for _, _, names in os.walk(f"{scratch_dir}/small") for name in names if name.startswith("part-")]
    tasks = {name.split("-")[1] for name in files}
    assert len(tasks) >= spark.sparkContext.defaultParallelism
    assert len(files) < 300 + len(tasks)
