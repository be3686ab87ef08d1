"""Byte-level audits, NUL stripping, constraint checks and type conversion on hand-built rows.

The byte strings below are made up for the tests: corrupt on purpose.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators import checks as C
from tidemark.operators import load as L
from tidemark.sources.layout import SourceColumn

COLS = (
    SourceColumn("ID", "id", "NUMBER", precision=12, scale=0, nullable=False),
    SourceColumn("NAME", "name", "VARCHAR2", length=5, strip_zeros=True),
    SourceColumn("NAT", "nat", "NVARCHAR2", length=3),
    SourceColumn("CODE", "code", "CHAR", length=2),
    SourceColumn("BAL", "bal", "NUMBER", precision=12, scale=2),
    SourceColumn("BORN", "born", "DATE"),
    SourceColumn("NOTES", "notes", "LONG"),
)
SCHEMA = ("rid string, id string, name binary, nat binary, code string, bal string, born string, "
          "notes string")


def u16(s: str) -> bytes:
    return s.encode("utf-16-be")


ROWS = [
    ("r1", "1", b"ok", u16("ok"), "DE", "1.50", "2000-01-01 00:00:00", "x"),
    ("r2", " 2", b"a\x00b", u16("a\x00"), "FR", "-3", "-0043-03-15 00:00:00", None),
    ("r3", "3A", b"sch\xf6n", b"\xd8\x00\x00a", "ABC", "1.234", "2001-02-29 00:00:00", None),
    ("r4", "", b"\xc0\xaf", b"\x00a\x00", "de", "1e5", "31.12.1999", None),
    ("r5", None, b"\xed\xa0\x80", u16("\U0001F600"), None, "12,50", "2020-01-01 24:00:00", None),
    ("r6", "7", b"\xf4\x90\x80\x80", u16("toolong"), "", "99999999999.00", "2020-01-01 10:00:60", None),
    ("r7", "+0000000000008", "émoji😀".encode(), None, "A", "5.", "0000-01-01 00:00:00", "y" * 40000),
]


def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def found(result):
    return sorted(tuple(r) for r in result.collect())


def test_strip_zeros_keeps_every_other_byte(spark):
    d = spark.createDataFrame([("a", b"\x00x\xf6\x00", None), ("b", b"\x00\x00", b"ok")],
                              "rid string, name binary, nat binary")
    cols = [SourceColumn("NAME", "name", "VARCHAR2", strip_zeros=True), SourceColumn("NAT", "nat", "NVARCHAR2")]
    once = L.strip_zeros(d, "rid", cols)
    got = {r.rid: (bytes(r.name), r.nat) for r in once.collect()}
    assert got["a"] == (b"x\xf6", None)
    assert got["b"][0] == b""
    twice = L.strip_zeros(once, "rid", cols)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_conform_types_rejects_the_first_failing_column(spark):
    got = {r.rid: r for r in L.conform_types(df(spark), "rid", COLS).collect()}
    assert got["r1"].reject_reason is None
    assert (got["r1"].id, got["r1"].name, got["r1"].nat, got["r1"].code, got["r1"].bal) == \
        (1, "ok", "ok", "DE", Decimal("1.50"))
    assert got["r1"].born == datetime(2000, 1, 1)
    assert got["r2"].reject_reason == "NAME"        # a NUL byte
    assert got["r3"].reject_reason == "ID"          # letters in a number
    assert got["r4"].reject_reason == "NAME"        # empty id is NULL, then an overlong byte
    assert got["r5"].reject_reason == "NAME"        # a surrogate
    assert got["r6"].reject_reason == "NAME"
    assert got["r7"].reject_reason == "NAME"        # 6 characters > 5
    assert all(v is None for k, v in got["r2"].asDict().items() if k not in ("rid", "reject_reason"))


def test_conform_number_date_and_char_rules(spark):
    cols = COLS[:1] + COLS[3:6]
    rows = [
        ("a", " 12", None, None, None, "C", "1.5", "2000-02-29 23:59:59", None),
        ("b", "-0", None, None, None, "", "-12.34", "-0043-03-15 00:00:00", None),
        ("c", "1", None, None, None, None, "1.234", None, None),
        ("d", "1", None, None, None, None, "12,50", None, None),
        ("e", "1", None, None, None, None, "1e5", None, None),
        ("f", "1", None, None, None, None, "10000000000", None, None),
        ("g", "1", None, None, None, None, None, "2001-02-29 00:00:00", None),
        ("h", "1", None, None, None, None, None, "2020-01-01 10:00:60", None),
        ("i", "1000000000000", None, None, None, None, None, None, None),
        ("j", "1", None, None, None, "ABC", None, None, None),
    ]
    d = spark.createDataFrame([(r[0], r[1], r[5], r[6], r[7]) for r in rows],
                              "rid string, id string, code string, bal string, born string")
    out = L.conform_types(d, "rid", [COLS[0], COLS[3], COLS[4], COLS[5]])
    # Python's datetime has no year before 1, so read the dates as text.
    got = {r.rid: r for r in out.withColumn("born", F.col("born").cast("string")).collect()}
    assert (got["a"].id, got["a"].code, got["a"].bal, got["a"].reject_reason) == (12, "C ", Decimal("1.50"), None)
    assert (got["b"].id, got["b"].code, got["b"].bal) == (0, None, Decimal("-12.34"))
    assert (got["a"].born, got["b"].born) == ("2000-02-29 23:59:59", "-0043-03-15 00:00:00")
    assert {k: got[k].reject_reason for k in "cdefghij"} == {
        "c": "BAL", "d": "BAL", "e": "BAL", "f": "BAL", "g": "BORN", "h": "BORN", "i": "ID", "j": "CODE"}


def test_check_columns(spark):
    got = found(C.check_columns(df(spark), "rid", COLS, max_long=32767))
    assert ("r4", "ID", "not null", None) in got and ("r5", "ID", "not null", None) in got
    assert ("r6", "NAT", "length", 7) in got and ("r7", "NAME", "length", 6) in got
    assert ("r3", "CODE", "length", 3) in got and ("r7", "NOTES", "max_long", 40000) in got
    assert not any(r[0] == "r3" and r[1] == "NAME" for r in got)  # invalid bytes are not measured


def test_keys_foreign_keys_and_checks(spark):
    d = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k long")
    assert found(C.check_keys(d, ["k"])) == sorted([("duplicate", 1, 2), ("null", None, 2)])
    assert found(C.check_keys(d, ["k"], primary=False)) == [("duplicate", 1, 2)]
    child = spark.createDataFrame([(1, 10), (1, 10), (2, None), (3, 30)], "id long, ref long")
    parent = spark.createDataFrame([(10,)], "pk long")
    assert found(C.check_foreign_keys(child, parent, ["ref"], ["pk"], ["id", "ref"])) == [(3, 30)]
    rows = spark.createDataFrame([(1, 5, "A"), (2, -1, "A"), (3, None, "b"), (4, None, None)],
                                 "id long, amount int, s string")
    got = found(C.check_conditions(rows, ["id"], {"pos": "amount >= 0", "s_in": "s IN ('A')"}))
    assert got == [(2, "pos"), (3, "s_in")]


def test_number_without_precision_keeps_every_digit(spark):
    col = [SourceColumn("N", "n", "NUMBER")]
    d = spark.createDataFrame([("a", "12.5"), ("b", "-3"), ("c", "0.12345678901"), ("d", "1e3")], "rid string, n string")
    got = {r.rid: (r.n, r.reject_reason) for r in L.conform_types(d, "rid", col).collect()}
    assert got["a"] == (Decimal("12.5"), None) and got["b"] == (Decimal("-3"), None)
    assert got["c"] == (None, "N") and got["d"] == (None, "N")


def test_number_with_negative_scale_takes_whole_multiples_only(spark):
    col = [SourceColumn("N", "n", "NUMBER", precision=3, scale=-2)]
    d = spark.createDataFrame([("a", "12300"), ("b", "12345"), ("c", "123400")], "rid string, n string")
    got = {r.rid: (r.n, r.reject_reason) for r in L.conform_types(d, "rid", col).collect()}
    assert got == {"a": (Decimal("12300"), None), "b": (None, "N"), "c": (None, "N")}


def test_a_missing_export_is_logged_and_the_others_load(spark, scratch_dir):
    from tidemark.plans.load import load_tables
    from tidemark.sources.layout import SourceTable

    spark.range(3).write.parquet(f"{scratch_dir}/rooms.parquet")
    plan = [SourceTable("CRM", "GONE", "gone", None), SourceTable("CRM", "ROOMS", "rooms", None)]
    log = {r.object_name: (r.failed, r.rows_loaded) for r in load_tables(spark, scratch_dir, plan, f"{scratch_dir}/target").collect()}
    assert log == {"gone": (True, None), "rooms": (False, 3)}
    assert spark.read.parquet(f"{scratch_dir}/target/crm/rooms").count() == 3


def test_cost_report_keeps_the_type_of_source_ids(spark):
    from tidemark.plans.estate import cost_report_job

    assert dict(cost_report_job(spark, data_dir("sf0.001")).dtypes)["source_id"] == "bigint"
