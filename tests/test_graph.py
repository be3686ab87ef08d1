"""Load waves, needed tables and grant order against plain searches, on made-up estates and on the exported dictionary."""

import random

import pytest

from conftest import data_dir
from tidemark.operators import graph as G
from tidemark.plans import estate

REFS = "source_id long, schema string, table_name string, to_source_id long, to_schema string, to_table_name string"
GRANTS = "source_id long, schema string, table_name string, privilege string, grantor string, grantee string, grantable boolean"


def expected_waves(tables, refs):
    waves, left = {}, set(tables)
    while ready := {t for t in left if all(b in waves for a, b in refs if a == t)}:
        for t in ready:
            waves[t] = 1 + max((waves[b] for a, b in refs if a == t), default=0)
        left -= ready
    return waves | dict.fromkeys(left)


def expected_needs(tables, refs):
    found = {}
    for source, own in {t[:2] for t in tables}:
        frontier, seen, step = {t for t in tables if t[:2] == (source, own)}, set(), 0
        while frontier:
            seen |= frontier
            found |= {(source, own, *t[1:]): step for t in frontier if t[1] != own}
            step += 1
            frontier = {b for a, b in refs if a in frontier} - seen
    return found


@pytest.mark.parametrize("seed", range(3))
def test_waves_and_needs(spark, seed):
    rng = random.Random(seed)
    tables = [(s, rng.choice("ABC"), f"T{i}") for s in (1, 2) for i in range(20)]
    links = [sorted(rng.sample([t for t in tables if t[0] == s], 2), key=lambda t: t[2]) for s in (1, 2) for _ in range(18)]
    refs = {(b, a) for a, b in links} | ({(links[0][0], links[0][1])} if seed else set())  # with seed 0 there is no cycle
    t = spark.createDataFrame(tables, "source_id long, schema string, table_name string")
    r = spark.createDataFrame([(*a, *b) for a, b in refs], REFS)
    assert {tuple(x[:3]): x.wave for x in G.load_waves(t, r).collect()} == expected_waves(tables, refs)
    assert {tuple(x[:4]): x.steps for x in G.needed_tables(t, r).collect()} == expected_needs(tables, refs)


def test_a_long_chain_of_tables(spark):
    t = spark.createDataFrame([(1, "A", str(i)) for i in range(13)], "source_id long, schema string, table_name string")
    r = spark.createDataFrame([(1, "A", str(i + 1), 1, "A", str(i)) for i in range(12)], REFS)
    assert {x.table_name: x.wave for x in G.load_waves(t, r).collect()} == {str(i): i + 1 for i in range(13)}
    assert G.load_waves(t, r.limit(0)).filter("wave = 1").count() == 13


def test_references_skip_a_table_itself_and_unknown_tables(spark):
    t = spark.createDataFrame([(1, "A", "X"), (1, "B", "X"), (2, "A", "Y")], "source_id long, schema string, table_name string")
    keys = [(1, "A", "X", "A", "X"), (1, "A", "X", "B", "X"), (1, "A", "X", "B", "X"), (1, "A", "X", "A", "Y"), (1, "C", "X", "B", "X")]
    fks = spark.createDataFrame(keys, "source_id long, schema string, table_name string, remote_schema string, remote_table string")
    assert [tuple(r[c] for c in ("schema", "table_name", "to_schema", "to_table_name")) for r in G.references(t, fks).collect()] == [("A", "X", "B", "X")]


def test_regrant_order(spark):
    grants = [("A", "T", "SELECT", "A", "U", True, 1), ("A", "T", "SELECT", "U", "V", True, 2), ("A", "T", "SELECT", "V", "W", False, 3),
              ("A", "T", "SELECT", "W", "X", True, None),  # W may not pass it on
              ("A", "T", "SELECT", "X", "Y", True, None), ("A", "T", "SELECT", "Y", "X", True, None),  # these rest on each other
              ("A", "T", "UPDATE", "U", "V", True, None),  # U was granted another privilege
              ("A", "T", "SELECT", "V", "U", True, 3), ("B", "T", "SELECT", "PUBLIC", "U", True, None), ("A", "T", "SELECT", "A", "V", False, 1)]
    df = spark.createDataFrame([(1, *g[:-1]) for g in grants], GRANTS)
    assert {tuple(r[1:7]): r.step for r in G.regrant_order(df).collect()} == {g[:-1]: g[-1] for g in grants}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_estate(spark, folder):
    tables, refs = estate._references(spark, data_dir(folder))
    tables = {tuple(t) for t in tables.collect()}
    refs = {((r.source_id, r.schema, r.table_name), (r.to_source_id, r.to_schema, r.to_table_name)) for r in refs.collect()}
    waves = estate.load_waves_job(spark, data_dir(folder)).collect()
    assert len(waves) == len(tables) and {tuple(x[:3]): x.wave for x in waves} == expected_waves(tables, refs)
    assert {tuple(x[:4]): x.steps for x in estate.needed_tables_job(spark, data_dir(folder)).collect()} == expected_needs(tables, refs)
    grants = estate.regrant_order_job(spark, data_dir(folder)).collect()
    assert all((g.step == 1) == (g.grantor == g.schema) for g in grants)
