"""Steps of the estate jobs: snapshot landing per source, plan overrides, null-name guard."""

import os
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.sources.dictionary import land_relation, land_snapshot
from tidemark.sources.files import read_table


def test_relanding_one_source_replaces_only_its_partition(spark, scratch_dir):
    tables = data_dir("sf0.001")
    counts = {(r.relation, r.source_id): r.rows for r in land_snapshot(spark, tables, scratch_dir).collect()}
    src = read_table(spark, tables, "dict_tables")
    first = src.agg(F.min("source_id")).first()[0]
    one_row = src.filter(F.col("source_id") == first).limit(1)
    land_relation(one_row, "dict_tables", scratch_dir)
    landed = spark.read.parquet(f"{scratch_dir}/dict_tables").groupBy("source_id").count().collect()
    for r in landed:
        expected = 1 if r.source_id == first else counts[("dict_tables", r.source_id)]
        assert r["count"] == expected


def test_landing_fails_on_a_null_owner(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None, "T")], "source_id long, owner string, table_name string")
    with pytest.raises(PySparkException):
        land_relation(rows, "dict_tables", scratch_dir)


def test_jdbc_hash_predicates_split_a_table_into_disjoint_parts():
    from tidemark.sources.jdbc import hash_predicates

    assert hash_predicates("ID", 3) == ["ORA_HASH(ID, 2) = 0", "ORA_HASH(ID, 2) = 1", "ORA_HASH(ID, 2) = 2"]
    assert hash_predicates("ID", 2, "mod(abs(hash({c})), {n} + 1)")[1] == "mod(abs(hash(ID)), 1 + 1) = 1"


def test_all_cores_land_a_small_relation_in_few_files(spark, scratch_dir):
    rows = spark.range(2000, numPartitions=1).selectExpr("id % 500 as source_id", "'APP' as owner", "concat('T', id) as table_name")
    land_relation(rows, "dict_tables", scratch_dir)
    files = [name for _, _, names in os.walk(f"{scratch_dir}/dict_tables") for name in names if name.startswith("part-")]
    tasks = {name.split("-")[1] for name in files}
    assert len(tasks) >= spark.sparkContext.defaultParallelism
    assert len(files) < 500 + len(tasks)


def test_a_landed_relation_is_read_when_it_is_used(spark, scratch_dir):
    from tidemark.sources.dictionary import Snapshot, land_relation

    land_relation(spark.createDataFrame([(7, "APP", "A"), (8, "APP", "B")], "source_id long, owner string, table_name string"), "dict_tables", scratch_dir)
    landed = Snapshot.landed(spark, scratch_dir)  # the other relations aren't there
    assert {tuple(r) for r in landed.tables.select("source_id", "table_name").collect()} == {(7, "A"), (8, "B")}
