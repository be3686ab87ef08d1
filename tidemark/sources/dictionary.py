"""Snapshots of the source databases' data dictionaries.

One snapshot covers an estate of databases: every relation carries
``source_id``, and every catalog job groups and joins on it first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.files import read_table, spread

# Dictionary relations and the columns naming their owner and object,
# which must never be NULL in a landed snapshot.
RELATIONS = {
    "dict_tables": ("owner", "table_name"),
    "dict_columns": ("owner", "table_name", "column_name"),
    "dict_constraints": ("owner", "table_name", "constraint_name"),
    "dict_source": ("owner", "name"),
    "dict_segments": ("owner", "segment_name"),
    "dict_partitions": ("table_owner", "table_name", "partition_name"),
    "dict_sequences": ("sequence_owner", "sequence_name"),
}


@dataclass
class Snapshot:
    tables: DataFrame
    columns: DataFrame
    constraints: DataFrame
    source: DataFrame
    segments: DataFrame
    partitions: DataFrame
    sequences: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Snapshot":
        """The dictionary relations as exported below ``tables_dir``."""
        r = {name: read_table(spark, tables_dir, name) for name in RELATIONS}
        return cls(r["dict_tables"], r["dict_columns"], r["dict_constraints"], r["dict_source"],
                   r["dict_segments"], r["dict_partitions"], r["dict_sequences"])

    @classmethod
    def landed(cls, spark: SparkSession, snapshot_dir: str) -> "Snapshot":
        """The relations as landed by ``land_snapshot`` (partitioned by source)."""
        return LandedSnapshot(spark, snapshot_dir)


class LandedSnapshot(Snapshot):
    """A landed snapshot.  A relation has a folder for each source, so it is only listed once it is used."""

    def __init__(self, spark: SparkSession, snapshot_dir: str):
        self._spark, self._dir = spark, snapshot_dir

    def __getattr__(self, name: str) -> DataFrame:
        if f"dict_{name}" not in RELATIONS:
            raise AttributeError(name)
        # folder names carry no type, so the source id is read back as the exports have it
        df = self._spark.read.parquet(f"{self._dir}/dict_{name}").withColumn("source_id", F.col("source_id").cast("long"))
        setattr(self, name, df)
        return df


def land_relation(df: DataFrame, name: str, snapshot_dir: str) -> None:
    """Write one relation partitioned by ``source_id``.

    Only the partitions of the sources present in ``df`` are replaced, so
    re-landing one source leaves the others as they were.  Rows with a NULL
    owner or object name make the landing fail before anything is written.
    A source's rows lie together, so it gets one file or few, and all cores write.
    """
    names = RELATIONS[name]
    bad = F.lit(False)
    for c in names:
        bad = bad | F.col(c).isNull()
    checked = df.filter(
        F.when(bad, F.raise_error(F.lit(f"{name}: NULL owner or object name"))).otherwise(F.lit(True))
    )
    (spread(checked, "source_id", *names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_id").parquet(f"{snapshot_dir}/{name}"))


def land_relations(spark: SparkSession, tables_dir: str, snapshot_dir: str, parallel: int = 4) -> None:
    """Land every dictionary relation.  They are independent, so they are written by concurrent jobs."""
    def land(name: str) -> None:
        land_relation(read_table(spark, tables_dir, name), name, snapshot_dir)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(land, RELATIONS))


def land_snapshot(spark: SparkSession, tables_dir: str, snapshot_dir: str, parallel: int = 4) -> DataFrame:
    """Land every dictionary relation; returns (relation, source_id, rows) read back."""
    land_relations(spark, tables_dir, snapshot_dir, parallel)

    def counted(name: str) -> DataFrame:
        return spark.read.parquet(f"{snapshot_dir}/{name}").groupBy("source_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("relation"), F.col("source_id").cast("long"), F.col("rows").cast("long"))

    with ThreadPoolExecutor(max_workers=parallel) as pool:  # listing the folders takes a while
        return reduce(DataFrame.unionByName, pool.map(counted, RELATIONS))
