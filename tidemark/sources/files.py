"""Parquet exports: one file or folder per table below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import shuffle_partitions


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the exported table ``name`` below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` in the order of ``columns``, over twice as many tasks as there are cores, or more.

    For writes into many small folders: their cost is in the number of files, so few rows need many tasks too.  A folder
    lies within one task or few, so whole folders move into place at the end."""
    spark = df.sparkSession
    return df.repartitionByRange(max(2 * spark.sparkContext.defaultParallelism, shuffle_partitions(spark)), *columns)
