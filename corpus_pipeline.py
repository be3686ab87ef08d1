"""From raw documents to packed training sequences, stage by stage.

Every stage works on all documents that the one before kept.  Its result is
written as Parquet in the cluster's shared folder and read again, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, identifiers, near_duplicates, packing, quality
from tidemark.session import new_run_dir
from tidemark.sources.files import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose lines look good; a quarter of the labels stays out of training, to measure it."""
    labels = read_table(spark, tables_dir, "labels")
    return quality.keep_good(docs, labels.filter(quality.fold(F.col("doc_id"), 4) != 2))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of evaluation benchmarks."""
    return decontaminate.decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def redact_identifiers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal identifiers replaced by their kind."""
    return identifiers.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("identifiers", redact_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``tables_dir``."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
