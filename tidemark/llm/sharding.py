"""Cut a corpus into shards that all hold the same mixture of sources.

Rows of each source are shuffled by a seeded hash and ranked.  A row's rank as
a fraction of its source's size places it between 0 and 1.  Each source starts at an offset of its own within
its first step, so that many small sources don't all meet in the middle.  Sorting all rows by that fraction interleaves the sources in proportion.  Equal cuts of this
order give shards with the mixture of the whole.

No window spans a whole source.  Rows are ranked within narrow slices, and
the counts of earlier slices are added, so a source with a third of all rows
is ranked by many tasks.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.files import read_table


def interleave(docs: DataFrame, shards: int = 8, seed: int = 17, key: str = "doc_id", source: str = "source",
               slice_rows: int | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """``key, source, shard, slot`` and the columns ``carried`` for every row of ``docs``.

    Shard sizes differ by one row at most, and slots count from 0 in each
    shard without gaps.  A NULL source counts with the empty one, a NULL key
    is a key like any other, and repeated rows each get a slot.  An empty
    table gives no rows.  Other columns are not read.
    """
    n = docs.count()
    slices = max(1, n // (slice_rows or max(1024, isqrt(n))))  # neither a slice nor their number outgrows a task
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(source), F.lit("")).alias("_source"),
                       *[F.col(c).alias(f"_with_{c}") for c in carried])
    ties = [f"_with_{c}" for c in carried]  # rows that repeat a key keep their places from run to run
    rows = rows.withColumn("_r", F.xxhash64(F.lit(seed), "_key")).withColumn("_slice", F.pmod(F.shiftright("_r", 20), F.lit(slices)))
    ranked = _ranked(rows, ["_source"], "_slice", ["_r", "_key", *ties], "_rank")
    sizes = rows.groupBy("_source").agg(F.count(F.lit(1)).alias("_size"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) / float(1 << 20)
    placed = ranked.join(sizes, "_source").withColumn("_at", (F.col("_rank") + offset) / F.col("_size"))
    placed = placed.withColumn("_slice", F.floor(F.col("_at") * slices))
    order = _ranked(placed, [], "_slice", ["_at", "_source", "_r", "_key", *ties], "_g")
    shard = F.expr(f"_g * {shards} div {max(n, 1)}")
    return order.withColumn("_shard", shard).select(
        F.col("_key").alias(key), F.col("_source").alias(source), F.col("_shard").cast("int").alias("shard"),
        (F.col("_g") - F.expr(f"(_shard * {n} + {shards - 1}) div {shards}")).alias("slot"),
        *[F.col(f"_with_{c}").alias(c) for c in carried])


def _ranked(rows: DataFrame, group: list[str], part: str, order: list[str], out: str) -> DataFrame:
    """``out``: each row's rank from 0 within ``group``, by ``part`` and then ``order``."""
    counts = rows.groupBy(*group, part).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*group, part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*group, part).orderBy(*order)) - 1
    return rows.withColumn(out, own).join(before, [*group, part]).withColumn(out, F.col(out) + F.col("_before")).drop("_before")


def write_shards(docs: DataFrame, placed: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` below ``path``, one folder per shard, rows in slot order."""
    spots = placed.select(F.col(key).alias("_k"), F.col("shard"), F.col("slot"))
    rows = docs.drop("shard", "slot").join(spots, F.col(key).eqNullSafe(F.col("_k"))).drop("_k")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(docs: DataFrame) -> DataFrame:
    """Every row's shard of eight and its place there, with the size and checksum of its text."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    facts = docs.select("doc_id", "source", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave(facts, carried=("size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of eight and its place there, with the size and checksum of its text."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
