"""Continuous catch-up: apply a streamed change log up to the safe watermark.

Each micro-batch applies its changes that are at or before the watermark,
together with changes held back by earlier batches that the watermark has
now passed; later changes are held back in turn.  Applied changes are kept
as a settled state per key (the deciding insert/delete and the last row,
with their positions in the log order).  Merging settled states does not
depend on the order or grouping of the changes, so the published table is
the same however the stream is cut into batches.

Per batch the state, the held-back rows and the target are written as new
versions (only their touched buckets, for a bucketed table), then one
manifest records them with the batch id and the new start.  A batch replayed after a restart finds its id already published
and is skipped, so changes are neither lost nor applied twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.functions.instants import instant
from tidemark.operators import replicate as R
from tidemark.plans.store import BUCKETS, PART_SEP, Manifest, ReplicaStore


class CatchUpBatch:
    """The ``foreachBatch`` function of a continuous catch-up of one table.

    With ``buckets`` the settled state and the target are kept in key-hash
    buckets, and a batch rewrites only the buckets its changes touch.  The
    merged state of a key decides its row absolutely (alive or not, and
    which row), so it can be applied to the current target rather than to
    the base: a key never inserted or deleted is in the target exactly when
    it is in the base.
    """

    def __init__(self, store: ReplicaStore, name: str, base: DataFrame, keys: Sequence[str],
                 watermark: Callable[[], datetime], first_start: datetime,
                 buckets: int = 0):
        self.store = store
        self.name = name
        self.base = base
        self.keys = list(keys)
        self.columns = base.columns
        self.log_columns = [*R.LOG_META, *self.columns]
        self.watermark = watermark
        self.first_start = first_start
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = self.store.latest()
        # Batch ids count within one stream; one with a new checkpoint starts again from 0.
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
        if current is not None and current.batch_id >= batch_id and current.state.get("stream", stream) == stream:
            return
        start = current.window_end if current else self.first_start
        end = max(self.watermark(), start)
        candidates = batch.select(*self.log_columns)
        if current is not None and "held" in current.state:
            candidates = candidates.unionByName(spark.read.parquet(current.state["held"]))
        t = F.col("change_time")
        ready = candidates.filter((t > instant(self.first_start))
                                  & (t <= instant(end)))
        later = candidates.filter(t > instant(end))

        payload = [c for c in self.columns if c not in self.keys]
        version = (current.version + 1) if current else 1
        held_path = self.store.new_path("held", self.name, version)
        later.write.parquet(held_path)
        settled = R.settle_changes(ready, self.keys, payload)
        if self.buckets:
            manifest = self._bucketed(spark, current, settled, version, start, end, held_path, batch_id)
        else:
            manifest = self._whole(spark, current, settled, version, start, end, held_path, batch_id)
        manifest.state["stream"] = stream
        self.store.publish(manifest)

    def _whole(self, spark, current, settled, version, start, end, held_path, batch_id) -> Manifest:
        if current is not None and "settled" in current.state:
            settled = R.merge_settled(spark.read.parquet(current.state["settled"]), settled, self.keys)
        settled_path = self.store.new_path("state", self.name, version)
        settled.write.parquet(settled_path)
        target_path = self.store.new_path("tables", self.name, version)
        state = spark.read.parquet(settled_path)
        R.apply_settled(self.base, state, self.keys, self.columns) \
            .write.parquet(target_path)
        tables = dict(current.tables) if current else {}
        tables[self.name] = target_path
        return Manifest(version, start, end, tables, {"settled": settled_path, "held": held_path}, batch_id)

    def _bucketed(self, spark, current, settled, version, start, end, held_path, batch_id) -> Manifest:
        buckets = current.bucket_count(self.name, self.buckets) if current else self.buckets
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(buckets)).cast("int")
        state_name = f"{self.name}{STATE_SUFFIX}"
        new_path = self.store.new_path("batch", self.name, version)
        settled.write.parquet(new_path)
        fresh = spark.read.parquet(new_path)
        first = current is None or self.name not in current.schemas
        touched = set(range(buckets)) if first else \
            {r[0] for r in fresh.select(bucket.alias("b")).distinct().collect()}
        merged = fresh
        if not first and touched:
            merged = R.merge_settled(self.store.read(state_name, current, touched), fresh, self.keys)
        state_path = self.store.new_path("state", self.name, version)
        merged.withColumn("_bucket", bucket).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(state_path)
        state = spark.read.parquet(state_path).drop("_bucket")
        target = self.base if first else self.store.read(self.name, current, touched)
        target_path = self.store.new_path("tables", self.name, version)
        (R.apply_settled(target, state, self.keys, self.columns)
         .withColumn("_bucket", bucket).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(target_path))

        parts = dict(current.parts) if current else {}
        schemas = dict(current.schemas) if current else {}
        for name, path, schema in ((state_name, state_path, merged.schema),
                                   (self.name, target_path, self.base.schema)):
            written = bucket_folders(spark, path, schema)
            parts = {k: v for k, v in parts.items()
                     if not (k.startswith(name + PART_SEP) and int(k[len(name) + 1:]) in touched)}
            parts.update({f"{name}{PART_SEP}{b}": f"{path}/_bucket={b}" for b in written})
            schemas[name] = schema.json()
        tables = dict(current.tables) if current else {}
        return Manifest(version, start, end, tables, {"held": held_path, BUCKETS + self.name: str(buckets)}, batch_id, parts=parts, schemas=schemas)


# Name suffix of the settled state kept beside a bucketed table in the manifest.
STATE_SUFFIX = "@settled"


def bucket_folders(spark, path: str, schema: StructType) -> set[int]:
    """Buckets that a ``partitionBy("_bucket")`` write left files in."""
    with_bucket = StructType([*schema.fields, StructField("_bucket", IntegerType())])
    return {int(f.split("_bucket=")[1].split("/")[0])
            for f in spark.read.schema(with_bucket).parquet(path).inputFiles() if "_bucket=" in f}


def start_catch_up(log_stream: DataFrame, store: ReplicaStore, name: str, base: DataFrame,
                   keys: Sequence[str], watermark: Callable[[], datetime], first_start: datetime,
                   checkpoint: str, available_now: bool = True, buckets: int = 0) -> StreamingQuery:
    """Start the continuous catch-up of ``base`` from ``log_stream``."""
    writer = log_stream.writeStream.foreachBatch(
        CatchUpBatch(store, name, base, keys, watermark, first_start, buckets=buckets)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
