"""Versioned target tables with a manifest per published state.

Parquet has no transaction across tables, so a catch-up writes every table
it changes to a new version folder and then publishes one small manifest
naming the versions, the window it applied and (for streams) the last
micro-batch.  Readers and restarts only trust published manifests, so a
run that stops half-way leaves the previous state intact and repeats the
same window.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST_SCHEMA = (
    "version long, batch_id long, window_start timestamp_ntz, window_end timestamp_ntz, "
    "tables map<string,string>, state map<string,string>, parts map<string,string>, "
    "schemas map<string,string>"
)
# Separates a table name from a bucket number in the ``parts`` map.
PART_SEP = "#"
# Before a table name in ``state``: the number of its buckets, or its conflict report.
BUCKETS, CONFLICTS = "buckets:", "conflicts:"


@dataclass
class Manifest:
    version: int
    window_start: datetime | None
    window_end: datetime | None
    tables: dict[str, str] = field(default_factory=dict)
    state: dict[str, str] = field(default_factory=dict)
    batch_id: int = -1
    # Bucketed tables: "<table>#<bucket>" -> folder holding that bucket's rows,
    # and the table's schema (DDL) for when every bucket is empty.
    parts: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)

    def bucket_count(self, name: str, default: int) -> int:
        """The number of buckets that ``name`` was first published with."""
        return int(self.state.get(BUCKETS + name, default))

    def buckets_of(self, name: str) -> dict[int, str]:
        prefix = name + PART_SEP
        return {int(k[len(prefix):]): v for k, v in self.parts.items() if k.startswith(prefix)}


class ReplicaStore:
    """Target versions and manifests below one folder of the shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: Manifest | None = None

    def latest(self) -> Manifest | None:
        """The newest published manifest.

        A store has one writer; after it has published, its own last manifest
        is the latest, so only the first call after a start reads them all.
        """
        if self._published is not None:
            return self._published
        try:
            df = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/_manifests/*")
        except AnalysisException:
            return None
        rows = df.orderBy(F.desc("version")).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        return Manifest(
            version=r.version,
            window_start=r.window_start,
            window_end=r.window_end,
            tables=dict(r.tables or {}),
            state=dict(r.state or {}),
            batch_id=r.batch_id,
            parts=dict(r.parts or {}),
            schemas=dict(r.schemas or {}),
        )

    def new_path(self, kind: str, name: str, version: int) -> str:
        """A folder no earlier attempt can have used, so a retry never mixes files."""
        return f"{self.root}/{kind}/{name}/v{version:09d}-{uuid.uuid4().hex[:8]}"

    def publish(self, m: Manifest) -> Manifest:
        """Make ``m`` the latest state.

        Every attempt has a folder of its own, and one that stopped half-way
        holds no rows, so it neither counts nor stands in the way of the next.
        """
        row = [(m.version, m.batch_id, m.window_start, m.window_end, m.tables, m.state, m.parts, m.schemas)]
        (
            self.spark.createDataFrame(row, MANIFEST_SCHEMA)
            .coalesce(1)
            .write.parquet(f"{self.root}/_manifests/{m.version:09d}-{uuid.uuid4().hex[:8]}")
        )
        self._published = m
        return m

    def read(self, name: str, manifest: Manifest | None = None, buckets=None) -> DataFrame:
        """The published table (or, for a bucketed table, some of its buckets)."""
        m = manifest or self.latest()
        if m is not None and name in m.tables:
            return self.spark.read.parquet(m.tables[name])
        if m is None or name not in m.schemas:
            raise KeyError(f"table {name} has no published version")
        schema = StructType.fromJson(json.loads(m.schemas[name]))
        folders = m.buckets_of(name)
        paths = [p for b, p in sorted(folders.items()) if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
