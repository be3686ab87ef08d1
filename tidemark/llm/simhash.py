"""Group documents whose SimHash fingerprints differ in a few bits.

Distances to fixed reference fingerprints (pivots) tell unlike fingerprints apart: by the
triangle inequality, two fingerprints within ``BITS`` bits are about equally far from every
pivot.  A table of these distances discards most pairs by their largest difference, and only
the survivors are compared bit by bit.

Pairs come from groups that share half of the bits.  With the bits in four blocks, two
differing bits leave two blocks alike, so every pair meets in one of the six groups that a
fingerprint belongs to.  Equal fingerprints are one, so a group holds distinct ones only.
Variants of one page can still crowd a group.  Members of crowded groups are linked
through the fingerprints one bit away from them instead: two are within two bits if and only
if they share such a neighbour, and no neighbour has more than 65 of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import components
from tidemark.session import shared_root
from tidemark.sources.files import read_table

#: Fingerprints are linked if at most this many bits differ; the blocks and neighbours rely on it.
BITS = 2
#: Groups beyond this size count as crowded.
CROWD = 2048
SEED = 42
_BLOCKS = [0xFFFF << at for at in (0, 16, 32, 48)]
_MASKS = [a | b for a, b in combinations(_BLOCKS, 2)]
_PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 64, 24, np.uint64, endpoint=False)
_HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, k: int = 3) -> int:
    """The majority of each bit over the XXH64 hashes of a text's ``k``-word shingles.

    Repeated shingles count each time.  Fewer words are one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()  # of bytes: only A-Z, and only ASCII white space
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[k - 1 :] if len(words) >= k else ends[-1:]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(last), _HASHES_AT_ONCE):
        part = last[i : i + _HASHES_AT_ONCE].tolist()
        hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[i : i + len(part)].tolist(), part)), ">u8", len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, bits`` of every row; a NULL text counts as empty."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_buffer() and t.as_buffer().to_pybytes()) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(prints, f"doc_id {kind}, bits long")


def linked_groups(key: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """For each fingerprint the place of the first one that links lead to, within runs of equal ``key``."""
    table = np.bitwise_count(bits[:, None] ^ _PIVOTS).astype(np.int8)
    root = np.arange(len(bits))
    left = np.flatnonzero(key[1:] == key[:-1])
    step = 1
    while len(left):
        close = left[(np.abs(table[left] - table[left + step]) <= BITS).all(axis=1)]
        close = close[np.bitwise_count(bits[close] ^ bits[close + step]) <= BITS]
        root = _joined(root, close, close + step)
        step += 1
        left = left[left + step < len(key)]
        left = left[key[left] == key[left + step]]
    return root


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after linking ``a[i]`` with ``b[i]``; every node points at the least of its component."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def _links(groups: DataFrame) -> DataFrame:
    """``a, b``: as many links between alike fingerprints of a group as connect them."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(n: int) -> pa.RecordBatch:
            root = linked_groups(key[:n], bits[:n])
            own = np.flatnonzero(root != np.arange(n))
            return pa.RecordBatch.from_arrays([pa.array(bits[own].view(np.int64)), pa.array(bits[root[own]].view(np.int64))], names=["a", "b"])

        for batch in batches:
            key = np.concatenate([key, batch.column(0).to_numpy()])
            bits = np.concatenate([bits, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last group may go on
            yield links(whole)
            key, bits = key[whole:], bits[whole:]
        yield links(len(key))

    return groups.repartition("key").sortWithinPartitions("key", "bits").mapInArrow(found, "a long, b long")


def _links_by_neighbour(crowded: DataFrame) -> DataFrame:
    """``a, b``: fingerprints that share a neighbour, each with the least of those that do."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(int(np.uint64(1 << i).astype(np.int64))) for i in range(64)])
    near = crowded.select("bits", F.explode(flips).alias("flip")).select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("near"))
    return near.groupBy("near").agg(F.min("bits").alias("b"), F.collect_list("bits").alias("all")).select(  # 65 at most
        F.explode("all").alias("a"), "b").filter("a <> b")


def near_fingerprints(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``bits, component`` of every distinct fingerprint that is linked with another."""
    distinct = prints.select("bits").distinct().checkpoint()
    masks = F.array(*[F.struct(F.lit(i).alias("n"), F.lit(int(np.uint64(m).astype(np.int64))).alias("mask")) for i, m in enumerate(_MASKS)])
    groups = distinct.select("bits", F.explode(masks).alias("m")).select(F.xxhash64("m.n", F.col("bits").bitwiseAND(F.col("m.mask"))).alias("key"), "bits")
    sizes = groups.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    sized = groups.join(sizes, "key").checkpoint()
    crowded = sized.filter(F.col("size") > crowd).select("bits").distinct()
    links = _links(sized.filter(F.col("size") <= crowd).select("key", "bits")).union(_links_by_neighbour(crowded))
    return components(links).withColumnRenamed("node", "bits")


def group_documents(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in two bits at most; ``component_id`` is the
    smallest ``doc_id`` that links lead to, NULL only if no document there has an id.  Texts without words share fingerprint 0.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs).checkpoint()
    named = prints.groupBy("bits").agg(F.min("doc_id").alias("least")).join(near_fingerprints(prints, crowd), "bits", "left")
    named = named.withColumn("component", F.coalesce("component", "bits"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.join(least, "component").select("bits", "component_id")
    return prints.join(classes, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def group_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of documents with nearly the same one."""
    return group_documents(read_table(spark, tables_dir, "documents"))
