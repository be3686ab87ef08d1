"""Group documents whose sets of word shingles are nearly equal.

Two sets with a Jaccard index of 75% share many tokens (shingles) within the first
part of each, if all sets are sorted by one order, the commonest tokens last.  Tokens fall into fewer
classes than that, so two shared ones are of one class.  The index holds
the pairs of tokens of one class, as single tokens recur by chance in a large corpus and
would chain unlike sets.  It is shuffled once, in ten bytes a pair.

Sets that are much alike share hundreds of keys.  Small indexes of a few keys from each set find most of
them first, and the whole index then only adds links between sets that aren't linked yet.

Copies are one set.  Sets that meet form candidate groups through connected
components, never as listed pairs.  Two filters keep unlike sets from chaining into
large groups: the smaller of two alike sets has their first common token especially
early, and alike sets are of one size class or of neighbouring ones.  So each size
class has groups of its own, with the sets of the class below as guests.  Each group is
verified in tiles of bounded size, and a tile passes on only as many links as connect
its sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.filters import HashFilter
from tidemark.llm.rows import set_aside, with_row
from tidemark.llm.words import PRINTED, Words, words_of
from tidemark.session import shared_root
from tidemark.sources.files import read_table

_CLASS_BITS = 17
#: About as many index entries are compared at a time.
_BUCKET_ENTRIES = 1_500_000
_ENTRY = np.dtype([("key", "V5"), ("node", "<u4"), ("size_class", "u1")])  # the highest bit of the class says early
_TILE_SETS, _TILE_TOKENS = 4096, 1 << 21
#: The small indexes have about as many keys of each set, in at least as many buckets.
_FEW_KEYS, _FEW_BUCKETS = (12, 96), 32
#: Tasks are told the groups of as many sets, in twelve bytes each; links of further ones only repeat.
_KNOWN_SETS = 1 << 21


def shingle_sets(w: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, by text and hash, and where each text's begin.
    A text of fewer than ``k`` words is one shingle."""
    size = np.diff(w.first)
    count = np.where(size < k, np.minimum(size, 1), size - k + 1)
    first = np.concatenate([[0], np.cumsum(count)])
    owner = np.repeat(np.arange(len(size)), count)
    start = w.first[owner] + np.arange(len(owner)) - first[owner]
    hashes = w.spans(start, np.minimum(start + k, w.first[owner + 1]))
    for i in np.flatnonzero(count > 1):
        hashes[first[i] : first[i + 1]].sort()
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(w.first)))


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set; 0 for the empty one."""
    turned = hashes * np.uint64(0x9E3779B97F4A7C15)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(turned ^ (turned >> np.uint64(29)), dtype=np.uint64)])
    return (total[first[1:]] - total[first[:-1]]).view(np.int64)


def size_classes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Classes of set sizes; sets as alike as ``percent`` are at most one class apart."""
    starts = [1]
    while starts[-1] <= sizes.max(initial=0):
        starts.append(starts[-1] * 100 // percent + 1)
    return np.searchsorted(starts, sizes, "right").astype(np.int32)


def _sets(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """``_row, doc_id, n_shingles, set_id, size_class`` of every document."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ids = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for w in words_of(batch.column(2), PRINTED, lower=True):
                hashes, first = shingle_sets(w, k)
                n[w.rows], ids[w.rows] = np.diff(first), _set_ids(hashes, first)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n), pa.array(ids), pa.array(size_classes(n, percent))],
                                             names=["_row", "doc_id", "n_shingles", "set_id", "size_class"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("_row", "doc_id", "text").mapInArrow(sets, f"_row long, doc_id {kind}, n_shingles long, set_id long, size_class int")


def _token_classes(docs: DataFrame, k: int) -> np.ndarray:
    """How many shingles of the corpus fall into each class; a class is the first bits of the hash."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _CLASS_BITS, np.int64)
        for batch in batches:
            for w in words_of(batch.column(0), PRINTED, lower=True):
                total += np.bincount((w.runs(k)[1] >> np.uint64(64 - _CLASS_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["class", "n"])

    found = docs.select("text").mapInArrow(counts, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << _CLASS_BITS, np.int64)
    total[found["class"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def _pair_classes(sizes: np.ndarray) -> np.ndarray:
    """How many classes the tokens of a set fall into: the power of two from an eighth to a quarter of its size."""
    return np.int64(1) << np.maximum(np.frexp(sizes / 4)[1] - 1, 0).astype(np.int64)


def index_keys(hashes: np.ndarray, first: np.ndarray, classes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The set and hash of every index key, and whether it is early in its set.

    Two sets as alike as ``percent`` (50 or more) share a key that is early in the smaller one, unless
    they are equal.  The hashes of each set are sorted."""
    size = np.diff(first)
    owner = np.repeat(np.arange(len(size)), size)
    count = classes[(hashes >> np.uint64(64 - _CLASS_BITS)).astype(np.int64)]
    often = count > 2 * classes.mean() + 50
    rank = often.astype(np.uint64) << np.uint64(63) | np.minimum(count, (1 << 20) - 1).astype(np.uint64) << np.uint64(42) | hashes & np.uint64((1 << 42) - 1)
    place = np.zeros(len(hashes), np.int64)
    for i, j in zip(first[:-1], first[1:]):
        place[i + np.argsort(rank[i:j])] = np.arange(j - i)
    least = -(-size * percent // 100)  # the size of the smallest partner, and what it shares
    slack = size - least
    lead = size - -(-2 * size * percent // (100 + percent))  # tokens that a partner of the same size or more may lack
    own, below = _pair_classes(size), _pair_classes(least)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    # a pair of sets goes by the classes of the smaller one, and shares one token more than there are classes
    for n, used in (own, size > 1), (below, (size > 1) & (below != own)):
        at = np.flatnonzero(used[owner] & (place <= (slack + n)[owner]))
        group = owner[at] << 32 | (hashes[at] & (n - 1).astype(np.uint64)[owner[at]]).astype(np.int64)
        order = np.argsort(group, kind="stable")
        at, group = at[order], group[order]
        early = place[at] <= (lead + n)[owner[at]]
        for step in range(1, len(at)):
            pairs = np.flatnonzero(group[step:] == group[:-step])
            if not len(pairs):
                break
            a, b = at[pairs], at[pairs + step]
            key = (hashes[a] * np.uint64(3) + hashes[b] + n[owner[a]].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            found.append((owner[a], key ^ key >> np.uint64(32), early[pairs] & early[pairs + step]))
    owners, keys, early = (np.concatenate(c) for c in zip(*found))
    return owners, keys, early


def _listed(batch: pa.RecordBatch, rows: HashFilter) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` whose first column, ``_row``, may be in the filter, copied a thousand at a time."""
    for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
        yield part.filter(pa.array(rows.holds(part.column(0).to_numpy().view(np.uint64))))


def few_keys(owner: np.ndarray, key: np.ndarray, few: int) -> np.ndarray:
    """Flags of about ``few`` keys of each set, chosen by their hash so that alike sets choose alike."""
    count = np.bincount(owner)[owner].astype(np.uint64)
    return (key * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)) * count < np.uint64(few << 24)


def _postings(docs: DataFrame, one: HashFilter, k: int, percent: int, classes, buckets: int, few: int | None = None) -> DataFrame:
    """``bucket, entries``: the index in packed entries, those of one key in one bucket; with ``few``, of only so many keys a set.

    ``one`` has a row of each set, so that copies don't pass for sets that share their keys."""
    def packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        bucket, entries = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(bucket, kind="stable")
        used, start = np.unique(bucket[order], return_index=True)
        offsets = (np.append(start, len(order)) * _ENTRY.itemsize).astype(np.int32)
        blobs = pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(offsets), pa.py_buffer(entries[order].tobytes())])
        return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), blobs], names=["bucket", "entries"])

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for part in (part for batch in batches for part in _listed(batch, one)):
            for w in words_of(part.column(1), PRINTED, lower=True):
                hashes, first = shingle_sets(w, k)
                owner, key, early = index_keys(hashes, first, classes.value, percent)
                if few:
                    chosen = few_keys(owner, key, few)
                    owner, key, early = owner[chosen], key[chosen], early[chosen]
                entries = np.empty(len(key), _ENTRY)
                entries["key"] = np.ascontiguousarray(key.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).view("V5").ravel()
                entries["node"] = (_set_ids(hashes, first).view(np.uint64) & np.uint64(0xFFFFFFFF))[owner]
                entries["size_class"] = size_classes(np.diff(first), percent)[owner] | early.astype(np.int32) << 7
                parts.append(((key >> np.uint64(40)).astype(np.int64) % buckets, entries))
                held += len(key)
                if held > 1 << 19:
                    yield packed(parts)
                    parts, held = [], 0
        if held:
            yield packed(parts)

    return docs.select("_row", "text").mapInArrow(postings, "bucket int, entries binary")


def met_nodes(entries: np.ndarray, known: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Nodes that share a key, each with the hub of its key; see ``_by_class``.

    ``known`` has nodes in order and the lower half of the node that stands for each; only links between such groups are new."""
    key = np.zeros((len(entries), 8), np.uint8)
    key[:, :5] = np.ascontiguousarray(entries["key"]).view(np.uint8).reshape(-1, 5)
    key = key.view("<u8").ravel()
    order = np.argsort(key)
    key, entries = key[order], entries[order]
    same = key[1:] == key[:-1]
    shared = np.append(same, False) | np.append(False, same)
    key, node, early = key[shared], entries["node"][shared].astype(np.int64), entries["size_class"][shared] > 127
    native = entries["size_class"][shared].astype(np.int64) & 127
    # a set is native in its own class and a guest in the next
    key, node, early = np.tile(key, 2), np.concatenate([native, native + 1]) << 32 | np.tile(node, 2), np.tile(early, 2)
    guest = np.repeat([False, True], len(native))
    order = np.lexsort((node, ~early, node >> 32, key))
    key, node, early, guest = key[order], node[order], early[order], guest[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (node[1:] >> 32 != node[:-1] >> 32)
    start = np.flatnonzero(new)
    if not len(start):
        return node, node
    group = np.cumsum(new) - 1
    useful = early[start] & np.logical_or.reduceat(~guest, start)
    if known and len(known[0]):
        at = np.minimum(np.searchsorted(known[0], node), len(known[0]) - 1)
        node = np.where(known[0][at] == node, node >> 32 << 32 | known[1][at], node)
    hub = node[start][group]
    met = np.unique(np.stack([node, hub])[:, useful[group] & (node != hub)], axis=1)
    return met[0], met[1]


def _by_class(sets: DataFrame) -> DataFrame:
    """Each set once as ``native`` of its size class and once as a guest of the next, as ``node``.

    A node has the class in its upper half and half of the set's id in its lower one.  Sets that share it are compared too."""
    both = sets.select("*", F.explode(F.array("size_class", F.col("size_class") + 1)).alias("layer"))
    return both.withColumn("native", F.expr("size_class = layer")).withColumn("node", F.expr("shiftleft(bigint(layer), 32) | (set_id & 4294967295)"))


def _candidates(docs: DataFrame, one: HashFilter, k: int, percent: int) -> DataFrame:
    """``node, group``: sets that may be alike share a group in the size class of the larger one."""
    context, counts = docs.sparkSession.sparkContext, _token_classes(docs, k)
    classes = context.broadcast(counts)

    def met(buckets: int, few: int | None, known) -> DataFrame:
        def meet(bucket: pa.Table) -> pa.Table:
            a, b = met_nodes(np.frombuffer(b"".join(bucket["entries"].to_pylist()), _ENTRY), known and known.value)
            return pa.table({"node": a, "hub": b})

        postings = _postings(docs, one, k, percent, classes, buckets, few)
        return postings.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(meet, "node long, hub long")

    buckets, found, known = 1 + int(counts.sum()) // _BUCKET_ENTRIES, None, None
    for few in (*_FEW_KEYS, None):
        links = met(_FEW_BUCKETS + buckets // 8 if few else buckets, few, known)
        found = components(links.union(found) if found else links, "node", "hub").checkpoint()
        if few:
            told = found.limit(_KNOWN_SETS).toPandas().sort_values("node")
            known = context.broadcast((told["node"].to_numpy(np.int64), (told["component"].to_numpy(np.int64) & 0xFFFFFFFF).astype(np.uint32)))
    return found.withColumnRenamed("component", "group")


def _connected(a: np.ndarray, tokens: np.ndarray, first: np.ndarray, native: np.ndarray, side: np.ndarray | None, percent: int) -> Iterator[tuple[int, int]]:
    """Links between alike sets, as many as connect them; guests meet in a group of their own class.
    With ``side``, only sets of unlike sides are compared."""
    _, token = np.unique(tokens, return_inverse=True)
    owner = np.repeat(np.arange(len(a)), np.diff(first))
    order = np.argsort(token, kind="stable")
    held, start = owner[order], np.concatenate([[0], np.cumsum(np.bincount(token))])
    size, root = np.diff(first), np.arange(len(a))
    for i in range(1, len(a)):
        own = token[first[i] : first[i + 1]]
        own = own[start[own + 1] - start[own] > 1]
        if not len(own):
            continue
        common = np.bincount(np.concatenate([held[start[t] : start[t + 1]] for t in own]), minlength=len(a))[:i]
        alike = 100 * common >= percent * (size[:i] + size[i] - common)
        alike &= native[:i] | native[i]
        if side is not None:
            alike &= side[:i] != side[i]
        for j in np.flatnonzero(alike & (root[:i] != root[i])):
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                yield a[i], a[j]


def _links(docs: DataFrame, members: DataFrame, k: int, percent: int) -> DataFrame:
    """``a, b``: alike sets within candidate groups; ``members`` has one row for each set and group."""
    listed = HashFilter.of(members, "_row")

    def of_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _listed(batch, listed)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column("text"), PRINTED, lower=True):
                hashes, first = shingle_sets(w, k)
                rows = batch.slice(w.rows.start, w.rows.stop - w.rows.start)
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in carried], pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))],
                                                 names=[*carried, "tokens"])

    def verified(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks().sort_by("set_id")
        column = tile["tokens"].combine_chunks()
        first = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
        parts = tile["part"].to_numpy()
        pairs = list(_connected(tile["set_id"].to_numpy(), column.flatten().to_numpy(), first, tile["native"].to_numpy(), parts if parts.min() != parts.max() else None, percent))
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    carried = ["set_id", "native", "group", "part", "parts"]
    sets = docs.select("_row", "text").mapInArrow(of_members, "_row long, text string").join(members, "_row").select("text", *carried).mapInArrow(
        tokens, "set_id long, native boolean, group long, part long, parts long, tokens array<long>")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    tiles = sets.select("*", other.alias("other")).select(
        "set_id", "native", "part", "tokens", F.struct("group", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")).alias("tile"))
    return tiles.groupBy("tile").applyInArrow(verified, "a long, b long")


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """``_row, doc_id, n_shingles, component_id, first_row`` for every row of ``docs``.

    Documents are linked if their sets of ``k``-word shingles have a Jaccard index of
    ``percent`` or more; ``component_id`` is the smallest ``doc_id`` that links lead
    to.  A NULL text, or one without words, is linked with nothing.  ``first_row`` is the
    ``_row`` that stands for the group: one with the smallest id, or NULL for a text without words.
    """
    docs = with_row(docs)
    shared_root(docs.sparkSession)
    sets = _sets(docs, k, percent).checkpoint()
    one = sets.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("_row").alias("_row"), F.first("n_shingles").alias("n_shingles"), F.first("size_class").alias("size_class")).checkpoint()
    members = _by_class(one).join(_candidates(docs, HashFilter.of(one, "_row"), k, percent), "node")
    parts = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / _TILE_SETS), F.ceil(F.sum("n_shingles") / _TILE_TOKENS)).cast("long").alias("parts"))
    members = members.join(parts, "group").select(
        "_row", "set_id", "native", "group", "parts", F.pmod(F.xxhash64("set_id"), "parts").alias("part")).checkpoint()
    linked = components(_links(docs, members, k, percent)).select(F.col("node").alias("set_id"), "component")

    named = sets.join(linked, "set_id", "left").withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    least = named.filter("n_shingles > 0").groupBy("component").agg(
        F.min("doc_id").alias("least"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("first_row"))
    return named.join(least, "component", "left").select("_row", "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), "first_row")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, one with the smallest id.

    Rows that repeat an id, or have none, are no exception.  Texts without words all stay.
    """
    docs, back = set_aside(docs, "_row", "_first_row", "_copy")
    found = near_duplicates(docs).groupBy("_row").agg(F.min("first_row").alias("_first_row"), F.count(F.lit(1)).alias("n"))
    found = found.filter("_first_row <> _row or n > 1").drop("n").checkpoint()
    alone, others = HashFilter.of(found, "_row").split(with_row(docs), "_row")
    # rows alike in id and text share a _row
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    rows = others.join(found, "_row", "left").withColumn("_copy", copy).filter("_first_row is null or _first_row = _row and _copy = 1")
    return alone.select(*docs.columns).union(rows.select(*docs.columns)).withColumnsRenamed(back)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")
