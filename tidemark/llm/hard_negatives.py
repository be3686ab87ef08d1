"""Mine hard negatives: for an anchor and one of its nearest neighbours with the same label, the
rows with other labels that score nearly as high.

Scores are inner products of vectors scaled to integers, and they are exact.  Matrices of
residues modulo a few small primes are multiplied in 32-bit floats, where the sums stay whole
numbers, and the Chinese remainder theorem gives the signed score back.  So matrix products
run at full speed without rounding.

All anchors meet all rows, tile by tile: Spark deals anchors and rows to a grid whose tiles
hold a bounded number of bytes.  A tile keeps only its best few rows for each request, and a
window over those of all tiles selects the final ones.  The work is that of all anchors times all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_root

#: Residues of up to 510 either way: 64 products of two add up to less than 2**24, whole in a 32-bit float.
_PRIMES = 1021, 1019, 1013, 1009, 997, 991, 983
_TERMS = 64
#: Longer vectors, by squared length, could have scores beyond 64 bits.
LONGEST = 2.0**61
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 256, 1024


def primes_for(bound: float) -> tuple[int, ...]:
    """The primes whose residues tell all whole numbers up to ``bound`` either way apart."""
    return next(_PRIMES[:n] for n in range(1, len(_PRIMES) + 1) if prod(_PRIMES[:n]) > 4 * bound)


def _reduce(x: np.ndarray, p: int) -> None:
    """Takes ``x`` modulo ``p``, nearest to 0, in place."""
    whole = x * x.dtype.type(1 / p)
    np.rint(whole, out=whole)
    whole *= p
    x -= whole


def _residues(x: np.ndarray, p: int) -> np.ndarray:
    found = x.astype(np.float32 if x.dtype.itemsize < 4 else np.float64)
    _reduce(found, p)
    return found.astype(np.float32, copy=False)


def exact_scores(a: np.ndarray, b: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """The inner products of the rows of two integer matrices, of at most the size that ``primes`` are for."""
    digits: list[np.ndarray] = []
    for n, p in enumerate(primes):
        left, right = _residues(a, p), _residues(b, p).T
        rest = left[:, :_TERMS] @ right[:_TERMS]
        _reduce(rest, p)
        for i in range(_TERMS, a.shape[1], _TERMS):
            more = left[:, i : i + _TERMS] @ right[i : i + _TERMS]
            _reduce(more, p)
            rest += more
            _reduce(rest, p)
        for q, digit in zip(primes[:n], digits):  # mixed radix: take the known digits away
            inverse = pow(q, -1, p)
            rest -= digit
            rest *= inverse - p if 2 * inverse > p else inverse
            _reduce(rest, p)
        digits.append(rest)
    total = digits.pop()
    if prod(primes) >= 1 << 24:  # beyond whole numbers of 32-bit floats
        total = total.astype(np.int64)
    for p in primes[-2::-1]:
        total *= p
        total += digits.pop().astype(total.dtype, copy=False)
    return total


def percentage(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of whole numbers, rounded down, without overflow."""
    return score // 100 * percent + score % 100 * percent // 100


def best_rows(anchors: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, above: np.ndarray, upto: np.ndarray,
              k: int, primes: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    """The first ``k`` rows for each request, as anchor's place, request's place, score and row's id.

    Anchor ``i`` makes a request for each column of ``above`` and ``upto``: scores above the one
    and up to the other.  Higher scores come first, then smaller ``ids``, which must ascend.
    The anchor's ``own`` id never counts.
    """
    kept: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
    for first in range(0, len(anchors), _ANCHORS_AT_ONCE):
        block = slice(first, first + _ANCHORS_AT_ONCE)
        high, start, size = upto[block], 0, 64
        low = above[block].copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, ids.dtype))] * low.shape[1]
        while start < len(rows):
            scores = exact_scores(anchors[block], rows[start : start + size], primes)
            for j in range(low.shape[1]):
                fits = (scores > low[:, j, None].astype(scores.dtype)) & (scores <= high[:, j, None].astype(scores.dtype))
                at, row = np.divmod(np.flatnonzero(fits), fits.shape[1])
                other = ids[start + row] != own[first + at]
                at, row = at[other], row[other]
                if not len(at):
                    continue
                found = [np.concatenate(c) for c in zip(best[j], (at, scores[at, row].astype(np.int64), ids[start + row]))]
                order = np.lexsort((found[2], -found[1], found[0]))
                at, score, row_id = (c[order] for c in found)
                place = np.arange(len(at)) - np.searchsorted(at, at)
                full = place == k - 1
                low[at[full], j] = score[full]
                best[j] = tuple(c[place < k] for c in (at, score, row_id))
            start, size = start + size, min(2 * size, _ROWS_AT_ONCE)  # small blocks first: they raise the bar for the others
        kept += [(first + at, np.full(len(at), j), score, row_id) for j, (at, score, row_id) in enumerate(best)]
    return tuple(np.concatenate(c) for c in zip(*kept))


def _matrix(column: pa.ChunkedArray, width: np.dtype, dimension: int) -> np.ndarray:
    column = column.combine_chunks().cast(pa.large_binary())
    data = np.frombuffer(column.buffers()[2] or b"", width)
    return data[: len(column) * dimension].reshape(len(column), dimension)


def _scaled(vectors: DataFrame, anchor: Column, factor: int) -> DataFrame:
    """``vec_id, label, anchor, vector, dimension, largest, length`` of the rows that take part, components as 32-bit integers."""
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = np.diff(column.offsets.to_numpy())
            values = np.floor(factor * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            ends = np.concatenate([[0], np.cumsum(sizes)])
            with np.errstate(over="ignore", invalid="ignore"):
                lengths = [float(np.dot(v, v)) for v in map(values.__getitem__, map(slice, ends[:-1], ends[1:]))]
            fits = np.flatnonzero(np.array(lengths) <= LONGEST)  # False for NaN
            kept = batch.take(pa.array(fits))
            parts = [values[ends[i] : ends[i + 1]].astype("<i4") for i in fits]
            yield pa.RecordBatch.from_arrays(
                [*kept.columns[:3], pa.array([p.tobytes() for p in parts], pa.binary()), pa.array(sizes[fits], pa.int64()),
                 pa.array([int(np.abs(p.astype(np.int64)).max(initial=0)) for p in parts], pa.int64()), pa.array(np.array(lengths)[fits], pa.float64())],
                names=["vec_id", "label", "anchor", "vector", "dimension", "largest", "length"])

    kind = dict(vectors.dtypes)
    rows = vectors.select("vec_id", "label", F.coalesce(anchor, F.lit(False)).alias("anchor"), "embedding").dropna()
    return rows.mapInArrow(scaled, f"vec_id {kind['vec_id']}, label {kind['label']}, anchor boolean, vector binary, dimension long, largest long, length double")


def _fitted(rows: DataFrame, width: np.dtype, dimension: int) -> DataFrame:
    """``rows`` with vectors of one dimension, in integers of ``width``."""
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(v, "<i4").astype(width) for v in batch.column("vector").to_pylist()]
            full = pa.array([np.pad(v, (0, dimension - len(v))).tobytes() for v in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], full], names=batch.schema.names)

    rows = rows.select("vec_id", "label", "anchor", "vector")
    return rows.mapInArrow(fitted, rows.schema)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
                   factor: int = 256, tile_bytes: int = 64 << 20) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``anchor`` is true for.

    ``vectors`` has ``vec_id, embedding, label``.  Each component is multiplied by ``factor`` and rounded
    down.  An anchor's positives are the ``positives`` best-scoring other rows with its label.  For each of them the first
    ``negatives`` rows of other labels follow that score from ``lowest`` to ``highest`` percent of it; ties go by smaller id.

    Rows with a NULL id or label, or a vector that is NULL, holds a NULL or infinite component or is too long
    for 64-bit scores, take no part.  A shorter vector counts as filled up with zeros.  A repeated
    anchor is one anchor; other repeated rows count each.  ``tile_bytes`` bounds each side of a tile.
    """
    shared_root(vectors.sparkSession)
    rows = _scaled(vectors, anchor, factor).checkpoint()
    facts = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max("dimension"), F.max("largest"), F.max("length")).first()
    n, n_anchors, dimension, largest, length = (x or 0 for x in facts)
    dimension = max(dimension, 1)
    width = np.min_scalar_type(-largest - 1)
    primes, bound = primes_for(length), int(length) + 1
    rows = _fitted(rows, width, dimension).checkpoint()
    anchors = rows.filter("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select(
        F.col("vec_id").alias("anchor_id"), F.col("r.label").alias("label"), F.col("r.vector").alias("vector")).checkpoint()

    size = dimension * width.itemsize
    across = 1 + n_anchors * size // tile_bytes
    # more tiles for more tasks, as long as copies of anchors don't outweigh the rows
    down = max(1 + n * size // tile_bytes, min(n // max(n_anchors, 1), n * n_anchors >> 24))
    spread = lambda parts, name: F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)
    dealt = lambda parts, name, *columns: F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int").alias(name)
    row_tiles = rows.select("vec_id", "label", "vector", dealt(down, "down", "vec_id", "label", "vector"), spread(across, "across")).groupBy("across", "down")

    def met(requests: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The best rows in each tile for each request; ``wanted`` holds the scores that an anchor's requests refer to."""
        def tile(left: pa.Table, right: pa.Table) -> pa.Table:
            right = right.sort_by("vec_id")
            a, b = _matrix(left["vector"], width, dimension), _matrix(right["vector"], width, dimension)
            own, ids = left["anchor_id"].to_numpy(), right["vec_id"].to_numpy()
            labels, codes = np.unique(np.concatenate([left["label"].to_numpy(), right["label"].to_numpy()]), return_inverse=True)
            wanted = left["wanted"].to_pylist()
            parts = [(np.zeros(0, np.int64),) * 4]
            for label in np.unique(codes[: len(a)]):
                mine = np.flatnonzero(codes[: len(a)] == label)
                other = (codes[len(a) :] == label) == same_label
                most = max(len(wanted[i]) for i in mine)
                above, upto = np.full((len(mine), most), bound), np.full((len(mine), most), -bound)  # asks for nothing
                for i, m in enumerate(mine):
                    scores = np.array(wanted[m], np.int64)
                    above[i, : len(scores)] = -bound if same_label else -percentage(-scores, lowest) - 1
                    upto[i, : len(scores)] = bound if same_label else percentage(scores, highest)
                at, *found = best_rows(a[mine], own[mine], b[other], ids[other], above, upto, k, primes)
                parts.append((mine[at], *found))
            at, request, score, row = map(np.concatenate, zip(*parts))
            return pa.table({"anchor_id": pa.array(own[at]), "request": pa.array(request), "score": pa.array(score), "row_id": pa.array(row, pa.from_numpy_dtype(ids.dtype))})

        kind = dict(vectors.dtypes)["vec_id"]
        found = requests.select("anchor_id", "label", "vector", "wanted", dealt(across, "across", "anchor_id"), spread(down, "down")).groupBy("across", "down").cogroup(
            row_tiles).applyInArrow(tile, f"anchor_id {kind}, request long, score long, row_id {kind}")
        order = Window.partitionBy("anchor_id", "request").orderBy(F.desc("score"), "row_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    near = met(anchors.withColumn("wanted", F.array(F.lit(0).cast("long"))), True, positives).checkpoint()
    chosen = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("near"))
    requests = anchors.join(chosen, "anchor_id").withColumn("wanted", F.col("near.score"))
    found = met(requests, False, negatives)
    pairs = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("request"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "request"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
