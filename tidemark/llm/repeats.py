"""Remove long word sequences that occur more than once in a corpus.

A window of 35 words is removed wherever it stands if it also starts anywhere
else.  Comparing all windows would shuffle the corpus many times over, so they
are found through a sparse de Bruijn graph:

- Edges are runs of 12 words.  Each window picks the edge with the least hash
  among its own, so equal windows pick equal edges, and neighbouring windows
  mostly share one.  An edge stands for the stretch of windows that picked it.
- An edge met once can hold no repeat.  If all occurrences of a repeated edge lie
  in equal stretches, the path through it does not branch: the stretch is
  compacted into one repeated span without a look at its windows.
- Where stretches differ, the path branches.  The windows there are read at their
  coordinates in the source and compared one by one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.filters import HashFilter
from tidemark.llm.rows import set_aside, with_row
from tidemark.llm.words import PRINTED, Words, words_of
from tidemark.sources.files import read_table

_EDGE = 12


def _stretches(w: Words, window: int) -> tuple[np.ndarray, ...]:
    """For each picked edge: its text, its hash, and the first and one past the last window (in words of the block)."""
    at, edges = w.runs(min(_EDGE, window))
    starts, _ = w.runs(window)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.int64),) * 2
    place = np.searchsorted(at, starts)
    wide = np.lib.stride_tricks.sliding_window_view(edges, window - min(_EDGE, window) + 1)
    picked = np.concatenate([wide[p].argmin(1) + p for p in np.array_split(place, 1 + len(place) // 50_000)])
    new = np.ones(len(starts), bool)
    new[1:] = picked[1:] != picked[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return w.owner()[starts[first]], edges[picked[first]], starts[first], starts[last] + 1


def _edges(docs: DataFrame, window: int, wanted: HashFilter | None = None) -> DataFrame:
    """``edge, around, _row, a, b``: the stretch of windows ``a..b`` that picked the edge, and the hash of its words.
    With ``wanted``, only edges that pass this filter."""
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(1), PRINTED):
                text, edge, a, b = _stretches(w, window)
                if wanted:
                    text, edge, a, b = (x[wanted.holds(edge)] for x in (text, edge, a, b))
                around = w.spans(a, b - 1 + window) if len(a) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edge.view(np.int64)), pa.array(around.view(np.int64)), batch.column(0).take(pa.array(w.rows.start + text)),
                     pa.array(a - w.first[text], pa.int32()), pa.array(b - w.first[text], pa.int32())], names=["edge", "around", "_row", "a", "b"])

    return docs.select("_row", "text").mapInArrow(edges, "edge long, around long, _row long, a int, b int")


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """``edge, hash, _row, a`` of every window in the ``branching`` stretches of each text."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, parts = _listed(batch.column("branching"), "edge", "a", "b")
            for w in words_of(batch.column("text"), PRINTED):
                own = slice(*np.searchsorted(owner, [w.rows.start, w.rows.stop]))
                row, (edge, a, b) = owner[own], (p[own] for p in parts)
                size = b - a
                at = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
                start = at + np.repeat(w.first[row - w.rows.start], size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(edge, size)), pa.array(w.spans(start, start + window).view(np.int64)),
                     batch.column("_row").take(pa.array(np.repeat(row, size))), pa.array(at, pa.int32())], names=["edge", "hash", "_row", "a"])

    return texts.mapInArrow(windows, "edge long, hash long, _row long, a int")


def _listed(column: pa.Array, *fields: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """The row of every struct in a column of lists, in order, and the structs' fields."""
    items = pc.list_flatten(column)
    return pc.list_parent_indices(column).to_numpy(), [items.field(f).to_numpy().astype(np.int64) for f in fields]


def _kept(texts: DataFrame, window: int) -> DataFrame:
    """Apply ``spans`` (runs of repeated windows) to the texts."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, parts = _listed(batch.column("spans"), "a", "b")
            n_words, n_removed, out = [], [], []
            for w in words_of(batch.column("text"), PRINTED):
                own = slice(*np.searchsorted(owner, [w.rows.start, w.rows.stop]))
                first = w.first[owner[own] - w.rows.start]
                n = len(w.start) + 1
                change = np.bincount(first + parts[0][own], minlength=n) - np.bincount(first + parts[1][own] - 1 + window, minlength=n)
                stays = np.cumsum(change)[:-1] == 0
                n_words.append(np.diff(w.first))
                counts = np.concatenate([[0], np.cumsum(stays)])[w.first]
                n_removed.append(n_words[-1] - np.diff(counts))
                out += _joined(w, stays, counts)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed)),
                                              pa.array(out, pa.string())], names=[*names, "n_words", "n_removed", "text"])

    names = [c for c in texts.columns if c not in ("text", "spans", "_row")]
    schema = T.StructType([texts.schema[c] for c in names]).add("n_words", "long").add("n_removed", "long").add("text", "string")
    return texts.mapInArrow(kept, schema)


def _joined(w: Words, stays: np.ndarray, counts: np.ndarray) -> Iterator[str]:
    """The staying words of each text, joined by one space."""
    start, end = w.start[stays], w.end[stays]
    size = end - start + 1  # with the space behind the word
    at = np.concatenate([[0], np.cumsum(size)])
    data = np.append(w.data, np.uint8(0x20))
    take = np.repeat(start - at[:-1], size) + np.arange(at[-1])
    joined = data[take]
    joined[at[1:] - 1] = 0x20
    for a, b in itertools.pairwise(at[counts].tolist()):
        yield joined[a : max(a, b - 1)].tobytes().decode()


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with repeated windows cut out of ``text``, and ``n_words`` and ``n_removed``.

    Words are what white space separates; the kept ones are joined by one space.
    Windows are judged on the input, so every copy goes.  A text shorter than a
    window keeps all its words, a NULL one becomes empty, and rows that repeat a
    text lose it all if it has a window.
    """
    docs, back = set_aside(docs.drop("n_words", "n_removed"), "_row", "branching", "spans")
    docs = with_row(docs)
    repeated = _edges(docs, window).groupBy("edge").agg(F.count(F.lit(1)).alias("n"), (F.min("around") != F.max("around")).alias("branches"))
    repeated = repeated.filter("n > 1").select("edge", "branches").checkpoint()
    met = _edges(docs, window, HashFilter.of(repeated, "edge")).join(repeated, "edge").select("_row", "edge", "a", "b", "branches").checkpoint()

    branching = met.filter("branches").groupBy("_row").agg(F.collect_list(F.struct("edge", "a", "b")).alias("branching"))
    windows = _windows(docs.join(branching, "_row"), window)  # all columns, so that both joins share one shuffle of the texts
    several = windows.groupBy("edge", "hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("edge", "hash")
    verified = windows.join(several, ["edge", "hash"]).select("_row", "a", (F.col("a") + 1).alias("b"))
    spans = met.filter("not branches").select("_row", "a", "b").union(verified).groupBy("_row").agg(F.collect_set(F.struct("a", "b")).alias("spans"))
    return _kept(docs.join(spans, "_row", "left"), window).withColumnsRenamed(back)


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many words repeated passages of 35 words or more took, and a digest of the rest."""
    done = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
