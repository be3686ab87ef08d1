"""Find and remove documents that contain passages of evaluation benchmarks.

An item's windows are its runs of ten words.  This is a set join for full
containment: a document holds a window only if it holds all the window's
shingles, so the rarest shingle alone must be looked up.  Shingle counts over
all documents give that order.  A lookup hit fixes where the window would have
to start; the bounds of the document are checked, and then the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.filters import HashFilter
from tidemark.llm.rows import set_aside, with_row
from tidemark.llm.words import ALNUM, words_of
from tidemark.sources.files import read_table

_SHINGLE = 3


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id`` (as string), ``words``, ``n_words`` and ``shingles`` (hashes in order) of each item's windows."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[int] = []
            found: list[tuple] = []
            for w in words_of(batch.column(1), ALNUM, lower=True):
                for row in range(w.rows.start, w.rows.stop):
                    a, b = w.first[row - w.rows.start : row - w.rows.start + 2]
                    for i in range(a, max(a, b - window) + 1) if b > a else ():
                        j = min(i + window, b)
                        k = min(_SHINGLE, j - i)
                        at = np.arange(i, j - k + 1)
                        rows.append(row)
                        found.append((_lower(w.text(i, j)), j - i, w.spans(at, at + k).view(np.int64)))
            words, sizes, shingles = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(words, pa.string()),
                                              pa.array(sizes, pa.int32()), pa.array(shingles, pa.list_(pa.int64()))],
                                             names=["item_id", "words", "n_words", "shingles"])

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return items.mapInArrow(windows, "item_id string, words string, n_words int, shingles array<long>")


def _lower(text: str) -> str:
    """A-Z in lower case, other letters as they are."""
    return text.encode().lower().decode()


def _shingle_counts(docs: DataFrame, wanted: HashFilter, widths: list[int]) -> DataFrame:
    """``shingle, n``: how often the wanted shingles occur in all documents."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(0), ALNUM, lower=True):
                found = [h[wanted.holds(h)] for h in (w.runs(k)[1] for k in widths)]
                shingles, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n, pa.int64())], names=["shingle", "n"])

    return docs.select("text").mapInArrow(counts, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _lookups(docs: DataFrame, wanted: HashFilter, widths: list[int], window: int) -> DataFrame:
    """``docs`` without their text but with ``n_words`` and ``hits``: the place of each wanted shingle and the words around it."""
    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, hits = np.zeros(len(batch), np.int64), [[] for _ in range(len(batch))]
            for w in words_of(batch.column(2), ALNUM, lower=True):
                n_words[w.rows] = np.diff(w.first)
                owner = w.owner()
                for k in widths:
                    at, h = w.runs(k)
                    kept = wanted.holds(h)
                    for i, shingle in zip(at[kept].tolist(), h[kept].view(np.int64).tolist()):
                        a, b = w.first[owner[i]], w.first[owner[i] + 1]
                        start = max(a, i - window)
                        around = _lower(w.text(start, min(b, i + window)))
                        hits[w.rows.start + owner[i]].append({"shingle": shingle, "at": int(i - a), "begins": int(start - a), "around": around})
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n_words), pa.array(hits, pa.list_(hit))],
                                             names=["_row", "doc_id", "n_words", "hits"])

    hit = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("begins", pa.int64()), ("around", pa.string())])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("_row", "doc_id", "text").mapInArrow(
        lookups, f"_row long, doc_id {kind}, n_words long, hits array<struct<shingle:long,at:long,begins:long,around:string>>")


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``_row, doc_id, n_words, n_hit, items`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of an item's window, and
    ``items`` has the ids of the items with occurring windows, sorted as strings.
    An item shorter than ``window`` is one window; one without words or with a
    NULL text has none.  ``_row`` hashes id and text; rows that repeat both have
    equal results.
    """
    docs = with_row(docs)
    windows = item_windows(benchmark, window)
    texts = windows.groupBy("words", "n_words", "shingles").agg(F.collect_set("item_id").alias("items"))
    shingles = texts.select("words", "n_words", "items", F.posexplode("shingles").alias("offset", "shingle"))
    widths = [r[0] for r in shingles.select(F.least("n_words", F.lit(_SHINGLE))).distinct().collect()]
    if not widths:
        widths = [_SHINGLE]
    counts = _shingle_counts(docs, HashFilter.of(shingles, "shingle"), widths)
    rarest = shingles.join(counts, "shingle", "left").groupBy("words", "n_words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("least"), F.first("items").alias("items"))
    prefix = rarest.filter("least.n > 0").select("words", F.col("n_words").alias("size"), "items", "least.shingle", "least.offset").checkpoint()

    looked = _lookups(docs, HashFilter.of(prefix, "shingle"), widths, window).checkpoint()  # read twice, without the texts
    hits = looked.filter("size(hits) > 0").select("_row", F.col("n_words").alias("_n"), F.inline("hits")).distinct()
    begins = F.col("at") - F.col("offset")
    same = F.array_join(F.slice(F.split("around", " "), (begins - F.col("begins") + 1).cast("int"), F.col("size")), " ") == F.col("words")
    fits = hits.join(prefix, "shingle").filter((begins >= 0) & (begins + F.col("size") <= F.col("_n"))).filter(same)
    found = fits.groupBy("_row").agg(F.array_sort(F.collect_set(F.struct(begins.alias("a"), (begins + F.col("size")).alias("b")))).alias("spans"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return looked.drop("hits").join(found, "_row", "left").select(
        "_row", "doc_id", "n_words", covered(F.col("spans")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def covered(spans: F.Column) -> F.Column:
    """Number of places inside any of the sorted spans ``a..b``; 0 for NULL."""
    step = lambda s, x: F.struct(F.greatest(s["end"], x["b"]).alias("end"),
                                 (s["n"] + F.greatest(x["b"] - F.greatest(s["end"], x["a"]), F.lit(0))).alias("n"))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.coalesce(F.aggregate(spans, zero, step, lambda s: s["n"]), F.lit(0).cast("long"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a window of any benchmark item."""
    docs, back = set_aside(docs, "_row")
    hit = find_benchmark(docs, benchmark).filter("n_hit > 0").select("_row").distinct().checkpoint()
    clean, others = HashFilter.of(hit, "_row").split(with_row(docs), "_row")
    others = others.join(hit, "_row", "left_anti")
    return clean.select(*docs.columns).union(others.select(*docs.columns)).withColumnsRenamed(back)


def find_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words belong to benchmark passages, and of which items."""
    found = find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
