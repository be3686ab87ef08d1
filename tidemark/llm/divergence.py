"""Audit how much the sources of a corpus differ in their words, language by language.

Texts are indexed in one pass.  A task counts the terms of its documents in memory.  Once the
counts fill their share, it passes them on as a run sorted by term and begins anew.
Spark deals the runs to shards by a hash of the term and merges them in order,
and each shard adds up its terms as they stream by.

Two sources are compared over all kept terms, though most occur in few sources.  For a term
that a source lacks, its share is one constant, so a pair's sum starts from the constants and
is corrected only for terms that one of the two has.  These corrections are added up within a shard, which passes
on one number for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import blocks, byte_class, word_bounds
from tidemark.session import shared_root
from tidemark.sources.files import read_table

#: Shares are counted in billionths.
UNIT = 1_000_000_000
_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BLOCK_BYTES = 4 << 20
_RUN_BYTES = 32 << 20
#: A shard compares so many sources with so many others at a time.
_SOURCES = 512
_KEY = ["lang", "term", "source"]


def _block_counts(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """``lang, term, source, n, docs`` of the texts of a batch: occurrences, and documents that have the term.
    Each source also has a row without a term."""
    groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
    names = pa.table({"lang": batch.column("lang"), "source": batch.column("source")}).group_by(["lang", "source"]).aggregate([])
    code = {(g["lang"], g["source"]): i for i, g in enumerate(names.to_pylist())}
    group = np.fromiter((code[g["lang"], g["source"]] for g in groups.to_pylist()), np.int64, len(batch))
    zeros = np.zeros(len(names), np.int64)
    yield names.append_column("term", pa.array([""] * len(names))).append_column("n", pa.array(zeros)).append_column("docs", pa.array(zeros)).select([*_KEY, "n", "docs"])
    for rows, data, bounds in blocks(batch.column("text"), _BLOCK_BYTES):
        start, end = word_bounds(data, bounds, _LETTER)
        if not len(start):
            continue
        letters = np.ascontiguousarray(_LOWER[data[_LETTER[data]]])
        offsets = np.concatenate([[0], np.cumsum(end - start)])
        terms = pa.Array.from_buffers(pa.large_utf8(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(start, bounds)))
        in_text, n = np.unique(owner * len(terms.dictionary) + terms.indices.to_numpy(), return_counts=True)
        owner, term = np.divmod(in_text, len(terms.dictionary))
        code, at = np.unique(group[rows][owner] * len(terms.dictionary) + term, return_inverse=True)
        owner, term = np.divmod(code, len(terms.dictionary))
        total = np.zeros(len(code), np.int64)
        np.add.at(total, at, n)
        own = names.take(pa.array(owner))
        yield pa.table({"lang": own["lang"], "term": terms.dictionary.take(pa.array(term)).cast(pa.string()), "source": own["source"],
                        "n": total, "docs": np.bincount(at, minlength=len(code))})


def _sorted_sums(parts: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(parts).group_by(_KEY, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return found.rename_columns([*_KEY, "n", "docs"]).sort_by([(c, "ascending") for c in _KEY])


def term_counts(docs: DataFrame, run_bytes: int = _RUN_BYTES) -> DataFrame:
    """``lang, term, source, n, docs``, one row for each source and term, and one with the empty term for each source.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case.  ``run_bytes`` bounds the counts in memory.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for counts in _block_counts(batch):
                held.append(counts)
                if sum(t.nbytes for t in held) > run_bytes:
                    held = [_sorted_sums(held)]
                    if held[0].nbytes > run_bytes // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from _sorted_sums(held).to_batches()

    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    found = docs.select(*text).mapInArrow(runs, "lang string, term string, source string, n long, docs long")
    return found.repartition("lang", "term").groupBy(*_KEY).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n, total, terms):
    """``1 + UNIT * (n + 2) // (total + 2 * terms)`` for columns, exact at any size."""
    return (F.lit(1) + F.expr(f"cast({UNIT} as decimal(10,0)) * cast({n} + 2 as decimal(19,0)) div ({total} + 2 * {terms})")).cast("long")


def difference(p, q):
    """How much two shares differ: the square of the difference over the sum, rounded down.  Takes columns' names."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _differ(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def corrections(term: np.ndarray, source: np.ndarray, p: np.ndarray, absent: np.ndarray, left: slice, right: slice) -> np.ndarray:
    """What the terms of two ranges of sources add to the difference of each pair beyond that of two absent terms.

    Row ``i`` says that source ``source[i]`` has share ``p[i]`` of ``term[i]``; rows are sorted by term.
    ``absent`` has each source's share of a term it lacks.
    """
    total = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    base = _differ(absent[left, None], absent[None, right])
    # as if the other source lacked every term
    for own, other, out, none in ((left, right, total, base), (right, left, total.T, base.T)):
        mine = (source >= own.start) & (source < own.stop)
        pairs, n = np.unique(np.stack([source[mine], p[mine]]), axis=1, return_counts=True)
        steps = max(1, (1 << 20) // max(1, other.stop - other.start))
        for i in range(0, pairs.shape[1], steps):
            s, part, times = pairs[0, i : i + steps], pairs[1, i : i + steps], n[i : i + steps]
            np.add.at(out, s - own.start, times[:, None] * (_differ(part[:, None], absent[None, other]) - none[s - own.start]))
    # put right where both have the term
    for step in range(1, len(term)):
        a = np.flatnonzero(term[step:] == term[:-step])
        if not len(a):
            break
        b = a + step
        for x, y in ((a, b), (b, a)):
            met = (source[x] >= left.start) & (source[x] < left.stop) & (source[y] >= right.start) & (source[y] < right.stop)
            i, j = x[met], y[met]
            u, v = absent[source[i]], absent[source[j]]
            np.add.at(total, (source[i] - left.start, source[j] - right.start), _differ(p[i], p[j]) - _differ(p[i], v) - _differ(u, p[j]) + _differ(u, v))
    return total


def _pair_values(kept: DataFrame, sources: DataFrame, shard_rows: int) -> DataFrame:
    """``lang, source, item, value``: how much each two sources of a language differ over all kept terms."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = sources.select("lang", "source", "terms", "absent", place.alias("place")).withColumn("block", F.expr(f"place div {_SOURCES}")).checkpoint()
    shards = 1 + kept.count() // shard_rows
    sizes = sources.groupBy("lang").agg((F.max("block") + 1).alias("blocks"))
    # each row goes to the pairs of blocks that its source's block takes part in
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tile = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    postings = kept.join(sources.select("lang", "source", "place", "block"), ["lang", "source"]).join(sizes, "lang").select(
        "*", other.alias("other")).select("lang", *tile, F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "term", "place", "p")
    members = sources.join(sizes, "lang").select("*", other.alias("other")).select(
        F.col("lang").alias("lang"), *tile, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "place", "source", "absent", "terms")

    def added(key: tuple, rows: pa.Table, own: pa.Table) -> pa.Table:
        own = own.sort_by("place")
        place, absent, names = own["place"].to_numpy(), own["absent"].to_numpy(), own["source"]
        rows = rows.sort_by("term")
        low, high = key[1].as_py(), key[2].as_py()
        cut = int(np.searchsorted(place, (low + 1) * _SOURCES))
        left, right = slice(0, cut), slice(cut if high > low else 0, len(place))
        term = rows["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        total = corrections(term, np.searchsorted(place, rows["place"].to_numpy()), rows["p"].to_numpy(), absent, left, right)
        if key[3].as_py() == 0:
            total += own["terms"][0].as_py() * _differ(absent[left, None], absent[None, right])
        i, j = (x.ravel() for x in np.indices(total.shape))
        j = j + right.start
        value = total.ravel()
        if high > low:  # no other tile has the other direction
            i, j, value = np.concatenate([i, j]), np.concatenate([j, i]), np.tile(value, 2)
        found = pa.table({"lang": pa.repeat(key[0], len(i)), "source": names.take(pa.array(i)), "item": names.take(pa.array(j)), "value": value})
        return found.filter(pa.array(i != j))

    found = postings.groupBy("lang", "low", "high", "shard").cogroup(members.groupBy("lang", "low", "high", "shard")).applyInArrow(
        added, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 10, top_terms: int = 10, run_bytes: int = _RUN_BYTES, shard_rows: int = 500_000) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``docs``.

    A language keeps the terms that occur in at least ``least_docs`` of its documents.  A source's share of a term is smoothed, so it is never 0.
    Part ``pair`` ranks the other sources of the language by how much their shares differ, summed over all
    kept terms; part ``term`` lists the ``top_terms`` terms that the source uses more than its language does.
    NULL texts, languages and sources count as empty.  A source without kept terms is compared all the same.
    """
    shared_root(docs.sparkSession)
    # all rows of a term are in one shard, so this takes no further shuffle
    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs, run_bytes).withColumn("lang_docs", F.sum("docs").over(of_term)).withColumn("lang_n", F.sum("n").over(of_term)).withColumn(
        "first", F.row_number().over(of_term.orderBy("source")) == 1).filter((F.col("lang_docs") >= least_docs) | (F.col("term") == "")).checkpoint()
    kept = counts.filter("term <> ''")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    sources = sources.withColumn("absent", F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(1)).checkpoint()
    kept = kept.join(sources.drop("absent"), ["lang", "source"]).select(
        "lang", "source", "term", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q")).checkpoint()

    terms = kept.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference("p", "q").alias("value"))
    pairs = _pair_values(kept.select("lang", "source", "term", "p"), sources, shard_rows).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).filter(F.col("rank") <= top_terms))


def audit_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ, and the terms that mark each source."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
