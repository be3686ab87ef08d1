"""Order MinHash fingerprints: likeness of texts that respects the order of their words.

A text's k-mers are its runs of ``k`` words, each numbered by how often it
occurred before.  Every component of a fingerprint selects a few k-mers that
are minimal under a random order, puts them back into text order and hashes
the tuple.  Two texts agree in a component only if they share its k-mers in
the same order, so moving passages about lowers the likeness, as it raises the
edit distance; a set-based MinHash would not notice.

All k-mers get one random priority.  Component ``j`` selects those that follow
the ``j``-th mark on the ring of priorities, which takes one sort instead of one
pass for each component and also serves texts with few k-mers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import shuffle_partitions
from tidemark.sources.files import read_table

#: Bits of a packed long that hold a k-mer's place in the text; the others hold its hash.
_PLACE = 28


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _search(length: Column, holds: Callable[[Column], Column]) -> Column:
    """The greatest n up to ``length`` for which ``holds`` is true of 1..n, by halving steps."""
    steps = F.transform(F.sequence(F.ceil(F.log2(length + 1)).cast("int"), F.lit(0)), lambda s: F.pow(F.lit(2), s).cast("int"))
    return F.aggregate(steps, F.lit(0), lambda n, s: F.when((n + s <= length) & holds(n + s), n + s).otherwise(n))


def order_minhash(text: Column | str, k: int = 2, chosen: int = 2, size: int = 64) -> Column:
    """The fingerprint of ``text``: ``size`` integers below 65,536.

    ``chosen`` k-mers make up each component.  Equal texts have equal
    fingerprints.  NULL counts as the empty text; texts without words share one fingerprint.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")
    place = (1 << _PLACE) - 1

    def kmers(w: Column) -> Column:
        # the run of k words that ends at each word; runs at the text's beginning are shorter
        run = lambda x, i: F.xxhash64(x, *[F.get(w, i - F.lit(j)) for j in range(1, k)])
        return F.sort_array(F.transform(w, lambda x, i: run(x, i).bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long"))))

    def numbered(s: Column) -> Column:
        same = lambda x, i, back: F.shiftright(F.get(s, i - back), _PLACE) == F.shiftright(x, _PLACE)
        earlier = lambda x, i: F.when(~F.coalesce(same(x, i, F.lit(1)), F.lit(False)), F.lit(0)).otherwise(
            _search(i, lambda n: same(x, i, n)))
        return F.sort_array(F.transform(s, lambda x, i: F.xxhash64(F.shiftright(x, _PLACE), earlier(x, i))
                                        .bitwiseAND(F.lit(~place)).bitwiseOR(x.bitwiseAND(F.lit(place)))))

    def component(t: Column, mark: Column) -> Column:
        first = _search(F.size(t), lambda n: F.get(t, n - 1) < mark)
        picked = F.transform(F.sequence(F.lit(0), F.lit(chosen - 1)), lambda j: F.get(t, F.pmod(first + j, F.size(t))))
        # turning the bits puts the place in front, so that sorting restores the text's order
        turned = F.sort_array(F.transform(picked, lambda x: F.shiftleft(x, 64 - _PLACE).bitwiseOR(F.shiftrightunsigned(x, _PLACE))))
        return F.xxhash64(F.transform(turned, lambda x: x.bitwiseAND(F.lit((1 << (64 - _PLACE)) - 1)))).bitwiseAND(F.lit(0xFFFF)).cast("int")

    step = (1 << 64) // size
    marks = F.array(*[F.lit(-(1 << 63) + j * step) for j in range(size)])
    none = F.array_repeat(F.lit(0), size)
    return _let(_let(_let(words, kmers), numbered), lambda t: F.when(F.size(t) == 0, none).otherwise(
        F.transform(marks, lambda m: component(t, m))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal components of two fingerprints, from 0 to 1."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / F.size(a)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, four for each component."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 4, "0")), ""))


def _with_next(docs: DataFrame, columns: list[str], chunks: int) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row of the next smaller ``doc_id``.

    Bounds from the ids' own quantiles cut the table into ranges, so rows are
    shuffled once and no window spans the table.  The row on a bound is also
    lent to the range above it, whose last row it follows.
    """
    shares = [i / chunks for i in range(1, chunks)]
    last, cuts = docs.agg(F.max("doc_id"), F.percentile_approx("doc_id", shares or [0.5], max(10_000, 20 * chunks))).first()
    bounds = F.array(*[F.lit(x).cast("long") for x in sorted(set(cuts or []))])
    chunk = _let(bounds, lambda b: _search(F.size(b), lambda n: F.get(b, n - 1) < F.col("doc_id")))
    spot = lambda number, lent: F.struct(number.alias("_chunk"), F.lit(lent).alias("_lent"))
    spots = F.array(spot(F.col("_own"), False), F.when(F.array_contains(bounds, F.col("doc_id")), spot(F.col("_own") + 1, True)),
                    F.when(F.col("doc_id") == F.lit(last), spot(F.lit(0), True)))
    dealt = docs.withColumn("_own", chunk).select("*", F.explode(F.filter(spots, lambda x: x.isNotNull())).alias("_spot"))
    w = Window.partitionBy("_spot._chunk").orderBy("_spot._lent", F.col("doc_id").desc_nulls_last())
    return dealt.select("*", *[F.lead(c).over(w).alias(f"next_{c}") for c in columns]).filter("not _spot._lent").drop("_own", "_spot")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it and the next text, and compare them.

    The next document has the next smaller ``doc_id``; the greatest follows
    the smallest.  The edit replaces the last half of the text by the
    beginning of the next one.  Rows that repeat a ``doc_id`` follow each other,
    and those without one come last.  A NULL text is empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("f", order_minhash(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = _with_next(docs, ["text", "f"], 4 * shuffle_partitions(docs.sparkSession)).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "f", "next_f",
        F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                 F.substring(F.coalesce("next_text", "text"), F.lit(1), half)).alias("edited"))
    both = edited.withColumn("g", order_minhash(F.col("edited")))
    return both.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("f")).alias("fingerprint"), as_text(F.col("g")).alias("edited_fingerprint"),
        likeness(F.col("f"), F.col("g")).alias("near_edited"), likeness(F.col("f"), F.coalesce("next_f", "f")).alias("near_next"))


def fingerprint_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited version and to the next document."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))
