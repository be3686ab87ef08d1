"""Document quality from a conditional random field over lines.

Each line of a text is good or bad.  A linear chain scores a line by its own
shape and that of the lines before and after it, and scores how states follow
each other.  The forward and backward passes give each line's probability of being good;
their average, weighted by line length, is the document's quality.

Training takes the documents' labels for all their lines and runs on a sample of
bounded size.  Scoring runs on all texts, block by block, with one pass over lines
for all documents of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import PRINTED, Words, byte_class, words_of
from tidemark.sources.files import read_table

_UPPER, _LOWER, _DIGIT = byte_class((0x41, 0x5A)), byte_class((0x61, 0x7A)), byte_class((0x30, 0x39))
_SYMBOL = byte_class((0x21, 0x21), (0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x5B, 0x60), (0x7B, 0x7E))


def line_features(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line with words: its document's index, its bytes in words, and its features with its neighbours'."""
    owner = w.owner()
    if not len(owner):
        return np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 3 * 7 + 1))
    breaks = np.cumsum(w.data == 0x0A)[w.start]
    new = np.ones(len(owner), bool)
    new[1:] = (breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(owner)) - 1
    line = np.cumsum(new) - 1

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags[w.data])])
        return total[w.end[last]] - total[w.start[at]]

    n = (last - at + 1).astype(float)
    size = np.bincount(line, w.end - w.start)
    upper, lower = share(_UPPER), share(_LOWER)
    again = np.zeros(len(owner))
    again[1:] = (w.hashes[1:] == w.hashes[:-1]) & ~new[1:]
    ends = np.isin(w.data[w.end - 1], np.frombuffer(b".,;:?", np.uint8))
    own = np.stack([np.log1p(n) / 4, upper / np.maximum(upper + lower, 1), np.minimum(share(_SYMBOL) / n, 3), share(_DIGIT) / size,
                    np.bincount(line, again) / n, np.minimum(size / n, 30) / 10, np.bincount(line, ends) / n], 1)
    doc = owner[at]
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (doc[1:] == doc[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return doc, size, np.hstack([own, before, after, np.ones((len(own), 1))])


@dataclass
class LineField:
    """Weights of the field: one for each feature in favour of "good", and a score for each pair of states (bad is 0)."""

    features: np.ndarray
    pairs: np.ndarray

    def marginals(self, doc: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected number of each pair of neighbouring states.

        ``doc`` is sorted.  Step ``t`` handles the line ``t`` of every document that has one.
        """
        first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else np.zeros(0, np.int64)
        size = np.diff(np.append(first, len(doc)))
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        score = np.clip(x @ self.features, -30, 30)
        own = np.stack([1 / (1 + np.exp(score)), 1 / (1 + np.exp(-score))], 1)
        step = np.exp(np.clip(self.pairs, -20, 20))
        ahead, back = own.copy(), np.ones_like(own)
        counts = [np.searchsorted(-size, -t, "left") for t in range(size[0] if len(size) else 0)]  # documents with a line t
        for t in range(1, len(counts)):
            i = first[: counts[t]] + t
            ahead[i] = (ahead[i - 1] @ step) * own[i]
            ahead[i] /= ahead[i].sum(1, keepdims=True)
        for t in range(len(counts) - 1, 0, -1):
            i = first[: counts[t]] + t
            back[i - 1] = (own[i] * back[i]) @ step.T
            back[i - 1] /= back[i - 1].sum(1, keepdims=True)
        both = ahead * back
        both /= both.sum(1, keepdims=True)
        later = np.ones(len(doc), bool)
        later[first] = False
        i = np.flatnonzero(later)
        pair = ahead[i - 1][:, :, None] * step * (own[i] * back[i])[:, None, :]
        return both[:, 1], (pair / pair.sum((1, 2), keepdims=True)).sum(0)


def fit(doc: np.ndarray, x: np.ndarray, good: np.ndarray, rounds: int = 300, rate: float = 0.05) -> LineField:
    """The field under which the lines' labels ``good`` are likeliest, with a slight pull of all weights to 0."""
    weights = np.zeros(x.shape[1] + 4)
    if not len(doc):
        return LineField(weights[:-4], weights[-4:].reshape(2, 2))
    follows = doc[1:] == doc[:-1]
    seen = np.bincount((2 * good[:-1] + good[1:])[follows].astype(int), minlength=4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1):  # Adam
        p, pairs = LineField(weights[:-4], weights[-4:].reshape(2, 2)).marginals(doc, x)
        slope = np.concatenate([x.T @ (good - p), seen - pairs.ravel()]) / len(doc) - 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights + rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return LineField(weights[:-4], weights[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, most: int = 3000) -> LineField | None:
    """Fit the field on up to ``most`` of the documents in ``labels`` (``doc_id, quality``), picked by a hash of the id.
    None if no labelled document has words."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(2), PRINTED):
                doc, _, x = line_features(w)
                rows = pa.array(w.rows.start + doc)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(list(x), pa.list_(pa.float64()))],
                                                 names=["doc", "good", "x"])

    picked = labels.select(F.col("doc_id"), F.col("quality").cast("int").alias("good")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.xxhash64("doc_id").alias("doc"), "good", "text")
    found = texts.mapInArrow(lines, "doc long, good int, x array<double>").toPandas()
    if found.empty:
        return None
    found = found.iloc[np.argsort(found["doc"].to_numpy(), kind="stable")]
    return fit(found["doc"].to_numpy(), np.array(found["x"].tolist()).reshape(len(found), -1), found["good"].to_numpy())


def score(docs: DataFrame, field: LineField | None) -> DataFrame:
    """``docs`` with ``score``, from 0 for bad to 1 for good; a text without words, or a NULL one, scores 0.
    Without a field nothing is known, and all score 0.5."""
    if field is None:
        return docs.withColumn("score", F.lit(0.5))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(len(batch))
            for w in words_of(batch.column(at), PRINTED):
                doc, size, x = line_features(w)
                good, _ = field.marginals(doc, x)
                n = len(w.first) - 1
                out[w.rows] = np.bincount(doc, good * size, n) / np.maximum(np.bincount(doc, size, n), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.clip(out, 0, 1))], names=[*batch.schema.names, "score"])

    docs = docs.drop("score")
    at = docs.columns.index("text")
    return docs.mapInArrow(scores, T.StructType([*docs.schema]).add("score", "double"))


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(folds))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """``docs`` without those of which the field trained on ``labels`` says less than ``least``, such as texts without words.
    Without any labels all stay."""
    field = train(docs, labels)
    return docs if field is None else score(docs, field).filter(F.col("score") >= least).select(*docs.columns)


def score_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of all documents; a quarter of the labels is held out to measure it."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = score(docs.select("doc_id", "text"), train(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
