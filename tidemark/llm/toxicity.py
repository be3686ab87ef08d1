"""Toxicity without hand-made rules: many weak voters, a model of their votes, and a linear classifier.

A voter is a word or word beginning that is much commoner in texts marked toxic, or
the pattern that such a beginning recurs in a text.
No single voter is trusted.  A generative model of the votes finds out, without
labels, how often each voter fires on toxic and on clean texts and which voters
merely repeat each other.  Its posterior labels train the classifier that scores
all texts.  Beginnings of words make voters for inflected languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.quality import fold
from tidemark.llm.words import ALNUM, Words, words_of
from tidemark.sources.files import read_table

#: Bytes of a word's beginning that make a voter; the last takes shorter words whole.
_LENGTHS = (3, 4, 5, 6, 7)
#: Marks the code of a voter that wants two or more such words in a text.
_REPEATED = 1 << 60
#: Least share of toxic texts among those of the training sample on which a voter fires.
PRECISION = 0.9


def word_codes(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and code of each word's beginnings.  A code holds up to seven bytes, A-Z in lower case, and their number."""
    data = np.concatenate([w.data, np.zeros(8, np.uint8)]).astype(np.int64)
    data[(data >= 0x41) & (data <= 0x5A)] += 0x20
    size, owner, code = w.end - w.start, w.owner(), np.zeros(len(w.start), np.int64)
    owners, codes = [], []
    for i in range(max(_LENGTHS)):
        code = code | np.where(i < size, data[w.start + i], 0) << (8 * i)
        if i + 1 in _LENGTHS:
            kept = (size > i) | (i + 1 == max(_LENGTHS))
            owners.append(owner[kept])
            codes.append(code[kept] | (i + 1) << 56)
    return np.concatenate(owners), np.concatenate(codes)


def fired(owner: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of text and code, and again with the mark where a code is repeated."""
    order = np.lexsort((owner, code))
    owner, code = owner[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    again = np.flatnonzero(new[:-1] & ~new[1:])
    return np.concatenate([owner[new], owner[again]]), np.concatenate([code[new], code[again] | _REPEATED])


@dataclass
class Classifier:
    """Sorted voter codes, with the weight of each and the weight of none."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def fired(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of a text and a voter that fires on it, by text."""
        owner, code = word_codes(w)
        wanted = _held(np.unique(self.codes & ~_REPEATED), code)[1]
        owner, code = fired(owner[wanted], code[wanted])
        at, hit = _held(self.codes, code)
        order = np.argsort(owner[hit], kind="stable")
        return owner[hit][order], at[hit][order]

    def scores(self, w: Words) -> np.ndarray:
        text, voter = self.fired(w)
        total = self.bias + np.bincount(text, self.weights[voter], len(w.first) - 1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _held(sorted_codes: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code is among the sorted ones, and whether it is."""
    if not len(sorted_codes):
        return np.zeros(len(code), np.int64), np.zeros(len(code), bool)
    at = np.minimum(np.searchsorted(sorted_codes, code), len(sorted_codes) - 1)
    return at, sorted_codes[at] == code


def find_voters(texts: DataFrame, most: int, least_texts: int = 5) -> np.ndarray:
    """Codes of up to ``most`` word beginnings that mark ``texts`` (``text, toxic``) as toxic, sorted."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for w in words_of(batch.column(0), ALNUM):
                owner, code = fired(*word_codes(w))
                found, index = np.unique(code, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(index, toxic[w.rows][owner], len(found))),
                                                  pa.array(np.bincount(index, minlength=len(found)).astype(float))], names=["code", "toxic", "n"])

    counts = texts.mapInArrow(codes, "code long, toxic double, n double").groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    telling = counts.filter((F.col("toxic") >= least_texts) & (F.col("toxic") >= PRECISION * F.col("n")))
    best = telling.orderBy(F.col("toxic").desc(), "code").limit(most).toPandas()
    return np.sort(best["code"].to_numpy(np.int64))


def posterior(votes: np.ndarray, silent: float = 0.02, rounds: int = 50) -> np.ndarray:
    """Each text's probability of being toxic, from ``votes`` (texts by voters, 0 or 1) alone.

    Expectation maximisation over two classes in which voters fire with rates of
    their own; a silent voter abstains, as most do on texts of other languages.
    Voters were chosen to be right nine times in ten, which bounds their errors.
    Correlations that the classes leave unexplained show voters that repeat each
    other; such a group counts about as much as one voter.  ``silent`` is the
    probability of a text on which no voter fires.
    """
    total = votes.sum(0)
    some = votes.any(1)
    p = np.where(votes.sum(1) >= 2, 0.95, np.where(some, 0.5, silent))
    share = np.ones(votes.shape[1])
    for t in range(rounds):
        prior = np.clip(p.mean(), 1e-3, 0.5)
        wrong = np.minimum((1 - p) @ votes, (1 - PRECISION) * total) + 0.01
        toxic, clean = (total - wrong + 0.02) / p.sum(), wrong / (1 - p).sum()
        if t % 10 == 0:
            rest = votes - np.outer(p, toxic) - np.outer(1 - p, clean)
            spread = np.sqrt((rest**2).mean(0)) + 1e-6
            alike = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
            share = 1 / np.maximum(np.where(alike >= 0.5, alike, 0).sum(1), 1)
        gain = votes @ (share * np.log(np.maximum(toxic / clean, 1)))
        p = np.where(some, 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + gain, -30, 30))), silent)
    return p


def train(docs: DataFrame, labels: DataFrame, most: int = 12_000, voters: int = 400) -> Classifier:
    """Train on up to ``most`` of the documents in ``labels`` (``doc_id, toxic``), picked by a hash of the id.

    Labels only help to choose the voters.  Without toxic examples there are none, and every text scores low.
    """
    picked = labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").checkpoint()
    model = Classifier(find_voters(texts, voters), np.zeros(0), -4.0)
    if not len(model.codes):
        return model

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(0), ALNUM):
                text, voter = model.fired(w)
                cuts = np.searchsorted(text, np.arange(len(w.first)))
                yield pa.RecordBatch.from_arrays([pa.array([voter[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.list_(pa.int64()))], names=["fired"])

    fired = texts.select("text").mapInArrow(votes, "fired array<long>").toPandas()["fired"]
    table = np.zeros((len(fired), len(model.codes)), np.float32)
    table[np.repeat(np.arange(len(fired)), fired.map(len)), np.concatenate(fired.to_list()).astype(np.int64)] = 1
    return Classifier(model.codes, *_logistic(table, posterior(table)))


def _logistic(x: np.ndarray, p: np.ndarray, rounds: int = 400, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic regression on the probabilities ``p``."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, mean, spread = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for t in range(1, rounds + 1):  # Adam
        slope = x.T @ (p - 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))) / len(x) - 1e-5 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights + rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return weights[:-1], float(weights[-1])


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``score``, from 0 for clean to 1 for toxic; a NULL text is empty."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [model.scores(w) for w in words_of(batch.column(at), ALNUM)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *out]))], names=[*batch.schema.names, "score"])

    docs = docs.drop("score")
    at = docs.columns.index("text")
    return docs.mapInArrow(scores, T.StructType([*docs.schema]).add("score", "double"))


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of all documents; a fifth of the labels is held out to measure it."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score(docs.select("doc_id", "text"), train(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
