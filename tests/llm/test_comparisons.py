"""Hard negatives, source divergence and fingerprint groups against brute-force versions, on small made-up tables with odd rows."""

import collections
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import divergence, hard_negatives, simhash

DOCS = "doc_id long, text string, lang string, source string, bits string, key string, place string"  # the last names are used by operators
VECTORS = "vec_id long, embedding array<double>, label int, vector string, request string"


def made_docs():
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "ab É ö x".split() for b in "abcdefgh"]
    rows = []
    for i in range(160):
        text = " ".join(rng.choice(words[: 8 + i % 30]) for _ in range(rng.choice([0, 1, 2, 3, 9, 60])))
        rows.append((i, None if i % 31 == 5 else text, None if i % 40 == 1 else f"l{i % 2}", rng.choice(["", None, "s1", "s2", "s3", "s4"]), "x", "y", "z"))
    long = [rng.choice(words) for _ in range(4000)]
    for i in range(160, 190):  # near copies
        rows.append((i, " ".join(w.upper() if rng.random() < 0.01 else w for w in long[: 4000 - i % 4]), "l0", "s1", None, None, None))
    return [*rows, rows[3], (None, "no id", "l9", "alone", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_docs(), DOCS).repartition(4)


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The least id reachable from each fingerprint over steps of two bits."""
    found, least = {}, collections.defaultdict(list)
    for i, p in prints:
        least[p].append(i)
    for p in least:
        if p not in found:
            queue, reached = [p], {p}
            while queue:
                x = queue.pop()
                near = {y for y in least if (x ^ y).bit_count() <= 2} - reached
                reached |= near
                queue += near
            ids = [i for y in reached for i in least[y] if i is not None]
            found |= {y: min(ids, default=None) for y in reached}
    return found


@pytest.mark.parametrize("crowd", [2048, 1])
def test_fingerprint_groups(docs, crowd):
    prints = [(r[0], fingerprint(r[1])) for r in made_docs()]
    found = groups(prints)
    got = collections.Counter(map(tuple, simhash.group_documents(docs, crowd).collect()))
    assert got == collections.Counter((i, f"{p:016x}", found[p]) for i, p in prints)
    assert simhash.group_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [2048, 20])
def test_crowded_groups_lose_no_link(spark, crowd):
    rng = np.random.default_rng(5)
    near = int(rng.integers(1 << 62))  # variants of one fingerprint, and strangers
    bits = [near ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(6), False)) for _ in range(400)] + rng.integers(1 << 62, size=50).tolist()
    want = groups([(b, b) for b in bits])
    found = simhash.near_fingerprints(spark.createDataFrame([(b,) for b in bits], "bits long"), crowd)
    assert {b: c for b, c in found.collect()} == {b: c for b, c in want.items() if sum(x == c for x in want.values()) > 1}


def test_linked_groups_joins_chains():
    key = np.array([1, 1, 1, 1, 2, 2])
    bits = np.array([0b0, 0b1111, 0b11, 7 << 40, 0b1, 0b0], np.uint64)
    assert simhash.linked_groups(key, bits).tolist() == [0, 0, 0, 3, 4, 4]


@pytest.mark.parametrize("size", [10, 300, 40_000, 1 << 27])
def test_exact_scores(size):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-size, size + 1, (n, 150)).astype(np.int32) for n in (9, 11))
    longest = max((x.astype(float) ** 2).sum(axis=1).max() for x in (a, b))
    got = hard_negatives.exact_scores(a, b, hard_negatives.primes_for(longest))
    assert (got.astype(object) == a.astype(object) @ b.T.astype(object)).all()


@pytest.mark.parametrize("tile_bytes", [64 << 20, 2000])
def test_hard_negatives(spark, tile_bytes):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        vector = [float(x) for x in rng.integers(-2, 6, 5) / 7]  # few values, so many ties
        rows.append((i * 5, vector, int(rng.integers(3))))
    odd = [(1, None, 1), (2, [0.1, None], 1), (3, [float("nan")], 1), (4, [float("inf")], 1), (6, [0.5] * 5, None), (None, [0.5] * 5, 1), (7, [1e200], 1)]
    df = spark.createDataFrame([(*r, "x", "y") for r in [*rows, *odd, (8, [], 1), (9, [0.9], 2)]], VECTORS).repartition(3)
    got = collections.Counter(map(tuple, hard_negatives.hard_negatives(df, F.col("vec_id") % 50 == 0, tile_bytes=tile_bytes).collect()))
    x = {i: (np.floor(256 * np.pad(np.array(v), (0, 5 - len(v)))).astype(int), label) for i, v, label in [*rows, (8, [], 1), (9, [0.9], 2)]}
    want = []
    for a in x:
        if a % 50:
            continue
        score = {i: int(x[a][0] @ v) for i, (v, _) in x.items()}
        order = sorted((i for i in x if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if x[i][1] == x[a][1]][:5]:
            fits = [i for i in order if x[i][1] != x[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            want += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fits)]
    assert got == collections.Counter(want) and len(want) > 300


def test_hard_negatives_of_repeated_rows_and_an_empty_table(spark):
    one, other = [1.0, 0.0], [0.9, 0.0]
    df = spark.createDataFrame([(0, one, 1), (0, one, 1), (3, one, 1), (4, other, 2), (4, other, 2)], "vec_id long, embedding array<double>, label int")
    rows = hard_negatives.hard_negatives(df, F.col("vec_id") == 0).collect()
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in rows) == [(3, 1, 4), (3, 2, 4)]
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0


def audited(rows):
    """What each pair of sources and each source's marking terms should be, by whole-number arithmetic."""
    uses, docs_with = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
        uses[lang or "", source or ""].update(terms)
        docs_with[lang or ""].update(set(terms))
    differ = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, docs_of in docs_with.items():
        kept = [t for t, n in docs_of.items() if n >= 10]
        counts = {s: n for (of, s), n in uses.items() if of == lang}
        counts[None] = sum(counts.values(), collections.Counter())
        shares = {}
        for s, n in counts.items():
            total = sum(n[t] for t in kept) + 2 * len(kept)
            shares[s] = {t: 1 + 10**9 * (n[t] + 2) // total for t in kept}
        whole = shares.pop(None)
        for s, own in shares.items():
            pairs = [(-sum(differ(own[t], other[t]) for t in kept), o) for o, other in shares.items() if o != s]
            terms = [(-differ(own[t], whole[t]), t) for t in kept if counts[s][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                yield from ((lang, s, part, item, -value, n + 1) for n, (value, item) in enumerate(found))


@pytest.mark.parametrize("limits", [{}, {"run_bytes": 2000, "shard_rows": 20}])
def test_source_divergence(docs, monkeypatch, limits):
    if limits:
        monkeypatch.setattr(divergence, "_SOURCES", 2)
    got = collections.Counter(map(tuple, divergence.audit_sources(docs, **limits).collect()))
    assert got == collections.Counter(audited(made_docs())) and any(r[2] == "term" for r in got)
    assert divergence.audit_sources(docs.limit(0)).count() == 0
