"""Each corpus operator against a brute-force version, on small made-up texts with odd rows."""

import collections
import hashlib
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import (
    components, decontaminate, fingerprints, identifiers, near_duplicates, packing, quality, repeats, sharding, toxicity, urls,
)

SCHEMA = "doc_id long, text string, source string, score string, shard string"  # extra columns with names that operators use
WORDS = "ash bay cod dew elm fig gum hay ivy jay Kit öl É1 nut".split()


def texts():
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, long = make(60), make(3000)
    near = long.split()
    near[700] = "changed"
    made = [None, "", "  \n ", "one", "one", make(4), passage, f"{make(30)} {passage}\n{make(9)}", f"{passage}  {make(50)}", long, " ".join(near),
            "the " * 200, make(34), make(35), *(make(80) for _ in range(6))]
    return [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*texts(), (3, "one", None, None, None), (None, "no id", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def unique(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 8), (5, 5), (7, None)] + [(100, i) for i in range(101, 160)] + [(i, i + 1) for i in range(200, 240)]
    got = dict(map(tuple, components.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    want = {1: 1, 2: 1, 3: 1, 9: 8, 8: 8, 5: 5} | {i: 100 for i in range(100, 160)} | {i: 200 for i in range(200, 241)}
    assert got == want


def test_rounds_over_few_links_take_few_tasks(spark, monkeypatch):
    own = {"spark.sql.shuffle.partitions": "97", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before, tasks, checked = {k: spark.conf.get(k) for k in own}, [], components._checked

    def counted(links):
        tasks.append((links := checked(links)).rdd.getNumPartitions())
        return links

    monkeypatch.setattr(components, "_checked", counted)
    try:
        for k, v in own.items():
            spark.conf.set(k, v)
        found = components.components(spark.range(60).selectExpr("id as a", "id + 1 as b")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.component for r in found} == {0} and len(found) == 61
    assert len(tasks) > 2 and max(tasks[1:]) <= spark.sparkContext.defaultParallelism < 97


def test_benchmark_windows(spark, docs, unique, empty):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())
    items = [(1, texts()[6][1].upper().replace("ÖL", "öl")), (12, "One!"), (2, None), (3, ""), (4, "fig gum"), (5, "not there at all")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_benchmark(unique, bench).collect()}
    for i, t, *_ in texts():
        w, hit, found = words(t), set(), set()
        for item, text in items:
            x = words(text)
            for a in range(max(0, len(x) - 9) if len(x) >= 10 else 0, -1, -1) if x else ():
                part = x[a : a + 10]
                for k in range(len(w) - len(part) + 1):
                    if w[k : k + len(part)] == part:
                        hit.update(range(k, k + len(part)))
                        found.add(str(item))
        assert got[i] == (len(w), len(hit), sorted(found))
    assert decontaminate.decontaminate(docs, bench).columns == docs.columns
    assert decontaminate.find_benchmark(empty, bench).count() == 0
    assert decontaminate.find_benchmark(docs, bench.limit(0)).filter("n_hit > 0").count() == 0


def test_repeated_passages(docs, unique, empty):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in texts()}
    count = collections.Counter(tuple(w[k : k + 35]) for w in split.values() for k in range(len(w) - 34))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(unique).collect()}
    for i, w in split.items():
        gone = {j for k in range(len(w) - 34) if count[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert got[i] == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert repeats.remove_repeats(docs).count() == docs.count() and repeats.remove_repeats(empty).count() == 0


def test_near_duplicates(docs, unique, empty):
    sets = {}
    for i, t, *_ in texts():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").encode().lower().decode())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(unique).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(docs).count() == docs.count() and near_duplicates.near_duplicates(empty).count() == 0
    assert near_duplicates.keep_one_of_each(unique).count() == len(set(root.values()))


def test_one_of_each_group_stays_whatever_its_ids(spark):
    a, b = " ".join(WORDS), " ".join(reversed(WORDS))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, ""), (3, ""), (1, "some other words"), (None, None)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter([(1, a), (None, b), (3, ""), (3, ""), (1, "some other words"), (None, None)])


def test_sets_that_share_many_keys_are_linked_few_times(spark, monkeypatch):
    rng, linked = random.Random(8), []
    long = [f"w{rng.random()}" for _ in range(1500)]
    rows = [(i, " ".join([*long[: 200 * i], "changed", *long[200 * i :]])) for i in range(6)]

    def counted(edges, a="a", b="b"):
        if a == "node":
            linked.append(edges.count())
        return components.components(edges, a, b)

    monkeypatch.setattr(near_duplicates, "components", counted)
    monkeypatch.setattr(near_duplicates, "_BUCKET_ENTRIES", 150)  # 60 buckets, each of which holds keys of all texts
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and linked[-1] <= 4 * len(rows)


def test_columns_named_like_internal_ones_stay(spark, docs):
    clashing = docs.selectExpr("*", "doc_id + 1 as _ROW", "doc_id + 2 as spans", "'b' as Branching", "doc_id + 3 as _copy")
    bench = spark.createDataFrame([(1, "not there at all")], "item_id long, text string")
    for result in (decontaminate.decontaminate(clashing, bench), near_duplicates.keep_one_of_each(clashing), repeats.remove_repeats(clashing)):
        assert set(result.columns) - {"n_words", "n_removed"} == set(clashing.columns)
        rows = result.filter("doc_id is not null").select("doc_id", "_ROW", "spans", "Branching", "_copy").collect()
        assert rows and all(r == (r[0], r[0] + 1, r[0] + 2, "b", r[0] + 3) for r in rows)


def test_index_keys_meet_for_all_alike_sets():
    rng = np.random.default_rng(3)
    classes = np.zeros(1 << 17, np.int64)
    common = rng.integers(0, 1 << 63, 60).astype(np.uint64)
    classes[(common >> np.uint64(47)).astype(np.int64)] = 1000
    for size in [*range(2, 100, 3)] * 3:
        base = np.concatenate([rng.permutation(common)[: rng.integers(0, min(60, size) + 1)], rng.integers(0, 1 << 63, size).astype(np.uint64)])[:size]
        lost = rng.integers(0, max(1, size // 7) + 1)
        other = np.concatenate([base[lost:], rng.integers(0, 1 << 63, lost).astype(np.uint64)])
        sets = [np.unique(base), np.unique(other)]
        if 100 * len(np.intersect1d(*sets)) < 75 * len(np.union1d(*sets)) or len(sets[0]) < 2:
            continue
        sets.sort(key=len)
        owner, key, early = near_duplicates.index_keys(np.concatenate(sets), np.array([0, len(sets[0]), len(sets[0]) + len(sets[1])]), classes, 75)
        assert set(key[(owner == 0) & early]) & set(key[owner == 1]) or not lost


def test_a_few_common_tokens_rarely_make_sets_meet():
    rng = np.random.default_rng(4)
    sets = rng.integers(0, 1 << 63, (200, 300)).astype(np.uint64)
    sets[1:, :4] = sets[:-1, 4:8]  # each set shares four tokens with the next
    sets.sort(axis=1)
    owner, key, _ = near_duplicates.index_keys(sets.ravel(), np.arange(0, sets.size + 1, 300), np.zeros(1 << 17, np.int64), 75)
    keys = [set(key[owner == i]) for i in range(len(sets))]
    assert sum(bool(a & b) for a, b in zip(keys, keys[1:])) < 30


def test_alike_sets_are_of_neighbouring_size_classes():
    sizes = np.arange(1, 5000)
    found = near_duplicates.size_classes(sizes, 75)
    largest = found[np.minimum(sizes * 100 // 75, len(sizes)) - 1]
    assert (largest - found <= 1).all() and (np.diff(found) >= 0).all()


def test_line_quality_learns_and_takes_odd_rows(spark, docs, empty):
    rng = random.Random(2)
    good = lambda: "\n".join(" ".join(rng.choice(WORDS) for _ in range(12)) + "." for _ in range(5))
    junk = lambda: "Fine first line here.\n" + "\n".join("WIN!! CASH## " * 8 for _ in range(6))
    rows = [(i, good() if i % 2 else junk(), i % 2) for i in range(120)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = quality.train(made, made.filter("doc_id < 80"))
    got = {r.doc_id: r.score for r in quality.score(made.filter("doc_id >= 80"), field).collect()}
    assert all((s >= 0.7) == bool(i % 2) for i, s in got.items())
    odd = quality.score(docs, field).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd) and quality.score(empty, field).count() == 0


def test_without_labels_all_documents_stay(docs):
    none = docs.selectExpr("doc_id", "1 as quality").limit(0)
    assert quality.keep_good(docs, none).count() == docs.count()
    assert {r.score for r in quality.score(docs, quality.train(docs, none)).collect()} == {0.5}


def test_long_runs_of_spaces_are_read_once():
    text = "jo [at] host [dot] org" + " " * 300_000 + "(dot"  # quadratic time would take minutes
    started = time.monotonic()
    assert identifiers._redacted(text) == "<email>" + text[22:] and time.monotonic() - started < 20


def test_toxicity_learns_and_takes_odd_rows(spark, docs, empty):
    rng = random.Random(4)
    bad = ["grubble", "snarkle", "vexish"]  # made-up insults
    def text(toxic):
        words = [rng.choice(WORDS) for _ in range(40)]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(40), rng.choice(bad))
        return " ".join(words)
    made = spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(300)], "doc_id long, text string, toxic int")
    model = toxicity.train(made, made.filter("doc_id < 200"))
    got = {r.doc_id: r.score for r in toxicity.score(made.filter("doc_id >= 200"), model).collect()}
    assert all((s >= 0.5) == (i % 4 == 0) for i, s in got.items())
    odd = toxicity.score(docs, model).collect()
    assert len(odd) == docs.count() and all(r.score < 0.5 for r in odd) and toxicity.score(empty, model).count() == 0


def test_identifiers(spark):
    # made-up identifiers
    cases = {"mail jo.b@x.example.org, now": "mail <email>, now", "at 10.0.0.255 or 10.0.0.256": "at <ip> or 10.0.0.256", "+1 (212) 555-0199": "<phone>",
             "card 4111 1111 1111 1111": "card <card>", "jo [at] host [dot] org": "<email>", "pеter@exаmple.com": "<email>", "é😀 a@b.c": "é😀 <email>",
             "look at the dot": "look at the dot", "": "", None: None, "9" * 5000: "9" * 5000}
    df = spark.createDataFrame([(t, w, 0) for t, w in cases.items()], "text string, want string, n_chars long")
    assert [(r.text, r.want) for r in identifiers.redact(df).collect() if r.text != r.want] == []
    spans = spark.createDataFrame([("é😀 a@b.c",)], "text string").select(identifiers.identifiers("text")).first()[0]
    assert [tuple(s) for s in spans] == [("email", 3, 8, True)]


def test_disguised_identifiers():
    # made-up identifiers
    cases = {"ask maria at posta dot it now": "ask <email> now", "anna dot smith at example dot com": "<email>", "jo.b at mail dot host [dot] nl": "<email>",
             "+1 212 five 55 0199": "<phone>", "+49 eins sieben null 12 34 fünf6": "<phone>", "+33 six un deux trois quatre cinq zéro sept huit": "<phone>",
             "+34 seis uno dos tres cuatro cinco nueve siete ocho": "<phone>", "4111 1111 1111 one111 one of": "<card> one of", "10[dot]0[dot]zero[dot]1": "<ip>",
             "this one 4111 1111 1111 one one one one": "this one <card>", "shop at example.com": "shop at example.com", "look at the dot": "look at the dot",
             "en 2014 un homme": "en 2014 un homme"}
    assert {t: identifiers._redacted(t) for t in cases} == cases


def test_url_verdicts(spark):
    pages = [(1, "http://Shop.Example.com/en/a", ""), (2, "http://www.example.com/en/a", None), (3, "http://x.net/es/1?q", ""), (4, "http://x.org/1", '<link rel="canonical" href="http://x.net/es/9">'),
             (5, "https://m.x.org/1#top", ""), (6, None, None), (7, "no address", ""), (8, "http://y.org", ""), (8, "http://y.org", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = sorted(tuple(r) for r in urls.judge_pages(df, urls.page_links(df)).collect() if r.page_id != 6)
    assert got == [(1, "shop.example.com", "/en/a", "example.com/en/", "block"), (2, "www.example.com", "/en/a", "www.example.com/en/", "allow"),
                   (3, "x.net", "/es/1", "net/es/", "block"), (4, "x.org", "/1", None, "block"), (5, "m.x.org", "/1", None, "block"),
                   (7, "", "", None, "allow"), (8, "y.org", "", None, "allow"), (8, "y.org", "", None, "allow")]


def test_packing(spark, docs, empty):
    path = packing.default_tokenizer()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    packed = packing.pack(packing.token_pieces(docs, path, capacity=64, with_ids=True), capacity=64, tasks=2).cache()
    want = collections.Counter()
    for r in docs.collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids + [0]
        want.update((r.doc_id, n, at, zlib.crc32(np.array(ids[at : at + 64], "<u4").tobytes())) for n, at in enumerate(range(0, len(ids), 64)))
    rows = packed.collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, r.ids_crc32) for r in rows) == want
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(whole[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows) and max(map(len, whole.values())) <= 64
    assert sum(map(len, whole.values())) == sum(r.length for r in rows) and packing.pack_documents(empty, path).count() == 0


def test_a_word_is_tokenised_once_whatever_surrounds_it():
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(packing.default_tokenizer())
    asked = []

    class Recorded:
        normalizer, pre_tokenizer = plain.normalizer, plain.pre_tokenizer

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    texts = ["Maple, maple; MAPLE. (maple) maple's école! École? h\u0331. H\u0331! İ, 3×4, maple\u0301.", None, "maple7 maple\nécole: don't DON'T"]
    known = packing.WordTokens(Recorded())
    for _ in range(2):
        got = [ids.tolist() for ids in packing.encoded(pa.array(texts), known)]
        assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert asked.count("maple") == 1 and len(asked) == len(set(asked)) and not {"maple,", "MAPLE", "maple."} & set(asked)


def test_the_most_used_words_are_remembered(monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "REMEMBERED", 20)
    known = packing.WordTokens(Tokenizer.from_file(packing.default_tokenizer()))
    for i in range(5):
        list(packing.encoded(pa.array(["often " * 3 + " ".join(f"{chr(97 + i)}{chr(97 + k)}" for k in range(15))]), known))
        assert len(known.words) <= 20 and b"often" in known.words.to_pylist()


def test_packing_stays_full_with_few_open_sequences(spark):
    rng = np.random.default_rng(6)
    lengths = np.minimum(rng.lognormal(6, 1, 60_000).astype(int) + 1, 2048)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    packed = packing.pack(pieces, most_open=256).select("sequence_id", "offset", "length").toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    assert packed.sequence_id.nunique() < 1.02 * lengths.sum() / 2048 + 256


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 2, 3, 4)] == [(0, 0), (1, 0), (2, 0), (2, 8), (0, 6), (3, 0)]


def test_sharding(spark, docs, empty):
    df = spark.createDataFrame([(i, "big" if i % 3 else f"s{i % 7}") for i in range(1003)], "doc_id long, source string")
    rows = sharding.interleave(df, shards=4, slice_rows=50).collect()
    for k in range(4):
        own = [r for r in rows if r.shard == k]
        assert sorted(r.slot for r in own) == list(range(len(own))) and len(own) in (250, 251)
        assert abs(sum(r.source == "big" for r in own) - 668 / 4) <= 2
    assert sharding.interleave(docs).count() == docs.count() and sharding.interleave(empty).count() == 0


def test_small_sources_leave_the_mixture_alone(spark):
    df = spark.range(6000).selectExpr("id as doc_id", "if(id < 3000, 'big', concat('s', id)) as source")
    held = [r["count"] for r in sharding.interleave(df, shards=6).filter("source = 'big'").groupBy("shard").count().collect()]
    assert len(held) == 6 and all(400 < n < 600 for n in held)


def test_sharding_places_each_row_once(docs):
    rows = sharding.shard_documents(docs).collect()
    size = lambda t: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
    assert collections.Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == collections.Counter((r.doc_id, *size(r.text)) for r in docs.collect())
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_fingerprints(spark, docs, unique, empty):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(unique).collect()}
    given = [(i, t or "") for i, t, *_ in sorted(texts(), key=lambda r: -r[0])]
    for (i, t), (_, other) in zip(given, given[1:] + given[:1]):
        edited = t[: len(t) - len(t) // 2] + other[: len(t) // 2]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[3].fingerprint == rows[4].fingerprint and rows[10].near_next > 0.9  # 9 differs from 10 in one word
    words = [f"w{i}" for i in range(3000)]
    near = spark.createDataFrame([(" ".join(words), " ".join(words[1500:] + words[:1500]))], "a string, b string").select(
        fingerprints.likeness(fingerprints.order_minhash("a"), fingerprints.order_minhash("b"))).first()[0]
    assert near < 0.8  # the same words in another order
    assert fingerprints.fingerprint_edits(docs).count() == docs.count() and fingerprints.fingerprint_edits(empty).count() == 0
