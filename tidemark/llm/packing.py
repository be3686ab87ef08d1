"""Pack tokenised documents into training sequences of a fixed length.

Documents become pieces of at most one sequence, which arrive in the order of a hash.  Each
goes to the open sequence that it leaves the least room in.  A bitset holds a bit for each amount of free space that some open
sequence has, so the best fit is the lowest set bit at or above the piece's length.  A task keeps a fixed number
of sequences open, and the fullest closes first, so memory doesn't grow with the table.

Only lengths are shuffled for packing; token ids travel with the pieces if asked for.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import PRINTED, blocks, byte_class, word_bounds
from tidemark.sources.files import read_table

#: Words whose tokens a worker remembers; with at most 64 bytes each, they take up to about 20 MB.
REMEMBERED = 200_000
_REMEMBERED_BYTES = 64
_TEXT_BYTES = 1 << 20
#: Sequences that a task keeps open.
OPEN = 16_384


_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))


def _pick(tokens: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of the words ``index``, and where each word's begin and the last ones end."""
    first, counts = np.cumsum(sizes) - sizes, sizes[index]
    ends = np.concatenate([[0], np.cumsum(counts)])
    return tokens[np.repeat(first[index] - ends[:-1], counts) + np.arange(ends[-1])], ends


class WordTokens:
    """A tokenizer, with the tokens of the words that it has met most often."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.large_binary())
        self.sizes, self.used, self.tokens = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.lowers = all(self.normal(c) == c.lower() for c in (ascii_uppercase, *ascii_uppercase))
        self.parted = byte_class(*[(b, b) for b in range(0x21, 0x7F) if not _LETTER[b] and self._parts(chr(b))])

    def _parts(self, sign: str) -> bool:
        """Whether the tokenizer always takes a letter and the sign behind it apart."""
        split = self.tokenizer.pre_tokenizer
        return split is not None and all(
            split.pre_tokenize_str(self.normal(letter + sign + after))[0][1] == (0, len(self.normal(letter)))
            for letter in "aZéÖ" for after in ("", "a", sign))

    def folded(self, data: np.ndarray) -> np.ndarray:
        """``data`` in lower case where the tokenizer sees no difference; a letter before an accent of its own stays."""
        upper = (data >= 0x41) & (data <= 0x5A)
        upper[:-1] &= data[1:] < 0x80
        return data + (upper * np.uint8(0x20)) if self.lowers else data

    def starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words start in ``data``, and the signs behind their letters that the tokenizer takes apart."""
        begins = np.zeros(len(data), bool)
        begins[word_bounds(data, bounds, PRINTED)[0]] = True
        letter = _LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & ((data[1:] & 0xDF) != 0x97)  # those from À to ÿ; × and ÷ are signs
        begins[1:] |= letter[:-1] & self.parted[data[1:]]
        return np.flatnonzero(begins)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of ``words``, one word after the other, and where each word's begin and the last ones end."""
        coded = words.dictionary_encode()
        distinct, index = coded.dictionary, coded.indices.to_numpy()
        place = pc.index_in(distinct, value_set=self.words)
        fresh = distinct.filter(place.is_null())
        sizes, tokens = [self.sizes], [self.tokens]
        for i in range(0, len(fresh), 2_000):
            part = fresh[i : i + 2_000].cast(pa.large_string()).to_pylist()
            ids = [c.ids for c in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            tokens.append(np.fromiter(chain.from_iterable(ids), np.uint32, sizes[-1].sum()))
        sizes, tokens = np.concatenate(sizes), np.concatenate(tokens)
        at = place.fill_null(-1).to_numpy().astype(np.int64)
        at[at < 0] = np.arange(len(self.words), len(sizes))
        used = np.concatenate([self.used, np.zeros(len(fresh), np.int64)])
        used[at] += np.bincount(index, minlength=len(at))
        self._remember(pa.concat_arrays([self.words, fresh]), sizes, tokens, used)
        return _pick(tokens, sizes, at[index])

    def _remember(self, words: pa.Array, sizes: np.ndarray, tokens: np.ndarray, used: np.ndarray) -> None:
        keep = np.flatnonzero(pc.binary_length(words).to_numpy() + 4 * sizes <= _REMEMBERED_BYTES)
        if len(keep) > REMEMBERED:  # the less used half makes room
            keep = np.sort(keep[np.argsort(-used[keep], kind="stable")[: REMEMBERED // 2]])
        self.words, self.used, self.sizes = words.take(pa.array(keep)), used[keep], sizes[keep]
        self.tokens, _ = _pick(tokens, sizes, keep)


@lru_cache(1)
def _tokenizer(path: str) -> WordTokens:
    """The tokenizer of a worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)))
    found.encode_special_tokens = True  # their names in a text are ordinary text
    return WordTokens(found)


def token_ids(column: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The token ids of every text, for a tokenizer that drops white space and so never joins words.

    Its normalizer has to treat characters alike in all words.
    """
    return encoded(column, _tokenizer(path))


def encoded(column: pa.Array, known: WordTokens) -> Iterator[np.ndarray]:
    """The token ids of every text."""
    for _, data, bounds in blocks(column, _TEXT_BYTES):
        data = known.folded(data)
        start, printed = known.starts(data, bounds), PRINTED[data]
        # the words without white space: the values of an Arrow array over the bytes that are left
        offsets = np.append((np.cumsum(printed) - printed)[start], printed.sum()).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[printed])])
        tokens, ends = known.encode(words)
        cuts = ends[np.searchsorted(start, bounds)]
        yield from (tokens[a:b] for a, b in zip(cuts[:-1], cuts[1:]))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``) for every document's tokens.

    ``end_id`` follows each document, also an empty or NULL one.  Only documents
    longer than ``capacity`` are cut.  ``tokenizer`` is the path of a tokenizer file
    that drops white space; executors read it there or from the files added to the session.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]
            for row, ids in enumerate(token_ids(batch.column(1), tokenizer)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for n, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    for column, value in zip(out, (row, n, at, len(part), zlib.crc32(part.tobytes()), part)):
                        column.append(value)
            columns = [batch.column(0).take(pa.array(out[0], pa.int64())), pa.array(out[1], pa.int32()),
                       *[pa.array(c, pa.int64()) for c in out[2:5]]]
            yield pa.RecordBatch.from_arrays(columns + ([pa.array(out[5], pa.list_(pa.int64()))] if with_ids else []), names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids)


class OpenSequences:
    """The sequences that still take pieces."""

    def __init__(self, capacity: int, most: int = OPEN):
        self.capacity, self.most, self.begun, self.open = capacity, most, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit n: some open sequence has room for n tokens

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its offset there."""
        fits = self.spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.begun
            self.begun += 1
        left = space - length
        if left:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            self.open += 1
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
        return sequence, self.capacity - space


def pack(pieces: DataFrame, capacity: int = 2048, tasks: int = 1, most_open: int = OPEN) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that best fit gives them.

    ``pieces`` has ``length``, from 1 to ``capacity``.  Each of ``tasks`` packs
    its share with up to ``most_open`` open sequences, which stay part-filled at its end.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = OpenSequences(capacity, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            spots = [bins.place(n) for n in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + s for s, _ in spots], pa.int64()), pa.array([o for _, o in spots], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    pieces = pieces.drop("sequence_id", "offset")
    at = pieces.columns.index("length")
    order = [F.xxhash64(F.lit(1), "doc_id", "piece"), "doc_id", "piece", "length"]
    schema = T.StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    return pieces.repartition(tasks, F.xxhash64("doc_id", "piece")).sortWithinPartitions(*order).mapInArrow(packed, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids`` of each sequence, from packed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str, docs_per_task: int = 100_000) -> DataFrame:
    """Where each piece of each document goes, by ``docs_per_task`` documents or so at a time."""
    return pack(token_pieces(docs, tokenizer), tasks=1 + docs.count() // docs_per_task)


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
