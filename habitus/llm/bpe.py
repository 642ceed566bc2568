"""Byte-level BPE over a corpus, where each distinct word is encoded once.

Texts are cut into words, and every text becomes a list of word numbers, one
for each position. Numbers count the distinct words of a block of texts. The
words of all blocks are shuffled by a hash, so that equal words meet in one
task, which encodes each of them once. The token ids then join their block
again, and each text is put together by its positions. The blocks themselves
are shuffled once and read twice. Decoding looks the ids up in the table of
token bytes.

Words and numbers travel in packs, a few per block, instead of one row each:
the plain form has a row for every word of the corpus in two shuffles.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitus.llm.storage import table
from habitus.llm.words import lists

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: The words of the vocabulary: contractions, letters, numbers and other signs with a space before, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_WORDS = 1_000_000

# The tokenizer means Unicode's white space by \s; Python counts U+001C to U+001F as well.
_WORDS = regex.compile(SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
_SPACE_BY_SPACE = re.compile(r"\s | \s| \Z")
#: Texts that go to Spark at a time.
BATCH_TEXTS = 500
# In the place of a slice: the slices of a block's words in order, and the positions of one text.
_ORDER, _POSITIONS = -1, -2
_PACK = "block: bigint, slice: int, id: bigint, payload: binary"


class Vocabulary(NamedTuple):
    """Token bytes and their ranks; a rank is the token's id."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encoding(self) -> tiktoken.Encoding:
        """Merges the bytes of one word, whatever it holds."""
        return tiktoken.Encoding("word", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})


def _pack(*arrays: np.ndarray) -> bytes:
    """Integer arrays as one binary. Equal bytes of the numbers lie together, which compresses well."""
    sizes = np.array([len(arrays), *map(len, arrays)], np.uint32).tobytes()
    planes = [np.ascontiguousarray(a.astype(np.uint32).view(np.uint8).reshape(-1, 4).T).tobytes() for a in arrays]
    return pa.compress(sizes + b"".join(planes), codec="zstd", asbytes=True) + np.uint32(4 * (1 + len(arrays) + sum(map(len, arrays)))).tobytes()


def _unpack(payload: bytes) -> list[np.ndarray]:
    raw = pa.decompress(payload[:-4], int.from_bytes(payload[-4:], "little"), codec="zstd", asbytes=True)
    n = int.from_bytes(raw[:4], "little")
    arrays, at = [], 4 * (1 + n)
    for size in np.frombuffer(raw, np.uint32, n, 4).tolist():
        planes = np.frombuffer(raw, np.uint8, 4 * size, at).reshape(4, size)
        arrays.append(np.ascontiguousarray(planes.T).view(np.uint32).ravel())
        at += 4 * size
    return arrays


def _pack_words(words: list[bytes]) -> bytes:
    joined = b"".join(words)
    lengths = _pack(np.array([len(w) for w in words]))
    return len(lengths).to_bytes(4, "little") + lengths + len(joined).to_bytes(8, "little") + pa.compress(joined, codec="zstd", asbytes=True)


def _unpack_words(payload: bytes) -> list[bytes]:
    at = 4 + int.from_bytes(payload[:4], "little")
    (lengths,) = _unpack(payload[4:at])
    joined = pa.decompress(payload[at + 8 :], int.from_bytes(payload[at : at + 8], "little"), codec="zstd", asbytes=True)
    ends = np.cumsum(lengths, dtype=np.int64).tolist()
    return [joined[start:end] for start, end in zip([0, *ends], ends)]


class _Block:
    """The distinct words of consecutive texts, numbered as they appear and dealt to ``n_slices`` by a hash."""

    def __init__(self, n_slices: int) -> None:
        self.n_slices = n_slices
        self.numbers: dict[str, int] = {}
        self.known: dict[str, list[int]] = {}
        self.n_words = 0

    def _number(self, part: str) -> list[int]:
        numbers = self.numbers
        return [numbers.setdefault(word, len(numbers)) for word in _WORDS.findall(part)]

    def positions(self, text: str) -> np.ndarray:
        """The word number at each position of a text."""
        if _SPACE_BY_SPACE.search(text):
            found = self._number(text)
        else:  # every space begins a word, so parts between spaces can be looked up
            found = []
            for part in text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]:
                numbers = self.known.get(part)
                if numbers is None:
                    numbers = self.known[part] = self._number(part)
                found += numbers
        self.n_words += len(found)
        return np.array(found, np.uint32)

    def packs(self) -> Iterator[tuple[int, bytes]]:
        """The words of each slice, in the order of their numbers, and the slice of each number."""
        dealt: dict[int, list[bytes]] = {}
        order = []
        for word in self.numbers:
            coded = word.encode("utf-8", "surrogatepass")
            order.append(zlib.crc32(coded) % self.n_slices)
            dealt.setdefault(order[-1], []).append(coded)
        yield _ORDER, _pack(np.array(order, np.uint32))
        yield from ((part, _pack_words(words)) for part, words in dealt.items())


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "slice", "id", "payload"])


def _cut(docs: DataFrame, n_slices: int) -> DataFrame:
    """Packs of the blocks of ``docs`` (id, text): their distinct words, and one pack of positions per text.

    A block ends after ``BLOCK_WORDS`` words or with its partition.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        block = _Block(n_slices)
        for batch in batches:
            rows = []
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append((number, _POSITIONS, row_id, _pack(block.positions(text.as_py() or ""))))
                if block.n_words >= BLOCK_WORDS:
                    rows += [(number, part, None, pack) for part, pack in block.packs()]
                    number, block = number + 1, _Block(n_slices)
                if len(rows) >= BATCH_TEXTS:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)
        yield _batch([(number, part, None, pack) for part, pack in block.packs()])

    return docs.select("id", "text").mapInArrow(cut, _PACK)


def _encode_words(packs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The token ids of all words, in packs as the words came. Equal words meet in one task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known, current = vocabulary.encoding(), {}, None
        single = vocabulary.ranks
        for batch in batches:
            rows = []
            for block, part, payload in zip(*(batch.column(k).to_pylist() for k in ("block", "slice", "payload"))):
                if part != current:
                    current, known = part, {}
                found = []
                for word in _unpack_words(payload):
                    ids = known.get(word)
                    if ids is None:
                        rank = single.get(word)
                        ids = [rank] if rank is not None else encoding.encode_ordinary(word.decode("utf-8", "replace"))
                        known[word] = ids
                    found.append(ids)
                flat = np.array([i for ids in found for i in ids], np.uint32)
                rows.append((block, part, None, _pack(np.array([len(ids) for ids in found], np.uint32), flat)))
            yield _batch(rows)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (batch.filter(pc.greater_equal(batch.column("slice"), 0)) for batch in batches)

    # A filter by Spark would move below the shuffle of the blocks, which could then not be read again for the positions.
    return packs.mapInArrow(words, _PACK).repartition("slice").sortWithinPartitions("slice").mapInArrow(encode, _PACK)


def _joined_ids(order: np.ndarray, packs: dict[int, list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and token ids of each word of a block, from the packs of its slices."""
    starts, lengths, flat, offset = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64), [], 0
    for part in np.unique(order).tolist():
        sizes, ids = packs[part]
        places = np.flatnonzero(order == part)
        lengths[places] = sizes
        starts[places] = offset + np.cumsum(sizes, dtype=np.int64) - sizes
        flat.append(ids)
        offset += len(ids)
    return starts, lengths, np.concatenate(flat) if flat else np.empty(0, np.uint32)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes from each start over its length, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of ``docs`` (id, text): (id, ids), one row per row.

    The whole text is encoded, without special tokens. A null or empty text
    has no ids; repeated rows and ids are kept as they are.
    """
    n_slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _cut(docs, n_slices).repartition("block")
    ids_of_words = _encode_words(blocks, vocabulary)

    def assemble(packs: pa.Table, found: pa.Table) -> pa.Table:
        slices, row_ids, payloads = (packs.column(k).to_pylist() for k in ("slice", "id", "payload"))
        (order,) = _unpack(payloads[slices.index(_ORDER)])
        encoded_slices = {part: _unpack(payload) for part, payload in zip(found.column("slice").to_pylist(), found.column("payload").to_pylist())}
        starts, lengths, flat = _joined_ids(order, encoded_slices)
        texts, ids = [], []
        for part, row_id, payload in zip(slices, row_ids, payloads):
            if part == _POSITIONS:
                at = _unpack(payload)[0].astype(np.int64)
                texts.append(row_id)
                ids.append(flat[_ranges(starts[at], lengths[at])].astype(np.int32))
        return pa.table([pa.array(texts, pa.int64()), lists(ids, pa.int32())], ["id", "ids"])

    return blocks.groupBy("block").cogroup(ids_of_words.groupBy("block")).applyInArrow(assemble, "id: bigint, ids: array<int>")


def decoded(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` with a column ``bytes``: the bytes of the tokens in ``ids``, joined."""
    by_id = sorted(vocabulary.ranks.items(), key=lambda item: item[1])
    flat = np.frombuffer(b"".join(token for token, _ in by_id), np.uint8)
    lengths = np.zeros(by_id[-1][1] + 1, np.int64)
    lengths[[rank for _, rank in by_id]] = [len(token) for token, _ in by_id]
    starts = np.cumsum(lengths) - lengths

    @F.arrow_udf("binary")
    def decode(tokens: pa.Array) -> pa.Array:
        return pa.array([flat[_ranges(starts[ids], lengths[ids])].tobytes() for ids in (x.values.to_numpy() for x in tokens)], pa.binary())

    return tokens.withColumn("bytes", decode("ids"))


def vocabulary_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def tokenized(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of every document (doc_id, text) and digests of the ids and of their decoded bytes."""
    tokens = decoded(encoded(docs.select(F.col("doc_id").alias("id"), "text"), vocabulary), vocabulary)
    return tokens.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; how many tokens it has, and digests to compare them by."""
    return tokenized(table(spark, tables_dir, "documents"), Vocabulary.load(vocabulary_file())).drop("ids")
