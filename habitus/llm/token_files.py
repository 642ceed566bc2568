"""Token ids of a corpus in binary files for training.

A file holds the ids of consecutive documents, joined, as little-endian
integers of two or four bytes. Where each document ends and which id it has
follows in Elias-Fano form, so that a reader finds any document without a
table of 64-bit offsets::

    token ids | arrays of ``ends`` | arrays of ``doc_ids`` | JSON | its length | ``TOKENS01``

Documents are in ascending order of their id, within a file and across files.
A manifest (a table) lists the files in order. A task that is run again writes
a file of another name, and only the one that succeeded is listed.
"""

from __future__ import annotations

import functools
import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from habitus.llm.elias_fano import EliasFano
from habitus.llm.storage import shared_path, table, written
from habitus.llm.words import utf8

TOKENIZER_FILE = "word_bpe_49k.json"
#: Ends each document of the query's files.
END_ID = 2
#: A file ends with the document that reaches this many tokens.
FILE_TOKENS = 1 << 24
#: Parts of texts whose ids a task remembers at most.
KNOWN_PARTS = 400_000
MAGIC = b"TOKENS01"


class WordTokens(dict):
    """The ids of each part of a text between white space, as bytes; looked up or encoded.

    The tokenizer drops white space and never joins what it separates, so parts
    can be encoded alone. For the same reason closing punctuation after a
    letter or digit is encoded by itself, which leaves fewer different parts.
    """

    PUNCTUATION = b".,;:!?"

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype) -> None:
        super().__init__()
        self.tokenizer, self.kind = tokenizer, kind

    def __missing__(self, part: bytes) -> bytes:
        word = part.rstrip(self.PUNCTUATION)
        if len(word) < len(part) and word.decode("utf-8", "replace")[-1:].lower().isalnum():
            ids = self[word] + self[part[len(word) :]]
        elif part.isalpha():  # of ASCII letters only: one word, which needs no other preparation
            ids = np.array([token.id for token in self.tokenizer.model.tokenize(part.decode().lower())], self.kind).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(part.decode("utf-8", "replace"), add_special_tokens=False).ids, self.kind).tobytes()
        self[part] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > KNOWN_PARTS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def id_type(tokenizer: Tokenizer, end_id: int) -> np.dtype:
    """The smaller of two integer types that holds every id."""
    return np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")


@functools.lru_cache(1)
def _word_tokens(definition: str, end_id: int) -> WordTokens:
    """Kept by a Python worker from task to task."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return WordTokens(tokenizer, id_type(tokenizer, end_id))


class TokenFile:
    """Reads the documents of one file from its bytes."""

    def __init__(self, data: bytes | memoryview) -> None:
        if data[-8:] != MAGIC:
            raise ValueError("not a whole token file")
        end = len(data) - 12
        about = json.loads(bytes(data[end - int.from_bytes(data[end : end + 4], "little") : end]))
        arrays, at = [], about["n_tokens"] * np.dtype(about["type"]).itemsize
        self.ids = np.frombuffer(data, about["type"], about["n_tokens"])
        for size in about["sizes"]:
            arrays.append(np.frombuffer(data, np.uint8, size, at))
            at += size
        self.ends = EliasFano.read(*about["ends"], *arrays[:3])
        self.doc_ids = EliasFano.read(*about["doc_ids"], *arrays[3:])
        self.without_id = about["without_id"]

    def __len__(self) -> int:
        return self.ends.size

    def tokens(self, index: int) -> np.ndarray:
        """The token ids of the document at ``index``."""
        start = self.ends.select(index - 1) if index else 0
        return self.ids[start : self.ends.select(index)]

    def doc_id(self, index: int) -> int | None:
        return None if index < self.without_id else self.doc_ids.select(index - self.without_id)


class _Writer:
    """Writes one file, document by document; only ends and ids are held in memory."""

    def __init__(self, folder: str, kind: np.dtype) -> None:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        self.name, self.kind = f"{uuid.uuid4().hex}.tokens", kind
        self.file = system.open_output_stream(f"{path}/{self.name}")
        self.ends: list[int] = []
        self.doc_ids: list[int] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.file.write(ids)
        self.n_tokens += len(ids) // self.kind.itemsize
        self.ends.append(self.n_tokens)
        if doc_id is not None:
            self.doc_ids.append(doc_id)

    def close(self) -> dict:
        ends, doc_ids = EliasFano.of(np.array(self.ends)), EliasFano.of(np.array(self.doc_ids, np.int64))
        arrays = [*ends.arrays(), *doc_ids.arrays()]
        about = {"type": self.kind.str, "n_tokens": self.n_tokens, "ends": ends[:3], "doc_ids": doc_ids[:3]}
        about |= {"without_id": len(self.ends) - len(self.doc_ids), "sizes": [len(a) for a in arrays]}
        text = json.dumps(about).encode()
        for piece in [*(a.tobytes() for a in arrays), text, len(text).to_bytes(4, "little"), MAGIC]:
            self.file.write(piece)
        self.file.close()
        return {"file": self.name, "n_docs": len(self.ends), "n_tokens": self.n_tokens}


def write_tokens(docs: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (id, text) into files in ``folder``; returns their manifest.

    ``definition`` is the JSON text of a tokenizer that drops white space.
    Every document ends with ``end_id``; a null or empty text has only that.
    Rows without an id come first, repeated ids and rows are all kept, and an
    empty table gives no file. Tasks write through Arrow's file systems, so
    ``folder`` must be on one that they and Spark both reach. The manifest has a row per file: file, place,
    n_docs, n_tokens and start, the number of tokens in the files before.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, place, writer = _word_tokens(shared.value, end_id), TaskContext.get().partitionId() << 32, None
        end = np.array([end_id], words.kind).tobytes()
        found = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                writer = writer or _Writer(folder, words.kind)
                writer.add(doc_id, words.encode(text.tobytes()) + end)
                if writer.n_tokens >= FILE_TOKENS:
                    found.append(writer.close() | {"place": place + len(found)})
                    writer = None
        if writer:
            found.append(writer.close() | {"place": place + len(found)})
        if found:
            yield pa.RecordBatch.from_pylist(found)

    # The row's number spreads repeated ids, which may be many, over several ranges.
    rows = docs.select(F.col("id").cast("long").alias("id"), "text", F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "text")
    files = written(ordered.mapInArrow(write, "file string, n_docs long, n_tokens long, place long"), "token-manifest")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # a row per file, of some 30 MB each
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """The documents in the files of ``manifest``: doc_id, start (tokens of all documents before), n_tokens, ids_crc32.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = TokenFile(memoryview(content.as_buffer()))
                ends = file.ends.range(0, len(file))
                starts = np.r_[0, ends][: len(ends)]
                checks = [zlib.crc32(file.ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                doc_ids = pa.concat_arrays([pa.nulls(file.without_id, pa.int64()), pa.array(file.doc_ids.range(0, file.doc_ids.size))])
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts + start), pa.array(ends - starts), pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    listed = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").join(F.broadcast(manifest.select("file", "start")), "file")
    return listed.select("start", "content").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document to files and say, from the files, where each document lies."""
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    folder = shared_path(spark, "token-files")
    return read_tokens(spark, folder, write_tokens(docs, tokenizer_definition(), folder))
