"""Packing of tokenized documents into sequences of bounded length.

Each partition keeps a fixed number of open windows. A document's full windows leave at
once; what remains goes into the open window that it fills best. When it fits nowhere, the
fullest window is closed and makes room. At the end of a partition the windows still open
are merged, so that at most one of its sequences is short for want of documents. Memory is
bounded by the open windows, nothing is shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recsmith.llm.batches import slices, tokenizer_file
from recsmith.llm.byte_bpe import VOCABULARY, byte_bpe

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
END_OF_DOCUMENT = 0
#: Texts encoded at a time. The open windows stay in memory as well, so this is less than for encoding alone.
ENCODED_BYTES = 4 << 20

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])


class Packer:
    """Open windows of one partition. A piece is (document id, start, ids, tokens of the document)."""

    def __init__(self, size: int, windows: int, first_sequence: int):
        self.size, self.windows, self.sequence = size, windows, first_sequence
        self.free: list[tuple[int, int]] = []  # (room left, key), ascending
        self.held: dict[int, list[tuple]] = {}
        self.keys = 0
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.rows.append((doc_id, start, len(ids), tokens, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Place one document."""
        n, whole = len(ids), len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._emit([(doc_id, start, ids[start : start + self.size], n)])
        if whole == n:
            return
        piece, need = (doc_id, whole, ids[whole:].copy(), n), n - whole
        best = bisect_left(self.free, (need, -1))
        if best < len(self.free):
            room, key = self.free.pop(best)
        else:
            if len(self.free) == self.windows:
                self._emit(self.held.pop(self.free.pop(0)[1]))
            room, key = self.size, self.keys
            self.held[key] = []
            self.keys += 1
        self.held[key].append(piece)
        if room == need:
            self._emit(self.held.pop(key))
        else:
            insort(self.free, (room - need, key))

    def finish(self) -> None:
        """Merge the windows still open, fullest first; a piece that crosses an end is cut there."""
        merged: list[tuple] = []
        room = self.size
        for _, key in self.free:
            for doc_id, start, ids, n in self.held[key]:
                while len(ids) >= room:
                    self._emit([*merged, (doc_id, start, ids[:room], n)])
                    start, ids, merged, room = start + room, ids[room:], [], self.size
                if len(ids):
                    merged.append((doc_id, start, ids, n))
                    room -= len(ids)
        if merged:
            self._emit(merged)
        self.free, self.held = [], {}

    def taken(self) -> pa.RecordBatch:
        """Rows that are ready, as a batch."""
        rows, self.rows = self.rows, []
        kinds = [pa.int64()] * 6 + [pa.binary()]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], PIECES.names)


def pack_texts(docs: DataFrame, spec: bytes, size: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS,
               end: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack the documents (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    Returns the pieces: which tokens of which document (``start``, ``length``, ``ids`` as
    little-endian unsigned 32-bit integers) lie where (``sequence_id``, ``offset``). Every
    document ends with the id ``end``, so that a null or empty text gives this one token.
    Repeated rows are packed as often as they occur; a null ``doc_id`` is kept. Sequence
    ids are unique and hold the partition in their upper bits.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_bpe(shared.value)
        packer = Packer(size, windows, TaskContext.get().partitionId() << 40)
        last = np.array([end], "<u4")
        for part in slices(batches, "text", ENCODED_BYTES):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), vocabulary.encode(part.column("text"))):
                packer.add(doc_id, np.concatenate([ids, last]))
            yield packer.taken()
            pa.default_memory_pool().release_unused()
        packer.finish()
        yield packer.taken()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; a row for each piece, with its checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_texts(docs, tokenizer_file(VOCABULARY))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
