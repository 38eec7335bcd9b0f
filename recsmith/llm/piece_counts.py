"""Token counts of a sentence-piece BPE vocabulary, without making the tokens.

A word's symbols form a linked list, and a heap holds its mergeable pairs. The pair of the
lowest rank is merged again and again, the leftmost first among equals. The count is the
number of symbols at first less the number of merges. Words are counted once for each slice
of documents and kept for the next slices.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recsmith.llm.batches import chunks, filled, slices, sums, tokenizer_file

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Words kept by a Python worker: some 100 bytes each.
KEPT_WORDS = 400_000
_CUT = re.compile(" *[^ ]+| +")


class PieceCounter:
    """Counts the tokens of words; a word begins with the mark for a space."""

    def __init__(self, spec: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(spec)
        rules = model.normalizer_spec
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not model.trainer_spec.byte_fallback):
            raise ValueError("only vocabularies without text normalization and with byte fallback are supported")
        normal = {p.piece: p.score for p in model.pieces if p.type == p.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("a piece spans words")
        order = {s: i for i, s in enumerate(sorted(set(normal.values()), reverse=True))}
        self.rank = {p: order[s] for p, s in normal.items()}
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Tokens of one word: symbols at first less merges. A symbol outside the vocabulary is as many tokens
        as it has bytes."""
        rank = self.rank
        symbols: list[str | None] = list(word)
        n = len(symbols)
        tokens = n + sum(len(c.encode()) - 1 for c in symbols if c not in rank)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank[p], i, p) for i in range(n - 1) if (p := word[i : i + 2]) in rank]
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            left = symbols[i]
            if left is None or (j := following[i]) >= n or left + symbols[j] != pair or len(left) >= len(pair):
                continue
            symbols[i], symbols[j] = pair, None
            tokens -= 1
            following[i] = k = following[j]
            if k < n:
                previous[k] = i
                if (p := pair + symbols[k]) in rank:
                    heappush(heap, (rank[p], i, p))
            if (h := previous[i]) >= 0 and (p := symbols[h] + pair) in rank:
                heappush(heap, (rank[p], h, p))
        return tokens

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        texts = filled(texts)
        some = pc.greater(pc.binary_length(texts), 0)
        marked = pc.binary_join_element_wise(" ", pc.replace_substring(texts, SPACE, " "), "")
        found = chunks(pc.if_else(some, marked, ""), "  ", _CUT.findall)
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        counts = np.empty(len(found.distinct), np.int64)
        for i, word in enumerate(found.distinct.to_pylist()):
            n = self.known.get(word)
            if n is None:
                n = self.count(word.replace(" ", SPACE))
                if len(word) < 64:
                    self.known[word] = n
            counts[i] = n
        out = np.empty(len(texts), np.int64)
        out[found.order] = sums(counts[found.codes], found.offsets)
        return out


@lru_cache(maxsize=2)
def piece_counter(spec: bytes) -> PieceCounter:
    """The counter of a vocabulary file's content; kept for the next tasks of a Python worker."""
    return PieceCounter(spec)


def count_tokens(docs: DataFrame, spec: bytes, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each whole text instead of the text; null and empty texts have 0.

    A column that already has the new name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    keep = [f for f in docs.schema if f.name not in (text, out)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(shared.value)
        for part in slices(batches, text):
            columns = [part.column(f.name) for f in keep] + [pa.array(counter.count_all(part.column(text)))]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in keep), out])

    return docs.mapInArrow(run, T.StructType([*keep, T.StructField(out, T.LongType())]))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of all documents, and whether a document is longer than ``limit`` tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(docs, tokenizer_file(VOCABULARY)).withColumn("over_limit", F.col("n_tokens") > limit)
