"""Byte-level BPE encoding and decoding with an index from pairs to their positions.

Encoding takes the distinct chunks of a slice of documents together. An index maps every
mergeable pair to all its positions; the active ranks are applied in ascending order, each
to all its positions at once, and the pairs that a merge makes or breaks update the index.
A merge only ever makes pairs of a higher rank, so one ascending pass is the same as merging
each word by itself. Decoding looks up each id's bytes.

Ids are kept as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recsmith.llm.batches import chunks, filled, runs, slices, text_bytes, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
#: How byte-level BPE cuts a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BLANKS = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
#: Marks that form one word when they follow letters.
_MARKS = ".,;:!?#*$%&|<>()[]{}/=+-\""
_NONE = np.iinfo(np.int32).max


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBPE:
    """A byte-level BPE vocabulary: ``encode`` and ``decode`` for whole arrays of texts."""

    def __init__(self, spec: bytes):
        tables = json.loads(spec)
        vocab, letters = tables["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in tables["added_tokens"]}
        size = 1 + max([*vocab.values(), *self.special.values()])
        spelled = [b""] * size
        for token, i in vocab.items():
            spelled[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self.lengths = np.array([len(s) for s in spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.of_byte = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]

        merges = [m.split(" ") if isinstance(m, str) else m for m in tables["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int32)
        self.right = np.array([vocab[b] for _, b in merges], np.int32)
        self.made = np.array([vocab[a + b] for a, b in merges], np.int32)
        first = np.full(size, -1)
        first[self.made] = np.arange(len(merges))
        if (np.maximum(first[self.left], first[self.right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge uses a token that only a later merge makes")
        self.after = self._partners(self.left, self.right, size)
        self.before = self._partners(self.right, self.left, size)
        self.rank = np.full(size, _NONE, np.int32)  # scratch: ranks of one token's partners
        self.pattern = regex.compile(SPLIT)
        self.blank_cut = regex.compile(r"\s*\S+|\s+")
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    @staticmethod
    def _partners(of: np.ndarray, partner: np.ndarray, size: int) -> list:
        """For each token: the tokens it merges with on one side, and the ranks of these merges."""
        order = np.argsort(of, kind="stable")
        ends = np.searchsorted(of[order], np.arange(size + 1))
        return [(partner[order[a:b]], order[a:b].astype(np.int32)) if b > a else None for a, b in zip(ends, ends[1:])]

    def _words(self, texts: list[str]) -> tuple[bytes, list[int], dict[int, int]]:
        """Bytes of all texts, the byte length of each word, and the ids of words that are special tokens."""
        parts: list[bytes] = []
        fixed: dict[int, int] = {}
        for text in texts:
            if self.special_cut and "<" in text and self.special_cut.search(text):
                for part in self.special_cut.split(text):
                    if part in self.special:
                        fixed[len(parts)] = self.special[part]
                        parts.append(part.encode())
                    else:
                        parts += [w.encode() for w in self.pattern.findall(part)]
            else:
                parts += [w.encode() for w in self.pattern.findall(text)]
        return b"".join(parts), [len(p) for p in parts], fixed

    def _ranks(self, partners, tokens: np.ndarray) -> np.ndarray:
        ids, ranks = partners
        self.rank[ids] = ranks
        found = self.rank[tokens]
        self.rank[ids] = _NONE
        return found

    def encode_distinct(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        # Most texts are letters and then perhaps marks: at most two words, found without the pattern.
        stems = pc.utf8_rtrim(texts, characters=_MARKS)
        plain = pc.match_substring_regex(stems, "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$").to_numpy(zero_copy_only=False)
        first = texts.filter(pa.array(plain))
        data, cuts = text_bytes(first)
        stem = pc.binary_length(stems.filter(pa.array(plain))).to_numpy(zero_copy_only=False)
        pairs = np.column_stack([stem, np.diff(cuts) - stem]).ravel().astype(np.int64)
        other = texts.filter(pa.array(~plain))
        rest, lengths, fixed = self._words(other.to_pylist())
        ids, counts = self._merge(
            data.tobytes() + rest,
            np.concatenate([pairs, np.array(lengths, np.int64)]),
            {len(pairs) + k: v for k, v in fixed.items()},
        )
        # Words back to texts: each of the others is as many words as its bytes cover.
        _, text_ends = text_bytes(other)
        word_ends = np.searchsorted(np.cumsum([0, *lengths]), text_ends)
        total = np.concatenate([[0], np.cumsum(counts[len(pairs) :])])
        n_ids = np.empty(len(texts), np.int64)
        n_ids[plain], n_ids[~plain] = counts[: len(pairs)].reshape(-1, 2).sum(1), np.diff(total[word_ends])
        made = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        starts = np.empty(len(texts), np.int64)
        starts[made] = np.cumsum(n_ids[made]) - n_ids[made]
        return ids[runs(starts, n_ids, np.arange(len(texts)))], n_ids

    def _merge(self, data: bytes, lengths: np.ndarray, fixed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word of ``data``; word k has ``lengths[k]`` bytes. Returns ids and ids for each word."""
        n = len(data)
        symbol = np.append(self.of_byte[np.frombuffer(data, np.uint8)], -2)  # -1: merged away, -2: beyond a word
        following, previous = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        full = lengths > 0
        following[ends[full] - 1] = n
        previous[starts[full]] = n
        following[n] = previous[n] = n
        for k, token in fixed.items():
            symbol[starts[k] : ends[k]] = -1
            symbol[starts[k]] = token
            following[starts[k]] = n

        # The index: rank of a pair -> positions of its left symbols.
        first = np.full((256, 256), _NONE, np.int32)
        back = np.full(len(self.rank), -1)
        back[self.of_byte] = np.arange(256)
        both = (back[self.left] >= 0) & (back[self.right] >= 0)
        first[back[self.left[both]], back[self.right[both]]] = np.flatnonzero(both)
        where = np.flatnonzero(following[:n] < n).astype(np.int32)
        where = where[(symbol[where] >= 0) & (symbol[where + 1] >= 0)]
        raw = np.frombuffer(data, np.uint8)
        narrow = np.uint16 if len(self.made) < 1 << 16 else np.int32  # short integers sort in linear time
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(ranks: np.ndarray, at: np.ndarray) -> None:
            keep = ranks < _NONE
            ranks, at = ranks[keep], at[keep]
            if not len(at):
                return
            order = np.argsort(ranks.astype(narrow), kind="stable")
            ranks, at = ranks[order], at[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for a, b, r in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist()):
                if r in index:
                    index[r].append(at[a:b])
                else:
                    index[r] = [at[a:b]]
                    heappush(active, r)

        add(first[raw[where], raw[where + 1]], where)
        heapify(active)
        while active:
            r = heappop(active)
            lists = index.pop(r)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            a, b, made = self.left[r], self.right[r], self.made[r]
            at = at[(symbol[at] == a) & (symbol[following[at]] == b)]
            if a == b and len(at) > 1:  # in a run of equal symbols, pairs must not overlap: take every other
                at = np.sort(at)
                linked = np.concatenate([[False], following[at[:-1]] == at[1:]])
                nth = np.arange(len(at))
                at = at[(nth - np.maximum.accumulate(np.where(linked, 0, nth))) % 2 == 0]
            if not len(at):
                continue
            gone = following[at]
            symbol[at] = made
            symbol[gone] = -1
            right = following[gone]
            following[at] = right
            previous[right] = at
            if (partners := self.after[made]) is not None:
                add(self._ranks(partners, symbol[right]), at)
            if (partners := self.before[made]) is not None:
                left = previous[at]
                left = left[symbol[left] != made]  # that pair is known from its left symbol
                add(self._ranks(partners, symbol[left]), left)
        alive = symbol[:n] >= 0
        total = np.concatenate([[0], np.cumsum(alive)])
        return symbol[:n][alive].astype("<u4"), total[ends] - total[starts]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null is the empty text."""
        found = chunks(filled(texts), _BLANKS, self.blank_cut.findall)
        ids, n = self.encode_distinct(found.distinct)
        every = ids[runs(np.cumsum(n) - n, n, found.codes)]
        cuts = np.concatenate([[0], np.cumsum(n[found.codes])])[found.offsets]
        out: list = [None] * len(texts)
        for i, a, b in zip(found.order.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
            out[i] = every[a:b]
        return out

    def decode(self, ids: pa.Array) -> list[str]:
        """Texts of binary id lists; bytes that aren't valid UTF-8 become replacement characters."""
        lists = [np.frombuffer(x or b"", "<u4") for x in ids.to_pylist()]
        every = np.concatenate([np.zeros(0, np.uint32), *lists]).astype(np.int64)
        data = self.spelling[runs(self.starts, self.lengths, every)].tobytes()
        cuts = np.concatenate([[0], np.cumsum(self.lengths[every])])[np.cumsum([0, *map(len, lists)])].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def byte_bpe(spec: bytes) -> ByteBPE:
    """The vocabulary of a file's content; kept for the next tasks of a Python worker."""
    return ByteBPE(spec)


def _mapped(docs: DataFrame, column: str, out: T.StructField, spec: bytes, values) -> DataFrame:
    """``docs`` with one more column, which ``values(vocabulary, array)`` gives for slices of ``column``."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_bpe(shared.value)
        for part in slices(batches, column):
            kept = [(n, c) for n, c in zip(part.schema.names, part.columns) if n != out.name]
            kind = pa.binary() if isinstance(out.dataType, T.BinaryType) else pa.string()
            made = pa.array(values(vocabulary, part.column(column)), kind)
            yield pa.RecordBatch.from_arrays([*(c for _, c in kept), made], [*(n for n, _ in kept), out.name])

    schema = T.StructType([*(f for f in docs.schema if f.name != out.name), out])
    return docs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, spec: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add each whole text's token ids as a binary column; null and empty texts have none.

    A column that already has the new name is replaced. Special tokens written in a text are
    encoded as such, and none are added.
    """
    return _mapped(docs, text, T.StructField(ids, T.BinaryType()), spec,
                   lambda v, texts: [x.tobytes() for x in v.encode(texts)])


def decode_ids(docs: DataFrame, spec: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each binary id list; null is the empty list. Special tokens are spelled out."""
    return _mapped(docs, ids, T.StructField(text, T.StringType()), spec, lambda v, x: v.decode(x))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text that these decode to."""
    spec = tokenizer_file(VOCABULARY)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, spec).drop("text")
    return decode_ids(encoded, spec).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
