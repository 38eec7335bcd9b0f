"""Sentence-piece BPE encoding that keeps track of source offsets, and decoding.

A text is normalized first: at each place the longest source string of the vocabulary's
compiled character map is replaced. Every byte of the normal form remembers the source byte
it comes from, so each piece can be projected back to the bytes of the original text.

The distinct words of a slice of documents are merged together: in each turn every word merges
its best pair.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recsmith.llm.batches import chunks, filled, runs, slices, tokenizer_file

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Texts encoded at a time: a few hundred bytes of memory for each byte of them.
PART_BYTES = 2 << 20
#: Words of up to so many bytes are merged together, longer ones one by one.
_SHORT = 32
_NEVER = np.iinfo(np.int64).max
_CUT = re.compile(" *[^ ]+| +")


def _one_replaced(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace_each_byte", _one_replaced)


def character_map(compiled: bytes) -> dict[str, str]:
    """Replacements in a compiled character map.

    It holds the size of a double-array trie, the trie with the sources, and the targets, each
    ended by a zero byte. The trie is read level by level, all nodes of a level together.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, targets = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size :]

    def below(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 512) >> 6)

    found, sources, nodes, label = {}, [b""], below(units[:1]), np.arange(1, 256)
    while len(nodes):
        child = nodes[:, None] ^ label
        unit = units[np.minimum(child, len(units) - 1)]
        parent, at = np.nonzero((child < len(units)) & ((unit & 0x800000FF) == label))
        unit, child = unit[parent, at], child[parent, at]
        sources = [sources[p] + bytes([b]) for p, b in zip(parent.tolist(), label[at].tolist())]
        nodes = child ^ below(unit)
        for i in np.flatnonzero(unit >> 8 & 1).tolist():
            start = int(units[nodes[i]] & 0x7FFFFFFF)
            found[sources[i].decode()] = targets[start : targets.index(0, start)].decode()
    return found


class Normalizer:
    """Normal form of texts with its alignment to the source. Spaces stay spaces, and the mark for a space becomes one."""

    def __init__(self, rules: dict[str, str], single_spaces: bool = False, space_first: bool = True):
        self.rules, self.single_spaces, self.space_first = rules, single_spaces, space_first
        self.lengths: dict[str, list[int]] = {}
        for source in rules:
            self.lengths.setdefault(source[0], []).append(len(source))
        for lengths in self.lengths.values():
            lengths.sort(reverse=True)
        self.first = re.compile("[" + "".join(map(re.escape, self.lengths)) + "]") if rules else None

    def _replaced(self, text: str) -> Iterator[tuple[str, str, bool]]:
        """Pieces of the text with what stands for them, and whether a rule applied."""
        done = at = 0
        while self.first and (hit := self.first.search(text, at)):
            at = hit.start()
            source = next((s for n in self.lengths[text[at]] if (s := text[at : at + n]) in self.rules), None)
            if source is None:
                at += 1
                continue
            yield text[done:at], text[done:at], False
            yield source, self.rules[source], True
            done = at = at + len(source)
        yield text[done:], text[done:], False

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normal form in UTF-8, and the source byte of each of its bytes and of its end."""
        parts, origins, start = [], [], 0
        for source, target, changed in self._replaced(text):
            size, made = len(source.encode()), target.encode()
            parts.append(made)
            origins.append(np.full(len(made), start) if changed else np.arange(start, start + size))
            start += size
        data = np.frombuffer(b"".join(parts), np.uint8)
        origin = np.concatenate([*origins, [start]]).astype(np.int64)
        if self.single_spaces:
            blank = data == 32
            keep = ~(blank & np.concatenate([[True], blank[:-1]]))
            data, origin = data[keep], origin[np.append(keep, True)]
        mark = np.frombuffer(SPACE.encode(), np.uint8)
        if len(data) >= 3 and (at := np.flatnonzero((data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2]))).size:
            keep = np.ones(len(data), bool)
            keep[at + 1] = keep[at + 2] = False
            data = data.copy()
            data[at] = 32
            data, origin = data[keep], origin[np.append(keep, True)]
        if self.single_spaces:
            end = len(data) - len(data.tobytes()) + len(data.tobytes().rstrip(b" "))
            data, origin = data[:end], origin[: end + 1]
        if self.space_first and len(data):
            return b" " + data.tobytes(), np.concatenate([origin[:1], origin])
        return data.tobytes(), origin


class PieceVocabulary:
    """A sentence-piece BPE vocabulary: ``encode`` and ``decode`` for whole arrays of texts."""

    def __init__(self, spec: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(spec)
        rules, trainer = model.normalizer_spec, model.trainer_spec
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        others = {p.type for p in model.pieces} - {model.pieces[0].NORMAL, model.pieces[0].BYTE,
                                                   model.pieces[0].CONTROL, model.pieces[0].UNKNOWN}
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix
                or not rules.escape_whitespaces or others or any(SPACE in p.lstrip(SPACE) for p in normal)):
            raise ValueError("only BPE vocabularies with byte fallback, without own symbols or pieces that span words")
        self.normalizer = Normalizer(
            character_map(rules.precompiled_charsmap), rules.remove_extra_whitespaces, rules.add_dummy_prefix)
        self.plain = not self.normalizer.rules and not rules.remove_extra_whitespaces and rules.add_dummy_prefix
        self.end = trainer.eos_id
        self.id = normal
        order = {s: i for i, s in enumerate(sorted({model.pieces[i].score for i in normal.values()}, reverse=True))}
        self.rank = {p: order[model.pieces[i].score] for p, i in normal.items()}
        self.byte = np.zeros(256, np.int64)
        spelled = []
        for i, p in enumerate(model.pieces):
            if p.type == p.BYTE:
                value = int(p.piece[3:5], 16)
                self.byte[value] = i
                spelled.append(bytes([value]))
            else:
                spelled.append({p.NORMAL: p.piece.replace(SPACE, " "), p.UNKNOWN: trainer.unk_surface}.get(p.type, "").encode())
        self.lengths = np.array([len(s) for s in spelled])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.within = np.zeros(len(spelled), bool)  # bytes that go on with a character
        self.within[self.byte[128:192]] = True
        self.spaced = np.array([p.type == p.NORMAL and p.piece.startswith(SPACE) for p in model.pieces])
        self.strips = rules.add_dummy_prefix or rules.remove_extra_whitespaces
        # Every way to make a piece of two others: left id and right id as one number, and the id they make.
        splits = {self.id[p[:k]] * len(spelled) + self.id[p[k:]]: i
                  for p, i in normal.items() for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal}
        self.pairs = np.array(sorted(splits), np.int64)
        self.made = np.array([splits[p] for p in self.pairs.tolist()], np.int64)
        self.ranks = np.full(len(spelled), _NEVER)
        self.ranks[list(normal.values())] = [self.rank[p] for p in normal]
        self.letters = np.full(0x110000, -1, np.int32)
        letters = {ord(p): i for p, i in normal.items() if len(p) == 1}
        self.letters[list(letters)] = list(letters.values())
        self.letters[32] = letters.get(ord(SPACE), -1)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the pieces that pairs of ids make; -1 for none."""
        wanted = left.astype(np.int64) * len(self.lengths) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.made[at], -1)

    def _encode_short(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words one after another, and how many each has. In each turn every word merges its best pair."""
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        size = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(size)
        n = len(letters)
        symbol = np.append(self.letters[letters], -1)
        following, previous = np.arange(1, n + 2), np.arange(-1, n)
        following[ends - 1] = previous[ends - size] = n  # the place beyond each word
        following[n] = previous[n] = n

        def best(at: np.ndarray) -> np.ndarray:
            """Rank and place, as one number, of the pairs that begin at these places."""
            made = self._join(symbol[at], symbol[following[at]])
            return np.where(made >= 0, self.ranks[made] << 32 | at, _NEVER)

        order = best(np.arange(n))
        while len(at := (least := np.minimum.reduceat(order, ends - size))[least < _NEVER] & 0xFFFFFFFF):
            gone = following[at]
            symbol[at] = self._join(symbol[at], symbol[gone])
            symbol[gone], order[gone] = -2, _NEVER
            following[at] = following[gone]
            previous[following[at]] = at
            order[at] = best(at)
            before = previous[at]
            before = before[before < n]
            order[before] = best(before)
        # What is left: pieces, and letters that the vocabulary lacks, as bytes.
        symbol = symbol[:n]
        here = np.where(symbol >= 0, 1, 0)
        ids = symbol
        if (lacking := np.flatnonzero(symbol == -1)).size:
            spelled = [chr(c).encode() for c in letters[lacking].tolist()]
            here[lacking] = [len(b) for b in spelled]
            ids = np.repeat(symbol, here)
            ids[ids == -1] = self.byte[np.frombuffer(b"".join(spelled), np.uint8)]
        else:
            ids = symbol[symbol >= 0]
        return ids, np.add.reduceat(here, ends - size)

    def _encode_long(self, word: str) -> list[int]:
        """Ids of one word. A heap holds its mergeable pairs: the lowest rank first, then the leftmost."""
        rank = self.rank
        symbols: list[str | None] = list(word)
        n = len(symbols)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank[p], i, p) for i in range(n - 1) if (p := word[i : i + 2]) in rank]
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            left = symbols[i]
            if left is None or (j := following[i]) >= n or len(left) >= len(pair) or left + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, None
            following[i] = k = following[j]
            if k < n:
                previous[k] = i
                if (p := pair + symbols[k]) in rank:
                    heappush(heap, (rank[p], i, p))
            if (h := previous[i]) >= 0 and (p := symbols[h] + pair) in rank:
                heappush(heap, (rank[p], h, p))
        return list(chain.from_iterable(
            [self.id[s]] if s in rank else self.byte[list(s.encode())].tolist() for s in symbols if s is not None))

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words one after another, and how many each has. A word may begin with spaces."""
        size = pc.binary_length(words).to_numpy(zero_copy_only=False)
        short = (size > 0) & (size <= _SHORT)
        count = np.zeros(len(words), np.int64)
        ids, some = self._encode_short(words.filter(pa.array(short))) if short.any() else (np.zeros(0, np.int64), count[:0])
        long = [self._encode_long(w.replace(" ", SPACE)) for w in words.filter(pa.array(~short)).to_pylist()]
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(long), np.int64)])
        order = np.concatenate([np.flatnonzero(short), np.flatnonzero(~short)])
        start = np.empty(len(words), np.int64)
        count[order] = np.concatenate([some, np.fromiter(map(len, long), np.int64, len(long))])
        start[order] = np.cumsum(count[order]) - count[order]
        return ids[runs(start, count, np.arange(len(words)))].astype(np.int32), count

    def _normal(self, texts: pa.Array) -> tuple[pa.Array, dict[int, np.ndarray]]:
        """Normal forms, and alignments of those texts where it isn't one to one after the first space."""
        if self.plain:
            odd = pc.match_substring(texts, SPACE).to_numpy(zero_copy_only=False)
        else:
            odd = np.ones(len(texts), bool)
        some = pc.greater(pc.binary_length(texts), 0)
        plain = pc.if_else(some, pc.binary_join_element_wise(" ", texts, ""), "")
        if not odd.any():
            return plain, {}
        made = [self.normalizer(t) for t in texts.filter(pa.array(odd)).to_pylist()]
        at = np.flatnonzero(odd)
        plain = pc.replace_with_mask(plain, pa.array(odd), pa.array([m.decode() for m, _ in made], pa.string()))
        return plain, {i: origin for i, (_, origin) in zip(at.tolist(), made)}

    def encode(self, texts: pa.Array, end: bool = True) -> tuple[pa.Array, pa.Array]:
        """Ids of each text, and where each piece starts in the text's bytes; null is the empty text.

        The starts end with where the last piece ends, so piece k covers the bytes from ``starts[k]`` to
        ``starts[k + 1]``. If a character is spelled in bytes, the last of these covers it. ``end`` adds the
        vocabulary's end id.
        """
        texts = filled(texts)
        normal, origins = self._normal(texts)
        found = chunks(normal, "  ", _CUT.findall)
        flat, n = self.encode_words(found.distinct)
        # Each text's pieces and one more place, in the order of the texts.
        size = np.concatenate([[0], np.cumsum(n[found.codes])])[found.offsets]
        count, start = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
        count[found.order], start[found.order] = np.diff(size), size[:-1]
        every = flat[runs(np.cumsum(n) - n, n, found.codes)][runs(start, count, np.arange(len(texts)))]
        ends = np.cumsum(count + 1)
        last = ends - 1
        ids = np.full(int(ends[-1]) if len(ends) else 0, self.end, np.int32)
        piece = np.ones(len(ids), bool)
        piece[last] = False
        ids[piece] = every
        # Bytes of the normal form before each piece, then the source bytes.
        length = np.where(piece, self.lengths[ids], 0)
        before = np.cumsum(length) - length
        before -= np.repeat(before[ends - count - 1], count + 1)
        inner = piece & self.within[ids]
        before = before[np.maximum.accumulate(np.where(inner, 0, np.arange(len(ids))))]
        starts = np.maximum(before - 1, 0)
        for i, origin in origins.items():
            own = slice(ends[i] - count[i] - 1, ends[i])
            starts[own] = origin[before[own]]
        whole = pa.array(np.append(0, ends).astype(np.int32))
        starts = pa.ListArray.from_arrays(whole, pa.array(starts.astype(np.int32)))
        if end:
            return pa.ListArray.from_arrays(whole, pa.array(ids)), starts
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)).astype(np.int32)), pa.array(every)), starts

    def decode(self, lists: pa.Array) -> list[str]:
        """Texts of id lists. Bytes that aren't valid UTF-8 become one replacement character each."""
        lists = pc.fill_null(lists, pa.scalar([], lists.type))
        ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        lengths = self.lengths[ids]
        data = self.spelling[runs(self.offsets, self.lengths, ids)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])
        # The first piece that spells anything loses the space that encoding put before the text.
        shown = np.append(np.flatnonzero(lengths), len(ids))
        first = shown[np.searchsorted(shown, cuts[:-1])]
        skip = self.strips & (first < cuts[1:]) & np.append(self.spaced[ids], False)[first]
        return [data[a:b].decode("utf-8", "replace_each_byte")
                for a, b in zip((ends[cuts[:-1]] + skip).tolist(), ends[cuts[1:]].tolist())]


@lru_cache(maxsize=2)
def piece_vocabulary(spec: bytes) -> PieceVocabulary:
    """The vocabulary of a file's content; kept for the next tasks of a Python worker."""
    return PieceVocabulary(spec)


def encode_pieces(docs: DataFrame, spec: bytes, text: str = "text", end: bool = True) -> DataFrame:
    """``docs`` with the ids of each whole text (``ids``) and the pieces' places in it (``starts``).

    Piece k covers the bytes ``starts[k]`` to ``starts[k + 1]`` of the text in UTF-8. Null and empty texts
    have no pieces; ``end`` adds the end id to each text. Columns that already have the new names are
    replaced. A very long text is encoded whole, in one task; repeated rows are encoded each, and an empty
    table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    keep = [f for f in docs.schema if f.name not in ("ids", "starts")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = piece_vocabulary(shared.value)
        for part in slices(batches, text, PART_BYTES):
            columns = [part.column(f.name) for f in keep]
            yield pa.RecordBatch.from_arrays(
                [*columns, *vocabulary.encode(part.column(text), end)], [*(f.name for f in keep), "ids", "starts"])

    numbers = T.ArrayType(T.IntegerType())
    return docs.mapInArrow(run, T.StructType([*keep, T.StructField("ids", numbers), T.StructField("starts", numbers)]))


def decode_pieces(docs: DataFrame, spec: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of each id list; null is the empty list. A column that has the new name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    keep = [f for f in docs.schema if f.name != text]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = piece_vocabulary(shared.value)
        for part in slices(batches, ids, PART_BYTES // 4):
            made = pa.array(vocabulary.decode(part.column(ids)), pa.string())
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in keep), made], [*(f.name for f in keep), text])

    return docs.mapInArrow(run, T.StructType([*keep, T.StructField(text, T.StringType())]))


def encode_and_decode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, digests of their ids and of the text that these decode to, and the
    bytes of the original text that the pieces cover."""
    spec = tokenizer_file(VOCABULARY)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_pieces(docs, spec).select(
        "doc_id", "ids", (F.element_at("starts", -1) - F.element_at("starts", 1)).cast("long").alias("n_bytes"))
    return decode_pieces(encoded, spec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
        "n_bytes",
    )
