"""Text scoring with a hierarchical Pitman-Yor language model.

A word's context is the nearest of many frequent words before it in its text, in most cases the
previous word. How many words serve as contexts grows with the texts. Each context is a
restaurant; all of them share one parent, whose own base is uniform over the vocabulary and one
unknown word. Customers are word occurrences, and each table in a context sends one customer to
the parent.

Work is arranged around pairs of a word and its context. Documents are digested in blocks: every
block lists its distinct pairs, and documents become lists of pair numbers. Pairs go to parts of the
model by word, where the counts of all blocks meet and the seating is sampled; each block gets back
what its pairs need. The most frequent words have pairs with all contexts: theirs are spread
over all parts by context, and only the totals of these few words and of the contexts reach the driver.

Seating is sampled by Gibbs: in each turn all customers of a dish are seated again, given everyone
else. Generalized Stirling numbers tell how likely each number of tables is, so table counts
are all that is kept. What a part has to know of all others, the tables in each context and
those of the spread words, is summed over all parts: first with one table for each pair, then as
sampled with these sums. Averages over samples give the predictive probabilities, which sum to one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.llm.batches import SLICE_BYTES, filled, runs, slices, sums, words
from recsmith.llm.tables import stored

#: Words that serve as contexts, for each unit of the cube root of the texts' bytes. Totals of each context
#: go to every task, so their number has to grow more slowly than the texts.
CONTEXT_WORDS = 50
#: The most frequent words, whose pairs are spread over all parts of the model.
SPREAD_WORDS = 255
BURN_IN, SAMPLES = 10, 10
CONCENTRATION = 1.0
#: Texts whose words one partition of the model takes.
PART_BYTES = 2 * SLICE_BYTES
_EXACT, _GROUPS = 256, 16
_PIECE = 1 << 16
_END = xxhash.xxh3_64_intdigest(" ")  # the end of a text; no word is a blank


def frequent_words(docs: DataFrame, n: int) -> list[str]:
    """The n most frequent words. Slices report only what may be among them, so little is shuffled."""

    def often(texts: pa.Array) -> pa.RecordBatch:
        found = words(filled(texts), lower=True)
        times = np.bincount(found.codes, minlength=len(found.distinct))
        top = np.argsort(-times, kind="stable")[: 2 * n + 100]
        return pa.RecordBatch.from_pydict({"word": found.distinct.take(pa.array(top)), "n": times[top]})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield often(part.column("text"))
            pa.default_memory_pool().release_unused()

    summed = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in summed.orderBy(F.desc("n"), "word").limit(n).collect()]


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers, with all first bytes before all second ones: high bytes are mostly zero."""
    values = np.ascontiguousarray(values)
    return zstandard.ZstdCompressor(1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpacked(packed: bytes, kind) -> np.ndarray:
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packed_few(values: np.ndarray) -> bytes:
    """Compressed numbers of which many are equal: the distinct ones, then the place of each among them."""
    distinct, place = np.unique(values, return_inverse=True)
    first = _packed(distinct)
    return len(first).to_bytes(4, "little") + first + _packed(place.astype(np.min_scalar_type(len(distinct))))


def _unpacked_few(packed: bytes, kind) -> np.ndarray:
    end = 4 + int.from_bytes(packed[:4], "little")
    distinct = _unpacked(packed[4:end], kind)
    return distinct[_unpacked(packed[end:], np.min_scalar_type(len(distinct)))]


def _hashes(names: list[str]) -> np.ndarray:
    return np.array([*map(xxhash.xxh3_64_intdigest, names), _END], np.uint64)


def _places(wanted: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in ``wanted``, from 1; 0 for those that aren't there."""
    if not len(wanted):
        return np.zeros(len(hashes), np.int64)
    order = np.argsort(wanted)
    at = order[np.minimum(np.searchsorted(wanted, hashes, sorter=order), len(wanted) - 1)]
    return np.where(wanted[at] == hashes, at + 1, 0)


def _contexts(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The context of each token: the place of the last context word before it in its text, or 0.

    ``places`` has that of each token itself, or 0.
    """
    last = np.concatenate([[-1], np.maximum.accumulate(np.where(places > 0, np.arange(len(places)), -1))])[: len(places)]
    return np.where(last >= np.repeat(offsets[:-1], np.diff(offsets)), places[last], 0)


def _digested(docs: DataFrame, contexts: list[str], parts: int) -> DataFrame:
    """Blocks of documents: one row with the documents (``part`` null) and one for each part of the model.

    Binary columns hold packed arrays. ``codes`` number the pairs of a block in the order of its parts.
    """
    width = len(contexts) + 1
    number = np.min_scalar_type(width)

    place = {w: i + 1 for i, w in enumerate(contexts)}

    def block_of(batch: pa.RecordBatch, block: int) -> pa.RecordBatch:
        found = words(filled(batch.column("text")), lower=True)
        n_docs, n_words = len(batch), np.diff(found.offsets)
        names = found.distinct.to_pylist()
        # Each text is its words and one end.
        offsets = found.offsets + np.arange(n_docs + 1)
        codes = np.full(offsets[-1], len(names), np.int32)
        codes[runs(offsets[:-1], n_words, np.arange(n_docs))] = found.codes
        places = np.array([*(place.get(w, 0) for w in names), 0])
        context = _contexts(places[codes], offsets)
        # Pairs in the order of model parts, then of the words' hashes.
        hashes = _hashes(names)
        order = np.argsort(hashes)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        spread = (places > 0) & (places <= SPREAD_WORDS)
        spread[-1] = True
        part = ((hashes >> np.uint64(32)).astype(np.int64) * parts >> 32)[codes]
        part = np.where(spread[codes], (part + context) % parts, part)
        pairs, codes = np.unique((part * len(order) + rank[codes]) * width + context, return_inverse=True)
        training = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        counts = np.bincount(codes, np.repeat(training, np.diff(offsets)), len(pairs)).astype(np.uint32)
        word, context = pairs // width, (pairs % width).astype(number)
        used, size = np.unique(word, return_counts=True)
        part, hashes = used // len(order), hashes[order][used % len(order)]
        rows = [(None, None, None, None, None, batch.column("doc_id").to_pylist(), _packed(training),
                 _packed(offsets.astype(np.int64)), _packed(codes.astype(np.uint32)))]
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts + 1)).tolist()
        ends = np.concatenate([[0], np.cumsum(size)])
        for a, b in zip(cuts, cuts[1:]):
            own = slice(ends[a], ends[b])
            rows.append((int(part[a]), _packed(hashes[a:b]), _packed(size[a:b].astype(number)),
                         _packed(context[own]), _packed(counts[own]), None, None, None, None))
        types = [pa.int64(), *[pa.binary()] * 4, pa.list_(batch.schema.field("doc_id").type), *[pa.binary()] * 3]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * len(rows)), *columns],
            ["block", "part", "words", "sizes", "contexts", "counts", "doc_ids", "training", "offsets", "codes"])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(slices(batches, "text")):
            yield block_of(batch, first + i)
            pa.default_memory_pool().release_unused()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(digest, "block long, part long, words binary, sizes binary, contexts binary, counts binary, "
                                   f"doc_ids array<{kind}>, training binary, offsets binary, codes binary")


def log_seatings(discount: float, size: int = _EXACT) -> np.ndarray:
    """Logarithm of the weight of all seatings of c customers at t tables, for c and t up to ``size``.

    These are generalized Stirling numbers.
    """
    log_s = np.full((size + 1, size + 1), -np.inf)
    log_s[0, 0] = 0.0
    t = np.arange(1, size + 1)
    with np.errstate(divide="ignore"):
        for c in range(1, size + 1):
            stay = np.log(np.maximum(c - 1 - discount * t, 0)) + log_s[c - 1, 1:]
            log_s[c, 1:] = np.logaddexp(log_s[c - 1, :-1], stay)
    return log_s


def discount_of(counts: np.ndarray) -> float:
    """Discount from how many counts are one and two."""
    one, two = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(one / max(one + 2 * two, 1), 0.1, 0.9))


class Dishes:
    """Customers and tables of many dishes, each in one restaurant."""

    def __init__(self, discount: float, random: np.random.Generator, customers: np.ndarray):
        self.discount, self.random = discount, random
        self.weights = log_seatings(discount)
        self.customers, self.tables = customers, np.minimum(customers, 1)

    def reseat(self, fresh: np.ndarray) -> None:
        """Seat all customers anew. ``fresh`` weighs a new table of each dish."""
        self.tables = np.clip(self.tables, np.minimum(self.customers, 1), self.customers)
        order = np.argsort(self.customers, kind="stable")
        ends = np.searchsorted(self.customers[order], np.arange(_EXACT + 1), "right")
        self.tables[order[: ends[1]]] = self.customers[order[: ends[1]]]
        for c in 2 + np.flatnonzero(np.diff(ends[1:])):  # the number of tables is drawn by its exact chances
            at = order[ends[c - 1] : ends[c]]
            chance = self.weights[c, 1 : c + 1] + np.log(fresh[at])[:, None] * np.arange(1, c + 1)
            chance = np.exp(chance - chance.max(axis=1, keepdims=True)).cumsum(axis=1)
            self.tables[at] = 1 + (chance[:, :-1] <= self.random.random((len(at), 1)) * chance[:, -1:]).sum(axis=1)
        at = order[ends[_EXACT] :]
        c, t, fresh = self.customers[at], self.tables[at], fresh[at]
        for turn in range(_GROUPS):  # of larger dishes, one group after another leaves and comes back
            some = c * (turn + 1) // _GROUPS - c * turn // _GROUPS
            # The discount is the share of tables with one customer.
            t = np.maximum(t - self.random.binomial(some, self.discount * t / c), 1)
            t = np.minimum(t + self.random.binomial(some, fresh / (fresh + c - self.discount * t)), c)
        self.tables[at] = t


@dataclass
class Everywhere:
    """Totals of all parts: distinct words, tables in the parent, tables in each context, and the
    customers that each spread word has in the parent."""

    vocabulary: float
    parent_tables: float
    rooms: np.ndarray
    spread: np.ndarray


class Part:
    """The pairs of one part of the model, from the lists of all blocks."""

    def __init__(self, blocks: list[dict], spread: np.ndarray, width: int):
        number = np.min_scalar_type(width)
        self.blocks, self.width = sorted(blocks, key=lambda b: b["block"]), width
        self.words, self.sizes, self.contexts, counts = (
            [_unpacked(b[c], k) for b in self.blocks]
            for c, k in (("words", np.uint64), ("sizes", number), ("contexts", number), ("counts", np.uint32)))
        self.known, self.word = np.unique(np.concatenate(self.words), return_inverse=True)
        pairs = np.repeat(self.word, np.concatenate(self.sizes)) * width + np.concatenate(self.contexts)
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)
        self.counts = np.bincount(self.pair, np.concatenate(counts), len(self.pairs)).astype(np.int64)
        # Pairs of held-out texts only have no customers.
        self.seen = np.flatnonzero(self.counts)
        self.trained, self.dish = np.unique(self.pairs[self.seen] // width, return_inverse=True)
        self.room = self.pairs[self.seen] % width
        self.spread = _places(spread, self.known)

    def seat(self, everywhere: Everywhere, seed: int) -> Seating:
        """Sample the seating and average over samples."""
        random = np.random.default_rng(seed)
        n_words, rooms = len(self.trained), everywhere.rooms
        spread = self.spread[self.trained]
        alone = spread == 0
        counts = self.counts[self.seen]
        own = Dishes(discount_of(counts), random, counts)
        sent = np.bincount(self.dish, minlength=n_words)
        top = Dishes(discount_of(sent[alone]), random, sent[alone])
        fresh = (CONCENTRATION + top.discount * everywhere.parent_tables) / (everywhere.vocabulary + 1)
        mass = everywhere.spread[spread - 1].astype(float)  # of spread words, other parts have customers too
        out = Seating(np.zeros(len(counts)), np.zeros(n_words), np.zeros(self.width), np.zeros(self.width), 0.0, 0.0,
                      np.zeros(len(everywhere.spread)))
        for turn in range(BURN_IN + SAMPLES):
            mass[alone] = top.customers - top.discount * top.tables
            share = (mass + fresh) / (CONCENTRATION + rooms.sum())
            own.reseat((CONCENTRATION + own.discount * rooms[self.room]) * share[self.dish])
            sent = np.bincount(self.dish, own.tables, n_words).astype(np.int64)
            top.customers = sent[alone]
            top.reseat(np.full(len(top.customers), fresh))
            if turn >= BURN_IN:
                tables = np.bincount(self.room, own.tables, self.width)
                out.pairs += (counts - own.discount * own.tables) / SAMPLES
                out.words[alone] += (top.customers - top.discount * top.tables) / SAMPLES
                out.rooms += tables / SAMPLES
                out.lost += own.discount * tables / SAMPLES
                out.parent_tables += top.tables.sum() / SAMPLES
                out.parent_lost += top.discount * top.tables.sum() / SAMPLES
                out.spread += np.bincount(spread, sent, len(out.spread) + 1)[1:] / SAMPLES
        return out


@dataclass
class Seating:
    """Averages over samples: customers less discounts of each pair, and of each word in the parent; tables
    and discounts of each context and of the parent; customers of the spread words in the parent."""

    pairs: np.ndarray
    words: np.ndarray
    rooms: np.ndarray
    lost: np.ndarray
    parent_tables: float
    parent_lost: float
    spread: np.ndarray


def _summed(totals: DataFrame, size: int) -> np.ndarray:
    """Sum of the packed arrays in the column ``totals``.

    Each task adds up its own; then pieces of the arrays meet, first those of some tasks, then of all.
    """
    groups = 1 + int(totals.rdd.getNumPartitions() ** 0.5)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for value in batch.column("totals").to_pylist():
                total += _unpacked(value, np.float64)
        starts = range(0, size, _PIECE)
        yield pa.RecordBatch.from_pydict({"start": [*starts], "some": [TaskContext.get().partitionId() % groups] * len(starts),
                                          "totals": [_packed(total[i : i + _PIECE]) for i in starts]})

    def meet(table: pa.Table) -> pa.Table:
        total = sum(_unpacked(v, np.float64) for v in table["totals"].to_pylist())
        return pa.table({"start": table["start"][:1], "some": table["some"][:1], "totals": [_packed(total)]})

    schema = "start long, some long, totals binary"
    added = totals.select("totals").mapInArrow(add, schema)
    if groups > 2:
        added = added.groupBy("start", "some").applyInArrow(meet, schema)
    out = np.zeros(size)
    for row in added.groupBy("start").applyInArrow(meet, schema).toLocalIterator():
        out[row["start"] : row["start"] + _PIECE] = _unpacked(row["totals"], np.float64)
    return out


def _each_part(gathered: DataFrame, spread: np.ndarray, width: int, work, schema: str) -> DataFrame:
    """Apply ``work`` to every part of the model; it returns rows."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = work(batch.column("part")[i].as_py(), Part(batch.column("blocks")[i].as_py(), spread, width))
                types = [pa.binary() if f.endswith("binary") else pa.int64() for f in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), types)], names)
                pa.default_memory_pool().release_unused()

    return gathered.mapInArrow(run, schema)


def score_texts(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Log10 probabilities of all texts under a model of those that aren't held out.

    Takes ``doc_id``, ``text`` and a truth column. A null text is empty: one end and nothing else.
    ``score`` is the model's, ``base_score`` that of smoothed word frequencies; ``n_known`` counts
    the tokens that occur in training texts, of which there are ``train_tokens``. Repeated rows
    count as often as they occur. Without any training text, all words are equally likely. A very long
    text is a block of its own; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    contexts = frequent_words(docs.where("not held_out"), 1 + int(CONTEXT_WORDS * size ** (1 / 3)))
    width, number = len(contexts) + 1, np.min_scalar_type(len(contexts) + 1)
    spread, context_hashes = _hashes(contexts[:SPREAD_WORDS]), _hashes(contexts)[:-1]
    blocks = stored(_digested(docs, contexts, parts))
    # All lists of a part in one row: later passes need no shuffle.
    gathered = stored(blocks.where("part is not null").groupBy("part").agg(
        F.collect_list(F.struct("block", "words", "sizes", "contexts", "counts")).alias("blocks")))

    def count(_: int, part: Part) -> list[tuple]:
        seen = part.spread[part.trained]
        times = np.bincount(seen[part.dish], part.counts[part.seen], len(spread) + 1)[1:]
        pairs = np.bincount(seen[part.dish], minlength=len(spread) + 1)[1:]
        customers = np.bincount(part.room, part.counts[part.seen], width)
        return [(_packed(np.array([(seen == 0).sum(), *times, *pairs, *customers, *np.bincount(part.room, minlength=width)], float)),)]

    sums_of = _summed(_each_part(gathered, spread, width, count, "totals binary"), 1 + 2 * len(spread) + 2 * width)
    others, spread_times, pairs, customers, rooms = np.split(sums_of, np.cumsum([1, len(spread), len(spread), width]))
    vocabulary, n = others[0] + (spread_times > 0).sum(), customers.sum()
    first = Everywhere(vocabulary, vocabulary, rooms, pairs)

    def sample(part_id: int, part: Part) -> list[tuple]:
        seated = part.seat(first, part_id)
        return [(_packed(np.array([seated.parent_tables, seated.parent_lost, *seated.spread, *seated.rooms])),)]

    sums_of = _summed(_each_part(gathered, spread, width, sample, "totals binary"), 2 + len(spread) + width)
    discount = sums_of[1] / sums_of[0] if sums_of[0] else 0.5
    second = Everywhere(vocabulary, sums_of[0] + len(spread), sums_of[2 + len(spread) :], sums_of[2 : 2 + len(spread)])

    def answer(part_id: int, part: Part) -> list[tuple]:
        """What each block's pairs need, and a row with totals (``block`` null)."""
        seated = part.seat(second, part_id)
        pair_mass, word_mass = np.zeros(len(part.pairs), np.float32), np.zeros(len(part.known))
        pair_mass[part.seen], word_mass[part.trained] = seated.pairs, seated.words
        times = np.bincount(part.pairs // width, part.counts, len(part.known)).astype(np.int64)
        places = _places(context_hashes, part.known).astype(number)
        rows, w, p = [], 0, 0
        for block, words_, contexts_ in zip(part.blocks, part.words, part.contexts):
            word, pair = part.word[w : w + len(words_)], part.pair[p : p + len(contexts_)]
            rows.append((block["block"], part_id, block["sizes"], _packed(places[word]), _packed(part.spread[word].astype(np.uint16)),
                         _packed(times[word]), _packed_few(word_mass[word].astype(np.float32)), _packed_few(pair_mass[pair]), None))
            w, p = w + len(words_), p + len(contexts_)
        totals = np.array([seated.words.sum(), seated.parent_lost, *seated.spread, *seated.lost])
        return [*rows, (None, part_id, *[None] * 6, _packed(totals))]

    model = stored(_each_part(gathered, spread, width, answer,
                              "block long, part long, sizes binary, places binary, spread binary, times binary, "
                              "word_mass binary, pair_mass binary, totals binary"))
    sums_of = _summed(model.where("block is null"), 2 + len(spread) + width)
    (words_mass, parent_lost), sent, lost = np.split(sums_of, [2, 2 + len(spread)])
    # The spread words' own tables in the parent.
    top = Dishes(discount, np.random.default_rng(0), np.rint(sent).astype(np.int64))
    for _ in range(BURN_IN):
        top.reseat(np.full(len(sent), (CONCENTRATION + discount * second.parent_tables) / (vocabulary + 1)))
    spread_mass = top.customers - discount * top.tables
    parent_lost += discount * top.tables.sum()
    parent = words_mass + spread_mass.sum() + parent_lost
    kind = docs.schema["doc_id"].dataType

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("part")

        def joined(column: str, kind, unpacked=_unpacked) -> np.ndarray:
            return np.concatenate([unpacked(v, kind) for v in right[column].to_pylist()])

        size, place = joined("sizes", number), joined("spread", np.uint16).astype(np.int64)
        codes, offsets = _unpacked(left["codes"][0].as_py(), np.uint32), _unpacked(left["offsets"][0].as_py(), np.int64)
        context = np.zeros(size.sum(dtype=np.int64), np.int64)
        context[codes] = _contexts(np.repeat(joined("places", number), size)[codes], offsets)
        times = np.where(place > 0, spread_times[place - 1], joined("times", np.int64))
        word_mass = np.where(place > 0, spread_mass[place - 1], joined("word_mass", np.float32, _unpacked_few))
        chance = (word_mass + (CONCENTRATION + parent_lost) / (vocabulary + 1)) / (CONCENTRATION + parent)
        chance = (joined("pair_mass", np.float32, _unpacked_few) + (CONCENTRATION + lost[context]) * np.repeat(chance, size)) / (
            CONCENTRATION + customers[context])
        base = np.log10((times + 0.5) / (n + 0.5 * (vocabulary + 1)))
        return pa.table({
            "doc_id": left["doc_ids"].combine_chunks().flatten(),
            "held_out": ~_unpacked(left["training"][0].as_py(), bool),
            "n_tokens": np.diff(offsets),
            "n_known": sums(np.repeat(times > 0, size)[codes], offsets).astype(np.int64),
            "train_tokens": np.full(len(offsets) - 1, int(n)),
            "base_score": sums(np.repeat(base, size)[codes], offsets),
            "score": sums(np.log10(chance)[codes], offsets),
        })

    texts = blocks.where("part is null").select("block", "doc_ids", "training", "offsets", "codes")
    given = model.where("block is not null").drop("totals")
    return texts.groupBy("block").cogroup(given.groupBy("block")).applyInArrow(
        score, f"doc_id {kind.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of them, chosen by a checksum of the id, is kept out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    chosen = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % 5 == 1
    return score_texts(docs.withColumn("held_out", chosen))
