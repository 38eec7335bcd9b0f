"""Near-duplicate documents by improved consistent weighted sampling.

A document is a weighted set of shingles (runs of five words): term frequency times inverse
document frequency. Consistent weighted sampling draws shingles from it so that two
documents draw the same one with the probability of their weighted Jaccard similarity.
Draws are joined to bands; documents that share a band are candidates. Candidates whose draws
mostly differ are dropped, and the exact weighted similarity of the texts decides on the rest.

Texts that are equal word for word are one node from the start. Then each member of a band's
bucket is compared with one leader by its draws; bands choose the leader alike, so that they agree
on it. Members with enough equal draws belong to one family, which joins most of a group of copies,
and members that are in different families after that are all compared by their draws, in blocks
of bounded size. Only texts with a family are fetched. Their exact similarity to the leader makes
classes, and all texts of a family that aren't in one class yet meet once, again in blocks, where
their exact similarities are one matrix product. Comparing returns no pairs, only as many
links as connect what belongs together. So each pair that shares a band is either decided or in
one class already, and a large family of texts that are just not similar enough costs no rows.

Document frequencies come from all documents. They are counted in a fixed number of hashed
cells, which keeps the table small enough to send to every task at any size of input: it
tells apart how common shingles of more than some 0.2 % of all documents are, and takes
rarer ones as equally rare.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.llm.batches import filled, runs, slices, whole_groups, words
from recsmith.llm.components import components
from recsmith.llm.tables import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Twenty bands of five draws: of pairs with similarity 0.8, one in 2,800 shares no band. Pairs that
#: share only a passage, at 0.4, mostly don't either, so few comparisons are in vain.
BANDS, DRAWS = 20, 5
CELLS = 1 << 18
#: Larger buckets are compared in blocks of about so many texts.
BLOCK = 2048
#: Texts are compared if the share of equal draws is at most so many standard deviations below the
#: threshold. That leaves out one in 16,000 of the pairs with similarity 0.8, and nearly all with 0.4.
DEVIATIONS = 4
_TABLE = 1 << 16
_PAIR_BYTES = 4 << 20
_TILE_BYTES = 1 << 20
#: Texts of a large family are compared in blocks of about so many bytes.
FAMILY_BYTES = 2 << 20
_COLUMNS = 1024
#: Bits that mark which texts to fetch, in rows of so many.
MARKS, _MARKS_ROW = 1 << 26, 1 << 15


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Shingles:
    """Distinct shingles of texts: text i has ``hashes[offsets[i]:offsets[i + 1]]``, ascending, each ``times``."""

    hashes: np.ndarray
    times: np.ndarray
    offsets: np.ndarray
    digests: list[bytes]


def shingles(texts: pa.Array, n: int = SHINGLE_WORDS) -> Shingles:
    """Shingles of n words, case aside for A-Z. A text with fewer words is one shingle; without any it has none."""
    found = words(filled(texts), lower=True)
    of_word = np.array([xxhash.xxh3_64_intdigest(w) for w in found.distinct.to_pylist()], np.uint64)
    each, count = of_word[found.codes], np.diff(found.offsets)
    digests = [xxhash.xxh3_128_digest(each[a:b].tobytes()) for a, b in zip(found.offsets, found.offsets[1:])]
    # Short texts are filled up with zeros, which gives them one shingle.
    padded = np.where(count > 0, np.maximum(count, n), 0)
    starts = np.cumsum(padded) - padded
    line = np.zeros(int(padded.sum()) + n, np.uint64)
    line[runs(starts, count, np.arange(len(count)))] = each
    value = np.zeros(len(line) - n, np.uint64)
    for i in range(n):
        value = _mixed(value + line[i : len(line) - n + i] + np.uint64(i + 1))
    own = np.where(count > 0, padded - n + 1, 0)
    value = value[runs(starts, own, np.arange(len(count)))]
    doc = np.repeat(np.arange(len(count)), own)
    order = np.lexsort((value, doc))
    value = value[order]  # doc is ascending already
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    return Shingles(value[at], np.diff(np.append(at, len(value))), np.searchsorted(doc[at], np.arange(len(count) + 1)), digests)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(CELLS - 1)).astype(np.int64)


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed cell of shingles: from 1 (in every document) to 2 (in one)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(CELLS, np.int64), 0
        for part in slices(batches, "text"):
            total += np.bincount(_cells(shingles(part.column("text")).hashes), minlength=CELLS)
            n += len(part)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": np.append(at, -1), "n": np.append(total[at], n)})

    summed = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(summed["cell"].to_pylist(), summed["n"].to_pylist()))
    n_docs = max(found.pop(-1, 0), 1)
    often = np.zeros(CELLS)
    often[list(found)] = list(found.values())
    return (1 + np.log((n_docs + 1) / (np.minimum(often, n_docs) + 1)) / np.log(n_docs + 1)).astype(np.float32)


class Sampler:
    """Consistent weighted draws. Random values for a shingle come from tables that its hash points into."""

    def __init__(self, draws: int):
        random = np.random.default_rng(7)
        self.r = random.gamma(2, 1, (draws, _TABLE)).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, (draws, _TABLE))).astype(np.float32)
        self.beta = random.random((draws, _TABLE), np.float32)
        self.factor = random.integers(1, 1 << 62, draws, np.uint64) * np.uint64(2) + np.uint64(1)
        self.room: list[np.ndarray] | None = None

    def draw(self, k: int, hashes: np.ndarray, log_weight: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Draw k of each text, as a hash of the shingle and its quantized weight; every text needs a shingle."""
        if self.room is None or len(self.room[0]) != len(hashes):  # the same arrays serve all draws of a slice
            self.room = [np.empty(len(hashes), kind) for kind in (np.uint64, np.float32, np.float32, np.float32)]
        place, r, score, step = self.room
        at = np.right_shift(np.multiply(hashes, self.factor[k], out=place), np.uint64(48), out=place).view(np.int64)
        np.take(self.r[k], at, out=r, mode="clip")
        np.take(self.beta[k], at, out=score, mode="clip")
        np.floor(np.add(np.divide(log_weight, r, out=step), score, out=step), out=step)
        np.multiply(np.add(np.subtract(step, score, out=score), np.float32(1), out=score), r, out=score)
        np.subtract(np.take(self.log_c[k], at, out=r, mode="clip"), score, out=score)
        least = np.minimum.reduceat(score, offsets[:-1])
        hit = np.flatnonzero(score == np.repeat(least, np.diff(offsets)))
        first = hit[np.searchsorted(hit, offsets[:-1])]
        return _mixed(hashes[first] + step[first].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _bands(found: Shingles, rarity: np.ndarray, sampler: Sampler) -> tuple[np.ndarray, np.ndarray]:
    """For each text that has a shingle a row of band keys, and a row with one byte of each draw."""
    full = np.flatnonzero(np.diff(found.offsets))
    offsets = np.append(found.offsets[full], len(found.hashes))
    log_weight = np.log(found.times * rarity[_cells(found.hashes)]).astype(np.float32)
    keys, draws = np.zeros((len(full), BANDS), np.uint64), np.zeros((len(full), BANDS * DRAWS), np.uint8)
    for k in range(BANDS * DRAWS if len(full) else 0):
        band, drawn = k // DRAWS, sampler.draw(k, found.hashes, log_weight, offsets)
        keys[:, band] = _mixed(keys[:, band] * np.uint64(3) + drawn)
        draws[:, k] = drawn & np.uint64(255)
    return keys.view(np.int64), draws


def _similarities(left: pa.Array, right: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts of each row."""
    coded = pa.chunked_array([left, right]).combine_chunks().dictionary_encode()
    found = shingles(coded.dictionary)
    weight = found.times * rarity[_cells(found.hashes)]
    total = np.add.reduceat(np.append(weight, 0), found.offsets[:-1]) if len(found.offsets) > 1 else weight
    codes, n, out = coded.indices.to_numpy(), len(left), np.zeros(len(left))
    for row, (a, b) in enumerate(zip(codes[:n], codes[n:])):
        one, two = (slice(found.offsets[x], found.offsets[x + 1]) for x in (a, b))
        mine, theirs = found.hashes[one], found.hashes[two]
        if not len(mine) or not len(theirs):
            continue
        at = np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)
        same = theirs[at] == mine
        shared = np.minimum(weight[one][same], weight[two][at[same]]).sum()
        out[row] = shared / (total[a] + total[b] - shared)
    return out


def _signed(docs: DataFrame, rarity) -> DataFrame:
    """Each document's node (a digest of its words), band keys and draws."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(BANDS * DRAWS)
        for part in slices(batches, "text"):
            pa.default_memory_pool().release_unused()
            found = shingles(part.column("text"))
            keys = np.zeros((len(part), BANDS), np.int64)
            full = np.diff(found.offsets) > 0
            keys[full], drawn = _bands(found, rarity.value, sampler)
            draws = np.full(len(part), None, object)
            draws[full] = [row.tobytes() for row in drawn]
            bands = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * BANDS, keys.ravel())
            bands = pc.if_else(pa.array(full), bands, pa.scalar(None, bands.type))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(found.digests, pa.binary()), bands,
                 pa.array(draws, pa.binary())],
                ["doc_id", "text_key", "node", "bands", "draws"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, text_key long, node binary, bands array<long>, draws binary")


def _least_equal(threshold: float) -> float:
    """How many draws of two texts are equal at least if their similarity is ``threshold``."""
    n = BANDS * DRAWS
    return n * threshold - DEVIATIONS * (n * threshold * (1 - threshold)) ** 0.5


def _likely(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Those pairs of nodes that have enough equal draws for a similarity of ``threshold``."""
    n, least = BANDS * DRAWS, _least_equal(threshold)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            one, two = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint8).reshape(-1, n) for c in ("draws_a", "draws_b"))
            yield part.select(["a", "b"]).filter(pa.array((one == two).sum(axis=1) >= least))

    sides = [nodes.select(F.col("node").alias(s), F.col("draws").alias(f"draws_{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "draws_a", "draws_b").mapInArrow(compare, "a binary, b binary")


def _similar(pairs: DataFrame, texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """Those pairs of nodes whose texts are similar."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([batch], "text_b", _PAIR_BYTES):
                near = _similarities(part.column("text_a"), part.column("text_b"), rarity.value) >= threshold
                yield part.select(["a", "b"]).filter(pa.array(near))

    sides = [texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows and columns of a truth table that its true places connect: fewer than both together."""
    found = [np.zeros((2, 0), np.int64)]
    open_rows, open_columns = near.any(axis=1), near.any(axis=0)
    while open_rows.any():
        rows = np.flatnonzero(open_rows)[:1]
        open_rows[rows] = False
        while len(rows):  # first the columns that the new rows reach, then the rows that those reach
            columns = np.flatnonzero(open_columns & near[rows].any(axis=0))
            if not len(columns):
                break
            found.append(np.stack([rows[near[np.ix_(rows, columns)].argmax(axis=0)], columns]))
            open_columns[columns] = False
            rows = np.flatnonzero(open_rows & near[:, columns].any(axis=1))
            found.append(np.stack([rows, columns[near[np.ix_(rows, columns)].argmax(axis=1)]]))
            open_rows[rows] = False
    return tuple(np.concatenate(found, axis=1))


def equal_draws(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many draws each row of ``left`` shares with each row of ``right``."""
    out = np.empty((len(left), len(right)), np.uint8)
    step = max(1, _TILE_BYTES // max(right.size, 1))
    for start in range(0, len(left), step):
        # Four comparisons at a time: the bytes of a sum count up to 25 each, and the product adds them up.
        equal = (left[start : start + step, None] == right).view(np.uint32).sum(axis=2, dtype=np.uint32)
        out[start : start + step] = (equal * np.uint32(0x01010101)) >> np.uint32(24)
    return out


def similarities(found: Shingles, weight: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each text of ``left`` with each of ``right``; ``weight`` is that of one shingle.

    A shingle that occurs k times is k different ones, so that what two texts share is a matrix product.
    """
    texts = np.concatenate([left, right])
    entry = runs(found.offsets[:-1], np.diff(found.offsets), texts)
    times = found.times[entry]
    row = np.repeat(np.repeat(np.arange(len(texts)), np.diff(found.offsets)[texts]), times)
    nth = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
    entry = np.repeat(entry, times)
    total = np.bincount(row, weight[entry], len(texts))
    _, column = np.unique(_mixed(found.hashes[entry] + nth.astype(np.uint64)), return_inverse=True)
    one = row < len(left)
    both = (np.bincount(column[one], minlength=len(column)) > 0) & (np.bincount(column[~one], minlength=len(column)) > 0)
    keep = both[column]
    row, entry, one, column = row[keep], entry[keep], one[keep], (np.cumsum(both) - 1)[column[keep]]
    shared = np.zeros((len(left), len(right)))
    order = np.argsort(column, kind="stable")
    cuts = np.searchsorted(column[order], np.arange(0, int(both.sum()) + _COLUMNS, _COLUMNS))
    for a, b in zip(cuts, cuts[1:]):
        at = order[a:b]
        mine, theirs = at[one[at]], at[~one[at]]
        sides = np.zeros((len(left), _COLUMNS)), np.zeros((len(right), _COLUMNS))
        sides[0][row[mine], column[mine] % _COLUMNS] = weight[entry[mine]]
        sides[1][row[theirs] - len(left), column[theirs] % _COLUMNS] = 1
        shared += sides[0] @ sides[1].T
    return shared / np.maximum(total[: len(left), None] + total[len(left) :] - shared, 1e-9)


def _across(members: DataFrame, links: DataFrame, limit: int) -> DataFrame:
    """Rows that let all members of a bucket meet that aren't in one class by ``links`` yet.

    ``members`` has ``node``, the bucket's ``key`` and a ``size``. Buckets above the ``limit`` are dealt to blocks. Members of
    the largest class, which can be most of a bucket, are only compared with the others. A ``group`` is a pair of
    blocks, and ``left`` and ``right`` tell which of them a row is in.
    """
    placed = stored(members.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node")))
    sizes = placed.groupBy("key", "root").agg(F.sum("size").alias("size")).groupBy("key").agg(
        F.count("*").alias("classes"), F.sum("size").alias("all"), F.max(F.struct("size", "root")).alias("main")).where("classes > 1")
    large = F.col("all") > limit
    sizes = sizes.select(
        "key", F.col("main.root").alias("main"), F.when(large, F.ceil((F.col("all") - F.col("main.size")) / limit)).otherwise(1).alias("blocks"),
        F.when(large, F.ceil(F.col("main.size") / limit)).otherwise(0).alias("main_blocks"))
    in_main = (F.col("root") == F.col("main")) & (F.col("main_blocks") > 0)
    turn = F.xxhash64("node")
    own = F.when(in_main, F.col("blocks") + F.pmod(turn, F.greatest("main_blocks", F.lit(1)))).otherwise(F.pmod(turn, F.col("blocks")))
    met = F.when(in_main, F.col("blocks")).otherwise(F.col("blocks") + F.col("main_blocks"))
    rows = placed.join(sizes, "key").withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), met - 1))})
    return rows.select("node", "root", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
                       (F.col("own") <= F.col("other")).alias("left"), (F.col("own") >= F.col("other")).alias("right"))


def _linked(rows: DataFrame, payload: str, near_of) -> DataFrame:
    """Links between members of different classes, a spanning set for each group: never more than its rows.

    ``near_of(column)`` prepares a batch and gives a function that tells for two sets of its rows which are near.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(slices(batches, payload), "group"):
            near = near_of(part.column(payload))
            root = part.column("root").dictionary_encode().indices.to_numpy()
            left, right = (part.column(c).to_numpy(zero_copy_only=False) for c in ("left", "right"))
            group, found = part.column("group").to_numpy(), []
            cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
            for a, b in zip(cuts, cuts[1:]):
                one, two = a + np.flatnonzero(left[a:b]), a + np.flatnonzero(right[a:b])
                apart = root[one][:, None] != root[two]
                if apart.any():
                    row, column = spanning_links(near(one, two) & apart)
                    found.append(np.stack([one[row], two[column]]))
            one, two = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
            node = part.column("node")
            yield pa.RecordBatch.from_arrays([node.take(pa.array(one)), node.take(pa.array(two))], ["a", "b"])

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a binary, b binary")


def _families(members: DataFrame, nodes: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """Links between nodes that share a band and have enough equal draws, for nodes in different classes by ``links``."""
    least = _least_equal(threshold)

    def near_of(column: pa.Array):
        draws = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BANDS * DRAWS)
        return lambda one, two: equal_draws(draws[one], draws[two]) >= least

    buckets = members.select("node", "key", F.lit(1).alias("size"))
    return _linked(_across(buckets, links, BLOCK).join(nodes.select("node", "draws"), "node"), "draws", near_of)


def _within_families(families: DataFrame, texts: DataFrame, links: DataFrame, rarity, threshold: float) -> DataFrame:
    """Links between nodes of one family (by the links ``families``) whose texts are similar, but in different classes by ``links``."""

    def near_of(column: pa.Array):
        found = shingles(column)
        weight = rarity.value[_cells(found.hashes)].astype(np.float64)
        return lambda one, two: similarities(found, weight, one, two) >= threshold

    sizes = texts.select("node", F.octet_length("text").cast("long").alias("size"))
    members = components(families).withColumnRenamed("root", "key").join(sizes, "node")
    return _linked(_across(members, links, FAMILY_BYTES).join(texts, "node"), "text", near_of)


def _mark(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(MARKS))


def marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``mark`` one in ``wanted`` has; marks are from 0 to ``MARKS`` - 1.

    The marks go to every task as bits, at most 8 MB, so that a join need not shuffle the texts of all documents.
    """
    rows = wanted.groupBy(F.floor(F.col("mark") / _MARKS_ROW).alias("row")).agg(
        F.bitmap_construct_agg(F.col("mark") % _MARKS_ROW).alias("bits")).toArrow()
    bits = np.zeros((MARKS // _MARKS_ROW, _MARKS_ROW // 8), np.uint8)
    for row, found in zip(rows["row"].to_pylist(), rows["bits"].to_pylist()):
        bits[row] = np.frombuffer(found, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            mark = part.column("mark").to_numpy()
            yield part.filter(pa.array((shared.value[mark >> 3] >> (mark & 7).astype(np.uint8)) & 1 == 1))

    return docs.mapInArrow(keep, docs.schema)


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Class of each document: ``doc_id``, ``text_key`` (a hash of its text), ``class_id`` and ``is_first``.

    Documents with equal words share a class, which makes all texts without a word one class
    (null counts as empty). So do documents linked by a weighted similarity of at least
    ``threshold``. ``class_id`` is the smallest ``doc_id`` of the class, and ``is_first`` marks
    the one document that stands for it. Repeated rows of id and text count as one document.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    context = docs.sparkSession.sparkContext
    rarity = context.broadcast(shingle_rarity(docs))
    signed = stored(_signed(docs, rarity))
    nodes = stored(signed.where("bands is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("doc"), F.first("bands").alias("bands"), F.first("draws").alias("draws")))
    # Only the node and one number for band and key are shuffled; the leader is the node with the smallest hash.
    place = F.xxhash64("node")
    members = nodes.select("node", F.posexplode("bands").alias("band", "key")).select("node", F.xxhash64("band", "key").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("n"), F.min(place).alias("place")).where("n > 1").drop("n")
    members = stored(members.join(shared, "key"))
    lead = members.where(place == F.col("place")).groupBy("key").agg(F.min("node").alias("lead"))

    pairs = members.join(lead, "key").where("node != lead").select(F.greatest("node", "lead").alias("a"), F.least("node", "lead").alias("b")).distinct()
    likely = stored(_likely(pairs, nodes, threshold))
    families = likely.unionByName(stored(_families(members, nodes, likely, threshold)))
    # Only texts that have a likely partner are fetched.
    wanted = families.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
    wanted = stored(wanted.select(F.col("node"), F.col("doc.doc_id").alias("id"), F.col("doc.text_key").alias("k")))
    candidates = marked(docs.withColumn("mark", _mark("doc_id", "text_key")), wanted.select(_mark("id", "k").alias("mark")))
    texts = candidates.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("k")))
    texts = stored(texts.groupBy("node").agg(F.first("text").alias("text")))
    links = stored(_similar(likely, texts, rarity, threshold))
    links = links.unionByName(stored(_within_families(families, texts, links, rarity, threshold)))
    signed = signed.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = signed.groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return signed.join(first, "root").select(
        "doc_id", "text_key", F.col("first.doc_id").alias("class_id"), is_first.alias("is_first"))


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row for each class of near duplicates: the one with the smallest id."""
    key = ["doc_id", "text_key"]
    found = near_duplicate_classes(docs, threshold).groupBy(*key).agg(
        F.count("*").alias("n"), F.first("is_first").alias("is_first")).where("n > 1 or not is_first")
    found = stored(found.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "is_first"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("i"), F.xxhash64("text").alias("k"))
    same = F.col("i").eqNullSafe(F.col("id")) & (F.col("k") == F.col("key"))
    # Most rows have no entry and stay. Rows that stand for their class but are repeated leave one of them.
    single = rows.join(found, same, "left_anti").select("row.*")
    repeated = rows.join(found.where("is_first"), same).groupBy("i", "k").agg(F.first("row").alias("row")).select("row.*")
    return single.unionByName(repeated)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the class of near duplicates that it belongs to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicate_classes(docs).drop("text_key")
