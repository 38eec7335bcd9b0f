"""Grouping of spelling variants: words that differ by one letter, and the form most writers use.

Letters are hashed to a few symbols, which shortens the list of strings that a typing error can
lead to. Each word is reduced so, and every string one edit away from its reduced form is joined
with the reduced forms of the vocabulary. The words themselves decide on what is found: their
reduced forms are equal or one edit apart whenever the words are.

An inserted letter is a deleted one seen from the other word, and of two symbols at a place one is the
larger. So a word lists its deletions and its smaller replacements only, and each pair of words turns
up once. Strings are sent as 64-bit hashes, which follow from prefix sums without being spelled out:
the work for a word grows with its length, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.llm.batches import filled, slices, text_bytes
from recsmith.llm.tables import stored

#: Words are letters A to Z and U+00C0 to U+00FF, at least so many, found at least so often.
LETTERS, TIMES = 7, 2
#: A form is at least so many times as frequent as its variant.
RATIO = 10
#: Longer words are represented by a digest until their candidates are known.
LONG = 64
_WORDS = 4096
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def word_counts(docs: DataFrame, letters: int = LETTERS, times: int = TIMES) -> DataFrame:
    """Words of all whole texts with their number ``n``, for words of some length and frequency.

    A to Z count as lower case. Null and empty texts have no words, and repeated rows count as often as they
    occur. A very long text is read in one task; only its distinct words go on.
    """
    letter = np.zeros(256, bool)
    letter[[*range(65, 91), *range(97, 123), 0xC3]] = True  # 0xC3 begins the letters from U+00C0 to U+00FF

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, cuts = text_bytes(filled(part.column("text")))
            keep = letter[data]
            keep[1:] |= data[:-1] == 0xC3
            data = np.where(keep, data | ((data >= 65) & (data <= 90)).astype(np.uint8) * 32, 32).astype(np.uint8)
            spaced = pa.StringArray.from_buffers(len(part), pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
            found = pc.split_pattern(spaced, " ").flatten().dictionary_encode()
            n = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
            long = pc.greater_equal(pc.utf8_length(found.dictionary), max(letters, 1))
            yield pa.RecordBatch.from_arrays([found.dictionary.filter(long), pa.array(n).filter(long)], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def symbols_for(n_words: int) -> int:
    """Number of symbols that keeps the words with equal reduced forms few at any size of the vocabulary."""
    return max(4, round(n_words ** 0.125))


def reduced_keys(words: pa.Array, symbols: int, near: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words' reduced forms: number of the word, key, and whether it is the word's own form.

    ``near`` adds the strings that one deletion or one smaller symbol makes of a reduced form.
    """
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
    size = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    symbol = (letters * _BASE >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)
    ends, number = np.cumsum(size), np.arange(len(words))
    power = np.cumprod(np.full(int(size.max(initial=0)) + 1, _BASE, np.uint64)) * _INVERSE
    word = np.repeat(number, size)
    place = power[np.arange(len(letters)) - (ends - size)[word]]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbol * place)])
    before = total[:-1] - total[(ends - size)[word]]
    own = total[ends] - total[ends - size]
    if not near:
        return number, own, np.ones(len(own), bool)
    first = np.ones(len(letters), bool)  # of equal symbols in a row, one deletion is enough
    first[1:] = (symbol[1:] != symbol[:-1]) | (word[1:] != word[:-1])
    deleted = (before + (own[word] - before - symbol * place) * _INVERSE)[first]
    smaller = (symbol - np.uint64(1)).astype(np.int64)
    less = np.arange(int(smaller.sum())) - np.repeat(np.cumsum(smaller) - smaller, smaller) + 1
    replaced = np.repeat(own[word], smaller) - less.astype(np.uint64) * np.repeat(place, smaller)
    keys = np.concatenate([own, deleted, replaced])
    return np.concatenate([number, word[first], np.repeat(word, smaller)]), keys, np.arange(len(keys)) < len(own)


def _keyed(words: DataFrame, symbols: int, near: bool) -> DataFrame:
    """Rows of ``words`` (``word``, ``label``, ``n``) with their keys, without the words."""

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _WORDS):
                for part in slices([batch.slice(start, _WORDS)], "word", 1 << 20):
                    number, keys, own = reduced_keys(part.column("word"), symbols, near)
                    rows = part.select(["label", "n"]).take(pa.array(number))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(own), *rows.columns], ["key", "own", "label", "n"])

    return words.select("word", "label", "n").mapInArrow(make, "key long, own boolean, label string, n long")


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes one string of the other."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    one, two = (np.frombuffer(x.encode("utf-32-le"), "<u4") for x in (a, b))
    other = np.flatnonzero(one != two[: len(one)])
    at = int(other[0]) if len(other) else len(a)
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _really_near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        near = [one_edit(a.as_py(), b.as_py()) for a, b in zip(part.column("a"), part.column("b"))]
        yield part.filter(pa.array(near, pa.bool_()))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, each once.

    ``vocabulary`` has distinct ``word`` and their number ``n``. Returns ``a``, ``a_n``, ``b`` and ``b_n``.
    """
    symbols = symbols_for(vocabulary.count())
    size = F.char_length("word")

    def candidates(words: DataFrame) -> DataFrame:
        """Pairs of labels with reduced forms that are one edit apart or equal."""
        near = _keyed(words, symbols, True).select("key", "own", F.col("label").alias("a"), F.col("n").alias("a_n"))
        every = _keyed(words, symbols, False).select("key", F.col("label").alias("b"), F.col("n").alias("b_n"))
        return near.join(every, "key").where("not own or a < b")

    short = candidates(vocabulary.where(size <= LONG).withColumn("label", F.col("word"))).where(
        F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n")
    words = vocabulary.where(size >= LONG).withColumn("label", F.sha2(F.col("word").cast("binary"), 256))
    sides = [words.select(F.col("label").alias(s), F.col("word").alias(f"{s}_word")) for s in "ab"]
    long = candidates(words).join(sides[0], "a").join(sides[1], "b").select(F.col("a_word").alias("a"), "a_n", F.col("b_word").alias("b"), "b_n")
    long = long.where(F.greatest(F.char_length("a"), F.char_length("b")) > LONG)
    return short.unionByName(long.mapInArrow(_really_near, "a string, a_n long, b string, b_n long"))


def word_forms(vocabulary: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word of ``vocabulary`` (distinct ``word``, their number ``n``) with the form it is a variant of.

    ``form`` is the most frequent word that differs by one letter (ties: the first in code-point order), if it is
    at least ``ratio`` times as frequent; else null. ``root`` follows forms to the last, ``n_near`` counts the
    words that differ by one letter, and ``form_n`` is the form's number.
    """
    pair = "inline(array(struct(a as word, b as near, b_n as near_n), struct(b as word, a as near, a_n as near_n)))"
    best = near_words(vocabulary).selectExpr(pair).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")))
    links, most = found.where("form is not null").select("word", F.col("form").alias("root")), found.agg(F.max("n")).first()[0] or 1
    reach, steps = 1, 0  # each form is more frequent by the ratio, so chains are short
    while ratio**steps <= most:
        steps += 1
    while reach < steps:  # each turn doubles how far the links reach
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        reach *= 2
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of all whole texts, grouped to the forms they are variants of. An empty table gives no words."""
    return word_forms(stored(word_counts(docs)))
