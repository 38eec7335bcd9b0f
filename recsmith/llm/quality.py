"""Quality rules for documents as a short-circuit cascade.

Two fixed limits come first: a document needs enough words and mustn't consist of repeated
phrases. Each document that passes them runs through a list of rules until one rejects it.
The order of the rules doesn't change any verdict, only the time, so it is chosen from a
sample: each rule's cost and the share that it rejects are measured there, and rules that
reject most for their cost come first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recsmith.llm.batches import Pieces, filled, slices, sums, text_bytes, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents whose rows measure the rules; they set the order only.
SAMPLE_ROWS = 2000
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def repeated_words(found: Pieces) -> np.ndarray:
    """For each text: words in a window of three words that occurs twice or more in it."""
    codes, n = found.codes.astype(np.int64), len(found.codes)
    doc = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    marked = np.zeros(n, bool)
    if n >= 3:
        base = len(found.distinct) + 1
        window = codes[:-2] * base + codes[1:-1]
        if base**3 >= 1 << 62:  # number the pairs, so that three words still fit an integer
            window = np.unique(window, return_inverse=True)[1]
        window = window * base + codes[2:]
        at = np.flatnonzero(doc[:-2] == doc[2:])
        at = at[np.argsort(window[at], kind="stable")]
        same = (window[at[1:]] == window[at[:-1]]) & (doc[at[1:]] == doc[at[:-1]])
        twice = at[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(at) else at
        for i in range(3):
            marked[twice + i] = True
    return sums(marked, found.offsets)


class Texts:
    """Measures of a slice of texts, each computed when first asked for."""

    def __init__(self, texts: pa.Array):
        self.texts = filled(texts)
        self.data, self.cuts = text_bytes(self.texts)

    def take(self, rows: np.ndarray) -> Texts:
        """The measures of some of the texts. Words are numbered once and shared."""
        part = Texts(self.texts.take(pa.array(rows)))
        part.n_words = self.n_words[rows]
        return part

    def _count(self, bytes_of: np.ndarray) -> np.ndarray:
        return sums(bytes_of, self.cuts)

    @cached_property
    def found(self) -> Pieces:
        return words(self.texts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.found.offsets)

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self._count(((self.data & 0xC0) != 0x80) & ~_BLANK[self.data])

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count(_SYMBOL[self.data])

    @cached_property
    def n_marks(self) -> np.ndarray:
        return self._count((self.data == ord("!")) | (self.data == ord("?")))

    @cached_property
    def n_digits(self) -> np.ndarray:
        return self._count((self.data >= 48) & (self.data <= 57))

    @cached_property
    def capitals(self) -> tuple[np.ndarray, np.ndarray]:
        """Capital and small ASCII letters."""
        big, small = (self.data >= 65) & (self.data <= 90), (self.data >= 97) & (self.data <= 122)
        return self._count(big), self._count(small)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with a word, and those of them that equal an earlier line."""
        full, again = [], []
        for text in self.texts.to_pylist():
            own = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
            full.append(len(own))
            again.append(len(own) - len(set(own)))
        return np.array(full, np.int64), np.array(again, np.int64)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        return repeated_words(self.found)


@dataclass(frozen=True)
class Rule:
    """``rejects`` gives a truth value for each text."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


RULES = (
    Rule("symbols", lambda t: t.n_symbols > 0.1 * t.n_words),
    Rule("exclamations", lambda t: t.n_marks > 0.5 * t.n_words),
    Rule("digits", lambda t: t.n_digits > 0.3 * t.word_chars),
    Rule("word length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 20 * t.n_words)),
    Rule("capitals", lambda t: t.capitals[0] > t.capitals[1]),
    Rule("repeated lines", lambda t: t.lines[1] > 0.5 * t.lines[0]),
)


def cascade(texts: Texts, rows: np.ndarray, rules: Iterable[Rule]) -> np.ndarray:
    """Those of ``rows`` that no rule rejects. Later rules see only what earlier ones left."""
    for rule in rules:
        if not len(rows):
            break
        rows = rows[~rule.rejects(texts.take(rows))]
    return rows


def base_failed(texts: Texts) -> np.ndarray:
    """Too few words, or too many of them in repeated phrases."""
    return (texts.n_words < MIN_WORDS) | (100 * texts.n_repeat_words > MAX_REPEATED_PERCENT * texts.n_words)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """Rules by rejections for their cost, best first. They are measured on some ``sample_rows`` documents from all
    parts of the table, where they lie; only the sums are sent."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = Texts(part.column("text"))
            rows = np.flatnonzero(~base_failed(texts))
            for i, rule in enumerate(rules if len(rows) else ()):
                began = time.perf_counter()
                rejected = int(rule.rejects(texts.take(rows)).sum())
                yield pa.RecordBatch.from_pydict({"rule": [i], "rejected": [rejected], "s": [time.perf_counter() - began]})

    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select("text").sample(share, seed=7).mapInArrow(measure, "rule long, rejected long, s double")
    found = sample.groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("s").alias("s")).collect()
    value = {r["rule"]: r["rejected"] / max(r["s"], 1e-9) for r in found}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-value.get(i, 0.0), i)))


_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_texts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measures: bool = True) -> DataFrame:
    """``docs`` with the verdict columns ``base_failed`` and ``kept``, and with ``measures`` the counts behind them.

    A null or empty text has no words, so it isn't kept. Repeated rows get the same verdict.
    Columns that already have one of the new names are replaced.
    """
    ordered = order_rules(docs, rules)
    new = [T.StructField(n, T.LongType()) for n in _MEASURES if measures]
    new += [T.StructField(n, T.BooleanType()) for n in ("base_failed", "kept")]
    keep = [f for f in docs.schema if f.name not in {n.name for n in new}]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = Texts(part.column("text"))
            failed = base_failed(texts)
            kept = np.zeros(len(failed), bool)
            kept[cascade(texts, np.flatnonzero(~failed), ordered)] = True
            made = [texts.n_words, texts.word_chars, texts.n_symbols, texts.lines[1], texts.n_repeat_words] if measures else []
            yield pa.RecordBatch.from_arrays(
                [*(part.column(f.name) for f in keep), *(pa.array(m.astype(np.int64)) for m in made), pa.array(failed), pa.array(kept)],
                [*(f.name for f in keep), *(n.name for n in new)])

    return docs.mapInArrow(run, T.StructType([*keep, *new]))


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns only."""
    # The verdict gets a name that no column has, so that clashing columns survive.
    judged = judge_texts(docs.select("text", F.struct("*").alias("row")), measures=False)
    return judged.where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of all documents."""
    return judge_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
