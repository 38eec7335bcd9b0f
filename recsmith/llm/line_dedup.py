"""Removal of repeated runs of lines, found by winnowing over line hashes.

Every run of lines with at least ``min_words`` words is a window; the smallest line hash in
it is its fingerprint. Two documents that share such a run share its fingerprint, wherever
the run stands, so fingerprints seen at one position only rule out most lines at once.
At the positions that are left, the windows around a fingerprint, which reach from it both
ways, are compared as wholes: the earliest occurrence of a window stays, the lines of later
ones go. Together the windows cover a repeated run from its first line to its last.

Occurrences are never paired with each other but only with the earliest, so that a passage
in a third of all documents costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.llm.batches import slices
from recsmith.llm.tables import stored

MIN_WORDS = 50

_WINDOWS = "array<struct<window: binary, first: int, last: int>>"


def line_windows(text: str, min_words: int = MIN_WORDS) -> dict[int, list[tuple[bytes, int, int]]]:
    """Windows of a text by fingerprint position (a line number).

    From each line on, and up to each line, the shortest run with enough words is a window:
    (its hash, first line, last line). Blanks around a line don't count.
    """
    lines = [line.strip() for line in text.split("\n")]
    n_words = [len(line.split()) for line in lines]
    if sum(n_words) < min_words:
        return {}
    digests = [xxhash.xxh3_128_digest(line) for line in lines]
    spans, last, total = set(), -1, 0
    for first in range(len(lines)):  # shortest runs from each line on
        while total < min_words and last + 1 < len(lines):
            last += 1
            total += n_words[last]
        if total < min_words:
            break
        if n_words[first]:
            spans.add((first, last))
        total -= n_words[first]
    first, total = 0, 0
    for last in range(len(lines)):  # shortest runs up to each line
        total += n_words[last]
        while total - n_words[first] >= min_words:
            total -= n_words[first]
            first += 1
        if total >= min_words and n_words[last]:
            spans.add((first, last))
    found: dict[int, list[tuple[bytes, int, int]]] = {}
    least = -1
    for first, last in sorted(spans):  # both ends only grow, so most windows keep the minimum before them
        if not first <= least <= last:
            # Blank lines never count: the next branch doesn't see them.
            least = min((i for i in range(first, last + 1) if n_words[i]), key=lambda i: (digests[i], -i))
        else:
            least = min(least, last, key=lambda i: (digests[i], -i))
        found.setdefault(least, []).append((xxhash.xxh3_128_digest(b"".join(digests[first : last + 1])), first, last))
    return found


def without_lines(text: str, runs: list[dict]) -> str:
    """The text without the runs of lines (``first`` to ``last``, counted from 0; they may overlap)."""
    kept, at, lines = [], 0, text.split("\n")
    for run in sorted(runs, key=lambda r: r["first"]):
        kept += lines[at : run["first"]]
        at = max(at, run["last"] + 1)
    return "\n".join(kept + lines[at:])


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later occurrences of repeated runs: ``doc_id``, ``text_key`` (a hash of the text) and ``runs`` of lines."""

    def fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("window", pa.binary()), ("first", pa.int32()), ("last", pa.int32())]))
        for part in slices(batches, "text"):
            doc_ids, keys, hashes, windows = [], [], [], []
            for doc_id, key, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text_key", "text"))):
                lines = text.split("\n")
                for i, found in line_windows(text, min_words).items():
                    doc_ids.append(doc_id)
                    keys.append(key)
                    hashes.append(xxhash.xxh3_64_intdigest(lines[i].strip()) - (1 << 63))
                    windows.append([dict(zip(("window", "first", "last"), w)) for w in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, part.schema.field("doc_id").type), pa.array(keys, pa.int64()),
                 pa.array(hashes, pa.int64()), pa.array(windows, kind)],
                ["doc_id", "text_key", "fingerprint", "windows"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
                         .mapInArrow(fingerprints, f"doc_id {kind}, text_key long, fingerprint long, windows {_WINDOWS}"))
    often = found.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    windows = (found.join(often, "fingerprint", "left_semi")
               .select("doc_id", "text_key", F.inline("windows")))
    place = F.struct("doc_id", "text_key", "first", "last")
    earliest = (windows.groupBy("window").agg(F.min(place).alias("kept"), F.count("*").alias("n"))
                .where("n > 1").select("window", "kept"))
    same_text = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))
    later = windows.join(earliest, "window").select(
        "doc_id", "text_key", "last",
        # Within one text a window may overlap the one that stays.
        F.when(same_text, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first")).alias("first"))
    return (later.where("first <= last").groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("first", "last")).alias("runs")))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each run of lines of at least ``min_words`` words only where it stands first.

    First means the smallest ``doc_id``, then the upper line. Shorter repeats stay. A text may
    become empty; its row remains, and null stays null. Rows that repeat both id and text count
    as one document and stay alike. All columns are returned, whatever their names.
    """
    runs = repeated_lines(docs, min_words)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    marked = rows.join(runs, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            texts = [t if r is None or t is None else without_lines(t, r)
                     for t, r in zip(part.column("text").to_pylist(), part.column("runs").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    other = [f for f in docs.schema if f.name != "text"]
    rest = F.struct(*(F.col("row")[f.name].alias(f.name) for f in other)).alias("row")
    shape = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in other)
    done = marked.select(rest, F.col("row.text").alias("text"), "runs").mapInArrow(cut, f"row struct<{shape}>, text string")
    return done.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later repeats of passages of 50 words or more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
