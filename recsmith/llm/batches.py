"""Helpers for Arrow batches of texts: bounded slices, distinct chunks and words, ragged arrays.

Most text work repeats itself: the same words occur in many documents. The helpers here
cut a slice of texts into pieces, number the distinct ones and give each document as a
run of numbers, so that costly work happens once for each distinct piece of a slice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 12 << 20
_MARK = "\x00"
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold at most ``limit`` bytes, or are a single text.

    Of a column of lists, the items count.
    """
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew so that rows with the same number in ``column`` are never apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        group = batch.column(column).to_numpy()
        start = int(np.searchsorted(group, group[-1]))  # of the last group, which may go on
        if held and (start or held[-1].column(column)[-1].as_py() != group[0]):
            yield pa.concat_batches([*held, batch.slice(0, start)])
            held = []
        elif start:
            yield batch.slice(0, start)
        held.append(batch.slice(start))
    if held:
        yield pa.concat_batches(held)


def filled(texts: pa.Array) -> pa.Array:
    """Texts with null as the empty text."""
    return pc.fill_null(texts.cast(pa.string()), "")


def runs(starts: np.ndarray, lengths: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Positions of the runs ``starts[i] : starts[i] + lengths[i]``, one after another for each i of ``index``."""
    n = lengths[index]
    ends = np.cumsum(n, dtype=np.int64)
    return np.repeat(starts[index] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i] : offsets[i + 1]]`` for every i; empty runs give 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class Pieces:
    """Texts as runs of numbered distinct pieces.

    Text ``order[i]`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    order: np.ndarray


def _pieces(lists: pa.ListArray, order: np.ndarray) -> Pieces:
    coded = lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return Pieces(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), offsets, order)


def chunks(texts: pa.Array, odd: str, cut) -> Pieces:
    """Cut texts before each space. Texts in which the pattern ``odd`` occurs need more care
    (runs of blanks, as a rule): the function ``cut`` splits them instead."""
    special = pc.match_substring_regex(texts, odd + "|" + _MARK).to_numpy(zero_copy_only=False)
    plain = texts.filter(pa.array(~special))
    lists = pc.split_pattern(pc.replace_substring(plain, " ", _MARK + " "), _MARK)
    if special.any():
        rest = pa.array([cut(t) for t in texts.filter(pa.array(special)).to_pylist()], pa.list_(pa.string()))
        lists = pa.concat_arrays([lists, rest])
    return _pieces(lists, np.concatenate([np.flatnonzero(~special), np.flatnonzero(special)]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts (one offset more than texts)."""
    _, offsets, data = texts.buffers()
    cuts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[cuts[0] : cuts[-1]], cuts - cuts[0]


def words(texts: pa.Array, lower: bool = False) -> Pieces:
    """Words of texts: runs of other characters than space, tab and the line ends (codes 9 to 13).
    ``lower`` maps the letters A-Z to a-z first."""
    data, cuts = text_bytes(texts)
    data = data.copy()
    data[_BLANK[data]] = 32
    if lower:
        data[(data >= 65) & (data <= 90)] += 32
    spaced = pa.StringArray.from_buffers(len(texts), pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
    found = _pieces(pc.split_pattern(spaced, " "), np.arange(len(texts)))
    nothing = pc.index(found.distinct, pa.scalar("", found.distinct.type)).as_py()
    if nothing >= 0:  # between two blanks
        keep = found.codes != nothing
        found.offsets = np.concatenate([[0], np.cumsum(keep)])[found.offsets]
        found.codes = found.codes[keep]
    return found
