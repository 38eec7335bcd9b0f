"""Formatting of conversations for training, with a mask of what the model is to say.

Each conversation is rendered with a compiled template. Control strings inside texts are
escaped, so they can't end a turn or begin one, and the escape can be undone: formatted
conversations can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.llm.template import compile_template

#: One line for the role, then the text. What an assistant says is marked for learning.
TURNS = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | role }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | text }}{% endgeneration %}"
    "{% else %}{{ turn.text | text }}{% endif %}<|im_end|>\n{% endfor %}"
    "{% if answer_next %}<|im_start|>assistant\n{% endif %}"
)
_FORMATTED = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str | None) -> str:
    """Put a backslash into every ``<|``. One that already has backslashes there gets one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str | None) -> str:
    """A role on one line."""
    return escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """Undo :func:`escape_role`."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape_role(role), unescape(text)) for role, text in _FORMATTED.findall(formatted)]


def format_chats(turns: DataFrame, template: str = TURNS, answer_next: bool = False) -> DataFrame:
    """Format conversations given as rows ``conv_id``, ``turn``, ``role``, ``text``.

    Returns ``conv_id``, ``formatted`` and ``learned``, the spans of characters to learn. Turns
    are in the order of ``turn`` (null first), then of role and text. A null role or text is
    empty, repeated rows are repeated turns, and rows without a ``conv_id`` are one conversation.
    ``answer_next`` ends each text with the beginning of an answer.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template, {"text": escape, "role": escape_role})
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for part in batches:
            done = [run(turns=t, answer_next=answer_next) for t in part.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("conv_id"), pa.array([text for text, _ in done], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in marked] for _, marked in done], spans)],
                ["conv_id", "formatted", "learned"])

    return chats.mapInArrow(render, f"conv_id {kind}, formatted string, learned array<struct<start: long, end: long>>")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return counts and digests of turns and learned text."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            rows = []
            for text, marked in zip(part.column("formatted").to_pylist(), part.column("learned").to_pylist()):
                found = read_back(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in marked)
                said = "".join(f"{role}\n{words}\n" for role, words in found)
                rows.append((len(found), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)]
            yield pa.RecordBatch.from_arrays(
                [part.column("conv_id"), *columns],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return format_chats(turns).mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
