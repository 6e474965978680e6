"""Formats conversations for training with any chat template.

The template is a black box: a function from turns to text.  It is called on
growing prefixes of a conversation, and two consecutive outputs are compared:
what the longer one adds is the span of the last turn.  A template whose longer
output doesn't begin with the shorter one rewrites history, which is reported
for the turn that caused it.  Prefixes begin at the first turn, as a template
may use any earlier turn.  A template declared ``local`` is called on the last
few turns only, and then no conversation, however long, is ever held whole.

Where an assistant's text lies is found the same way: the turn is rendered twice
more with one-letter texts, which differ in that place alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOK_BACK = 2
CONTROL = r"(?=/?s>|/?INST\]|</?SYS>>|\|)"
FORMATTED = (
    "conv_id long, position long, formatted string, loss_start int, loss_end int, rewrites_history boolean, "
    "text_kept boolean"
)


@dataclass(frozen=True)
class Turn:
    """One turn; ``position`` counts from 0 at the start of the conversation."""

    position: int
    role: str
    text: str


def escape(text: str) -> str:
    """Puts a backslash into every control string, so that a text can't end its turn."""
    return re.sub(rf"([<\[]\\*){CONTROL}", r"\1\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(rf"([<\[]\\*)\\{CONTROL}", r"\1", text)


def local(template: Callable[[list[Turn]], str]) -> Callable[[list[Turn]], str]:
    """Declares that a turn's text depends on no turn but itself and the ``LOOK_BACK`` before it."""
    template.look_back = LOOK_BACK
    return template


@local
def tagged_template(turns: list[Turn]) -> str:
    """``<|role|>text</s>`` for every turn, with ``<s>`` before the first of the conversation."""
    return "".join(
        f"{'' if t.position else '<s>'}<|{escape(t.role)}|>{escape(t.text)}</s>" for t in turns
    )


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one turn of the tagged template."""
    role, text = re.fullmatch(r"(?:<s>)?<\|(.*?)\|>(.*)</s>", formatted, re.DOTALL).groups()
    return unescape(role), unescape(text)


def text_place(template: Callable[[list[Turn]], str], turns: list[Turn], rendered: str) -> tuple[int, int] | None:
    """Where the last turn's text begins and ends in ``rendered``, the output for ``turns``.

    None where the text around it depends on it, or it isn't shown.
    """
    one, other = (template([*turns[:-1], replace(turns[-1], text=letter)]) for letter in "ab")
    start = next((i for i, (a, b) in enumerate(zip(one, other, strict=False)) if a != b), None)
    if start is None or one[start + 1 :] != other[start + 1 :]:
        return None
    end = len(rendered) - len(one) + start + 1
    return (start, end) if end >= start and rendered[:start] == one[:start] and rendered[end:] == one[start + 1 :] else None


def spans(template: Callable[[list[Turn]], str], turns: Iterable[Turn]) -> Iterator[tuple[str, bool]]:
    """For each turn, the text it adds and whether it changed earlier text."""
    return ((added, rewrites) for added, rewrites, _ in located_spans(template, turns, ()))


def located_spans(
    template: Callable[[list[Turn]], str], turns: Iterable[Turn], roles: Iterable[str] = ("assistant",)
) -> Iterator[tuple[str, bool, tuple[int, int] | None]]:
    """As :func:`spans`, with the place of the turn's own text in what it adds, for turns of ``roles``.

    Where earlier text changed, the text from the first change on is given.
    A ``local`` template that looks back further than declared is caught where
    the longer and the shorter window differ.
    """
    look_back = getattr(template, "look_back", None)
    window: list[Turn] = []
    after = ""
    for turn in turns:
        before = after if look_back is None else template(window) if window else ""
        after = template([*window, turn])
        kept = after.startswith(before)
        if not kept:
            same = next((i for i, (a, b) in enumerate(zip(before, after, strict=False)) if a != b), min(len(before), len(after)))
        added = after[len(before) if kept else same :]
        if kept and len(window) == look_back:
            kept = template([*window[1:], turn]).endswith(added)
        place = text_place(template, [*window, turn], after) if turn.role in roles else None
        before_added = len(after) - len(added)
        place = (place[0] - before_added, place[1] - before_added) if place and place[0] >= before_added else None
        yield added, not kept, place
        window.append(turn)
        if look_back is not None:
            window = window[-look_back:]


def _conversations(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Rows of the sorted partition by conversation, one batch in memory at a time."""
    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in columns), strict=True))
    return groupby(rows, key=itemgetter(0))


def _batched(rows: Iterable[tuple], schema: pa.Schema, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, str))
        if size > limit:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def format_conversations(turns: DataFrame, template: Callable[[list[Turn]], str] = tagged_template) -> DataFrame:
    """One row per turn with the text it adds to its formatted conversation.

    Turns are ordered by ``turn``, then role and text; NULL roles and texts read
    as empty.  ``loss_start`` and ``loss_end`` mark an assistant's text within
    ``formatted``, and are NULL elsewhere.  ``text_kept`` is false for assistants
    whose text can't be located or is shown otherwise than as it is or escaped,
    trimmed for instance, and NULL for other roles.  Rows come out in order within each
    partition, and a conversation lies in one partition.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()),
        ("loss_start", pa.int32()), ("loss_end", pa.int32()), ("rewrites_history", pa.bool_()),
        ("text_kept", pa.bool_()),
    ])

    def of_conversation(conv_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        last: list[Turn] = []

        def each() -> Iterator[Turn]:
            for i, (_, role, text) in enumerate(rows):
                last[:] = [Turn(i, role, text)]
                yield last[0]

        for formatted, rewrites, place in located_spans(template, each()):
            turn, (start, end) = last[0], place or (None, None)
            kept = None
            if turn.role == "assistant":
                kept = place is not None and formatted[start:end] in (turn.text, escape(turn.text))
            yield conv_id, turn.position, formatted, start, end, rewrites, kept

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _conversations(batches, "conv_id", "role", "text")
        yield from _batched((r for conv_id, rows in found for r in of_conversation(conv_id, rows)), schema)

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    ordered = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInArrow(formatted, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation of ``format_conversations``, read back from its text.

    ``turns_sha256`` is over role, newline, text and newline of every turn and
    ``loss_sha256`` over all text under the loss mask, both unescaped.  Digests
    and counts are carried from turn to turn, so memory doesn't grow with a
    conversation; a digest is sequential, so one conversation is one task's.
    """
    names = [
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ]

    def digest(conv_id: int, rows: Iterator[tuple]) -> tuple:
        turns, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for _, formatted, start, end in rows:
            role, text = read_turn(formatted)
            turns.update(f"{role}\n{text}\n".encode())
            n, chars = n + 1, chars + len(formatted)
            if start is not None:
                masked = unescape(formatted[start:end])
                loss.update(masked.encode())
                loss_chars += len(masked)
        return conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _conversations(batches, "conv_id", "formatted", "loss_start", "loss_end")
        yield from _batched((digest(conv_id, rows) for conv_id, rows in found), pa.schema(names))

    return formatted.mapInArrow(
        digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
