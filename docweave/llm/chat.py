"""Render conversations with any chat template and find out what each turn contributed.

The template is a black box: a function from a list of ``(role, text)`` turns to a
string.  Successive prefixes of a conversation are rendered and compared: what the
longer one adds is the turn's span, and a template whose longer output does not start
with the shorter one has rewritten history.  Two probe texts rendered in a turn's
place show where its text lies inside its span, which gives the loss mask.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.session import ship_package

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, so that no text can open or close a turn."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The exact inverse of :func:`escape`."""
    return _ESCAPED.sub(r"<\1|", text)


def role_line(role: str) -> str:
    """A role on one line: line breaks and backslashes are written as two characters."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def read_role(line: str) -> str:
    """The exact inverse of :func:`role_line`."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def marked_turns(turns: Sequence[Turn]) -> str:
    """The default template: each turn as a start mark, its role, a line break, its text and an end mark."""
    return "".join(f"{TURN_START}{role_line(role)}\n{escape(text)}{TURN_END}\n" for role, text in turns)


def next_turn(formatted: str, at: int = 0) -> tuple[str, int, int, int] | None:
    """Read the turn of :func:`marked_turns` that starts at ``at`` by its marks alone.

    Returns its role, where its text begins and ends, and where the next turn starts;
    ``None`` while the turn is not closed.
    """
    close = formatted.find(TURN_END, at)
    if close < 0:
        return None
    if not formatted.startswith(TURN_START, at):
        raise ValueError(f"no turn starts at character {at}")
    line = formatted.find("\n", at, close)
    if line < 0 or formatted.find(TURN_START, at + 1, close) >= 0:
        raise ValueError(f"the turn at character {at} is malformed")
    return read_role(formatted[at + len(TURN_START) : line]), line + 1, close, close + len(TURN_END) + 1


def turn_span(template: Template, before: Sequence[Turn], shorter: str, turn: Turn) -> tuple[str, str, int, int, bool]:
    """Render ``turn`` after ``before``, whose own rendering is ``shorter``.

    Returns the whole output, what the turn adds to it, where its text begins and ends in
    that, and whether history changed.
    """
    longer = template([*before, turn])
    shared = len(shorter) if longer.startswith(shorter) else len(os.path.commonprefix([shorter, longer]))
    one, other = (template([*before, (turn[0], probe)]) for probe in "01")
    if one == other:  # the template leaves the text out
        return longer, longer[shared:], 0, 0, shared < len(shorter)
    start = len(os.path.commonprefix([one, other]))
    after = len(os.path.commonprefix([one[::-1], other[::-1]]))
    return longer, longer[shared:], max(0, start - shared), len(longer) - after - shared, shared < len(shorter)


def _rendered(template: Template, trained: Sequence[str], context: int | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, before, shorter, number = object(), [], "", 0
        for batch in batches:
            rows = []
            for key, role, text in zip(batch["conv"], batch["role"], batch["text"], strict=True):
                key = None if pd.isna(key) else key
                if key != current:
                    current, before, shorter, number = key, [], "", 0
                turn = (role or "", text or "")
                shorter, piece, start, end, rewrites = turn_span(template, before, shorter, turn)
                rows.append((key, number, piece, start, end, turn[0] in trained, rewrites))
                before.append(turn)
                if context is not None and len(before) > context:
                    del before[: len(before) - context]
                    shorter = template(before) if before else ""
                number += 1
            yield pd.DataFrame(rows, columns=["conv", "number", "piece", "text_start", "text_end", "trained", "rewrites"])

    return run


def format_chats(turns: DataFrame, template: Template = marked_turns, trained: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per turn: its ``conv`` and ``number``, the ``piece`` of output it adds, and its loss mask.

    The pieces of a conversation in order are its formatted text.  The loss falls on
    characters ``text_start`` to ``text_end`` of a piece where ``trained`` holds;
    ``rewrites`` tells that the template changed what it had written for earlier turns.
    Turns are ordered by ``turn``, then role and text, nulls first, so repeated rows
    stay and give repeated turns.  A null role or text counts as empty; rows without
    ``conv_id`` are one conversation.  An empty table gives an empty result.

    Rows of a conversation stay together, in order, in one partition.  Each turn is
    rendered after all turns before it, which takes time with the square of their number;
    each output serves as the prefix that the next one is compared with.
    A template whose output for a turn depends on a few turns before it at most can bear
    that number as its attribute ``context``; then only those are held and rendered, and
    a conversation may have any length.
    """
    ship_package(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.select(F.col("conv_id").alias("conv"), "turn", "role", "text")
        .repartition("conv")
        .sortWithinPartitions("conv", "turn", "role", "text")
        .mapInPandas(
            _rendered(template, tuple(trained), getattr(template, "context", None)),
            f"conv {kind}, number long, piece string, text_start int, text_end int, trained boolean, rewrites boolean",
        )
    )


class _Reader:
    """Reads one conversation back from its formatted text, which arrives piece by piece."""

    def __init__(self, key):
        self.key, self.open, self.masked = key, "", []
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def take(self, piece: str, mask: tuple[int, int] | None) -> None:
        """Add a piece and the span in it that bears loss; turns are read as soon as their end mark is there."""
        if mask:
            self.masked.append(tuple(len(self.open) + at for at in mask))
        self.open += piece
        self.chars += len(piece)
        at = 0
        while turn := next_turn(self.open, at):
            role, start, end, at = turn
            self.n_turns += 1
            self.turns.update(f"{role}\n{unescape(self.open[start:end])}\n".encode("utf-8", "surrogatepass"))
        for start, end in self.masked:
            text = unescape(self.open[start:end])
            self.loss_chars += len(text)
            self.loss.update(text.encode("utf-8", "surrogatepass"))
        self.open, self.masked = self.open[at:], []

    def row(self) -> tuple:
        if self.open:
            raise ValueError("the formatted text ends inside a turn")
        return self.key, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    reader = None
    for batch in batches:
        done = []
        for conv, number, piece, start, end, trained in zip(
            *(batch[c] for c in ("conv", "number", "piece", "text_start", "text_end", "trained")), strict=True
        ):
            if number == 0:
                if reader:
                    done.append(reader.row())
                reader = _Reader(None if pd.isna(conv) else conv)
            reader.take(piece, (start, end) if trained else None)
        yield pd.DataFrame(done, columns=names)
    if reader:
        yield pd.DataFrame([reader.row()], columns=names)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, sizes and SHA-256 digests of its turns and loss text, read back from the formatted text.

    Roles and texts come from the marks in the default format, the loss text from the
    loss mask over it.  Text that does not read back as turns is an error.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    return format_chats(turns).mapInPandas(
        _digests,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
