"""Conversations as training text: a template's marks around each turn, and which parts carry the loss.

A template declares the roles, which role may follow which, and whose texts a model
learns from. A state machine walks through each conversation in order, notes the first
turn that the template doesn't allow, and emits segments of text, each with its loss
flag. Control strings inside texts are broken up by an escape sign, which reading
takes out again, so the segments give back every turn unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.text import NO_ID

_SEGMENT = "conv_id long, turn_no long, text string, loss boolean, in_order boolean"
_DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


@dataclass(frozen=True)
class Template:
    """A turn is ``begin``, the role, a line break, the text and ``end``.

    ``follows`` has the roles after which each role may come; "" stands for the start.
    """

    begin: str = "<turn>"
    end: str = "</turn>\n"
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"system": ("",), "user": ("", "system", "assistant"), "assistant": ("user",)}
    )
    learned: tuple[str, ...] = ("assistant",)

    def escape(self, text: str) -> str:
        r"""``text`` without control strings: "\" is doubled, and parts their first two characters."""
        text = text.replace("\\", "\\\\")
        for mark in (self.begin, self.end.strip()):
            text = text.replace(mark, f"{mark[0]}\\{mark[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def header(self, role: str) -> str:
        return self.begin + self.escape(role).replace("\n", "\\\n") + "\n"

    def read(self, formatted: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        inside = formatted.removeprefix(self.begin).removesuffix(self.end)
        role = re.match(r"(?:[^\\\n]|\\.)*", inside, flags=re.DOTALL).group()
        return self.unescape(role), self.unescape(inside[len(role) + 1 :])


def _segments(batches: Iterator[pd.DataFrame], template: Template) -> Iterator[pd.DataFrame]:
    """Three segments for each turn; the state is carried from batch to batch."""
    conversation, state, turn_no, in_order = None, "", 0, True
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
            if conv_id != conversation:
                conversation, state, turn_no, in_order = conv_id, "", 0, True
            in_order = in_order and state in template.follows.get(role, ())
            state = role
            learned = role in template.learned
            for part, loss in ((template.header(role), False), (template.escape(text), learned), (template.end, False)):
                rows.append((conv_id, turn_no, part, loss, in_order))
            turn_no += 1
        yield pd.DataFrame(rows, columns=["conv_id", "turn_no", "text", "loss", "in_order"])


class _Reader:
    """Digests of one conversation, read back from its segments as they pass."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.learned = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.open: list[str] = []
        self.in_order = True

    def add(self, template: Template, text: str, loss: bool, in_order: bool) -> None:
        self.formatted_chars += len(text)
        self.in_order = in_order
        self.open.append(text)
        if loss:
            own = template.unescape(text)
            self.loss_chars += len(own)
            self.learned.update(own.encode())
        elif text == template.end:
            role, own = template.read("".join(self.open))
            self.turns.update(f"{role}\n{own}\n".encode())
            self.n_turns += 1
            self.open = []

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.formatted_chars, self.in_order


def _digests(batches: Iterator[pd.DataFrame], template: Template) -> Iterator[pd.DataFrame]:
    reader, columns = None, [c.split()[0] for c in _DIGEST.split(", ")]
    for batch in batches:
        done = []
        for conv_id, _, text, loss, in_order in batch.itertuples(index=False):
            if reader is None or reader.conv_id != conv_id:
                done += [reader.row()] if reader else []
                reader = _Reader(conv_id)
            reader.add(template, text, loss, in_order)
        yield pd.DataFrame(done, columns=columns)
    if reader:
        yield pd.DataFrame([reader.row()], columns=columns)


def _formatted(conversations: DataFrame, template: Template) -> DataFrame:
    """Segments in order within each partition, which holds whole conversations."""
    turns = conversations.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(lambda b: _segments(b, template), _SEGMENT)


def _null_conversations(result: DataFrame) -> DataFrame:
    return result.withColumn("conv_id", F.nullif("conv_id", F.lit(NO_ID)))


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """``(conv_id, turn_no, text, loss, in_order)``: the segments of all ``conversations(conv_id, turn, role, text)``.

    Turns count from 0 in the order of ``turn``; equal or null turns are ordered by role
    and text, null turns first, and repeated rows stay. ``in_order`` is false from the first
    turn on that the template doesn't allow there; such turns are formatted like others. A
    null text or role counts as empty, and rows without a conversation form one. Other
    columns are ignored. Conversations stream through a task turn by turn, so one of any
    length needs no more memory than its longest turns.
    """
    return _null_conversations(_formatted(conversations, template))


def conversation_digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, in_order)``, read back from the segments.

    The digests are those of every role and text, each followed by a line break, and of
    the text under the loss mask without anything between. Odd rows as in ``format_conversations``.
    """
    return _null_conversations(_formatted(conversations, template).mapInPandas(lambda b: _digests(b, template), _DIGEST))
