"""Conversations formatted as training windows of a token budget.

A window is a run of whole turns. Every window starts with the conversation's system
turn, if it has one, and repeats recent turns up to a limit, so that each answer keeps
some context. Running totals of turn tokens decide where a window ends. The loss mask
covers each assistant text once: in the window where its turn is new.

Turns are written as ``<s>role``, a line break, the text and ``</s>``. Control strings
inside a text get a backslash after their first character, which reading takes out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.bpe import Vocabulary, codec

WINDOW_TOKENS, HISTORY_TOKENS = 1024, 256
#: Tokens that the marks around a turn take, at most.
MARK_TOKENS = 8

_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]|SYS\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]|SYS\]))")
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _one_line(role: str) -> str:
    """A role as it stands in a turn's first line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line), flags=re.S)


def count_tokens(turns: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` (nulls as empty) and ``tokens``."""
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            tokens = [per_text for _, per_text, _, _ in own.encode(batch.column(3))]
            total = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total)], names=[*batch.schema.names, "tokens"])

    text = F.coalesce("text", F.lit("")).alias("text")
    role = F.coalesce("role", F.lit("")).alias("role")
    return turns.select("conv_id", "turn", role, text).mapInArrow(
        count, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, tokens bigint")


class _Windows:
    """Turns of one conversation, added in order; gives back full windows."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: tuple[str, str, int] | None = None
        self.recent: list[tuple[str, str, int]] = []  # already written, newest last
        self.new: list[tuple[str, str, int]] = []
        self.number = 0

    def _context(self, first_new: int) -> list[tuple[str, str, int]]:
        """The system turn and the newest written turns that fit before a new turn."""
        room = min(self.history, self.budget - first_new - (self.system[2] if self.system else 0))
        fits = int(np.searchsorted(np.cumsum([t[2] for t in reversed(self.recent)]), room, "right"))
        return ([self.system] if self.system else []) + self.recent[len(self.recent) - fits:]

    def add(self, role: str, text: str, tokens: int) -> dict | None:
        turn = (role, text, tokens + MARK_TOKENS)
        done = None
        if self.new and sum(t[2] for t in self.context + self.new) + turn[2] > self.budget:
            done = self.close()
        if not self.new:
            self.context = self._context(turn[2])
        self.new.append(turn)
        return done

    def close(self) -> dict:
        """The window as text, the number of repeated turns at its start, and the
        spans (code points) that the loss covers."""
        parts, spans, at = [], [], 0
        for i, (role, text, _) in enumerate(self.context + self.new):
            head, body = f"<s>{_one_line(role)}\n", escape(text)
            if i >= len(self.context) and role == "assistant":
                spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += [head, body, "</s>"]
            at += len(head) + len(body) + 4
        row = {"window": self.number, "text": "".join(parts), "repeated": len(self.context), "loss": spans}
        written = self.new
        if self.number == 0 and written[0][0] == "system":
            self.system, written = written[0], written[1:]
        self.recent += written
        total = 0
        for k in range(len(self.recent) - 1, -1, -1):
            total += self.recent[k][2]
            if total > self.history:
                del self.recent[:k + 1]
                break
        self.new = []
        self.number += 1
        return row


def format_conversations(
    turns: DataFrame, vocabulary: Vocabulary, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS,
) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (from 0), ``text``, ``repeated`` (turns at
    its start that an earlier window has too) and ``loss`` (spans of ``text``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns of equal number go by
    role, then text; repeated rows are turns of their own; a null ``conv_id`` is one
    conversation. No turn is cut: one that exceeds the budget has a window with no
    history. A conversation streams through a task, which holds one window of it.
    """
    order = ["conv_id", "turn", "role", "text"]
    counted = count_tokens(turns, vocabulary).repartition("conv_id").sortWithinPartitions(*order)
    kind = counted.schema["conv_id"].dataType
    fields = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("repeated", pa.int32()),
                        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, windows, rows, size = None, None, [], 0
        for batch in batches:
            for conv_id, _, role, text, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                if windows is None or conv_id != own:
                    if windows:
                        rows.append({"conv_id": own, **windows.close()})
                    own, windows = conv_id, _Windows(budget, history)
                if done := windows.add(role, text, tokens):
                    rows.append({"conv_id": own, **done})
                size += len(text)
                if size > 1 << 21:
                    yield pa.RecordBatch.from_pylist(rows, fields)
                    rows, size = [], 0
        if windows:
            rows.append({"conv_id": own, **windows.close()})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, fields)

    return counted.withColumn("conv_id", F.col("conv_id").cast("bigint")).mapInArrow(
        write, "conv_id bigint, window int, text string, repeated int, loss array<struct<start:int,end:int>>"
    ).withColumn("conv_id", F.col("conv_id").cast(kind))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a window."""
    return [(_role(role), unescape(body)) for role, body in _TURN.findall(text)]


def read_back(windows: DataFrame) -> DataFrame:
    """Reads conversations back from their windows: ``n_turns``, ``turns_sha256`` over
    role, line break, text, line break of each turn, ``loss_chars`` and ``loss_sha256`` of
    all text under the loss mask, and ``formatted_chars``."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = windows.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, rows = None, []

        def close() -> None:
            rows.append((state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]))

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), [first.type, *[pa.int64(), pa.string()] * 2, pa.int64()])], names=names)

        for batch in batches:
            first = batch.column(0)
            for conv_id, _, text, repeated, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or state[0] != conv_id:
                    if state:
                        close()
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = read_turns(text)[repeated:]
                state[1] += len(turns)
                state[2].update("".join(f"{role}\n{body}\n" for role, body in turns).encode())
                for span in loss:
                    learned = unescape(text[span["start"]:span["end"]])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(text)
            if rows:
                yield batch_of(rows)
                rows.clear()
        if state:
            close()
            yield batch_of(rows)

    return (windows.select("conv_id", "window", "text", "repeated", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "window").mapInArrow(
                read, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                      "loss_sha256 string, formatted_chars bigint"))
