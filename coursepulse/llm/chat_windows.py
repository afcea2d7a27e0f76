"""Training texts from conversations, cut into windows of a token budget.

A running sum of the turns' tokens decides where a window ends, always between
two turns.  Each further window starts with the conversation's system turn and as
much of the latest history as leaves room for its first new turn, so that it makes
sense on its own.  Those turns were
in an earlier window already, so they are outside the loss mask: the mask covers
every assistant text exactly once.

A turn is written as ``### role:``, a line break, its text, ``</turn>`` and a line
break.  A backslash before ``\\``, ``#``, ``:`` (in roles) and within ``</turn>``
keeps texts from imitating these marks, and reading removes it again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

BUDGET_TOKENS = 2048
HISTORY_TURNS = 2
HISTORY_SHARE = 0.25
TURN_END = "</turn>\n"

_WINDOWS = "conv_id long, window_no int, text string, n_repeated int, loss array<struct<start:int,end:int>>, n_tokens long"
_READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"
_LOSS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_ROWS = 256


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("#", "\\#").replace("</turn>", "<\\/turn>")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str

    def tokens(self) -> int:
        """About four bytes of text a token, and a few for the marks."""
        return len(self.text.encode()) // 4 + 4


class _Window:
    def __init__(self, conv_id: int, number: int, repeated: list[Turn]):
        self.conv_id, self.number, self.n_repeated = conv_id, number, len(repeated)
        self.parts: list[str] = []
        self.loss: list[dict[str, int]] = []
        self.size = self.tokens = 0
        for turn in repeated:
            self.add(turn, learn=False)

    def add(self, turn: Turn, learn: bool) -> None:
        head, body = f"### {escaped(turn.role).replace(':', chr(92) + ':')}:\n", escaped(turn.text)
        if learn:
            self.loss.append({"start": self.size + len(head), "end": self.size + len(head) + len(body)})
        self.parts += head, body, TURN_END
        self.size += len(head) + len(body) + len(TURN_END)
        self.tokens += turn.tokens()

    def row(self) -> tuple:
        return self.conv_id, self.number, "".join(self.parts), self.n_repeated, self.loss, self.tokens


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Turn]]:
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text")), strict=True):
            yield conv_id, Turn(role or "", text or "")


def _windows(turns: Iterator[tuple[int, Turn]], budget: int, history: int) -> Iterator[tuple]:
    """Holds one window and a few turns of history at a time, whatever the length
    of a conversation."""
    window, system, recent, started = None, [], [], False
    for conv_id, turn in turns:
        if not started or conv_id != window.conv_id:
            if started:
                yield window.row()
            window, started = _Window(conv_id, 0, []), True
            system, recent = [turn] if turn.role == "system" else [], []
        elif window.tokens + turn.tokens() > budget:
            yield window.row()
            repeated, left = [], min(budget * HISTORY_SHARE, budget - turn.tokens() - sum(old.tokens() for old in system))
            for old in reversed(recent):
                left -= old.tokens()
                if left < 0:
                    break
                repeated.insert(0, old)
            window = _Window(conv_id, window.number + 1, system + repeated)
        window.add(turn, learn=turn.role == "assistant")
        recent = [*recent, turn][-history:] if history and not (system and turn is system[0]) else recent
    if started:
        yield window.row()


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held, strict=True), types, strict=True)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held, strict=True), types, strict=True)], names=names)


def chat_windows(conversations: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TURNS) -> DataFrame:
    """Windows of ``conversations(conv_id, turn, role, text)``.

    Returns ``conv_id, window_no``, the formatted ``text``, ``n_repeated`` (leading
    turns that an earlier window held), ``loss`` (spans of the text to learn, in code
    points) and ``n_tokens`` (an estimate).  A turn that exceeds the budget together with the
    system turn gets a window of its own and is never cut; no other window exceeds it.

    Turns go by ``turn``, null first; equal ones by role and text, and repeated
    rows are turns of their own.  Null roles and texts count as empty.  Rows with a
    null conv_id form one conversation.  Other columns are ignored.
    """
    rows = conversations.selectExpr("CAST(conv_id AS BIGINT) AS conv_id", "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    names, types = ["conv_id", "window_no", "text", "n_repeated", "loss", "n_tokens"], [pa.int64(), pa.int32(), pa.string(), pa.int32(), _LOSS, pa.int64()]
    return ordered.mapInArrow(lambda batches: _batches(_windows(_turns(batches), budget, history), names, types), _WINDOWS)


def read_window(text: str) -> Iterator[tuple[Turn, int, int]]:
    """The turns of a formatted text, each with where its escaped text starts and
    ends."""
    at = 0
    head = re.compile(r"### ((?:\\.|[^\\:])*):\n", re.DOTALL)
    while at < len(text):
        found = head.match(text, at)
        end = text.index(TURN_END, found.end())
        yield Turn(unescaped(found[1]), unescaped(text[found.end() : end])), found.end(), end
        at = end + len(TURN_END)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    conv_id, started = None, False
    for batch in batches:
        for row in batch.to_pylist():
            if not started or row["conv_id"] != conv_id:
                if started:
                    yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, n_windows
                conv_id, started = row["conv_id"], True
                turns, loss, n_turns, loss_chars, chars, n_windows = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, 0
            for turn, _, _ in list(read_window(row["text"]))[row["n_repeated"] :]:
                turns.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            for span in row["loss"]:
                learned = unescaped(row["text"][span["start"] : span["end"]])
                loss.update(learned.encode())
                loss_chars += len(learned)
            chars += len(row["text"])
            n_windows += 1
    if started:
        yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, n_windows


def read_back(windows: DataFrame) -> DataFrame:
    """What ``chat_windows`` wrote, read from its texts and masks alone: per
    conversation the number and digest of its turns, the length and digest of all
    text under the mask, and the length of the formatted texts.

    The windows must come in order, as ``chat_windows`` returns them; sort windows
    that were stored by conv_id and window_no within partitions by conv_id.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return windows.mapInArrow(lambda batches: _batches(_read(batches), names, types), _READ)
