"""Formatting conversations for training so that they can be read back exactly.

Grammar of a formatted conversation::

    conversation := turn*
    turn         := "[INST] " text " [/INST]"          of the user
                  | "<s>" text "</s>"                  of the assistant
                  | "[ROLE " name "] " text " [/ROLE]" of anyone else

A text may hold such control strings itself.  Each rendered part is parsed again
and compared with its source; turns that come back changed are escaped.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import ship_package

USER, ASSISTANT = "user", "assistant"
PART_TURNS, PART_CHARS = 1000, 1_000_000
Turn = tuple[str, str]

_OPEN = re.compile(r"\[INST\] |<s>|\[ROLE ([^\]]*)\] ")
_CONTROL = r"(?=\\*/?(?:INST\]|s>|ROLE[ \]]))"
_TO_ESCAPE = re.compile(r"([\[<])" + _CONTROL)
_ESCAPED = re.compile(r"([\[<])\\" + _CONTROL)


def escape(text: str) -> str:
    """Puts a backslash behind the bracket of each control string, escaped ones included."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _render_turn(turn: Turn, escaped: bool) -> str:
    role, text = turn
    text = escape(text) if escaped else text
    if role == USER:
        return f"[INST] {text} [/INST]"
    if role == ASSISTANT:
        return f"<s>{text}</s>"
    return f"[ROLE {quote(role, safe='')}] {text} [/ROLE]"


def parse(rendered: str) -> tuple[list[Turn], list[tuple[int, int]]] | None:
    """The turns and the positions of their texts; None if the string is not of the grammar."""
    turns, places, at = [], [], 0
    while at < len(rendered):
        opened = _OPEN.match(rendered, at)
        if not opened:
            return None
        role = {"[": USER, "<": ASSISTANT}[opened[0][0]] if opened[1] is None else unquote(opened[1])
        close = {USER: " [/INST]", ASSISTANT: "</s>"}.get(role if opened[1] is None else "", " [/ROLE]")
        end = rendered.find(close, opened.end())
        if end < 0:
            return None
        turns.append((role, unescape(rendered[opened.end():end])))
        places.append((opened.end(), end))
        at = end + len(close)
    return turns, places


def render(turns: Sequence[Turn]) -> str:
    """A formatted part from which :func:`parse` recovers exactly ``turns``."""
    alone = [parse(_render_turn(turn, False)) for turn in turns]
    escaped = [not got or got[0] != [turn] for got, turn in zip(alone, turns, strict=True)]
    while True:
        rendered = "".join(map(_render_turn, turns, escaped))
        got = parse(rendered)
        if got and got[0] == list(turns):
            return rendered
        if all(escaped):
            raise ValueError("a turn can't be read back")
        escaped = [True] * len(escaped)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Rows conv_id, part, formatted, loss: the conversation's text and what to learn from it.

    Reads conv_id, turn, role and text.  Turns stand in order of turn, role and
    text, nulls first; null roles and texts count as empty and repeated rows are
    turns of their own.  ``loss`` holds the (start, end) positions of the
    assistant's texts in ``formatted``.  A part ends after 1000 turns or a million
    characters, so a conversation of any length streams through its task; joined
    in order, the parts are the formatted conversation.  All parts of a
    conversation follow each other in one partition.
    """
    ship_package(conversations)
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Turn] = []
        conv, number, chars, fresh = None, 0, 0, True
        rows: list[tuple] = []

        def close() -> None:
            nonlocal held, chars, number
            rendered = render(held)
            spans = [place for turn, place in zip(held, parse(rendered)[1], strict=True) if turn[0] == ASSISTANT]
            rows.append((conv, number, rendered, [{"start": a, "end": b} for a, b in spans]))
            held, chars, number = [], 0, number + 1

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], id_type), pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[2] for r in rows], pa.string()),
                pa.array([r[3] for r in rows], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["conv_id", "part", "formatted", "loss"])
            rows.clear()
            return out

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for this, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if fresh or this != conv:
                    if held:
                        close()
                    conv, number, fresh = this, 0, False
                held.append((role, text))
                chars += len(text)
                if len(held) >= PART_TURNS or chars >= PART_CHARS:
                    close()
                if len(rows) >= 1000 or rows and chars == 0:
                    yield flush()
        if held:
            close()
        if rows:
            yield flush()

    ordered = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                    F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        run, f"conv_id {kind}, part long, formatted string, loss array<struct<start:int,end:int>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """One row per conversation with counts and digests of what its formatted text says.

    Takes what :func:`format_conversations` returns, as it is.  Columns: conv_id,
    n_turns, turns_sha256 (role and text of each turn, a line end behind each),
    loss_chars, loss_sha256 (the unescaped text inside ``loss``) and
    formatted_chars.  Digests grow part by part, so memory does not.
    """
    ship_package(formatted)
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list = []
        for batch in batches:
            done = []
            for conv, part, text, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part == 0:
                    if state:
                        done.append(state)
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = parse(text)[0]
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
                state[1] += len(turns)
                state[2].update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(text)
            yield finished(done, batch.schema.field(0).type)
        if state:
            yield finished([state], batch.schema.field(0).type)

    def finished(states: list[list], id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*states, strict=True)) or [[]] * 6
        kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        plain = [[v.hexdigest() if i in (2, 4) else v for v in column] for i, column in enumerate(columns)]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(plain, kinds, strict=True)], NAMES)

    return formatted.select("conv_id", "part", "formatted", "loss").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


NAMES = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
