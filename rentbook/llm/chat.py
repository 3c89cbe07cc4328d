"""Chat formatting of records in many layouts.

Collections store the same conversations as prompts and responses, as instructions, or
as lists of messages under varying names. A record's layout is told by a fingerprint,
the hash of its nested field paths, which selects a declarative mapping to canonical
turns of a role and a text. Turns are then written with markers that a text cannot
forge, together with a mask over what a model should learn to answer.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Layout:
    """Field paths of a record, and how they become turns. ``turns`` pairs a role with
    the field of its text; in a layout with ``each`` the items of that list have the
    fields ``role`` and ``text`` instead. ``renamed`` gives canonical names of roles, and
    fields in ``optional`` make no turn when they are empty."""
    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    each: str = ""
    role: str = ""
    text: str = ""
    renamed: dict[str, str] = field(default_factory=dict, hash=False)
    optional: tuple[str, ...] = ()

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.text:
            items = record[self.each] if self.each else [record]
            return [(self.renamed.get(i[self.role], i[self.role]) or "", i[self.text] or "") for i in items or []]
        return [(role, record[name] or "") for role, name in self.turns if record[name] or name not in self.optional]


HUMAN = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    Layout(("role", "text"), role="role", text="text"),
    Layout(("prompt",), (("user", "prompt"),)),
    Layout(("response",), (("assistant", "response"),)),
    Layout(("prompt", "response"), (("user", "prompt"), ("assistant", "response"))),
    Layout(("input", "instruction", "output"), (("system", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("input",)),
    Layout(("messages[].content", "messages[].role"), each="messages", role="role", text="content"),
    Layout(("conversations[].from", "conversations[].value"), each="conversations", role="from", text="value", renamed=HUMAN),
)


def field_paths(value, path: str = "") -> set[str]:
    """Nested field paths of a record; the items of a list share the path ``[]``."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, path + "[]") for v in value))
    return {path}


def fingerprint(paths) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


MAPPINGS = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def canonical_turns(records: DataFrame, mappings: dict[int, Layout] = MAPPINGS) -> DataFrame:
    """Turns of ``records`` (``conv_id``, ``turn`` and ``record``, a JSON object):
    ``conv_id``, ``turn``, ``part`` (number within the record), ``role`` and ``text``.
    A null text is empty. A null record has no turns, nor has one that holds nothing but
    empty lists; an unknown layout is an error that names its field paths, as guessing
    would lose text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                record = json.loads(row["record"] or "null") or []
                if paths := field_paths(record):
                    layout = mappings.get(fingerprint(paths))
                    if layout is None:
                        raise ValueError(f"no mapping for records with the fields {sorted(paths)}")
                    rows += [{"conv_id": row["conv_id"], "turn": row["turn"], "part": n, "role": role, "text": text}
                             for n, (role, text) in enumerate(layout.read(record))]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("part", pa.int32()), ("role", pa.string()),
                        ("text", pa.string())])
    return records.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "record").mapInArrow(
        read, "conv_id long, turn long, part int, role string, text string")


#: A turn is written as OPEN role MIDDLE text CLOSE.
OPEN, MIDDLE, CLOSE = "[INST]", "[/INST]", "</s>"
# Backslashes are taken as a whole run, from its start only, so long runs cost no more than others.
_CONTROL = re.compile(r"(?<!\\)(\\*+)(<s>|</s>|\[INST\]|\[/INST\]|\Z)")
#: Longest formatted piece in characters; longer conversations continue in the next part.
PART_CHARS = 1 << 24


def escaped(text: str) -> str:
    """Puts a backslash in front of control strings; backslashes before them, and at
    the text's end, are doubled, so that ``unescaped`` gives back any text."""
    return _CONTROL.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescaped(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def _next(mark: str, text: str, at: int) -> int:
    """Position of the next control string that is not escaped."""
    while True:
        found = text.index(mark, at)
        before = found
        while before > 0 and text[before - 1] == "\\":
            before -= 1
        if (found - before) % 2 == 0:
            return found
        at = found + 1


def read_formatted(text: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and start and end of the written text, of every turn."""
    turns, at = [], 0
    while at < len(text):
        middle = _next(MIDDLE, text, at + len(OPEN))
        start = middle + len(MIDDLE)
        end = _next(CLOSE, text, start)
        turns.append((unescaped(text[at + len(OPEN):middle]), unescaped(text[start:end]), start, end))
        at = end + len(CLOSE)
    return turns


def formatted(turns: DataFrame, learned_role: str = "assistant", part_chars: int = PART_CHARS) -> DataFrame:
    """One row per conversation, or per ``part`` of a very long one: ``conv_id``, ``part``,
    ``formatted`` and ``loss_mask``, the spans (code points) of what ``learned_role`` says.

    Turns come in the order of ``turn``, ``part``, role and text. They are sorted by
    Spark and written as they stream by, so no conversation is held in memory whole."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, part, pieces, size, spans = None, 0, [], 0, []

        def row():
            return pa.RecordBatch.from_pylist([{"conv_id": conversation, "part": part, "formatted": "".join(pieces),
                                                "loss_mask": spans}], schema)

        for batch in batches:
            for turn in batch.to_pylist():
                if pieces and (turn["conv_id"] != conversation or size > part_chars):
                    yield row()
                    part = part + 1 if turn["conv_id"] == conversation else 0
                    pieces, size, spans = [], 0, []
                conversation = turn["conv_id"]
                head, text = OPEN + escaped(turn["role"] or "") + MIDDLE, escaped(turn["text"] or "")
                if turn["role"] == learned_role:
                    spans.append({"start": size + len(head), "end": size + len(head) + len(text)})
                pieces.append(head + text + CLOSE)
                size += len(pieces[-1])
        if pieces:
            yield row()

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()), ("loss_mask", pa.list_(span))])
    order = ["conv_id", "turn", "part", "role", "text"]
    return turns.select(order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        write, "conv_id long, part int, formatted string, loss_mask array<struct<start:int,end:int>>")


def digests(conversations: DataFrame) -> DataFrame:
    """Reads formatted conversations back: ``conv_id``, ``n_turns``, ``turns_sha256`` of
    role, newline, text and newline of every turn, ``loss_chars`` and ``loss_sha256`` of
    the text under the mask, and ``formatted_chars``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now["conv_id"]:
                    if now:
                        yield closed(now)
                    now = {"conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                           "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                for role, text, _, _ in read_formatted(row["formatted"]):
                    now["n_turns"] += 1
                    now["turns_sha256"].update(f"{role}\n{text}\n".encode())
                for span in row["loss_mask"]:
                    text = unescaped(row["formatted"][span["start"]:span["end"]])
                    now["loss_chars"] += len(text)
                    now["loss_sha256"].update(text.encode())
                now["formatted_chars"] += len(row["formatted"])
        if now:
            yield closed(now)

    def closed(row):
        hashes = {k: row[k].hexdigest() for k in ("turns_sha256", "loss_sha256")}
        return pa.RecordBatch.from_pylist([row | hashes], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return conversations.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
