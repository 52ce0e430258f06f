"""Chat records of many layouts as one training format.

A record's layout is told by its fingerprint, a hash of its nested field paths.
For each known fingerprint a mapping states where the turns are, as field paths
and not as code. The turns become text with marks around them. Marks are control
strings; where a turn's own text has one, it is escaped, so the text can be read
back exactly and no user can forge a turn.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

START, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of common chat formats, which tokenizers may treat as special.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|", "|>", "<start_of_turn>", "<end_of_turn>", "<bos>", "<eos>",
           "<pad>", "<unk>", "[CLS]", "[SEP]", "[MASK]", "[PAD]", "[UNK]")
# A control string gets this sign (a word joiner) after its first character. The sign itself is doubled.
GUARD = "\u2060"
_ESCAPE = re.compile("|".join([GUARD, *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL)]))
_UNESCAPE = re.compile(f"{GUARD}{GUARD}?")
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """No control string is left in the result, and `unescape` gives the text back."""
    return _ESCAPE.sub(lambda m: m[0] + GUARD, text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: GUARD if len(m[0]) == 2 else "", text)


@dataclass(frozen=True)
class Layout:
    """Where a record's turns are.

    `paths` are all its field paths; a[].b is field b of a list's items.
    `conversation` and `order` name the fields of the conversation's id and of the
    record's place in it. Turns come from `turns`, pairs of a role and a text
    field, where a role in quotes stands for itself; or, with `items`, from the
    items of that list, whose fields `turns` then names. Empty texts of fields
    listed in `optional` are no turn of their own and join the one before.
    """

    paths: tuple[str, ...]
    conversation: str
    turns: tuple[tuple[str, str], ...]
    order: str | None = None
    items: str | None = None
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()


_SHARED = (("human", "user"), ("gpt", "assistant"))
LAYOUTS = (
    Layout(("conv_id", "turn", "role", "text"), "conv_id", (("role", "text"),), order="turn"),
    Layout(("id", "index", "from", "value"), "id", (("from", "value"),), order="index", roles=_SHARED),
    Layout(("thread.id", "thread.position", "message.role", "message.content.text"), "thread.id",
           (("message.role", "message.content.text"),), order="thread.position"),
    Layout(("id", "messages[].role", "messages[].content"), "id", (("role", "content"),), items="messages"),
    Layout(("id", "conversations[].from", "conversations[].value"), "id", (("from", "value"),), items="conversations", roles=_SHARED),
    Layout(("id", "prompt", "completion"), "id", (("'user'", "prompt"), ("'assistant'", "completion"))),
    Layout(("id", "instruction", "input", "output"), "id", (("'user'", "instruction"), ("'user'", "input"), ("'assistant'", "output")),
           optional=("input",)),
)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The paths of all values inside a record; an empty list has the path of its items."""
    if isinstance(value, dict) and value:
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
        if not value:
            yield f"{path}[]"
    else:
        yield path


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


def _get(record: object, path: str) -> object:
    if path.startswith("'"):
        return path.strip("'")
    for name in path.split("."):
        record = record[name] if isinstance(record, dict) else None
    return record


def turns_of(record: dict, layouts: dict[str, Layout]) -> Iterator[tuple[int | None, int | None, int, str, str]]:
    """(conversation, order, place in the record, role, text) of a record's turns; nulls in role and text are empty."""
    paths = set(field_paths(record))
    layout = layouts.get(fingerprint(paths))
    if layout is None and (empty := next((x for x in layouts.values() if x.items and f"{x.items}[]" in paths and not record[x.items]), None)):
        layout = empty  # a conversation without turns
    if layout is None:
        raise ValueError(f"no layout is known for records with the fields {sorted(paths)}")
    roles, out = dict(layout.roles), []
    for holder in _get(record, layout.items) if layout.items else [record]:
        for role, text in layout.turns:
            name, said = str(_get(holder, role) or ""), str(_get(holder, text) or "")
            if text in layout.optional:
                if said:
                    out[-1] = (out[-1][0], f"{out[-1][1]}\n{said}")
            else:
                out.append((roles.get(name, name), said))
    for place, (role, text) in enumerate(out):
        yield _get(record, layout.conversation), _get(record, layout.order) if layout.order else None, place, role, text


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as training text, and the part of it that the loss counts: an assistant's text."""
    head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
    loss = len(body) if role == "assistant" else 0
    return f"{head}{body}{END}", len(head), len(head) + loss


def format_chats(records: DataFrame, layouts: Iterable[Layout] = LAYOUTS) -> DataFrame:
    """The turns of chat records as training text, one row a turn.

    `records` has a string column `record` with one JSON object a row; other
    columns are not read. Columns: conv_id, turn, place, formatted, loss_start and
    loss_end (code points of `formatted` that the loss counts; equal if none).
    A conversation's training text is its rows' `formatted` by turn, place and
    formatted, with nothing between; one of any length can be written that way. A
    null record has no turns. A record of an unknown layout ends the job with an
    error that names its fields, so that none is lost unseen.
    """
    known = {fingerprint(x.paths): x for x in layouts}
    types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32()]
    names = ["conv_id", "turn", "place", "formatted", "loss_start", "loss_end"]

    def format_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(conv, turn, place, *format_turn(role, text)) for record in batch.column(0) if record.is_valid
                    for conv, turn, place, role, text in turns_of(json.loads(record.as_py()), known)]
            cols = list(zip(*rows, strict=True)) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types, strict=True)], names=names)

    return records.select("record").mapInArrow(
        format_batch, "conv_id long, turn long, place int, formatted string, loss_start int, loss_end int")


class _Reader:
    """Digests of one conversation, turn after turn."""

    def __init__(self, conv: int | None):
        self.conv, self.turns, self.loss = conv, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        for role, text in _TURN.findall(formatted):
            self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            self.n_turns += 1
        counted = unescape(formatted[loss_start:loss_end])
        self.loss.update(counted.encode())
        self.loss_chars += len(counted)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """What each conversation's training text says, read from the text itself.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    for each turn), loss_chars and loss_sha256 (of the text under the loss mask)
    and formatted_chars. Each conversation streams through one task, turn by
    turn, so memory does not depend on its length.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []

        def out() -> pa.RecordBatch:
            cols = list(zip(*done, strict=True)) or [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types, strict=True)], names=names)

        for batch in batches:
            for conv, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conv != conv:
                    if now:
                        done.append(now.row())
                    now = _Reader(conv)
                now.add(*turn)
            yield out()
            done = []
        if now:
            done.append(now.row())
        yield out()

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "place", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
