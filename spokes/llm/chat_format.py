"""Chats of many layouts as training texts of one template.

Chat collections name the same things differently: lists of messages with roles and contents,
prompts with responses, instructions with inputs and outputs. Each record's nested field paths
are hashed, and the fingerprint selects a mapping that says where its turns stand. A mapping is
a row of ``LAYOUTS``; a new collection needs a row, no code. Fields that no mapping names, such
as sources or dates, don't count.

The template marks where a turn, its text and its end are. Control strings inside texts, those
of common tokenizers included, get a backslash after their first character (and a further one
where they have some), so no text can pose as a mark, and reading a chat back restores every
text exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The first character of a control string, backslashes put there, and how it goes on.
CONTROLS = re.compile(r"([<\[])(\\*)(\||/?s>|/?SYS>>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?SYS>>|/?INST\])")

TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record has its turns.

    Either ``messages`` names a list whose items have the fields ``role`` and ``text``, or
    ``fields`` lists a role for each turn with the fields that make up its text. ``roles``
    translates role names."""

    name: str
    messages: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        if self.messages:
            return [self.messages, f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"]
        return [name for _, names in self.fields for name in names]


LAYOUTS = (
    Layout("messages", "messages", "role", "content"),
    Layout("conversations", "conversations", "from", "value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("instruction", fields=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


def _fingerprints(layouts: tuple[Layout, ...]) -> dict[int, Layout]:
    """The mapping for every set of fields that a record of its layout can have. Sets that fit
    several layouts, such as a lone system prompt, go to the first."""
    found: dict[int, Layout] = {}
    for layout in layouts:
        paths = layout.paths()
        needed = paths[:1] if layout.messages else []
        rest = paths[len(needed) :]
        for size in range(len(rest) + 1):
            for chosen in combinations(rest, size):
                if needed or chosen:
                    found.setdefault(fingerprint({*needed, *chosen}), layout)
    return found


def field_paths(value: object, known: frozenset[str], path: str = "") -> Iterator[str]:
    """The paths of a record's fields, nested ones included, as far as they are ``known``."""
    if isinstance(value, dict):
        for name, inner in value.items():
            here = f"{path}.{name}" if path else name
            if here in known:
                yield here
                yield from field_paths(inner, known, here)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, known, f"{path}[]")


def _text(value: object) -> str:
    """A field's text; NULL is empty, and what is no text stays JSON."""
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _turns(record: dict, layout: Layout) -> list[dict]:
    if layout.messages:
        items = record[layout.messages]
        items = [m for m in items if isinstance(m, dict)] if isinstance(items, list) else []
        said = [(_text(m.get(layout.role)), _text(m.get(layout.text))) for m in items]
    else:
        said = [(role, "\n\n".join(_text(record[n]) for n in names if n in record)) for role, names in layout.fields if record.keys() & {*names}]
    return [{"role": layout.roles.get(role, role), "text": text} for role, text in said]


def canonical_turns(record: str | Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """``layout, turns`` of a chat record in JSON: the name of the mapping that its fields select,
    and its turns as ``role, text``. A record that is NULL, no JSON object or of no known layout
    has a NULL layout and no turns."""
    table = _fingerprints(layouts)
    known = frozenset(p for layout in layouts for p in layout.paths())

    @F.pandas_udf(f"layout string, turns {TURNS}")
    def read(records: pd.Series) -> pd.DataFrame:
        names, turns = [], []
        for text in records:
            try:
                value = json.loads(text) if text else None
            except ValueError:
                value = None
            layout = table.get(fingerprint(set(field_paths(value, known)))) if isinstance(value, dict) else None
            names.append(layout and layout.name)
            turns.append(_turns(value, layout) if layout else [])
        return pd.DataFrame({"layout": pd.Series(names, dtype=object), "turns": pd.Series(turns, dtype=object)})

    return read(record)


def escape(text: str) -> str:
    return CONTROLS.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def write_chat(turns: str | Column, learned: tuple[str, ...] = ("assistant",)) -> Column:
    """``chat, loss_spans``: the turns as one text, and where in it the texts of the roles to
    learn stand (code points, end exclusive). No turns make an empty text."""

    @F.pandas_udf("chat string, loss_spans array<struct<start int, end int>>")
    def write(chats: pd.Series) -> pd.DataFrame:
        texts, spans = [], []
        for chat in chats:
            parts, own, at = [], [], 0
            for turn in () if chat is None else chat:
                head, text = f"{TURN}{escape(turn['role'] or '')}{TEXT}", escape(turn["text"] or "")
                if turn["role"] in learned:
                    own.append({"start": at + len(head), "end": at + len(head) + len(text)})
                parts += [head, text, END]
                at += len(head) + len(text) + len(END)
            texts.append("".join(parts))
            spans.append(own)
        return pd.DataFrame({"chat": pd.Series(texts, dtype=object), "loss_spans": pd.Series(spans, dtype=object)})

    return write(turns)


def read_chat(chat: str | Column) -> Column:
    """The turns of a text that :func:`write_chat` made."""

    @F.pandas_udf(TURNS)
    def read(chats: pd.Series) -> pd.Series:
        turns = []
        for chat in chats:
            said = [part.partition(TEXT) for part in (chat or "").split(TURN)[1:]]
            turns.append([{"role": unescape(role), "text": unescape(text.removesuffix(END))} for role, _, text in said])
        return pd.Series(turns, dtype=object)

    return read(chat)


def learned_text(chat: str | Column, loss_spans: str | Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""

    @F.pandas_udf("string")
    def read(chats: pd.Series, masks: pd.Series) -> pd.Series:
        return pd.Series(["".join(unescape(c[s["start"] : s["end"]]) for s in m) for c, m in zip(chats, masks)], dtype=object)

    return read(chat, loss_spans)
