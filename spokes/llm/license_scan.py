"""Finds short licence notices in texts, also with a few characters mistyped.

A notice with up to k edits still has one of its k + 1 parts as it is. Plain searches for the
parts therefore find every candidate place, and only there does a bounded-error regular
expression check the whole notice and count its edits. The words that tell licences apart, their
names and versions, must stand there without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.batches import ALNUM, LOWER, slices, text_buffer

#: Notices whose exact places count, with their labels.
EXACT = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices, searched with edits like those above.
FURTHER = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
}
#: Words of the notices that tell licences apart.
DECIDING = frozenset(b"mit apache 2 cc by nc gnu general lesser mozilla".split())
#: One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 10

_SPACED = bytes(int(LOWER[c]) if ALNUM[LOWER[c]] else 32 for c in range(256))
_RESULT = "n_words long, n_places long, first_word long, last_word long, exact_labels array<string>, labels array<string>, score double"
_PLACE = "array<struct<label:string,first_word:long,edits:int>>"


@dataclass(frozen=True)
class Notice:
    """A notice as normalised words, its label, and the parts of which one survives all edits."""

    words: bytes
    label: str
    edits: int
    parts: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern

    @staticmethod
    def of(phrase: str, label: str) -> Notice:
        words = phrase.encode()
        edits = len(words) // CHARACTERS_PER_EDIT
        cuts = [len(words) * k // (edits + 1) for k in range(edits + 2)]
        parts = tuple((a, words[a:b]) for a, b in zip(cuts, cuts[1:]))
        pattern = regex.compile(rb"(?b)(?<= )(?:" + regex.escape(words, literal_spaces=True) + rb"){e<=%d}(?= )" % edits)
        return Notice(words, label, edits, parts, pattern)

    def decided(self, found: bytes) -> bool:
        """Whether a match has the notice's deciding words, and no other version."""
        own = [w for w in self.words.split() if w in DECIDING]
        version = any(w.isdigit() for w in own)
        return [w for w in found.split() if w in own or (version and w[:1].isdigit())] == own


NOTICES = tuple(Notice.of(p, label) for p, label in [*EXACT.items(), *FURTHER.items()])


def _everywhere(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def find_notice(text: bytes, notice: Notice) -> list[tuple[int, int]]:
    """Start and edits of each place of the notice in a text of single-spaced words that
    begins and ends with a space."""
    found: dict[int, int] = {}
    done = 0
    for near in sorted({at - offset for offset, part in notice.parts for at in _everywhere(text, part)}):
        low, high = max(near - notice.edits - 1, done), near + len(notice.words) + notice.edits + 1
        m = notice.pattern.search(text, max(low, 0), min(high, len(text)))
        if m is not None and notice.decided(m[0]):
            found[m.start()] = sum(m.fuzzy_counts)
            done = m.end() - 1
    return sorted(found.items())


def scan_text(raw: bytes) -> tuple:
    """The columns of ``find_notices`` for one text."""
    words = raw.translate(_SPACED).split()
    text = b" " + b" ".join(words) + b" "
    exact, places = [], []
    for phrase, label in EXACT.items():
        exact += [(at, label) for at in _everywhere(text, b" " + phrase.encode() + b" ")]
    for notice in NOTICES:
        places += [(at, notice.label, edits, len(notice.words)) for at, edits in find_notice(text, notice)]
    word_of = lambda at: text.count(b" ", 0, at)
    labels = {label for _, label in exact}
    score = max([1.0 if exact else 0.0, *(1 - edits / size for _, _, edits, size in places)])
    return (
        len(words),
        len(exact),
        word_of(min(exact)[0]) if exact else None,
        word_of(max(exact)[0]) if exact else None,
        sorted(labels),
        sorted(labels | {label for _, label, _, _ in places}),
        score,
        [{"label": label, "first_word": word_of(at) - 1, "edits": edits} for at, label, edits, _ in sorted(places)],
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text, number, names = pa.string(), pa.int64(), pa.list_(pa.string())
    place = pa.list_(pa.struct([("label", text), ("first_word", number), ("edits", pa.int32())]))
    types = [number, number, number, number, names, names, pa.float64(), place]
    columns = ["n_words", "n_places", "first_word", "last_word", "exact_labels", "labels", "score", "places"]
    for part in slices(batches, "text"):
        data, offsets = text_buffer(part.column("text"))
        whole, cuts = data.tobytes(), offsets.tolist()
        rows = list(zip(*(scan_text(whole[a:b]) for a, b in zip(cuts, cuts[1:]))))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, rows, types)], ["doc_id", *columns])


def find_notices(docs: DataFrame) -> DataFrame:
    """Licence notices of each row of ``doc_id, text``; other columns are ignored.

    Returns ``n_words``, ``n_places`` (exact places of the notices in EXACT), ``first_word``
    and ``last_word`` (where the first and last of them start, or null), ``exact_labels``,
    ``labels`` (with those found through edits), ``score`` (1 less the share of edited
    characters in the best match; 0 without one) and ``places`` (every match with its first
    word and edits). Words are letters, digits and non-ASCII characters, A-Z in lower case.
    Null and empty texts have no words.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan, f"doc_id long, {_RESULT}, places {_PLACE}")
