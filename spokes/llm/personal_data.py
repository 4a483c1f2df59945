"""Finds personal data in texts, consistently across each document.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual form are found by
pattern. The same number often stands elsewhere in the document in another form, without its
plus sign or spaced differently. All number-like tokens of a document therefore form a
conditional random field: each has a potential from its shape, learned from the whole corpus,
neighbours in the text are weakly tied, and tokens with the same digits, however far apart, are
strongly tied ("skip" edges), the more so the rarer the label is for the token's shape. Loopy
message passing carries the known labels along.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.batches import slices, text_buffer

KINDS = ("email", "ip", "card", "phone")
#: Labels of the field: none, then the kinds of numbers.
LABELS = ("none", "ip", "card", "phone")
#: Chance of a label that adds a span.
CERTAIN = 0.9
ROUNDS = 10
#: How much likelier two tokens are to share a label than not: same digits (before any are
#: counted), and neighbours.
SAME_DIGITS, NEIGHBOURS = 500.0, 1.1

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9])+")
_DIGITS = str.maketrans("", "", " ()+.-")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            free = m.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def known_spans(text: str) -> list[Span]:
    """Personal data of usual form as kind (a place in KINDS), start and end, in that order."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(d := p.lstrip("0")) < 4 and int(d or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].translate(_DIGITS)
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(m[0].translate(_DIGITS)) <= 15]
    return found


def _tokens(text: str, known: list[Span]) -> list[tuple[int, int, int]]:
    """Number-like tokens as start, end, label; -1 where the label is open. Known spans keep
    their place, other tokens of 7 digits or more stand between them."""
    fixed = sorted((a, b, kind) for kind, a, b in known)
    tokens, taken = [], 0
    for a, b, kind in fixed:
        if kind and a >= taken:
            tokens.append((a, b, kind))
        taken = max(taken, b)
    starts, reach = [a for a, _, _ in fixed], [0, *accumulate((b for _, b, _ in fixed), max)]
    for m in _NUMBER.finditer(text):
        a, b = m.span()
        if b - a >= 7 and len(m[0].translate(_DIGITS)) >= 7 and reach[bisect_left(starts, b)] <= a:
            tokens.append((a, b, -1))
    return sorted(tokens)


def _shape(token: str) -> int:
    """The shape of a number: its count of digits and the separators in it."""
    digits = min(len(token.translate(_DIGITS)), 19)
    return digits * 8 + ("." in token) * 4 + ("-" in token) * 2 + (" " in token)


def _partners(text: str, tokens: list[tuple[int, int, int]]) -> list[int]:
    """For each token the first known one with the same digits, or else the first with them."""
    # The last digits tell a number with and without its country code alike.
    digits = [text[a:b].translate(_DIGITS)[-9:] for a, b, _ in tokens]
    first: dict[str, int] = {}
    for i in sorted(range(len(tokens)), key=lambda i: tokens[i][2] < 0):
        first.setdefault(digits[i], i)
    return [first[d] for d in digits]


def _counted_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens by shape and label, and how many known ones agree or not with a known partner.
    An open number has the label of its partner."""
    counts: dict[tuple[int, int], list[int]] = {}
    for batch in batches:
        for text in batch.column("text").to_pylist():
            tokens = _tokens(text, known_spans(text))
            for i, ((a, b, label), partner) in enumerate(zip(tokens, _partners(text, tokens))):
                other = tokens[partner][2]
                count = counts.setdefault((_shape(text[a:b]), max(label if label > 0 else other, 0)), [0, 0, 0])
                count[0] += 1
                if label > 0 and partner != i:
                    count[1 if label == other else 2] += 1
    rows = [(*key, *count) for key, count in counts.items()]
    names = ["shape", "label", "n", "alike", "unlike"]
    yield pa.RecordBatch.from_pydict({name: pa.array([r[k] for r in rows], pa.int64()) for k, name in enumerate(names)})


def fit_shapes(docs: DataFrame) -> tuple[np.ndarray, float]:
    """How likely each label is for each shape of number, and how much likelier numbers with
    the same digits are to share a label than not, from all documents. Unseen shapes are most
    likely no personal data."""
    texts = docs.select(F.col("text").cast("string").alias("text")).where(F.col("text").rlike("[0-9]"))
    found = texts.mapInArrow(_counted_shapes, "shape long, label long, n long, alike long, unlike long")
    counts = np.tile([8.0, 0.5, 0.5, 0.5], (20 * 8, 1))
    alike, unlike = SAME_DIGITS, 1.0
    for row in found.groupBy("shape", "label").agg(*[F.sum(c).alias(c) for c in ("n", "alike", "unlike")]).collect():
        counts[row["shape"], row["label"]] += row["n"]
        alike, unlike = alike + row["alike"], unlike + row["unlike"]
    return counts / counts.sum(axis=1, keepdims=True), alike / unlike


def label_tokens(local: np.ndarray, edges: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Each token's chance of each label, by loopy message passing.

    ``local`` has a row of potentials for each token; edge e ties tokens ``edges[e]``, which
    are ``ties[e]`` times as likely to agree as to differ.
    """
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    tie = np.concatenate([ties, ties])[:, None]
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.ones((len(source), local.shape[1])) / local.shape[1]
    beliefs = local
    for _ in range(ROUNDS):
        logs = np.log(local + 1e-300)
        np.add.at(logs, target, np.log(messages))
        beliefs = np.exp(logs - logs.max(axis=1, keepdims=True))
        beliefs /= beliefs.sum(axis=1, keepdims=True)
        # What a token tells another leaves out what it heard from it.
        sent = beliefs[source] / messages[back]
        sent /= sent.sum(axis=1, keepdims=True)
        fresh = 1 + (tie - 1) * sent
        fresh /= fresh.sum(axis=1, keepdims=True)
        if np.abs(fresh - messages).max() < 1e-4:
            break
        messages = fresh
    return beliefs


def further_spans(text: str, known: list[Span], shapes: np.ndarray, same_digits: float = SAME_DIGITS) -> list[Span]:
    """Tokens that the document's other tokens show to be personal data."""
    tokens = _tokens(text, known)
    if not any(label < 0 for _, _, label in tokens) or not any(label > 0 for _, _, label in tokens):
        return []
    local = np.array([np.eye(len(LABELS))[label] if label > 0 else shapes[_shape(text[a:b])] for a, b, label in tokens])
    edges, ties = [*pairwise(range(len(tokens)))], [NEIGHBOURS] * (len(tokens) - 1)
    for i, partner in enumerate(_partners(text, tokens)):
        if partner != i:
            edges.append((partner, i))
            # Most numbers of a shape may be harmless; the same digits as a known one outweigh that.
            chance = local[i, tokens[partner][2]] if tokens[i][2] < 0 < tokens[partner][2] else 0.5
            ties.append(same_digits * max(1.0, (1 - chance) / chance))
    chances = label_tokens(local, np.array(edges).reshape(-1, 2), np.array(ties))
    return [
        (int(own[1:].argmax()) + 1, a, b) for (a, b, label), own in zip(tokens, chances) if label < 0 and own[1:].max() >= CERTAIN
    ]


def _finder(shapes: np.ndarray, same_digits: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = part.column("text")
            data, offsets = text_buffer(texts)
            marks = np.append(0, np.cumsum((data == ord("@")) | ((data >= 48) & (data <= 57))))
            rows: list[list[dict]] = [[] for _ in range(len(texts))]
            for i in np.flatnonzero(marks[offsets[1:]] > marks[offsets[:-1]]).tolist():
                text = texts[i].as_py()
                known = known_spans(text)
                new = further_spans(text, known, shapes, same_digits)
                found = sorted([(*s, True) for s in known] + [(*s, False) for s in new])
                rows[i] = [dict(zip(("kind", "start", "end", "known"), s)) for s in found]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.list_(span))], ["doc_id", "personal"])

    return run


def find_personal_data(docs: DataFrame, shapes: np.ndarray, same_digits: float = SAME_DIGITS) -> DataFrame:
    """``doc_id, personal`` for each row of ``doc_id, text``; other columns are ignored.

    ``personal`` lists the spans by kind (a place in KINDS) and start, in characters, end
    excluded; ``known`` is false for those that only the document's other tokens give away.
    Null and empty texts have none.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_finder(shapes, same_digits), "doc_id long, personal array<struct<kind:int,start:int,end:int,known:boolean>>")
