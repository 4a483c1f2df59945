"""Groups of spelling variants: every word points to the commonest word one letter away.

One edit changes a word's letter counts by two at most: a replaced letter takes one count and
adds another, an inserted letter adds one. Words near each other are therefore close in the
space of letter counts, and a k-d tree over these counts finds them: a branch is left out for
every word that lies further from its bounding box. Words of equal length and those one letter
longer are searched apart, and what is left is compared letter by letter.

The words of one length can be many, so the upper levels of the tree cut them into cells. They
are fitted on a bounded sample, which only evens out the work: each word goes to its own cell
and, as a query, to every cell within reach, so no pair is lost whatever the sample was.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.workspace import Scratch

#: Words on which the upper levels of the tree are fitted.
SAMPLE_WORDS = 50_000
#: Words that a cell should hold; a task searches one cell.
CELL_WORDS = 40_000
#: Words that are compared one by one at the bottom of the tree.
LEAF_WORDS = 64
#: Pairs of words compared at once, which bounds a task's memory.
AT_ONCE = 1 << 19
#: Of a letter that stands in a word more often, the search tree sees only so many.
LEVELS = 16

#: Letters of words: a-z and the accented Latin ones, upper case included.
LETTERS = "a-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(documents: DataFrame) -> DataFrame:
    """``doc_id, word``: every maximal run of Latin letters in the texts, with A-Z in lower
    case. Documents without text have none."""
    runs = F.split(F.translate(F.col("text").cast("string"), _UPPER, _LOWER), f"[^{LETTERS}]+")
    return documents.select("doc_id", F.explode(runs).alias("word")).where("word <> ''")


def frequent_words(words: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """``word, n``: the different words of at least so many letters that occur at least so
    many times. Counts are summed before rows move, so no common word is a hot key."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def _letters(words: np.ndarray) -> np.ndarray:
    """Words of one length, a row each: 0-25 for a-z and 26-89 for the accented letters."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return np.where(points < 128, points - 97, points - 0xC0 + 26).astype(np.uint8)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each of the 90 letters stands in each word."""
    rows = np.arange(len(letters))[:, None] * 90
    counts = np.bincount((rows + letters).ravel(), minlength=len(letters) * 90).reshape(-1, 90)
    return counts.astype(np.int8 if letters.shape[1] < 64 else np.int32)


def _packed(bytes_: np.ndarray) -> np.ndarray:
    """Rows of bytes as 64-bit integers, filled up with zeros."""
    filled = np.zeros((len(bytes_), -(-bytes_.shape[1] // 8) * 8), np.uint8)
    filled[:, : bytes_.shape[1]] = bytes_
    return filled.view(np.uint64)


def _thresholds(counts: np.ndarray) -> np.ndarray:
    """Letter counts as bits: one for each letter that stands in a word once at least, then
    twice at least, and so on. Where two words differ in their bits, they differ in as many
    counts (in more for letters beyond ``LEVELS``)."""
    bits = np.concatenate([counts > level for level in range(min(int(counts.max(initial=1)), LEVELS))], 1)
    return _packed(np.packbits(bits, 1))


def _beyond(counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """L1 distance of each word's counts to a box."""
    return np.maximum(np.maximum(low - counts, counts - high), 0).sum(1, dtype=np.int32)


def _split(counts: np.ndarray) -> tuple[int, int]:
    """The letter whose counts vary most, and the greatest count of the lower half."""
    letter = int(counts.var(0).argmax())
    column = np.sort(counts[:, letter])
    at = int(column[(len(column) - 1) // 2])
    return letter, at if at < column[-1] else at - 1


# ---------------------------------------------------------------------------------------
# Upper levels: cells of words


def fit_cells(sample: list[str], n_words: int) -> dict[int, list]:
    """For each word length the boxes of its cells, as ``(low, high)`` letter counts that
    together cover everything."""
    cells, by_length = {}, {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    share = CELL_WORDS * len(sample) / max(n_words, 1)
    for length, words in by_length.items():
        boxes = []
        todo = [(_counts(_letters(np.array(words, object))), np.zeros(90, np.int32), np.full(90, length, np.int32))]
        while todo:
            counts, low, high = todo.pop()
            if len(counts) <= max(share, 1) or (counts == counts[0]).all():
                boxes.append((low, high))
                continue
            letter, at = _split(counts)
            below, above = high.copy(), low.copy()
            below[letter], above[letter] = at, at + 1
            left = counts[:, letter] <= at
            todo += [(counts[left], low, below), (counts[~left], above, high)]
        cells[length] = boxes
    return cells


def _visits(cells: dict[int, list]):
    """Sends each word to its own cell, and as a query to all cells within one edit that hold
    words of its length or one letter more."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column("word").to_numpy(zero_copy_only=False), batch.column("n").to_numpy()
            lengths = np.array([len(w) for w in words], np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                counts = _counts(_letters(words[rows]))
                for longer in (0, 1):
                    boxes = cells.get(int(length) + longer, [(np.zeros(90, np.int32), np.full(90, 1 << 30))])
                    for number, (low, high) in enumerate(boxes):
                        far = _beyond(counts, low, high)
                        near = rows[far <= 2 - longer]
                        if len(near):
                            home = (far[far <= 2 - longer] == 0) & (longer == 0)
                            yield pa.RecordBatch.from_arrays(
                                [
                                    pa.array(np.full(len(near), length + longer, np.int32)),
                                    pa.array(np.full(len(near), number, np.int32)),
                                    pa.array(home),
                                    pa.array(words[near], pa.string()),
                                    pa.array(n[near]),
                                ],
                                ["length", "cell", "home", "word", "n"],
                            )

    return route


# ---------------------------------------------------------------------------------------
# Lower levels: the search in one cell


def _close(points: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``query, point`` pairs whose letter counts differ by ``reach`` at most. The tree is cut
    while it is searched, as all queries go down together."""
    used = (points.max(0) > 0) | (queries.max(0) > 0)
    points = np.ascontiguousarray(points[:, used])
    bits = _thresholds(np.concatenate([points, queries[:, used]]))
    own, asked = bits[: len(points)], bits[len(points) :]
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    while todo:
        rows, asking = todo.pop()
        # The bounding box: bits that some word has, and those that all have.
        some, every = np.bitwise_or.reduce(own[rows]), np.bitwise_and.reduce(own[rows])
        outside = np.zeros(len(asking), np.int64)
        for k in range(bits.shape[1]):
            q = asked[asking, k]
            outside += np.bitwise_count((q & ~some[k]) | (every[k] & ~q))
        asking = asking[outside <= reach]
        if not len(asking):
            continue
        if len(rows) > LEAF_WORDS and (some != every).any():
            letter, at = _split(points[rows])
            left = points[rows, letter] <= at
            todo += [(rows[left], asking), (rows[~left], asking)]
            continue
        step = max(AT_ONCE // len(rows), 1)
        for first in range(0, len(asking), step):
            part = asking[first : first + step]
            met = np.flatnonzero(np.bitwise_count(asked[part, 0][:, None] ^ own[rows, 0]) <= reach)
            q, p = part[met // len(rows)], rows[met % len(rows)]
            near = sum(np.bitwise_count(asked[q, k] ^ own[p, k]) for k in range(bits.shape[1])) <= reach
            yield q[near], p[near]


def _one_replaced(a: np.ndarray, b: np.ndarray, q: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Whether packed words ``a[q]`` and ``b[p]`` differ in one letter. Letters are below 128,
    so adding 127 to each byte sets its highest bit where they differ."""
    low, high = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x8080808080808080)
    return sum(np.bitwise_count(((a[q, k] ^ b[p, k]) + low) & high) for k in range(a.shape[1])) == 1


def _one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the letters up to some place, and those after it one further on, agree."""
    before = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return before + after >= short.shape[1]


def _search_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word with near ones in the cell or asking from it: how many there are, and the
    commonest of them."""
    words = rows["word"].to_numpy(object)
    length = int(rows["length"].iloc[0])
    lengths = np.array([len(w) for w in words], np.int64)
    home = np.flatnonzero(rows["home"].to_numpy())
    source, target = [], []
    if len(home):
        own = _letters(words[home])
        counts, packed = _counts(own), _packed(own)
        peers = np.flatnonzero(lengths == length)
        letters = _letters(words[peers])
        asking = _packed(letters)
        for q, p in _close(counts, _counts(letters), 2):
            near = _one_replaced(asking, packed, q, p)
            source.append(peers[q[near]])
            target.append(home[p[near]])
        shorter = np.flatnonzero(lengths == length - 1)
        if len(shorter):
            letters = _letters(words[shorter])
            for q, p in _close(counts, _counts(letters), 1):
                near = _one_inserted(letters[q], own[p])
                # Only the shorter word asks, so both learn of each other here.
                source += [shorter[q[near]], home[p[near]]]
                target += [home[p[near]], shorter[q[near]]]
    source, target = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (source, target))
    n = rows["n"].to_numpy()
    place = np.empty(len(words), np.int64)
    place[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort((place[target], -n[target], source))
    source, target = source[order], target[order]
    first = np.flatnonzero(np.diff(source, prepend=-1))
    best = target[first]
    return pd.DataFrame(
        {"word": words[source[first]], "near": np.diff(np.append(first, len(source))), "form": words[best], "form_n": n[best]}
    )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: for each word with others one edit away, their number
    and the commonest one, ties to the first in code-point order. Takes distinct words of
    lower-case and accented Latin letters with their counts, ``word, n``."""
    sample = vocabulary.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).collect()
    cells = fit_cells([r["word"] for r in sample], vocabulary.count())
    visits = vocabulary.select("word", "n").mapInArrow(_visits(cells), "length int, cell int, home boolean, word string, n long")
    found = visits.groupBy("length", "cell").applyInPandas(_search_cell, "word string, near long, form string, form_n long")
    best = F.min(F.struct(-F.col("form_n"), F.col("form")))
    merged = found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n"))


def group_variants(vocabulary: DataFrame, dominance: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a vocabulary ``word, n``.

    ``form`` is the commonest word one edit away if it is at least ``dominance`` times as
    frequent as the word, else NULL. ``root`` is where following the forms ends, the word
    itself where there is none. Counts at least double with each step, so chains are short;
    they are followed by doubling the stride, in a few joins. An empty vocabulary gives an
    empty result.
    """
    tables = Scratch(vocabulary.sparkSession, "spelling")
    vocabulary = tables.write(vocabulary.select("word", "n"), "words")
    linked = vocabulary.join(near_words(vocabulary), "word", "left")
    strong = F.col("form_n") >= dominance * F.col("n")
    words = tables.write(
        linked.select(
            "word",
            F.when(strong, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(strong, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    span = words.agg(F.max("n").alias("most"), F.min("n").alias("least")).first()
    longest = math.log(max(span["most"] or 1, 1) / max(span["least"] or 1, 1), dominance) + 1
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    for step in range(math.ceil(math.log2(longest))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = tables.write(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{step}")
        tables.release(f"roots-{step - 1}")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
