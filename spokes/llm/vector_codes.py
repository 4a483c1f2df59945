"""Compresses vectors to one byte a part: product quantization on integers.

Vectors are cut into equal parts, each part position gets a codebook by k-means, and a vector
is stored as the numbers of its parts' nearest entries. All decisions are made on integers, so
results are the same on every machine and in every order of rows.

k-means keeps what it knows between rounds (Drake and Hamerly, "Accelerated k-means with
adaptive distance bounds", 2012). Each part carries its ``b`` closest entries with lower
bounds on their distances, in order, and one bound on all others. After the entries have
moved, the bounds are loosened by as much; where they still keep every other entry away,
nothing is computed, and else only as many entries are measured as the bounds leave open.
Bounds are rounded to the safe side, so whatever they can't decide is decided by integers.
``b`` follows how far the last round had to look.

The state is a table that every round reads and writes anew; a lost executor repeats its own
tasks only. Codebooks, of a size that parameters fix, are all that passes through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.workspace import Scratch

#: Integer steps for each unit of a component.
SCALE = 4096
#: Components beyond this size are cut there, so that squared distances fit 64 bits.
LARGEST = 2.0**15
#: Bounds are stored in single precision and moved by more than its rounding.
SLACK = np.float32(1e-6)
#: The bound where no further entry is left, beyond any distance.
NOTHING = np.float32(1e30)


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number]`` are the integer components of an entry."""

    entries: np.ndarray

    def digest(self) -> str:
        """A fingerprint of all components: by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _parts(column: pa.Array, n_parts: int, width: int) -> np.ndarray:
    """The integer components ``[row, part, position]``; short vectors are filled up with 0."""
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(ends)
    out = np.zeros((len(column), n_parts * width))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values[ends[0] : ends[-1]]
    return np.floor(np.clip(out, -LARGEST, LARGEST) * SCALE).astype(np.int64).reshape(-1, n_parts, width)


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    apart = parts - entries
    return (apart * apart).sum(-1)


def _rank(distances: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Order of the entries of each row, nearest first, ties to the lower number."""
    by_number = np.argsort(numbers, 1, kind="stable")
    by_distance = np.argsort(np.take_along_axis(distances, by_number, 1), 1, kind="stable")
    return np.take_along_axis(by_number, by_distance, 1)


class _Bounds:
    """What is known of one part position: ``near``, the closest entries in order; ``upper``, a
    bound on the distance to the first; ``lower[:, i]``, a bound on the distance to every
    entry but the first ``i + 1``."""

    def __init__(self, near: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        self.near, self.upper, self.lower = near, upper, lower

    @classmethod
    def measure(cls, parts: np.ndarray, entries: np.ndarray, keep: int) -> _Bounds:
        """Measures every entry and keeps the closest."""
        squares = np.stack([_squares(parts, e) for e in entries], 1)
        numbers = np.broadcast_to(np.arange(len(entries)), squares.shape)
        order = _rank(squares, numbers)
        far = np.sqrt(np.take_along_axis(squares, order, 1).astype(np.float64)).astype(np.float32)
        lower = np.append(far[:, 1:], np.full((len(far), 1), NOTHING, np.float32), 1)[:, :keep] * (1 - SLACK)
        return cls(order[:, :keep].astype(np.int8), far[:, 0] * (1 + SLACK), lower)

    def loosen(self, moved: np.ndarray) -> None:
        """Allows for entries that have moved by so much."""
        self.upper = (self.upper + moved[self.near[:, 0]]) * (1 + SLACK)
        away = np.append(moved[self.near[:, 1:]], np.full((len(self.near), 1), moved.max(), np.float32), 1)
        # A bound holds for all entries further on, so it can't exceed theirs.
        loose = (self.lower - away) - np.abs(self.lower) * SLACK
        self.lower = np.minimum.accumulate(loose[:, ::-1], 1)[:, ::-1]

    def settle(self, parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Finds the closest entries again; returns how many each row had to look at."""
        looked = np.zeros(len(parts), np.int8)
        open_ = np.flatnonzero(self.upper >= self.lower[:, 0])
        exact = np.sqrt(_squares(parts[open_], entries[self.near[open_, 0]]).astype(np.float64))
        self.upper[open_] = exact.astype(np.float32) * (1 + SLACK)
        depth = (self.upper[open_, None] >= self.lower[open_]).sum(1)
        looked[open_] = depth + 1
        keep = self.near.shape[1]
        for d in range(1, keep):
            rows = open_[depth == d]
            if len(rows):
                numbers = self.near[rows, : d + 1]
                squares = _squares(parts[rows][:, None], entries[numbers])
                order = _rank(squares, numbers)
                far = np.sqrt(np.take_along_axis(squares, order, 1).astype(np.float64)).astype(np.float32)
                self.near[rows, : d + 1] = np.take_along_axis(numbers, order, 1)
                self.upper[rows] = far[:, 0] * (1 + SLACK)
                self.lower[rows, :d] = np.minimum(far[:, 1:] * (1 - SLACK), self.lower[rows, d, None])
        rows = open_[depth == keep]
        if len(rows):
            fresh = _Bounds.measure(parts[rows], entries, keep)
            self.near[rows], self.upper[rows], self.lower[rows] = fresh.near, fresh.upper, fresh.lower
        return looked

    def narrow(self, keep: int) -> None:
        """Forgets all but the ``keep`` closest entries."""
        self.near, self.lower = self.near[:, :keep], self.lower[:, :keep]


def _flat(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Equally long lists, one a row."""
    rows = values.reshape(len(values), -1)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), kind))


def _assign(books: Codebooks, before: Codebooks | None, had: int, keep: int, width: int):
    """One round over the state: bounds of ``had`` entries in, of ``keep`` entries out."""
    n_parts = len(books.entries)
    if before is not None:
        apart = (books.entries - before.entries).astype(np.float64)
        moved = np.sqrt((apart * apart).sum(-1)).astype(np.float32) * (1 + SLACK)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            parts = _parts(batch.column("embedding"), n_parts, width)
            if before is not None:
                old = {n: batch.column(n).flatten().to_numpy().reshape(rows, n_parts, -1) for n in ("near", "upper", "lower")}
            found, looked = [], np.zeros((rows, n_parts), np.int8)
            for k in range(n_parts):
                if before is None:
                    bounds = _Bounds.measure(parts[:, k], books.entries[k], keep)
                else:
                    bounds = _Bounds(old["near"][:, k].copy(), old["upper"][:, k, 0].copy(), old["lower"][:, k].copy())
                    bounds.loosen(moved[k])
                    looked[:, k] = bounds.settle(parts[:, k], books.entries[k])
                    bounds.narrow(keep)
                found.append(bounds)
            codes = np.stack([b.near[:, 0] for b in found], 1)
            error = _squares(parts, books.entries[np.arange(n_parts), codes]).sum(1)
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(n) for n in ("vec_id", "label", "embedding")],
                    _flat(np.stack([b.near for b in found], 1), pa.int8()),
                    _flat(np.stack([b.upper for b in found], 1), pa.float32()),
                    _flat(np.stack([b.lower for b in found], 1), pa.float32()),
                    pa.array(looked.max(1)),
                    pa.array(error),
                ],
                ["vec_id", "label", "embedding", "near", "upper", "lower", "looked", "error"],
            )

    return assign


def _codes(n_parts: int) -> Column:
    """The nearest entry of each part, first of its list in the state."""
    kept = F.size("near") / n_parts
    return F.transform(F.array(*map(F.lit, range(n_parts))), lambda k: F.get("near", (k * kept).cast("int")).cast("int"))


def _sums(shape: tuple[int, int, int]):
    """The parts' sums and numbers by entry, one row for each component that a task has."""
    n_parts, n_entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                parts = _parts(batch.column("embedding"), n_parts, width)
                codes = batch.column("codes").flatten().to_numpy().reshape(batch.num_rows, n_parts)
                for k in range(n_parts):
                    order = np.argsort(codes[:, k], kind="stable")
                    used, first = np.unique(codes[order, k], return_index=True)
                    total[k, used, :width] += np.add.reduceat(parts[order, k], first)
                    total[k, used, width] += np.diff(np.append(first, len(order)))
        at = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "value"])

    return add


def _update(state: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry's mean, rounded down; entries that no part has stay."""
    n_parts, n_entries, width = books.entries.shape
    sums = state.select("embedding", _codes(n_parts).alias("codes")).mapInArrow(_sums(books.entries.shape), "at long, value long")
    total = np.zeros(n_parts * n_entries * (width + 1), np.int64)
    for r in sums.groupBy("at").agg(F.sum("value").alias("value")).collect():
        total[r["at"]] = r["value"]
    total = total.reshape(n_parts, n_entries, width + 1)
    n = total[..., width:]
    return Codebooks(np.where(n > 0, total[..., :width] // np.maximum(n, 1), books.entries))


def compress(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6, keep: int = 4) -> tuple[DataFrame, Codebooks | None]:
    """``vec_id, label, codes, error`` for each vector, and the codebooks behind the codes.

    Takes ``vec_id``, ``embedding`` (an array of numbers) and ``label``; further columns are
    ignored. ``codes`` has the number of each part's nearest entry, ``error`` the sum of the
    squared distances in steps of 1/4096. Codebooks start as the vectors of the least ids and
    are fitted on all vectors. Rows without a vector, or with a component that is NULL, NaN or
    infinite, are left out. Vectors shorter than the longest count as filled up with zeros.
    Repeated rows count as often as they stand. Without any vector there are no codebooks and
    no rows. ``keep`` is the number of closest entries whose bounds are kept at first.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & F.coalesce(sound, F.lit(False)))
    longest = rows.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return rows.select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), None
    width = max(-(-longest // n_parts), 1)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(n_entries).select("embedding").collect()
    seeds = _parts(pa.array([r[0] for r in first], pa.list_(pa.float64())), n_parts, width)
    books, before = Codebooks(seeds.transpose(1, 0, 2)), None
    keep = had = min(keep, len(first))
    fields = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"vec_id {fields['vec_id']}, label {fields['label']}, embedding {fields['embedding']}, near array<tinyint>, upper array<float>, lower array<float>, looked tinyint, error long"
    tables, state = Scratch(vectors.sparkSession, "vector-codes"), rows
    for number in range(rounds + 1):
        state = tables.write(state.mapInArrow(_assign(books, before, had, keep, width), schema), f"round-{number}")
        tables.release(f"round-{number - 1}")
        if number < rounds:
            books, before, had = _update(state, books), books, keep
            # Nine in ten vectors had to look no further than this.
            far = state.agg(F.percentile_approx("looked", 0.9)).first()[0]
            keep = min(keep, max(far, 2)) if number else keep
    return state.select("vec_id", "label", _codes(n_parts).alias("codes"), "error"), books
