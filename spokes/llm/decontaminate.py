"""Finds passages of evaluation benchmarks in training documents.

Benchmark items are normalised to words and merged into one generalised suffix automaton.
Each document's words stream through it, which gives at every word the longest run ending
there that also stands in some item. Runs of 13 words or more, and whole items shorter than
that, are hits. Only stretches whose every few words occur together somewhere in the benchmark
enter the automaton; the rest of a document can't hold a match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.batches import ALNUM, LOWER, PrefixHashes, Words, mix, slices, text_buffer

WINDOW_WORDS = 13
#: A document is contaminated when one in this many of its words, or more, is hit.
HIT_PART = 20
#: Benchmark words in one automaton, which every executor holds. Larger benchmarks are
#: matched in several passes, one automaton at a time.
BLOCK_WORDS = 200_000
_FILTER_SLOTS = 1 << 22
_STEP = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (letters, digits and all non-ASCII characters; A-Z in lower
    case), and the number of each text's first word."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    words = Words(data, offsets, ALNUM)
    return mix(PrefixHashes(data).of(words.starts, words.ends)), words.first


def _short_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    rolled = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for k in range(n):
        rolled = rolled * _STEP + hashes[k : k + len(rolled)]
    return (mix(rolled) & np.uint64(_FILTER_SLOTS - 1)).astype(np.int64)


class SuffixAutomaton:
    """All word runs of the given items. State 0 is the empty run; ``link`` leads to the
    longest shorter ending that occurs in more places."""

    def __init__(self, items: dict[str, list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.whole: list[set[str]] = [set()]
        for item, words in items.items():
            state = 0
            for word in words:
                state = self._extend(state, word)
                self.items[state].add(item)
            if 0 < len(words) < WINDOW_WORDS:
                self.whole[state].add(item)
        # What stands at a run's places also stands at those of its endings.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= WINDOW_WORDS:
                self.items[self.link[state]] |= self.items[state]

    def _state(self, length: int, copy: int | None = None) -> int:
        self.next.append({} if copy is None else dict(self.next[copy]))
        self.link.append(0 if copy is None else self.link[copy])
        self.length.append(length)
        self.items.append(set())
        self.whole.append(set())
        return len(self.link) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """Gives the run of ``before`` and ``word`` a state of its own if ``state`` is longer."""
        if self.length[state] == self.length[before] + 1:
            return state
        shorter = self._state(self.length[before] + 1, state)
        self.link[state] = shorter
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = shorter
            before = self.link[before]
        return shorter

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, before = self._state(self.length[last] + 1), last
        while before >= 0 and word not in self.next[before]:
            self.next[before][word] = new
            before = self.link[before]
        if before >= 0:
            self.link[new] = self._split(before, word, self.next[before][word])
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """``last, length, items`` of each window that ends at word number ``last``."""
        state, run = 0, 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                run = self.length[state]
            if word not in self.next[state]:
                continue
            state, run = self.next[state][word], run + 1
            place = state
            while place > 0:
                if run >= WINDOW_WORDS and self.length[self.link[place]] < WINDOW_WORDS <= self.length[place]:
                    yield at, WINDOW_WORDS, self.items[place]
                # An item's state may stand for longer runs too; only the whole item counts.
                if self.whole[place] and self.length[place] <= run:
                    yield at, self.length[place], self.whole[place]
                place = self.link[place]


class BenchmarkBlock:
    """The automaton of some items, and a small filter of the runs that every match has."""

    def __init__(self, hashes: dict[str, np.ndarray]):
        self.automaton = SuffixAutomaton({item: words.tolist() for item, words in hashes.items()})
        self.shortest = min([WINDOW_WORDS, *(len(words) for words in hashes.values() if len(words))])
        self.run = min(self.shortest, 4)
        self.seen = np.zeros(_FILTER_SLOTS, bool)
        for words in hashes.values():
            self.seen[_short_windows(words, self.run)] = True

    def stretches(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Word ranges of a whole slice that may hold a match."""
        edges = np.flatnonzero(np.diff(self.seen[_short_windows(hashes, self.run)], prepend=False, append=False))
        for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if last - first + self.run - 1 >= self.shortest:
                yield first, last + self.run - 1


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[BenchmarkBlock]:
    """Reads ``item_id, text`` piece by piece. Items without words or id are left out; texts
    that share an item_id all count for it."""
    pending: dict[str, np.ndarray] = {}
    size = 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna()
    for number, row in enumerate(rows.toLocalIterator()):
        words, _ = word_hashes(pa.array([row[1]]))
        if len(words):
            pending[f"{number}:{row[0]}"] = words
            size += len(words)
        if size >= block_words:
            yield BenchmarkBlock(pending)
            pending, size = {}, 0
    if pending:
        yield BenchmarkBlock(pending)


def _scanner(shared: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value if shared else None
        for part in slices(batches, "text"):
            hashes, first = word_hashes(part.column("text"))
            spans: list[list[tuple[int, int]]] = [[] for _ in range(part.num_rows)]
            items: list[set[str]] = [set() for _ in range(part.num_rows)]
            for low, high in block.stretches(hashes) if block else ():
                # A stretch may run over the end of a text into the next one.
                while low < high:
                    doc = int(np.searchsorted(first, low, "right")) - 1
                    end = min(high, int(first[doc + 1]))
                    for last, length, found in block.automaton.matches(hashes[low:end].tolist()):
                        last += low - int(first[doc])
                        if spans[doc] and last - length < spans[doc][-1][1]:
                            length = last + 1 - min(last + 1 - length, spans[doc][-1][0])
                            spans[doc].pop()
                        spans[doc].append((last + 1 - length, last + 1))
                        items[doc] |= {x.partition(":")[2] for x in found}
                    low = end
            pairs = [[{"first": a, "end": b} for a, b in own] for own in spans]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array(np.diff(first)),
                    pa.array(pairs, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                ],
                ["doc_id", "text_key", "n_words", "spans", "items"],
            )

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where each document repeats benchmark items.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored. Returns for each
    document row ``doc_id``, ``n_words``, ``n_hit`` (words inside a repeated window),
    ``spans`` (the hit word ranges, from 0, end excluded), ``items`` (sorted ids of the items)
    and ``contaminated`` (5% of its words or more are hit). Null texts have no words; without
    benchmark items nothing is hit.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    schema = "doc_id long, text_key long, n_words long, spans array<struct<first:long,end:long>>, items array<string>"
    passes = [rows.mapInArrow(_scanner(spark.sparkContext.broadcast(b)), schema) for b in benchmark_blocks(benchmark, block_words)]
    result = passes[0] if passes else rows.mapInArrow(_scanner(None), schema)
    for more in passes[1:]:
        other = more.where("size(items) > 0").dropDuplicates(["doc_id", "text_key"])
        other = other.select("doc_id", "text_key", F.col("spans").alias("s"), F.col("items").alias("i"))
        result = result.join(other, ["doc_id", "text_key"], "left").select(
            "doc_id",
            "text_key",
            "n_words",
            F.concat("spans", F.coalesce("s", F.array())).alias("spans"),
            F.array_union("items", F.coalesce("i", F.array())).alias("items"),
        )
    # Spans of several passes may overlap: count what each adds beyond the furthest end so far.
    covered = F.expr(
        "aggregate(array_sort(spans), struct(0L AS hit, 0L AS at), (a, s) -> struct("
        "a.hit + greatest(0L, s.end - greatest(s.first, a.at)) AS hit, greatest(a.at, s.end) AS at), a -> a.hit)"
    )
    return result.select(
        "doc_id", "n_words", covered.alias("n_hit"), "spans", F.array_sort("items").alias("items")
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_PART * F.col("n_hit") >= F.col("n_words")))
