"""SentencePiece encoding and decoding of whole batches through a suffix index.

No piece holds a space after another character, so a text falls into words that encode
independently, and each distinct word of a batch is encoded once. The distinct words are
concatenated and their suffixes sorted; binary search then finds every place of every piece at
once. These places are the edges from which words are put together: starting from single
characters, the best-scored edge over two neighbouring pieces is taken until none is left, as
the model's byte-pair merges prescribe. Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.batches import PrefixHashes, slices, text_buffer

MODEL_FILE = "piece_bpe_32k.model"
#: A task needs about 140 bytes of memory for each of these.
SLICE_BYTES = 1 << 19
#: Words of more characters are merged one by one with a heap; the steps are the same.
LONG_WORD = 64
_SPACE, _END = 32, 255
_NONE = np.iinfo(np.int32).max


@dataclass
class Pieces:
    """A model's pieces as UTF-8 with plain spaces. ``order`` ranks them by score, best first;
    equal scores have equal ranks. ``spelled`` marks those that text can match; ``bytes``
    has the piece of each of the 256 byte values."""

    data: np.ndarray
    offsets: np.ndarray
    order: np.ndarray
    spelled: np.ndarray
    bytes: np.ndarray


def load_pieces(path: str | None = None) -> Pieces:
    """Reads a SentencePiece BPE model with byte fallback that leaves text as it is but for a
    leading space. ``path`` defaults to the 32k model in the folder TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = range(model.vocab_size())
    raw = [b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    byte_of = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    for value, i in byte_of.items():
        raw[i] = bytes([value])
    spelled = np.array([bool(raw[i]) and not model.is_byte(i) and not model.is_unused(i) for i in ids])
    if len(byte_of) < 256 or any(b" " in raw[i].lstrip(b" ") for i in np.flatnonzero(spelled)):
        raise ValueError("the model needs all byte pieces, and no piece with a space after another character")
    _, order = np.unique([-model.get_score(i) for i in ids], return_inverse=True)
    return Pieces(
        np.frombuffer(b"".join(raw), np.uint8),
        np.cumsum([0, *map(len, raw)]),
        order.astype(np.int32),
        spelled,
        np.array([byte_of[v] for v in range(256)], np.int32),
    )


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``size`` numbers each, in one array."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _heads(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as an integer that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    heads = np.zeros(len(at), np.uint64)
    for k in range(8):
        heads = heads << np.uint64(8) | padded[at + k]
    return heads


class PieceIndex:
    """Every place of every piece in a text: ``edge(start, end)`` is the piece there."""

    def __init__(self, pieces: Pieces, data: np.ndarray):
        lengths = np.diff(pieces.offsets)
        self.width = int(lengths[pieces.spelled].max()) + 1
        ids = np.flatnonzero(pieces.spelled)
        places = np.flatnonzero((data & 0xC0) != 0x80)
        heads = _heads(data, places)
        order = np.argsort(heads)
        places, heads = places[order], heads[order]
        short = np.minimum(lengths[ids], 8).astype(np.uint64)
        free = (np.uint64(8) - short) * np.uint64(8)
        low = _heads(pieces.data, pieces.offsets[ids]) >> free << free
        high = low | ((np.uint64(1) << free) - np.uint64(1))
        first, last = np.searchsorted(heads, low, "left"), np.searchsorted(heads, high, "right")
        piece = np.repeat(ids, last - first)
        start = places[_ranges(first, last - first)]
        longer = np.flatnonzero(lengths[piece] > 8)
        if len(longer):
            ends = start[longer] + lengths[piece[longer]]
            inside = ends <= len(data)
            same = np.zeros(len(longer), bool)
            own = PrefixHashes(pieces.data).of(pieces.offsets[piece[longer]], pieces.offsets[piece[longer] + 1])
            same[inside] = PrefixHashes(data).of(start[longer][inside], ends[inside]) == own[inside]
            keep = np.ones(len(piece), bool)
            keep[longer[~same]] = False
            piece, start = piece[keep], start[keep]
        self.pieces = np.full((len(data) + 1) * self.width, -1, np.int32)
        self.pieces[start * self.width + lengths[piece]] = piece
        self.order = np.append(pieces.order, _NONE)

    def piece(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The piece that is exactly data[start:end], or -1."""
        size = end - start
        return np.where((size > 0) & (size < self.width), self.pieces[start * self.width + np.clip(size, 0, self.width - 1)], -1)

    def rank(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.order[self.piece(start, end)]


def _merge_words(index: PieceIndex, cuts: np.ndarray) -> np.ndarray:
    """Merges the characters of many words at a time. Row by row, ``cuts`` has the positions
    where a word's characters begin and, from its end on, the end again and again."""
    rows = np.arange(len(cuts))
    ranks = index.rank(cuts[:, :-2], cuts[:, 2:])
    # The last character and the padding behind it aren't a pair.
    ranks[cuts[:, 1:-1] == cuts[:, 2:]] = _NONE
    columns = np.arange(cuts.shape[1])
    result = cuts.copy()
    while len(rows):
        best = ranks.argmin(axis=1)
        going = ranks[np.arange(len(rows)), best] < _NONE
        result[rows[~going]] = cuts[~going]
        rows, cuts, ranks, best = rows[going], cuts[going], ranks[going], best[going]
        if not len(rows):
            break
        line = np.arange(len(rows))
        cuts = np.where(columns <= best[:, None], cuts, np.concatenate([cuts[:, 1:], cuts[:, -1:]], axis=1))
        ranks = np.where(columns[:-2] <= best[:, None], ranks, np.concatenate([ranks[:, 1:], np.full((len(rows), 1), _NONE)], axis=1))
        for at in (best, np.maximum(best - 1, 0)):
            fresh = index.rank(cuts[line, at], cuts[line, at + 2])
            fresh[cuts[line, at + 1] == cuts[line, at + 2]] = _NONE
            ranks[line, at] = fresh
    return result


def _merge_long_word(index: PieceIndex, cuts: list[int]) -> list[int]:
    """The same merges for one word of any length, in n log n steps."""
    after = list(range(1, len(cuts) + 1))
    before = list(range(-1, len(cuts) - 1))
    alive = [True] * len(cuts)

    def pair(i: int) -> tuple[int, int, int, int] | None:
        middle = after[i]
        if i < 0 or middle >= len(cuts) - 1:
            return None
        end = after[middle]
        size = cuts[end] - cuts[i]
        piece = index.pieces[cuts[i] * index.width + size] if size < index.width else -1
        return None if piece < 0 else (int(index.order[piece]), i, middle, end)

    heap = [p for i in range(len(cuts) - 1) if (p := pair(i))]
    heapq.heapify(heap)
    while heap:
        _, i, middle, end = heapq.heappop(heap)
        if not (alive[i] and alive[middle] and after[i] == middle and after[middle] == end):
            continue
        alive[middle] = False
        after[i], before[end] = end, i
        for j in (before[i], i):
            if j >= 0 and (p := pair(j)):
                heapq.heappush(heap, p)
    return [c for c, ok in zip(cuts, alive) if ok]


def encode_texts(pieces: Pieces, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All piece ids in one array, and the len(texts) + 1 offsets into it."""
    filled = pc.replace_substring(pc.fill_null(texts, ""), "▁", " ")
    empty = pc.equal(filled, "")
    data, offsets = text_buffer(pc.if_else(empty, filled, pc.binary_join_element_wise(" ", filled, "")))
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    begins = data == _SPACE
    begins[1:] &= data[:-1] != _SPACE
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    _, chosen, word_of = np.unique(PrefixHashes(data).of(starts, ends), return_index=True, return_inverse=True)
    sizes = ends[chosen] - starts[chosen]
    # The distinct words, each closed by a byte that no text has.
    text = np.full(int(sizes.sum()) + len(sizes), _END, np.uint8)
    first = np.cumsum(sizes + 1) - sizes - 1
    text[_ranges(first, sizes)] = data[_ranges(starts[chosen], sizes)]
    index = PieceIndex(pieces, text)

    characters = np.flatnonzero((text & 0xC0) != 0x80)
    from_char = np.searchsorted(characters, first)
    n_chars = np.searchsorted(characters, first + sizes) - from_char
    kept = np.zeros(len(text), bool)
    for low, high in ((0, 8), (8, 16), (16, 32), (32, LONG_WORD)):
        words = np.flatnonzero((n_chars > low) & (n_chars <= high))
        if len(words):
            columns = np.minimum(np.arange(high + 2), n_chars[words][:, None])
            kept[_merge_words(index, characters[from_char[words][:, None] + columns])] = True
    for word in np.flatnonzero(n_chars > LONG_WORD):
        kept[_merge_long_word(index, characters[from_char[word] : from_char[word] + n_chars[word] + 1].tolist())] = True
    kept[first + sizes] = False

    at = np.flatnonzero(kept)
    # A piece ends where the next one or the word's closing byte stands.
    stops = np.flatnonzero(kept | (text == _END))
    until = stops[np.searchsorted(stops, at, "right")]
    ids = index.piece(at, until)
    # Where no piece fits, the character's bytes stand for it.
    counts = np.where(ids < 0, until - at, 1)
    flat = np.repeat(ids, counts)
    flat[np.repeat(ids < 0, counts)] = pieces.bytes[text[_ranges(at[ids < 0], counts[ids < 0])]]
    word_ends = np.append(0, np.cumsum(counts))[np.searchsorted(at, np.append(first, len(text)))]
    n_ids = np.diff(word_ends)
    result = flat[_ranges(word_ends[:-1][word_of], n_ids[word_of])]
    doc_words = np.searchsorted(starts, offsets)
    return result.astype(np.int32), np.append(0, np.cumsum(n_ids[word_of]))[doc_words]


def decode_ids(pieces: Pieces, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The texts of the given runs of piece ids. Bytes that are no UTF-8 become U+FFFD."""
    lengths = np.diff(pieces.offsets)[ids]
    data = pieces.data[_ranges(pieces.offsets[ids], lengths)].tobytes()
    cuts = np.append(0, np.cumsum(lengths))[offsets].tolist()
    return [data[a + (data[a : a + 1] == b" " and b > a) : b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]


def _encoder(pieces: Pieces) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            ids, offsets = encode_texts(pieces, part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), lists], ["doc_id", "text", "piece_ids"])

    return run


def _decoder(pieces: Pieces) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                lists = part.column("piece_ids")
                offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
                decoded = decode_ids(pieces, lists.flatten().to_numpy(zero_copy_only=False), offsets)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.string())], [*part.schema.names, "decoded"])

    return run


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, text, piece_ids`` for each row; other columns are left out. Null and empty
    texts have no pieces. The character U+2581 counts as a space, as in the model itself."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_encoder(pieces), "doc_id long, text string, piece_ids array<int>")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Adds ``decoded``, the text that ``piece_ids`` spell, to ``doc_id, text, piece_ids``.
    No pieces, or null, give an empty text."""
    rows = encoded.select("doc_id", "text", "piece_ids")
    return rows.mapInArrow(_decoder(pieces), "doc_id long, text string, piece_ids array<int>, decoded string")
