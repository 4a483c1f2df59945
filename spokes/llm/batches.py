"""Texts of an Arrow batch as flat byte arrays, with word positions and rolling hashes.

Operators that look at every byte or word of a corpus work on whole slices of an Arrow
batch at once: one contiguous UTF-8 buffer plus the offset of each text. All separators are
ASCII, so bytes of 0x80 and above always belong to words and no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over the whole word (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random-looking 64-bit value for each byte, so that sums of them do not cancel.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)

#: Powers of the multiplier and of its inverse modulo 2**64, for the places within a block of
#: text and for the starts of blocks. Two short tables serve a text of any size up to 4 GB.
_BLOCK_BITS = 16
_BLOCK = 1 << _BLOCK_BITS


def _powers(base: np.uint64) -> np.ndarray:
    steps = np.full(_BLOCK, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(_MULTIPLIER), _powers(_INVERSE)
_UP_BLOCKS, _DOWN_BLOCKS = (_powers(np.uint64(pow(int(base), _BLOCK, 1 << 64))) for base in (_MULTIPLIER, _INVERSE))


class PrefixHashes:
    """Polynomial hashes of a byte buffer's prefixes; any substring's hash is one lookup.
    They take 8 bytes for each byte of the buffer and next to nothing besides."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        for k, a in enumerate(range(0, len(data), _BLOCK)):
            values = BYTE_VALUES[data[a : a + _BLOCK]]
            values *= _UP[: len(values)]
            values *= _UP_BLOCKS[k]
            sums = self.sums[a + 1 : a + 1 + len(values)]
            np.cumsum(values, out=sums)
            sums += self.sums[a]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end]; equal substrings have equal hashes wherever they stand."""
        found = self.sums[ends]
        found -= self.sums[starts]
        found *= _DOWN[starts & (_BLOCK - 1)]
        found *= _DOWN_BLOCKS[starts >> _BLOCK_BITS]
        return found


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the len(texts) + 1 offsets into it.
    A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each piece holds about ``size`` bytes of text.
    A longer text is a piece of its own, never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_buffer(batch.column(batch.schema.get_field_index(text)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(at, at[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


class Words:
    """Where the words of a slice stand: byte starts and ends, and each text's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = word_bytes[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = offsets[1:-1]
        begins[cuts] = inside[cuts]
        self.starts = np.flatnonzero(begins)
        # A word ends at the next byte outside words, or where the next text begins.
        stops = ~inside
        stops[cuts] = True
        gaps = np.flatnonzero(stops)
        self.ends = gaps[np.searchsorted(gaps, self.starts, "right")] if len(self.starts) else self.starts
        self.first = np.searchsorted(self.starts, offsets)


def _word_bytes(separators: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[np.frombuffer(separators.encode(), np.uint8)] = False
    return table


#: Bytes of words split at white space.
SPACED = _word_bytes(" \t\n\x0b\x0c\r")
#: Bytes of words split at every ASCII character that is no letter or digit.
ALNUM = _word_bytes("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: ASCII letters in lower case, all other bytes as they are.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
