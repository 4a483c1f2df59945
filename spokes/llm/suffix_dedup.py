"""Removes passages of 50 bytes or more that also stand in an earlier document.

Every 50-byte window belongs to its minimizer, the 8-byte string in it with the least hash, so
equal windows anywhere in the corpus have equal minimizers. Neighbouring windows mostly share
theirs and travel together as one stretch of text to the bucket of that minimizer. Windows of a
minimizer that is too frequent for one bucket are dealt by a longer one instead. In a bucket the
stretches are concatenated and their suffixes sorted: two suffixes are compared by finding their
common extension with a binary search over prefix hashes and looking at the byte behind it, and
runs of equal suffixes are verified byte by byte. The smallest document of each run keeps the
text. First whole stretches are sorted, which settles the inside of every copy, and then only
the repeated windows at the edges of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.batches import PrefixHashes, mix, slices, text_buffer

LENGTH = 50
#: Bytes in a minimizer, and in those that take over where the one before is too frequent.
MINIMIZERS = 8, 16, 32
#: Text that one slice of documents, and about what one bucket of stretches, holds.
SLICE_BYTES, BUCKET_BYTES = 1 << 21, 1 << 23
#: Stretches whose windows are hashed at a time.
WINDOW_STEP = 1 << 13
#: Text from which frequent minimizers are estimated. It only decides how evenly buckets fill.
SAMPLE_BYTES = 1 << 25
#: Bytes of stretches for each byte of text, as neighbouring stretches overlap.
OVERLAP = 3.4


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many bytes, up to a limit, are equal from positions a and b on."""
    low, high = np.zeros_like(limit), limit.copy()
    for _ in range(int(limit.max(initial=0)).bit_length()):
        middle = (low + high + 1) >> 1
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _precedes(data: np.ndarray, hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """-1, 0 or 1 as data[a:] cut to its size sorts before, with or after data[b:] cut to its."""
    limit = np.minimum(*sizes)
    shared = common_extension(hashes, a, b, limit)
    last = len(data) - 1
    sign = np.sign(data[np.minimum(a + shared, last)].astype(np.int16) - data[np.minimum(b + shared, last)])
    return np.where(shared == limit, np.sign(sizes[0] - sizes[1]), sign)


def sort_suffixes(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Order of the strings data[start:start + size] by a merge sort of all at once.

    The first 8 bytes sort as integers. Among strings that share them, runs of 1, 2, 4, ...
    merge: each string finds its place in the neighbouring run by binary search.
    """
    heads = np.zeros(len(starts), np.uint64)
    for k in range(8):
        heads = heads << np.uint64(8) | data[starts + k]
    order = np.argsort(heads, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(heads[order]) != 0)) if len(order) else order
    counts = np.diff(np.append(first, len(order)))
    width = 1
    while width < counts.max(initial=0):
        many = counts > width
        begin, n = np.repeat(first[many], counts[many]), np.repeat(counts[many], counts[many])
        inside = np.arange(len(begin)) - np.repeat(np.cumsum(counts[many]) - counts[many], counts[many])
        own = order[begin + inside]
        run = inside // width
        other = begin + np.minimum((run ^ 1) * width, n)
        low, high = np.zeros(len(begin), np.int64), begin + np.minimum(((run ^ 1) + 1) * width, n) - other
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            met = order[other[open_] + middle]
            mine = own[open_]
            sign = _precedes(data, hashes, starts[met], starts[mine], (sizes[met], sizes[mine]))
            # Of equal strings those of the left run stay in front.
            before = (sign < 0) | ((sign == 0) & (run[open_] % 2 == 1))
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        order[begin + run // 2 * 2 * width + inside % width + low] = own
        width *= 2
    return order


def equal_classes(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each string data[start:start + size]; equal strings have equal numbers."""
    order = sort_suffixes(data, hashes, starts, sizes)
    a, b = order[:-1], order[1:]
    same = (sizes[a] == sizes[b]) & (hashes.of(starts[a], starts[a] + sizes[a]) == hashes.of(starts[b], starts[b] + sizes[b]))
    # Equal hashes are verified byte by byte.
    for k in range(int(sizes.max(initial=0))):
        left, right = np.minimum(starts[a] + k, len(data) - 1), np.minimum(starts[b] + k, len(data) - 1)
        same &= (k >= sizes[a]) | (data[left] == data[right])
    classes = np.zeros(len(starts), np.int64)
    classes[order] = np.cumsum(np.append(False, ~same)) if len(order) else order
    return classes


def _met_again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys whose first bits occur more than once, and these bits, in their order.
    Overwrites ``keys``."""
    # Sorting hash heads with the index packed behind them is faster than an index sort. Heads
    # that collide only bring a few strings more to the exact comparison.
    bits = np.uint64(int(len(keys)).bit_length())
    keys >>= bits
    keys <<= bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    again = (keys[1:] ^ keys[:-1]) >> bits == 0
    packed = keys[np.append(again, False) | np.append(False, again)]
    return (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), packed >> bits


def _in_earlier(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which of the strings also belong to a smaller document.

    Only strings whose hash occurs in several documents are sorted, each once per document.
    """
    late = np.zeros(len(starts), bool)
    if not len(starts):
        return late
    keys = hashes.of(starts, starts + sizes) + sizes.astype(np.uint64)
    order, heads = _met_again(keys.copy())
    if not len(order):
        return late
    groups = np.flatnonzero(np.append(True, np.diff(heads) != 0))
    owners = docs[order]
    several = np.minimum.reduceat(owners, groups) < np.maximum.reduceat(owners, groups)
    shared = order[np.repeat(several, np.diff(np.append(groups, len(order))))]
    if len(shared):
        shared = shared[np.lexsort((docs[shared], keys[shared]))]
        fresh = np.append(True, (np.diff(keys[shared]) != 0) | (np.diff(docs[shared]) != 0))
        once = shared[fresh]
        classes = equal_classes(data, hashes, starts[once], sizes[once])
        least = np.full(classes.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, classes, docs[once])
        late[shared] = (docs[once] > least[classes])[np.cumsum(fresh) - 1]
    return late


def stretches(data: np.ndarray, offsets: np.ndarray, minimizer: int = MINIMIZERS[0]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each stretch, and the hash of its minimizer."""
    n = len(data) - minimizer + 1
    if n <= LENGTH - minimizer:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n)
    keys = mix(PrefixHashes(data).of(at, at + minimizer)) >> np.uint64(1)
    # Strings that repeat within themselves, as in rulers and padding, come last: only windows
    # made of nothing else belong to them, so those with other text around don't all meet there.
    half = minimizer // 2
    same = data[half:] == data[:-half]
    monotone = same[:n].copy()
    for k in range(1, half):
        monotone &= same[k : k + n]
    keys[monotone] |= np.uint64(1 << 63)
    bits = np.uint64(max(int(n).bit_length(), 1))
    least = keys >> bits << bits | at.astype(np.uint64)
    span, reach = LENGTH - minimizer + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Windows that would run over the end of a text don't exist.
    valid = np.zeros(len(chosen) + 1, np.int32)
    full = np.diff(offsets) >= LENGTH
    np.add.at(valid, offsets[:-1][full], 1)
    np.add.at(valid, offsets[1:][full] - LENGTH + 1, -1)
    windows = np.flatnonzero(np.cumsum(valid[:-1]) > 0)
    text = np.searchsorted(offsets, windows, "right")
    cut = (np.diff(chosen[windows]) != 0) | (np.diff(text) != 0)
    first = windows[np.append(True, cut)] if len(windows) else windows
    last = windows[np.append(cut, True)] if len(windows) else windows
    # A minimizer that follows itself keeps its windows together, up to a whole span of them.
    owner, text = keys[chosen[first]], np.searchsorted(offsets, first, "right")
    fresh = (np.diff(owner) != 0) | (np.diff(text) != 0)
    head, tail = (np.append(True, fresh), np.append(fresh, True)) if len(first) else (first > 0, first > 0)
    first, last, owner = first[head], last[tail], owner[head]
    parts = (last - first) // span + 1
    inside = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, last, owner = np.repeat(first, parts) + inside * span, np.repeat(last, parts), np.repeat(owner, parts)
    return first, np.minimum(last, first + span - 1), owner


def _gather(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of the bytes of all pieces first:first + size, one piece after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


def even_stretches(data: np.ndarray, offsets: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of a text, where those of frequent minimizers are dealt anew by longer ones.

    Which minimizer a window gets depends on its 50 bytes only, so equal windows still meet."""
    first, last, keys = stretches(data, offsets)
    for minimizer in MINIMIZERS[1:]:
        again = np.isin(keys, frequent)
        if not again.any():
            break
        sizes = last[again] - first[again] + LENGTH
        edges = np.append(0, np.cumsum(sizes))
        a, b, owner = stretches(data[_gather(first[again], sizes)], edges, minimizer)
        shift = (first[again] - edges[:-1])[np.searchsorted(edges, a, "right") - 1]
        first, last, keys = (np.append(old[~again], new) for old, new in ((first, a + shift), (last, b + shift), (keys, owner)))
    order = np.argsort(first, kind="stable")
    return first[order], last[order], keys[order]


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of stretches by minimizer, for every size of minimizer that another one follows."""
    for part in slices(batches, "text", SLICE_BYTES):
        data, offsets = text_buffer(part.column("text"))
        for minimizer in MINIMIZERS[:-1]:
            first, last, keys = stretches(data, offsets, minimizer)
            found, at = np.unique(keys, return_inverse=True)
            weights = np.bincount(at, last - first + LENGTH, len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(weights)], ["minimizer", "n_bytes"])


def frequent_minimizers(rows: DataFrame, size: int) -> np.ndarray:
    """Minimizers whose stretches would fill over a quarter of a bucket, estimated on a sample of
    about ``SAMPLE_BYTES`` of the ``size`` bytes of text. There are a few for each bucket at most."""
    if size * OVERLAP <= BUCKET_BYTES:
        return np.zeros(0, np.uint64)
    share = min(1.0, SAMPLE_BYTES / size)
    weights = rows.sample(share, seed=0).mapInArrow(_weigh, "minimizer long, n_bytes long").groupBy("minimizer").agg(F.sum("n_bytes").alias("n_bytes"))
    found = weights.where(F.col("n_bytes") > share * BUCKET_BYTES / 4).select("minimizer").toArrow()
    return found.column("minimizer").to_numpy().view(np.uint64)


_CODEC = pa.Codec("zstd", compression_level=3)


def _pack(values: np.ndarray) -> bytes:
    """Numbers compress better with their first bytes together, then their second ones."""
    parts = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T if len(values) else values
    return _CODEC.compress(parts.tobytes(), asbytes=True) if len(values) else b""


def _unpack(data: list[bytes], count: list[int], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(pa.decompress(d, n * size, codec="zstd"), np.uint8).reshape(size, n).T for d, n in zip(data, count) if n]
    return np.concatenate([np.zeros((0, size), np.uint8), *parts]).reshape(-1).view(kind)


def _dealer(buckets: int, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deals the stretches of documents to buckets. Of stretches that several documents of a
    slice share, only the smallest document's goes to their bucket; the others are known to go
    and travel to any one bucket, so a string that most documents have doesn't fill its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            part = part.take(pa.compute.sort_indices(part.column("doc_id")))
            data, offsets = text_buffer(part.column("text"))
            first, last, keys = even_stretches(data, offsets, frequent)
            if not len(first):
                continue
            text = np.searchsorted(offsets, first, "right") - 1
            docs, sizes = part.column("doc_id").to_numpy()[text], last - first + LENGTH
            late = _in_earlier(data, PrefixHashes(data), first, sizes, docs)
            bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
            bucket[late] = int(mix(docs[:1])[0] % np.uint64(buckets))
            order = np.argsort(bucket, kind="stable")
            edges = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0))
            rows = []
            for a, b in zip(edges, np.append(edges[1:], len(order))):
                own = order[a:b]
                shown = own[~late[own]]
                where = _gather(first[shown], sizes[shown])
                starts = (first - offsets[text])[own].astype(np.int32)
                # A size of 0 more than 127 marks stretches without text.
                marks = (sizes[own] + 128 * late[own]).astype(np.uint8)
                rows.append((int(bucket[own[0]]), len(own), len(where), _pack(docs[own]), _pack(starts), _pack(marks), _pack(data[where])))
            types = [pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _DEALT_NAMES)

    return run


_DEALT = "bucket long, n long, n_bytes long, docs binary, starts binary, marks binary, texts binary"
_DEALT_NAMES = [c.split()[0] for c in _DEALT.split(", ")]


def _repeated_windows(hashes: PrefixHashes, at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the ``n`` windows of each stretch, those whose hash occurs again: stretch and offset in it.

    There are millions of windows and few of them repeat, so only their hashes are all held."""
    edges = np.append(0, np.cumsum(n))
    keys = np.empty(edges[-1], np.uint64)
    for a in range(0, len(n), WINDOW_STEP):
        b = min(a + WINDOW_STEP, len(n))
        where = _gather(at[a:b], n[a:b])
        keys[edges[a] : edges[b]] = hashes.of(where, where + LENGTH)
    windows = np.sort(_met_again(keys)[0])
    owner = np.searchsorted(edges, windows, "right") - 1
    return owner, windows - edges[owner]


def _late_windows(bucket: pa.Table) -> pa.Table:
    """The stretches of text in a bucket that earlier documents have, as doc_id, start, end."""
    column = lambda name: bucket.column(name).to_pylist()
    counts = column("n")
    docs, starts = _unpack(column("docs"), counts, np.int64), _unpack(column("starts"), counts, np.int32).astype(np.int64)
    marks = _unpack(column("marks"), counts, np.uint8).astype(np.int64)
    data = _unpack(column("texts"), column("n_bytes"), np.uint8)
    sizes, gone = marks % 128, marks >= 128
    found = [(docs[gone], starts[gone], starts[gone] + sizes[gone])]
    docs, starts, sizes = docs[~gone], starts[~gone], sizes[~gone]
    at = np.cumsum(sizes) - sizes
    if len(docs):
        hashes = PrefixHashes(data)
        late = _in_earlier(data, hashes, at, sizes, docs)
        found.append((docs[late], starts[late], starts[late] + sizes[late]))
        docs, starts, sizes, at = docs[~late], starts[~late], sizes[~late], at[~late]
        # What is left differs as a whole, but may share single windows.
        owner, offset = _repeated_windows(hashes, at, sizes - LENGTH + 1)
        late = np.flatnonzero(_in_earlier(data, hashes, at[owner] + offset, np.full(len(owner), LENGTH), docs[owner]))
        owner, offset = owner[late], offset[late]
        if len(owner):
            begins = np.append(True, (np.diff(offset) != 1) | (np.diff(owner) != 0))
            ends = np.append(begins[1:], True)
            found.append((docs[owner[begins]], starts[owner[begins]] + offset[begins], starts[owner[ends]] + offset[ends] + LENGTH))
    return pa.table({name: np.concatenate(parts) for name, parts in zip(("doc_id", "start", "end"), zip(*found))})


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, the size of the text and the text compressed, which halves its shuffle."""
    for part in slices(batches, "text"):
        data, offsets = text_buffer(part.column("text"))
        packed = [_pack(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(packed, pa.binary())], ["doc_id", "n_bytes", "packed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(batch.column("n_bytes").to_numpy())
        # About a slice of text at a time, measured as it is once unpacked.
        edges = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=-1))
        for a, b in zip(edges, np.append(edges[1:], batch.num_rows)):
            yield _cut_rows(batch.slice(a, b - a))


def _cut_rows(part: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for n, packed, spans in zip(*[part.column(c).to_pylist() for c in ("n_bytes", "packed", "late")]):
        own = _unpack([packed], [n], np.uint8)
        covered = np.zeros(n + 1, np.int32)
        if spans:
            edges = np.array([(s["start"], s["end"]) for s in spans])
            np.add.at(covered, edges[:, 0], 1)
            np.add.at(covered, edges[:, 1], -1)
        gone = np.cumsum(covered)[:-1] > 0
        runs = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
        rows.append((n, int(gone.sum()), len(runs), own[~gone].tobytes(), [{"start": a, "end": b} for a, b in runs.tolist()]))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), span]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
    digests = pa.array([hashlib.sha256(r[3]).hexdigest() for r in rows])
    return pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, digests], _CUT_NAMES)


_CUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, removed array<struct<start:long,end:long>>, kept_sha256 string"
_CUT_NAMES = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "removed", "kept_sha256"]


def deal_stretches(rows: DataFrame) -> DataFrame:
    """The stretches of all texts, packed by ``bucket``: each holds about ``BUCKET_BYTES`` of them,
    however large the corpus and however frequent some strings in it."""
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = int(size * OVERLAP / BUCKET_BYTES) + 1
    return rows.dropna().mapInArrow(_dealer(buckets, frequent_minimizers(rows.dropna(), size)), _DEALT)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of 50-byte strings that start in a smaller document too.

    Takes ``doc_id, text``; other columns are ignored. Texts count as UTF-8 bytes; strings are
    judged on the texts as given and never cross them. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``removed`` (the maximal removed runs), ``kept`` (the bytes
    that stay; a removed run may begin inside a character) and their ``kept_sha256``. Null and
    empty texts have no bytes. Rows that repeat a doc_id count as one document and should have
    one text; rows without a doc_id are left as they are.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    late = deal_stretches(rows).groupBy("bucket").applyInArrow(_late_windows, "doc_id long, start long, end long")
    spans = late.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("late"))
    packed = rows.mapInArrow(_packed_texts, "doc_id long, n_bytes long, packed binary")
    return packed.join(spans, "doc_id", "left").mapInArrow(_cut, _CUT)
