"""Language identification with n-gram Bloom filters that answer for all languages at once.

Each language has a Bloom filter of its frequent byte 4-grams. The filters are stored bit by
bit side by side: one table of masks, where bit L of a slot belongs to language L. Looking an
n-gram up in a few slots and combining their masks gives every language that contains it.
A text's language is the one with most of the text's n-grams, after taking off what its filter
would report by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spokes.llm.batches import LOWER, mix, slices, text_buffer

#: About so many training documents of each language are read; more hardly change the filters.
DOCUMENTS_PER_LANGUAGE = 2000
#: Frequent n-grams that each language puts into its filter, at most.
GRAMS_PER_LANGUAGE = 12000
#: A language takes an n-gram only if it uses it at least this often relative to the language
#: that uses it most; stray words of other languages stay out.
LEAST_SHARE = 0.2
SLOTS = 1 << 18
LOOKUPS = 3

_LETTERS = np.array([97 <= c <= 122 or c >= 128 for c in range(256)])
_ALLOWED = _LETTERS | (np.arange(256) == 32)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 4-byte windows of letters and spaces, as integers, and the text each one is from."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    if len(data) < 4:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    wide = data.astype(np.uint32)
    grams = wide[:-3] << np.uint32(24) | wide[1:-2] << np.uint32(16) | wide[2:-1] << np.uint32(8) | wide[3:]
    ok = _ALLOWED[data]
    usable = ok[:-3] & ok[1:-2] & ok[2:-1] & ok[3:]
    for back in (1, 2, 3):
        cuts = offsets[1:-1] - back
        usable[cuts[(cuts >= 0) & (cuts < len(usable))]] = False
    at = np.flatnonzero(usable)
    return grams[at].astype(np.uint64), np.searchsorted(offsets, at, "right") - 1


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        grams, owner = _grams(part.column("text"))
        languages, index = np.unique(np.asarray(part.column("lang").to_pylist(), dtype=object).astype(str), return_inverse=True)
        keys, counts = np.unique(index[owner].astype(np.uint64) << np.uint64(32) | grams, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages[(keys >> np.uint64(32)).astype(int)].astype(str).tolist(), pa.string()), pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)],
            ["lang", "gram", "n"],
        )


def _slots(grams: np.ndarray, k: int) -> np.ndarray:
    return (mix(grams + np.uint64(k << 40)) & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """Languages, most frequent first, and their filters: ``masks[L // 64][slot]`` has bit L % 64."""

    languages: list[str]
    masks: np.ndarray

    def chance(self) -> np.ndarray:
        """How often each language's filter reports an n-gram that isn't in it."""
        return np.array([(self.masks[b // 64] >> np.uint64(b % 64) & np.uint64(1)).mean() ** LOOKUPS for b in range(len(self.languages))])


def fit(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageFilters:
    """Learns the filters from ``doc_id, text, lang``; rows with a null are left out.

    About ``per_language`` documents of each language are read, picked by a hash of their id,
    so the n-gram counts and the filters stay the same size however large the table is.
    """
    rows = labelled.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).dropna()
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageFilters([], np.zeros((1, SLOTS), np.uint64))
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])])
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counts = picked.select("text", "lang").mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rates = counts.withColumn("rate", F.col("n") / F.sum("n").over(W.partitionBy("lang")))
    common = rates.withColumn("top", F.max("rate").over(W.partitionBy("gram"))).where(F.col("rate") >= LEAST_SHARE * F.col("top"))
    best = common.withColumn("place", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("rate"), "gram")))
    masks = np.zeros(((len(languages) + 63) // 64, SLOTS), np.uint64)
    table = best.where(F.col("place") <= GRAMS_PER_LANGUAGE).select("lang", "gram").toPandas()
    for lang, grams in table.groupby("lang")["gram"]:
        bit = languages.index(lang)
        for k in range(LOOKUPS):
            masks[bit // 64][_slots(grams.to_numpy(np.uint64), k)] |= np.uint64(1 << bit % 64)
    return LanguageFilters(languages, masks)


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = text_buffer(texts)
    seen = np.concatenate([[0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))])
    found = seen[offsets[1:]] > seen[offsets[:-1]]
    for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return found


def _predictor(model: LanguageFilters) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = model.chance()
        for part in slices(batches, "text"):
            texts = part.column("text")
            grams, owner = _grams(texts)
            n = len(texts)
            total = np.bincount(owner, minlength=n)
            slots = [_slots(grams, k) for k in range(LOOKUPS)]
            rates = np.zeros((n, max(len(model.languages), 1)))
            for word, masks in enumerate(model.masks):
                found = np.bitwise_and.reduce([masks[s] for s in slots]) if len(grams) else grams
                for bit in range(word * 64, min(len(model.languages), word * 64 + 64)):
                    hits = np.bincount(owner[(found >> np.uint64(bit % 64) & np.uint64(1)).astype(bool)], minlength=n)
                    rates[:, bit] = (hits / np.maximum(total, 1) - chance[bit]) / (1 - chance[bit])
            rates = np.clip(rates, 0, 1)
            best = rates.argmax(axis=1)
            known = _has_letter(texts) & bool(model.languages)
            names = np.array([*model.languages, "und"], dtype=object)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(names[np.where(known, best, len(model.languages))].tolist(), pa.string()),
                    pa.array(np.where(known, rates[np.arange(n), best], 0.0)),
                    pa.array(total.astype(np.int64)),
                ],
                ["doc_id", "lang_pred", "score", "n_grams"],
            )

    return run


def predict(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score, n_grams`` for each row of ``doc_id, text``; other columns are ignored.

    ``score`` is the part of the text's n-grams that the language is known to use, less what
    its filter reports by chance. A text that is null, empty or without letters is ``und``
    with score 0. Where no language has an n-gram of the text (it is very short, say) the most
    frequent language stands, with score 0; ties go to the more frequent language. ``n_grams``
    counts the n-grams that were looked up: without any, the text is too short to judge.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_predictor(model), "doc_id long, lang_pred string, score double, n_grams long")
