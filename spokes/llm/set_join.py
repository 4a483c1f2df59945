"""Self-join of documents on the Jaccard similarity of their word shingles.

Two documents link when their sets of 5-word shingles have a Jaccard similarity of at least
0.75; linked documents form groups. The join is exact and works by a pigeonhole over a
partition of the shingle universe:

- Set sizes fall into bands whose neighbours alone can hold similar sets. Similar sets of a
  band differ in at most ``H`` shingles, so when the universe is hashed into more than ``H``
  segments, both sets agree on some segment. Where sets are small, fewer segments are taken
  and matched with up to one shingle deleted, which counts double in the pigeonhole;
  ``allocate`` picks one of the two for each band by the size of its sets.
- A segment shared by very many sets (a passage quoted all over the corpus) is skipped for
  every set whose other segments still outnumber ``H``. Sets that can't spare it are matched by
  their rarest shingles instead, of which similar sets always share one.
- Similar sets usually agree on many segments. Sets that share fewer than any similar set
  would, with all others or with one candidate, are left out before shingles are compared.
- Each set is compared with the first set of its segment groups that it shares most with, then,
  where that has not connected them, with the members outside its own component. Groups of
  thousands of copies therefore cost about one comparison a member instead of one a pair.

Before that, equal sets collapse into one, and sets with over a quarter of shingles that no
other set has are left out, as they can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.batches import LOWER, SPACED, PrefixHashes, Words, mix, slices, text_buffer
from spokes.llm.id_filter import mostly, only
from spokes.operators.graph import connected_components
from spokes.workspace import Scratch

SHINGLE_WORDS = 5
#: Part of the shingle universe (in 64ths) in which shingles of a single set are counted.
#: It has to exceed the quarter that rules a set out by a margin, and every shingle beyond costs.
COUNTED_64THS = 21
#: A segment group of more sets is skipped by those sets that can do without it.
FREQUENT = 32

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct 5-word shingles: words split at white
    space, A-Z in lower case. One to four words are one shingle; no words, none."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    words = Words(data, offsets, SPACED)
    hashes = mix(PrefixHashes(data).of(words.starts, words.ends))
    rolled = np.zeros(max(len(hashes) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * _STEP + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for first, last in zip(words.first[:-1], words.first[1:]):
        if last - first >= SHINGLE_WORDS:
            own = np.sort(rolled[first : last - SHINGLE_WORDS + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            whole = np.zeros(min(last - first, 1), np.uint64)
            for h in hashes[first:last]:
                whole = whole * _STEP + h
            sets.append(mix(whole))
    return sets


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(shingles ^ _STEP).sum(dtype=np.uint64).astype(np.int64))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets = shingle_sets(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_key(s) for s in sets], pa.int64())],
            ["doc_id", "n_shingles", "set_key"],
        )


def _counted_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # 48 bits of each hash, for smaller rows: shingles taken for one only keep a set longer.
    for part in slices(batches, "text"):
        sets = shingle_sets(part.column("text"))
        kept = [s[: np.searchsorted(s, np.uint64(COUNTED_64THS << 58))] for s in sets]
        keys = np.repeat([_set_key(s) for s in sets], [len(k) for k in kept]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array((np.concatenate(kept) >> np.uint64(16)).view(np.int64)), pa.array(keys)], ["shingle", "set_key"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets = shingle_sets(part.column("text"))
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), shingles], ["doc_id", "shingles"])


def band_starts(limit: int) -> list[int]:
    """Least set size of each band. A set can only be similar to sets of its own band and
    of the two beside it."""
    starts = [1]
    while starts[-1] <= limit:
        starts.append(starts[-1] * 4 // 3 + 1)
    return starts


BANDS = np.array(band_starts(1 << 40))
_BAND_SALTS = mix(np.arange(1, len(BANDS) + 1, dtype=np.uint64))


def allocate(largest: int) -> tuple[int, int, int]:
    """``segments, weight, needed`` for pairs of sets of up to ``largest`` shingles.

    Such a pair differs in at most ``needed - 1`` shingles. ``weight`` is 1 where a segment
    must agree as it is, 2 where one shingle may be missing on either side (but 1 for a segment
    that holds one shingle only); the weights of the segments that a set fills have to reach
    ``needed``. Bands of sets of 64
    shingles or more match exact segments, with one signature each; smaller ones take larger
    segments, so that few are empty, at one more signature for each shingle.
    """
    needed = 2 * largest // 7 + 1
    exact = needed + needed // 4 + 1
    # Under two and a half shingles a segment, exact segments are too often empty or common.
    if largest >= 64:
        return exact, 1, needed
    return needed // 2 + 1, 2, needed


def signatures(shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """The signatures of one set in a band's partition, and the weight it can spare."""
    segments, weight, needed = allocate(int(BANDS[band + 1]) - 1)
    salt = _BAND_SALTS[band]
    spread = mix(shingles ^ salt)
    at = (spread >> np.uint64(32)) % np.uint64(segments)
    order = np.argsort(at, kind="stable")
    at, values = at[order], mix(spread[order])
    starts = np.flatnonzero(np.diff(at, prepend=np.uint64(segments)))
    sums = np.add.reduceat(values, starts)
    found = sums + mix(at[starts] + salt)
    sizes = np.diff(starts, append=len(at))
    # A segment of one shingle is lost with it, also where one may be missing.
    spare = int(np.minimum(sizes, weight).sum()) - needed
    if weight == 2:
        found = np.concatenate([found, np.repeat(found, sizes) - values])
    if spare < 0:
        # Too many empty segments: the sets' least shingles, one of which similar sets share.
        n = len(shingles)
        found = np.concatenate([found, mix(shingles[: n - -(-3 * n // 4) + 1] + salt)])
    return np.unique(mix(found)), spare


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("shingles")
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        for low in range(0, batch.num_rows, 500):
            docs, found, spares, bands = [], [], [], []
            for i, doc in enumerate(batch.column("doc_id").slice(low, 500).to_numpy(), low):
                own = values[ends[i] : ends[i + 1]]
                band = int(np.searchsorted(BANDS, len(own), "right")) - 1
                for b in (band, band + 1):
                    rows, spare = signatures(own, b)
                    found.append(rows)
                    docs.append(np.full(len(rows), doc))
                    spares.append(np.full(len(rows), spare, np.int32))
                    bands.append(np.full(len(rows), b, np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(docs)), pa.array(np.concatenate(bands)), pa.array(np.concatenate(spares))],
                ["signature", "doc_id", "band", "spare"],
            )


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the threshold, compared shingle by shingle."""
    sets = mostly(sets, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size("of_a") + F.size("of_b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    near = 4 * F.least(F.size("of_a"), F.size("of_b")) >= 3 * F.greatest(F.size("of_a"), F.size("of_b"))
    return pairs.join(one, "a").join(two, "b").where(near & (100 * shared >= 75 * (both - shared))).select("a", "b")


def _plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` less most of those that are far from similar, told by 31 bits of the shingles in
    half of the universe: a quarter of what a full comparison moves.

    Similar sets differ in at most a seventh of their sizes' sum, so also in that half.
    """
    half = F.transform(F.filter("shingles", lambda s: s >= 0), lambda s: s.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
    halves = mostly(sets, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    halves = halves.select("doc_id", F.size("shingles").alias("size"), F.array_distinct(half).alias("half"))
    of = lambda name: halves.select(F.col("doc_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("half").alias(f"half_{name}"))
    apart = F.size("half_a") + F.size("half_b") - 2 * F.size(F.array_intersect("half_a", "half_b"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(7 * apart <= F.col("size_a") + F.col("size_b")).select("a", "b")


def _needs(members: DataFrame) -> DataFrame:
    """``doc_id, band, least, need`` of the sets that may have a similar one in a band.

    ``least`` is how many signatures a set has in common with any similar set, and ``need`` how
    many of them are not frequent. Where ``need`` is 0 or less the set can't do without its
    frequent signatures. Sets that share fewer than ``least`` with all others together are left out.
    """
    weight = F.when(F.col("band") + 1 >= _first_exact_band(), 1).otherwise(2)
    counts = members.groupBy("doc_id", "band").agg(
        F.min("spare").alias("spare"), F.count("*").alias("shared"), F.count_if(F.col("n") > FREQUENT).alias("lost")
    )
    least, need = [F.ceil((F.col("spare") - weight * lost + 1) / weight) for lost in (F.lit(0), F.col("lost"))]
    return counts.where(F.col("shared") >= least).select("doc_id", "band", least.alias("least"), need.alias("need"))


def _head_pairs(members: DataFrame, needs: DataFrame) -> DataFrame:
    """``a, b, place``: each set with the heads of its groups that it may be similar to, from the
    head that it shares most groups with on (place 1)."""
    met = members.where("doc_id <> head").groupBy("doc_id", "band", "head").agg(F.count("*").alias("n"))
    met = met.join(needs.select("doc_id", "band", "least"), ["doc_id", "band"])
    # Groups that hold a certain head have that head or a smaller one.
    up_to = Window.partitionBy("doc_id", "band").orderBy("head")
    met = met.withColumn("most", F.sum("n").over(up_to)).where("most >= least")
    met = met.join(needs.select(F.col("doc_id").alias("head"), "band"), ["head", "band"], "left_semi")
    pairs = met.groupBy(F.col("doc_id").alias("a"), F.col("head").alias("b")).agg(F.max("n").alias("n"))
    return pairs.select("a", "b", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("n"), "b")).alias("place"))


def _first_exact_band() -> int:
    """The least band number + 1 from which segments must agree without a deletion."""
    return next(b + 1 for b in range(len(BANDS) - 1) if allocate(int(BANDS[b + 1]) - 1)[1] == 1)


def _rarest_shingles(sets: DataFrame) -> DataFrame:
    """``key, doc_id, size, rest``: the shingles of each set from its rarest on, as many as
    are sure to hold one of any similar set, and how many the set has from each one on."""
    each = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("key"))
    shared = each.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    from_last = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("key"))
    ranked = each.join(shared, "key").withColumn("rest", F.row_number().over(from_last))
    return ranked.where("4 * rest >= 3 * size").drop("n")


def _pairs_across(members: DataFrame, rarest: DataFrame, components: DataFrame, needs: DataFrame) -> DataFrame:
    """Pairs of sets that may be similar and that no chain of links connects yet.

    They share enough of their rare signatures or, where both depend on frequent ones, one of
    their rarest shingles, early enough in both that the rest can still reach the threshold.
    """
    # The least component of a group is its home; only sets outside it look for partners, at
    # home or among lesser documents, so each pair of components meets once.
    meet = "x.component_id <> y.component_id and x.component_id <> home and (y.component_id = home or x.doc_id > y.doc_id)"
    pair = [F.expr("greatest(x.doc_id, y.doc_id)").alias("a"), F.expr("least(x.doc_id, y.doc_id)").alias("b")]
    # The only pair of a group of two is a pair with its head.
    rare = members.where((F.col("n") > 2) & (F.col("n") <= FREQUENT)).select("signature", "doc_id", "band")
    rare = rare.join(needs.join(components, "doc_id").select("doc_id", "band", "need", "component_id"), ["doc_id", "band"])
    # These groups have FREQUENT sets at most.
    groups = rare.groupBy("signature").agg(
        F.min("component_id").alias("home"), F.max("component_id").alias("last"), F.collect_list(F.struct("doc_id", "band", "need", "component_id")).alias("sets")
    ).where("home < last")
    met = groups.select("home", "sets", F.explode("sets").alias("x")).select("home", "x", F.explode("sets").alias("y")).where(meet)
    met = met.groupBy(*pair, F.col("x.band")).agg(F.count("*").alias("shared"), F.max(F.expr("greatest(x.need, y.need)")).alias("need"))
    # Groups of a common shingle have any size, so their sides are joined.
    placed = rarest.join(components, "doc_id")
    homes = placed.groupBy("key").agg(F.min("component_id").alias("home"), F.max("component_id").alias("last")).where("home < last")
    side = lambda name: placed.select("key", F.struct("doc_id", "component_id", "size", "rest").alias(name))
    tied = side("x").join(homes, "key").where("x.component_id <> home").join(side("y"), "key")
    reach = "7 * least(x.rest, y.rest) >= 3 * (x.size + y.size)"
    return met.where("need > 0 and shared >= need").select("a", "b").union(tied.where(f"{meet} and {reach}").select(*pair)).distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents whose shingle sets are similar, directly or through others.

    Takes ``doc_id`` (integer) and ``text``; further columns are ignored. Returns for each
    row ``doc_id``, ``n_shingles`` and ``component_id``, the least doc_id that a chain of
    links reaches, itself included. Null and blank texts have no shingles and link with
    nothing. Rows that repeat a doc_id each return a row and count as one document. An
    empty table gives an empty result. Intermediate tables go below the session's
    checkpoint folder, so that a lost executor repeats its own tasks only.
    """
    tables = Scratch(docs.sparkSession, "set-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    summaries = tables.write(docs.mapInArrow(_summaries, "doc_id long, n_shingles long, set_key long"), "summaries")
    distinct = summaries.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")
    )
    lonely = (
        docs.mapInArrow(_counted_shingles, "shingle long, set_key long")
        .groupBy("shingle")
        .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last"))
        .where("set_key = last")
        .groupBy("set_key")
        .agg(F.count("*").alias("lonely"))
    )
    hopeful = distinct.join(lonely, "set_key", "left").where("4 * coalesce(lonely, 0) <= n_shingles").select("doc_id").distinct()
    hopeful = tables.write(hopeful, "hopeful")
    sets = tables.write(
        only(docs, hopeful).mapInArrow(_whole_sets, "doc_id long, shingles array<long>"),
        "sets",
    )
    tables.release("hopeful")
    # A set has many signatures and each only once, so even one that a third of all sets share
    # is a small part of the rows, and counting it in a window needs a single exchange.
    rows, group = sets.mapInArrow(_signature_rows, "signature long, doc_id long, band int, spare int"), Window.partitionBy("signature")
    members = rows.select("*", F.count("*").over(group).alias("n"), F.min("doc_id").over(group).alias("head"))
    members = tables.write(members.where("n > 1"), "members")
    needs = tables.write(_needs(members), "needs")
    heads = tables.write(_head_pairs(members, needs), "heads")
    links = tables.write(_links(heads.where("place = 1").select("a", "b"), sets), "links")
    nodes = needs.select(F.col("doc_id").alias("id")).distinct()
    components = tables.write(connected_components(nodes, links).withColumnRenamed("id", "doc_id"), "components")
    tied = needs.where("need <= 0").select("doc_id").distinct()
    rarest = tables.write(_rarest_shingles(only(sets, tied)), "rarest")
    of = lambda name: components.select(F.col("doc_id").alias(name), F.col("component_id").alias(f"of_{name}"))
    later = heads.where("place > 1").join(of("a"), "a").join(of("b"), "b").where("of_a <> of_b").select("a", "b")
    across = later.union(_pairs_across(members, rarest, components, needs)).distinct()
    across = tables.write(across.join(heads.where("place = 1"), ["a", "b"], "left_anti"), "across")
    plausible = tables.write(_plausible(across, sets), "plausible")
    more = tables.write(_links(plausible, sets), "more")
    if not more.isEmpty():
        components = connected_components(nodes, links.union(more)).withColumnRenamed("id", "doc_id")
    groups = distinct.select("set_key", "doc_id").join(components, "doc_id", "left")
    groups = groups.select("set_key", F.coalesce("component_id", "doc_id").alias("component_id"))
    return summaries.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
