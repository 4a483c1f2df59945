"""Keeping or dropping documents by id without shuffling all their texts.

Every id sets one of 64 million bits. The table of these bits is small enough to broadcast
however many ids there are, and tells most documents apart where they are read; only those
with a set bit go on to a join with the ids themselves, so results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of the broadcast table, at most; each holds 64 bits.
FILTER_ROWS = 1 << 20

_HASH = "xxhash64(cast(doc_id AS long))"
_WORD = f"pmod({_HASH}, {FILTER_ROWS})"
_BIT = f"shiftleft(1L, cast(shiftrightunsigned({_HASH}, 58) AS int))"


def _free_name(rows: DataFrame, name: str) -> str:
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    return name


def _marked(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, str]:
    """``rows`` with one more column, and its name: whether the bit of their id is set."""
    word, bits = _free_name(rows, "id_word"), _free_name(rows, "id_bits")
    table = ids.groupBy(F.expr(_WORD).alias(word)).agg(F.expr(f"bit_or({_BIT})").alias(bits))
    found = rows.withColumn(word, F.expr(_WORD)).join(F.broadcast(table), word, "left")
    return found.withColumn(bits, F.coalesce(F.col(bits).bitwiseAND(F.expr(_BIT)) != 0, F.lit(False))).drop(word), bits


def mostly(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``doc_id`` is in ``ids``, and a few others."""
    marked, bit = _marked(rows, ids)
    return marked.where(F.col(bit)).drop(bit)


def only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``doc_id`` is in ``ids``, which has no repeats."""
    # Spark would move a semi-join ahead of the filter.
    return mostly(rows, ids).join(ids.select("doc_id"), "doc_id").select(*rows.columns)


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``doc_id`` is not in ``ids``, which has no repeats; rows without an id stay.

    Both tables are read more than once, so they should be written ones."""
    marked, bit = _marked(rows, ids)
    listed, found = _free_name(rows, "listed_id"), _free_name(rows, "id_found")
    ids = ids.select(F.col("doc_id").alias(listed), F.lit(True).alias(found))
    doubtful = marked.where(F.col(bit)).join(ids, F.col("doc_id") == F.col(listed), "left").where(F.col(found).isNull())
    return marked.where(~F.col(bit)).select(*rows.columns).union(doubtful.select(*rows.columns))
