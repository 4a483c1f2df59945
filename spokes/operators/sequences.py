"""Per-entity ordered scans (sessions, previous-row comparisons) that stay parallel when
one entity holds a large share of all rows.

A plain window partitioned by the entity sends all of its rows to one task. Here each
entity's rows are cut into chunks by start day. Windows run inside a chunk, and the only
state that crosses chunk boundaries (the latest end so far, the last session opening,
the last row) is carried by a second window over per-chunk summaries: one row per
entity and day, however many rows the entity has. This is a two-level parallel prefix
scan; it gives exactly the result of one sequential pass per entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 30 * 60


def sessions(
    rows: DataFrame,
    key: str = "bike_id",
    start: str = "start_time",
    end: str = "end_time",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Sessions of back-to-back use per ``key``: a row joins the current session when it
    starts at most ``gap_seconds`` after the latest end of the session so far, otherwise
    it opens a new one. Returns ``key, session_start, session_end, trips``.

    ``rows`` must have non-NULL ``start`` and ``end`` with ``end >= start``."""
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    base = rows.select(key, start, end).withColumn("_day", F.to_date(start))
    chunk = Window.partitionBy(key, "_day").orderBy(start, end)
    before = chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)

    local = base.withColumn("_prev_local", F.max(end).over(before))
    carried_end = (
        base.groupBy(key, "_day")
        .agg(F.max(end).alias("_chunk_end"))
        .withColumn("_carry_end", F.max("_chunk_end").over(by_day))
        .select(key, "_day", "_carry_end")
    )
    flagged = local.join(carried_end, [key, "_day"]).withColumn(
        "_prev_end", F.greatest("_prev_local", "_carry_end")
    )
    flagged = flagged.withColumn(
        "_opens", F.col("_prev_end").isNull() | (F.col(start) > F.col("_prev_end") + gap)
    ).withColumn("_open_local", F.max(F.when(F.col("_opens"), F.col(start))).over(upto))
    carried_open = (
        flagged.groupBy(key, "_day")
        .agg(F.max(F.when(F.col("_opens"), F.col(start))).alias("_chunk_open"))
        .withColumn("_carry_open", F.max("_chunk_open").over(by_day))
        .select(key, "_day", "_carry_open")
    )
    opened = flagged.join(carried_open, [key, "_day"]).withColumn(
        "session_start", F.coalesce("_open_local", "_carry_open")
    )
    return opened.groupBy(key, "session_start").agg(
        F.max(end).alias("session_end"), F.count(F.lit(1)).alias("trips")
    )


def previous_row_changes(
    rows: DataFrame,
    key: str,
    order: list[str],
    day_of: str,
) -> DataFrame:
    """Adds ``_prev``, the struct of ``order`` columns of the previous row of the same
    ``key`` in ``order`` (NULLs first), or NULL for the key's first row.

    ``day_of`` is the timestamp that chunks the rows; it must be the first ordering
    column so that chunk order agrees with row order."""
    if order[0] != day_of:
        raise ValueError("the chunking column must lead the ordering")
    base = rows.withColumn("_day", F.to_date(day_of)).withColumn("_row", F.struct(*order))
    chunk = Window.partitionBy(key, "_day").orderBy(*order)
    by_day = Window.partitionBy(key).orderBy("_day")
    last_of_chunk = (
        base.groupBy(key, "_day")
        .agg(F.max("_row").alias("_last"))
        .withColumn("_prev_chunk_last", F.lag("_last").over(by_day))
        .select(key, "_day", "_prev_chunk_last")
    )
    local = base.withColumn("_prev_local", F.lag("_row").over(chunk))
    out = local.join(last_of_chunk, [key, "_day"])
    return out.withColumn("_prev", F.coalesce("_prev_local", "_prev_chunk_last")).drop(
        "_prev_local", "_prev_chunk_last", "_day", "_row"
    )


def ranked(rows: DataFrame, key: str, value: str, chunk: Column, out: str = "rank") -> DataFrame:
    """Adds ``out``, the rank of each row among those of its ``key`` by ``value``, lowest first;
    equal values share a rank and leave a gap after it.

    ``chunk`` cuts the rows of a key: it must never fall as ``value`` rises. Each chunk is
    ranked by a task of its own, and the number of rows in earlier chunks is carried by a
    second window over one row a chunk, so a key with a large share of all rows spreads over
    as many tasks as it has chunks. NULL keys form a group, as in a plain window."""
    base = rows.withColumn("_chunk", chunk)
    inside = F.rank().over(Window.partitionBy(key, "_chunk").orderBy(value))
    earlier = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        base.groupBy(F.col(key).alias("_key"), F.col("_chunk").alias("_at"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_chunk").eqNullSafe(F.col("_at"))
    return base.withColumn("_inside", inside).join(sizes, same).withColumn(out, (F.col("_inside") + F.col("_before")).cast("int")).drop(
        "_chunk", "_inside", "_key", "_at", "_rows", "_before"
    )
