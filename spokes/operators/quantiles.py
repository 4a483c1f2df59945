"""Exact, linearly interpolated percentiles per group that stay distributed at any size.

Spark's ``percentile`` aggregate keeps a map of distinct values per group in every task
and merges all those maps in the single task that finalises the group; with many input
tasks that final merge is the bottleneck. Here the work is split instead:

1. values are counted per (group, value) with an ordinary hash aggregation, which
   combines map-side and shuffles over all reducers;
2. one window per group, over its distinct values only, turns the counts into rank
   ranges ``[lo, hi)``;
3. the order statistics around each percentile position are picked with a conditional
   aggregate on the same partitioning (no further shuffle).

The result equals ``percentile`` / ``percentile_cont``: position ``p * (n - 1)``,
interpolated between the values at its floor and ceiling ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    value: str | Column,
    by: Sequence[str | Column],
    ps: Sequence[float],
    out: str = "q",
    count: str = "n",
) -> DataFrame:
    """Per group of ``by``: ``count``, the number of non-NULL values, and ``out``, an
    array of the exact percentiles ``ps`` of the values. A group whose values are all
    NULL is kept, with count 0 and NULL percentiles."""
    v = F.col(value) if isinstance(value, str) else value
    keyed = df.select(*by, v.alias("_v"))
    keys = [c for c in keyed.columns if c != "_v"]
    # NULL values stay as one row per group with a count of 0, so such groups survive
    # without rank positions of their own.
    counts = keyed.groupBy(*keys, "_v").agg(F.count("_v").alias("_c"))
    ordered = Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first())
    ranked = counts.withColumns(
        {
            "_hi": F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_n": F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        }
    ).withColumn("_lo", F.col("_hi") - F.col("_c"))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_c") > 0) & (F.col("_lo") <= rank) & (rank < F.col("_hi")), F.col("_v")))

    aggs = [F.max("_n").alias(count)]
    for i, p in enumerate(ps):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        aggs += [
            value_at(F.floor(pos)).cast("double").alias(f"_a{i}"),
            value_at(F.ceil(pos)).cast("double").alias(f"_b{i}"),
            F.max(pos - F.floor(pos)).alias(f"_f{i}"),
        ]
    picked = ranked.groupBy(*keys).agg(*aggs)
    quantiles = [
        F.col(f"_a{i}") + F.col(f"_f{i}") * (F.col(f"_b{i}") - F.col(f"_a{i}")) for i in range(len(ps))
    ]
    return picked.select(*keys, F.col(count).cast("long").alias(count), F.array(*quantiles).alias(out))
