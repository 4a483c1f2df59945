"""Restartable load of yearly trip batches into one merged table.

Each yearly batch adds only its rows that the target does not already hold (whole row,
NULLs equal), then records the year in a commit table. After a stop the load resumes at
the first uncommitted year; replaying a batch whose commit was lost adds nothing,
because its rows are already present. The final target equals the de-duplicated union
whatever the order or repetition of batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.streaming.trip_stream import append_new_rows, path_exists, read_ingested


def committed_years(spark: SparkSession, commits: str) -> set[int]:
    if not path_exists(spark, commits):
        return set()
    return {int(r["year"]) for r in spark.read.parquet(commits).select("year").distinct().collect()}


def merge_yearly_batches(
    spark: SparkSession,
    batches: Mapping[int, DataFrame],
    target: str,
    commits: str,
    rerun_committed: bool = False,
) -> DataFrame:
    """Loads ``batches`` in ascending year order into ``target``; returns the target."""
    done = committed_years(spark, commits)
    for year in sorted(batches):
        if year in done and not rerun_committed:
            continue
        append_new_rows(batches[year], target)
        if year not in done:
            spark.createDataFrame([(int(year),)], "year int").write.mode("append").parquet(commits)
            done.add(year)
    return read_ingested(spark, target)


def yearly_batches(trips: DataFrame) -> dict[int, DataFrame]:
    """The stacked trip rows split by the table year that held them."""
    years = sorted(int(r[0]) for r in trips.select("source_year").distinct().collect() if r[0] is not None)
    return {y: trips.where(F.col("source_year") == y) for y in years}
