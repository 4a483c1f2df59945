"""A merged trip table whose yearly parts can be published again with corrections.

Every row knows which yearly tables hold it (``source_years``), so a corrected year replaces
exactly what its old table brought in: rows that another year's table holds too stay.

The table is kept by start month. A correction writes anew only the months that the old or the
new yearly table touches, and then a listing of where each month now stands. Readers follow the
last complete listing, so a load that stops on its way leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.sources.tables import TRIP_COLUMNS
from spokes.streaming.trip_stream import PART, dealt_by_month, path_exists

LISTINGS = "_listings"
MONTH = "month"
_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in [("month", "string"), ("path", "string")])


def _month() -> Column:
    return F.coalesce(F.date_format("start_time", "yyyy-MM"), F.lit("none"))


def _last_listing(spark: SparkSession, target: str) -> int:
    """The number of the last complete listing, 0 where there is none."""
    number = 0
    while path_exists(spark, f"{target}/{LISTINGS}/{number + 1}/_SUCCESS"):
        number += 1
    return number


def month_paths(spark: SparkSession, target: str) -> dict[str, str]:
    """Where each month of the table stands now. One entry a month, however many trips."""
    last = _last_listing(spark, target)
    return {r["month"]: r["path"] for r in spark.read.parquet(f"{target}/{LISTINGS}/{last}").collect()} if last else {}


def _rows(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.parquet(*paths)


def read_corrected(spark: SparkSession, target: str) -> DataFrame:
    """The table's trips: every different row once, as the yearly tables stand now."""
    return _rows(spark, list(month_paths(spark, target).values())).select(*TRIP_COLUMNS)


def _publish(stored: DataFrame, target: str, kept: dict[str, str]) -> None:
    """Writes months anew, with every different row of ``stored`` once and each
    ``source_year`` of its copies, and lists them beside those that are kept."""
    spark, folder = stored.sparkSession, f"{target}/{uuid.uuid4().hex}"
    different = dealt_by_month(stored.withColumn(MONTH, _month()), MONTH).groupBy(MONTH, PART, *TRIP_COLUMNS)
    rows = different.agg(F.array_sort(F.collect_set("source_year")).alias("source_years"))
    rows.drop(PART).write.partitionBy(MONTH).parquet(folder)
    written = [r[0] for r in spark.read.option("inferSchema", "false").parquet(folder).select(F.col(MONTH).cast("string")).distinct().collect()]
    listing = kept | {m: f"{folder}/{MONTH}={m}" for m in written}
    # Without its mark of success a listing does not count, so a stopped one is overwritten.
    number = _last_listing(spark, target) + 1
    spark.createDataFrame(sorted(listing.items()), _SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{target}/{LISTINGS}/{number}")


def create_merged(trips: DataFrame, target: str) -> None:
    """Writes the first version of the table from stacked yearly tables (``source_year``)."""
    _publish(trips.select(*TRIP_COLUMNS, "source_year"), target, {})


def replace_year(corrected: DataFrame, year: int, target: str) -> None:
    """Puts the ``corrected`` yearly table in the place of the one that was loaded for ``year``.

    Rows that only the old table held go, those of other years' tables stay. The same
    correction loaded again leaves the same rows; without rows of that year, old or new, the
    table is not touched."""
    spark, paths = corrected.sparkSession, month_paths(corrected.sparkSession, target)
    new = corrected.select(*TRIP_COLUMNS, F.lit(year).alias("source_year"))
    months = new.select(_month().alias(MONTH))
    if paths:
        held = _rows(spark, list(paths.values())).where(F.array_contains("source_years", year))
        months = months.union(held.select(_month()))
    touched = {r[0] for r in months.distinct().collect()}
    if not touched:
        return
    rows, old = new, [path for month, path in paths.items() if month in touched]
    if old:
        others = F.filter("source_years", lambda y: y != year)
        stay = _rows(spark, old).where((F.size(others) > 0) | (F.size("source_years") == 0))
        rows = stay.select(*TRIP_COLUMNS, F.explode_outer(others).alias("source_year")).unionByName(new)
    _publish(rows, target, {month: path for month, path in paths.items() if month not in touched})
