"""Data-quality checks on trips and stations: the defects the reports silently drop or
keep, repeated trip ids, late rows and missing values.

Checks that split data into kept and quarantined rows write both parts as tables with
``write_quality_split`` so that downstream jobs read clean rows and analysts can inspect
the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.numeric import percent_of
from spokes.plans.segmentation import MERGED_TRIPS_SQL, held_in_year, merge_trips, merged_trips, table_years, year_masks
from spokes.sources.tables import TRIP_COLUMNS, read_table, read_trips
from spokes.workspace import run_folder, write_table

TRIP_FLAGS = ("end_missing", "negative_duration", "unknown_station", "birthyear_missing", "gender_missing")


def flag_trips(merged: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per merged trip with five defect flags, never NULL. The station check is
    a left join against the distinct station ids (one row per station)."""
    known = stations.select(F.col("id").alias("_sid")).distinct().withColumn("_known", F.lit(True))
    j = merged.join(known, merged["start_station_id"] == known["_sid"], "left")
    return j.select(
        "trip_id",
        "start_time",
        F.col("end_time").isNull().alias("end_missing"),
        F.coalesce(F.col("end_time") < F.col("start_time"), F.lit(False)).alias("negative_duration"),
        F.col("_known").isNull().alias("unknown_station"),
        F.col("birthyear").isNull().alias("birthyear_missing"),
        F.col("gender").isNull().alias("gender_missing"),
        *[F.col(c).alias(f"_{c}") for c in TRIP_COLUMNS if c not in ("trip_id", "start_time")],
    )


def write_quality_split(flagged: DataFrame, path: str) -> DataFrame:
    """Writes trips with the original columns and the flags in one pass, flagged ones apart
    from flawless ones: the table at ``path`` is partitioned by ``quarantine``."""
    rename = {f"_{c}": c for c in TRIP_COLUMNS if c not in ("trip_id", "start_time")}
    rows = flagged.withColumnsRenamed(rename)
    any_flag = F.lit(False)
    for f in TRIP_FLAGS:
        any_flag = any_flag | F.col(f)
    return write_table(rows.withColumn("quarantine", any_flag), path, ["quarantine"])


def check_stations(stations: DataFrame) -> DataFrame:
    """Stations with at least one problem: no location, coordinates disagreeing with the
    point, bad docks, a name shared with another station, or a name with edge spaces."""
    name_counts = stations.groupBy("name").agg(F.count(F.lit(1)).alias("_same_name"))
    s = stations.join(name_counts, "name", "left")
    no_loc = F.col("geom").isNull() | F.col("geom.x").isNull() | F.col("geom.y").isNull()
    mismatch = F.col("geom").isNotNull() & (
        F.col("latitude").isNull()
        | F.col("longitude").isNull()
        | ~F.col("latitude").eqNullSafe(F.col("geom.y"))
        | ~F.col("longitude").eqNullSafe(F.col("geom.x"))
    )
    bad_docks = F.col("docks").isNull() | (F.col("docks") < 1)
    shared = F.coalesce(F.col("_same_name") > 1, F.lit(False))
    edge = F.coalesce(F.col("name").rlike(r"^\s|\s$"), F.lit(False))
    out = s.select(
        "id",
        no_loc.alias("no_location"),
        F.coalesce(mismatch, F.lit(False)).alias("coords_mismatch"),
        bad_docks.alias("bad_docks"),
        shared.alias("shared_name"),
        edge.alias("name_has_edge_space"),
    )
    return out.where(
        F.col("no_location") | F.col("coords_mismatch") | F.col("bad_docks") | F.col("shared_name")
        | F.col("name_has_edge_space")
    )


def repeated_trip_ids(trips: DataFrame) -> DataFrame:
    """Trip ids stored more than once: stored rows, distinct rows (ignoring the table
    year), the table years holding them, and whether the rows conflict.

    Rows are first collapsed per whole row with bit masks of their table years, so the
    per-id step sees one row per distinct version of the trip. Both steps are plain hash
    aggregations (counts, sums and ``bit_or``); the year list is decoded from the masks."""
    years = table_years(trips)
    masks = year_masks(years)
    versions = trips.groupBy(*TRIP_COLUMNS).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.bit_or(mask).alias(name) for name, mask in masks.items()]
    )
    per_id = versions.groupBy("trip_id").agg(
        F.sum("_rows").alias("stored_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.bit_or(name).alias(name) for name in masks],
    )
    held = [F.when(held_in_year(i), F.lit(y)) for i, y in enumerate(years)]
    decoded = F.array_compact(F.array(*held)) if held else F.array().cast("array<int>")
    return per_id.where(F.col("stored_rows") >= 2).select(
        "trip_id",
        F.col("stored_rows").cast("long").alias("stored_rows"),
        "distinct_rows",
        decoded.cast("array<int>").alias("source_years"),
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


def late_rows(trips: DataFrame) -> DataFrame:
    """Rows stored in a yearly table other than their start year, per table and start
    year, and how many of them also appear, whole, in their start year's table."""
    keyed = trips.select(*TRIP_COLUMNS, "source_year", F.year("start_time").alias("start_year"))
    in_own_year = (
        keyed.where(F.col("source_year") == F.col("start_year"))
        .select(*TRIP_COLUMNS)
        .distinct()
        .withColumn("_copied", F.lit(1))
    )
    # Repeated copies of one row collapse into one row with a count before the join, so
    # a row stored many times is never a hot join key.
    off = (
        keyed.where(F.col("source_year") != F.col("start_year"))
        .groupBy(*TRIP_COLUMNS, "source_year", "start_year")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    cond = [off[c].eqNullSafe(in_own_year[c]) for c in TRIP_COLUMNS]
    j = off.join(in_own_year, cond, "left")
    return j.groupBy(off["source_year"], off["start_year"]).agg(
        F.sum("_rows").alias("rows"), F.sum(F.when(F.col("_copied").isNotNull(), F.col("_rows")).otherwise(0)).alias("copies")
    ).select(
        F.col("source_year").cast("int").alias("source_year"),
        F.col("start_year").cast("int").alias("start_year"),
        F.col("rows").cast("long").alias("rows"),
        F.col("copies").cast("long").alias("copies"),
    )


def column_null_profile(merged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: NULL count, non-NULL count and unrounded NULL percent, all
    computed in a single aggregation pass."""
    cols = list(columns or TRIP_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols]
    one = merged.agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{c}").alias("null_count")) for c in cols])
    )
    long = one.select("_n", rows.alias("r"))
    return long.select(
        F.col("r.column_name").alias("column_name"),
        F.col("r.null_count").alias("null_count"),
        (F.col("_n") - F.col("r.null_count")).alias("not_null_count"),
        percent_of(F.col("r.null_count"), F.col("_n")).alias("null_percent"),
    )


def shared_locations(stations: DataFrame) -> DataFrame:
    """Coordinates held by two or more stations, with their ids ascending."""
    g = (
        stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.array_sort(F.collect_list("id")).alias("station_ids"), F.count(F.lit(1)).alias("stations"))
    )
    return g.where(F.col("stations") >= 2)


def trip_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Writes flagged trips to a quarantine apart from the clean ones and returns the flags
    of both."""
    flagged = flag_trips(merged_trips(spark, root), read_table(spark, root, "stations"))
    both = write_quality_split(flagged, f"{run_folder(spark, 'trip-quality')}/trips")
    return both.select("trip_id", "start_time", *TRIP_FLAGS)


def station_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return check_stations(read_table(spark, root, "stations"))


def trip_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Writes the merged trips and, beside them, the repeated-id report as validation
    output; returns the report."""
    folder = run_folder(spark, "trip-duplicates")
    trips = read_trips(spark, root)
    write_table(merge_trips(trips), f"{folder}/trips_all_years")
    return write_table(repeated_trip_ids(trips), f"{folder}/trip_duplicate_report")


def late_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    return late_rows(read_trips(spark, root))


def trip_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return column_null_profile(merge_trips(read_trips(spark, root)))


def duplicate_station_locations(spark: SparkSession, root: str) -> DataFrame:
    return shared_locations(read_table(spark, root, "stations"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

_TRIP_COLUMN_LIST = ", ".join(TRIP_COLUMNS)

LATE_ROWS_SQL = f"""
WITH k AS (SELECT *, CAST(year(start_time) AS INTEGER) AS start_year FROM trips),
own AS (SELECT DISTINCT {_TRIP_COLUMN_LIST} FROM k WHERE source_year = start_year)
SELECT CAST(source_year AS INTEGER) AS source_year, start_year, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(EXISTS (SELECT 1 FROM own o WHERE
            {" AND ".join(f"o.{c} IS NOT DISTINCT FROM k.{c}" for c in TRIP_COLUMNS)})) AS BIGINT) AS copies
FROM k WHERE source_year <> start_year GROUP BY source_year, start_year
"""

COLUMN_NULL_PROFILE_SQL = f"WITH m AS ({MERGED_TRIPS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count_if({c} IS NOT NULL) AS BIGINT) AS not_null_count, "
    f"100.0 * count_if({c} IS NULL) / nullif(count(*), 0) AS null_percent FROM m"
    for c in TRIP_COLUMNS
)

SHARED_LOCATIONS_SQL = """
SELECT latitude, longitude, list_sort(list(id)) AS station_ids, CAST(count(*) AS BIGINT) AS stations
FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude HAVING count(*) >= 2
"""

REPEATED_TRIP_IDS_SQL = f"""
WITH d AS (SELECT trip_id, count(*) AS n FROM ({MERGED_TRIPS_SQL}) GROUP BY trip_id),
s AS (SELECT trip_id, count(*) AS stored_rows,
             list_sort(list(DISTINCT CAST(source_year AS INTEGER))) AS source_years
      FROM trips GROUP BY trip_id HAVING count(*) >= 2)
SELECT s.trip_id, CAST(s.stored_rows AS BIGINT) AS stored_rows, CAST(d.n AS BIGINT) AS distinct_rows,
       s.source_years, d.n > 1 AS conflicting
FROM s JOIN d ON s.trip_id = d.trip_id
"""

TRIP_FLAGS_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL})
SELECT trip_id, start_time,
       end_time IS NULL AS end_missing,
       coalesce(end_time < start_time, false) AS negative_duration,
       start_station_id IS NULL OR start_station_id NOT IN (SELECT id FROM stations) AS unknown_station,
       birthyear IS NULL AS birthyear_missing,
       gender IS NULL AS gender_missing
FROM m
"""

STATION_CHECKS_SQL = """
WITH s AS (
SELECT id,
       geom IS NULL OR geom.x IS NULL OR geom.y IS NULL AS no_location,
       geom IS NOT NULL AND (latitude IS NULL OR longitude IS NULL
            OR latitude IS DISTINCT FROM geom.y OR longitude IS DISTINCT FROM geom.x) AS coords_mismatch,
       docks IS NULL OR docks < 1 AS bad_docks,
       (SELECT count(*) FROM stations o WHERE o.name = stations.name) > 1 AS shared_name,
       coalesce(regexp_matches(name, '^\\s|\\s$'), false) AS name_has_edge_space
FROM stations)
SELECT * FROM s WHERE no_location OR coords_mismatch OR bad_docks OR shared_name OR name_has_edge_space
"""
