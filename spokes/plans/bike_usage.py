"""How individual bikes are used: sessions of back-to-back rides, and moves between
stations that no ride explains (rebalancing by staff)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.temporal import elapsed_seconds
from spokes.operators.sequences import DEFAULT_GAP_SECONDS, previous_row_changes, sessions
from spokes.plans.segmentation import MERGED_TRIPS_SQL, merged_trips

REBALANCE_ORDER = ["start_time", "end_time", "trip_id", "start_station_id", "end_station_id"]


def usage_sessions(merged: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions per bike over rides that have an end at or after their start."""
    rides = merged.where(F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time")))
    return sessions(rides, "bike_id", "start_time", "end_time", gap_seconds).select(
        "bike_id", "session_start", "session_end", "trips"
    )


def rebalancing_moves(merged: DataFrame) -> DataFrame:
    """Rides whose start station differs from the end station of the same bike's
    previous ride (rides ordered by start, end, trip id and stations, NULLs first, each
    distinct ordering tuple once)."""
    rides = (
        merged.where(F.col("end_time").isNotNull())
        .select("bike_id", *REBALANCE_ORDER)
        .distinct()
    )
    with_prev = previous_row_changes(rides, "bike_id", REBALANCE_ORDER, "start_time")
    moved = with_prev.where(
        F.col("_prev").isNotNull()
        & F.col("_prev.end_station_id").isNotNull()
        & F.col("start_station_id").isNotNull()
        & (F.col("_prev.end_station_id") != F.col("start_station_id"))
    )
    return moved.select(
        "bike_id",
        F.col("_prev.trip_id").alias("prev_trip_id"),
        F.col("_prev.end_station_id").alias("from_station_id"),
        "trip_id",
        F.col("start_station_id").alias("to_station_id"),
        elapsed_seconds(F.col("_prev.end_time"), F.col("start_time")).cast("long").alias("gap_seconds"),
    )


def bike_usage_sessions(spark: SparkSession, root: str) -> DataFrame:
    return usage_sessions(merged_trips(spark, root))


def bike_rebalancing_moves(spark: SparkSession, root: str) -> DataFrame:
    return rebalancing_moves(merged_trips(spark, root))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names). Plain
# per-bike windows state the same results as the chunked scans above.

USAGE_SESSIONS_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL}),
r AS (SELECT bike_id, start_time, end_time FROM m WHERE end_time IS NOT NULL AND end_time >= start_time),
p AS (SELECT *, max(end_time) OVER (PARTITION BY bike_id ORDER BY start_time, end_time
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM r),
o AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_time > prev_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY bike_id ORDER BY start_time, end_time ROWS UNBOUNDED PRECEDING) AS session
      FROM p)
SELECT bike_id, min(start_time) AS session_start, max(end_time) AS session_end, CAST(count(*) AS BIGINT) AS trips
FROM o GROUP BY bike_id, session
"""

REBALANCING_MOVES_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL}),
r AS (SELECT DISTINCT bike_id, start_time, end_time, trip_id, start_station_id, end_station_id FROM m
      WHERE end_time IS NOT NULL),
l AS (SELECT *, lag(trip_id) OVER w AS prev_trip_id, lag(end_station_id) OVER w AS from_station_id,
             lag(end_time) OVER w AS prev_end
      FROM r WINDOW w AS (PARTITION BY bike_id ORDER BY start_time NULLS FIRST, end_time NULLS FIRST,
                          trip_id NULLS FIRST, start_station_id NULLS FIRST, end_station_id NULLS FIRST))
SELECT bike_id, prev_trip_id, from_station_id, trip_id, start_station_id AS to_station_id,
       CAST(epoch(start_time) - epoch(prev_end) AS BIGINT) AS gap_seconds
FROM l
WHERE from_station_id IS NOT NULL AND start_station_id IS NOT NULL AND from_station_id <> start_station_id
"""
