"""Streaming jobs over a data folder's trip table (a file or a folder of files): each runs its query until all files
present have been processed (``availableNow``) and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.plans.segmentation import MERGED_TRIPS_SQL
from spokes.sources.tables import table_path
from spokes.streaming.trip_stream import (
    current_counts,
    ingest_distinct_trips,
    read_ingested,
    stream_window_counts,
    trip_stream,
)
from spokes.workspace import run_folder

HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, user_type string, trips bigint"
SLIDING_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, start_station_id bigint, departures bigint"
)


def streaming_trip_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "trip-ingest")
    query = ingest_distinct_trips(trip_stream(spark, table_path(root, "trips")), f"{work}/trips", f"{work}/checkpoint")
    query.awaitTermination()
    return read_ingested(spark, f"{work}/trips")


def trip_stream_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "hourly-counts")
    query = stream_window_counts(
        trip_stream(spark, table_path(root, "trips")),
        F.window("start_time", "1 hour"),
        ["user_type"],
        "trips",
        f"{work}/trips",
        f"{work}/updates",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return current_counts(spark, f"{work}/updates", ["user_type"], "trips", HOURLY_SCHEMA)


def station_departures_sliding(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "sliding-departures")
    query = stream_window_counts(
        trip_stream(spark, table_path(root, "trips")),
        F.window("start_time", "15 minutes"),
        ["start_station_id"],
        "departures",
        f"{work}/trips",
        f"{work}/updates",
        f"{work}/checkpoint",
        where=F.col("start_station_id").isNotNull(),
        spans=4,
    )
    query.awaitTermination()
    return current_counts(spark, f"{work}/updates", ["start_station_id"], "departures", SLIDING_SCHEMA)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names): the
# final results of the streams equal these batch queries over the merged trips.

INGESTED_TRIPS_SQL = MERGED_TRIPS_SQL

HOURLY_STREAM_COUNTS_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL})
SELECT date_trunc('hour', start_time) AS window_start,
       date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end,
       user_type, CAST(count(*) AS BIGINT) AS trips
FROM m GROUP BY ALL
"""

SLIDING_DEPARTURES_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL}),
q AS (SELECT start_station_id, time_bucket(INTERVAL 15 MINUTE, start_time) AS b
      FROM m WHERE start_station_id IS NOT NULL),
w AS (SELECT start_station_id, b - INTERVAL (15 * k) MINUTE AS window_start FROM q, range(4) t(k))
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, start_station_id,
       CAST(count(*) AS BIGINT) AS departures
FROM w GROUP BY ALL
"""
