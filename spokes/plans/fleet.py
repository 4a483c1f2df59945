"""Fleet and dock sizing from the cleaned trips: rides under way at once, and the bikes and
free docks each station needs to get through a day.

Both follow a running count through time. Events of one moment are summed first, which makes
at most one row a second, and each day is then counted by a task of its own. What crosses
midnight is carried by a second, tiny pass over one row a day, so no task holds a year and a
busy station is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.plans.segmentation import CLEANED_TRIPS_SQL, cleaned_trips
from spokes.sources.tables import read_table


def moment_changes(events: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., day, moment, change, since_midnight``: the events (``moment, change``) of
    each moment together, and their sum since midnight."""
    summed = events.groupBy(*keys, "moment").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("moment"))
    so_far = Window.partitionBy(*keys, "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return summed.withColumn("since_midnight", F.sum("change").over(so_far))


def rides_under_way(clean: DataFrame) -> DataFrame:
    """Per date, the greatest number of rides under way at one moment, and the earliest
    moment with that number; midnight where it is carried over from the day before.

    A ride is under way from its start up to, but not including, its end. Rides without an
    end, and those that end at or before their start, do not count. Dates on which nobody
    rides have no row."""
    rides = clean.where(F.col("end_time") > F.col("start_time"))
    ends = F.array(
        F.struct(F.col("start_time").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end_time").alias("moment"), F.lit(-1).alias("change")),
    )
    moments = moment_changes(rides.select(F.explode(ends).alias("e")).select("e.moment", "e.change"), [])
    midnight = F.col("day").cast("timestamp_ntz")
    # One row a day: how many rides the day begins and ends with.
    by_day = Window.partitionBy(F.lit(0)).orderBy("day")
    days = (
        moments.groupBy("day")
        .agg(F.sum("change").alias("change"), F.coalesce(F.sum(F.when(F.col("moment") == midnight, F.col("change"))), F.lit(0)).alias("at_midnight"))
        .withColumn("closing", F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("next_day", F.coalesce(F.lead("day").over(by_day), F.date_add("day", 1)))
        .withColumn("opening", F.col("closing") - F.col("change"))
    )
    counted = moments.join(days.select("day", "opening"), "day").select(
        "day", "moment", (F.col("opening") + F.col("since_midnight")).alias("rides")
    )
    at_midnight = days.select("day", midnight.alias("moment"), (F.col("opening") + F.col("at_midnight")).alias("rides"))
    # Days between two events, through which rides go on.
    between = days.where(F.col("next_day") > F.date_add("day", 1)).select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"), F.col("closing").alias("rides")
    )
    between = between.select("day", midnight.alias("moment"), "rides")
    peak = F.min_by("moment", F.struct(-F.col("rides"), F.col("moment")))
    return (
        counted.unionByName(at_midnight)
        .unionByName(between)
        .groupBy(F.col("day").alias("ride_date"))
        .agg(F.max("rides").alias("peak_rides"), peak.alias("peak_start"))
        .where("peak_rides > 0")
    )


def stock_needs(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and date with events: bikes and free docks needed at midnight to serve the
    day's trips, the station's docks, and whether they suffice.

    A trip takes a bike at its start and returns one at its end. The balance starts at 0 at
    midnight and is read after all events of a moment; its lowest and highest values are the
    needs. ``docks`` and ``fits`` are NULL for stations without known docks."""
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_time").alias("moment"), F.lit(-1).alias("change")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_time").alias("moment"), F.lit(1).alias("change")),
    )
    events = clean.select(F.explode(ends).alias("e")).select("e.*").where("station_id is not null and moment is not null")
    needs = moment_changes(events, ["station_id"]).groupBy("station_id", F.col("day").alias("event_date")).agg(
        F.greatest(-F.min("since_midnight"), F.lit(0)).alias("bikes_needed"),
        F.greatest(F.max("since_midnight"), F.lit(0)).alias("docks_needed"),
    )
    docks = stations.select(F.col("id").alias("station_id"), "docks")
    fits = F.col("bikes_needed") + F.col("docks_needed") <= F.col("docks")
    return needs.join(docks, "station_id", "left").select(
        "station_id", "event_date", "bikes_needed", "docks_needed", "docks", fits.alias("fits")
    )


# ---------------------------------------------------------------------------------------
# Jobs over a data folder


def peak_concurrent_rides(spark: SparkSession, root: str) -> DataFrame:
    return rides_under_way(cleaned_trips(spark, root))


def station_stock_needs(spark: SparkSession, root: str) -> DataFrame:
    return stock_needs(cleaned_trips(spark, root), read_table(spark, root, "stations"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)

RIDES_UNDER_WAY_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL}),
r AS (SELECT start_time, end_time FROM c WHERE end_time > start_time),
d AS (SELECT unnest(generate_series(date_trunc('day', min(start_time)), max(end_time), INTERVAL 1 DAY)) AS t FROM r),
e AS (SELECT start_time AS t, 1 AS n FROM r UNION ALL SELECT end_time, -1 FROM r UNION ALL SELECT t, 0 FROM d),
s AS (SELECT t, sum(sum(n)) OVER (ORDER BY t) AS n FROM e GROUP BY t),
k AS (SELECT t, n, row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY n DESC, t) AS k FROM s)
SELECT CAST(t AS DATE) AS ride_date, CAST(n AS BIGINT) AS peak_rides, t AS peak_start FROM k WHERE k = 1 AND n > 0
"""

STOCK_NEEDS_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL}),
e AS (SELECT start_station_id AS id, start_time AS t, -1 AS n FROM c
      UNION ALL SELECT end_station_id, end_time, 1 FROM c),
b AS (SELECT id, t, sum(sum(n)) OVER (PARTITION BY id, CAST(t AS DATE) ORDER BY t) AS n
      FROM e WHERE id IS NOT NULL AND t IS NOT NULL GROUP BY id, t),
s AS (SELECT id, CAST(t AS DATE) AS event_date, CAST(greatest(-min(n), 0) AS BIGINT) AS bikes,
             CAST(greatest(max(n), 0) AS BIGINT) AS free FROM b GROUP BY id, CAST(t AS DATE))
SELECT s.id AS station_id, event_date, bikes AS bikes_needed, free AS docks_needed, docks, bikes + free <= docks AS fits
FROM s LEFT JOIN stations ON stations.id = s.id
"""
