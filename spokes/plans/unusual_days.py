"""Days on which a station had far more or far fewer departures than usual.

A day is compared with the station's other days of the same year, season and kind of day, by
Tukey's fences on the number of departures. Trips are counted by station and day first, so a
busy station is as many rows as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.functions.temporal import day_type, season_of, start_year
from spokes.operators.quantiles import exact_percentiles
from spokes.plans.segmentation import CLEANED_TRIPS_SQL, TUKEY_K, cleaned_trips


def daily_departures(clean: DataFrame) -> DataFrame:
    """``station_id, trip_date, departures`` for every date from a station's first to its last
    departure, 0 on dates without any."""
    counted = (
        clean.where(F.col("start_station_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    # Each day with departures brings the empty days up to the next one, so that no task has to
    # hold every day of its stations to add them up.
    following = F.lead("trip_date").over(Window.partitionBy("station_id").orderBy("trip_date"))
    spans = counted.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.col("trip_date")))
    days = spans.select("station_id", F.explode(F.sequence("trip_date", "_until")).alias("_day"), "trip_date", "departures")
    departures = F.when(F.col("_day") == F.col("trip_date"), F.col("departures")).otherwise(F.lit(0))
    return days.select("station_id", F.col("_day").alias("trip_date"), departures.cast("long").alias("departures"))


def unusual_days(clean: DataFrame, k: float = TUKEY_K) -> DataFrame:
    """Days above ``q3 + k * iqr`` (``high``) or below ``q1 - k * iqr`` (``low``) departures of
    their station, year, season and day type. Groups without spread have no such days."""
    group = ["station_id", "year", "season", "day_type"]
    days = daily_departures(clean).select(
        "station_id",
        "trip_date",
        start_year("trip_date").alias("year"),
        season_of("trip_date").alias("season"),
        day_type("trip_date").alias("day_type"),
        "departures",
    )
    usual = exact_percentiles(days, "departures", group, (0.25, 0.75)).select(*group, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    reach = k * (F.col("q3") - F.col("q1"))
    direction = F.when(F.col("departures") > F.col("q3") + reach, F.lit("high")).when(F.col("departures") < F.col("q1") - reach, F.lit("low"))
    return (
        days.join(usual.where("q3 > q1"), group)
        .select("station_id", "trip_date", "season", "day_type", "departures", "q1", "q3", direction.alias("direction"))
        .where("direction is not null")
    )


def unusual_station_days(spark: SparkSession, root: str) -> DataFrame:
    return unusual_days(cleaned_trips(spark, root))


# Reference SQL (DuckDB dialect)
UNUSUAL_DAYS_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL}),
n AS (SELECT start_station_id AS id, CAST(start_time AS DATE) AS d, count(*) AS n FROM c WHERE start_station_id IS NOT NULL GROUP BY ALL),
a AS (SELECT id, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM n GROUP BY id),
s AS (SELECT a.id, a.d, coalesce(n.n, 0) AS n, month(a.d) * 100 + day(a.d) AS md FROM a LEFT JOIN n ON n.id = a.id AND n.d = a.d),
g AS (SELECT id, d, n, year(d) AS y,
             CASE WHEN md BETWEEN 320 AND 621 THEN 'Spring' WHEN md BETWEEN 622 AND 922 THEN 'Summer'
                  WHEN md BETWEEN 923 AND 1221 THEN 'Fall' ELSE 'Winter' END AS season,
             CASE WHEN isodow(d) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type FROM s),
q AS (SELECT id, y, season, day_type, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3 FROM g GROUP BY ALL),
f AS (SELECT g.*, q1, q3, CASE WHEN n > q3 + 1.5 * (q3 - q1) THEN 'high' WHEN n < q1 - 1.5 * (q3 - q1) THEN 'low' END AS direction
      FROM g JOIN q USING (id, y, season, day_type) WHERE q3 > q1)
SELECT id AS station_id, d AS trip_date, season, day_type, CAST(n AS BIGINT) AS departures, q1, q3, direction
FROM f WHERE direction IS NOT NULL
"""
