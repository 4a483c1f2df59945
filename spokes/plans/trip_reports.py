"""Further trip reports: calendar series, duration percentiles by user type, rider age
bands, and approximate summaries for very large trip tables.

The approximate reports trade exactness for one pass with bounded per-group memory:
HyperLogLog sketches (``hll_sketch_agg``) merge partial states map-side, so a hot group costs
one small sketch per task instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from spokes.functions.numeric import percent_of
from spokes.functions.temporal import age_seconds, season_of, start_year, with_ride_age
from spokes.operators.quantiles import exact_percentiles
from spokes.plans.segmentation import (
    CLEANED_TRIPS_SQL,
    MERGED_TRIPS_SQL,
    QUARTILES,
    RIDE_SECONDS_SQL,
    TUKEY_K,
    cleaned_trips,
    merged_trips,
)
from spokes.workspace import Scratch

# Rider age bands, as in the census table: (label, lowest age, highest age or None).
RIDER_AGE_BANDS = (
    ("0-17", 0, 17),
    ("18-29", 18, 29),
    ("30-39", 30, 39),
    ("40-49", 40, 49),
    ("50-59", 50, 59),
    ("60-69", 60, 69),
    ("70-79", 70, 79),
    ("80+", 80, None),
)

DURATION_PERCENTILES = (0.1, 0.5, 0.9)
# HyperLogLog sketch size, log2 of the register count (relative error about 1.04/2^(k/2)).
HLL_LG_K = 14
HEAVY_HITTER_SHARE = 0.01


def monthly_series(clean: DataFrame) -> DataFrame:
    return clean.groupBy(
        start_year("start_time").cast("int").alias("year"), F.month("start_time").cast("int").alias("month"), "user_type"
    ).agg(F.count(F.lit(1)).alias("trips"))


def daily_series(merged: DataFrame) -> DataFrame:
    return merged.groupBy(F.to_date("start_time").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("user_type") == "Customer").alias("customers"),
        F.count_if(F.col("user_type") == "Subscriber").alias("subscribers"),
    )


def seasons_by_user_type(merged: DataFrame) -> DataFrame:
    return merged.groupBy(
        start_year("start_time").cast("int").alias("year"), season_of("start_time").alias("seasons"), "user_type"
    ).agg(F.count(F.lit(1)).alias("trips"))


def duration_percentiles(clean: DataFrame, ps: tuple[float, ...] = DURATION_PERCENTILES) -> DataFrame:
    """Exact, interpolated percentiles of ride length per start year and user type."""
    timed = with_ride_age(clean.select("start_time", "end_time", "user_type")).select(
        start_year("start_time").cast("int").alias("year"), "user_type", age_seconds().alias("d")
    )
    g = exact_percentiles(timed, "d", ["year", "user_type"], ps, count="rides")
    return g.select("year", "user_type", "rides", *[F.col("q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(ps)])


def age_band_of(age):
    expr = None
    for label, lo, hi in RIDER_AGE_BANDS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_band_mix(clean: DataFrame) -> DataFrame:
    """Cleaned trips per rider age band and year, with the band's unrounded share of the
    year's trips that have a non-negative age."""
    aged = clean.where(F.col("birthyear").isNotNull()).select(
        start_year("start_time").cast("int").alias("year"),
        (start_year("start_time") - F.col("birthyear")).alias("age"),
    ).where(F.col("age") >= 0)
    g = aged.groupBy("year", age_band_of(F.col("age")).alias("age_band")).agg(F.count(F.lit(1)).alias("trips"))
    # One row per (year, band): the per-year window covers at most eight rows.
    year_total = F.sum("trips").over(Window.partitionBy("year"))
    return g.select("year", "age_band", "trips", percent_of(F.col("trips"), year_total).alias("pct"))


def approx_fences(merged: DataFrame, k: float = TUKEY_K) -> DataFrame:
    """Quartiles and upper fence of ride length per start year. They come from counts per
    distinct length, which stays distributed and is as exact for small years as for large."""
    timed = with_ride_age(
        merged.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).select("start_time", "end_time")
    ).select(start_year("start_time").cast("int").alias("year"), age_seconds().alias("d"))
    q1, q2, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    return exact_percentiles(timed, "d", ["year"], QUARTILES).select(
        "year", q1.alias("q1"), q2.alias("q2"), q3.alias("q3"), (q3 + F.lit(k) * (q3 - q1)).alias("upper_bound")
    )


def approx_distinct_bikes(merged: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct bikes per start station and year from HyperLogLog sketches;
    small groups stay in the sketch's exact list mode."""
    g = (
        merged.where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id", start_year("start_time").cast("int").alias("year"))
        .agg(F.hll_sketch_agg("bike_id", lg_k).alias("_s"))
    )
    return g.select("start_station_id", "year", F.hll_sketch_estimate("_s").cast("long").alias("distinct_bikes"))


def heavy_start_stations(merged: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Stations holding at least ``share`` of all trip starts, with their counts.

    The trip table is scanned once: start counts aggregate map-side into one partial row
    per station and task. The grand total is then summed from those per-station counts
    (one row per station, never the trips) and applied as a threshold."""
    counts = (
        merged.where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id")
        .agg(F.count(F.lit(1)).alias("est_trips"))
    )
    counts = Scratch(merged.sparkSession, "start-counts").write(counts, "counts")
    total = counts.agg(F.sum("est_trips").alias("n")).first()["n"] or 0
    return counts.where(F.col("est_trips") >= F.lit(share) * F.lit(total))


def monthly_trips_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    return monthly_series(cleaned_trips(spark, root))


def daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return daily_series(merged_trips(spark, root))


def seasonal_trips_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    return seasons_by_user_type(merged_trips(spark, root))


def duration_quantiles_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    return duration_percentiles(cleaned_trips(spark, root))


def rider_age_band_mix(spark: SparkSession, root: str) -> DataFrame:
    return age_band_mix(cleaned_trips(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_fences(merged_trips(spark, root))


def approx_distinct_bikes_per_station(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_bikes(merged_trips(spark, root))


def approx_top_start_stations(spark: SparkSession, root: str) -> DataFrame:
    return heavy_start_stations(merged_trips(spark, root))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names) for the
# exact reports above, built on the merged and cleaned trips of ``segmentation``.

_SEASON_SQL = """CASE WHEN month(start_time) * 100 + day(start_time) BETWEEN 320 AND 621 THEN 'Spring'
         WHEN month(start_time) * 100 + day(start_time) BETWEEN 622 AND 922 THEN 'Summer'
         WHEN month(start_time) * 100 + day(start_time) BETWEEN 923 AND 1221 THEN 'Fall'
         ELSE 'Winter' END"""

MONTHLY_SERIES_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL})
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, user_type,
       CAST(count(*) AS BIGINT) AS trips
FROM c GROUP BY ALL
"""

DAILY_SERIES_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL})
SELECT CAST(start_time AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trips,
       CAST(count_if(user_type = 'Customer') AS BIGINT) AS customers,
       CAST(count_if(user_type = 'Subscriber') AS BIGINT) AS subscribers
FROM m GROUP BY ALL
"""

SEASONS_BY_USER_TYPE_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL})
SELECT CAST(year(start_time) AS INTEGER) AS year, {_SEASON_SQL} AS seasons, user_type,
       CAST(count(*) AS BIGINT) AS trips
FROM m GROUP BY ALL
"""

DURATION_PERCENTILES_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL}),
d AS (SELECT CAST(year(start_time) AS INTEGER) AS year, user_type, {RIDE_SECONDS_SQL} AS d FROM c)
SELECT year, user_type, CAST(count(d) AS BIGINT) AS rides,
       quantile_cont(d, 0.1) AS p10, quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.9) AS p90
FROM d GROUP BY ALL
"""

AGE_BAND_MIX_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL}),
a AS (SELECT CAST(year(start_time) AS INTEGER) AS year, year(start_time) - birthyear AS age
      FROM c WHERE birthyear IS NOT NULL),
b AS (SELECT year,
             CASE WHEN age <= 17 THEN '0-17' WHEN age <= 29 THEN '18-29' WHEN age <= 39 THEN '30-39'
                  WHEN age <= 49 THEN '40-49' WHEN age <= 59 THEN '50-59' WHEN age <= 69 THEN '60-69'
                  WHEN age <= 79 THEN '70-79' ELSE '80+' END AS age_band
      FROM a WHERE age >= 0)
SELECT year, age_band, CAST(count(*) AS BIGINT) AS trips,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY year) AS pct
FROM b GROUP BY year, age_band
"""
