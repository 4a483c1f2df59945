"""Customer segmentation: merging the yearly trip tables, duration fences, and the trip
reports built on the merged and the cleaned trips.

Two derived tables feed every report:

- the **merged trips** (``trips_all_years``): the stacked yearly tables with
  ``source_year`` dropped and whole-row duplicates removed (NULLs equal). This is one
  hash aggregate over all nine columns; repeated rows collapse map-side, so a row copied
  many times costs no shuffle volume.
- the **cleaned trips** (``trips_without_outliers``): stored rows whose ride length is at
  or under the upper Tukey fence of the yearly table that held them, de-duplicated the
  same way.

The fences table has one row per start year, so its size is bounded by the calendar
span of the data, not by its volume; it is broadcast to the trip scan.

Every function here maps DataFrames to DataFrames. The ``(spark, root)`` functions at the
bottom read a data folder and run one report end to end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.functions.numeric import percent_of, share_label
from spokes.functions.temporal import (
    AGE_PARTS,
    age_fields,
    age_seconds,
    age_whole_months,
    elapsed_seconds,
    is_weekend,
    padded_hour,
    season_of,
    start_year,
    with_ride_age,
)
from spokes.operators.quantiles import exact_percentiles
from spokes.sources.tables import TRIP_COLUMNS, read_table, read_trips
from spokes.workspace import Scratch, run_folder, write_table

QUARTILES = (0.25, 0.5, 0.75)
TUKEY_K = 1.5


# ---------------------------------------------------------------------------------------
# Merge and clean


def merge_trips(trips: DataFrame) -> DataFrame:
    """Union of the yearly tables without whole-row duplicates, within or across years.

    Rows that share a ``trip_id`` but differ anywhere else all stay; no row is filtered.
    """
    return trips.select(*TRIP_COLUMNS).distinct()


def _dealt_by_row(trips: DataFrame) -> DataFrame:
    """``trips`` with equal rows in the same partition. Nearly all trips differ, so a task that
    looked for equal rows in its part of a file first would hold that whole part in memory."""
    return trips.repartition(*TRIP_COLUMNS)


def duration_fences(merged: DataFrame, k: float = TUKEY_K) -> DataFrame:
    """Per start year: exact quartiles of ride length in seconds (linear interpolation
    between order statistics), the interquartile range and the upper fence
    ``q3 + k * iqr``. NULL lengths are ignored; a year with only NULL lengths gets NULLs.

    The quartiles are computed by :func:`exact_percentiles`, which counts lengths per
    year and value before ranking them, so no single task merges per-task value maps.
    """
    timed = with_ride_age(merged.select("start_time", "end_time")).select(
        start_year("start_time").alias("year"), age_seconds().alias("d")
    )
    q = exact_percentiles(timed, "d", ["year"], QUARTILES)
    return q.select(
        F.col("year").cast("int").alias("year"),
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q2"),
        F.col("q")[2].alias("q3"),
        (F.col("q")[2] - F.col("q")[0]).alias("iqr"),
        (F.col("q")[2] + F.lit(k) * (F.col("q")[2] - F.col("q")[0])).alias("upper_bound"),
    )


def drop_outliers(trips: DataFrame, fences: DataFrame) -> DataFrame:
    """Stored rows at or under the fence of their own table's year, de-duplicated.

    The fence is chosen by ``source_year``, not by the start year, so a late-December
    start stored in the next year's table meets that table's fence. There is no lower
    fence. A NULL length, a NULL fence or a table year without a fence drops the row.
    ``fences`` holds one row per year and is broadcast.
    """
    f = F.broadcast(fences.select(F.col("year").alias("_fence_year"), "upper_bound"))
    # The length is a column of the trip side before the join. The comparison is wrapped
    # in coalesce so that Catalyst infers no NOT NULL filter on it, which it would push
    # to the scan with the staged length expression inlined again.
    timed = with_ride_age(trips).withColumn("_d", age_seconds()).drop(*AGE_PARTS)
    kept = timed.join(f, timed["source_year"] == f["_fence_year"], "inner").where(
        F.coalesce(F.col("_d") <= F.col("upper_bound"), F.lit(False))
    )
    return kept.select(*TRIP_COLUMNS).distinct()


def clean_trips(trips: DataFrame, k: float = TUKEY_K) -> DataFrame:
    """Fences from the merged trips, then :func:`drop_outliers` on the stored rows."""
    return drop_outliers(trips, duration_fences(merge_trips(trips), k))


def table_years(trips: DataFrame) -> list[int]:
    """The distinct table years of the stacked trips: one per yearly table, so a handful
    of values; reading them scans a single column."""
    return sorted(int(r[0]) for r in trips.select("source_year").distinct().collect() if r[0] is not None)


# Table years that fit into one long as bits.
YEARS_PER_MASK = 63


def year_masks(years: list[int]) -> dict[str, Column]:
    """Bit masks that mark a row's ``source_year``, by column name: one mask for every 63
    years. A year outside ``years``, or none, sets no bit."""
    masks = {}
    for start in range(0, max(len(years), 1), YEARS_PER_MASK):
        bit = F.lit(0)
        for i, year in enumerate(years[start : start + YEARS_PER_MASK]):
            bit = F.when(F.col("source_year") == year, F.lit(1 << i)).otherwise(bit)
        masks[f"source_mask_{start // YEARS_PER_MASK}"] = bit.cast("long")
    return masks


def held_in_year(number: int) -> Column:
    """Whether the masks of :func:`year_masks` mark the year of this place in the list."""
    mask = F.col(f"source_mask_{number // YEARS_PER_MASK}")
    return mask.bitwiseAND(F.lit(1 << number % YEARS_PER_MASK)) != 0


def merge_with_lengths(trips: DataFrame, years: list[int]) -> DataFrame:
    """The merged trips with, per distinct row, bit masks of the table years that held
    it (see :func:`year_masks`) and its ride length in seconds (``ride_seconds``).

    One hash aggregation yields everything the fences and the outlier test need. The
    masks are a ``bit_or``, which aggregates in generated code like a count, where a
    collected set of years would force the slower object aggregation."""
    m = _dealt_by_row(trips).groupBy(*TRIP_COLUMNS).agg(*[F.bit_or(mask).alias(name) for name, mask in year_masks(years).items()])
    return with_ride_age(m).withColumn("ride_seconds", age_seconds()).drop(*AGE_PARTS)


def fences_from_lengths(merged: DataFrame, k: float = TUKEY_K) -> DataFrame:
    """:func:`duration_fences` over a :func:`merge_with_lengths` table."""
    q = exact_percentiles(merged, "ride_seconds", [start_year("start_time").alias("year")], QUARTILES)
    q1, q2, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    return q.select(
        F.col("year").cast("int").alias("year"),
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper_bound"),
    )


def fence_values(fences: DataFrame) -> dict[int, float]:
    """The upper fences by year. The fences table has one row per start year, so this is
    a handful of values however large the trips are; it is read once, like a scalar
    subquery, and shipped with the task code as literals."""
    rows = fences.where(F.col("year").isNotNull() & F.col("upper_bound").isNotNull()).collect()
    return {int(r["year"]): float(r["upper_bound"]) for r in rows}


def keep_within_fences(merged: DataFrame, years: list[int], fences: dict[int, float], lengths: bool = False) -> DataFrame:
    """Distinct rows of which some stored copy is at or under its table year's fence, with
    their ``ride_seconds`` if ``lengths`` is set."""
    fits = F.lit(False)
    for i, y in enumerate(years):
        if y in fences:
            fits = fits | (held_in_year(i) & F.coalesce(F.col("ride_seconds") <= F.lit(fences[y]), F.lit(False)))
    return merged.where(fits).select(*TRIP_COLUMNS, *["ride_seconds"] * lengths)


# ---------------------------------------------------------------------------------------
# Reports over the merged or the cleaned trips


def count_by_gender(clean: DataFrame) -> DataFrame:
    """Trips per gender value as stored (``'male'`` is its own group) and start year."""
    return (
        clean.where(F.col("gender").isNotNull())
        .groupBy("gender", start_year("start_time").alias("year"))
        .agg(F.count("trip_id").alias("total_trips"))
        .select("total_trips", "gender", F.col("year").cast("int").alias("year"))
        .orderBy(F.col("year").asc(), F.col("total_trips").desc())
    )


def _user_type_counts() -> list[Column]:
    return [
        F.count_if(F.col("user_type") == "Customer").alias("customer_count"),
        F.count_if(F.col("user_type") == "Subscriber").alias("subscriber_count"),
    ]


def hourly_by_user_type(clean: DataFrame, weekend: bool) -> DataFrame:
    """Trips per start hour on weekdays or on weekends, split into customers and
    subscribers. Weekday hours are integers; weekend hours are two-digit text."""
    if weekend:
        rows, hour = clean.where(is_weekend("start_time")), padded_hour("start_time")
        name = "weekend_start_hour"
    else:
        rows, hour = clean.where(~is_weekend("start_time")), F.hour("start_time")
        name = "weekday_start_hour"
    return rows.groupBy(hour.alias(name)).agg(*_user_type_counts()).orderBy(name)


AGE_FIELDS = ("years", "months", "days", "hours", "minutes", "seconds")
LONG_RIDE_COLUMNS = (
    "above_6_hours",
    "above_1_day",
    "above_1_month",
    "above_2_months",
    "above_3_months",
    "above_4_months",
    "above_5_months",
    "above_6_months",
)


def _counter(cond: Column, name: str) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long").alias(name)


def long_ride_field_counts(merged: DataFrame) -> DataFrame:
    """Eight counters that each test one calendar field of the ride's age: the hours
    field >= 6, the days field >= 1, the months field >= 1..6. A 26-hour ride counts only
    as a day; a ride of exactly one year counts nowhere. Empty input gives NULLs."""
    a = with_ride_age(merged.select("start_time", "end_time")).select(age_fields().alias("age"))
    conds = [F.col("age.hours") >= 6, F.col("age.days") >= 1] + [
        F.col("age.months") >= n for n in range(1, 7)
    ]
    return a.agg(*[_counter(c, n) for c, n in zip(conds, LONG_RIDE_COLUMNS)])


def long_ride_elapsed_counts(merged: DataFrame) -> DataFrame:
    """Eight nested counters by elapsed length: at least 6 hours, 24 hours, and 1..6
    whole calendar months. Rides with no end, or ending before they start, are left out."""
    rides = with_ride_age(
        merged.where(F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))).select(
            "start_time", "end_time"
        )
    ).select(
        elapsed_seconds("start_time", "end_time").alias("secs"),
        age_whole_months().alias("months"),
    )
    conds = [F.col("secs") >= 6 * 3600, F.col("secs") >= 24 * 3600] + [
        F.col("months") >= n for n in range(1, 7)
    ]
    return rides.agg(*[_counter(c, n) for c, n in zip(conds, LONG_RIDE_COLUMNS)])


def user_type_shares(clean: DataFrame) -> DataFrame:
    """Each user type's share of its start year's trips, Dependent and NULL types left
    out of both parts. The label rounds the share to two decimals, halves away from zero,
    in integer arithmetic: ``'33.00%'``."""
    counts = (
        clean.where(F.col("user_type").isNotNull() & (F.col("user_type") != "Dependent"))
        .groupBy(start_year("start_time").alias("year"), "user_type")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    # One row per (year, user type) after aggregation: the window sees a tiny table.
    year_total = F.sum("users").over(Window.partitionBy("year"))
    return counts.select(
        F.col("year").cast("int").alias("year"),
        "user_type",
        "users",
        share_label(F.col("users"), year_total).alias("share_of_users"),
    ).orderBy("year", "users")


def rider_age_means(clean: DataFrame) -> DataFrame:
    """Mean birth year (rounded half away from zero, exactly) and mean age (start year
    minus birth year, rounded half to even) per start year and gender, over trips that
    have both fields."""
    g = (
        clean.where(F.col("birthyear").isNotNull() & F.col("gender").isNotNull())
        .groupBy(start_year("start_time").alias("year"), "gender")
        .agg(
            F.sum(F.col("birthyear").cast("long")).alias("s"),
            F.count(F.lit(1)).alias("n"),
            F.avg((start_year("start_time") - F.col("birthyear")).cast("double")).alias("a"),
        )
    )
    # Half away from zero on sum/n: floor((2s + n) / 2n) for s >= 0, mirrored below zero.
    away = F.when(
        F.col("s") >= 0, F.expr("(2 * s + n) div (2 * n)")
    ).otherwise(-F.expr("(-2 * s + n) div (2 * n)"))
    return g.select(
        F.col("year").cast("int").alias("year"),
        away.cast("long").alias("avg_birthyear"),
        "gender",
        F.bround("a", 0).cast("long").alias("age"),
    ).orderBy("year", "gender")


def trips_per_season(merged: DataFrame) -> DataFrame:
    """Trips per start year and season (outliers included), busiest season first."""
    return (
        merged.groupBy(start_year("start_time").alias("year"), season_of("start_time").alias("seasons"))
        .agg(F.count("trip_id").alias("total_per_season"))
        .select(F.col("year").cast("int").alias("year"), "total_per_season", "seasons")
        .orderBy(F.col("year").asc_nulls_last(), F.col("total_per_season").desc())
    )


def busiest_start_stations(clean: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest start stations of each year, with subscriber and customer splits.

    Trips are counted per (year, station id) before the join, so the station table only
    meets one row per station and year, and a station holding a large share of all trips
    never becomes a hot join key. Ties rank by ascending station id.
    """
    per_station = clean.groupBy(
        start_year("start_time").alias("year"), F.col("start_station_id").alias("id")
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("user_type") == "Subscriber").alias("subscribers"),
        F.count_if(F.col("user_type") == "Customer").alias("customers"),
    )
    named = per_station.join(stations.select("id", "name"), "id", "inner")
    w = Window.partitionBy("year").orderBy(F.col("total_trips").desc(), F.col("id").asc())
    ranked = named.withColumn("row_num", F.row_number().over(w)).where(F.col("row_num") <= k)
    return ranked.select(
        F.col("year").cast("int").alias("year"),
        "total_trips",
        "id",
        "name",
        F.col("row_num").cast("int").alias("row_num"),
        "subscribers",
        "customers",
    )


def null_profile(df: DataFrame, column: str) -> DataFrame:
    """NULL and non-NULL counts of one column with unrounded percentages of all rows.
    Only SQL NULL is missing. With no rows the counts are 0 and the percentages NULL."""
    return df.agg(
        F.count_if(F.col(column).isNull()).alias("null_count"),
        F.count_if(F.col(column).isNotNull()).alias("not_null_count"),
        F.count(F.lit(1)).alias("_n"),
    ).select(
        "null_count",
        "not_null_count",
        percent_of(F.col("null_count"), F.col("_n")).alias("total_null_percent"),
        percent_of(F.col("not_null_count"), F.col("_n")).alias("total_not_null_percent"),
    )


def gender_shares(merged: DataFrame) -> DataFrame:
    """One row per non-NULL gender value (no gender column): male and female counts of
    the group and their percent of all trips with a gender. Any other value, such as
    ``'male'``, gives an all-zero row but still counts in the denominator."""
    g = (
        merged.where(F.col("gender").isNotNull())
        .groupBy("gender")
        .agg(
            F.count_if(F.col("gender") == "Male").alias("male_count"),
            F.count_if(F.col("gender") == "Female").alias("female_count"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    # One row per distinct gender value: the unpartitioned window sees a handful of rows.
    total = F.sum("_n").over(Window.partitionBy())
    return g.select(
        "male_count",
        "female_count",
        percent_of(F.col("male_count"), total).alias("male_percentage"),
        percent_of(F.col("female_count"), total).alias("female_percentage"),
    )


def ride_ages(merged: DataFrame) -> DataFrame:
    """Each merged trip's calendar age fields and sortable length in seconds."""
    out = with_ride_age(merged.select("trip_id", "start_time", "end_time")).select(
        "trip_id", "start_time", "end_time", age_fields().alias("age")
    )
    return out.select(
        "trip_id",
        "start_time",
        "end_time",
        *[F.col(f"age.{f}").alias(f) for f in AGE_FIELDS],
        (
            ((F.col("age.years").cast("long") * 12 + F.col("age.months")) * 30 + F.col("age.days")) * 86400
            + F.col("age.hours") * 3600
            + F.col("age.minutes") * 60
            + F.col("age.seconds")
        ).alias("duration_seconds"),
    )


# ---------------------------------------------------------------------------------------
# Jobs over a data folder


def merged_trips(spark: SparkSession, root: str) -> DataFrame:
    return merge_trips(read_trips(spark, root))


def cleaned_trips(spark: SparkSession, root: str, work: Scratch | None = None, lengths: bool = False) -> DataFrame:
    """Cleaned trips of a data folder. The merged rows with their table years and ride
    lengths are written once as Parquet, of which each report reads the columns it needs.
    Fences and the outlier test then read those files, so the raw trips are scanned and
    shuffled once instead of twice. They are kept in ``work``, or until the session's process
    ends. ``lengths`` adds the ride lengths as ``ride_seconds``."""
    trips = read_trips(spark, root)
    years = table_years(trips)
    merged = (work or Scratch(spark, "merged-trips")).write(merge_with_lengths(trips, years), "merged")
    return keep_within_fences(merged, years, fence_values(fences_from_lengths(merged)), lengths)


def trips_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Writes the merged trips as a table for the reports and returns it."""
    return write_table(merged_trips(spark, root), f"{run_folder(spark, 'trips-all-years')}/trips_all_years")


def ride_duration_iqr(spark: SparkSession, root: str) -> DataFrame:
    return duration_fences(merged_trips(spark, root))


def trips_without_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Computes and writes the fences first, then writes the cleaned trips as a table."""
    folder = run_folder(spark, "trips-without-outliers")
    trips = read_trips(spark, root)
    years = table_years(trips)
    with Scratch(spark, "merged-trips") as work:
        merged = work.write(merge_with_lengths(trips, years), "merged")
        fences = write_table(fences_from_lengths(merged), f"{folder}/ride_duration_iqr")
        return write_table(keep_within_fences(merged, years, fence_values(fences)), f"{folder}/trips_without_outliers")


def trips_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return count_by_gender(cleaned_trips(spark, root))


def weekday_hourly_trips(spark: SparkSession, root: str) -> DataFrame:
    return hourly_by_user_type(cleaned_trips(spark, root), weekend=False)


def weekend_hourly_trips(spark: SparkSession, root: str) -> DataFrame:
    return hourly_by_user_type(cleaned_trips(spark, root), weekend=True)


def long_ride_counts(spark: SparkSession, root: str) -> DataFrame:
    return long_ride_field_counts(merged_trips(spark, root))


def long_ride_counts_elapsed(spark: SparkSession, root: str) -> DataFrame:
    return long_ride_elapsed_counts(merged_trips(spark, root))


def user_type_share(spark: SparkSession, root: str) -> DataFrame:
    return user_type_shares(cleaned_trips(spark, root))


def rider_age_trend(spark: SparkSession, root: str) -> DataFrame:
    return rider_age_means(cleaned_trips(spark, root))


def seasonal_trips(spark: SparkSession, root: str) -> DataFrame:
    return trips_per_season(merged_trips(spark, root))


def top_stations_by_year(spark: SparkSession, root: str) -> DataFrame:
    return busiest_start_stations(cleaned_trips(spark, root), read_table(spark, root, "stations"))


def birthyear_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(merged_trips(spark, root), "birthyear")


def gender_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(merged_trips(spark, root), "gender")


def gender_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return gender_shares(merged_trips(spark, root))


def ride_calendar_age(spark: SparkSession, root: str) -> DataFrame:
    return ride_ages(merged_trips(spark, root))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names). They state
# the same results independently: DuckDB's own ``age`` and ``quantile_cont`` stand in for
# the calendar age and exact percentiles above.

MERGED_TRIPS_SQL = """
SELECT DISTINCT trip_id, start_time, end_time, bike_id, start_station_id, end_station_id,
       user_type, gender, birthyear
FROM trips
"""

RIDE_SECONDS_SQL = """CASE WHEN end_time >= start_time THEN epoch(age(end_time, start_time))
            ELSE -epoch(age(start_time, end_time)) END"""

DURATION_FENCES_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL}),
d AS (SELECT CAST(year(start_time) AS INTEGER) AS year, {RIDE_SECONDS_SQL} AS d FROM m)
SELECT year,
       quantile_cont(d, 0.25) AS q1,
       quantile_cont(d, 0.5) AS q2,
       quantile_cont(d, 0.75) AS q3,
       quantile_cont(d, 0.75) - quantile_cont(d, 0.25) AS iqr,
       quantile_cont(d, 0.75) + 1.5 * (quantile_cont(d, 0.75) - quantile_cont(d, 0.25)) AS upper_bound
FROM d GROUP BY year
"""

CLEANED_TRIPS_SQL = f"""
WITH f AS ({DURATION_FENCES_SQL}),
s AS (SELECT t.*, {RIDE_SECONDS_SQL} AS d FROM trips t)
SELECT DISTINCT trip_id, start_time, end_time, bike_id, start_station_id, end_station_id,
       user_type, gender, birthyear
FROM s JOIN f ON s.source_year = f.year
WHERE s.d <= f.upper_bound
"""

TRIPS_BY_GENDER_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL})
SELECT CAST(count(trip_id) AS BIGINT) AS total_trips, gender, CAST(year(start_time) AS INTEGER) AS year
FROM c WHERE gender IS NOT NULL GROUP BY gender, year(start_time)
"""

WEEKDAY_HOURLY_TRIPS_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL})
SELECT CAST(hour(start_time) AS INTEGER) AS weekday_start_hour,
       CAST(count_if(user_type = 'Customer') AS BIGINT) AS customer_count,
       CAST(count_if(user_type = 'Subscriber') AS BIGINT) AS subscriber_count
FROM c WHERE dayname(start_time) NOT IN ('Saturday', 'Sunday') GROUP BY hour(start_time)
"""

WEEKEND_HOURLY_TRIPS_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL})
SELECT strftime(start_time, '%H') AS weekend_start_hour,
       CAST(count_if(user_type = 'Customer') AS BIGINT) AS customer_count,
       CAST(count_if(user_type = 'Subscriber') AS BIGINT) AS subscriber_count
FROM c WHERE dayname(start_time) IN ('Saturday', 'Sunday') GROUP BY strftime(start_time, '%H')
"""

_AGE_FIELD_SQL = """CASE WHEN end_time >= start_time THEN date_part('{f}', age(end_time, start_time))
            ELSE -date_part('{f}', age(start_time, end_time)) END"""

LONG_RIDE_FIELD_COUNTS_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL}),
a AS (SELECT {_AGE_FIELD_SQL.format(f="hour")} AS h, {_AGE_FIELD_SQL.format(f="day")} AS dd,
             {_AGE_FIELD_SQL.format(f="month")} AS mo FROM m)
SELECT CAST(sum(CASE WHEN h >= 6 THEN 1 ELSE 0 END) AS BIGINT) AS above_6_hours,
       CAST(sum(CASE WHEN dd >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS above_1_day,
       CAST(sum(CASE WHEN mo >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS above_1_month,
       CAST(sum(CASE WHEN mo >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS above_2_months,
       CAST(sum(CASE WHEN mo >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS above_3_months,
       CAST(sum(CASE WHEN mo >= 4 THEN 1 ELSE 0 END) AS BIGINT) AS above_4_months,
       CAST(sum(CASE WHEN mo >= 5 THEN 1 ELSE 0 END) AS BIGINT) AS above_5_months,
       CAST(sum(CASE WHEN mo >= 6 THEN 1 ELSE 0 END) AS BIGINT) AS above_6_months
FROM a
"""

LONG_RIDE_ELAPSED_COUNTS_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL}),
a AS (SELECT epoch(end_time) - epoch(start_time) AS secs,
             date_part('year', age(end_time, start_time)) * 12 + date_part('month', age(end_time, start_time)) AS mo
      FROM m WHERE end_time IS NOT NULL AND end_time >= start_time)
SELECT CAST(sum(CASE WHEN secs >= 21600 THEN 1 ELSE 0 END) AS BIGINT) AS above_6_hours,
       CAST(sum(CASE WHEN secs >= 86400 THEN 1 ELSE 0 END) AS BIGINT) AS above_1_day,
       CAST(sum(CASE WHEN mo >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS above_1_month,
       CAST(sum(CASE WHEN mo >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS above_2_months,
       CAST(sum(CASE WHEN mo >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS above_3_months,
       CAST(sum(CASE WHEN mo >= 4 THEN 1 ELSE 0 END) AS BIGINT) AS above_4_months,
       CAST(sum(CASE WHEN mo >= 5 THEN 1 ELSE 0 END) AS BIGINT) AS above_5_months,
       CAST(sum(CASE WHEN mo >= 6 THEN 1 ELSE 0 END) AS BIGINT) AS above_6_months
FROM a
"""

USER_TYPE_SHARES_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL}),
g AS (SELECT CAST(year(start_time) AS INTEGER) AS year, user_type, count(*) AS users
      FROM c WHERE user_type IS NOT NULL AND user_type <> 'Dependent' GROUP BY ALL)
SELECT year, user_type, CAST(users AS BIGINT) AS users,
       CAST(round(users / sum(users) OVER (PARTITION BY year), 2) * 100 AS DECIMAL(5, 2))::VARCHAR || '%'
         AS share_of_users
FROM g
"""

RIDER_AGE_MEANS_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL})
SELECT CAST(year(start_time) AS INTEGER) AS year,
       CAST(round(avg(CAST(birthyear AS DECIMAL(18, 0)))) AS BIGINT) AS avg_birthyear,
       gender,
       CAST(round_even(avg(CAST(year(start_time) - birthyear AS DOUBLE)), 0) AS BIGINT) AS age
FROM c WHERE birthyear IS NOT NULL AND gender IS NOT NULL
GROUP BY year(start_time), gender
"""

TRIPS_PER_SEASON_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL}),
s AS (SELECT CAST(year(start_time) AS INTEGER) AS year, trip_id,
             CASE WHEN month(start_time) * 100 + day(start_time) BETWEEN 320 AND 621 THEN 'Spring'
                  WHEN month(start_time) * 100 + day(start_time) BETWEEN 621 AND 922 THEN 'Summer'
                  WHEN month(start_time) * 100 + day(start_time) BETWEEN 922 AND 1221 THEN 'Fall'
                  ELSE 'Winter' END AS seasons
      FROM m)
SELECT year, CAST(count(trip_id) AS BIGINT) AS total_per_season, seasons FROM s GROUP BY year, seasons
"""

BUSIEST_START_STATIONS_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL}),
g AS (SELECT CAST(year(c.start_time) AS INTEGER) AS year, s.id, s.name,
             CAST(count(c.trip_id) AS BIGINT) AS total_trips,
             CAST(count_if(c.user_type = 'Subscriber') AS BIGINT) AS subscribers,
             CAST(count_if(c.user_type = 'Customer') AS BIGINT) AS customers
      FROM c JOIN stations s ON c.start_station_id = s.id GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_trips DESC, id) AS INTEGER) AS row_num
      FROM g)
SELECT year, total_trips, id, name, row_num, subscribers, customers FROM r WHERE row_num <= 10
"""

_NULL_PROFILE_SQL = """
WITH m AS ({merged})
SELECT CAST(count_if({c} IS NULL) AS BIGINT) AS null_count,
       CAST(count_if({c} IS NOT NULL) AS BIGINT) AS not_null_count,
       count_if({c} IS NULL) * 100.0 / nullif(count(*), 0) AS total_null_percent,
       count_if({c} IS NOT NULL) * 100.0 / nullif(count(*), 0) AS total_not_null_percent
FROM m
"""

BIRTHYEAR_NULL_PROFILE_SQL = _NULL_PROFILE_SQL.format(merged=MERGED_TRIPS_SQL, c="birthyear")
GENDER_NULL_PROFILE_SQL = _NULL_PROFILE_SQL.format(merged=MERGED_TRIPS_SQL, c="gender")

GENDER_SHARES_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL})
SELECT CAST(count_if(gender = 'Male') AS BIGINT) AS male_count,
       CAST(count_if(gender = 'Female') AS BIGINT) AS female_count,
       100.0 * count_if(gender = 'Male') / sum(count(*)) OVER () AS male_percentage,
       100.0 * count_if(gender = 'Female') / sum(count(*)) OVER () AS female_percentage
FROM m WHERE gender IS NOT NULL GROUP BY gender
"""

RIDE_AGES_SQL = f"""
WITH m AS ({MERGED_TRIPS_SQL}),
a AS (SELECT trip_id, start_time, end_time,
             CASE WHEN end_time >= start_time THEN age(end_time, start_time) ELSE age(start_time, end_time) END AS g,
             CASE WHEN end_time >= start_time THEN 1 ELSE -1 END AS sgn
      FROM m)
SELECT trip_id, start_time, end_time,
       CAST(sgn * date_part('year', g) AS INTEGER) AS years,
       CAST(sgn * date_part('month', g) AS INTEGER) AS months,
       CAST(sgn * date_part('day', g) AS INTEGER) AS days,
       CAST(sgn * date_part('hour', g) AS INTEGER) AS hours,
       CAST(sgn * date_part('minute', g) AS INTEGER) AS minutes,
       CAST(sgn * floor(date_part('second', g)) AS INTEGER) AS seconds,
       CAST(sgn * epoch(g) AS BIGINT) AS duration_seconds
FROM a
"""
