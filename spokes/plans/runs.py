"""Whole runs that build the derived tables in order and write every result.

``segmentation_report_run`` materializes the merged trips, the fences and the cleaned
trips once, then computes every trip report from those written tables, so each report
starts from compact files instead of re-deriving the cleaned trips from the raw tables.
``spatial_views_run`` does the same for the spatial and demographic views, writing the
top-station lists first because the station profile reads them.

Both return one row per written table: its name, path and row count.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from spokes.plans import demographics as demo
from spokes.plans import quality, segmentation as seg, spatial_views as views, station_reports as st
from spokes.plans import trip_reports as tr
from spokes.sources.merge_load import merge_yearly_batches, yearly_batches
from spokes.sources.tables import TRIP_COLUMNS, read_table, read_trips
from spokes.workspace import Scratch, run_folder, write_table

SUMMARY_SCHEMA = "table_name string, path string, rows bigint"


# Reports written at the same time. Each report is a separate Spark job; submitting a few
# together lets small reports share the executors instead of leaving them idle.
CONCURRENT_WRITES = 4


def _write_all(
    spark: SparkSession, folder: str, jobs: dict[str, Callable[[], DataFrame]], workers: int = CONCURRENT_WRITES
) -> list[tuple]:
    """Writes every job's result below ``folder`` and returns ``(name, path, rows)`` in
    the order of ``jobs``. The jobs must not depend on each other."""

    def write(name: str, build: Callable[[], DataFrame]) -> tuple:
        path = f"{folder}/{name}"
        return (name, path, write_table(build(), path).count())

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = [pool.submit(write, name, build) for name, build in jobs.items()]
        return [f.result() for f in futures]


def run_segmentation(spark: SparkSession, root: str, folder: str) -> DataFrame:
    trips = read_trips(spark, root)
    stations = read_table(spark, root, "stations")
    # One pass over the raw trips: distinct rows with their table years and ride lengths.
    years = seg.table_years(trips)
    with Scratch(spark, "segmentation-work") as work:
        timed = work.write(seg.merge_with_lengths(trips, years), "timed")
        merged = write_table(timed.select(*TRIP_COLUMNS), f"{folder}/trips_all_years")
        fences = write_table(seg.fences_from_lengths(timed), f"{folder}/ride_duration_iqr")
        clean = write_table(seg.keep_within_fences(timed, years, seg.fence_values(fences)), f"{folder}/trips_without_outliers")
        written = [(n, f"{folder}/{n}", spark.read.parquet(f"{folder}/{n}").count())
                   for n in ("trips_all_years", "ride_duration_iqr", "trips_without_outliers")]
        reports = {
            "trip_duplicate_report": lambda: quality.repeated_trip_ids(trips),
            "trips_by_gender": lambda: seg.count_by_gender(clean),
            "weekday_hourly_trips": lambda: seg.hourly_by_user_type(clean, weekend=False),
            "weekend_hourly_trips": lambda: seg.hourly_by_user_type(clean, weekend=True),
            "long_ride_counts": lambda: seg.long_ride_field_counts(merged),
            "long_ride_counts_elapsed": lambda: seg.long_ride_elapsed_counts(merged),
            "user_type_share": lambda: seg.user_type_shares(clean),
            "rider_age_trend": lambda: seg.rider_age_means(clean),
            "seasonal_trips": lambda: seg.trips_per_season(merged),
            "top_stations_by_year": lambda: seg.busiest_start_stations(clean, stations),
            "birthyear_null_profile": lambda: seg.null_profile(merged, "birthyear"),
            "gender_null_profile": lambda: seg.null_profile(merged, "gender"),
            "gender_breakdown": lambda: seg.gender_shares(merged),
            "trip_null_profile": lambda: quality.column_null_profile(merged),
            "monthly_trips_by_user_type": lambda: tr.monthly_series(clean),
            "daily_trip_counts": lambda: tr.daily_series(merged),
            "duration_quantiles_by_user_type": lambda: tr.duration_percentiles(clean),
            "top_stations_by_user_type": lambda: st.top_stations_per_user_type(clean),
        }
        written += _write_all(spark, folder, reports)
    return spark.createDataFrame(written, SUMMARY_SCHEMA)


def run_spatial_views(spark: SparkSession, root: str, folder: str) -> DataFrame:
    t = {n: read_table(spark, root, n) for n in
         ("stations", "bike_lanes", "zip_areas", "community_areas", "population_counts", "income_indicators")}
    with Scratch(spark, "spatial-work") as work:
        clean = seg.cleaned_trips(spark, root, work)
        jobs: dict[str, Callable[[], DataFrame]] = {
            "project_stations_utm": lambda: views.project_points(t["stations"]),
            "project_lane_vertices_utm": lambda: views.project_line_vertices(t["bike_lanes"]),
            "station_lane_proximity": lambda: views.lane_proximity(t["stations"], t["bike_lanes"]),
            "top_stations_by_user_type": lambda: st.top_stations_per_user_type(clean),
        }
        written = _write_all(spark, folder, jobs)
        proximity = spark.read.parquet(f"{folder}/station_lane_proximity")
        top_lists = spark.read.parquet(f"{folder}/top_stations_by_user_type")
        later: dict[str, Callable[[], DataFrame]] = {
            "station_profile": lambda: views.profile_stations(
                t["stations"], t["zip_areas"], t["community_areas"], proximity, top_lists
            ),
            "station_pair_distances": lambda: views.station_pairs(t["stations"], t["zip_areas"]),
            "zip_demographics": lambda: views.demographics_by_zip(
                t["zip_areas"], t["population_counts"], t["community_areas"], t["income_indicators"]
            ),
            "clean_bike_lanes": lambda: views.tidy_lanes(t["bike_lanes"]),
            "population_age_mix": lambda: demo.age_mix(t["population_counts"]),
        }
        written += _write_all(spark, folder, later)
    return spark.createDataFrame(written, SUMMARY_SCHEMA)


def segmentation_report_run(spark: SparkSession, root: str) -> DataFrame:
    return run_segmentation(spark, root, run_folder(spark, "segmentation-run"))


def spatial_views_run(spark: SparkSession, root: str) -> DataFrame:
    return run_spatial_views(spark, root, run_folder(spark, "spatial-views-run"))


def station_profile(spark: SparkSession, root: str) -> DataFrame:
    """Station profile with the top-station lists written as tables first and read back."""
    top_lists = Scratch(spark, "station-profile")
    with Scratch(spark, "merged-trips") as work:
        top_lists = top_lists.write(st.top_stations_per_user_type(seg.cleaned_trips(spark, root, work)), "top_stations_by_user_type")
    stations = read_table(spark, root, "stations")
    return views.profile_stations(
        stations,
        read_table(spark, root, "zip_areas"),
        read_table(spark, root, "community_areas"),
        views.lane_proximity(stations, read_table(spark, root, "bike_lanes")),
        top_lists,
    )


def trips_merge_by_year(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "merge-by-year")
    return merge_yearly_batches(
        spark, yearly_batches(read_trips(spark, root)), f"{folder}/trips", f"{folder}/_commits"
    )


# Reference SQL (DuckDB dialect): the merged target equals the merged trips, whatever
# the order or repetition of the yearly batches.
MERGED_BY_YEAR_SQL = seg.MERGED_TRIPS_SQL
