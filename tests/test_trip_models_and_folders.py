"""Model results, communities and loads on small tables made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from spokes.functions.temporal import elapsed_seconds
from spokes.operators.graph import label_propagation
from spokes.plans import models, quality, segmentation, trip_reports
from spokes.sources.tables import STACKED_TRIP_SCHEMA, SchemaMismatch, check_trip_file
from spokes.streaming import jobs


@pytest.fixture
def trips(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/trips.parquet")


def test_streams_read_tables_of_several_files(spark, trips, tmp_path):
    trips.repartition(3).write.parquet(f"{tmp_path}/trips.parquet")
    wanted = segmentation.merged_trips(spark, str(tmp_path))
    got = jobs.streaming_trip_ingest(spark, str(tmp_path))
    assert wanted.count() == got.count() > 0 and got.exceptAll(wanted).isEmpty()


def test_reports_of_empty_trips_are_empty(spark, tmp_path):
    spark.createDataFrame([], STACKED_TRIP_SCHEMA).write.parquet(f"{tmp_path}/trips.parquet")
    for report in (segmentation.trips_by_gender, segmentation.trips_without_outliers, quality.trip_duplicate_report):
        assert report(spark, str(tmp_path)).count() == 0


def test_elapsed_time_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        rows = spark.sql("SELECT timestamp_ntz'2019-03-10 02:45:00' AS a, timestamp_ntz'2019-03-10 03:15:00' AS b")
        assert rows.select(elapsed_seconds("a", "b")).first()[0] == 1800
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_quartiles_of_a_small_year_are_interpolated(spark):
    start = dt.datetime(2019, 5, 1, 8)
    rows = [(start, start + dt.timedelta(seconds=s)) for s in (60, 120, 600)]
    fences = trip_reports.approx_fences(spark.createDataFrame(rows, "start_time timestamp_ntz, end_time timestamp_ntz"))
    assert tuple(fences.first())[:4] == (2019, 90.0, 120.0, 360.0)


def test_two_planted_communities_are_found_and_stable(spark):
    edges = [(a, b, 10) for side in (range(0, 6), range(10, 16)) for a in side for b in side if a < b] + [(0, 10, 1)]
    labels = {r["id"]: r["label"] for r in label_propagation(spark.createDataFrame(edges, "a long, b long, w long")).collect()}
    assert len({labels[i] for i in range(6)}) == len({labels[i] for i in range(10, 16)}) == 1 and labels[0] != labels[10]


def test_a_later_file_without_a_column_fails_the_load(spark, trips, tmp_path):
    trips.limit(5).write.parquet(f"{tmp_path}/year")
    trips.limit(5).drop("gender").write.mode("append").parquet(f"{tmp_path}/year")
    with pytest.raises(SchemaMismatch):
        check_trip_file(spark, f"{tmp_path}/year")


def test_forecast_has_every_station_and_hour(spark):
    monday = dt.datetime(2019, 7, 1)
    starts = [(1, monday + dt.timedelta(days=d, hours=9)) for d in range(14)] + [(2, monday + dt.timedelta(days=13, hours=20))]
    got = models.demand_forecast(spark.createDataFrame(starts, "start_station_id long, start_time timestamp_ntz")).collect()
    assert Counter(r["start_station_id"] for r in got) == {1: 168, 2: 168}
    assert all(r["expected_departures"] == (r["forecast_hour"].hour == 9) for r in got if r["start_station_id"] == 1)


def test_ride_lengths_are_predicted_better_than_by_their_mean(spark, sf001, tmp_path):
    predictions, metrics = models.duration_model(segmentation.cleaned_trips(spark, sf001), str(tmp_path))
    error = {r["model"]: r["value"] for r in metrics.where("metric = 'rmse_log_seconds'").collect()}
    assert error["duration_linear"] < error["training_mean"]
    assert predictions.count() == metrics.first()["rows"] and predictions.where("predicted_seconds < 0").isEmpty()
