import glob
import os
import tempfile

import pytest

from spokes.plans import quality, runs, segmentation as seg, trip_reports as tr
from spokes.workspace import Scratch, shared_root
from support import assert_same_rows, duck


def test_segmentation_run_writes_every_report_with_the_reports_results(spark, data_root):
    root = f"{data_root}/odd"
    folder = tempfile.mkdtemp(prefix="segmentation-run-", dir="/tmp")
    summary = {r.table_name: (r.path, r.rows) for r in runs.run_segmentation(spark, root, f"{folder}/out").collect()}
    assert list(summary)[:3] == ["trips_all_years", "ride_duration_iqr", "trips_without_outliers"]
    for name, (path, rows) in summary.items():
        assert spark.read.parquet(path).count() == rows
    con = duck(root)
    for name, sql in [
        ("trips_all_years", seg.MERGED_TRIPS_SQL),
        ("ride_duration_iqr", seg.DURATION_FENCES_SQL),
        ("trips_without_outliers", seg.CLEANED_TRIPS_SQL),
        ("trips_by_gender", seg.TRIPS_BY_GENDER_SQL),
        ("long_ride_counts", seg.LONG_RIDE_FIELD_COUNTS_SQL),
        ("trip_duplicate_report", quality.REPEATED_TRIP_IDS_SQL),
        ("duration_quantiles_by_user_type", tr.DURATION_PERCENTILES_SQL),
    ]:
        written = spark.read.parquet(summary[name][0])
        assert_same_rows(written.collect(), con.execute(sql).fetchall())


def test_spatial_run_writes_every_view(spark, data_root):
    root = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="spatial-run-", dir="/tmp")
    summary = runs.run_spatial_views(spark, root, f"{folder}/out").collect()
    names = [r.table_name for r in summary]
    assert names[:3] == ["project_stations_utm", "project_lane_vertices_utm", "station_lane_proximity"]
    assert {"station_profile", "station_pair_distances", "zip_demographics", "clean_bike_lanes"} <= set(names)
    for r in summary:
        assert spark.read.parquet(r.path).count() == r.rows


def _folders(spark):
    root = shared_root(spark).removeprefix("file:")
    return set(glob.glob(f"{root}/spokes/*"))


def test_only_results_are_left_after_a_run(spark, data_root):
    before = _folders(spark)
    clean = seg.trips_without_outliers(spark, f"{data_root}/sf0.001")
    (left,) = _folders(spark) - before
    assert sorted(os.listdir(left)) == ["ride_duration_iqr", "trips_without_outliers"]
    assert clean.count() > 0


def test_scratch_tables_go_when_released_and_after_a_failure(spark):
    before = _folders(spark)
    with pytest.raises(ZeroDivisionError):
        with Scratch(spark, "test") as work:
            first = work.write(spark.range(5), "first")
            second = work.write(first.selectExpr("id + 1 as id"), "second")
            work.release("first")
            assert os.listdir(work.folder.removeprefix("file:")) == ["second"]
            assert second.count() == 5
            1 / 0
    assert _folders(spark) == before
