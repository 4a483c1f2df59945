import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokes.operators import spatial
from spokes.operators.spatial import line_segments, project_points
from spokes.plans import spatial_views as views
from spokes.sources.tables import read_table
from support import assert_same_rows


def _seg_dist(p, a, b):
    d = b - a
    L = float(d @ d)
    t = 0.0 if L == 0 else min(1.0, max(0.0, float((p - a) @ d) / L))
    return float(np.hypot(*(p - (a + t * d))))


def test_lane_pairs_and_nearest_match_brute_force(spark, sf001):
    stations = read_table(spark, sf001, "stations")
    lanes = read_table(spark, sf001, "bike_lanes")
    pts = [r for r in project_points(stations).collect() if r.easting is not None]
    segs = line_segments(lanes).collect()
    want = {}
    for p in pts:
        pv = np.array([p.easting, p.northing])
        for s in segs:
            d = _seg_dist(pv, np.array([s.x1, s.y1]), np.array([s.x2, s.y2]))
            if d <= 1000.0:
                key = (p.id, s.lane_id)
                want[key] = min(want.get(key, np.inf), d)
    got = {(r.id, r.lane_id): r.distance_m for r in views.lanes_near_stations(stations, lanes).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    nearest = {r.id: (r.lane_id, r.distance_m) for r in views.nearest_lanes(stations, lanes).collect()}
    for sid in {k[0] for k in want}:
        best = min(v for k, v in want.items() if k[0] == sid)
        lane = min(k[1] for k, v in want.items() if k[0] == sid and v == best)
        assert nearest[sid][0] == lane


def test_station_pairs_are_symmetric_and_complete(spark, sf001):
    stations = read_table(spark, sf001, "stations")
    zips = read_table(spark, sf001, "zip_areas")
    located = views.locate_in_zips(stations, zips).groupBy("zip_id").count().collect()
    expected = sum(r["count"] * (r["count"] - 1) for r in located)
    pairs = views.station_pairs(stations, zips).collect()
    assert len(pairs) == expected
    by_key = {(r.station_1, r.station_2, r.zip): r for r in pairs}
    for (a, b, z), r in by_key.items():
        back = by_key[(b, a, z)]
        assert back.distance_meters == pytest.approx(r.distance_meters)
        if r.direction and back.direction:
            opposite = {"North": "South", "South": "North", "East": "West", "West": "East"}
            assert back.direction == opposite[r.direction]


def test_no_spatial_join_plans_a_cartesian_product(spark, sf001):
    stations = read_table(spark, sf001, "stations")
    zips = read_table(spark, sf001, "zip_areas")
    lanes = read_table(spark, sf001, "bike_lanes")
    comms = read_table(spark, sf001, "community_areas")
    for df in (
        views.locate_in_zips(stations, zips),
        views.lanes_near_stations(stations, lanes),
        views.zip_community_pairs(zips, comms),
        views.station_pairs(stations, zips),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan and "BatchEvalPython" not in plan


def test_outside_reasons(spark, sf001):
    stations = read_table(spark, sf001, "stations")
    zips = read_table(spark, sf001, "zip_areas")
    out = {r.id: r.reason for r in views.unlocated_stations(stations, zips).collect()}
    inside = {r.id for r in views.locate_in_zips(stations, zips).collect()}
    assert not (set(out) & inside)
    assert set(out) | inside == {r.id for r in stations.select("id").collect()}
    no_geom = {r.id for r in stations.where(F.col("geom").isNull()).collect()}
    assert {i for i, why in out.items() if why == "no_location"} == no_geom


def test_station_pairs_do_not_depend_on_slicing(spark, sf001):
    stations = read_table(spark, sf001, "stations")
    zips = read_table(spark, sf001, "zip_areas")
    whole = views.station_pairs(stations, zips, slice_size=1_000_000).collect()
    sliced = views.station_pairs(stations, zips, slice_size=2).collect()
    assert_same_rows(sliced, whole)


def test_trip_distances_match_station_positions(spark, sf001):
    import math

    from spokes.plans.segmentation import merge_trips
    from spokes.plans.station_reports import od_distances
    from spokes.sources.tables import read_trips

    stations = read_table(spark, sf001, "stations")
    pos = {r.id: (r.easting, r.northing) for r in project_points(stations).collect() if r.easting is not None}
    merged = merge_trips(read_trips(spark, sf001))
    labels = ((45, 135, "East"), (135, 225, "South"), (225, 315, "West"))
    want = []
    for r in merged.collect():
        a, b = pos.get(r.start_station_id), pos.get(r.end_station_id)
        if a is None or b is None:
            continue
        dx, dy = b[0] - a[0], b[1] - a[1]
        bearing = None if dx == 0 and dy == 0 else math.degrees(math.atan2(dx, dy)) % 360
        direction = None
        if bearing is not None:
            direction = "North" if bearing > 315 or bearing < 45 else next(
                (name for lo, hi, name in labels if lo < bearing < hi), None
            )
        want.append((r.trip_id, r.start_time, r.start_station_id, r.end_station_id, math.hypot(dx, dy), direction))
    assert_same_rows(od_distances(merged, stations).collect(), want, digits=3)


def test_nearest_line_meets_few_segments_though_they_are_long(spark, monkeypatch):
    rng = random.Random(2)
    lines = [(i, x, 10.0 * i, x + 2000.0, 10.0 * i) for i in range(400) for x in [rng.uniform(0, 4000)]]
    points = [(i, rng.uniform(1000, 5000), rng.uniform(0, 4000)) for i in range(100)]
    met = []
    search = spatial._near_segments

    def counted(*args):
        near = search(*args)
        met.append(near.count())
        return near

    monkeypatch.setattr(spatial, "_near_segments", counted)
    found = spatial.nearest_line_join(
        spark.createDataFrame(points, "id long, easting double, northing double"),
        spark.createDataFrame(lines, "lane_id long, x1 double, y1 double, x2 double, y2 double"),
        3000.0,
    )
    got = {r["id"]: (r["lane_id"], round(r["distance_m"], 6)) for r in found.collect()}
    want = {}
    for i, x, y in points:
        d, lane = min((math.hypot(max(x1 - x, 0.0, x - x2), y - y1), lane) for lane, x1, y1, x2, _ in lines)
        want[i] = (lane, round(d, 6))
    assert got == want
    assert sum(met) < 80 * len(points)


def test_lane_pairs_are_dealt_over_as_many_tasks_as_they_call_for(spark):
    points = spark.createDataFrame([(i, 10.0 * i, 5.0) for i in range(200)], "id long, easting double, northing double")
    lines = [(i, 10.0 * i, 0.0, 10.0 * i + 30.0, 0.0) for i in range(200)]
    segments = spark.createDataFrame(lines, "lane_id long, x1 double, y1 double, x2 double, y2 double")
    found = spatial.within_distance_join(points, segments, 1000.0, task_pairs=1000)
    want = {(p, i) for p in range(200) for i, x1, _, x2, _ in lines if math.hypot(max(x1 - 10.0 * p, 0.0, 10.0 * p - x2), 5.0) <= 1000.0}
    assert {(r.id, r.lane_id) for r in found.collect()} == want
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 20 and sum(per_task) == len(want) and max(per_task) < len(want) / 4


def test_nearest_lanes_hold_few_pairs_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(spatial._near_segments, "__defaults__", (500,))
    points = spark.createDataFrame([(i, 10.0 * i, 5.0) for i in range(400)], "id long, easting double, northing double")
    segments = spark.createDataFrame([(i, 10.0 * i, 0.0, 10.0 * i, 1.0) for i in range(400)], "lane_id long, x1 double, y1 double, x2 double, y2 double")
    near = spatial._near_segments(points, segments, 100.0, "id", "lane_id", 100.0)
    assert max(r["count"] for r in near.groupBy(F.spark_partition_id()).count().collect()) < 1500
    assert {r.id: r.lane_id for r in spatial.nearest_line_join(points, segments, 1000.0).collect()} == {i: i for i in range(400)}


def test_station_pairs_are_ranked_where_they_are_made(spark, sf001):
    pairs = views.station_pairs(read_table(spark, sf001, "stations"), read_table(spark, sf001, "zip_areas"), slice_size=8)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "hashpartitioning(station_1_name" not in plan
