import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokes.functions.geometry import (
    bearing_degrees,
    compass_direction,
    point_segment_distance,
    polygon_contains,
    with_utm,
)
from spokes.operators.spatial import contains_join, intersects_join, nearest_line_join, nearest_other_point, neighbors_within


def test_utm_reference_points(spark):
    df = spark.createDataFrame([(-87.0, 0.0), (-87.0, 42.0), (-87.625, 41.875), (None, 41.0)], "lon double, lat double")
    rows = with_utm(df, "lon", "lat").collect()
    assert rows[0].easting == pytest.approx(500000.0, abs=1e-6) and rows[0].northing == pytest.approx(0.0, abs=1e-6)
    assert rows[1].easting == pytest.approx(500000.0, abs=1e-3) and rows[1].northing == pytest.approx(4649776.225, abs=1e-3)
    assert rows[2].easting == pytest.approx(448137.695, abs=1e-3) and rows[2].northing == pytest.approx(4636086.588, abs=1e-3)
    assert rows[3].easting is None and rows[3].northing is None


def test_point_segment_distance(spark):
    df = spark.createDataFrame([(5.0, 3.0), (13.0, 4.0), (-3.0, 4.0)], "px double, py double")
    seg = point_segment_distance(F.col("px"), F.col("py"), F.lit(0.0), F.lit(0.0), F.lit(10.0), F.lit(0.0))
    point = point_segment_distance(F.col("px"), F.col("py"), F.lit(1.0), F.lit(1.0), F.lit(1.0), F.lit(1.0))
    got = df.select(seg, point).collect()
    assert [r[0] for r in got] == pytest.approx([3.0, 5.0, 5.0])
    assert got[0][1] == pytest.approx(math.hypot(4, 2))


def test_compass_labels(spark):
    offsets = [(0, 1), (1, 0), (0, -1), (-1, 0), (1, 1), (0, 0), (-1, 1)]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in offsets], "dx double, dy double")
    b = bearing_degrees(F.lit(0.0), F.lit(0.0), F.col("dx"), F.col("dy"))
    got = [r[0] for r in df.select(compass_direction(b)).collect()]
    assert got == ["North", "East", "South", "West", None, None, None]


def square(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def test_point_in_polygon_cases(spark):
    # Part one: a 10 x 10 square with a 2 x 2 hole and a notch cut from its top edge;
    # part two: a separate square.
    shell = [
        {"x": 0.0, "y": 0.0}, {"x": 10.0, "y": 0.0}, {"x": 10.0, "y": 10.0}, {"x": 6.0, "y": 10.0},
        {"x": 5.0, "y": 7.0}, {"x": 4.0, "y": 10.0}, {"x": 0.0, "y": 10.0}, {"x": 0.0, "y": 0.0},
    ]
    poly = [[shell, square(2.0, 2.0, 4.0, 4.0)], [square(20.0, 20.0, 22.0, 22.0)]]
    pts = [
        ("inside", 8.0, 2.0),
        ("second_part", 21.0, 21.0),
        ("on_edge", 10.0, 5.0),
        ("on_vertex", 0.0, 0.0),
        ("in_hole", 3.0, 3.0),
        ("on_hole_edge", 2.0, 3.0),
        ("in_notch", 5.0, 9.0),
        ("outside", 15.0, 5.0),
    ]
    df = spark.createDataFrame(pts, "name string, px double, py double")
    polys = spark.createDataFrame([(1, poly)], "pid int, geom array<array<array<struct<x:double,y:double>>>>")
    paired = df.withColumn("pid", F.lit(1)).join(polys, "pid")
    direct = {r.name for r in paired.where(polygon_contains(F.col("geom"), F.col("px"), F.col("py"))).collect()}
    assert direct == {"inside", "second_part"}
    via_grid = {r.name for r in contains_join(df, polys, cell=1.5).collect()}
    assert via_grid == direct


def test_polygon_intersection_cases(spark):
    big = [[square(0.0, 0.0, 10.0, 10.0), square(3.0, 3.0, 7.0, 7.0)]]
    others = [
        ("shared_edge", [[square(10.0, 0.0, 12.0, 5.0)]]),
        ("shared_corner", [[square(10.0, 10.0, 12.0, 12.0)]]),
        ("nested", [[square(1.0, 1.0, 2.0, 2.0)]]),
        ("crossing", [[[{"x": -1.0, "y": 8.0}, {"x": 11.0, "y": 8.0}, {"x": 11.0, "y": 9.0}, {"x": -1.0, "y": 9.0}, {"x": -1.0, "y": 8.0}]]]),
        ("in_hole", [[square(4.0, 4.0, 6.0, 6.0)]]),
        ("boxes_only", [[[{"x": 11.0, "y": 11.0}, {"x": 20.0, "y": 11.0}, {"x": 11.0, "y": 20.0}, {"x": 11.0, "y": 11.0}]]]),
    ]
    schema = "name string, geom array<array<array<struct<x:double,y:double>>>>"
    left = spark.createDataFrame([("big", big)], schema)
    right = spark.createDataFrame(others, schema).withColumnRenamed("name", "other")
    for cell in (0.7, 3.0, 50.0):
        got = {r.other for r in intersects_join(left, right, ["name"], ["other"], cell=cell).collect()}
        assert got == {"shared_edge", "shared_corner", "nested", "crossing"}


def _projected(spark, root):
    from spokes.operators.spatial import project_points

    return project_points(spark.read.parquet(f"{root}/stations.parquet"))


def test_neighbours_within_match_brute_force(spark, sf001):
    proj = _projected(spark, sf001).where(F.col("easting").isNotNull())
    pts = proj.collect()
    xy = np.array([[r.easting, r.northing] for r in pts])
    ids = np.array([r.id for r in pts])
    d = np.hypot(xy[:, None, 0] - xy[None, :, 0], xy[:, None, 1] - xy[None, :, 1])
    for radius in (500.0, 2500.0):
        want = {int(i): int(n) - 1 for i, n in zip(ids, (d <= radius).sum(axis=1))}
        assert {r.id: r.neighbors for r in neighbors_within(proj, radius).collect()} == want


def test_nearest_neighbour_matches_brute_force(spark, sf001):
    proj = _projected(spark, sf001).where(F.col("easting").isNotNull())
    pts = proj.collect()
    xy = np.array([[r.easting, r.northing] for r in pts])
    ids = np.array([r.id for r in pts])
    d = np.hypot(xy[:, None, 0] - xy[None, :, 0], xy[:, None, 1] - xy[None, :, 1])
    d[ids[:, None] == ids[None, :]] = np.inf
    got = {r.id: (r.neighbor_id, r.distance_m) for r in nearest_other_point(proj, start_cell=100.0).collect()}
    for i, pid in enumerate(ids):
        best = d[i].min()
        candidates = sorted(int(ids[j]) for j in np.nonzero(d[i] == best)[0])
        assert got[int(pid)][0] == candidates[0]
        assert got[int(pid)][1] == pytest.approx(best, abs=1e-6)


def test_searches_with_a_crowded_position_match_brute_force(spark):
    # Made-up points in metres: a third of them share one position, a few others share
    # another, the rest are spread out (some within reach of the crowd).
    rng = np.random.default_rng(7)
    rows = [(i, 1000.0, 2000.0) for i in range(1, 41)]
    rows += [(100 + i, 1300.0, 2000.0) for i in range(3)]
    rows += [(200 + i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(0, 3000, size=(77, 2)))]
    rows += [(999, None, None)]
    proj = spark.createDataFrame(rows, "id bigint, easting double, northing double")
    pts = [r for r in rows if r[1] is not None]
    xy = np.array([[r[1], r[2]] for r in pts])
    ids = np.array([r[0] for r in pts])
    d = np.hypot(xy[:, None, 0] - xy[None, :, 0], xy[:, None, 1] - xy[None, :, 1])
    d[ids[:, None] == ids[None, :]] = np.inf
    got = {r.id: (r.neighbor_id, r.distance_m) for r in nearest_other_point(proj, start_cell=50.0).collect()}
    assert set(got) == {int(i) for i in ids}
    for i, pid in enumerate(ids):
        best = d[i].min()
        assert got[int(pid)] == (min(int(ids[j]) for j in np.nonzero(d[i] == best)[0]), pytest.approx(best, abs=1e-9))
    counts = {r.id: r.neighbors for r in neighbors_within(proj, 500.0).collect()}
    assert counts == {int(pid): int((d[i] <= 500.0).sum()) for i, pid in enumerate(ids)}


def test_nearest_line_matches_brute_force_in_a_dense_cluster(spark):
    # Made-up lines of no length: most in a small cluster, some far apart, two at one place.
    rng = np.random.default_rng(3)
    at = np.concatenate([rng.uniform(0, 40, (300, 2)), rng.uniform(-4000, 4000, (40, 2)), [[5000.0, 0.0], [5000.0, 0.0]]])
    lines = spark.createDataFrame([(i, x, y, x, y) for i, (x, y) in enumerate(at.tolist())], "lane_id int, x1 double, y1 double, x2 double, y2 double")
    xy = np.concatenate([rng.uniform(-20, 60, (60, 2)), rng.uniform(-5000, 5000, (60, 2)), [[5100.0, 0.0]]])
    points = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(xy.tolist())], "id int, easting double, northing double")
    d = np.hypot(xy[:, None, 0] - at[None, :, 0], xy[:, None, 1] - at[None, :, 1])
    want = {i: int(row.argmin()) for i, row in enumerate(d) if row.min() <= 1000.0}
    assert 60 < len(want) < len(xy)
    assert {r.id: r.lane_id for r in nearest_line_join(points, lines, 1000.0).collect()} == want
    assert nearest_line_join(points, lines.limit(0), 1000.0).isEmpty()
