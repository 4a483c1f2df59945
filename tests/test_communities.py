"""Overlap areas, shared-out residents and their correlations against plain versions."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokes.operators.overlay import overlap_areas
from spokes.operators.spatial import project_points
from spokes.plans import communities
from spokes.plans.segmentation import trips_without_outliers
from spokes.sources.tables import read_table

GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"


def _area(ring):
    x0, y0 = ring[0]
    return sum((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in zip(ring, ring[1:])) / 2


def _clip(ring, convex):
    """The part of a closed ring inside a convex anticlockwise ring (Sutherland and Hodgman)."""
    points = ring[:-1]
    for a, b in zip(convex, convex[1:]):
        side = lambda p: (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
        kept = []
        for p, q in zip(points, points[1:] + points[:1]):
            sp, sq = side(p), side(q)
            if sp >= 0:
                kept.append(p)
            if sp * sq < 0:
                t = sp / (sp - sq)
                kept.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
        points = kept
        if not points:
            return [(0, 0), (0, 0)]
    return points + points[:1]


def _shared(polygon, convex):
    """Shells less holes, after each ring has been clipped on its own."""
    areas = [[abs(_area(_clip(ring, convex))) for ring in part] for part in polygon]
    return sum(part[0] - sum(part[1:]) for part in areas)


def _title(name):
    return "".join(word.capitalize() for word in re.split(r"(\W)", name))


def _starts(spark, root):
    """Cleaned starts by station and year."""
    return Counter((r.start_station_id, r.start_time.year) for r in trips_without_outliers(spark, root).collect())


def _star(rng, cx, cy, size, n=9):
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    ring = [(cx + size * rng.uniform(0.4, 1) * math.cos(t), cy + size * rng.uniform(0.4, 1) * math.sin(t)) for t in turns]
    return ring + ring[:1]


def _rows(polygons):
    return [(i, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in p]) for i, p in enumerate(polygons)]


def test_overlap_areas_equal_plain_clipping(spark):
    rng = random.Random(4)
    square = lambda x, y, s: [(x, y), (x + s, y), (x + s, y + s), (x, y + s), (x, y)]
    left = []
    for _ in range(12):
        x, y = rng.uniform(-87.9, -87.7), rng.uniform(41.7, 41.9)
        # A shell with a hole, running either way, and a second part apart from it.
        shell, hole = square(x - 0.02, y - 0.02, 0.04), _star(rng, x, y, 0.015)
        left.append([[shell[:: rng.choice([1, -1])], hole[:: rng.choice([1, -1])]], [_star(rng, x + 0.1, y, 0.03)]])
    right = []
    for _ in range(12):
        x, y = rng.uniform(-87.9, -87.7), rng.uniform(41.7, 41.9)
        turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(7))
        ring = [(x + 0.05 * math.cos(t), y + 0.05 * math.sin(t)) for t in turns]
        right.append([[ring + ring[:1]]])
    a = spark.createDataFrame(_rows(left), f"l long, geom {GEOMETRY}")
    b = spark.createDataFrame(_rows(right), f"r long, geom {GEOMETRY}")
    want = {(i, j): _shared(p, q[0][0]) for i, p in enumerate(left) for j, q in enumerate(right)}
    want = {k: v for k, v in want.items() if v > 1e-14}
    got = {(r.l, r.r): r.area for r in overlap_areas(a, b, ["l"], ["r"]).collect()}
    assert len(want) > 20 and set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-15)
    back = {(r.l, r.r): r.area for r in overlap_areas(b, a, ["r"], ["l"], cell=0.003).collect()}
    assert back == pytest.approx(got, rel=1e-9)


def test_touching_polygons_share_no_ground(spark):
    square = lambda x, y: [[[(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]]]
    slanted = [[[(0.1, 0.2), (1.3, 0.7), (0.4, 0.9), (0.1, 0.2)]]]
    beside = [[[(0.1, 0.2), (1.3, 0.7), (1.4, 0.1), (0.1, 0.2)]]]
    a = spark.createDataFrame(_rows([square(0, 0), slanted]), f"l long, geom {GEOMETRY}")
    b = spark.createDataFrame(_rows([square(1, 0), square(1, 1), beside, square(0, 0)]), f"r long, geom {GEOMETRY}")
    got = {(r.l, r.r) for r in overlap_areas(a, b, ["l"], ["r"], cell=0.25).collect()}
    assert got == {(0, 2), (0, 3), (1, 0), (1, 3)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_residents_equal_a_plain_share_out_and_add_up(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    zips, areas, census = (read_table(spark, root, t).collect() for t in ("zip_areas", "community_areas", "population_counts"))
    plain = lambda geom: [[[(p.x, p.y) for p in ring] for ring in part] for part in geom]
    whole, shared = defaultdict(float), defaultdict(float)
    for z in zips:
        whole[z.zip] += sum(abs(_area(part[0])) - sum(abs(_area(h)) for h in part[1:]) for part in plain(z.geom))
        for c in areas:
            ring = plain(c.geom)[0][0]
            shared[z.zip, c.community] += _shared(plain(z.geom), ring if _area(ring) > 0 else ring[::-1])
    rows = defaultdict(set)
    for r in census:
        rows[r.zipcode, r.year].add(tuple(r))
    figures = {k: dict(zip(census[0].__fields__, next(iter(v)))) for k, v in rows.items() if len(v) == 1}
    want = {}
    for c in areas:
        name = _title(c.community)
        for year in {r.year for r in census}:
            want[name, year] = [
                sum(f[x] * shared[z, c.community] / whole[z] for (z, y), f in figures.items() if y == year and z in whole)
                for x in communities.FIGURES
            ]
    got = {(r.community, r.year): list(r)[2:] for r in communities.community_population_by_area(spark, root).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_correlation_is_null_without_spread_or_partners(spark):
    figures = lambda total, young: [young] + [0.0] * 7 + [0.0, 0.0, total]
    columns = ", ".join(f"{c} double" for c in communities.FIGURES)
    residents = spark.createDataFrame(
        [("A", 2018, *figures(100.0, 10.0)), ("B", 2018, *figures(50.0, 10.0)), ("C", 2018, *figures(0.0, 0.0))],
        f"community string, year int, {columns}",
    )
    trips = spark.createDataFrame([("A", 2018, 5)], "community string, year int, trips long")
    income = spark.createDataFrame([("A", 9), ("C", 7), ("City", 8)], "community_area_name string, per_capita_income long")
    years = spark.createDataFrame([(2018,), (2019,)], "year int")
    got = {r.factor: (r.communities, r.correlation) for r in communities.factor_correlations(residents, trips, years, income).collect()}
    assert len(got) == 9
    assert got["age_0_17"] == (2, pytest.approx(-1.0))
    assert got["age_18_29"] == (2, None)
    assert got["per_capita_income"] == (1, None)
