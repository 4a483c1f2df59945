"""Every value of the spatial views and of the reports by area against plain versions."""

import math
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spokes.operators.sequences import ranked
from spokes.operators.spatial import line_segments, project_points, segment_cells
from spokes.plans import runs, spatial_views, station_reports
from spokes.plans.segmentation import trips_without_outliers
from spokes.sources.tables import read_table
from support import assert_same_rows

BANDS = ("age_0_17", "age_18_29", "age_30_39", "age_40_49", "age_50_59", "age_60_69", "age_70_79", "age_80_up")


def _title(name):
    return name and "".join(w.capitalize() for w in re.split(r"([^A-Za-z0-9À-ɏ]+)", name))


def _side(a, b, p):
    return (b.x - a.x) * (p.y - a.y) - (b.y - a.y) * (p.x - a.x)


def _on_edge(a, b, p):
    return _side(a, b, p) == 0 and min(a.x, b.x) <= p.x <= max(a.x, b.x) and min(a.y, b.y) <= p.y <= max(a.y, b.y)


def _in_ring(ring, p):
    """1 inside, 0 on the ring, -1 outside."""
    edges = list(zip(ring, ring[1:]))
    if any(_on_edge(a, b, p) for a, b in edges):
        return 0
    crossed = sum((a.y > p.y) != (b.y > p.y) and (_side(a, b, p) > 0) == (b.y > a.y) for a, b in edges)
    return 1 if crossed % 2 else -1


def _contains(polygon, p):
    return any(_in_ring(part[0], p) == 1 and all(_in_ring(hole, p) == -1 for hole in part[1:]) for part in polygon)


def _meet(one, two):
    """Whether two polygons share a point."""
    edges = lambda polygon: [e for part in polygon for ring in part for e in zip(ring, ring[1:])]
    for a, b in edges(one):
        for c, d in edges(two):
            across = _side(a, b, c) * _side(a, b, d) < 0 and _side(c, d, a) * _side(c, d, b) < 0
            if across or _on_edge(a, b, c) or _on_edge(a, b, d) or _on_edge(c, d, a) or _on_edge(c, d, b):
                return True
    return any(_contains(two, part[0][0]) for part in one) or any(_contains(one, part[0][0]) for part in two)


def _percent(part, whole):
    return None if whole == 0 else f"{(200 * part + whole) // (2 * whole)}%"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def city(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    t = {n: read_table(spark, root, n).collect() for n in ("stations", "zip_areas", "community_areas", "population_counts", "income_indicators", "bike_lanes")}
    in_zip, in_community = defaultdict(list), defaultdict(list)
    for s in t["stations"]:
        if s.geom is not None:
            in_zip[s.id] = [z for z in t["zip_areas"] if _contains(z.geom, s.geom)]
            in_community[s.id] = [c.community for c in t["community_areas"] if _contains(c.geom, s.geom)]
    place = {r.id: (r.easting, r.northing) for r in project_points(read_table(spark, root, "stations")).collect() if r.easting is not None}
    segments = line_segments(read_table(spark, root, "bike_lanes")).collect()
    nearest = {}
    for i, (x, y) in place.items():
        for s in segments:
            dx, dy = s.x2 - s.x1, s.y2 - s.y1
            share = 0 if dx == dy == 0 else min(1, max(0, ((x - s.x1) * dx + (y - s.y1) * dy) / (dx * dx + dy * dy)))
            d = math.hypot(x - s.x1 - share * dx, y - s.y1 - share * dy)
            if d <= 1000:
                nearest[i] = min(nearest.get(i, d), d)
    bands = {i: next((f"within {e} meters" for e in (5, 25, 50, 100, 250) if d <= e), "further than 250 meters") for i, d in nearest.items()}
    trips = trips_without_outliers(spark, root).collect()
    return SimpleNamespace(root=root, in_zip=in_zip, in_community=in_community, place=place, segments=segments, bands=bands, trips=trips, **t)


def test_zip_demographics(spark, city):
    income = {r.community_area_name: r.per_capita_income for r in city.income_indicators}
    want = set()
    for z in city.zip_areas:
        for c in city.community_areas:
            name = _title(c.community)
            if name in income and _meet(z.geom, c.geom):
                for p in city.population_counts:
                    if p.zipcode == z.zip:
                        ages = [v for b in BANDS for v in (p[b], _percent(p[b], p.total))]
                        want.add((z.id, z.zip, p.year, income[name], name, *ages, p.female, p.male, p.total, str(z.geom), str(c.geom)))
    got = [(*r[:-2], str(r.zip_geom), str(r.boundary_geom)) for r in spatial_views.zip_demographics(spark, city.root).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_station_profile(spark, city):
    starts = {kind: Counter(t.start_station_id for t in city.trips if t.user_type == kind) for kind in ("Customer", "Subscriber")}
    listed = defaultdict(set)
    for r in station_reports.top_stations_by_user_type(spark, city.root).collect():
        listed[r["list"]].add(r.id)
    assert starts and all(len(ids) <= 50 for ids in listed.values())
    kind = lambda i: "top_50_customers" if i in listed["customers"] else "top_50_subscribers" if i in listed["subscribers"] else "not_top_50"
    want = {
        (s.id, s.name, s.latitude, s.longitude, s.docks, city.bands.get(s.id), kind(s.id), z.zip, _title(c), s.geom)
        for s in city.stations
        for z in city.in_zip[s.id]
        for c in city.in_community[s.id]
    }
    got = [tuple(r) for r in runs.station_profile(spark, city.root).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_station_pairs(spark, city):
    names = {s.id: s.name for s in city.stations}
    inside = defaultdict(list)
    for i, zips in city.in_zip.items():
        for z in zips:
            inside[z.id, z.zip].append(i)
    pairs = [
        (a, b, z, math.hypot(city.place[b][0] - city.place[a][0], city.place[b][1] - city.place[a][1]))
        for (_, z), ids in inside.items()
        for a in ids
        for b in ids
        if a != b
    ]
    by_zip, by_name = defaultdict(list), defaultdict(list)
    for a, _, z, d in pairs:
        by_zip[z].append(d)
        by_name[names[a]].append(d)
    got = {(r.station_1, r.station_2, r.zip): r for r in spatial_views.station_pair_distances(spark, city.root).collect()}
    assert pairs and len(got) == len(pairs)
    for a, b, z, d in pairs:
        r, all_ = got[a, b, z], by_zip[z]
        mean = sum(all_) / len(all_)
        assert (r.station_1_name, r.station_2_name) == (names[a], names[b])
        assert [r.distance_meters, r.avg_meters_per_zip, r.min_meters_per_zip, r.max_meters_per_zip] == pytest.approx([d, mean, min(all_), max(all_)])
        assert r.rank == 1 + sum(x < d - 1e-9 for x in by_name[names[a]])
        label = "Maximum" if d == max(all_) else "Minimum" if d == min(all_) else "Greater Than Average" if d >= mean else "Less Than Average"
        assert r.proximity_comparison_zip == label


def test_lanes_and_their_lengths(spark, city):
    want = [(_title(l.street), _title(l.displayrou), _title(l.f_street), _title(l.t_street), l.br_oneway, l.oneway_dir, str(l.geom)) for l in city.bike_lanes]
    got = [(*r[:-1], str(r.geom)) for r in spatial_views.clean_bike_lanes(spark, city.root).collect()]
    assert Counter(got) == Counter(want)
    length = Counter()
    for s in city.segments:
        length[s.lane_id] += math.hypot(s.x2 - s.x1, s.y2 - s.y1)
    routes = defaultdict(lambda: [0, 0.0])
    for l in city.bike_lanes:
        routes[_title(l.displayrou)][0] += 1
        routes[_title(l.displayrou)][1] += length[l.lane_id] / 1000
    assert_same_rows(spatial_views.lane_length_by_route_type(spark, city.root).collect(), [(k, *v) for k, v in routes.items()])


def test_trips_by_area(spark, city):
    income = {r.community_area_name: r.per_capita_income for r in city.income_indicators}
    zips, areas, kinds, bands = Counter(), Counter(), defaultdict(Counter), Counter()
    known = {s.id for s in city.stations}
    for t in city.trips:
        year = t.start_time.year
        for z in {z.zip for z in city.in_zip.get(t.start_station_id, ())}:
            zips[z, year] += 1
        for c in city.in_community.get(t.start_station_id, ()):
            areas[c] += 1
            kinds[_title(c), year][t.user_type] += 1
        if t.start_station_id in known:
            bands[city.bands.get(t.start_station_id), t.user_type] += 1
    census = defaultdict(set)
    for p in city.population_counts:
        census[p.zipcode, p.year].add(tuple(p))
    total = city.population_counts[0].__fields__.index("total")
    people = {k: next(iter(v))[total] for k, v in census.items() if len(v) == 1}
    run = lambda report: report(spark, city.root).collect()
    assert zips and areas and bands
    assert_same_rows(run(station_reports.trips_by_zip_year), [(*k, n) for k, n in zips.items()])
    per_head = [(*k, n, people[k], 1000 * n / people[k] if people[k] else None) for k, n in zips.items() if k in people]
    assert_same_rows(run(station_reports.trips_per_capita_by_zip), per_head)
    inside = Counter(c for found in city.in_community.values() for c in found)
    rows = [(_title(c.community), income.get(_title(c.community)), inside[c.community], areas[c.community]) for c in city.community_areas]
    assert_same_rows(run(station_reports.ridership_vs_income_by_community), rows)
    shares = []
    for k, n in kinds.items():
        both = n["Customer"] + n["Subscriber"]
        shares.append((*k, n.total(), n["Customer"], n["Subscriber"], 100 * n["Customer"] / both if both else None))
    assert_same_rows(run(station_reports.customer_share_by_community), shares)
    assert_same_rows(run(station_reports.trips_by_lane_band), [(*k, n) for k, n in bands.items()])


def test_long_segments_fill_cells_in_proportion_to_their_length(spark):
    lines = [(1, 0.0, 0.0, 14_000.0, 14_000.0), (2, 30.0, 5.0, 30.0, 20_005.0), (3, 10.0, 10.0, 10.0, 10.0), (4, 9_000.0, 700.0, -9_000.0, 0.0)]
    segments = spark.createDataFrame(lines, "lane_id long, x1 double, y1 double, x2 double, y2 double")
    cells = defaultdict(set)
    for r in segment_cells(segments, 100.0, 100.0).collect():
        cells[r.lane_id].add((r.cx, r.cy))
    for lane, x1, y1, x2, y2 in lines:
        long = math.hypot(x2 - x1, y2 - y1)
        assert len(cells[lane]) <= 8 * (long / 100 + 3)
        for step in range(200):
            x, y = x1 + (x2 - x1) * step / 199, y1 + (y2 - y1) * step / 199
            for turn in range(16):
                p = x + 99.999 * math.cos(turn * math.pi / 8), y + 99.999 * math.sin(turn * math.pi / 8)
                assert (math.floor(p[0] / 100), math.floor(p[1] / 100)) in cells[lane]


def test_ranks_in_chunks_equal_plain_ranks(spark):
    rows = [("hot", float(i % 37)) for i in range(400)] + [("cold", 3.0), ("cold", 99.0), (None, 2.0), (None, 2.0), (None, 50.0)]
    table = spark.createDataFrame(rows, "name string, far double")
    got = [(r.name, r.far, r["rank"]) for r in ranked(table, "name", "far", F.floor(F.col("far") / 5)).collect()]
    assert Counter(got) == Counter((n, v, 1 + sum(m == n and w < v for m, w in rows)) for n, v in rows)
