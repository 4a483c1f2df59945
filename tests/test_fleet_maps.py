"""Running counts against plain loops, and map layers read back from their text."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from spokes.plans import fleet, maps, runs, spatial_views
from spokes.sources.geojson import features
from support import assert_same_rows, duck

REPORTS = [(fleet.peak_concurrent_rides, fleet.RIDES_UNDER_WAY_SQL), (fleet.station_stock_needs, fleet.STOCK_NEEDS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_fleet_reports_match_their_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root).collect(), duck(root).execute(sql).fetchall())


def _trips():
    """Rides of up to several days, many at the same second, some touching midnight."""
    rng = random.Random(8)
    begin = dt.datetime(2018, 2, 26)
    rides = []
    for _ in range(300):
        start = begin + dt.timedelta(hours=6 * rng.randrange(40))
        hours = rng.choice([0, -6, 6, 6, 12, 24, 90, None])
        rides.append((start, None if hours is None else start + dt.timedelta(hours=hours), rng.choice([1, 1, 1, 2, None]), rng.choice([1, 2, 3, None])))
    # A ride long after the others, through days without any event.
    rides.append((dt.datetime(2018, 5, 1, 12), dt.datetime(2018, 5, 5), 1, 1))
    return rides


def test_running_counts_equal_plain_loops(spark):
    rides = _trips()
    clean = spark.createDataFrame(rides, "start_time timestamp_ntz, end_time timestamp_ntz, start_station_id long, end_station_id long")
    peaks, moment = {}, dt.datetime(2018, 2, 26)
    while moment < dt.datetime(2018, 5, 7):
        n = sum(1 for s, e, *_ in rides if e is not None and s <= moment < e)
        if n > peaks.get(moment.date(), (0,))[0]:
            peaks[moment.date()] = (n, moment)
        moment += dt.timedelta(hours=6)
    got = {r.ride_date: (r.peak_rides, r.peak_start) for r in fleet.rides_under_way(clean).collect()}
    assert got == peaks

    events = defaultdict(Counter)
    for s, e, a, b in rides:
        if a is not None:
            events[a, s.date()][s] -= 1
        if b is not None and e is not None:
            events[b, e.date()][e] += 1
    want = []
    docks = {1: 9, 2: None}
    for (station, day), changes in events.items():
        balance, low, high = 0, 0, 0
        for at in sorted(changes):
            balance += changes[at]
            low, high = min(low, balance), max(high, balance)
        room = docks.get(station)
        want.append((station, day, -low, high, room, None if room is None else high - low <= room))
    stations = spark.createDataFrame(list(docks.items()), "id long, docks int")
    assert_same_rows(fleet.stock_needs(clean, stations).collect(), want)


def test_map_layers_hold_the_rows_of_the_views(spark, data_root):
    root = f"{data_root}/odd"
    got = defaultdict(Counter)
    for r in maps.map_layers_geojson(spark, root).collect():
        feature = json.loads(r.feature)
        assert set(feature) == {"type", "geometry", "properties"} and feature["type"] == "Feature"
        got[r.layer][json.dumps([feature["geometry"], feature["properties"]], sort_keys=True)] += 1
    point = lambda p: [p.x, p.y]
    nested = lambda g, depth: point(g) if depth == 0 else [nested(x, depth - 1) for x in g]
    views = {
        "demographics": (spatial_views.zip_demographics, "zip_geom", "MultiPolygon", 3),
        "stations": (runs.station_profile, "station_geom", "Point", 0),
        "bike_lanes": (spatial_views.clean_bike_lanes, "geom", "MultiLineString", 2),
    }
    for layer, (view, geom, kind, depth) in views.items():
        want = Counter()
        for r in view(spark, root).collect():
            row = {k: v for k, v in zip(r.__fields__, r) if k not in (geom, "boundary_geom")}
            shape = None if r[geom] is None else {"type": kind, "coordinates": nested(r[geom], depth)}
            want[json.dumps([shape, row], sort_keys=True)] += 1
        assert want and got[layer] == want


def test_features_escape_text_and_keep_every_digit(spark):
    lanes = spark.createDataFrame(
        [('O\'Hare "Séc\\tion"\n', None, 0.1 + 0.2, [[(1 / 3, 1e-300), (-87.65432109876543, 41.0)]]), (None, 7, None, None)],
        "street string, n long, share double, geom array<array<struct<x:double,y:double>>>",
    )
    a, b = (json.loads(r.feature) for r in features(lanes, "geom", "MultiLineString").collect())
    assert a["properties"] == {"street": 'O\'Hare "Séc\\tion"\n', "n": None, "share": 0.1 + 0.2}
    assert a["geometry"]["coordinates"] == [[[1 / 3, 1e-300], [-87.65432109876543, 41.0]]]
    assert b == {"type": "Feature", "geometry": None, "properties": {"street": None, "n": 7, "share": None}}
