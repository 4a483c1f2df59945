import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokes.operators.graph import connected_components, pagerank
from spokes.operators.sequences import sessions
from spokes.plans.bike_usage import rebalancing_moves, usage_sessions
from spokes.plans.network import trip_edges
from spokes.plans.segmentation import merged_trips
from spokes.workspace import cut_lineage


def brute_sessions(rows, gap):
    out = []
    by_bike = defaultdict(list)
    for r in rows:
        by_bike[r.bike_id].append(r)
    for bike, rs in by_bike.items():
        rs.sort(key=lambda r: (r.start_time, r.end_time))
        cur = None
        for r in rs:
            if cur is None or r.start_time > cur[2] + gap:
                if cur:
                    out.append(tuple(cur))
                cur = [bike, r.start_time, r.end_time, 1]
            else:
                cur[2] = max(cur[2], r.end_time)
                cur[3] += 1
        out.append(tuple(cur))
    return sorted(out)


def test_sessions_match_a_sequential_scan(spark, sf001):
    merged = merged_trips(spark, sf001)
    rides = merged.where(F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time")))
    got = sorted(tuple(r) for r in usage_sessions(merged).collect())
    assert got == brute_sessions(rides.collect(), dt.timedelta(minutes=30))


def test_sessions_cross_day_boundaries(spark):
    d = dt.datetime
    # One long ride keeps the session open into the next days; a late start opens a new one.
    rows = [
        (1, d(2019, 1, 1, 23, 0), d(2019, 1, 3, 10, 0)),
        (1, d(2019, 1, 2, 8, 0), d(2019, 1, 2, 8, 10)),
        (1, d(2019, 1, 3, 10, 20), d(2019, 1, 3, 10, 40)),
        (1, d(2019, 1, 3, 11, 30), d(2019, 1, 3, 11, 40)),
        (2, d(2019, 1, 1, 0, 0), d(2019, 1, 1, 0, 5)),
    ]
    df = spark.createDataFrame(rows, "bike_id long, start_time timestamp_ntz, end_time timestamp_ntz")
    got = sorted(tuple(r) for r in sessions(df).select("bike_id", "session_start", "session_end", "trips").collect())
    assert got == [
        (1, d(2019, 1, 1, 23, 0), d(2019, 1, 3, 10, 40), 3),
        (1, d(2019, 1, 3, 11, 30), d(2019, 1, 3, 11, 40), 1),
        (2, d(2019, 1, 1, 0, 0), d(2019, 1, 1, 0, 5), 1),
    ]


def test_rebalancing_matches_previous_row(spark, sf001):
    merged = merged_trips(spark, sf001)
    pdf = (
        merged.where(F.col("end_time").isNotNull())
        .select("bike_id", "start_time", "end_time", "trip_id", "start_station_id", "end_station_id")
        .distinct()
        .toPandas()
    )
    pdf = pdf.sort_values(["bike_id", "start_time", "end_time", "trip_id", "start_station_id", "end_station_id"], na_position="first")
    prev = pdf.groupby("bike_id").shift(1)
    moved = pdf[prev["end_station_id"].notna() & pdf["start_station_id"].notna() & (prev["end_station_id"] != pdf["start_station_id"])]
    want = sorted(zip(moved.bike_id, prev.loc[moved.index, "trip_id"].astype(int), moved.trip_id))
    got = sorted((r.bike_id, r.prev_trip_id, r.trip_id) for r in rebalancing_moves(merged).collect())
    assert got == want


def test_components_match_union_find(spark, sf001):
    edges = trip_edges(merged_trips(spark, sf001))
    nodes = edges.select(F.col("a").alias("id")).union(edges.select(F.col("b").alias("id"))).distinct()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in edges.collect():
        ra, rb = find(r.a), find(r.b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for r in nodes.collect():
        members[find(r.id)].append(r.id)
    want = {m: min(ms) for ms in members.values() for m in ms}
    got = {r.id: r.component_id for r in connected_components(nodes, edges).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101)], "a long, b long")
    nodes = spark.createDataFrame([(i,) for i in range(0, 61)] + [(100,), (101,), (200,)], "id long")
    got = {r.id: r.component_id for r in connected_components(nodes, edges).collect()}
    assert all(got[i] == 0 for i in range(61)) and got[101] == 100 and got[200] == 200


def test_pagerank_matches_power_iteration(spark, sf001):
    edges = trip_edges(merged_trips(spark, sf001))
    rows = edges.collect()
    ids = sorted({r.a for r in rows} | {r.b for r in rows})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for r in rows:
        w[ix[r.a], ix[r.b]] += r.w
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (contrib + dangling / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    got = {x.id: x.pagerank for x in pagerank(edges).collect()}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v in ids:
        assert got[v] == pytest.approx(r[ix[v]], abs=1e-9)


def test_pagerank_derives_its_edges_once(spark):
    derived = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(i):
        derived.add(1)
        return i % 20

    edges = spark.range(100).select(counted("id").alias("a"), (F.col("id") % 7).alias("b"), F.lit(1).alias("w"))
    assert pagerank(edges).count() == 20
    assert derived.value == 100


def test_components_keep_stations_seen_only_on_half_known_trips(spark):
    from spokes.plans.network import station_components

    # Made-up trips: station 9 appears only as a start whose end is missing, station 8
    # only as an end whose start is missing.
    trips = spark.createDataFrame(
        [(1, 2), (2, 3), (9, None), (None, 8), (4, 4)], "start_station_id bigint, end_station_id bigint"
    )
    stations = spark.createDataFrame([(1,), (5,)], "id bigint")
    got = {r.station_id: r.component_id for r in station_components(trips, stations).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 8: 8, 9: 9}


def test_estimated_sizes_stay_true_over_the_rounds_of_an_iteration(spark):
    ranks = spark.range(50).select("id", F.col("id").alias("r"))
    for _ in range(5):
        ranks = cut_lineage(ranks.join(ranks.select("id", F.col("r").alias("other")), "id").select("id", "r"))
    assert ranks.count() == 50
    assert ranks._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000
