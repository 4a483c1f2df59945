"""The approximate reports stay within their stated error bounds of the exact values."""

import math

import pytest

from spokes.plans import trip_reports as tr
from spokes.plans.segmentation import MERGED_TRIPS_SQL, RIDE_SECONDS_SQL
from support import duck


def _at(sorted_values, p):
    p = min(max(p, 0.0), 1.0)
    pos = p * (len(sorted_values) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(sorted_values) - 1)
    return sorted_values[lo] + (sorted_values[hi] - sorted_values[lo]) * (pos - lo)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quartiles_are_within_one_percent_of_rank(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact = duck(root).execute(
        f"""WITH d AS (SELECT CAST(year(start_time) AS INTEGER) AS y, {RIDE_SECONDS_SQL} AS d FROM ({MERGED_TRIPS_SQL}))
            SELECT y, list(d ORDER BY d) FROM d WHERE d IS NOT NULL GROUP BY y"""
    ).fetchall()
    got = {r.year: r for r in tr.approx_duration_quantiles(spark, root).collect()}
    assert set(got) == {y for y, _ in exact}
    for y, values in exact:
        r = got[y]
        for v, p in zip((r.q1, r.q2, r.q3), (0.25, 0.5, 0.75)):
            assert _at(values, p - 0.01) - 1e-9 <= v <= _at(values, p + 0.01) + 1e-9
        assert r.upper_bound == pytest.approx(r.q3 + 1.5 * (r.q3 - r.q1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_bike_estimates_are_within_five_percent(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact = {
        (s, y): n
        for s, y, n in duck(root).execute(
            f"""SELECT start_station_id, CAST(year(start_time) AS INTEGER), count(DISTINCT bike_id)
                FROM ({MERGED_TRIPS_SQL}) WHERE start_station_id IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    }
    got = {(r.start_station_id, r.year): r.distinct_bikes for r in tr.approx_distinct_bikes_per_station(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_start_stations_meet_the_thresholds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    counts = dict(
        duck(root).execute(
            f"SELECT start_station_id, count(*) FROM ({MERGED_TRIPS_SQL}) WHERE start_station_id IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    n = sum(counts.values())
    got = {r.start_station_id: r.est_trips for r in tr.approx_top_start_stations(spark, root).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert not {s for s in got if counts[s] < 0.009 * n}
    assert all(abs(got[s] - counts[s]) <= 0.001 * n for s in got)
