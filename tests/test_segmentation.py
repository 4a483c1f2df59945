import datetime as dt

import pytest
from spokes.plans import segmentation as seg
from spokes.sources.tables import STACKED_TRIP_SCHEMA, read_trips
from support import assert_same_rows, duck

D = dt.datetime


def trip(tid, start, seconds, source_year=None, user_type="Subscriber", gender="Male", birthyear=1980, station=1):
    end = None if seconds is None else start + dt.timedelta(seconds=seconds)
    return (tid, start, end, 7, station, 2, user_type, gender, birthyear, source_year or start.year)


def frame(spark, rows):
    return spark.createDataFrame(rows, STACKED_TRIP_SCHEMA)


def test_merge_keeps_distinct_rows_only(spark):
    t0 = D(2018, 5, 1, 8)
    rows = [trip(1, t0, 600, 2018), trip(1, t0, 600, 2019), trip(2, t0, 600), trip(2, t0, 900)]
    # A NULL in the same column of two copies still makes them equal.
    rows += [trip(3, t0, 60, gender=None), trip(3, t0, 60, 2019, gender=None)]
    assert seg.merge_trips(frame(spark, rows)).count() == 4


def test_fences_interpolate_like_percentile_cont(spark):
    t0 = D(2018, 6, 1, 9)
    rows = [trip(i, t0 + dt.timedelta(minutes=i), s) for i, s in enumerate([60, 120, 180, 240, 300, 6000, None])]
    f = seg.duration_fences(seg.merge_trips(frame(spark, rows))).first()
    assert (f.q1, f.q2, f.q3, f.iqr, f.upper_bound) == (135.0, 210.0, 285.0, 150.0, 510.0)


def test_outliers_use_the_fence_of_the_table_year(spark):
    base = D(2018, 6, 1, 9)
    body = [trip(100 + i, base + dt.timedelta(minutes=i), s) for i, s in enumerate([60, 120, 180, 240, 300, 6000])]
    fences = seg.duration_fences(seg.merge_trips(frame(spark, body)))
    probes = [
        trip(1, base, -5),
        trip(2, base, 0),
        trip(3, base, 510),
        trip(4, base, 511),
        trip(5, base, None),
        # A 2018 start stored in the 2019 table meets the 2019 fence; there is none here.
        trip(6, base, 60, source_year=2019),
    ]
    kept = {r.trip_id for r in seg.drop_outliers(frame(spark, probes), fences).collect()}
    assert kept == {1, 2, 3}


def test_long_ride_counters(spark):
    t0 = D(2018, 1, 10, 8)
    rows = [trip(1, t0, 26 * 3600), trip(2, D(2018, 3, 1), None), trip(3, t0, 7 * 3600)]
    rows.append((4, D(2018, 1, 1), D(2019, 1, 1), 7, 1, 2, "Customer", "Male", 1980, 2018))
    merged = seg.merge_trips(frame(spark, rows))
    fields = seg.long_ride_field_counts(merged).first()
    assert (fields.above_6_hours, fields.above_1_day, fields.above_1_month) == (1, 1, 0)
    elapsed = seg.long_ride_elapsed_counts(merged).first()
    assert (elapsed.above_6_hours, elapsed.above_1_day, elapsed.above_6_months) == (3, 2, 1)
    empty = seg.long_ride_field_counts(merged.limit(0)).first()
    assert all(v is None for v in empty)


def test_user_type_share_labels(spark):
    t0 = D(2019, 4, 1, 8)
    rows = [
        trip(1, t0, 60, user_type="Customer"),
        trip(2, t0, 60, user_type="Subscriber"),
        trip(3, t0, 61, user_type="Subscriber"),
        trip(4, t0, 60, user_type="Dependent"),
        trip(5, t0, 60, user_type=None),
    ]
    got = {r.user_type: r.share_of_users for r in seg.user_type_shares(frame(spark, rows)).collect()}
    assert got == {"Customer": "33.00%", "Subscriber": "67.00%"}


def test_rider_age_rounding(spark):
    t0 = D(2019, 4, 1, 8)
    rows = [trip(1, t0, 60, birthyear=1988), trip(2, t0, 60, birthyear=1989)]
    r = seg.rider_age_means(frame(spark, rows)).first()
    assert (r.avg_birthyear, r.age) == (1989, 30)


def test_top_stations_break_ties_by_id(spark):
    t0 = D(2017, 7, 1, 8)
    rows = [trip(i, t0, 60, station=100 - i) for i in range(11)]
    stations = spark.createDataFrame([(100 - i, f"S{i}") for i in range(11)], "id long, name string")
    got = seg.busiest_start_stations(frame(spark, rows), stations).collect()
    assert sorted(r.id for r in got) == list(range(90, 100))


def test_null_profile_of_no_rows(spark):
    r = seg.null_profile(frame(spark, []), "birthyear").first()
    assert tuple(r) == (0, 0, None, None)


def test_gender_breakdown_rows(spark):
    t0 = D(2017, 7, 1, 8)
    rows = [trip(i, t0, 60 + i, gender="Male") for i in range(3)] + [trip(9, t0, 60, gender="Female"), trip(10, t0, 60, gender=None)]
    got = sorted(tuple(r) for r in seg.gender_shares(seg.merge_trips(frame(spark, rows))).collect())
    assert got == [(0, 1, 0.0, 25.0), (3, 0, 75.0, 0.0)]


ORACLES = [
    ("trips_all_years", seg.MERGED_TRIPS_SQL),
    ("ride_duration_iqr", seg.DURATION_FENCES_SQL),
    ("trips_without_outliers", seg.CLEANED_TRIPS_SQL),
    ("trips_by_gender", seg.TRIPS_BY_GENDER_SQL),
    ("weekday_hourly_trips", seg.WEEKDAY_HOURLY_TRIPS_SQL),
    ("weekend_hourly_trips", seg.WEEKEND_HOURLY_TRIPS_SQL),
    ("long_ride_counts", seg.LONG_RIDE_FIELD_COUNTS_SQL),
    ("long_ride_counts_elapsed", seg.LONG_RIDE_ELAPSED_COUNTS_SQL),
    ("user_type_share", seg.USER_TYPE_SHARES_SQL),
    ("rider_age_trend", seg.RIDER_AGE_MEANS_SQL),
    ("seasonal_trips", seg.TRIPS_PER_SEASON_SQL),
    ("top_stations_by_year", seg.BUSIEST_START_STATIONS_SQL),
    ("birthyear_null_profile", seg.BIRTHYEAR_NULL_PROFILE_SQL),
    ("gender_null_profile", seg.GENDER_NULL_PROFILE_SQL),
    ("gender_breakdown", seg.GENDER_SHARES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_reports_match_reference_sql(spark, data_root, folder, name, sql):
    root = f"{data_root}/{folder}"
    mine = getattr(seg, name)(spark, root).collect()
    theirs = duck(root).execute(sql).fetchall()
    assert_same_rows(mine, theirs)


def test_report_order(spark, sf001):
    rows = seg.trips_by_gender(spark, sf001).collect()
    keys = [(r.year, -r.total_trips) for r in rows]
    assert keys == sorted(keys)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = seg.count_by_gender(read_trips(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "gender" in schema and "bike_id" not in schema and "birthyear" not in schema


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_checkpointed_cleaning_equals_the_plain_plan(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    plain = seg.clean_trips(read_trips(spark, root)).collect()
    assert_same_rows(seg.cleaned_trips(spark, root).collect(), plain)


def test_any_number_of_yearly_tables(spark):
    from spokes.plans.quality import repeated_trip_ids

    years = list(range(1950, 2020))
    rows = [trip(y, D(y, 5, 1, 8), 60) for y in years] + [trip(1, D(2019, 5, 1, 8), 9000), trip(1950, D(1950, 5, 1, 8), 60, 2019)]
    merged = seg.merge_with_lengths(frame(spark, rows), years)
    kept = seg.keep_within_fences(merged, years, dict.fromkeys(years[1:], 100.0))
    assert {r.trip_id for r in kept.collect()} == set(years)
    repeated = repeated_trip_ids(frame(spark, rows)).collect()
    assert [(r.trip_id, r.source_years) for r in repeated] == [(1950, [1950, 2019])]


def test_duplicate_report_matches_pandas(spark, data_root):
    from spokes.plans.quality import repeated_trip_ids

    root = f"{data_root}/odd"
    pdf = spark.read.parquet(f"{root}/trips.parquet").toPandas()
    cols = [c for c in pdf.columns if c != "source_year"]
    want = []
    for tid, g in pdf.groupby("trip_id"):
        if len(g) >= 2:
            distinct = len(g[cols].astype(str).drop_duplicates())
            want.append((tid, len(g), distinct, sorted(set(int(y) for y in g.source_year)), distinct > 1))
    got = [(r.trip_id, r.stored_rows, r.distinct_rows, r.source_years, r.conflicting) for r in repeated_trip_ids(read_trips(spark, root)).collect()]
    assert sorted(got) == sorted(want)


def test_equal_trips_are_looked_for_only_after_they_were_dealt(spark, sf0001):
    trips = read_trips(spark, sf0001)
    plan = seg.merge_with_lengths(trips, [2018])._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange") :]


def test_cleaned_trips_carry_their_lengths_when_asked(spark, sf0001):
    trips = seg.cleaned_trips(spark, sf0001, lengths=True)
    assert trips.columns == [*seg.TRIP_COLUMNS, "ride_seconds"]
    assert trips.where("ride_seconds is null").isEmpty() and not trips.isEmpty()
