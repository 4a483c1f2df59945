import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.functions.temporal import (
    age_fields,
    age_seconds,
    day_type,
    padded_hour,
    season_of,
    with_ride_age,
)
from support import duck

SCHEMA = T.StructType(
    [T.StructField("start_time", T.TimestampNTZType()), T.StructField("end_time", T.TimestampNTZType())]
)


def ages(spark, pairs):
    df = spark.createDataFrame(pairs, SCHEMA)
    return with_ride_age(df).select(age_fields().alias("a"), age_seconds().alias("s")).collect()


def test_month_borrow_uses_start_month(spark):
    rows = ages(
        spark,
        [
            (dt.datetime(2004, 4, 30), dt.datetime(2004, 6, 1)),
            (dt.datetime(2019, 1, 31), dt.datetime(2019, 2, 28)),
        ],
    )
    first, second = rows
    assert (first.a.years, first.a.months, first.a.days) == (0, 1, 1)
    assert first.s == (30 + 1) * 86400
    assert (second.a.months, second.a.days) == (0, 28)


def test_time_borrow_and_negative_and_null(spark):
    rows = ages(
        spark,
        [
            (dt.datetime(2019, 3, 1, 23, 0, 0), dt.datetime(2019, 3, 2, 1, 30, 5)),
            (dt.datetime(2019, 3, 2, 1, 30, 5), dt.datetime(2019, 3, 1, 23, 0, 0)),
            (dt.datetime(2019, 3, 2), None),
            (dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 1)),
        ],
    )
    fwd, back, missing, year = rows
    assert (fwd.a.days, fwd.a.hours, fwd.a.minutes, fwd.a.seconds) == (0, 2, 30, 5)
    assert (back.a.hours, back.a.minutes, back.a.seconds) == (-2, -30, -5)
    assert back.s == -fwd.s
    assert missing.a is None and missing.s is None
    assert (year.a.years, year.a.months, year.a.days, year.a.hours) == (1, 0, 0, 0)


def test_ride_seconds_match_duckdb_age(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet").select("trip_id", "start_time", "end_time")
    mine = with_ride_age(trips).select("trip_id", "start_time", "end_time", age_seconds().alias("d")).collect()
    con = duck(sf001)
    theirs = con.execute(
        """SELECT trip_id, start_time, end_time,
                  CASE WHEN end_time >= start_time THEN epoch(age(end_time, start_time))
                       ELSE -epoch(age(start_time, end_time)) END
           FROM trips"""
    ).fetchall()
    want = {(r[0], r[1], r[2]): r[3] for r in theirs}
    bad = [(r.trip_id, r.d, want[(r.trip_id, r.start_time, r.end_time)]) for r in mine
           if r.d != (None if want[(r.trip_id, r.start_time, r.end_time)] is None else int(want[(r.trip_id, r.start_time, r.end_time)]))]
    assert not bad[:5]


@pytest.mark.parametrize(
    "day,season",
    [
        ((3, 19), "Winter"),
        ((3, 20), "Spring"),
        ((6, 21), "Spring"),
        ((6, 22), "Summer"),
        ((9, 22), "Summer"),
        ((9, 23), "Fall"),
        ((12, 21), "Fall"),
        ((12, 22), "Winter"),
    ],
)
def test_season_boundaries(spark, day, season):
    df = spark.createDataFrame([(dt.datetime(2018, day[0], day[1], 12),)], "ts timestamp_ntz")
    assert df.select(season_of("ts")).first()[0] == season


def test_day_type_and_padded_hour(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 3, 1, 23, 59),), (dt.datetime(2019, 3, 2, 7, 0),)], "ts timestamp_ntz"
    )
    rows = df.select(day_type("ts"), padded_hour("ts"), F.hour("ts")).collect()
    assert [tuple(r) for r in rows] == [("weekday", "23", 23), ("weekend", "07", 7)]
