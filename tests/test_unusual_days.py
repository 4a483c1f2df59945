import datetime as dt

from spokes.plans.unusual_days import daily_departures


def test_days_without_departures_are_filled_in_without_adding_up_every_day(spark):
    starts = [(1, "2018-01-01"), (1, "2018-01-01"), (1, "2018-01-04"), (2, "2018-02-28"), (2, "2018-03-01"), (None, "2018-01-02")]
    trips = spark.createDataFrame(starts, "start_station_id long, day string").selectExpr(
        "start_station_id", "cast(concat(day, ' 08:30:00') as timestamp_ntz) as start_time"
    )
    days = daily_departures(trips)
    # Only trips are counted, by a partial and a final step.
    assert days._jdf.queryExecution().executedPlan().toString().count("HashAggregate(") == 2
    got = {(r.station_id, r.trip_date, r.departures) for r in days.collect()}
    first = [(1, dt.date(2018, 1, d), n) for d, n in ((1, 2), (2, 0), (3, 0), (4, 1))]
    assert got == {*first, (2, dt.date(2018, 2, 28), 1), (2, dt.date(2018, 3, 1), 1)}
