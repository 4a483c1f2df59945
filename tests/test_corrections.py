"""Corrected yearly tables in a merged trip table, on trips made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from spokes.sources import corrections
from spokes.sources.tables import STACKED_TRIP_SCHEMA, TRIP_COLUMNS


def _trip(number, month, source_year, user="Subscriber"):
    start = dt.datetime(2018, month, 3, 8)
    return (number, start, None, 1, None, 2, user, None, 1980, source_year)


def _state(spark, target):
    rows = [r.trip_id for r in corrections.read_corrected(spark, target).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_a_corrected_year_replaces_only_what_its_table_held(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="corrections-", dir="/tmp") + "/trips"
    # Trip 2 is in two yearly tables, trip 5 in another year's table only.
    first = [_trip(1, 1, 2018), _trip(1, 1, 2018), _trip(2, 1, 2018), _trip(2, 1, 2019), _trip(3, 2, 2018), _trip(5, 3, 2019), _trip(6, 6, 2019)]
    corrections.create_merged(spark.createDataFrame(first, STACKED_TRIP_SCHEMA), target)
    assert _state(spark, target) == {1, 2, 3, 5, 6}
    untouched = corrections.month_paths(spark, target)["2018-06"]
    corrected = spark.createDataFrame([_trip(3, 2, 2018), _trip(4, 3, 2018), _trip(4, 3, 2018)], STACKED_TRIP_SCHEMA)

    # A load that stops before its listing is complete changes nothing.
    publish = corrections._last_listing
    monkeypatch.setattr(corrections, "_last_listing", lambda s, t: publish(s, t) if len(calls) < 1 and not calls.append(1) else 1 / 0)
    calls = []
    with pytest.raises(ZeroDivisionError):
        corrections.replace_year(corrected, 2018, target)
    monkeypatch.undo()
    assert _state(spark, target) == {1, 2, 3, 5, 6}

    for _ in range(2):
        corrections.replace_year(corrected, 2018, target)
        assert _state(spark, target) == {2, 3, 4, 5, 6}
    assert corrections.month_paths(spark, target)["2018-06"] == untouched
    listings = corrections._last_listing(spark, target)
    corrections.replace_year(corrected.where(F.lit(False)), 2016, target)
    assert corrections._last_listing(spark, target) == listings
    # A withdrawn year leaves what other tables hold.
    corrections.replace_year(corrected.where(F.lit(False)), 2018, target)
    assert _state(spark, target) == {2, 5, 6}
    assert corrections.read_corrected(spark, target).columns == TRIP_COLUMNS
