import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from spokes.plans.segmentation import merge_trips
from spokes.sources.merge_load import merge_yearly_batches, yearly_batches
from spokes.sources.tables import STACKED_TRIP_SCHEMA, TRIP_COLUMNS, SchemaMismatch, read_trips, read_yearly_trips
from spokes.streaming.trip_stream import (
    append_new_rows,
    count_new_rows,
    current_counts,
    ingest_distinct_trips,
    new_rows,
    read_ingested,
    stream_window_counts,
    trip_stream,
)
from support import assert_same_rows


def split_into_files(spark, sf001, folder, parts):
    """Writes the stored trip rows, in stored order, as ``parts`` single Parquet files
    ``folder/partNN.parquet``."""
    trips = spark.read.parquet(f"{sf001}/trips.parquet").withColumn("_i", F.monotonically_increasing_id())
    n = trips.count()
    step = n // parts + 1
    files = []
    for k in range(parts):
        chunk = trips.where((F.col("_i") >= k * step) & (F.col("_i") < (k + 1) * step)).drop("_i")
        out = f"{folder}/_write{k:02d}"
        chunk.coalesce(1).write.parquet(out)
        (written,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        files.append(f"{folder}/part{k:02d}.parquet")
        os.rename(f"{out}/{written}", files[-1])
    return files


def test_ingest_survives_restart_and_replay(spark, sf001):
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    parts = split_into_files(spark, sf001, f"{work}/staged", 5)
    incoming = f"{work}/incoming"
    os.makedirs(incoming)
    for p in parts[:3]:
        os.rename(p, f"{incoming}/{os.path.basename(p)}")
    target, ckpt = f"{work}/target", f"{work}/ckpt"

    def run():
        stream = trip_stream(spark, incoming, file_glob="part*.parquet", max_files_per_trigger=1)
        ingest_distinct_trips(stream, target, ckpt).awaitTermination()

    run()
    for p in parts[3:]:
        os.rename(p, f"{incoming}/{os.path.basename(p)}")
    run()
    # A batch replayed after a crash must add nothing.
    assert append_new_rows(read_trips(spark, sf001), target) == 0
    want = merge_trips(read_trips(spark, sf001)).collect()
    assert_same_rows(read_ingested(spark, target).collect(), want)


def test_stream_counts_equal_batch_counts_and_survive_replay(spark, sf001):
    work = tempfile.mkdtemp(prefix="counts-", dir="/tmp")
    split_into_files(spark, sf001, f"{work}/in", 4)
    stream = trip_stream(spark, f"{work}/in", file_glob="part*.parquet", max_files_per_trigger=1)
    hour = F.window("start_time", "1 hour")
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, user_type string, trips bigint"
    stream_window_counts(stream, hour, ["user_type"], "trips", f"{work}/t", f"{work}/u", f"{work}/c").awaitTermination()
    merged = merge_trips(read_trips(spark, sf001))
    want = merged.groupBy(hour.alias("w"), "user_type").agg(F.count(F.lit(1)).alias("trips"))
    want = want.select(F.col("w.start"), F.col("w.end"), "user_type", "trips").collect()
    assert_same_rows(current_counts(spark, f"{work}/u", ["user_type"], "trips", schema).collect(), want)
    # Replaying a committed batch, or feeding every row again as a new batch, changes nothing.
    everything = read_trips(spark, sf001)
    count_new_rows(everything, 0, hour, ["user_type"], "trips", f"{work}/t", f"{work}/u")
    count_new_rows(everything, 99, hour, ["user_type"], "trips", f"{work}/t", f"{work}/u")
    assert_same_rows(current_counts(spark, f"{work}/u", ["user_type"], "trips", schema).collect(), want)


def test_counts_of_a_batch_interrupted_before_its_append_are_kept(spark, sf001):
    work = tempfile.mkdtemp(prefix="counts-crash-", dir="/tmp")
    hour = F.window("start_time", "1 hour")
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, user_type string, trips bigint"
    trips = read_trips(spark, sf001)
    first, second = trips.where(F.col("source_year") <= 2017), trips.where(F.col("source_year") >= 2018)
    count_new_rows(first, 0, hour, ["user_type"], "trips", f"{work}/t", f"{work}/u")
    # Batch 1 wrote its counts but stopped before appending its rows: the table is as
    # after batch 0. Its replay must keep those counts and still append the rows.
    # The first attempt runs against a copy of the table, whose append is then lost.
    shutil.copytree(f"{work}/t", f"{work}/t-first-attempt")
    count_new_rows(second, 1, hour, ["user_type"], "trips", f"{work}/t-first-attempt", f"{work}/u")
    count_new_rows(second, 1, hour, ["user_type"], "trips", f"{work}/t", f"{work}/u")
    want = merge_trips(trips).groupBy(hour.alias("w"), "user_type").agg(F.count(F.lit(1)).alias("trips"))
    want = want.select(F.col("w.start"), F.col("w.end"), "user_type", "trips").collect()
    assert_same_rows(current_counts(spark, f"{work}/u", ["user_type"], "trips", schema).collect(), want)
    assert_same_rows(read_ingested(spark, f"{work}/t").collect(), merge_trips(trips).collect())


def test_yearly_merge_is_order_free_and_restartable(spark, sf001):
    trips = read_trips(spark, sf001)
    batches = yearly_batches(trips)
    want = merge_trips(trips).collect()
    work = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    first = dict(list(batches.items())[:2])
    merge_yearly_batches(spark, first, f"{work}/t", f"{work}/c")
    again = merge_yearly_batches(spark, batches, f"{work}/t", f"{work}/c", rerun_committed=True)
    assert_same_rows(again.collect(), want)
    reverse = {y: batches[y] for y in sorted(batches, reverse=True)}
    other = merge_yearly_batches(spark, reverse, f"{work}/t2", f"{work}/c2")
    assert_same_rows(other.collect(), want)


def test_yearly_reader_checks_schema(spark, sf001):
    work = tempfile.mkdtemp(prefix="yearly-", dir="/tmp")
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    trips.where("source_year = 2016").drop("source_year").write.parquet(f"{work}/y2016")
    trips.where("source_year = 2017").drop("source_year", "gender").write.parquet(f"{work}/missing")
    trips.where("source_year = 2018").drop("source_year").withColumn("birthyear", F.col("birthyear").cast("string")).write.parquet(f"{work}/wrong")
    ok = read_yearly_trips(spark, {2016: f"{work}/y2016"})
    assert ok.count() == trips.where("source_year = 2016").count()
    assert {r.source_year for r in ok.select("source_year").distinct().collect()} == {2016}
    assert ok.columns[: len(TRIP_COLUMNS)] == TRIP_COLUMNS
    with pytest.raises(SchemaMismatch):
        read_yearly_trips(spark, {2016: f"{work}/y2016", 2017: f"{work}/missing"})
    with pytest.raises(SchemaMismatch):
        read_yearly_trips(spark, {2018: f"{work}/wrong"})


def _moves(df):
    """How often a plan deals rows anew."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_batch_is_dealt_once_to_be_compared_and_written_by_month(spark, sf001, tmp_path):
    target = f"{tmp_path}/trips"
    trips = read_trips(spark, sf001)
    append_new_rows(trips.where("source_year < 2018"), target)
    assert _moves(new_rows(trips, target)) == 1


def test_overlapping_windows_equal_counts_by_each_window(spark, tmp_path):
    start = dt.datetime(2019, 5, 1, 8, 20)
    trips = [(i, start + dt.timedelta(minutes=7 * i), None, 1, i % 2, 2, None, None, None, 2019) for i in range(40)]
    batch, folder = spark.createDataFrame(trips, STACKED_TRIP_SCHEMA), tmp_path
    count_new_rows(batch, 0, F.window("start_time", "15 minutes"), ["start_station_id"], "n", f"{folder}/t", f"{folder}/u", spans=4)
    plain = batch.groupBy(F.window("start_time", "1 hour", "15 minutes").alias("w"), "start_station_id").count()
    got = spark.read.parquet(f"{folder}/u/batch_id=0").select("window_start", "window_end", "start_station_id", "n")
    assert_same_rows(got.collect(), plain.select("w.start", "w.end", "start_station_id", "count").collect())
