"""Structured Streaming over arriving trip files.

- ``ingest_distinct_trips``: appends each micro-batch's new distinct trips to a target
  table. A batch is de-duplicated, compared (NULL-safe, whole row) with the target
  and appended, partitioned by start month so that the comparison reads only the
  months the batch touches. Progress lives in the query checkpoint; a batch replayed after a
  crash finds its rows already present and adds nothing, so the target never loses or
  doubles a row however the input is cut into batches or the query is restarted.
- ``stream_window_counts``: windowed counts of distinct trips. De-duplication is done
  against the ingested trip table, exactly as the ingest does, not in the state store:
  each micro-batch counts only the rows it adds to that table and writes those counts
  as a delta ``batch_id=<n>``. Late rows of any age still count, and no streaming state
  grows with the data; the current counts are the sum of the deltas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokes.sources.tables import STACKED_TRIP_SCHEMA, TRIP_COLUMNS

# Storage partition of ingested trip tables: the first day of the start month.
PARTITION = "start_month"
# A month's rows are dealt into so many parts.
MONTH_PARTS = 32
PART = "_part"
# Tasks that write a batch get about so many rows at least.
ROWS_PER_TASK = 100_000


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def trip_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trip files arriving in ``folder`` as a stream, under the declared trip schema.
    ``folder`` may also be a table that is a single file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(path):
        # Streams read folders only: take the one file from its folder.
        folder, file_glob = path.getParent().toString(), path.getName()
    reader = spark.readStream.schema(STACKED_TRIP_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def dealt_by_month(trips: DataFrame, month: str) -> DataFrame:
    """``trips`` with equal rows in the same partition, and those of a ``month`` in a few. So
    repeated rows can be dropped and the rest written by month without moving rows twice.
    Group by ``month``, ``PART`` and the trip's columns."""
    part = F.pmod(F.xxhash64(*TRIP_COLUMNS), F.lit(MONTH_PARTS))
    return trips.withColumn(PART, part).repartition(month, PART)


def new_rows(batch: DataFrame, target: str) -> DataFrame:
    """The distinct rows of ``batch`` that the target does not hold yet, with the storage
    partition column. Of the target, only the months that the batch touches are read."""
    spark = batch.sparkSession
    rows = batch.select(*TRIP_COLUMNS, F.trunc("start_time", "month").alias(PARTITION), F.lit(False).alias("_held"))
    if path_exists(spark, target):
        # The batch's months are few, and as literals they prune the table's folders.
        months = [r[0] for r in rows.select(PARTITION).distinct().collect()]
        touched = F.col(PARTITION).isin([m for m in months if m])
        held = spark.read.parquet(target).where(touched | F.col(PARTITION).isNull() if None in months else touched)
        rows = rows.unionByName(held.withColumn("_held", F.lit(True)))
    different = dealt_by_month(rows, PARTITION).groupBy(PARTITION, PART, *TRIP_COLUMNS).agg(F.max("_held").alias("_held"))
    return different.where(~F.col("_held")).select(*TRIP_COLUMNS, PARTITION)


def _append(rows: DataFrame, count: int, target: str) -> None:
    # Rows are dealt by month, so each month folder gets a few files; a small batch needs few tasks.
    rows.coalesce(1 + count // ROWS_PER_TASK).write.mode("append").partitionBy(PARTITION).parquet(target)


def append_new_rows(batch: DataFrame, target: str) -> int:
    """Appends the distinct rows of ``batch`` that the target does not hold yet."""
    rows = new_rows(batch, target).persist()
    try:
        added = rows.count()
        if added:
            _append(rows, added, target)
    finally:
        rows.unpersist()
    return added


def ingest_distinct_trips(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts the ingest query from ``stream`` into the table at ``target``."""
    writer = (
        stream.writeStream.foreachBatch(lambda df, _batch_id: append_new_rows(df, target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The target table's trips, without the storage partition column."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], STACKED_TRIP_SCHEMA).select(*TRIP_COLUMNS)
    return spark.read.parquet(target).select(*TRIP_COLUMNS)


def count_new_rows(
    batch: DataFrame,
    batch_id: int,
    window: Column,
    keys: list[str],
    count_name: str,
    target: str,
    updates: str,
    where: Column | None = None,
    spans: int = 1,
) -> None:
    """One micro-batch of :func:`stream_window_counts`: counts the batch's rows that the
    trip table at ``target`` does not hold yet per window and keys, writes them to
    ``updates/batch_id=<n>``, then appends the rows to the table.

    A delta that was completely written is never rewritten, so a batch replayed after a
    crash between the two writes keeps its counts while its rows are appended again
    (the append skips rows already present); a batch replayed after both writes adds
    nothing."""
    spark = batch.sparkSession
    rows = new_rows(batch, target).persist()
    try:
        delta = f"{updates}/batch_id={batch_id}"
        if not path_exists(spark, f"{delta}/_SUCCESS"):
            counted = rows if where is None else rows.where(where)
            counted = counted.groupBy(window.alias("window"), *keys).agg(F.count(F.lit(1)).alias(count_name))
            if spans > 1:
                # Only counts are multiplied, after those of a key were brought together: it has one a window at most.
                length, end = F.col("window.end") - F.col("window.start"), F.col("window.end")
                longer = F.array(*[F.struct((end - length * k).alias("start"), (end + length * (spans - k)).alias("end")) for k in range(1, spans + 1)])
                counted = counted.repartition(*keys).select(F.explode(longer).alias("window"), *keys, count_name)
                counted = counted.groupBy("window", *keys).agg(F.sum(count_name).alias(count_name))
            counted.select(
                F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, count_name
            ).write.mode("overwrite").parquet(delta)
        added = rows.count()
        if added:
            _append(rows, added, target)
    finally:
        rows.unpersist()


def stream_window_counts(
    stream: DataFrame,
    window: Column,
    keys: list[str],
    count_name: str,
    target: str,
    updates: str,
    checkpoint: str,
    where: Column | None = None,
    available_now: bool = True,
    spans: int = 1,
) -> StreamingQuery:
    """Counts distinct trips (whole row, NULLs equal) per time window and keys, over rows
    meeting ``where``, as trips stream in; the distinct trips themselves accumulate in the
    table at ``target``. Rows arriving late by any amount are counted. With ``spans``,
    counts are for so many consecutive windows at a time, starting at each window."""
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: count_new_rows(df, batch_id, window, keys, count_name, target, updates, where, spans)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_counts(spark: SparkSession, updates: str, keys: list[str], count_name: str, schema: str) -> DataFrame:
    """The current count of every window and key: the sum of all written deltas."""
    if not path_exists(spark, updates):
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(updates)
    key_cols = ["window_start", "window_end", *keys]
    total = changes.groupBy(*key_cols).agg(F.sum(count_name).cast("long").alias(count_name))
    return total.select(*key_cols, count_name)
