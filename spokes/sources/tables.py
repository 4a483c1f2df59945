"""Readers for the trip, station, lane and city tables.

Every table is read from Parquet with column pruning and filter pushdown left to
Catalyst: readers return the plain scan and never select ``*`` into a wide projection,
so the columns a report names are the only ones that leave the files.

The yearly trip tables carry no year column of their own; ``read_yearly_trips`` records
the year of the table that held each row (``source_year``), which the outlier fences
key on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(T.ArrayType(POINT))
POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

# The nine columns of a yearly trip table, in table order.
TRIP_FIELDS = [
    T.StructField("trip_id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("bike_id", T.LongType()),
    T.StructField("start_station_id", T.LongType()),
    T.StructField("end_station_id", T.LongType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthyear", T.IntegerType()),
]
TRIP_SCHEMA = T.StructType(TRIP_FIELDS)
TRIP_COLUMNS = [f.name for f in TRIP_FIELDS]
STACKED_TRIP_SCHEMA = T.StructType(TRIP_FIELDS + [T.StructField("source_year", T.IntegerType())])

TABLES = (
    "trips",
    "stations",
    "bike_lanes",
    "zip_areas",
    "community_areas",
    "population_counts",
    "income_indicators",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, as stored."""
    return spark.read.parquet(table_path(root, name))


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    """The stacked yearly trip tables: nine trip columns plus ``source_year``."""
    return spark.read.schema(STACKED_TRIP_SCHEMA).parquet(table_path(root, "trips"))


class SchemaMismatch(ValueError):
    """A trip file lacks a required column or stores it in an incompatible type."""


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    widen = {
        T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
        T.IntegerType(): (T.ShortType(), T.ByteType()),
        T.DoubleType(): (T.FloatType(),),
    }
    return stored in widen.get(declared, ())


def check_trip_file(spark: SparkSession, path: str, required: T.StructType = TRIP_SCHEMA) -> None:
    """Validates the footer schema of a trip file, or of every file of a folder, against the
    declared one (metadata only)."""
    files = spark.read.parquet(path).inputFiles()
    if len(files) > 1:
        for file in files:
            check_trip_file(spark, file, required)
        return
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in required.fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"{path}: missing required columns {missing}")
    wrong = [
        f"{f.name} ({stored[f.name].simpleString()} where {f.dataType.simpleString()} is declared)"
        for f in required.fields
        if not _compatible(f.dataType, stored[f.name])
    ]
    if wrong:
        raise SchemaMismatch(f"{path}: incompatible column types {wrong}")


def read_yearly_trips(spark: SparkSession, sources: Mapping[int, str]) -> DataFrame:
    """Reads each yearly trip file under the declared schema and stacks them.

    Every row is kept as stored, with ``source_year`` set to the year of the file that
    held it. A file that lacks a required column, or holds one in an incompatible type,
    fails the whole load before any row is read. Columns beyond the declared ones pass
    through after the declared ones.
    """
    frames = []
    for year in sorted(sources):
        path = sources[year]
        check_trip_file(spark, path)
        raw = spark.read.parquet(path)
        extra = [c for c in raw.columns if c not in TRIP_COLUMNS and c != "source_year"]
        frames.append(
            raw.select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRIP_FIELDS],
                F.lit(int(year)).cast("int").alias("source_year"),
                *extra,
            )
        )
    if not frames:
        return spark.createDataFrame([], STACKED_TRIP_SCHEMA)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
