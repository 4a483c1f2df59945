"""Reports that place cleaned trips at their stations, zips, communities and lane bands.

Trips are always counted per start station (and year or user type) **before** they meet
a station-level table. The join input is then one row per station and group instead of
one row per trip, so a station holding a large share of all trips never becomes a hot
join key, and the shuffle carries partial counts rather than trip rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.functions.geometry import bearing_degrees, compass_direction, planar_distance
from spokes.functions.numeric import percent_of
from spokes.functions.temporal import day_type, start_year
from spokes.functions.text import title_case
from spokes.operators.spatial import project_points
from spokes.plans.demographics import single_population_rows
from spokes.plans.segmentation import CLEANED_TRIPS_SQL, cleaned_trips, merged_trips
from spokes.plans.spatial_views import lane_proximity, locate_in_communities, locate_in_zips
from spokes.sources.tables import read_table
from spokes.workspace import run_folder, write_table

TOP_LIST_SIZE = 50
TOP_ROUTES = 10


def _starts_per_station_year(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("id"), start_year("start_time").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("user_type") == "Customer").alias("customers"),
            F.count_if(F.col("user_type") == "Subscriber").alias("subscribers"),
        )
    )


def top_stations_per_user_type(clean: DataFrame, k: int = TOP_LIST_SIZE) -> DataFrame:
    """``list, rank, id, trips``: the ``k`` stations with most starts by customers
    (list ``customers``) and by subscribers (``subscribers``), ties to ascending id.
    Only stations with at least one such trip appear."""
    per = clean.where(F.col("start_station_id").isNotNull() & F.col("user_type").isin("Customer", "Subscriber"))
    counts = per.groupBy(
        F.when(F.col("user_type") == "Customer", F.lit("customers")).otherwise(F.lit("subscribers")).alias("list"),
        F.col("start_station_id").alias("id"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("list").orderBy(F.col("trips").desc(), F.col("id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("list", F.col("rank").cast("int").alias("rank"), "id", "trips")


def starts_by_zip_year(clean: DataFrame, stations: DataFrame, zips: DataFrame) -> DataFrame:
    """``zip, year, trips``: cleaned trip starts whose station lies in some polygon of the
    zip, each trip once per zip value."""
    station_zip = locate_in_zips(stations, zips).select("id", "zip").distinct()
    per = _starts_per_station_year(clean)
    return per.join(station_zip, "id").groupBy("zip", "year").agg(F.sum("trips").alias("trips"))


def starts_per_capita(clean: DataFrame, stations: DataFrame, zips: DataFrame, population: DataFrame) -> DataFrame:
    """``zip, year, trips, population, trips_per_1000`` for zip-years present in both the
    trip counts and an unambiguous population row."""
    pop = single_population_rows(population).select(
        F.col("zipcode").alias("zip"), "year", F.col("total").alias("population")
    )
    out = starts_by_zip_year(clean, stations, zips).join(pop, ["zip", "year"], "inner")
    return out.select(
        "zip",
        "year",
        "trips",
        "population",
        F.try_divide(F.col("trips").cast("double") * 1000.0, F.col("population").cast("double")).alias(
            "trips_per_1000"
        ),
    )


def community_ridership_income(
    clean: DataFrame, stations: DataFrame, communities: DataFrame, income: DataFrame
) -> DataFrame:
    """One row per community: title-cased name, per-capita income (exact name match, else
    NULL), stations it contains and cleaned trips starting at them."""
    located = locate_in_communities(stations, communities)
    starts = clean.where(F.col("start_station_id").isNotNull()).groupBy(
        F.col("start_station_id").alias("id")
    ).agg(F.count(F.lit(1)).alias("trips"))
    per_comm = (
        located.join(starts, "id", "left")
        .groupBy("community")
        .agg(F.count(F.lit(1)).alias("stations"), F.sum("trips").alias("trips"))
    )
    inc = income.select(F.col("community_area_name").alias("_name"), "per_capita_income")
    base = communities.select("community").join(per_comm, "community", "left")
    named = base.withColumn("_name", title_case("community"))
    return named.join(inc, "_name", "left").select(
        F.col("_name").alias("community"),
        "per_capita_income",
        F.coalesce(F.col("stations"), F.lit(0)).cast("long").alias("stations"),
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
    )


def community_customer_share(clean: DataFrame, stations: DataFrame, communities: DataFrame) -> DataFrame:
    """Customers' share of cleaned trip starts per title-cased community and year."""
    located = locate_in_communities(stations, communities).withColumn("community", title_case("community"))
    per = _starts_per_station_year(clean).join(located, "id")
    g = per.groupBy("community", "year").agg(
        F.sum("trips").alias("trips"), F.sum("customers").alias("customers"), F.sum("subscribers").alias("subscribers")
    )
    return g.select(
        "community",
        "year",
        "trips",
        "customers",
        "subscribers",
        percent_of(F.col("customers"), F.col("customers") + F.col("subscribers")).alias("customer_pct"),
    )


def starts_by_lane_band(clean: DataFrame, stations: DataFrame, lanes: DataFrame) -> DataFrame:
    """Cleaned trips per nearest-lane band of the start station (NULL when no lane is
    within reach) and user type; trips at unknown stations drop."""
    per = clean.where(F.col("start_station_id").isNotNull()).groupBy(
        F.col("start_station_id").alias("id"), "user_type"
    ).agg(F.count(F.lit(1)).alias("trips"))
    known = per.join(stations.select("id"), "id", "inner")
    banded = known.join(lane_proximity(stations, lanes), "id", "left")
    return banded.groupBy("distance_from_bikelane", "user_type").agg(F.sum("trips").alias("trips"))


def starts_per_dock(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Cleaned trip starts per station and year, and per dock (NULL without docks)."""
    per = _starts_per_station_year(clean).select("id", "year", "trips")
    out = per.join(stations.select("id", "docks"), "id", "inner")
    return out.select(
        "id",
        "year",
        "trips",
        "docks",
        F.when(F.col("docks").isNull() | (F.col("docks") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("trips") / F.col("docks"))
        .alias("trips_per_dock"),
    )


def docks_by_zip(stations: DataFrame, zips: DataFrame) -> DataFrame:
    """``zip, stations, docks``: located stations per zip value and their docks, each
    station once per zip."""
    station_zip = locate_in_zips(stations, zips).select("id", "zip").distinct()
    return (
        station_zip.join(stations.select("id", "docks"), "id")
        .groupBy("zip")
        .agg(F.count(F.lit(1)).alias("stations"), F.sum(F.col("docks").cast("long")).alias("docks"))
    )


def hourly_station_profile(clean: DataFrame) -> DataFrame:
    """Cleaned trip starts per station, day type and hour of day."""
    return (
        clean.where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id", day_type("start_time").alias("day_type"), F.hour("start_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def busiest_routes(clean: DataFrame, k: int = TOP_ROUTES) -> DataFrame:
    """The ``k`` most travelled (start, end) station pairs of each year; ties by start
    then end station id."""
    pairs = (
        clean.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(start_year("start_time").cast("int").alias("year"), "start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("year").orderBy(
        F.col("trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()
    )
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "start_station_id", "end_station_id", "trips")


def round_trips(clean: DataFrame) -> DataFrame:
    """Share of cleaned trips that end at their start station, per year and user type."""
    g = clean.groupBy(start_year("start_time").cast("int").alias("year"), "user_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(
            F.col("start_station_id").isNotNull() & (F.col("start_station_id") == F.col("end_station_id"))
        ).alias("round_trips"),
    )
    return g.select("year", "user_type", "trips", "round_trips", percent_of(F.col("round_trips"), F.col("trips")).alias("pct"))


def net_flow(clean: DataFrame) -> DataFrame:
    """Departures, arrivals and arrivals minus departures per station and start year.
    Both sides are counted as partial aggregates and combined in one aggregation."""
    yr = start_year("start_time").cast("int")
    dep = clean.where(F.col("start_station_id").isNotNull()).select(
        F.col("start_station_id").alias("station_id"), yr.alias("year"), F.lit(1).alias("d"), F.lit(0).alias("a")
    )
    arr = clean.where(F.col("end_station_id").isNotNull()).select(
        F.col("end_station_id").alias("station_id"), yr.alias("year"), F.lit(0).alias("d"), F.lit(1).alias("a")
    )
    g = dep.unionByName(arr).groupBy("station_id", "year").agg(
        F.sum("d").cast("long").alias("departures"), F.sum("a").cast("long").alias("arrivals")
    )
    return g.select("station_id", "year", "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("net"))


def od_distances(merged: DataFrame, stations: DataFrame) -> DataFrame:
    """Straight-line distance and compass direction from start to end station for every
    merged trip whose two stations have a position.

    Each distinct (start, end) station pair is measured once: the pairs aggregate
    map-side from the trips and meet the station positions as a small table. The trips
    then make one join on the pair, a composite key that spreads a busy start station
    over all its destinations, instead of two joins keyed on single stations."""
    proj = project_points(stations).where(F.col("easting").isNotNull() & F.col("northing").isNotNull())
    s = proj.select(F.col("id").alias("start_station_id"), F.col("easting").alias("ax"), F.col("northing").alias("ay"))
    e = proj.select(F.col("id").alias("end_station_id"), F.col("easting").alias("bx"), F.col("northing").alias("by"))
    routes = merged.select("start_station_id", "end_station_id").where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    ).distinct()
    measured = routes.join(s, "start_station_id").join(e, "end_station_id").select(
        "start_station_id",
        "end_station_id",
        planar_distance(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")).alias("distance_m"),
        compass_direction(bearing_degrees(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))).alias("direction"),
    )
    t = merged.select("trip_id", "start_time", "start_station_id", "end_station_id")
    return t.join(measured, ["start_station_id", "end_station_id"]).select(
        "trip_id", "start_time", "start_station_id", "end_station_id", "distance_m", "direction"
    )


# ---------------------------------------------------------------------------------------
# Jobs over a data folder


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def top_stations_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    """Writes both top-station lists as one table (the station profile reads it)."""
    folder = run_folder(spark, "top-stations")
    return write_table(top_stations_per_user_type(cleaned_trips(spark, root)), f"{folder}/top_stations_by_user_type")


def trips_by_zip_year(spark: SparkSession, root: str) -> DataFrame:
    return starts_by_zip_year(cleaned_trips(spark, root), _t(spark, root, "stations"), _t(spark, root, "zip_areas"))


def trips_per_capita_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return starts_per_capita(
        cleaned_trips(spark, root),
        _t(spark, root, "stations"),
        _t(spark, root, "zip_areas"),
        _t(spark, root, "population_counts"),
    )


def ridership_vs_income_by_community(spark: SparkSession, root: str) -> DataFrame:
    return community_ridership_income(
        cleaned_trips(spark, root),
        _t(spark, root, "stations"),
        _t(spark, root, "community_areas"),
        _t(spark, root, "income_indicators"),
    )


def customer_share_by_community(spark: SparkSession, root: str) -> DataFrame:
    return community_customer_share(
        cleaned_trips(spark, root), _t(spark, root, "stations"), _t(spark, root, "community_areas")
    )


def trips_by_lane_band(spark: SparkSession, root: str) -> DataFrame:
    return starts_by_lane_band(cleaned_trips(spark, root), _t(spark, root, "stations"), _t(spark, root, "bike_lanes"))


def station_dock_utilization(spark: SparkSession, root: str) -> DataFrame:
    return starts_per_dock(cleaned_trips(spark, root), _t(spark, root, "stations"))


def stations_and_docks_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return docks_by_zip(_t(spark, root, "stations"), _t(spark, root, "zip_areas"))


def station_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_station_profile(cleaned_trips(spark, root))


def top_routes_by_year(spark: SparkSession, root: str) -> DataFrame:
    return busiest_routes(cleaned_trips(spark, root))


def round_trip_share(spark: SparkSession, root: str) -> DataFrame:
    return round_trips(cleaned_trips(spark, root))


def station_net_flow(spark: SparkSession, root: str) -> DataFrame:
    return net_flow(cleaned_trips(spark, root))


def trip_od_distance(spark: SparkSession, root: str) -> DataFrame:
    return od_distances(merged_trips(spark, root), _t(spark, root, "stations"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names) for the
# reports that need no spatial test.

TOP_STATIONS_PER_USER_TYPE_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL}),
g AS (SELECT CASE user_type WHEN 'Customer' THEN 'customers' ELSE 'subscribers' END AS list,
             start_station_id AS id, CAST(count(*) AS BIGINT) AS trips
      FROM c WHERE start_station_id IS NOT NULL AND user_type IN ('Customer', 'Subscriber') GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY list ORDER BY trips DESC, id) AS INTEGER) AS rank FROM g)
SELECT list, rank, id, trips FROM r WHERE rank <= 50
"""

STARTS_PER_DOCK_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL})
SELECT s.id, CAST(year(c.start_time) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS trips, s.docks,
       count(*) / CAST(nullif(s.docks, 0) AS DOUBLE) AS trips_per_dock
FROM c JOIN stations s ON c.start_station_id = s.id
GROUP BY s.id, year(c.start_time), s.docks
"""

HOURLY_STATION_PROFILE_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL})
SELECT start_station_id,
       CASE WHEN dayname(start_time) IN ('Saturday', 'Sunday') THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(start_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips
FROM c WHERE start_station_id IS NOT NULL GROUP BY ALL
"""

BUSIEST_ROUTES_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL}),
g AS (SELECT CAST(year(start_time) AS INTEGER) AS year, start_station_id, end_station_id,
             CAST(count(*) AS BIGINT) AS trips
      FROM c WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY trips DESC, start_station_id, end_station_id)
                     AS INTEGER) AS rank
      FROM g)
SELECT year, rank, start_station_id, end_station_id, trips FROM r WHERE rank <= 10
"""

ROUND_TRIPS_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL})
SELECT CAST(year(start_time) AS INTEGER) AS year, user_type, CAST(count(*) AS BIGINT) AS trips,
       CAST(count_if(start_station_id = end_station_id) AS BIGINT) AS round_trips,
       100.0 * count_if(start_station_id = end_station_id) / count(*) AS pct
FROM c GROUP BY ALL
"""

NET_FLOW_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL}),
d AS (SELECT start_station_id AS station_id, CAST(year(start_time) AS INTEGER) AS year, count(*) AS n
      FROM c WHERE start_station_id IS NOT NULL GROUP BY ALL),
a AS (SELECT end_station_id AS station_id, CAST(year(start_time) AS INTEGER) AS year, count(*) AS n
      FROM c WHERE end_station_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(d.station_id, a.station_id) AS station_id, coalesce(d.year, a.year) AS year,
       CAST(coalesce(d.n, 0) AS BIGINT) AS departures, CAST(coalesce(a.n, 0) AS BIGINT) AS arrivals,
       CAST(coalesce(a.n, 0) - coalesce(d.n, 0) AS BIGINT) AS net
FROM d FULL JOIN a ON d.station_id = a.station_id AND d.year = a.year
"""
