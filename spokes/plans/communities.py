"""Community figures that add up: residents shared out by area, and what ridership goes with.

Census figures come per zip code, but zip codes and communities cut across each other. Here
each zip's residents are spread evenly over its ground, so a community gets the part that
lives on ground it shares with the zip, and nobody is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.geometry import polygon_area, with_utm
from spokes.functions.temporal import start_year
from spokes.functions.text import title_case
from spokes.operators.overlay import overlap_areas, shared_points
from spokes.operators.spatial import points_near, project_points
from spokes.plans.demographics import BAND_LABELS, single_population_rows
from spokes.plans.segmentation import cleaned_trips
from spokes.plans.spatial_views import locate_in_communities
from spokes.sources.tables import read_table
from spokes.workspace import Scratch

BANDS = tuple(column for column, _ in BAND_LABELS)
FIGURES = (*BANDS, "female", "male", "total")
#: Walking distance to a station in metres.
WALK_M = 500.0
#: Side of the grid of points on which the ground near stations is measured, for each piece of
#: ground that a zip row and a community share. An error of 1% takes far fewer.
PER_SIDE = 40


def zip_shares(zips: DataFrame, communities: DataFrame) -> DataFrame:
    """``zip, community, share``: the part of a zip's ground that lies in the community. All
    polygon rows of a zip count as one area, also outside every community."""
    ground = overlap_areas(zips.select("id", "zip", "geom"), communities.select("community", "geom"), ["id", "zip"], ["community"])
    whole = zips.groupBy("zip").agg(F.sum(polygon_area(F.col("geom"))).alias("whole"))
    shared = ground.groupBy("zip", "community").agg(F.sum("area").alias("shared"))
    return shared.join(whole, "zip").select("zip", "community", (F.col("shared") / F.col("whole")).alias("share"))


def community_years(communities: DataFrame, population: DataFrame) -> DataFrame:
    """``community, year``: every community (as stored) in every census year. The years are a
    handful of values, read once."""
    years = sorted(r[0] for r in population.select("year").distinct().collect() if r[0] is not None)
    years = F.array(*[F.lit(int(y)) for y in years]) if years else F.array().cast("array<int>")
    return communities.select("community", F.explode(years).alias("year"))


def population_by_area(zips: DataFrame, communities: DataFrame, population: DataFrame) -> DataFrame:
    """Residents by age band and sex of each community and census year.

    A community gets of every zip's figure the part that its ground has in the zip's, 0 where
    they share none. Repeated census rows count once; a zip and year with two different rows
    adds nothing. Figures are not rounded, so they add up to the zips' own wherever
    communities cover the zips."""
    census = single_population_rows(population).withColumnRenamed("zipcode", "zip")
    parts = zip_shares(zips, communities).join(census, "zip")
    summed = parts.groupBy("community", F.col("year").cast("int").alias("year")).agg(
        *[F.sum(F.col(c) * F.col("share")).alias(c) for c in FIGURES]
    )
    return (
        community_years(communities, population)
        .join(summed, ["community", "year"], "left")
        .select(title_case("community").alias("community"), "year", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in FIGURES])
    )


def residents_near_stations(
    stations: DataFrame, zips: DataFrame, communities: DataFrame, population: DataFrame, walk: float = WALK_M, per_side: int = PER_SIDE
) -> DataFrame:
    """Residents of each community and census year, and how many of them live within ``walk``
    metres of a station: ``community, year, residents, residents_near, pct_near``.

    Residents are spread evenly over their zip's ground. Its part within reach of any station
    is measured on a grid of points, the rest is as in :func:`population_by_area`. Stations
    without a position serve nobody. ``pct_near`` is NULL where nobody lives."""
    ids = (["id", "zip"], ["community"])
    ground, areas = zips.select("id", "zip", "geom"), communities.select("community", "geom")
    points = with_utm(shared_points(ground, areas, *ids, per_side), "px", "py").select("id", "community", "easting", "northing")
    # Counted twice, so the tests of points in polygons are run once for both.
    points = Scratch(zips.sparkSession, "ground-points").write(points, "points")
    count = lambda rows, name: rows.groupBy("id", "community").agg(F.count(F.lit(1)).alias(name))
    served = count(points, "points").join(count(points_near(points, project_points(stations), walk), "near"), ["id", "community"])
    whole = zips.groupBy("zip").agg(F.sum(polygon_area(F.col("geom"))).alias("whole"))
    pieces = overlap_areas(ground, areas, *ids).join(served, ["id", "community"], "left").join(whole, "zip")
    part = F.col("area") / F.col("whole")
    shares = pieces.groupBy("zip", "community").agg(
        F.sum(part).alias("share"), F.sum(part * F.coalesce(F.col("near") / F.col("points"), F.lit(0.0))).alias("share_near")
    )
    census = single_population_rows(population).select(F.col("zipcode").alias("zip"), F.col("year").cast("int").alias("year"), "total")
    summed = shares.join(census, "zip").groupBy("community", "year").agg(
        F.sum(F.col("total") * F.col("share")).alias("residents"), F.sum(F.col("total") * F.col("share_near")).alias("near")
    )
    all_, near = F.coalesce("residents", F.lit(0.0)), F.coalesce("near", F.lit(0.0))
    return community_years(communities, population).join(summed, ["community", "year"], "left").select(
        title_case("community").alias("community"),
        "year",
        all_.alias("residents"),
        F.least(near, all_).alias("residents_near"),
        F.when(all_ > 0, 100 * F.least(near, all_) / all_).alias("pct_near"),
    )


def starts_by_community_year(clean: DataFrame, stations: DataFrame, communities: DataFrame) -> DataFrame:
    """``community`` (title-cased), ``year, trips``: starts at stations inside the community.
    Trips are counted per station before they meet the stations."""
    starts = clean.groupBy(F.col("start_station_id").alias("id"), start_year("start_time").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    located = locate_in_communities(stations, communities)
    return located.join(starts, "id").groupBy(title_case("community").alias("community"), "year").agg(F.sum("trips").alias("trips"))


def factor_correlations(residents: DataFrame, trips: DataFrame, trip_years: DataFrame, income: DataFrame) -> DataFrame:
    """Pearson's correlation, over communities, of trips per resident with each age band's
    share of the residents and with income: nine rows a year.

    ``residents`` is :func:`population_by_area`, ``trips`` is
    :func:`starts_by_community_year`, ``trip_years`` has the years that have trips. Communities
    without residents or without the factor are left out and not counted; the result is NULL
    with fewer than two, or where one side is the same in all."""
    named = income.select(F.col("community_area_name").alias("community"), F.col("per_capita_income").cast("double").alias("income"))
    joined = residents.join(trip_years, "year").join(trips, ["community", "year"], "left").join(named, "community", "left")
    total = F.when(F.col("total") > 0, F.col("total"))
    factors = [(c, F.col(c) / total) for c in BANDS] + [("per_capita_income", F.when(total.isNotNull(), F.col("income")))]
    long = joined.select(
        "year",
        (F.coalesce("trips", F.lit(0)) / total).alias("ridership"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("factor"), v.alias("value")) for n, v in factors])).alias("f"),
    ).select("year", "f.factor", "f.value", F.when(F.col("f.value").isNotNull(), F.col("ridership")).alias("ridership"))
    varies = (F.min("ridership") < F.max("ridership")) & (F.min("value") < F.max("value"))
    return long.groupBy("year", "factor").agg(
        F.count("value").alias("communities"),
        F.when(varies, F.try_divide(F.covar_pop("ridership", "value"), F.stddev_pop("ridership") * F.stddev_pop("value"))).alias("correlation"),
    )


# ---------------------------------------------------------------------------------------
# Jobs over a data folder


def community_population_by_area(spark: SparkSession, root: str) -> DataFrame:
    return population_by_area(*[read_table(spark, root, t) for t in ("zip_areas", "community_areas", "population_counts")])


def station_access_by_community(spark: SparkSession, root: str) -> DataFrame:
    tables = ("stations", "zip_areas", "community_areas", "population_counts")
    return residents_near_stations(*[read_table(spark, root, t) for t in tables])


def ridership_factor_correlations(spark: SparkSession, root: str) -> DataFrame:
    clean = cleaned_trips(spark, root)
    communities = read_table(spark, root, "community_areas")
    return factor_correlations(
        community_population_by_area(spark, root),
        starts_by_community_year(clean, read_table(spark, root, "stations"), communities),
        clean.select(start_year("start_time").cast("int").alias("year")).distinct(),
        read_table(spark, root, "income_indicators"),
    )
