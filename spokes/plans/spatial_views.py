"""Demographic and spatial views: station positions on the map grid, containment in zip
and community polygons, nearest bike lanes, station pairs and per-zip demographics.

Containment and intersection use stored degrees; distances and bearings use metres on
UTM zone 16 north. All joins between layers are grid equi-joins (see
``spokes.operators.spatial``); no pair of layers is ever crossed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.functions.geometry import bearing_degrees, compass_direction, planar_distance
from spokes.functions.numeric import percent_label
from spokes.functions.text import title_case
from spokes.operators.sequences import ranked
from spokes.operators.spatial import (
    boundary_join,
    contains_join,
    intersects_join,
    line_segments,
    nearest_other_point,
    nearest_line_join,
    neighbors_within,
    segment_length,
    project_line_vertices,
    project_points,
    within_distance_join,
)
from spokes.sources.tables import read_table
from spokes.workspace import cut_lineage

LANE_RADIUS_M = 1000.0
DENSITY_RADIUS_M = 500.0
# First stations per task when pairing the stations of one zip row.
PAIR_SLICE_SIZE = 512
# Width of the rings of distance in which a station name's pairs are ranked.
RANK_RING_M = 250.0

# Distance bands of a station to its nearest lane: inclusive upper edges in metres and
# their labels; anything beyond the last edge is the final label.
LANE_BANDS = (
    (5.0, "within 5 meters"),
    (25.0, "within 25 meters"),
    (50.0, "within 50 meters"),
    (100.0, "within 100 meters"),
    (250.0, "within 250 meters"),
)
LANE_BAND_BEYOND = "further than 250 meters"

# Census age bands: column, label and the suffix of the percent column.
AGE_BANDS = (
    ("age_0_17", "0-17", "0_17"),
    ("age_18_29", "18-29", "18_29"),
    ("age_30_39", "30-39", "30_39"),
    ("age_40_49", "40-49", "40_49"),
    ("age_50_59", "50-59", "50_59"),
    ("age_60_69", "60-69", "60_69"),
    ("age_70_79", "70-79", "70_79"),
    ("age_80_up", "80+", "80_up"),
)


# ---------------------------------------------------------------------------------------
# Layer preparation


def station_points(stations: DataFrame) -> DataFrame:
    """``id, px, py``: station positions in stored degrees."""
    return stations.select("id", F.col("geom.x").alias("px"), F.col("geom.y").alias("py"))


def zip_layer(zips: DataFrame) -> DataFrame:
    return zips.select(F.col("id").alias("zip_id"), "zip", "geom")


# ---------------------------------------------------------------------------------------
# Views over stations and layers


def _at_positions(stations: DataFrame, test: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Runs a spatial ``test`` once per distinct station position (``px, py``) and hands
    its rows to every station at that position: ``id`` plus the test's columns. A
    position shared by many stations is tested once instead of once per station."""
    pts = station_points(stations)
    positions = pts.select("px", "py").where(F.col("px").isNotNull() & F.col("py").isNotNull()).distinct()
    return pts.join(test(positions), ["px", "py"]).drop("px", "py")


def locate_in_zips(stations: DataFrame, zips: DataFrame) -> DataFrame:
    """``id, zip_id, zip`` for every zip polygon row whose interior holds the station."""
    return _at_positions(
        stations, lambda pos: contains_join(pos, zip_layer(zips)).select("px", "py", "zip_id", "zip")
    ).select("id", "zip_id", "zip")


def locate_in_communities(stations: DataFrame, communities: DataFrame) -> DataFrame:
    """``id, community`` (as stored) for every community whose interior holds the station."""
    return _at_positions(
        stations,
        lambda pos: contains_join(pos, communities.select("community", "geom")).select("px", "py", "community"),
    ).select("id", "community")


def unlocated_stations(stations: DataFrame, zips: DataFrame) -> DataFrame:
    """Stations no zip polygon contains, with the reason: ``no_location`` (no point),
    ``on_boundary`` (on an edge or vertex of some zip ring) or ``outside``."""
    pts = station_points(stations)
    inside = locate_in_zips(stations, zips).select("id").distinct()
    on_edge = (
        _at_positions(stations, lambda pos: boundary_join(pos, zip_layer(zips)).select("px", "py"))
        .select("id")
        .distinct()
        .withColumn("_edge", F.lit(True))
    )
    rest = pts.join(inside, "id", "left_anti").join(on_edge, "id", "left")
    reason = (
        F.when(F.col("px").isNull() | F.col("py").isNull(), F.lit("no_location"))
        .when(F.col("_edge"), F.lit("on_boundary"))
        .otherwise(F.lit("outside"))
    )
    return rest.select("id", reason.alias("reason"))


def zip_community_pairs(zips: DataFrame, communities: DataFrame) -> DataFrame:
    """``zip_id, zip, community`` for zip rows and communities sharing at least a point."""
    pairs = intersects_join(
        zips.select(F.col("id").alias("zip_id"), "geom"),
        communities.select("community", "geom"),
        ["zip_id"],
        ["community"],
    )
    return pairs.join(zips.select(F.col("id").alias("zip_id"), "zip"), "zip_id").select(
        "zip_id", "zip", "community"
    )


def _station_positions(stations: DataFrame) -> DataFrame:
    """Located stations in metres with their position as one key column ``_pos``."""
    proj = project_points(stations.where("geom.x is not null and geom.y is not null"))
    return proj.withColumn("_pos", F.struct("easting", "northing"))


def _distinct_positions(located: DataFrame) -> DataFrame:
    """Stations that share a position are measured once: a crowded position is one probe row."""
    return located.select("_pos", "easting", "northing").distinct()


def lanes_near_stations(stations: DataFrame, lanes: DataFrame, radius: float = LANE_RADIUS_M) -> DataFrame:
    """``id, lane_id, distance_m``: every station and lane within ``radius`` metres."""
    return within_distance_join(project_points(stations), line_segments(lanes), radius)


def nearest_lanes(stations: DataFrame, lanes: DataFrame, radius: float = LANE_RADIUS_M) -> DataFrame:
    """``id, lane_id, distance_m``: the nearest lane of each station within the radius,
    ties to the lowest lane id. The nearest lane is found once per position."""
    located = _station_positions(stations)
    best = nearest_line_join(_distinct_positions(located), line_segments(lanes), radius, point_id="_pos")
    return located.select("id", "_pos").join(best, "_pos").select("id", "lane_id", "distance_m")


def band_distance(d):
    expr = None
    for edge, label in LANE_BANDS:
        expr = F.when(d <= edge, F.lit(label)) if expr is None else expr.when(d <= edge, F.lit(label))
    return expr.otherwise(F.lit(LANE_BAND_BEYOND))


def lane_proximity(stations: DataFrame, lanes: DataFrame, radius: float = LANE_RADIUS_M) -> DataFrame:
    """``id, distance_from_bikelane``: the band of each station's nearest-lane distance.
    Stations with no lane within the radius are absent."""
    return nearest_lanes(stations, lanes, radius).select(
        "id", band_distance(F.col("distance_m")).alias("distance_from_bikelane")
    )


def popularity_class(top_lists: DataFrame) -> DataFrame:
    """``id, clsf`` from the two top-station lists: customers first, then subscribers."""
    flags = top_lists.groupBy("id").agg(
        F.max((F.col("list") == "customers").cast("int")).alias("_c"),
        F.max((F.col("list") == "subscribers").cast("int")).alias("_s"),
    )
    clsf = (
        F.when(F.col("_c") == 1, F.lit("top_50_customers"))
        .when(F.col("_s") == 1, F.lit("top_50_subscribers"))
        .otherwise(F.lit("not_top_50"))
    )
    return flags.select("id", clsf.alias("clsf"))


def profile_stations(
    stations: DataFrame,
    zips: DataFrame,
    communities: DataFrame,
    proximity: DataFrame,
    top_lists: DataFrame,
) -> DataFrame:
    """Each station with every zip row and every community that contains it, its lane
    band (NULL when no lane is near) and popularity class. Distinct rows."""
    in_zip = locate_in_zips(stations, zips).select("id", "zip")
    in_comm = locate_in_communities(stations, communities)
    located = in_zip.join(in_comm, "id", "inner")
    attrs = stations.select("id", "name", "latitude", "longitude", "docks", F.col("geom").alias("station_geom"))
    out = (
        located.join(attrs, "id", "inner")
        .join(proximity, "id", "left")
        .join(popularity_class(top_lists), "id", "left")
    )
    return out.select(
        F.col("id").alias("station_id"),
        "name",
        "latitude",
        "longitude",
        "docks",
        "distance_from_bikelane",
        F.coalesce(F.col("clsf"), F.lit("not_top_50")).alias("clsf"),
        "zip",
        title_case("community").alias("community"),
        "station_geom",
    ).distinct()


def _pairs(firsts: DataFrame, seconds: DataFrame, slices: int) -> DataFrame:
    """Ordered pairs of different stations of one zip row, dealt over tasks by ``_slice`` of
    the first station. Every slice gets all second stations, which are far fewer than pairs."""
    a = F.struct("id", "name", "easting", "northing")
    everywhere = seconds.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    both = firsts.select("_slice", "zip_id", "zip", a.alias("_a"), F.lit(None).cast(seconds.select(a.alias("_a")).schema["_a"].dataType).alias("_b"))
    both = both.unionByName(everywhere.select("_slice", "zip_id", "zip", F.lit(None).cast(both.schema["_a"].dataType).alias("_a"), a.alias("_b")))
    met = both.repartition(slices, "_slice").groupBy("_slice", "zip_id", "zip").agg(F.collect_list("_a").alias("_a"), F.collect_list("_b").alias("_b"))
    pairs = met.select("_slice", "zip", F.explode("_a").alias("_a"), "_b").select("_slice", "zip", "_a", F.explode("_b").alias("_b"))
    ends = [F.col(c) for c in ("_a.easting", "_a.northing", "_b.easting", "_b.northing")]
    return pairs.where(F.col("_a.id") != F.col("_b.id")).select(
        "_slice",
        F.col("_a.id").alias("station_1"),
        F.col("_a.name").alias("station_1_name"),
        F.col("_b.id").alias("station_2"),
        F.col("_b.name").alias("station_2_name"),
        "zip",
        planar_distance(*ends).alias("distance_meters"),
        compass_direction(bearing_degrees(*ends)).alias("direction"),
    )


def station_pairs(stations: DataFrame, zips: DataFrame, slice_size: int = PAIR_SLICE_SIZE) -> DataFrame:
    """Ordered pairs of different stations inside one zip polygon row, with distance,
    rank among pairs of the same first-station name, zip statistics, comparison label
    and compass direction.

    Pairs are as many as the square of a zip's stations, so they are made where they are
    ranked and never shuffled: first stations are cut by name into slices of about
    ``slice_size``, and each slice meets the stations of its zips in a task of its own. Only a
    name that has more stations than a slice is ranked over several tasks.
    """
    proj = project_points(stations).join(stations.select("id", "name"), "id")
    pts = locate_in_zips(stations, zips).join(proj, "id")
    namesakes = F.count(F.lit(1)).over(Window.partitionBy("name"))
    pts = cut_lineage(pts.withColumn("_common", namesakes > slice_size))
    slices = max(1, -(-pts.count() // slice_size))

    def dealt(firsts: DataFrame, by: str) -> DataFrame:
        return _pairs(firsts.withColumn("_slice", F.pmod(F.xxhash64(by), F.lit(slices)).cast("int")), pts, slices)

    # One row per zip code.
    stats = dealt(pts, "id").groupBy("zip").agg(
        F.avg("distance_meters").alias("avg_meters_per_zip"),
        F.min("distance_meters").alias("min_meters_per_zip"),
        F.max("distance_meters").alias("max_meters_per_zip"),
    )
    nearer = Window.partitionBy("_slice", "station_1_name").orderBy("distance_meters")
    joined = dealt(pts.where(~F.col("_common")), "name").withColumn("rank", F.rank().over(nearer))
    common = pts.where("_common")
    if not common.isEmpty():
        # Pairs of one first name are ranked in rings, so a common name is no single task.
        ring = F.floor(F.col("distance_meters") / RANK_RING_M)
        joined = joined.unionByName(ranked(dealt(common, "id"), "station_1_name", "distance_meters", ring))
    d = F.col("distance_meters")
    label = (
        F.when(d == F.col("max_meters_per_zip"), F.lit("Maximum"))
        .when(d == F.col("min_meters_per_zip"), F.lit("Minimum"))
        .when(d < F.col("avg_meters_per_zip"), F.lit("Less Than Average"))
        .otherwise(F.lit("Greater Than Average"))
    )
    return joined.join(F.broadcast(stats), "zip").select(
        "rank",
        "station_1",
        "station_1_name",
        "station_2",
        "station_2_name",
        "zip",
        "distance_meters",
        "avg_meters_per_zip",
        "min_meters_per_zip",
        "max_meters_per_zip",
        label.alias("proximity_comparison_zip"),
        "direction",
    )


def demographics_by_zip(
    zips: DataFrame, population: DataFrame, communities: DataFrame, income: DataFrame
) -> DataFrame:
    """Age mix, sexes and total of every zip and year, repeated for each community the
    zip polygon touches, with that community's per-capita income and both geometries.
    Income matches the title-cased community name exactly. Distinct rows."""
    overlaps = zip_community_pairs(zips, communities)
    named = overlaps.withColumn("community", title_case("community"))
    with_income = named.join(
        income.select(F.col("community_area_name").alias("community"), "per_capita_income"), "community", "inner"
    )
    with_pop = with_income.join(population.withColumnRenamed("zipcode", "zip"), "zip", "inner")
    geoms = zips.select(F.col("id").alias("zip_id"), F.col("geom").alias("zip_geom"))
    cgeoms = communities.select(title_case("community").alias("community"), F.col("geom").alias("boundary_geom"))
    full = with_pop.join(geoms, "zip_id").join(cgeoms, "community")
    bands = []
    for col, _, suffix in AGE_BANDS:
        bands += [F.col(col), percent_label(F.col(col), F.col("total")).alias(f"pct_{suffix}")]
    return full.select(
        "zip_id",
        "zip",
        F.col("year").cast("int").alias("year"),
        "per_capita_income",
        "community",
        *bands,
        "female",
        "male",
        "total",
        "zip_geom",
        "boundary_geom",
    ).distinct()


def tidy_lanes(lanes: DataFrame) -> DataFrame:
    """Title-cased street and route names with only the needed columns; no row removed."""
    return lanes.select(
        title_case("street").alias("street"),
        title_case("displayrou").alias("route_type"),
        title_case("f_street").alias("f_street"),
        title_case("t_street").alias("t_street"),
        "br_oneway",
        "oneway_dir",
        "geom",
    )


def lane_length_by_route(lanes: DataFrame) -> DataFrame:
    """Lanes and total projected length in kilometres per title-cased route type."""
    per_lane = line_segments(lanes).groupBy("lane_id").agg(F.sum(segment_length()).alias("_m"))
    typed = lanes.select("lane_id", title_case("displayrou").alias("route_type"))
    return (
        typed.join(per_lane, "lane_id", "left")
        .groupBy("route_type")
        .agg(
            F.count(F.lit(1)).alias("lanes"),
            (F.coalesce(F.sum("_m"), F.lit(0.0)) / 1000.0).alias("total_km"),
        )
    )


def nearest_station_neighbors(stations: DataFrame) -> DataFrame:
    return nearest_other_point(project_points(stations))


def station_density(stations: DataFrame, radius: float = DENSITY_RADIUS_M) -> DataFrame:
    """``id, neighbors``: other stations within ``radius`` metres, 0 when none."""
    return neighbors_within(project_points(stations), radius)


# ---------------------------------------------------------------------------------------
# Jobs over a data folder


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def project_stations_utm(spark: SparkSession, root: str) -> DataFrame:
    return project_points(_t(spark, root, "stations"))


def project_lane_vertices_utm(spark: SparkSession, root: str) -> DataFrame:
    return project_line_vertices(_t(spark, root, "bike_lanes"))


def stations_in_zips(spark: SparkSession, root: str) -> DataFrame:
    return locate_in_zips(_t(spark, root, "stations"), _t(spark, root, "zip_areas"))


def stations_in_communities(spark: SparkSession, root: str) -> DataFrame:
    return locate_in_communities(_t(spark, root, "stations"), _t(spark, root, "community_areas"))


def stations_outside_zips(spark: SparkSession, root: str) -> DataFrame:
    return unlocated_stations(_t(spark, root, "stations"), _t(spark, root, "zip_areas"))


def zip_community_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return zip_community_pairs(_t(spark, root, "zip_areas"), _t(spark, root, "community_areas"))


def station_lanes_within_radius(spark: SparkSession, root: str) -> DataFrame:
    return lanes_near_stations(_t(spark, root, "stations"), _t(spark, root, "bike_lanes"))


def nearest_lane_per_station(spark: SparkSession, root: str) -> DataFrame:
    return nearest_lanes(_t(spark, root, "stations"), _t(spark, root, "bike_lanes"))


def station_lane_proximity(spark: SparkSession, root: str) -> DataFrame:
    return lane_proximity(_t(spark, root, "stations"), _t(spark, root, "bike_lanes"))


def station_pair_distances(spark: SparkSession, root: str) -> DataFrame:
    return station_pairs(_t(spark, root, "stations"), _t(spark, root, "zip_areas"))


def zip_demographics(spark: SparkSession, root: str) -> DataFrame:
    return demographics_by_zip(
        _t(spark, root, "zip_areas"),
        _t(spark, root, "population_counts"),
        _t(spark, root, "community_areas"),
        _t(spark, root, "income_indicators"),
    )


def clean_bike_lanes(spark: SparkSession, root: str) -> DataFrame:
    return tidy_lanes(_t(spark, root, "bike_lanes"))


def lane_length_by_route_type(spark: SparkSession, root: str) -> DataFrame:
    return lane_length_by_route(_t(spark, root, "bike_lanes"))


def station_nearest_neighbor(spark: SparkSession, root: str) -> DataFrame:
    return nearest_station_neighbors(_t(spark, root, "stations"))


def stations_within_500m(spark: SparkSession, root: str) -> DataFrame:
    return station_density(_t(spark, root, "stations"))
