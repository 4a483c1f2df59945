"""Spatial joins as grid equi-joins.

Spark plans a join on a distance or containment condition as a nested loop over both
sides. These operators instead give every geometry the cells of a uniform grid that it
can touch (Patel and DeWitt, "Partition Based Spatial-Merge Join", SIGMOD 1996), equi-join
on the cell, filter by bounding box, and only then run the exact test:

- a point gets exactly one cell, so a (point, other) pair is tested at most once and no
  de-duplication is needed;
- a polygon gets every cell of its bounding box; a segment the cells along it within the
  search radius, as many as its length calls for.

The join key is the cell, so the work spreads over as many tasks as there are occupied
cells. A cell holding a large share of all points is split by adaptive execution's
skew-join handling, and a small side is broadcast only when its measured size is under
the broadcast threshold.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spokes.functions.geometry import (
    bbox,
    on_polygon_boundary,
    planar_distance,
    point_segment_distance,
    polygon_contains,
    segments_intersect,
    with_utm,
)
from spokes.workspace import cut_lineage

# Default grid cell in degrees for containment tests on stored coordinates.
DEGREE_CELL = 1.0 / 64
# Pairs of points and segments that one task of a distance search tests, about.
TASK_PAIRS = 5_000_000


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def _cell_range(lo: Column, hi: Column, size: float) -> Column:
    return F.sequence(_cell(lo, size), _cell(hi, size))


# ---------------------------------------------------------------------------------------
# Layers


def project_points(points: DataFrame, id_col: str = "id", geom: str = "geom") -> DataFrame:
    """``id, easting, northing`` for a point layer; NULL geometry gives NULL metres."""
    return with_utm(
        points.select(F.col(id_col), F.col(f"{geom}.x").alias("_lon"), F.col(f"{geom}.y").alias("_lat")),
        "_lon",
        "_lat",
    ).drop("_lon", "_lat")


def line_vertices(lines: DataFrame, id_col: str = "lane_id", geom: str = "geom") -> DataFrame:
    """One row per vertex: ``id, part_index, vertex_index, x, y`` in stored degrees."""
    parts = lines.select(F.col(id_col), F.posexplode(geom).alias("part_index", "part"))
    verts = parts.select(
        id_col, "part_index", F.posexplode("part").alias("vertex_index", "p")
    )
    return verts.select(
        id_col,
        F.col("part_index").cast("int").alias("part_index"),
        F.col("vertex_index").cast("int").alias("vertex_index"),
        F.col("p.x").alias("x"),
        F.col("p.y").alias("y"),
    )


def project_line_vertices(lines: DataFrame, id_col: str = "lane_id", geom: str = "geom") -> DataFrame:
    """Every vertex of a line layer in metres: ``id, part_index, vertex_index, easting,
    northing``. Repeated vertices stay."""
    return with_utm(line_vertices(lines, id_col, geom), "x", "y").drop("x", "y")


def line_segments(lines: DataFrame, id_col: str = "lane_id", geom: str = "geom") -> DataFrame:
    """One row per segment of every part, projected to metres:
    ``id, part_index, seg_index, x1, y1, x2, y2``. A part of a single vertex is a
    zero-length segment, which measures as a point."""
    parts = lines.where(F.col(geom).isNotNull()).select(
        F.col(id_col), F.posexplode(geom).alias("part_index", "part")
    )
    segs = parts.where(F.size("part") > 0).select(
        id_col,
        "part_index",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size("part") - 2, F.lit(0))),
                lambda i: F.struct(
                    F.col("part")[i].alias("a"),
                    F.col("part")[F.least(i + 1, F.size("part") - 1)].alias("b"),
                ),
            )
        ).alias("seg_index", "s"),
    )
    flat = segs.select(
        id_col,
        "part_index",
        "seg_index",
        F.col("s.a.x").alias("ax"),
        F.col("s.a.y").alias("ay"),
        F.col("s.b.x").alias("bx"),
        F.col("s.b.y").alias("by"),
    )
    # Only missing degrees give missing metres. A filter on the metres would move below the
    # projection, with its whole series written out in place of each column.
    flat = flat.dropna(subset=["ax", "ay", "bx", "by"])
    flat = with_utm(flat, "ax", "ay", "x1", "y1")
    flat = with_utm(flat, "bx", "by", "x2", "y2")
    return flat.drop("ax", "ay", "bx", "by")


def segment_length() -> Column:
    """Planar length of a projected segment row."""
    return planar_distance(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))


# ---------------------------------------------------------------------------------------
# Point in polygon


def polygon_cells(polygons: DataFrame, geom: str = "geom", cell: float = DEGREE_CELL) -> DataFrame:
    """Adds the polygon's bounding box and explodes it into grid cells ``cx, cy``."""
    b = bbox(F.col(geom), 3)
    boxed = polygons.withColumns({f"_{k}": v for k, v in b.items()})
    return boxed.withColumn("cx", F.explode(_cell_range(F.col("_min_x"), F.col("_max_x"), cell))).withColumn(
        "cy", F.explode(_cell_range(F.col("_min_y"), F.col("_max_y"), cell))
    )


def _point_cells(points: DataFrame, x: str, y: str, cell: float) -> DataFrame:
    return points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumns(
        {"cx": _cell(F.col(x), cell), "cy": _cell(F.col(y), cell)}
    )


def _in_box(x: Column, y: Column) -> Column:
    return (
        (x >= F.col("_min_x")) & (x <= F.col("_max_x")) & (y >= F.col("_min_y")) & (y <= F.col("_max_y"))
    )


def point_polygon_candidates(
    points: DataFrame,
    polygons: DataFrame,
    x: str = "px",
    y: str = "py",
    geom: str = "geom",
    cell: float = DEGREE_CELL,
) -> DataFrame:
    """Point and polygon pairs whose cell matches and whose bounding box holds the point.
    The polygon geometry and box columns (``_min_x`` ...) ride along for the exact test."""
    pts = _point_cells(points, x, y, cell)
    polys = polygon_cells(polygons, geom, cell)
    return pts.join(polys, ["cx", "cy"], "inner").where(_in_box(F.col(x), F.col(y))).drop("cx", "cy")


def contains_join(
    points: DataFrame,
    polygons: DataFrame,
    x: str = "px",
    y: str = "py",
    geom: str = "geom",
    cell: float = DEGREE_CELL,
) -> DataFrame:
    """Pairs where the polygon's interior holds the point: inside the shell of a part,
    outside and off every hole of that part, and on no edge or vertex."""
    cand = point_polygon_candidates(points, polygons, x, y, geom, cell)
    hit = cand.where(polygon_contains(F.col(geom), F.col(x), F.col(y)))
    return hit.drop("_min_x", "_max_x", "_min_y", "_max_y")


def boundary_join(
    points: DataFrame,
    polygons: DataFrame,
    x: str = "px",
    y: str = "py",
    geom: str = "geom",
    cell: float = DEGREE_CELL,
) -> DataFrame:
    """Pairs where the point lies on an edge or vertex of any ring of the polygon."""
    cand = point_polygon_candidates(points, polygons, x, y, geom, cell)
    hit = cand.where(on_polygon_boundary(F.col(geom), F.col(x), F.col(y)))
    return hit.drop("_min_x", "_max_x", "_min_y", "_max_y")


# ---------------------------------------------------------------------------------------
# Polygon intersection


def polygon_edges(polygons: DataFrame, id_cols: list[str], geom: str = "geom") -> DataFrame:
    """One row per ring edge: ``id_cols..., ax, ay, bx, by``."""
    parts = polygons.select(*id_cols, F.explode(geom).alias("part"))
    rings = parts.select(*id_cols, F.explode("part").alias("ring"))
    edges = rings.where(F.size("ring") > 1).select(
        *id_cols,
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.size("ring") - 2),
                lambda i: F.struct(F.col("ring")[i].alias("a"), F.col("ring")[i + 1].alias("b")),
            )
        ).alias("e"),
    )
    return edges.select(
        *id_cols,
        F.col("e.a.x").alias("ax"),
        F.col("e.a.y").alias("ay"),
        F.col("e.b.x").alias("bx"),
        F.col("e.b.y").alias("by"),
    )


def _edge_cells(edges: DataFrame, cell: float) -> DataFrame:
    return edges.withColumn(
        "cx", F.explode(_cell_range(F.least("ax", "bx"), F.greatest("ax", "bx"), cell))
    ).withColumn("cy", F.explode(_cell_range(F.least("ay", "by"), F.greatest("ay", "by"), cell)))


def _part_anchors(polygons: DataFrame, id_cols: list[str], geom: str) -> DataFrame:
    """The first shell vertex of every part, as a point ``px, py``."""
    parts = polygons.select(*id_cols, F.explode(geom).alias("part"))
    return parts.select(
        *id_cols, F.col("part")[0][0]["x"].alias("px"), F.col("part")[0][0]["y"].alias("py")
    )


def intersects_join(
    left: DataFrame,
    right: DataFrame,
    left_ids: list[str],
    right_ids: list[str],
    geom: str = "geom",
    cell: float = DEGREE_CELL,
) -> DataFrame:
    """Pairs of polygons that share at least one point: crossing or touching edges, a
    shared corner, or one lying inside the other. A polygon wholly inside the other's
    hole does not intersect it.

    Two polygons whose boundaries never meet either nest or are apart, so the test is:
    some pair of edges meets (grid-joined edge tables), or the first vertex of a part of
    one lies in the interior of the other.
    """
    le = _edge_cells(polygon_edges(left, left_ids, geom), cell).withColumnsRenamed(
        {"ax": "lax", "ay": "lay", "bx": "lbx", "by": "lby"}
    )
    re = _edge_cells(polygon_edges(right, right_ids, geom), cell)
    touching = (
        le.join(re, ["cx", "cy"], "inner")
        .where(
            (F.greatest("lax", "lbx") >= F.least("ax", "bx"))
            & (F.least("lax", "lbx") <= F.greatest("ax", "bx"))
            & (F.greatest("lay", "lby") >= F.least("ay", "by"))
            & (F.least("lay", "lby") <= F.greatest("ay", "by"))
            & segments_intersect(
                F.col("lax"), F.col("lay"), F.col("lbx"), F.col("lby"),
                F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"),
            )
        )
        .select(*left_ids, *right_ids)
    )
    left_in_right = contains_join(
        _part_anchors(left, left_ids, geom), right.select(*right_ids, geom), geom=geom, cell=cell
    ).select(*left_ids, *right_ids)
    right_in_left = contains_join(
        _part_anchors(right, right_ids, geom), left.select(*left_ids, geom), geom=geom, cell=cell
    ).select(*left_ids, *right_ids)
    return touching.unionByName(left_in_right).unionByName(right_in_left).distinct()


# ---------------------------------------------------------------------------------------
# Distance searches on projected points (metres)


def segment_cells(segments: DataFrame, radius: float, size: float) -> DataFrame:
    """Replicates each segment ``x1, y1, x2, y2`` into the cells ``cx, cy`` that hold any point
    within ``radius`` of it.

    For each column of cells, only the stretch of the segment within the radius of that column
    counts, so a long slanting segment fills a band along itself, not its bounding box."""
    # A hair more than the radius, so that rounding loses no point at exactly that distance.
    r = radius * (1 + 1e-9) + 1e-6
    across = F.col("x2") - F.col("x1")

    def height(x: Column) -> Column:
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (x - F.col("x1")) / across))
        return F.col("y1") + share * (F.col("y2") - F.col("y1"))

    columns = segments.withColumn("cx", F.explode(_cell_range(F.least("x1", "x2") - r, F.greatest("x1", "x2") + r, size)))
    left, right = F.col("cx") * size - r, (F.col("cx") + 1) * size + r
    ends = columns.withColumn("_a", F.when(across == 0, F.col("y1")).otherwise(height(left))).withColumn(
        "_b", F.when(across == 0, F.col("y2")).otherwise(height(right))
    )
    return ends.withColumn("cy", F.explode(_cell_range(F.least("_a", "_b") - r, F.greatest("_a", "_b") + r, size))).drop("_a", "_b")


#: The cell and, in a crowded cell, the slice of its points: where a pair meets.
_MEETING = ["cx", "cy", "_slice"]


def _near_segments(
    points: DataFrame, segments: DataFrame, radius: float, point_id: str, line_id: str, size: float, task_pairs: int = TASK_PAIRS
) -> DataFrame:
    """``point_id, line_id, distance_m`` for every point and segment within ``radius``, with the
    columns that say where they meet; a line comes once for each of its segments in reach.

    Pairs grow with the product of both tables, so the tasks are as many as the pairs call for:
    about ``task_pairs`` each. The points of a crowded cell are dealt over several tasks."""
    pts = points.where(F.col("easting").isNotNull() & F.col("northing").isNotNull()).select(
        point_id,
        F.col("easting").alias("px"),
        F.col("northing").alias("py"),
        _cell(F.col("easting"), size).alias("cx"),
        _cell(F.col("northing"), size).alias("cy"),
    )
    segs = segment_cells(segments.select(line_id, "x1", "y1", "x2", "y2"), radius, size)
    crowds = pts.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("_points"))
    tests = crowds.join(segs.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("_segments")), ["cx", "cy"])
    tests = tests.select("cx", "cy", (F.col("_points") * F.col("_segments")).alias("_tests"))
    slices = cut_lineage(tests.withColumn("_slices", F.ceil(F.col("_tests") * 8 / F.lit(task_pairs)).cast("int")))
    tasks = math.ceil((slices.agg(F.sum("_tests")).first()[0] or 0) / task_pairs) + 1

    slices = slices.drop("_tests")
    pts = pts.join(slices, ["cx", "cy"]).withColumn("_slice", F.pmod(F.xxhash64(point_id), F.col("_slices")).cast("int"))
    segs = segs.join(slices, ["cx", "cy"]).withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))
    pairs = pts.drop("_slices").repartition(tasks, *_MEETING).join(segs.drop("_slices").repartition(tasks, *_MEETING), _MEETING)
    d = point_segment_distance(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    return pairs.select(*_MEETING, point_id, line_id, d.alias("distance_m")).where(F.col("distance_m") <= F.lit(radius))


def within_distance_join(
    points: DataFrame,
    segments: DataFrame,
    radius: float,
    point_id: str = "id",
    line_id: str = "lane_id",
    cell: float | None = None,
    task_pairs: int = TASK_PAIRS,
) -> DataFrame:
    """Every (point, line) pair whose least point-to-segment distance is at most
    ``radius``: ``point_id, line_id, distance_m``.

    ``points`` has ``point_id, easting, northing``; ``segments`` has
    ``line_id, x1, y1, x2, y2``. Each segment is replicated into the cells that
    :func:`segment_cells` gives; each point sits in one cell, so every candidate pair meets
    in exactly one task, and pairs are never shuffled.
    """
    # Both are read several times, so they are not derived anew each time.
    points, segments = cut_lineage(points.select(point_id, "easting", "northing")), cut_lineage(segments)
    near = _near_segments(points, segments, radius, point_id, line_id, cell or radius / 2, task_pairs)
    # With the meeting place among its keys, the least distance is found where the pairs are made.
    return near.groupBy(*_MEETING, point_id, line_id).agg(F.min("distance_m").alias("distance_m")).drop(*_MEETING)


def _spacing(extent: Row) -> float:
    """The side of a square that holds one of ``n`` things spread evenly over ``w`` by ``h``
    metres, 1 at least: searches that start there meet a few candidates at any density."""
    return max(math.sqrt((extent["w"] or 0.0) * (extent["h"] or 0.0) / max(extent["n"], 1)), 1.0)


def nearest_line_join(
    points: DataFrame,
    segments: DataFrame,
    radius: float,
    point_id: str = "id",
    line_id: str = "lane_id",
    growth: float = 4.0,
    candidates: int = 64,
) -> DataFrame:
    """The nearest line within ``radius`` of each point, ties to the lowest line id:
    ``point_id, line_id, distance_m``. Takes the tables of ``within_distance_join``.

    The search starts at a reach in which a point meets about as many segments as
    ``candidates``, and grows up to ``radius``. Sparse lines are searched in a single pass. A
    point that finds a line is settled, as every line at that distance or less is in reach, so
    only points far from all lines meet the segments of the whole radius.
    """
    segments = cut_lineage(segments.select(line_id, "x1", "y1", "x2", "y2"))
    extent = segments.agg(
        (F.max("x1") - F.min("x1")).alias("w"),
        (F.max("y1") - F.min("y1")).alias("h"),
        F.count(F.lit(1)).alias("n"),
        F.avg(segment_length()).alias("length"),
    ).first()
    # A point meets the segments of its own cell and those beside it. Segments much longer than
    # the reach would fill too many cells.
    reach = max(_spacing(extent) * math.sqrt(candidates) / 3, (extent["length"] or 0.0) / 8)
    pending, settled = cut_lineage(points), []
    while reach < radius and (not settled or not pending.isEmpty()):
        near = _near_segments(pending, segments, reach, point_id, line_id, reach)
        settled.append(cut_lineage(nearest_per_point(near, point_id, line_id, "distance_m")))
        pending = pending.join(settled[-1].select(point_id), point_id, "left_anti")
        reach *= growth
    last = _near_segments(pending, segments, radius, point_id, line_id, radius)
    return reduce(DataFrame.unionByName, settled, nearest_per_point(last, point_id, line_id, "distance_m"))


def nearest_per_point(pairs: DataFrame, point_id: str, other_id: str, dist: str) -> DataFrame:
    """Least distance per point, ties to the lowest other id. Spark sorts the pairs of a task
    for a struct minimum, so callers keep a task's pairs few."""
    best = pairs.groupBy(point_id).agg(F.min(F.struct(F.col(dist), F.col(other_id))).alias("_b"))
    return best.select(point_id, F.col(f"_b.{other_id}").alias(other_id), F.col(f"_b.{dist}").alias(dist))


def _neighbor_cells(points: DataFrame, size: float) -> DataFrame:
    """Replicates each point into the 3 x 3 block of cells around its own."""
    off = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return (
        points.withColumn("cx", F.explode(F.transform(off, lambda o: _cell(F.col("x"), size) + o)))
        .withColumn("cy", F.explode(F.transform(off, lambda o: _cell(F.col("y"), size) + o)))
    )


def point_positions(points: DataFrame, id_col: str = "id") -> DataFrame:
    """Distinct positions of a projected point layer: ``x, y, points, first_id``, with
    how many points share the position and the lowest id among them.

    Coincident points collapse into one row here, map-side, so a position that holds a
    large share of all points costs one row in the searches that follow instead of a
    quadratic block of pairs."""
    return (
        points.where(F.col("easting").isNotNull() & F.col("northing").isNotNull())
        .groupBy(F.col("easting").alias("x"), F.col("northing").alias("y"))
        .agg(F.count(F.lit(1)).alias("points"), F.min(id_col).alias("first_id"))
    )


def points_near(points: DataFrame, others: DataFrame, radius: float) -> DataFrame:
    """The rows of ``points`` with at least one of ``others`` within ``radius`` metres. Both have
    ``easting, northing``; positions shared by many others are looked at once."""
    places = others.where(F.col("easting").isNotNull() & F.col("northing").isNotNull())
    places = places.select(F.col("easting").alias("x"), F.col("northing").alias("y")).distinct()
    near = _neighbor_cells(places, radius).withColumnsRenamed({"cx": "_cx", "cy": "_cy"})
    cells = points.withColumns({"cx": _cell(F.col("easting"), radius), "cy": _cell(F.col("northing"), radius)})
    reach = planar_distance(F.col("easting"), F.col("northing"), F.col("x"), F.col("y")) <= radius
    same = (F.col("cx") == F.col("_cx")) & (F.col("cy") == F.col("_cy"))
    return cells.join(near, same & reach, "left_semi").drop("cx", "cy")


def neighbors_within(points: DataFrame, radius: float, id_col: str = "id") -> DataFrame:
    """``id, neighbors``: for every located point, the number of other points at planar
    distance <= ``radius`` (coincident points included), 0 when there are none.

    Pairs are formed between distinct positions only, each weighted by the number of
    points it holds; a point's count is the weight of all positions in reach, its own
    included, minus itself."""
    pos = point_positions(points, id_col)
    probe = pos.select("x", "y", _cell(F.col("x"), radius).alias("cx"), _cell(F.col("y"), radius).alias("cy"))
    build = _neighbor_cells(pos.select("x", "y", "points"), radius).select(
        F.col("x").alias("ox"), F.col("y").alias("oy"), "points", "cx", "cy"
    )
    near = probe.join(build, ["cx", "cy"], "inner").where(
        planar_distance(F.col("x"), F.col("y"), F.col("ox"), F.col("oy")) <= radius
    )
    reach = near.groupBy("x", "y").agg(F.sum("points").alias("_reach"))
    located = points.where(F.col("easting").isNotNull() & F.col("northing").isNotNull()).select(
        F.col(id_col).alias("id"), F.col("easting").alias("x"), F.col("northing").alias("y")
    )
    # One row per position on the right: a position shared by many points is a hot key
    # only on the left, which adaptive execution splits.
    return located.join(reach, ["x", "y"], "inner").select(
        "id", (F.col("_reach") - 1).cast("long").alias("neighbors")
    )


def nearest_other_point(
    points: DataFrame, id_col: str = "id", start_cell: float | None = None, growth: float = 4.0
) -> DataFrame:
    """The closest other point of every point (ties to the lowest id):
    ``id, neighbor_id, distance_m``.

    Points sharing a position are each other's neighbours at distance 0: the lowest id
    of the position, or the second lowest for the lowest itself. The remaining points
    are alone at their position and search the distinct positions in 3 x 3 cell blocks
    of growing size, the candidate of a position being its lowest id. Cells start at the
    positions' average spacing unless ``start_cell`` is given. A nearest
    candidate at distance no more than the cell size is final, because any closer
    position must lie in the block. Unsettled points go to the next round with cells
    ``growth`` times larger; once one cell spans the whole extent every remaining point
    is settled, so the search is exact with no cap on candidates.
    """
    spark = points.sparkSession
    empty = spark.createDataFrame([], "id bigint, neighbor_id bigint, distance_m double")
    located = points.where(F.col("easting").isNotNull() & F.col("northing").isNotNull()).select(
        F.col(id_col).alias("id"), F.col("easting").alias("x"), F.col("northing").alias("y")
    )
    pos = cut_lineage(point_positions(points, id_col))
    ext = pos.agg(
        (F.max("x") - F.min("x")).alias("w"),
        (F.max("y") - F.min("y")).alias("h"),
        F.count(F.lit(1)).alias("n"),
        F.sum("points").alias("points"),
    ).first()
    if (ext["points"] or 0) < 2:
        return empty

    shared = pos.where(F.col("points") >= 2).select("x", "y", "first_id")
    second = (
        located.join(shared, ["x", "y"], "inner")
        .where(F.col("id") != F.col("first_id"))
        .groupBy("x", "y")
        .agg(F.min("id").alias("second_id"))
    )
    coincident = (
        located.join(shared.join(second, ["x", "y"]), ["x", "y"], "inner")
        .select(
            "id",
            F.when(F.col("id") == F.col("first_id"), F.col("second_id")).otherwise(F.col("first_id")).alias("neighbor_id"),
            F.lit(0.0).alias("distance_m"),
        )
    )

    span = max(float(ext["w"] or 0.0), float(ext["h"] or 0.0), 1.0)
    size = start_cell or _spacing(ext)
    pending = pos.where(F.col("points") == 1).select(F.col("first_id").alias("id"), "x", "y")
    settled = [coincident]
    while pending.limit(1).count() > 0:
        last = size > span
        probe = pending.withColumns({"cx": _cell(F.col("x"), size), "cy": _cell(F.col("y"), size)})
        build = _neighbor_cells(pos.select("x", "y", "first_id"), size).select(
            F.col("first_id").alias("neighbor_id"), F.col("x").alias("ox"), F.col("y").alias("oy"), "cx", "cy"
        )
        cand = probe.join(build, ["cx", "cy"], "inner").where((F.col("x") != F.col("ox")) | (F.col("y") != F.col("oy")))
        cand = cand.select(
            "id", "neighbor_id", planar_distance(F.col("x"), F.col("y"), F.col("ox"), F.col("oy")).alias("distance_m")
        )
        best = nearest_per_point(cand, "id", "neighbor_id", "distance_m")
        if last:
            settled.append(best)
            break
        done = cut_lineage(best.where(F.col("distance_m") <= size))
        settled.append(done)
        pending = pending.join(done.select("id"), "id", "left_anti")
        size *= growth
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out
