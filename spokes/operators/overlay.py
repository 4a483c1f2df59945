"""Areas that two polygon layers have in common.

The ground inside a polygon is the signed sum of the ground under its edges: what lies under
an upper edge counts once, what lies under a lower edge is taken away again. The common
ground of two polygons is therefore a sum over pairs of their edges, and the common ground
under two edges has a closed form. No polygon is clipped or built, holes and parts need no
care of their own, and the whole overlay is a join of two edge tables and one sum.

Edges meet by polygon pair and by vertical strip, so polygons of very many vertices compare
only edges that stand above each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions.geometry import bbox, ring_area
from spokes.operators.spatial import DEGREE_CELL

#: Overlaps below this part of the smaller bounding box are rounding noise of shared edges.
NOISE = 1e-12


def _boxes(polygons: DataFrame, ids: list[str], geom: str, side: str) -> DataFrame:
    return polygons.select(*ids, *[c.alias(f"{side}_{k}") for k, c in bbox(F.col(geom), 3).items()])


def _cells(low: str, high: str, size: float) -> Column:
    return F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size)))


def box_pairs(left: DataFrame, right: DataFrame, left_ids: list[str], right_ids: list[str], geom: str, cell: float) -> DataFrame:
    """Pairs of polygons whose bounding boxes share ground, each once: a pair is taken in the
    grid cell that holds the lower left corner of the shared ``box``."""
    a = _boxes(left, left_ids, geom, "a")
    b = _boxes(right, right_ids, geom, "b")
    a = a.withColumn("cx", _cells("a_min_x", "a_max_x", cell)).withColumn("cy", _cells("a_min_y", "a_max_y", cell))
    b = b.withColumn("cx", _cells("b_min_x", "b_max_x", cell)).withColumn("cy", _cells("b_min_y", "b_max_y", cell))
    corner_x, corner_y = F.greatest("a_min_x", "b_min_x"), F.greatest("a_min_y", "b_min_y")
    shared = (F.least("a_max_x", "b_max_x") > corner_x) & (F.least("a_max_y", "b_max_y") > corner_y)
    home = (F.floor(corner_x / cell) == F.col("cx")) & (F.floor(corner_y / cell) == F.col("cy"))
    area = lambda s: (F.col(f"{s}_max_x") - F.col(f"{s}_min_x")) * (F.col(f"{s}_max_y") - F.col(f"{s}_min_y"))
    return a.join(b, ["cx", "cy"]).where(shared & home).select(
        *left_ids,
        *right_ids,
        F.struct(
            corner_x.alias("x"), corner_y.alias("y"), F.least("a_max_x", "b_max_x").alias("to_x"), F.least("a_max_y", "b_max_y").alias("to_y")
        ).alias("box"),
        F.least("a_min_y", "b_min_y").alias("floor_y"),
        F.least(area("a"), area("b")).alias("box_area"),
    )


def _signed_edges(polygons: DataFrame, ids: list[str], geom: str, side: str, cell: float) -> DataFrame:
    """Every edge from its left to its right end, in each strip it crosses, with the sign of
    the ground under it. Upright edges have none."""
    parts = polygons.select(*ids, F.explode(geom).alias("part"))
    rings = parts.select(*ids, F.posexplode("part").alias("hole", "ring")).where(F.size("ring") > 3)
    turn = F.signum(ring_area(F.col("ring"))) * F.when(F.col("hole") == 0, -1).otherwise(1)
    edges = rings.withColumn("turn", turn).select(
        *ids,
        "turn",
        F.explode(
            F.transform(F.sequence(F.lit(0), F.size("ring") - 2), lambda i: F.struct(F.col("ring")[i].alias("p"), F.col("ring")[i + 1].alias("q")))
        ).alias("e"),
    ).where("e.p.x <> e.q.x")
    first, second = F.least(F.struct("e.p.x", "e.p.y"), F.struct("e.q.x", "e.q.y")), F.greatest(F.struct("e.p.x", "e.p.y"), F.struct("e.q.x", "e.q.y"))
    flat = edges.select(
        *ids,
        (F.col("turn") * F.signum(F.expr("e.q.x - e.p.x"))).alias(f"{side}_sign"),
        first["x"].alias(f"{side}x1"),
        first["y"].alias(f"{side}y1"),
        second["x"].alias(f"{side}x2"),
        second["y"].alias(f"{side}y2"),
    )
    return flat.withColumn("strip", _cells(f"{side}x1", f"{side}x2", cell))


def _height(side: str, x: Column) -> Column:
    """The edge's height over ``floor_y`` at ``x``, exact at both of its ends."""
    x1, y1, x2, y2 = (F.col(f"{side}{c}") for c in ("x1", "y1", "x2", "y2"))
    inner = y1 + (y2 - y1) * ((x - x1) / (x2 - x1))
    return F.when(x == x1, y1).when(x == x2, y2).otherwise(inner) - F.col("floor_y")


def overlap_areas(
    left: DataFrame,
    right: DataFrame,
    left_ids: list[str],
    right_ids: list[str],
    geom: str = "geom",
    cell: float = DEGREE_CELL,
) -> DataFrame:
    """``left_ids..., right_ids..., area``: the planar area that each pair of polygons shares.

    Ids must be unique and named differently on both sides. Pairs that only touch are absent,
    and so are NULL geometries. The parts of one polygon must not overlap each other.
    """
    pairs = box_pairs(left, right, left_ids, right_ids, geom, cell)
    a = _signed_edges(left, left_ids, geom, "a", cell)
    b = _signed_edges(right, right_ids, geom, "b", cell)
    low = F.greatest("ax1", "bx1", F.col("strip") * cell)
    high = F.least("ax2", "bx2", (F.col("strip") + 1) * cell)
    met = pairs.join(a, left_ids).join(b, [*right_ids, "strip"]).withColumns({"low": low, "high": high}).where("low < high")
    met = met.withColumns({f"{s}_{end}": _height(s, F.col(end)) for s in "ab" for end in ("low", "high")})
    # The lower of two heights is half their sum less half their distance.
    gap_low, gap_high = F.col("a_low") - F.col("b_low"), F.col("a_high") - F.col("b_high")
    wide = F.abs(gap_low) + F.abs(gap_high)
    gap = F.when(gap_low * gap_high >= 0, wide).otherwise((gap_low * gap_low + gap_high * gap_high) / wide)
    under = (F.col("high") - F.col("low")) * (F.col("a_low") + F.col("a_high") + F.col("b_low") + F.col("b_high") - gap) / 4
    summed = met.groupBy(*left_ids, *right_ids).agg(
        F.sum(F.col("a_sign") * F.col("b_sign") * under).alias("area"), F.first("box_area").alias("box_area")
    )
    return summed.where(F.col("area") > NOISE * F.col("box_area")).drop("box_area")


def _heights(polygon: Column, x: Column) -> Column:
    """Where the polygon's edges, those of holes and further parts included, cross the upright
    line at ``x``. A point of the line is inside where it has an odd number of them below."""

    def crossings(ring: Column) -> Column:
        met = F.filter(F.sequence(F.lit(0), F.size(ring) - 2), lambda i: (ring[i]["x"] > x) != (ring[i + 1]["x"] > x))
        rise = lambda i: (ring[i + 1]["y"] - ring[i]["y"]) * ((x - ring[i]["x"]) / (ring[i + 1]["x"] - ring[i]["x"]))
        return F.transform(met, lambda i: ring[i]["y"] + rise(i))

    return F.flatten(F.transform(F.filter(F.flatten(polygon), lambda ring: F.size(ring) > 3), crossings))


def shared_points(
    left: DataFrame,
    right: DataFrame,
    left_ids: list[str],
    right_ids: list[str],
    per_side: int,
    geom: str = "geom",
    cell: float = DEGREE_CELL,
) -> DataFrame:
    """``left_ids..., right_ids..., px, py``: points spread evenly over the ground that each pair
    of polygons shares, those of a ``per_side`` by ``per_side`` grid over the box around it.
    Small pieces get as many points as large ones, so shares of a piece are equally exact."""
    pairs = box_pairs(left, right, left_ids, right_ids, geom, cell).select(*left_ids, *right_ids, "box")
    shapes = pairs.join(left.select(*left_ids, F.col(geom).alias("_a")), left_ids).join(right.select(*right_ids, F.col(geom).alias("_b")), right_ids)
    steps = F.sequence(F.lit(0), F.lit(per_side - 1))
    columns = shapes.withColumn("_i", F.explode(steps)).withColumn("px", F.expr(f"box.x + (box.to_x - box.x) * (_i + 0.5) / {per_side}"))
    # Edges are looked at once for each column of points; its points only count what lies below.
    heights = [_heights(F.col(side), F.col("px")).alias(side) for side in ("_a", "_b")]
    columns = columns.select(*left_ids, *right_ids, "box", "px", *heights)
    points = columns.withColumn("_j", F.explode(steps)).withColumn("py", F.expr(f"box.y + (box.to_y - box.y) * (_j + 0.5) / {per_side}"))
    inside = lambda side: F.size(F.filter(side, lambda y: y < F.col("py"))) % 2 == 1
    return points.where(inside("_a") & inside("_b")).select(*left_ids, *right_ids, "px", "py")
