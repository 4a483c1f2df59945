"""Geometry as nested Spark types, and the planar measurements the spatial views use.

Types: a point is ``struct<x:double, y:double>`` (x is longitude or easting); a line is
``array<array<point>>`` (parts, vertices); a polygon is ``array<array<array<point>>>``
(parts; closed rings, shell first, then holes).

Projection: degrees to metres on a northern UTM zone of the GRS80 ellipsoid, using the
Krueger series to fourth order in the third flattening (Karney, "Transverse Mercator
with an accuracy of a few nanometers", J. Geodesy 85, 2011). WGS84 and NAD83 are treated
as one datum. The projection is computed in staged ``withColumns`` steps so that each
expression tree stays small enough for codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# GRS80 ellipsoid and the UTM grid constants.
SEMI_MAJOR = 6378137.0
FLATTENING = 1 / 298.257222101
SCALE = 0.9996
FALSE_EASTING = 500000.0
DEFAULT_UTM_ZONE = 16

_N = FLATTENING / (2 - FLATTENING)
_E = math.sqrt(FLATTENING * (2 - FLATTENING))
_RECTIFYING = SEMI_MAJOR / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
# Krueger series coefficients alpha_1..alpha_4 for the forward projection.
_ALPHA = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)


def central_meridian(zone: int) -> float:
    return 6.0 * zone - 183.0


def with_utm(
    df: DataFrame,
    lon: str | Column,
    lat: str | Column,
    easting: str = "easting",
    northing: str = "northing",
    zone: int = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Adds ``easting`` and ``northing`` in metres for longitude/latitude in degrees.

    NULL coordinates give NULL metres. Works on any row layout: station rows, exploded
    lane vertices or segment end points.
    """
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    tmp = "__utm_"
    k0a = SCALE * _RECTIFYING
    staged = df.withColumns(
        {
            f"{tmp}lam": F.radians(lon - F.lit(central_meridian(zone))),
            f"{tmp}sphi": F.sin(F.radians(lat)),
        }
    )
    staged = staged.withColumn(
        f"{tmp}t",
        F.sinh(F.atanh(F.col(f"{tmp}sphi")) - F.lit(_E) * F.atanh(F.lit(_E) * F.col(f"{tmp}sphi"))),
    )
    staged = staged.withColumns(
        {
            f"{tmp}xi": F.atan2(F.col(f"{tmp}t"), F.cos(F.col(f"{tmp}lam"))),
            f"{tmp}eta": F.atanh(
                F.sin(F.col(f"{tmp}lam")) / F.sqrt(F.lit(1.0) + F.col(f"{tmp}t") * F.col(f"{tmp}t"))
            ),
        }
    )
    xi, eta = F.col(f"{tmp}xi"), F.col(f"{tmp}eta")
    east = eta
    north = xi
    for j, alpha in enumerate(_ALPHA, start=1):
        east = east + F.lit(alpha) * F.cos(xi * (2 * j)) * F.sinh(eta * (2 * j))
        north = north + F.lit(alpha) * F.sin(xi * (2 * j)) * F.cosh(eta * (2 * j))
    staged = staged.withColumns(
        {
            easting: F.lit(FALSE_EASTING) + F.lit(k0a) * east,
            northing: F.lit(k0a) * north,
        }
    )
    return staged.drop(f"{tmp}lam", f"{tmp}sphi", f"{tmp}t", f"{tmp}xi", f"{tmp}eta")


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.hypot(x2 - x1, y2 - y1)


def point_segment_distance(
    px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column
) -> Column:
    """Least planar distance from a point to a segment; a zero-length segment is a point."""
    dx, dy = x2 - x1, y2 - y1
    length2 = dx * dx + dy * dy
    t = F.when(length2 == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - x1) * dx + (py - y1) * dy) / length2))
    )
    return F.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def bearing_degrees(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Bearing of point 2 seen from point 1, clockwise from grid north, in [0, 360).
    NULL for coincident points."""
    dx, dy = x2 - x1, y2 - y1
    return F.when((dx == 0) & (dy == 0), F.lit(None).cast("double")).otherwise(
        F.pmod(F.degrees(F.atan2(dx, dy)), F.lit(360.0))
    )


def compass_direction(bearing: Column) -> Column:
    """North over 315 or under 45, East 45-135, South 135-225, West 225-315, open ranges;
    exactly 45, 135, 225 or 315, or a NULL bearing, gives NULL."""
    return (
        F.when((bearing > 315) | (bearing < 45), F.lit("North"))
        .when((bearing > 45) & (bearing < 135), F.lit("East"))
        .when((bearing > 135) & (bearing < 225), F.lit("South"))
        .when((bearing > 225) & (bearing < 315), F.lit("West"))
    )


# ---------------------------------------------------------------------------------------
# Exact predicates on stored coordinates. Orientation tests use cross products, never
# division, so points exactly on an edge are recognised as such.


def _cross(ax, ay, bx, by, px, py) -> Column:
    """(b - a) x (p - a): positive when p lies left of the directed line a->b."""
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def on_segment(px, py, ax, ay, bx, by) -> Column:
    return (
        (_cross(ax, ay, bx, by, px, py) == 0)
        & (px >= F.least(ax, bx))
        & (px <= F.greatest(ax, bx))
        & (py >= F.least(ay, by))
        & (py <= F.greatest(ay, by))
    )


def _ring_edges(ring: Column) -> Column:
    return F.sequence(F.lit(0), F.size(ring) - 2)


def on_ring(px: Column, py: Column, ring: Column) -> Column:
    """True when the point lies on an edge or vertex of a closed ring."""
    return F.exists(
        _ring_edges(ring),
        lambda i: on_segment(px, py, ring[i]["x"], ring[i]["y"], ring[i + 1]["x"], ring[i + 1]["y"]),
    )


def ring_crossings(px: Column, py: Column, ring: Column) -> Column:
    """Number of ring edges crossed by the ray from the point towards +x (even-odd rule,
    half-open in y so that vertices are counted once)."""

    def crosses(i):
        a, b = ring[i], ring[i + 1]
        straddles = (a["y"] > py) != (b["y"] > py)
        side = _cross(a["x"], a["y"], b["x"], b["y"], px, py)
        return straddles & ((side > 0) == (b["y"] > a["y"]))

    return F.aggregate(
        _ring_edges(ring), F.lit(0), lambda acc, i: acc + F.when(crosses(i), 1).otherwise(0)
    )


def _strictly_inside_ring(px: Column, py: Column, ring: Column) -> Column:
    return (~on_ring(px, py, ring)) & (F.pmod(ring_crossings(px, py, ring), F.lit(2)) == 1)


def polygon_contains(polygon: Column, px: Column, py: Column) -> Column:
    """Interior containment: the point is inside the shell of some part, strictly, and
    neither inside nor on any of that part's holes."""
    return F.exists(
        polygon,
        lambda part: _strictly_inside_ring(px, py, part[0])
        & F.forall(
            F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))),
            lambda hole: (~on_ring(px, py, hole))
            & (F.pmod(ring_crossings(px, py, hole), F.lit(2)) == 0),
        ),
    )


def on_polygon_boundary(polygon: Column, px: Column, py: Column) -> Column:
    """True when the point lies on any ring (shell or hole) of any part."""
    return F.exists(polygon, lambda part: F.exists(part, lambda ring: on_ring(px, py, ring)))


def segments_intersect(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """Closed segments a-b and c-d share at least one point (touching and collinear
    overlap included)."""
    d1 = F.signum(_cross(cx, cy, dx, dy, ax, ay))
    d2 = F.signum(_cross(cx, cy, dx, dy, bx, by))
    d3 = F.signum(_cross(ax, ay, bx, by, cx, cy))
    d4 = F.signum(_cross(ax, ay, bx, by, dx, dy))
    proper = (d1 * d2 < 0) & (d3 * d4 < 0)
    return (
        proper
        | on_segment(ax, ay, cx, cy, dx, dy)
        | on_segment(bx, by, cx, cy, dx, dy)
        | on_segment(cx, cy, ax, ay, bx, by)
        | on_segment(dx, dy, ax, ay, bx, by)
    )


def ring_area(ring: Column) -> Column:
    """Signed planar area of a closed ring, positive when it runs anticlockwise. Measured
    from the ring's first vertex, so that far-off coordinates cost no precision."""
    x0, y0 = ring[0]["x"], ring[0]["y"]
    twice = F.aggregate(
        _ring_edges(ring),
        F.lit(0.0),
        lambda acc, i: acc
        + (ring[i]["x"] - x0) * (ring[i + 1]["y"] - y0)
        - (ring[i + 1]["x"] - x0) * (ring[i]["y"] - y0),
    )
    return F.when(F.size(ring) > 3, twice / 2).otherwise(F.lit(0.0))


def polygon_area(polygon: Column) -> Column:
    """Planar area of a polygon: its shells less their holes, whichever way the rings run."""

    def part_area(part: Column) -> Column:
        rings = F.aggregate(part, F.lit(0.0), lambda acc, ring: acc + F.abs(ring_area(ring)))
        return 2 * F.abs(ring_area(part[0])) - rings

    return F.aggregate(polygon, F.lit(0.0), lambda acc, part: acc + part_area(part))


def _coords(geom: Column, field: str, depth: int) -> Column:
    flat = geom
    for _ in range(depth - 1):
        flat = F.flatten(flat)
    return F.transform(flat, lambda p: p[field])


def bbox(geom: Column, depth: int) -> dict[str, Column]:
    """Bounding box of a line (depth 2) or polygon (depth 3)."""
    xs, ys = _coords(geom, "x", depth), _coords(geom, "y", depth)
    return {
        "min_x": F.array_min(xs),
        "max_x": F.array_max(xs),
        "min_y": F.array_min(ys),
        "max_y": F.array_max(ys),
    }
