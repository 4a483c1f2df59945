"""Map layers as GeoJSON (RFC 7946): one feature a line, written by many tasks at once.

A layer of one feature a line can be read by common map tools and split at any line, where a
single feature collection would have to be written and read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Nesting of arrays above a position, for each kind of geometry.
DEPTHS = {"Point": 0, "MultiLineString": 2, "MultiPolygon": 3}


def _positions(geom: Column, depth: int) -> Column:
    """Points as ``[x, y]``, in the order stored."""
    if depth == 0:
        return F.array(geom["x"], geom["y"])
    return F.transform(geom, lambda inner: _positions(inner, depth - 1))


def features(rows: DataFrame, geom: str, kind: str, leave_out: tuple[str, ...] = ()) -> DataFrame:
    """``feature``: each row as one GeoJSON Feature. All columns but the geometry and those
    left out become properties; NULLs are written as null. Numbers keep every digit they need
    to read back as the same value."""
    shape = F.struct(F.lit(kind).alias("type"), _positions(F.col(geom), DEPTHS[kind]).alias("coordinates"))
    properties = F.struct(*[F.col(c) for c in rows.columns if c != geom and c not in leave_out])
    feature = F.struct(
        F.lit("Feature").alias("type"), F.when(F.col(geom).isNotNull(), shape).alias("geometry"), properties.alias("properties")
    )
    return rows.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def write_layer(layer: DataFrame, path: str) -> DataFrame:
    """Writes ``feature`` lines as text at ``path`` and returns the layer read back."""
    layer.write.mode("overwrite").text(path)
    return layer.sparkSession.read.text(path).withColumnRenamed("value", "feature")
