"""The demographic, station and bike-lane views as layers of one map."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.plans import runs, spatial_views
from spokes.sources.geojson import features, write_layer
from spokes.workspace import run_folder


def map_layers(demographics: DataFrame, stations: DataFrame, lanes: DataFrame) -> dict[str, DataFrame]:
    """The rows of the three views as GeoJSON features, by layer name."""
    return {
        "demographics": features(demographics, "zip_geom", "MultiPolygon", ("boundary_geom",)),
        "stations": features(stations, "station_geom", "Point"),
        "bike_lanes": features(lanes, "geom", "MultiLineString"),
    }


def map_layers_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Writes each layer as an output of its own; returns ``layer, feature`` of all of them."""
    folder = run_folder(spark, "map-layers")
    layers = map_layers(
        spatial_views.zip_demographics(spark, root), runs.station_profile(spark, root), spatial_views.clean_bike_lanes(spark, root)
    )
    written = [
        write_layer(layer, f"{folder}/{name}.geojsonl").select(F.lit(name).alias("layer"), "feature") for name, layer in layers.items()
    ]
    return reduce(DataFrame.unionByName, written)
