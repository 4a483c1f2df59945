"""The station network: stations as nodes, trips between them as edges.

Edges are aggregated to one row per station pair before any iteration, so the graph
jobs iterate over at most (stations x stations that trade trips) rows, never over trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators.graph import connected_components, label_propagation, pagerank
from spokes.plans.segmentation import cleaned_trips, merged_trips
from spokes.sources.tables import read_table


def trip_edges(trips: DataFrame) -> DataFrame:
    """``a, b, w``: trips from station a to station b (both known), self loops kept."""
    return (
        trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("a"), F.col("end_station_id").alias("b"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def station_components(merged: DataFrame, stations: DataFrame) -> DataFrame:
    """Components of stations linked by any trip, ignoring direction; nodes are all
    stations plus every station id seen in trips."""
    edges = trip_edges(merged)
    # A station seen only on trips whose other end is missing is still a node. Distinct
    # ids collapse map-side, so the node list costs one row per station and task.
    seen = merged.select(F.explode(F.array("start_station_id", "end_station_id")).alias("id")).where(
        F.col("id").isNotNull()
    )
    nodes = stations.select("id").unionByName(seen).distinct()
    return connected_components(nodes, edges).select(F.col("id").alias("station_id"), "component_id")


def station_pagerank(clean: DataFrame) -> DataFrame:
    return pagerank(trip_edges(clean)).select(F.col("id").alias("station_id"), "pagerank")


def station_communities(clean: DataFrame) -> DataFrame:
    """Stations grouped by label propagation over trip counts, with community sizes."""
    labels = label_propagation(trip_edges(clean))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("station_id"), F.col("label").alias("community_id"), "community_size"
    )


def station_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return station_components(merged_trips(spark, root), read_table(spark, root, "stations"))


def station_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return station_pagerank(cleaned_trips(spark, root))


def station_flow_communities(spark: SparkSession, root: str) -> DataFrame:
    return station_communities(cleaned_trips(spark, root))
