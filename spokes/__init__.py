"""spokes: bike-share trip, demographic and spatial analytics on Spark DataFrames.

Subpackages:

- ``sources``    reading the trip, station, lane and city tables; writing results.
- ``functions``  Column expressions: calendar age, seasons, title case, percent labels,
                 map projection, distances and bearings.
- ``operators``  reusable DataFrame operators: grid spatial joins, null profiles,
                 top-k, graph algorithms and sessionization.
- ``plans``      the end-to-end analyses (segmentation reports, spatial views,
                 data quality, network and model jobs).
- ``streaming``  Structured Streaming ingest and windowed counts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
