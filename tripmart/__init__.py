"""tripmart: compare bike-share and taxi trip durations across city zones with Spark.

The package lands raw bike trips, taxi trips, zone shapes and daily weather, assigns
bike endpoints to zones with a distributed point-in-polygon join, builds a star schema
and answers route-level questions, all as DataFrame plans over the full inputs.

Layout:
    functions/  Column-level building blocks (time parsing, rounding, projection, geometry)
    sources/    Readers for the raw inputs (Parquet, CSV, zipped CSV, zipped shapefiles)
    sinks/      Writers (landing tables, staged CSV, JDBC export)
    operators/  Reusable DataFrame operators (zone assignment, row ids, key checks)
    plans/      Analytical queries over landed data and the trip fact
    jobs/       End-to-end loads (ingest, mart build, full refresh, monthly load, upserts)
    streaming/  Structured Streaming versions of the loads and running aggregates
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
