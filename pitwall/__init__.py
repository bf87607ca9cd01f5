"""pitwall: race-timing analytics on Apache Spark.

Versioned timing feeds (sessions, rosters, laps, stints, pit stops, positions,
weather, telemetry, race control, championship state) are reduced to their
current records, staged, and turned into dimensions, facts and aggregates,
with data-quality checks, contract-gated landing, an ingest manifest,
partitioned exports and Structured Streaming jobs around them.

Every transformation is a plain function from DataFrames to a DataFrame; the
job functions in :mod:`pitwall.jobs` wire them to Parquet tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
