"""sightline: Spark-native analytics for dated, located observations.

The library turns raw sighting exports (one row per observation of a taxon
at a place and date) and pre-aggregated world counts into typed tables,
quality audits, rankings, calendar series, map tables, correlations, exact
summaries, linear trends and month-by-month seasonal forecasts.  Every
analysis is a lazy DataFrame transformation, so one job covers every taxon
and area at once and runs unchanged from a laptop to a large cluster.

Layout
------
sources     typed ingest of delimited exports, Parquet tables
functions   column expressions: date repair, number checks, statistics
operators   reusable DataFrame -> DataFrame building blocks
plans       the reports, audits and preparation jobs built from them
streaming   Structured Streaming versions of preparation and counting
"""

__version__ = "0.1.0"
