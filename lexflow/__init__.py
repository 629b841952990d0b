"""lexflow: Spark-native ingestion and analytics for statute data.

The library turns landed API responses, acquired documents and a keyed event
log into law, content and article tables, and offers search, statistics,
data-quality, key-balance and alert reports over them. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions; the
``plans`` package wires them to named tables in a folder.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
