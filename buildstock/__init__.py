"""buildstock: PySpark jobs over a continental building-stock table.

The library is organised by what the code works on:

* ``sources``   – table readers with declared schemas (never inferred).
* ``functions`` – Column-level helpers: WKB geometry codec and measures,
  coordinate transforms, planar grids, code and key parsing.
* ``operators`` – DataFrame -> DataFrame building blocks: filters, attribute
  rules, statistics, spatial joins, components, conflation, evaluation,
  inventory, catalogue, telemetry, export and ingest.
* ``plans``     – named end-to-end jobs; each takes ``(spark, root)`` where
  ``root`` is the folder holding the tables, and returns a DataFrame.
* ``streaming`` – Structured Streaming jobs over the object-access feed.
"""

__all__ = ["session"]
