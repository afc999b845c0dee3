"""fareway: a PySpark analytics engine for taxi-trip warehouses and their message logs.

The package is a set of plain functions over DataFrames and Columns:

* ``sources``   reading and writing tables (Parquet, CSV, JSON pages, JDBC) and storage layouts
* ``functions`` column expressions (keys, fingerprints, labels, time arithmetic)
* ``operators`` generic relational, loading, quality and message operators
* ``plans``     the taxi models, marts, analyses and load jobs composed from the above
* ``streaming`` Structured Streaming jobs and sinks over message envelopes
"""

__version__ = "0.1.0"
