"""feedlake: a Spark-native lake for public-transport feed snapshots.

Raw JSON snapshots of three feeds (bike-dock availability, stop arrival
predictions and line status) are reshaped into three star schemas and
appended, idempotently, to Parquet tables that Spark SQL can query.

Layout:

* ``functions`` - column expressions (ISO time parsing, hour keys, strict
  integer casts, row hashes, JSON body shape).
* ``operators`` - reusable DataFrame -> DataFrame steps (pivots, survivor
  de-duplication, time dimensions, intervals, sequences, graphs).
* ``sources`` - readers for raw tables, JSON snapshot folders and the fetch
  job.
* ``marts`` - the three star-schema builders.
* ``sinks`` - the idempotent Parquet loader and SQL catalog.
* ``plans`` - ready-made jobs and reports taking ``(spark, raw_dir)``.
* ``streaming`` - incremental refresh with Structured Streaming.
"""

__version__ = "0.1.0"
