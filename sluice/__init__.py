"""sluice: batch ETL and data-quality monitoring for sensor readings on Apache Spark.

The library is a set of functions from DataFrame to DataFrame built on Spark's
built-in expressions, so every step runs inside Catalyst and whole-stage code
generation and scales from a laptop to a cluster:

* ``sluice.sources``   - reading, generating, parsing and publishing tables
* ``sluice.functions`` - column expressions (value bands, UTC calendar, CSV fields)
* ``sluice.operators`` - enrichment, aggregation, quality checks, outliers,
  re-send resolution, corrections, approximate profiles and learned baselines
* ``sluice.plans``     - multi-step jobs: the readings ETL, the monitor,
  deployment checks, incremental and partitioned loads
* ``sluice.streaming`` - the same work as Structured Streaming queries
* ``sluice.jobs``      - one function per named job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
