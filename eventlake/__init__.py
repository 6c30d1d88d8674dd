"""eventlake: turn raw JSON event logs into clean, partitioned Parquet tables with Spark.

Subpackages:

* ``functions`` - column expressions that read raw event text into typed values.
* ``operators`` - DataFrame operators: filters, flattening, schema conformance,
  latest-version de-duplication and typed domain rows.
* ``sources`` - JSON Lines scans, partitioned table storage and sinks.
* ``plans`` - load jobs, incremental merges, audits and reports.
* ``streaming`` - Structured Streaming ingestion and running counts.
* ``runs`` - ready-to-run jobs over a folder of input tables.
"""

__version__ = "0.1.0"
