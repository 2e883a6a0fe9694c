"""martflow: a real-time commerce warehouse and sensor/text stream jobs on Spark.

The package is layered the way the data flows:

* ``sources``   - readers that turn raw message tables (app logs, database change
  feeds, sensor CSV lines, text lines) into typed DataFrames, batch or stream.
* ``functions`` - Column-expression helpers (JSON field access, wall-clock
  formatting, exact money arithmetic, number-to-text rules).
* ``operators`` - DataFrame -> DataFrame building blocks (routing, dedup,
  first launch per day, as-of dimension joins, payment allocation, windows...).
* ``streaming`` - Structured Streaming jobs with checkpoints and replay-safe sinks.
* ``plans``     - end-to-end jobs taking ``(spark, folder)`` that read the raw
  tables and return the result DataFrame of one report or job.
"""

__version__ = "0.1.0"
