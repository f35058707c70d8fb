"""gaugeflow: sensor telemetry analytics on Spark.

Composable DataFrame operators, shared by batch jobs and Structured Streaming,
that turn keyed message-log records carrying JSON sensor readings into a
partitioned raw / curated / consumption lake, plus the reports, lookups and log
audits built on top of it.

Layout:

* ``functions``  column expressions (strict JSON fields, time, text)
* ``sources``    readers: message-log records, keyed console lines, lake zones
* ``sinks``      writers: lake zones, reports, message-log records
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, root)``, where ``root`` holds
                 the input tables as ``<root>/<table>.parquet``
* ``streaming``  streaming sources, sinks, checkpoints and query lifecycle
"""

__version__ = "0.1.0"
