"""streamtables: stream and table analytics for keyed event logs, on Spark.

The library turns keyed, partitioned logs (Kafka-source layout stored as Parquet, or a
live Kafka topic) into typed streams and tables: it decodes and validates JSON records,
joins events to the reference data in force at their time, maintains running and
windowed aggregates and keyed snapshots, replicates database tables incrementally, and
runs compaction, retention, lag and metric jobs.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst plans
it and the same code serves batch replays and Structured Streaming where Spark allows.
"""

__version__ = "0.1.0"
