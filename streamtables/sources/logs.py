"""Keyed log sources: batch and streaming scans, seeks and heads.

A log is stored in the column layout of Spark's Kafka source, so the same job reads a
Parquet copy of a topic (``read``/``readStream`` with the declared envelope) or a live
topic (``format("kafka")`` with ``startingOffsets``).
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.schemas import ENVELOPE, ENVELOPE_COLUMNS


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a stored log, with the declared envelope (nothing inferred)."""
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)


def read_log_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """A log folder as a stream from the earliest file; new files are new records."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder).select(*ENVELOPE_COLUMNS)


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starts: dict[int, int] | None = None,
    streaming: bool = False,
) -> DataFrame:
    """A live topic through Spark's Kafka source (needs the Kafka connector on the classpath).

    ``starts`` maps partitions to inclusive start offsets; without it every partition is
    read from the earliest offset.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("includeHeaders", "true")
    if starts:
        reader = reader.option("assign", json.dumps({topic: sorted(starts)}))
        reader = reader.option("startingOffsets", json.dumps({topic: {str(p): o for p, o in starts.items()}}))
    else:
        reader = reader.option("subscribe", topic).option("startingOffsets", "earliest")
    return reader.load().select(*ENVELOPE_COLUMNS)


def seek(log: DataFrame, starts: dict[int, int]) -> DataFrame:
    """Records of the listed partitions from their start offsets (inclusive).

    The condition is a plain disjunction on ``partition`` and ``offset``, which the
    Parquet scan takes as pushed filters to skip row groups.
    """
    if not starts:
        return log.where(F.lit(False))
    cond = None
    for p, o in sorted(starts.items()):
        term = (F.col("partition") == F.lit(p)) & (F.col("offset") >= F.lit(o))
        cond = term if cond is None else cond | term
    return log.where(cond)


def head(log: DataFrame, n: int) -> DataFrame:
    """First ``n`` records in (timestamp, partition, offset) order, key and value as text."""
    return (
        log.orderBy("timestamp", "partition", "offset")
        .limit(n)
        .select(
            "partition",
            "offset",
            "timestamp",
            F.decode(F.col("key"), "UTF-8").alias("key"),
            F.decode(F.col("value"), "UTF-8").alias("value"),
        )
    )


def log_path(base_dir: str, name: str) -> str:
    """Path of a log stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")
