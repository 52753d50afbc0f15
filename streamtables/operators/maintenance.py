"""Log maintenance as table jobs: compaction, retention, re-partitioning, profiles, lag.

A broker compacts and expires whole segments, eventually.  These jobs give the exact
per-record result of each rule, as Spark aggregates and windows over the stored log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.functions import byte_len
from streamtables.operators.ordered import DEFAULT_BLOCK, dense_position, suffix_sum
from streamtables.operators.tables import latest_per_key
from streamtables.schemas import ENVELOPE_COLUMNS
from streamtables.sinks.staging import staged


def compact(log: DataFrame) -> DataFrame:
    """Last record of each (partition, key), tombstones included; keyless records dropped."""
    keyed = log.where(F.col("key").isNotNull())
    return latest_per_key(keyed, ["partition", "key"], ["offset"]).select(*ENVELOPE_COLUMNS)


def purge_tombstones(log: DataFrame) -> DataFrame:
    """Compact, *then* drop keys whose last record is a delete."""
    return compact(log).where(F.col("value").isNotNull())


def dedupe_copies(log: DataFrame) -> DataFrame:
    """Drop redelivered copies: equal key, value, timestamp and headers in one partition.

    The lowest offset of each group of copies stays.  Nulls compare equal, as grouping
    treats them.  A hash aggregate with a partial step: copies meet map-side first.
    """
    group = ["topic", "partition", "key", "value", "timestamp", "headers"]
    return log.groupBy(*group).agg(F.min("offset").alias("offset")).select(*ENVELOPE_COLUMNS)


def record_digest() -> Column:
    """One text for all copies of a log record, from its key, value and headers; null differs from empty."""
    parts = [F.coalesce(F.hex(c), F.lit("-")) for c in ("key", "value")]
    headers = F.to_json(F.transform("headers", lambda h: F.array(h["key"], F.hex(h["value"]))))
    return F.sha2(F.concat_ws("|", *parts, F.coalesce(headers, F.lit("-"))), 256)


def retain_by_time(log: DataFrame, retention_ms: int, as_of_us: int) -> DataFrame:
    """Records with ``timestamp >= as_of - retention`` (inclusive).

    ``as_of`` is a literal, so the condition reaches the Parquet scan as a pushed filter.
    """
    cutoff_us = as_of_us - retention_ms * 1000
    return log.where(F.col("timestamp") >= F.timestamp_micros(F.lit(cutoff_us)))


def _within_budget(log: DataFrame, budget: int, block: int) -> DataFrame:
    """Per partition, the records newer than the newest one that no longer fits ``budget``.

    Only positions and sizes are shuffled; the records themselves are filtered where they lie.
    """
    sizes = log.select("partition", "offset", (byte_len(F.col("key")) + byte_len(F.col("value"))).alias("_size"))
    newer = suffix_sum(staged(sizes, "record-sizes"), "partition", "offset", "_size", out="_newer_bytes", block=block)
    too_old = newer.where(F.col("_newer_bytes") > F.lit(budget)).groupBy("partition").agg(F.max("offset").alias("_cut"))
    # one row per log partition
    rows = log.join(F.broadcast(too_old), "partition", "left")
    return rows.where(F.col("_cut").isNull() | (F.col("offset") > F.col("_cut")))


def retain_by_size(log: DataFrame, budget: int, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per partition, the newest records whose total size with all newer ones fits ``budget``."""
    return _within_budget(log, budget, block).select(*ENVELOPE_COLUMNS)


def retain_combined(log: DataFrame, retention_ms: int, as_of_us: int, budget: int, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Records kept by both rules; the size rule counts every record, not only recent ones."""
    return retain_by_time(_within_budget(log, budget, block), retention_ms, as_of_us).select(*ENVELOPE_COLUMNS)


def assign_partitions(log: DataFrame, n: int, block: int = DEFAULT_BLOCK, rule=None) -> DataFrame:
    """Lay a log out over ``n`` partitions; equal keys share one and keep their order.

    ``new_partition`` is ``rule`` (a Column) when given, else a hash of the key; keyless
    records are spread by a hash of their position.  ``new_offset`` numbers each new
    partition 0, 1, 2, ... in (old partition, old offset) order, which keeps every key's
    order since a key lives in one old partition.
    """
    if rule is None:
        rule = F.when(
            F.col("key").isNotNull(), F.pmod(F.xxhash64(F.col("key")), F.lit(n))
        ).otherwise(F.pmod(F.xxhash64(F.col("partition"), F.col("offset")), F.lit(n)))
    placed = log.select(
        "partition", "offset", "key", rule.cast("int").alias("new_partition"),
    ).withColumn(
        "_blk",
        F.col("partition").cast("long") * F.lit(1 << 40) + F.floor(F.col("offset") / F.lit(block)),
    )
    numbered = dense_position(placed, "new_partition", ["partition", "offset"], "_blk", out="new_offset")
    return numbered.select("partition", "offset", "key", "new_partition", "new_offset")


def partition_profile(log: DataFrame) -> DataFrame:
    """Records, bytes, offset and time range and tombstones per (topic, partition)."""
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(byte_len(F.col("key")) + byte_len(F.col("value"))).cast("long").alias("bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
    )


def consumer_lag(commits: DataFrame, logs: DataFrame) -> DataFrame:
    """Per (group, topic, partition): latest committed offset, log end and their difference."""
    current = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.col("committed_offset"), F.struct("commit_time", "committed_offset")).alias("current_offset")
    )
    ends = logs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))
    joined = current.join(ends, ["topic", "partition"], "left")
    end = F.coalesce(F.col("log_end_offset"), F.lit(0)).cast("long")
    return joined.select(
        "group_id", "topic", "partition", "current_offset",
        end.alias("log_end_offset"),
        (end - F.col("current_offset")).alias("lag"),
    )


def lag_alerts(lag: DataFrame, warning: int = 1000, critical: int = 10000) -> DataFrame:
    """Per (group, topic): total and largest partition lag, severity and partitions over."""
    agg = lag.groupBy("group_id", "topic").agg(
        F.sum("lag").cast("long").alias("total_lag"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") >= F.lit(warning)).alias("partitions_over"),
    )
    severity = (
        F.when(F.col("max_lag") >= F.lit(critical), "critical")
        .when(F.col("max_lag") >= F.lit(warning), "warning")
        .otherwise("ok")
    )
    return agg.select("group_id", "topic", "total_lag", "max_lag", severity.alias("severity"), "partitions_over")
