"""Log jobs: scans, seeks, heads, de-duplication, compaction, retention, layout and lag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators import maintenance as M
from streamtables.sources.logs import head, log_path, read_log, seek
from streamtables.sources.tables import load

DAY_MS = 86_400_000
LOG_TABLES = ["quote_log", "pricing_log", "activity_log", "profile_log"]
# Logs whose offsets consumer groups commit against.
CONSUMED_LOGS = ["quote_log", "activity_log", "profile_log"]


def _log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_log(spark, log_path(base_dir, name))


def topic_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the quote log, bytes unchanged."""
    return _log(spark, base_dir, "quote_log")


def topic_seek(spark: SparkSession, base_dir: str, starts: dict[int, int] | None = None) -> DataFrame:
    """Records of chosen partitions from given offsets; default: lowest partition from 10."""
    log = _log(spark, base_dir, "quote_log")
    if starts is None:
        first = log.agg(F.min("partition").alias("p")).first()["p"]
        starts = {} if first is None else {int(first): 10}
    return seek(log, starts)


def stream_head(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` activity records in (timestamp, partition, offset) order."""
    return head(_log(spark, base_dir, "activity_log"), n)


def dedupe_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quote log without redelivered copies; the lowest offset of each copy group stays."""
    return M.dedupe_copies(_log(spark, base_dir, "quote_log"))


def compact_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile changelog compacted: last record per (partition, key), tombstones included."""
    return M.compact(_log(spark, base_dir, "profile_log"))


def purge_tombstones(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compacted profile changelog without keys whose last record is a delete."""
    return M.purge_tombstones(_log(spark, base_dir, "profile_log"))


def _as_of_us(log: DataFrame) -> int:
    """Largest record time of a log in epoch microseconds (a single value)."""
    row = log.agg(F.unix_micros(F.max("timestamp")).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"])


def retain_by_time(
    spark: SparkSession, base_dir: str, retention_ms: int = 7 * DAY_MS, as_of_us: int | None = None
) -> DataFrame:
    """Activity records no older than ``retention_ms`` before ``as_of`` (default: the newest record)."""
    log = _log(spark, base_dir, "activity_log")
    if as_of_us is None:
        as_of_us = _as_of_us(log)
    return M.retain_by_time(log, retention_ms, as_of_us)


def retain_by_size(spark: SparkSession, base_dir: str, budget: int = 1_000_000) -> DataFrame:
    """Per partition, the newest activity records that fit ``budget`` bytes of key plus value."""
    return M.retain_by_size(_log(spark, base_dir, "activity_log"), budget)


def retain_combined(
    spark: SparkSession,
    base_dir: str,
    retention_ms: int = 7 * DAY_MS,
    budget: int = 1_000_000,
    as_of_us: int | None = None,
) -> DataFrame:
    """Activity records kept by both the time and the size rule."""
    log = _log(spark, base_dir, "activity_log")
    if as_of_us is None:
        as_of_us = _as_of_us(log)
    return M.retain_combined(log, retention_ms, as_of_us, budget)


def partition_by_key(spark: SparkSession, base_dir: str, n: int = 6) -> DataFrame:
    """A layout of the activity log over ``n`` partitions: equal keys together, in order, dense offsets."""
    return M.assign_partitions(_log(spark, base_dir, "activity_log"), n)


def write_partitioned(layout: DataFrame, log: DataFrame, path: str) -> None:
    """Write a log laid out by ``assign_partitions`` as one folder per new partition.

    Each file holds a run of consecutive offsets, so several tasks write one partition.
    ``path`` must not exist yet; an existing folder is never replaced.
    """
    rows = log.join(layout.select("partition", "offset", "new_partition", "new_offset"), ["partition", "offset"])
    (
        rows.repartitionByRange("new_partition", "new_offset")
        .sortWithinPartitions("new_partition", "new_offset")
        .write.mode("errorifexists")
        .partitionBy("new_partition")
        .parquet(path)
    )


def all_logs(spark: SparkSession, base_dir: str, names=LOG_TABLES) -> DataFrame:
    """The named logs as one DataFrame."""
    frames = [_log(spark, base_dir, n) for n in names]
    return reduce(DataFrame.unionByName, frames)


def partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, bytes, offset and time range and tombstones per (topic, partition) of all logs."""
    return M.partition_profile(all_logs(spark, base_dir))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group and partition: latest committed offset, log end and lag."""
    commits = load(spark, base_dir, "offset_commits")
    logs = all_logs(spark, base_dir, CONSUMED_LOGS).select("topic", "partition", "offset")
    return M.consumer_lag(commits, logs)


def consumer_lag_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group and topic: total and largest lag, severity and partitions over the warning."""
    return M.lag_alerts(consumer_lag(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ENV = 'topic, "partition", "offset", key, value, "timestamp", headers'

TOPIC_SCAN_SQL = f"SELECT {_ENV} FROM quote_log"
TOPIC_SEEK_SQL = f"""SELECT {_ENV} FROM quote_log
WHERE "partition" = (SELECT min("partition") FROM quote_log) AND "offset" >= 10"""
STREAM_HEAD_SQL = """SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value
FROM activity_log ORDER BY "timestamp", "partition", "offset" LIMIT 10"""
DEDUPE_REDELIVERIES_SQL = f"""SELECT {_ENV} FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", key, value, "timestamp", headers
                                 ORDER BY "offset") AS rn
    FROM quote_log) WHERE rn = 1"""
COMPACT_LOG_SQL = f"""SELECT {_ENV} FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
    FROM profile_log WHERE key IS NOT NULL) WHERE rn = 1"""
PURGE_TOMBSTONES_SQL = f"""SELECT {_ENV} FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
    FROM profile_log WHERE key IS NOT NULL) WHERE rn = 1 AND value IS NOT NULL"""
RETAIN_BY_TIME_SQL = f"""SELECT {_ENV} FROM activity_log
WHERE epoch_us("timestamp") >= (SELECT max(epoch_us("timestamp")) FROM activity_log) - 7 * 86400000000"""
_SIZED = """sized AS (
    SELECT *, sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))
              OVER (PARTITION BY "partition" ORDER BY "offset" DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS newer
    FROM activity_log)"""
RETAIN_BY_SIZE_SQL = f"WITH {_SIZED} SELECT {_ENV} FROM sized WHERE newer <= 1000000"
RETAIN_COMBINED_SQL = f"""WITH {_SIZED} SELECT {_ENV} FROM sized WHERE newer <= 1000000
AND epoch_us("timestamp") >= (SELECT max(epoch_us("timestamp")) FROM activity_log) - 7 * 86400000000"""
PARTITION_PROFILE_SQL = """
SELECT topic, "partition", count(*) AS records,
       CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM (SELECT * FROM quote_log UNION ALL SELECT * FROM pricing_log
      UNION ALL SELECT * FROM activity_log UNION ALL SELECT * FROM profile_log)
GROUP BY topic, "partition"
"""
_LAG = """
ends AS (
    SELECT topic, "partition", max("offset") + 1 AS log_end_offset
    FROM (SELECT topic, "partition", "offset" FROM quote_log
          UNION ALL SELECT topic, "partition", "offset" FROM activity_log
          UNION ALL SELECT topic, "partition", "offset" FROM profile_log)
    GROUP BY topic, "partition"
),
cur AS (
    SELECT group_id, topic, "partition",
           arg_max(committed_offset, (commit_time, committed_offset)) AS current_offset
    FROM offset_commits GROUP BY group_id, topic, "partition"
),
lag AS (
    SELECT c.group_id, c.topic, c."partition", c.current_offset,
           CAST(coalesce(e.log_end_offset, 0) AS BIGINT) AS log_end_offset,
           CAST(coalesce(e.log_end_offset, 0) AS BIGINT) - c.current_offset AS lag
    FROM cur c LEFT JOIN ends e ON c.topic = e.topic AND c."partition" = e."partition"
)
"""
CONSUMER_LAG_SQL = f"WITH {_LAG} SELECT * FROM lag"
CONSUMER_LAG_ALERTS_SQL = f"""WITH {_LAG}
SELECT group_id, topic, CAST(sum(lag) AS BIGINT) AS total_lag, max(lag) AS max_lag,
       CASE WHEN max(lag) >= 10000 THEN 'critical' WHEN max(lag) >= 1000 THEN 'warning' ELSE 'ok' END AS severity,
       count(*) FILTER (WHERE lag >= 1000) AS partitions_over
FROM lag GROUP BY group_id, topic"""
