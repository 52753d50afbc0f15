"""Remove deleted users from the activity history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions import utf8_text
from streamtables.operators import decode as D
from streamtables.operators.tables import latest_per_key
from streamtables.plans.activity import _DECODED, _PROFILES
from streamtables.schemas import ENVELOPE_COLUMNS
from streamtables.sinks.snapshots import VersionedTable
from streamtables.sources.tables import load


def deleted_users(profile_log: DataFrame) -> DataFrame:
    """``user``, the keys whose last profile record is a delete."""
    records = D.profile_records(profile_log).where(F.col("_key").isNotNull())
    last = latest_per_key(records.select("_key", "_offset", "_delete"), ["_key"], ["_offset"])
    return last.where("_delete").select(F.col("_key").alias("user"))


def with_owners(activity_log: DataFrame) -> DataFrame:
    """Every record with its users: ``_by_key`` from the record key and ``_by_value`` from the decoded event."""
    by_key, text = utf8_text(F.col("key")).alias("_by_key"), F.lit(None).cast("string").alias("_by_value")
    decoded = D.classify_activity(activity_log)
    by_value = F.when(F.col("_ok"), F.col("user_id").cast("string")).alias("_by_value")
    silent = activity_log.where(F.col("value").isNull()).select(*ENVELOPE_COLUMNS, by_key, text)
    return decoded.select(*ENVELOPE_COLUMNS, by_key, by_value).unionByName(silent)


def erase_users(activity_log: DataFrame, users: DataFrame) -> DataFrame:
    """The records that belong to none of ``users``, unchanged.

    Two equi-joins rather than one on either condition, which would compare every record with
    every user.  Spark sends the users to every executor if they are few; else it filters
    the log by a Bloom filter of them before it is shuffled.
    """
    rest = with_owners(activity_log)
    for owner in ("_by_key", "_by_value"):
        rest = rest.join(users, F.col(owner) == F.col("user"), "left_anti")
    return rest.select(*ENVELOPE_COLUMNS)


def publish_erasure(activity_log: DataFrame, users: DataFrame, table: VersionedTable) -> dict[str, int]:
    """Publish the cleaned log as the next version of ``table``; readers see the old one until it is whole.

    Returns how many records were removed, and how many name no user at all.
    """
    table.publish(erase_users(activity_log, users))
    kept = table.read()
    unowned = with_owners(activity_log).where(F.col("_by_key").isNull() & F.col("_by_value").isNull()).count()
    return {"removed": activity_log.count() - (0 if kept is None else kept.count()), "without_user": unowned}


def erase_deleted_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The activity log without all records of users whose profile has been deleted."""
    return erase_users(load(spark, base_dir, "activity_log"), deleted_users(load(spark, base_dir, "profile_log")))


ERASE_DELETED_USERS_SQL = f"""WITH {_DECODED}, {_PROFILES},
deleted AS (SELECT user_key FROM profile_records GROUP BY user_key HAVING arg_max(del, _offset)),
owned AS (SELECT _partition, _offset, CAST(user_id AS VARCHAR) AS user_text FROM activity_decode)
SELECT a.* FROM activity_log a LEFT JOIN owned o ON o._partition = a."partition" AND o._offset = a."offset"
WHERE (a.key IS NULL OR decode(a.key) NOT IN (SELECT user_key FROM deleted WHERE user_key IS NOT NULL))
  AND (o.user_text IS NULL OR o.user_text NOT IN (SELECT user_key FROM deleted WHERE user_key IS NOT NULL))"""
