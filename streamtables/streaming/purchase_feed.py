"""A live feed of purchases with the buyer's profile and running totals.

Two streams collect purchases and profile changes in tables.  A purchase leaves the waiting table
when both logs have passed its time by the late bound: then the profile in force at that time is
known, and so are all earlier purchases of the buyer.  Released purchases form consecutive slices
of record time.  A record that the producer sent again has the time of the first one, so copies
always meet in one slice, however many batches lie between them, and nothing has to be remembered
about earlier slices but a total for each buyer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.functions import money
from streamtables.operators import decode as D
from streamtables.operators.maintenance import record_digest
from streamtables.operators.windows import DAY_MS, running_totals
from streamtables.plans import activity as A
from streamtables.sinks.marks import MarkStore
from streamtables.sinks.snapshots import VersionedTable
from streamtables.sources.logs import read_log_stream
from streamtables.streaming.live import run_profile_versions, run_to_end

COLUMNS = ["user_id", "amount", "country", "event_time", "userName", "userTier", "purchase_count", "total_spent", "avg_spent", "_partition", "_offset", "_ts"]
_WAITING = [*D.ACTIVITY_COLUMNS, *D.META_COLUMNS, "copy_of"]
_START = {"slice": -1, "until": -(1 << 62), "done": -1}


class PurchaseFeed:
    """The tables of the feed under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.waiting = VersionedTable(spark, os.path.join(root, "waiting_purchases"))
        self.clock = VersionedTable(spark, os.path.join(root, "activity_clock"), key=["clock"], buckets=1)
        self.profiles = VersionedTable(spark, os.path.join(root, "profile_records"))
        self.counted = VersionedTable(spark, os.path.join(root, "counted_purchases"))
        self.totals = VersionedTable(spark, os.path.join(root, "buyer_totals"), key=["user_id"])
        self.feed = VersionedTable(spark, os.path.join(root, "purchase_feed"))
        self.progress = MarkStore(spark, os.path.join(root, "feed_progress"))


def _collect_purchases(spark: SparkSession, source: str, root: str) -> None:
    tables = PurchaseFeed(spark, root)
    records = D.classify_activity(read_log_stream(spark, source))

    def write(batch: DataFrame, batch_id: int) -> None:
        buys = batch.where("_ok").where(F.col("event_type") == "PURCHASE").where(F.col("user_id").isNotNull())
        tables.waiting.append(buys.withColumn("copy_of", record_digest()).select(*_WAITING), batch_id)
        latest = batch.groupBy(F.lit("record").alias("clock")).agg(F.max(F.unix_micros("_ts")).alias("latest"))
        tables.clock.merge(latest, lambda rows: rows.groupBy("clock").agg(F.max("latest").alias("latest")), batch_id)

    run_to_end(records.writeStream.foreachBatch(write), os.path.join(root, "ckpt-feed-purchases"), "feed_purchases")


def _passed(tables: PurchaseFeed, late_ms: int, finished: bool) -> int | None:
    """The record time, in microseconds, up to which purchases can leave."""
    clock, profiles = tables.clock.read(), tables.profiles.read()
    if clock is None or profiles is None and not finished:
        return None
    activity = clock.first()["latest"]
    if finished:
        return activity
    return min(activity, profiles.agg(F.max(F.unix_micros("timestamp"))).first()[0]) - late_ms * 1000


def _release(tables: PurchaseFeed, late_ms: int, finished: bool) -> None:
    progress = tables.progress.load(_START)
    if progress["done"] == progress["slice"]:
        until = _passed(tables, late_ms, finished)
        if until is None or until <= progress["until"]:
            return
        # the slice is written down before it is worked on: after a failure the same one is made again
        progress = {"slice": progress["slice"] + 1, "from": progress["until"], "until": until, "done": progress["done"]}
        tables.progress.save(progress)
    number, waiting = progress["slice"], tables.waiting.read()
    if waiting is not None:
        us = F.unix_micros("_ts")
        own = waiting.where((us > progress["from"]) & (us <= progress["until"]))
        copies = Window.partitionBy("_partition", "_ts", "copy_of").orderBy("_offset")
        once = own.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy", "copy_of")
        measures = {"sum": money(F.col("amount")), "n": F.col("amount").isNotNull().cast("long")}
        counted = running_totals(once.withColumn("_ms", F.unix_millis("_ts")), "user_id", ["_ms", "_ts", "_partition", "_offset"], measures)
        earlier = tables.totals.read()
        if earlier is not None:
            counted = counted.join(earlier, "user_id", "left")
            for run, total in (("_run_count", "count"), ("_run_n", "n"), ("_run_sum", "sum")):
                both = F.coalesce(run, F.lit(0)) + F.coalesce(total, F.lit(0))
                counted = counted.withColumn(run, F.when(F.col(run).isNotNull() | F.col(total).isNotNull(), both))
        columns = [*D.ACTIVITY_COLUMNS, *D.META_COLUMNS, F.col("_run_count"), F.col("_run_n").cast("long").alias("_run_n"), F.col("_run_sum").cast("decimal(38,12)").alias("_run_sum")]
        tables.counted.append(counted.select(*columns, F.lit(number).alias("_slice")), number)
    counted = tables.counted.read()
    if counted is not None:
        counted = counted.where(F.col("_slice") == number)
        last = counted.groupBy("user_id").agg(F.max("_run_count").alias("count"), F.max("_run_n").alias("n"), F.max_by("_run_sum", "_run_count").alias("sum"))
        tables.totals.merge(last, lambda rows: rows.groupBy("user_id").agg(F.max("count").alias("count"), F.max("n").alias("n"), F.max_by("sum", "count").alias("sum")), number)
        profiles = tables.profiles.read()
        if profiles is not None:
            found = A.build_enriched_purchases(counted, A.build_profile_ranges(profiles))
            totals = counted.select(
                "_partition", "_offset", F.col("_run_count").alias("purchase_count"), F.col("_run_sum").cast("double").alias("total_spent"),
                (F.col("_run_sum") / F.when(F.col("_run_n") > 0, F.col("_run_n"))).cast("double").alias("avg_spent"),
            )
            tables.feed.append(found.join(totals, ["_partition", "_offset"]).select(*COLUMNS), number)
    tables.progress.save({**progress, "done": number})


def run_purchase_feed(
    spark: SparkSession, activity: str | None, profiles: str | None, root: str, late_ms: int = DAY_MS, finished: bool = False
) -> None:
    """Read what is new in both log folders and release the purchases that are complete.

    Run again after a stop, it goes on from saved progress.  A log that has no folder yet is
    given as None.  With ``finished`` no more records are expected, and all purchases leave.
    Records that come more than ``late_ms`` behind the latest one of their log may be left out.
    Purchases without a profile at their time count in the totals but don't appear.
    """
    if activity is not None:
        _collect_purchases(spark, activity, root)
    if profiles is not None:
        run_profile_versions(spark, profiles, root, None)
    tables = PurchaseFeed(spark, root)
    _release(tables, late_ms, False)
    if finished:
        _release(tables, late_ms, True)


def read_purchase_feed(spark: SparkSession, root: str) -> DataFrame | None:
    """All purchases released so far."""
    return PurchaseFeed(spark, root).feed.read()


LIVE_PURCHASE_FEED_SQL = f"""WITH {A._DECODED}, {A._PROFILES},
firsts AS (
    SELECT "partition" AS p, min("offset") AS o FROM activity_log GROUP BY "partition", key, value, "timestamp", headers
),
counted AS (
    SELECT _partition, _offset, count(*) OVER w AS purchase_count,
           sum(CAST(amount AS DECIMAL(38,12))) OVER w AS total, count(amount) OVER w AS n
    FROM activity_decode JOIN firsts ON p = _partition AND o = _offset
    WHERE event_type = 'PURCHASE' AND user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY _ts, _partition, _offset ROWS UNBOUNDED PRECEDING)
)
SELECT user_id, amount, country, event_time, userName, userTier, purchase_count, CAST(total AS DOUBLE) AS total_spent,
       CAST(total AS DOUBLE) / nullif(n, 0) AS avg_spent, e._partition, e._offset, _ts
FROM enriched_purchases e JOIN counted c ON c._partition = e._partition AND c._offset = e._offset
WHERE user_id IS NOT NULL"""
