"""Joins of streams to tables: as-of (point-in-time) joins, lookups and interval joins.

A stream-table join must see the table *as it was* when each event happened, so a
changelog is first turned into validity ranges ``[valid_from, valid_to)`` per key.  Two
physical plans give the same exact answer:

* **broadcast** - when the version table has a checked, bounded number of rows, ship
  it to every task and probe it with an equi-join on the key plus the range condition.
  The fact side is never shuffled, so a hot key (a product holding a fifth of all
  quotes) costs nothing extra.
* **bucketed** - otherwise, cut time into buckets and equi-join on ``(key, bucket)``.  A
  version is in the bucket that it starts in; a bucket with facts also gets the version
  in force at its start.  A hot key spreads over as many tasks as it has buckets, and
  how long a version is valid doesn't matter.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 256 << 20
_FAR_FUTURE = 2**62


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``MAX_BROADCAST_BYTES`` bytes.

    Texts count with their length, other values as 8 bytes.  One aggregate over all tasks.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    width = reduce(add, [F.coalesce(F.octet_length(c), F.lit(0)) for c in texts], F.lit(8 * len(df.columns)))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= MAX_BROADCAST_BYTES


def validity_ranges(
    records: DataFrame,
    key: str,
    time: str,
    order: list[str],
    delete_flag: str,
    payload: list[str],
    bucket: int = 86_400_000_000,
) -> DataFrame:
    """Turn changelog records into version ranges.

    A version of a key starts at its ``time`` and ends at the key's next record (version
    or delete) in ``order``; deletes start nothing.  Output columns: ``key``,
    ``valid_from``, ``valid_to`` (null = open), then ``payload``.

    The next record is found inside each (key, time bucket) with a window, and for the
    last record of a bucket it is the first record of the key's next non-empty bucket,
    taken from a per-bucket table with one row per bucket.  A key with very many
    versions is thus spread over its buckets.
    """
    r = records.where(F.col(key).isNotNull()).withColumn("_vb", F.floor(F.col(time) / F.lit(bucket)))
    inside = Window.partitionBy(key, "_vb").orderBy(*[F.col(c) for c in order])
    firsts = r.groupBy(key, "_vb").agg(F.min(time).alias("_first"))
    across = Window.partitionBy(key).orderBy("_vb")
    firsts = firsts.select(key, "_vb", F.lead("_first").over(across).alias("_next_first"))
    return (
        r.withColumn("_next", F.lead(F.col(time)).over(inside))
        .join(firsts, [key, "_vb"], "left")
        .where(~F.col(delete_flag))
        .select(
            key,
            F.col(time).alias("valid_from"),
            F.coalesce(F.col("_next"), F.col("_next_first")).alias("valid_to"),
            *payload,
        )
    )


def ranges_by_bucket(ranges: DataFrame, facts: DataFrame, key: str, bucket: int) -> DataFrame:
    """The ranges with the start of a time bucket, ``_rbucket``, in which facts look them up.

    ``facts`` has the key ``_fk`` and the bucket start ``_bucket``.  The range in force at the
    start of a bucket is the last one of the key's earlier buckets, found on a table with one
    row per key and bucket.  There is at most one such copy per key and bucket with facts.
    """
    until = F.coalesce(F.col("valid_to"), F.lit(_FAR_FUTURE))
    started = ranges.withColumn("_rbucket", _bucket_start(F.col("valid_from"), bucket))
    last = started.groupBy(key, "_rbucket").agg(
        F.max_by(F.struct(*ranges.columns), F.struct(F.col("valid_from"), until)).alias("_last")
    )
    visited = facts.where(F.col("_fk").isNotNull()).select(F.col("_fk").alias(key), F.col("_bucket").alias("_rbucket")).distinct()
    steps = last.withColumn("_visited", F.lit(False)).unionByName(
        visited.withColumn("_visited", F.lit(True)), allowMissingColumns=True
    )
    earlier = Window.partitionBy(key).orderBy("_rbucket").rangeBetween(Window.unboundedPreceding, -1)
    in_force = steps.withColumn("_last", F.last("_last", ignorenulls=True).over(earlier)).where(
        F.col("_visited") & F.col("_last").isNotNull()
    )
    return started.unionByName(in_force.select("_last.*", "_rbucket").where(until > F.col("_rbucket")))


def _bucket_start(time: Column, bucket: int) -> Column:
    return time - F.pmod(time, F.lit(bucket))


def asof_join(
    facts: DataFrame,
    ranges: DataFrame,
    fact_key: Column,
    fact_time: Column,
    range_key: str,
    how: str = "inner",
    strategy: str = "auto",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    bucket: int = 86_400_000_000,
    size_bound: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the version of its key in force at its time.

    ``fact_time`` and the ranges' ``valid_from``/``valid_to`` must be numbers on one
    scale (e.g. epoch microseconds).  A version stamped exactly at the fact's time
    applies.  ``ranges`` keeps its own column names; the caller selects what it needs.
    ``size_bound`` is a cheaper DataFrame with at least as many rows as ``ranges`` (such
    as the raw changelog) to count for the broadcast decision.
    """
    if strategy == "auto":
        counted = ranges if size_bound is None else size_bound
        strategy = "broadcast" if fits_broadcast(counted, max_broadcast_rows) else "bucketed"
    f = facts.withColumn("_fk", fact_key).withColumn("_ft", fact_time)
    if strategy == "broadcast":
        cond = (
            (F.col("_fk") == F.col(range_key))
            & (F.col("valid_from") <= F.col("_ft"))
            & (F.col("_ft") < F.coalesce(F.col("valid_to"), F.lit(_FAR_FUTURE)))
        )
        out = f.join(F.broadcast(ranges), cond, how)
    elif strategy == "bucketed":
        f = f.withColumn("_bucket", _bucket_start(F.col("_ft"), bucket))
        r = ranges_by_bucket(ranges, f, range_key, bucket)
        cond = (
            (F.col("_fk") == F.col(range_key))
            & (F.col("_bucket") == F.col("_rbucket"))
            & (F.col("valid_from") <= F.col("_ft"))
            & (F.col("_ft") < F.coalesce(F.col("valid_to"), F.lit(_FAR_FUTURE)))
        )
        out = f.join(r, cond, how).drop("_bucket", "_rbucket")
    else:
        raise ValueError(f"unknown as-of strategy {strategy!r}")
    return out.drop("_fk", "_ft")


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    cond: Column,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join facts to a current table; the table is broadcast only when its size is checked.

    Beyond the bound the join is a shuffled sort-merge join, where adaptive execution
    splits partitions of hot keys.
    """
    if fits_broadcast(table, max_broadcast_rows):
        table = F.broadcast(table)
    return facts.join(table, cond, how)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    within: int,
) -> DataFrame:
    """Pairs with equal keys and ``0 <= right_time - left_time <= within``.

    Column names of the two sides must be distinct.

    Both sides are bucketed by ``within``: a left row can only pair with right rows of
    its own bucket or the next one, so the join is an equi-join on ``(key, bucket)``
    and no task holds more than two buckets of one key, however hot the key is.
    """
    lb = F.floor(F.col(left_time) / F.lit(within))
    l2 = left.withColumn("_lb", F.explode(F.array(lb, lb + 1)))
    r2 = right.withColumn("_rb", F.floor(F.col(right_time) / F.lit(within)))
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("_lb") == F.col("_rb"))
        & (F.col(right_time) >= F.col(left_time))
        & (F.col(right_time) <= F.col(left_time) + F.lit(within))
    )
    return l2.join(r2, cond, "inner").drop("_lb", "_rb")
