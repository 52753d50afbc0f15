"""The skew-safe plans give the same answers as the simple ones.

Defaults pick broadcast joins, one-million-offset blocks and day buckets, which the test
tables never exceed; these tests force the other paths on the same data.
"""

from pyspark.sql import functions as F

from streamtables.operators import decode as D
from streamtables.operators.ordered import prior_max
from streamtables.plans import activity as A
from streamtables.plans import quotes as Q
from streamtables.sources.tables import load


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bucketed_asof_join_equals_broadcast(spark, base_dir):
    validated = Q.validated_quotes(spark, base_dir)
    ranges = Q.price_ranges(spark, base_dir)
    wide = Q.build_enriched(validated, ranges, strategy="broadcast")
    # hour buckets, so versions and quotes spread over many buckets
    narrow = Q.build_enriched(validated, ranges, strategy="bucketed", bucket=3_600_000_000)
    assert same(wide, narrow)


def test_bucketed_profile_join_equals_broadcast(spark, base_dir):
    decoded = A.activity_decode(spark, base_dir)
    ranges = A.build_profile_ranges(load(spark, base_dir, "profile_log"))
    a = A.build_enriched_purchases(decoded, ranges, strategy="broadcast")
    b = A.build_enriched_purchases(decoded, ranges, strategy="bucketed", bucket=6 * 3_600_000_000)
    assert same(a, b)


def test_auto_strategy_switches_on_size(spark, base_dir):
    validated = Q.validated_quotes(spark, base_dir)
    ranges = Q.price_ranges(spark, base_dir)
    small_bound = Q.build_enriched(validated, ranges, max_broadcast_rows=3)
    assert same(small_bound, Q.enriched_quotes(spark, base_dir))


def test_prior_max_with_tiny_blocks(spark, base_dir):
    events = A.activity_decode(spark, base_dir).where(F.col("event_time").isNotNull())
    a = prior_max(events, "_partition", "_offset", "event_time")
    b = prior_max(events, "_partition", "_offset", "event_time", block=13)
    assert same(a, b)


def test_decode_counts_add_up(spark, base_dir):
    log = load(spark, base_dir, "quote_log")
    good = D.decode_quotes(log).count()
    bad = D.quarantined_quotes(log).count()
    tomb = log.where(F.col("value").isNull()).count()
    assert good + bad + tomb == log.count()
    act = load(spark, base_dir, "activity_log")
    assert (
        D.decode_activity(act).count() + D.undecodable_activity(act).count()
        + act.where(F.col("value").isNull()).count() == act.count()
    )


def test_version_ranges_with_small_buckets(spark, base_dir):
    from streamtables.operators.joins import validity_ranges

    recs = D.profile_records(load(spark, base_dir, "profile_log")).withColumn("_us", F.unix_micros("_ts"))
    args = dict(key="_key", time="_us", order=["_us", "_offset"], delete_flag="_delete", payload=["name", "tier"])
    wide = validity_ranges(recs, bucket=10**17, **args)
    narrow = validity_ranges(recs, bucket=3_600_000_000, **args)
    assert same(wide, narrow)


def test_spread_only_touches_scans_with_fewer_tasks_than_cores(spark, base_dir):
    log = load(spark, base_dir, "quote_log")
    cores = spark.sparkContext.defaultParallelism
    many = log.repartition(cores * 4)
    assert D.spread(many) is many
    few = log.coalesce(1)
    assert D.spread(few).rdd.getNumPartitions() == cores
