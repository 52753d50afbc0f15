import pytest
from pyspark.sql import functions as F

from streamtables.operators import maintenance as M
from streamtables.plans import logs as L
from streamtables.schemas import ENVELOPE
from support import assert_same

NAMES = [
    "topic_scan", "topic_seek", "dedupe_redeliveries", "compact_log", "purge_tombstones",
    "retain_by_time", "retain_by_size", "retain_combined", "partition_profile", "consumer_lag",
    "consumer_lag_alerts",
]


@pytest.mark.parametrize("name", NAMES)
def test_log_query_matches_sql(spark, duck, base_dir, name):
    assert_same(getattr(L, name)(spark, base_dir), duck, getattr(L, name.upper() + "_SQL"))


def test_stream_head_order(spark, duck, base_dir):
    assert_same(L.stream_head(spark, base_dir), duck, L.STREAM_HEAD_SQL, ordered=True)


def test_compaction_is_idempotent(spark, base_dir):
    once = L.compact_log(spark, base_dir)
    twice = M.compact(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_partition_by_key_laws(spark, base_dir):
    out = L.partition_by_key(spark, base_dir, n=6).cache()
    total = out.count()
    # equal keys share one new partition
    assert out.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.countDistinct("new_partition").alias("d")).where("d > 1").count() == 0
    # offsets 0..n-1 without gaps in every new partition
    gaps = out.groupBy("new_partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("new_offset").alias("lo"), F.max("new_offset").alias("hi"),
        F.countDistinct("new_offset").alias("d"))
    assert gaps.where("lo <> 0 OR hi <> n - 1 OR d <> n").count() == 0
    assert out.where("new_partition < 0 OR new_partition >= 6").count() == 0
    # a key keeps its order
    from pyspark.sql import Window
    w = Window.partitionBy("key").orderBy("partition", "offset")
    bad = out.where(F.col("key").isNotNull()).withColumn("prev", F.lag("new_offset").over(w)).where("prev >= new_offset")
    assert bad.count() == 0
    assert total == L.topic_scan(spark, base_dir).sparkSession.read.parquet(f"{base_dir}/activity_log.parquet").count()


def test_small_blocks_give_same_running_values(spark, base_dir):
    log = L._log(spark, base_dir, "activity_log")
    big = M.retain_by_size(log, 50_000)
    small = M.retain_by_size(log, 50_000, block=7)
    assert big.exceptAll(small).count() == 0 and small.exceptAll(big).count() == 0
    a = M.assign_partitions(log, 4)
    b = M.assign_partitions(log, 4, block=5)
    assert a.exceptAll(b).count() == 0


@pytest.mark.parametrize("block", [2, 1 << 20])
def test_size_retention_keeps_the_newest_records_that_fit(spark, block):
    # partition 0 holds 4 bytes a record, partition 1 one large record below a small one, partition 2 fits whole
    sizes = [(0, o, 4) for o in range(6)] + [(1, 0, 1), (1, 1, 50), (1, 2, 3)] + [(2, 0, 5), (2, 1, 5)]
    log = spark.createDataFrame([("t", p, o, None, b"x" * n, None, None) for p, o, n in sizes], ENVELOPE)
    kept = {(r["partition"], r["offset"]) for r in M.retain_by_size(log, 12, block).collect()}
    assert kept == {(0, 3), (0, 4), (0, 5), (1, 2), (2, 0), (2, 1)}
