"""Writers: versioned snapshots, marks, partitioned logs, topic appends and JDBC copies."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from streamtables.plans import logs as L
from streamtables.plans import replication as R
from streamtables.plans import snapshots as S
from streamtables.plans import transforms as X
from streamtables.sinks import snapshots
from streamtables.sinks.marks import MarkStore
from streamtables.sinks.snapshots import VersionedTable
from streamtables.sources import jdbc


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compaction_in_place_is_atomic_and_idempotent(spark, base_dir, tmp_path):
    log = L.topic_scan(spark, base_dir).sparkSession.read.parquet(f"{base_dir}/profile_log.parquet")
    table = S.log_table(spark, str(tmp_path / "profiles"), log)
    assert table.version() == 0
    v1 = S.compact_in_place(table)
    assert v1 == 1 and same(table.read(), L.compact_log(spark, base_dir))
    S.compact_in_place(table)
    assert same(table.read(), L.compact_log(spark, base_dir))
    # an unpublished, half-written folder is never read
    os.makedirs(tmp_path / "profiles" / "v=99")
    assert table.version() == 2


def test_marks_survive_and_advance(spark, tmp_path):
    store = MarkStore(spark, str(tmp_path / "marks"))
    assert store.load(0) == 0
    store.save(5)
    store.save(9)
    assert MarkStore(spark, str(tmp_path / "marks")).load(0) == 9


def test_write_partitioned_log(spark, base_dir, tmp_path):
    log = spark.read.parquet(f"{base_dir}/activity_log.parquet")
    layout = L.partition_by_key(spark, base_dir, n=4)
    out = str(tmp_path / "laid")
    L.write_partitioned(layout, log, out)
    back = spark.read.parquet(out)
    assert back.count() == log.count()
    assert sorted(r[0] for r in back.select("new_partition").distinct().collect()) == [0, 1, 2, 3]
    keyed = back.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("new_partition").alias("d"))
    assert keyed.where("d > 1").count() == 0


def test_append_records_keeps_keys_together(spark, base_dir, tmp_path):
    recs = X.json_publish(spark, base_dir)
    out = str(tmp_path / "topic")
    X.append_records(recs, out, partitions=3)
    back = spark.read.parquet(out)
    assert back.count() == recs.count()
    split = back.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("partition").alias("d"))
    assert split.where("d > 1").count() == 0


def _derby(spark, name):
    url = f"jdbc:derby:memory:{name}-{uuid.uuid4().hex[:8]};create=true"
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    st = conn.createStatement()
    st.executeUpdate("CREATE TABLE source_rows (id BIGINT NOT NULL PRIMARY KEY, message CLOB, created_at TIMESTAMP, updated_at TIMESTAMP)")
    st.executeUpdate("CREATE TABLE sink_rows (id BIGINT NOT NULL PRIMARY KEY, message CLOB, created_at TIMESTAMP)")
    conn.close()
    return url


PROPS = {"preferTimestampNTZ": "true"}


def test_jdbc_incremental_copy_end_to_end(spark, tmp_path):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    url = _derby(spark, "copy")
    source = spark.read.parquet(f"{small}/source_rows.parquet")
    sink = spark.read.parquet(f"{small}/sink_rows.parquet")
    jdbc.append_existing(source, url, "source_rows")
    jdbc.append_existing(sink, url, "sink_rows")
    marks = MarkStore(spark, str(tmp_path / "marks"))

    def read_source(last_id):
        top = source.agg(F.max("id")).first()[0]
        return jdbc.read_table(spark, url, "source_rows", PROPS, where=f"id > {last_id}",
                               partition_column="id", lower=last_id + 1, upper=top, num_partitions=4)

    def read_sink_keys():
        return jdbc.read_table(spark, url, "sink_rows", PROPS).select(F.col("id"))

    def write_sink(df):
        jdbc.append_existing(df, url, "sink_rows")

    first = R.run_incremental_copy(spark, read_source, read_sink_keys, write_sink, marks)
    expected = R.jdbc_incremental_copy(spark, small).count()
    assert first == expected
    assert marks.load() == source.agg(F.max("id")).first()[0]
    assert R.run_incremental_copy(spark, read_source, read_sink_keys, write_sink, marks) == 0
    copied = jdbc.read_table(spark, url, "sink_rows", PROPS).select("id", "message", "created_at")
    assert same(copied, R.jdbc_insert_sink(spark, small))


def test_jdbc_sink_never_creates_or_widens(spark):
    url = _derby(spark, "strict")
    df = spark.createDataFrame([(1, "x")], "id long, message string")
    with pytest.raises(Exception):
        jdbc.append_existing(df, url, "no_such_table")
    wide = spark.createDataFrame([(1, "x", 3)], "id long, message string, extra int")
    with pytest.raises(ValueError):
        jdbc.append_existing(wide, url, "sink_rows")


def test_versioned_merge_rewrites_only_touched_buckets(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"), key=["k"], buckets=8)
    first = spark.createDataFrame([(i, 1) for i in range(100)], "k int, n long")
    t.merge(first, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), 0)
    one = spark.createDataFrame([(7, 5)], "k int, n long")
    t.merge(one, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), 1)
    st = t.state()
    assert sum(1 for p in st["buckets"].values() if "/v=1-" in p) == 1
    got = {r.k: r.n for r in t.read().collect()}
    assert got[7] == 6 and got[8] == 1 and len(got) == 100


def test_time_polls_store_marks_after_writing(spark, base_dir, tmp_path):
    source = spark.read.parquet(f"{base_dir}/source_rows.parquet")
    written = []
    for with_id in (False, True):
        marks = MarkStore(spark, str(tmp_path / f"marks-{with_id}"))
        written.clear()
        n1 = R.run_time_poll(lambda m: R.poll_after_mark(source, m, with_id), written.append, marks, with_id)
        assert n1 == source.count()
        assert R.run_time_poll(lambda m: R.poll_after_mark(source, m, with_id), written.append, marks, with_id) == 0
        assert marks.load() is not None


def test_changes_published_once(spark, base_dir, tmp_path):
    sink = spark.read.parquet(f"{base_dir}/sink_rows.parquet")
    changes = spark.read.parquet(f"{base_dir}/row_changes.parquet")
    table = VersionedTable(spark, str(tmp_path / "replica"))
    table.publish(sink, 0)
    R.publish_changes(table, changes, 1)
    assert same(table.read(), R.cdc_apply(spark, base_dir))
    R.publish_changes(table, changes, 1)
    assert table.version() == 1 and same(table.read(), R.cdc_apply(spark, base_dir))


def test_the_bucket_count_stays(spark, tmp_path):
    rows = spark.createDataFrame([(i, f"n{i}") for i in range(50)], "k int, name string").withColumn("v", F.lit(0))
    VersionedTable(spark, str(tmp_path / "t"), key=["k"], buckets=5).upsert(rows, ["v"], 0)
    # opened with another number of buckets
    table = VersionedTable(spark, str(tmp_path / "t"), key=["k"], buckets=64)
    table.upsert(rows.where("k = 7").withColumn("name", F.lit("new")).withColumn("v", F.lit(1)), ["v"], 1)
    assert table.read().count() == 50
    assert [r["name"] for r in table.read().where("k in (7, 8)").orderBy("k").collect()] == ["new", "n8"]


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_upserts_agree_however_full_a_bucket_is(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(snapshots, "MAX_BUCKET_ROWS", most)
    table = VersionedTable(spark, str(tmp_path / "t"), key=["k"], buckets=4)
    rows = spark.range(400).selectExpr("if(id % 40 = 0, null, int(id % 40)) AS k", "id AS v", "concat('n', id) AS name")
    table.upsert(rows.where("v < 300"), ["v"], 0)
    table.upsert(rows.where("v >= 300 and v < 390"), ["v"], 1, keep=False)
    newest = {k or None: (360 if k < 30 else 320) + k for k in range(40)}
    assert {r["k"]: (r["v"], r["name"]) for r in table.read().collect()} == {k: (v, f"n{v}") for k, v in newest.items()}
    assert table.read().columns == ["k", "v", "name"]


def test_several_tasks_write_one_partition_in_order(spark, base_dir, tmp_path):
    log = spark.read.parquet(f"{base_dir}/activity_log.parquet")
    # tasks of a small log are merged when the plan adapts; here they stay as planned
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        L.write_partitioned(L.partition_by_key(spark, base_dir, n=1), log, str(tmp_path / "split"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = spark.read.parquet(str(tmp_path / "split"))
    files = back.groupBy(F.input_file_name()).agg(
        F.min("new_offset").alias("first"), F.max("new_offset").alias("last"), F.count("*").alias("n")
    ).orderBy("first").collect()
    assert len(files) > 1
    assert all(f["last"] - f["first"] + 1 == f["n"] for f in files)
    assert all(a["last"] < b["first"] for a, b in zip(files, files[1:]))
