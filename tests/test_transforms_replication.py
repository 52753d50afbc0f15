import pytest
from pyspark.sql import functions as F

from streamtables.plans import replication as R
from streamtables.plans import transforms as X
from support import assert_same

T_NAMES = [
    "connector_transform_chain", "insert_static_field", "insert_timestamp_field", "rename_fields",
    "drop_fields", "mask_fields", "convert_timestamp", "value_to_key", "rekey", "flat_map_records",
    "ingest_defaults",
]
R_NAMES = [
    "jdbc_incremental_copy", "jdbc_timestamp_poll", "jdbc_timestamp_id_poll", "jdbc_bulk_copy",
    "jdbc_insert_sink", "cdc_apply", "schema_envelope_decode",
]


@pytest.mark.parametrize("name", T_NAMES)
def test_transform_matches_sql(spark, duck, base_dir, name):
    assert_same(getattr(X, name)(spark, base_dir), duck, getattr(X, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", R_NAMES)
def test_replication_matches_sql(spark, duck, base_dir, name):
    assert_same(getattr(R, name)(spark, base_dir), duck, getattr(R, name.upper() + "_SQL"))


def test_json_publish_round_trip(spark, base_dir):
    from streamtables.plans import quotes as Q
    from streamtables.schemas import QUOTE_FIELDS
    from pyspark.sql import types as T

    recs = X.json_publish(spark, base_dir)
    schema = T.StructType([T.StructField(n, t) for n, _, t in QUOTE_FIELDS])
    back = recs.select("src_partition", "src_offset", F.from_json(F.decode("value", "UTF-8"), schema).alias("q")).select(
        "src_partition", "src_offset", "q.*")
    rows = Q.validated_quotes(spark, base_dir).select(
        F.col("_partition").alias("src_partition"), F.col("_offset").alias("src_offset"),
        *[n for n, _, _ in QUOTE_FIELDS])
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert recs.where(F.col("key").isNotNull() & (F.decode("key", "UTF-8") == "")).count() == 0


def test_map_records_round_trip(spark, base_dir):
    from streamtables.plans import quotes as Q
    agg = Q.quote_hourly_aggregates(spark, base_dir)
    back = X.map_records(spark, base_dir).select(
        F.from_json("value", agg.schema).alias("r")).select("r.*")
    assert back.exceptAll(agg).count() == 0 and agg.exceptAll(back).count() == 0


def test_time_id_polls_return_each_row_once(spark, base_dir):
    src = R.jdbc_bulk_copy(spark, base_dir)
    seen, t, i = 0, None, None
    ids = set()
    # poll in steps of at most 150 rows by carrying the mark
    for _ in range(50):
        polled = R.rows_after_time_id(src, t, i).orderBy("updated_at", "id").limit(150).cache()
        got = [r.id for r in polled.select("id").collect()]
        if not got:
            break
        assert not ids.intersection(got)
        ids.update(got)
        t, i = R.next_time_id_mark(polled)
    assert len(ids) == src.count()


def test_insert_replay_changes_nothing(spark, base_dir):
    once = R.jdbc_insert_sink(spark, base_dir)
    batch = spark.read.parquet(f"{base_dir}/source_rows.parquet").select("id", "message", "created_at")
    twice = R.insert_into(once, batch)
    assert twice.count() == once.count()


def test_cdc_apply_is_idempotent(spark, base_dir):
    once = R.cdc_apply(spark, base_dir)
    changes = spark.read.parquet(f"{base_dir}/row_changes.parquet")
    twice = R.apply_changes(once, changes)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_generated_quote_ids_are_stable_and_distinct(spark, base_dir):
    a = X.ingest_defaults(spark, base_dir)
    b = X.ingest_defaults(spark, base_dir)
    assert a.exceptAll(b).count() == 0
    from streamtables.plans import quotes as Q
    ingest = Q.quote_ingest(spark, base_dir)
    filled = a.join(ingest.select("_partition", "_offset", F.col("quoteId").alias("orig")), ["_partition", "_offset"])
    generated = filled.where(F.col("orig").isNull())
    assert generated.select("quoteId").distinct().count() == generated.count()
    assert generated.where(~F.col("quoteId").rlike("^Q-[0-9A-F]+$")).count() == 0
    assert filled.where(F.col("status").isNull() | F.col("createdAt").isNull() | F.col("updatedAt").isNull()).count() == 0
