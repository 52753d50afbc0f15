"""Field-transform jobs over replicated rows and quote records, and quote publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.time import ISO_MILLIS_UTC
from streamtables.operators import transforms as X
from streamtables.plans import quotes as Q
from streamtables.schemas import QUOTE_COLUMNS
from streamtables.sources.logs import log_path, read_log
from streamtables.sources.tables import load

# The chain a replication connector applies by default: rename, add origin, drop the
# creation time, render the update time as ISO 8601 text.
DEFAULT_CHAIN = [
    X.rename({"message": "content"}),
    X.insert_static("origin", "replica-a"),
    X.drop(["created_at"]),
    X.to_text_time("updated_at", ISO_MILLIS_UTC),
]


def connector_transform_chain(spark: SparkSession, base_dir: str, steps=None) -> DataFrame:
    """Replicated rows through an ordered chain of field transforms.

    The default chain renames ``message``, adds ``origin``, drops ``created_at`` and
    renders ``updated_at`` as ISO 8601 text.
    """
    return X.chain(load(spark, base_dir, "source_rows"), DEFAULT_CHAIN if steps is None else steps)


def insert_static_field(
    spark: SparkSession, base_dir: str, name: str = "data_source", value: str = "source-db"
) -> DataFrame:
    """Replicated rows with a constant text field added last."""
    return X.chain(load(spark, base_dir, "source_rows"), [X.insert_static(name, value)])


def insert_timestamp_field(spark: SparkSession, base_dir: str, clock="record") -> DataFrame:
    """Quote records stamped with their handling time: the record time, or a fixed time."""
    log = read_log(spark, log_path(base_dir, "quote_log")).select("partition", "offset", "key", "value", "timestamp")
    stamp = F.col("timestamp") if clock == "record" else F.lit(clock).cast("timestamp")
    return X.chain(log, [X.insert_timestamp("handled_at", stamp), X.drop(["timestamp"])])


def rename_fields(spark: SparkSession, base_dir: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Replicated rows with fields renamed in place."""
    mapping = {"message": "text", "created_at": "created"} if mapping is None else mapping
    return X.chain(load(spark, base_dir, "source_rows"), [X.rename(mapping)])


def drop_fields(spark: SparkSession, base_dir: str, names=("created_at",)) -> DataFrame:
    """Replicated rows without the listed fields."""
    return X.chain(load(spark, base_dir, "source_rows"), [X.drop(names)])


def mask_fields(spark: SparkSession, base_dir: str, names=("message",), replacement: str = X.MASK) -> DataFrame:
    """Replicated rows with whole values of the listed fields masked."""
    return X.chain(load(spark, base_dir, "source_rows"), [X.mask(names, replacement)])


def convert_timestamp(
    spark: SparkSession, base_dir: str, field: str = "updatedAt", fmt: str = ISO_MILLIS_UTC
) -> DataFrame:
    """A quote time field rendered as ISO 8601 text in UTC."""
    rows = Q.quote_ingest(spark, base_dir)
    out = f"{field}_iso"
    return X.chain(rows, [X.to_text_time(field, fmt, target=out)]).select("_partition", "_offset", out)


def value_to_key(spark: SparkSession, base_dir: str, fields=("customerId", "productCode")) -> DataFrame:
    """A new record key per quote: compact JSON of the chosen fields."""
    rows = Q.quote_ingest(spark, base_dir)
    return rows.select("_partition", "_offset", X.json_of(list(fields)).alias("new_key"))


def rekey(spark: SparkSession, base_dir: str, field: str = "productCode") -> DataFrame:
    """Validated quotes re-keyed by another field."""
    rows = Q.validated_quotes(spark, base_dir)
    return rows.select(
        "quoteId", "customerId", "productCode", "basePremium",
        F.col(field).cast("string").alias("_key"), "_partition", "_offset", "_ts",
    )


def map_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly aggregates rewritten as flat JSON records keyed by customer."""
    agg = Q.quote_hourly_aggregates(spark, base_dir)
    value = X.json_of(["customerId", "windowStart", "windowEnd", "count", "totalPremium"])
    return agg.select(F.col("customerId").alias("_key"), "windowStart", value.alias("value"))


def flat_map_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per header entry of each quote record."""
    return X.header_rows(read_log(spark, log_path(base_dir, "quote_log")))


def build_ingest_defaults(rows: DataFrame) -> DataFrame:
    """Fill missing quote fields: an id from the record position, DRAFT, record time."""
    generated = F.concat(
        F.lit("Q-"),
        F.lpad(F.hex(F.col("_partition")), 8, "0"),
        F.lpad(F.hex(F.col("_offset")), 16, "0"),
    )
    record_ms = F.unix_millis(F.col("_ts"))
    return rows.select(
        F.coalesce(F.col("quoteId"), generated).alias("quoteId"),
        "customerId",
        F.coalesce(F.col("status"), F.lit("DRAFT")).alias("status"),
        "productCode",
        "basePremium",
        F.coalesce(F.col("createdAt"), record_ms).alias("createdAt"),
        F.coalesce(F.col("updatedAt"), record_ms).alias("updatedAt"),
        "_partition",
        "_offset",
    )


def ingest_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded quotes with missing id, status and times filled in."""
    return build_ingest_defaults(Q.quote_ingest(spark, base_dir))


def build_json_records(rows: DataFrame, topic: str) -> DataFrame:
    """Quote rows as keyed JSON records: key = quote id (none when empty), all 8 fields."""
    key = F.when(F.col("quoteId").isNotNull() & (F.col("quoteId") != ""), F.encode(F.col("quoteId"), "UTF-8"))
    return rows.select(
        F.lit(topic).alias("topic"),
        key.alias("key"),
        F.encode(X.json_of(QUOTE_COLUMNS), "UTF-8").alias("value"),
        F.col("_ts").alias("timestamp"),
        F.col("_partition").alias("src_partition"),
        F.col("_offset").alias("src_offset"),
    )


def json_publish(spark: SparkSession, base_dir: str, topic: str = "validated-quotes") -> DataFrame:
    """Validated quotes as keyed JSON records for a new topic."""
    return build_json_records(Q.validated_quotes(spark, base_dir), topic)


def append_records(records: DataFrame, path: str, partitions: int) -> None:
    """Append records to a stored log; equal keys land in one partition folder.

    Keyless records are spread by a hash of their source position.  Each file holds a run
    of records in source order, so several tasks write one partition.
    """
    part = F.when(
        F.col("key").isNotNull(), F.pmod(F.xxhash64(F.col("key")), F.lit(partitions))
    ).otherwise(F.pmod(F.xxhash64(F.col("src_partition"), F.col("src_offset")), F.lit(partitions)))
    (
        records.withColumn("partition", part.cast("int"))
        .repartitionByRange("partition", "src_partition", "src_offset")
        .sortWithinPartitions("partition", "src_partition", "src_offset")
        .write.mode("append")
        .partitionBy("partition")
        .parquet(path)
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

CONNECTOR_TRANSFORM_CHAIN_SQL = """
SELECT id, message AS content, strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS updated_at,
       'replica-a' AS origin
FROM source_rows"""
INSERT_STATIC_FIELD_SQL = "SELECT *, 'source-db' AS data_source FROM source_rows"
INSERT_TIMESTAMP_FIELD_SQL = 'SELECT "partition", "offset", key, value, "timestamp" AS handled_at FROM quote_log'
RENAME_FIELDS_SQL = "SELECT id, message AS text, created_at AS created, updated_at FROM source_rows"
DROP_FIELDS_SQL = "SELECT id, message, updated_at FROM source_rows"
MASK_FIELDS_SQL = """
SELECT id, CASE WHEN message IS NOT NULL THEN '****MASKED****' END AS message, created_at, updated_at
FROM source_rows"""
CONVERT_TIMESTAMP_SQL = f"""WITH {Q._STRICT_QUOTE}
SELECT _partition, _offset,
       strftime(make_timestamp(updatedAt * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS updatedAt_iso
FROM quote_ingest"""
VALUE_TO_KEY_SQL = f"""WITH {Q._STRICT_QUOTE}
SELECT _partition, _offset, CAST(json_object('customerId', customerId, 'productCode', productCode) AS VARCHAR) AS new_key
FROM quote_ingest"""
REKEY_SQL = f"""WITH {Q._STRICT_QUOTE}
SELECT quoteId, customerId, productCode, basePremium, productCode AS _key, _partition, _offset, _ts
FROM validated_quotes"""
FLAT_MAP_RECORDS_SQL = """
SELECT q."partition", q."offset", CAST(g.i - 1 AS INTEGER) AS position,
       q.headers[g.i].key AS header_key, q.headers[g.i].value AS header_value
FROM quote_log q, LATERAL (SELECT unnest(generate_series(1, len(q.headers))) AS i) g
WHERE q.headers IS NOT NULL AND len(q.headers) > 0"""
INGEST_DEFAULTS_SQL = f"""WITH {Q._STRICT_QUOTE}
SELECT coalesce(quoteId, 'Q-' || lpad(upper(hex(_partition)), 8, '0') || lpad(upper(hex(_offset)), 16, '0')) AS quoteId,
       customerId, coalesce(status, 'DRAFT') AS status, productCode, basePremium,
       coalesce(createdAt, epoch_ms(_ts)) AS createdAt, coalesce(updatedAt, epoch_ms(_ts)) AS updatedAt,
       _partition, _offset
FROM quote_ingest"""
