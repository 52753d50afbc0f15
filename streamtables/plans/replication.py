"""Table replication: incremental polls, bulk copies, key-checked inserts, change capture
and schema-carrying messages.

The poll and insert rules are DataFrame functions, so they run the same on a table read
over JDBC (``sources.jdbc``) and on a stored copy.  ``run_incremental_copy`` is the whole
job: read above the mark, insert what the sink lacks, then store the new mark.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.time import ms_to_ntz, ntz_to_ms
from streamtables.operators.tables import latest_per_key
from streamtables.sinks.marks import MarkStore
from streamtables.sources.tables import load

SINK_COLUMNS = ["id", "message", "created_at"]


# ---------------------------------------------------------------- poll rules


def rows_after_id(source: DataFrame, last_id: int) -> DataFrame:
    """Source rows with an id above the stored mark."""
    return source.where(F.col("id") > F.lit(last_id))


def rows_after_time(source: DataFrame, last_ts=None) -> DataFrame:
    """Source rows modified strictly after the stored time mark (all rows without a mark)."""
    if last_ts is None:
        return source
    return source.where(F.col("updated_at") > F.lit(last_ts).cast("timestamp_ntz"))


def rows_after_time_id(source: DataFrame, t=None, i=None) -> DataFrame:
    """Source rows after a (modification time, id) mark, so rows sharing a time are not lost."""
    if t is None:
        return source
    ts = F.lit(t).cast("timestamp_ntz")
    return source.where((F.col("updated_at") > ts) | ((F.col("updated_at") == ts) & (F.col("id") > F.lit(i))))


def next_time_id_mark(polled: DataFrame):
    """(updated_at, id) of the greatest polled row, or None when nothing was read."""
    row = polled.agg(F.max(F.struct("updated_at", "id")).alias("m")).first()
    return None if row is None or row["m"] is None else (row["m"]["updated_at"], row["m"]["id"])


def new_rows(batch: DataFrame, sink_keys: DataFrame, key: str = "id") -> DataFrame:
    """Batch rows whose key the sink does not hold (a replayed batch adds nothing)."""
    return batch.join(sink_keys.select(key), key, "left_anti")


def conflicts(batch: DataFrame, sink_keys: DataFrame, key: str = "id") -> DataFrame:
    """Keys of a batch that the sink already holds."""
    return batch.join(sink_keys.select(key), key, "left_semi").select(key)


def insert_into(sink: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """The sink after inserting ``batch``: existing keys are conflicts, never overwritten."""
    return sink.unionByName(new_rows(batch.select(*sink.columns), sink, key))


# ---------------------------------------------------------------- comparing tables


def range_checksums(rows: DataFrame, key: str, columns: list[str], width: int) -> DataFrame:
    """``_range`` of ``width`` keys with its number of rows and two checksums that no order changes."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    content = F.xxhash64(F.col(key), nulls, *columns)
    return rows.groupBy(F.floor(F.col(key) / width).alias("_range")).agg(
        F.count("*").alias("_rows"), F.bit_xor(content).alias("_xor"), F.sum(content.cast("decimal(38,0)")).alias("_sum")
    )


def table_differences(source: DataFrame, replica: DataFrame, columns: list[str], key: str = "id", width: int = 1000) -> DataFrame:
    """Keys on which two tables disagree: missing from the replica, extra in it, or different, with the unequal columns.

    Null equals null.  Ranges of keys are compared by checksum first, so only the rows of unequal
    ranges are joined: the cost of comparing grows with the differences.
    """
    source, replica = source.select(key, *columns), replica.select(key, *columns)
    sums = [range_checksums(rows, key, columns, width) for rows in (source, replica)]
    same = sums[0].join(sums[1], ["_range", "_rows", "_xor", "_sum"], "left_semi").select("_range")
    unequal = sums[0].select("_range").union(sums[1].select("_range")).distinct().join(same, "_range", "left_anti")
    inside = lambda rows: rows.withColumn("_range", F.floor(F.col(key) / width)).join(unequal, "_range", "left_semi").drop("_range")
    joined = inside(source).alias("s").join(inside(replica).alias("r"), F.col(f"s.{key}") == F.col(f"r.{key}"), "full")
    missing, extra = F.col(f"r.{key}").isNull(), F.col(f"s.{key}").isNull()
    unlike = [F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in sorted(columns)]
    differing = F.when(missing | extra, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*unlike)))
    status = F.when(missing, "missing").when(extra, "extra").otherwise("different")
    found = joined.select(F.coalesce(f"s.{key}", f"r.{key}").alias(key), status.alias("status"), differing.alias("differing"))
    return found.where((F.col("status") != "different") | (F.size("differing") > 0))


def run_incremental_copy(
    spark: SparkSession,
    read_source,
    read_sink_keys,
    write_sink,
    marks: MarkStore,
    key: str = "id",
) -> int:
    """One poll: read rows above the stored mark, insert the new ones, then save the mark.

    ``read_source(last_id)`` returns the source rows above the mark (with the condition
    pushed to the database), ``read_sink_keys()`` the sink's keys and ``write_sink(df)``
    appends.  Returns the number of rows written.
    """
    last_id = marks.load(0)
    polled = read_source(last_id).cache()
    try:
        top = polled.agg(F.max(key).alias("m")).first()["m"]
        if top is None:
            return 0
        fresh = new_rows(polled, read_sink_keys(), key).select(*SINK_COLUMNS)
        n = fresh.count()
        write_sink(fresh)
        marks.save(int(top))
        return n
    finally:
        polled.unpersist()


def run_time_poll(read_source, write_sink, marks: MarkStore, with_id: bool = False) -> int:
    """One poll by modification time (or by (time, id) when ``with_id``), mark saved last.

    ``read_source(mark)`` returns the rows after the mark (``None`` on the first poll):
    a time, or a ``[time, id]`` pair, as ISO text and integer.  Returns rows written.
    """
    import datetime as dt

    mark = marks.load(None)
    polled = read_source(mark).cache()
    try:
        if with_id:
            top = next_time_id_mark(polled)
            if top is None:
                return 0
            new_mark = [top[0].isoformat(), int(top[1])]
        else:
            row = polled.agg(F.max("updated_at").alias("m")).first()
            if row is None or row["m"] is None:
                return 0
            new_mark = row["m"].isoformat() if isinstance(row["m"], dt.datetime) else str(row["m"])
        n = polled.count()
        write_sink(polled)
        marks.save(new_mark)
        return n
    finally:
        polled.unpersist()


def poll_after_mark(source: DataFrame, mark, with_id: bool = False) -> DataFrame:
    """Source rows after a stored mark (see ``run_time_poll``)."""
    if mark is None:
        return source
    if with_id:
        return rows_after_time_id(source, mark[0], mark[1])
    return rows_after_time(source, mark)


# ---------------------------------------------------------------- change capture


def apply_changes(table: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """The table after captured changes: per key the highest ``lsn`` decides.

    ``d`` removes the key, ``c``/``u`` set the row (inserting it if absent); redelivered
    changes (equal ``lsn``) count once.  A full outer join on the key, so nothing is
    broadcast and every key lands in exactly one task.
    """
    last = latest_per_key(changes.select(key, "lsn", "op", "message", "created_at"), [key], ["lsn"])
    last = last.select(
        F.col(key).alias("_ck"), F.col("op").alias("_op"),
        F.col("message").alias("_cmsg"), F.col("created_at").alias("_cts"),
    )
    joined = table.join(last, table[key] == last["_ck"], "full_outer")
    changed = F.col("_op").isNotNull()
    return joined.where(~changed | (F.col("_op") != "d")).select(
        F.coalesce(F.col("_ck"), F.col(key)).alias(key),
        F.when(changed, F.col("_cmsg")).otherwise(F.col("message")).alias("message"),
        F.when(changed, F.col("_cts")).otherwise(F.col("created_at")).alias("created_at"),
    )


def publish_changes(table, changes: DataFrame, version: int, key: str = "id") -> int:
    """Apply captured changes to a versioned table and publish the result as ``version``.

    A version already published (the same changes delivered again) changes nothing.
    """
    if version <= table.version():
        return table.version()
    current = table.read()
    return table.publish(apply_changes(current, changes, key), version)


# ---------------------------------------------------------------- schema-carrying messages

_CONNECT_TYPES = {
    T.LongType: "int64",
    T.IntegerType: "int32",
    T.ShortType: "int16",
    T.ByteType: "int8",
    T.DoubleType: "float64",
    T.FloatType: "float32",
    T.BooleanType: "boolean",
    T.StringType: "string",
    T.BinaryType: "bytes",
}
TIMESTAMP_LOGICAL = "org.apache.kafka.connect.data.Timestamp"


def connect_schema(schema: T.StructType, name: str, required: tuple[str, ...] = ()) -> dict:
    """A schema description embedded in each message; timestamps travel as epoch ms."""
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            d = {"type": "int64", "optional": f.name not in required, "name": TIMESTAMP_LOGICAL, "version": 1}
        else:
            d = {"type": _CONNECT_TYPES[type(f.dataType)], "optional": f.name not in required}
        d["field"] = f.name
        fields.append(d)
    return {"type": "struct", "fields": fields, "optional": False, "name": name}


def encode_with_schema(rows: DataFrame, name: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Rows as JSON messages ``{"schema": ..., "payload": ...}`` (one text column ``value``)."""
    schema_text = json.dumps(connect_schema(rows.schema, name, required), separators=(",", ":"))
    payload = []
    for f in rows.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            payload.append(ntz_to_ms(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            payload.append(F.unix_millis(F.col(f.name)).alias(f.name))
        else:
            payload.append(F.col(f.name))
    value = F.concat(
        F.lit('{"schema":'), F.lit(schema_text), F.lit(',"payload":'),
        F.to_json(F.struct(*payload), {"ignoreNullFields": "false"}), F.lit("}"),
    )
    return rows.select(value.alias("value"))


def _spark_type(field: dict) -> T.DataType:
    if field.get("name") == TIMESTAMP_LOGICAL:
        return T.LongType()
    inverse = {v: k for k, v in _CONNECT_TYPES.items()}
    return inverse[field["type"]]()


def decode_with_schema(messages: DataFrame, known: T.StructType | None = None) -> DataFrame:
    """Typed rows from schema-carrying messages, each decoded by the schema it embeds.

    Only the distinct embedded schemas (a handful) are read on the driver; payloads are
    decoded in parallel with ``from_json``.  Fields marked as timestamps become
    ``TIMESTAMP_NTZ`` in UTC.  Without a message the columns are those of ``known``.
    """
    with_schema = messages.select(
        F.get_json_object("value", "$.schema").alias("_schema"),
        F.get_json_object("value", "$.payload").alias("_payload"),
    )
    schemas = [r["_schema"] for r in with_schema.select("_schema").distinct().collect()]
    frames = []
    for text in schemas:
        spec = json.loads(text)
        st = T.StructType([T.StructField(f["field"], _spark_type(f)) for f in spec["fields"]])
        part = with_schema.where(F.col("_schema") == F.lit(text)).select(
            F.from_json("_payload", st).alias("p")
        )
        cols = []
        for f in spec["fields"]:
            c = F.col(f"p.{f['field']}")
            cols.append((ms_to_ntz(c) if f.get("name") == TIMESTAMP_LOGICAL else c).alias(f["field"]))
        frames.append(part.select(*cols))
    if not frames:
        return messages.sparkSession.createDataFrame([], known or T.StructType([]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------- queries


def jdbc_incremental_copy(spark: SparkSession, base_dir: str, last_id: int = 0) -> DataFrame:
    """Rows one poll inserts: source ids above the mark that the sink does not hold."""
    source = load(spark, base_dir, "source_rows").select(*SINK_COLUMNS)
    sink = load(spark, base_dir, "sink_rows")
    return new_rows(rows_after_id(source, last_id), sink)


def replication_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a poll by id leaves wrong in the replica: rows missing, extra or different after it."""
    source, sink = load(spark, base_dir, "source_rows"), load(spark, base_dir, "sink_rows")
    last_id = sink.agg(F.max("id")).first()[0] or 0
    replica = insert_into(sink.select(*SINK_COLUMNS), rows_after_id(source, last_id))
    return table_differences(source, replica, ["message", "created_at"])


def jdbc_timestamp_poll(spark: SparkSession, base_dir: str, last_ts=None) -> DataFrame:
    """Source rows modified after ``last_ts`` (all rows on the first poll)."""
    return rows_after_time(load(spark, base_dir, "source_rows"), last_ts)


def jdbc_timestamp_id_poll(spark: SparkSession, base_dir: str, t=None, i=None) -> DataFrame:
    """Source rows after the (time, id) mark ``(t, i)`` (all rows on the first poll)."""
    return rows_after_time_id(load(spark, base_dir, "source_rows"), t, i)


def jdbc_bulk_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole source table, as every bulk poll reads it."""
    return load(spark, base_dir, "source_rows")


def jdbc_insert_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sink table after inserting the source rows it does not hold yet."""
    batch = load(spark, base_dir, "source_rows").select(*SINK_COLUMNS)
    return insert_into(load(spark, base_dir, "sink_rows"), batch)


def jdbc_insert_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the batch that the sink already holds, reported instead of overwritten."""
    batch = load(spark, base_dir, "source_rows").select(*SINK_COLUMNS)
    return conflicts(batch, load(spark, base_dir, "sink_rows"))


def cdc_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replicated table after applying the captured changes."""
    return apply_changes(load(spark, base_dir, "sink_rows"), load(spark, base_dir, "row_changes"))


def schema_envelope_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source rows written as schema-carrying messages and decoded back."""
    rows = load(spark, base_dir, "source_rows")
    messages = encode_with_schema(rows, "source_rows", required=("id", "message"))
    return decode_with_schema(messages, rows.schema)


# ---------------------------------------------------------------- reference SQL (DuckDB)

JDBC_INCREMENTAL_COPY_SQL = """
SELECT s.id, s.message, s.created_at FROM source_rows s
WHERE s.id > 0 AND NOT EXISTS (SELECT 1 FROM sink_rows k WHERE k.id = s.id)"""
JDBC_TIMESTAMP_POLL_SQL = "SELECT * FROM source_rows"
JDBC_TIMESTAMP_ID_POLL_SQL = "SELECT * FROM source_rows"
JDBC_BULK_COPY_SQL = "SELECT * FROM source_rows"
JDBC_INSERT_SINK_SQL = """
SELECT id, message, created_at FROM sink_rows
UNION ALL
SELECT s.id, s.message, s.created_at FROM source_rows s
WHERE NOT EXISTS (SELECT 1 FROM sink_rows k WHERE k.id = s.id)"""
JDBC_INSERT_CONFLICTS_SQL = """
SELECT s.id FROM source_rows s WHERE EXISTS (SELECT 1 FROM sink_rows k WHERE k.id = s.id)"""
CDC_APPLY_SQL = """
WITH once AS (SELECT DISTINCT ON (lsn) * FROM row_changes ORDER BY lsn),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM once) WHERE rn = 1)
SELECT coalesce(l.id, k.id) AS id,
       CASE WHEN l.id IS NOT NULL THEN l.message ELSE k.message END AS message,
       CASE WHEN l.id IS NOT NULL THEN l.created_at ELSE k.created_at END AS created_at
FROM sink_rows k FULL OUTER JOIN last l ON k.id = l.id
WHERE l.id IS NULL OR l.op <> 'd'"""
SCHEMA_ENVELOPE_DECODE_SQL = """
SELECT id, message, date_trunc('millisecond', created_at) AS created_at,
       date_trunc('millisecond', updated_at) AS updated_at
FROM source_rows"""

REPLICATION_AUDIT_SQL = """
WITH last AS (SELECT coalesce(max(id), 0) AS last_id FROM sink_rows),
replica AS (SELECT id, message, created_at FROM sink_rows
            UNION ALL SELECT id, message, created_at FROM source_rows, last WHERE id > last_id)
SELECT coalesce(s.id, r.id) AS id,
       CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'different' END AS status,
       CASE WHEN r.id IS NULL OR s.id IS NULL THEN []::VARCHAR[] ELSE list_filter(
           [CASE WHEN s.created_at IS DISTINCT FROM r.created_at THEN 'created_at' END,
            CASE WHEN s.message IS DISTINCT FROM r.message THEN 'message' END], lambda x: x IS NOT NULL) END AS differing
FROM source_rows s FULL JOIN replica r ON s.id = r.id
WHERE r.id IS NULL OR s.id IS NULL OR s.created_at IS DISTINCT FROM r.created_at OR s.message IS DISTINCT FROM r.message"""
