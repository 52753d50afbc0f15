"""Decode keyed log records into typed rows.

Each decoder reads the envelope once, parses the JSON value into a variant map and
checks it against the declared payload.  Decoded frames carry the record metadata as
``_key`` (key text), ``_partition``, ``_offset`` and ``_ts`` (record timestamp), because
payloads have time fields of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.functions import json as J
from streamtables.functions import utf8_text
from streamtables.schemas import (
    ACTIVITY_COLUMNS,
    ACTIVITY_FIELDS,
    PRICING_FIELDS,
    PROFILE_FIELDS,
    QUOTE_COLUMNS,
    QUOTE_FIELDS,
    QUOTE_STATUSES,
)

META_COLUMNS = ["_key", "_partition", "_offset", "_ts"]


def spread(log: DataFrame) -> DataFrame:
    """Spread a batch scan that yields fewer tasks than cores before CPU-heavy parsing.

    A large log already splits into many more tasks than cores and is left alone; a
    small one stored as a single row group would otherwise be parsed by one task.
    """
    if log.isStreaming:
        return log
    cores = log.sparkSession.sparkContext.defaultParallelism
    if log.rdd.getNumPartitions() < cores:
        # hashing the record position is deterministic on recomputation, with no sort
        return log.repartition(cores, "partition", "offset")
    return log


def with_meta(log: DataFrame, spread_scan: bool = True) -> DataFrame:
    """Add the record metadata columns and the parsed value map ``_obj``."""
    if spread_scan:
        log = spread(log)
    return log.select(
        "*",
        utf8_text(F.col("key")).alias("_key"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        F.col("timestamp").alias("_ts"),
        J.object_map(utf8_text(F.col("value"))).alias("_obj"),
    )


def quote_reject_reason() -> Column:
    """First failing strict check of a quote value, or null when it is valid.

    Reads the columns added by ``with_field_checks``.
    """
    status = F.col("status")
    return (
        F.when(F.col("_obj").isNull(), F.lit("malformed_json"))
        .when(~J.checked_keys(QUOTE_COLUMNS), F.lit("unknown_field"))
        .when(~J.checked_types(QUOTE_FIELDS), F.lit("wrong_type"))
        .when(status.isNotNull() & ~status.isin(*QUOTE_STATUSES), F.lit("bad_status"))
    )


def classify_quotes(quote_log: DataFrame) -> DataFrame:
    """Quote records with ``_reason`` (null when valid) and the typed quote fields.

    Tombstones are left out.  Each value is parsed and checked once per record.
    """
    parsed = J.with_field_checks(with_meta(quote_log.where(F.col("value").isNotNull())), "_obj", QUOTE_FIELDS)
    return J.settled(parsed, QUOTE_FIELDS, {"_reason": quote_reject_reason()}).drop("_obj")


def decode_quotes(quote_log: DataFrame) -> DataFrame:
    """Strictly valid quote versions, typed, with record metadata."""
    return valid_quotes(classify_quotes(quote_log))


def valid_quotes(classified: DataFrame) -> DataFrame:
    """The records of ``classify_quotes`` that pass every check."""
    return classified.where(F.col("_reason").isNull()).select(*QUOTE_COLUMNS, *META_COLUMNS)


def quarantined_quotes(quote_log: DataFrame) -> DataFrame:
    """Rejected quote records, bytes unchanged, with the first failing check as ``error``."""
    return quarantined(classify_quotes(quote_log))


def quarantined(classified: DataFrame) -> DataFrame:
    """The records of ``classify_quotes`` that fail a check."""
    rejected = classified.where(F.col("_reason").isNotNull())
    return rejected.select("partition", "offset", "key", "value", F.col("_reason").alias("error"))


def classify_activity(activity_log: DataFrame) -> DataFrame:
    """Activity records with ``_ok`` and the typed event fields, parsed once per record."""
    parsed = J.with_field_checks(with_meta(activity_log.where(F.col("value").isNotNull())), "_obj", ACTIVITY_FIELDS)
    ok = F.col("_obj").isNotNull() & J.checked_types(ACTIVITY_FIELDS)
    return J.settled(parsed, ACTIVITY_FIELDS, {"_ok": ok}).drop("_obj")


def decode_activity(activity_log: DataFrame) -> DataFrame:
    """Typed user activity events; unknown keys are ignored, wrong types are dropped."""
    return classify_activity(activity_log).where(F.col("_ok")).select(*ACTIVITY_COLUMNS, *META_COLUMNS)


def undecodable_activity(activity_log: DataFrame) -> DataFrame:
    """Activity records that carry a value but do not decode (tombstones excluded)."""
    return classify_activity(activity_log).where(~F.col("_ok")).select("partition", "offset", "key", "value")


def changelog_records(log: DataFrame, fields) -> DataFrame:
    """Versions and deletes of a keyed changelog, in record order.

    A null value is a delete (``_delete``); a value that is a JSON object is a version
    whose fields are read as declared; any other value is ignored.
    """
    parsed = with_meta(log, spread_scan=False)
    is_delete = F.col("value").isNull()
    cols = {"_keep": is_delete | F.col("_obj").isNotNull(), "_delete": is_delete}
    cols.update({n: F.when(~is_delete, J.field_value(F.col("_obj"), n, t)) for n, _, t in fields})
    once = J.with_columns_once(parsed, cols)
    return once.where(F.col("_keep")).select(*META_COLUMNS, "_delete", *[n for n, _, _ in fields])


def pricing_records(pricing_log: DataFrame) -> DataFrame:
    """Price changelog records: versions and deletes."""
    return changelog_records(pricing_log, PRICING_FIELDS)


def profile_records(profile_log: DataFrame) -> DataFrame:
    """Profile changelog records: versions and deletes."""
    return changelog_records(profile_log, PROFILE_FIELDS)
