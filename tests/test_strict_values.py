"""Amounts and texts at the edge of what logs carry, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from streamtables.functions import exact_sum
from streamtables.operators import decode as D
from streamtables.plans import replication as R

LOG = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp_ntz, headers array<struct<key: string, value: binary>>"


def log(spark, values):
    rows = [("t", 0, i, b"k", v, None, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG).withColumn("timestamp", F.lit("2025-03-03 00:00:00").cast("timestamp"))


@pytest.mark.parametrize(
    ("amounts", "total"),
    [([0.004] * 3, 0.012), ([1e17, 1.0], 1e17 + 1), ([0.1, 0.2, None], 0.3), ([12.34, -12.34], 0.0), ([None], None)],
)
def test_money_adds_up_without_rounding_or_overflow(spark, amounts, total):
    rows = spark.createDataFrame([(a,) for a in amounts], "amount double")
    assert rows.agg(exact_sum(F.col("amount"))).first()[0] == total


def test_generated_code_checks_values_without_a_call_per_key(spark, monkeypatch):
    values = log(spark, [b'{"quoteId": "Q-1"}', b'{"quoteId": "Q-1", "x": 1}', b'{"quoteId": "Q-1"},"end",null'])
    monkeypatch.setattr(D, "spread", lambda log: log)
    found = D.classify_quotes(values)
    assert "lambda" not in found._jdf.queryExecution().analyzed().toString()
    assert [r["_reason"] for r in found.orderBy("offset").collect()] == [None, "unknown_field", "malformed_json"]


def test_values_that_are_not_one_json_object_are_quarantined(spark):
    good = b'{"quoteId": "Q-1", "status": "DRAFT"}'
    values = [good, b"  " + good + b"\n", good + b" junk", good + good, good + b"," + good, b"\xff\xfe{}", b"[" + good + b"]", b"null", b"", good[:-1]]
    classified = {r["offset"]: r["_reason"] for r in D.classify_quotes(log(spark, values)).collect()}
    assert classified == {0: None, 1: None} | dict.fromkeys(range(2, len(values)), "malformed_json")


def test_a_key_that_is_not_text_does_not_stop_the_job(spark):
    rows = log(spark, [b'{"quoteId": "Q-1"}']).withColumn("key", F.lit(bytearray(b"\xff")))
    assert [(r["_key"], r["quoteId"]) for r in D.decode_quotes(rows).collect()] == [(None, "Q-1")]


def test_no_messages_still_have_the_known_columns(spark):
    rows = spark.createDataFrame([], "id long, message string, created_at timestamp_ntz")
    messages = R.encode_with_schema(rows, "rows", required=("id",))
    assert R.decode_with_schema(messages, rows.schema).columns == ["id", "message", "created_at"]


def test_a_change_that_is_delivered_twice_counts_once(spark):
    table = spark.createDataFrame([(1, "old", None), (2, "gone", None)], "id long, message string, created_at timestamp_ntz")
    changes = [(1, "u", 1, "new", None), (1, "u", 1, "new", None), (2, "d", 2, None, None), (3, "c", 3, "added", None)]
    changes = spark.createDataFrame(changes, "lsn long, op string, id long, message string, created_at timestamp_ntz")
    assert sorted((r["id"], r["message"]) for r in R.apply_changes(table, changes).collect()) == [(1, "new"), (3, "added")]
