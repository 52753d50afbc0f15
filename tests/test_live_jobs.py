"""Continuous jobs over a few made-up records, with results worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from streamtables.functions.time import ISO_MILLIS_UTC, ms_to_ts, utc_text
from streamtables.schemas import ENVELOPE

NOON = 1_741_003_200_000  # 2025-03-03 12:00:00 UTC
#: The same time in nanoseconds, sent in a field of milliseconds.
TOO_LATE = NOON * 1_000_000


def land(spark, folder, records):
    """Write (key, value) records as one more file of a log folder."""
    rows = [("log", 0, i, k.encode(), json.dumps(v).encode(), None, None) for i, (k, v) in enumerate(records)]
    when = F.lit("2025-03-03 12:00:00").cast("timestamp")
    spark.createDataFrame(rows, ENVELOPE).withColumn("timestamp", when).coalesce(1).write.mode("append").parquet(folder)


def purchase(event_time, amount=10.0):
    return "7", {"user_id": 7, "event_type": "PURCHASE", "amount": amount, "country": "FR", "event_time": event_time}


@pytest.mark.parametrize("ms", [TOO_LATE, -TOO_LATE, 253_402_300_800_000, 10**15, None])
def test_a_time_that_no_timestamp_holds_is_null(spark, ms):
    row = spark.createDataFrame([(ms,)], "ms long").select(
        ms_to_ts(F.col("ms")), *[utc_text(F.col("ms"), fmt) for fmt in (ISO_MILLIS_UTC, "HH:mm:ss", "yyyy")]
    )
    assert list(row.first()) == [None] * 4
