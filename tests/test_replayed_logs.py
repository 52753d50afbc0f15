"""Continuous jobs, stopped and restarted while their logs grow, end equal to the batch results."""

import os

import pytest
from pyspark.sql import functions as F
from streamtables.operators.maintenance import dedupe_copies
from streamtables.plans import activity as A
from streamtables.sinks.snapshots import VersionedTable


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replayed_batch_changes_nothing(spark, base_dir, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), key=["user_id"])
    totals = A.user_total_spent(spark, base_dir).withColumn("_b", F.lit(0))
    table.upsert(totals, ["_b"], 0)
    before = table.read()
    table.upsert(totals.withColumn("purchase_count", F.lit(-1)), ["_b"], 0)
    assert same(table.read(), before)
