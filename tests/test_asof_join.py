"""The version in force at a fact's time, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from streamtables.operators.joins import asof_join, fits_broadcast, ranges_by_bucket

DAY = 86_400_000_000
#: Made-up versions: "a" changes on day 5 and stays, "b" is deleted on day 2.
RANGES = [("a", 0, 5 * DAY, "old"), ("a", 5 * DAY, 5 * DAY, "replaced at once"), ("a", 5 * DAY, None, "new"), ("b", DAY, 2 * DAY, "short")]
FACTS = {
    ("a", -1): None,
    ("a", 0): "old",
    ("a", 5 * DAY - 1): "old",
    ("a", 5 * DAY): "new",
    ("a", 40_000 * DAY): "new",
    ("b", DAY): "short",
    ("b", 2 * DAY - 1): "short",
    ("b", 2 * DAY): None,
    ("c", 1): None,
    (None, 1): None,
}


@pytest.fixture
def ranges(spark):
    return spark.createDataFrame(RANGES, "k string, valid_from long, valid_to long, name string")


@pytest.fixture
def facts(spark):
    return spark.createDataFrame(list(FACTS), "who string, at long")


@pytest.mark.parametrize("strategy", ["broadcast", "bucketed"])
@pytest.mark.parametrize("bucket", [DAY, 7 * DAY, 1000 * DAY])
def test_each_fact_gets_the_version_of_its_time(facts, ranges, strategy, bucket):
    out = asof_join(facts, ranges, F.col("who"), F.col("at"), "k", how="left", strategy=strategy, bucket=bucket)
    found = [((r["who"], r["at"]), r["name"]) for r in out.collect()]
    assert len(found) == len(FACTS)
    assert dict(found) == FACTS


def test_versions_are_not_copied_along_their_validity(facts, ranges):
    days = facts.select(F.col("who").alias("_fk"), (F.col("at") - F.pmod("at", F.lit(DAY))).alias("_bucket"))
    # copies: "old" for day 4, "new" for day 40,000
    assert ranges_by_bucket(ranges, days, "k", DAY).count() == len(RANGES) + 2


def test_a_table_is_broadcast_by_its_rows_and_bytes(spark, ranges, monkeypatch):
    assert fits_broadcast(ranges, 4)
    assert not fits_broadcast(ranges, 3)
    assert fits_broadcast(ranges.limit(0), 0)
    monkeypatch.setattr("streamtables.operators.joins.MAX_BROADCAST_BYTES", 100)
    assert not fits_broadcast(ranges, 4)
