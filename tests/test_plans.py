"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from streamtables.plans import activity as A
from streamtables.plans import logs as L
from streamtables.plans import quotes as Q

BAD = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_versions_are_broadcast(spark, base_dir):
    p = plan(Q.enriched_quotes(spark, base_dir))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def _pushed(df) -> str:
    return " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan(df)))


def test_scans_read_only_needed_columns(spark, base_dir):
    read = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan(L.consumer_lag(spark, base_dir)))
    assert read and all("value" not in s and "headers" not in s for s in read)


@pytest.mark.parametrize("job", [
    Q.quote_hourly_aggregates, Q.late_records, A.purchases_with_stats, A.purchases_tumbling, A.purchases_hopping,
    A.user_purchases_per_minute, A.user_sessions, A.aggregate_changelog, A.stream_stream_join,
])
def test_jobs_that_read_a_stream_twice_decode_it_once(spark, base_dir, job):
    p = plan(job(spark, base_dir))
    assert "parseJson" not in p and "_log.parquet" not in p
