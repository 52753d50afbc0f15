import pytest

from streamtables.plans import quotes as Q
from streamtables.plans.quote_job import stage_counts
from support import assert_same

CASES = {
    "quote_ingest": (Q.quote_ingest, Q.QUOTE_INGEST_SQL),
    "dead_letter_route": (Q.dead_letter_route, Q.DEAD_LETTER_ROUTE_SQL),
    "validated_quotes": (Q.validated_quotes, Q.VALIDATED_QUOTES_SQL),
    "enriched_quotes": (Q.enriched_quotes, Q.ENRICHED_QUOTES_SQL),
    "quote_read_model": (Q.quote_read_model, Q.QUOTE_READ_MODEL_SQL),
    "quote_stats_by_product": (Q.quote_stats_by_product, Q.QUOTE_STATS_BY_PRODUCT_SQL),
    "quote_count_by_product": (Q.quote_count_by_product, Q.QUOTE_COUNT_BY_PRODUCT_SQL),
    "quote_stats": (Q.quote_stats, Q.QUOTE_STATS_SQL),
    "list_quotes": (Q.list_quotes, Q.LIST_QUOTES_SQL),
    "quotes_by_customer": (Q.quotes_by_customer, Q.QUOTES_BY_CUSTOMER_SQL),
    "quotes_by_product": (Q.quotes_by_product, Q.QUOTES_BY_PRODUCT_SQL),
    "quote_by_id": (Q.quote_by_id, Q.QUOTE_BY_ID_SQL),
    "active_quotes": (Q.active_quotes, Q.ACTIVE_QUOTES_SQL),
    "quote_hourly_aggregates": (Q.quote_hourly_aggregates, Q.QUOTE_HOURLY_AGGREGATES_SQL),
    "late_records": (Q.late_records, Q.LATE_RECORDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_quote_query_matches_sql(spark, duck, base_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, base_dir), duck, sql)


def test_stage_counts_are_those_of_the_batch_queries(spark, base_dir):
    found = {r["stage"]: r["records"] for r in stage_counts(spark, base_dir).collect()}
    queries = {"quarantined": Q.dead_letter_route, "decoded": Q.quote_ingest, "validated": Q.validated_quotes, "enriched": Q.enriched_quotes}
    assert {stage: found[stage] for stage in queries} == {stage: query(spark, base_dir).count() for stage, query in queries.items()}
    assert found["aggregated"] == Q.quote_hourly_aggregates(spark, base_dir).agg({"count": "sum"}).first()[0]
