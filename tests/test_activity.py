import pytest

from streamtables.plans import activity as A
from support import assert_same

NAMES = [
    "activity_decode", "purchases", "country_purchases", "high_value_purchases", "login_events",
    "categorized_purchases", "events_by_type", "login_by_country", "global_stats",
    "user_total_spent", "purchases_by_country", "top_spenders", "purchases_tumbling",
    "purchases_hopping", "user_purchases_per_minute", "user_sessions", "purchases_with_stats",
    "above_average_purchases", "aggregate_changelog", "purchase_count_by_key", "total_by_country",
    "profile_table", "latest_by_offset", "enriched_purchases", "gold_purchases",
    "global_lookup_join", "stream_stream_join", "session_lengths",
]


@pytest.mark.parametrize("name", NAMES)
def test_activity_query_matches_sql(spark, duck, base_dir, name):
    fn = getattr(A, name)
    sql = getattr(A, name.upper() + "_SQL")
    assert_same(fn(spark, base_dir), duck, sql)
