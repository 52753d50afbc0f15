"""Funnels and conversion against SQL that compares every event."""

import pytest

from streamtables.plans import journeys as J
from support import assert_same

CASES = {
    "purchase_funnel": (J.purchase_funnel, J.PURCHASE_FUNNEL_SQL),
    "quote_conversion": (J.quote_conversion, J.QUOTE_CONVERSION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_journeys_match_sql(spark, duck, base_dir, name):
    query, sql = CASES[name]
    assert_same(query(spark, base_dir), duck, sql)


def test_first_event_at_or_after_a_time(spark):
    day = J.DAY_MS
    events = [(u, t) for u in (1, 2) for t in (-5, 10, 20, day + 3, 9 * day)]
    points = [(u, t) for u in (1, 2, 3) for t in (-day - 1, -5, -4, 11, 20, 21, day + 4, 9 * day, 9 * day + 1)]
    found = J.first_from(spark.createDataFrame(points, "user_id int, at long"), spark.createDataFrame(events, "user_id int, event_time long"), "at", "next")
    expected = {(u, at): min((t for v, t in events if v == u and t >= at), default=None) for u, at in points}
    assert {(r["user_id"], r["at"]): r["next"] for r in found.collect()} == expected
