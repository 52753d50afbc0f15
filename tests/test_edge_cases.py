"""Edge cases on small logs built here (all records are made up for the tests)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from streamtables.operators import decode as D
from streamtables.plans import activity as A
from streamtables.plans import quotes as Q
from streamtables.schemas import ENVELOPE

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 3, tzinfo=UTC)


def ms(d):
    return int(d.timestamp() * 1000)


def log(spark, records, topic="t"):
    """records: (partition, offset, key, value-or-None, datetime)."""
    rows = []
    for p, o, k, v, ts in records:
        val = None if v is None else (v if isinstance(v, str) else json.dumps(v)).encode()
        rows.append((topic, p, o, None if k is None else k.encode(), val, ts, None))
    return spark.createDataFrame(rows, ENVELOPE)


def quote(qid, status="VALIDATED", product="AUTO", premium=450.0, customer="C1", t=T0):
    return {"quoteId": qid, "customerId": customer, "status": status, "productCode": product,
            "basePremium": premium, "finalPremium": None, "createdAt": ms(t), "updatedAt": ms(t)}


def price(code, base, tax):
    return {"productCode": code, "productName": code.title(), "basePrice": base, "taxRate": tax}


def test_strict_quote_decoding_reasons(spark):
    bad_type = quote("Q-2"); bad_type["basePremium"] = "450"
    unknown = quote("Q-3"); unknown["channel"] = "web"
    recs = [
        (0, 0, "Q-1", quote("Q-1"), T0),
        (0, 1, "Q-2", bad_type, T0),
        (0, 2, "Q-3", unknown, T0),
        (0, 3, "Q-4", quote("Q-4", status="validated"), T0),
        (0, 4, "Q-5", '{"quoteId": "Q-5", "status": ', T0),
        (0, 5, "Q-6", None, T0),
        (0, 6, "Q-7", "[1, 2]", T0),
        (0, 7, None, {"status": None, "quoteId": None}, T0),
    ]
    lg = log(spark, recs)
    good = {r._offset for r in D.decode_quotes(lg).collect()}
    bad = {r.offset: r.error for r in D.quarantined_quotes(lg).collect()}
    assert good == {0, 7}
    assert bad == {1: "wrong_type", 2: "unknown_field", 3: "bad_status", 4: "malformed_json", 6: "malformed_json"}


def test_price_join_edges(spark):
    prices = log(spark, [
        (0, 0, "AUTO", price("AUTO", 500.0, 0.20), T0),
        (0, 1, "AUTO", price("AUTO", 400.0, 0.18), T0 + dt.timedelta(hours=2)),
        (0, 2, "HOME", price("HOME", 800.0, 0.15), T0 + dt.timedelta(hours=1)),
        (0, 3, "HOME", None, T0 + dt.timedelta(hours=3)),
        (0, 4, "LIFE", price("LIFE", 2000.0, None), T0),
    ])
    quotes = log(spark, [
        (0, 0, "Q-a", quote("Q-a", t=T0), T0 + dt.timedelta(hours=1)),                  # first AUTO price
        (0, 1, "Q-b", quote("Q-b", t=T0), T0 + dt.timedelta(hours=2)),                  # same instant as update
        (0, 2, "Q-c", quote("Q-c", product="HOME"), T0),                                 # before HOME's first price
        (0, 3, "Q-d", quote("Q-d", product="HOME"), T0 + dt.timedelta(hours=4)),        # after HOME was deleted
        (0, 4, "Q-e", quote("Q-e", product="PET"), T0 + dt.timedelta(hours=1)),         # unknown product
        (0, 5, "Q-f", quote("Q-f", product="LIFE", premium=None), T0 + dt.timedelta(hours=1)),
        (0, 6, "Q-g", quote("Q-g", product="auto"), T0 + dt.timedelta(hours=1)),        # wrong case
    ])
    out = {r.quoteId: r for r in Q.build_enriched(Q.build_validated(D.decode_quotes(quotes)), Q.build_price_ranges(prices)).collect()}
    assert set(out) == {"Q-a", "Q-b", "Q-f"}
    assert abs(out["Q-a"].finalPremium - 540.0) < 1e-9
    assert abs(out["Q-b"].finalPremium - 531.0) < 1e-9
    assert out["Q-f"].finalPremium is None


def test_read_model_keeps_validated_after_cancel(spark):
    prices = log(spark, [(0, 0, "AUTO", price("AUTO", 500.0, 0.2), T0)])
    quotes = log(spark, [
        (0, 0, "Q-1", quote("Q-1", status="DRAFT"), T0 + dt.timedelta(minutes=1)),
        (0, 1, "Q-1", quote("Q-1", status="VALIDATED"), T0 + dt.timedelta(minutes=2)),
        (0, 2, "Q-1", quote("Q-1", status="CANCELLED"), T0 + dt.timedelta(minutes=3)),
        (0, 3, "Q-2", quote("Q-2", status="CANCELLED"), T0 + dt.timedelta(minutes=1)),
        (0, 4, "Q-2", quote("Q-2", status="VALIDATED"), T0 + dt.timedelta(minutes=2)),
        (0, 5, "X-3", quote("X-3"), T0 + dt.timedelta(minutes=2)),
    ])
    decoded = D.decode_quotes(quotes)
    enriched = Q.build_enriched(Q.build_validated(decoded), Q.build_price_ranges(prices))
    rm = {r.quoteId: r.status for r in Q.build_read_model(enriched).collect()}
    assert rm == {"Q-1": "VALIDATED", "Q-2": "VALIDATED", "X-3": "VALIDATED"}
    active = {r.quoteId for r in Q.build_active(decoded, enriched).collect()}
    assert active == {"Q-2", "X-3"}
    assert Q.listed(Q.build_read_model(enriched)).count() == 2


def test_hourly_windows_boundary_and_lateness(spark):
    h = dt.timedelta(hours=1)
    quotes = log(spark, [
        (0, 0, "Q-1", quote("Q-1"), T0 + h),                            # exactly on a boundary: hour 1
        (0, 1, "Q-2", quote("Q-2"), T0 + 2 * h + dt.timedelta(minutes=5)),
        (0, 2, "Q-3", quote("Q-3"), T0 + 2 * h),                        # out of order, window still open
        (0, 3, "Q-4", quote("Q-4"), T0 + h + dt.timedelta(minutes=59)),  # its hour closed at offset 1
        (1, 0, "Q-5", quote("Q-5", premium=None), T0 + h + dt.timedelta(minutes=30)),  # other partition
    ])
    agg = {(r.customerId, r.windowStart): (r["count"], r.totalPremium)
           for r in Q.build_hourly(Q.build_validated(D.decode_quotes(quotes))).collect()}
    h1, h2 = ms(T0 + h), ms(T0 + 2 * h)
    assert agg == {("C1", h1): (2, 450.0), ("C1", h2): (2, 900.0)}


def test_empty_input_gives_no_statistics_row(spark):
    empty = log(spark, [])
    prices = log(spark, [(0, 0, "AUTO", price("AUTO", 500.0, 0.2), T0)])
    enriched = Q.build_enriched(Q.build_validated(D.decode_quotes(empty)), Q.build_price_ranges(prices))
    assert Q.build_read_model(enriched).count() == 0


def test_purchase_categories_at_bounds(spark):
    events = [
        {"user_id": 1, "event_type": "PURCHASE", "amount": a, "country": "France", "event_time": ms(T0) + i}
        for i, a in enumerate([49.99, 50.0, 149.99, 150.0, None, -5.0])
    ]
    lg = log(spark, [(0, i, "1", e, T0) for i, e in enumerate(events)])
    purchases = A.build_purchases(D.decode_activity(lg))
    amount = F.col("amount")
    cat = F.when(amount < 50, "SMALL").when(amount < 150, "MEDIUM").otherwise("LARGE")
    got = [r.c for r in purchases.orderBy("_offset").select(cat.alias("c")).collect()]
    assert got == ["SMALL", "MEDIUM", "MEDIUM", "LARGE", "LARGE", "SMALL"]
    totals = A.build_user_totals(purchases).collect()[0]
    assert totals.purchase_count == 6 and abs(totals.total_spent - 394.98) < 1e-9


def test_active_in_one_pass_equals_two_branches(spark, base_dir):
    decoded = Q.quote_ingest(spark, base_dir)
    ranges = Q.price_ranges(spark, base_dir)
    two = Q.build_active(decoded, Q.build_enriched(Q.build_validated(decoded), ranges))
    one = Q.build_active_from_decoded(decoded, ranges)
    bucketed = Q.build_active_from_decoded(decoded, ranges, strategy="bucketed", bucket=3_600_000_000)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    assert bucketed.exceptAll(two).count() == 0 and two.exceptAll(bucketed).count() == 0


def test_utc_text_ignores_the_session_zone(spark):
    from streamtables.functions.time import ISO_MILLIS_UTC, utc_text

    # 2025-03-09 02:44:30.089 UTC is inside New York's daylight-saving gap
    rows = [(1741488270089,), (0,), (1741064767089,), (-1,)]
    df = spark.createDataFrame(rows, "ms long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [(r.iso, r.clock) for r in df.select(
            utc_text(F.col("ms"), ISO_MILLIS_UTC).alias("iso"), utc_text(F.col("ms"), "HH:mm:ss").alias("clock")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [
        ("2025-03-09T02:44:30.089Z", "02:44:30"),
        ("1970-01-01T00:00:00.000Z", "00:00:00"),
        ("2025-03-04T05:06:07.089Z", "05:06:07"),
        ("1969-12-31T23:59:59.999Z", "23:59:59"),
    ]
