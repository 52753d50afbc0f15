"""Dead-letter repairs, erasure of users, comparing tables and the live purchase feed, on made-up records."""

import json

import pytest
from pyspark.sql import functions as F

from streamtables.plans import erasure as E
from streamtables.plans import quotes as Q
from streamtables.plans import repairs as R
from streamtables.plans import replication as RP
from streamtables.schemas import ENVELOPE
from streamtables.sinks.snapshots import VersionedTable
from streamtables.streaming import purchase_feed as PF
from support import assert_same

HOUR = 3_600_000
START = 1_741_003_200_000


def log(spark, records, first=0):
    """(key, value, hours) records as one partition; a value that isn't bytes or None becomes JSON."""
    data = lambda v: v if v is None or isinstance(v, bytes) else json.dumps(v).encode()
    rows = [("log", 0, first + i, None if k is None else str(k).encode(), data(v), None, []) for i, (k, v, _) in enumerate(records)]
    times = spark.createDataFrame([(first + i, START + int(h * HOUR)) for i, (*_, h) in enumerate(records)], "offset long, ms long")
    made = spark.createDataFrame(rows, ENVELOPE).join(times, "offset")
    return made.withColumn("timestamp", F.timestamp_millis("ms")).select(*[f.name for f in ENVELOPE])


# ---------------------------------------------------------------- dead letters

GOOD = {"quoteId": "Q-1", "status": "DRAFT", "basePremium": 1.5}
LETTERS = [
    ({**GOOD, "basePremium": " -0012.50 ", "status": " validated "}, None, -12.5, "VALIDATED"),
    ({**GOOD, "channel": "web"}, None, 1.5, "DRAFT"),
    ({**GOOD, "finalPremium": "1e3"}, "wrong_type", None, None),
    ({**GOOD, "basePremium": "12."}, "wrong_type", None, None),
    ({**GOOD, "status": "unknown"}, "bad_status", None, None),
    ({**GOOD, "quoteId": 5, "status": "draft"}, "wrong_type", None, None),
    (b'{"quoteId": "Q-1"', "malformed_json", None, None),
    (b'[{"status": "draft"}]', "malformed_json", None, None),
    ({"status": "draft", "customerId": 'a "quoted" \\ name\n'}, None, None, "DRAFT"),
]


def test_letters_with_a_clear_meaning_are_repaired(spark):
    records = log(spark, [("k", value, 0) for value, *_ in LETTERS] + [("k", GOOD, 0), ("k", None, 0)])
    found = {r["offset"]: r for r in R.replay_letters(records).collect()}
    assert len(found) == len(LETTERS)
    for i, (_, error, premium, status) in enumerate(LETTERS):
        assert (found[i]["recovered"], found[i]["error"], found[i]["basePremium"], found[i]["status"]) == (error is None, error, premium, status), i
    assert found[8]["customerId"] == 'a "quoted" \\ name\n'
    assert found[4]["quoteId"] is None


def test_a_second_replay_adds_nothing(spark, base_dir, tmp_path):
    tables = [VersionedTable(spark, str(tmp_path / name), key=["partition", "offset"]) for name in ("versions", "letters")]
    replayed = R.replay_letters(spark.read.parquet(f"{base_dir}/quote_log.parquet"))
    R.store_replay(replayed, *tables)
    before = [t.read().count() for t in tables]
    R.store_replay(replayed, *tables)
    assert [t.read().count() for t in tables] == before
    assert sum(before) == Q.dead_letter_route(spark, base_dir).count()
    assert min(before) > 0


# ---------------------------------------------------------------- erasure


def test_erasure_matches_sql(spark, duck, base_dir):
    assert_same(E.erase_deleted_users(spark, base_dir), duck, E.ERASE_DELETED_USERS_SQL)


def test_all_records_of_a_deleted_user_go(spark, tmp_path):
    profiles = log(spark, [(1, {"name": "a"}, 0), (1, None, 1), (2, None, 0), (2, {"name": "b"}, 1), (3, b"{", 0), (4, None, 0), (None, None, 0)])
    event = lambda user: {"user_id": user, "event_type": "LOGIN"}
    activity = log(spark, [
        (1, event(1), 0), (None, event(1), 0), (9, event(4), 0), (1, b"{", 0), (4, None, 0),  # all of users 1 and 4
        (2, event(2), 0), (3, event(3), 0), (None, b"{", 0), (None, {"user_id": "1"}, 0), (9, None, 0), (None, None, 0),
    ])
    users = E.deleted_users(profiles)
    kept = E.erase_users(activity, users)
    assert sorted(r["offset"] for r in kept.collect()) == [5, 6, 7, 8, 9, 10]
    assert E.erase_users(kept, users).count() == 6
    assert kept.exceptAll(activity).count() == 0
    assert E.publish_erasure(activity, users, VersionedTable(spark, str(tmp_path / "log"))) == {"removed": 5, "without_user": 3}


# ---------------------------------------------------------------- comparing tables


def test_audit_matches_sql(spark, duck, base_dir):
    assert_same(RP.replication_audit(spark, base_dir), duck, RP.REPLICATION_AUDIT_SQL)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_differences_do_not_depend_on_the_ranges(spark, width):
    source = [(i, f"m{i}", "x") for i in range(50)] + [(60, None, "null moves"), (61, None, None), (62, "a", None), (-5, "low", None)]
    replica = [*source[:10], (10, "M10", "x"), (11, "m11 ", None), *source[12:49], (60, "null moves", None), (61, None, None), (62, None, "a"), (99, "extra", None)]
    tables = [spark.createDataFrame(rows, "id long, b string, a string") for rows in (source, replica)]
    found = {r["id"]: (r["status"], r["differing"]) for r in RP.table_differences(*tables, ["b", "a"], width=width).collect()}
    both = ("different", ["a", "b"])
    assert found == {10: ("different", ["b"]), 11: both, 49: ("missing", []), 60: both, 62: both, -5: ("missing", []), 99: ("extra", [])}
    assert RP.table_differences(tables[0], tables[0], ["a", "b"], width=width).count() == 0


# ---------------------------------------------------------------- rounding and the live feed


def test_premiums_are_rounded_before_they_are_added(spark):
    model = spark.createDataFrame([(f"Q-{i}", "AUTO", 0.01 * 1.055) for i in range(3)] + [("Q-9", "HOME", None)], "quoteId string, productCode string, finalPremium double")
    found = {r["productCode"]: tuple(r)[1:] for r in Q.build_product_stats(model).collect()}
    assert [str(v) for v in found["AUTO"]] == ["3", "0.0318", "0.0106"]
    assert [float(v) for v in found["HOME"]] == [1, 0, 0]


def test_purchases_wait_for_their_profiles_and_copies_count_once(spark, tmp_path):
    buys, profiles, state = (str(tmp_path / name) for name in ("buys", "profiles", "state"))
    buy = lambda amount, hours: (7, {"user_id": 7, "event_type": "PURCHASE", "amount": amount, "country": "FR", "event_time": START}, hours)
    rows = lambda: [] if (feed := PF.read_purchase_feed(spark, state)) is None else sorted(
        (r["_offset"], r["userTier"], r["purchase_count"], r["total_spent"]) for r in feed.collect())
    run = lambda **options: PF.run_purchase_feed(spark, buys, profiles, state, **options)

    log(spark, [(7, {"tier": "SILVER"}, 0)]).write.parquet(profiles)
    log(spark, [buy(10.0, 1), buy(5.0, 3)]).write.parquet(buys)
    run()
    assert rows() == []  # profiles of that time may still come
    # a copy of the first purchase, one that came late, and the end of the day
    log(spark, [buy(10.0, 1), buy(1.0, 2), buy(4.0, 40)], first=2).write.mode("append").parquet(buys)
    log(spark, [(7, {"tier": "GOLD"}, 2.5), (8, {"tier": "GOLD"}, 60)], first=1).write.mode("append").parquet(profiles)
    run()
    expected = [(0, "SILVER", 1, 10.0), (1, "GOLD", 3, 16.0), (3, "SILVER", 2, 11.0)]
    assert rows() == expected
    run(finished=True)
    assert rows() == [*expected, (4, "GOLD", 4, 20.0)]
    run(finished=True)
    assert len(rows()) == 4


def test_a_feed_that_failed_half_way_goes_on(spark, tmp_path, monkeypatch):
    buys, profiles, state = (str(tmp_path / name) for name in ("buys", "profiles", "state"))
    log(spark, [(7, {"tier": "GOLD"}, 0)]).write.parquet(profiles)
    log(spark, [(7, {"user_id": 7, "event_type": "PURCHASE", "amount": 2.0}, h) for h in (1, 2)]).write.parquet(buys)
    merge = VersionedTable.merge
    with monkeypatch.context() as patched:
        def broken(table, *args):
            if "buyer_totals" in table.root:
                raise OSError("lost")
            return merge(table, *args)
        patched.setattr(VersionedTable, "merge", broken)
        with pytest.raises(OSError, match="lost"):
            PF.run_purchase_feed(spark, buys, profiles, state, finished=True)
    PF.run_purchase_feed(spark, buys, profiles, state, finished=True)
    assert sorted(r["total_spent"] for r in PF.read_purchase_feed(spark, state).collect()) == [2.0, 4.0]
