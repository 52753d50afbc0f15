"""User activity jobs: purchase streams, spending tables, windows, sessions and profiles.

Two clocks exist.  Jobs stated in SQL terms use the payload's ``event_time`` (epoch ms)
and only rows that carry one; the record-processing jobs use the record timestamp
``_ts``.  Money is summed as two-place decimals so totals do not depend on the order in
which rows meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.functions import exact_sum, money
from streamtables.functions.time import ts_to_ms, utc_text
from streamtables.operators import decode as D
from streamtables.operators.joins import asof_join, interval_join, lookup_join, validity_ranges
from streamtables.operators.ordered import prior_max
from streamtables.operators.percentiles import exact_percentiles
from streamtables.operators.tables import latest_non_null_per_key, latest_per_key
from streamtables.operators.windows import DAY_MS, hopping_starts, not_late, running_totals, sessions, tumbling
from streamtables.sinks.staging import staged
from streamtables.sources.tables import load

PURCHASE_COLUMNS = ["user_id", "amount", "country", "event_time", "_partition", "_offset"]


def _money(c):
    return money(F.col(c))


# ---------------------------------------------------------------- building blocks


def build_sql_events(decoded: DataFrame) -> DataFrame:
    """Events that carry an event time: the input of the SQL-side jobs."""
    return decoded.where(F.col("event_time").isNotNull())


def build_purchases(decoded: DataFrame) -> DataFrame:
    """Purchases with an event time: user, amount, country, time and record position."""
    return build_sql_events(decoded).where(F.col("event_type") == "PURCHASE").select(*PURCHASE_COLUMNS)


def build_user_totals(purchases: DataFrame) -> DataFrame:
    """Per-user spending table: count, total, average, largest and smallest amount."""
    return (
        purchases.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.sum(_money("amount")).alias("_sum"),
            F.count("amount").alias("_n"),
            F.max("amount").alias("max_purchase"),
            F.min("amount").alias("min_purchase"),
        )
        .select(
            "user_id",
            "purchase_count",
            F.col("_sum").cast("double").alias("total_spent"),
            (F.col("_sum") / F.col("_n")).cast("double").alias("avg_spent"),
            "max_purchase",
            "min_purchase",
        )
    )


def build_profile_ranges(profile_log: DataFrame) -> DataFrame:
    """Profile versions per user key with validity ranges in epoch microseconds."""
    recs = D.profile_records(profile_log).withColumn("_us", F.unix_micros("_ts"))
    return validity_ranges(
        recs.withColumnRenamed("_key", "_user_key"),
        key="_user_key",
        time="_us",
        order=["_us", "_offset"],
        delete_flag="_delete",
        payload=["name", "country", "tier"],
    ).withColumnRenamed("country", "_profile_country")


def build_profile_table(profile_log: DataFrame) -> DataFrame:
    """Current profile per user key; a key whose last record is a delete is absent."""
    recs = D.profile_records(profile_log).where(F.col("_key").isNotNull())
    latest = latest_per_key(
        recs.select("_key", "_partition", "_offset", "_ts", "_delete", "name", "country", "tier"),
        ["_key"],
        ["_offset"],
    )
    return latest.where(~F.col("_delete")).select(
        F.col("_key").alias("user_key"), "name", "country", "tier", F.col("_ts").alias("updated_at")
    )


def build_enriched_purchases(decoded: DataFrame, profile_ranges: DataFrame, **join_opts) -> DataFrame:
    """Purchases joined to the profile version in force at their record time (inner)."""
    purchases = decoded.where(F.col("event_type") == "PURCHASE").where(F.col("user_id").isNotNull())
    joined = asof_join(
        purchases,
        profile_ranges,
        fact_key=F.col("user_id").cast("string"),
        fact_time=F.unix_micros("_ts"),
        range_key="_user_key",
        **join_opts,
    )
    return joined.select(
        "user_id", "event_type", "amount", "country", "event_time",
        F.col("name").alias("userName"), F.col("tier").alias("userTier"),
        "_partition", "_offset", "_ts",
    )


def build_purchase_stats(purchases: DataFrame, mode: str = "running", bucket_ms: int = 60_000) -> DataFrame:
    """Each purchase with its user's spending statistics (running, prior or final)."""
    order = ["event_time", "_partition", "_offset"]
    measures = {"sum": _money("amount"), "n": F.col("amount").isNotNull().cast("long")}
    if mode in ("running", "prior"):
        keyed = purchases.where(F.col("user_id").isNotNull())
        stats = running_totals(
            keyed, "user_id", order, measures, include_current=(mode == "running"), bucket_ms=bucket_ms
        ).select(
            *PURCHASE_COLUMNS,
            F.col("_run_sum").alias("_sum"),
            F.col("_run_n").alias("_n"),
            F.col("_run_count").alias("_count"),
        )
        unkeyed = purchases.where(F.col("user_id").isNull()).select(
            *PURCHASE_COLUMNS,
            F.lit(None).cast("decimal(38,12)").alias("_sum"),
            F.lit(None).cast("long").alias("_n"),
            F.lit(None).cast("long").alias("_count"),
        )
        rows = stats.unionByName(unkeyed)
    elif mode == "final":
        totals = (
            purchases.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(
                F.sum(measures["sum"]).alias("_sum"),
                F.sum(measures["n"]).alias("_n"),
                F.count(F.lit(1)).alias("_count"),
            )
        )
        rows = purchases.join(totals, "user_id", "left").select(*PURCHASE_COLUMNS, "_sum", "_n", "_count")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return rows.select(
        *PURCHASE_COLUMNS,
        "_sum",
        "_n",
        F.col("_sum").cast("double").alias("user_total_spent"),
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).cast("double").alias("user_avg_spent"),
        F.col("_count").alias("user_purchase_count"),
    )


def _tumbling_windows(events: DataFrame, size_ms: int, grace_ms: int) -> DataFrame:
    """Purchases with window bounds, minus those whose window had closed when they came.

    Lateness is judged against all events of the log partition before the purchase.
    """
    with_prior = prior_max(events, "_partition", "_offset", "event_time")
    start, end = tumbling(F.col("event_time"), size_ms)
    return (
        with_prior.where(F.col("event_type") == "PURCHASE")
        .where(F.col("country").isNotNull())
        .withColumn("window_start", start)
        .withColumn("window_end", end)
        .where(not_late(F.col("_prior_max"), F.col("window_end"), grace_ms))
    )


# ---------------------------------------------------------------- queries


def activity_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed activity events (see ``activity_decode_rejects`` for the dropped records)."""
    return D.decode_activity(load(spark, base_dir, "activity_log"))


def activity_decode_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity records with a value that does not decode: malformed, or a field of the wrong JSON type."""
    return D.undecodable_activity(load(spark, base_dir, "activity_log"))


def purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase stream: events of type exactly PURCHASE that carry an event time."""
    return build_purchases(activity_decode(spark, base_dir))


def _timed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with a time as a table: windows read them for their rows and for what came before."""
    events = build_sql_events(activity_decode(spark, base_dir))
    return staged(events.select("event_type", "amount", "country", "event_time", "_partition", "_offset"), "timed-events")


def _stored_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase stream as a table: running statistics read it row by row and per time bucket."""
    return staged(purchases(spark, base_dir), "purchases")


def country_purchases(spark: SparkSession, base_dir: str, country: str = "France") -> DataFrame:
    """Purchases whose country equals ``country`` exactly (case and blanks count)."""
    return purchases(spark, base_dir).where(F.col("country") == F.lit(country))


def high_value_purchases(spark: SparkSession, base_dir: str, minimum: float = 100) -> DataFrame:
    """Purchases with an amount strictly above ``minimum``."""
    return purchases(spark, base_dir).where(F.col("amount") > F.lit(minimum))


def login_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login events with an event time, all their fields."""
    return (
        build_sql_events(activity_decode(spark, base_dir))
        .where(F.col("event_type") == "LOGIN")
        .select("user_id", "event_type", "amount", "country", "event_time", "_partition", "_offset")
    )


def categorized_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases sized SMALL/MEDIUM/LARGE (a null amount is LARGE), with 20 percent tax and the total with tax."""
    amount = F.col("amount")
    category = F.when(amount < 50, "SMALL").when(amount < 150, "MEDIUM").otherwise("LARGE")
    return purchases(spark, base_dir).select(
        "user_id", "amount", "country", "event_time",
        category.alias("purchase_category"),
        (amount * F.lit(0.2)).alias("tax_amount"),
        (amount * F.lit(1.2)).alias("total_with_tax"),
        "_partition", "_offset",
    )


def events_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of events per event type (exact text), copies included."""
    return (
        build_sql_events(activity_decode(spark, base_dir))
        .where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def login_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of logins per country (exact text); null countries skipped."""
    return (
        login_events(spark, base_dir)
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("login_count"))
    )


def global_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ``GLOBAL`` row of purchase count, revenue and average; none without purchases."""
    return (
        purchases(spark, base_dir)
        .groupBy(F.lit("GLOBAL").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("total_purchases"),
            F.sum(_money("amount")).alias("_sum"),
            F.count("amount").alias("_n"),
        )
        .select(
            "id",
            "total_purchases",
            F.col("_sum").cast("double").alias("total_revenue"),
            (F.col("_sum") / F.col("_n")).cast("double").alias("avg_amount"),
        )
    )


def user_total_spent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user spending table: purchase count, exact total, average, largest and smallest amount."""
    return build_user_totals(purchases(spark, base_dir))


def purchases_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: purchase count, exact total and average amount."""
    return (
        purchases(spark, base_dir)
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.sum(_money("amount")).alias("_sum"),
            F.count("amount").alias("_n"),
        )
        .select(
            "country",
            "purchase_count",
            F.col("_sum").cast("double").alias("total_amount"),
            (F.col("_sum") / F.col("_n")).cast("double").alias("avg_amount"),
        )
    )


def top_spenders(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` users with the largest total (ties by user id); a top-k, not a full sort."""
    top = (
        user_total_spent(spark, base_dir)
        .where(F.col("total_spent").isNotNull())
        .orderBy(F.col("total_spent").desc(), F.col("user_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("total_spent").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "total_spent", "purchase_count")


def purchases_tumbling(
    spark: SparkSession, base_dir: str, size_ms: int = 30_000, grace_ms: int = DAY_MS
) -> DataFrame:
    """Purchases per country and tumbling event-time window, late records dropped, with an HH:mm:ss label."""
    kept = _tumbling_windows(_timed_events(spark, base_dir), size_ms, grace_ms)
    return kept.groupBy("country", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        exact_sum(F.col("amount")).alias("total_amount"),
    ).select(
        "country", "window_start", "window_end",
        utc_text(F.col("window_start"), "HH:mm:ss").alias("window_label"),
        "purchase_count", "total_amount",
    )


def daily_purchase_windows(spark: SparkSession, base_dir: str, grace_ms: int = DAY_MS) -> DataFrame:
    """Purchases per country and UTC day, late bound one day: the state a live stream ends in."""
    return purchases_tumbling(spark, base_dir, size_ms=DAY_MS, grace_ms=grace_ms).drop("window_label")


def purchases_hopping(
    spark: SparkSession,
    base_dir: str,
    size_ms: int = 60_000,
    advance_ms: int = 30_000,
    grace_ms: int = DAY_MS,
) -> DataFrame:
    """Purchases per country in hopping windows; each purchase falls in size/advance windows."""
    with_prior = prior_max(_timed_events(spark, base_dir), "_partition", "_offset", "event_time")
    rows = (
        with_prior.where(F.col("event_type") == "PURCHASE")
        .where(F.col("country").isNotNull())
        .withColumn("window_start", F.explode(hopping_starts(F.col("event_time"), size_ms, advance_ms)))
        .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
        .where(not_late(F.col("_prior_max"), F.col("window_end"), grace_ms))
    )
    return rows.groupBy("country", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        exact_sum(F.col("amount")).alias("total_amount"),
    )


def user_purchases_per_minute(spark: SparkSession, base_dir: str, size_ms: int = 60_000) -> DataFrame:
    """Purchases per user and minute of record time; no grace for late records."""
    decoded = activity_decode(spark, base_dir).where(F.col("event_type") == "PURCHASE")
    buys = staged(decoded.select("user_id", "_partition", "_offset", "_ts"), "purchase-times")
    buys = buys.withColumn("_ms", ts_to_ms(F.col("_ts")))
    with_prior = prior_max(buys.withColumn("_us", F.unix_micros("_ts")), "_partition", "_offset", "_us")
    start, end = tumbling(F.col("_ms"), size_ms)
    kept = (
        with_prior.where(F.col("user_id").isNotNull())
        .withColumn("window_start", start)
        .withColumn("window_end", end)
        .where(F.col("_prior_max").isNull() | (F.col("_prior_max") < F.col("window_end") * F.lit(1000)))
    )
    return kept.groupBy("user_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("purchase_count"))


def user_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 30 * 60_000) -> DataFrame:
    """Sessions per user: events more than ``gap_ms`` apart start a new session."""
    events = (
        activity_decode(spark, base_dir)
        .where(F.col("user_id").isNotNull())
        .where(F.col("event_time").isNotNull())
    )
    s = sessions(
        staged(events.select("user_id", "event_type", "event_time"), "user-events"),
        "user_id",
        "event_time",
        gap_ms,
        sums={"purchase_count": (F.col("event_type") == "PURCHASE").cast("long")},
    )
    return s.select("user_id", "session_start", "session_end", "event_count", "purchase_count")


def session_lengths(spark: SparkSession, base_dir: str, gap_ms: int = 30 * 60_000) -> DataFrame:
    """How long sessions last and how many events they have, for each UTC day on which they start."""
    found = user_sessions(spark, base_dir, gap_ms)
    day = F.col("session_start") - F.pmod("session_start", F.lit(DAY_MS))
    length = F.col("session_end") - F.lit(gap_ms) - F.col("session_start")
    found = staged(found.select(day.alias("day_start"), length.alias("length"), F.col("event_count").alias("events")), "session-lengths")
    totals = found.groupBy("day_start").agg(
        F.count("*").alias("sessions"), *[f(m).alias(f"{f.__name__}_{m}") for m in ("length", "events") for f in (F.avg, F.max)]
    )
    columns = [f"{p}_{m}" for m in ("length", "events") for p in ("avg", "p50", "p95", "p99", "max")]
    return totals.join(exact_percentiles(found, "day_start", ["length", "events"], [50, 95, 99]), "day_start").select("day_start", "sessions", *columns)


def purchases_with_stats(spark: SparkSession, base_dir: str, mode: str = "running") -> DataFrame:
    """Each purchase with the user's spending statistics up to it (``mode``: running, prior or final)."""
    return build_purchase_stats(_stored_purchases(spark, base_dir), mode).select(
        "user_id", "amount", "country", "event_time",
        "user_total_spent", "user_avg_spent", "user_purchase_count",
        "_partition", "_offset",
    )


def above_average_purchases(spark: SparkSession, base_dir: str, mode: str = "running") -> DataFrame:
    """Purchases above the user's average, compared exactly: ``amount * n > sum``."""
    stats = build_purchase_stats(_stored_purchases(spark, base_dir), mode)
    return stats.where(
        F.col("amount").isNotNull()
        & (F.col("_n") > 0)
        & (_money("amount") * F.col("_n") > F.col("_sum"))
    ).select(
        "user_id", "amount", "country", "event_time",
        F.col("user_avg_spent").alias("user_avg"),
        (F.col("amount") - F.col("user_avg_spent")).alias("amount_above_avg"),
        "_partition", "_offset",
    )


def aggregate_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user's spending aggregate right after each purchase, as a changelog."""
    rows = _stored_purchases(spark, base_dir).where(F.col("user_id").isNotNull())
    run = running_totals(rows, "user_id", ["event_time", "_partition", "_offset"], {"sum": _money("amount")})
    return run.select(
        "user_id", "_partition", "_offset",
        F.col("_run_count").alias("purchase_count"),
        F.col("_run_sum").cast("double").alias("total_spent"),
    )


def purchase_count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases per record key of the activity log; keyless records skipped."""
    return (
        activity_decode(spark, base_dir)
        .where((F.col("event_type") == "PURCHASE") & F.col("_key").isNotNull())
        .groupBy(F.col("_key").alias("record_key"))
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )


def total_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold of purchase amounts per country starting from 0.0 (null amounts add nothing)."""
    return (
        activity_decode(spark, base_dir)
        .where((F.col("event_type") == "PURCHASE") & F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            (F.lit(0.0) + F.coalesce(exact_sum(F.col("amount")), F.lit(0.0))).alias("total"),
            F.count(F.lit(1)).alias("purchase_count"),
        )
    )


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile per user key from the profile changelog; deleted users are absent."""
    return build_profile_table(load(spark, base_dir, "profile_log"))


def latest_by_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the latest non-null value of each profile field, in log order."""
    recs = (
        D.profile_records(load(spark, base_dir, "profile_log"))
        .where(~F.col("_delete"))
        .where(F.col("_key").isNotNull())
    )
    order = F.struct("_partition", "_offset")
    out = latest_non_null_per_key(recs, "_key", order, ["name", "country", "tier"])
    return out.select(F.col("_key").alias("user_key"), "name", "country", "tier")


def enriched_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase with the user's name and tier as they were at its record time."""
    decoded = activity_decode(spark, base_dir)
    profile_log = load(spark, base_dir, "profile_log")
    return build_enriched_purchases(decoded, build_profile_ranges(profile_log), size_bound=profile_log)


def gold_purchases(spark: SparkSession, base_dir: str, tier: str = "GOLD") -> DataFrame:
    """Enriched purchases whose tier at purchase time is exactly ``tier``."""
    return enriched_purchases(spark, base_dir).where(F.col("userTier") == F.lit(tier))


def global_lookup_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event joined to the current profile of its user, without re-keying events."""
    events = activity_decode(spark, base_dir).where(F.col("user_id").isNotNull())
    profiles = staged(profile_table(spark, base_dir).select("user_key", "name", "tier"), "profiles")
    joined = lookup_join(events, profiles, F.col("user_id").cast("string") == F.col("user_key"))
    return joined.select("user_id", "event_type", "amount", "country", "name", "tier", "_partition", "_offset")


def stream_stream_join(spark: SparkSession, base_dir: str, within_ms: int = 3_600_000) -> DataFrame:
    """Add-to-cart events paired with the same user's purchases within ``within_ms`` after."""
    events = build_sql_events(activity_decode(spark, base_dir)).where(
        F.col("user_id").isNotNull() & F.col("event_type").isin("ADD_TO_CART", "PURCHASE")
    )
    events = staged(events.select("event_type", *PURCHASE_COLUMNS), "carts-and-purchases")
    carts = events.where(F.col("event_type") == "ADD_TO_CART").select(
        F.col("user_id").alias("c_user"),
        F.col("_partition").alias("cart_partition"),
        F.col("_offset").alias("cart_offset"),
        F.col("event_time").alias("cart_time"),
    )
    buys = events.where(F.col("event_type") == "PURCHASE").select(
        F.col("user_id").alias("p_user"),
        F.col("_partition").alias("purchase_partition"),
        F.col("_offset").alias("purchase_offset"),
        F.col("event_time").alias("purchase_time"),
        F.col("amount").alias("purchase_amount"),
    )
    pairs = interval_join(carts, buys, "c_user", "p_user", "cart_time", "purchase_time", within_ms)
    return pairs.select(
        F.col("c_user").alias("user_id"),
        "cart_partition", "cart_offset", "purchase_partition", "purchase_offset",
        "cart_time", "purchase_time", "purchase_amount",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the activity queries return, over the raw tables.

_DECODED = """
activity_raw AS (
    SELECT "partition" AS _partition, "offset" AS _offset, "timestamp" AS _ts,
           decode(key) AS _key, decode(value) AS t
    FROM activity_log WHERE value IS NOT NULL
),
activity_decode AS (
    SELECT CAST(json_extract(t, '$.user_id') AS INTEGER) AS user_id,
           json_extract_string(t, '$.event_type') AS event_type,
           CAST(json_extract(t, '$.amount') AS DOUBLE) AS amount,
           json_extract_string(t, '$.country') AS country,
           CAST(json_extract(t, '$.event_time') AS BIGINT) AS event_time,
           _key, _partition, _offset, _ts
    FROM activity_raw
    WHERE coalesce(json_valid(t), false) AND json_type(t) = 'OBJECT'
      AND (coalesce(json_type(t, '$.user_id'), 'NULL') = 'NULL'
           OR (json_type(t, '$.user_id') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract(t, '$.user_id') AS INTEGER) IS NOT NULL))
      AND coalesce(json_type(t, '$.event_type'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(t, '$.amount'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      AND coalesce(json_type(t, '$.country'), 'NULL') IN ('NULL', 'VARCHAR')
      AND (coalesce(json_type(t, '$.event_time'), 'NULL') = 'NULL'
           OR (json_type(t, '$.event_time') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract(t, '$.event_time') AS BIGINT) IS NOT NULL))
),
sql_events AS (SELECT * FROM activity_decode WHERE event_time IS NOT NULL),
purchases AS (
    SELECT user_id, amount, country, event_time, _partition, _offset
    FROM sql_events WHERE event_type = 'PURCHASE'
)
"""

_PROFILES = """
profile_records AS (
    SELECT decode(key) AS user_key, "partition" AS _partition, "offset" AS _offset,
           "timestamp" AS _ts, epoch_us("timestamp") AS us, value IS NULL AS del,
           json_extract_string(decode(value), '$.name') AS name,
           json_extract_string(decode(value), '$.country') AS country,
           json_extract_string(decode(value), '$.tier') AS tier
    FROM profile_log
    WHERE key IS NOT NULL
      AND (value IS NULL OR (coalesce(json_valid(decode(value)), false)
                             AND json_type(decode(value)) = 'OBJECT'))
),
profile_table AS (
    SELECT user_key, name, country, tier, _ts AS updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY _offset DESC) AS rn
          FROM profile_records)
    WHERE rn = 1 AND NOT del
),
profile_ranges AS (
    SELECT user_key, us AS valid_from,
           lead(us) OVER (PARTITION BY user_key ORDER BY us, _offset) AS valid_to, del, name, tier
    FROM profile_records
),
enriched_purchases AS (
    SELECT a.user_id, a.event_type, a.amount, a.country, a.event_time,
           p.name AS userName, p.tier AS userTier, a._partition, a._offset, a._ts
    FROM activity_decode a JOIN profile_ranges p
      ON p.user_key = CAST(a.user_id AS VARCHAR) AND NOT p.del
     AND p.valid_from <= epoch_us(a._ts) AND (p.valid_to IS NULL OR epoch_us(a._ts) < p.valid_to)
    WHERE a.event_type = 'PURCHASE'
)
"""

_USER_TOTALS = """
user_total_spent AS (
    SELECT user_id, count(*) AS purchase_count,
           CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
           CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / count(amount) AS avg_spent,
           max(amount) AS max_purchase, min(amount) AS min_purchase
    FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id
)
"""

_PRIOR_EVENT_TIME = """
with_prior AS (
    SELECT *, max(event_time) OVER (PARTITION BY _partition ORDER BY _offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM sql_events
)
"""

_STATS = """
stats_running AS (
    SELECT *,
        count(*) OVER w AS user_purchase_count,
        sum(CAST(amount AS DECIMAL(18,2))) OVER w AS s,
        count(amount) OVER w AS n
    FROM purchases
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, _partition, _offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
stats AS (
    SELECT user_id, amount, country, event_time,
           CASE WHEN user_id IS NOT NULL THEN CAST(s AS DOUBLE) END AS user_total_spent,
           CASE WHEN user_id IS NOT NULL AND n > 0 THEN CAST(s AS DOUBLE) / n END AS user_avg_spent,
           CASE WHEN user_id IS NOT NULL THEN user_purchase_count END AS user_purchase_count,
           _partition, _offset, s, n
    FROM stats_running
)
"""

ACTIVITY_DECODE_SQL = f"WITH {_DECODED} SELECT * FROM activity_decode"
ACTIVITY_DECODE_REJECTS_SQL = f"""WITH {_DECODED}
SELECT "partition", "offset", key, value FROM activity_log a
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM activity_decode d WHERE d._partition = a."partition" AND d._offset = a."offset")"""
PURCHASES_SQL = f"WITH {_DECODED} SELECT * FROM purchases"
COUNTRY_PURCHASES_SQL = f"WITH {_DECODED} SELECT * FROM purchases WHERE country = 'France'"
HIGH_VALUE_PURCHASES_SQL = f"WITH {_DECODED} SELECT * FROM purchases WHERE amount > 100"
LOGIN_EVENTS_SQL = f"""WITH {_DECODED}
SELECT user_id, event_type, amount, country, event_time, _partition, _offset
FROM sql_events WHERE event_type = 'LOGIN'"""
CATEGORIZED_PURCHASES_SQL = f"""WITH {_DECODED}
SELECT user_id, amount, country, event_time,
       CASE WHEN amount < 50 THEN 'SMALL' WHEN amount < 150 THEN 'MEDIUM' ELSE 'LARGE' END AS purchase_category,
       amount * 0.2::DOUBLE AS tax_amount, amount * 1.2::DOUBLE AS total_with_tax, _partition, _offset
FROM purchases"""
EVENTS_BY_TYPE_SQL = f"""WITH {_DECODED}
SELECT event_type, count(*) AS event_count FROM sql_events WHERE event_type IS NOT NULL GROUP BY event_type"""
LOGIN_BY_COUNTRY_SQL = f"""WITH {_DECODED}
SELECT country, count(*) AS login_count FROM sql_events
WHERE event_type = 'LOGIN' AND country IS NOT NULL GROUP BY country"""
GLOBAL_STATS_SQL = f"""WITH {_DECODED}
SELECT 'GLOBAL' AS id, count(*) AS total_purchases,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / count(amount) AS avg_amount
FROM purchases HAVING count(*) > 0"""
USER_TOTAL_SPENT_SQL = f"WITH {_DECODED}, {_USER_TOTALS} SELECT * FROM user_total_spent"
PURCHASES_BY_COUNTRY_SQL = f"""WITH {_DECODED}
SELECT country, count(*) AS purchase_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / count(amount) AS avg_amount
FROM purchases WHERE country IS NOT NULL GROUP BY country"""
TOP_SPENDERS_SQL = f"""WITH {_DECODED}, {_USER_TOTALS}
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, user_id) AS INTEGER) AS rank,
       user_id, total_spent, purchase_count
FROM user_total_spent WHERE total_spent IS NOT NULL
ORDER BY total_spent DESC, user_id LIMIT 5"""
PURCHASES_TUMBLING_SQL = f"""WITH {_DECODED}, {_PRIOR_EVENT_TIME},
w AS (SELECT *, event_time - (event_time % 30000) AS window_start FROM with_prior
      WHERE event_type = 'PURCHASE' AND country IS NOT NULL)
SELECT country, window_start, window_start + 30000 AS window_end,
       strftime(make_timestamp(window_start * 1000), '%H:%M:%S') AS window_label,
       count(*) AS purchase_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM w WHERE prior_max IS NULL OR prior_max < window_start + 30000 + 86400000
GROUP BY country, window_start"""
PURCHASES_HOPPING_SQL = f"""WITH {_DECODED}, {_PRIOR_EVENT_TIME},
w AS (SELECT *, unnest([event_time - (event_time % 30000) - 30000, event_time - (event_time % 30000)]) AS window_start
      FROM with_prior WHERE event_type = 'PURCHASE' AND country IS NOT NULL)
SELECT country, window_start, window_start + 60000 AS window_end, count(*) AS purchase_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM w WHERE prior_max IS NULL OR prior_max < window_start + 60000 + 86400000
GROUP BY country, window_start"""
USER_PURCHASES_PER_MINUTE_SQL = f"""WITH {_DECODED},
b AS (SELECT *, epoch_ms(_ts) AS ms,
             max(epoch_us(_ts)) OVER (PARTITION BY _partition ORDER BY _offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
      FROM activity_decode WHERE event_type = 'PURCHASE')
SELECT user_id, ms - (ms % 60000) AS window_start, ms - (ms % 60000) + 60000 AS window_end,
       count(*) AS purchase_count
FROM b WHERE user_id IS NOT NULL AND (prior_us IS NULL OR prior_us < (ms - (ms % 60000) + 60000) * 1000)
GROUP BY user_id, ms - (ms % 60000)"""
USER_SESSIONS_SQL = f"""WITH {_DECODED},
e AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > 1800000
                     THEN 1 ELSE 0 END AS new_session
      FROM activity_decode WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_time
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM e)
SELECT user_id, min(event_time) AS session_start, max(event_time) + 1800000 AS session_end,
       count(*) AS event_count, CAST(sum(CASE WHEN event_type = 'PURCHASE' THEN 1 ELSE 0 END) AS BIGINT) AS purchase_count
FROM s GROUP BY user_id, sid"""
SESSION_LENGTHS_SQL = f"""WITH user_sessions AS ({USER_SESSIONS_SQL}),
s AS (SELECT session_start - (session_start % 86400000) AS day_start,
             list_sort(list(session_end - 1800000 - session_start)) AS l, list_sort(list(event_count)) AS e, count(*) AS n
      FROM user_sessions GROUP BY 1)
SELECT day_start, n AS sessions,
       list_avg(l) AS avg_length, l[(50*n+99)//100] AS p50_length, l[(95*n+99)//100] AS p95_length, l[(99*n+99)//100] AS p99_length, l[n] AS max_length,
       list_avg(e) AS avg_events, e[(50*n+99)//100] AS p50_events, e[(95*n+99)//100] AS p95_events, e[(99*n+99)//100] AS p99_events, e[n] AS max_events
FROM s"""
PURCHASES_WITH_STATS_SQL = f"""WITH {_DECODED}, {_STATS}
SELECT user_id, amount, country, event_time, user_total_spent, user_avg_spent, user_purchase_count,
       _partition, _offset FROM stats"""
ABOVE_AVERAGE_PURCHASES_SQL = f"""WITH {_DECODED}, {_STATS}
SELECT user_id, amount, country, event_time, user_avg_spent AS user_avg,
       amount - user_avg_spent AS amount_above_avg, _partition, _offset
FROM stats WHERE user_id IS NOT NULL AND amount IS NOT NULL AND n > 0
  AND CAST(amount AS DECIMAL(18,2)) * n > s"""
AGGREGATE_CHANGELOG_SQL = f"""WITH {_DECODED}
SELECT user_id, _partition, _offset,
       count(*) OVER w AS purchase_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) OVER w AS DOUBLE) AS total_spent
FROM purchases WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY event_time, _partition, _offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
PURCHASE_COUNT_BY_KEY_SQL = f"""WITH {_DECODED}
SELECT _key AS record_key, count(*) AS purchase_count FROM activity_decode
WHERE event_type = 'PURCHASE' AND _key IS NOT NULL GROUP BY _key"""
TOTAL_BY_COUNTRY_SQL = f"""WITH {_DECODED}
SELECT country, 0.0 + coalesce(CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total,
       count(*) AS purchase_count
FROM activity_decode WHERE event_type = 'PURCHASE' AND country IS NOT NULL GROUP BY country"""
PROFILE_TABLE_SQL = f"WITH {_PROFILES} SELECT * FROM profile_table"
LATEST_BY_OFFSET_SQL = f"""WITH {_PROFILES}
SELECT user_key,
       arg_max(name, _offset) FILTER (WHERE name IS NOT NULL) AS name,
       arg_max(country, _offset) FILTER (WHERE country IS NOT NULL) AS country,
       arg_max(tier, _offset) FILTER (WHERE tier IS NOT NULL) AS tier
FROM profile_records WHERE NOT del GROUP BY user_key"""
ENRICHED_PURCHASES_SQL = f"WITH {_DECODED}, {_PROFILES} SELECT * FROM enriched_purchases WHERE user_id IS NOT NULL"
GOLD_PURCHASES_SQL = f"WITH {_DECODED}, {_PROFILES} SELECT * FROM enriched_purchases WHERE userTier = 'GOLD'"
GLOBAL_LOOKUP_JOIN_SQL = f"""WITH {_DECODED}, {_PROFILES}
SELECT a.user_id, a.event_type, a.amount, a.country, p.name, p.tier, a._partition, a._offset
FROM activity_decode a JOIN profile_table p ON p.user_key = CAST(a.user_id AS VARCHAR)"""
STREAM_STREAM_JOIN_SQL = f"""WITH {_DECODED},
e AS (SELECT * FROM activity_decode WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT c.user_id, c._partition AS cart_partition, c._offset AS cart_offset,
       p._partition AS purchase_partition, p._offset AS purchase_offset,
       c.event_time AS cart_time, p.event_time AS purchase_time, p.amount AS purchase_amount
FROM e c JOIN e p ON c.user_id = p.user_id
 AND p.event_time BETWEEN c.event_time AND c.event_time + 3600000
WHERE c.event_type = 'ADD_TO_CART' AND p.event_type = 'PURCHASE'"""
DAILY_PURCHASE_WINDOWS_SQL = f"""WITH {_DECODED}, {_PRIOR_EVENT_TIME},
w AS (SELECT *, event_time - (event_time % 86400000) AS window_start FROM with_prior
      WHERE event_type = 'PURCHASE' AND country IS NOT NULL)
SELECT country, window_start, window_start + 86400000 AS window_end, count(*) AS purchase_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM w WHERE prior_max IS NULL OR prior_max < window_start + 86400000 + 86400000
GROUP BY country, window_start"""
