"""How far users and quotes get: from a viewed product to a purchase, from a draft to a valid quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.operators.decode import decode_quotes
from streamtables.operators.maintenance import dedupe_copies
from streamtables.operators.percentiles import exact_percentiles
from streamtables.plans.activity import _DECODED, activity_decode
from streamtables.plans.quotes import _STRICT_QUOTE
from streamtables.sinks.staging import staged
from streamtables.sources.tables import load

DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS


def _day(ms: str) -> Column:
    return F.col(ms) - F.pmod(ms, F.lit(DAY_MS))


def first_from(points: DataFrame, events: DataFrame, point: str, name: str) -> DataFrame:
    """Adds ``name``: the user's first event at or after the time ``point``; null if there is none.

    ``points`` has different (user_id, ``point``), ``events`` different (user_id, event_time).  Only
    events of the point's own day are compared one by one; of each later day the first one is enough,
    so that a very active user brings one row a day to the ordered step.
    """
    points, events = points.withColumn("_day", _day(point)), events.withColumn("_day", _day("event_time"))
    own = points.select("user_id", "_day", point).join(events, ["user_id", "_day"]).where(F.col("event_time") >= F.col(point))
    own = own.groupBy("user_id", point).agg(F.min("event_time").alias("_own"))
    days = events.groupBy("user_id", "_day").agg(F.min("event_time").alias("_first"))
    days = days.unionByName(points.select("user_id", "_day").distinct(), allowMissingColumns=True)
    later = Window.partitionBy("user_id").orderBy("_day").rangeBetween(1, Window.unboundedFollowing)
    days = days.withColumn("_later", F.min("_first").over(later)).groupBy("user_id", "_day").agg(F.min("_later").alias("_later"))
    found = points.join(own, ["user_id", point], "left").join(days, ["user_id", "_day"], "left")
    return found.withColumn(name, F.least("_own", "_later")).drop("_day", "_own", "_later")


def with_median_seconds(totals: DataFrame, rows: DataFrame, key: str, took: str, per_second: int) -> DataFrame:
    """``totals`` with ``median_seconds`` of the durations ``took`` of each key: the mean of the middle two if their number is even."""
    # the upper one of the middle two is the lower one counted from the other end
    both = rows.select(key, F.col(took).alias("up"), (-F.col(took)).alias("down"))
    middle = exact_percentiles(both, key, ["up", "down"], [50])
    return totals.join(middle, key, "left").withColumn("median_seconds", (F.col("p50_up") - F.col("p50_down")) / (2.0 * per_second)).drop("p50_up", "p50_down")


def purchase_funnel(spark: SparkSession, base_dir: str, within_ms: int = WEEK_MS) -> DataFrame:
    """Per UTC day: users who viewed a product, then put something in the cart, then bought, and how long that took.

    A user's time starts with the first view of the day and ends ``within_ms`` later.
    """
    steps = activity_decode(spark, base_dir).where("user_id is not null and event_time is not null and event_type in ('VIEW_PRODUCT', 'ADD_TO_CART', 'PURCHASE')")
    steps = staged(steps.select("user_id", "event_type", "event_time").distinct(), "funnel-steps")

    def events(kind: str) -> DataFrame:
        return steps.where(F.col("event_type") == kind).select("user_id", "event_time")

    views = events("VIEW_PRODUCT").groupBy("user_id", _day("event_time").alias("day_start")).agg(F.min("event_time").alias("viewed"))
    carts = first_from(views, events("ADD_TO_CART"), "viewed", "cart").where(F.col("cart") <= F.col("viewed") + within_ms)
    carts = staged(carts, "funnel-carts")
    bought = first_from(carts.select("user_id", "cart").distinct(), events("PURCHASE"), "cart", "bought")
    took = F.when(F.col("bought") <= F.col("viewed") + within_ms, F.col("bought") - F.col("viewed"))
    carts = staged(carts.join(bought, ["user_id", "cart"]).select("day_start", took.alias("took")), "funnel-purchases")
    reached = carts.groupBy("day_start").agg(F.count("*").alias("carted"), F.count("took").alias("purchased"))
    days = views.groupBy("day_start").agg(F.count("*").alias("viewers")).join(reached, "day_start", "left").fillna(0, ["carted", "purchased"])
    rates = days.withColumn("cart_rate", F.col("carted") / F.col("viewers")).withColumn("purchase_rate", F.col("purchased") / F.col("viewers"))
    return with_median_seconds(rates, carts, "day_start", "took", 1000)


def quote_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: quotes, how many were ever validated or ended cancelled or expired, and the time to validation.

    A quote belongs to the product of its first version.  Redelivered copies don't count.
    """
    versions = decode_quotes(dedupe_copies(load(spark, base_dir, "quote_log"))).where("quoteId is not null")
    place = ["_partition", "_offset"]
    quotes = versions.groupBy("quoteId").agg(
        F.min(F.struct(*place, "productCode", "status", "_ts")).alias("first"),
        F.min(F.when(F.col("status") == "VALIDATED", F.struct(*place, "_ts"))).alias("valid"),
        F.max(F.when(F.col("status").isNotNull(), F.struct(*place, "status")))["status"].alias("last"),
    )
    took = F.when(~F.col("first.status").eqNullSafe("VALIDATED"), F.unix_micros("valid._ts") - F.unix_micros("first._ts"))
    quotes = quotes.where("first.productCode is not null").select("first.productCode", F.col("valid").isNotNull().alias("valid"), "last", took.alias("took"))
    quotes = staged(quotes, "quote-journeys")
    totals = quotes.groupBy("productCode").agg(
        F.count("*").alias("quotes"),
        F.count_if("valid").alias("validated"),
        F.count_if(F.col("last") == "CANCELLED").alias("cancelled"),
        F.count_if(F.col("last") == "EXPIRED").alias("expired"),
    )
    return with_median_seconds(totals.withColumn("conversion_rate", F.col("validated") / F.col("quotes")), quotes, "productCode", "took", 1_000_000)


# ---------------------------------------------------------------- the same in DuckDB SQL

PURCHASE_FUNNEL_SQL = f"""WITH {_DECODED},
steps AS (SELECT user_id, event_type, event_time FROM activity_decode WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
views AS (SELECT user_id, CAST(floor(event_time / {DAY_MS}.0) AS BIGINT) * {DAY_MS} AS day_start, min(event_time) AS viewed
  FROM steps WHERE event_type = 'VIEW_PRODUCT' GROUP BY ALL),
carts AS (SELECT v.user_id, day_start, viewed, min(event_time) AS cart FROM views v LEFT JOIN steps s
  ON s.user_id = v.user_id AND event_type = 'ADD_TO_CART' AND event_time BETWEEN viewed AND viewed + {WEEK_MS} GROUP BY ALL),
bought AS (SELECT c.user_id, day_start, viewed, cart, min(event_time) AS bought FROM carts c LEFT JOIN steps s
  ON s.user_id = c.user_id AND event_type = 'PURCHASE' AND event_time BETWEEN cart AND viewed + {WEEK_MS} GROUP BY ALL)
SELECT day_start, count(*) AS viewers, count(cart) AS carted, count(bought) AS purchased,
  count(cart) / count(*) AS cart_rate, count(bought) / count(*) AS purchase_rate, median(bought - viewed) / 1000 AS median_seconds
FROM bought GROUP BY day_start"""

QUOTE_CONVERSION_SQL = f"""WITH {_STRICT_QUOTE},
kept AS (SELECT partition, min("offset") AS first_offset FROM quote_log GROUP BY topic, partition, key, value, timestamp, headers),
versions AS (SELECT q.*, row_number() OVER (PARTITION BY quoteId ORDER BY _partition, _offset) AS n
  FROM quote_ingest q JOIN kept ON _partition = partition AND _offset = first_offset WHERE quoteId IS NOT NULL),
quotes AS (SELECT quoteId, max(productCode) FILTER (n = 1) AS productCode, bool_or(coalesce(status = 'VALIDATED', false)) AS valid,
  arg_max(status, n) FILTER (status IS NOT NULL) AS last, coalesce(max(status) FILTER (n = 1), '') AS started,
  arg_min(epoch_us(_ts), n) FILTER (status = 'VALIDATED') - min(epoch_us(_ts)) FILTER (n = 1) AS took FROM versions GROUP BY quoteId)
SELECT productCode, count(*) AS quotes, count(*) FILTER (valid) AS validated, count(*) FILTER (last = 'CANCELLED') AS cancelled,
  count(*) FILTER (last = 'EXPIRED') AS expired, count(*) FILTER (valid) / count(*) AS conversion_rate,
  median(took) FILTER (started <> 'VALIDATED') / 1000000 AS median_seconds
FROM quotes WHERE productCode IS NOT NULL GROUP BY productCode"""
