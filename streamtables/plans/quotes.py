"""Insurance quote jobs: strict ingest, validation, pricing, read model and statistics.

Flow: ``quote_log`` -> strict decode (``quote_ingest``) -> ``validated_quotes`` ->
as-of price join (``enriched_quotes``) -> latest version per quote
(``quote_read_model``) -> lookups and statistics.  ``validated_quotes`` also feeds the
hourly aggregates, before any price join.  Each function takes the folder holding the
input tables and returns a lazy DataFrame; the ``build_*`` functions take DataFrames so
streaming jobs reuse them per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions import money
from streamtables.functions.time import ts_to_ms
from streamtables.operators import decode as D
from streamtables.operators.joins import asof_join, validity_ranges
from streamtables.operators.ordered import prior_max
from streamtables.operators.tables import latest_per_key
from streamtables.schemas import QUOTE_COLUMNS
from streamtables.sinks.staging import staged
from streamtables.sources.tables import load

HOUR_MS = 3_600_000

READ_MODEL_COLUMNS = QUOTE_COLUMNS + ["productName", "basePrice", "taxRate", "_ts"]
ENRICHED_COLUMNS = QUOTE_COLUMNS + ["productName", "basePrice", "taxRate", "_partition", "_offset", "_ts"]


# ---------------------------------------------------------------- building blocks


def build_validated(decoded: DataFrame) -> DataFrame:
    """Validated quote versions: status exactly ``VALIDATED``; nothing deduplicated."""
    return decoded.where(F.col("status") == "VALIDATED")


def build_price_ranges(pricing_log: DataFrame) -> DataFrame:
    """Price versions per product key with their validity range in epoch microseconds."""
    recs = D.pricing_records(pricing_log).withColumn("_us", F.unix_micros("_ts"))
    return validity_ranges(
        recs.withColumnRenamed("_key", "_price_key"),
        key="_price_key",
        time="_us",
        order=["_us", "_offset"],
        delete_flag="_delete",
        payload=["productName", "basePrice", "taxRate"],
    )


def build_enriched(validated: DataFrame, price_ranges: DataFrame, **join_opts) -> DataFrame:
    """Price each validated quote with the version in force at its record time."""
    joined = asof_join(
        validated,
        price_ranges,
        fact_key=F.col("productCode"),
        fact_time=F.unix_micros("_ts"),
        range_key="_price_key",
        **join_opts,
    )
    return joined.select(
        "quoteId",
        "customerId",
        "status",
        "productCode",
        "basePremium",
        (F.col("basePremium") * (F.lit(1.0) + F.col("taxRate"))).alias("finalPremium"),
        "createdAt",
        "updatedAt",
        "productName",
        "basePrice",
        "taxRate",
        "_partition",
        "_offset",
        "_ts",
    )


def build_read_model(enriched: DataFrame) -> DataFrame:
    """Latest enriched version per quote id, by (partition, offset)."""
    rows = enriched.where(F.col("quoteId").isNotNull())
    latest = latest_per_key(rows, ["quoteId"], ["_partition", "_offset"])
    return latest.select(*READ_MODEL_COLUMNS)


def listed(read_model: DataFrame) -> DataFrame:
    """Quotes that listings and statistics consider: ids with the ``Q-`` prefix."""
    return read_model.where(F.col("quoteId").startswith("Q-"))


def build_hourly(validated: DataFrame, size_ms: int = HOUR_MS, grace_ms: int = 0) -> DataFrame:
    """Per customer and tumbling window of record time: count and base-premium total.

    A row is late, and dropped, when an earlier row of its log partition already had a
    time at or past its window end plus grace.
    """
    ts = ts_to_ms(F.col("_ts"))
    with_prior = prior_max(validated.withColumn("_ms", ts), "_partition", "_offset", "_ms")
    start = F.col("_ms") - F.pmod(F.col("_ms"), F.lit(size_ms))
    kept = (
        with_prior.withColumn("windowStart", start)
        .withColumn("windowEnd", start + F.lit(size_ms))
        .where(F.col("customerId").isNotNull())
        .where(
            F.col("_prior_max").isNull()
            | (F.col("_prior_max") < F.col("windowEnd") + F.lit(grace_ms))
        )
    )
    return kept.groupBy("customerId", "windowStart", "windowEnd").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.coalesce(money(F.col("basePremium")), F.lit(0))).cast("double").alias("totalPremium"),
    )


# ---------------------------------------------------------------- queries


def quote_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly decoded quote versions (invalid records go to ``dead_letter_route``)."""
    return D.decode_quotes(load(spark, base_dir, "quote_log"))


def dead_letter_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected quote records with the first failing check as ``error``."""
    return D.quarantined_quotes(load(spark, base_dir, "quote_log"))


def dead_letter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected quote records per log partition and error, to watch data quality."""
    return (
        dead_letter_route(spark, base_dir)
        .groupBy("partition", "error")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def validated_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated quote versions: the stream that feeds pricing, the read model and hourly aggregates."""
    return build_validated(quote_ingest(spark, base_dir))


def price_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price versions per product with the time range in which each is in force."""
    return build_price_ranges(load(spark, base_dir, "pricing_log"))


def enriched_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated quotes priced with the version in force at their time, with the premium after tax."""
    return build_enriched(
        validated_quotes(spark, base_dir),
        price_ranges(spark, base_dir),
        size_bound=load(spark, base_dir, "pricing_log"),
    )


def quote_read_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The read model: the latest enriched version of each quote id."""
    return build_read_model(enriched_quotes(spark, base_dir))


def quote_hourly_aggregates(
    spark: SparkSession, base_dir: str, size_ms: int = HOUR_MS, grace_ms: int = 0
) -> DataFrame:
    """Validated quotes and base premium per customer and hour of record time; no grace for late records."""
    validated = validated_quotes(spark, base_dir).select("customerId", "basePremium", "_partition", "_offset", "_ts")
    return build_hourly(staged(validated, "validated-quotes"), size_ms, grace_ms)


def quote_stats_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: quotes in the read model, total and average premium after tax."""
    return build_product_stats(quote_read_model(spark, base_dir))


def build_product_stats(read_model: DataFrame) -> DataFrame:
    """Number, total and average premium of the listed quotes, each premium rounded to 4 places first."""
    premium = F.coalesce(F.col("finalPremium").try_cast("decimal(18,4)"), F.lit(0))
    return (
        listed(read_model).groupBy("productCode")
        .agg(F.count(F.lit(1)).alias("quotes"), F.sum(premium).alias("_total"))
        .select(
            "productCode",
            "quotes",
            F.col("_total").cast("decimal(18,4)").alias("total_final_premium"),
            (F.col("_total") / F.col("quotes")).cast("double").alias("avg_final_premium"),
        )
    )


def quote_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of read-model statistics; no row when there is no listed quote."""
    rm = listed(quote_read_model(spark, base_dir))
    per_product = rm.groupBy("productCode").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(money(F.col("finalPremium")), F.lit(0))).alias("total"),
    )
    return (
        per_product.groupBy(F.lit(1).alias("_all"))
        .agg(
            F.sum("n").alias("totalQuotes"),
            F.sum("total").alias("_total"),
            F.map_from_entries(F.collect_list(F.struct("productCode", "n"))).alias("byProduct"),
        )
        .select(
            "totalQuotes",
            F.col("_total").cast("double").alias("totalPremium"),
            (F.col("_total") / F.col("totalQuotes")).cast("double").alias("averagePremium"),
            "byProduct",
        )
    )


def quote_count_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed quotes of the read model per product code."""
    rm = listed(quote_read_model(spark, base_dir))
    return rm.groupBy("productCode").agg(F.count(F.lit(1)).alias("quote_count"))


def smallest_quote_id(read_model: DataFrame) -> str | None:
    """The smallest quote id of a read model in binary string order (a single value)."""
    row = read_model.agg(F.min("quoteId").alias("m")).first()
    return None if row is None else row["m"]


def quote_by_id(spark: SparkSession, base_dir: str, quote_id: str | None = None) -> DataFrame:
    """Zero or one read-model row with exactly this id (the ``Q-`` rule does not apply)."""
    model = quote_read_model(spark, base_dir)
    if quote_id is None:
        model = staged(model, "read-model")
        quote_id = smallest_quote_id(model)
    return model.where(F.col("quoteId") == F.lit(quote_id))


def list_quotes(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """Up to ``limit`` listed quotes in id order (a top-k, not a full sort)."""
    return listed(quote_read_model(spark, base_dir)).orderBy("quoteId").limit(limit)


def quotes_by_customer(spark: SparkSession, base_dir: str, customer_id: str = "C000000000") -> DataFrame:
    """Listed quotes whose latest enriched version belongs to ``customer_id``."""
    return listed(quote_read_model(spark, base_dir)).where(F.col("customerId") == F.lit(customer_id))


def quotes_by_product(spark: SparkSession, base_dir: str, product_code: str = "HEALTH") -> DataFrame:
    """Listed quotes of one product code (exact text)."""
    return listed(quote_read_model(spark, base_dir)).where(F.col("productCode") == F.lit(product_code))


def active_events(decoded: DataFrame, enriched: DataFrame) -> DataFrame:
    """Events that decide the cancellation-aware read model: priced validations and cancels.

    Cancellations carry ``_cancel = true`` and no price fields.
    """
    cancels = decoded.where(F.col("status") == "CANCELLED").select(
        *[F.col(c) for c in QUOTE_COLUMNS],
        F.lit(None).cast("string").alias("productName"),
        F.lit(None).cast("double").alias("basePrice"),
        F.lit(None).cast("double").alias("taxRate"),
        "_partition",
        "_offset",
        "_ts",
        F.lit(True).alias("_cancel"),
    )
    events = enriched.select(*ENRICHED_COLUMNS, F.lit(False).alias("_cancel")).unionByName(cancels)
    return events.where(F.col("quoteId").isNotNull())


def build_active(decoded: DataFrame, enriched: DataFrame) -> DataFrame:
    """Read model in which a cancellation deletes the quote.

    Events per quote are its enriched versions and its cancellations; the latest event
    by (partition, offset) decides, and a cancellation leaves the quote out.
    """
    latest = latest_per_key(active_events(decoded, enriched), ["quoteId"], ["_partition", "_offset"])
    return latest.where(~F.col("_cancel")).select(*READ_MODEL_COLUMNS)


def build_active_from_decoded(decoded: DataFrame, price_ranges: DataFrame, **join_opts) -> DataFrame:
    """``build_active`` in one pass over the decoded quotes.

    Validations and cancellations go through one left as-of join: a validation counts
    only when it found a price, a cancellation always counts and keeps no price.
    """
    relevant = decoded.where(F.col("status").isin("VALIDATED", "CANCELLED") & F.col("quoteId").isNotNull())
    joined = asof_join(
        relevant,
        price_ranges,
        fact_key=F.col("productCode"),
        fact_time=F.unix_micros("_ts"),
        range_key="_price_key",
        how="left",
        **join_opts,
    )
    cancel = F.col("status") == "CANCELLED"
    priced = F.col("valid_from").isNotNull()
    events = joined.where(cancel | priced).select(
        *[c for c in QUOTE_COLUMNS if c != "finalPremium"],
        F.when(~cancel, F.col("basePremium") * (F.lit(1.0) + F.col("taxRate"))).alias("finalPremium"),
        F.when(~cancel, F.col("productName")).alias("productName"),
        F.when(~cancel, F.col("basePrice")).alias("basePrice"),
        F.when(~cancel, F.col("taxRate")).alias("taxRate"),
        "_partition",
        "_offset",
        "_ts",
        cancel.alias("_cancel"),
    )
    latest = latest_per_key(events, ["quoteId"], ["_partition", "_offset"])
    return latest.where(~F.col("_cancel")).select(*READ_MODEL_COLUMNS)


def active_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The read model in which a cancellation deletes the quote."""
    return build_active_from_decoded(
        quote_ingest(spark, base_dir),
        price_ranges(spark, base_dir),
        size_bound=load(spark, base_dir, "pricing_log"),
    )


def late_records(
    spark: SparkSession, base_dir: str, size_ms: int = HOUR_MS, grace_ms: int = 0
) -> DataFrame:
    """Quote rows whose window had closed (with grace) before they arrived."""
    rows = staged(quote_ingest(spark, base_dir).select("_partition", "_offset", "_ts"), "quote-times")
    rows = rows.withColumn("_us", F.unix_micros("_ts"))
    with_prior = prior_max(rows, "_partition", "_offset", "_us")
    ms = ts_to_ms(F.col("_ts"))
    end = ms - F.pmod(ms, F.lit(size_ms)) + F.lit(size_ms)
    return (
        with_prior.withColumn("window_end", end)
        .where(F.col("_prior_max") >= (F.col("window_end") + F.lit(grace_ms)) * F.lit(1000))
        .select(
            "_partition",
            "_offset",
            "_ts",
            "window_end",
            F.timestamp_micros(F.col("_prior_max")).alias("max_seen"),
        )
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the quote queries return, over the raw tables
# registered as views under their names.  Tests compare each query with its SQL.

_STRICT_QUOTE = """
quote_raw AS (
    SELECT "partition" AS _partition, "offset" AS _offset, "timestamp" AS _ts,
           decode(key) AS _key, key, value, decode(value) AS t
    FROM quote_log WHERE value IS NOT NULL
),
quote_checked AS (
    SELECT *, CASE
        WHEN NOT coalesce(json_valid(t), false) OR json_type(t) <> 'OBJECT' THEN 'malformed_json'
        WHEN NOT list_has_all(['quoteId','customerId','status','productCode','basePremium',
                               'finalPremium','createdAt','updatedAt'], json_keys(t)) THEN 'unknown_field'
        WHEN NOT (coalesce(json_type(t, '$.quoteId'), 'NULL') IN ('NULL', 'VARCHAR')
              AND coalesce(json_type(t, '$.customerId'), 'NULL') IN ('NULL', 'VARCHAR')
              AND coalesce(json_type(t, '$.status'), 'NULL') IN ('NULL', 'VARCHAR')
              AND coalesce(json_type(t, '$.productCode'), 'NULL') IN ('NULL', 'VARCHAR')
              AND coalesce(json_type(t, '$.basePremium'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
              AND coalesce(json_type(t, '$.finalPremium'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
              AND (coalesce(json_type(t, '$.createdAt'), 'NULL') = 'NULL'
                   OR (json_type(t, '$.createdAt') IN ('BIGINT', 'UBIGINT')
                       AND TRY_CAST(json_extract(t, '$.createdAt') AS BIGINT) IS NOT NULL))
              AND (coalesce(json_type(t, '$.updatedAt'), 'NULL') = 'NULL'
                   OR (json_type(t, '$.updatedAt') IN ('BIGINT', 'UBIGINT')
                       AND TRY_CAST(json_extract(t, '$.updatedAt') AS BIGINT) IS NOT NULL)))
            THEN 'wrong_type'
        WHEN json_extract_string(t, '$.status') IS NOT NULL
             AND json_extract_string(t, '$.status') NOT IN ('DRAFT', 'VALIDATED', 'CANCELLED', 'EXPIRED')
            THEN 'bad_status'
    END AS reason
    FROM quote_raw
),
quote_ingest AS (
    SELECT json_extract_string(t, '$.quoteId') AS quoteId,
           json_extract_string(t, '$.customerId') AS customerId,
           json_extract_string(t, '$.status') AS status,
           json_extract_string(t, '$.productCode') AS productCode,
           CAST(json_extract(t, '$.basePremium') AS DOUBLE) AS basePremium,
           CAST(json_extract(t, '$.finalPremium') AS DOUBLE) AS finalPremium,
           CAST(json_extract(t, '$.createdAt') AS BIGINT) AS createdAt,
           CAST(json_extract(t, '$.updatedAt') AS BIGINT) AS updatedAt,
           _key, _partition, _offset, _ts
    FROM quote_checked WHERE reason IS NULL
),
validated_quotes AS (SELECT * FROM quote_ingest WHERE status = 'VALIDATED')
"""

_PRICED = """
price_records AS (
    SELECT decode(key) AS pkey, epoch_us("timestamp") AS us, "offset" AS off,
           value IS NULL AS del, decode(value) AS t
    FROM pricing_log WHERE key IS NOT NULL
),
price_ranges AS (
    SELECT pkey, us AS valid_from,
           lead(us) OVER (PARTITION BY pkey ORDER BY us, off) AS valid_to, del,
           json_extract_string(t, '$.productName') AS productName,
           TRY_CAST(json_extract(t, '$.basePrice') AS DOUBLE) AS basePrice,
           TRY_CAST(json_extract(t, '$.taxRate') AS DOUBLE) AS taxRate
    FROM price_records
    WHERE del OR (coalesce(json_valid(t), false) AND json_type(t) = 'OBJECT')
),
enriched_quotes AS (
    SELECT v.quoteId, v.customerId, v.status, v.productCode, v.basePremium,
           v.basePremium * (1.0 + p.taxRate) AS finalPremium,
           v.createdAt, v.updatedAt, p.productName, p.basePrice, p.taxRate,
           v._partition, v._offset, v._ts
    FROM validated_quotes v JOIN price_ranges p
      ON p.pkey = v.productCode AND NOT p.del
     AND p.valid_from <= epoch_us(v._ts)
     AND (p.valid_to IS NULL OR epoch_us(v._ts) < p.valid_to)
),
quote_read_model AS (
    SELECT quoteId, customerId, status, productCode, basePremium, finalPremium, createdAt,
           updatedAt, productName, basePrice, taxRate, _ts
    FROM (SELECT *, row_number() OVER (PARTITION BY quoteId ORDER BY _partition DESC, _offset DESC) AS rn
          FROM enriched_quotes WHERE quoteId IS NOT NULL)
    WHERE rn = 1
),
listed AS (SELECT * FROM quote_read_model WHERE starts_with(quoteId, 'Q-'))
"""

QUOTE_INGEST_SQL = f"WITH {_STRICT_QUOTE} SELECT * FROM quote_ingest"

DEAD_LETTER_ROUTE_SQL = f"""WITH {_STRICT_QUOTE}
SELECT _partition AS "partition", _offset AS "offset", key, value, reason AS error
FROM quote_checked WHERE reason IS NOT NULL"""

DEAD_LETTER_COUNTS_SQL = f"""WITH {_STRICT_QUOTE}
SELECT _partition AS "partition", reason AS error, count(*) AS records
FROM quote_checked WHERE reason IS NOT NULL GROUP BY _partition, reason"""

VALIDATED_QUOTES_SQL = f"WITH {_STRICT_QUOTE} SELECT * FROM validated_quotes"

ENRICHED_QUOTES_SQL = f"WITH {_STRICT_QUOTE}, {_PRICED} SELECT * FROM enriched_quotes"

QUOTE_READ_MODEL_SQL = f"WITH {_STRICT_QUOTE}, {_PRICED} SELECT * FROM quote_read_model"

QUOTE_STATS_BY_PRODUCT_SQL = f"""WITH {_STRICT_QUOTE}, {_PRICED}
SELECT productCode, count(*) AS quotes,
       CAST(sum(coalesce(CAST(finalPremium AS DECIMAL(18,4)), 0)) AS DECIMAL(18,4)) AS total_final_premium,
       CAST(sum(coalesce(CAST(finalPremium AS DECIMAL(18,4)), 0)) AS DOUBLE) / count(*) AS avg_final_premium
FROM listed GROUP BY productCode"""

QUOTE_COUNT_BY_PRODUCT_SQL = f"""WITH {_STRICT_QUOTE}, {_PRICED}
SELECT productCode, count(*) AS quote_count FROM listed GROUP BY productCode"""

QUOTE_STATS_SQL = f"""WITH {_STRICT_QUOTE}, {_PRICED},
per_product AS (SELECT productCode, count(*) AS n, sum(coalesce(finalPremium, 0)) AS total
                FROM listed GROUP BY productCode)
SELECT CAST(sum(n) AS BIGINT) AS totalQuotes, sum(total) AS totalPremium,
       sum(total) / sum(n) AS averagePremium,
       map_from_entries(list(struct_pack(k := productCode, v := n))) AS byProduct
FROM per_product HAVING count(*) > 0"""

LIST_QUOTES_SQL = f"""WITH {_STRICT_QUOTE}, {_PRICED}
SELECT * FROM listed ORDER BY quoteId LIMIT 100"""

QUOTES_BY_CUSTOMER_SQL = f"""WITH {_STRICT_QUOTE}, {_PRICED}
SELECT * FROM listed WHERE customerId = 'C000000000'"""

QUOTES_BY_PRODUCT_SQL = f"""WITH {_STRICT_QUOTE}, {_PRICED}
SELECT * FROM listed WHERE productCode = 'HEALTH'"""

QUOTE_BY_ID_SQL = f"""WITH {_STRICT_QUOTE}, {_PRICED}
SELECT * FROM quote_read_model WHERE quoteId = (SELECT min(quoteId) FROM quote_read_model)"""

ACTIVE_QUOTES_SQL = f"""WITH {_STRICT_QUOTE}, {_PRICED},
events AS (
    SELECT quoteId, customerId, status, productCode, basePremium, finalPremium, createdAt,
           updatedAt, productName, basePrice, taxRate, _partition, _offset, _ts, false AS cancel
    FROM enriched_quotes
    UNION ALL
    SELECT quoteId, customerId, status, productCode, basePremium, finalPremium, createdAt,
           updatedAt, NULL, NULL, NULL, _partition, _offset, _ts, true
    FROM quote_ingest WHERE status = 'CANCELLED'
)
SELECT quoteId, customerId, status, productCode, basePremium, finalPremium, createdAt,
       updatedAt, productName, basePrice, taxRate, _ts
FROM (SELECT *, row_number() OVER (PARTITION BY quoteId ORDER BY _partition DESC, _offset DESC) AS rn
      FROM events WHERE quoteId IS NOT NULL)
WHERE rn = 1 AND NOT cancel"""

QUOTE_HOURLY_AGGREGATES_SQL = f"""WITH {_STRICT_QUOTE},
v AS (
    SELECT *, epoch_ms(_ts) AS ms,
           max(epoch_ms(_ts)) OVER (PARTITION BY _partition ORDER BY _offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM validated_quotes
),
w AS (SELECT *, ms - (ms % 3600000) AS windowStart FROM v)
SELECT customerId, windowStart, windowStart + 3600000 AS windowEnd, count(*) AS "count",
       CAST(sum(coalesce(CAST(basePremium AS DECIMAL(18,2)), 0)) AS DOUBLE) AS totalPremium
FROM w
WHERE customerId IS NOT NULL AND (prior_max IS NULL OR prior_max < windowStart + 3600000)
GROUP BY customerId, windowStart"""

LATE_RECORDS_SQL = f"""WITH {_STRICT_QUOTE},
v AS (
    SELECT *, epoch_ms(_ts) AS ms,
           max(epoch_us(_ts)) OVER (PARTITION BY _partition ORDER BY _offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
    FROM quote_ingest
)
SELECT _partition, _offset, _ts, ms - (ms % 3600000) + 3600000 AS window_end,
       make_timestamptz(prior_us) AS max_seen
FROM v WHERE prior_us >= (ms - (ms % 3600000) + 3600000) * 1000"""
