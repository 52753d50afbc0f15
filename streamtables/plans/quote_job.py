"""The quote job as one batch run that writes every output table, with stage counts.

Counts are collected with ``DataFrame.observe`` on the stages the job computes anyway,
so they cost no extra pass: the raw log is read once into a staging table of checked
records, and each output is written from the table before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from streamtables.functions import money
from streamtables.operators import decode as D
from streamtables.plans import quotes as Q
from streamtables.schemas import QUOTE_FIELDS
from streamtables.session import scratch_path
from streamtables.sinks.snapshots import VersionedTable
from streamtables.sources.logs import log_path, read_log

STAGES = ["received", "decoded", "quarantined", "validated", "enriched", "aggregated"]


def _counted(df: DataFrame, obs: Observation) -> DataFrame:
    return df.observe(obs, F.count(F.lit(1)).alias("n"))


def run_quote_batch(spark: SparkSession, quote_log: DataFrame, pricing_log: DataFrame, out_root: str) -> dict[str, int]:
    """Run decode -> validate -> price -> read model and hourly aggregates; return stage counts.

    ``out_root`` must be a new folder: outputs are created there and never replaced.
    """
    obs = {s: Observation(s) for s in STAGES}
    raw = _counted(quote_log, obs["received"])
    checked = D.classify_quotes(raw).select(
        *[n for n, _, _ in QUOTE_FIELDS], *D.META_COLUMNS,
        "partition", "offset", "key", "value", "_reason",
    )
    staged_path = os.path.join(out_root, "checked")
    checked.write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)

    dead = _counted(staged.where(F.col("_reason").isNotNull()), obs["quarantined"]).select(
        "partition", "offset", "key", "value", F.col("_reason").alias("error")
    )
    dead.write.mode("errorifexists").parquet(os.path.join(out_root, "dead_letters"))

    decoded = _counted(staged.where(F.col("_reason").isNull()), obs["decoded"]).select(
        *[n for n, _, _ in QUOTE_FIELDS], *D.META_COLUMNS
    )
    validated_path = os.path.join(out_root, "validated")
    decoded.where(F.col("status") == "VALIDATED").transform(lambda d: _counted(d, obs["validated"])).write.mode(
        "errorifexists"
    ).parquet(validated_path)
    validated = spark.read.parquet(validated_path)

    enriched = _counted(Q.build_enriched(validated, Q.build_price_ranges(pricing_log)), obs["enriched"])
    read_model = Q.build_read_model(enriched)
    VersionedTable(spark, os.path.join(out_root, "read_model")).publish(read_model)

    kept = _counted(_hourly_kept(validated), obs["aggregated"])
    hourly = kept.groupBy("customerId", "windowStart", "windowEnd").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.coalesce(money(F.col("basePremium")), F.lit(0))).cast("double").alias("totalPremium"),
    )
    VersionedTable(spark, os.path.join(out_root, "hourly")).publish(hourly)
    return {s: int(obs[s].get.get("n", 0)) for s in STAGES}


def _hourly_kept(validated: DataFrame) -> DataFrame:
    """Validated rows that the hourly aggregate keeps (lateness rule of ``build_hourly``)."""
    from streamtables.operators.ordered import prior_max

    ms = F.unix_millis("_ts")
    rows = prior_max(validated.withColumn("_ms", ms), "_partition", "_offset", "_ms")
    start = F.col("_ms") - F.pmod(F.col("_ms"), F.lit(Q.HOUR_MS))
    return (
        rows.withColumn("windowStart", start)
        .withColumn("windowEnd", start + F.lit(Q.HOUR_MS))
        .where(F.col("customerId").isNotNull())
        .where(F.col("_prior_max").isNull() | (F.col("_prior_max") < F.col("windowEnd")))
    )


def stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the quote job on the stored logs and report the records seen at each stage."""
    out_root = scratch_path(spark, "quote-job")
    counts = run_quote_batch(
        spark,
        read_log(spark, log_path(base_dir, "quote_log")),
        read_log(spark, log_path(base_dir, "pricing_log")),
        out_root,
    )
    return spark.createDataFrame([(s, counts[s]) for s in STAGES], "stage string, records bigint")
