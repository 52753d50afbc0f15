"""Percentiles of large groups: exact ones without gathering a group, and sketches that can be merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtables.operators.windows import range_blocks
from streamtables.sinks.staging import staged

#: Size of a quantile sketch: the rank of an answer is off by 0.4 percent at most, in 99 of 100 cases by less than 0.3.
SKETCH_K = 1000


def exact_percentiles(rows: DataFrame, key: str, measures: list[str], percents: list[int]) -> DataFrame:
    """For each key the smallest value of each measure that at least so many percent of its rows don't exceed.

    Adds columns ``p<percent>_<measure>``.  Only different values and their counts are sorted, in
    ordered blocks that many tasks share, so no key is too large.  Null values don't count.
    """
    value = F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).cast("long").alias("v")) for m in measures])).alias("_e")
    counts = rows.select(key, value).where("_e.v is not null").groupBy(key, F.col("_e.m").alias("_measure"), F.col("_e.v").alias("_value")).agg(F.count("*").alias("_n"))
    blocks = staged(range_blocks(counts, key, ["_measure", "_value"]), "value-counts")
    group = [key, "_measure"]
    across = Window.partitionBy(*group).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.groupBy(*group, "_bkt").agg(F.sum("_n").alias("_own"))
    sums = sums.select(*group, "_bkt", F.coalesce(F.sum("_own").over(across), F.lit(0)).alias("_before"), F.sum("_own").over(Window.partitionBy(*group)).alias("_all"))
    inside = F.sum("_n").over(Window.partitionBy(*group, "_bkt").orderBy("_value"))
    ranked = blocks.withColumn("_rank", inside).join(sums, [*group, "_bkt"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    reached = lambda m, p: F.min(F.when((F.col("_measure") == m) & (F.col("_rank") * 100 >= F.col("_all") * p), F.col("_value")))
    return ranked.groupBy(key).agg(*[reached(m, p).alias(f"p{p}_{m}") for m in measures for p in percents])


def summarize(rows: DataFrame, keys: list[Column], value: str) -> DataFrame:
    """``samples`` and a quantile ``sketch`` of the values of each group."""
    return rows.groupBy(*keys).agg(F.count(value).alias("samples"), F.kll_sketch_agg_double(value, SKETCH_K).alias("sketch"))


def combine_summaries(summaries: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Quantiles of larger groups from the summaries alone, with the same error as one sketch of all values."""
    merged = summaries.groupBy(*keys).agg(F.sum("samples").alias("samples"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("_sketch"))
    return merged.select(*keys, "samples", *[F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(name) for name, q in quantiles.items()])
