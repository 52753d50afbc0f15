"""Order-dependent computations over log partitions, split into offset blocks.

Rules such as "late when an earlier record of the same partition was already past the
window end", "keep the newest records within a byte budget" or "number the records of
a new partition" need a running value along each log partition.  A plain window
``partitionBy(partition).orderBy(offset)`` would put a whole log partition - possibly
hundreds of gigabytes - into one task.  Here each partition is cut into blocks of
consecutive offsets:

1. a per-block total is a parallel hash aggregate;
2. the running total *across* blocks is a window over the tiny block table;
3. the running value *inside* a block is a window over one block;

and the two are combined.  Results are exact, and no task holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def _block(order_col: str, block: int):
    return F.floor(F.col(order_col) / F.lit(block)).cast("long")


def prior_max(
    df: DataFrame,
    part: str,
    order: str,
    value: str,
    out: str = "_prior_max",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same ``part`` with a lower ``order``."""
    b = df.withColumn("_blk", _block(order, block))
    inner = Window.partitionBy(part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = b.groupBy(part, "_blk").agg(F.max(value).alias("_bmax"))
    across = Window.partitionBy(part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(part, "_blk", F.max("_bmax").over(across).alias("_before"))
    return (
        b.withColumn("_inblk", F.max(value).over(inner))
        .join(blocks, [part, "_blk"], "left")
        .withColumn(out, F.greatest(F.col("_inblk"), F.col("_before")))
        .drop("_blk", "_inblk", "_before")
    )


def suffix_sum(
    df: DataFrame,
    part: str,
    order: str,
    value: str,
    out: str = "_suffix",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``part`` with ``order`` >= own."""
    b = df.withColumn("_blk", _block(order, block))
    inner = Window.partitionBy(part, "_blk").orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    blocks = b.groupBy(part, "_blk").agg(F.sum(value).alias("_bsum"))
    after = Window.partitionBy(part).orderBy(F.col("_blk").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(part, "_blk", F.coalesce(F.sum("_bsum").over(after), F.lit(0)).alias("_after"))
    return (
        b.withColumn("_inblk", F.sum(value).over(inner))
        .join(blocks, [part, "_blk"], "left")
        .withColumn(out, F.col("_inblk") + F.col("_after"))
        .drop("_blk", "_inblk", "_after")
    )


def dense_position(
    df: DataFrame,
    part: str,
    order: list[str],
    block_col: str,
    out: str = "_position",
) -> DataFrame:
    """Add ``out`` = 0, 1, 2, ... along ``order`` within ``part``, without gaps.

    ``block_col`` must be a coarse prefix of the order (rows of a lower block come
    first): counts per block are summed across blocks on the small block table, and
    ``row_number`` numbers rows inside one block.
    """
    inner = Window.partitionBy(part, block_col).orderBy(*order)
    counts = df.groupBy(part, block_col).agg(F.count(F.lit(1)).alias("_bn"))
    across = Window.partitionBy(part).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(part, block_col, F.coalesce(F.sum("_bn").over(across), F.lit(0)).alias("_before"))
    return (
        df.withColumn("_rn", F.row_number().over(inner))
        .join(counts, [part, block_col], "left")
        .withColumn(out, (F.col("_before") + F.col("_rn") - 1).cast("long"))
        .drop("_rn", "_before")
    )
