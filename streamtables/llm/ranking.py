"""Distributed selection: the k-th largest value of a column without sorting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BINS = 4096
_FEW = 10_000


def kth_largest(table: DataFrame, column: str, k: int) -> float | None:
    """The exact k-th largest of a column of finite doubles; None if fewer than k values aren't null, or k < 1.

    Each round counts the values in equal bins of the range that holds the answer and goes
    on with one bin, until few enough values are left to fetch.
    """
    left = table.select(F.col(column).alias("v")).where("v is not null")
    while k >= 1:
        low, high, n = left.agg(F.min("v"), F.max("v"), F.count("v")).first()
        if n < k:
            return None
        if low == high:
            return low
        if n <= _FEW:
            return left.orderBy(F.desc("v")).limit(k).agg(F.min("v")).first()[0]
        # the lowest and the highest value never share a bin, so every round leaves some behind
        bin_of = F.least(F.floor((F.col("v") - low) / (high - low) * _BINS), F.lit(_BINS - 1)).cast("int")
        for b, count in sorted(left.groupBy(bin_of).count().collect(), reverse=True):
            if count >= k:
                left = left.where(bin_of == b)
                break
            k -= count
    return None
