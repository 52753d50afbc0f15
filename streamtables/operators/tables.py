"""Tables from streams: latest value per key, and the keyed-table helpers built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (a changelog table).

    ``max_by`` over a struct is a hash aggregate with a map-side partial step, so a key
    with many versions never gathers its rows in one place.
    """
    cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, rank).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def latest_non_null_per_key(df: DataFrame, key: str, order: Column, fields: list[str]) -> DataFrame:
    """Per key, each field's value from the latest row where that field is not null."""
    return df.groupBy(key).agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in fields]
    )
