"""Per-record field transforms, chained in order as a connector would apply them.

Each transform is a ``DataFrame -> DataFrame`` function; ``chain`` applies a list of them
with ``DataFrame.transform``, so later steps see the names left by earlier ones and
Catalyst collapses the whole chain into one projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.time import ISO_MILLIS_UTC, ntz_to_ms, utc_text

Step = Callable[[DataFrame], DataFrame]

MASK = "****MASKED****"


def chain(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply ``steps`` in order."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def insert_static(name: str, value: str) -> Step:
    """Add a constant text field, last."""
    return lambda df: df.withColumn(name, F.lit(value).cast("string"))


def insert_timestamp(name: str, clock: Column) -> Step:
    """Add the handling time (a column such as the record timestamp, or a fixed value), last."""
    return lambda df: df.withColumn(name, clock)


def rename(mapping: dict[str, str]) -> Step:
    """Rename ``old -> new`` in place; names not present are ignored (case-sensitive)."""
    def step(df: DataFrame) -> DataFrame:
        present = {o: n for o, n in mapping.items() if o in df.columns}
        return df.select(*[F.col(c).alias(present.get(c, c)) for c in df.columns])
    return step


def drop(names: Iterable[str]) -> Step:
    """Remove the listed fields; names not present are ignored."""
    names = list(names)
    return lambda df: df.drop(*[n for n in names if n in df.columns])


def mask(names: Iterable[str], replacement: str = MASK) -> Step:
    """Replace whole non-null values of ``names`` with ``replacement``; null stays null."""
    names = list(names)

    def step(df: DataFrame) -> DataFrame:
        return df.select(
            *[
                F.when(F.col(c).isNotNull(), F.lit(replacement)).alias(c) if c in names else F.col(c)
                for c in df.columns
            ]
        )
    return step


def keep_rows(cond: Column) -> Step:
    """A filtering step."""
    return lambda df: df.where(cond)


def epoch_ms_of(df: DataFrame, field: str) -> Column:
    """Epoch milliseconds of a field holding epoch ms, TIMESTAMP or TIMESTAMP_NTZ (as UTC)."""
    dtype = df.schema[field].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return ntz_to_ms(F.col(field))
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(F.col(field))
    return F.col(field).cast("long")


def to_text_time(field: str, fmt: str = ISO_MILLIS_UTC, target: str | None = None) -> Step:
    """Render an epoch-ms or timestamp field as UTC text, in place or as ``target``."""
    def step(df: DataFrame) -> DataFrame:
        text = utc_text(epoch_ms_of(df, field), fmt)
        out = target or field
        if out in df.columns:
            return df.select(*[text.alias(c) if c == out else F.col(c) for c in df.columns])
        return df.withColumn(out, text)
    return step


def json_of(fields: list[str]) -> Column:
    """Compact JSON object of ``fields`` in order, nulls written as null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def header_rows(log: DataFrame) -> DataFrame:
    """One row per header entry, in header order: position, key and value bytes."""
    return log.select(
        "partition", "offset", F.posexplode("headers").alias("position", "h")
    ).select(
        "partition", "offset", F.col("position").cast("int").alias("position"),
        F.col("h.key").alias("header_key"), F.col("h.value").alias("header_value"),
    )
