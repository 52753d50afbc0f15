"""Database tables as sources and sinks over JDBC.

Reads are split into parallel ranges of a numeric key (``partitionColumn``), and the
poll condition is a ``WHERE`` clause that the database evaluates, so an incremental
poll reads only new rows.  Writes append to an existing table only: the table is never
created or altered here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    where: str | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``table`` (optionally only rows matching ``where``), split by id ranges."""
    source = table if where is None else f"(SELECT * FROM {table} WHERE {where}) polled"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None and lower is not None and upper is not None and upper >= lower:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper + 1)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def table_columns(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> list[str]:
    """Column names of an existing table; raises when the table does not exist."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"(SELECT * FROM {table} WHERE 1 = 0) probe")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return [c.lower() for c in reader.load().columns]


def append_existing(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> None:
    """Append rows to an existing table; refuse columns the table does not have."""
    spark = df.sparkSession
    have = set(table_columns(spark, url, table, properties))
    extra = [c for c in df.columns if c.lower() not in have]
    if extra:
        raise ValueError(f"table {table} has no columns {extra}; the sink never alters its schema")
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
