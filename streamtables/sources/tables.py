"""Load the named input tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamtables.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; known tables get their declared schema, nothing is inferred."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
