"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamtables.session import scratch_path


def staged(table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written once and read back.

    Later steps don't compute it again, lost executors don't take it with them, and the
    planner knows its size: joins with a small one leave the other side where it is.
    """
    path = scratch_path(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
