"""Maintained tables published as snapshots, and pull queries that read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators import maintenance as M
from streamtables.plans import activity as A
from streamtables.sinks.snapshots import VersionedTable


def pull(table: VersionedTable, order_by: list[Column]) -> DataFrame:
    """Pull query: the latest published snapshot, sorted."""
    df = table.read()
    if df is None:
        raise LookupError(f"nothing published under {table.root}")
    return df.orderBy(*order_by)


def table_snapshot(spark: SparkSession, base_dir: str, order_by: list[Column] | None = None) -> DataFrame:
    """The current contents of the spending table, in order."""
    order_by = order_by or [F.col("total_spent").desc(), F.col("user_id").asc()]
    return A.user_total_spent(spark, base_dir).orderBy(*order_by)


def compact_in_place(table: VersionedTable) -> int:
    """Replace a stored log by its compaction: a new version, published atomically."""
    current = table.read()
    if current is None:
        return table.version()
    return table.publish(M.compact(current))


def log_table(spark: SparkSession, root: str, initial: DataFrame | None = None) -> VersionedTable:
    """A log kept as a versioned table (its first version from ``initial``)."""
    table = VersionedTable(spark, root)
    if initial is not None and table.version() < 0:
        table.publish(initial)
    return table


# ---------------------------------------------------------------- reference SQL (DuckDB)

TABLE_SNAPSHOT_SQL = f"""WITH {A._DECODED}, {A._USER_TOTALS}
SELECT * FROM user_total_spent ORDER BY total_spent DESC NULLS LAST, user_id"""
