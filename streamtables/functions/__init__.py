"""Column-level helpers: strict JSON, time arithmetic, byte sizes, metric labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_len(c: Column) -> Column:
    """Byte length of a binary or text column; null counts as 0."""
    return F.coalesce(F.octet_length(c), F.lit(0))


def utf8_text(c: Column) -> Column:
    """Decode UTF-8 bytes to text; null where they aren't valid UTF-8."""
    return F.try_validate_utf8(c.cast("string"))


def money(c: Column) -> Column:
    """An amount as a decimal with 12 places, so that sums don't depend on the order rows meet.

    Holds amounts below 10**26; null beyond.
    """
    return c.try_cast("decimal(38,12)")


def exact_sum(c: Column) -> Column:
    """Order-independent sum of money values: summed as decimals, returned as DOUBLE."""
    return F.sum(money(c)).cast("double")
