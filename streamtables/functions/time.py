"""Time helpers that do not depend on the session time zone.

Event times travel as epoch milliseconds.  Window bounds are computed with integer
arithmetic, and text renderings go through ``TIMESTAMP_NTZ`` values built from the
epoch, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
#: First and last epoch millisecond of the years 1 to 9999.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def datable(ms: Column) -> Column:
    """Epoch milliseconds in the years 1 to 9999; null for others, such as nanoseconds sent by mistake."""
    return F.when(ms.between(_FIRST_MS, _LAST_MS), ms)


def ms_to_ts(ms: Column) -> Column:
    """TIMESTAMP of epoch milliseconds; null outside the years 1 to 9999."""
    return F.timestamp_millis(datable(ms))


def ts_to_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP (truncating microseconds)."""
    return F.unix_millis(ts)


def ntz_to_ms(ts_ntz: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as UTC wall time."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), ts_ntz)


def ms_to_ntz(ms: Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall time of epoch milliseconds; null outside the years 1 to 9999."""
    return F.timestamp_add("MILLISECOND", datable(ms), F.expr(_EPOCH_NTZ))


ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
CLOCK = "HH:mm:ss"
_DAY_MS = 86_400_000


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _clock(ms: Column) -> Column:
    in_day = F.pmod(ms, F.lit(_DAY_MS))
    return F.concat_ws(
        ":",
        _two(F.floor(in_day / 3_600_000)),
        _two(F.pmod(F.floor(in_day / 60_000), F.lit(60))),
        _two(F.pmod(F.floor(in_day / 1000), F.lit(60))),
    )


def utc_text(ms: Column, fmt: str) -> Column:
    """Render epoch milliseconds in UTC with a datetime pattern; null outside the years 1 to 9999.

    The ISO 8601 and ``HH:mm:ss`` patterns are built with integer arithmetic and date
    text, which no session time zone can shift.  Other patterns format a
    ``TIMESTAMP_NTZ``; Spark's formatter passes that through the session zone, so set
    the session to UTC for those.
    """
    ms = datable(ms)
    if fmt == CLOCK:
        return F.when(ms.isNotNull(), _clock(ms))
    if fmt == ISO_MILLIS_UTC:
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / F.lit(_DAY_MS)).cast("int"))
        millis = F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0")
        return F.concat(day.cast("string"), F.lit("T"), _clock(ms), F.lit("."), millis, F.lit("Z"))
    return F.date_format(ms_to_ntz(ms), fmt)
