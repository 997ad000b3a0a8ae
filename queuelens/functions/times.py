"""Instants, clocks and ages.

Snapshot and API times are ISO text: ``YYYY-MM-DDTHH:MM:SS``, an optional
fraction of up to six digits and an optional zone (``Z`` or ``+HH:MM`` /
``-HH:MM``).  Text without a zone means UTC.  Anything else, including a bare
year or date, is not an instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.text import one_decimal

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_ZONED = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_MINUTE = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """ISO text to a timestamp; naive text is UTC and offsets are honoured.

    The shape guard rejects what Spark's own cast would accept loosely (a bare
    year, a date alone); ``try_cast`` turns impossible dates into null.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_ZONED), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole microseconds."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def minutes_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional minutes, microseconds kept."""
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_MINUTE))


def offset_micros(offset: str) -> int:
    """``'-08:00'`` to signed microseconds."""
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60) * 1_000_000


def shift(ts: Column, offset: str) -> Column:
    """Move an instant by a fixed offset (never adjusted for daylight saving)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(offset_micros(offset)))


MICROS_PER_DAY = 86_400_000_000


def _local_micros(ts: Column, offset: str) -> Column:
    return F.unix_micros(ts) + F.lit(offset_micros(offset))


def utc_date(ts: Column, offset: str = "+00:00") -> Column:
    """Calendar date of an instant on a fixed-offset clock, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_local_micros(ts, offset) / F.lit(MICROS_PER_DAY)).cast("int"))


def clock_hour(ts: Column, offset: str = "+00:00") -> Column:
    """Hour of day (0-23) of an instant on a fixed-offset clock."""
    return F.floor(F.pmod(_local_micros(ts, offset), F.lit(MICROS_PER_DAY)) / F.lit(3_600_000_000)).cast("int")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def report_date(ts: Column, offset: str = "-08:00") -> Column:
    """Report date text ``yyyy-MM-dd`` on the fixed-offset clock."""
    return F.date_format(utc_date(ts, offset), "yyyy-MM-dd")


def report_time(ts: Column, offset: str = "-08:00") -> Column:
    """Report time text ``HH:mm:ss`` on the fixed-offset clock; fractions are dropped, not rounded."""
    secs = F.floor(F.pmod(_local_micros(ts, offset), F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")
    return F.format_string("%02d:%02d:%02d", F.floor(secs / 3600).cast("int"),
                           F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60)))


def time_in_queue_text(age_seconds: Column) -> Column:
    """Age as ``'<n> minutes'``, ``'<x.x> hours'`` or ``'<x.x> days'``.

    Under an hour the minutes are truncated toward zero (negative ages stay
    negative); under 24 hours the hours have one decimal; beyond, days.
    """
    minutes = (age_seconds / 60).cast("long")
    hours = age_seconds / 3600
    days = age_seconds / 86400
    return (
        F.when(age_seconds.isNull(), F.lit(None).cast("string"))
        .when(age_seconds < 3600, F.concat(minutes.cast("string"), F.lit(" minutes")))
        .when(hours < 24, F.concat(one_decimal(hours), F.lit(" hours")))
        .otherwise(F.concat(one_decimal(days), F.lit(" days")))
    )
