"""Timestamp formatting and arithmetic on ``TIMESTAMP_NTZ`` wall time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0


def _text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fraction]``. Unlike ``date_format``, the cast keeps wall time that the session time zone skips."""
    return (F.col(ts) if isinstance(ts, str) else ts).cast("string")


def batch_id(ts: Column | str) -> Column:
    """Run time -> ingestion id such as ``20240101_060000``."""
    return F.translate(whole_seconds(ts), " -:", "_")


def iso_micros(ts: Column | str) -> Column:
    """ISO 8601 text with six fraction digits and no zone."""
    return F.concat(F.translate(whole_seconds(ts), " ", "T"), F.lit("."), F.rpad(F.substring(_text(ts), 21, 6), 6, "0"))


def whole_seconds(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with the fraction dropped, not rounded."""
    return F.substring(_text(ts), 1, 19)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in fractional hours of wall time; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(MICROS_PER_HOUR)


def ntz(value: dt.datetime | str | None) -> Column:
    """A literal ``TIMESTAMP_NTZ``."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    # As text, because a literal ``datetime`` would pass through the session time zone.
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_ntz(value: dt.datetime | str | None) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def now_utc() -> dt.datetime:
    """Current UTC wall time, without zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def utc_now_column() -> Column:
    """The current UTC wall time as ``TIMESTAMP_NTZ``, whatever the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
