"""Time expressions that do not depend on the session time zone.

All bucketing is done on epoch seconds or micros, so results are the same
whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# 1970-01-04 was a Sunday: epoch day 3.
_FIRST_SUNDAY_EPOCH_DAY = 3


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(value: str | datetime | date) -> datetime:
    """The UTC instant given as ISO text, date or datetime; without a zone it is UTC."""
    if isinstance(value, str):
        text = value.replace("Z", "+00:00")
        value = datetime.fromisoformat(text) if "T" in text or " " in text else date.fromisoformat(text)
    if isinstance(value, datetime):
        dt = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    else:
        dt = datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def utc_ts(value: str | datetime | date) -> Column:
    """A timestamp literal for ``utc_instant(value)``."""
    return F.lit(utc_instant(value))


def bucket_seconds(ts: str | Column, width_s: int) -> Column:
    """floor(epoch seconds / width) * width, as a long."""
    s = F.unix_seconds(col(ts))
    return s - F.pmod(s, F.lit(width_s))


def bucket_start(ts: str | Column, width_s: int) -> Column:
    """The start of the epoch-aligned bucket holding ``ts``, as a timestamp."""
    return F.timestamp_seconds(bucket_seconds(ts, width_s))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_day_number(ts: str | Column) -> Column:
    return F.floor(F.unix_seconds(col(ts)) / SECONDS_PER_DAY).cast("int")


def day_start(day: str | Column) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(col(day)).cast("long") * SECONDS_PER_DAY)


def week_start(day: str | Column) -> Column:
    """The Sunday on or before a date."""
    d = F.unix_date(col(day))
    return F.date_from_unix_date(d - F.pmod(d - F.lit(_FIRST_SUNDAY_EPOCH_DAY), F.lit(7)))


def truncate_ms(ts: str | Column) -> Column:
    return F.timestamp_millis(F.unix_millis(col(ts)))


def iso_utc_text(ts: str | Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.mmmZ`` of an instant, whatever the session zone."""
    us = F.unix_micros(col(ts))
    secs = F.floor(us / 1_000_000)
    day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))
    tod = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    ms = F.floor(F.pmod(us, F.lit(1_000_000)) / 1000)
    return F.format_string(
        "%sT%02d:%02d:%02d.%03dZ", day.cast("string"), (tod / 3600).cast("int"),
        (F.pmod(tod, F.lit(3600)) / 60).cast("int"), F.pmod(tod, F.lit(60)).cast("int"), ms.cast("int"),
    )
