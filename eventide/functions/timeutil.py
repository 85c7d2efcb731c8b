"""Instants as Spark columns, independent of the session and process time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(t: dt.datetime) -> int:
    """Epoch milliseconds of an instant; a naive datetime is taken as UTC."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def instant(t: dt.datetime) -> Column:
    """A timestamp literal for the instant."""
    return F.timestamp_millis(F.lit(epoch_ms(t)))


DAY_MS = 86400000


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond column, whatever the session time zone."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(c / F.lit(DAY_MS)).cast("int"))


def floor_instant(ms: Column | str, unit_ms: int) -> Column:
    """The instant at the start of the UTC unit (minute, hour) holding an epoch-ms column."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(c - F.pmod(c, F.lit(unit_ms)))
