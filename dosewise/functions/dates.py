"""Date expressions, written so every one stays inside whole-stage codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def age_in_days(birth: Column | str, on: Column | str) -> Column:
    """Whole days from ``birth`` to ``on``; negative when ``on`` is earlier."""
    return F.datediff(F.col(on) if isinstance(on, str) else on,
                      F.col(birth) if isinstance(birth, str) else birth)


def add_days(start: Column | str, days: Column | str) -> Column:
    return F.date_add(F.col(start) if isinstance(start, str) else start,
                      F.col(days) if isinstance(days, str) else days)


def add_months_clamped(start: Column | str, months: Column) -> Column:
    """Calendar months later; a day past the target month's end clamps to its last day."""
    return F.add_months(F.col(start) if isinstance(start, str) else start, months)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def end_of_day_utc(day) -> Column:
    """The first instant after ``day`` ends in UTC, as a timestamp literal."""
    nxt = as_date(day) + dt.timedelta(days=1)
    return F.lit(dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc))


def first_of_months(start, end) -> list[dt.date]:
    """First-of-month dates from ``start``'s month to ``end``'s month inclusive."""
    s, e = as_date(start).replace(day=1), as_date(end).replace(day=1)
    out = []
    while s <= e:
        out.append(s)
        s = (s.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out
