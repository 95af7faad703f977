"""Date and ``timestamp_ntz`` arithmetic, independent of the session time zone."""

from datetime import timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

EndMode = Literal["midnight", "whole_day"]

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def _origin_timestamp() -> Column:
    return F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def start_of_day(day: Column) -> Column:
    """Convert a date to a timestamp at 00:00:00."""
    return day.cast("timestamp_ntz")


def day_of(ts: Column) -> Column:
    """Return the date part of a timestamp."""
    return ts.cast("date")


def start_of_month(ts: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(day_of(ts), "month")


def format_month(ts: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``, e.g. ``2024-03``."""
    return F.substring(day_of(ts).cast("string"), 1, 7)


def calendar_fields(ts: Column) -> dict[str, Column]:
    """Return the calendar grouping keys for reports. ``dayofweek`` starts at 0 for Monday."""
    return {
        "hour": F.hour(ts),
        "dayofweek": F.weekday(day_of(ts)),
        "yearmo": format_month(ts),
    }


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal, so sums retain microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double, including microseconds."""
    return exact_seconds_between(start, end).cast("double")


def descending_time_key(ts: Column) -> Column:
    """Return a sort key that orders timestamps from latest to earliest."""
    return _origin_timestamp() - ts


def floor_time(ts: Column, interval: timedelta) -> Column:
    """Round ``ts`` down to the start of its time bucket. ``interval`` must be a whole number of seconds."""
    bucket_index = F.floor(
        (ts - _origin_timestamp()).cast("long") / int(interval.total_seconds())
    )
    return _origin_timestamp() + F.lit(interval) * bucket_index


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for any other input."""
    return F.when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def period_start(as_of: Column, months: int = 3) -> Column:
    """Return the first day of the period covering the ``months`` full months before the month of ``as_of``."""
    return F.add_months(start_of_month(as_of), -months)


def period_end(as_of: Column) -> Column:
    """Return the last day of the previous month, relative to ``as_of``."""
    return F.date_sub(start_of_month(as_of), 1)


def within_period(
    ts: Column, date_start: Column, date_end: Column, end_mode: EndMode = "midnight"
) -> Column:
    """Check whether ``ts`` is in a date range. Null bounds are ignored, and a null ``ts`` fails any non-null bound.

    In ``midnight`` mode the range ends at 00:00 on ``date_end``, inclusive, matching the established
    report cutoff. In ``whole_day`` mode it includes all of ``date_end``.
    """
    if end_mode == "midnight":
        within_end_bound = ts <= start_of_day(date_end)
    elif end_mode == "whole_day":
        within_end_bound = ts < start_of_day(F.date_add(date_end, 1))
    else:
        raise ValueError(
            f"end_mode must be 'midnight' or 'whole_day', not {end_mode!r}"
        )
    return (date_start.isNull() | (ts >= start_of_day(date_start))) & (
        date_end.isNull() | within_end_bound
    )


def to_period_bucket(ts: Column) -> Column:
    """Bucket ``ts`` to noon of its day, leaving exact midnight unchanged.

    This preserves period membership in both end modes, so events can be pre-aggregated by bucket
    before being assigned to periods.
    """
    day_start = start_of_day(day_of(ts))
    return F.when(ts == day_start, day_start).otherwise(
        day_start + F.lit(timedelta(hours=12))
    )
