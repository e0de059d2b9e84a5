"""Event durations and calendar buckets, always in UTC.

A duration is the elapsed time from start to end in minutes, rounded to 2
places half to even. It is carried two ways: ``duration_minutes`` (double,
as stored in silver) and the exact integer number of hundredths of a minute.
Sums and means of durations use the integer form, so they are exact and do
not depend on summation order or on how the data is partitioned; a mean
that lies exactly half-way rounds to even.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000.0
SECONDS_PER_MINUTE = 60.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Exact end minus start in microseconds (null when either is null).

    Both sides must be ``timestamp`` columns; ``timestamp_ntz`` input holding
    UTC wall-clock time is read as UTC because the session zone is UTC.
    """
    return F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(
        _col(start).cast("timestamp")
    )


def duration_hundredths(start: Column | str, end: Column | str) -> Column:
    """Duration in whole hundredths of a minute, rounded half to even."""
    minutes = elapsed_micros(start, end) / F.lit(MICROS_PER_SECOND) / F.lit(SECONDS_PER_MINUTE)
    return F.rint(minutes * F.lit(100.0)).cast("long")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Duration in minutes rounded to 2 places, half to even."""
    return hundredths_to_minutes(duration_hundredths(start, end))


def hundredths_to_minutes(hundredths: Column | str) -> Column:
    return _col(hundredths).cast("double") / F.lit(100.0) + F.lit(0.0)


def minutes_to_hundredths(minutes: Column | str) -> Column:
    """Recover the exact integer hundredths from a 2-place duration."""
    return F.rint(_col(minutes) * F.lit(100.0)).cast("long")


def mean_of_hundredths_r2(hundredths_sum: Column | str, count: Column | str) -> Column:
    """Mean duration rounded to 2 places from an exact sum of hundredths.

    ``sum / count`` is the mean in hundredths; a true half-way mean is exactly
    representable, so ``rint`` applies half-to-even to the exact value and the
    result does not depend on summation order or partitioning.
    """
    mean = F.try_divide(_col(hundredths_sum).cast("double"), _col(count).cast("double"))
    return F.rint(mean) / F.lit(100.0) + F.lit(0.0)


def mean_duration_r2(minutes: Column | str = "duration_minutes") -> Column:
    """Aggregate: exact mean of 2-place durations, rounded to 2 places half to even."""
    return mean_of_hundredths_r2(F.sum(minutes_to_hundredths(minutes)), F.count(_col(minutes)))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone.

    Computed from whole days since the epoch, so no zone rule applies.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts).cast("timestamp")) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_bucket(ts: Column | str) -> Column:
    """UTC calendar month of a timestamp as ``yyyy-MM``; an event belongs to its start month."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_instant(value: datetime | date | str) -> Column:
    """A ``timestamp`` literal for a UTC instant, foldable and pushable to scans."""
    if isinstance(value, str):
        text = value
    else:
        if isinstance(value, datetime):
            moment = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        else:
            moment = datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
        text = moment.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(text).cast("timestamp")


def ntz_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: date | str) -> Column:
    text = value if isinstance(value, str) else value.isoformat()
    return F.lit(text).cast("date")


def month_start_instant(month: str) -> datetime:
    """First instant of a ``yyyy-MM`` month, UTC."""
    year, mon = (int(p) for p in month.split("-"))
    return datetime(year, mon, 1, tzinfo=timezone.utc)


def month_after(month: str) -> datetime:
    """First instant of the month after ``yyyy-MM``, UTC."""
    year, mon = (int(p) for p in month.split("-"))
    year, mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return datetime(year, mon, 1, tzinfo=timezone.utc)


def in_month_range(ts: Column | str, first_month: str, last_month: str) -> Column:
    """Start lies in the UTC months first..last, both whole months included.

    Written as a half-open timestamp range so Parquet scans can skip row
    groups; a test on the formatted month could not be pushed down.
    """
    c = _col(ts)
    return (c >= utc_instant(month_start_instant(first_month))) & (
        c < utc_instant(month_after(last_month))
    )
