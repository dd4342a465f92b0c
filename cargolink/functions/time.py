"""Time expressions that are independent of the session time zone.

Stored timestamps have no time zone and are treated as UTC. Spark's ``timestamp_diff`` and epoch
functions convert them through the session time zone, so differences use intervals here instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import add_months, call_function, lit, trunc

MICROSECOND = timedelta(microseconds=1)

# Gaps between bills and departures are compared in ticks of a ten-thousandth of a day.
TICKS_PER_DAY = 10_000
TICK = timedelta(days=1) / TICKS_PER_DAY


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive datetime as already in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def audit_timestamp(run_time: datetime) -> Column:
    """Return the run time as a timezone-aware timestamp literal for tagging that run's rows."""
    return lit(as_utc(run_time).isoformat()).cast("timestamp")


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a datetime as a UTC ``timestamp_ntz`` literal, matching the input tables."""
    return lit(as_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def day_start(date: Column) -> Column:
    """Return the timestamp at the start of the given date."""
    return date.cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(timestamp.cast("date"), "month")


def count_whole_units(interval: Column, unit: timedelta) -> Column:
    """Divide an interval by ``unit``, truncating towards zero."""
    return call_function("div", interval, lit(unit))


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return count_whole_units(
        timestamp - timestamp_ntz_literal(datetime(1970, 1, 1)), MICROSECOND
    )


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the unrounded duration from ``start`` to ``end``, measured in ``unit``."""
    return count_whole_units(end - start, MICROSECOND) / (unit / MICROSECOND)


def gap_ticks(timestamp: Column, date: Column) -> Column:
    """Return signed ticks from the start of ``date`` to ``timestamp``, rounded half away from zero.

    Uses integer arithmetic because doubles can misround gaps exactly halfway between two ticks,
    which would change which departures tie.
    """
    half_ticks = count_whole_units(timestamp - day_start(date), TICK / 2)
    return half_ticks - call_function("div", half_ticks, lit(2))


def ticks_as_days(ticks: Column) -> Column:
    """Convert ticks to days with four decimal places."""
    return (ticks.cast("decimal(12,0)") / TICKS_PER_DAY).cast("decimal(12,4)")


def within_years(date: Column, run_time: datetime, years: int) -> Column:
    """Check whether a date is within ``years`` calendar years of the run date; nulls propagate."""
    run_date = timestamp_ntz_literal(run_time).cast("date")
    return date.between(
        add_months(run_date, -12 * years), add_months(run_date, 12 * years)
    )
