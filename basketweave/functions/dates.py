"""Date helpers that use UTC regardless of the session time zone."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    trunc,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact for any 64-bit value."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(
        floor_divide(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the UTC week of `timestamp`."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month of `timestamp`."""
    return trunc(utc_date(timestamp), "month")


def is_before(timestamp_col: str, day: date) -> Column:
    """Check whether `timestamp_col` is before the start of `day` in UTC. Nulls propagate."""
    return col(timestamp_col) < lit(datetime.combine(day, time.min, timezone.utc))


def is_in_dates(date_col: str, dates: Iterable[date]) -> Column:
    """Check whether `date_col` is one of `dates`."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"`{date_col}` IN ({literals})" if literals else "false")


def shift_dates(dates: Iterable[date], offsets: Sequence[int]) -> set[date]:
    """Shift each date by each offset in days, dropping results outside the supported range."""
    ordinals = {day.toordinal() + offset for day in dates for offset in offsets}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}
