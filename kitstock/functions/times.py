"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitstock.functions.text import ColumnOrName

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))


def utc_day(moment: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        _micros_to_whole_units(F.unix_micros(moment), DAY).cast("int")
    )


def utc_week(moment: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(moment), "week")


def utc_hour(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        _micros_to_whole_units(F.unix_micros(moment), HOUR) * (HOUR // SECOND)
    )


def elapsed_units(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta = SECOND
) -> Column:
    """Return the time from ``start`` to ``end`` in whole units, rounded toward negative infinity."""
    return _micros_to_whole_units(F.unix_micros(end) - F.unix_micros(start), unit)


def exceeds_duration(
    start: ColumnOrName, end: ColumnOrName, duration: timedelta
) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > duration // MICROSECOND


def _micros_to_whole_units(micros: Column, unit: timedelta) -> Column:
    micros_per_unit = F.lit(unit // MICROSECOND)
    return F.call_function(
        "div", micros - F.pmod(micros, micros_per_unit), micros_per_unit
    )
