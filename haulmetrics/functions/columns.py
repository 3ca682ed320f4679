"""Column helpers shared by the reports: day bounds, epoch dates, rounding and safe division."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def day_bounds(day: dt.date, zone: str = "UTC") -> tuple[int, int]:
    """Epoch seconds of midnight starting ``day`` and the next day, in ``zone``.

    Computed once on the driver, so the filter reaches the Parquet scan as two literals.
    """
    tz = ZoneInfo(zone)
    lo = dt.datetime.combine(day, dt.time(0), tzinfo=tz)
    hi = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), tzinfo=tz)
    return int(lo.timestamp()), int(hi.timestamp())


def in_day(col: Column, lo: int, hi: int) -> Column:
    """``lo <= col < hi``; a null time is never in the day."""
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def epoch_to_date(col: Column | str, zone: str = "UTC") -> Column:
    """Calendar day in ``zone`` of an epoch-seconds column, independent of the session time zone.

    In UTC this is plain integer arithmetic; elsewhere the UTC wall-clock time is converted to
    the zone's wall-clock time with both zones named explicitly.
    """
    col = F.col(col) if isinstance(col, str) else col
    if zone == "UTC":
        return F.date_from_unix_date(F.floor(col / SECONDS_PER_DAY).cast("int"))
    utc_wall = ntz_from_micros(col.cast("long") * 1_000_000)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall))


def time_of_day(hour: Column | str, minute: Column | str) -> Column:
    """Seconds since midnight of an hour and minute; 24:00 is 86400, the end of the day."""
    hour = F.col(hour) if isinstance(hour, str) else hour
    minute = F.col(minute) if isinstance(minute, str) else minute
    return (hour * 3600 + minute * 60).cast("int")


def time_of_day_text(seconds: Column | str) -> Column:
    """``HH:MM:SS`` display text of seconds since midnight."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.format_string("%02d:%02d:%02d", (seconds / 3600).cast("int"),
                           ((seconds % 3600) / 60).cast("int"), (seconds % 60).cast("int"))


def round2(col: Column) -> Column:
    """Two decimals, ties to even, on the double value: ``rint(x * 100) / 100``."""
    return F.rint(col.cast("double") * 100) / 100


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` as double, 0 where the whole is 0 or null."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def percentage(part: Column, whole: Column) -> Column:
    """``100 * part / whole``, 0 where the whole is 0 (a division that would be NaN or infinite)."""
    return ratio(part * 100, whole)


def mean_of(total: Column, count: Column) -> Column:
    """A mean from an exact decimal sum and a count: cast to double, divide, 0 when empty."""
    return ratio(total.cast("double"), count)


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_terms_or_zero(*terms: Column) -> Column:
    """Sum of the terms, or 0 when any term is null."""
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return F.coalesce(total, F.lit(0))


MICROS_PER_DAY = 86_400_000_000


def ntz_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, read as UTC wall-clock time.

    Built from the date, hour, minute and second fields, which zone-less timestamps carry as
    they are, so no session time zone (or its daylight-saving gaps) enters the arithmetic.
    """
    col = F.col(col) if isinstance(col, str) else col
    seconds = F.extract(F.lit("SECOND"), col)
    return (F.unix_date(F.to_date(col)).cast("long") * MICROS_PER_DAY
            + F.hour(col).cast("long") * 3_600_000_000 + F.minute(col).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def ntz_from_micros(micros: Column) -> Column:
    """The zone-less timestamp ``micros`` after 1970-01-01 00:00 (inverse of :func:`ntz_micros`)."""
    day = F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))
    of_day = micros - F.floor(micros / MICROS_PER_DAY).cast("long") * MICROS_PER_DAY
    secs = (of_day % 60_000_000).cast("decimal(16,6)") / 1_000_000
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                (of_day / 3_600_000_000).cast("int"), ((of_day / 60_000_000) % 60).cast("int"), secs)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole microseconds for zone-less timestamps (negative when end comes first)."""
    return ntz_micros(end) - ntz_micros(start)


def ntz_as_instant(col: Column | str) -> Column:
    """A zone-less timestamp read as a UTC instant, whatever the session time zone.

    Streaming watermarks and windows need instants; going through epoch microseconds keeps the
    conversion free of the session zone and its daylight-saving gaps.
    """
    return F.timestamp_micros(ntz_micros(col))


def instant_as_ntz(col: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as a zone-less timestamp."""
    col = F.col(col) if isinstance(col, str) else col
    return ntz_from_micros(F.unix_micros(col))
