"""Time expressions: local wall time, hour labels, weekday names.

The café keeps local time UTC-5 all year. Stored instants (TIMESTAMP) are turned
into local wall time (TIMESTAMP_NTZ) with the session's own time zone as the
source, so results do not depend on how the session clock is set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from daybook.functions.labels import CLOSE_HOUR, OPEN_HOUR

LOCAL_OFFSET = "-05:00"


_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Universal", "Zulu"}
LOCAL_SHIFT = "INTERVAL 5 HOURS"


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in _UTC_NAMES


def local_wall_time(instant: Column | str) -> Column:
    """Local (UTC-5) wall-clock time of a stored instant, as TIMESTAMP_NTZ.

    With the session clock on UTC (the setting of ``daybook.session``) this is
    plain interval arithmetic, which stays inside generated code; any other
    session zone goes through ``convert_timezone``.
    """
    col = F.col(instant) if isinstance(instant, str) else instant
    if _session_is_utc():
        return (col - F.expr(LOCAL_SHIFT)).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit(LOCAL_OFFSET),
                              col.cast("timestamp_ntz"))


def local_instant(wall_time: Column | str) -> Column:
    """The instant (TIMESTAMP) of a local UTC-5 wall-clock time."""
    col = F.col(wall_time) if isinstance(wall_time, str) else wall_time
    if _session_is_utc():
        return (col + F.expr(LOCAL_SHIFT)).cast("timestamp")
    return F.convert_timezone(F.lit(LOCAL_OFFSET), F.current_timezone(), col).cast("timestamp")


def time_of_day(ts: Column | str) -> Column:
    """'HH:MM:SS' of a wall-clock timestamp."""
    return F.date_format(ts, "HH:mm:ss")


def seconds_of_day(ts: Column | str) -> Column:
    """Whole seconds since local midnight of a wall-clock timestamp (INT).

    Minima and maxima over this integer keep aggregations hash-based; format
    the result with ``clock_text`` at the edge.
    """
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int")


def clock_text(seconds: Column | str) -> Column:
    """'HH:MM:SS' of a number of seconds since midnight (null stays null)."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    text = F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"),
                           ((s / 60).cast("int") % 60), s % 60)
    return F.when(s.isNotNull(), text)


def hour_label(hour: Column | str) -> Column:
    """12-hour clock label of an hour 0-23: 0 -> '12:00 AM', 13 -> '01:00 PM'."""
    h = F.col(hour) if isinstance(hour, str) else hour
    twelve = ((h + 11) % 12) + 1
    return F.concat(F.lpad(twelve.cast("string"), 2, "0"), F.lit(":00 "),
                    F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM")))


def weekday_number(day: Column | str) -> Column:
    """Day of week with 0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(day) - 1).cast("int")


def weekday_name(day: Column | str) -> Column:
    """English weekday name without padding ('Sunday'..'Saturday')."""
    return F.date_format(day, "EEEE")


def short_date(day: Column | str) -> Column:
    """'DD/MM' with two-digit day and month."""
    return F.date_format(day, "dd/MM")


def is_off_hours(hour: Column) -> Column:
    """True for hours outside the opening hours [06:00, 12:00)."""
    return (hour < OPEN_HOUR) | (hour >= CLOSE_HOUR)


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar month; invalid values raise."""
    if not isinstance(month, int) or not 1 <= month <= 12:
        raise ValueError(f"month must be 1..12, got {month!r}")
    if not isinstance(year, int) or not 1 <= year <= 9999:
        raise ValueError(f"year out of range: {year!r}")
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def check_report_period(year: int, month: int, min_year: int = 1,
                        max_year: int = 9999) -> None:
    """Validate a report month: 1 <= month <= 12 and min_year <= year <= max_year.

    Invalid values raise ``ValueError`` instead of producing an empty report.
    """
    if not isinstance(month, int) or not 1 <= month <= 12:
        raise ValueError(f"month must be 1..12, got {month!r}")
    if not isinstance(year, int) or not min_year <= year <= max_year:
        raise ValueError(f"year must be {min_year}..{max_year}, got {year!r}")


def previous_month(day: dt.date) -> tuple[int, int]:
    """(year, month) of the calendar month before the one holding ``day``."""
    return (day.year - 1, 12) if day.month == 1 else (day.year, day.month - 1)


def as_date(value) -> dt.date:
    """Accept a date or an ISO 'YYYY-MM-DD' string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
