"""Column expressions for dates, clock times and durations.

Every function here takes and returns a ``Column``; they are all built-in
Spark expressions, so they stay inside whole-stage code generation.
Times of day are carried as integer seconds since midnight (``*_sod``);
wall-clock instants as ``timestamp_ntz`` plus, where arithmetic is needed,
a long of wall-clock epoch seconds (never shifted by a session time zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Clock times: H:MM or H:MM:SS, hour 0-23, minutes and seconds 00-59.
_CLOCK = r"^([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?$"
# The end-of-day marker accepted where ranges end at midnight.
_END_OF_DAY = r"^24:00(:00)?$"
# Durations: any number of hours, then minutes and seconds below 60.
_DURATION = r"^\d+:[0-5]?\d:[0-5]?\d$"
# Dates written day first, with '-' or '/' between the parts.
_DMY_DASH = r"^\d{1,2}-\d{1,2}-\d{4}$"
_DMY_SLASH = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hms_seconds(parts: Column) -> Column:
    """Seconds of an array of hour, minute and optional second texts."""
    sec = F.coalesce(F.try_element_at(parts, F.lit(3)).cast("long"), F.lit(0))
    return parts[0].cast("long") * 3600 + parts[1].cast("long") * 60 + sec


def clock_to_sod(c, end_of_day: bool = False) -> Column:
    """'HH:MM' or 'HH:MM:SS' text (00:00 to 23:59:59) to seconds since midnight.

    Anything else is null. With ``end_of_day`` the '24:00:00' marker is
    accepted as 86400, for ranges that end at midnight.
    """
    t = F.trim(_col(c))
    ok = t.rlike(_CLOCK + "|" + _END_OF_DAY) if end_of_day else t.rlike(_CLOCK)
    return F.when(ok, _hms_seconds(F.split(t, ":"))).cast("int")


def sod_to_hm(c) -> Column:
    """Seconds since midnight to zero-padded 'HH:mm'."""
    s = _col(c)
    return F.when(s.isNotNull(), F.format_string("%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60)))


def sod_to_hms(c) -> Column:
    """Seconds since midnight to zero-padded 'HH:mm:ss'."""
    s = _col(c)
    return F.when(s.isNotNull(), F.format_string(
        "%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60
    ))


def duration_to_seconds(c) -> Column:
    """'h:mm:ss' text to whole seconds; hours may pass 23. Malformed gives null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DURATION), _hms_seconds(F.split(t, ":")))


def parse_day_month_year(c) -> Column:
    """Dates written d-M-yyyy, else d/M/yyyy; invalid calendar dates are null."""
    t = F.trim(_col(c))
    return F.coalesce(
        F.when(t.rlike(_DMY_DASH), F.try_to_date(t, "d-M-yyyy")),
        F.when(t.rlike(_DMY_SLASH), F.try_to_date(t, "d/M/yyyy")),
    )


def floor_to(c, step: int) -> Column:
    """Floor seconds to a multiple of ``step`` (60, 600, 1800, ...)."""
    s = _col(c)
    return (s - F.pmod(s, F.lit(step))).cast("int")


def date_serial(c) -> Column:
    """Spreadsheet day serial of a date: days since 1899-12-30."""
    return F.datediff(_col(c), F.lit("1899-12-30").cast("date")).cast("int")


def day_fraction(c) -> Column:
    """Seconds since midnight as a fraction of a day."""
    return _col(c) / F.lit(float(SECONDS_PER_DAY))


def date_at(date_col, sod_col) -> Column:
    """Wall-clock timestamp of a date plus seconds; null when either is null."""
    return F.when(
        _col(date_col).isNotNull() & _col(sod_col).isNotNull(),
        _col(date_col).cast("timestamp_ntz")
        + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _col(sod_col).cast("long")),
    )


def epoch_to_ntz(c) -> Column:
    """Wall-clock epoch seconds (long) to ``timestamp_ntz``, time-zone free."""
    s = _col(c)
    return date_at(F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int")),
                   F.pmod(s, F.lit(SECONDS_PER_DAY)))


def ntz_to_epoch(c) -> Column:
    """``timestamp_ntz`` to wall-clock epoch seconds (long), time-zone free."""
    t = _col(c)
    return (
        F.unix_date(F.to_date(t)).cast("long") * SECONDS_PER_DAY
        + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    )
