"""Column expressions for plates, service codes, file names and text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from omnibus.functions.clock import date_serial
from omnibus.functions.labels import decode_direction


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_plate(c) -> Column:
    """Plate trimmed and upper-cased (hyphens kept)."""
    return F.upper(F.trim(_col(c)))


def plain_plate(c) -> Column:
    """Plate trimmed, upper-cased and without hyphens."""
    return F.regexp_replace(clean_plate(c), "-", "")


def hyphenated_plate(c) -> Column:
    """Plain plate with one hyphen before its last two characters."""
    return F.regexp_replace(plain_plate(c), "(..)$", "-$1")


def is_commercial(c) -> Column:
    """False for non-commercial codes: those containing lower-case 'nc'."""
    return ~_col(c).contains("nc")


def unit_code(c) -> Column:
    """Operator code: leading 'U' and digits, else the first two characters."""
    t = F.trim(_col(c))
    lead = F.regexp_extract(t, r"^(U\d+)", 1)
    return F.when(lead != "", lead).otherwise(F.substring(t, 1, 2))


def period_number(c, width: int | None = None) -> Column:
    """Integer value of a period label (or of its first ``width`` characters)."""
    t = F.trim(_col(c))
    if width is not None:
        t = F.trim(F.substring(t, 1, width))
    return F.when(t.rlike(r"^\d+$"), t.try_cast("int"))


def unit_from_file(c) -> Column:
    """'U' and digits from a plan or timetable file name ('U3_...', 'parametros_U3_...')."""
    v = F.regexp_extract(_col(c), r"(?:^|[_/])(U\d+)_", 1)
    return F.when(v != "", v)


def date_from_file(c, layout: str) -> Column:
    """Date encoded at the end of a file name: layout 'ddMMyyyy' or 'dd_MM_yyyy'."""
    patterns = {"ddMMyyyy": r"(\d{8})\.[A-Za-z]+$", "dd_MM_yyyy": r"(\d{2}_\d{2}_\d{4})\.[A-Za-z]+$"}
    if layout not in patterns:
        raise ValueError(f"unknown date layout {layout!r}")
    return F.try_to_date(F.regexp_extract(_col(c), patterns[layout], 1), layout)


def plan_key(plan_date, service, direction, period) -> Column:
    """Planned-side key 'serial-service-I|R-period'; null when any part is null."""
    return F.concat(
        date_serial(plan_date).cast("string"), F.lit("-"), _col(service), F.lit("-"),
        decode_direction(direction, "short"), F.lit("-"), _col(period),
    )


def observed_key(service, direction, period, trip_date) -> Column:
    """Observed-side key 'service-I|R-period-serial'; null when any part is null."""
    return F.concat(
        _col(service), F.lit("-"), decode_direction(direction, "short"), F.lit("-"),
        _col(period), F.lit("-"), date_serial(trip_date).cast("string"),
    )
