"""Date and time text: strict validation, UTC reading and calendar parts.

Date text in the feeds is never parsed upstream, so it may lack a space or a
colon, use ``_`` or ``T``, name 31 April or lie in year 2301.  A value is
*valid* only when it has exactly the form ``yyyy-MM-dd HH:mm:ss`` and names a
real time; it is then read as UTC, whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_to_utc(ts: Column) -> Column:
    """Reinterpret a timestamp parsed in the session zone as the same wall clock in UTC."""
    return F.from_utc_timestamp(ts, F.current_timezone())


def valid_timestamp(c) -> Column:
    """The instant named by exact ``yyyy-MM-dd HH:mm:ss`` UTC text, else null."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
    return F.when(c.rlike(TIMESTAMP_PATTERN), session_to_utc(parsed))


def is_valid_timestamp(c) -> Column:
    c = _col(c)
    return c.rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)).isNotNull()


def valid_date(c) -> Column:
    """The calendar date named by exact ``yyyy-MM-dd`` text, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, DATE_FORMAT))


def valid_month(c) -> Column:
    """``yyyy-MM`` of a valid timestamp text, else null (no time-zone arithmetic needed)."""
    c = _col(c)
    return F.when(is_valid_timestamp(c), F.substring(c, 1, 7))


def valid_day(c) -> Column:
    """The UTC calendar day of a valid timestamp text, else null."""
    c = _col(c)
    return F.when(is_valid_timestamp(c), F.to_date(F.substring(c, 1, 10)))


def utc_wall_clock(ts) -> Column:
    """A timestamp shifted so that formatting it in the session zone shows its UTC wall clock."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_date_parts(ts) -> dict[str, Column]:
    """Zero-padded year, month and day text of an instant's UTC date."""
    shifted = utc_wall_clock(ts)
    return {
        "year_partition": F.date_format(shifted, "yyyy"),
        "month_partition": F.date_format(shifted, "MM"),
        "day_partition": F.date_format(shifted, "dd"),
    }


def timestamp_literal(value) -> Column:
    """A timestamp literal for a run time given as a ``datetime`` (naive means UTC) or UTC text."""
    import datetime as _dt

    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace(" ", "T"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))
