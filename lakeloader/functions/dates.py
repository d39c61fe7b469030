"""Date and time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, matched case-insensitively, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

_SHORT_DATE = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"
_ISO_TIME = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
             r"(Z|[+-]\d{2}(:?\d{2})?)?$")
_MICROS_PER_DAY = 86_400_000_000


def parse_short_date(c: Column, pivot: int = 69) -> Column:
    """Parse ``d-MMM-yy`` text (day of 1 or 2 digits, month in any case).

    Two-digit years at or above ``pivot`` fall in the 1900s, the rest in the
    2000s. Dates that do not exist (31-Feb) and malformed text give null.
    """
    day = F.regexp_extract(c, _SHORT_DATE, 1)
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
        F.lower(F.regexp_extract(c, _SHORT_DATE, 2)),
    )
    yy = F.regexp_extract(c, _SHORT_DATE, 3)
    year = F.when(yy.cast("int") >= pivot, yy.cast("int") + 1900).otherwise(yy.cast("int") + 2000)
    text = F.format_string("%04d-%02d-%02d", year, month.cast("int"), day.cast("int"))
    return F.when(c.rlike(_SHORT_DATE) & (month > 0), F.try_to_date(text, "yyyy-MM-dd"))


def parse_event_time(c: Column) -> Column:
    """ISO-8601 24-hour time with optional fraction and zone, to whole seconds.

    A missing zone means UTC. Anything else (junk, empty, 12-hour text,
    date only) gives null rather than an error.
    """
    with_zone = F.when(c.rlike(r"T.*(Z|[+-]\d{2}(:?\d{2})?)$"), c).otherwise(F.concat(c, F.lit("Z")))
    parsed = F.try_to_timestamp(with_zone)
    return F.when(c.rlike(_ISO_TIME), F.date_trunc("second", parsed))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def shift_date(c: Column, days: int) -> Column:
    """Add ``days`` calendar days (negative to go back)."""
    return F.date_add(c, days)


def hour_window(ts: Column) -> Column:
    """One-hour tumbling window aligned to whole UTC hours, [start, end)."""
    return F.window(ts, "1 hour")
