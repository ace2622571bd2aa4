"""Strict date and timestamp parsing, epoch conversion and date parts, all in UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.text import is_full_match

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_ISO_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)?"
_MICROS_PER_SECOND = 1_000_000

# Years 1 to 9999, the range every client can represent, in epoch microseconds.
_EPOCH_RANGE = (
    -62_135_596_800 * _MICROS_PER_SECOND,
    253_402_300_800 * _MICROS_PER_SECOND - 1,
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, not as local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, normalized with :func:`as_utc`."""
    return F.lit(as_utc(dt))


def parse_date(text: Column, *, padded: bool = True) -> Column:
    """Strictly parse a date like ``2025-06-05``. Also accept ``2025-6-5`` if not ``padded``."""
    pattern = _ISO_DATE_PATTERN if padded else rf"{_YEAR_PATTERN}-\d\d?-\d\d?"
    return F.when(is_full_match(text, pattern), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse an extended-format ISO 8601 timestamp, assuming UTC if it has no offset.

    A plain cast would also accept ``2025`` and ``11:30``, the latter as a time on the current date.
    """
    with_seconds = (
        rf"{_ISO_DATE_PATTERN}(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?{_ISO_ZONE_PATTERN})?"
    )
    without_seconds = rf"{_ISO_DATE_PATTERN}[T ]\d\d:\d\d{_ISO_ZONE_PATTERN}"
    normalized = F.when(is_full_match(text, with_seconds), text).when(
        is_full_match(text, without_seconds), F.overlay(text, F.lit(":00"), 17, 0)
    )
    return normalized.try_cast("timestamp")


def parse_named_month_time(text: Column) -> Column:
    """Strictly parse a timestamp like ``05-Jun-2025 14:30`` (English month, case-insensitive)."""
    well_formed = is_full_match(text, rf"\d\d-[A-Za-z]{{3}}-{_YEAR_PATTERN} \d\d:\d\d")
    return F.when(well_formed, F.try_to_timestamp(text, F.lit("dd-MMM-yyyy HH:mm")))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null if outside years 1 to 9999."""
    return F.when(micros.between(*_EPOCH_RANGE), F.timestamp_micros(micros))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp, rounded to the nearest microsecond."""
    return from_epoch_micros(
        (seconds.try_cast("decimal(18,6)") * _MICROS_PER_SECOND).cast("bigint")
    )


def to_epoch_seconds(ts: Column) -> Column:
    """Convert a timestamp to epoch seconds, as a decimal with scale 6."""
    return (F.unix_micros(ts).cast("decimal(20,0)") / _MICROS_PER_SECOND).cast(
        "decimal(20,6)"
    )


def floor_time(ts: Column, seconds: int = 1) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of length ``seconds``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * _MICROS_PER_SECOND))
    )


def year_month(ts: Column) -> Column:
    """Return the year and month as a yyyyMM integer, such as 202506."""
    return F.year(ts) * 100 + F.month(ts)
