"""Time expressions. All operate on UTC instants, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
# Spark casts the common format directly. The general pattern also accepts a decimal comma and missing
# separators, seconds or time zone.
_COMMON_ISO_PATTERN = (
    rf"^\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?{_ISO_ZONE_PATTERN}\z"
)
_GENERAL_ISO_PATTERN = rf"^(\d\d\d\d)-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?{_ISO_ZONE_PATTERN}?\z"


def epoch_micros(dt: datetime | date) -> int:
    """Convert a date or datetime to epoch microseconds. Dates and naive datetimes are treated as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=UTC)
    return (dt - _EPOCH) // timedelta(microseconds=1)


def to_utc_date(dt: datetime) -> date:
    """Return the UTC date of a Python datetime."""
    return (_EPOCH + timedelta(microseconds=epoch_micros(dt))).date()


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for a watermark."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def timestamp_literal(micros: int) -> str:
    """Build a constant timestamp expression from epoch microseconds."""
    return f"timestamp_micros({micros}L)"


def parse_iso(text: str) -> str:
    """Parse an ISO-8601 calendar date and time, truncated to microseconds. Defaults to UTC; null if invalid."""
    with_separators = (
        f"regexp_replace({text}, r'{_GENERAL_ISO_PATTERN}', '$1-$2-$3T$4:$5:$6.$7$8')"
    )
    zero_filled = rf"regexp_replace({with_separators}, r'(?<=[:.])(?!\d)', '00')"
    with_zone = rf"regexp_replace({zero_filled}, r'\.\d+\z', '$0Z')"
    return f"""CASE
        WHEN {text} RLIKE r'{_COMMON_ISO_PATTERN}' THEN try_cast({text} AS timestamp)
        WHEN {text} RLIKE r'{_GENERAL_ISO_PATTERN}' THEN try_cast({with_zone} AS timestamp)
    END"""


def parse_epoch_seconds(text: str) -> str:
    """Parse fractional epoch seconds, floored to milliseconds. Decimal arithmetic avoids floating-point error."""
    return f"timestamp_millis(CAST(floor(try_cast({text} AS decimal(30, 18)) * 1000) AS bigint))"


def floor_div(dividend: str, divisor: int | str) -> str:
    """Divide and round toward negative infinity, so pre-epoch timestamps are bucketed like later ones."""
    return f"(({dividend}) - pmod({dividend}, {divisor})) div ({divisor})"


def floor_time(timestamp: str, window_micros: int | str) -> str:
    """Floor ``timestamp`` to the start of its epoch-aligned window of length ``window_micros``."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {window_micros}))"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds from ``start`` to ``end``."""
    return f"({micros_between(start, end)} / 1e6)"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"date_from_unix_date(CAST({floor_div(f'unix_micros({timestamp})', MICROS_PER_DAY)} AS int))"


def utc_hour(timestamp: str) -> str:
    """Extract the UTC hour (0 to 23) from a timestamp."""
    return f"CAST(pmod(unix_micros({timestamp}), {MICROS_PER_DAY}) div {MICROS_PER_HOUR} AS int)"


def utc_minute(timestamp: str) -> str:
    """Extract the UTC minute (0 to 59) from a timestamp."""
    return f"CAST(pmod(unix_micros({timestamp}), {MICROS_PER_HOUR}) div {MICROS_PER_MINUTE} AS int)"
