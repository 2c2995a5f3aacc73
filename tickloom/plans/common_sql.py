"""DuckDB SQL expression builders shared by several query groups."""

from __future__ import annotations

_NUMBER_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_json_as(text: str, json_type: str) -> str:
    """Return SQL that parses text as JSON of the given type (e.g. ``OBJECT``), or NULL if it is not."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = '{json_type}' THEN try_cast({text} AS JSON) END"


def json_string(document: str, field: str) -> str:
    """Return SQL that extracts a JSON field, or NULL if the field is not a string."""
    return f"CASE WHEN json_type({document}, '$.{field}') = 'VARCHAR' THEN {document} ->> '$.{field}' END"


def parse_finite_number(text: str) -> str:
    """Return SQL that parses decimal text as a finite double, or NULL if invalid."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({number}) THEN {number} END"


def parse_iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO-8601 timestamp, truncated to microseconds and defaulting to UTC."""
    truncated = rf"regexp_replace({text}, '(\.\d{{6}})\d+', '\1')"
    return f"""CASE WHEN regexp_full_match({text}, '{_LOCAL_TIME_PATTERN}{_ZONE_PATTERN}') THEN try_cast({truncated} AS TIMESTAMPTZ)
        WHEN regexp_full_match({text}, '{_LOCAL_TIME_PATTERN}') THEN try_cast({truncated} || 'Z' AS TIMESTAMPTZ) END"""


def round_half_even(number: str) -> str:
    """Return SQL that rounds a double's decimal string representation half-even to 4 places."""
    scaled = f"(({number})::VARCHAR::DECIMAL(38, 18) * 10000)"
    rounded = f"IF({scaled} - floor({scaled}) = 0.5, floor({scaled}) + abs(floor({scaled}) % 2), round({scaled}))"
    return f"({rounded}::DOUBLE / 10000)"


def seconds(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def days_before(timestamp: str, days: int) -> str:
    """Return SQL that subtracts ``days`` fixed 24-hour periods from a timestamp."""
    return f"make_timestamptz(epoch_us({timestamp}) - {days} * 86400000000)"


def error_metrics_sql(forecast: str = "forecast") -> str:
    """Return SQL for the ``mae`` and ``mape`` aggregates."""
    mae = f"avg(abs(target - {forecast}))"
    return f"{mae} AS mae, 100 * {mae} / nullif(avg(abs(target)), 0) AS mape"
