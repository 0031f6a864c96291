"""Time expressions that don't depend on the session's time zone."""

from __future__ import annotations

from threadmill.functions.text import sql_literal

_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# ISO 8601 date and time with optional fractional seconds, followed by Z or a UTC offset.
_ZONED_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    seconds = f"unix_seconds({timestamp})"
    return f"date_from_unix_date(CAST(({seconds} - pmod({seconds}, 86400)) DIV 86400 AS INT))"


def parse_zoned_timestamp(text: str) -> str:
    """Return SQL that parses a zoned ISO 8601 timestamp with microsecond precision. Any other text gives null."""
    return f"if({text} RLIKE r'{_ZONED_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP_LTZ), NULL)"


def to_json_micros(value: str) -> str:
    """Return SQL that serializes a value to JSON, with timestamps in UTC at microsecond precision."""
    return f"to_json({value}, map('timeZone', 'UTC', 'timestampFormat', {sql_literal(_MICROSECOND_FORMAT)}))"
