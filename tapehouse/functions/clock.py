"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Inclusive bounds of the supported timestamp range (years 1 to 9999), in epoch milliseconds.
FIRST_MILLIS = -62_135_596_800_000
LAST_MILLIS = 253_402_300_799_999

_ISO_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?\z"
)


def parse_iso_datetime(value: str | datetime) -> datetime:
    """Convert an ISO 8601 string or datetime to a UTC datetime, treating naive values as UTC."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY})))"


def utc_midnight(date: str) -> str:
    return f"timestamp_seconds(bigint(unix_date({date})) * {DAY})"


def utc_month(timestamp: str) -> str:
    """Format the UTC month as ``yyyy-MM``."""
    return f"substring(string({utc_date(timestamp)}), 1, 7)"


def date_key(date: str) -> str:
    """Convert a date to a ``yyyymmdd`` integer key."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def bucket_start(timestamp: str, seconds: int | str) -> str:
    """Return the start of the epoch-aligned bucket containing ``timestamp``."""
    return (
        f"timestamp_seconds(floor(unix_seconds({timestamp}) / {seconds}) * {seconds})"
    )


def bucket_end(timestamp: str, seconds: int | str) -> str:
    """Return the exclusive end of the epoch-aligned bucket containing ``timestamp``."""
    return plus_seconds(bucket_start(timestamp, seconds), seconds)


def plus_seconds(timestamp: str, seconds: int | str) -> str:
    return (
        f"timestamp_micros(unix_micros({timestamp}) + bigint(({seconds}) * 1000000L))"
    )


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def millis_between(start: str, end: str) -> str:
    return f"({micros_between(start, end)} / 1e3)"


def seconds_between(start: str, end: str) -> str:
    return f"({micros_between(start, end)} / 1e6)"


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, truncating any fraction; null if out of range."""
    in_range = f"{millis} >= {FIRST_MILLIS} AND {millis} <= {LAST_MILLIS}"
    return f"IF({in_range}, timestamp_millis(try_cast({millis} AS bigint)), NULL)"


def parse_utc(text: str) -> str:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` or ``yyyy-MM-dd`` (midnight) as a UTC timestamp; null if invalid."""
    return f"IF({text} RLIKE r'{_ISO_TIME_PATTERN}', try_cast(rpad({text}, 20, 'T00:00:00Z') AS timestamp_ltz), NULL)"
