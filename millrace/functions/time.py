"""Epoch-based timestamp arithmetic that is independent of the session time zone."""

# Loader defaults, in seconds: window duration, commit interval and commit timeout.
WINDOW_SECONDS = 5
COMMIT_SECONDS = 10
COMMIT_TIMEOUT_SECONDS = 100

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def seconds_to_micros(seconds: float) -> str:
    """Convert seconds to a BIGINT literal in microseconds."""
    return f"{round(seconds * 1_000_000)}L"


def floor_time(timestamp: str, seconds: float) -> str:
    """Round a timestamp down to the start of its epoch-aligned window. Window starts are inclusive."""
    if seconds <= 0:
        raise ValueError(f"A window must be longer than 0 seconds, not {seconds}.")
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {seconds_to_micros(seconds)}))"


def add_seconds(timestamp: str, seconds: float) -> str:
    """Add elapsed seconds to a timestamp."""
    return f"timestamp_micros(unix_micros({timestamp}) + {seconds_to_micros(seconds)})"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(unix_seconds({floor_time(timestamp, DAY)}) DIV {DAY} AS INT))"


def utc_hour_label(timestamp: str) -> str:
    """Format a timestamp's UTC hour as a path-safe string, such as 2024-03-01T07."""
    return f"concat({utc_date(timestamp)}, 'T', lpad(pmod(unix_seconds({timestamp}), {DAY}) DIV {HOUR}, 2, '0'))"
