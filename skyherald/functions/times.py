"""Timestamp arithmetic in integer microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def shifted(column: str, offset: timedelta) -> str:
    """Add `offset` to a timestamp column."""
    return f"timestamp_micros(unix_micros({column}) + {to_micros(offset)})"


def window_start(column: str, duration: timedelta) -> str:
    """Return the inclusive start of the epoch-aligned tumbling window containing a timestamp."""
    epoch_micros = f"unix_micros({column})"
    return f"timestamp_micros({epoch_micros} - pmod({epoch_micros}, {to_micros(duration)}))"


def window_end(column: str, duration: timedelta) -> str:
    """Return the exclusive end of the epoch-aligned tumbling window containing a timestamp."""
    return shifted(window_start(column, duration), duration)


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1000000D)"
