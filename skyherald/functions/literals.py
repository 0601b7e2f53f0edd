"""Format Python values as Spark SQL literals."""

from collections.abc import Iterable
from datetime import UTC, datetime


def text(value: str) -> str:
    """Return `value` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(column: str, values: Iterable[str]) -> str:
    """Build a predicate that checks whether a string column exactly matches one of `values`."""
    return f"{column} IN ({', '.join(map(text, values))})"


def timestamp_literal(timestamp: datetime) -> str:
    """Return a timestamp literal that is independent of the session time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone, so it names no instant")
    return f"TIMESTAMP '{timestamp.astimezone(UTC).isoformat(' ', 'microseconds')}'"
