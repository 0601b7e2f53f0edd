"""Monotonic clock shared by a store's merges and fetches.

A fetch sends changes strictly after its cursor. A merge that commits after a fetch must therefore
have a later timestamp, or its alerts would fall behind the cursor and never be delivered.
"""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from skyherald.functions.times import EPOCH, to_micros
from skyherald.sources.store import Step, Transaction

_WRITER = "clock"


def wall_time() -> datetime:
    return datetime.now(UTC)


def next_timestamp(
    tx: Transaction, wall_clock: Callable[[], datetime] = wall_time
) -> datetime:
    """Return the wall-clock time, advanced past the last recorded timestamp if needed. Retries get a new one."""
    return resolve_timestamp(
        tx,
        max(
            wall_clock(),
            EPOCH + timedelta(microseconds=(tx.last_step(_WRITER) or 0) + 1),
        ),
    )


def resolve_timestamp(tx: Transaction, timestamp: datetime | None) -> datetime:
    """Return `timestamp`, defaulting to `next_timestamp`, and advance the clock to at least that time."""
    if timestamp is None:
        return next_timestamp(tx)
    tx.mark_done(
        Step(
            _WRITER,
            max(
                to_micros(timestamp.astimezone(UTC) - EPOCH), tx.last_step(_WRITER) or 0
            ),
        )
    )
    return timestamp
