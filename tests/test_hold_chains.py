"""Test vectorized hold expiries against a row-by-row reference implementation."""

import numpy as np
import pytest

from skyherald.operators.hold_chains import (
    NO_HOLD,
    compute_hold_expiries,
    build_carryover_table,
)

HOLD_DURATION = 5


def reference_hold_expiries(timestamps, is_on, expiry):
    for timestamp, is_firing in zip(timestamps, is_on, strict=True):
        if timestamp >= expiry:
            expiry = timestamp + HOLD_DURATION if is_firing else NO_HOLD
        yield expiry


@pytest.mark.parametrize("disorder", [1, 4, 30])
def test_expiries_and_carryover_match_reference(disorder):
    rng = np.random.default_rng(disorder)
    for count in range(1, 70):
        timestamps = np.arange(count) // 2 - rng.integers(disorder, size=count)
        is_on = rng.random(count) < rng.random()
        group_starts = np.union1d(rng.integers(count, size=3), [0])
        initial_expiries = rng.choice([NO_HOLD, *range(-5, 40, 4)], len(group_starts))
        groups = zip(
            np.split(timestamps, group_starts[1:]),
            np.split(is_on, group_starts[1:]),
            initial_expiries,
            strict=True,
        )
        expected = [
            expiry for group in groups for expiry in reference_hold_expiries(*group)
        ]
        assert (
            compute_hold_expiries(
                timestamps, is_on, HOLD_DURATION, group_starts, initial_expiries
            ).tolist()
            == expected
        )

        upper_bounds, outgoing_expiries = build_carryover_table(
            timestamps, is_on, HOLD_DURATION
        )
        for incoming_expiry in range(-31, timestamps.max() + 1):
            assert (
                outgoing_expiries[np.searchsorted(upper_bounds, incoming_expiry)]
                == list(reference_hold_expiries(timestamps, is_on, incoming_expiry))[-1]
            )
