"""Vectorized hold computation over arrays of readings, with no per-reading Python loop.

A reading is *unheld* if no earlier hold covers it. After an unheld off reading, the next reading is
unheld. After an unheld on reading, the next unheld one is the first at or after its expiry. Unheld
readings therefore form a linked list, which is traversed by pointer doubling.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_HOLD = -(2**63) + 1


def compute_hold_expiries(
    times: np.ndarray,
    is_on: np.ndarray,
    duration: int,
    starts: np.ndarray,
    initial_expiries: np.ndarray,
) -> np.ndarray:
    """Return the hold expiry after each reading, given each run's start index and initial expiry."""
    n = len(times)
    ends = np.append(starts[1:], len(times))
    jumps = _next_unheld_positions(times, is_on, duration)
    heads = _find_first_at_or_after(times, starts, initial_expiries)
    jumps = np.append(np.where(jumps < np.repeat(ends, ends - starts), jumps, n), n)
    is_unheld = np.zeros(n + 1, bool)
    is_unheld[heads[heads < ends]] = True
    while (jumps[is_unheld] < n).any():
        is_unheld[jumps[is_unheld]] = True
        jumps = jumps[jumps]
    expiries = np.where(
        is_unheld[:-1],
        np.where(is_on, times + duration, NO_HOLD),
        np.repeat(initial_expiries, ends - starts),
    )
    is_unheld[starts] = True
    return expiries[np.maximum.accumulate(np.arange(n) * is_unheld[:-1])]


def build_carryover_table(
    times: np.ndarray, is_on: np.ndarray, duration: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending inclusive upper bounds on a run's inherited expiry, and the outgoing expiry for each."""
    jumps = _next_unheld_positions(times, is_on, duration)
    tails = np.where(jumps < len(times), jumps, np.arange(len(times)))
    while (tails != (next_tails := tails[tails])).any():
        tails = next_tails
    heads = np.flatnonzero(
        np.append(True, times[1:] > np.maximum.accumulate(times)[:-1])
    )
    outgoing_expiries = np.where(is_on, times + duration, NO_HOLD)[tails[heads]]
    is_range_end = np.append(outgoing_expiries[1:] != outgoing_expiries[:-1], True)
    return times[heads[is_range_end]], outgoing_expiries[is_range_end]


def _next_unheld_positions(
    times: np.ndarray, is_on: np.ndarray, duration: int
) -> np.ndarray:
    positions = np.arange(1, len(times) + 1)
    positions[is_on] = _find_first_at_or_after(
        times, positions[is_on], times[is_on] + duration
    )
    return positions


def _find_first_at_or_after(
    times: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """From each start, find the first index whose time is at or after its threshold, or `len(times)` if none is.

    `times` need not be sorted: the search uses block maxima to skip blocks of increasing, then decreasing size.
    """
    maxima = [np.append(times, np.iinfo(np.int64).max)]
    positions = starts.copy()
    while len(maxima[-1]) > 1:
        maxima.append(np.maximum.reduceat(maxima[-1], np.arange(0, len(maxima[-1]), 2)))
    for level, blocks in enumerate(maxima):
        positions += (
            (positions & -positions == 1 << level)
            & (blocks[positions >> level] < thresholds)
        ) * (1 << level)
    for level, blocks in reversed(list(enumerate(maxima))):
        positions += (
            (positions % (1 << level) == 0) & (blocks[positions >> level] < thresholds)
        ) * (1 << level)
    return positions
