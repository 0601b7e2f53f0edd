"""Flap suppression: once a key fires, it stays on for a fixed duration.

Holds are never extended, so the start of one depends on when the previous one expired. Window
functions cannot express this, so `hold_chains` computes it over sorted Arrow batches in constant memory.

A skewed key is split into runs, one per slice, which are scanned in parallel. The only state a run
inherits is one expiry time. A first pass builds a carryover table per run, mapping each possible
inherited expiry to an outgoing expiry. The actual inherited expiries are resolved from those tables.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import timedelta
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions.times import to_micros
from skyherald.operators.hold_chains import (
    NO_HOLD,
    compute_hold_expiries,
    build_carryover_table,
)
from skyherald.operators.sequences import SLICE, Sequences, slices_needed
from skyherald.schemas import ALERT_KEY
from skyherald.sources.tables import literal_table

DEFAULT_HOLD = timedelta(minutes=3)
EVENT_TIME_ORDER = ("at", "seq")
ARRIVAL_ORDER = ("seq",)
STATE_SCHEMA = (
    "target_id bigint, condition_id bigint, last_seq bigint, held_until timestamp"
)

# Limit on the total number of carryover table entries collected in one pass over the runs.
MAX_CARRYOVER_ENTRIES = 500_000

_RUN_KEY = [*ALERT_KEY, SLICE]


class _Run(NamedTuple):
    target_id: int
    condition_id: int
    slice: int


def apply_holds(
    reports: DataFrame,
    duration: timedelta = DEFAULT_HOLD,
    order_by: Sequence[str] = EVENT_TIME_ORDER,
    state: DataFrame | None = None,
) -> DataFrame:
    """Return deduplicated reports with the original flag as `raw_on`, the held flag as `is_on`, and `held_until`.

    A report received strictly before its key's hold expires is on. Any other report keeps its flag, and
    starts a hold if that flag is on. Pass `state` from `get_latest_hold_state` to resume after earlier reports.
    """
    if duration <= timedelta(0):
        raise ValueError("a hold must be longer than zero")
    df = reports.selectExpr(
        *ALERT_KEY, "seq", "unix_micros(received_at) AS at", "is_on"
    )
    slices = slices_needed(df, ALERT_KEY)
    if state is None:
        df = df.selectExpr("*", f"{NO_HOLD} AS expiry")
    else:
        df = (
            df.distinct()
            .join(state, ALERT_KEY, "left")
            .filter("nvl(seq > last_seq, true)")
            .selectExpr(
                *df.columns, f"nvl(unix_micros(held_until), {NO_HOLD}) AS expiry"
            )
        )

    sequences = Sequences.of(df, ALERT_KEY, order_by, slices, distinct=state is None)
    if sequences.is_sliced:
        df = _with_inherited_expiries(
            sequences.placed(), _resolve_inherited_expiries(sequences, duration), "left"
        )
    else:
        df = sequences.rows.selectExpr("*", f"0 AS {SLICE}")
    return _scan_expiries(df, order_by, duration).selectExpr(
        "seq",
        "condition_id",
        "target_id",
        "timestamp_micros(at) AS received_at",
        "is_on AS raw_on",
        f"expiry != {NO_HOLD} AS is_on",
        f"timestamp_micros(nullif(expiry, {NO_HOLD})) AS held_until",
    )


def get_latest_hold_state(held_reports: DataFrame) -> DataFrame:
    """Return each key's latest seq and the hold expiry after it, for holds applied in arrival order."""
    latest_aggs = [
        F.expr("max(seq) AS last_seq"),
        F.expr("max_by(held_until, seq) AS held_until"),
    ]
    return held_reports.groupBy(*ALERT_KEY).agg(*latest_aggs)


def _scan_expiries(
    df: DataFrame, order_by: Sequence[str], duration: timedelta
) -> DataFrame:
    """Replace each run's inherited `expiry` with the expiry in effect after each row."""
    duration_micros = to_micros(duration)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_expiry = NO_HOLD
        for batch in batches:
            starts_run, inherited_expiries, times, is_on = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("starts_run", "expiry", "at", "is_on")
            )
            starts = np.union1d(np.flatnonzero(starts_run), [0])
            initial_expiries = np.where(
                starts_run[starts], inherited_expiries[starts], last_expiry
            )
            expiries = compute_hold_expiries(
                times, is_on, duration_micros, starts, initial_expiries
            )
            last_expiry = expiries[-1]
            field_index = batch.schema.get_field_index("expiry")
            yield batch.set_column(
                field_index, batch.field(field_index), pa.array(expiries)
            )

    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(_RUN_KEY)} ORDER BY {', '.join(order_by)})"
    flagged = df.selectExpr("*", f"{row_number_expr} = 1 AS starts_run")
    return flagged.sortWithinPartitions(*_RUN_KEY, *order_by).mapInArrow(
        scan_partition, flagged.schema
    )


def _resolve_inherited_expiries(
    sequences: Sequences, duration: timedelta
) -> dict[_Run, int]:
    """Return the expiry inherited by each run of a split key. A slice has at most two such runs."""
    runs = (
        sequences.rows.groupBy(*_RUN_KEY)
        .agg(F.expr("max(at) AS newest"), F.expr("max(expiry) AS opening"))
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY target_id, condition_id) AS run_count"
        )
        .filter("run_count > 1")
        .collect()
    )
    runs_by_key = [
        list(group) for _, group in groupby(sorted(runs), key=lambda row: row[:2])
    ]
    unresolved = {
        _Run(*row[:3]): NO_HOLD for key_runs in runs_by_key for row in key_runs[:-1]
    }
    inherited_expiries, carryover_tables = {}, {}
    while unresolved:
        carryover_tables |= _collect_carryover_tables(sequences, unresolved, duration)
        unresolved = {}
        for key_runs in runs_by_key:
            expiry = key_runs[0].opening
            for row in key_runs:
                inherited_expiries[run := _Run(*row[:3])] = expiry
                if row is not key_runs[-1] and expiry <= row.newest:
                    limits, outgoing_expiries = carryover_tables[run]
                    if expiry > limits[-1]:
                        unresolved[run] = expiry
                        break
                    expiry = outgoing_expiries[bisect_left(limits, expiry)]
    return inherited_expiries


def _collect_carryover_tables(
    sequences: Sequences, min_expiries: dict[_Run, int], duration: timedelta
) -> dict[_Run, tuple]:
    """Collect each run's `build_carryover_table` result, starting at the minimum expiry it can inherit.

    Each table is truncated to an equal share of `MAX_CARRYOVER_ENTRIES`. If a run's actual inherited
    expiry lies past the end of its table, the caller collects the table again from that expiry.
    """
    duration_micros = to_micros(duration)
    entries_per_run = max(1, MAX_CARRYOVER_ENTRIES // len(min_expiries))
    sort_keys = [(column, "ascending") for column in sequences.order]

    def build_carryover_row(run: pa.Table) -> pa.Table:
        run = run.sort_by(sort_keys)
        table = build_carryover_table(
            run["at"].to_numpy(), run["is_on"].to_numpy(), duration_micros
        )
        offset = np.searchsorted(table[0], run["expiry"][0].as_py())
        limits, outgoing_expiries = (
            pa.array([values[offset : offset + entries_per_run]]) for values in table
        )
        return (
            run.select(_RUN_KEY)[:1]
            .append_column("limits", limits)
            .append_column("passed_on", outgoing_expiries)
        )

    schema = f"target_id bigint, condition_id bigint, {SLICE} int, limits array<bigint>, passed_on array<bigint>"
    tables = (
        _with_inherited_expiries(sequences.rows, min_expiries, "inner")
        .groupBy(*_RUN_KEY)
        .applyInArrow(build_carryover_row, schema)
    )
    return {_Run(*row[:3]): row[3:] for row in tables.collect()}


def _with_inherited_expiries(
    df: DataFrame, expiries: dict[_Run, int], how: str
) -> DataFrame:
    expiry_lookup = literal_table(
        df.sparkSession,
        [(*run, expiry) for run, expiry in expiries.items()],
        f"target_id bigint, condition_id bigint, {SLICE} int, inherited bigint",
    )
    joined = df.join(F.broadcast(expiry_lookup), _RUN_KEY, how)
    return joined.selectExpr(
        "* EXCEPT (expiry, inherited)", "nvl(inherited, expiry) AS expiry"
    )
