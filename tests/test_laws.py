"""Test cross-job invariants on the edge-case tables."""

import pytest

from skyherald.functions.literals import timestamp_literal
from skyherald.jobs import delivery, ingest, names, upkeep
from skyherald.operators.fanout import fan_out
from skyherald.operators.merge import CHANGE_COLUMNS
from skyherald.plans.common import (
    FEEDS_END_AT,
    SNAPSHOT_AT,
    load_audience,
    open_seeded_store,
    load_targets,
)
from skyherald.plans.ingest import latest_observations
from skyherald.sources.tables import TableFolder
from tests.support import assert_matches_spec, at, collect_sorted_tuples


@pytest.fixture
def copy(spark, awkward_dir):
    return open_seeded_store(TableFolder(spark, awkward_dir), out_dir=None)


@pytest.fixture
def reports(spark, awkward_dir):
    return TableFolder(spark, awkward_dir).read(names.STAGING)


def test_merge_burst_is_idempotent(copy, reports, awkward_dir):
    copy.run(lambda tx: ingest.merge_burst(tx, reports, FEEDS_END_AT))
    copy.run(
        lambda tx: ingest.merge_burst(
            tx, reports.union(reports).repartition(5), at(hours=3)
        )
    )
    assert_matches_spec(copy.read(names.ALERTS), "merge_staged_alerts", awkward_dir)


def test_incremental_merge_change_log_matches_backfill(copy, reports, awkward_dir):
    for (batch_ts,) in collect_sorted_tuples(reports.select("batch_ts").distinct()):
        batch = reports.filter(f"batch_ts = {timestamp_literal(batch_ts)}")
        copy.run(lambda tx, df=batch, now=batch_ts: ingest.merge_burst(tx, df, now))
    changes = copy.read(names.ALERT_CHANGES).select(*CHANGE_COLUMNS)
    assert_matches_spec(changes, "replay_alert_changes", awkward_dir)


def test_second_fetch_returns_only_alerts_updated_after_first(copy):
    for now in (SNAPSHOT_AT, at(1)):
        copy.run(
            lambda tx, push_ts=now: delivery.push_pending(
                tx, load_audience(tx, SNAPSHOT_AT), push_ts
            )
        )
    oldest_by_push_ts = dict(
        reversed(
            collect_sorted_tuples(
                copy.read(names.OUTBOX), "push_ts", "oldest_updated_at"
            )
        )
    )
    assert oldest_by_push_ts[SNAPSHOT_AT] <= SNAPSHOT_AT < oldest_by_push_ts[at(1)]


def test_archiving_preserves_alerts_and_fan_out(copy, awkward_dir):
    before = collect_sorted_tuples(copy.read(names.ALERTS))
    copy.run(
        lambda tx: upkeep.archive_unwatched(
            tx, load_targets(tx, SNAPSHOT_AT), SNAPSHOT_AT
        )
    )

    live = copy.read(names.ALERTS)
    archived = copy.read(names.ALERT_ARCHIVE)
    assert (
        not archived.isEmpty() and collect_sorted_tuples(live.union(archived)) == before
    )
    assert_matches_spec(
        fan_out(live, load_audience(copy, SNAPSHOT_AT)), "fan_out_alerts", awkward_dir
    )
