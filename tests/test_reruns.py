"""Test that plans are idempotent and stream results are independent of micro-batch boundaries and restarts."""

import threading
from functools import partial

import pytest

from skyherald.jobs import names
from skyherald.plans import streams
from skyherald.plans.common import open_store
from skyherald.plans.registry import PLANS
from skyherald.streaming import runner
from tests.support import assert_matches_spec, assert_same_rows, collect_dicts


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        (
            "bootstrap_alert_service",
            ["routes", names.FLIGHTS, names.SUBSCRIPTIONS, names.TARGETS],
        ),
        ("provision_subscriptions", [names.SUBSCRIPTIONS]),
        (
            "enroll_subscribers",
            [names.USERS, names.USER_SUBSCRIPTIONS, names.PREFERENCES],
        ),
        ("expire_subscription_targets", [names.TARGETS]),
        (
            "merge_staged_alerts",
            [names.ALERTS, names.ALERT_CHANGES, names.ALERT_MESSAGES],
        ),
        ("notification_messages", [names.ALERT_MESSAGES]),
        ("fetch_pending_pushes", [names.OUTBOX, names.USER_SUBSCRIPTIONS]),
        (
            "apply_preference_updates",
            [names.PREFERENCES, names.quarantine_table("requests")],
        ),
        ("stream_toggle_pushes", [names.OUTBOX, names.PREFERENCES]),
    ],
)
def test_plan_is_idempotent(spark, awkward_dir, with_siblings, name, tables):
    def check(name, tables):
        store = open_store(spark, out_dir=None)
        PLANS[name](spark, awkward_dir, out_dir=store.root)
        first_run_rows = {table: collect_dicts(store.read(table)) for table in tables}
        PLANS[name](spark, awkward_dir, out_dir=store.root)
        for table, rows in first_run_rows.items():
            assert rows
            assert_same_rows(collect_dicts(store.read(table)), rows)

    with_siblings(check)


@pytest.mark.parametrize(
    "name",
    [
        "serve_alert_notifications",
        "stream_condition_rates",
        "stream_hold_alerts",
        "stream_mutes_after_alerts",
        "stream_open_alert_counts",
        "stream_overdue_alerts",
        "stream_readings_to_alerts",
        "stream_silent_feeds",
        "stream_stage_observations",
    ],
)
def test_replay_matches_spec_after_rebatching_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, with_siblings, name
):
    thread_state = threading.local()
    original_drain = runner.drain

    def drain_with_injected_failure(writer):
        original_drain(writer)
        if thread_state.is_doomed:
            raise InterruptedError

    def check(name):
        run = partial(
            PLANS[name], spark, awkward_dir, deliveries=4, out_dir=str(tmp_path / name)
        )
        thread_state.is_doomed = True
        with pytest.raises(InterruptedError):
            run()
        thread_state.is_doomed = False
        assert_matches_spec(run(), name, awkward_dir)

    for module in (runner, streams):
        monkeypatch.setattr(module, "drain", drain_with_injected_failure)
    with_siblings(check)
