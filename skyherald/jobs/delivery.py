"""Deliver alerts independently of a merge: on a schedule, after an outage, or on notification."""

from datetime import datetime

from pyspark.sql import DataFrame

from skyherald.functions.times import shifted
from skyherald.jobs import clock, names
from skyherald.jobs.ingest import read_audience
from skyherald.operators import notifications, pushes
from skyherald.operators.fanout import CURSOR_EXPR, Audience
from skyherald.operators.merge import current_versions
from skyherald.sources.store import Transaction

# Matches user subscriptions that were affected by a change and have received no push since.
NEEDS_FETCH = f"alerts_triggered_at > {CURSOR_EXPR}"

FETCH_LOG = "fetches"


def push_pending(
    tx: Transaction,
    audience: Audience,
    now: datetime | None = None,
    predicate: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Push pending alerts to all subscribers, or to those matching the SQL `predicate`.

    If `page_size` is set, pushes are paginated and written to the paged outbox, so a backlog does not
    have to fit in one row. `now` defaults to the store's clock. Returns the pushes, for use within `tx`.
    """
    audience = audience.around_filter(predicate) if predicate else audience
    return _push(
        tx,
        pushes.build_fetches_at(audience.listeners(), clock.resolve_timestamp(tx, now)),
        audience,
        page_size=page_size,
    )


def fetch_one(
    tx: Transaction, user_subscription_id: int, now: datetime | None = None
) -> str:
    """Push to one subscriber and return the JSON array, or `[]` if nothing is pending or the id is unknown."""
    written_pushes = push_pending(
        tx, read_audience(tx).around_follower(user_subscription_id), now
    )
    return next(
        (row.alerts_json for row in written_pushes.select("alerts_json").collect()),
        "[]",
    )


def recover_missed(
    tx: Transaction, audience: Audience, now: datetime | None = None
) -> None:
    """Push pending alerts to user subscriptions that missed a notification."""
    push_pending(tx, audience, now, NEEDS_FETCH)


def serve_alert_messages(tx: Transaction, messages: DataFrame) -> None:
    """Run one fetch per notified user subscription at the end of each flush interval."""
    decoded = notifications.decode_alert_messages(messages)
    fetch_requests = notifications.build_fetch_requests(decoded).selectExpr(
        f"{shifted('window_start', notifications.FLUSH_INTERVAL)} AS push_ts",
        "user_subscription_id",
    )
    tx.append(
        names.quarantine_table("messages"),
        notifications.get_malformed_messages(decoded),
    )
    logged_requests = tx.append(FETCH_LOG, fetch_requests).result()
    audience = read_audience(tx).around_requests(logged_requests)
    fetches = pushes.build_request_fetches(logged_requests, audience.listeners())
    _push(tx, fetches, audience, up_to_fetch=True)


def _push(
    tx: Transaction,
    fetches: DataFrame,
    audience: Audience,
    *,
    up_to_fetch: bool = False,
    page_size: int | None = None,
) -> DataFrame:
    """Append pushes to the outbox, then advance the cursors based on the written rows."""
    versions = current_versions(audience.past_oldest_cursor(tx.read(names.ALERTS)))
    if page_size is None:
        outbox_table = names.OUTBOX
        pending_pushes = pushes.build_fetch_pushes(
            fetches, versions, audience, up_to_fetch=up_to_fetch
        )
    else:
        outbox_table = names.OUTBOX_PAGES
        pending_pushes = pushes.build_paged_pushes(
            fetches, versions, audience, page_size
        )
    written_pushes = tx.append(outbox_table, pending_pushes).result()
    tx.upsert(
        names.USER_SUBSCRIPTIONS,
        pushes.advance_cursors(audience.user_subscriptions, written_pushes),
        ["id"],
    )
    return written_pushes
