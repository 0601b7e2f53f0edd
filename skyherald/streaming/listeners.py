"""Streaming jobs that consume notifications and toggle requests and produce pushes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyherald.jobs import delivery, toggles
from skyherald.operators import notifications
from skyherald.sources.store import Store, Transaction
from skyherald.streaming.runner import transactional_writer

FETCH_REQUESTS = "fetch_requests"


def listen_for_alerts(messages: DataFrame, store: Store) -> DataStreamWriter:
    """Push undelivered alerts for each user subscription referenced on the alert channel."""
    return transactional_writer(
        messages, store, "listen_for_alerts", delivery.serve_alert_messages
    )


def listen_for_toggles(messages: DataFrame, store: Store) -> DataStreamWriter:
    """Retract or replay alerts for each mute or unmute on the toggle channel."""
    return transactional_writer(
        messages, store, "listen_for_toggles", toggles.serve_toggle_messages
    )


def apply_and_push_toggles(requests: DataFrame, store: Store) -> DataStreamWriter:
    """Apply toggle requests and, in the same transaction, push for each one that changes a preference."""
    return transactional_writer(
        requests, store, "apply_and_push_toggles", toggles.apply_and_push
    )


def coalesce_notifications(messages: DataFrame, store: Store) -> DataStreamWriter:
    """Aggregate alert messages into fetch requests for a consumer that fetches alerts itself.

    Each micro-batch appends partial counts, which `read_coalesced_requests` sums per window. This keeps
    the stream stateless, and a message is counted in its own window no matter how late it arrives.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        decoded = notifications.decode_alert_messages(batch_df)
        tx.append(FETCH_REQUESTS, notifications.build_fetch_requests(decoded))

    return transactional_writer(
        messages, store, "coalesce_notifications", process_batch
    )


def read_coalesced_requests(store: Store) -> DataFrame:
    """Return one fetch request per window and user subscription."""
    return notifications.combine_requests(store.read(FETCH_REQUESTS))
