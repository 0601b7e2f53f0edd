"""Long-running ingest and delivery service driven by processing time."""

import logging
import time
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyherald.functions.times import to_micros
from skyherald.jobs import ingest, names, setup
from skyherald.jobs.clock import next_timestamp, wall_time
from skyherald.sources.store import Store, Transaction
from skyherald.streaming.listeners import apply_and_push_toggles
from skyherald.streaming.runner import get_inbox, transactional_writer

log = logging.getLogger(__name__)

MERGE_INTERVAL = timedelta(milliseconds=500)


class IngestService:
    """Merges new reports from the store's inbox every `interval` and sends the resulting pushes.

    Each micro-batch is merged as one burst, timestamped by `clock`; a report's own batch_ts is ignored.
    Toggle requests are applied between merges. Any process may write to the `reports` and `requests`
    inboxes. As a context manager, the service starts on entry and stops on exit, draining first unless
    an exception was raised.
    """

    def __init__(
        self,
        store: Store,
        *,
        targets_as_of: datetime | None = None,
        interval: timedelta = MERGE_INTERVAL,
        clock: Callable[[], datetime] = wall_time,
    ):
        self.reports = get_inbox(store, names.STAGING)
        self.requests = get_inbox(store, names.REQUESTS)
        self._store = store
        self._targets_as_of = targets_as_of
        self._interval = interval
        self._clock = clock
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        self.start()
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self.stop(drain=exc_type is None)

    @property
    def is_running(self) -> bool:
        return bool(self._queries) and all(query.isActive for query in self._queries)

    def start(self) -> None:
        """Rebuild the subscription targets and start the queries, resuming from any existing checkpoints."""
        as_of = self._targets_as_of or self._clock()
        self._store.run(lambda tx: setup.rebuild_targets(tx, as_of))
        trigger_interval = f"{to_micros(self._interval)} microseconds"
        writers = [
            transactional_writer(
                self.reports.stream(), self._store, "live_ingest", self._merge
            ),
            apply_and_push_toggles(self.requests.stream(), self._store),
        ]
        self._queries = [
            writer.trigger(processingTime=trigger_interval).start()
            for writer in writers
        ]

    def end_burst(self) -> None:
        """Block until all data delivered so far has been merged and pushed."""
        for query in self._queries:
            query.processAllAvailable()

    def stop(self, *, drain: bool = True) -> None:
        """Stop the queries. Without `drain`, unprocessed data stays in the inboxes until the next start."""
        try:
            if drain:
                self.end_burst()
        finally:
            for query in self._queries:
                query.stop()

    def merges(self) -> DataFrame:
        """Return insert, flip, push and sent-alert counts for each merge that changed an alert."""
        changes_by_merge = self._store.read(names.ALERT_CHANGES).groupBy(
            F.expr("batch_ts AS merged_at")
        )
        pushes_by_merge = (
            self._store.read(names.OUTBOX)
            .filter("kind = 'batch'")
            .groupBy(F.expr("push_ts AS merged_at"))
        )
        change_counts = changes_by_merge.agg(
            F.expr("count_if(change_type = 'insert') AS inserts"),
            F.expr("count_if(change_type = 'flip') AS flips"),
        )
        push_counts = pushes_by_merge.agg(
            F.expr("count(*) AS pushes"), F.expr("sum(alert_count) AS alerts_sent")
        )
        return change_counts.join(push_counts, "merged_at", "left").fillna(0)

    def _merge(self, tx: Transaction, reports: DataFrame) -> None:
        start_time = time.monotonic()
        batch_ts = next_timestamp(tx, self._clock)
        ingest.publish_and_push(
            tx, ingest.merge_burst(tx, reports, batch_ts), ingest.read_audience(tx)
        )
        log.info(
            "merged and pushed the burst of %s in %.2f s",
            batch_ts,
            time.monotonic() - start_time,
        )
