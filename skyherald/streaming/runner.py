"""Run streaming jobs with exactly-once semantics and replay recorded feeds through them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyherald.session import run_concurrently
from skyherald.sources.inbox import Inbox, with_end_marker
from skyherald.sources.store import Step, Store, Transaction

# Number of deliveries a replay splits each feed into. Does not affect results.
DEFAULT_DELIVERIES = 2


def transactional_writer(
    stream: DataFrame,
    store: Store,
    name: str,
    job: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that runs `job` on each micro-batch in a single `store` transaction.

    Spark retries a micro-batch if the query stopped before checkpointing it. The store commits the
    batch ID atomically with the batch's writes, so an already committed batch is skipped.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        store.run(lambda tx: job(tx, rows), Step(name, batch_id))

    return checkpointed_writer(stream, store, name).foreachBatch(process_batch)


def checkpointed_writer(stream: DataFrame, store: Store, name: str) -> DataStreamWriter:
    """Return a writer that checkpoints under the store root, keeping the checkpoint with the data."""
    return stream.writeStream.option(
        "checkpointLocation", f"{store.root}/_progress/{name}"
    )


def drain(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_inbox(store: Store, feed: str) -> Inbox:
    return Inbox(store.spark, f"{store.root}/inbox/{feed}", feed)


def read_channel_stream(store: Store, log_name: str) -> DataFrame:
    """Read one of the store's message logs as a stream of notifications."""
    return Inbox(store.spark, store.folder_of(log_name), "notifications").stream()


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams so that one micro-batch holds the new rows of each. See `select_stream_rows`."""
    tagged = (
        stream.selectExpr(f"struct(*) AS {name}") for name, stream in streams.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)


def select_stream_rows(rows: DataFrame, name: str) -> DataFrame:
    """Select the rows of the stream `name` from the output of `union_streams`."""
    return rows.filter(f"{name} IS NOT NULL").select(f"{name}.*")


@dataclass(frozen=True)
class Recording:
    """The recorded `rows` of a feed, with arrival order given by the bigint expression `position`.

    Rows with the same position are delivered together unless `batched` is set. In that case each split
    falls within a position, simulating an interrupted live feed, and an end marker follows the last row.
    With `in_seq_order`, no row is delivered after one with a higher seq, regardless of position.
    """

    inbox: Inbox
    rows: DataFrame
    position: str
    batched: bool = False
    in_seq_order: bool = False

    def stream(self) -> DataFrame:
        return self.inbox.stream()

    def cuts(self, deliveries: int) -> list[int]:
        """Return the split points that divide the recording into roughly equal position ranges."""
        min_pos, max_pos = self.rows.selectExpr(
            f"min({self.position})", f"max({self.position})"
        ).first()
        if min_pos is None or deliveries < 2:
            return []
        splits = [
            min_pos + (max_pos - min_pos) * i // deliveries
            for i in range(1, deliveries)
        ]
        return self._highest(self.position, splits) if self.batched else splits

    def pack(self, splits: Sequence[int]) -> list[str]:
        """Stage one delivery ending at each split point, plus one for the remaining rows."""
        if self.batched:
            return self.inbox.pack(
                "replay",
                with_end_marker(self.rows),
                f"{self.position} + (seq & 1)",
                splits,
            )
        if self.in_seq_order and splits:
            return self.inbox.pack(
                "replay", self.rows, "seq", self._highest("seq", splits)
            )
        return self.inbox.pack("replay", self.rows, self.position, splits)

    def _highest(self, value: str, splits: Sequence[int]) -> list[int]:
        """Return the maximum `value` among the rows at or before each split point."""
        max_exprs = (
            f"nvl(max({value}) FILTER (WHERE {self.position} <= {split}), {-(2**63)})"
            for split in splits
        )
        return list(self.rows.selectExpr(*max_exprs).first())


class Replay:
    """Replays recordings into their inboxes as a series of deliveries.

    With `in_step`, all recordings use the first one's split points; otherwise each is split independently.
    An inbox supports only one replay: recreating it resumes with the pending deliveries.
    """

    def __init__(
        self,
        recordings: Sequence[Recording],
        deliveries: int = DEFAULT_DELIVERIES,
        *,
        in_step: bool = True,
    ):
        shared_splits = recordings[0].cuts(deliveries) if in_step else None

        def stage_deliveries(recording: Recording) -> list[Callable[[], bool]]:
            staged = recording.pack(
                shared_splits if in_step else recording.cuts(deliveries)
            )
            return [partial(recording.inbox.release, delivery) for delivery in staged]

        spark = recordings[0].rows.sparkSession
        release_fns = run_concurrently(
            spark, *(partial(stage_deliveries, recording) for recording in recordings)
        )
        self._deliveries = zip_longest(*release_fns, fillvalue=lambda: False)

    def deliver_next(self) -> bool:
        """Release each recording's next delivery. Return False if none were pending."""
        for release_fns in self._deliveries:
            if sum(release() for release in release_fns):
                return True
        return False

    def deliver_rest(self) -> None:
        while self.deliver_next():
            pass

    def play(self, writer: DataStreamWriter) -> None:
        """Run `writer` on each delivery in turn, restarting the query between deliveries.

        The query always runs at least once, since a previous run may have left a delivery unprocessed.
        """
        self.deliver_next()
        drain(writer)
        while self.deliver_next():
            drain(writer)
