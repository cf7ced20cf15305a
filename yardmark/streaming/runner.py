"""Run streaming consumers with exactly-once results across stops, crashes and replayed batches.

A consumer keeps its state in its tables. Each micro-batch updates them in a single commit that also
records the batch ID, so a batch that Spark redelivers is skipped. Because table state never expires,
late messages are always processed and no event-time watermark is needed.
"""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardmark.feeds.messages import decode_envelopes
from yardmark.functions.documents import allow_repeated_keys
from yardmark.schemas import Table
from yardmark.session import run_concurrently, settings
from yardmark.sources.keyed_writes import filter_new_rows
from yardmark.sources.store import StagedChange, TableStore
from yardmark.sources.topics import FileTransport, ResponseInbox, StreamSource

# On a local filesystem, Spark's default checkpoint file manager spawns several shell commands per rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# Guards the temporary session settings that streaming queries copy at startup.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Consumer:
    """Transforms micro-batches from ``topics`` (all topics if None) into changes to its ``tables``.

    ``handle`` receives messages with decoded envelopes unless ``raw`` is set. Decoding is recomputed on
    every read of a batch, so the handler should checkpoint any DataFrame it reuses. Set ``drops_copies``
    if the handler deduplicates within a batch itself; it then receives those duplicates, which avoids
    shuffling the payloads.
    """

    name: str
    topics: tuple[str, ...] | None
    tables: tuple[Table, ...]
    handle: Callable[[TableStore, DataFrame], Sequence[StagedChange]]
    raw: bool = False
    drops_copies: bool = False


def seen_messages(consumer: Consumer) -> Table:
    """Return the table definition for the message IDs that a consumer has processed.

    A redelivered message keeps its arrival time, so only that day's partition is scanned.
    """
    return Table(
        f"{consumer.name}_seen",
        {"message_id": "bigint", "received_at": "timestamp_ntz"},
        natural_key=("message_id", "received_at"),
        partition_by=("arrival_day",),
        derived={"arrival_day": "date(received_at)"},
    )


def apply_batch(
    consumer: Consumer,
    store: TableStore,
    messages: DataFrame,
    batch_id: int,
    once_per_id: bool = True,
) -> None:
    """Apply a micro-batch unless it is already committed. With ``once_per_id``, skip previously processed messages."""
    last_batch_id = store.progress(consumer.name)
    if last_batch_id is not None and batch_id <= last_batch_id:
        return
    tasks = []
    if once_per_id:
        messages = messages if consumer.drops_copies else messages.distinct()
        messages = filter_new_rows(store, seen_messages(consumer), messages)
        tasks.append(partial(store.stage, seen_messages(consumer), messages))
    tasks.append(
        partial(
            consumer.handle,
            store,
            messages if consumer.raw else decode_envelopes(messages),
        )
    )
    *seen_changes, handler_changes = run_concurrently(store.spark, tasks)
    store.commit(*seen_changes, *handler_changes, progress={consumer.name: batch_id})


class ConsumerGroup:
    """Context manager that starts a group of consumers on entry and stops them on exit.

    With a trigger ``interval`` such as "30 seconds" they keep polling; otherwise they terminate after
    processing all available messages. Checkpoints are kept in the store, alongside the consumers' tables.
    """

    def __init__(
        self,
        consumers: Sequence[Consumer],
        source: StreamSource,
        store: TableStore,
        interval: str | None = None,
    ):
        self._consumers = consumers
        self._source = source
        self._store = store
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> ConsumerGroup:
        # Micro-batches belong to a cloned session, but the store's session also plans them in joins with its tables.
        allow_repeated_keys(self._store.spark)
        seen_tables = (
            map(seen_messages, self._consumers) if self._source.redelivers else ()
        )
        self._store.create(
            *seen_tables,
            *(table for consumer in self._consumers for table in consumer.tables),
        )
        try:
            with _QUERY_START_LOCK, settings(
                self._store.spark,
                _LOCAL_CHECKPOINT_SETTINGS if self._store.is_local else {},
            ):
                for consumer in self._consumers:
                    self.queries.append(self._start(consumer))
        except BaseException:
            self.stop()
            raise
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.stop()

    def wait(self, stop_event: threading.Event | None = None) -> None:
        """Block until all queries terminate or ``stop_event`` is set. Query failures propagate to the caller."""
        active_queries = list(self.queries)
        while active_queries and not (stop_event and stop_event.is_set()):
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]

    def stop(self, grace_seconds: float = 60) -> None:
        """Stop each query gracefully between micro-batches.

        A batch still running after the grace period is interrupted and reprocessed on restart.
        """
        deadline = time.monotonic() + grace_seconds
        while active_queries := [query for query in self.queries if query.isActive]:
            for query in active_queries:
                if not query.status["isTriggerActive"] or time.monotonic() > deadline:
                    query.stop()
            time.sleep(0.05)

    def _start(self, consumer: Consumer) -> StreamingQuery:
        return (
            self._source.subscribe(self._store.spark, consumer.topics)
            .writeStream.foreachBatch(
                partial(
                    apply_batch,
                    consumer,
                    self._store,
                    once_per_id=self._source.redelivers,
                )
            )
            .option(
                "checkpointLocation", f"{self._store.root}/_streams/{consumer.name}"
            )
            .trigger(**self._trigger)
            .start()
        )


def drain(
    consumers: Sequence[Consumer], source: StreamSource, store: TableStore
) -> None:
    """Resume the consumers from their checkpoints, process all available messages and stop."""
    with ConsumerGroup(consumers, source, store) as group:
        group.wait()


def replay(
    archive_df: DataFrame,
    consumers: Sequence[Consumer],
    transport: FileTransport | ResponseInbox,
    store: TableStore,
    arrival: str = "received_at",
    min_batches: int = 3,
    max_rows_per_batch: int = 100_000_000,
) -> None:
    """Backfill from an archive in ``arrival`` order, in evenly sized batches of up to about ``max_rows_per_batch`` rows.

    Each batch is published and drained before the next, since the file source does not guarantee file order.
    """
    if all(consumer.topics for consumer in consumers):
        archive_df = archive_df.filter(
            F.col("topic").isin(
                [topic for consumer in consumers for topic in consumer.topics]
            )
        )
    num_batches = max(min_batches, math.ceil(archive_df.count() / max_rows_per_batch))
    percentiles = [(index + 1) / num_batches for index in range(num_batches)]
    quantiles = (
        archive_df.agg(
            F.percentile_approx(arrival, percentiles, 100 * num_batches).cast(
                "array<string>"
            )
        ).first()[0]
        or []
    )
    upper_bounds = F.lit(quantiles[:-1]).cast("array<timestamp_ntz>")
    for _ in transport.publish_in_parts(
        archive_df,
        F.size(F.filter(upper_bounds, lambda bound: bound < F.col(arrival))),
        num_batches,
    ):
        drain(consumers, transport, store)
