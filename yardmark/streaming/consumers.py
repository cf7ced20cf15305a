"""Registry of consumers by name, including the four core consumers that every deployment runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.feeds.messages import outcome_counts
from yardmark.schemas import Table
from yardmark.session import checkpoint, run_concurrently
from yardmark.sources.store import StagedChange, TableStore
from yardmark.streaming import injury_alerts, live_games, logs, upserts
from yardmark.streaming.runner import Consumer

BATCH_OUTCOMES = Table(
    "message_outcomes",
    {
        "topic": "string",
        "outcome": "string",
        "message_count": "bigint",
        "last_received_at": "timestamp_ntz",
    },
)


def with_outcome_logging(consumer: Consumer) -> Consumer:
    """Wrap a consumer to log each batch's message outcome counts in the same commit as its output."""

    def process_batch(store: TableStore, envelopes: DataFrame) -> list[StagedChange]:
        envelopes = checkpoint(envelopes)
        outcomes = outcome_counts(envelopes)
        changes, outcomes_change = run_concurrently(
            store.spark,
            [
                lambda: consumer.handle(store, envelopes),
                lambda: store.stage(BATCH_OUTCOMES, outcomes),
            ],
        )
        return [*changes, outcomes_change]

    return replace(
        consumer, tables=(*consumer.tables, BATCH_OUTCOMES), handle=process_batch
    )


def read_outcomes(store: TableStore) -> DataFrame:
    """Return message counts by topic and outcome across all committed batches."""
    return (
        store.read(BATCH_OUTCOMES.name)
        .groupBy("topic", "outcome")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )


CORE_CONSUMERS = tuple(
    with_outcome_logging(consumer)
    for consumer in (
        logs.STAT_MESSAGES_CONSUMER,
        upserts.INJURIES_CONSUMER,
        logs.GAME_EVENTS_CONSUMER,
        logs.TRANSACTIONS_CONSUMER,
    )
)

CONSUMERS = {
    consumer.name: consumer
    for consumer in (
        *CORE_CONSUMERS,
        upserts.PROJECTIONS_CONSUMER,
        upserts.WEEKLY_STATS_CONSUMER,
        logs.DEAD_LETTERS_CONSUMER,
        logs.DEDUPLICATION_CONSUMER,
        logs.TRAFFIC_CONSUMER,
        live_games.SCOREBOARD_CONSUMER,
        live_games.LIVE_POINTS_CONSUMER,
        live_games.SESSIONS_CONSUMER,
        injury_alerts.STATUS_CHANGES_CONSUMER,
        injury_alerts.FOLLOW_UPS_CONSUMER,
    )
}
