"""Consumers that log typed messages, dead letters, deduplicated messages and hourly traffic metrics."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.feeds import messages as feed
from yardmark.feeds.injuries import dead_letter_messages
from yardmark.schemas import PLAYERS, Table
from yardmark.session import run_concurrently
from yardmark.sources.keyed_writes import filter_new_rows, stage_aggregate_merge
from yardmark.sources.store import StagedChange, TableStore
from yardmark.streaming.runner import Consumer
from yardmark.vocabulary import GAME_EVENTS_TOPIC, STATS_TOPIC, TRANSACTIONS_TOPIC

# A message is late if the delay between sent_at and received_at exceeds this threshold.
LATE_THRESHOLD_SECONDS = 300

STAT_SUMMARIES = Table(
    "stat_message_summaries",
    {
        "message_id": "bigint",
        "source": "string",
        "type": "string",
        "route": "string",
        "record_count": "int",
        "first_player_id": "string",
        "season": "int",
        "week": "int",
    },
)

GAME_EVENTS = Table(
    "game_events",
    {
        "message_id": "bigint",
        "event_type": "string",
        "game_id": "string",
        "event_time": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "has_data": "boolean",
        "data": "string",
    },
)

TRANSACTIONS = Table(
    "league_transactions",
    {
        "message_id": "bigint",
        "source": "string",
        "type": "string",
        "sent_at": "timestamp_ntz",
        "data_size": "int",
        "data": "string",
    },
)

DEAD_LETTERS = Table(
    "dead_letters",
    {
        "message_id": "bigint",
        "topic": "string",
        "received_at": "timestamp_ntz",
        "reason": "string",
        "payload": "string",
    },
)

CLEAN_MESSAGES = Table(
    "clean_messages",
    {
        "message_id": "bigint",
        "topic": "string",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
)

# Duplicate payloads share a send timestamp, so a batch scans only the date partitions of its own payloads.
PAYLOAD_DIGESTS = Table(
    "payload_digests",
    {"topic": "string", "digest": "binary", "stated_day": "date"},
    natural_key=("topic", "digest", "stated_day"),
    partition_by=("stated_day",),
)

TOPIC_TRAFFIC = Table(
    "topic_traffic",
    {
        "topic": "string",
        "source": "string",
        "window_start": "timestamp_ntz",
        "message_count": "bigint",
        "late_count": "bigint",
        "max_delay_seconds": "double",
    },
    natural_key=("topic", "source", "window_start"),
    partition_by=("week",),
    derived={"week": "trunc(date(window_start), 'WEEK')"},
)


def _build_log_consumer(
    name: str, topic: str, table: Table, transform: Callable[[DataFrame], DataFrame]
) -> Consumer:
    def append_batch(store: TableStore, envelopes: DataFrame) -> list[StagedChange]:
        return [store.stage(table, transform(envelopes))]

    return Consumer(name, (topic,), (table,), append_batch)


def _append_dead_letters(store: TableStore, envelopes: DataFrame) -> list[StagedChange]:
    return [
        store.stage(
            DEAD_LETTERS, dead_letter_messages(envelopes, store.read(PLAYERS.name))
        )
    ]


def _deduplicate_messages(store: TableStore, messages: DataFrame) -> list[StagedChange]:
    new_messages = filter_new_rows(
        store, PAYLOAD_DIGESTS, feed.deduplicate_by_payload(messages)
    )
    return run_concurrently(
        store.spark,
        (
            partial(store.stage, table, new_messages)
            for table in (CLEAN_MESSAGES, PAYLOAD_DIGESTS)
        ),
    )


def _update_traffic(store: TableStore, envelopes: DataFrame) -> list[StagedChange]:
    timestamped = envelopes.filter("sent_at IS NOT NULL")
    message_metrics = timestamped.selectExpr(
        "topic",
        "source",
        "timestampadd(HOUR, hour(sent_at), CAST(date(sent_at) AS TIMESTAMP_NTZ)) AS window_start",
        "1 AS message_count",
        "timestampdiff(MICROSECOND, sent_at, received_at) / 1e6 AS max_delay_seconds",
    ).withColumn(
        "late_count", (F.col("max_delay_seconds") > LATE_THRESHOLD_SECONDS).cast("int")
    )
    return [
        stage_aggregate_merge(store, TOPIC_TRAFFIC, message_metrics, _aggregate_traffic)
    ]


def _aggregate_traffic(hours: DataFrame) -> DataFrame:
    return hours.groupBy(*TOPIC_TRAFFIC.natural_key).agg(
        F.sum("message_count").alias("message_count"),
        F.sum("late_count").alias("late_count"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


STAT_MESSAGES_CONSUMER = _build_log_consumer(
    "stat_messages", STATS_TOPIC, STAT_SUMMARIES, feed.summarize_stat_messages
)
GAME_EVENTS_CONSUMER = _build_log_consumer(
    "game_events", GAME_EVENTS_TOPIC, GAME_EVENTS, feed.game_event_log
)
TRANSACTIONS_CONSUMER = _build_log_consumer(
    "league_transactions", TRANSACTIONS_TOPIC, TRANSACTIONS, feed.transaction_log
)
DEAD_LETTERS_CONSUMER = Consumer(
    "dead_letters", None, (DEAD_LETTERS,), _append_dead_letters
)
DEDUPLICATION_CONSUMER = Consumer(
    "first_copies",
    None,
    (CLEAN_MESSAGES, PAYLOAD_DIGESTS),
    _deduplicate_messages,
    raw=True,
)
TRAFFIC_CONSUMER = Consumer("topic_traffic", None, (TOPIC_TRAFFIC,), _update_traffic)
