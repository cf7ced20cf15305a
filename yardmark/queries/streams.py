"""Queries that run the streaming consumers over the archived messages in the data directory.

The archive is replayed through topics in several batches. After each batch, the consumer is stopped
and restarted from its checkpoint. Results are read from the final state of its output tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yardmark.analytics.injuries import injuries_by_position_and_status
from yardmark.feeds.messages import is_kind
from yardmark.feeds.responses import encode_envelopes
from yardmark.queries.context import create_working_store
from yardmark.schemas import (
    GAMES,
    INJURIES,
    PLAYER_STATS,
    PLAYERS,
    PROJECTIONS,
    PROVIDER_RESPONSES,
    TEAMS,
    TOPIC_MESSAGES,
    Table,
)
from yardmark.session import checkpoint, new_scratch_path
from yardmark.sources.files import read_table
from yardmark.sources.store import TableStore
from yardmark.sources.topics import FileTransport, ResponseInbox
from yardmark.streaming import injury_alerts, live_games, logs, upserts
from yardmark.streaming.collector import (
    SKIPPED_RESPONSES,
    build_collection_report,
    build_collector,
)
from yardmark.streaming.consumers import CORE_CONSUMERS, read_outcomes
from yardmark.streaming.runner import Consumer, replay


def stream_stat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route and size of each valid message on the stats topic."""
    return _replay_messages(spark, data_dir, [logs.STAT_MESSAGES_CONSUMER]).read(
        logs.STAT_SUMMARIES.name
    )


def stream_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the live game topic into a typed event log."""
    return _replay_messages(spark, data_dir, [logs.GAME_EVENTS_CONSUMER]).read(
        logs.GAME_EVENTS.name
    )


def stream_league_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the league transactions topic into a typed log."""
    return _replay_messages(spark, data_dir, [logs.TRANSACTIONS_CONSUMER]).read(
        logs.TRANSACTIONS.name
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that no consumer can process, with their rejection reasons."""
    return _replay_messages(
        spark, data_dir, [logs.DEAD_LETTERS_CONSUMER], PLAYERS
    ).read(logs.DEAD_LETTERS.name)


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by topic and payload, keeping the first occurrence."""
    deduplicated_df = _replay_messages(
        spark, data_dir, [logs.DEDUPLICATION_CONSUMER]
    ).read(logs.CLEAN_MESSAGES.name)
    return deduplicated_df.selectExpr(
        "message_id", "topic", "received_at", "length(payload) AS payload_length"
    )


def stream_topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message counts and latency by topic, provider and hourly event-time window."""
    return _replay_messages(spark, data_dir, [logs.TRAFFIC_CONSUMER]).read(
        logs.TOPIC_TRAFFIC.name
    )


def stream_injury_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one report per known player and day from the injuries topic."""
    injuries = _replay_messages(
        spark, data_dir, [upserts.INJURIES_CONSUMER], PLAYERS
    ).read(INJURIES.name)
    return injuries.drop("injury_id", "return_date", "created_at", "updated_at")


def stream_projection_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each source's latest projections from the projection updates topic."""
    projections = _replay_messages(
        spark, data_dir, [upserts.PROJECTIONS_CONSUMER], PLAYERS
    ).read(PROJECTIONS.name)
    return projections.select(
        *PROJECTIONS.natural_key, "projected_points", "projected_value", "updated_at"
    )


def stream_weekly_stats_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scored stat rows per player and game from the league's weekly stat messages."""
    facts = _replay_messages(
        spark, data_dir, [upserts.WEEKLY_STATS_CONSUMER], PLAYERS, TEAMS, GAMES
    ).read(PLAYER_STATS.name)
    return facts.select(
        *PLAYER_STATS.natural_key,
        "season",
        "week",
        "value",
        "fantasy_points",
        "updated_at",
    )


def stream_collect_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream provider responses to their topics and the raw zone, and summarize them by type and day."""
    store = create_working_store(spark, data_dir)
    transport = _create_topics(spark)
    inbox = ResponseInbox(new_scratch_path(spark, "inbox"))
    replay(
        read_table(spark, data_dir, PROVIDER_RESPONSES),
        [build_collector(transport)],
        inbox,
        store,
        arrival="fetched_at",
    )
    return build_collection_report(
        transport.read(spark), store.read(SKIPPED_RESPONSES.name)
    )


def stream_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four core consumers together and count messages by processing outcome."""
    return read_outcomes(_replay_messages(spark, data_dir, CORE_CONSUMERS, PLAYERS))


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's current score and state."""
    return live_games.read_scoreboard(
        _replay_messages(spark, data_dir, [live_games.SCOREBOARD_CONSUMER])
    )


def stream_live_player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's running points total per game."""
    return live_games.read_live_points(
        _replay_messages(spark, data_dir, [live_games.LIVE_POINTS_CONSUMER], PLAYERS)
    )


def stream_game_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each game's live feed into periods of continuous activity."""
    return _replay_messages(spark, data_dir, [live_games.SESSIONS_CONSUMER]).read(
        live_games.FEED_SESSIONS.name
    )


def stream_injury_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a player's game status changes between polls."""
    return _replay_messages(
        spark, data_dir, [injury_alerts.STATUS_CHANGES_CONSUMER]
    ).read(injury_alerts.STATUS_CHANGES.name)


def stream_in_game_injury_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each in-game injury to the first injury report within the following two days."""
    return injury_alerts.read_follow_ups(
        _replay_messages(spark, data_dir, [injury_alerts.FOLLOW_UPS_CONSUMER])
    )


def stream_responses_to_injury_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fetched injury polls, stream them into the injuries table, and count the open reports."""
    store = create_working_store(spark, data_dir, PLAYERS, INJURIES)
    polls = read_table(spark, data_dir, PROVIDER_RESPONSES).filter(
        is_kind("sleeper", "injuries")
    )
    consumer = upserts.build_injuries_consumer(keep_newer=False)
    replay(
        checkpoint(encode_envelopes(polls)), [consumer], _create_topics(spark), store
    )
    return injuries_by_position_and_status(
        store.read(INJURIES.name), store.read(PLAYERS.name)
    )


def _create_topics(spark: SparkSession) -> FileTransport:
    return FileTransport(new_scratch_path(spark, "topics"))


def _replay_messages(
    spark: SparkSession, data_dir: str, consumers: Sequence[Consumer], *stored: Table
) -> TableStore:
    store = create_working_store(spark, data_dir, *stored)
    replay(
        read_table(spark, data_dir, TOPIC_MESSAGES),
        consumers,
        _create_topics(spark),
        store,
    )
    return store
