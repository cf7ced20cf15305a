"""Consumers that track live games. Events may arrive out of order and arbitrarily late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardmark.feeds.messages import payload_digest
from yardmark.feeds.player_ids import resolve_player_ids
from yardmark.functions import documents
from yardmark.functions.values import all_not_null, round_for_comparison
from yardmark.operators.joins import lookup
from yardmark.operators.sequences import time_slot
from yardmark.schemas import PLAYERS, Table
from yardmark.session import checkpoint_with_summary, run_concurrently
from yardmark.sources.keyed_writes import filter_new_rows, stage_aggregate_merge
from yardmark.sources.store import StagedChange, TableStore
from yardmark.streaming.runner import Consumer
from yardmark.vocabulary import GAME_EVENTS_TOPIC

# An inactivity gap longer than this ends a game's feed session.
SESSION_GAP_MINUTES = 15

# Live game IDs are prefixed with season and week, so a batch touches only the partitions of active weeks.
GAME_WEEK_PARTITIONING = {
    "partition_by": ("game_week",),
    "derived": {"game_week": "try_cast(replace(left(game_id, 7), 'w') AS INT)"},
    "sort_by": ("game_id",),
}

SCOREBOARD = Table(
    "live_scoreboard",
    {
        "game_id": "string",
        "score": "struct<sent_at:timestamp_ntz, message_id:bigint, home_score:int, away_score:int>",
        "is_final": "boolean",
        "event_count": "bigint",
        "last_event_at": "timestamp_ntz",
    },
    natural_key=("game_id",),
    **GAME_WEEK_PARTITIONING,
)

COUNTED_PLAYS = Table(
    "live_plays",
    {
        "digest": "binary",
        "game_id": "string",
        "source_id": "string",
        "fantasy_points": "double",
    },
    natural_key=("game_id", "digest"),
    **GAME_WEEK_PARTITIONING,
)

LIVE_POINTS = Table(
    "live_player_points",
    {
        "game_id": "string",
        "source_id": "string",
        "play_count": "bigint",
        "fantasy_points": "double",
    },
    natural_key=("game_id", "source_id"),
    **GAME_WEEK_PARTITIONING,
)

FEED_SESSIONS = Table(
    "game_feed_sessions",
    {
        "game_id": "string",
        "first_event_at": "timestamp_ntz",
        "last_event_at": "timestamp_ntz",
        "event_count": "bigint",
    },
    natural_key=("game_id",),
    **GAME_WEEK_PARTITIONING,
)


def read_scoreboard(store: TableStore) -> DataFrame:
    """Return each game's latest score, whether it is final, and its event count."""
    scores = store.read(SCOREBOARD.name)
    return scores.select(
        "game_id",
        "score.home_score",
        "score.away_score",
        "is_final",
        "event_count",
        "last_event_at",
    )


def read_live_points(store: TableStore) -> DataFrame:
    """Return running points per game and player. Names are joined at read time to cover players added later."""
    players = store.read(PLAYERS.name)
    totals = resolve_player_ids(store.read(LIVE_POINTS.name), players, "left")
    player_details = players.selectExpr("player_id", "name AS player_name", "position")
    return lookup(totals, player_details, "player_id", "left").select(
        *LIVE_POINTS.natural_key,
        "player_id",
        "player_name",
        "position",
        "play_count",
        round_for_comparison("fantasy_points").alias("fantasy_points"),
    )


def _filter_valid_events(envelopes: DataFrame) -> DataFrame:
    return envelopes.filter(all_not_null("game_id", "sent_at"))


def _reported_score() -> Column:
    """Return a score struct, or null if incomplete. Event time and ID come first so ``max`` selects the latest."""
    home, away = documents.get_fields(
        "data", {"home_score": "int", "away_score": "int"}
    )
    return F.when(
        F.isnotnull(home) & F.isnotnull(away),
        F.struct("sent_at", "message_id", home, away),
    )


def _update_scoreboard(store: TableStore, envelopes: DataFrame) -> list[StagedChange]:
    events = _filter_valid_events(envelopes).select(
        "game_id",
        _reported_score().alias("score"),
        F.expr("event_type <=> 'final' AS is_final"),
        F.lit(1).alias("event_count"),
        F.col("sent_at").alias("last_event_at"),
    )
    return [stage_aggregate_merge(store, SCOREBOARD, events, _merge_scores)]


def _merge_scores(states: DataFrame) -> DataFrame:
    """Merge state per game. Scores are ordered by event time and ID, so late data never overwrites a newer score."""
    max_exprs = (
        F.max(name).alias(name) for name in ("score", "is_final", "last_event_at")
    )
    return states.groupBy("game_id").agg(
        *max_exprs, F.sum("event_count").alias("event_count")
    )


def _update_points(store: TableStore, envelopes: DataFrame) -> list[StagedChange]:
    """Add new plays to the running totals, deduplicating by payload digest within and across batches.

    Plays are shuffled once for deduplication and once for aggregation. A batch spans few week partitions,
    so each task writes its plays without a rebalance.
    """
    plays = (
        envelopes.filter("event_type = 'play'")
        .select(
            payload_digest().alias("digest"),
            "game_id",
            documents.get_field("data", "player_id", "string").alias("source_id"),
            documents.get_field("data", "fantasy_points", "double").alias(
                "fantasy_points"
            ),
        )
        .filter(all_not_null("game_id", "source_id"))
    )
    new_plays = filter_new_rows(store, COUNTED_PLAYS, plays.distinct())
    new_plays, (affected_partitions,) = checkpoint_with_summary(
        new_plays, f"collect_set({LIVE_POINTS.partition})"
    )
    increments = new_plays.withColumn("play_count", F.lit(1))
    return run_concurrently(
        store.spark,
        [
            lambda: store.stage(COUNTED_PLAYS, new_plays, clustered=True),
            lambda: stage_aggregate_merge(
                store, LIVE_POINTS, increments, _sum_points, affected_partitions
            ),
        ],
    )


def _sum_points(totals: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("play_count", "fantasy_points"))
    return totals.groupBy(*LIVE_POINTS.natural_key).agg(*sum_exprs)


def _update_sessions(store: TableStore, envelopes: DataFrame) -> list[StagedChange]:
    """Sessionize game events. Events in a gap-sized time bucket share a session, so pre-aggregate to reduce rows."""
    partial_sessions = (
        _filter_valid_events(envelopes)
        .groupBy("game_id", time_slot("sent_at", SESSION_GAP_MINUTES))
        .agg(
            F.min("sent_at").alias("first_event_at"),
            F.max("sent_at").alias("last_event_at"),
            F.count("*").alias("event_count"),
        )
    )
    return [
        stage_aggregate_merge(store, FEED_SESSIONS, partial_sessions, _merge_sessions)
    ]


def _merge_sessions(stretches: DataFrame) -> DataFrame:
    """Merge each game's partial sessions that overlap or are separated by at most the session gap."""
    game_window = Window.partitionBy("game_id").orderBy(
        "first_event_at", "last_event_at"
    )
    max_previous_end = F.max("last_event_at").over(
        game_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    return (
        stretches.withColumn("starts", F.col("first_event_at") > max_previous_end + gap)
        .withColumn("session", F.count_if("starts").over(game_window))
        .groupBy("game_id", "session")
        .agg(
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
            F.sum("event_count").alias("event_count"),
        )
    )


SCOREBOARD_CONSUMER = Consumer(
    "scoreboard", (GAME_EVENTS_TOPIC,), (SCOREBOARD,), _update_scoreboard
)
LIVE_POINTS_CONSUMER = Consumer(
    "live_points",
    (GAME_EVENTS_TOPIC,),
    (COUNTED_PLAYS, LIVE_POINTS),
    _update_points,
    drops_copies=True,
)
SESSIONS_CONSUMER = Consumer(
    "feed_sessions", (GAME_EVENTS_TOPIC,), (FEED_SESSIONS,), _update_sessions
)
