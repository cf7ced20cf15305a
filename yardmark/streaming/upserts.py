"""Consumers that upsert into warehouse tables.

Rows are timestamped with their message's arrival time, and a message older than the stored row does not
update it. A lagging partition or a backfill therefore never overwrites newer data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.feeds.injuries import explode_injuries, known_player_reports
from yardmark.feeds.messages import ARRIVAL_ORDER
from yardmark.feeds.player_ids import filter_referenced_players
from yardmark.feeds.projections import projection_updates
from yardmark.feeds.stats import scored_stat_rows, weekly_stat_lines
from yardmark.schemas import (
    GAMES,
    INJURIES,
    PLAYER_STATS,
    PLAYERS,
    PROJECTIONS,
    TEAMS,
    Table,
)
from yardmark.session import checkpoint, run_concurrently
from yardmark.sources.keyed_writes import stage_upsert
from yardmark.sources.store import StagedChange, TableStore
from yardmark.streaming.runner import Consumer
from yardmark.vocabulary import INJURIES_TOPIC, PROJECTIONS_TOPIC, STATS_TOPIC

UNRESOLVED_LINES = Table(
    "unresolved_stat_lines",
    {
        "message_id": "bigint",
        "received_at": "timestamp_ntz",
        "place": "int",
        "season": "int",
        "week": "int",
        "line": "string",
        "reason": "string",
    },
)

_LINE_ORDER = (*ARRIVAL_ORDER, "place")


def build_injuries_consumer(keep_newer: bool = True) -> Consumer:
    """Build a consumer that upserts one injury report per known player and day.

    The earliest report sets the injury description and the latest sets the statuses. Disable ``keep_newer``
    to replay polls over imported rows, whose timestamps do not reflect when their statuses were reported.
    """
    return Consumer(
        "injuries",
        (INJURIES_TOPIC,),
        (INJURIES,),
        partial(_upsert_injuries, keep_newer=keep_newer),
    )


def _upsert_injuries(
    store: TableStore, envelopes: DataFrame, keep_newer: bool
) -> list[StagedChange]:
    players_df = filter_referenced_players(
        explode_injuries(envelopes), store.read(PLAYERS.name)
    )
    reports_df = known_player_reports(envelopes, players_df).filter("rejection IS NULL")
    status_columns = ["practice_status", "game_status"]
    return [
        stage_upsert(
            store,
            INJURIES,
            reports_df,
            ARRIVAL_ORDER,
            status_columns,
            F.col("received_at"),
            keep_newer,
        ).change
    ]


def _upsert_projections(store: TableStore, envelopes: DataFrame) -> list[StagedChange]:
    """Upsert each source's projections. The earliest update sets the value and the latest sets the points."""
    updates_df = projection_updates(envelopes, store.read(PLAYERS.name))
    return [_upsert_lines(store, PROJECTIONS, updates_df, ["projected_points"])]


def _upsert_weekly_stats(store: TableStore, envelopes: DataFrame) -> list[StagedChange]:
    """Upsert the latest value per player, game and stat, and quarantine lines with no matching player or game."""
    stat_lines_df = checkpoint(
        weekly_stat_lines(
            envelopes, *(store.read(table.name) for table in (PLAYERS, TEAMS, GAMES))
        )
    )
    unresolved_df = stat_lines_df.filter("reason IS NOT NULL").withColumn(
        "line", F.to_json("line")
    )
    tasks = [
        partial(
            _upsert_lines,
            store,
            PLAYER_STATS,
            scored_stat_rows(stat_lines_df),
            ["value", "fantasy_points"],
        ),
        partial(store.stage, UNRESOLVED_LINES, unresolved_df),
    ]
    return run_concurrently(store.spark, tasks)


def _upsert_lines(
    store: TableStore, table: Table, rows: DataFrame, updates: list[str]
) -> StagedChange:
    return stage_upsert(
        store, table, rows, _LINE_ORDER, updates, F.col("received_at"), keep_newer=True
    ).change


INJURIES_CONSUMER = build_injuries_consumer()
PROJECTIONS_CONSUMER = Consumer(
    "projections", (PROJECTIONS_TOPIC,), (PROJECTIONS,), _upsert_projections
)
WEEKLY_STATS_CONSUMER = Consumer(
    "weekly_stats",
    (STATS_TOPIC,),
    (TEAMS, GAMES, PLAYER_STATS, UNRESOLVED_LINES),
    _upsert_weekly_stats,
)
