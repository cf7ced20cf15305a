"""The daily pipeline that loads raw player files and pending feeds into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from yardmark.feeds.game_reports import game_reports, get_rejected_reports, unify_games
from yardmark.feeds.players import (
    multi_source_players,
    position_counts,
    stamp_processed_at,
)
from yardmark.functions.values import time_literal
from yardmark.plans.loads import Loader, LoadReport
from yardmark.schemas import (
    CORE_TABLES,
    GAMES,
    PLAYERS,
    PROVIDER_RESPONSES,
    STAT_FEED,
    STAT_LINES,
    UNIFIED_GAMES,
)
from yardmark.session import background, checkpoint, run_concurrently
from yardmark.sources.files import read_feed
from yardmark.sources.keyed_writes import highest_id
from yardmark.sources.store import TableStore

UNIFIED_PLAYERS = "unified_players"
POSITION_COUNTS = "player_position_counts"
MULTIPLE_SOURCES = "player_multiple_sources"
REJECTED_GAME_REPORTS = "game_reports_set_aside"


@dataclass(frozen=True)
class Feeds:
    """The inputs of one run: unified player records, and feeds with the schemas declared in ``yardmark.schemas``.

    ``source_factors`` scale the scored stat lines to produce projections for additional sources.
    """

    players: DataFrame
    games: DataFrame
    stats: DataFrame
    stat_lines: DataFrame
    responses: DataFrame
    source_factors: Mapping[str, Column] | None = None


def read_feeds(spark: SparkSession, data_dir: str, players: DataFrame) -> Feeds:
    """Read the feeds in ``data_dir`` and bundle them with ``players``. A missing feed yields an empty DataFrame."""
    tables = UNIFIED_GAMES, STAT_FEED, STAT_LINES, PROVIDER_RESPONSES
    return Feeds(players, *(read_feed(spark, data_dir, table) for table in tables))


def publish_unified_players(
    store: TableStore, records: DataFrame, now: datetime
) -> None:
    """Overwrite the unified player snapshot and its two summary tables in one commit."""
    datasets = {
        UNIFIED_PLAYERS: stamp_processed_at(records, time_literal(now)),
        POSITION_COUNTS: position_counts(records),
        MULTIPLE_SOURCES: multi_source_players(records),
    }
    store.commit(
        *run_concurrently(
            store.spark,
            (partial(store.stage_replacement, *item) for item in datasets.items()),
        )
    )


def unify_player_feeds(store: TableStore, records: DataFrame, now: datetime) -> None:
    """Publish the output of ``unify_players`` or ``unify_player_lines``, checkpointing it to avoid reparsing."""
    publish_unified_players(store, checkpoint(records), now)


def unify_game_feeds(
    store: TableStore, files: DataFrame, messages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Overwrite the unified game snapshot and the rejected reports in one commit, and return the snapshot."""
    reports = checkpoint(game_reports(files, messages, responses))
    datasets = {
        UNIFIED_GAMES: unify_games(reports),
        REJECTED_GAME_REPORTS: get_rejected_reports(reports),
    }
    store.commit(
        *run_concurrently(
            store.spark,
            (partial(store.stage_replacement, *item) for item in datasets.items()),
        )
    )
    return store.read(UNIFIED_GAMES.name)


def load_warehouse(
    store: TableStore,
    feeds: Feeds,
    now: datetime,
    season: int,
    week: int,
    strict: bool = True,
) -> list[LoadReport]:
    """Run all loads in dependency order. In strict mode, a violation rolls back its load and the others continue."""
    return _run_loads(store, feeds.players, feeds, now, season, week, strict)


def daily_batch(
    store: TableStore,
    feeds: Feeds,
    now: datetime,
    season: int,
    week: int,
    strict: bool = False,
) -> list[LoadReport]:
    """Publish the unified players, then load every table, quarantining invalid rows.

    ``now`` identifies the run: rerunning with the same timestamp, after a failure or a success,
    completes it idempotently. Projections start at ``season`` and ``week``.
    """
    records = checkpoint(feeds.players)
    publish_unified_players(store, records, now)
    return _run_loads(store, records, feeds, now, season, week, strict)


def _run_loads(
    store: TableStore,
    records: DataFrame,
    feeds: Feeds,
    now: datetime,
    season: int,
    week: int,
    strict: bool,
) -> list[LoadReport]:
    store.create(*CORE_TABLES)
    loader = Loader(store, now, strict, _max_ids_before_run(store, now))
    # Only the injury load depends on another load's result. The rest are prepared concurrently and committed in order.
    with background(store.spark) as submit:
        futures = [
            submit(loader.games, feeds.games),
            submit(loader.player_stats, feeds.stats),
            submit(
                partial(loader.projections, factors=feeds.source_factors),
                feeds.stat_lines,
                season,
                week,
            ),
        ]
        reports = loader.players(records).commit()
        futures.append(submit(loader.injuries, feeds.responses))
        for future in futures:
            reports += future.result().commit()
    return reports


def _max_ids_before_run(store: TableStore, now: datetime) -> dict[str, int]:
    """Return the maximum player and game ids from before the first attempt of the run at ``now``.

    The feeds predate the run, so any match between their ids and ids that the run generates is accidental.
    """
    run_id = int(f"{now:%Y%m%d%H%M%S%f}")
    progress_keys = {
        table: f"{table.name} before the daily run" for table in (PLAYERS, GAMES)
    }
    if store.progress("daily run") != run_id:
        max_ids = run_concurrently(
            store.spark,
            (
                partial(highest_id, store.read(table.name), table)
                for table in progress_keys
            ),
        )
        store.commit(
            progress={"daily run": run_id, **dict(zip(progress_keys.values(), max_ids))}
        )
    return {table.name: store.progress(key) for table, key in progress_keys.items()}
