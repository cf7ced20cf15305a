"""Load the league, league team and roster tables from each league's latest snapshot."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.feeds import leagues as feed
from yardmark.feeds.leagues import LEAGUE_KEY, ROSTER_KEY, TEAM_KEY
from yardmark.feeds.messages import ARRIVAL_ORDER
from yardmark.feeds.player_ids import resolve_player_ids
from yardmark.functions.values import time_literal
from yardmark.operators.joins import lookup
from yardmark.schemas import (
    AUDIT_COLUMNS,
    FANTASY_LEAGUES,
    FANTASY_ROSTERS,
    FANTASY_TEAMS,
    LEAGUE_TABLES,
    PLAYERS,
    Table,
)
from yardmark.session import checkpoint, run_concurrently
from yardmark.sources.keyed_writes import stage_key_replacement, stage_upsert
from yardmark.sources.store import StagedChange, TableStore

# The three tables have no columns for the providers' natural keys. This table maps each league, team and
# roster entry to its surrogate id; both indexes are null for leagues, and roster_index is null for teams.
LEAGUE_KEYS = Table(
    "fantasy_league_keys",
    {
        "id": "bigint",
        "platform": "string",
        "league_key": "string",
        "team_index": "int",
        "roster_index": "int",
        "league_name": "string",
        "source_id": "string",
        "received_at": "timestamp_ntz",
        "message_id": "bigint",
        **AUDIT_COLUMNS,
    },
    id_column="id",
    natural_key=ROSTER_KEY,
)

_LEVELS = {
    FANTASY_LEAGUES.name: (LEAGUE_KEY, "team_index IS NULL"),
    FANTASY_TEAMS.name: (TEAM_KEY, "team_index IS NOT NULL AND roster_index IS NULL"),
    FANTASY_ROSTERS.name: (ROSTER_KEY, "roster_index IS NOT NULL"),
}


def load_league_rosters(store: TableStore, messages: DataFrame, now: datetime) -> None:
    """Sync each league in ``messages`` to its latest snapshot in one commit.

    Teams and roster entries missing from the snapshot are deleted. Other leagues, and those
    already loaded from a later snapshot, are unchanged. Surrogate ids are stable.
    """
    store.create(*LEAGUE_TABLES, LEAGUE_KEYS)
    snapshots = _drop_stale_snapshots(
        feed.latest_snapshots(messages), store.read(LEAGUE_KEYS.name)
    )
    leagues = feed.leagues(snapshots)
    teams = feed.league_teams(snapshots)
    rosters = feed.roster_entries(snapshots)
    entities = leagues.unionByName(teams.select(*TEAM_KEY), True).unionByName(
        rosters, True
    )
    update_cols = ["league_name", "source_id", *ARRIVAL_ORDER]
    staged_keys = stage_upsert(
        store, LEAGUE_KEYS, entities, ARRIVAL_ORDER, update_cols, time_literal(now)
    ).change
    keys = checkpoint(
        lookup(store.read_after(staged_keys), snapshots, LEAGUE_KEY, "left_semi")
    )

    def add_surrogate_ids(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
        return lookup(
            df, _select_id_mapping(keys, table, *extra_cols), _LEVELS[table.name][0]
        )

    def stage_table(table: Table, df: DataFrame) -> StagedChange:
        ids_to_replace = _select_id_mapping(keys, table).select(table.id_column)
        return stage_key_replacement(
            store, table, ids_to_replace, add_surrogate_ids(df, table, *AUDIT_COLUMNS)
        )

    resolved_rosters = resolve_player_ids(rosters, store.read(PLAYERS.name), "left")
    writes = [
        partial(
            stage_table,
            FANTASY_LEAGUES,
            leagues.withColumn("name", F.coalesce("league_name", "league_key")),
        ),
        partial(stage_table, FANTASY_TEAMS, add_surrogate_ids(teams, FANTASY_LEAGUES)),
        partial(
            stage_table,
            FANTASY_ROSTERS,
            add_surrogate_ids(resolved_rosters, FANTASY_TEAMS),
        ),
    ]
    store.commit(staged_keys, *run_concurrently(store.spark, writes))


def read_rosters(store: TableStore) -> DataFrame:
    """Return every stored roster entry with its team and league, identified by the providers' natural keys."""
    keys = store.read(LEAGUE_KEYS.name)
    league_names = _select_id_mapping(keys, FANTASY_LEAGUES, "league_name").select(
        "league_id", "league_name"
    )
    teams = store.read(FANTASY_TEAMS.name).select(
        "fantasy_team_id", "league_id", "team_name"
    )
    rosters = store.read(FANTASY_ROSTERS.name).join(
        _select_id_mapping(keys, FANTASY_ROSTERS, "source_id"), "roster_id"
    )
    return lookup(
        rosters, lookup(teams, league_names, "league_id"), "fantasy_team_id"
    ).select(
        *ROSTER_KEY,
        "league_name",
        "team_name",
        "source_id",
        "player_id",
        "starting",
        "roster_position",
    )


def _select_id_mapping(keys: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    natural_key, level_filter = _LEVELS[table.name]
    return keys.filter(level_filter).selectExpr(
        *natural_key, f"id AS {table.id_column}", *extra_cols
    )


def _drop_stale_snapshots(snapshots: DataFrame, keys: DataFrame) -> DataFrame:
    arrival = F.struct(*ARRIVAL_ORDER)
    last_loaded = _select_id_mapping(keys, FANTASY_LEAGUES, *ARRIVAL_ORDER).select(
        *LEAGUE_KEY, arrival.alias("loaded")
    )
    is_current = F.isnull("loaded") | (arrival >= F.col("loaded"))
    return (
        lookup(snapshots, last_loaded, LEAGUE_KEY, "left")
        .filter(is_current)
        .drop("loaded")
    )
