"""Warehouse loads. Each validates a feed, upserts it by natural key and is committed independently.

Rejected rows are written, with the reason, to the table ``<target>_rejected`` in the same
commit. Rerunning an upsert adds no rows and changes no ids.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.feeds import games as game_feed
from yardmark.feeds import players as player_feed
from yardmark.feeds.injuries import fetched_reports
from yardmark.feeds.projections import current_stat_lines, project_stat_lines
from yardmark.functions.scoring import HALF_PPR
from yardmark.functions.values import time_literal
from yardmark.operators.constraints import VIOLATIONS, flag_violations, list_violations
from yardmark.operators.joins import null_safe_anti_join
from yardmark.operators.merge import stamp_audit_columns
from yardmark.operators.ranking import number_rows
from yardmark.schemas import (
    GAMES,
    INJURIES,
    PLAYER_STATS,
    PLAYERS,
    PROJECTIONS,
    TEAMS,
    Table,
)
from yardmark.session import checkpoint_with_summary, run_concurrently
from yardmark.sources.keyed_writes import UpsertResult, highest_id, stage_upsert
from yardmark.sources.store import StagedChange, TableStore

log = logging.getLogger(__name__)

LOADED = "loaded"
ROLLED_BACK = "rolled_back"


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a load for one table. ``rows_loaded`` counts the distinct keys inserted or matched."""

    table_name: str
    status: str
    rows_loaded: int
    rows_set_aside: int


@dataclass(frozen=True)
class _StagedTable:
    table: Table
    upsert: UpsertResult | None
    rejects: StagedChange | None
    rows_set_aside: int

    @property
    def report(self) -> LoadReport:
        status, rows_loaded = (
            (LOADED, self.upsert.key_count) if self.upsert else (ROLLED_BACK, 0)
        )
        return LoadReport(self.table.name, status, rows_loaded, self.rows_set_aside)


@dataclass(frozen=True)
class PreparedLoad:
    """A validated and staged load that is not visible to readers until it is committed."""

    store: TableStore
    tables: Sequence[_StagedTable]

    def upsert_of(self, table: Table) -> UpsertResult | None:
        """Return the staged upsert for ``table``, or None if it was rolled back."""
        return next(staged.upsert for staged in self.tables if staged.table is table)

    def commit(self) -> list[LoadReport]:
        """Commit the loaded and rejected rows atomically, and return a report for each table."""
        upserts = [staged.upsert.change for staged in self.tables if staged.upsert]
        self.store.commit(
            *upserts, *(staged.rejects for staged in self.tables if staged.rejects)
        )
        reports = [staged.report for staged in self.tables]
        for report in reports:
            log.log(
                logging.INFO if report.status == LOADED else logging.WARNING,
                "%s",
                report,
            )
        return reports


@dataclass(frozen=True)
class Loader:
    """Prepares loads timestamped with ``now``, as in ``Loader(store, now).players(records).commit()``.

    On a constraint violation, a ``strict`` load records it and loads nothing. Warehouse ids referenced
    by a feed must already exist and must not exceed their table's maximum in ``known_ids``.
    """

    store: TableStore
    now: datetime
    strict: bool = False
    known_ids: Mapping[str, int] = field(default_factory=dict)

    def players(self, records: DataFrame) -> PreparedLoad:
        """Upsert unified player records, updating existing players to the latest name, position and team."""
        upsert = self._upsert(
            PLAYERS, player_feed.ARRIVAL_ORDER, ["name", "position", "team"]
        )
        reject_rules = {
            "file:unparsable": "unparsable",
            **_missing_key_rules("source_id"),
        }
        return self._prepared(
            self._stage(PLAYERS, check_players(records), upsert, reject_rules)
        )

    def teams(self, feed: DataFrame) -> PreparedLoad:
        """Insert a team for each new team code in the game feed, using the code as its name."""
        teams = game_feed.distinct_team_codes(feed).selectExpr(
            "abbreviation", "abbreviation AS team_name"
        )
        flagged = flag_violations(
            teams, max_lengths=_get_max_lengths(TEAMS, "abbreviation")
        )
        return self._prepared(
            self._stage(TEAMS, flagged, self._upsert(TEAMS, ["abbreviation"], []))
        )

    def games(self, feed: DataFrame) -> PreparedLoad:
        """Atomically insert the feed's new teams and upsert its games, updating only the scores of existing games."""
        (teams,) = self.teams(feed).tables

        def upsert(valid_df: DataFrame) -> UpsertResult | None:
            if teams.upsert is None:
                return None
            all_teams = self.store.read_after(teams.upsert.change)
            resolved = game_feed.conform_games(
                game_feed.resolve_game_teams(valid_df, all_teams)
            )
            return self._upsert(GAMES, ["seq"], ["home_score", "away_score"])(resolved)

        games = self._stage(
            GAMES, check_games(game_feed.filter_complete_team_codes(feed)), upsert
        )
        return self._prepared(
            teams if games.upsert else replace(teams, upsert=None), games
        )

    def player_stats(self, feed: DataFrame) -> PreparedLoad:
        """Upsert stat rows, including late corrections, updating existing stats to the latest value and points."""
        flagged = check_stats(feed, self._parent(PLAYERS), self._parent(GAMES))
        upsert = self._upsert(PLAYER_STATS, ["seq"], ["value", "fantasy_points"])
        return self._prepared(
            self._stage(
                PLAYER_STATS,
                flagged,
                upsert,
                _missing_key_rules(*PLAYER_STATS.natural_key),
            )
        )

    def appended_stats(self, feed: DataFrame) -> PreparedLoad:
        """Bulk-insert stat rows without key matching, assigning ids in arrival order from the next available id."""

        def append(valid_df: DataFrame) -> UpsertResult:
            version = self.store.version(PLAYER_STATS.name)
            stored = self.store.read(PLAYER_STATS.name)
            numbered, max_id, count = run_concurrently(
                self.store.spark,
                [
                    lambda: number_rows(valid_df, ["seq"], "place"),
                    lambda: highest_id(stored, PLAYER_STATS),
                    valid_df.count,
                ],
            )
            df = stamp_audit_columns(
                numbered.withColumn("stat_id", F.col("place") + max_id),
                time_literal(self.now),
            )
            return UpsertResult(
                replace(self.store.stage(PLAYER_STATS, df), based_on=version),
                count,
                max_id,
            )

        flagged = check_stats(feed, self._parent(PLAYERS), self._parent(GAMES))
        return self._prepared(self._stage(PLAYER_STATS, flagged, append))

    def projections(
        self,
        stat_lines: DataFrame,
        season: int,
        first_week: int,
        reception_points: float = HALF_PPR,
        factors: Mapping[str, Column] | None = None,
    ) -> PreparedLoad:
        """Project each player's latest stat line over three weeks, updating only the points of existing projections."""

        def upsert(valid_df: DataFrame) -> UpsertResult:
            df = project_stat_lines(
                valid_df,
                season,
                first_week,
                reception_points=reception_points,
                factors=factors,
            )
            return self._upsert(PROJECTIONS, ["week"], ["projected_points"])(df)

        parents = {"player_id": self._parent(PLAYERS).select("player_id")}
        flagged = flag_violations(current_stat_lines(stat_lines), parents=parents)
        return self._prepared(self._stage(PROJECTIONS, flagged, upsert))

    def injuries(self, responses: DataFrame) -> PreparedLoad:
        """Upsert fetched injury reports by player and day, updating the statuses and notes of existing reports."""
        reports = fetched_reports(responses, self.store.read(PLAYERS.name))
        upsert = self._upsert(
            INJURIES,
            ["fetched_at", "response_id"],
            ["practice_status", "game_status", "notes"],
        )
        return self._prepared(
            self._stage(
                INJURIES,
                flag_violations(reports, max_lengths=INJURIES.max_lengths),
                upsert,
            )
        )

    def _parent(self, table: Table) -> DataFrame:
        df = self.store.read(table.name)
        max_id = self.known_ids.get(table.name)
        return df if max_id is None else df.filter(F.col(table.id_column) <= max_id)

    def _prepared(self, *tables: _StagedTable) -> PreparedLoad:
        return PreparedLoad(self.store, tables)

    def _upsert(
        self, table: Table, order: Sequence[str], updates: Sequence[str]
    ) -> Callable[[DataFrame], UpsertResult]:
        return lambda df: stage_upsert(
            self.store, table, df, order, updates, time_literal(self.now)
        )

    def _stage(
        self,
        table: Table,
        flagged: DataFrame,
        upsert: Callable[[DataFrame], UpsertResult | None],
        reject_rules: Mapping[str, str] | None = None,
    ) -> _StagedTable:
        """Stage the valid and rejected rows.

        ``reject_rules`` maps additional rejection reasons to SQL conditions. These do not count as violations.
        """
        reasons = [
            VIOLATIONS,
            *(
                f"IF({condition}, '{reason}', NULL)"
                for reason, condition in (reject_rules or {}).items()
            ),
        ]
        with_reason = flagged.withColumn(
            "reason", F.expr(f"nullif(concat_ws(',', {', '.join(reasons)}), '')")
        )
        df, (violation_count, rejected_count) = checkpoint_with_summary(
            with_reason, f"count({VIOLATIONS})", "count(reason)"
        )
        valid_df = df.filter("reason IS NULL").drop(VIOLATIONS, "reason")
        rejected_df = df.filter("reason IS NOT NULL").drop(VIOLATIONS)
        staged_upsert, staged_rejects = run_concurrently(
            self.store.spark,
            [
                lambda: None if self.strict and violation_count else upsert(valid_df),
                lambda: (
                    self._stage_rejects(table, rejected_df) if rejected_count else None
                ),
            ],
        )
        return _StagedTable(table, staged_upsert, staged_rejects, rejected_count)

    def _stage_rejects(self, table: Table, rejected_df: DataFrame) -> StagedChange:
        """Append rejected rows, skipping those already recorded by an earlier attempt of the same load."""
        name = rejects_table_name(table)
        loaded_at = time_literal(self.now)
        rejected_df = rejected_df.withColumn("loaded_at", loaded_at)
        if name in self.store.tables():
            existing_df = self.store.read(name).filter(F.col("loaded_at") == loaded_at)
            rejected_df = null_safe_anti_join(
                rejected_df, existing_df, rejected_df.columns
            )
        return self.store.stage(name, rejected_df)


def rejects_table_name(table: Table) -> str:
    """Return the name of the table that stores rows rejected by loads of ``table``."""
    return f"{table.name}_rejected"


def check_players(records: DataFrame) -> DataFrame:
    """Flag unified player records that violate the constraints of the players table."""
    limits = _get_max_lengths(PLAYERS, "name", "position", "team")
    return flag_violations(
        player_feed.conform_players(records), PLAYERS.required, limits
    )


def check_games(feed: DataFrame) -> DataFrame:
    """Flag game feed rows that exceed the length limits of the teams and games tables."""
    code_limit = TEAMS.max_lengths["abbreviation"]
    limits = {
        "home_team_id": code_limit,
        "away_team_id": code_limit,
        "weather": GAMES.max_lengths["weather_conditions"],
    }
    return flag_violations(
        feed, max_lengths=limits | _get_max_lengths(GAMES, "stadium")
    )


def check_stats(feed: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Flag stat feed rows that violate length limits or foreign key constraints."""
    parents = {
        "player_id": players.select("player_id"),
        "game_id": games.select("game_id"),
    }
    return flag_violations(feed, max_lengths=PLAYER_STATS.max_lengths, parents=parents)


def constraint_violations(
    records: DataFrame,
    game_rows: DataFrame,
    stat_rows: DataFrame,
    players: DataFrame,
    games: DataFrame,
) -> DataFrame:
    """List all constraint violations in incoming player records, games and stats without loading them (a dry run)."""
    return (
        list_violations(check_players(records), PLAYERS.name, "file_id")
        .union(list_violations(check_games(game_rows), GAMES.name, "seq"))
        .union(
            list_violations(
                check_stats(stat_rows, players, games), PLAYER_STATS.name, "seq"
            )
        )
    )


def _missing_key_rules(*columns: str) -> dict[str, str]:
    return {f"{name}:missing_key": f"`{name}` IS NULL" for name in columns}


def _get_max_lengths(table: Table, *columns: str) -> dict[str, int]:
    return {name: table.max_lengths[name] for name in columns}
