"""Schemas, keys and constraints for the warehouse tables and their inputs."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

_VARCHAR = re.compile(r"varchar\((\d+)\)")

# Spark's placeholder for null in partition directory names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, keys, constraints and file layout.

    A ``varchar(n)`` column is stored as a string; loads enforce its length. ``references`` maps a foreign
    key column to the table whose ``id_column`` it must match. Partition values are integers or dates, taken
    from columns or from ``derived`` SQL expressions that are constant for each natural key.
    """

    name: str
    columns: Mapping[str, str]
    id_column: str | None = None
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return {
            name: _VARCHAR.sub("string", declared_type)
            for name, declared_type in self.columns.items()
        }

    @property
    def max_lengths(self) -> dict[str, int]:
        matches = {
            name: _VARCHAR.fullmatch(declared_type)
            for name, declared_type in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    @property
    def partition(self) -> str:
        """SQL expression for a row's partition path, such as ``season=2023/week=9``; empty if unpartitioned."""
        exprs = {name: self.derived.get(name, name) for name in self.partition_by}
        segments = [
            f"'{name}=' || coalesce(string({expr}), '{_NULL_PARTITION_VALUE}')"
            for name, expr in exprs.items()
        ]
        return " || '/' || ".join(segments) or "''"

    @property
    def key_tells_partition(self) -> bool:
        return set(self.partition_by) <= {*self.natural_key, *self.derived}

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, filling missing columns with nulls."""
        input_columns = set(df.columns)
        exprs = {
            name: f"`{name}`" if name in input_columns else "NULL"
            for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) `{name}`"
                for name, dtype in self.types.items()
            )
        )


AUDIT_COLUMNS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}

TEAMS = Table(
    "teams",
    {
        "team_id": "bigint",
        "team_name": "varchar(100)",
        "abbreviation": "varchar(10)",
        "conference": "varchar(10)",
        "division": "varchar(20)",
        "head_coach": "varchar(100)",
        "offensive_coordinator": "varchar(100)",
        "defensive_coordinator": "varchar(100)",
        **AUDIT_COLUMNS,
    },
    id_column="team_id",
    natural_key=("abbreviation",),
    required=("team_name",),
)

PLAYERS = Table(
    "players",
    {
        "player_id": "bigint",
        "source": "string",
        "source_id": "string",
        "name": "varchar(100)",
        "position": "varchar(10)",
        "team": "varchar(50)",
        "age": "int",
        "experience": "int",
        "birth_date": "date",
        "college": "varchar(100)",
        "height": "double",
        "weight": "double",
        "draft_date": "date",
        "draft_round": "int",
        "draft_position": "int",
        **AUDIT_COLUMNS,
    },
    id_column="player_id",
    natural_key=("source", "source_id"),
    required=("name",),
)

GAMES = Table(
    "games",
    {
        "game_id": "bigint",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "game_date": "date",
        "week": "int",
        "season": "int",
        "stadium": "varchar(100)",
        "weather_conditions": "varchar(100)",
        "home_score": "int",
        "away_score": "int",
        **AUDIT_COLUMNS,
    },
    id_column="game_id",
    natural_key=("home_team_id", "away_team_id", "game_date", "season", "week"),
    references={"home_team_id": "teams", "away_team_id": "teams"},
)

PLAYER_STATS = Table(
    "player_stats",
    {
        "stat_id": "bigint",
        "player_id": "bigint",
        "game_id": "bigint",
        "week": "int",
        "season": "int",
        "stat_type": "varchar(50)",
        "value": "double",
        "position_played": "varchar(10)",
        "snap_count": "int",
        "fantasy_points": "double",
        **AUDIT_COLUMNS,
    },
    id_column="stat_id",
    natural_key=("player_id", "game_id", "stat_type"),
    references={"player_id": "players", "game_id": "games"},
    partition_by=("season", "week"),
)

PROJECTIONS = Table(
    "projections",
    {
        "projection_id": "bigint",
        "player_id": "bigint",
        "week": "int",
        "season": "int",
        "source": "varchar(50)",
        "projected_points": "double",
        "stat_category": "varchar(50)",
        "projected_value": "double",
        **AUDIT_COLUMNS,
    },
    id_column="projection_id",
    natural_key=("player_id", "season", "week", "source", "stat_category"),
    references={"player_id": "players"},
    partition_by=("season", "week"),
)

INJURIES = Table(
    "injuries",
    {
        "injury_id": "bigint",
        "player_id": "bigint",
        "report_date": "date",
        "injury_type": "varchar(100)",
        "body_part": "varchar(50)",
        "practice_status": "varchar(50)",
        "game_status": "varchar(50)",
        "notes": "string",
        "return_date": "date",
        **AUDIT_COLUMNS,
    },
    id_column="injury_id",
    natural_key=("player_id", "report_date"),
    references={"player_id": "players"},
    partition_by=("report_month",),
    derived={"report_month": "trunc(report_date, 'MONTH')"},
    sort_by=("report_date",),
)

FANTASY_LEAGUES = Table(
    "fantasy_leagues",
    {
        "league_id": "bigint",
        "name": "varchar(100)",
        "platform": "varchar(50)",
        "teams_count": "int",
        "scoring_format": "varchar(50)",
        "roster_settings": "string",
        "draft_date": "date",
        **AUDIT_COLUMNS,
    },
    id_column="league_id",
    required=("name",),
)

FANTASY_TEAMS = Table(
    "fantasy_teams",
    {
        "fantasy_team_id": "bigint",
        "league_id": "bigint",
        "team_name": "varchar(100)",
        "owner_name": "varchar(100)",
        "current_rank": "int",
        "points_for": "double",
        "points_against": "double",
        "wins": "int",
        "losses": "int",
        "ties": "int",
        **AUDIT_COLUMNS,
    },
    id_column="fantasy_team_id",
    references={"league_id": "fantasy_leagues"},
)

FANTASY_ROSTERS = Table(
    "fantasy_rosters",
    {
        "roster_id": "bigint",
        "fantasy_team_id": "bigint",
        "player_id": "bigint",
        "acquisition_date": "date",
        "acquisition_type": "varchar(50)",
        "starting": "boolean",
        "roster_position": "varchar(20)",
        **AUDIT_COLUMNS,
    },
    id_column="roster_id",
    references={"fantasy_team_id": "fantasy_teams", "player_id": "players"},
)

CORE_TABLES = (TEAMS, PLAYERS, GAMES, PLAYER_STATS, PROJECTIONS, INJURIES)
LEAGUE_TABLES = (FANTASY_LEAGUES, FANTASY_TEAMS, FANTASY_ROSTERS)
WAREHOUSE = {table.name: table for table in CORE_TABLES + LEAGUE_TABLES}

# Stat columns in an expected stat line.
LINE_STATS = (
    "passing_yards",
    "passing_tds",
    "interceptions",
    "rushing_yards",
    "rushing_tds",
    "receptions",
    "receiving_yards",
    "receiving_tds",
)

RAW_PLAYER_FILES = Table(
    "raw_player_files",
    {
        "file_id": "bigint",
        "source": "string",
        "object_name": "string",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
)

RAW_GAME_FILES = Table("raw_game_files", RAW_PLAYER_FILES.columns)

UNIFIED_GAMES = Table(
    "unified_games",
    {
        "seq": "bigint",
        "home_team_id": "string",
        "away_team_id": "string",
        "game_date": "date",
        "week": "int",
        "season": "int",
        "stadium": "string",
        "weather": "string",
        "home_score": "int",
        "away_score": "int",
    },
)

STAT_FEED = Table(
    "stat_feed",
    {
        "seq": "bigint",
        "player_id": "bigint",
        "game_id": "bigint",
        "week": "int",
        "season": "int",
        "stat_type": "string",
        "value": "double",
        "position_played": "string",
        "snap_count": "int",
        "fantasy_points": "double",
    },
)

STAT_LINES = Table(
    "stat_lines",
    {
        "seq": "bigint",
        "player_id": "bigint",
        "position": "string",
        **dict.fromkeys(LINE_STATS, "double"),
    },
)

PROVIDER_RESPONSES = Table(
    "provider_responses",
    {
        "response_id": "bigint",
        "source": "string",
        "type": "string",
        "fetched_at": "timestamp_ntz",
        "params": (
            "struct<league_id:string, league_key:string, player_id:string,"
            " year:int, season:int, week:int, page_offset:int, page_limit:int>"
        ),
        "body": "string",
    },
)

TOPIC_MESSAGES = Table(
    "topic_messages",
    {
        "message_id": "bigint",
        "topic": "string",
        "partition_no": "int",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
)
